"""A synthetic dataset whose tables are deliberately full of the edge-case values that their schemas allow."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from ratioquant.schema import EXPORT_KINDS, REQUIRED_COLUMNS
from ratioquant.sources.merged import FLAT_LAYOUT, FLAT_SUFFIXES
from tests.builders import (
    INF,
    NAN,
    SCHEMAS,
    START_TIME,
    make_export_name,
    make_export_csv,
    make_file_rows,
    table,
)

SAMPLES = [
    "QCSTD",
    "QCSTD",
    "S1",
    "S10",
    "s1",
    "007",
    "a b=c%20+d",
    "µ/😀",
    "*[x]{y}",
    "",
]
PROTEINS = ["P1", "P1", "P1", "P2", "P3", "p1", "P1 ", "é", "😀", "￮", "", None]
PEPTIDES = ["AAA", "AAA", "LVEAAK", "GGR", "K", "é.*", "WWWWWWWWW", "", None]
TEXTS = [
    "plain",
    ' spaces, "quotes" ',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#hash",
    "None",
    "µ",
    None,
]
SIDE_SUFFIXES = ["", "_heavy", "_light"]
PATHWAYS = [None, [], ["x", "x", None, "y"], ["y"]]
RESIDUES = ["MAAAAALVEAAKGGR", "LVEAAKé.*", "GGRGGR", "", "WWWWWWWWWW", "WWWWWWWA"]


def write_edge_case_tables(spark: SparkSession, output_dir: Path, num_rows: int) -> str:
    """Write every table as Parquet, with about ``num_rows`` rows in the largest. With 0, all tables are empty."""
    rng = random.Random(7)

    def random_double(low: float, high: float, *edge_values: float) -> float | None:
        return (
            rng.choice([None, NAN, INF, -INF, 0.0, *edge_values])
            if rng.random() < 0.12
            else rng.uniform(low, high)
        )

    def default_or_edge(default, *edge_values):
        return rng.choice(edge_values) if rng.random() < 0.15 else default

    def random_timestamp():
        return START_TIME + timedelta(hours=3 * rng.randrange(12))

    def make_hit() -> dict:
        return {
            "sample": rng.choice(SAMPLES),
            "replicate": default_or_edge(1, 2, 7, -1, 2**40),
            "acquired_at": default_or_edge(random_timestamp(), None),
            "loaded_at": random_timestamp() + timedelta(microseconds=rng.randrange(2)),
            "protein_entry": rng.choice(PROTEINS),
            "protein_accession": default_or_edge("ACC", None, "other"),
            "protein_description": rng.choice(TEXTS),
            "db_type": default_or_edge("Regular", "Reverse", "reverse", None),
            **{
                f"match_type{suffix}": default_or_edge(
                    "PepFrag1", "PepFrag2", "VarMod", None
                )
                for suffix in SIDE_SUFFIXES
            },
            "modification": rng.choice(
                ["None", "SILAC K+8", "Ox;SILAC", "silac", None]
            ),
            "peptide_seq": rng.choice(PEPTIDES),
            "fragment_type": default_or_edge("y", "b", "B", None),
            "loss_type": default_or_edge("None", "none", "H2O", None),
            "fragment_str": default_or_edge("y3", "y4", None),
            "fragment_seq": default_or_edge("AAK", None),
            **{
                f"intensity{suffix}": random_double(50, 500, -5.0)
                for suffix in SIDE_SUFFIXES
            },
            **{
                f"product_ppm{suffix}": random_double(-22, 22, 20.0, -20.0)
                for suffix in SIDE_SUFFIXES
            },
            "precursor_ppm": random_double(-11, 11, 10.0, -10.0),
            **{
                ratio_col: random_double(0.2, 4, -1.0, 100.0)
                for ratio_col in ("ratio", "pair_ratio")
            },
            "score": random_double(5, 9, 7.0, -0.0),
            "charge": default_or_edge(2, 0, None),
            "retention_sec": default_or_edge(
                rng.randrange(-70, 130), None, 2**31 - 1, -(2**31)
            ),
            "drift_bin": default_or_edge(rng.randrange(-3, 6), None, 2**31 - 1),
        }

    def make_hits_with_duplicates(count: int) -> list[dict]:
        rows = [make_hit() for _ in range(count)]
        return rows + rows[: count // 20]

    def make_spectra(count: int) -> list[dict]:
        return [
            {**row, "fragment_str": ion}
            for row in make_hits_with_duplicates(count)
            for ion in ("y5", "y6", "")
        ]

    def make_malformed_export(kind: str) -> str:
        columns = rng.sample(
            [*REQUIRED_COLUMNS[kind], "note", "score"], len(REQUIRED_COLUMNS[kind]) + 2
        )
        rows = [
            {**make_hit(), "protein_description": rng.choice(TEXTS[:2]), "note": "µ"}
            for _ in range(num_rows // 40)
        ]
        rows = [
            {**row, "protein_entry": rng.choice(PROTEINS[:7]), "peptide_seq": "AAA"}
            for row in rows
        ]
        return default_or_edge(
            make_export_csv(kind, rows, columns) + "\nshort,line",
            "",
            make_export_csv(kind, rows, columns[:3]),
        )

    def make_merged_csv(kind: str) -> str:
        columns = [*FLAT_LAYOUT.required[kind], "modification", "sample"]
        return make_export_csv(
            kind,
            make_hits_with_duplicates(num_rows // 40),
            rng.sample(columns, len(columns)),
        )

    def make_position() -> dict:
        row = make_hit()
        mz = default_or_edge(rng.choice([500.0, 508.0142]), None, NAN, INF, -1.0, 3.0)
        return {**row, "mz": mz, "elution_sec": row["retention_sec"]}

    runs = [
        {
            "sample": sample,
            "replicate": replicate,
            "instrument": rng.choice("AB"),
            "started_at": random_timestamp(),
        }
        for sample in dict.fromkeys(SAMPLES[:-2])
        for replicate in (1, 2, 7, 2**40)
    ]
    reviews = [
        {
            "review_id": review_id,
            "source_row": rng.choice([1, 1, rng.randrange(2 * num_rows + 1)]),
            "reviewed_at": random_timestamp(),
            "verdict": rng.choice(["accept", "reject", "correct", "Reject"]),
            "new_ratio": random_double(0, 2),
        }
        for review_id in range(num_rows // 10)
    ]
    export_names = [
        make_export_name(sample, run, kind)
        for sample in SAMPLES[1:]
        for run in (1, 9, 10)
        for kind in EXPORT_KINDS
    ]
    rows_by_table = {
        "fragment_hits": make_hits_with_duplicates(num_rows)
        + make_spectra(num_rows // 10),
        "peptide_hits": make_hits_with_duplicates(num_rows // 2),
        "merged_peptides": make_hits_with_duplicates(num_rows // 4),
        "merged_pairs": make_hits_with_duplicates(num_rows // 2),
        "export_files": [
            {**row, "modified_at": random_timestamp()}
            for row in make_file_rows(
                {
                    name: make_malformed_export(name[:-4].rpartition("_")[2])
                    for name in export_names
                }
            )
        ],
        "sample_sheet": [
            {
                "sample": sample,
                "study": "ST" if index < 7 else None,
                "arm": [" Treated", "control", "treated", "CONTROL "][index % 4],
                "label_swap": [True, False, None][index % 3],
                "mix_ratio": [1.0, 0.0, NAN, None, 2.0][index % 5],
            }
            for index, sample in enumerate(SAMPLES[2:])
        ],
        "injections": runs + runs[:5],
        "calibrations": [
            {
                "calibration_id": n,
                "instrument": "A",
                "calibrated_at": random_timestamp(),
            }
            for n in range(9)
        ],
        "ratio_reviews": reviews + reviews[:5],
        "protein_catalog": [
            {
                "protein_entry": entry,
                "residues": residues,
                "pathways": rng.choice(PATHWAYS),
            }
            for entry, residues in zip(
                ["P1", "P2", "P3", "é", "😀", "unseen"], RESIDUES
            )
        ],
        "events": [
            {"event_type": rng.choice(PROTEINS), "value": random_double(-1, 9)}
            for _ in range(num_rows // 40)
        ],
        "fragment_positions": [make_position() for _ in range(num_rows * 9 // 10)],
        "background_peaks": [
            {"peak_id": peak_id, **make_position()} for peak_id in range(num_rows // 4)
        ],
        "merged_files": make_file_rows(
            {
                sample + FLAT_SUFFIXES[kind]: make_merged_csv(kind)
                for sample in SAMPLES
                for kind in EXPORT_KINDS
            },
            "utf-8",
        ),
    }
    for name in SCHEMAS.keys() & rows_by_table.keys():
        pq.write_table(
            table(spark, name, rows_by_table[name] if num_rows else ()).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
