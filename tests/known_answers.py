"""Known-answer test cases for the named queries: small synthetic inputs with hand-computed expected results."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from math import sqrt
from typing import NamedTuple

from ratioquant.schema import FRAGMENT, PEPTIDE
from tests.builders import (
    NAN,
    START_TIME,
    make_export_name,
    make_file_rows,
    heavy,
    light,
    make_ratio_rows,
)

DECOY = {"db_type": "Reverse"}


class KnownAnswerCase(NamedTuple):
    tables: Mapping[str, Sequence[Mapping]]
    columns: str
    rows: Sequence[tuple]


def make_merged_tables(
    peptides: Sequence[Mapping] = (), pairs: Sequence[Mapping] = (), **extra_tables
) -> dict:
    return {"merged_peptides": peptides, "merged_pairs": pairs, **extra_tables}


def make_median_rows(median_by_protein: Mapping[str, float], **columns) -> list[dict]:
    """Build two rows with the same ratio per protein, so that both pass the outlier filter."""
    return make_ratio_rows(
        {protein: [ratio, ratio] for protein, ratio in median_by_protein.items()},
        **columns,
    )


def make_rows_for_values(name: str, *values, **columns) -> list[dict]:
    return [{name: value, **columns} for value in values]


def make_export_files(
    sample: str, peptide_runs: Sequence[int], fragment_runs: Sequence[int]
) -> list[dict]:
    file_specs = [(run, PEPTIDE) for run in peptide_runs] + [
        (run, FRAGMENT) for run in fragment_runs
    ]
    return make_file_rows({make_export_name(sample, *spec): "x" for spec in file_specs})


def hours_after_start(count: float):
    return START_TIME + timedelta(hours=count)


UNCHANGED_PROTEIN_RATIOS = {"C": 1, "D": 1, "E": 1}

CASES = {
    "absolute_protein_abundance": KnownAnswerCase(
        {
            "protein_catalog": [
                {
                    "protein_entry": "P1",
                    "residues": "AAAAAK" * 2
                    + "CCKPCCR"
                    + "DDDDK"
                    + "E" * 30
                    + "R"
                    + "FFkFFF",
                },
                {"protein_entry": "P2", "residues": "G" * 29 + "K"},
                {"protein_entry": "P3", "residues": "AKAK"},
            ],
            "fragment_hits": [
                *(
                    light(300),
                    light(300),
                    light(NAN),
                    light(0),
                    heavy(60, replicate=7),
                    light(**DECOY),
                ),
                *(light(600, protein_entry=entry) for entry in ("P2", "P3")),
                light(protein_entry="unknown", replicate=9),
            ],
        },
        "channel protein_entry hits intensity observable abundance share",
        [
            ("Light", "P1", 2, 300, 3, 100, 0.25),
            ("Light", "P2", 1, 300, 1, 300, 0.75),
            ("Light", "P3", 1, 300, 0, None, None),
            ("Heavy", "P1", 1, 30, 3, 10, 1),
        ],
    ),
    "sample_inventory": KnownAnswerCase(
        {
            "export_files": make_export_files("A", [1, 2, 3], [1, 2, 4])
            + make_export_files("B", [], [1])
            + make_export_files("C", [1, 2, 3, 4], [1])
        },
        "sample peptide_files fragment_files unmatched_files total_bytes status",
        [
            ("A", 3, 3, 2, 6, "complete"),
            ("B", 0, 1, 1, 1, "no_peptide"),
            ("C", 4, 1, 3, 5, "short"),
        ],
    ),
    "fragment_filter_funnel": KnownAnswerCase(
        {
            "fragment_hits": [
                *(
                    {"fragment_type": "b", **DECOY},
                    {"loss_type": None, **DECOY},
                    {"loss_type": None},
                ),
                *({"product_ppm": 20.0, "precursor_ppm": 10.0}, {"precursor_ppm": NAN}),
                *(heavy(), light(fragment_type=None), light(modification="silac")),
            ]
        },
        "hits b_ion decoy neutral_loss product_error precursor_error kept_heavy kept_light",
        [(8, 1, 1, 1, 1, 1, 1, 2)],
    ),
    "peptide_filter_rollup": KnownAnswerCase(
        {
            "peptide_hits": [
                {},
                DECOY,
                {"replicate": 2, "peptide_seq": "K"},
                {"sample": "new", "ratio": None},
            ],
            "sample_sheet": [{}],
        },
        "level study sample replicate hits decoy no_ratio kept proteins peptides",
        [
            ("run", "ST", "S1", 1, 2, 1, 0, 1, 1, 1),
            ("run", "ST", "S1", 2, 1, 0, 0, 1, 1, 1),
            ("run", None, "new", 1, 1, 0, 1, 0, 0, 0),
            ("sample", "ST", "S1", None, 3, 1, 0, 2, 1, 2),
            ("sample", None, "new", None, 1, 0, 1, 0, 0, 0),
            ("study", "ST", None, None, 3, 1, 0, 2, 1, 2),
            ("study", None, None, None, 1, 0, 1, 0, 0, 0),
            ("all", None, None, None, 4, 1, 1, 2, 1, 2),
        ],
    ),
    "ppm_limit_sweep": KnownAnswerCase(
        {
            "fragment_hits": [
                *(heavy(), heavy(product_ppm=-20.0)),
                *(light(), light(precursor_ppm=5.0), light(match_type="VarMod")),
            ]
        },
        "precursor_limit product_limit clean_hits pairs proteins",
        [
            (
                precursor_limit,
                product_limit,
                num_light + num_heavy + 1,
                num_light * num_heavy,
                1,
            )
            for precursor_limit, num_light in {5: 1, 10: 2, 20: 2}.items()
            for product_limit, num_heavy in {10: 1, 20: 1, 40: 2}.items()
        ],
    ),
    "single_channel_proteins": KnownAnswerCase(
        {
            "fragment_hits": [
                *(
                    heavy(10.0),
                    heavy(NAN, replicate=2, peptide_seq=None),
                    light(loss_type="H2O"),
                ),
                *(
                    heavy(protein_entry="both"),
                    light(protein_entry="both"),
                    light(None, protein_entry="L"),
                ),
            ],
            "peptide_hits": [{}],
        },
        "protein_entry channel hits replicates peptides total_intensity has_peptide_ratio",
        [("P1", "Heavy", 2, 2, 1, 10, True), ("L", "Light", 1, 1, 1, None, False)],
    ),
    "summed_intensity_ratios": KnownAnswerCase(
        make_merged_tables(
            pairs=[
                dict(zip(("intensity_heavy", "intensity_light"), pair))
                for pair in [(1, 2), (2, 1), (4, 4), (3, 9), (0, 5)]
            ]
        ),
        "pairs sum_ratio top3_ratio slope",
        [(4, 16 / 10, 15 / 8, 47 / 30)],
    ),
    "light_heavy_spectrum_similarity": KnownAnswerCase(
        {
            "fragment_hits": [
                *(heavy(1), heavy(2), heavy(4, fragment_str="y4")),
                *(light(5), light(12, fragment_str="y5"), light(peptide_seq="K")),
            ]
        },
        "ions shared_ions cosine",
        [(3, 1, 3 * 5 / (5 * 13))],
    ),
    "ratio_spread_by_intensity": KnownAnswerCase(
        make_merged_tables(
            pairs=[
                {
                    "protein_entry": protein,
                    "pair_ratio": ratio,
                    "intensity_heavy": 99,
                    "intensity_light": min_intensity,
                }
                for protein, ratio, min_intensity in [
                    ("P", 1, 30),
                    ("P", 2, 10),
                    ("P", 8, 20),
                    ("few", 1, 5),
                    ("few", 1, 5),
                ]
            ]
        ),
        "decile pairs min_intensity median_deviation",
        [(1, 1, 10, 0), (4, 1, 20, 2), (7, 1, 30, 1)],
    ),
    "coeluting_precursors": KnownAnswerCase(
        {
            "peptide_hits": [
                *(
                    {
                        "peptide_seq": peptide,
                        "retention_sec": retention_sec,
                        "drift_bin": drift_bin,
                    }
                    for peptide, retention_sec, drift_bin in [
                        ("A", 100, 5),
                        ("A", 110, 9),
                        ("B", 130, 7),
                        ("C", 131, None),
                    ]
                ),
                *(
                    {"retention_sec": 100, **DECOY},
                    {"retention_sec": 100, "replicate": 2},
                ),
            ]
        },
        "source_row coeluting unresolved",
        [(1, 1, 1), (2, 2, 1), (3, 2, 1), (4, 2, 0), (6, 0, 0)],
    ),
    "rejection_reasons": KnownAnswerCase(
        make_merged_tables(
            make_ratio_rows(
                {
                    None: [1],
                    "a": [None, 1],
                    "b": [1, 1.2],
                    "c": [1, 3],
                    "d": [-1, 0.1, *[5] * 7, 9],
                }
            )
        ),
        "outcome observations share",
        [
            *(
                (outcome, 1, 1 / 17)
                for outcome in (
                    "no_protein",
                    "no_ratio",
                    "lone",
                    "negative",
                    "below",
                    "above",
                )
            ),
            *(
                ("rescued", 2, 2 / 17),
                ("two_disagree", 2, 2 / 17),
                ("inside", 7, 7 / 17),
            ),
        ],
    ),
    "fence_parameter_sweep": KnownAnswerCase(
        make_merged_tables(make_ratio_rows({"P": [1, 2, 3, 4, 5]})),
        "iqr_factor min_obs survivors proteins median_cv",
        [
            *(
                (iqr_factor, min_obs, 3, 1, sqrt(2 / 3) / 3)
                for iqr_factor in (0.1, 0.2)
                for min_obs in (3, 5)
            ),
            *(
                (iqr_factor, min_obs, 5, 1, sqrt(2) / 3)
                for iqr_factor in (0.5, 1.5)
                for min_obs in (3, 5)
            ),
            *((iqr_factor, 10, 0, 0, None) for iqr_factor in (0.1, 0.2, 0.5, 1.5)),
        ],
    ),
    "filter_effect_by_sample": KnownAnswerCase(
        make_merged_tables(
            make_ratio_rows({"P": [1, 2, 3, 4, 10], "Q": [1, 3], "R": [1]})
        ),
        "proteins_before proteins_after values_before values_after cv_before cv_after median_shift",
        [(2, 1, 7, 3, sqrt(10) / 4, sqrt(2 / 3) / 3, 1)],
    ),
    "mixing_accuracy": KnownAnswerCase(
        make_merged_tables(
            make_ratio_rows({"P": [1, 1, 1, 1, 16], "Q": [8, 8], "R": [1, 3]}),
            sample_sheet=[{"mix_ratio": 2.0}],
        ),
        "stage proteins bias median_abs_error rmse",
        [("before", 2, 1.5, 1.5, sqrt(2.5)), ("after", 2, 0.5, 1.5, sqrt(2.5))],
    ),
    "precursor_fragment_agreement": KnownAnswerCase(
        make_merged_tables(
            make_ratio_rows({"A": [1], "B": [1, 4], "C": [4], "D": [2]}),
            make_ratio_rows({"A": [2], "B": [2], "C": [16, -1], "E": [1], "F": [1]}),
        ),
        "both_kinds peptide_only fragment_only mean_difference difference_std correlation slope",
        [(3, 1, 2, 1, 1, 3 / sqrt(12), 1.5)],
    ),
    "fragment_evidence_gain": KnownAnswerCase(
        make_merged_tables(
            make_ratio_rows({"gained": [1], "lost": [-1, -1], "kept": [1, 1]}),
            make_ratio_rows({"gained": [1], "lost": [-1], "new": [2, 2]}),
        ),
        "by_peptides by_fragments by_both gained lost",
        [(2, 1, 3, 2, 1)],
    ),
    "peptide_level_ratios": KnownAnswerCase(
        make_merged_tables(
            make_rows_for_values("ratio", 1, 1, peptide_seq="A")
            + make_rows_for_values("ratio", 2, 2, 2, 9, peptide_seq="B"),
            make_rows_for_values("pair_ratio", 8, 8, peptide_seq="C")
            + make_rows_for_values("pair_ratio", 5, peptide_seq="D"),
        ),
        "peptide_seq median num_obs peptides relative_ratio",
        [("A", 1, 2, 3, 0.5), ("B", 2, 3, 3, 1), ("C", 8, 2, 3, 4)],
    ),
    "interference_prone_fragments": KnownAnswerCase(
        make_merged_tables(
            [{}] * 6,
            [
                *make_rows_for_values("pair_ratio", 1, 9),
                *make_rows_for_values("pair_ratio", 1, -1, fragment_str="y4"),
                *({"fragment_str": "y5"}, {"sample": "with too few ratios"}),
            ],
        ),
        "fragment_str tested rejected samples rejected_share ion_rank",
        [("y3", 2, 1, 1, 0.5, 1), ("y4", 2, 1, 1, 0.5, 1), ("y5", 1, 0, 1, 0, 3)],
    ),
    "replicate_agreement": KnownAnswerCase(
        {
            "peptide_hits": [
                {"replicate": run, "ratio": ratio}
                for run, ratio in {9: 10, 2: 1, 5: 4, 7: 4}.items()
            ],
            "fragment_hits": [heavy(100, replicate=2), light(300, replicate=2)],
        },
        "replicates first_median second_median third_median lowest highest between_cv",
        [(4, 2, 4, 4, 2, 10, 3 / 5)],
    ),
    "unique_peptide_quantification": KnownAnswerCase(
        make_merged_tables(
            make_rows_for_values("ratio", 1, 1.2, peptide_seq="AAK")
            + make_rows_for_values("peptide_seq", "GGR", "GGR", "LL", "LL", ratio=9),
            protein_catalog=[
                {"residues": "AAKGGRAAK"},
                {"protein_entry": "P2", "residues": "GGRLL"},
            ],
        ),
        "protein_entry peptides median num_obs",
        [("P1", 1, 1.1, 2)],
    ),
    "normalized_protein_ratios": KnownAnswerCase(
        make_merged_tables(
            make_median_rows({"A": 2, "B": 8, "C": 16, "negative": -1}),
            make_median_rows({"A": 1, "B": 4}, sample="new"),
            sample_sheet=[{"arm": "Mix ", "label_swap": True}],
        ),
        "sample protein_entry study arm log_ratio centered",
        [
            *(
                ("S1", "A", "ST", "Mix ", -1, 2),
                ("S1", "B", "ST", "Mix ", -3, 0),
                ("S1", "C", "ST", "Mix ", -4, -1),
            ),
            *(("new", "A", None, None, 0, -1), ("new", "B", None, None, 2, 1)),
        ],
    ),
    "protein_ratio_matrix": KnownAnswerCase(
        {
            "peptide_hits": make_median_rows({"A": 2}, sample="b")
            + make_median_rows({"A": 1, "Z": 3}, sample="B")
            + make_median_rows({"Y": 1}),
            "fragment_hits": [],
            "sample_sheet": make_rows_for_values("sample", "b", "B", "never measured"),
        },
        "protein_entry samples ratios present completeness",
        [("A", ["B", "b"], [1, 2], 2, 1), ("Z", ["B", "b"], [3, None], 1, 0.5)],
    ),
    "top_changed_proteins": KnownAnswerCase(
        {
            "peptide_hits": [
                *make_median_rows(
                    {f"A{ratio}": ratio for ratio in (0.5, 1, 3, 4, 5, 6, 7)}
                ),
                *make_ratio_rows({"B": [7, 7, 7], "Z": [0, 0, 0]}),
            ],
            "fragment_hits": [],
        },
        "direction place protein_entry",
        [
            *(
                ("up", rank, protein)
                for rank, protein in enumerate(["B", "A7", "A6", "A5", "A4"], start=1)
            ),
            *(("down", 1, "Z"), ("down", 2, "A0.5")),
        ],
    ),
    "label_swap_consistency": KnownAnswerCase(
        make_merged_tables(
            make_median_rows({"A": 8, "B": 2, **UNCHANGED_PROTEIN_RATIOS})
            + make_median_rows(
                {"A": 0.5, "B": 2, **UNCHANGED_PROTEIN_RATIOS}, sample="swapped"
            ),
            make_median_rows({"A": 64, **UNCHANGED_PROTEIN_RATIOS}, sample="untreated"),
            sample_sheet=[
                {"arm": " Treated"},
                {"sample": "swapped", "arm": "treated", "label_swap": True},
                {"sample": "untreated", "arm": "control"},
            ],
        ),
        "protein_entry n_forward effect label_bias consistent",
        [
            ("A", 1, 2, 1, True),
            ("B", 1, 0, 1, False),
            *((protein, 1, 0, 0, False) for protein in UNCHANGED_PROTEIN_RATIOS),
        ],
    ),
    "pathway_enrichment": KnownAnswerCase(
        make_merged_tables(
            make_median_rows(
                {"A": 4, "B": 0.25, "uncatalogued": 1, **UNCHANGED_PROTEIN_RATIOS}
            ),
            sample_sheet=[{"arm": "treated"}],
            protein_catalog=[
                {"protein_entry": protein, "pathways": pathways}
                for protein, pathways in {
                    "A": ["x", "x"],
                    "B": ["x"],
                    "C": ["x", None],
                    "D": ["y"],
                    "E": None,
                }.items()
            ],
        ),
        "pathway universe changed members changed_members p_value",
        [("x", 5, 2, 3, 2, 3 / 10), ("y", 5, 2, 1, 0, 1)],
    ),
    "decoy_q_values": KnownAnswerCase(
        {
            "peptide_hits": [
                *make_rows_for_values("score", 9, 7, NAN),
                *make_rows_for_values("score", 7, db_type=None),
                *make_rows_for_values("score", 8, 5, 4, 3, **DECOY),
            ]
        },
        "source_row score q_value",
        [
            (1, 9, 0),
            (5, 8, 1 / 3),
            (2, 7, 1 / 3),
            (4, 7, 1 / 3),
            (6, 5, 2 / 3),
            (7, 4, 1),
            (8, 3, 1),
        ],
    ),
    "sequence_coverage": KnownAnswerCase(
        {
            "peptide_hits": make_rows_for_values(
                "peptide_seq", "AAA", "AAA", "AK", "WW", ""
            )
            + make_rows_for_values("peptide_seq", "CC", **DECOY),
            "protein_catalog": [{"residues": "AAAAKGGRCC"}],
        },
        "peptides unplaced covered coverage",
        [(3, 1, 5, 0.5)],
    ),
    "annotation_conflicts": KnownAnswerCase(
        {
            "peptide_hits": [
                {"replicate": 2},
                {"replicate": 2},
                {"protein_accession": None},
                {"protein_entry": "P2"},
            ],
            "protein_catalog": [{"protein_accession": "listed"}],
        },
        "protein_entry annotations first_accession usual_accession first_is_usual catalog_accession",
        [("P1", 2, None, "ACC1", False, "listed")],
    ),
    "recalibrate_mass_errors": KnownAnswerCase(
        {
            "peptide_hits": make_rows_for_values("precursor_ppm", 2, 4, NAN)
            + make_rows_for_values("precursor_ppm", 100, **DECOY),
            "fragment_hits": [
                *make_rows_for_values("precursor_ppm", 1, 12, -7, 13, None),
                {"replicate": 2},
            ],
        },
        "source_row offset_ppm corrected_ppm outcome",
        [
            (1, 3, -2, "kept"),
            (2, 3, 9, "gained"),
            (3, 3, -10, "lost"),
            (4, 3, 10, "outside"),
            (6, 0, 1, "kept"),
        ],
    ),
    "mass_error_since_calibration": KnownAnswerCase(
        {
            "peptide_hits": [
                *make_rows_for_values("precursor_ppm", 1, 3, -10, 11, None),
                DECOY,
            ],
            "injections": [
                *make_rows_for_values(
                    "started_at", hours_after_start(1.5), hours_after_start(1.5)
                ),
                {"replicate": 2, "started_at": hours_after_start(-1)},
            ],
            "calibrations": [
                {
                    "calibration_id": calibration_id,
                    "instrument": instrument,
                    "calibrated_at": hours_after_start(hours),
                }
                for calibration_id, instrument, hours in [
                    (2, "MS1", 0),
                    (1, "MS1", 0),
                    (3, "MS1", 2),
                    (4, "MS2", 1),
                ]
            ],
        },
        "replicate calibration_id age_hours hits median_ppm outside_share",
        [(1, 2, 1.5, 4, 2, 0.5), (2, None, None, 0, None, None)],
    ),
    "standard_control_chart": KnownAnswerCase(
        {
            "peptide_hits": [
                {"sample": "QCSTD", "replicate": run, "ratio": 2**log_ratio}
                for run, log_ratio in enumerate([10, 1, 2, 0, 2, 0])
            ],
            "injections": [
                {
                    "sample": "QCSTD",
                    "replicate": run,
                    "started_at": hours_after_start(-run),
                }
                for run in range(7)
            ],
        },
        "replicate baseline_runs baseline_mean baseline_std out_of_control",
        [
            *(
                (5, 0, None, None, False),
                (4, 1, 0, None, False),
                (3, 2, 1, sqrt(2), False),
            ),
            *(
                (2, 3, 2 / 3, sqrt(4 / 3), False),
                (1, 4, 1, sqrt(4 / 3), False),
                (0, 5, 1, 1, True),
            ),
        ],
    ),
    "frequent_peptides": KnownAnswerCase(
        {
            "fragment_hits": make_rows_for_values(
                "peptide_seq", *["A"] * 1995, *["B"] * 4, "C", None
            )
        },
        "peptide_seq estimated_hits total_hits",
        [("A", 1995, 2000), ("B", 4, 2000)],
    ),
}
