"""Builders for small test inputs. All samples, proteins, sequences and measurements are synthetic."""

import csv
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from ratioquant.operators.observations import pool_observations
from ratioquant.schema import CSV_HEADERS, REQUIRED_COLUMNS
from ratioquant.sources.tables import STREAM_SCHEMAS, create_local_df

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

SCHEMAS = {
    **STREAM_SCHEMAS,
    "sample_sheet": "sample string, study string, arm string, label_swap boolean, mix_ratio double, remark string",
    "injections": "sample string, replicate bigint, instrument string, started_at timestamp",
    "calibrations": "calibration_id bigint, instrument string, calibrated_at timestamp",
    "ratio_reviews": "review_id bigint, source_row bigint, reviewed_at timestamp, verdict string, new_ratio double",
    "protein_catalog": "protein_entry string, protein_accession string, residues string, pathways array<string>",
    "merged_files": STREAM_SCHEMAS["export_files"],
    "fragment_positions": "source_row bigint, mz double, elution_sec int, drift_bin int",
    "background_peaks": """peak_id bigint, sample string, replicate bigint, mz double, elution_sec int, drift_bin int,
        intensity double""",
    "events": "event_type string, value double",
    "normalized": "sample string, protein_entry string, study string, arm string, label_swap boolean, centered double",
}

# A row that overrides none of these defaults passes every filter.
COLUMN_DEFAULTS = {
    "sample": "S1",
    "replicate": 1,
    "acquired_at": START_TIME,
    "loaded_at": START_TIME + timedelta(hours=2),
    "modified_at": START_TIME,
    "started_at": START_TIME,
    "reviewed_at": START_TIME,
    "instrument": "MS1",
    "study": "ST",
    "protein_entry": "P1",
    "protein_accession": "ACC1",
    "protein_description": "Kinase",
    "db_type": "Regular",
    "match_type": "PepFrag1",
    "modification": "None",
    "peptide_seq": "LVEAAK",
    "fragment_type": "y",
    "fragment_index": "3",
    "loss_type": "None",
    "fragment_str": "y3",
    "fragment_seq": "AAK",
    "fragment_site": "EA",
    "intensity": 100.0,
    "product_ppm": 1.0,
    "precursor_ppm": 1.0,
    "ratio": 1.0,
    "pair_ratio": 1.0,
    "score": 8.0,
}


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from per-row overrides of the column defaults. ``source_row`` is numbered from 1."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    records = [
        {**COLUMN_DEFAULTS, "source_row": row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return create_local_df(
        spark,
        [tuple(row.get(column) for column in schema.names) for row in records],
        schema,
    )


def heavy(intensity: float | None = 100.0, **columns) -> dict:
    return {"modification": "SILAC K+8", "intensity": intensity, **columns}


def light(intensity: float | None = 100.0, **columns) -> dict:
    return {"intensity": intensity, **columns}


def make_ratio_rows(
    ratios_by_protein: Mapping[str | None, Sequence[float | None]], **columns
) -> list[dict]:
    return [
        {"protein_entry": protein, "ratio": ratio, "pair_ratio": ratio, **columns}
        for protein, ratios in ratios_by_protein.items()
        for ratio in ratios
    ]


def values(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create pooled observations from peptide rows only, with no fragment pairs."""
    return pool_observations(
        table(spark, "peptide_hits", rows), table(spark, "merged_pairs")
    )


def make_export_csv(
    kind: str, rows: Iterable[Mapping], columns: Sequence[str] | None = None
) -> str:
    columns = columns or REQUIRED_COLUMNS[kind]
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(CSV_HEADERS.get(column, column) for column in columns)
    writer.writerows(
        [{**COLUMN_DEFAULTS, **row}.get(column) for column in columns] for row in rows
    )
    return buffer.getvalue()


def make_export_name(sample: str, injection: int, kind: str) -> str:
    return f"EXP_{sample}_replicate{injection:03d}_IA_final_{kind}.csv"


def make_file_rows(
    text_by_path: Mapping[str, str], encoding: str = "latin-1"
) -> list[dict]:
    bytes_by_path = {path: text.encode(encoding) for path, text in text_by_path.items()}
    return [
        {"file_path": path, "size_bytes": len(data), "file_bytes": data}
        for path, data in bytes_by_path.items()
    ]


def index_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect the rows into a dict indexed by ``keys``, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column(df: DataFrame, column_name: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column_name).orderBy(column_name).collect()]


def read_csv_records(sample_dir: str | Path) -> list[dict[str, str]]:
    """Read the records of a sample's CSV files in file name order, without Spark."""
    texts = (
        path.read_bytes().decode("utf-8")
        for path in sorted(Path(sample_dir).glob("*.csv"))
    )
    return [
        record
        for text in texts
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    for key, value in changed.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)
