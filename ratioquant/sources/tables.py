"""Parquet I/O for the facility's input tables (batch or streaming) and for job outputs."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratioquant.session import get_max_partition_bytes, task_count
from ratioquant.sources.store import Store

_RUN_FIELDS = "source_row bigint, sample string, replicate bigint, acquired_at timestamp, loaded_at timestamp"

# Streaming sources cannot infer a schema, so each streamed table declares one.
STREAM_SCHEMAS = {
    "export_files": "file_path string, modified_at timestamp, size_bytes bigint, file_bytes binary",
    "peptide_hits": f"""{_RUN_FIELDS}, protein_entry string, protein_accession string, protein_description string,
        db_type string, precursor_ppm double, ratio double, peptide_mhp string, peptide_seq string,
        modification string, match_type string, score double, charge int, retention_sec int, drift_bin int""",
    "fragment_hits": f"""{_RUN_FIELDS}, protein_entry string, db_type string, match_type string, modification string,
        peptide_seq string, fragment_type string, fragment_index string, loss_type string, fragment_str string,
        fragment_seq string, fragment_site string, intensity double, product_ppm double, precursor_ppm double""",
    "merged_peptides": """source_row bigint, sample string, protein_entry string, protein_accession string,
        protein_description string, db_type string, precursor_ppm double, ratio double, peptide_mhp string,
        peptide_seq string""",
    "merged_pairs": """source_row bigint, sample string, protein_entry string, peptide_seq string,
        fragment_str string, fragment_seq string, match_type_heavy string, match_type_light string,
        intensity_heavy double, intensity_light double, product_ppm_heavy double, product_ppm_light double,
        pair_ratio double""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream that picks up new files.

    A backlog is processed in micro-batches of up to ``batch_bytes``, but always at least one file.
    The default limit is the task count times the maximum partition size.
    """
    max_bytes = batch_bytes or task_count(spark) * get_max_partition_bytes(spark)
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes
    )
    # The file stream source accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def create_local_df(
    spark: SparkSession, records: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [record[index] for record in records]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Write a Parquet table as the only table in a new commit of ``output``, and read it back."""
    with Store(rows.sparkSession, output).commit() as folder:
        return write_table(rows, f"{folder}/{name}")


def write_records(
    spark: SparkSession, records: Sequence[tuple], schema: str, path: str
) -> None:
    """Write a small set of records, such as model parameters or metrics, to a single Parquet file."""
    create_local_df(spark, records, schema).coalesce(1).write.parquet(path)
