"""Tables partitioned by sample, stored as CSV for the lab or as Parquet for downstream jobs."""

import re
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratioquant.functions.numeric import as_column, indicator
from ratioquant.operators.groups import join_dimension
from ratioquant.operators.measures import RunningAggregate, running_count, running_sum
from ratioquant.operators.ordered import SortOrder
from ratioquant.schema import CSV_HEADERS
from ratioquant.session import resolve_hadoop_path
from ratioquant.sources.folders import Folder
from ratioquant.sources.sheets import (
    TIMESTAMP_FORMAT,
    Sheet,
    to_output_column,
    get_export_headers,
)

FILE_FORMATS = ("csv", "parquet")

# Standard CSV that preserves surrounding whitespace, embedded line breaks and microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
}

# CSV carries no schema, so it is stored in an empty Parquet table next to the sample partitions.
_SCHEMA_PATH = "_schema/columns"
_EXTRA_HEADERS_PATH = "_schema/extra_headers"

# The characters that Spark escapes in partition folder names, and its placeholder for an empty value.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\[\\\]^{]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SubsetOutput(NamedTuple):
    """A secondary output table at ``path`` with only the rows that match the ``chosen`` predicate."""

    path: str
    chosen: Column


def file_line(is_written: Column | None = None) -> RunningAggregate:
    """Number rows within their file: a running count of ``is_written`` rows that resets per chunk of a large sample."""
    count = (
        running_count() if is_written is None else running_sum(indicator(is_written))
    )
    return replace(count, combine=lambda _, within_chunk: within_chunk)


def write_prepartitioned(
    df: DataFrame,
    path: str,
    order_by: SortOrder,
    file_format: str = "csv",
    exclude_columns: Sequence[str] = (),
    extra_headers: DataFrame | None = None,
    subset: SubsetOutput | None = None,
) -> None:
    """Write a DataFrame that is already partitioned by sample to ``path/sample=<name>``, without a shuffle.

    Read in file name order, a sample's files hold its rows sorted by ``order_by``. Only very large
    samples span multiple files. CSV files use the export headers. Columns in ``exclude_columns`` can
    be used for sorting but are not written.

    If ``extra_headers`` is given, each sample's extra columns are appended to its CSV files, populated
    from the ``extras`` map. ``df`` must then include the ``extra_headers`` and ``file_line`` columns.

    A ``subset`` is written in the same pass. This requires CSV and storage that PyArrow can access.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file format must be one of {', '.join(FILE_FORMATS)}, not {file_format!r}"
        )
    if subset and file_format != "csv":
        raise ValueError("only CSV files can be written with an excerpt")
    output_paths = [path, subset.path] if subset else [path]
    for output_path in output_paths:
        filesystem, hadoop_path = resolve_hadoop_path(df.sparkSession, output_path)
        if filesystem.exists(hadoop_path):
            raise FileExistsError(output_path)
    sorted_df = df.sortWithinPartitions("sample", *order_by).drop(*exclude_columns)
    output_df = sorted_df.drop("extra_headers", "file_line")
    if file_format == "parquet":
        output_df.write.partitionBy("sample").parquet(path)
    elif extra_headers is None:
        _write_csv(
            Sheet(sorted_df, get_export_headers(*output_df.drop("sample").columns)),
            path,
            subset,
        )
    else:
        output_df = output_df.drop("extras")
        _write_csv(
            Sheet(
                sorted_df,
                get_export_headers(*output_df.drop("sample").columns),
                has_extras=True,
            ),
            path,
            subset,
        )
        for output_path in output_paths:
            extra_headers.write.parquet(f"{output_path}/{_EXTRA_HEADERS_PATH}")
    for output_path in output_paths:
        output_df.limit(0).write.parquet(f"{output_path}/{_SCHEMA_PATH}")


def _write_csv(sheet: Sheet, path: str, subset: SubsetOutput | None) -> None:
    """Write CSV files under their final names from tasks, falling back to Spark's writers on Hadoop-only storage."""
    spark = sheet.rows.sparkSession
    if subset:
        folder = Folder.at(spark, path)
        subset_folder = Folder.at(spark, subset.path)
        sheet.write_with_excerpts(
            folder, F.col("sample"), subset_folder, subset.chosen, _part_file_name
        )
    elif folder := Folder.if_reachable(spark, path):
        sheet.write(folder, F.col("sample"), _part_file_name)
    elif sheet.has_extras:
        text = F.substr(F.col("text"), F.lit(1), F.length("text") - 1)
        lines_df = sheet.rows.select(
            "sample", sheet.headed_record.alias("text")
        ).select("sample", text)
        lines_df.write.option("maxRecordsPerFile", 0).partitionBy("sample").text(path)
    else:
        fields = (
            to_output_column(name).alias(header)
            for name, header in sheet.headers.items()
        )
        writer = sheet.rows.select("sample", *fields).write.options(
            **_CSV_OPTIONS, emptyValue=""
        )
        writer.partitionBy("sample").csv(path)


def _part_file_name(sample: str | None) -> str:
    """Return a part file name that is deterministic across task attempts."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", sample or _HIVE_DEFAULT_PARTITION
    )
    return f"sample={escaped}/part-{TaskContext.get().partitionId():07d}.csv"


def read_extra_headers(spark: SparkSession, path: str) -> DataFrame | None:
    """Return each sample's extra column headers, or None if the table was written without any."""
    filesystem, headers_path = resolve_hadoop_path(
        spark, f"{path}/{_EXTRA_HEADERS_PATH}"
    )
    return (
        spark.read.parquet(f"{path}/{_EXTRA_HEADERS_PATH}")
        if filesystem.exists(headers_path)
        else None
    )


def read_by_sample(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    parent_key: str | None = None,
) -> DataFrame:
    """Read a sample-partitioned table with its stored schema. Empty strings in CSV are read as null.

    If ``path`` itself is named ``<parent_key>=<value>``, it is also read as a partition column.
    """
    schema = spark.read.parquet(f"{path}/{_SCHEMA_PATH}").schema
    reader = spark.read
    if parent_key:
        schema = schema.add(parent_key, "string")
        reader = reader.option("basePath", path.rpartition("/")[0])
    # Partition paths do not distinguish an empty sample name from null, and samples are never null.
    sample = F.coalesce("sample", F.lit(""))
    if file_format == "parquet":
        df = reader.schema(schema).parquet(path)
        return df.select(*map(as_column, schema.names)).withColumn("sample", sample)

    csv_schema, columns = StructType(), []
    for field in schema:
        header = CSV_HEADERS.get(field.name, field.name)
        csv_schema.add(header, "string" if field.name == "match_ok" else field.dataType)
        columns.append(as_column(header).cast(field.dataType).alias(field.name))
    reader = reader.options(**_CSV_OPTIONS, multiLine=True)
    headers_df = read_extra_headers(spark, path)
    if headers_df is None:
        return (
            reader.csv(path, csv_schema, mode="FAILFAST")
            .select(*columns)
            .withColumn("sample", sample)
        )

    # Read extra columns by position, up to the maximum count of any sample, then map them to their headers.
    max_extra_columns = headers_df.agg(F.max(F.size("extra_headers"))).first()[0] or 1
    extra_columns = [f"_further_{index}" for index in range(max_extra_columns)]
    for name in extra_columns:
        csv_schema.add(name, "string")
    df = reader.csv(path, csv_schema, maxColumns=len(csv_schema)).withColumn(
        "sample", sample
    )
    values_by_header = F.map_from_arrays(
        "extra_headers", F.slice(F.array(*extra_columns), 1, F.size("extra_headers"))
    )
    extras = F.map_filter(values_by_header, lambda _, value: value.isNotNull()).alias(
        "extras"
    )
    return join_dimension(df, headers_df, ["sample"]).select(*columns, extras)
