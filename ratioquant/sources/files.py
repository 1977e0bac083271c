"""Read files into DataFrame rows and parse their content into numbered records.

A file table has ``file_path``, ``modified_at``, ``size_bytes`` and ``file_bytes``. It is read from a folder
or from a Parquet archive of many small files. A large file in a folder is read as several splits, one per row,
each with the header and complete records. All splits but the first store their record offset in ``records_before``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratioquant.functions.csv_text import (
    LATIN_1,
    Dialect,
    quotes_are_closed,
    split_fields,
)
from ratioquant.functions.numeric import sum_or_zero
from ratioquant.session import (
    resolve_hadoop_path,
    materialize,
    get_max_partition_bytes,
    task_count,
)
from ratioquant.sources.folders import Folder

_HEADER_PROBE_BYTES = 8192
_LINES_PER_BLOCK = 5000

# A task holds a row's bytes, decoded text and lines in memory at once, so keep rows well below the partition size.
_PIECE_BYTES = 1 << 22

# Recursive lookup disables partition discovery for subfolders named key=value.
_BINARY_FILE_SOURCE = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": True,
}


def read_folder(
    spark: SparkSession,
    location: str,
    dialect: Dialect = Dialect(),
    endings: Sequence[str] = ("",),
) -> DataFrame:
    """Read the top-level files in a folder whose suffix is in ``endings``. No other file is opened.

    Falls back to Spark's ``binaryFile`` source for storage accessible only through Hadoop. That source skips
    hidden files (names starting with a dot or underscore) and gives no modification time for empty files.
    """
    matches_suffix = F.exists(
        F.lit(list(endings)), lambda suffix: F.col("file_path").endswith(suffix)
    )
    if folder := Folder.if_reachable(spark, location):
        return read_listed_files(
            folder, folder.listing(spark).filter(matches_suffix), dialect
        )
    return _scan_binary_files(spark, location).filter(matches_suffix)


def read_listed_files(
    folder: Folder, listing_df: DataFrame, dialect: Dialect = Dialect()
) -> DataFrame:
    """Build a file table from a folder listing with ``file_path`` and ``size_bytes`` columns.

    Only file names, byte ranges, record counts and headers are shuffled. Tasks read their byte
    ranges lazily. Splits of large files are also read up front to count their records.
    """
    spark = listing_df.sparkSession
    size = F.col("size_bytes")
    split_size = _get_split_size(spark)
    total_bytes, num_large_files = listing_df.agg(
        sum_or_zero(size), F.count_if(size > split_size)
    ).first()
    num_partitions = max(
        task_count(spark), math.ceil(total_bytes / get_max_partition_bytes(spark))
    )
    content = folder.lines_between("file_path", "size_bytes", "start", "end")

    def with_text(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "file_path", "start").withColumn(
            "text", _evaluate_once(dialect.decode(content))
        )

    null_split_columns = {
        "header": F.lit(None).cast("string"),
        "records_before": F.lit(None).cast("long"),
    }
    ranges_df = listing_df.filter(size <= split_size).withColumns(
        {"start": F.lit(0).cast("long"), "end": size, **null_split_columns}
    )
    if num_large_files:
        splits_df = listing_df.filter(size > split_size).withColumn(
            "start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(split_size)))
        )
        splits_df = splits_df.withColumn(
            "end", F.least(F.col("start") + split_size, size)
        )
        if dialect.quoted_line_breaks:
            splits_df = _merge_splits_inside_quotes(with_text(splits_df))
        ranges_df = ranges_df.unionByName(
            _add_header_and_record_offset(with_text(splits_df), dialect)
        )
    header = F.encode(F.coalesce("header", F.lit("")), dialect.charset)
    repartitioned_df = materialize(
        ranges_df.repartition(num_partitions, "file_path", "start")
    )
    return repartitioned_df.select(
        *listing_df.columns,
        F.concat(header, content).alias("file_bytes"),
        "records_before",
    )


def select_first_splits(files_df: DataFrame) -> DataFrame:
    """Return one row per file by keeping only its first split."""
    return files_df.filter(_records_before(files_df).isNull())


def parse_header(dialect: Dialect) -> Column:
    """Parse a file's first record into fields. The whole file is decoded only if that record is unusually long."""
    line_end = F.instr(
        F.decode(F.substring("file_bytes", 1, _HEADER_PROBE_BYTES), LATIN_1), "\n"
    )
    first_line = dialect.decode(F.substring("file_bytes", F.lit(1), line_end))
    text = F.when((line_end > 0) & quotes_are_closed(first_line), first_line).otherwise(
        dialect.decode(F.col("file_bytes"))
    )
    return _evaluate_once(split_fields(dialect.first_record(text)))


def split_records(files_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Explode files into one row per non-empty data record, with a 1-based ``record_no``, ``line`` and ``fields``.

    ``fields`` is null for a record with an unclosed quote. Records are numbered by array position,
    which avoids a window, and parsed without a shuffle. The exception is a large archived file, which
    is a single row: its lines are repartitioned in blocks before the expensive parsing step.
    """
    spark = files_df.sparkSession
    size = F.col("size_bytes")
    passthrough_columns = [
        column
        for column in files_df.columns
        if column not in ("file_bytes", "size_bytes", "records_before")
    ]
    record_offset = F.coalesce(_records_before(files_df), F.lit(0)).alias("_earlier")
    lines = _evaluate_once(
        _extract_data_records(
            dialect.decode(F.col("file_bytes")), dialect, has_header=F.lit(True)
        )
    )

    def split_into_blocks(df: DataFrame) -> DataFrame:
        return (
            df.select(*passthrough_columns, record_offset, lines.alias("_lines"))
            .withColumn(
                "_skipped",
                F.explode(
                    F.sequence(F.lit(0), F.size("_lines"), F.lit(_LINES_PER_BLOCK))
                ),
            )
            .withColumn(
                "_lines", F.slice("_lines", F.col("_skipped") + 1, _LINES_PER_BLOCK)
            )
            .withColumn("_earlier", F.col("_earlier") + F.col("_skipped"))
        )

    is_large = size > _get_split_size(spark)
    if "records_before" in files_df.columns or files_df.filter(is_large).isEmpty():
        blocks_df = split_into_blocks(files_df)
    else:
        repartitioned_df = split_into_blocks(files_df.filter(is_large)).repartition(
            task_count(spark), "file_path", "_earlier"
        )
        blocks_df = split_into_blocks(files_df.filter(~is_large | size.isNull())).union(
            repartitioned_df
        )
    fields = F.when(quotes_are_closed(F.col("line")), split_fields(F.col("line")))
    return blocks_df.select(
        *passthrough_columns, "_earlier", F.posexplode("_lines").alias("_index", "line")
    ).select(
        *passthrough_columns,
        (F.col("_earlier") + F.col("_index") + 1).alias("record_no"),
        "line",
        _evaluate_once(fields).alias("fields"),
    )


def _evaluate_once(expr: Column) -> Column:
    """Explode a single-element array to stop Spark from inlining an expensive expression at every use."""
    return F.explode(F.array(expr))


def _get_split_size(spark: SparkSession) -> int:
    return min(get_max_partition_bytes(spark), _PIECE_BYTES)


def _records_before(files_df: DataFrame) -> Column:
    return (
        F.col("records_before")
        if "records_before" in files_df.columns
        else F.lit(None).cast("long")
    )


def _extract_data_records(text: Column, dialect: Dialect, has_header: Column) -> Column:
    return F.filter(
        dialect.records(text),
        lambda record, index: ((index > 0) | ~has_header) & (record != ""),
    )


def _scan_binary_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a folder with Spark's ``binaryFile`` source, including empty files.

    The scan skips empty files, so they are recovered from its file index. The file list stays in the JVM.
    """
    scan_df = spark.read.load(location, **_BINARY_FILE_SOURCE)
    non_empty_df = _filter_top_level_files(
        scan_df, F.col("_metadata.file_path"), location
    ).select(
        "file_path",
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.col("content").alias("file_bytes"),
    )
    file_index_df = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(scan_df._jdf.inputFiles())).alias("uri")
    )
    file_names_df = _filter_top_level_files(
        file_index_df, F.col("uri"), location
    ).select("file_path")
    empty_files_df = materialize(
        file_names_df.join(non_empty_df.select("file_path"), "file_path", "anti")
    )
    empty_file_columns = {"size_bytes": F.lit(0), "file_bytes": F.lit(b"")}
    return non_empty_df.unionByName(
        empty_files_df.withColumns(empty_file_columns), allowMissingColumns=True
    )


def _filter_top_level_files(
    files_df: DataFrame, uri: Column, location: str
) -> DataFrame:
    """Keep the files directly under ``location`` and set ``file_path`` to the file name."""
    filesystem, path = resolve_hadoop_path(files_df.sparkSession, location)
    depth = F.regexp_count(F.regexp_replace(uri, "^[^/]*(//[^/]*)?", ""), F.lit("/"))
    file_name = F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return files_df.filter(
        depth == filesystem.makeQualified(path).depth() + 1
    ).withColumn("file_path", file_name)


def _add_header_and_record_offset(splits_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Replace ``text`` with the file's ``header`` and the ``records_before`` offset, both null for the first split."""
    text = F.col("text")
    is_first = F.col("start") == 0
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_columns = {
        "header": F.when(is_first, F.concat(dialect.first_record(text), F.lit("\n"))),
        "records_before": F.size(_extract_data_records(text, dialect, is_first)),
    }
    window_columns = {
        "header": F.first("header").over(preceding_window),
        "records_before": F.sum("records_before").over(preceding_window),
    }
    return splits_df.withColumns(split_columns).drop("text").withColumns(window_columns)


def _merge_splits_inside_quotes(splits_df: DataFrame) -> DataFrame:
    """Merge each split that starts inside a quoted field into the previous split and return the byte ranges.

    Each ``text`` is scanned twice, once starting outside quotes and once inside. If both scans end in the same
    quote state, that state is independent of earlier splits; otherwise the split preserves or toggles it.
    """
    file_window = Window.partitionBy("file_path").orderBy("start")
    opens_quote = ~quotes_are_closed(F.col("text"))
    stays_open = ~quotes_are_closed(F.concat(F.lit('"'), "text"))
    quote_states_df = splits_df.withColumns(
        {"opens": opens_quote, "settles": opens_quote == stays_open}
    ).drop("text")
    base_state = F.last(
        F.when(F.col("settles"), F.col("opens") != F.col("flipped")), ignorenulls=True
    ).over(file_window)
    return (
        quote_states_df.withColumn(
            "flipped",
            F.count_if(F.col("opens") & ~F.col("settles")).over(file_window) % 2 == 1,
        )
        .withColumn(
            "ends_open", F.coalesce(base_state, F.lit(False)) != F.col("flipped")
        )
        .withColumn(
            "record_start",
            F.when(~F.lag("ends_open", 1, False).over(file_window), F.col("start")),
        )
        .withColumn("start", F.last("record_start", ignorenulls=True).over(file_window))
        .groupBy(*splits_df.drop("text", "end").columns)
        .agg(F.max("end").alias("end"))
    )
