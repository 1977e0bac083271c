"""Write one CSV file per sample and report to a flat folder, named ``<sample>_<report>.csv``."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.session import run_concurrently, materialize
from ratioquant.sources.folders import Folder
from ratioquant.sources.sheets import Sheet


def write_flat_files(
    sheets: Mapping[str, Sheet], samples_df: DataFrame, folder: Folder
) -> DataFrame:
    """Write each sheet for each sample and return ``sample``, ``report``, ``file_path`` and ``size_bytes``.

    An unsplit sample is written by a single task. For a sample marked ``is_split``, each task
    serializes its rows to a part file, and the parts are then concatenated as raw bytes.
    A sample with no rows gets a header-only file, based on its ``extra_headers``.
    """

    def build_file_name(report: str) -> Column:
        return F.concat("sample", F.lit(f"_{report}.csv"))

    def build_file_spec(report: str) -> Column:
        header = sheets[report].header.alias("header")
        return F.struct(
            F.lit(report).alias("report"),
            build_file_name(report).alias("file_path"),
            header,
        )

    def write_report(report: str, staging_dir: str) -> DataFrame:
        part_path = F.concat_ws(
            "/",
            F.lit(staging_dir),
            build_file_name(report),
            F.lpad(F.spark_partition_id(), 10, "0"),
        )
        return sheets[report].write(
            folder,
            F.when(F.col("is_split"), part_path).otherwise(build_file_name(report)),
        )

    expected_df = samples_df.select(
        "sample", F.inline(F.array(*map(build_file_spec, sheets)))
    )
    with folder.workspace() as staging_dir:
        write_actions = [
            partial(write_report, report, staging_dir) for report in sheets
        ]
        written_df = reduce(
            DataFrame.union, run_concurrently(samples_df.sparkSession, write_actions)
        )
        is_part = F.col("file_path").contains("/")
        parts_by_file = written_df.filter(is_part).groupBy(
            F.split("file_path", "/")[1].alias("file_path")
        )
        parts_df = parts_by_file.agg(
            F.sort_array(F.collect_list("file_path")).alias("parts")
        )
        unsplit_df = written_df.filter(~is_part)
        assembled_df = folder.assemble(
            expected_df.join(unsplit_df, "file_path", "anti").join(
                parts_df, "file_path", "left"
            )
        )
    return materialize(
        expected_df.drop("header").join(unsplit_df.union(assembled_df), "file_path")
    )
