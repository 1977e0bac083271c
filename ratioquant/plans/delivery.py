"""Deliver results to a lab as six CSV files per sample in a single folder, plus a delivery manifest."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.config import ExportNaming, FenceRule, HitRules
from ratioquant.functions.csv_text import text_or_null
from ratioquant.operators.observations import is_fragment, source_order_columns
from ratioquant.plans.ingest import ExportFolder
from ratioquant.plans.preprocess import preprocess
from ratioquant.plans.reports import Reports
from ratioquant.schema import ANNOTATION_COLUMNS, STATISTIC_COLUMNS, SUMMARY_COLUMNS
from ratioquant.session import run_concurrently
from ratioquant.sources.files import parse_header, read_listed_files, split_records
from ratioquant.sources.flat_files import write_flat_files
from ratioquant.sources.folders import Folder
from ratioquant.sources.merged import FLAT_LAYOUT
from ratioquant.sources.sheets import Sheet, get_export_headers
from ratioquant.sources.store import Store
from ratioquant.sources.tables import write_table

# Maps each delivered report name to the column that is summed for its control total.
DELIVERY_RATIO_COLUMNS = {
    "peptideMergedAndPreprocessed": "ratio",
    "fragmentMergedAndPreprocessed": "pair_ratio",
    "unfiltered": "ratio",
    "filtered": "ratio",
    "unfiltered_protein": "median",
    "filtered_protein": "median",
}

# Subfolder that stores each run's manifest (the ``files`` table) and input problem reports.
DELIVERY_LOG_DIR = "_deliveries"


def deliver_exports(
    files: DataFrame,
    output: str,
    naming: ExportNaming = ExportNaming(),
    rules: HitRules = HitRules(),
    rule: FenceRule = FenceRule(),
) -> DataFrame:
    """Preprocess and filter export files, write ``<sample>_<report>.csv`` to ``output``, and return the manifest.

    Every sample with a valid export of each kind gets all six reports, even if they are empty.
    The two merged files can be used as input to a standalone run of the filtering step.

    A rerun overwrites each file atomically and deletes nothing, so files of samples that are no
    longer in the input remain. The latest manifest lists the current files.
    """
    spark = files.sparkSession
    folder = Folder.at(spark, output)
    export_folder = ExportFolder(files, naming)
    peptides, pairs = preprocess(*export_folder.hits(), rules)
    sheets = _build_report_sheets(
        Reports(peptides, pairs, rule, export_folder.extra_headers),
        _data_columns(peptides),
        _data_columns(pairs),
    )
    complete_samples = (
        export_folder.manifest.filter("has_both_kinds").select("sample").distinct()
    )
    written_files = write_flat_files(
        sheets,
        complete_samples.join(export_folder.extra_headers, "sample", "left"),
        folder,
    )
    with Store(spark, f"{output}/{DELIVERY_LOG_DIR}").commit() as log_dir:
        write_manifest = partial(
            write_table, verify_delivery(folder, written_files), f"{log_dir}/files"
        )
        return run_concurrently(
            spark, [write_manifest, partial(export_folder.write_problems, log_dir)]
        )[0]


def verify_delivery(folder: Folder, delivered_files: DataFrame) -> DataFrame:
    """Read the delivered files back and compute control totals that recipients can use to check completeness.

    For each file, returns the number of ``records`` and distinct ``proteins``, the protein entries of the
    first and last records, and the sum of the ratios (or of the medians, for protein reports).
    """

    def column_index(header: Column | str) -> Column:
        return (F.array_position("header", header) - 1).cast("int")

    headers = get_export_headers("protein_entry", *DELIVERY_RATIO_COLUMNS.values())
    ratio_header = F.coalesce(
        *(
            F.when(F.col("report") == name, headers[column])
            for name, column in DELIVERY_RATIO_COLUMNS.items()
        )
    )
    files = (
        read_listed_files(folder, delivered_files, FLAT_LAYOUT.dialect)
        .withColumn("header", parse_header(FLAT_LAYOUT.dialect))
        .withColumns(
            {
                "entry_at": column_index(headers["protein_entry"]),
                "ratio_at": column_index(ratio_header),
            }
        )
    )
    entry, ratio = (
        text_or_null(F.get("fields", F.col(index_col)))
        for index_col in ("entry_at", "ratio_at")
    )
    records = split_records(files.drop("header"), FLAT_LAYOUT.dialect)
    control_totals = records.groupBy("file_path").agg(
        F.count("*").alias("records"),
        F.count_distinct(entry).alias("proteins"),
        F.min_by(entry, "record_no").alias("first_entry"),
        F.max_by(entry, "record_no").alias("last_entry"),
        F.sum(ratio.try_cast("double")).alias("ratio_sum"),
    )
    manifest = delivered_files.select("file_path", "sample", "report").join(
        control_totals, "file_path", "left"
    )
    return manifest.fillna(0).withColumnRenamed("file_path", "file_name")


def _data_columns(merged: DataFrame) -> list[str]:
    """Return the export and derived column names, excluding ``sample``, ``extras`` and the source order columns."""
    return merged.drop("sample", "extras", *source_order_columns(merged)).columns


def _build_report_sheets(
    reports: Reports, peptide_columns: list[str], pair_columns: list[str]
) -> dict[str, Sheet]:
    """Build all six report sheets. The merged files reuse the scored rows, which are already partitioned by sample."""

    def get_sorted_report(report: str) -> DataFrame:
        return reports.arranged(report).sortWithinPartitions(
            "sample", "report_position"
        )

    derived_columns = {
        "pair_ratio": F.when(is_fragment(), F.col("ratio")),
        "row_index": F.substring_index("obs_id", "_", -1),
    }
    scored, inliers = (
        get_sorted_report(report).withColumns(derived_columns)
        for report in ("scored", "survivors")
    )
    index_header = {"row_index": ""}
    observation_headers = get_export_headers(
        *peptide_columns,
        *pair_columns,
        "obs_id",
        "obs_type",
        *STATISTIC_COLUMNS,
        "passed",
    )
    protein_headers = get_export_headers(
        *ANNOTATION_COLUMNS, "protein_entry", *SUMMARY_COLUMNS
    )
    return {
        "peptideMergedAndPreprocessed": Sheet(
            scored.filter(~is_fragment()),
            index_header | get_export_headers(*peptide_columns),
            has_extras=True,
        ),
        "fragmentMergedAndPreprocessed": Sheet(
            scored.filter(is_fragment()),
            index_header | get_export_headers(*pair_columns),
        ),
        "unfiltered": Sheet(scored, observation_headers, has_extras=True),
        "filtered": Sheet(inliers, observation_headers, has_extras=True),
        "unfiltered_protein": Sheet(
            get_sorted_report("proteins_unfiltered"), protein_headers
        ),
        "filtered_protein": Sheet(
            get_sorted_report("proteins_filtered"), protein_headers
        ),
    }
