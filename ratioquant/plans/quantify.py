"""Quantification jobs for each type of input: merged data, loaded hits or raw export files.

Each job publishes its reports to ``output`` in a single commit, replacing those of earlier runs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ratioquant.config import ExportNaming, FenceRule, HitRules
from ratioquant.plans.ingest import ExportFolder
from ratioquant.plans.preprocess import preprocess
from ratioquant.plans.reports import ALL_REPORTS, Reports
from ratioquant.session import run_concurrently
from ratioquant.sources.merged import FLAT_LAYOUT, FLAT_NAMING
from ratioquant.sources.store import Store


def filter_merged(
    peptides: DataFrame,
    pairs: DataFrame,
    output: str,
    rule: FenceRule = FenceRule(),
    file_format: str = "csv",
    names: Sequence[str] = ALL_REPORTS,
    extra_headers: DataFrame | None = None,
) -> Reports:
    """Run the filtering step: remove each protein's outlier ratios and write the reports listed in ``names``."""
    reports = Reports(peptides, pairs, rule, extra_headers)
    with Store(peptides.sparkSession, output).commit() as folder:
        reports.write(folder, names, file_format)
    return reports


def filter_merged_files(
    files: DataFrame,
    output: str,
    rule: FenceRule = FenceRule(),
    file_format: str = "csv",
) -> Reports:
    """Run the filtering step on flat CSV files of merged samples delivered by labs, and report rejected input."""
    export_folder = ExportFolder(files, FLAT_NAMING, layout=FLAT_LAYOUT)
    peptides, pairs = (records.drop("replicate") for records in export_folder.hits())
    return _publish_reports(
        export_folder,
        Reports(peptides, pairs, rule, export_folder.extra_headers),
        output,
        file_format,
    )


def quantify_loaded_hits(
    peptide_hits: DataFrame,
    fragment_hits: DataFrame,
    output: str,
    rules: HitRules = HitRules(),
    rule: FenceRule = FenceRule(),
    file_format: str = "csv",
) -> Reports:
    """Run preprocessing and filtering on tables of hits."""
    return filter_merged(
        *preprocess(peptide_hits, fragment_hits, rules), output, rule, file_format
    )


def quantify_exports(
    files: DataFrame,
    output: str,
    naming: ExportNaming = ExportNaming(),
    rules: HitRules = HitRules(),
    rule: FenceRule = FenceRule(),
    file_format: str = "csv",
) -> Reports:
    """Run preprocessing and filtering on export files, and report rejected files, records and samples."""
    export_folder = ExportFolder(files, naming)
    reports = Reports(
        *preprocess(*export_folder.hits(), rules), rule, export_folder.extra_headers
    )
    return _publish_reports(export_folder, reports, output, file_format)


def _publish_reports(
    export_folder: ExportFolder, reports: Reports, output: str, file_format: str
) -> Reports:
    spark = export_folder.manifest.sparkSession
    with Store(spark, output).commit() as folder:
        write_reports = partial(reports.write, folder, file_format=file_format)
        run_concurrently(
            spark, [write_reports, partial(export_folder.write_problems, folder)]
        )
    return reports
