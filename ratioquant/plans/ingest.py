"""Ingest a folder of exports, parsing valid records into typed columns and reporting invalid input."""

import logging
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.config import ExportNaming
from ratioquant.operators.groups import group_by, join_dimension
from ratioquant.schema import EXPORT_KINDS, RUN_KEYS, InputError
from ratioquant.session import run_concurrently, materialize, stage
from ratioquant.sources import exports
from ratioquant.sources.exports import EXPORT_LAYOUT, OK, FileLayout
from ratioquant.sources.files import select_first_splits
from ratioquant.sources.store import Store
from ratioquant.sources.tables import publish_table, write_table

HEADER_REPORT_COLUMNS = (
    "file_path",
    "sample",
    "kind",
    "status",
    "missing_columns",
    "other_columns",
)

logger = logging.getLogger(__name__)


def validate_headers(
    files: DataFrame, output: str, naming: ExportNaming, strict: bool = False
) -> DataFrame:
    """Validate the header of every export, then write and return the report.

    With ``strict``, raise ``InputError`` after writing, naming the first invalid export and its missing columns.
    """
    header_checks = exports.check_headers(
        exports.find_exports(select_first_splits(files), naming)
    ).select(*HEADER_REPORT_COLUMNS)
    report = publish_table(header_checks, output, "header_report")
    first_invalid = (
        report.filter(F.col("status") != OK).orderBy("file_path").first()
        if strict
        else None
    )
    if first_invalid:
        raise InputError(
            f"{first_invalid.file_path}: missing required columns: {', '.join(first_invalid.missing_columns)}"
        )
    return report


class ExportFolder:
    """Reader for the exports in a file table. Properties are computed lazily and cached.

    ``kinds`` limits which records are read; file and sample validation always covers both kinds.
    Each file is parsed map-side using its own header. Values that depend on other files, such as
    the replicate number, are joined to the records later, after filtering has reduced the row count.
    """

    def __init__(
        self,
        files: DataFrame,
        naming: ExportNaming,
        kinds: tuple[str, ...] = EXPORT_KINDS,
        layout: FileLayout = EXPORT_LAYOUT,
    ) -> None:
        self._checked = exports.check_headers(
            exports.find_exports(files, naming), layout
        )
        self._naming = naming
        self._kinds = kinds
        self._layout = layout

    @cached_property
    def manifest(self) -> DataFrame:
        """One row per export with its replicate, header, status and its sample's valid file count per kind."""
        header_checks = materialize(
            select_first_splits(self._checked).select(*HEADER_REPORT_COLUMNS, "header")
        )
        sample_groups = group_by(header_checks, "sample")
        valid_file_counts = {
            f"{kind}_files": F.count_if(
                (F.col("kind") == kind) & (F.col("status") == OK)
            )
            for kind in EXPORT_KINDS
        }
        with_counts = sample_groups.attach(
            exports.assign_replicate_numbers(header_checks, sample_groups),
            **valid_file_counts,
        )
        return materialize(
            with_counts.withColumn("has_both_kinds", F.least(*valid_file_counts) > 0)
        )

    @cached_property
    def extra_headers(self) -> DataFrame:
        """The extra column headers found in each sample's files."""
        return materialize(exports.extra_headers(self.manifest, self._layout))

    @cached_property
    def records(self) -> DataFrame:
        """All records of valid exports, partitioned so that reads of valid or bad records skip the others."""
        return stage(self.parse(), "kind", "reason")

    def parse(self) -> DataFrame:
        """Build the lazy query that ``records`` stages."""
        should_parse = (F.col("status") == OK) & F.col("kind").isin(*self._kinds)
        return exports.parse_records(
            self._checked.filter(should_parse), ["sample"], self._layout
        )

    def sound_records(
        self, kind: str, complete_samples_only: bool = False
    ) -> DataFrame:
        files = self.manifest.filter(
            (F.col("kind") == kind)
            & (F.col("has_both_kinds") | (not complete_samples_only))
        )
        records = exports.sound_records(self.records, kind, self._layout)
        with_replicate = join_dimension(
            records, files.select("file_path", "replicate"), ["file_path"], "inner"
        )
        return with_replicate.select(
            *dict.fromkeys(["file_path", "record_no", *RUN_KEYS, *records.columns])
        )

    def hits(self) -> tuple[DataFrame, DataFrame]:
        """Return the peptide hits and fragment hits of samples that have a valid export of each kind."""
        records_per_kind = (
            self.sound_records(kind, complete_samples_only=True)
            for kind in EXPORT_KINDS
        )
        return tuple(
            records.drop("file_path").withColumnRenamed("record_no", "source_row")
            for records in records_per_kind
        )

    def problems(self) -> dict[str, DataFrame]:
        """Return the rejected input: invalid files, bad records and samples that are missing an export kind."""
        incomplete_samples = self.manifest.filter(~F.col("has_both_kinds"))
        return {
            "unusable_files": self.manifest.filter(F.col("status") != OK).select(
                *HEADER_REPORT_COLUMNS
            ),
            "bad_records": exports.bad_records(self.records),
            "incomplete_samples": incomplete_samples.select(
                "sample", "peptide_files", "fragment_files"
            ).distinct(),
        }

    def write_problems(self, folder: str) -> None:
        """Write the problem reports under ``folder/problems`` and log a warning for each non-empty one."""
        if self.manifest.isEmpty():
            logger.warning(
                "no file is named like an export; check the prefix and suffixes: %s",
                self._naming,
            )

        def write_report(name: str, df: DataFrame) -> None:
            path = f"{folder}/problems/{name}"
            row_count = write_table(df, path).count()
            if row_count:
                logger.warning(
                    "%s: %d, listed in %s", name.replace("_", " "), row_count, path
                )

        run_concurrently(
            self._checked.sparkSession,
            [partial(write_report, *problem) for problem in self.problems().items()],
        )


def load_exports(
    files: DataFrame, output: str, naming: ExportNaming, kind: str
) -> DataFrame:
    """Return the valid records of one export kind and write the problem reports to ``output``."""
    export_folder = ExportFolder(files, naming, (kind,))
    with Store(files.sparkSession, output).commit() as folder:
        export_folder.write_problems(folder)
    return export_folder.sound_records(kind)


def quarantine_records(
    files: DataFrame, output: str, naming: ExportNaming
) -> DataFrame:
    """Write and return the malformed records of exports that have a valid header."""
    valid_files = exports.check_headers(exports.find_exports(files, naming)).filter(
        F.col("status") == OK
    )
    return publish_table(
        exports.bad_records(exports.parse_records(valid_files, ())),
        output,
        "quarantine",
    )
