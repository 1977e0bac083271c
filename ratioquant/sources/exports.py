"""Discovery, validation and parsing of peptide and fragment exports.

Exports are Latin-1 CSV files, one per sample, replicate and kind, each with its own header.
Pass a ``FileLayout`` to read other peptide and fragment file formats with the same functions.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.config import ExportNaming
from ratioquant.functions.csv_text import Dialect, is_number_or_null, text_or_null
from ratioquant.functions.numeric import sum_or_zero
from ratioquant.operators.groups import Groups, group_by
from ratioquant.operators.measures import running_count
from ratioquant.schema import (
    CSV_HEADERS,
    FRAGMENT,
    EXPORT_KINDS,
    NUMERIC_COLUMNS,
    OPTIONAL_COLUMNS,
    PEPTIDE,
    REQUIRED_COLUMNS,
)
from ratioquant.sources.files import select_first_splits, parse_header, split_records

OK = "ok"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"


@dataclass(frozen=True)
class FileLayout:
    """Schema of each file kind. Kinds in ``open_kinds`` keep all additional columns in the ``extras`` map."""

    dialect: Dialect
    required: Mapping[str, Sequence[str]]
    optional: Mapping[str, Sequence[str]]
    open_kinds: Sequence[str]
    rejects_bad_numbers: bool = True
    also_as_text: Sequence[str] = ()

    @property
    def known(self) -> dict[str, tuple[str, ...]]:
        return {
            kind: (*self.required[kind], *self.optional[kind]) for kind in EXPORT_KINDS
        }

    @property
    def columns(self) -> list[str]:
        return list(
            dict.fromkeys(column for known in self.known.values() for column in known)
        )

    def further_headers(self) -> Column:
        """Return the distinct names in ``header`` whose values are stored in ``extras``."""
        typed_columns = {
            kind: [name for name in known if name not in self.also_as_text]
            for kind, known in self.known.items()
        }
        return F.when(
            F.col("kind").isin(*self.open_kinds),
            F.array_except("header", _headers_for_kind(typed_columns)),
        )


EXPORT_LAYOUT = FileLayout(
    Dialect(), REQUIRED_COLUMNS, OPTIONAL_COLUMNS, open_kinds=(PEPTIDE,)
)
KNOWN_COLUMNS = EXPORT_LAYOUT.known


def parse_file_names(files_df: DataFrame, naming: ExportNaming) -> DataFrame:
    """Parse ``sample``, ``kind`` and ``injection`` from the file name. All are null for non-export files."""
    suffixes = {PEPTIDE: naming.peptide_suffix, FRAGMENT: naming.fragment_suffix}
    path = F.col("file_path")

    def parse_name(kind: str) -> Column:
        # The trailing empty group supplies an empty injection if the sample pattern does not capture one.
        pattern = rf"(?s)\A{re.escape(naming.prefix)}(?:{naming.sample_pattern}){re.escape(suffixes[kind])}()\z"
        sample, injection = (F.regexp_extract(path, pattern, group) for group in (1, 2))
        parsed_name = F.struct(
            sample.alias("sample"),
            F.lit(kind).alias("kind"),
            injection.alias("injection"),
        )
        return F.when(
            path.endswith(suffixes[kind]) & ~path.contains("/") & (sample != ""),
            parsed_name,
        )

    longest_suffix_first = sorted(EXPORT_KINDS, key=lambda kind: -len(suffixes[kind]))
    return files_df.withColumn(
        "_name", F.coalesce(*map(parse_name, longest_suffix_first))
    ).select(*files_df.columns, "_name.*")


def find_exports(files_df: DataFrame, naming: ExportNaming) -> DataFrame:
    """Return the files that match the export naming convention."""
    return parse_file_names(files_df, naming).filter(F.col("kind").isNotNull())


def assign_replicate_numbers(
    exports: DataFrame, samples: Groups | None = None
) -> DataFrame:
    """Add ``replicate``, the export's row number within its sample and kind, ordered by file name."""
    exports = select_first_splits(exports)
    samples = samples or group_by(exports, "sample")
    return samples.refine(exports, "kind").running(
        exports, ["file_path"], replicate=running_count()
    )


def build_export_inventory(exports: DataFrame, expected_replicates: int) -> DataFrame:
    """Summarize each sample's export counts by kind, unmatched files, total size and completeness status."""
    peptide_files = F.col("peptide_files")
    fragment_files = F.col("fragment_files")
    min_files = F.least(peptide_files, fragment_files)
    max_files = F.greatest(peptide_files, fragment_files)
    status = (
        F.when(peptide_files == 0, "no_peptide")
        .when(fragment_files == 0, "no_fragment")
        .when(min_files < expected_replicates, "short")
        .when(max_files > expected_replicates, "extra")
        .otherwise("complete")
    )
    injections_df = (
        select_first_splits(exports)
        .groupBy("sample", "injection")
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}_files")
                for kind in EXPORT_KINDS
            ),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )
    samples_df = injections_df.groupBy("sample").agg(
        F.sum(peptide_files).alias("peptide_files"),
        F.sum(fragment_files).alias("fragment_files"),
        sum_or_zero(max_files, where=min_files == 0).alias("unmatched_files"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    return samples_df.withColumn("status", status)


def _headers_for_kind(columns: Mapping[str, Sequence[str]]) -> Column:
    peptide_headers, fragment_headers = (
        F.lit([CSV_HEADERS[column] for column in columns[kind]])
        for kind in EXPORT_KINDS
    )
    return F.when(F.col("kind") == PEPTIDE, peptide_headers).otherwise(fragment_headers)


def check_headers(exports: DataFrame, layout: FileLayout = EXPORT_LAYOUT) -> DataFrame:
    """Validate file headers, adding ``header``, ``missing_columns``, ``other_columns`` and ``status``."""
    required_headers = _headers_for_kind(layout.required)
    status = (
        F.when(F.length("file_bytes") == 0, EMPTY)
        .when(F.size("missing_columns") > 0, MISSING_COLUMNS)
        .otherwise(OK)
    )
    return (
        exports.withColumn("header", parse_header(layout.dialect))
        .withColumn(
            "missing_columns", F.sort_array(F.array_except(required_headers, "header"))
        )
        .withColumn(
            "other_columns",
            F.sort_array(
                F.array_remove(F.array_except("header", required_headers), "")
            ),
        )
        .withColumn("status", status)
    )


def parse_records(
    exports: DataFrame, carried: Sequence[str], layout: FileLayout = EXPORT_LAYOUT
) -> DataFrame:
    """Parse, cast and validate the records of valid peptide and fragment exports.

    ``exports`` is a file table with ``kind``, ``header`` and the pass-through columns in ``carried``.
    Malformed records have ``reason`` and ``raw_text`` set. Column indices are resolved once per file.
    """
    header = F.col("header")

    def get_header_index(name: Column | str) -> Column:
        return (F.array_position(header, name) - 1).cast("int")

    def get_column_index(column: str) -> Column:
        kinds = [kind for kind in EXPORT_KINDS if column in layout.known[kind]]
        return F.when(F.col("kind").isin(kinds), get_header_index(CSV_HEADERS[column]))

    extra_names = layout.further_headers()
    input_columns = (
        "file_path",
        "size_bytes",
        "file_bytes",
        "records_before",
        "kind",
        *carried,
    )
    indexed_df = exports.select(
        *(name for name in exports.columns if name in input_columns),
        F.size(header).alias("_width"),
        F.array(*map(get_column_index, layout.columns)).alias("_places"),
        F.map_from_arrays(
            extra_names, F.transform(extra_names, get_header_index)
        ).alias("_extra_places"),
    )

    fields = {
        column: F.get("fields", F.col("_places")[index])
        for index, column in enumerate(layout.columns)
    }
    numeric_checks = {
        column: is_number_or_null(field)
        for column, field in fields.items()
        if column in NUMERIC_COLUMNS
    }
    reason = F.when(
        F.col("fields").isNull() | (F.size("fields") != F.col("_width")), "field_count"
    )
    if layout.rejects_bad_numbers:
        reason = reason.when(
            ~reduce(operator.and_, numeric_checks.values()), "bad_number"
        )
    else:
        fields |= {
            column: F.when(is_valid, fields[column])
            for column, is_valid in numeric_checks.items()
        }
    extras = F.transform_values(
        "_extra_places", lambda _, index: text_or_null(F.get("fields", index))
    )
    return (
        split_records(indexed_df, layout.dialect)
        .withColumn("reason", reason)
        .select(
            "file_path",
            "record_no",
            "kind",
            *carried,
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("raw_text"),
            *(
                _cast_field(column, field).alias(column)
                for column, field in fields.items()
            ),
            F.map_filter(extras, lambda _, value: value.isNotNull()).alias("extras"),
        )
    )


def _cast_field(column: str, field: Column) -> Column:
    return (
        text_or_null(field).try_cast("double")
        if column in NUMERIC_COLUMNS
        else text_or_null(field)
    )


def bad_records(records_df: DataFrame) -> DataFrame:
    """Return malformed records with their file path, record number, rejection reason and raw text."""
    return records_df.filter(F.col("reason").isNotNull()).select(
        "file_path", "record_no", "reason", "raw_text"
    )


def sound_records(
    records_df: DataFrame, kind: str, layout: FileLayout = EXPORT_LAYOUT
) -> DataFrame:
    """Return the valid records of one kind, projected to that kind's columns."""
    parsed_columns = {"kind", "reason", "raw_text", "extras", *layout.columns}
    id_columns = [
        column for column in records_df.columns if column not in parsed_columns
    ]
    extra_columns = ["extras"] if kind in layout.open_kinds else []
    valid_df = records_df.filter((F.col("kind") == kind) & F.col("reason").isNull())
    return valid_df.select(*id_columns, *layout.known[kind], *extra_columns)


def flatten_extras(peptides: DataFrame) -> DataFrame:
    """Replace the ``extras`` map with ``extra_fields``, a sorted array of ``header=value`` strings."""
    entries = F.transform(
        F.map_entries("extras"),
        lambda entry: F.concat(entry["key"], F.lit("="), entry["value"]),
    )
    return peptides.withColumn("extra_fields", F.sort_array(entries)).drop("extras")


def extra_headers(
    checked_df: DataFrame, layout: FileLayout = EXPORT_LAYOUT
) -> DataFrame:
    """Collect each sample's ``extra_headers``: the non-empty extra column names in its valid files, in header order."""
    exploded_headers = F.posexplode(F.array_remove(layout.further_headers(), "")).alias(
        "place", "name"
    )
    headers_df = checked_df.filter(F.col("status") == OK).select(
        "sample", "kind", exploded_headers
    )
    first_seen = F.min(F.struct(F.col("kind") != PEPTIDE, "place")).alias("first_seen")
    ordered_names = F.sort_array(F.collect_list(F.struct("first_seen", "name")))["name"]
    return (
        headers_df.groupBy("sample", "name")
        .agg(first_seen)
        .groupBy("sample")
        .agg(ordered_names.alias("extra_headers"))
    )
