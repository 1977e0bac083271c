"""CSV I/O for merged samples, the format passed from preprocessing to filtering and exchanged between labs."""

from pyspark.sql import DataFrame, SparkSession

from ratioquant.config import ExportNaming
from ratioquant.functions.csv_text import Dialect
from ratioquant.operators.observations import stack_replicates
from ratioquant.schema import ANNOTATION_COLUMNS, FRAGMENT, PEPTIDE
from ratioquant.sources.exports import FileLayout
from ratioquant.sources.sample_files import (
    file_line,
    read_by_sample,
    read_extra_headers,
    write_prepartitioned,
)

# File name suffixes for the flat layout that labs deliver, with both files of a merged sample in one folder.
FLAT_SUFFIXES = {
    PEPTIDE: "_peptideMergedAndPreprocessed.csv",
    FRAGMENT: "_fragmentMergedAndPreprocessed.csv",
}
FLAT_NAMING = ExportNaming(
    "", "(.+)", FLAT_SUFFIXES[PEPTIDE], FLAT_SUFFIXES[FRAGMENT], expected_replicates=1
)

# Records with a non-numeric ratio are not rejected: reports include them alongside the raw text.
FLAT_LAYOUT = FileLayout(
    dialect=Dialect(charset="UTF-8", quoted_line_breaks=True),
    required={
        PEPTIDE: ("protein_entry", *ANNOTATION_COLUMNS, "ratio"),
        FRAGMENT: ("protein_entry", "pair_ratio"),
    },
    optional={PEPTIDE: ("peptide_mhp",), FRAGMENT: ("fragment_str",)},
    open_kinds=(PEPTIDE, FRAGMENT),
    rejects_bad_numbers=False,
    also_as_text=("pair_ratio",),
)


def write_merged(
    df: DataFrame, folder: str, kind: str, extra_headers: DataFrame | None = None
) -> None:
    """Write ``folder/kind=<kind>/sample=<name>`` in source order, with a leading zero-based ``row_index``."""
    stacked_df = stack_replicates(df, extra_headers, file_line=file_line())
    write_prepartitioned(
        stacked_df, f"{folder}/kind={kind}", ["row_index"], extra_headers=extra_headers
    )


def read_merged(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the output of ``write_merged``. ``kind`` and ``sample`` are partition columns taken from the path."""
    return read_by_sample(spark, f"{folder}/kind={kind}", parent_key="kind")


def read_merged_headers(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the extra column headers of each sample's merged peptides, or None if they did not come from files."""
    return read_extra_headers(spark, f"{folder}/kind={PEPTIDE}")
