"""Column names of the data model and their CSV headers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

PEPTIDE, FRAGMENT = "peptide", "fragment"
EXPORT_KINDS = (PEPTIDE, FRAGMENT)

RUN_KEYS = ("sample", "replicate")
PROTEIN_GROUP_KEYS = ("sample", "protein_entry")
ION_KEYS = (
    "sample",
    "replicate",
    "protein_entry",
    "peptide_seq",
    "fragment_str",
    "fragment_seq",
)
ANNOTATION_COLUMNS = ("protein_accession", "protein_description")
SUMMARY_COLUMNS = ("median", "mean", "std", "cv", "num_obs")
STATISTIC_COLUMNS = (*SUMMARY_COLUMNS, "q1", "q3", "iqr", "lower", "upper")

# Maps each column to its header in the search software's exports.
EXPORT_HEADERS = {
    "protein_entry": "protein.Entry",
    "protein_accession": "protein.Accession",
    "protein_description": "protein.Description",
    "db_type": "protein.dataBaseType",
    "match_type": "peptide.matchType",
    "modification": "peptide.modification",
    "peptide_seq": "peptide.seq",
    "peptide_mhp": "peptide.mhp",
    "score": "peptide.score",
    "charge": "precursor.z",
    "ratio": "precursor.pairLtoHRatio",
    "fragment_type": "fragment.fragmentType",
    "fragment_index": "fragment.fragInd",
    "loss_type": "Neutral.LossType",
    "fragment_str": "fragment.str",
    "fragment_seq": "fragment.seq",
    "fragment_site": "fragment.fragSite",
    "intensity": "product.inten",
    "product_ppm": "fragmentProduct.deltaMhpPPM",
    "precursor_ppm": "peptidePrecursor.deltaMhpPPM",
}

# Maps each derived column to its header in merged files and reports.
DERIVED_HEADERS = {
    "channel": "SILAC",
    "pair_ratio": "L/H Ratios",
    "match_ok": "matchType Match?",
    "obs_id": "ID #",
    "obs_type": "Type",
    "passed": "overall quartile test?",
}

# Maps column suffixes to header suffixes for the heavy and light sides of a fragment pair.
SIDE_SUFFIXES = {"_heavy": "_x", "_light": "_y"}

CSV_HEADERS = {
    column + column_suffix: header + header_suffix
    for column, header in (EXPORT_HEADERS | DERIVED_HEADERS).items()
    for column_suffix, header_suffix in {"": "", **SIDE_SUFFIXES}.items()
}

REQUIRED_COLUMNS = {
    PEPTIDE: (
        "protein_entry",
        *ANNOTATION_COLUMNS,
        "db_type",
        "precursor_ppm",
        "ratio",
    ),
    FRAGMENT: (
        "protein_entry",
        "db_type",
        "match_type",
        "modification",
        "peptide_seq",
        "fragment_type",
        "fragment_index",
        "loss_type",
        "fragment_str",
        "fragment_seq",
        "fragment_site",
        "intensity",
        "product_ppm",
        "precursor_ppm",
    ),
}
OPTIONAL_COLUMNS = {PEPTIDE: ("peptide_mhp", "peptide_seq"), FRAGMENT: ()}
NUMERIC_COLUMNS = frozenset(
    {"precursor_ppm", "ratio", "intensity", "product_ppm", "pair_ratio"}
)


class InputError(ValueError):
    """Raised for invalid input. The message identifies the table, file or column."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise an ``InputError`` listing any ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise InputError(
            f"{table_name}: missing required columns: {', '.join(missing)}"
        )
