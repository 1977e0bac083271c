"""Quality filters and light/heavy channel labelling for search hits.

String comparisons are exact. Nulls pass exclusion checks (b ions, decoys) and fail inclusion
checks (no neutral loss, mass error within tolerance).
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.config import HitRules
from ratioquant.functions.numeric import is_true, is_finite
from ratioquant.schema import (
    FRAGMENT,
    PEPTIDE,
    REQUIRED_COLUMNS,
    RUN_KEYS,
    require_columns,
)

HEAVY, LIGHT = "Heavy", "Light"

# Values used in exports for the decoy database, the unlabelled ion series and no neutral loss.
DECOY_DATABASE = "Reverse"
UNLABELLED_SERIES = "b"
NO_LOSS = "None"

HIT_ID_COLUMNS = ("source_row", *RUN_KEYS)


def is_decoy() -> Column:
    return F.col("db_type").eqNullSafe(DECOY_DATABASE)


def is_heavy(rules: HitRules = HitRules()) -> Column:
    return is_true(F.col("modification").contains(rules.heavy_marker))


def within_tolerance(error: Column, limit: float) -> Column:
    """Check ``abs(error) < limit``, written as two comparisons to allow predicate pushdown."""
    return (error > -limit) & (error < limit)


def peptide_checks(rules: HitRules = HitRules()) -> dict[str, Column]:
    """Return the conditions a peptide hit must pass, in evaluation order and keyed by rejection reason."""
    return {
        "decoy": ~is_decoy(),
        "precursor_error": within_tolerance(
            F.col("precursor_ppm"), rules.precursor_ppm_limit
        ),
        "no_ratio": is_finite("ratio"),
    }


def fragment_checks(rules: HitRules = HitRules()) -> dict[str, Column]:
    """Return the conditions a fragment hit must pass, in evaluation order and keyed by rejection reason."""
    return {
        "b_ion": ~F.col("fragment_type").eqNullSafe(UNLABELLED_SERIES),
        "decoy": ~is_decoy(),
        "neutral_loss": F.col("loss_type") == NO_LOSS,
        "product_error": within_tolerance(
            F.col("product_ppm"), rules.product_ppm_limit
        ),
        "precursor_error": within_tolerance(
            F.col("precursor_ppm"), rules.precursor_ppm_limit
        ),
    }


def passes_all(checks: dict[str, Column]) -> Column:
    return reduce(operator.and_, checks.values())


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that a hit fails, or null if it passes all of them."""
    return F.coalesce(
        *(F.when(~is_true(condition), reason) for reason, condition in checks.items())
    )


def drop_decoys(hits: DataFrame) -> DataFrame:
    return hits.filter(~is_decoy())


def label_channels(hits: DataFrame, rules: HitRules = HitRules()) -> DataFrame:
    """Add the ``channel`` column. Hits without a modification are labelled light."""
    return hits.withColumn("channel", F.when(is_heavy(rules), HEAVY).otherwise(LIGHT))


def project_fragments(hits: DataFrame) -> DataFrame:
    """Select the hit ID columns and the 14 export columns that are retained through pairing."""
    columns = (*HIT_ID_COLUMNS, *REQUIRED_COLUMNS[FRAGMENT])
    require_columns(hits, columns, "fragment hits")
    return hits.select(*columns)


def clean_peptides(hits: DataFrame, rules: HitRules = HitRules()) -> DataFrame:
    """Return the peptide hits that have a usable precursor ratio, keeping all columns."""
    require_columns(hits, (*HIT_ID_COLUMNS, *REQUIRED_COLUMNS[PEPTIDE]), "peptide hits")
    return hits.filter(passes_all(peptide_checks(rules)))


def clean_fragments(hits: DataFrame, rules: HitRules = HitRules()) -> DataFrame:
    """Return the fragment hits that are valid for pairing, each labelled with its channel."""
    return label_channels(
        project_fragments(hits).filter(passes_all(fragment_checks(rules))), rules
    )
