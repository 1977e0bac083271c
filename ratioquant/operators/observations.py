"""Union peptide ratios and fragment pair ratios into a single observations table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.functions.numeric import indicator, finite_or_null, is_finite
from ratioquant.operators.groups import Groups, add_row_numbers, group_by
from ratioquant.operators.measures import RunningAggregate, running_count, running_sum
from ratioquant.schema import PROTEIN_GROUP_KEYS, require_columns

PRECURSOR, PRODUCT = "P", "F"

# Sort keys for the rows of a sample, most significant first. Merged inputs have only a source row;
# hits also have a replicate, and a pair has the source rows of its two hits.
_SOURCE_ORDER_COLUMNS = (
    "replicate",
    "source_row",
    "source_row_heavy",
    "source_row_light",
)


def source_order_columns(df: DataFrame) -> list[str]:
    """Return the sort columns that restore the original file order of a sample's rows."""
    available_columns = set(df.columns)
    return [column for column in _SOURCE_ORDER_COLUMNS if column in available_columns]


def stack_replicates(
    rows: DataFrame, per_sample: DataFrame | None = None, **further: RunningAggregate
) -> DataFrame:
    """Order each sample's rows by replicate and source row, and prepend a 0-based ``row_index``."""
    numbered = add_row_numbers(
        rows,
        group_by(rows, "sample"),
        source_order_columns(rows),
        "_position",
        per_sample,
        **further,
    )
    return numbered.select((F.col("_position") - 1).alias("row_index"), "*").drop(
        "_position"
    )


def is_fragment() -> Column:
    return F.col("obs_type") == PRODUCT


def report_order(observations: DataFrame) -> list[Column]:
    """Return the sort order of a sample's report: peptides before fragments, each in source order."""
    return [is_fragment(), *map(F.col, source_order_columns(observations))]


def align_pair_columns(pairs: DataFrame) -> DataFrame:
    """Align pairs with the peptide schema: rename ``pair_ratio`` to ``ratio`` and use the ion name in place of a mass."""
    require_columns(
        pairs, (*PROTEIN_GROUP_KEYS, "fragment_str", "pair_ratio"), "fragment pairs"
    )
    return pairs.withColumnRenamed("pair_ratio", "ratio").withColumn(
        "peptide_mhp", F.col("fragment_str")
    )


def _union_observations(peptides: DataFrame, pairs: DataFrame) -> DataFrame:
    require_columns(peptides, (*PROTEIN_GROUP_KEYS, "ratio"), "peptides")
    if "peptide_mhp" in peptides.columns:
        peptides = peptides.withColumn(
            "peptide_mhp", F.col("peptide_mhp").cast("string")
        )
    return peptides.withColumn("obs_type", F.lit(PRECURSOR)).unionByName(
        align_pair_columns(pairs).withColumn("obs_type", F.lit(PRODUCT)),
        allowMissingColumns=True,
    )


def combine(peptides: DataFrame, pairs: DataFrame) -> DataFrame:
    """Union all rows and columns of both tables, tagged by ``obs_type``. Non-finite ratios become null."""
    return _union_observations(peptides, pairs).withColumn(
        "ratio", finite_or_null("ratio")
    )


def pool_observations(peptides: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the observations used to quantify proteins: those with a protein entry and a finite ratio."""
    return _union_observations(peptides, pairs).filter(
        F.col("protein_entry").isNotNull() & is_finite("ratio")
    )


def number(
    observations: DataFrame, sample_groups: Groups, **further: RunningAggregate
) -> DataFrame:
    """Add ``report_position`` (1-based per sample), ``ordinal`` (0-based per sample and type) and ``obs_id``."""
    numbered = sample_groups.running(
        observations,
        report_order(observations),
        report_position=running_count(),
        ordinal=running_sum(indicator(is_fragment())),
        **further,
    )
    ordinal = (
        F.when(is_fragment(), F.col("ordinal")).otherwise(F.col("report_position")) - 1
    )
    return numbered.withColumn("ordinal", ordinal).withColumn(
        "obs_id", F.concat_ws("_", "obs_type", "ordinal")
    )
