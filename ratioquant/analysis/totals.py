"""Rollups that always include a grand total row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_grand_total(
    rollup_df: DataFrame, source_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Add an ``all`` level row with zero counts if ``source_df`` is empty, since Spark's rollup then returns no rows."""
    zero_count_df = source_df.limit(1).groupBy().count().filter(F.col("count") == 0)
    zero_total_df = zero_count_df.select(
        F.lit("all").alias("level"),
        *(F.col("count").alias(name) for name in count_cols)
    )
    return rollup_df.unionByName(zero_total_df, allowMissingColumns=True)
