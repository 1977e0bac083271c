"""IQR outlier filtering: per-pool statistics, Tukey fences and summaries of the values that pass.

A pool is a group of values filtered together; the functions accept any grouping of any table.
Non-finite values must already be null. ``std`` is the sample standard deviation, whereas ``cv`` is
the population standard deviation divided by the mean. ``weight`` optionally names a column of
frequency weights.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.config import FenceRule
from ratioquant.functions.numeric import (
    ColumnOrName,
    as_column,
    coefficient_of_variation,
    is_true,
    is_finite,
    sum_or_zero,
    has_multiple_values,
)
from ratioquant.operators.groups import Groups, group_by
from ratioquant.operators.measures import Measure, median, quartiles
from ratioquant.schema import STATISTIC_COLUMNS, SUMMARY_COLUMNS, require_columns


def summary_measures(value: ColumnOrName) -> dict[str, Measure]:
    """Return the five summary statistics reported for a set of values."""
    return {
        "median": median(value),
        "mean": F.avg(value),
        "std": F.stddev_samp(value),
        "cv": coefficient_of_variation(value),
        "num_obs": F.count(value),
    }


def _weighted_summary_measures(
    value: Column, weight: str, center: Column
) -> dict[str, Measure]:
    """Return weighted summary statistics. ``center`` must be near the values to keep the variance numerically stable."""
    frequency = F.when(value.isNotNull(), F.col(weight))
    offset = value - center
    mean = F.sum(frequency * value) / F.sum(frequency)
    sum_sq_dev = F.sum(frequency * offset * offset) - F.sum(
        frequency * offset
    ) ** 2 / F.sum(frequency)
    sum_sq_dev = F.when(
        has_multiple_values(value) & (sum_sq_dev > 0), sum_sq_dev
    ).otherwise(0.0)
    return {
        "median": median(value, weight),
        "mean": mean,
        "std": F.sqrt(F.try_divide(sum_sq_dev, F.sum(frequency) - 1)),
        "cv": F.try_divide(F.sqrt(sum_sq_dev / F.sum(frequency)), mean),
        "num_obs": sum_or_zero(frequency),
    }


def fence_bounds(q1: Column, q3: Column, iqr_factor: float) -> tuple[Column, Column]:
    """Return the inclusive lower and upper outlier fences."""
    margin = iqr_factor * (q3 - q1)
    return q1 - margin, q3 + margin


def _pool_measures(value: str) -> dict[str, Measure]:
    return {
        "_quartiles": quartiles(value),
        "_mean": F.avg(value),
        "_std": F.stddev_samp(value),
        "_population_std": F.stddev_pop(value),
        "_count": F.count(value),
    }


def _add_weighted_pool_measures(
    rows: DataFrame, pools: Groups, value: str, weight: str
) -> DataFrame:
    frequency = F.when(F.col(value).isNotNull(), F.col(weight)).otherwise(0)
    count = F.col("_count")
    sums = {"_count": F.sum(frequency), "_sum": F.sum(frequency * F.col(value))}
    rows = pools.attach(rows, _quartiles=quartiles(value, weight), **sums)
    rows = rows.withColumn("_mean", F.try_divide("_sum", count))
    rows = pools.attach(
        rows, _squares=F.sum(frequency * (F.col(value) - F.col("_mean")) ** 2)
    )
    degrees_of_freedom = {"_std": count - 1, "_population_std": count}
    std_columns = {
        name: F.sqrt(F.try_divide("_squares", divisor))
        for name, divisor in degrees_of_freedom.items()
    }
    return rows.withColumns(std_columns).drop("_sum", "_squares")


def _statistic_columns(rule: FenceRule) -> dict[str, Column]:
    q1, q2, q3 = (F.col("_quartiles")[index] for index in range(3))
    lower, upper = fence_bounds(q1, q3, rule.iqr_factor)
    return {
        "median": q2,
        "mean": F.col("_mean"),
        "std": F.col("_std"),
        "cv": F.try_divide("_population_std", "_mean"),
        "num_obs": F.col("_count"),
        "q1": q1,
        "q3": q3,
        "iqr": q3 - q1,
        "lower": lower,
        "upper": upper,
    }


def is_within_fences(rule: FenceRule, value: str = "ratio") -> Column:
    """Check that a scored row's pool is large enough and its value is non-negative and within the fences."""
    lower, upper = fence_bounds(F.col("q1"), F.col("q3"), rule.iqr_factor)
    return is_true(
        (F.col("num_obs") >= rule.min_obs)
        & (F.col(value) >= 0)
        & F.col(value).between(lower, upper)
    )


def is_concordant_pair(rule: FenceRule, value: str = "ratio") -> Column:
    """Check that a scored row's value is one of exactly two within the CV limit, ignoring sign and fences."""
    return is_true(
        F.col(value).isNotNull()
        & (F.col("num_obs") == 2)
        & (F.col("cv") <= rule.pair_max_cv)
    )


def passes_outlier_filter(rule: FenceRule, value: str = "ratio") -> Column:
    return is_within_fences(rule, value) | is_concordant_pair(rule, value)


def has_passed() -> Column:
    return F.col("passed") == 1


def _has_non_null_keys(keys: Sequence[str]) -> Column:
    return reduce(operator.and_, (F.col(key).isNotNull() for key in keys))


def compute_pool_statistics(
    rows: DataFrame, pools: Groups, rule: FenceRule = FenceRule(), value: str = "ratio"
) -> DataFrame:
    """Return one row per pool with its ten statistics."""
    statistics = (
        column.alias(name) for name, column in _statistic_columns(rule).items()
    )
    return pools.aggregate(rows, **_pool_measures(value)).select(
        *pools.keys, *statistics
    )


def score(
    rows: DataFrame,
    pools: Groups,
    rule: FenceRule = FenceRule(),
    value: str = "ratio",
    weight: str | None = None,
) -> DataFrame:
    """Add the ten pool statistics and a ``passed`` flag (1 or 0) to every row.

    A row with a null key belongs to no pool, so its statistics are null and it fails the filter.
    """
    measures = _pool_measures(value)
    in_pool = _has_non_null_keys(pools.keys)
    with_measures = (
        _add_weighted_pool_measures(rows, pools, value, weight)
        if weight
        else pools.attach(rows, **measures)
    )
    return (
        with_measures.withColumns(
            {
                name: F.when(in_pool, column)
                for name, column in _statistic_columns(rule).items()
            }
        )
        .drop(*measures)
        .withColumn("passed", passes_outlier_filter(rule, value).cast("int"))
    )


def summarize(
    rows: DataFrame,
    pools: Groups,
    rule: FenceRule = FenceRule(),
    weight: str | None = None,
    **further: Measure,
) -> DataFrame:
    """Return one row per pool with a summary of the passing ratios and the pre-filter statistics as ``pool_*``.

    The filter is applied once. A pool with no passing ratios has ``num_obs`` 0. Additional measures
    in ``further`` are aggregated over the pool's scored rows.
    """

    def score_and_summarize(subset: DataFrame, groups: Groups) -> DataFrame:
        return summarize_scored(
            score(subset, groups, rule, weight=weight), groups, weight, **further
        )

    return pools.apply(rows, score_and_summarize)


def summarize_scored(
    scored: DataFrame, pools: Groups, weight: str | None = None, **further: Measure
) -> DataFrame:
    """Compute the result of ``summarize`` from rows that are already scored."""
    passing_ratio = F.when(has_passed(), F.col("ratio"))
    post_filter = (
        _weighted_summary_measures(passing_ratio, weight, F.col("median"))
        if weight
        else summary_measures(passing_ratio)
    )
    pre_filter = {f"pool_{name}": F.first(name) for name in STATISTIC_COLUMNS}
    return pools.aggregate(scored, **post_filter, **pre_filter, **further)


def summarize_without_outliers(
    df: DataFrame, keys: Sequence[str], value: str, rule: FenceRule = FenceRule()
) -> DataFrame:
    """Apply the outlier filter to the finite values of any column, grouped by non-null ``keys``.

    Returns each pool's ``num_values``, its fences and a summary of the values that pass.
    """
    require_columns(df, (*keys, value), "table")
    if not keys:
        raise ValueError("at least one group column is needed")
    key_aliases = {f"_key{index}": key for index, key in enumerate(keys)}
    rows = df.select(
        *(as_column(key).alias(alias) for alias, key in key_aliases.items()),
        as_column(value).cast("double").alias("ratio"),
    ).filter(_has_non_null_keys(list(key_aliases)) & is_finite("ratio"))
    return summarize(rows, group_by(rows, *key_aliases), rule).select(
        *(F.col(alias).alias(key) for alias, key in key_aliases.items()),
        F.col("pool_num_obs").alias("num_values"),
        F.col("pool_lower").alias("lower"),
        F.col("pool_upper").alias("upper"),
        *SUMMARY_COLUMNS,
    )
