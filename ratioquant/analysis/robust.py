"""Robust alternatives to single-pass IQR outlier filtering, and confidence intervals for the median.

All estimators take pooled observations; see ``operators.observations.pool_observations``.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.analysis.studies import (
    STUDY_PROTEIN_KEYS,
    swap_corrected_log2,
    with_study_design,
)
from ratioquant.functions.distributions import order_statistic_cdf
from ratioquant.functions.numeric import clip
from ratioquant.operators.fences import fence_bounds, summary_measures
from ratioquant.operators.groups import Groups, SmallGroups, group_by
from ratioquant.operators.measures import Quantile, median, running_sum
from ratioquant.schema import PROTEIN_GROUP_KEYS
from ratioquant.session import materialize

# Converts a median absolute deviation to a standard deviation for normally distributed data.
MAD_TO_STDDEV = 1.4826


def trim_outliers_iteratively(
    observations: DataFrame, iqr_factor: float = 1.5, min_obs: int = 3
) -> DataFrame:
    """Repeatedly apply IQR fences to each protein's non-negative ratios until no outliers remain.

    Returns the initial count, the number of ``rounds`` that removed outliers, and a summary of the retained ratios.
    """
    if iqr_factor <= 0.5:
        raise ValueError(
            "repeated trimming needs an iqr_factor above 0.5, or it can wear a pool away entirely"
        )

    def trim_and_summarize(rows: DataFrame, pools: Groups) -> DataFrame:
        trimmed = (
            _trim_small_groups if isinstance(pools, SmallGroups) else _trim_large_groups
        )(rows, pools, iqr_factor)
        return pools.aggregate(
            trimmed,
            num_start=F.max("num_start"),
            rounds=F.max("rounds"),
            **summary_measures("ratio"),
        )

    ratios = observations.filter(F.col("ratio") >= 0).select(
        *PROTEIN_GROUP_KEYS, "ratio"
    )
    return (
        group_by(ratios, *PROTEIN_GROUP_KEYS)
        .apply(ratios, trim_and_summarize)
        .filter(F.col("num_start") >= min_obs)
    )


def _trim_small_groups(rows: DataFrame, pools: Groups, iqr_factor: float) -> DataFrame:
    """Trim groups that fit in a single task by sorting each once and narrowing its start and end indices."""

    @F.arrow_udf("first int, size int, rounds int")
    def find_inlier_range(ratio_lists: pa.Array) -> pa.Array:
        ratios = ratio_lists.flatten().to_numpy()
        lengths = ratio_lists.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        group_ids = np.repeat(np.arange(len(lengths)), lengths)
        start, end, rounds = np.zeros_like(lengths), lengths, np.zeros_like(lengths)

        def quantile(probability: float) -> np.ndarray:
            position = (end - start - 1) * probability
            low = np.floor(position).astype(int)
            high = np.ceil(position).astype(int)
            low_value = ratios[offsets + start + low]
            high_value = ratios[offsets + start + high]
            return np.where(
                low_value == high_value,
                low_value,
                (high - position) * low_value + (position - low) * high_value,
            )

        def count_per_group(mask: np.ndarray) -> np.ndarray:
            return np.bincount(group_ids[mask], minlength=len(lengths))

        while True:
            q1, q3 = quantile(0.25), quantile(0.75)
            margin = iqr_factor * (q3 - q1)
            new_start = np.maximum(
                start, count_per_group(ratios < (q1 - margin)[group_ids])
            )
            new_end = np.minimum(
                end, count_per_group(ratios <= (q3 + margin)[group_ids])
            )
            was_trimmed = new_end - new_start < end - start
            if not was_trimmed.any():
                fields = [
                    pa.array(field, pa.int32())
                    for field in (start, end - start, rounds)
                ]
                return pa.StructArray.from_arrays(fields, ["first", "size", "rounds"])
            start, end, rounds = new_start, new_end, rounds + was_trimmed

    sorted_ratios = pools.aggregate(rows, ratios=F.sort_array(F.collect_list("ratio")))
    return sorted_ratios.withColumn("kept", find_inlier_range("ratios")).select(
        *pools.keys,
        F.size("ratios").cast("long").alias("num_start"),
        "kept.rounds",
        F.explode(F.slice("ratios", F.col("kept.first") + 1, F.col("kept.size"))).alias(
            "ratio"
        ),
    )


def _trim_large_groups(rows: DataFrame, pools: Groups, iqr_factor: float) -> DataFrame:
    """Trim large groups without shuffling their ratios; only per-group bounds are carried between iterations."""
    rows = materialize(rows)
    ratio = F.col("ratio")
    lower = F.col("lower")
    upper = F.col("upper")

    def filter_within_bounds(bounds: DataFrame) -> DataFrame:
        return pools.lookup(rows, bounds, "inner").filter(ratio.between(lower, upper))

    bounds = pools.aggregate(
        rows, num_start=F.count("*"), lower=F.min(ratio), upper=F.max(ratio)
    )
    low_fence, high_fence = fence_bounds(
        F.col("quartiles")[0], F.col("quartiles")[1], iqr_factor
    )
    has_converged = (lower >= low_fence) & (upper <= high_fence)
    converged_bounds = []
    while not converged_bounds or not bounds.isEmpty():
        group_stats = materialize(
            pools.aggregate(
                filter_within_bounds(bounds),
                num_start=F.max("num_start"),
                lower=F.min(ratio),
                upper=F.max(ratio),
                quartiles=Quantile(ratio, (0.25, 0.75)),
            )
        )
        converged_bounds.append(
            group_stats.filter(has_converged).withColumn(
                "rounds", F.lit(len(converged_bounds))
            )
        )
        narrowed_bounds = {
            "lower": F.greatest(lower, low_fence),
            "upper": F.least(upper, high_fence),
        }
        bounds = group_stats.filter(~has_converged).withColumns(narrowed_bounds)
    return filter_within_bounds(materialize(reduce(DataFrame.union, converged_bounds)))


def estimate_huber_ratios(observations: DataFrame, clip_at: float = 1.345) -> DataFrame:
    """Compute each protein's Huber M-estimate of location on the log scale, bounding the influence of outliers.

    The sum of clipped residuals is piecewise linear in the location, with breakpoints where a value
    enters or leaves the clipping range. A running sum over the breakpoints finds the segment where
    it crosses zero, so the root is solved exactly, without iteration.
    """
    deviation = F.col("deviation")
    clip_threshold = clip_at * F.col("scale")
    group_stat_cols = ("num_obs", "center", "scale")

    def solve_location(rows: DataFrame, pools: Groups) -> DataFrame:
        centered = pools.attach(rows, center=median("log_ratio"), num_obs=F.count("*"))
        centered = centered.filter(F.col("num_obs") >= 2).withColumn(
            "deviation", F.col("log_ratio") - F.col("center")
        )
        with_scale = pools.attach(
            centered, scale=median(F.abs(deviation) * MAD_TO_STDDEV)
        )
        breakpoints = F.array(
            *(
                F.struct(
                    (deviation - sign * clip_threshold).alias("at"),
                    F.lit(sign).alias("turn"),
                )
                for sign in (1, -1)
            )
        )
        merged = (
            with_scale.select(
                *PROTEIN_GROUP_KEYS, *group_stat_cols, F.inline(breakpoints)
            )
            .groupBy(*PROTEIN_GROUP_KEYS, *group_stat_cols, "at")
            .sum("turn")
        )
        unclipped_delta = F.col("sum(turn)")
        segments = pools.running(
            merged,
            ["at"],
            free=running_sum(unclipped_delta),
            offset=running_sum(unclipped_delta * F.col("at")),
        )
        # After a breakpoint, the sum at location t is intercept - free * t, where free counts the unclipped values.
        intercept = F.col("num_obs") * clip_threshold + F.col("offset")
        breakpoint_below_root = F.when(
            intercept > F.col("free") * F.col("at"), F.col("at")
        )
        root = F.max_by(F.try_divide(intercept, "free"), breakpoint_below_root)
        return segments.groupBy(*PROTEIN_GROUP_KEYS, *group_stat_cols).agg(
            root.alias("root")
        )

    log_ratios = observations.filter(F.col("ratio") > 0).select(
        *PROTEIN_GROUP_KEYS, F.log2("ratio").alias("log_ratio")
    )
    location = F.col("center") + F.coalesce(
        clip("root", -clip_threshold, clip_threshold), F.lit(0.0)
    )
    estimates = group_by(log_ratios, *PROTEIN_GROUP_KEYS).apply(
        log_ratios, solve_location
    )
    return estimates.select(
        *PROTEIN_GROUP_KEYS,
        "num_obs",
        "scale",
        F.pow(2.0, location).alias("robust_ratio"),
    )


def fit_median_polish(
    observations: DataFrame, sample_sheet: DataFrame, sweeps: int = 10
) -> DataFrame:
    """Fit Tukey's median polish to each protein's sample-by-peptide table in each study.

    Different peptides are detected in each sample, and each peptide has its own bias. Separating
    sample and peptide effects makes a sample's ratio independent of which peptides were detected.
    """
    valid_obs = observations.filter(
        (F.col("ratio") > 0) & F.col("peptide_seq").isNotNull()
    )
    study_obs = with_study_design(
        valid_obs, sample_sheet.filter(F.col("study").isNotNull()), "inner"
    )
    tables = group_by(study_obs, *STUDY_PROTEIN_KEYS)
    cells = tables.refine(study_obs, "sample", "peptide_seq").aggregate(
        study_obs, residual=median(swap_corrected_log2("ratio"))
    )
    cells, tables = tables.recount(cells)
    polished = tables.apply(cells, partial(_run_median_polish, sweeps=sweeps))
    return polished.select(*PROTEIN_GROUP_KEYS, "study", "peptides", "polished_ratio")


def _run_median_polish(cells: DataFrame, tables: Groups, sweeps: int) -> DataFrame:
    """Run the polish sweeps. Small tables are shuffled once; large ones are regrouped for each row or column pass."""
    fits_in_task = isinstance(tables, SmallGroups)
    cells = tables.colocate(cells) if fits_in_task else materialize(cells)
    groups_by_effect = {
        "sample_effect": tables.refine(cells, "sample"),
        "peptide_effect": tables.refine(cells, "peptide_seq"),
    }
    cells = cells.withColumns({effect: F.lit(0.0) for effect in groups_by_effect})
    for _ in range(sweeps):
        for effect, groups in groups_by_effect.items():
            updates = {
                "residual": F.col("residual") - F.col("shift"),
                effect: F.col(effect) + F.col("shift"),
            }
            cells = (
                groups.attach(cells, shift=median("residual"))
                .withColumns(updates)
                .drop("shift")
            )
            cells = cells if isinstance(groups, SmallGroups) else materialize(cells)

    cells = groups_by_effect["peptide_effect"].attach(
        cells, first_sample=F.min("sample")
    )
    deduplicated_effect = F.when(
        F.col("sample") == F.col("first_sample"), F.col("peptide_effect")
    )
    cells = tables.attach(
        cells if fits_in_task else materialize(cells), level=median(deduplicated_effect)
    )
    return cells.groupBy(*STUDY_PROTEIN_KEYS, "sample").agg(
        F.count("*").alias("peptides"),
        F.pow(2.0, F.max(F.col("sample_effect") + F.col("level"))).alias(
            "polished_ratio"
        ),
    )


def bootstrap_medians(
    observations: DataFrame, confidence: float = 0.95, min_obs: int = 3
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for each protein's median ratio, without resampling.

    The probability that a resample's middle value is at most a given ratio depends only on that
    ratio's rank (Efron, "Bootstrap Methods: Another Look at the Jackknife", 1979). For odd counts,
    the bounds equal those from infinitely many resamples. For even counts, each bound is the average
    of the bounds for the two middle values, as with the median itself.
    """
    num_obs = F.col("num_obs")
    rank = F.col("rank")
    ratio = F.col("ratio")
    middle_ranks = {
        "lower_middle": F.floor((num_obs + 1) / 2),
        "upper_middle": F.floor(num_obs / 2) + 1,
    }
    tail_probability = (1 - confidence) / 2

    def average_min_ratios(conditions: list[Column]) -> Column:
        lower, upper = (F.min(F.when(condition, ratio)) for condition in conditions)
        return lower / 2 + upper / 2

    def compute_interval(rows: DataFrame, pools: Groups) -> DataFrame:
        with_counts = pools.attach(rows, num_obs=F.count("*")).filter(
            num_obs >= min_obs
        )
        ranked = pools.running(
            with_counts.groupBy(*PROTEIN_GROUP_KEYS, num_obs, ratio).count(),
            [ratio],
            rank=running_sum("count"),
        )
        cdf_cols = {
            name: order_statistic_cdf(rank / num_obs, middle_rank, num_obs)
            for name, middle_rank in middle_ranks.items()
        }
        return pools.aggregate(
            ranked.withColumns(cdf_cols),
            num_obs=F.max(num_obs),
            median=average_min_ratios(
                [rank >= middle_rank for middle_rank in middle_ranks.values()]
            ),
            ci_low=average_min_ratios(
                [F.col(name) >= tail_probability for name in middle_ranks]
            ),
            ci_high=average_min_ratios(
                [F.col(name) >= 1 - tail_probability for name in middle_ranks]
            ),
        )

    ratios = observations.select(*PROTEIN_GROUP_KEYS, "ratio")
    return group_by(ratios, *PROTEIN_GROUP_KEYS).apply(ratios, compute_interval)
