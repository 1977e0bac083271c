"""Retention time alignment across runs.

Each run gets a linear model that maps its times onto a consensus scale. Confidently identified
peptides shared by several runs serve as anchors. The fit alternates between estimating each peptide's
consensus time (a robust mean of its aligned times) and each run's model (a robust regression on those).
Both steps are plain sums, so a standard with many runs and few peptides does not skew a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.functions.numeric import clip, is_true, is_finite
from ratioquant.operators.groups import join_dimension
from ratioquant.operators.quality import is_decoy
from ratioquant.schema import RUN_KEYS
from ratioquant.session import materialize

# An anchor whose residual is this multiple of the median error gets half weight.
# The error has a lower bound because times are recorded in whole seconds.
_OUTLIER_ERROR_MULTIPLIER = 3
_MIN_ERROR_SEC = 0.5

# Slopes are regularized towards 1 with this prior standard deviation, which stabilizes runs with few anchors.
_SLOPE_PRIOR_STDDEV = 0.05
_SLOPE_LIMITS = (0.1, 10.0)

# The fit stops when an iteration reduces the median error by less than this fraction.
_MIN_IMPROVEMENT = 0.02


def align_times(
    hits: DataFrame, min_score: float = 7.0, min_runs: int = 3
) -> DataFrame:
    """Return every hit that has a ``retention_sec``, with its ``aligned_sec`` and its run's ``intercept`` and ``slope``.

    ``is_anchor`` marks non-decoy hits that score at least ``min_score`` and whose peptide has such hits
    in at least ``min_runs`` runs. Runs without anchors keep their original times. Over the anchors, the
    median slope is 1 and the median shift is 0, so the consensus scale matches a typical run.
    """
    retention_time = F.col("retention_sec")
    is_confident = is_true(
        ~is_decoy() & is_finite("score") & (F.col("score") >= min_score)
    )
    peptide = F.when(is_confident, F.col("peptide_seq")).alias("peptide")
    timed_hits = hits.filter(retention_time.isNotNull()).select(
        "source_row", *RUN_KEYS, retention_time, peptide
    )
    run_counts = (
        timed_hits.dropna(subset="peptide")
        .groupBy("peptide")
        .agg(F.count_distinct(*RUN_KEYS).alias("runs"))
    )
    anchor_peptides = materialize(run_counts.filter(F.col("runs") >= min_runs))
    flagged_hits = materialize(
        join_dimension(timed_hits, anchor_peptides, ["peptide"]).withColumn(
            "is_anchor", F.col("runs").isNotNull()
        )
    )

    with_coefficients = join_dimension(
        flagged_hits, _fit_linear_alignments(flagged_hits.filter("is_anchor")), RUN_KEYS
    ).fillna({"intercept": 0.0, "slope": 1.0})
    return with_coefficients.select(
        "source_row",
        *RUN_KEYS,
        retention_time,
        "is_anchor",
        "intercept",
        "slope",
        _aligned_time().alias("aligned_sec")
    )


def _aligned_time() -> Column:
    return F.col("intercept") + F.col("slope") * F.col("retention_sec")


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("weight") * value) / F.sum("weight")


def _approx_median(df: DataFrame, value: Column, default: float) -> float:
    return df.agg(F.coalesce(F.percentile_approx(value, 0.5), F.lit(default))).first()[
        0
    ]


def _fit_linear_alignments(anchors: DataFrame) -> DataFrame:
    initial_values = {
        "intercept": F.lit(0.0),
        "slope": F.lit(1.0),
        "weight": F.lit(1.0),
    }
    fitted = anchors.select(*RUN_KEYS, "peptide", "retention_sec").withColumns(
        initial_values
    )
    residual = _aligned_time() - F.col("common")
    error = float("inf")
    while True:
        consensus_times = materialize(
            fitted.groupBy("peptide").agg(
                _weighted_mean(_aligned_time()).alias("common")
            )
        )
        with_consensus = materialize(
            join_dimension(fitted, consensus_times, ["peptide"], counted=anchors)
        )
        previous_error = error
        error = max(
            _approx_median(with_consensus, F.abs(residual), 0.0), _MIN_ERROR_SEC
        )
        weighted = with_consensus.withColumn(
            "weight", 1 / (1 + (residual / (_OUTLIER_ERROR_MULTIPLIER * error)) ** 2)
        )
        coefficients = materialize(_lines(weighted, error))
        fitted = join_dimension(
            weighted.drop("intercept", "slope", "common"),
            coefficients,
            RUN_KEYS,
            counted=anchors,
        )
        if error > (1 - _MIN_IMPROVEMENT) * previous_error:
            break

    scale = _approx_median(fitted, F.col("slope"), 1.0)
    shift = _approx_median(
        fitted, _aligned_time() / scale - F.col("retention_sec"), 0.0
    )
    return coefficients.withColumns(
        {
            "intercept": F.col("intercept") / scale - shift,
            "slope": F.col("slope") / scale,
        }
    )


def _lines(anchors: DataFrame, error: float) -> DataFrame:
    """Fit a weighted ridge regression of the anchors' consensus times on their observed times for each run."""
    time = F.col("retention_sec").cast("double")
    offset = F.col("common") - time
    mean_time = _weighted_mean(time)
    mean_offset = _weighted_mean(offset)
    variance = F.greatest(_weighted_mean(time * time) - mean_time**2, F.lit(0.0))
    penalty = (error / _SLOPE_PRIOR_STDDEV) ** 2 / F.sum("weight")
    slope = clip(
        1
        + (_weighted_mean(time * offset) - mean_time * mean_offset)
        / (variance + penalty),
        *_SLOPE_LIMITS
    )
    return anchors.groupBy(*RUN_KEYS).agg(
        (mean_offset + (1 - slope) * mean_time).alias("intercept"), slope.alias("slope")
    )
