"""Diagnostics for outlier filtering: rejection reasons, impact on results and sensitivity to settings.

``observations`` holds all unioned rows and ``values`` only the pooled ones; see ``operators.observations``.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratioquant.config import FenceRule
from ratioquant.functions.numeric import (
    coefficient_of_variation,
    is_positive,
    root_mean_square,
    has_multiple_values,
)
from ratioquant.operators import fences
from ratioquant.operators.fences import has_passed
from ratioquant.operators.groups import Groups, group_by, join_dimension
from ratioquant.operators.measures import median, running_count
from ratioquant.operators.observations import is_fragment, source_order_columns
from ratioquant.operators.ordered import top_n_per_group
from ratioquant.schema import PROTEIN_GROUP_KEYS
from ratioquant.session import materialize


def _score_observations(df: DataFrame, rule: FenceRule) -> DataFrame:
    return group_by(df, *PROTEIN_GROUP_KEYS).apply(df, partial(fences.score, rule=rule))


def summarize_filter_outcomes(
    observations: DataFrame, rule: FenceRule = FenceRule()
) -> DataFrame:
    """Compute the count and share of each filter outcome per sample and observation type."""
    ratio, num_obs = F.col("ratio"), F.col("num_obs")
    outcome = (
        F.when(F.col("protein_entry").isNull(), "no_protein")
        .when(ratio.isNull(), "no_ratio")
        .when(fences.is_within_fences(rule), "inside")
        .when(fences.is_concordant_pair(rule), "rescued")
        .when(num_obs == 1, "lone")
        .when(num_obs == 2, "two_disagree")
        .when(num_obs < rule.min_obs, "too_few")
        .when(ratio < 0, "negative")
        .when(ratio < F.col("lower"), "below")
        .otherwise("above")
    )
    counts = (
        _score_observations(observations, rule)
        .groupBy("sample", "obs_type", outcome.alias("outcome"))
        .agg(F.count("*").alias("observations"))
    )
    sample_type_window = Window.partitionBy("sample", "obs_type")
    return counts.withColumn(
        "share", F.col("observations") / F.sum("observations").over(sample_type_window)
    )


def sweep_fence_settings(
    values: DataFrame,
    iqr_factors: Sequence[float] = (0.1, 0.2, 0.5, 1.5),
    min_counts: Sequence[int] = (3, 5, 10),
    rule: FenceRule = FenceRule(),
) -> DataFrame:
    """Report passing values, proteins and median CV for every setting. Quartiles are computed only once."""
    settings = [
        replace(rule, iqr_factor=float(f), min_obs=n)
        for f, n in product(iqr_factors, min_counts)
    ]
    labels = [
        (
            F.lit(candidate.iqr_factor).alias("iqr_factor"),
            F.lit(candidate.min_obs).alias("min_obs"),
        )
        for candidate in settings
    ]
    outcomes = []
    for setting, label in zip(settings, labels):
        passed_ratio = F.when(fences.passes_outlier_filter(setting), F.col("ratio"))
        cv = F.when(F.count(passed_ratio) >= 2, coefficient_of_variation(passed_ratio))
        outcomes.append(
            F.struct(*label, F.count(passed_ratio).alias("survivors"), cv.alias("cv"))
        )
    protein_outcomes = (
        _score_observations(values, rule)
        .groupBy(*PROTEIN_GROUP_KEYS)
        .agg(F.array(*outcomes).alias("outcomes"))
    )
    protein_stats = materialize(
        protein_outcomes.select(F.inline("outcomes")).filter(F.col("survivors") > 0)
    )
    totals = group_by(protein_stats, "iqr_factor", "min_obs").aggregate(
        protein_stats,
        survivors=F.sum("survivors"),
        proteins=F.count("*"),
        median_cv=median("cv"),
    )
    settings_grid = values.sparkSession.tvf.inline(
        F.array(*(F.struct(*label) for label in labels))
    )
    return settings_grid.join(totals, ["iqr_factor", "min_obs"], "left").fillna(
        0, ["survivors", "proteins"]
    )


def summarize_filter_effect(
    values: DataFrame, rule: FenceRule = FenceRule()
) -> DataFrame:
    """Compare each sample's protein count, value count and precision before and after filtering."""
    sample_groups = group_by(values, "sample")
    summaries = fences.summarize(
        values, sample_groups.refine(values, "protein_entry"), rule
    )
    reportable_proteins, sample_groups = sample_groups.recount(
        summaries.filter(F.col("pool_num_obs") >= rule.min_report_obs)
    )
    is_comparable = F.col("num_obs") >= 2
    return sample_groups.aggregate(
        reportable_proteins,
        proteins_before=F.count("*"),
        proteins_after=F.count_if(F.col("num_obs") > 0),
        values_before=F.sum("pool_num_obs"),
        values_after=F.sum("num_obs"),
        cv_before=median(F.when(is_comparable, F.col("pool_cv"))),
        cv_after=median(F.when(is_comparable, F.col("cv"))),
        median_shift=median(
            F.when(is_comparable, F.abs(F.col("mean") - F.col("pool_mean")))
        ),
    )


def evaluate_mixture_accuracy(
    values: DataFrame, sample_sheet: DataFrame, rule: FenceRule = FenceRule()
) -> DataFrame:
    """Compute the log2 error of protein means in samples with a known mix ratio, before and after filtering."""
    mix_ratios = sample_sheet.filter(is_positive("mix_ratio")).select(
        "sample", "mix_ratio"
    )
    mixture_values = join_dimension(values, mix_ratios, ["sample"], "inner")
    summaries = fences.summarize(
        mixture_values, group_by(mixture_values, *PROTEIN_GROUP_KEYS, "mix_ratio"), rule
    )
    errors = materialize(
        summaries.filter((F.col("pool_mean") > 0) & (F.col("mean") > 0))
        .select(
            "mix_ratio",
            F.col("pool_mean").alias("before"),
            F.col("mean").alias("after"),
        )
        .unpivot("mix_ratio", ["before", "after"], "stage", "mean")
        .withColumn("error", F.log2(F.col("mean") / F.col("mix_ratio")))
    )
    return group_by(errors, "mix_ratio", "stage").aggregate(
        errors,
        proteins=F.count("*"),
        bias=median("error"),
        median_abs_error=median(F.abs("error")),
        rmse=root_mean_square("error"),
    )


def compare_precursor_fragment_ratios(values: DataFrame) -> DataFrame:
    """Measure per-sample agreement between proteins' median log2 ratios from precursors and from fragments."""
    positive_values = values.filter(F.col("ratio") > 0)
    protein_medians = group_by(positive_values, *PROTEIN_GROUP_KEYS).aggregate(
        positive_values,
        precursor=median(F.when(~is_fragment(), F.log2("ratio"))),
        fragment=median(F.when(is_fragment(), F.log2("ratio"))),
    )
    has_both = F.col("precursor").isNotNull() & F.col("fragment").isNotNull()
    precursor = F.when(has_both, F.col("precursor"))
    fragment = F.when(has_both, F.col("fragment"))
    can_fit = (
        (F.count_if(has_both) >= 3)
        & has_multiple_values(precursor)
        & has_multiple_values(fragment)
    )
    covariance = F.when(can_fit, F.covar_pop(precursor, fragment))
    return protein_medians.groupBy("sample").agg(
        F.count_if(has_both).alias("both_kinds"),
        F.count_if(F.col("fragment").isNull()).alias("peptide_only"),
        F.count_if(F.col("precursor").isNull()).alias("fragment_only"),
        F.avg(fragment - precursor).alias("mean_difference"),
        F.stddev_samp(fragment - precursor).alias("difference_std"),
        F.try_divide(
            covariance, F.stddev_pop(precursor) * F.stddev_pop(fragment)
        ).alias("correlation"),
        F.try_divide(covariance, F.var_pop(precursor)).alias("slope"),
    )


def compute_fragment_gain(
    observations: DataFrame, rule: FenceRule = FenceRule()
) -> DataFrame:
    """Count each sample's proteins quantified from peptides, from fragments and from both combined."""
    evidence_filters = {
        "by_peptides": ~is_fragment(),
        "by_fragments": is_fragment(),
        "by_both": F.lit(True),
    }

    def flag_quantified(df: DataFrame, protein_groups: Groups) -> DataFrame:
        for name, condition in evidence_filters.items():
            df = fences.score(
                df.withColumn("value", F.when(condition, F.col("ratio"))),
                protein_groups,
                rule,
                "value",
            )
            df = df.withColumn(name, has_passed())
        return protein_groups.aggregate(
            df, **{name: F.bool_or(name) for name in evidence_filters}
        )

    protein_flags = group_by(observations, *PROTEIN_GROUP_KEYS).apply(
        observations, flag_quantified
    )
    return protein_flags.groupBy("sample").agg(
        *(F.count_if(name).alias(name) for name in evidence_filters),
        F.count_if(F.col("by_both") & ~F.col("by_peptides")).alias("gained"),
        F.count_if(F.col("by_peptides") & ~F.col("by_both")).alias("lost"),
    )


def rank_rejected_ions(values: DataFrame, rule: FenceRule = FenceRule()) -> DataFrame:
    """Rank each peptide's fragment ions by how often the fences reject them across all samples.

    Ions with equal rejection rates share a rank and leave a gap after it, as in SQL ``RANK``.
    """

    def add_rank(df: DataFrame, peptide_groups: Groups) -> DataFrame:
        numbered = peptide_groups.running(
            df, [F.desc("rejected_share"), "fragment_str"], place=running_count()
        )
        tie_groups = peptide_groups.refine(numbered, "rejected_share")
        return tie_groups.attach(
            numbered, ion_rank=F.min(F.col("place").cast("long"))
        ).select(*df.columns, "ion_rank")

    tested_fragments = _score_observations(values, rule).filter(
        is_fragment() & (F.col("num_obs") >= rule.min_obs)
    )
    ion_stats = materialize(
        tested_fragments.dropna(subset=["peptide_seq", "fragment_str"])
        .groupBy("peptide_seq", "fragment_str")
        .agg(
            F.count("*").alias("tested"),
            F.count_if(~fences.is_within_fences(rule)).alias("rejected"),
            F.count_distinct("sample").alias("samples"),
        )
        .withColumn("rejected_share", F.col("rejected") / F.col("tested"))
    )
    return group_by(ion_stats, "peptide_seq").apply(ion_stats, add_rank)


def sample_for_inspection(
    values: DataFrame, size: int = 5, seed: int = 0, rule: FenceRule = FenceRule()
) -> DataFrame:
    """Draw ``size`` passing and ``size`` rejected observations uniformly at random from every sample.

    Rows are ordered by a hash of their identifying columns, so the result depends only on the data and the seed.
    """
    id_cols = ("obs_type", *source_order_columns(values))
    stratum_keys = ["sample", "passed"]
    scored = materialize(
        _score_observations(values, rule).select(
            *id_cols, *stratum_keys, "protein_entry", "ratio"
        )
    )
    sampled = top_n_per_group(
        scored,
        stratum_keys,
        [F.xxhash64(F.lit(seed), "sample", *id_cols), *id_cols],
        size,
    )
    stratum_sizes = scored.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        *scored.columns, "stratum_size"
    )
