"""The risk that a fragment pair is distorted, for proteins with too few ratios to tell by fences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.functions.numeric import indicator, clip, finite_or_null, is_positive
from ratioquant.learning.crossfit import (
    HELD_OUT,
    Features,
    FoldModels,
    compute_roc_auc,
    fit_classifiers,
    assign_fold,
    write_metrics,
)
from ratioquant.operators.groups import group_by, join_dimension
from ratioquant.operators.measures import median
from ratioquant.schema import PROTEIN_GROUP_KEYS
from ratioquant.session import materialize
from ratioquant.sources.store import Store
from ratioquant.sources.tables import write_table

_NUM_FOLDS = 3
_ION_KEYS = ("peptide_seq", "fragment_str")

# Smooth each ion's outlier rate with a prior of ten pairs at a 5% outlier rate.
_PRIOR_PAIRS, _PRIOR_SHARE = 10, 0.05


def pair_features() -> Features:
    """Build features for weak or imbalanced signals, mass errors, short fragments and the ion's out-of-fold outlier rate."""
    log_light = F.log2(finite_or_null("intensity_light"))
    log_heavy = F.log2(finite_or_null("intensity_heavy"))
    ppm_errors = [
        clip(F.abs(finite_or_null(f"product_ppm_{channel}")), 0, 20)
        for channel in ("light", "heavy")
    ]
    imbalance = clip(log_light - log_heavy, -6, 6)
    return {
        "weaker_signal": F.least(log_light, log_heavy) - 10,
        "imbalance": F.abs(imbalance),
        "imbalance_squared": imbalance * imbalance,
        "signal_missing": imbalance.isNull(),
        "larger_error": F.greatest(*ppm_errors),
        "smaller_error": F.least(*ppm_errors),
        "error_of_stronger_side": F.when(imbalance > 0, ppm_errors[0]).otherwise(
            ppm_errors[1]
        ),
        "match_types_differ": F.col("match_type_heavy") != F.col("match_type_light"),
        "fragment_shortness": F.try_divide(F.lit(1), F.length("fragment_seq")),
        "ion_record": (_out_of_fold_count("outliers") + _PRIOR_PAIRS * _PRIOR_SHARE)
        / (_out_of_fold_count("labelled") + _PRIOR_PAIRS),
    }


def _count_ion_outliers_by_fold(pairs_df: DataFrame) -> DataFrame:
    """Count each ion's ``labelled`` pairs and ``outliers`` in each fold of samples."""
    fold_labels = [
        F.when(assign_fold("sample", _NUM_FOLDS) == fold, F.col("is_outlier"))
        for fold in range(_NUM_FOLDS)
    ]
    return pairs_df.groupBy(*_ION_KEYS).agg(
        F.array(*map(F.count, fold_labels)).alias("labelled"),
        F.array(*map(F.count_if, fold_labels)).alias("outliers"),
    )


def _out_of_fold_count(counts_col: str) -> Column:
    """Sum an ion's per-fold counts, excluding the row's own fold and the held-out fold."""
    fold_masks = [
        (assign_fold("sample", _NUM_FOLDS) != fold) & (F.col(HELD_OUT) != fold)
        for fold in range(_NUM_FOLDS)
    ]
    return F.zeroifnull(
        sum(
            F.col(counts_col)[fold] * indicator(mask)
            for fold, mask in enumerate(fold_masks)
        )
    )


def label_outliers(
    pairs_df: DataFrame, factor: float = 2.0, min_pairs: int = 3
) -> DataFrame:
    """Return the valid pairs with ``is_outlier``, true if the ratio is over ``factor``-fold from the protein's median.

    The label is null if the protein has fewer than ``min_pairs`` pairs in the sample.
    """
    valid_df = pairs_df.filter(
        F.col("protein_entry").isNotNull() & is_positive("pair_ratio")
    )
    ratio = F.col("pair_ratio")
    median_ratio = F.col("center")
    label = F.when(
        F.col("pool_size") >= min_pairs,
        (ratio > median_ratio * factor) | (ratio < median_ratio / factor),
    )
    with_stats_df = group_by(valid_df, *PROTEIN_GROUP_KEYS).attach(
        valid_df, center=median(ratio), pool_size=F.count("*")
    )
    return with_stats_df.withColumn("is_outlier", label).drop("center", "pool_size")


def _with_risk(with_counts_df: DataFrame, models: FoldModels) -> DataFrame:
    with_fold_df = with_counts_df.withColumn(
        HELD_OUT, assign_fold("sample", _NUM_FOLDS)
    )
    scored_df = with_fold_df.withColumn(
        "risk", models.probability(pair_features(), "sample")
    )
    return scored_df.drop(HELD_OUT, "labelled", "outliers")


def add_risk(pairs_df: DataFrame, output: str) -> DataFrame:
    """Add a ``risk`` score from 0 to 1 to the pairs of new samples, using the models stored in ``output``."""
    spark = pairs_df.sparkSession
    ion_counts_df = spark.read.parquet(f"{Store(spark, output).latest()}/ion_records")
    return _with_risk(
        join_dimension(pairs_df, ion_counts_df, _ION_KEYS),
        FoldModels.load(spark, output),
    )


def estimate_risk(pairs_df: DataFrame, output: str) -> DataFrame:
    """Score every valid pair's outlier risk with a model that was not trained on its sample.

    The models and their ROC AUC over the labelled pairs are written to ``output``.
    """
    spark = pairs_df.sparkSession
    label = F.col("is_outlier")
    labelled_df = materialize(label_outliers(pairs_df))
    with Store(spark, output).commit() as version_dir:
        with_counts_df = join_dimension(
            labelled_df,
            write_table(
                _count_ion_outliers_by_fold(labelled_df), f"{version_dir}/ion_records"
            ),
            _ION_KEYS,
        )
        models = fit_classifiers(
            with_counts_df, pair_features(), label, "sample", _NUM_FOLDS
        )
        scored_df = _with_risk(with_counts_df, models)
        models.write(spark, version_dir)
        write_metrics(
            spark, version_dir, auc_risk=compute_roc_auc(scored_df, "risk", label)
        )
    return scored_df
