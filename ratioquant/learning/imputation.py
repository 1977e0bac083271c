"""Imputation of missing values in each study's protein-by-sample matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.analysis.studies import STUDY_PROTEIN_KEYS, normalized_arm
from ratioquant.functions.numeric import indicator
from ratioquant.learning.crossfit import fit_regressions, write_metrics
from ratioquant.operators.groups import group_by, join_dimension
from ratioquant.schema import PROTEIN_GROUP_KEYS
from ratioquant.session import materialize
from ratioquant.sources.store import Store

# Pseudocount that shrinks means toward zero, since most proteins do not change.
_SHRINKAGE = 0.3
_SAMPLES_PER_SLICE = 32

# Number of training cells at which the learned correction gets half weight.
_PRIOR_CELLS = 100


def impute(normalized_df: DataFrame, output: str) -> DataFrame:
    """Return every cell of every study with its ``observed`` and ``predicted`` values, coalesced as ``completed``.

    A cell is predicted from the same protein in the study's other samples: the mean of those in its
    own arm, plus a learned correction that uses the other arms. The correction is fitted on other
    studies, so a cell's value never leaks into its own prediction, even through the weights.
    The resulting held-out errors on the observed cells are written to ``output``.
    """
    spark = normalized_df.sparkSession
    observed = F.col("observed")
    cells_df = materialize(
        normalized_df.filter(F.col("study").isNotNull()).select(
            *PROTEIN_GROUP_KEYS,
            "study",
            normalized_arm().alias("arm"),
            F.col("centered").alias("observed")
        )
    )
    grid_df = materialize(
        _with_peer_stats(
            _build_sample_protein_grid(cells_df).join(
                cells_df.select(*PROTEIN_GROUP_KEYS, observed),
                list(PROTEIN_GROUP_KEYS),
                "left",
            )
        )
    )

    own_arm_mean = F.col("arm_sum") / (F.col("arm_count") + _SHRINKAGE)
    other_arms_mean = F.col("rest_sum") / (F.col("rest_count") + _SHRINKAGE)
    uncertainty = 1 / (F.col("arm_count") + 1)
    # A mix sample compares one culture against itself, so the other arms are poor predictors for it.
    is_comparable = indicator(~F.col("arm").eqNullSafe("mix"))
    features = {
        "own_arm": own_arm_mean,
        "own_arm_if_thin": own_arm_mean * uncertainty,
        "other_arms": other_arms_mean * is_comparable,
        "other_arms_if_thin": other_arms_mean * is_comparable * uncertainty,
    }
    models = fit_regressions(
        grid_df,
        features,
        observed - own_arm_mean,
        "study",
        folds=3,
        prior_rows=_PRIOR_CELLS,
    )
    predictions_df = grid_df.withColumn(
        "predicted", own_arm_mean + models.predict(features, "study")
    )
    metrics_df = predictions_df.agg(
        F.count(observed).cast("double").alias("withheld_cells"),
        F.avg(F.abs(F.col("predicted") - observed)).alias("mean_error"),
        F.avg(F.abs(observed)).alias("mean_error_of_zero"),
    )
    with Store(spark, output).commit() as version_dir:
        models.write(spark, version_dir)
        write_metrics(spark, version_dir, **metrics_df.first().asDict())
    return predictions_df.select(
        *PROTEIN_GROUP_KEYS,
        "study",
        observed,
        "predicted",
        F.coalesce(observed, "predicted").alias("completed")
    )


def _build_sample_protein_grid(cells_df: DataFrame) -> DataFrame:
    """Cross join each study's samples with its proteins, salting the join key by sample for large studies."""
    samples_df = cells_df.select("study", "sample", "arm").distinct()
    slice_counts_df = materialize(
        samples_df.groupBy("study").agg(
            F.ceil(F.count("*") / _SAMPLES_PER_SLICE).alias("slices")
        )
    )
    salted_samples_df = join_dimension(
        samples_df, slice_counts_df, ["study"]
    ).withColumn("slice", F.pmod(F.xxhash64("sample"), "slices"))
    replicated_proteins_df = join_dimension(
        cells_df.select(*STUDY_PROTEIN_KEYS).distinct(), slice_counts_df, ["study"]
    ).select(
        *STUDY_PROTEIN_KEYS,
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    )
    return salted_samples_df.join(replicated_proteins_df, ["study", "slice"]).select(
        *PROTEIN_GROUP_KEYS, "study", "arm"
    )


def _with_peer_stats(grid_df: DataFrame) -> DataFrame:
    """Add the protein's leave-one-out sum and count within the same arm, and its sum and count in the other arms."""
    grid_df = materialize(grid_df)
    protein_groups = group_by(grid_df, *STUDY_PROTEIN_KEYS)
    totals_df = protein_groups.attach(
        grid_df, rest_sum=F.sum("observed"), rest_count=F.count("observed")
    )
    totals_df = protein_groups.refine(grid_df, "arm").attach(
        totals_df, arm_sum=F.sum("observed"), arm_count=F.count("observed")
    )
    arm_sum = F.coalesce("arm_sum", F.lit(0.0))
    return totals_df.withColumns(
        {
            "rest_sum": F.col("rest_sum") - arm_sum,
            "rest_count": F.col("rest_count") - F.col("arm_count"),
            "arm_sum": arm_sum - F.coalesce("observed", F.lit(0.0)),
            "arm_count": F.col("arm_count") - indicator(F.col("observed").isNotNull()),
        }
    )
