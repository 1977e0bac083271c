"""Confidence scores for peptide hits, from a classifier trained to separate targets from decoys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.functions.numeric import clip, finite_or_null, is_true, is_finite
from ratioquant.learning.crossfit import (
    Features,
    FoldModels,
    compute_roc_auc,
    fit_classifiers,
    write_metrics,
)
from ratioquant.operators.quality import is_decoy
from ratioquant.sources.store import Store


def hit_features() -> Features:
    """Build features from a hit's measurements, excluding anything that would leak the target/decoy label.

    True hits have small mass errors and tend to have a partner in the other channel, a typical
    charge, and mobility and retention consistent with their size. Quadratic and interaction terms
    let a linear model capture deviations in either direction.
    """
    mass_error = F.abs(finite_or_null("precursor_ppm"))
    length = F.log(F.length("peptide_seq") / 13)
    charge = F.log(F.col("charge") / 2)
    drift = F.log(F.col("drift_bin") / 70)
    retention = F.col("retention_sec") / 3600 - 0.75
    return {
        "score": F.col("score"),
        "mass_error": clip(mass_error, 0, 20),
        "mass_error_missing": mass_error.isNull(),
        "has_ratio": is_true(is_finite("ratio")),
        "length": length,
        "charge": charge,
        "drift": drift,
        "retention": retention,
        "length_squared": length * length,
        "charge_squared": charge * charge,
        "drift_squared": drift * drift,
        "retention_squared": retention * retention,
        "retention_by_length": retention * length,
        "drift_by_length": drift * length,
        "drift_by_charge": drift * charge,
        "length_by_charge": length * charge,
    }


def add_confidence(hits: DataFrame, models: FoldModels) -> DataFrame:
    """Add a ``confidence`` column between 0 and 1 to hits from any run, including runs not used in training."""
    return hits.withColumn("confidence", models.probability(hit_features(), "sample"))


def rescore(hits: DataFrame, output: str) -> DataFrame:
    """Add an out-of-fold confidence to every scored hit, with folds split by sample.

    Writes the models and the ROC AUC of the original and new scores to ``output``.
    """
    spark = hits.sparkSession
    is_target = ~F.col("is_decoy")
    scored = hits.filter(is_finite("score")).withColumn("is_decoy", is_decoy())
    models = fit_classifiers(scored, hit_features(), is_target, "sample")
    rescored = add_confidence(scored, models)
    with Store(spark, output).commit() as folder:
        models.write(spark, folder)
        auc_metrics = {
            f"auc_{score}": compute_roc_auc(rescored, score, is_target)
            for score in ("score", "confidence")
        }
        write_metrics(spark, folder, **auc_metrics)
    return rescored
