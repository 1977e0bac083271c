"""Retention time prediction from peptide sequences, for flagging hits that elute far from the expected time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.functions.numeric import is_finite, root_mean_square
from ratioquant.learning.crossfit import (
    Features,
    FoldModels,
    fit_regressions,
    write_metrics,
)
from ratioquant.operators.groups import group_by
from ratioquant.operators.measures import median
from ratioquant.operators.quality import drop_decoys
from ratioquant.session import materialize
from ratioquant.sources.store import Store

# The one-letter codes of the twenty standard amino acids.
AMINO_ACIDS = "ACDEFGHIKLMNPQRSTVWY"


def sequence_features() -> Features:
    """Build amino acid count features, since each residue contributes additively to retention time."""
    sequence = F.upper("peptide_seq")
    return {
        acid: F.length(sequence) - F.length(F.replace(sequence, F.lit(acid)))
        for acid in AMINO_ACIDS
    }


def add_predicted_time(peptides: DataFrame, models: FoldModels) -> DataFrame:
    """Add ``predicted_sec`` to any DataFrame with a ``peptide_seq`` column."""
    return peptides.withColumn(
        "predicted_sec", models.predict(sequence_features(), "peptide_seq")
    )


def train_retention_model(
    hits: DataFrame, output: str, min_score: float = 7.0
) -> DataFrame:
    """Return the median retention time and out-of-fold prediction for each confidently identified peptide.

    Writes the models and their out-of-fold error metrics to ``output``.
    """
    spark = hits.sparkSession
    confident_hits = drop_decoys(hits).filter(
        is_finite("score") & (F.col("score") >= min_score)
    )
    valid_hits = confident_hits.filter(
        (F.col("peptide_seq") != "") & F.col("retention_sec").isNotNull()
    )
    peptides = materialize(
        group_by(valid_hits, "peptide_seq").aggregate(
            valid_hits, hits=F.count("*"), observed_sec=median("retention_sec")
        )
    )
    models = fit_regressions(
        peptides, sequence_features(), F.col("observed_sec"), "peptide_seq"
    )
    predictions = add_predicted_time(peptides, models)
    abs_error = F.abs(F.col("predicted_sec") - F.col("observed_sec"))
    metrics = predictions.agg(
        F.percentile_approx(abs_error, 0.5).alias("median_error_sec"),
        root_mean_square(abs_error).alias("rms_error_sec"),
    )
    with Store(spark, output).commit() as folder:
        models.write(spark, folder)
        write_metrics(spark, folder, **metrics.first().asDict())
    return predictions
