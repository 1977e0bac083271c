"""Cross-fitted linear models: each row is predicted by a model that was not trained on its group.

Fitting scans the input once or twice per fold, so pass a stored or materialized table.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.functions.numeric import finite_or_null
from ratioquant.operators.measures import running_sum
from ratioquant.operators.ordered import add_running_global
from ratioquant.session import run_concurrently
from ratioquant.sources.store import Store
from ratioquant.sources.tables import write_records

Features = Mapping[str, Column]

# Column that holds the held-out fold during fitting. Label-derived features must exclude that fold to avoid leakage.
HELD_OUT = "held_out"

_INTERCEPT = "(intercept)"


def assign_fold(group_col: str, folds: int) -> Column:
    return F.pmod(F.xxhash64(group_col), F.lit(folds))


def _finite_or_zero(feature: Column) -> Column:
    """Replace null and non-finite feature values with 0."""
    return F.coalesce(finite_or_null(feature.cast("double")), F.lit(0.0))


@dataclass(frozen=True)
class FoldModels:
    """The weights of one linear model per fold, each fitted on the groups in all other folds.

    A group, such as a sample, is assigned to a fold by hashing its name, so new groups can be scored
    in the same way. A fold without usable training data has only an intercept of 0.
    """

    weights: list[dict[str, float]]

    def predict(self, features: Features, group_col: str) -> Column:
        """Return the linear prediction as a column expression, so scoring takes one pass and no shuffle."""
        fold = assign_fold(group_col, len(self.weights))

        def get_weight(name: str) -> Column:
            return F.lit([model.get(name, 0.0) for model in self.weights])[fold]

        return sum(
            (
                get_weight(name) * _finite_or_zero(feature)
                for name, feature in features.items()
            ),
            get_weight(_INTERCEPT),
        )

    def probability(self, features: Features, group_col: str) -> Column:
        return 1 / (1 + F.exp(-self.predict(features, group_col)))

    def write(self, spark: SparkSession, folder: str) -> None:
        rows = [
            (fold, name, value)
            for fold, model in enumerate(self.weights)
            for name, value in model.items()
        ]
        write_records(
            spark, rows, "fold int, feature string, weight double", f"{folder}/models"
        )

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "FoldModels":
        """Load the models from the latest version committed to ``output``."""
        weights: dict[int, dict[str, float]] = {}
        for row in spark.read.parquet(
            f"{Store(spark, output).latest()}/models"
        ).collect():
            weights.setdefault(row.fold, {})[row.feature] = row.weight
        return cls([weights[fold] for fold in sorted(weights)])


def fit_classifiers(
    df: DataFrame, features: Features, label: Column, group_col: str, folds: int = 3
) -> FoldModels:
    """Fit one logistic regression per fold on a boolean label. If training data lacks a class, the probability is 0.5."""
    estimator_factory = partial(LogisticRegression, regParam=3e-3, tol=1e-4)
    return _fit_fold_models(
        df,
        features,
        label,
        group_col,
        folds,
        estimator_factory,
        lambda count, label_sum: 0 < label_sum < count,
    )


def fit_regressions(
    df: DataFrame,
    features: Features,
    label: Column,
    group_col: str,
    folds: int = 5,
    prior_rows: int = 0,
) -> FoldModels:
    """Fit lightly regularized ridge regressions, in one pass per fold.

    Weights shrink as if there were ``prior_rows`` extra rows with label 0, so small training sets predict near zero.
    """
    estimator_factory = partial(LinearRegression, solver="normal", regParam=0.01)
    return _fit_fold_models(
        df,
        features,
        label,
        group_col,
        folds,
        estimator_factory,
        lambda count, _: count > 0,
        prior_rows,
    )


def _fit_fold_models(
    df: DataFrame,
    features: Features,
    label: Column,
    group_col: str,
    folds: int,
    estimator_factory: Callable[[], Estimator],
    can_fit: Callable[[int, float], bool],
    prior_rows: int = 0,
) -> FoldModels:
    labelled_df = df.filter(label.isNotNull()).withColumns(
        {"fold": assign_fold(group_col, folds), "label": label.cast("double")}
    )
    fold_stats = (
        labelled_df.groupBy("fold")
        .agg(F.count("*").alias("rows"), F.sum("label").alias("label_sum"))
        .collect()
    )
    feature_vector = array_to_vector(
        F.array(*map(_finite_or_zero, features.values()))
    ).alias("features")

    def fit_fold(held_out_fold: int) -> dict[str, float]:
        train_stats = [stats for stats in fold_stats if stats.fold != held_out_fold]
        train_count = sum(stats.rows for stats in train_stats)
        if not can_fit(train_count, sum(stats.label_sum for stats in train_stats)):
            return {_INTERCEPT: 0.0}
        train_df = labelled_df.filter(F.col("fold") != held_out_fold).withColumn(
            HELD_OUT, F.lit(held_out_fold)
        )
        model = estimator_factory().fit(train_df.select("label", feature_vector))
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(features, model.coefficients.toArray().tolist())),
        }
        return {
            name: weight * train_count / (train_count + prior_rows)
            for name, weight in weights.items()
        }

    return FoldModels(
        run_concurrently(
            df.sparkSession, [partial(fit_fold, fold) for fold in range(folds)]
        )
    )


def compute_roc_auc(df: DataFrame, score_col: str, label: Column) -> float | None:
    """Compute the area under the ROC curve, counting ties as half. Return None unless both classes are present."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts_df = df.groupBy(score_col).agg(
        F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives")
    )
    cumulative_df = add_running_global(
        score_counts_df, [score_col], not_above=running_sum(negatives)
    )
    u_statistic = F.sum(positives * (F.col("not_above") - negatives / 2))
    return cumulative_df.agg(
        F.try_divide(u_statistic, F.sum(positives).cast("double") * F.sum(negatives))
    ).first()[0]


def write_metrics(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    """Write model evaluation metrics to the table ``folder/metrics``."""
    write_records(
        spark, list(metrics.items()), "metric string, value double", f"{folder}/metrics"
    )
