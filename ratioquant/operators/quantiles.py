"""Exact quantiles for groups that are too large for a single task.

The first pass uses an approximate sketch of each group to find a narrow bracket around every requested
quantile. The second pass clamps values outside the brackets to a bracket edge. Clamping never moves a
value across a quantile, so the results stay exact, while map-side aggregation can reduce nearly all
rows to a few counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.functions.numeric import as_column, interpolate
from ratioquant.operators.measures import Quantile, running_sum
from ratioquant.operators.ordered import add_running_by_chunk

# The sketch's relative rank error is at most 1 / accuracy. For groups of at least _MIN_ROWS rows, the
# approximate quantiles at probability +/- margin therefore enclose the exact one with rows to spare.
_SKETCH_ACCURACY = 1000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY
_MIN_ROWS = 5 * _SKETCH_ACCURACY


def sketch_brackets(quantile: Quantile) -> Column:
    """Aggregate a group into its ``total`` value count and bracket ``edges`` (null for small or weighted groups)."""
    value = as_column(quantile.value).cast("double")
    total_count = F.sum(F.when(value.isNotNull(), quantile.copies))
    edges = F.lit(None).cast("array<double>")
    if quantile.weight is None:
        edge_probabilities = [
            min(max(probability + offset, 0.0), 1.0)
            for probability in sorted(quantile.probabilities)
            for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
        ]
        edges = F.when(
            total_count >= _MIN_ROWS,
            F.percentile_approx(value, edge_probabilities, _SKETCH_ACCURACY),
        )
    return F.struct(total_count.alias("total"), edges.alias("edges"))


def clamp_to_brackets(quantile: Quantile, sketch: Column) -> Quantile:
    """Return an equivalent quantile with values outside the brackets clamped to the next edge, or else the last."""
    value = as_column(quantile.value).cast("double")
    edges = sketch["edges"]
    clamped = F.when(edges.isNull() | value.isNull(), value)
    for bracket in range(len(quantile.probabilities)):
        clamped = clamped.when(
            value <= edges[2 * bracket + 1], F.greatest(value, edges[2 * bracket])
        )
    return Quantile(
        clamped.otherwise(F.element_at(edges, -1)), quantile.at, quantile.weight
    )


def share_left(quantile: Quantile) -> float:
    """Return an upper bound on the fraction of a group's rows that remain distinct after clamping."""
    return (
        1.0
        if quantile.weight is not None
        else len(quantile.probabilities) * 2 * (_BRACKET_MARGIN + 1 / _SKETCH_ACCURACY)
    )


def compute_quantile_by_sort(
    df: DataFrame,
    keys: Sequence[str],
    quantile: Quantile,
    total_count: Column,
    num_chunks: int,
) -> DataFrame:
    """Return the keys and ``quantile`` of each group, using a distributed sort of its distinct values."""
    value_counts = (
        df.groupBy(
            *keys,
            total_count.alias("_total"),
            as_column(quantile.value).alias("_value")
        )
        .agg(F.sum(quantile.copies).alias("_copies"))
        .filter(F.col("_value").isNotNull())
    )
    ranked = add_running_by_chunk(
        value_counts, keys, ["_value"], {"_rank": running_sum("_copies")}, num_chunks
    )

    def quantile_at(probability: float) -> Column:
        position = (F.col("_total") - 1) * probability
        lower, upper = (
            F.min(F.when(F.col("_rank") > round_fn(position), F.col("_value")))
            for round_fn in (F.floor, F.ceil)
        )
        return interpolate(lower, upper, position)

    exact_quantile = (
        F.array(*map(quantile_at, quantile.at))
        if isinstance(quantile.at, tuple)
        else quantile_at(quantile.at)
    )
    return (
        ranked.groupBy(*keys, "_total")
        .agg(exact_quantile.alias("quantile"))
        .drop("_total")
    )
