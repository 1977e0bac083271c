"""Specifications for non-additive per-group measures: quantiles and running aggregates."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratioquant.functions.numeric import ColumnOrName, as_column


@dataclass(frozen=True, eq=False)
class Quantile:
    """Exact, linearly interpolated quantiles of the non-null values.

    A single probability in ``at`` yields a scalar and a tuple yields an array. ``weight`` is a
    frequency weight: the number of observations each row represents.
    """

    value: ColumnOrName
    at: float | tuple[float, ...]
    weight: ColumnOrName | None = None

    @property
    def probabilities(self) -> tuple[float, ...]:
        return self.at if isinstance(self.at, tuple) else (self.at,)

    @property
    def copies(self) -> Column:
        return F.lit(1) if self.weight is None else as_column(self.weight)

    def in_memory(self) -> Column:
        """Return Spark's built-in percentile aggregate, which holds a group's distinct values in one task."""
        return F.percentile(as_column(self.value), self.at, self.copies)


def median(value: ColumnOrName, weight: ColumnOrName | None = None) -> Quantile:
    return Quantile(value, 0.5, weight)


def quartiles(value: ColumnOrName, weight: ColumnOrName | None = None) -> Quantile:
    return Quantile(value, (0.25, 0.5, 0.75), weight)


Measure = Column | Quantile


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A cumulative aggregate over the rows of a group, up to and including the current row.

    ``reduce`` aggregates a range of rows, and ``combine`` merges the partial results of two ranges.
    """

    value: Column
    reduce: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    counts_rows: bool = False


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right),
    )


def running_count() -> RunningAggregate:
    """Return a running aggregate for the 1-based row number within a group."""
    return replace(running_sum(F.lit(1)), counts_rows=True)


def running_min(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.min, F.least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max, F.greatest)
