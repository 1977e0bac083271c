"""Exact per-group operations that stay distributed under data skew.

Windows, exact percentiles and joins send an entire group to one task. That is fastest for a
project's many small groups, but fails for its standard sample, which is measured thousands of
times. ``group_by`` therefore counts the rows per group first and returns one of three strategies
with the same interface:

* ``SmallGroups``: every group fits in a task, so plain windows and aggregates share one shuffle.
* ``LargeGroups``: no group is ever collected into a single task.
* ``MixedGroups``: routes each row to one of the other two and unions the results.

All three return the same results, so an algorithm is written once and works for any group size.
"""

import math
import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratioquant.functions.numeric import sum_or_zero
from ratioquant.operators import quantiles
from ratioquant.operators.joins import null_safe_join
from ratioquant.operators.measures import (
    Measure,
    Quantile,
    RunningAggregate,
    running_count,
)
from ratioquant.operators.ordered import (
    SortOrder,
    add_running_by_chunk,
    add_running_by_window,
)
from ratioquant.session import (
    materialize,
    get_max_broadcast_rows,
    get_max_group_rows,
    task_count,
)

# A few large groups are selected with a filter, which is pushed down to the file scan. Beyond that,
# their keys are joined from an inline table in the query plan, and beyond that from a materialized table.
_MAX_FILTERED_GROUPS = 8
_MAX_INLINE_GROUPS = 1000

# Salt buckets (slices) are hash-partitioned, so they must be small enough for several to share a partition.
_SLICES_PER_TASK = 4

# Smaller tasks are not worth the overhead, however low the group size limit is set.
_MIN_TASK_ROWS = 500


@dataclass(eq=False)
class Groups(ABC):
    """A grouping of a table by ``keys``, with null treated as a regular key value.

    An instance can be reused for any table whose groups are no larger than those originally counted,
    such as a filtered or aggregated version of the same rows.
    """

    keys: tuple[str, ...]

    # Within ``apply``: whether one group may span several partitions after ``arrange``.
    are_split: ClassVar[bool] = True

    def apply(
        self, rows: DataFrame, func: Callable[[DataFrame, "Groups"], DataFrame]
    ) -> DataFrame:
        """Run several per-group steps together, so that rows are split by group size only once."""
        return func(rows, self)

    def refine(self, rows: DataFrame, *keys: str) -> "Groups":
        """Add grouping keys. Skips the count if the current groups are already small."""
        return group_by(rows, *self.keys, *keys)

    def recount(self, reduced: DataFrame) -> tuple[DataFrame, "Groups"]:
        """Return an expensive, reduced DataFrame and its groups, materializing it only if it must be counted."""
        reduced = materialize(reduced)
        return reduced, group_by(reduced, *self.keys)

    def colocate(self, rows: DataFrame, table: DataFrame | None = None) -> DataFrame:
        """Within ``apply``, repartition small groups by key so that later steps on finer keys need no shuffle.

        An optional ``table`` is joined without shuffling the rows again. It must have at most one row
        per group and no null keys.
        """
        return rows if table is None else self.lookup(rows, table)

    @abstractmethod
    def aggregate(self, rows: DataFrame, /, **measures: Measure) -> DataFrame:
        """Return one row per group with its keys and measures."""

    @abstractmethod
    def attach(self, rows: DataFrame, /, **measures: Measure) -> DataFrame:
        """Add group-level measures to every row. Each must be a quantile or a single aggregate function."""

    @abstractmethod
    def running(
        self, rows: DataFrame, order: SortOrder, /, **measures: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates to every row, sorted by ``order``, which must be unique within a group.

        The result is partitioned in the same way as by ``arrange``.
        """

    @abstractmethod
    def arrange(self, rows: DataFrame, order: SortOrder) -> DataFrame:
        """Put each small group in one partition and range-partition each large group by ``order``."""

    @abstractmethod
    def lookup(self, rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        """Join a lookup table with at most one row per group, using null-safe key equality."""


@dataclass(eq=False)
class SmallGroups(Groups):
    """Groups that each fit in a single task. ``total_rows`` is their combined row count, if known."""

    total_rows: int = 0
    are_split = False

    def refine(self, rows, *keys):
        return SmallGroups((*self.keys, *keys), self.total_rows)

    def recount(self, reduced):
        return reduced, self

    def colocate(self, rows, table=None):
        spark = rows.sparkSession
        rows = rows.repartition(
            max(task_count(spark), _num_tasks(spark, self.total_rows)), *self.keys
        )
        return rows if table is None else rows.join(table, list(self.keys), "left")

    def aggregate(self, rows, /, **measures):
        return rows.groupBy(*self.keys).agg(
            *(
                _to_in_memory_aggregate(measure).alias(name)
                for name, measure in measures.items()
            )
        )

    def attach(self, rows, /, **measures):
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {
                name: _to_in_memory_aggregate(measure).over(window)
                for name, measure in measures.items()
            }
        )

    def running(self, rows, order, /, **measures):
        return add_running_by_window(rows, self.keys, order, measures)

    def arrange(self, rows, order):
        return self.colocate(rows)

    def lookup(self, rows, table, how="left"):
        return null_safe_join(rows, table, self.keys, how)


@dataclass(eq=False)
class LargeGroups(Groups):
    """Skewed groups that are each processed by multiple tasks.

    ``sizes`` holds the keys and row count (``_rows``) of all ``count`` groups. If there are only a
    few, ``condition`` is a predicate that matches exactly their rows.
    """

    sizes: DataFrame
    count: int
    total_rows: int
    most_rows: int
    condition: Column | None = None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows outside these groups and the rows inside them."""
        if self.condition is not None:
            return rows.filter(~self.condition), rows.filter(self.condition)
        return self.join_listed(rows, self.sizes, "anti"), self.join_listed(
            rows, self.sizes, "semi"
        )

    def aggregate(self, rows, /, **measures):
        native_groups = SmallGroups(self.keys)
        quantile_measures = {
            name: measure
            for name, measure in measures.items()
            if isinstance(measure, Quantile)
        }
        if not quantile_measures:
            return native_groups.aggregate(rows, **measures)
        sketch_aggs = F.struct(
            *(
                quantiles.sketch_brackets(quantile).alias(name)
                for name, quantile in quantile_measures.items()
            )
        )
        rows = self.join_listed(
            rows,
            materialize(native_groups.aggregate(rows, _outlines=sketch_aggs)),
            "inner",
        )
        sketches = F.col("_outlines")
        clamped = {
            name: quantiles.clamp_to_brackets(quantile, sketches[name])
            for name, quantile in quantile_measures.items()
        }
        if self.most_rows * max(
            map(quantiles.share_left, quantile_measures.values())
        ) <= get_max_group_rows(rows.sparkSession):
            return native_groups.aggregate(rows, **measures | clamped)

        additive_measures = {
            name: measure
            for name, measure in measures.items()
            if name not in quantile_measures
        }
        result = native_groups.aggregate(rows, _rows=F.count("*"), **additive_measures)
        for name, quantile in clamped.items():
            exact_quantile = quantiles.compute_quantile_by_sort(
                rows, self.keys, quantile, sketches[name]["total"], self._chunks
            )
            result = null_safe_join(
                result,
                exact_quantile.withColumnRenamed("quantile", name),
                self.keys,
                "left",
            )
        return result.select(*self.keys, *measures)

    def attach(self, rows, /, **measures):
        return self.join_listed(
            rows.drop(*measures), materialize(self.aggregate(rows, **measures)), "left"
        )

    def running(self, rows, order, /, **measures):
        return add_running_by_chunk(rows, self.keys, order, measures, self._chunks)

    def arrange(self, rows, order):
        return rows.repartitionByRange(self._chunks, *self.keys, *order)

    def lookup(self, rows, table, how="left"):
        _, large_group_table = self.split(table)
        return self.join_listed(rows, large_group_table, how)

    def join_listed(self, rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Join a table of only large groups, with at most one row each. Broadcast it if within the limit."""
        if self.count <= get_max_broadcast_rows(rows.sparkSession):
            return null_safe_join(rows, F.broadcast(table), self.keys, how)
        return self.join_salted(rows, table, how)

    def join_salted(self, rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Run a salted shuffle join, splitting large groups into buckets and replicating their ``table`` row to each.

        The salt is derived from the row's partition ID. This distributes even identical rows and,
        unlike a random salt, stays the same when a task is retried.
        """

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_bucket_counts = null_safe_join(
                df, F.broadcast(self._slices), self.keys, "left"
            )
            return with_bucket_counts.withColumn("_salt", salt).drop("_slices")

        num_buckets = F.coalesce("_slices", F.lit(1))
        salted_rows = add_salt(rows, F.pmod(F.spark_partition_id(), num_buckets))
        replicated_table = add_salt(
            table, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return null_safe_join(
            salted_rows, replicated_table, (*self.keys, "_salt"), how
        ).drop("_salt")

    @cached_property
    def _slices(self) -> DataFrame:
        """The number of salt buckets for each of the largest groups, up to the broadcast row limit.

        Any remaining group holds too small a fraction of the rows to skew a shuffle.
        """
        spark = self.sizes.sparkSession
        largest_groups = self.sizes
        if self.count > get_max_broadcast_rows(spark):
            largest_groups = materialize(
                largest_groups.orderBy(F.desc("_rows")).limit(
                    get_max_broadcast_rows(spark)
                )
            )
        num_buckets = F.ceil(
            F.col("_rows") * _SLICES_PER_TASK / get_max_group_rows(spark)
        )
        return largest_groups.select(*self.keys, num_buckets.alias("_slices"))

    @property
    def _chunks(self) -> int:
        spark = self.sizes.sparkSession
        return max(
            _num_tasks(spark, self.total_rows), spark.sparkContext.defaultParallelism
        )


@dataclass(eq=False)
class MixedGroups(Groups):
    """A mix of ``small`` and ``large`` groups, each handled by its own strategy."""

    small: SmallGroups
    large: LargeGroups

    def apply(self, rows, func):
        small_rows, large_rows = self.large.split(rows)
        return func(small_rows, self.small).unionByName(func(large_rows, self.large))

    def aggregate(self, rows, /, **measures):
        return self.apply(
            rows, lambda subset, groups: groups.aggregate(subset, **measures)
        )

    def attach(self, rows, /, **measures):
        return self.apply(
            rows, lambda subset, groups: groups.attach(subset, **measures)
        )

    def running(self, rows, order, /, **measures):
        return self.apply(
            rows, lambda subset, groups: groups.running(subset, order, **measures)
        )

    def arrange(self, rows, order):
        return self.apply(rows, lambda subset, groups: groups.arrange(subset, order))

    def lookup(self, rows, table, how="left"):
        return self.large.join_salted(rows, table, how)


def group_by(rows: DataFrame, *keys: str, at_most: int | None = None) -> Groups:
    """Count the rows per key, reading only the key columns, and choose a grouping strategy.

    Triggers a Spark job unless ``at_most``, a known upper bound on group size, is within the group
    size limit. Materialize ``rows`` first if they are expensive to recompute.
    """
    if at_most is not None and at_most <= get_max_group_rows(rows.sparkSession):
        return SmallGroups(keys)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    is_large = F.col("_rows") > get_max_group_rows(rows.sparkSession)
    # Roll all small groups up into one row, so the same job also returns their total row count.
    rolled_up = sizes.groupBy(
        is_large.alias("_large"),
        *(F.when(is_large, F.col(key)).alias(key) for key in keys),
    )
    collected = (
        rolled_up.agg(F.sum("_rows").alias("_rows"))
        .orderBy("_large")
        .limit(_MAX_INLINE_GROUPS + 2)
        .toArrow()
    )
    small = SmallGroups(
        keys,
        sum(row["_rows"] for row in collected[:1].to_pylist() if not row["_large"]),
    )
    large = collect_large_groups(
        sizes.filter(is_large),
        keys,
        collected.filter(collected["_large"]).drop_columns("_large"),
    )
    return MixedGroups(keys, small, large) if large else small


def collect_large_groups(
    sizes: DataFrame, keys: Sequence[str], collected: pa.Table | None = None
) -> LargeGroups | None:
    """Build ``LargeGroups`` from a table of keys and ``_rows`` counts, or return None if it is empty.

    Pass ``collected`` if the first rows of ``sizes`` are already on the driver.
    """
    if collected is None:
        collected = sizes.limit(_MAX_INLINE_GROUPS + 1).toArrow()
    row_counts = collected["_rows"].to_pylist()
    if not row_counts:
        return None
    if len(row_counts) <= _MAX_INLINE_GROUPS:
        inline_sizes = sizes.sparkSession.createDataFrame(collected, sizes.schema)
        return LargeGroups(
            tuple(keys),
            inline_sizes,
            len(row_counts),
            sum(row_counts),
            max(row_counts),
            _build_key_filter(collected.select(keys)),
        )
    sizes = materialize(sizes)
    return LargeGroups(
        tuple(keys),
        sizes,
        *sizes.agg(F.count("*"), F.sum("_rows"), F.max("_rows")).first(),
    )


def _build_key_filter(key_table: pa.Table) -> Column | None:
    """Build a predicate matching the given keys; None if there are too many or their literals may be inexact."""
    has_exact_literals = all(
        pa.types.is_string(dtype) or pa.types.is_integer(dtype)
        for dtype in key_table.schema.types
    )
    if not has_exact_literals or key_table.num_rows > _MAX_FILTERED_GROUPS:
        return None
    group_predicates = (
        [F.col(key).eqNullSafe(value) for key, value in group.items()]
        for group in key_table.to_pylist()
    )
    return reduce(
        operator.or_,
        (reduce(operator.and_, predicates) for predicates in group_predicates),
    )


def join_dimension(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join a narrow dimension table with one row per key, by broadcast if small and by ``Groups.lookup`` otherwise.

    Each array element counts as one row towards the broadcast limit. ``counted`` is an optional,
    cheaper table in which to count group sizes; it must contain at least the keys of ``rows``.
    """
    array_columns = [name for name, dtype in table.dtypes if dtype.startswith("array")]
    effective_row_count = sum(
        (sum_or_zero(F.array_size(name)) for name in array_columns), F.count("*")
    )
    if table.agg(effective_row_count).first()[0] <= get_max_broadcast_rows(
        rows.sparkSession
    ):
        return null_safe_join(rows, F.broadcast(table), keys, how)
    return group_by(rows if counted is None else counted, *keys).lookup(
        rows, table, how
    )


def add_row_numbers(
    rows: DataFrame,
    groups: Groups,
    order: SortOrder,
    name: str,
    table: DataFrame | None = None,
    **further: RunningAggregate,
) -> DataFrame:
    """Number each group's rows from 1 and leave them partitioned for writing. For ``table``, see ``colocate``."""
    measures = {name: running_count(), **further}
    return groups.apply(
        rows,
        lambda subset, strategy: strategy.running(
            strategy.colocate(subset, table), order, **measures
        ),
    )


def _num_tasks(spark: SparkSession, rows: int) -> int:
    return math.ceil(rows / max(get_max_group_rows(spark), _MIN_TASK_ROWS))


def _to_in_memory_aggregate(measure: Measure) -> Column:
    return measure.in_memory() if isinstance(measure, Quantile) else measure
