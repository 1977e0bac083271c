"""Ranks and running aggregates that do not require a group or table to fit in one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratioquant.functions.numeric import ColumnOrName
from ratioquant.operators.joins import null_safe_join
from ratioquant.operators.measures import RunningAggregate
from ratioquant.session import materialize, task_count

SortOrder = Sequence[ColumnOrName]


def add_running_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates using a plain window, for groups that fit in a single task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {
            name: measure.reduce(measure.value).over(window)
            for name, measure in measures.items()
        }
    )


def add_running_by_chunk(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, RunningAggregate],
    num_chunks: int,
) -> DataFrame:
    """Add running aggregates with a distributed prefix scan over range-partitioned chunks.

    Each chunk is aggregated locally and combined with the totals of the preceding chunks. Range
    boundaries are sampled, so the chunks are materialized to keep them stable across task retries.
    Intended for groups at least as large as a chunk, which limits the broadcast to two rows per chunk.
    The output partitions are the chunks, in order. Counts are derived from row positions within a
    chunk; only other measures need a window, and therefore a second shuffle.
    """
    sorted_rows = rows.repartitionByRange(
        num_chunks, *keys, *order
    ).sortWithinPartitions(*keys, *order)
    position_columns = {
        "_chunk": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    chunked = materialize(sorted_rows.withColumns(position_columns))
    chunk_keys = ("_chunk", *keys)
    prefix_measures = {
        f"_carried_{name}": measure for name, measure in measures.items()
    }
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = (
        chunked.groupBy(*chunk_keys)
        .agg(
            F.min("_place").alias("_first"),
            *(
                measure.reduce(measure.value).alias(name)
                for name, measure in prefix_measures.items()
            ),
        )
        .withColumns(
            {
                name: measure.reduce(F.col(name)).over(preceding_chunks)
                for name, measure in prefix_measures.items()
            }
        )
    )
    if window_measures := {
        name: measure for name, measure in measures.items() if not measure.counts_rows
    }:
        chunked = add_running_by_window(
            chunked.repartitionById(num_chunks, "_chunk"),
            chunk_keys,
            ["_place"],
            window_measures,
        )
    local_totals = {
        name: (
            F.col(name)
            if name in window_measures
            else F.col("_place") - F.col("_first") + 1
        )
        for name in measures
    }
    return (
        null_safe_join(chunked, F.broadcast(prefix_totals), chunk_keys, "left")
        .withColumns(
            {
                name: measure.combine(F.col(f"_carried_{name}"), local_totals[name])
                for name, measure in measures.items()
            }
        )
        .drop("_chunk", "_place", "_first", *prefix_measures)
    )


def add_running_global(
    rows: DataFrame, order: SortOrder, /, **measures: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the whole table, sorted by ``order``, which must be unique."""
    single_group = rows.withColumn("_whole", F.lit(True))
    return add_running_by_chunk(
        single_group, ["_whole"], order, measures, task_count(rows.sparkSession)
    ).drop("_whole")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    count: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_column``.

    Spark pushes rank limits of up to 1000 below the shuffle, so each task shuffles at most
    ``count`` rows of a large group.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= count
    )
