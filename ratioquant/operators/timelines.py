"""As-of joins and trailing window aggregates over ordered groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratioquant.operators.groups import group_by
from ratioquant.operators.measures import running_count, running_max
from ratioquant.operators.ordered import SortOrder

_BLOCK_ROWS = 1000


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
    row_id_cols: Sequence[str],
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before the row's time.

    Ties on event time are broken by the highest values in the remaining columns. Rows and events are
    unioned into one timeline and the latest event is forward-filled, which avoids join fan-out.
    """
    payload_cols = [
        event_time_col,
        *(column for column in events.columns if column not in (key, event_time_col)),
    ]
    event_structs = events.select(
        key,
        F.col(event_time_col).alias("_time"),
        F.struct(*payload_cols).alias("_event"),
    )
    timeline = df.withColumn("_time", F.col(row_time_col)).unionByName(
        event_structs, allowMissingColumns=True
    )
    order = ["_time", F.desc_nulls_last("_event"), *row_id_cols]
    forward_filled = group_by(timeline, key).running(
        timeline, order, _latest=running_max("_event")
    )
    return forward_filled.filter(F.col("_event").isNull()).select(
        *df.columns, "_latest.*"
    )


def add_trailing_aggregates(
    df: DataFrame, key: str, order: SortOrder, count: int, /, **aggregates: Column
) -> DataFrame:
    """Add aggregates over a window of up to ``count`` preceding rows within each group.

    To bound the window partition size, each group is split into blocks of consecutive rows, and
    the last ``count`` rows of each block are replicated into the next one.
    """
    block_size = max(_BLOCK_ROWS, count)
    position = F.col("_position")
    primary_block = F.floor(position / block_size)
    window = Window.partitionBy(key, "_block").orderBy(position).rowsBetween(-count, -1)
    return (
        group_by(df, key)
        .running(df, order, _position=running_count())
        .withColumn(
            "_block",
            F.explode(
                F.sequence(primary_block, F.floor((position + count) / block_size))
            ),
        )
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(F.col("_block") == primary_block)
        .drop("_position", "_block")
    )
