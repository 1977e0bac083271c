"""Balanced sharding using consistent hashing with bounded loads, so few rows move when the shard count changes.

Each shard owns many virtual nodes on a hash ring. A row is assigned to the first node clockwise
from the hash of its key, and overflows to the following nodes until it reaches a shard with capacity
(Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads", 2018).

All rows in an arc probe the same sequence of nodes, so it is enough to count the rows per arc and
decide how many of them each node accepts. This assignment plan scales with the ring size, not the
data size. The rows themselves are shuffled once, using only DataFrame operations.
"""

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.llm.frames import (
    create_integer_df,
    bin_intervals,
    range_join,
    row_digest,
    row_struct,
    with_offsets,
)
from ratioquant.operators.groups import group_by
from ratioquant.operators.measures import running_count
from ratioquant.session import stage, task_count

_RING_BITS = 62


@dataclass(frozen=True)
class HashRing:
    """Consistent hash ring that defines the shards and their capacities.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. With zero slack, shard
    sizes differ by at most one. Increasing ``slack`` or ``virtual_nodes`` reduces overflow.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "shards and virtual_nodes must be positive, and slack must not be negative"
            )

    def position(self, *cols: Column) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), *cols), 64 - _RING_BITS
        )

    def nodes(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return ``(position, shard)`` for each virtual node, in ring order. Adding a shard moves no existing node."""
        shard = F.floor(F.col("id") / self.virtual_nodes)
        replica = F.col("id") % self.virtual_nodes
        nodes_df = spark.range(0, self.shards * self.virtual_nodes, 1, 1).select(
            self.position(shard, replica), shard
        )
        return sorted(map(tuple, nodes_df.collect()))

    def capacities(self, num_rows: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        return [
            num_rows // self.shards + (shard < num_rows % self.shards)
            for shard in range(self.shards)
        ]


class _SlotAssignment(NamedTuple):
    """Maps an arc's row offsets ``first`` to ``last`` (inclusive) to slots of ``shard``, starting at ``first_slot``."""

    arc: int
    first: int
    last: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame, ring: HashRing, key: str = "doc_id", scatter_repeats: bool = False
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's contiguous, zero-based index within its shard.

    Each row is assigned exactly once, regardless of input partitioning. Null is treated as a regular
    key. Rows with the same key start at the same node and are ordered by a hash of ``doc_id``, so a
    hot key that exceeds a shard's capacity spreads over the following shards, and over many tasks.
    Duplicate rows each get their own slot, text length does not affect balancing, and empty input
    gives empty output. ``df`` is scanned three times; two of the scans read only the key and id.

    With ``scatter_repeats``, rows that share a ``doc_id``, such as the epochs of a data mix, are numbered
    and assigned independently instead of adjacently. This costs one extra shuffle.
    """
    spark = df.sparkSession
    positions, node_shards = zip(*ring.nodes(spark))
    bounds = [0, *(position + 1 for position in positions), 1 << _RING_BITS]
    arcs = [
        (arc % len(node_shards), *interval)
        for arc, interval in enumerate(itertools.pairwise(bounds))
    ]
    arc_bins_df = bin_intervals(
        create_integer_df(spark, arcs, ["arc", "low", "high"]), bounds[-1]
    )
    keyed_df = df.select(row_struct(), F.col(key).alias("key"), "doc_id")
    # xxhash64 skips nulls, so the first row of an id hashes the same as it would without duplicates.
    salt_cols = [F.nullif("repeat", F.lit(1)).cast("bigint")] if scatter_repeats else []
    hashed_df = (
        _number_duplicate_rows(keyed_df) if scatter_repeats else keyed_df
    ).select(
        "row",
        ring.position(F.col("key"), *salt_cols).alias("point"),
        F.xxhash64("doc_id", F.lit(ring.seed), *salt_cols).alias("ticket"),
        F.lit(1).alias("size"),
    )
    arc_rows_df = range_join(hashed_df, F.broadcast(arc_bins_df), bounds[-1])

    arc_counts = dict(arc_rows_df.groupBy("arc").count().collect())
    total_rows = sum(arc_counts.values())
    plan_df = create_integer_df(
        spark,
        list(_assign_slots(arc_counts, node_shards, ring.capacities(total_rows))),
        _SlotAssignment._fields,
    )
    assigned_df = (
        with_offsets(
            arc_rows_df,
            "arc",
            row_digest(),
            max(arc_counts.values(), default=0),
            total_rows,
        )
        .join(F.broadcast(plan_df), "arc")
        .filter(F.col("offset").between(F.col("first"), F.col("last")))
    )
    slot = F.col("first_slot") + F.col("offset") - F.col("first")
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", slot)
    )
    return assigned_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in filename order yields its rows in slot order."""
    partitioned_df = stage(sharded).repartitionByRange(
        task_count(sharded.sparkSession), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _number_duplicate_rows(keyed_df: DataFrame) -> DataFrame:
    """Number the rows of each ``doc_id``, with identical rows in arbitrary order.

    A unique tiebreaker lets the sort split even a very large group of identical rows across partitions.
    """
    tiebreaker_df = keyed_df.withColumns(
        {"digest": row_digest(), "copy": F.monotonically_increasing_id()}
    )
    return group_by(keyed_df, "doc_id").running(
        tiebreaker_df, ["digest", "copy"], repeat=running_count()
    )


def _assign_slots(
    arc_counts: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[_SlotAssignment]:
    """Assign each arc's rows to slots, advancing all arcs one node per round so rows with fewer hops take priority."""
    loads = [0] * len(capacities)
    pending = dict(sorted(arc_counts.items()))
    for hops in itertools.count():
        if not pending:
            return
        for arc, remaining in pending.items():
            shard = node_shards[(arc + hops) % len(node_shards)]
            if num_assigned := min(remaining, capacities[shard] - loads[shard]):
                first = arc_counts[arc] - remaining
                yield _SlotAssignment(
                    arc, first, first + num_assigned - 1, shard, loads[shard]
                )
                loads[shard] += num_assigned
                pending[arc] -= num_assigned
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
