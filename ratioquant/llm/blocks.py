"""Pairwise comparison within blocks, using tiles of bounded size.

A block is a set of candidate nodes, such as documents or lines; only nodes that share a block can
match. Most blocks have two or three members, but near-duplicates of one text may make up a third of
a corpus. Such skewed blocks are split into slices, and each tile compares one pair of slices.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.llm.arrays import split_by_cost, find_runs, label_connected_components
from ratioquant.llm.frames import with_group_totals
from ratioquant.llm.workers import map_batches
from ratioquant.operators.components import find_connected_components
from ratioquant.operators.groups import join_dimension
from ratioquant.session import materialize, get_max_group_rows, ship_library, task_count

# Returns the row indices of matching pairs in two payload tables. Transitively implied matches may be omitted.
CompareFn = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]]

_SLICE_ROWS = 1024
_SLICE_BYTES = 1 << 22

# The first pass uses smaller slices: connecting to the pivot needs few neighbours, and per-slice work is quadratic.
_FIRST_PASS_SPLIT_FACTOR = 8

# Small blocks are batched up to about this many rows. Any cross-block match found in a batch is still valid.
_BATCH_ROWS = 64


@dataclass(frozen=True, eq=False)
class Blocks:
    """Block ``members``, as returned by ``slice_blocks``, and their ``payloads``, with one row per ``node``."""

    members: DataFrame
    payloads: DataFrame

    def roots(self, compare: CompareFn) -> DataFrame:
        """Return ``(node, root)`` for each non-root node, where the root is the smallest node in its component.

        Each slice is first compared with itself and with its block's pivot. Members connected to
        the pivot need no further comparison with each other, so only the unresolved members are
        compared with all slices. A block of near-duplicates thus takes linear time without losing connectivity.
        """
        first_pass = materialize(self._within_slices(compare))
        edges = first_pass.select("node", "neighbour")
        unresolved = first_pass.filter(
            ~F.col("with_pivot") & (F.col("fine_slices") > 1)
        )
        if not unresolved.isEmpty():

            def find_spanning_edges(left: pa.Table, right: pa.Table) -> pa.Table:
                left_indices, right_indices = compare(left, right)
                nodes = pa.concat_tables([left, right])["node"]
                root = label_connected_components(
                    len(nodes), left_indices, right_indices + len(left)
                )
                return pa.table({"node": nodes, "neighbour": nodes.take(root)}).filter(
                    root != np.arange(len(root))
                )

            edges = edges.unionByName(
                self.against_all(
                    unresolved, find_spanning_edges, edges.schema.simpleString()
                )
            )
        return find_connected_components(edges)

    def against_all(
        self,
        selected: DataFrame,
        tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``tile_fn`` to each slice of a block's ``selected`` members paired with each slice of the full block."""

        def process_tile(tile: pa.Table) -> pa.Table:
            return tile_fn(
                tile.filter(tile["chosen"]), tile.filter(pc.invert(tile["chosen"]))
            )

        def assign_tiles(
            members: DataFrame, row: Column, column: Column, is_selected: bool
        ) -> DataFrame:
            assigned = join_dimension(
                members, band_counts, ["block"], "inner"
            ).withColumns({"row": row, "column": column})
            return assigned.select(
                "block", "row", "column", "node", F.lit(is_selected).alias("chosen")
            )

        spark = self.members.sparkSession
        ship_library(spark)
        band_counts = materialize(
            selected.groupBy("block").agg(_num_slices(F.sum("bytes")).alias("bands"))
        )
        left = assign_tiles(
            selected, _slice_id("bands"), F.explode(_all_slice_ids("slices")), True
        )
        right = assign_tiles(
            self.members, F.explode(_all_slice_ids("bands")), _slice_id("slices"), False
        )
        tile_keys = ("block", "row", "column")
        tiles = (
            left.unionByName(right)
            .join(self.payloads, "node")
            .repartition(task_count(spark), *tile_keys)
        )
        return tiles.groupBy(*tile_keys).applyInArrow(process_tile, schema)

    def _within_slices(self, compare: CompareFn) -> DataFrame:
        metadata = self.members.select(
            "block", "node", "bytes", "slices", "fine_slices"
        )
        metadata_columns = metadata.columns

        def find_local_components(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table, lengths in _batch_slices(batches):
                root = label_connected_components(len(table), *compare(table, table))
                connected_to_pivot = root == np.repeat(
                    root[table["pivot"].to_numpy()], lengths
                )
                result = table.select(metadata_columns).append_column(
                    "neighbour", table["node"].take(root)
                )
                yield from result.append_column(
                    "with_pivot", [connected_to_pivot]
                ).combine_chunks().to_batches()

        slice_ids = F.when(F.col("pivot"), _all_slice_ids("fine_slices")).otherwise(
            F.array(_slice_id("fine_slices"))
        )
        sorted_members = (
            self.members.withColumn("slice", F.explode(slice_ids))
            .join(self.payloads, "node")
            .repartition(task_count(self.members.sparkSession), "block", "slice")
            .sortWithinPartitions("block", "slice", "node")
        )
        output_schema = metadata.withColumns(
            {"neighbour": F.col("node"), "with_pivot": F.lit(True)}
        ).schema
        return map_batches(
            sorted_members, find_local_components, output_schema.simpleString()
        )


def slice_blocks(members: DataFrame) -> DataFrame:
    """Compute each block's number of ``slices`` and select its ``pivot``, dropping singleton blocks.

    ``members`` has one row per ``block`` and ``node``, with the payload size in ``bytes`` and a
    ``typical`` score for how representative of the block it is. The highest-scoring member is the pivot.
    """
    slice_rows = min(_SLICE_ROWS, get_max_group_rows(members.sparkSession))
    sized_members = materialize(
        members.withColumn(
            "bytes", F.greatest("bytes", F.lit(_SLICE_BYTES // slice_rows))
        )
    )
    totals = with_group_totals(
        sized_members,
        ["block"],
        spread_by="node",
        count=(F.sum, F.lit(1)),
        total=(F.sum, F.col("bytes")),
        best=(F.max, F.struct("typical", "node")),
    )
    sliced_members = totals.filter(F.col("count") > 1).select(
        "block",
        "node",
        "bytes",
        F.least("count", _num_slices(F.col("total"))).alias("slices"),
        F.least(
            F.floor(F.col("count") / 2),
            _num_slices(F.col("total") * _FIRST_PASS_SPLIT_FACTOR),
        ).alias("fine_slices"),
        (F.col("node") == F.col("best.node")).alias("pivot"),
    )
    return materialize(sliced_members)


def _num_slices(total_bytes: Column) -> Column:
    return F.ceil(total_bytes / _SLICE_BYTES)


def _slice_id(count: str) -> Column:
    return F.pmod(F.xxhash64("block", "node"), F.col(count))


def _all_slice_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _batch_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    for table, starts, lengths in iter_complete_groups(batches, "block", "slice"):
        costs = np.add.reduceat(table["bytes"].to_numpy(), starts)
        for groups in split_by_cost(costs, _BATCH_ROWS * _SLICE_BYTES // _SLICE_ROWS):
            yield table.slice(starts[groups.start], lengths[groups].sum()), lengths[
                groups
            ]


def iter_complete_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Rebatch rows sorted by integer keys into tables of complete groups, with each group's start and length."""

    def with_group_bounds(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        return table, *find_runs(*(table[key].to_numpy() for key in keys))

    pending = []
    for batch in batches:
        table, starts, lengths = with_group_bounds(
            pa.Table.from_batches([*pending, batch])
        )
        if len(starts) > 1:
            yield table[: starts[-1]].combine_chunks(), starts[:-1], lengths[:-1]
        pending = table[starts[-1] :].to_batches()
    if pending:
        yield with_group_bounds(pa.Table.from_batches(pending))
