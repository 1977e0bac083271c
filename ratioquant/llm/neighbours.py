"""Approximate nearest neighbour search by Euclidean distance, using one pruned proximity graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, which spreads clusters and
duplicates evenly. Each shard builds its own graph.

At search time, shards are combined into groups (the ``rack`` column) that fit in one task. The task
loads its graphs once and streams the queries through them in batches. Beam search candidates are
reranked by exact distance, and only each group's top k leave the task. The index is therefore
shuffled once regardless of the number of queries, and each query once per shard group.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.functions.numeric import sum_or_zero
from ratioquant.llm.arrays import (
    segment_indices,
    flatten_lists,
    to_list_array,
    find_runs,
)
from ratioquant.llm.graph import (
    ProximityGraph,
    GraphConfig,
    get_batch_size,
    build_graph,
)
from ratioquant.llm.workers import map_batches
from ratioquant.operators.ordered import top_n_per_group
from ratioquant.session import materialize, ship_library, stage, task_count

_SHARD_BYTES, _RACK_BYTES = 1 << 26, 1 << 28

# A task stores each component as both float64 and float32, and three numbers per row in addition to its edges.
_COMPONENT_BYTES = 12
_EDGE_BYTES = 4
_ROW_BYTES = 24

# An index too small to occupy all tasks is replicated to the idle ones, if each replica gets about this many queries.
_QUERIES_PER_COPY = 8192

# Sentinel shard number for query rows, so that they sort after the nodes of their shard group.
_QUERIES = np.iinfo(np.int32).max

_FOUND = "query_id bigint, vec_id bigint, score double"

# Squared distances between points within this range cannot overflow single precision.
_LARGEST_COMPONENT = 1e15


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """A sharded graph index. ``nodes`` has one row per valid vector, with its ``shard``, ``node`` and ``edges``.

    ``loaded_bytes`` is the estimated total memory of all shards when loaded for search.
    """

    nodes: DataFrame
    shards: int
    loaded_bytes: int

    def search(
        self, queries: DataFrame, count: int = 10, beam: int | None = 128
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the ``count`` nearest rows found per query.

        Queries are filtered like the indexed rows and never match the row with their own id. The score
        is the exact distance in double precision, and ties are broken by the smaller id. If there are
        fewer than ``count`` candidates, all are returned. Without a ``beam``, the search is brute force.
        """
        valid_queries = materialize(filter_valid_vectors(queries))
        num_tasks = task_count(queries.sparkSession)
        num_groups = min(
            self.shards, max(num_tasks, math.ceil(self.loaded_bytes / _RACK_BYTES))
        )
        num_replicas = max(
            min(
                num_tasks // num_groups,
                math.ceil(valid_queries.count() / _QUERIES_PER_COPY),
            ),
            1,
        )
        index_df = self.nodes.withColumns(
            {
                "rack": F.col("shard") % num_groups,
                "copy": F.explode(_index_range(num_replicas)),
            }
        )
        replica_id = F.pmod(F.hash("vec_id"), F.lit(num_replicas))
        query_df = valid_queries.withColumns(
            {
                "shard": F.lit(_QUERIES),
                "rack": F.explode(_index_range(num_groups)),
                "copy": replica_id,
            }
        )
        sorted_df = (
            index_df.unionByName(query_df, allowMissingColumns=True)
            .repartitionById(
                num_groups * num_replicas, F.col("rack") * num_replicas + F.col("copy")
            )
            .drop("rack", "copy")
            .sortWithinPartitions("dimension", "shard")
        )
        candidates = map_batches(
            sorted_df, partial(_search_partition, count=count, beam=beam), _FOUND
        )
        top_k = top_n_per_group(
            candidates, ["query_id"], ["score", "vec_id"], count, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, count: int = 10, beam: int = 128) -> float:
        """Return the fraction of true nearest neighbours found at this beam width, or 1 if there are none."""
        approximate = self.search(queries, count, beam).select(
            "query_id", "vec_id", F.lit(1.0).alias("found")
        )
        joined = self.search(queries, count, beam=None).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            F.coalesce(F.avg(F.coalesce("found", F.lit(0.0))), F.lit(1.0))
        ).first()[0]


def build_index(
    vectors: DataFrame, rule: GraphConfig = GraphConfig(), shard_rows: int = 8192
) -> VectorIndex:
    """Index the rows that pass ``filter_valid_vectors`` in shards of about ``shard_rows`` rows.

    Shards hold fewer rows if the vectors are high-dimensional. Identical vectors in a shard share a node.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    num_rows, num_components = vectors.agg(
        F.count("*"), sum_or_zero(F.array_size("embedding"))
    ).first()
    loaded_bytes = num_components * _COMPONENT_BYTES + num_rows * (
        rule.degree * _EDGE_BYTES + _ROW_BYTES
    )
    num_shards = max(
        math.ceil(num_rows / shard_rows), math.ceil(loaded_bytes / _SHARD_BYTES), 1
    )
    sharded_df = filter_valid_vectors(vectors).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    )
    by_shard = sharded_df.repartitionById(task_count(spark), "shard").groupBy(
        "shard", "dimension"
    )
    schema = ", ".join(
        [*map(" ".join, sharded_df.dtypes), "node int, edges array<int>, entry boolean"]
    )
    nodes = stage(
        by_shard.applyInArrow(lambda shard: _build_shard_index(shard, rule), schema)
    )
    return VectorIndex(nodes, num_shards, loaded_bytes)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``dimension`` for the rows that can be indexed or used as queries.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the smallest vector. Vectors are only
    compared with others of the same dimension. Other columns are ignored, regardless of their names,
    and an empty index or query table produces no matches.
    """
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )
    valid_df = vectors.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )
    deduplicated_df = top_n_per_group(valid_df, ["vec_id"], ["embedding"], 1)
    return deduplicated_df.select(
        "vec_id", "embedding", F.size("embedding").alias("dimension")
    )


def _build_shard_index(shard: pa.Table, rule: GraphConfig) -> pa.Table:
    unique_vectors, node_ids = np.unique(
        _to_embedding_matrix(shard), axis=0, return_inverse=True
    )
    graph = build_graph(_Frame.around(unique_vectors).points(unique_vectors), rule)
    edges = graph.edges[node_ids]
    edge_mask = edges < len(unique_vectors)
    return (
        shard.append_column("node", [node_ids.astype(np.int32)])
        .append_column("edges", to_list_array(edges[edge_mask], edge_mask.sum(axis=1)))
        .append_column("entry", [np.isin(node_ids, graph.entries)])
    )


class _Frame(NamedTuple):
    """Centre and scale that normalise a shard's vectors, so its graph can use float32 with little precision loss."""

    centre: np.ndarray
    scale: float

    @classmethod
    def around(cls, vectors: np.ndarray) -> "_Frame":
        centre = np.median(vectors, axis=0)
        return cls(centre, np.median(np.abs(vectors - centre).max(axis=1)) or 1.0)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        return (
            ((vectors - self.centre) / self.scale)
            .clip(-_LARGEST_COMPONENT, _LARGEST_COMPONENT)
            .astype(np.float32)
        )


class _SearchResults(NamedTuple):
    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


class _LoadedShard:
    """The rows of one shard and dimension, loaded into memory for search."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        self.vec_ids = rows["vec_id"].to_numpy()
        self.first_row, self.copies = find_runs(rows["node"].to_numpy())
        nodes = rows.take(self.first_row)
        self.vectors = _to_embedding_matrix(nodes)
        self.frame = _Frame.around(self.vectors)
        neighbour_ids, degrees = flatten_lists(nodes["edges"])
        edges = np.full((len(nodes) + 1, degrees.max()), len(nodes), np.int32)
        edges[segment_indices(degrees)] = neighbour_ids
        self.graph = ProximityGraph(
            self.frame.points(self.vectors),
            edges,
            np.flatnonzero(nodes["entry"].to_numpy()),
        )

    def nearest(
        self,
        query_ids: np.ndarray,
        query_vectors: np.ndarray,
        count: int,
        beam: int | None,
    ) -> _SearchResults:
        """Return candidates with exact distances, including the ``count`` nearest that the search reaches."""
        num_nodes = len(self.vectors)
        if beam:
            candidates = self.graph.search(
                self.frame.points(query_vectors), max(beam, count + 1)
            )[0]
        else:
            candidates = np.tile(np.arange(num_nodes), (len(query_vectors), 1))
        query_idx = np.nonzero(candidates < num_nodes)[0]
        node_ids = candidates[candidates < num_nodes]
        distances = np.linalg.norm(
            self.vectors[node_ids] - query_vectors[query_idx], axis=1
        )
        # Only a node's first count + 1 duplicates by id can reach the top k, even if one is the query itself.
        hit_idx, row_offset = segment_indices(
            np.minimum(self.copies[node_ids], count + 1)
        )
        return _SearchResults(
            query_ids[query_idx[hit_idx]],
            self.vec_ids[self.first_row[node_ids[hit_idx]] + row_offset],
            distances[hit_idx],
        )


def _search_partition(
    batches: Iterator[pa.RecordBatch], count: int, beam: int | None
) -> Iterator[pa.RecordBatch]:
    """For each dimension, load the shards, which sort first, then search them for each query batch that follows."""
    for _, dimension_batches in itertools.groupby(
        _split_batches_by_shard(batches), lambda rows: rows["dimension"][0].as_py()
    ):
        shards = []
        for shard_id, shard_batches in itertools.groupby(
            dimension_batches, lambda rows: rows["shard"][0].as_py()
        ):
            if shard_id != _QUERIES:
                shards.append(_LoadedShard(pa.Table.from_batches(shard_batches)))
            elif shards:
                for query_batch in shard_batches:
                    yield from _search_query_block(shards, query_batch, count, beam)


def _search_query_block(
    shards: list[_LoadedShard], queries: pa.RecordBatch, count: int, beam: int | None
) -> Iterator[pa.RecordBatch]:
    batch_size = get_batch_size(shards[0].vectors) if beam else 1
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_ids, query_vectors = batch["vec_id"].to_numpy(), _to_embedding_matrix(
            batch
        )
        shard_results = (
            _select_top_k(count, shard.nearest(query_ids, query_vectors, count, beam))
            for shard in shards
        )
        yield pa.record_batch(
            reduce(partial(_select_top_k, count), shard_results)._asdict()
        )


def _select_top_k(count: int, *found: _SearchResults) -> _SearchResults:
    query_ids, vec_ids, scores = map(np.concatenate, zip(*found))
    order = np.lexsort((vec_ids, scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    order = order[segment_indices(find_runs(query_ids[order])[1])[1] < count]
    return _SearchResults(query_ids[order], vec_ids[order], scores[order])


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever the dimension or shard changes."""
    for batch in batches:
        starts, lengths = find_runs(
            batch["dimension"].to_numpy(), batch["shard"].to_numpy()
        )
        yield from map(batch.slice, starts.tolist(), lengths.tolist())


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return flatten_lists(rows["embedding"])[0].astype(np.float64).reshape(len(rows), -1)


def _index_range(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))
