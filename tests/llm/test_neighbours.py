import numpy as np
import pytest
from pyspark.sql import functions as F

from ratioquant.llm import neighbours
from ratioquant.llm.graph import GraphConfig, build_graph
from ratioquant.llm.neighbours import build_index
from ratioquant.sources.tables import create_local_df
from tests.builders import settings
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def graph_recall(points, queries, beam):
    retrieved = build_graph(points).search(queries, beam)[0][:, :10]
    nearest = np.argsort(np.linalg.norm(queries[:, None] - points, axis=2))[:, :10]
    return np.mean(
        [
            len(set(actual) & set(expected)) / 10
            for actual, expected in zip(retrieved, nearest)
        ]
    )


def test_recall_on_tight_well_separated_clusters():
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(25, 1, 32)) * 100 + rng.normal(size=(25, 60, 32))
    ).astype(np.float32)
    assert (
        graph_recall(
            points[:, 2:].reshape(-1, 32), points[:, :2].reshape(-1, 32), beam=32
        )
        >= 0.95
    )


def test_search_expands_few_nodes_and_degrees_are_bounded():
    points = np.random.default_rng(1).normal(size=(2050, 8)).astype(np.float32)
    graph = build_graph(points[50:], GraphConfig(degree=12))
    assert graph.edges.shape[1] == 12 and graph.search(points[:50], 20)[1].shape[1] < 40
    assert graph_recall(points[50:], points[:50], beam=20) >= 0.95


def test_strict_pruning_keeps_one_edge_per_direction_and_relaxed_keeps_more():
    collinear_points = np.arange(40, dtype=np.float32)[:, None]
    strict, relaxed = (
        build_graph(collinear_points, GraphConfig(degree=8, relaxation=factor))
        for factor in (1, 2)
    )
    assert all({node - 1, node + 1} <= set(strict.edges[node]) for node in range(1, 39))
    assert (strict.edges < 40).sum() < (relaxed.edges < 40).sum()


def test_sharded_search_returns_exact_scores_in_rank_order(spark):
    points = np.random.default_rng(2).normal(size=(900, 12))
    points[::3] = points[0]
    vectors = create_local_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors, shard_rows=300)
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    assert index.nodes.count() == 900 and index.recall(queries) >= 0.95

    expected = []
    for query_id in range(0, 900, 20):
        scored = sorted(
            (np.linalg.norm(point - points[query_id]), vec_id)
            for vec_id, point in enumerate(points)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, pytest.approx(score))
            for rank, (score, vec_id) in enumerate(scored[:10], 1)
        ]
    assert sorted(map(tuple, index.search(queries, beam=None).collect())) == expected
    assert [
        row.vec_id for row in sorted(index.search(queries.limit(1)).collect())
    ] == list(range(3, 33, 3))


def test_recall_across_multiple_full_shards(spark):
    points = np.random.default_rng(3).normal(size=(3 * 8192, 32))
    vectors = create_local_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors)
    retrieved = {
        (row.query_id, row.vec_id)
        for row in index.search(vectors.filter("vec_id % 100 = 0")).collect()
    }
    nearest = {
        (query_id, vec_id)
        for query_id in range(0, len(points), 100)
        for vec_id in np.argsort(np.linalg.norm(points - points[query_id], axis=1))[
            1:11
        ].tolist()
    }
    assert (
        index.shards == 3
        and len(retrieved) == len(nearest)
        and len(retrieved & nearest) >= 0.95 * len(nearest)
    )


@pytest.mark.parametrize(("shard_rows", "racks", "copies"), [(25, 4, 1), (150, 2, 2)])
def test_index_replication_does_not_grow_with_query_count(
    spark, monkeypatch, shard_rows, racks, copies
):
    def spy_map_batches(df, *args):
        shuffled_row_counts.update(
            df.groupBy(F.col("node").isNotNull()).count().collect()
        )
        return original_map_batches(df, *args)

    shuffled_row_counts = {}
    original_map_batches = neighbours.map_batches
    monkeypatch.setattr(neighbours, "map_batches", spy_map_batches)
    monkeypatch.setattr(neighbours, "task_count", lambda _: 4)
    monkeypatch.setattr(neighbours, "_QUERIES_PER_COPY", 10)
    points = np.random.default_rng(4).normal(size=(300, 6))
    vectors = create_local_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        result = sorted(
            build_index(vectors, shard_rows=shard_rows)
            .search(vectors, count=3)
            .collect()
        )
    assert shuffled_row_counts == {True: 300 * copies, False: 300 * racks}
    nearest = np.argsort(np.linalg.norm(points[:, None] - points, axis=2))[:, 1:4]
    assert [row.vec_id for row in result] == nearest.ravel().tolist()


def test_high_dimensional_vectors_reduce_rows_per_shard(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_SHARD_BYTES", 100_000)
    points = np.random.default_rng(5).normal(size=(60, 500))
    assert (
        build_index(
            create_local_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
        ).shards
        == 4
    )


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [1e30, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    vectors = with_conflicting_columns(
        create_local_df(
            spark,
            [*rows, (None, [1.0, 1.0]), *enumerate(invalid_embeddings, 10)],
            VECTORS_SCHEMA,
        )
    )
    result = sorted(map(tuple, build_index(vectors).search(vectors).collect()))
    assert result == [
        (1, 1, 2, 5),
        (1, 2, 3, 1e30),
        (2, 1, 1, 5),
        (2, 2, 3, 1e30),
        (3, 1, 1, 1e30),
        (3, 2, 2, 1e30),
    ]


def test_empty_table(spark):
    empty_df = create_local_df(spark, [], VECTORS_SCHEMA)
    assert (
        build_index(empty_df)
        .search(create_local_df(spark, [(1, [1.0])], VECTORS_SCHEMA))
        .count()
        == 0
    )
