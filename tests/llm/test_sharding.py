import bisect
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratioquant.llm.sharding import HashRing, assign_shards, write_shards
from ratioquant.session import MAX_GROUP_ROWS
from tests.builders import settings
from tests.comparison import explain_plan
from tests.llm.corpus import (
    conflicting_columns_preserved,
    documents,
    create_docs_df,
    with_conflicting_columns,
)


def create_doc_ids_df(spark, count):
    return spark.range(count).withColumnRenamed("id", "doc_id")


def assert_balanced_and_gapless(rows, num_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in range(num_shards) for n in range(shard_sizes[s])
    ]


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignment_matches_sequential_reference_implementation(spark, slack):
    ring = HashRing(shards=5, virtual_nodes=3, slack=slack)
    df = create_doc_ids_df(spark, 403)
    positions, node_shards = zip(*ring.nodes(spark))
    hashed_rows = df.select(
        ring.position(F.col("doc_id")), F.xxhash64("doc_id", F.lit(ring.seed)), "doc_id"
    ).collect()
    pending = sorted(
        (bisect.bisect_left(positions, pos) % len(node_shards), priority, doc_id)
        for pos, priority, doc_id in hashed_rows
    )
    shard_docs = [[] for _ in range(5)]
    capacities = ring.capacities(403)
    for hops in range(len(node_shards)):
        for start_node, priority, doc_id in list(pending):
            shard = node_shards[(start_node + hops) % len(node_shards)]
            if len(shard_docs[shard]) < capacities[shard]:
                shard_docs[shard].append(doc_id)
                pending.remove((start_node, priority, doc_id))
    expected = [
        (doc_id, shard, slot)
        for shard, doc_ids in enumerate(shard_docs)
        for slot, doc_id in enumerate(doc_ids)
    ]
    assert sorted(assign_shards(df.repartition(3), ring).collect()) == sorted(expected)


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        sorted(
            assign_shards(
                create_doc_ids_df(spark, 20_000), HashRing(num_shards)
            ).collect()
        )
        for num_shards in (24, 25)
    )
    assert_balanced_and_gapless(before, 24)
    assert_balanced_and_gapless(after, 25)
    assert (
        sum(old.shard != new.shard for old, new in zip(before, after)) < 0.12 * 20_000
    )


def test_skewed_key_overflows_into_multiple_shards(spark):
    df = create_doc_ids_df(spark, 900).withColumn(
        "host", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id").cast("string"))
    )
    result = assign_shards(df, HashRing(10), key="host").collect()
    assert_balanced_and_gapless(result, 10)
    assert len({row.shard for row in result if row.host is None}) >= 4


def test_scatter_repeats_assigns_duplicates_independently(spark):
    duplicated_df = create_doc_ids_df(spark, 600).union(create_doc_ids_df(spark, 600))
    df = duplicated_df.union(
        spark.range(600).select(F.lit(None).cast("bigint"))
    ).withColumn("repeat", F.lit("mine"))
    result = assign_shards(df, HashRing(10), scatter_repeats=True).collect()
    assert_balanced_and_gapless(result, 10)
    assert Counter(row[:2] for row in result) == Counter(map(tuple, df.collect()))
    assert len({(row.doc_id, row.shard) for row in result}) > 1100
    with settings(spark, {MAX_GROUP_ROWS: 100}):
        assert set(
            assign_shards(
                df.repartition(3), HashRing(10), scatter_repeats=True
            ).collect()
        ) == set(result)


def test_edge_case_rows_are_assigned_without_python_udfs(spark):
    rows = [
        (None, None),
        (None, "x"),
        (1, ""),
        (1, ""),
        (1, "y"),
        (-2, "long " * 300_000),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(create_docs_df(spark, rows)).withColumn(
            "shard", F.lit("old")
        ),
        HashRing(4),
    )
    result = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        rows
    ) and conflicting_columns_preserved(result)
    assert_balanced_and_gapless(result, 4)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", explain_plan(sharded_df)
    )


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), HashRing(3)).count() == 0


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(create_doc_ids_df(spark, 100), HashRing(3)),
        str(tmp_path / "shards"),
    )
    for shard, count in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(count))
