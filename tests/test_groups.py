"""Tests that grouped operations return the same exact results regardless of group size."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratioquant.operators import quantiles
from ratioquant.operators.groups import (
    MixedGroups,
    SmallGroups,
    group_by,
    join_dimension,
)
from ratioquant.operators.measures import (
    Quantile,
    median,
    quartiles,
    running_count,
    running_min,
    running_sum,
)
from ratioquant.operators.ordered import add_running_global
from ratioquant.operators.timelines import add_trailing_aggregates
from ratioquant.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, materialize
from ratioquant.sources.tables import create_local_df
from tests.builders import column, index_by_key, settings
from tests.comparison import assert_same_rows, explain_plan

LIMIT_CONFIGS = {
    "narrowed in memory": {MAX_GROUP_ROWS: 1000},
    "ranked in chunks": {MAX_GROUP_ROWS: 100},
    "too many to list or broadcast": {MAX_GROUP_ROWS: 2, MAX_BROADCAST_ROWS: 2},
}


@pytest.fixture(scope="module")
def pools() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "smooth": rng.lognormal(size=20_002),
        "ties": rng.integers(0, 4, 9000).astype(float),
        "two halves": np.r_[rng.random(4000), 100 + rng.random(4000)],
        None: rng.normal(size=6000),
        "mostly null": np.r_[np.full(1500, np.nan), 1.0, 4.0],
        **{f"small {index}": rng.random(1 + index % 4) for index in range(2400)},
    }


@pytest.fixture(scope="module")
def rows(spark, pools):
    all_values = np.concatenate(list(pools.values()))
    columns = {
        "key": [key for key, group_values in pools.items() for _ in group_values],
        "id": np.random.default_rng(2).permutation(len(all_values)),
        "value": pa.array(all_values, from_pandas=True),
    }
    return materialize(spark.createDataFrame(pa.table(columns)).repartition(6, "id"))


@pytest.fixture(params=LIMIT_CONFIGS)
def groups(request, spark, rows):
    with settings(spark, LIMIT_CONFIGS[request.param]):
        grouping = group_by(rows, "key")
        assert isinstance(grouping, MixedGroups)
        yield grouping


def test_groups_within_row_limit_use_plain_windows(rows):
    assert isinstance(group_by(rows, "key"), SmallGroups)


def test_quantiles_match_numpy(rows, pools, groups):
    probabilities = (0.0, 0.25, 0.5, 0.9, 1.0)
    actual = index_by_key(
        groups.aggregate(
            rows, spread=Quantile("value", probabilities), size=F.count("*")
        ),
        "key",
    )
    assert actual.keys() == pools.keys()
    for key, group_values in pools.items():
        assert actual[key].size == len(group_values)
        assert actual[key].spread == pytest.approx(
            np.nanquantile(group_values, probabilities).tolist(), rel=1e-10
        )


def test_quantiles_are_exact_across_many_sorted_partitions(spark):
    num_rows = 1_000_003
    sorted_df = spark.range(num_rows, numPartitions=200).select(
        F.lit("one").alias("key"), F.col("id").alias("value")
    )
    actual = (
        group_by(sorted_df, "key")
        .aggregate(sorted_df, spread=quartiles("value"))
        .first()
    )
    assert actual.spread == [(num_rows - 1) * q for q in (0.25, 0.5, 0.75)]


def test_weighted_median_matches_repeated_rows(rows, groups):
    weighted_df = rows.withColumn("copies", F.pmod("id", F.lit(3)) + 1)
    repeated_df = weighted_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    expected_df = repeated_df.groupBy("key").agg(F.median("value").alias("middle"))
    assert_same_rows(
        groups.aggregate(weighted_df, middle=median("value", "copies")),
        expected_df,
        1e-12,
    )


def test_attached_measures_match_window_functions(rows, groups):
    measures = {"middle": median("value"), "size": F.count("value")}
    assert_same_rows(
        groups.attach(rows, **measures),
        SmallGroups(("key",)).attach(rows, **measures),
        1e-12,
    )


def test_running_measures_match_window_functions(rows, groups):
    measures = {
        "place": running_count(),
        "so_far": running_sum("value"),
        "lowest": running_min("value"),
    }
    order = [F.desc("id")]
    assert_same_rows(
        groups.running(rows, order, **measures),
        SmallGroups(("key",)).running(rows, order, **measures),
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_null_safe_join(spark, rows, groups, how):
    lookup_df = create_local_df(
        spark,
        [("smooth", 1), (None, 2), ("small 3", 3), ("absent", 4)],
        "key string, code int",
    )
    expected_df = SmallGroups(("key",)).lookup(rows, lookup_df, how)
    assert_same_rows(groups.lookup(rows, lookup_df, how), expected_df)


def test_chained_lookups_scan_input_once(spark, rows, groups):
    joined_df = rows
    for name in "abcd":
        joined_df = groups.lookup(
            joined_df,
            create_local_df(spark, [("smooth", 1)], f"key string, {name} int"),
        )
    assert (
        len(re.findall(r"Scan ExistingRDD\[key#\d+,id#", explain_plan(joined_df))) == 1
    )


def test_lookup_distributes_skewed_key_across_partitions(spark, rows, pools, groups):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, shuffle_join_conf):
        joined_df = groups.lookup(
            rows,
            create_local_df(spark, [("smooth", 1)], "key string, code int"),
            "inner",
        )
        partition_sizes = column(
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count(),
            "count",
        )
    assert sum(partition_sizes) == len(pools["smooth"])
    assert len(partition_sizes) > 2


def test_running_splits_large_group_across_ordered_partitions(rows, pools, groups):
    numbered_df = groups.running(rows, ["id"], place=running_count()).withColumn(
        "partition", F.spark_partition_id()
    )
    partition_stats_df = (
        numbered_df.where(F.col("key") == "smooth")
        .groupBy("partition")
        .agg(F.count("place"), F.min("place"))
    )
    _, sizes, starts = zip(*sorted(partition_stats_df.collect()))
    assert max(sizes) < len(pools["smooth"]) / 2
    assert list(starts) == sorted(starts)


def test_hot_key_partitions_stay_near_row_limit(spark):
    skewed_df = spark.range(30_000).withColumn("key", F.lit("hot"))
    with settings(spark, {MAX_GROUP_ROWS: 1000}):
        numbered_df = group_by(skewed_df, "key").running(
            skewed_df, ["id"], position=running_count()
        )
    assert (
        "Exchange shuffle" not in explain_plan(numbered_df)
        and numbered_df.where("position != id + 1").isEmpty()
    )
    assert (
        max(column(numbered_df.groupBy(F.spark_partition_id()).count(), "count")) < 1500
    )


def test_partition_count_scales_with_total_rows_for_small_groups(spark):
    df = spark.range(60_000).withColumn("key", F.col("id") % 500)
    with settings(spark, {MAX_GROUP_ROWS: 1000}):
        assert group_by(df, "key").colocate(df).rdd.getNumPartitions() >= 60


def test_small_dimension_with_large_arrays_is_not_broadcast(spark):
    dimension_df = spark.range(2).withColumn("list", F.sequence(F.lit(1), F.lit(100)))
    with settings(
        spark, {MAX_BROADCAST_ROWS: 50, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "Broadcast" not in explain_plan(
            join_dimension(spark.range(9), dimension_df, ["id"])
        )


def test_clamping_to_brackets_reduces_cardinality(rows, pools):
    smooth_df = rows.where(F.col("key") == "smooth")
    measure = quartiles("value")
    bracketed_df = smooth_df.join(
        smooth_df.groupBy("key").agg(
            quantiles.sketch_brackets(measure).alias("outline")
        ),
        "key",
    )
    distinct_count = (
        bracketed_df.select(
            quantiles.clamp_to_brackets(measure, F.col("outline")).value
        )
        .distinct()
        .count()
    )
    assert distinct_count <= quantiles.share_left(measure) * len(pools["smooth"])


def test_dimension_is_broadcast_only_within_row_limit(spark, rows):
    dimension_df = create_local_df(
        spark, [("smooth", 1), ("ties", 2)], "key string, code int"
    )
    for limit, expect_broadcast in ((2, True), (1, False)):
        with settings(
            spark,
            {MAX_BROADCAST_ROWS: limit, "spark.sql.autoBroadcastJoinThreshold": -1},
        ):
            assert (
                "BroadcastHashJoin"
                in explain_plan(join_dimension(rows, dimension_df, ["key"]))
            ) == expect_broadcast


def test_global_running_count_numbers_all_rows(rows):
    assert (
        add_running_global(rows, ["id"], place=running_count())
        .where(F.col("place") != F.col("id") + 1)
        .isEmpty()
    )


def test_trailing_aggregates_span_block_boundaries(spark):
    series_df = spark.range(2500).withColumn("key", F.lit("a"))
    actual = add_trailing_aggregates(
        series_df, "key", ["id"], 10, before=F.sum("id")
    ).collect()
    assert sorted((row.id, row.before or 0) for row in actual) == [
        (index, sum(range(max(index - 10, 0), index))) for index in range(2500)
    ]
