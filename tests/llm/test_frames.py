import pytest
from pyspark.sql import functions as F

from ratioquant.llm.frames import (
    filter_by_id,
    probe_bloom_filter,
    with_exclusive_cumsum,
)
from ratioquant.session import MAX_BROADCAST_ROWS
from ratioquant.sources.tables import create_local_df
from tests.builders import settings
from tests.llm.corpus import conflicting_columns_preserved, with_conflicting_columns


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_exclusive_cumsum_carries_across_buckets(spark, keys):
    df = (
        spark.range(200)
        .filter("id % 7 > 0")
        .withColumns({"key": F.col("id") % 3, "amount": F.col("id") % 5})
    )
    cumsum_df = with_exclusive_cumsum(
        df, "earlier", "amount", keys, F.floor(F.col("id") / 16), ["id"]
    )
    rows = cumsum_df.collect()
    assert len(rows) == df.count()
    for row in rows:
        group_rows = [
            other for other in rows if all(other[key] == row[key] for key in keys)
        ]
        assert row.earlier == sum(
            other.amount for other in group_rows if other.id < row.id
        )


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, id_type):
    df = spark.range(50_000).select(
        F.col("id").cast(id_type).alias("key"), (F.col("id") % 5 == 0).alias("wanted")
    )
    probed_df = probe_bloom_filter(df, df.filter("wanted").select("key"))
    pass_rates = dict(
        probed_df.groupBy("row.wanted")
        .agg(F.avg(F.col("passes").cast("int")))
        .collect()
    )
    assert (
        pass_rates[True] == 1
        and pass_rates[False] < 0.02
        and probed_df.count() == 50_000
    )


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 100, 0], ids=["short list", "sparse filter", "full filter"]
)
def test_filter_by_id_is_exact_for_any_broadcast_limit(spark, broadcast_rows):
    ids = [*range(-300, 900), 3, 4, None, None]
    docs_df = with_conflicting_columns(
        create_local_df(spark, list(enumerate(ids)), "number int, doc_id int")
    )
    filter_ids_df = create_local_df(
        spark,
        [(doc_id,) for doc_id in [*range(-300, 2000, 3), 3, None]],
        "doc_id bigint",
    )
    with settings(spark, {MAX_BROADCAST_ROWS: broadcast_rows}):
        matched, unmatched = (
            filter_by_id(docs_df, filter_ids_df, how).collect()
            for how in ("semi", "anti")
        )
    assert sorted(row.doc_id for row in matched) == sorted([*range(-300, 900, 3), 3])
    assert sorted(row.number for row in matched + unmatched) == list(range(len(ids)))
    assert conflicting_columns_preserved(matched + unmatched)


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert [
        row.passes
        for row in probe_bloom_filter(spark.range(3), spark.range(0)).collect()
    ] == [False] * 3
