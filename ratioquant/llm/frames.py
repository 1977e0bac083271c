"""DataFrame utilities that run entirely in the JVM."""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratioquant.operators.groups import Groups, LargeGroups, SmallGroups
from ratioquant.operators.ordered import top_n_per_group
from ratioquant.session import (
    materialize,
    get_max_broadcast_rows,
    get_max_group_rows,
    task_count,
)

# Buckets are hash-partitioned, so keep them small enough for several to fit in one partition.
_BUCKETS_PER_TASK = 8

# A power of two, so that a point's bin can be computed with a bit shift.
_INTERVAL_CELLS = 1 << 12

# With this many ids per 64-bit word and three bits per id, the Bloom filter's false positive rate is about 1%.
_IDS_PER_FILTER_WORD = 4

# Bloom filter words are small, so this many count as one row toward the broadcast limit.
_FILTER_WORDS_PER_ROW = 16


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct, so that their names cannot collide with temporary columns."""
    return F.struct("*").alias("row")


def row_digest() -> Column:
    """Hash the ``row_struct`` column for use as a tiebreaker that works with any column types."""
    return F.xxhash64(F.col("row").cast("string"))


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle dependencies now instead of waiting for garbage collection."""
    materialized_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return materialized_df


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts last. Rows with a null id are all kept.

    The duplicate check reads only the ids, so no text is shuffled when they are already unique.
    """
    non_null_df = docs.filter(F.col("doc_id").isNotNull())
    if non_null_df.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    deduped_df = top_n_per_group(
        non_null_df.select("doc_id", row_struct()),
        ["doc_id"],
        [F.desc("row.text"), row_digest()],
        1,
    )
    return deduped_df.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def compute_global_window(
    df: DataFrame, compute: Callable[[DataFrame, Groups], DataFrame]
) -> DataFrame:
    """Compute totals and running aggregates over all of ``df``: in one task if it fits, otherwise in sorted chunks."""
    materialized_df = materialize(df.withColumn("whole", F.lit(0)))
    row_count = materialized_df.count()
    keys = ("whole",)
    if row_count <= get_max_group_rows(df.sparkSession):
        return compute(materialized_df, SmallGroups(keys)).drop("whole")
    size_df = materialized_df.groupBy("whole").agg(F.count("*").alias("_rows"))
    return compute(
        materialized_df,
        LargeGroups(keys, size_df, count=1, total_rows=row_count, most_rows=row_count),
    ).drop("whole")


def exclusive_cumsum(
    value_col: str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``value_col`` over the preceding rows of each group. Each group must fit in one task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add an ``exclusive_cumsum`` column for groups of any size. ``df`` is read twice.

    ``bucket`` splits each group's sort order into contiguous ranges. Rows are summed within their
    bucket, and only one total per bucket is carried forward. Keys must not be null.
    """
    bucketed_df = df.withColumn("lane", bucket)
    totals_df = bucketed_df.groupBy(*keys, "lane").agg(
        F.sum(value_col).alias(value_col)
    )
    offsets_df = totals_df.select(
        *keys, "lane", exclusive_cumsum(value_col, keys, ["lane"]).alias("carried")
    )
    return (
        bucketed_df.withColumn(
            output_col, exclusive_cumsum(value_col, [*keys, "lane"], order_by)
        )
        .join(offsets_df, [*keys, "lane"])
        .withColumn(output_col, F.col("carried") + F.col(output_col))
        .drop("lane", "carried")
    )


def with_offsets(
    df: DataFrame,
    key: str,
    tiebreaker: Column,
    largest_group_rows: int,
    total_rows: int,
) -> DataFrame:
    """Add ``offset``: the total ``size`` of the rows with the same key and a smaller ``ticket``.

    ``ticket`` is a 64-bit hash, so its leading bits split a group of any size into evenly sized
    buckets. The two row counts only determine the number of buckets and do not affect the result.
    """
    spark = df.sparkSession
    rows_per_bucket = max(
        min(get_max_group_rows(spark), total_rows / task_count(spark))
        / _BUCKETS_PER_TASK,
        1,
    )
    bucket_bits = max(math.ceil(largest_group_rows / rows_per_bucket).bit_length(), 1)
    return with_exclusive_cumsum(
        df,
        "offset",
        "size",
        [key],
        F.shiftright("ticket", 64 - bucket_bits),
        ["ticket", tiebreaker],
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggs: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Add group aggregates to every row, each given as a (sum, min or max function, column) pair. ``df`` is read twice.

    Groups stay salted by ``spread_by`` throughout to avoid skew, so only one partial aggregate per task is merged.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(task_count(df.sparkSession)))
    )
    partial_df = salted_df.groupBy(*keys, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    totals_df = partial_df.withColumns(
        {name: agg_fn(F.col(name)).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted_df.join(totals_df, [*keys, "salt"]).drop("salt")


def filter_by_id(docs: DataFrame, ids_df: DataFrame, how: str = "semi") -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids_df``, or with ``how="anti"``, those whose id is not.

    A small id set is broadcast, so no text is shuffled. For a large one, only the documents that pass
    its Bloom filter are shuffled for the join, and ``anti`` reads ``docs`` a second time for the rest.
    """
    distinct_ids_df = materialize(ids_df.select("doc_id").distinct())
    join_condition = F.col("row.doc_id") == F.col("doc_id")
    if distinct_ids_df.count() <= get_max_broadcast_rows(docs.sparkSession):
        return (
            docs.select(row_struct())
            .join(F.broadcast(distinct_ids_df), join_condition, how)
            .select("row.*")
        )
    probed_df = probe_bloom_filter(docs, distinct_ids_df)
    joined_df = probed_df.filter("passes").join(distinct_ids_df, join_condition, how)
    return (
        joined_df.union(probed_df.filter(~F.col("passes")))
        if how == "anti"
        else joined_df
    ).select("row.*")


def probe_bloom_filter(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return each ``row_struct`` and whether it ``passes`` a Bloom filter of ``ids_df``, without shuffling ``df``.

    ``ids_df`` must be materialized and have one column. Rows whose id is in it always pass, and rows with
    a null id never do. The filter is broadcast, so its size is capped by the session's limit, which fits
    six million ids by default. More ids raise the false positive rate.
    """
    (key_field,) = ids_df.schema
    max_words = get_max_broadcast_rows(df.sparkSession) * _FILTER_WORDS_PER_ROW
    num_words = max(min(math.ceil(ids_df.count() / _IDS_PER_FILTER_WORD), max_words), 1)

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        first, second, third = (
            _bit_mask(F.hash(value, F.lit(seed))) for seed in range(3)
        )
        word_idx = F.when(
            value.isNotNull(), F.pmod(F.xxhash64(value), F.lit(num_words))
        )
        return word_idx.alias("word"), first.bitwiseOR(second).bitwiseOR(third).alias(
            "bits"
        )

    bloom_df = (
        ids_df.select(*hash_to_word_and_mask(F.col(key_field.name)))
        .dropna()
        .groupBy("word")
        .agg(F.bit_or("bits").alias("listed"))
    )
    hashed_df = df.select(
        row_struct(),
        *hash_to_word_and_mask(F.col(key_field.name).cast(key_field.dataType))
    )
    might_contain = F.col("listed").bitwiseAND(F.col("bits")).eqNullSafe(F.col("bits"))
    return hashed_df.join(F.broadcast(bloom_df), "word", "left").select(
        "row", might_contain.alias("passes")
    )


def _bit_mask(hash_value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(hash_value, F.lit(64))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for each array element that ``func`` iterates over."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def bin_intervals(intervals_df: DataFrame, extent: int) -> DataFrame:
    """Explode disjoint intervals ``[low, high)`` below ``extent`` into one row per overlapping bin (``cell``).

    The result has at most 4,096 more rows than the input.
    """
    bins = F.sequence(
        _bin_index(F.col("low"), extent), _bin_index(F.col("high") - 1, extent)
    )
    return intervals_df.filter(F.col("low") < F.col("high")).withColumn(
        "cell", F.explode(bins)
    )


def range_join(df: DataFrame, bins_df: DataFrame, extent: int) -> DataFrame:
    """Join each row to the interval containing its ``point``, using an equi-join with the ``bin_intervals`` output."""
    point = F.col("point")
    join_condition = (
        (_bin_index(point, extent) == F.col("cell"))
        & (point >= F.col("low"))
        & (point < F.col("high"))
    )
    return df.join(bins_df, join_condition).drop("point", "cell", "low", "high")


def _bin_index(point: Column, extent: int) -> Column:
    return F.shiftright(point, (extent // _INTERVAL_CELLS).bit_length())


def create_integer_df(
    spark: SparkSession, records: Sequence[Sequence[int]], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame of integers from a JSON literal, which avoids starting a Python worker."""
    exploded = F.explode(
        F.from_json(F.lit(json.dumps(records)), "array<array<bigint>>")
    )
    records_df = spark.range(0, 1, 1, 1).select(exploded.alias("record"))
    return materialize(
        records_df.select(
            *(F.col("record")[index].alias(name) for index, name in enumerate(columns))
        )
    )
