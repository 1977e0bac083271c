"""Mix data sources to target weights, in blocks of a fixed number of words.

The documents of each source are concatenated and split into blocks. Each output shard samples how
many blocks it takes from each source, each resulting slot is mapped through a pseudorandom permutation
of its source's block indices, and blocks are joined to slots by index. An oversampled source uses
all of its blocks before repeating any.

Only DataFrame operations are used, and planning needs only document sizes. No single task has to
process all documents or shards of a source, or all sources when there are many. Text is read a
second time only for outputs that include it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratioquant.llm.characters import WHITE_SPACE, WORD_PATTERN
from ratioquant.llm.frames import (
    compute_global_window,
    evaluate_once,
    bin_intervals,
    range_join,
    deduplicate_by_id,
    row_struct,
    with_offsets,
    with_exclusive_cumsum,
)
from ratioquant.operators.groups import Groups, join_dimension
from ratioquant.operators.joins import null_safe_join
from ratioquant.operators.measures import running_count, running_sum
from ratioquant.session import materialize, get_max_group_rows, task_count

_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target ``volume`` times the corpus word count, with at most ``max_epochs`` epochs per source."""

    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.volume, self.max_epochs) < 0
            or min(self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "volume and max_epochs must not be negative, and blocks and shards must not be empty"
            )


@dataclass(frozen=True, eq=False)
class Mix:
    """A mixing plan for ``docs``. Its DataFrames identify a source by ``source_no``.

    ``sources`` holds each source's ``source_size`` and ``target``. ``layout`` holds each document's
    ``size`` and its ``offset`` within the source. ``slots`` holds the ``epoch``, ``block`` and
    ``words`` for each ``shard`` and ``slot``.
    """

    docs: DataFrame
    rule: MixConfig
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame

    def pieces(self) -> DataFrame:
        """Return the document chunks that fill each slot, as ``length`` words starting at word index ``first``."""
        start = F.col("offset")
        end = F.col("offset") + F.col("size")
        block_size = F.lit(self.rule.block_words)
        block_index = F.explode(
            F.sequence(_int_div(start, block_size), _int_div(end - 1, block_size))
        )
        doc_blocks = self.layout.filter(F.col("size") > 0).withColumn(
            "block", block_index
        )
        chunk_start = F.greatest(start, F.col("block") * block_size)
        chunk_end = F.least(end, F.col("block") * block_size + F.col("words"))
        return (
            doc_blocks.join(self.slots, ["source_no", "block"])
            .filter(chunk_start < chunk_end)
            .withColumns(
                {"first": chunk_start - start, "length": chunk_end - chunk_start}
            )
            .select(
                "shard",
                "slot",
                "source",
                "epoch",
                "offset",
                "doc_id",
                "size",
                "first",
                "length",
            )
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and target, and the words ``taken``, including repeats."""
        words_taken = (
            self.pieces().groupBy("doc_id").agg(F.sum("length").alias("taken"))
        )
        usage_df = join_dimension(self.layout, self.sources, ["source_no"]).join(
            words_taken, "doc_id", "left"
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        ).fillna({"taken": 0})

    def blocks(self) -> DataFrame:
        """Return one row per training block, with its ``shard``, ``slot``, ``source``, ``doc_ids`` and ``text``."""
        chunk = F.struct("shard", "slot", "source", "offset", "first", "length")
        doc_chunks = (
            self.pieces().groupBy("doc_id").agg(F.collect_list(chunk).alias("pieces"))
        )
        words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
        doc_texts = self.docs.select("doc_id", "text").join(doc_chunks, "doc_id")
        chunk_texts = doc_texts.select(
            "doc_id", F.inline(_add_chunk_texts(F.col("pieces"), words, " "))
        )
        sorted_chunks = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        return chunk_texts.groupBy("shard", "slot", "source").agg(
            sorted_chunks["doc_id"].alias("doc_ids"),
            F.array_join(sorted_chunks["text"], " ").alias("text"),
        )

    def documents(self, with_places: bool = False) -> DataFrame:
        """Return the mix in the schema of ``docs``, with one row per contiguous document span in each epoch.

        A span is the full text, unless part of the document falls in blocks that its source's last
        epoch does not sample. Non-adjacent words are never concatenated. ``with_places`` adds or
        replaces the span's ``epoch`` and ``first_word`` columns, both zero-based.
        """
        starts, ends = (
            F.sort_array(F.collect_list(bound))
            for bound in ("first", F.col("first") + F.col("length"))
        )
        merged_spans = F.zip_with(
            F.array_except(starts, ends),
            F.array_except(ends, starts),
            lambda start, end: F.struct(
                start.alias("first"), (end - start).alias("length")
            ),
        )
        doc_spans = (
            self.pieces()
            .groupBy("doc_id", "epoch", "size")
            .agg(merged_spans.alias("stretches"))
        )
        spans = F.col("stretches")
        words_with_whitespace = F.regexp_extract_all(
            "row.text", F.lit(f"{WORD_PATTERN}[{WHITE_SPACE}]*"), 0
        )
        full_span = F.array(spans[0].withField("text", F.col("row.text")))
        partial_spans = _add_chunk_texts(spans, words_with_whitespace, "")
        texts = F.when(spans[0]["length"] == F.col("size"), full_span).otherwise(
            partial_spans
        )
        df = (
            self.docs.select("doc_id", row_struct())
            .join(doc_spans, "doc_id")
            .select("row", "epoch", F.inline(texts))
        )
        output_row = F.col("row").withField("text", F.col("text"))
        if with_places:
            output_row = output_row.withField("epoch", F.col("epoch")).withField(
                "first_word", F.col("first")
            )
        return df.select(output_row.alias("row")).select("row.*")


def plan_mix(docs: DataFrame, weights: DataFrame, rule: MixConfig) -> Mix:
    """Plan a mix that samples each ``source`` according to its ``weight`` in ``weights``.

    A source's shortfall is redistributed among the other sources by weight. Each source then
    contributes its target, rounded to a whole word, so the last block of each epoch may be partial.
    The result is deterministic for a given input and seed, regardless of partitioning.

    Null is treated as a regular source. A source without a positive weight contributes nothing, and
    one listed twice uses its larger weight. Null and empty texts have size 0. Rows are deduplicated by
    ``doc_id``, keeping the maximum text, and rows with a null id are dropped. A long text spans as
    many blocks as it needs, and sources with equal size and weight get the same target. Other columns
    do not affect the plan, regardless of their names, and empty input produces an empty mix.
    """
    docs = deduplicate_by_id(docs).filter(F.col("doc_id").isNotNull())
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = materialize(docs.select("doc_id", "source", word_count.alias("size")))
    sources = materialize(
        _add_block_quotas(_compute_source_targets(doc_sizes, weights, rule), rule)
    )
    totals = sources.agg(F.max("documents"), F.sum("documents"), F.sum("quota")).fillna(
        0
    )
    max_source_docs, num_docs, num_blocks = totals.first()

    indexed_docs = join_dimension(
        doc_sizes, sources.select("source", "source_no"), ["source"]
    ).drop("source")
    hashed_docs = indexed_docs.withColumn(
        "ticket", F.xxhash64("doc_id", F.lit(rule.seed))
    )
    layout = with_offsets(
        hashed_docs, "source_no", F.col("doc_id"), max_source_docs, num_docs
    ).drop("ticket")
    slots = _slots(
        _sample_shard_source_counts(sources, num_blocks, rule), sources, rule
    )
    return Mix(docs, rule, sources, materialize(layout), materialize(slots))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""

    def add_row_number(sources: DataFrame, global_group: Groups) -> DataFrame:
        return global_group.running(
            sources, [F.asc_nulls_last("source")], place=running_count()
        )

    weight = F.lit(list(cycle))[(F.col("place") - 1) % len(cycle)]
    return compute_global_window(
        docs.select("source").distinct(), add_row_number
    ).select("source", weight.alias("weight"))


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``count - 1``, without a lookup table.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012): each round pairs up all indices,
    and a hash of the pair decides whether the two are swapped.
    """

    def apply_round(current: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), count) - current, count)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), apply_round
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, rule: MixConfig
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, capped at its limit.

    With sources sorted by limit-to-weight ratio, assuming that the first k are capped underestimates
    the level unless k is correct. The true level is therefore the maximum over all k.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    max_weight = F.max(
        F.when(
            (F.col("weight") > 0) & (F.col("weight") < float("inf")),
            F.col("weight").cast("double"),
        )
    )
    weighted = null_safe_join(
        totals,
        weights.groupBy("source").agg(max_weight.alias("weight")),
        ["source"],
        "left",
    )
    sources = weighted.fillna({"weight": 0}).withColumn(
        "limit", F.col("source_size") * float(rule.max_epochs)
    )

    def add_fill_level(df: DataFrame, global_group: Groups) -> DataFrame:
        df = global_group.attach(
            df, all_words=F.sum("source_size"), all_weight=F.sum("weight")
        )
        df = global_group.running(
            df, [F.asc_nulls_last("source")], source_no=running_count()
        )
        saturation_order = [
            F.try_divide("limit", "weight").asc_nulls_last(),
            "source_no",
        ]
        df = global_group.running(
            df,
            saturation_order,
            limits=running_sum("limit"),
            weights=running_sum("weight"),
        )
        words_left = F.col("all_words") * float(rule.volume) - (
            F.col("limits") - F.col("limit")
        )
        weight_left = F.col("all_weight") - (F.col("weights") - F.col("weight"))
        return global_group.attach(
            df,
            level=F.max(
                F.when(F.col("weight") > 0, F.try_divide(words_left, weight_left))
            ),
        )

    target = F.least("limit", F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias(
        "target"
    )
    return compute_global_window(sources, add_fill_level).select(
        "source", "documents", "source_size", target, "source_no"
    )


def _add_block_quotas(sources: DataFrame, rule: MixConfig) -> DataFrame:
    """Add each source's ``goal`` (target in whole words), ``epoch_blocks`` and ``quota`` (total blocks)."""

    def count_blocks(num_words: Column) -> Column:
        return _int_div(num_words + rule.block_words - 1, F.lit(rule.block_words))

    size = F.greatest("source_size", F.lit(1))
    target_words = F.least(
        F.round("target").cast("bigint"),
        F.floor(F.col("source_size") * float(rule.max_epochs)),
    )
    quota = _int_div(target_words, size) * count_blocks(size) + count_blocks(
        target_words % size
    )
    return sources.withColumns(
        {"goal": target_words, "epoch_blocks": count_blocks(size), "quota": quota}
    )


def _sample_shard_source_counts(
    sources: DataFrame, num_blocks: int, rule: MixConfig
) -> DataFrame:
    """Sample the ``count`` of blocks that each ``shard`` takes from each source.

    Each slot draws a source with probability proportional to its quota, so a shard's counts are
    multinomial. The few late draws that exceed a quota are reassigned to sources still under
    quota, so that all shards stay full and every quota is met exactly.
    """

    def count_draws(draws: DataFrame, shares: DataFrame, range_size: int) -> DataFrame:
        cumulative = with_exclusive_cumsum(
            shares,
            "low",
            "share",
            [],
            _range_bucket(shares, "source_no"),
            ["source_no"],
        )
        intervals = cumulative.select(
            "source_no", "low", (F.col("low") + F.col("share")).alias("high")
        )
        return (
            range_join(draws, bin_intervals(intervals, range_size), range_size)
            .groupBy("shard", "source_no")
            .count()
        )

    quotas = sources.select("source_no", "quota")
    draws = sources.sparkSession.range(num_blocks).select(
        _int_div(F.col("id"), F.lit(rule.shard_blocks)).alias("shard"),
        F.pmod(F.xxhash64(F.lit(rule.seed), "id"), F.lit(max(num_blocks, 1))).alias(
            "point"
        ),
    )
    counts = _add_shard_offsets(
        count_draws(draws, quotas.withColumn("share", F.col("quota")), num_blocks),
        ["source_no"],
    )
    quota_left = F.greatest(F.col("quota") - F.col("earlier"), F.lit(0))
    counts = materialize(
        join_dimension(counts, quotas, ["source_no"]).withColumn(
            "granted", F.least("count", quota_left)
        )
    )

    excess = F.col("count") - F.col("granted")
    unfilled_counts = (
        counts.filter(excess > 0).groupBy("shard").agg(F.sum(excess).alias("count"))
    )
    num_unfilled = counts.agg(F.sum(excess)).first()[0] or 1
    point = permute_index(F.col("number"), F.lit(num_unfilled), F.lit(rule.seed))
    redraws = _explode_counts(unfilled_counts, []).select("shard", point.alias("point"))
    accepted = counts.select(
        "shard", "source_no", F.col("granted").alias("count")
    ).filter(F.col("count") > 0)
    allocated = accepted.groupBy("source_no").agg(F.sum("count").alias("given"))
    deficits = (
        quotas.join(allocated, "source_no", "left")
        .fillna(0)
        .withColumn("share", F.col("quota") - F.col("given"))
    )
    combined = accepted.unionByName(count_draws(redraws, deficits, num_unfilled))
    return combined.groupBy("shard", "source_no").agg(F.sum("count").alias("count"))


def _slots(counts: DataFrame, sources: DataFrame, rule: MixConfig) -> DataFrame:
    """Assign a block to each slot. A source's partial block stays last in each epoch; its final block is truncated."""
    draw_no = F.col("number")
    block_size = F.lit(rule.block_words)
    size = F.col("source_size")
    epoch = _int_div(draw_no, F.col("epoch_blocks"))
    index = draw_no % F.col("epoch_blocks")
    num_full_blocks = _int_div(size, block_size)
    permuted_index = permute_index(
        index, num_full_blocks, F.xxhash64(F.lit(rule.seed), "source", epoch)
    )
    interleave_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("source", draw_no), "source_no", draw_no
    )
    return join_dimension(
        _explode_counts(counts, ["source_no"]), sources, ["source_no"]
    ).select(
        "shard",
        (F.row_number().over(interleave_window) - 1).alias("slot"),
        "source",
        "source_no",
        epoch.alias("epoch"),
        F.when(index < num_full_blocks, permuted_index).otherwise(index).alias("block"),
        F.least(
            block_size, F.least(size, F.col("goal") - epoch * size) - index * block_size
        ).alias("words"),
    )


def _add_shard_offsets(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``earlier``, the cumulative ``count`` for the same keys over all preceding shards."""
    return with_exclusive_cumsum(
        materialize(counts),
        "earlier",
        "count",
        keys,
        _range_bucket(counts, "shard"),
        ["shard"],
    )


def _range_bucket(df: DataFrame, col_name: str) -> Column:
    """Bucket an integer column into consecutive ranges that each fit in one task."""
    return _int_div(F.col(col_name), F.lit(get_max_group_rows(df.sparkSession)))


def _explode_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Explode each shard's ``count`` into rows, with a per-key sequence ``number`` that continues across shards."""
    numbers = F.sequence(F.col("earlier"), F.col("earlier") + F.col("count") - 1)
    repartitioned = _add_shard_offsets(counts, keys).repartition(
        task_count(counts.sparkSession), "shard"
    )
    return repartitioned.select("shard", *keys, F.explode(numbers).alias("number"))


def _add_chunk_texts(chunks: Column, words: Column, separator: str) -> Column:
    """Add a ``text`` field to each chunk by slicing the document's ``words``."""

    def add_text(word_array: Column, chunk: Column) -> Column:
        chunk_words = F.slice(
            word_array, (chunk["first"] + 1).cast("int"), chunk["length"].cast("int")
        )
        return chunk.withField("text", F.array_join(chunk_words, separator))

    return evaluate_once(
        words,
        lambda word_array: F.transform(
            chunks, lambda chunk: add_text(word_array, chunk)
        ),
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
