"""Exact and near-duplicate line removal across a corpus.

Lines that are equal after normalisation form an equivalence class, represented by its first occurrence.
A pigeonhole join finds classes with close SimHash fingerprints. Many edits change a fingerprint too much
for that join, so classes that share a ``linekeys`` key are candidates at a larger Hamming distance.
Candidate pairs are linked if their edit similarity meets the threshold. Only the first occurrence in
each connected component is kept.

Until edit distance verification, each line is represented by a few numbers. No pair is verified twice.
Full texts are shuffled only once, to be rewritten.

Dissimilar lines occasionally share a key, and the number of such pairs grows faster than the corpus. All
candidate processing therefore runs in multiple passes (waves), each shuffling a bounded fraction of the text size.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratioquant.functions.numeric import sum_or_zero
from ratioquant.llm.arrays import segment_indices, lengths_to_offsets
from ratioquant.llm.characters import (
    LINE_FEED,
    SPACE,
    decode_code_points,
    to_code_points,
    fold,
    normalize_text,
    folding,
)
from ratioquant.llm.edits import are_within_edits
from ratioquant.llm.frames import (
    materialize_and_release,
    deduplicate_by_id,
    probe_bloom_filter,
    row_struct,
)
from ratioquant.llm.keyjoin import Entries, block_by_shared_keys
from ratioquant.llm.linekeys import (
    CACHED_GRAMS,
    PADDING,
    SHORT_LINE_CHARS,
    Lines,
    hash_ngrams,
    compute_line_keys,
)
from ratioquant.llm.simhash import build_candidate_blocks, compute_fingerprints
from ratioquant.llm.workers import map_batches, apply_text_udf, iter_text_batches
from ratioquant.llm.workspace import Workspace, workspace
from ratioquant.operators.components import find_connected_components
from ratioquant.operators.groups import group_by, join_dimension
from ratioquant.session import SHUFFLE_PARTITIONS, get_max_group_rows, task_count

_DIGIT_PLACEHOLDER = "0"
_LINES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "line": pa.int32(),
        "simhash": pa.int64(),
        "digest": pa.int64(),
        "length": pa.int64(),
    }
)

# Within a chunk, ``copies`` holds the class size on the first line of each class and 0 on the rest.
_COUNTED_LINES_SCHEMA = _LINES_SCHEMA.append(pa.field("copies", pa.int32()))

# Bytes per fingerprinting chunk (enough for many lines of each length) and lines per key batch (short lines have many keys).
_PRINTED_BYTES, _KEYED_LINES = 1 << 21, 1 << 13

_ESTIMATED_KEYS_PER_LINE = 32
_SLICE_ROWS = 1024

# Shuffle budget per pass: a fraction of the total text bytes, with a fixed minimum.
_WAVE_SHARE, _LEAST_WAVE_BYTES = 0.4, 1 << 28

# Estimated shuffle bytes per block member, for pivot selection and for pairwise comparison respectively.
_MEMBER_BYTES, _MEETING_BYTES = 100, 400

# Approximate maximum number of characters per partition during edit distance verification.
_TASK_CHARS = 1 << 23


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for line deduplication. Candidate pairs are linked if their edit similarity is at least ``percent``.

    Two lines are candidates if their fingerprints differ in at most ``max_bits`` bits, or ``max_keyed_bits``
    if they share a band. Pairs of short lines are exempt from both limits. False negatives are mainly
    lines with more than one separate edit per ten characters.

    All comparisons use the normalised line: lowercased, with digits replaced by 0, and punctuation and
    whitespace collapsed to single spaces. The fingerprint is computed from its distinct character 5-grams.
    Similarity is one minus the edit distance divided by the length of the longer line.
    """

    max_bits: int = 6
    max_keyed_bits: int = 27
    percent: int = 80

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_bits < self.max_keyed_bits <= 64
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "0 <= max_bits < max_keyed_bits <= 64 must hold, and percent be from 1 to 100"
            )

    def plausible[Numbers](
        self, hamming_distance: Numbers, length: Numbers, other_length: Numbers
    ) -> Numbers:
        """Return whether a pair passes the length and Hamming distance prefilters for edit distance verification."""
        lengths_ok = (length * 100 >= other_length * self.percent) & (
            other_length * 100 >= length * self.percent
        )
        return lengths_ok & (
            (hamming_distance <= self.max_keyed_bits)
            | ((length <= SHORT_LINE_CHARS) & (other_length <= SHORT_LINE_CHARS))
        )

    def similar(self, left: Column, right: Column) -> Column:
        max_length = F.greatest(F.length(left), F.length(right)).cast("bigint")
        return are_within_edits(
            left, right, F.floor(max_length * (100 - self.percent) / 100).cast("int")
        )


def normalize_line(line: str) -> str:
    return normalize_text(line, folding(_DIGIT_PLACEHOLDER))


def _normalize_lines(lines: list[str]) -> list[str]:
    return [
        line.strip(" ")
        for line in decode_code_points(
            fold(lines, folding(_DIGIT_PLACEHOLDER), gap=1).codes
        ).split("\0")[:-1]
    ]


def dedup_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add or replace ``n_lines`` and ``removed_lines``.

    Lines are split on line feeds and numbered from 0. The first occurrence by ``doc_id`` and line number
    is kept, so duplicates within a document are removed too. Lines without a letter are always kept, and
    kept lines are not modified. A null text stays null and has no lines; a text with all lines removed
    becomes empty. Lines are compared in full regardless of length. Rows with the same ``doc_id`` are
    deduplicated to the one with the greatest text. Rows with a null ``doc_id`` pass through unchanged,
    as do all other columns. Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    spark = docs.sparkSession
    text_bytes, n_lines = _count_bytes_and_lines(texts)
    with workspace(spark) as linking_ws:
        with workspace(spark) as blocking_ws:
            key_fn = partial(_fingerprint_and_key_batch, rule=rule)
            n_keys = n_lines * _ESTIMATED_KEYS_PER_LINE
            lines_and_blocks = blocking_ws.stage(
                block_by_shared_keys(
                    texts, key_fn, n_keys, rule.plausible, further=_COUNTED_LINES_SCHEMA
                )
            )
            lines = lines_and_blocks.where(F.col("block").isNull()).select(
                _COUNTED_LINES_SCHEMA.names
            )
            key_blocks = lines_and_blocks.where(F.col("block").isNotNull()).select(
                "block", "simhash"
            )
            classes = blocking_ws.stage(_group_exact_duplicates(lines))
            exact_duplicates = materialize_and_release(
                _find_exact_duplicates(lines, classes)
            )
            simhash_blocks = blocking_ws.stage(
                build_candidate_blocks(classes, rule.max_bits)
            )
            members = _build_candidate_blocks(
                classes, simhash_blocks.union(key_blocks), linking_ws, text_bytes
            )
        near_duplicates = _find_component_roots(
            members, texts, rule, linking_ws, text_bytes
        )
    removed = exact_duplicates.union(near_duplicates.select("node.*")).repartition(
        "doc_id"
    )
    removed_by_doc = removed.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line")).alias("removed")
    )
    return _remove_duplicate_lines(
        docs.select("doc_id", row_struct()).join(
            removed_by_doc.hint("shuffle_hash"), "doc_id", "left"
        )
    )


def fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Return the ``simhash``, ``digest`` and ``length`` of each normalised line that contains a letter."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            records.select(_LINES_SCHEMA.names)
            for batch in batches
            for records, _, _ in _fingerprint_batch(batch)
        )

    return map_batches(
        texts, fingerprint_batches, from_arrow_schema(_LINES_SCHEMA).simpleString()
    )


def _count_bytes_and_lines(texts: DataFrame) -> tuple[int, int]:
    """Return the total number of bytes and lines in the texts."""
    size = F.octet_length("text")
    line_feeds = size - F.octet_length(F.replace("text", F.lit("\n")))
    return texts.agg(sum_or_zero(size), sum_or_zero(line_feeds + 1)).first()


def _fingerprint_batch(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, Lines, np.ndarray]]:
    """For each chunk of a batch, yield the line records with counts, the distinct lines and their fingerprints."""
    for rows, texts in iter_text_batches(batch["text"], _PRINTED_BYTES):
        text_indices, line_numbers, lines = extract_lines_with_letters(texts)
        doc_ids = batch["doc_id"][rows].take(text_indices)
        digests = _compute_digests(lines)
        order = pc.sort_indices(doc_ids).to_numpy()
        unique_digests, first_indices, counts = np.unique(
            digests[order], return_index=True, return_counts=True
        )
        distinct = lines.only(order[first_indices])
        copies = np.zeros(len(digests), np.int32)
        copies[order[first_indices]] = counts
        fingerprints = _compute_simhashes(distinct)
        columns = [
            doc_ids,
            line_numbers,
            fingerprints[np.searchsorted(unique_digests, digests)],
            digests,
            lines.lengths,
            copies,
        ]
        yield pa.record_batch(
            columns, schema=_COUNTED_LINES_SCHEMA
        ), distinct, fingerprints


def extract_lines_with_letters(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, Lines]:
    """Return the text index, line number and normalised form of each line that contains a letter."""
    raw, bounds = to_code_points(texts, "\n")
    codes = folding(_DIGIT_PLACEHOLDER).take(raw)
    ends = np.flatnonzero(raw == LINE_FEED)
    text_indices, line_numbers = segment_indices(np.diff(np.searchsorted(ends, bounds)))
    starts = np.append(0, ends[:-1] + 1)
    # Folding leaves only spaces, the digit placeholder and letters, and letters have the highest code points.
    has_letter = np.maximum.reduceat(codes, starts) > ord(_DIGIT_PLACEHOLDER)
    in_word = (codes != SPACE) & np.repeat(has_letter, ends + 1 - starts)
    keep_mask = in_word | np.append(False, in_word[:-1])
    lengths_with_space = np.add.reduceat(keep_mask, starts, dtype=np.int32)[has_letter]
    padded = np.insert(
        codes[keep_mask], np.repeat(np.cumsum(lengths_with_space), PADDING - 1), 0
    )
    lengths = lengths_with_space.astype(np.int64) - 1
    return (
        text_indices[has_letter],
        line_numbers[has_letter],
        Lines(padded, lengths_to_offsets(lengths + PADDING)[:-1], lengths),
    )


def _compute_simhashes(lines: Lines) -> np.ndarray:
    starts = range(0, len(lines.codes) + 1, CACHED_GRAMS)
    features = [
        hash_ngrams(
            lines.codes[start : start + CACHED_GRAMS + PADDING - 1], range(PADDING)
        )
        for start in starts
    ]
    return compute_fingerprints(
        np.concatenate(features), lines.lengths + 1, lines.starts
    ).view(np.int64)


def _compute_digests(lines: Lines) -> np.ndarray:
    encoded_lines = (
        decode_code_points(lines.codes).encode().split(bytes(PADDING - 1))[:-1]
    )
    digests = (hashlib.blake2b(line, digest_size=8).digest() for line in encoded_lines)
    return np.frombuffer(b"".join(digests), np.int64)


def _fingerprint_and_key_batch(
    batch: pa.RecordBatch, rule: LineDedupConfig
) -> Iterator[pa.RecordBatch | Entries]:
    for records, distinct, fingerprints in _fingerprint_batch(batch):
        if len(records):
            yield records
        for start in range(0, len(fingerprints), _KEYED_LINES):
            line_indices, keys = compute_line_keys(
                distinct.only(slice(start, start + _KEYED_LINES)), rule.percent
            )
            yield Entries(
                keys,
                fingerprints[start:][line_indices],
                distinct.lengths[start:][line_indices],
            )


def _group_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the first occurrence (``node``) and total ``copies`` of each equivalence class.

    A document has at most one counted line per class, so ``doc_id`` suffices. A struct ``min`` would require a sort.
    """
    node = F.struct(
        F.min("doc_id").alias("doc_id"), F.min_by("line", "doc_id").alias("line")
    )
    grouped = lines.where(F.col("copies") > 0).groupBy("simhash", "digest", "length")
    return grouped.agg(node.alias("node"), F.sum("copies").alias("copies"))


def _find_exact_duplicates(lines: DataFrame, classes: DataFrame) -> DataFrame:
    """Return all but the first line of each class. A Bloom filter drops nearly all unique lines before the shuffle."""
    occurrences = lines.select("digest", "doc_id", "line").union(
        classes.select("digest", "node.*")
    )
    repeated = probe_bloom_filter(
        occurrences, classes.where(F.col("copies") > 1).select("digest")
    ).where("passes")
    return (
        repeated.groupBy("row.doc_id", "row.line")
        .count()
        .where(F.col("count") == 1)
        .drop("count")
    )


def _num_shuffle_passes(shuffled_bytes: int, text_bytes: int) -> int:
    return max(
        math.ceil(shuffled_bytes / max(text_bytes * _WAVE_SHARE, _LEAST_WAVE_BYTES)), 1
    )


def _build_candidate_blocks(
    classes: DataFrame, blocks: DataFrame, ws: Workspace, text_bytes: int
) -> DataFrame:
    """Assign classes to blocks by fingerprint, and add each block's ``size`` and ``pivot``.

    The pivot is the most frequent class, with ties going to the shortest, as it is most likely to be the original.
    """
    line = F.struct(
        "copies", (-F.col("length")).alias("brevity"), "node", "simhash", "length"
    )

    def add_pivots(wave_blocks: DataFrame, wave_ws: Workspace) -> DataFrame:
        assignments = wave_blocks.repartition("simhash").distinct().hint("shuffle_hash")
        members = wave_ws.stage(
            classes.join(assignments, "simhash").select("block", line.alias("line"))
        )
        with_stats = group_by(members, "block").attach(
            members, size=F.count("*"), pivot=F.max("line")
        )
        return with_stats.where(F.col("size") > 1)

    return ws.in_waves(
        blocks,
        "block",
        _num_shuffle_passes(blocks.count() * _MEMBER_BYTES, text_bytes),
        add_pivots,
    )


def _find_component_roots(
    members: DataFrame,
    texts: DataFrame,
    rule: LineDedupConfig,
    ws: Workspace,
    text_bytes: int,
) -> DataFrame:
    """Return a materialized ``(node, root)`` row for each class that is connected to an earlier class.

    Each block member is first compared with the pivot. Members connected in that step need no pairwise comparison,
    so a block of near duplicates takes linear time. The rest are compared with the whole block, one slice at a time.
    """
    normalized = ws.stage(
        _get_normalized_lines(
            texts, ws.stage(members.select(_node_hash("line.node")).distinct())
        )
    )
    pivot_pairs = ws.stage(
        _filter_candidate_pairs(members.withColumnRenamed("pivot", "other"), rule)
    )
    roots = find_connected_components(
        _verify_pairs(pivot_pairs, normalized, rule, ws, text_bytes)
    )

    def generate_pairs(blocks: DataFrame, wave_ws: Workspace) -> DataFrame:
        def add_root(df: DataFrame, line_col: str) -> DataFrame:
            node = F.col(f"{line_col}.node")
            joined = join_dimension(
                df.withColumn("node", node),
                roots,
                ["node"],
                counted=blocks.select(node),
            )
            return joined.withColumn(
                f"{line_col}_root", F.coalesce("root", "node")
            ).drop("root", "node")

        with_roots = wave_ws.stage(
            add_root(add_root(blocks, "pivot").drop("pivot"), "line")
        )
        n_slices = F.ceil(
            F.col("size") / min(_SLICE_ROWS, get_max_group_rows(texts.sparkSession))
        )
        unmatched = with_roots.where(F.col("line_root") != F.col("pivot_root"))
        all_slices = F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("slice")
        replicated = unmatched.select("block", all_slices, "line", "line_root")
        salted = with_roots.select(
            "block", F.pmod(F.xxhash64("line.node"), n_slices), "line", "line_root"
        )
        salted = salted.toDF("block", "slice", "other", "other_root")
        pairs = salted.repartition(
            task_count(texts.sparkSession), "block", "slice"
        ).join(replicated, ["block", "slice"])
        return _filter_candidate_pairs(
            pairs.where(F.col("line_root") != F.col("other_root")), rule
        )

    # Blocks of size two are already covered by the pivot comparison.
    large_blocks = members.where(F.col("size") > 2)
    pairs = ws.in_waves(
        large_blocks,
        "block",
        _num_shuffle_passes(large_blocks.count() * _MEETING_BYTES, text_bytes),
        generate_pairs,
    )
    remaining = ws.stage(pairs.distinct().join(pivot_pairs, pairs.columns, "anti"))
    return find_connected_components(
        _verify_pairs(remaining, normalized, rule, ws, text_bytes).union(roots)
    )


def _filter_candidate_pairs(pairs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Return the distinct ``(line, other)`` pairs that pass the prefilters, as ``node`` and ``neighbour``."""
    line, other = F.col("line"), F.col("other")
    hamming_distance = F.bit_count(line["simhash"].bitwiseXOR(other["simhash"]))
    candidates = pairs.where(
        rule.plausible(hamming_distance, line["length"], other["length"])
        & (line["node"] != other["node"])
    )
    # Put the more frequent class in ``neighbour``, the side where key skew is expected.
    return candidates.select(
        F.least(line, other)["node"].alias("node"),
        F.greatest(line, other)["node"].alias("neighbour"),
        F.greatest(line["length"], other["length"]).alias("longer"),
    ).distinct()


def _verify_pairs(
    pairs: DataFrame,
    normalized: DataFrame,
    rule: LineDedupConfig,
    ws: Workspace,
    text_bytes: int,
) -> DataFrame:
    """Return the pairs within the edit distance threshold. One line of each pair is shuffled once, the other twice."""
    total_chars = pairs.agg(F.sum("longer")).first()[0] or 0
    n_waves = _num_shuffle_passes(3 * total_chars, text_bytes)
    n_tasks = total_chars // n_waves // _TASK_CHARS

    def verify_wave(wave_pairs: DataFrame, _: Workspace) -> DataFrame:
        def get_lines(node_col: str) -> DataFrame:
            return (
                _filter_by_node_hash(
                    normalized, wave_pairs.select(_node_hash(node_col))
                )
                if n_waves > 1
                else normalized
            )

        neighbour_lines = get_lines("neighbour").toDF("neighbour", "their_form")
        with_neighbours = group_by(wave_pairs, "neighbour").lookup(
            wave_pairs, neighbour_lines, "inner"
        )
        # Larger batches lower the cost per pair, so let Spark coalesce small partitions.
        if n_tasks > int(pairs.sparkSession.conf.get(SHUFFLE_PARTITIONS)):
            with_neighbours = with_neighbours.repartition(n_tasks, "node")
        joined = with_neighbours.hint("shuffle_hash").join(get_lines("node"), "node")
        by_length = joined.sortWithinPartitions(F.octet_length("form"))
        return by_length.where(rule.similar(F.col("form"), F.col("their_form"))).select(
            "node", "neighbour"
        )

    return ws.in_waves(pairs.drop("longer"), "node", n_waves, verify_wave)


def _get_normalized_lines(texts: DataFrame, node_hashes: DataFrame) -> DataFrame:
    """Return the normalised ``form`` of each ``node`` whose hash is in ``node_hashes``, plus a few false positives."""
    numbered = texts.select(
        "doc_id", F.posexplode(_split_lines("text")).alias("line", "text")
    )
    lines = numbered.select(F.struct("doc_id", "line").alias("node"), "text")
    normalized = apply_text_udf(
        texts.sparkSession,
        lambda raw_lines: pa.array(_normalize_lines(raw_lines), pa.string()),
        "string",
    )
    return _filter_by_node_hash(lines, node_hashes).select(
        "node", normalized.alias("form")
    )


def _node_hash(node_col: str) -> Column:
    return F.xxhash64(node_col).alias("place")


def _filter_by_node_hash(df: DataFrame, node_hashes: DataFrame) -> DataFrame:
    """Keep rows whose ``node`` hash is in ``node_hashes``. The Bloom filter avoids a shuffle but allows rare false positives."""
    return (
        probe_bloom_filter(df.select("*", _node_hash("node")), node_hashes)
        .where("passes")
        .select("row.*")
        .drop("place")
    )


def _remove_duplicate_lines(df: DataFrame) -> DataFrame:
    lines = F.col("lines")
    empty_array = F.array().cast("array<int>")
    line_numbers = F.coalesce(F.transform(lines, lambda _, index: index), empty_array)
    removed = F.coalesce("removed", empty_array)
    kept_lines = F.transform(
        F.array_except(line_numbers, removed), lambda index: lines[index]
    )
    row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.size(removed) > 0, F.array_join(kept_lines, "\n")).otherwise(
                F.col("row.text")
            ),
        )
        .withField("n_lines", F.size(line_numbers))
        .withField("removed_lines", removed)
    )
    return (
        df.withColumn("lines", _split_lines("row.text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _split_lines(text_col: str) -> Column:
    return F.split(text_col, "\n")
