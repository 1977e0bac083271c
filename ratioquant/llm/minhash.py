"""Near-duplicate detection with SuperMinHash signatures (Ertl, "SuperMinHash", 2017).

MinHash draws an independent value for each shingle and slot. SuperMinHash gives each shingle its own
random permutation of the slots and uses the slot's rank in it, plus a random fraction, as the value. A
single shingle then rarely holds the minimum in many slots, so the fraction of equal slots estimates Jaccard
similarity with lower variance. Once every slot is filled, no later rank can be smaller, allowing an early exit.

1. Compute a signature per document, and keep one representative of documents with identical shingle sets.
2. Split signatures into LSH bands. Documents that match in enough complete bands are candidates.
3. Verify candidates against their full shingle sets, in tiles of bounded size, so there are no false positives.
4. Merge the edges of each tile with union-find, then merge the partial components across tiles.

Before step 3, only ids and band keys are shuffled. Bucket sizes are never capped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratioquant.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_lists,
    mix64,
    to_list_array,
    segment_sums,
    split_by_cost,
)
from ratioquant.llm.blocks import Blocks, slice_blocks
from ratioquant.llm.frames import (
    deduplicate_by_id,
    filter_by_id,
    probe_bloom_filter,
    with_group_totals,
)
from ratioquant.llm.jaccard import (
    IncidenceMatrix,
    SimilarityConfig,
    build_incidence_matrix,
)
from ratioquant.llm.workers import map_batches, iter_text_batches
from ratioquant.operators.groups import join_dimension
from ratioquant.session import materialize, stage

_EMPTY_SLOT = np.iinfo(np.uint64).max
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_BYTES_PER_SHINGLE = 8

# Number of 64-bit bitset words to intersect per batch.
_MAX_WORDS_PER_BATCH = 1 << 18

_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, bands array<bigint>"


@dataclass(frozen=True)
class Banding:
    """LSH settings: ``bands`` bands of ``rows`` slots each. Candidates match in at least ``min_bands`` complete bands.

    The defaults miss three in a million pairs at a similarity of 0.8, and one in a billion at 0.85.
    Requiring two bands filters out most documents that only share a common passage.
    """

    bands: int = 40
    rows: int = 5
    min_bands: int = 2

    def __post_init__(self) -> None:
        if self.rows < 1 or not 1 <= self.min_bands <= self.bands:
            raise ValueError("rows must be positive, and min_bands from 1 to bands")

    @classmethod
    def suited_to(
        cls, similarity: SimilarityConfig, slots: int = 200, max_miss_rate: float = 1e-5
    ) -> "Banding":
        """Return the most selective banding of ``slots`` that stays within ``max_miss_rate`` at the similarity threshold."""
        bandings = [cls(slots // rows, rows) for rows in range(slots // 2, 0, -1)]
        acceptable = (
            banding
            for banding in bandings
            if banding.miss_chance(similarity.percent / 100) <= max_miss_rate
        )
        return next(acceptable, cls(slots, rows=1, min_bands=1))

    @property
    def slots(self) -> int:
        return self.bands * self.rows

    def miss_chance(self, jaccard: float) -> float:
        """Return the false negative probability for a pair with this similarity, assuming independent slots."""
        p_match = jaccard**self.rows
        match_counts = range(self.min_bands)
        return sum(
            math.comb(self.bands, k) * p_match**k * (1 - p_match) ** (self.bands - k)
            for k in match_counts
        )

    def keys(self, sets: IncidenceMatrix) -> np.ndarray:
        """Return one row of band hashes per set. Different bands never share a key."""
        slot_hashes = mix64(
            compute_signatures(sets, self.slots)
            + np.arange(self.slots, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return slot_hashes.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)


def compute_signatures(sets: IncidenceMatrix, slots: int) -> np.ndarray:
    """Return one SuperMinHash signature per set. Each value has the rank in its high 32 bits and the fraction in its low 32.

    The Fisher-Yates shuffles of all shingles advance in lockstep, and a set's shingles are dropped
    once all its slots are filled. An empty set leaves every slot empty.
    """
    signatures = np.full((len(sets.sizes), slots), _EMPTY_SLOT)
    shingles = sets.columns
    set_ids = sets.rows
    active_sets = np.flatnonzero(sets.sizes)
    permutations = starts = None
    for rank in range(slots):
        draws = mix64(shingles + np.uint64(rank * int(GOLDEN_RATIO_64) % (1 << 64)))
        swap_indices = slot = rank + (
            (draws >> 32) * np.uint64(slots - rank) >> 32
        ).astype(np.int64)
        if rank:
            slot = permutations[starts + swap_indices]
            permutations[starts + swap_indices] = permutations[starts + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * slots + slot,
            draws & _LOW_32_BITS_MASK | np.uint64(rank << 32),
        )

        unfilled = (signatures[active_sets] == _EMPTY_SLOT).any(axis=1)
        if not unfilled.any():
            break
        active_mask = np.repeat(unfilled, sets.sizes[active_sets])
        active_sets = active_sets[unfilled]
        shingles = shingles[active_mask]
        set_ids = set_ids[active_mask]
        if rank:
            starts = starts[active_mask]
        else:
            # Allocate permutations lazily: the first step doesn't need them, and long texts finish in one step.
            permutations = np.tile(
                np.arange(slots, dtype=np.min_scalar_type(slots)), len(shingles)
            )
            starts = np.arange(len(shingles)) * slots
            permutations[starts + swap_indices[active_mask]] = 0
    return signatures


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: Banding | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept.

    Texts are compared in full regardless of length, and the threshold is inclusive. Null and empty texts
    have no shingles and never match, not even each other. Rows with the same ``doc_id`` are deduplicated
    to the one with the greatest text, and rows with a null ``doc_id`` are dropped. Other columns are
    ignored, regardless of their names. Empty input produces empty output.
    """
    banding = banding or Banding.suited_to(similarity)
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), "text")
    ).filter(F.col("doc_id").isNotNull())
    signatures = stage(
        map_batches(
            texts,
            lambda batches: _compute_signature_batches(batches, similarity, banding),
            _SIGNATURE_SCHEMA,
        )
    )
    with_first_id = with_group_totals(
        signatures.drop("bands"),
        ["digest_a", "digest_b"],
        "doc_id",
        first=(F.min, F.col("doc_id")),
    )
    node = (
        F.when(F.col("n_shingles") > 0, F.col("first"))
        .otherwise(F.col("doc_id"))
        .alias("node")
    )
    classes = materialize(with_first_id.select("doc_id", "n_shingles", node))

    distinct = stage(
        filter_by_id(
            signatures, classes.filter(F.col("doc_id") != F.col("node")), "anti"
        )
    )
    members = slice_blocks(
        _build_candidate_blocks(distinct.filter(F.col("n_shingles") > 0), banding)
    )
    candidate_ids = members.select(F.col("node").alias("doc_id"))
    payloads = filter_by_id(texts, candidate_ids).join(
        filter_by_id(distinct.select("doc_id", "bands"), candidate_ids), "doc_id"
    )
    blocks = Blocks(members, stage(payloads.withColumnRenamed("doc_id", "node")))
    roots = blocks.roots(
        lambda left, right: _verify_candidates(left, right, similarity, banding)
    )

    component = F.coalesce("root", "node")
    return join_dimension(classes, roots, ["node"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: Banding | None = None,
) -> DataFrame:
    """Return one unmodified row per document kept by ``find_near_duplicates``. Rows with a null id are retained."""
    duplicates = find_near_duplicates(docs, similarity, banding).filter(~F.col("kept"))
    return filter_by_id(deduplicate_by_id(docs), duplicates, "anti")


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, banding: Banding
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, a 128-bit digest of its shingle set, and its band keys."""
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            sets = build_incidence_matrix(texts, similarity.shingle_words)
            shingle_hashes = mix64(sets.columns)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_shingles": sets.sizes,
                    "digest_a": segment_sums(shingle_hashes, sets.sizes).view(np.int64),
                    "digest_b": segment_sums(mix64(shingle_hashes), sets.sizes).view(
                        np.int64
                    ),
                    "bands": to_list_array(
                        banding.keys(sets).ravel(), np.full(len(texts), banding.bands)
                    ),
                }
            )


def _build_candidate_blocks(signatures: DataFrame, banding: Banding) -> DataFrame:
    """Group documents into blocks so that every candidate pair shares a block.

    A cluster of near duplicates fills many buckets in every band and would be verified once per bucket.
    To avoid this, buckets are merged: each is assigned to the block of the lowest-id document that
    forms a candidate pair with the bucket's leader (its own lowest id).
    """
    entries = signatures.select("doc_id", "n_shingles", F.explode("bands").alias("key"))
    buckets = entries.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter(F.col("size") > 1))
    prefiltered = materialize(
        probe_bloom_filter(entries, shared_buckets.select("key"))
        .filter("passes")
        .select("row.*")
    )
    collisions = join_dimension(
        prefiltered, shared_buckets, ["key"], "inner"
    ).repartition("doc_id")
    band_counts = collisions.groupBy("doc_id", "n_shingles", "leader").agg(
        F.count("*").alias("bands"), F.sum("size").alias("company")
    )
    band_counts = materialize(
        band_counts.withColumn(
            "all_bands", F.sum("bands").over(Window.partitionBy("doc_id"))
        )
    )

    leader_matches = band_counts.filter(
        (F.col("bands") >= banding.min_bands) & (F.col("leader") < F.col("doc_id"))
    )
    merge_targets = materialize(
        leader_matches.groupBy(F.col("doc_id").alias("head")).agg(
            F.min("leader").alias("superior")
        )
    )
    candidates = band_counts.filter(
        F.col("all_bands") >= banding.min_bands
    ).withColumnRenamed("leader", "head")
    node = F.col("doc_id").alias("node")
    size = (F.col("n_shingles") * _BYTES_PER_SHINGLE).alias("bytes")
    assignments = join_dimension(candidates, merge_targets, ["head"]).withColumn(
        "block", F.coalesce("superior", "head")
    )
    return assignments.groupBy("block", node, size).agg(
        F.sum("company").alias("typical")
    )


def _verify_candidates(
    left: pa.Table, right: pa.Table, similarity: SimilarityConfig, banding: Banding
) -> tuple[np.ndarray, ...]:
    """Return the row indices of a tile's candidate pairs whose exact Jaccard similarity meets the threshold."""
    keys_a, keys_b = (
        flatten_lists(side["bands"])[0].reshape(-1, banding.bands)
        for side in (left, right)
    )
    match_counts = np.zeros((len(left), len(right)), np.min_scalar_type(banding.bands))
    for band_a, band_b in zip(keys_a.T, keys_b.T.copy()):
        match_counts += band_a[:, None] == band_b
    candidates = match_counts >= banding.min_bands
    left_rows, right_rows = np.nonzero(
        np.triu(candidates, 1) if right is left else candidates
    )
    if not len(left_rows):
        return left_rows, right_rows

    tile, offset = (
        (left, 0) if right is left else (pa.concat_tables([left, right]), len(left))
    )
    is_candidate = (
        np.bincount(
            np.concatenate([left_rows, right_rows + offset]), minlength=len(tile)
        )
        > 0
    )
    batches = iter_text_batches(tile["text"].filter(is_candidate).combine_chunks())
    sets = IncidenceMatrix(
        *map(
            np.concatenate,
            zip(
                *(
                    build_incidence_matrix(texts, similarity.shingle_words)
                    for _, texts in batches
                )
            ),
        )
    )
    left_ids, right_ids = (
        np.cumsum(is_candidate)[rows] - 1 for rows in (left_rows, right_rows + offset)
    )
    is_match = similarity.suffices(
        _intersection_sizes(sets, left_ids, right_ids),
        sets.sizes[left_ids] + sets.sizes[right_ids],
    )
    return left_rows[is_match], right_rows[is_match]


def _intersection_sizes(
    sets: IncidenceMatrix, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets, using bitsets over shingles that occur in multiple sets."""
    _, _, counts, rows = sets.by_column()
    bits = np.repeat(
        np.arange(np.count_nonzero(counts > 1), dtype=np.uint64), counts[counts > 1]
    )
    width = int(bits.max(initial=0)) // 64 + 1
    bitsets = np.zeros((len(sets.sizes), width), np.uint64)
    word_indices = rows[np.repeat(counts > 1, counts)] * width + (bits >> 6).astype(
        np.int64
    )
    np.add.at(bitsets.reshape(-1), word_indices, 1 << (bits & 63))
    chunks = split_by_cost(np.full(len(left_ids), width), _MAX_WORDS_PER_BATCH)
    popcounts = (
        np.bitwise_count(bitsets[left_ids[chunk]] & bitsets[right_ids[chunk]])
        for chunk in chunks
    )
    return np.concatenate(
        [chunk_counts.sum(axis=1, dtype=np.int64) for chunk_counts in popcounts]
    )
