"""An exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

Let ``A`` be the incidence matrix with one row per document and one column per shingle. ``A @ A.T`` holds
all pairwise overlaps, and a pair matches at threshold ``t`` if its overlap is at least ``t / (1 + t)``
times the sum of its set sizes. Nearly all of the product is below that bound and is never computed:

1. The matrix is shuffled into column blocks to compute each column's document frequency and its
   leader, the smallest ID among the documents that contain it.
2. A document of size ``n`` must share at least ``t n`` shingles with any match. With columns ordered
   rarest first, two matching documents therefore share a column early enough for ``t n`` to remain in
   each (prefix filtering). A document is assigned to the row block of each such column's leader.
3. Each row block is multiplied by its transpose, tile by tile. Overlaps are accumulated over chunks of
   columns, and pairs below their bound are filtered out within the task.

Documents with identical shingle sets share one representative. Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratioquant.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_indices,
    mix64,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    split_by_cost,
    find_runs,
)
from ratioquant.llm.blocks import Blocks, slice_blocks
from ratioquant.llm.characters import tokenize_words
from ratioquant.llm.dealing import Entries, shuffle_entries, unpacked
from ratioquant.llm.frames import deduplicate_by_id, filter_by_id, with_group_totals
from ratioquant.llm.workers import map_batches, iter_text_batches
from ratioquant.operators.groups import join_dimension
from ratioquant.session import materialize, get_max_broadcast_rows, stage, task_count

_COLUMN_BLOCK_ENTRIES = 3_000_000
_BYTES_PER_SHINGLE = 8

# Minimum document frequency for a batch to report a column, and minimum reported total for a column to be hot.
_REPORTED_FROM, _HOT_FROM = 4, 64

# Columns that contribute to more than this fraction of a tile's cells use dense multiplication.
_DENSE_SHARE = 1 / 256
_DENSE_SLAB_COLUMNS = 2048
_SPARSE_SLAB_PRODUCTS = 1 << 20

_PROFILE = """doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint,
    reported array<bigint>, copies array<int>"""
_SHARED = "doc_id bigint, commonness int, leader bigint, entries bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``%.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle
    yields a single shingle of all its words. A text with no words yields an empty set and matches nothing.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def suffices[Number](self, overlap: Number, size_sum: Number) -> Number:
        return overlap * (100 + self.percent) >= size_sum * self.percent


class IncidenceMatrix(NamedTuple):
    """Sparse rows of the document-shingle matrix: column hashes in row-major order, and the size of each row."""

    columns: np.ndarray
    sizes: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def by_column(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the matrix in CSC-like form: distinct columns, start offsets, counts and row indices."""
        order = np.argsort(self.columns)
        starts, counts = find_runs(self.columns[order])
        return self.columns[order[starts]], starts, counts, self.rows[order]


@dataclass(frozen=True, eq=False)
class JaccardJoin:
    """A prepared Jaccard self-join.

    ``classes`` maps each ``doc_id`` to its ``n_shingles`` and its ``representative``, the smallest
    ``doc_id`` with the same shingle set.
    """

    similarity: SimilarityConfig
    classes: DataFrame
    blocks: Blocks

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once, with ``doc_id < other_id``, ``overlap`` and ``union``.

        The output is quadratic in the size of a near-duplicate cluster; ``components`` avoids listing every pair.
        """
        similarity = self.similarity

        def find_tile_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
            left_idx, right_idx, overlap, union = _find_similar_pairs(
                left, right, similarity
            )
            doc_ids = left["node"].to_numpy()[left_idx]
            other_ids = right["node"].to_numpy()[right_idx]
            matches = pa.table(
                {
                    "doc_id": doc_ids,
                    "other_id": other_ids,
                    "overlap": overlap,
                    "union": union,
                }
            )
            return matches.filter(doc_ids < other_ids)

        schema = "doc_id bigint, other_id bigint, overlap bigint, union bigint"
        return self.blocks.against_all(
            self.blocks.members, find_tile_pairs, schema
        ).distinct()

    def link_counts(self) -> DataFrame:
        """Return ``classes`` with ``n_links``, the number of other documents that each document matches.

        A match between representatives counts for all members of their classes, so exact duplicates
        are never expanded into pairs.
        """

        def make_edge(src_col: str, dst_col: str) -> Column:
            return F.struct(
                F.col(src_col).alias("own"), F.col(dst_col).alias("representative")
            )

        class_sizes = materialize(self.classes.groupBy("representative").count())
        edges = materialize(self.pairs()).select(
            F.inline(
                F.array(
                    make_edge("doc_id", "other_id"), make_edge("other_id", "doc_id")
                )
            )
        )
        neighbour_counts = join_dimension(
            edges, class_sizes, ["representative"]
        ).select("own", "count")
        match_counts = class_sizes.withColumn("count", F.col("count") - 1).union(
            neighbour_counts
        )
        totals = materialize(
            match_counts.groupBy("representative").agg(F.sum("count").alias("n_links"))
        )
        return join_dimension(self.classes, totals, ["representative"]).select(
            *self.classes.columns, "n_links"
        )

    def components(self) -> DataFrame:
        """Return ``classes`` with ``component_id``, the smallest ``doc_id`` in each connected component."""
        similarity = self.similarity
        roots = self.blocks.roots(
            lambda left, right: _find_similar_pairs(left, right, similarity)[:2]
        )
        with_roots = join_dimension(
            self.classes,
            roots.withColumnRenamed("node", "representative"),
            ["representative"],
        )
        component_id = F.coalesce("root", "representative").alias("component_id")
        return with_roots.select("doc_id", "n_shingles", component_id, "representative")


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoin:
    """Prepare a Jaccard self-join over the full text of ``docs``.

    Null text is treated as empty, and the threshold is inclusive. Rows are deduplicated by ``doc_id``,
    keeping the greatest text; rows with a null ``doc_id`` are dropped. Other columns are ignored
    regardless of their names, and empty input produces empty results.
    """
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), "text")
    ).where(F.col("doc_id").isNotNull())
    profiles = stage(
        map_batches(
            texts, lambda batches: _profile_documents(batches, similarity), _PROFILE
        )
    )
    with_first_id = with_group_totals(
        profiles.drop("reported", "copies"),
        ["digest_a", "digest_b"],
        "doc_id",
        first=(F.min, F.col("doc_id")),
    )
    representative = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
        F.col("doc_id")
    )
    classes = materialize(
        with_first_id.select(
            "doc_id", "n_shingles", representative.alias("representative")
        )
    )

    sizes = classes.where(F.col("doc_id") == F.col("representative")).drop(
        "representative"
    )
    members = slice_blocks(
        _build_candidate_blocks(
            _count_shared_entries(texts, profiles, similarity), sizes, similarity
        )
    )
    payloads = stage(filter_by_id(texts, members.withColumnRenamed("node", "doc_id")))
    return JaccardJoin(
        similarity,
        classes,
        Blocks(members, payloads.withColumnRenamed("doc_id", "node")),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each connected component, unchanged. Rows with a null ID are kept."""
    duplicates = (
        jaccard_join(docs, similarity)
        .components()
        .where(F.col("doc_id") != F.col("component_id"))
    )
    return filter_by_id(deduplicate_by_id(docs), duplicates, "anti")


def build_incidence_matrix(texts: Sequence[str], shingle_words: int) -> IncidenceMatrix:
    """Build a matrix with one row of distinct shingle hashes per text."""
    words = tokenize_words(texts)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    # Zero-pad each text so that short texts fill one shingle and no shingle crosses a text boundary.
    padded = np.insert(
        words.hashes, np.repeat(np.cumsum(words.counts), shingle_words), 0
    )
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    starts = lengths_to_offsets(words.counts + shingle_words).tolist()
    sorted_hashes = np.concatenate(
        [
            np.sort(hashes[start : start + count])
            for start, count in zip(starts, counts.tolist())
        ]
    )
    rows = IncidenceMatrix(sorted_hashes, counts).rows
    unique_idx = find_runs(rows, sorted_hashes)[0]
    return IncidenceMatrix(
        sorted_hashes[unique_idx], np.bincount(rows[unique_idx], minlength=len(texts))
    )


def count_overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Compute ``left @ right.T``, the number of shingles shared by each pair of rows."""
    shape = len(left.sizes), len(right.sizes)
    columns_a, starts_a, counts_a, rows_a = left_csc = left.by_column()
    columns_b, starts_b, counts_b, rows_b = (
        left_csc if right is left else right.by_column()
    )
    _, common_a, common_b = np.intersect1d(
        columns_a, columns_b, assume_unique=True, return_indices=True
    )
    pair_counts = counts_a[common_a] * counts_b[common_b]
    is_dense = pair_counts > max(_DENSE_SHARE * shape[0] * shape[1], 1)

    def to_dense(
        num_rows: int, starts: np.ndarray, counts: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        column, entry = segment_indices(counts)
        matrix = np.zeros((num_rows, len(counts)), np.float32)
        matrix[rows[starts[column] + entry], column] = 1
        return matrix

    overlaps = np.zeros(shape, np.int64)
    sparse_cols = np.flatnonzero(~is_dense)
    dense_cols = np.flatnonzero(is_dense)
    for chunk in split_by_cost(pair_counts[sparse_cols], _SPARSE_SLAB_PRODUCTS):
        column, pair_idx = segment_indices(pair_counts[sparse_cols[chunk]])
        a = common_a[sparse_cols[chunk]][column]
        b = common_b[sparse_cols[chunk]][column]
        entry_a, entry_b = np.divmod(pair_idx, counts_b[b])
        cells = rows_a[starts_a[a] + entry_a] * shape[1] + rows_b[starts_b[b] + entry_b]
        overlaps += np.bincount(cells, minlength=overlaps.size).reshape(shape)
    for chunk in split_by_cost(np.ones_like(dense_cols), _DENSE_SLAB_COLUMNS):
        a = common_a[dense_cols[chunk]]
        b = common_b[dense_cols[chunk]]
        dense_a = to_dense(shape[0], starts_a[a], counts_a[a], rows_a)
        overlaps += (
            dense_a @ to_dense(shape[1], starts_b[b], counts_b[b], rows_b).T
        ).astype(np.int64)
    return overlaps


def _find_similar_pairs(
    left: pa.Table, right: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Return the left index, right index, overlap and union size of each pair in a tile that meets the threshold."""

    def to_matrix(table: pa.Table) -> IncidenceMatrix:
        parts = [
            build_incidence_matrix(texts, similarity.shingle_words)
            for _, texts in iter_text_batches(table["text"].combine_chunks())
        ]
        return IncidenceMatrix(
            *map(
                np.concatenate,
                zip(
                    IncidenceMatrix(np.empty(0, np.uint64), np.empty(0, np.int64)),
                    *parts,
                ),
            )
        )

    a = to_matrix(left)
    b = a if right is left else to_matrix(right)
    overlaps = count_overlaps(a, b)
    size_sums = a.sizes[:, None] + b.sizes
    matches = np.nonzero(similarity.suffices(overlaps, size_sums))
    return *matches, overlaps[matches], size_sums[matches] - overlaps[matches]


def _iter_incidence_matrices(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, IncidenceMatrix]]:
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            yield batch["doc_id"][rows].to_numpy(), build_incidence_matrix(
                texts, similarity.shingle_words
            )


def _profile_documents(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count and 128-bit digest.

    Each frequent column of a batch is reported once, on the first document that contains it.
    """
    for ids, matrix in _iter_incidence_matrices(batches, similarity):
        columns, starts, counts, rows = matrix.by_column()
        frequent = np.flatnonzero(counts >= _REPORTED_FROM)
        first_rows = np.minimum.reduceat(rows, starts)[frequent]
        frequent = frequent[np.argsort(first_rows)]
        report_counts = np.bincount(first_rows, minlength=len(ids))
        mixed_hashes = mix64(matrix.columns)
        yield pa.record_batch(
            {
                "doc_id": ids,
                "n_shingles": matrix.sizes,
                "digest_a": segment_sums(mixed_hashes, matrix.sizes).view(np.int64),
                "digest_b": segment_sums(mix64(mixed_hashes), matrix.sizes).view(
                    np.int64
                ),
                "reported": to_list_array(
                    columns[frequent].view(np.int64), report_counts
                ),
                "copies": to_list_array(
                    counts[frequent].astype(np.int32), report_counts
                ),
            }
        )


class _HotColumns(NamedTuple):
    """The most frequent columns, sorted by hash, each with a lower bound on its document frequency and a leader."""

    hashes: np.ndarray
    counts: np.ndarray
    leaders: np.ndarray


def _collect_hot_columns(profiles: DataFrame) -> _HotColumns:
    partial_counts = profiles.select(
        "doc_id", F.inline(F.arrays_zip("reported", "copies"))
    )
    totals = partial_counts.groupBy("reported").agg(
        F.sum("copies").alias("copies"), F.min("doc_id")
    )
    hot_df = totals.where(F.col("copies") >= _HOT_FROM).orderBy(
        F.desc("copies"), "reported"
    )
    hot_table = (
        hot_df.limit(get_max_broadcast_rows(profiles.sparkSession))
        .toArrow()
        .sort_by("reported")
    )
    return _HotColumns(*(column.to_numpy() for column in hot_table.columns))


def _count_shared_entries(
    texts: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each document's ``entries`` in columns shared with other documents, by ``commonness`` and ``leader``.

    Any column order and any choice of leader is correct as long as it is consistent across documents.
    Columns are therefore shuffled as 31-bit hash prefixes; a collision only overestimates their frequency.
    To avoid skew, entries of hot columns are partitioned by document and looked up in a broadcast table.
    """
    hot_bc = texts.sparkSession.sparkContext.broadcast(_collect_hot_columns(profiles))
    num_entries = profiles.agg(F.sum("n_shingles")).first()[0] or 1
    num_tasks = task_count(texts.sparkSession)
    num_blocks = num_tasks * math.ceil(num_entries / num_tasks / _COLUMN_BLOCK_ENTRIES)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        hot_hashes = pd.Index(hot_bc.value.hashes)
        for ids, matrix in _iter_incidence_matrices(batches, similarity):
            doc_ids = ids[matrix.rows]
            hot_idx = hot_hashes.get_indexer(matrix.columns.view(np.int64))
            codes = np.where(
                hot_idx < 0,
                (matrix.columns >> 33).astype(np.int32),
                ~hot_idx.astype(np.int32),
            )
            partition_keys = matrix.columns.copy()
            partition_keys[hot_idx >= 0] = mix64(doc_ids[hot_idx >= 0])
            yield Entries(
                (partition_keys % num_blocks).astype(np.int32), doc_ids, codes
            )

    def count_block_entries(block: pa.Table) -> pa.Table:
        entries = Entries.joined(unpacked(block.to_batches()))
        order = np.argsort(entries.codes)
        starts, counts = find_runs(entries.codes[order])
        codes = entries.codes[order[starts]]
        doc_ids = entries.docs[order]
        is_hot = codes < 0
        doc_freqs = counts.copy()
        leaders = np.minimum.reduceat(doc_ids, starts)
        doc_freqs[is_hot], leaders[is_hot] = (
            hot_bc.value.counts[~codes[is_hot]],
            hot_bc.value.leaders[~codes[is_hot]],
        )
        column = np.repeat(np.flatnonzero(doc_freqs > 1), counts[doc_freqs > 1])
        shared = {
            "doc_id": doc_ids[np.repeat(doc_freqs > 1, counts)],
            "commonness": np.ceil(np.log2(doc_freqs[column])).astype(np.int32),
            "leader": leaders[column],
        }
        entry_counts = (
            pa.table(shared)
            .group_by(list(shared), use_threads=False)
            .aggregate([([], "count_all")])
        )
        return entry_counts.rename_columns({"count_all": "entries"})

    return (
        shuffle_entries(texts, assign_blocks, num_blocks)
        .groupBy("block")
        .applyInArrow(count_block_entries, _SHARED)
    )


def _build_candidate_blocks(
    shared: DataFrame, sizes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group representatives into blocks so that every matching pair shares at least one block.

    A document's ``reach`` at a column is the number of its shared entries from that column onward. It is
    an upper bound on the overlap with any document whose first common column is that one.
    """
    in_prefix = F.col("reach") * 100 >= F.col("n_shingles") * similarity.percent
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("commonness"), F.desc("leader")
    )
    prefixes = (
        shared.repartition("doc_id")
        .groupBy("doc_id", "commonness", "leader")
        .agg(F.sum("entries").alias("entries"))
        .withColumn("reach", F.sum("entries").over(suffix_window))
        .join(sizes, "doc_id")
        .where(in_prefix)
    )
    with_leader_stats = with_group_totals(
        materialize(prefixes),
        ["leader"],
        spread_by="doc_id",
        block=(F.min, F.col("doc_id")),
        last=(F.max, F.col("doc_id")),
        smallest=(F.min, F.col("n_shingles")),
    )
    has_multiple_docs = F.col("block") < F.col("last")
    # Keying a block by its smallest doc_id merges the many blocks that one near-duplicate cluster would produce.
    return (
        with_leader_stats.where(
            has_multiple_docs
            & similarity.suffices(
                F.col("reach"), F.col("n_shingles") + F.col("smallest")
            )
        )
        .groupBy(
            "block",
            F.col("doc_id").alias("node"),
            (F.col("n_shingles") * _BYTES_PER_SHINGLE).alias("bytes"),
        )
        .agg(F.max(F.col("reach") / F.col("n_shingles")).alias("typical"))
    )
