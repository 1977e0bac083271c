"""64-bit SimHash fingerprints and a similarity join on Hamming distance.

If two fingerprints differ in at most ``k`` bits and are split into ``k + 1`` blocks, at least one block
matches exactly (Manku, Jain and Das Sarma, 2007). Within a bucket that matches on one block, the same
holds for the remaining bits. Large buckets are split recursively in this way, first by Spark and then
within a task, so bucket keys get longer as the data grows and no matching pair is missed.

Each split replicates a fingerprint ``k + 1`` times, so tasks pack a bucket's fingerprints into one row to shuffle.
"""

import math
from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.llm.arrays import (
    segment_indices,
    pad_with_first,
    flatten_lists,
    mix64_in_place,
    to_list_array,
    lengths_to_offsets,
    batch_by_length,
    find_runs,
    label_connected_components,
)
from ratioquant.llm.blocks import iter_complete_groups
from ratioquant.llm.workers import map_batches
from ratioquant.operators.groups import join_dimension
from ratioquant.session import materialize, get_max_group_rows, task_count

_BITS = 64
_EVEN_BITS, _LOW_PAIRS, _LOW_NIBBLES = np.array(
    [0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F], np.uint64
)

# Approximate number of features per batch, chosen so that the vote matrix fits in the CPU cache.
_CACHED_FEATURES = 1 << 16

# Buckets up to this size are compared pairwise, which is cheaper than splitting them again.
_COMPARED_DIRECTLY = 256
_COMPARED_AT_ONCE = 1024

# A large bucket with more than this fraction of its parent is a dense cluster, which splitting would only replicate.
_CLUSTER_SHARE = 1 / 8

_GATHERED_PRINTS = 1 << 20
_PACKED = "mask bigint, agreed bigint, cut_from double, prints array<bigint>"


def compute_fingerprints(
    features: np.ndarray, counts: np.ndarray, starts: np.ndarray | None = None
) -> np.ndarray:
    """Compute the SimHash of each non-empty segment of 32-bit features by bitwise majority over its distinct features.

    Segments are assumed to be contiguous unless ``starts`` is given.
    """
    starts = lengths_to_offsets(counts)[:-1] if starts is None else starts
    result = np.empty(len(counts), np.uint64)
    for segment_ids, rows in batch_by_length(
        features, starts, counts, _CACHED_FEATURES
    ):
        pad_with_first(rows, counts[segment_ids])
        result[segment_ids] = _majority_bits(*_build_vote_matrix(rows))
    return result


def _build_vote_matrix(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit feature hashes (one column per input row, duplicates zeroed) and each column's distinct count."""
    rows.sort()
    columns = np.ascontiguousarray(rows.T)
    is_first = np.ones(columns.shape, bool)
    np.not_equal(columns[1:], columns[:-1], out=is_first[1:])
    votes = mix64_in_place(np.left_shift(columns, 32, dtype=np.uint64))
    votes *= is_first
    return votes, is_first.sum(0, np.int32)


def _majority_bits(votes: np.ndarray, vote_counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each column of ``votes``.

    Counts 32 bit positions at a time in packed 2-bit counters (SWAR), each covering 3 votes. A nibble holds the sum
    of 5 such counters and a byte the sum of 17 nibbles, so only one full-width addition is needed per 255 votes.
    """
    pair_sums = _partial_row_sums(votes & _EVEN_BITS, 3), _partial_row_sums(
        votes >> 1 & _EVEN_BITS, 3
    )
    nibble_sums = np.stack(
        [
            _partial_row_sums(counts >> shift & _LOW_PAIRS, 5)
            for shift in (0, 2)
            for counts in pair_sums
        ],
        axis=1,
    )
    byte_sums = _partial_row_sums(
        np.concatenate([nibble_sums, nibble_sums >> 4], axis=1) & _LOW_NIBBLES, 17
    )
    bit_counts = byte_sums.view(np.uint8).sum(0, np.int32)
    majority_flags = (bit_counts > np.repeat(vote_counts // 2, 8)).view(np.uint64)
    return np.bitwise_or.reduce(
        majority_flags << np.arange(8, dtype=np.uint64)[:, None]
    )


def _partial_row_sums(rows: np.ndarray, max_group_size: int) -> np.ndarray:
    """Sum rows in groups of at most ``max_group_size``, preserving the column totals."""
    num_groups = math.ceil(len(rows) / max_group_size)
    aligned_len = len(rows) - len(rows) % num_groups
    sums = rows[:aligned_len].reshape(-1, num_groups, *rows.shape[1:]).sum(0)
    sums[: len(rows) - aligned_len] += rows[aligned_len:]
    return sums


def build_candidate_blocks(prints: DataFrame, distance: int) -> DataFrame:
    """Return ``(block, simhash)`` rows such that any two inputs within Hamming ``distance`` share a block."""

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, starts, _ in iter_complete_groups(batches, "bucket", "mask"):
            values, counts = flatten_lists(table["prints"])
            masks = table["mask"].to_numpy().view(np.uint64)[starts].tolist()
            buckets = np.split(
                values.view(np.uint64), lengths_to_offsets(counts)[starts[1:]]
            )
            assignments = np.hstack(
                [
                    _group_fingerprints(bucket, mask, distance)
                    for bucket, mask in zip(buckets, masks)
                ]
            )
            yield pa.record_batch(
                list(assignments.view(np.int64)), ["block", "simhash"]
            )

    buckets_df, cluster_dfs = _build_buckets(prints, distance)
    sorted_df = buckets_df.repartition(
        task_count(prints.sparkSession), "bucket"
    ).sortWithinPartitions("bucket", "mask")
    return reduce(
        DataFrame.union,
        cluster_dfs,
        map_batches(sorted_df, cluster_partition, "block bigint, simhash bigint"),
    )


def _build_buckets(
    prints: DataFrame, distance: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return task-sized buckets, each matching on its ``mask`` bits, and the dense clusters too large for one task."""
    pending_df = prints.select(F.lit(0), F.lit(float("inf")), F.array("simhash"))
    bucket_dfs, cluster_dfs = [], []
    while True:
        split_df = map_batches(
            pending_df.toDF("mask", "cut_from", "prints"),
            partial(_split_large_buckets, distance=distance),
            _PACKED,
        )
        bucketed_df = split_df.withColumn("bucket", F.xxhash64("mask", "agreed"))
        sizes_df = bucketed_df.groupBy("bucket", "mask").agg(
            F.sum(F.size("prints")).alias("count")
        )
        oversized_keys_df = materialize(
            sizes_df.filter(F.col("count") > get_max_group_rows(prints.sparkSession))
        )
        if oversized_keys_df.isEmpty():
            bucket_dfs.append(bucketed_df)
            break
        bucket_dfs.append(
            join_dimension(bucketed_df, oversized_keys_df, ["bucket", "mask"], "anti")
        )
        oversized_df = materialize(
            join_dimension(bucketed_df, oversized_keys_df, ["bucket", "mask"], "inner")
        )
        is_dense = F.col("count") > _CLUSTER_SHARE * F.col("cut_from")
        cluster_dfs.append(
            oversized_df.filter(is_dense).select("bucket", F.explode("prints"))
        )
        pending_df = oversized_df.filter(~is_dense).select(
            "mask", F.col("count").cast("double"), "prints"
        )
    return (
        reduce(
            DataFrame.union,
            (df.select("bucket", "mask", "prints") for df in bucket_dfs),
        ),
        cluster_dfs,
    )


def _split_large_buckets(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Split large buckets into sub-buckets, keeping at most two copies of a fingerprint (enough to detect duplicates)."""
    for table in _coalesce_batches(batches):
        values, counts = flatten_lists(table["prints"])
        masks, cut_from = table["mask"].to_numpy(), table["cut_from"].to_numpy()
        starts = find_runs(masks, cut_from)[0]
        for start, bucket in zip(
            starts,
            np.split(values.view(np.uint64), lengths_to_offsets(counts)[starts[1:]]),
        ):
            distinct, frequencies = np.unique(bucket, return_counts=True)
            capped_prints = np.repeat(distinct, np.minimum(frequencies, 2))
            yield from (
                _pack_buckets(capped_prints, child_mask, cut_from[start])
                for child_mask in _extend_mask(int(masks[start]), distance)
            )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch["prints"].values)
        if count >= _GATHERED_PRINTS:
            yield pa.Table.from_batches(buffer)
            buffer, count = [], 0
    if count:
        yield pa.Table.from_batches(buffer)


def _pack_buckets(prints: np.ndarray, mask: int, cut_from: float) -> pa.RecordBatch:
    """Group fingerprints by their ``mask`` bits and return one row per group."""
    signed_mask = np.uint64(mask).view(np.int64)
    sorted_prints = prints[np.argsort(prints & np.uint64(mask))].view(np.int64)
    starts, sizes = find_runs(sorted_prints & signed_mask)
    return pa.record_batch(
        {
            "mask": np.full(len(starts), signed_mask),
            "agreed": sorted_prints[starts] & signed_mask,
            "cut_from": np.full(len(starts), cut_from),
            "prints": to_list_array(sorted_prints, sizes),
        }
    )


def _group_fingerprints(prints: np.ndarray, mask: int, distance: int) -> np.ndarray:
    """Cluster a bucket and return a two-row array of (cluster minimum, fingerprint), excluding singletons."""
    distinct, frequencies = np.unique(prints, return_counts=True)
    roots = _cluster_bucket(distinct, mask, distance)
    return np.stack([distinct[roots], distinct]).compress(
        np.bincount(roots, frequencies)[roots] > 1, axis=1
    )


def _cluster_bucket(prints: np.ndarray, mask: int, distance: int) -> np.ndarray:
    """For each fingerprint in a bucket, return the index of the smallest fingerprint in its connected component."""
    order = np.argsort(prints)
    edges = _generate_edges(
        prints[order],
        np.arange(len(prints)),
        np.full(len(prints), len(prints)),
        mask,
        distance,
    )
    roots = np.empty_like(order)
    roots[order] = order[
        label_connected_components(len(prints), *map(np.concatenate, zip(*edges)))
    ]
    return roots


def _generate_edges(
    prints: np.ndarray,
    nodes: np.ndarray,
    cut_from: np.ndarray,
    mask: int,
    distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edges that connect the nodes of all fingerprints that match on ``mask`` and are within ``distance``.

    For each extended mask, all sub-buckets that need further splitting share a single recursive call.
    """
    for child_mask in _extend_mask(mask, distance):
        order, group_sizes, offsets = _sort_by_group_size(
            prints & np.uint64(child_mask)
        )
        sorted_prints = prints[order]
        sorted_nodes = nodes[order]
        if num_small := np.searchsorted(group_sizes, _COMPARED_DIRECTLY, side="right"):
            left, right = _find_close_pairs(
                sorted_prints[:num_small],
                (group_sizes - 1 - offsets)[:num_small],
                distance,
            )
            yield sorted_nodes[left], sorted_nodes[right]

        large_idx = np.arange(num_small, len(order))
        is_dense = group_sizes[large_idx] > _CLUSTER_SHARE * cut_from[order[large_idx]]
        dense_idx = large_idx[is_dense]
        sparse_idx = large_idx[~is_dense]
        yield sorted_nodes[dense_idx], sorted_nodes[dense_idx - offsets[dense_idx]]
        if len(sparse_idx):
            yield from _generate_edges(
                sorted_prints[sparse_idx],
                sorted_nodes[sparse_idx],
                group_sizes[sparse_idx],
                child_mask,
                distance,
            )


def _sort_by_group_size(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices that group equal keys, smallest group first, and each sorted key's group size and in-group offset."""
    key_order = np.argsort(keys)
    starts, sizes = find_runs(keys[key_order])
    size_order = np.argsort(sizes)
    group_ids, offsets = segment_indices(sizes[size_order])
    return (
        key_order[starts[size_order][group_ids] + offsets],
        sizes[size_order][group_ids],
        offsets,
    )


def _find_close_pairs(
    prints: np.ndarray, later: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs within Hamming ``distance``, comparing fingerprint ``i`` with the next ``later[i]``.

    Strided views avoid materializing all candidate pairs, but each fingerprint in a chunk costs as much as the
    one with the largest lookahead. Candidates are prefiltered on fingerprints XOR-folded to 32 bits, which
    never increases their distance.
    """
    folded = (prints ^ prints >> 32).astype(np.uint32)
    padded = np.append(
        folded, np.zeros(max_lookahead := later.max(initial=0), folded.dtype)
    )
    shifted = np.ndarray(
        (max_lookahead + 1, len(prints)),
        padded.dtype,
        padded,
        strides=(padded.itemsize,) * 2,
    )
    starts = np.arange(0, len(prints), _COMPARED_AT_ONCE)
    candidates = []
    for start, lookahead in zip(
        starts.tolist(), np.maximum.reduceat(later, starts).tolist()
    ):
        chunk = slice(start, start + _COMPARED_AT_ONCE)
        candidates.append(
            np.flatnonzero(
                np.bitwise_count(shifted[1 : lookahead + 1, chunk] ^ folded[chunk])
                <= distance
            )
        )
    start = np.repeat(starts, list(map(len, candidates)))
    step, offset = np.divmod(
        np.concatenate(candidates), np.minimum(_COMPARED_AT_ONCE, len(prints) - start)
    )
    in_range = step < later[start + offset]
    left = (start + offset)[in_range]
    right = (start + offset + step + 1)[in_range]
    is_match = np.bitwise_count(prints[left] ^ prints[right]) <= distance
    return left[is_match], right[is_match]


@cache
def _extend_mask(mask: int, distance: int) -> list[int]:
    """Split the unmasked bits into ``distance + 1`` blocks and return ``mask`` extended by each block."""
    free_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    return [
        mask % (1 << _BITS) | sum(free_bits[block :: distance + 1])
        for block in range(distance + 1)
    ]
