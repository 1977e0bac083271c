"""Group lines that share a key into candidate blocks.

Each line has about thirty keys, nearly all unique to it. One row per key would cost more to shuffle
and sort than the text itself, so each task buffers its keys and emits one packed row per hash bucket.
Bucket size is bounded, and the number of buckets scales with the data.

To avoid skew, a key that is hot on the map side sends only a marker to its bucket. Its lines form a
block without being shuffled to a single task, and the marker adds any lines that did reach the bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratioquant.llm.arrays import (
    segment_indices,
    mix64,
    lengths_to_offsets,
    segment_sums,
    split_by_cost,
    find_runs,
    argsort_hashes,
)
from ratioquant.llm.workers import map_batches
from ratioquant.session import get_max_group_rows, task_count

_MAX_BUFFERED_KEYS = _BUCKET_KEYS = 1 << 20

# Each task sorts its buckets, so too many per task would spill a second copy to disk.
_BUCKETS_PER_TASK = 4

# Number of key bits used to test whether a key may occur more than once in its bucket.
_PREFILTER_BITS = 20

# Key groups up to this size are filtered pairwise; larger groups become blocks without filtering.
_PREFILTER_GROUP_SIZE = 256

# Lines are never empty, so length 0 is free to mark a hot key. Lengths are capped at the int16 maximum.
_MARK = 0
_GREATEST_LENGTH = np.iinfo(np.int16).max

# Spark copies binary values in bulk, but converts arrays to and from Arrow element by element.
_PACKED_SCHEMA = "bucket int, is_hot boolean, entries binary, rows binary"
_ENTRY_DTYPE = np.dtype([("keys", "<u4"), ("prints", "<i8"), ("lengths", "<i2")])
_BLOCKS_SCHEMA = pa.schema({"block": pa.int64(), "simhash": pa.int64()})

# Tests whether two lines could match, given the Hamming distance of their fingerprints and their lengths.
CandidatePredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Entries(NamedTuple):
    """Parallel arrays of unsigned keys and the fingerprint and length of each key's line."""

    keys: np.ndarray
    prints: np.ndarray
    lengths: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Entries"]) -> "Entries":
        return cls(*map(np.concatenate, zip(*parts)))

    def only(self, selector: np.ndarray) -> "Entries":
        return Entries(*(column[selector] for column in self))

    def by_key(self) -> "Entries":
        """Return the entries sorted by key, with duplicates removed."""
        spare_bits = 64 - max(int(self.keys.max(initial=0)).bit_length(), 1)
        tiebreaker = (self.prints + self.lengths).view(np.uint64) & np.uint64(
            (1 << spare_bits) - 1
        )
        sorted_entries = self.only(argsort_hashes(self.keys << spare_bits | tiebreaker))
        return sorted_entries.only(find_runs(*sorted_entries)[0])


def block_by_shared_keys(
    df: DataFrame,
    entries_of: Callable[[pa.RecordBatch], Iterator[Entries | pa.RecordBatch]],
    total_keys: int,
    is_candidate: CandidatePredicate,
    further: pa.Schema = pa.schema([]),
) -> DataFrame:
    """Assign fingerprints to candidate blocks, returning ``(block, simhash)`` rows.

    Any two distinct fingerprints that have a common key and satisfy ``is_candidate`` share a block.

    ``entries_of`` yields the 64-bit hashed keys for a batch of ``df``, and ``total_keys`` estimates the total
    key count. To avoid a second pass, it may also yield record batches with the schema ``further``, which
    are passed through to the result with a null block.
    """
    spark = df.sparkSession
    num_tasks = task_count(spark)
    hot_threshold = min(_PREFILTER_GROUP_SIZE, get_max_group_rows(spark))
    num_buckets = num_tasks * math.ceil(max(total_keys, 1) / num_tasks / _BUCKET_KEYS)
    output_schema = pa.unify_schemas([_BLOCKS_SCHEMA, further])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _buffer_entries(
            part for batch in batches for part in entries_of(batch)
        ):
            if isinstance(entries, pa.RecordBatch):
                yield _pack_passthrough_rows(entries)
                continue
            # The upper 32 bits of each key become its bucket ID.
            entries = entries._replace(
                keys=entries.keys % np.uint64(num_buckets << 32)
            ).by_key()
            starts, sizes = find_runs(entries.keys)
            if len(marker_idx := starts[sizes > hot_threshold]):
                is_hot = np.repeat(sizes > hot_threshold, sizes)
                yield _pack_entries(entries.only(is_hot), True)
                entries.lengths[marker_idx], is_hot[marker_idx] = _MARK, False
                entries = entries.only(~is_hot)
            yield _pack_entries(entries, False)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_batches = []
        for batch in batches:
            for payload in batch["rows"].drop_null():
                yield _align_to_schema(
                    pa.ipc.read_record_batch(payload.as_buffer(), further),
                    output_schema,
                )
            entry_batches.append(
                batch.filter(batch["rows"].is_null())
                if batch["is_hot"][0].as_py()
                else batch
            )
        if len(group := pa.Table.from_batches(entry_batches)):
            yield _align_to_schema(_build_blocks(group, is_candidate), output_schema)

    group_id = F.when(F.col("is_hot"), -1 - F.spark_partition_id()).otherwise(
        F.col("bucket")
    )
    packed = map_batches(df, pack, _PACKED_SCHEMA).withColumn("group_no", group_id)
    groups = packed.repartitionById(
        max(num_tasks, num_buckets // _BUCKETS_PER_TASK), "group_no"
    ).groupBy("group_no")
    return groups.applyInArrow(unpack, from_arrow_schema(output_schema))


def _buffer_entries(
    parts: Iterator[Entries | pa.RecordBatch],
) -> Iterator[Entries | pa.RecordBatch]:
    buffer, num_keys = [], 0
    for part in parts:
        if isinstance(part, pa.RecordBatch):
            yield part
            continue
        buffer.append(
            part._replace(
                lengths=np.minimum(part.lengths, _GREATEST_LENGTH).astype(np.int16)
            )
        )
        num_keys += len(part.keys)
        if num_keys >= _MAX_BUFFERED_KEYS:
            yield Entries.joined(buffer)
            buffer, num_keys = [], 0
    if num_keys:
        yield Entries.joined(buffer)


def _pack_entries(entries: Entries, is_hot: bool) -> pa.RecordBatch:
    buckets = (entries.keys >> 32).astype(np.int32)
    starts, sizes = find_runs(buckets)
    records = np.rec.fromarrays(
        [entries.keys.astype(np.uint32), entries.prints, entries.lengths],
        dtype=_ENTRY_DTYPE,
    )
    offsets = pa.array(
        lengths_to_offsets(sizes) * _ENTRY_DTYPE.itemsize, pa.int32()
    ).buffers()[1]
    payloads = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets, pa.py_buffer(records.view(np.uint8))]
    )
    hot_flags = [is_hot] * len(starts)
    null_rows = pa.nulls(len(starts), pa.binary())
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "is_hot": hot_flags,
            "entries": payloads,
            "rows": null_rows,
        }
    )


def _unpack_entries(group: pa.Table) -> Entries:
    payloads = group["entries"].to_pylist()
    records = np.frombuffer(b"".join(payloads), _ENTRY_DTYPE)
    counts = [len(payload) // _ENTRY_DTYPE.itemsize for payload in payloads]
    buckets = np.repeat(group["bucket"].to_numpy().astype(np.uint64) << 32, counts)
    return Entries(buckets | records["keys"], records["prints"], records["lengths"])


def _prefilter_shared_keys(entries: Entries) -> Entries:
    """Keep hot-key markers and entries with a repeated key, allowing a few false positives.

    This is much cheaper than sorting all entries.
    """
    keys = entries.keys.astype(np.uint32)
    sorted_keys = np.sort(keys)
    is_repeated = np.zeros(1 << _PREFILTER_BITS, bool)
    is_repeated[
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32 - _PREFILTER_BITS
    ] = True
    return entries.only(
        np.flatnonzero(
            is_repeated.take(keys >> 32 - _PREFILTER_BITS) | (entries.lengths == _MARK)
        )
    )


def _pack_passthrough_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize passthrough rows into one packed row without keys, routed to the same group as the task's hot keys."""
    null_bucket = pa.nulls(1, pa.int32())
    null_entries = pa.nulls(1, pa.binary())
    payload = [batch.serialize().to_pybytes()]
    return pa.record_batch(
        {
            "bucket": null_bucket,
            "is_hot": [True],
            "entries": null_entries,
            "rows": payload,
        }
    )


def _align_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Select the columns of ``schema``, filling missing ones with nulls."""
    columns = dict(zip(batch.schema.names, batch.columns))
    return pa.record_batch(
        {
            field.name: columns.get(field.name, pa.nulls(len(batch), field.type))
            for field in schema
        }
    )


def _build_blocks(group: pa.Table, is_candidate: CandidatePredicate) -> pa.RecordBatch:
    """Build the candidate blocks for one bucket, or for one task's hot keys."""
    entries = _unpack_entries(group)
    is_hot = group["is_hot"][0].as_py()
    entries = (entries if is_hot else _prefilter_shared_keys(entries)).by_key()
    starts, sizes = find_runs(entries.keys)
    has_marker = np.minimum.reduceat(entries.lengths, starts) == _MARK
    is_large = is_hot | has_marker | (sizes > _PREFILTER_GROUP_SIZE)
    unfiltered = entries.only(np.repeat(is_large, sizes))
    filtered = _filter_entries_with_candidates(
        entries.only(np.repeat(~is_large & (sizes > 1), sizes)), is_candidate
    )
    # Derive the block ID from the members, so that lines sharing several keys map to a single block.
    block_sizes = find_runs(filtered.keys)[1]
    rekeyed = filtered._replace(
        keys=np.repeat(segment_sums(mix64(filtered.prints), block_sizes), block_sizes)
    )
    blocks = Entries.joined([rekeyed, unfiltered])
    return pa.record_batch(
        {"block": blocks.keys.view(np.int64), "simhash": blocks.prints}
    )


def _filter_entries_with_candidates(
    entries: Entries, is_candidate: CandidatePredicate
) -> Entries:
    """Keep entries that have a candidate match with the same key and a different fingerprint.

    ``entries`` must be sorted by key.
    """
    starts, sizes = find_runs(entries.keys)
    pair_counts = np.repeat(starts + sizes, sizes) - 1 - np.arange(len(entries.keys))
    fingerprints = entries.prints.view(np.uint64)
    lengths = entries.lengths.astype(np.int32)
    has_candidate = np.zeros(len(pair_counts), bool)
    for chunk in split_by_cost(pair_counts, _BUCKET_KEYS):
        left_idx, offset = segment_indices(pair_counts[chunk])
        left_idx += chunk.start
        right_idx = left_idx + offset + 1
        hamming_dist = np.bitwise_count(
            fingerprints[left_idx] ^ fingerprints[right_idx]
        )
        pair_mask = (hamming_dist > 0) & is_candidate(
            hamming_dist, lengths[left_idx], lengths[right_idx]
        )
        has_candidate[left_idx[pair_mask]] = has_candidate[right_idx[pair_mask]] = True
    return entries.only(has_candidate)
