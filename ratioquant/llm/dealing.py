"""Shuffle sparse matrix entries into blocks, using a few bytes per entry regardless of the number of blocks.

Each task buffers millions of entries and emits one packed row per destination. With too many
destinations those rows would shrink to single entries, so the fan-out is capped at ``_FAN_OUT``.
Above that, entries first go to an intermediate partition for their block range, which repacks and
reshuffles them. One shuffle supports 4,096 blocks, and two support sixteen million.

An entry's destination depends only on its block and its source partition. A retried task may pack
its rows differently, but routes the same entries to the same partitions.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.llm.arrays import find_runs
from ratioquant.llm.workers import map_batches
from ratioquant.session import task_count

_GATHERED_ENTRIES = 1 << 21
_FAN_OUT = 1 << 12

# A packed row holds the entries of the block range starting at ``block``; ``onward`` is each entry's offset in it.
_PACKED = "block int, onward binary, docs binary, codes binary"


class Entries(NamedTuple):
    """Parallel arrays of each entry's block id (int32), document id (int64) and column code (int32)."""

    blocks: np.ndarray
    docs: np.ndarray
    codes: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable["Entries"]) -> "Entries":
        return cls(*map(np.concatenate, zip(*chunks)))


EntryExtractor = Callable[[Iterator[pa.RecordBatch]], Iterator[Entries]]


def shuffle_entries(
    rows: DataFrame, entries_of: EntryExtractor, blocks: int
) -> DataFrame:
    """Return the entries of ``rows`` as packed rows partitioned by ``block``. Decode them with ``unpacked``."""
    num_partitions = task_count(rows.sparkSession)
    for width in _shuffle_range_widths(blocks):
        packed_df = map_batches(
            rows, partial(_pack_batches, entries_of=entries_of, width=width), _PACKED
        )
        # Salt each range over one intermediate destination per block, so each receives about one block of data.
        partition_id = (
            F.col("block") + F.spark_partition_id() % width
            if width > 1
            else F.col("block")
        )
        rows = packed_df.repartitionById(num_partitions, partition_id)
        entries_of = unpacked
    return rows


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[Entries]:
    """Yield the decoded entries of each packed row."""
    for batch in batches:
        for block, block_offsets, doc_deltas, packed_codes in zip(*batch.columns):
            codes = np.frombuffer(packed_codes.as_py(), np.int32)
            blocks = np.full(len(codes), block.as_py(), np.int32)
            if block_offsets.is_valid:
                blocks += _decompress_integers(
                    block_offsets.as_buffer(), len(codes), np.int32
                )
            yield Entries(
                blocks,
                np.cumsum(
                    _decompress_integers(doc_deltas.as_buffer(), len(codes), np.int64)
                ),
                codes,
            )


def pack_entries(entries: Entries, width: int = 1) -> pa.RecordBatch:
    """Pack entries into one row per range of ``width`` blocks. Document ids are delta-encoded to keep them small."""
    range_ids = entries.blocks // width
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max())), kind="stable"
    )
    starts = find_runs(range_ids[order])[0]
    groups = np.split(order, starts[1:])
    payloads = {
        "onward": [
            _compress_integers(entries.blocks[indices] % width) if width > 1 else None
            for indices in groups
        ],
        "docs": [
            _compress_integers(np.diff(entries.docs[indices], prepend=0))
            for indices in groups
        ],
        "codes": [entries.codes[indices].tobytes() for indices in groups],
    }
    binary_columns = {
        name: pa.array(values, pa.binary()) for name, values in payloads.items()
    }
    return pa.record_batch(
        {"block": range_ids[order[starts]] * width, **binary_columns}
    )


def _shuffle_range_widths(blocks: int) -> list[int]:
    """Return the number of blocks per destination in each shuffle round. The last width is always 1."""
    num_shuffles = next(
        count for count in itertools.count(1) if _FAN_OUT**count >= blocks
    )
    fan_out = math.ceil(blocks ** (1 / num_shuffles))
    return [fan_out**remaining for remaining in reversed(range(num_shuffles))]


def _pack_batches(
    batches: Iterator[pa.RecordBatch], entries_of: EntryExtractor, width: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for chunk in entries_of(batches):
        buffer.append(chunk)
        num_buffered += len(chunk.codes)
        if num_buffered >= _GATHERED_ENTRIES:
            yield pack_entries(Entries.joined(buffer), width)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield pack_entries(Entries.joined(buffer), width)


def _compress_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress integers, so that unused high bytes take almost no space."""
    return pa.compress(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_integers(
    compressed: pa.Buffer, count: int, kind: type[np.integer]
) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, count * np.dtype(kind).itemsize, "zstd"), np.uint8
    )
    return np.stack(byte_planes.reshape(-1, count), axis=1).view(kind).ravel()
