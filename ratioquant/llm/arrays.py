"""NumPy building blocks for work inside a task: ragged arrays and 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import numpy.typing as npt
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: npt.ArrayLike) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of pieces of these lengths, its piece and its place within it."""
    piece = np.repeat(np.arange(len(lengths)), lengths)
    return piece, np.arange(len(piece)) - lengths_to_offsets(lengths)[piece]


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each stretch of rows that are equal in all columns."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A quicker ``argsort`` of unsigned 64-bit hashes, which sorts them with their places in their lowest bits."""
    bits = len(hashes).bit_length()
    rough = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    order = (rough & np.uint64((1 << bits) - 1)).view(np.int64)
    tied = np.zeros(len(hashes), bool)
    tied[1:] = (rough[1:] ^ rough[:-1]) >> bits == 0
    tied[:-1] |= tied[1:]
    unsettled = order[tied]
    order[tied] = unsettled[np.argsort(hashes[unsettled])]
    return order


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def split_by_cost(costs: np.ndarray, limit: int) -> list[slice]:
    """Consecutive stretches of items, each costing less than ``limit`` without its last item."""
    starts, lengths = find_runs(lengths_to_offsets(costs)[:-1] // limit)
    return [
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]


def batch_by_length(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, cells: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of non-empty pieces, and a matrix with a row for each, in which anything may follow its end.

    A matrix holds about so many ``cells``, and none of its pieces is twice as long as another.
    """
    order = np.argsort(lengths)
    for first, count in zip(
        *find_runs(
            lengths_to_offsets(lengths[order])[:-1] // cells,
            np.frexp(lengths[order])[1],
        )
    ):
        pieces = order[first : first + count]
        if starts[pieces].max() + (width := lengths[pieces[-1]]) <= len(values):
            yield pieces, sliding_window_view(values, width)[starts[pieces]]
        else:
            yield pieces, values.take(
                starts[pieces, None] + np.arange(width), mode="clip"
            )


def pad_with_first(rows: np.ndarray, lengths: np.ndarray) -> None:
    """Overwrite what follows the end of each row with its first element, which leaves its set of values as it is."""
    shortest = lengths.min()
    np.copyto(
        rows[:, shortest:],
        rows[:, :1].copy(),
        where=np.arange(shortest, rows.shape[1]) >= lengths[:, None],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a column of lists, and the length of each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: npt.ArrayLike
) -> pa.ListArray:
    """The inverse of ``flattened``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that each bit of the result depends on all of the input."""
    return mix64_in_place(values.astype(np.uint64))


def mix64_in_place(values: np.ndarray) -> np.ndarray:
    """``mix`` for an unsigned 64-bit array that may be overwritten."""
    values += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, read eight bytes at a time."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = (ends - starts) * data.itemsize
    chunks = np.maximum((lengths + 7) // 8, 1)
    span, chunk = segment_indices(chunks)
    left = lengths[span] - 8 * chunk
    values = (
        eight_from[ends[span] * data.itemsize - left]
        & _LOW_BYTE_MASKS[np.minimum(left, 8)]
    )
    return segment_sums(
        mix64(values + left.astype(np.uint64) * GOLDEN_RATIO_64), chunks
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each piece of an integer array; 0 for an empty piece."""
    totals = np.cumulative_sum(values, include_initial=True)
    return np.diff(totals[lengths_to_offsets(lengths)])


def label_connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each of ``count`` nodes, the smallest one that the edges from ``left`` to ``right`` connect it with."""
    root = np.arange(count)
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, above := root[root]):
            root = above
    return root
