"""Blocking keys for similar lines whose fingerprints are too far apart for the pigeonhole join.

Each LSH band uses MinHash to select one character n-gram from each third of a line. Scattered edits
leave some bands intact, while a phrase or passage shared by two dissimilar lines rarely spans all
three thirds. Longer lines contain more of the possible n-grams by chance, so they use longer n-grams.
These are gapped, which makes them far more selective but barely more likely to contain a typo.

Very short lines can be similar without sharing an n-gram, so they also get deletion variants
(subsequences) as keys. Two short lines within their edit budget always share at least one variant.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from ratioquant.llm.arrays import pad_with_first, mix64, batch_by_length

# Up to this length, a line has only about 100 deletion variants at an edit budget of 20%.
SHORT_LINE_CHARS = 14

# Each line is padded with a space and zeros to complete the trailing n-grams of its fingerprint.
PADDING = 5

# Lines are bucketed into length tiers: the upper bound of the first tier, and the growth factor between tiers.
_FIRST_TIER_CHARS, _GROWTH = 40, 4

# (n-gram offsets, number of bands) per tier. Each later tier extends the last entry by one more offset.
_LSH_TIERS = (((0, 1, 2), 36), ((0, 2, 4, 5), 44), ((0, 1, 3, 5, 7), 18))
_NUM_SEGMENTS = 3
_MULTIPLIERS = (
    mix64(np.arange(max(count for _, count in _LSH_TIERS) + 1)).astype(np.uint32) | 1
)

# Approximate number of n-grams that fit in the CPU cache during hashing.
CACHED_GRAMS = 1 << 16


class Lines(NamedTuple):
    """Normalised lines, each followed by ``PADDING`` characters, with their start offsets and unpadded lengths."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def only(self, selection: np.ndarray | slice) -> "Lines":
        return Lines(self.codes, self.starts[selection], self.lengths[selection])


def hash_ngrams(codes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return a 32-bit hash of each complete n-gram along the first axis, using the characters at ``offsets``."""
    count = max(len(codes) - offsets[-1], 0)
    hashes = codes[offsets[0] :][:count] * _MULTIPLIERS[-1]
    for offset in offsets[1:]:
        hashes ^= codes[offset : offset + count]
        hashes *= _MULTIPLIERS[-1]
    hashes ^= hashes >> 15
    return hashes


def compute_line_keys(lines: Lines, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of line indices and 64-bit blocking keys."""
    return tuple(
        map(
            np.concatenate,
            zip(*bands(lines, percent), *hash_subsequences(lines, percent)),
        )
    )


def bands(lines: Lines, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield line indices and band keys per tier. A line is also keyed in the tier of any longer line it could match."""
    lower_bound, upper_bound, (offsets, count) = (
        SHORT_LINE_CHARS,
        _FIRST_TIER_CHARS,
        _LSH_TIERS[0],
    )
    for tier in itertools.count(1):
        long_enough = (lines.lengths * 100 > lower_bound * percent) & (
            lines.lengths > offsets[-1] + 1
        )
        if not long_enough.any():
            return
        if (in_tier := long_enough & (lines.lengths <= upper_bound)).any():
            yield np.repeat(np.flatnonzero(in_tier), count), _compute_lsh_bands(
                lines.only(in_tier), offsets, count
            ).ravel()
        lower_bound = upper_bound
        upper_bound = upper_bound * _GROWTH
        offsets, count = (
            _LSH_TIERS[tier]
            if tier < len(_LSH_TIERS)
            else ((*offsets, offsets[-1] + 1), count)
        )


def _compute_lsh_bands(
    lines: Lines, offsets: tuple[int, ...], count: int
) -> np.ndarray:
    """Return one row of band keys per line. Segments are batched as matrix columns to vectorise the MinHash."""
    bounds = (
        lines.starts[:, None]
        + (lines.lengths[:, None] + 1 - offsets[-1])
        * np.arange(_NUM_SEGMENTS + 1)
        // _NUM_SEGMENTS
    )
    starts = bounds[:, :-1].ravel()
    sizes = np.diff(bounds).ravel()
    min_hashes = np.empty((len(starts), count), np.uint32)
    for segment_ids, codes in batch_by_length(
        lines.codes, starts, sizes + offsets[-1], CACHED_GRAMS
    ):
        # NumPy is fastest when the longer axis of the matrix is contiguous in memory.
        hashes = hash_ngrams(
            np.ascontiguousarray(codes.T) if len(codes) > codes.shape[1] else codes.T,
            offsets,
        )
        pad_with_first(hashes.T, sizes[segment_ids])
        permuted = np.empty_like(hashes)
        batch_mins = np.empty((count, len(segment_ids)), np.uint32)
        for multiplier, row in zip(_MULTIPLIERS, batch_mins):
            np.minimum.reduce(np.multiply(hashes, multiplier, out=permuted), out=row)
        min_hashes[segment_ids] = batch_mins.T
    keys = np.uint64(0)
    for segment in range(_NUM_SEGMENTS):
        keys = mix64(keys + min_hashes[segment::_NUM_SEGMENTS])
    return keys


def hash_subsequences(
    lines: Lines, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of line indices and subsequence hashes for short lines.

    If the longer of two lines has ``m`` characters and their edit distance is ``k``, they have a
    common subsequence of length ``m - k``.
    """
    for length in np.unique(lines.lengths[lines.lengths <= SHORT_LINE_CHARS]).tolist():
        line_indices = np.flatnonzero(lines.lengths == length)
        char_hashes = mix64(
            lines.codes[lines.starts[line_indices, None] + np.arange(length)]
        )
        for size in {
            math.ceil(other_length * percent / 100)
            for other_length in range(length, SHORT_LINE_CHARS + 1)
        }:
            if size <= length:
                keys = mix64(char_hashes @ _subsequence_weights(length, size))
                yield np.repeat(line_indices, keys.shape[1]), keys.ravel()


@cache
def _subsequence_weights(length: int, size: int) -> np.ndarray:
    """Return one column per subsequence, weighting each retained position by its index in the subsequence."""
    positions = np.array(list(itertools.combinations(range(length), size)))
    weights = np.zeros((length, len(positions)), np.uint64)
    weights[positions, np.arange(len(positions))[:, None]] = (
        mix64(np.arange(size) << 32) | 1
    )
    return weights
