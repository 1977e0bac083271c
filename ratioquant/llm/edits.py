"""Levenshtein distance for a single pair of strings, and vectorized threshold checks for batches of pairs."""

import itertools
import operator
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ratioquant.llm.arrays import segment_indices, lengths_to_offsets, split_by_cost
from ratioquant.llm.characters import to_code_points
from ratioquant.session import ship_library

# A batch takes as many steps as its longest pair, so it is faster to check this many of the longest pairs individually.
_CHECKED_ALONE = 12
_MOST_TOGETHER, _CHARS_TOGETHER = 4096, 1 << 21

# Side length of a tile of the distance matrix: one row per bit of a 64-bit word.
_TILE = 64

# Texts are compared in windows of ``_REACH`` characters. After a mismatch, the 8-grams at the ``_ANCHORS``
# offsets in one text are searched for within the other text's window.
_REACH = 48
_ANCHORS = np.array([1, 6, 12, 20, 32])

# Candidate numbers of words to skip in each string after a mismatch, smallest first.
_SKIPS = sorted(
    itertools.product(range(5), repeat=2), key=lambda skip: (max(skip), -min(skip))
)[1:]


def are_within_edits(first: Column, second: Column, budget: Column) -> Column:
    """Check whether the edit distance is at most ``budget``. Spark's built-in is quadratic regardless of the budget."""
    ship_library(SparkSession.active())

    @F.arrow_udf("boolean")
    def within_edits_udf(
        firsts: pa.Array, seconds: pa.Array, budgets: pa.Array
    ) -> pa.Array:
        return pa.array(
            batch_within_edits(
                firsts.to_pylist(), seconds.to_pylist(), budgets.to_numpy()
            )
        )

    # Mark as nondeterministic so that a filter on the result is not pushed below a sort that groups similar lengths.
    return within_edits_udf.asNondeterministic()(first, second, budget)


def batch_within_edits(
    firsts: Sequence[str], seconds: Sequence[str], budgets: np.ndarray
) -> np.ndarray:
    """Vectorized ``within_edits``. Batch pairs by length, try an upper bound, then check the rest exactly."""
    firsts = np.array(firsts, object)
    seconds = np.array(seconds, object)
    lengths = np.fromiter(map(max, map(len, firsts), map(len, seconds)), np.int64)
    result = np.zeros(len(lengths), bool)
    longest_first = np.argsort(-lengths)
    for pairs in _batch_pairs(longest_first[_CHECKED_ALONE:], lengths):
        result[pairs] = _within_anchor_bound(
            firsts[pairs], seconds[pairs], budgets[pairs]
        )
    unbatched, batched = np.split(
        longest_first[~result[longest_first]], [_CHECKED_ALONE]
    )
    result[unbatched] = list(
        map(
            within_edits,
            firsts[unbatched],
            seconds[unbatched],
            budgets[unbatched].tolist(),
        )
    )
    for pairs in _batch_pairs(batched, lengths):
        result[pairs] = _within_band(firsts[pairs], seconds[pairs], budgets[pairs])
    return result


def _batch_pairs(pairs: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    costs = np.maximum(lengths[pairs], _CHARS_TOGETHER // _MOST_TOGETHER)
    return (pairs[batch] for batch in split_by_cost(costs, _CHARS_TOGETHER))


def _within_anchor_bound(
    firsts: Sequence[str], seconds: Sequence[str], budgets: np.ndarray
) -> np.ndarray:
    """Check whether a greedy upper bound on the distance is within budget, which holds for most near-duplicates.

    All pairs are scanned in lockstep. After a mismatch, the span up to the next matching anchor is counted as edits.
    """
    (chars_a, grams_a, pos_a, end_a), (chars_b, grams_b, pos_b, end_b) = (
        _build_sliding_windows(firsts),
        _build_sliding_windows(seconds),
    )
    result, pairs, budget_left = (
        np.zeros(len(budgets), bool),
        np.arange(len(budgets)),
        budgets.astype(np.int64),
    )
    while len(pairs):
        prefix_lengths = _common_prefix_lengths(
            chars_a[pos_a], chars_b[pos_b], np.minimum(end_a - pos_a, end_b - pos_b)
        )
        pos_a, pos_b = pos_a + prefix_lengths, pos_b + prefix_lengths
        mismatched = np.flatnonzero(prefix_lengths < _REACH)
        start_a = pos_a[mismatched]
        start_b = pos_b[mismatched]
        remaining_a = end_a[mismatched] - start_a
        remaining_b = end_b[mismatched] - start_b
        hits = (
            grams_a[start_a[:, None], _ANCHORS][:, :, None] == grams_b[start_b][:, None]
        )
        hits = hits.reshape(len(mismatched), len(_ANCHORS) * _REACH)
        anchor, offset = np.divmod(hits.argmax(1), _REACH)
        fallback_skip = np.where(
            np.minimum(remaining_a, remaining_b) < _ANCHORS[-1],
            remaining_a + remaining_b,
            _ANCHORS[-1],
        )
        skips = np.where(hits.any(1), [_ANCHORS[anchor], offset], fallback_skip).clip(
            max=[remaining_a, remaining_b]
        )
        pos_a[mismatched], pos_b[mismatched] = start_a, start_b = (
            start_a + skips[0],
            start_b + skips[1],
        )
        suffix_lengths = _common_prefix_lengths(
            chars_a[start_a - _REACH][:, ::-1],
            chars_b[start_b - _REACH][:, ::-1],
            skips.min(0),
        )
        budget_left[mismatched] -= skips.max(0) - suffix_lengths

        remaining_a = end_a - pos_a
        remaining_b = end_b - pos_b
        result[pairs] = np.maximum(remaining_a, remaining_b) <= budget_left
        is_active = ~result[pairs] & (abs(remaining_a - remaining_b) <= budget_left)
        pairs, budget_left, pos_a, pos_b, end_a, end_b = (
            values[is_active]
            for values in (pairs, budget_left, pos_a, pos_b, end_a, end_b)
        )
    return result


def _build_sliding_windows(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return sliding windows of characters and of 8-grams (low bytes only), and each text's start and end offsets."""
    codes, bounds = to_code_points([" " * _REACH, *texts, " " * (_REACH + 8)])
    grams = np.ndarray(len(codes) - 7, "<u8", codes.astype(np.uint8), strides=(1,))
    return (
        sliding_window_view(codes, _REACH),
        sliding_window_view(grams, _REACH),
        bounds[1:-2],
        bounds[2:-1],
    )


def _common_prefix_lengths(
    chars_a: np.ndarray, chars_b: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of rows, capped at ``max_lengths``."""
    mismatches = chars_a != chars_b
    return np.minimum(
        np.where(mismatches.any(1), mismatches.argmax(1), _REACH), max_lengths
    )


def _within_band(
    firsts: Sequence[str], seconds: Sequence[str], budgets: np.ndarray
) -> np.ndarray:
    """Check all pairs exactly by filling their distance matrices in tiles, within the band that each budget allows.

    A tile depends only on the tiles above it and to its left, so a whole anti-diagonal wavefront is filled at once.
    ``v_deltas`` and ``h_deltas`` are bitmasks of the +1 and -1 deltas along the latest vertical and horizontal edges.
    The distance never decreases along the main diagonal, so a pair exits early once it exceeds its budget there.
    """
    tiles_a, tiles_b, lengths, distances = _pad_to_tiles(firsts, seconds)
    nibble_masks = _build_nibble_masks(
        tiles_a, int(max(tiles_a.max(initial=1), tiles_b.max(initial=1)))
    )
    tile_counts = _num_tiles(lengths)
    starts = lengths_to_offsets(tile_counts)
    lower_band = _num_tiles((budgets - distances) // 2)
    upper_band = _num_tiles((budgets + distances) // 2)
    pair, tile = segment_indices(tile_counts)
    pad_mask = _pack_bits(np.arange(_TILE) < (distances[pair] - _TILE * tile)[:, None])
    v_deltas = np.stack([pad_mask | ~pad_mask, pad_mask & 0])
    h_deltas = np.stack([~pad_mask, pad_mask])
    pairs = np.flatnonzero((distances <= budgets) & (lengths > budgets))
    for step in itertools.count():
        if not len(pairs):
            return distances <= budgets
        diagonal_tiles = starts[pairs] + step
        for wavefront in (2 * step - 1, 2 * step):
            top = np.maximum(
                (wavefront - upper_band[pairs] + 1) // 2,
                wavefront + 1 - tile_counts[pairs],
            ).clip(0)
            bottom = np.minimum(
                (wavefront + lower_band[pairs]) // 2, tile_counts[pairs] - 1
            ).clip(max=wavefront)
            pair, row_offset = segment_indices(bottom + 1 - top)
            start = starts[pairs[pair]]
            row = top[pair] + row_offset
            rows = start + row
            columns = start + wavefront - row
            left_edges = v_deltas[:, diagonal_tiles]
            match_masks = _build_match_masks(nibble_masks, rows, tiles_b[columns])
            v_deltas[:, rows], h_deltas[:, columns] = _advance_tiles(
                v_deltas[:, rows], h_deltas[:, columns], match_masks
            )
        distances[pairs] += _net_delta(left_edges) + _net_delta(
            h_deltas[:, diagonal_tiles]
        )
        budget_left = budgets[pairs] - distances[pairs]
        pairs = pairs[
            (budget_left >= 0) & (budget_left < lengths[pairs] - _TILE * (step + 1))
        ]


def _pad_to_tiles(
    firsts: Sequence[str], seconds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the longer and shorter texts as tile-width rows, the longer lengths, and the length differences.

    Both texts get the same right padding to fill the last tile. The shorter is also left-padded to make the matrix square.
    The distance is defined to decrease to 0 along this padding, so no path benefits from starting inside it.
    """
    ordered = [(a, b) if len(a) >= len(b) else (b, a) for a, b in zip(firsts, seconds)]
    max_lengths, min_lengths = np.array(
        [(len(longer), len(shorter)) for longer, shorter in ordered]
    ).T
    widths = (_num_tiles(max_lengths) * _TILE).tolist()
    padded_a = [longer.ljust(width) for (longer, _), width in zip(ordered, widths)]
    padded_b = [
        shorter.rjust(len(longer)).ljust(width)
        for (longer, shorter), width in zip(ordered, widths)
    ]
    return (
        *(
            to_code_points(texts)[0].reshape(-1, _TILE)
            for texts in (padded_a, padded_b)
        ),
        max_lengths,
        max_lengths - min_lengths,
    )


def _num_tiles(lengths: np.ndarray) -> np.ndarray:
    return (lengths + _TILE - 1) // _TILE


def _pack_bits(rows: np.ndarray) -> np.ndarray:
    """Pack each row of 64 booleans into one 64-bit word."""
    return np.packbits(rows, bitorder="little").view("<u8")


def _net_delta(edges: np.ndarray) -> np.ndarray:
    return np.subtract(*np.bitwise_count(edges), dtype=np.int64)


def _build_nibble_masks(tiles: np.ndarray, max_code_point: int) -> list[np.ndarray]:
    """For each code point nibble, build a table mapping each tile and nibble value to a bitmask of matching rows."""
    nibbles = (
        (tiles >> shift).astype(np.uint8) & 15
        for shift in range(0, max_code_point.bit_length(), 4)
    )
    return [
        np.stack([_pack_bits(nibble == value) for value in range(16)], axis=1)
        for nibble in nibbles
    ]


def _build_match_masks(
    nibble_masks: list[np.ndarray], tile_indices: np.ndarray, tiles_b: np.ndarray
) -> np.ndarray:
    """Return one column per tile, holding a bitmask of the matching rows for each character of ``tiles_b``."""
    columns = np.ascontiguousarray(tiles_b.T)
    table_offsets = tile_indices.astype(np.uint32) << 4
    nibble_matches = (
        table.take(columns >> 4 * nibble & 15 | table_offsets)
        for nibble, table in enumerate(nibble_masks)
    )
    return reduce(operator.iand, nibble_matches)


def _advance_tiles(
    left: np.ndarray, top: np.ndarray, match_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each tile's right and bottom edges from its left and top edges, using the ``edit_distance`` recurrence."""
    v_pos, v_neg = np.ascontiguousarray(left)
    columns = np.arange(_TILE, dtype=np.uint64)[:, None]
    pos_carries, neg_carries = h_deltas = (
        np.ascontiguousarray(top)[:, None] >> columns & 1
    )
    for match_mask, pos_carry, neg_carry in zip(match_masks, pos_carries, neg_carries):
        match_mask |= neg_carry
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        h_pos_shifted = h_pos + h_pos | pos_carry
        h_neg_shifted = h_neg + h_neg | neg_carry
        v_pos = h_neg_shifted | ~(diag_zero | h_pos_shifted)
        v_neg = h_pos_shifted & diag_zero
        pos_carry[:], neg_carry[:] = h_pos, h_neg
    last_row_bits = h_deltas.view(np.int64) < 0
    return np.stack([v_pos, v_neg]), _pack_bits(
        last_row_bits.transpose(0, 2, 1)
    ).reshape(top.shape)


def within_edits(first: str, second: str, budget: int) -> bool:
    """Check whether the edit distance is at most ``budget``. Cheap lower and upper bounds short-circuit most pairs."""
    if abs(len(first) - len(second)) > budget:
        return False
    if _word_edit_upper_bound(first.split(" "), second.split(" ")) <= budget:
        return True
    first, second = _strip_common_affixes(first, second)
    # Check prefixes first: trimming equal-length suffixes never increases the distance, and for unrelated texts
    # the first third already exceeds most budgets.
    trim_length = 2 * min(len(first), len(second)) // 3
    prefixes = first[: len(first) - trim_length], second[: len(second) - trim_length]
    return edit_distance(*prefixes) <= budget and edit_distance(first, second) <= budget


def edit_distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999).

    Two bit vectors hold the +1 and -1 vertical deltas of the current column of the distance matrix.
    """
    char_masks = defaultdict(int)
    for position, character in enumerate(first):
        char_masks[character] |= 1 << position
    full_mask = (1 << len(first)) - 1
    v_pos, v_neg = full_mask, 0
    for character in second:
        match_mask = char_masks[character]
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos_shifted = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg_shifted = (v_pos & diag_zero) << 1
        v_pos = (h_neg_shifted | ~(diag_zero | h_pos_shifted)) & full_mask
        v_neg = h_pos_shifted & diag_zero & full_mask
    return len(second) + v_pos.bit_count() - v_neg.bit_count()


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    prefix_length = len(commonprefix([first, second]))
    suffix_length = len(
        commonprefix([first[prefix_length:][::-1], second[prefix_length:][::-1]])
    )
    return (
        first[prefix_length : len(first) - suffix_length],
        second[prefix_length : len(second) - suffix_length],
    )


def _word_edit_upper_bound(first: list[str], second: list[str]) -> int:
    """Return a greedy upper bound on the distance: after each mismatch, replace words until two in a row match."""

    def count_chars(words: list[str]) -> int:
        return sum(map(len, words)) + len(words)

    pos_a = pos_b = edits = 0
    while pos_a < len(first) and pos_b < len(second):
        skip_a = skip_b = 1
        if first[pos_a] != second[pos_b]:
            matching_skips = (
                (a, b)
                for a, b in _SKIPS
                if first[pos_a + a : pos_a + a + 2] == second[pos_b + b : pos_b + b + 2]
            )
            skip_a, skip_b = next(matching_skips, (1, 1))
            edits += max(
                count_chars(first[pos_a : pos_a + skip_a]),
                count_chars(second[pos_b : pos_b + skip_b]),
            )
        pos_a, pos_b = pos_a + skip_a, pos_b + skip_b
    return edits + count_chars(first[pos_a:]) + count_chars(second[pos_b:])
