"""Detect benchmark text in a corpus, including reformatted or lightly edited copies.

Benchmark items are split into passages, and a document leaks a passage if one of its substrings is
within the passage's edit budget. By the q-gram lemma, a substring within ``k`` edits of a passage of
``m`` characters shares at least ``m + 1 - (k + 1) q`` q-grams with it, and these lie on ``k + 1``
adjacent diagonals. Only diagonal bands that reach this threshold are aligned, so the filter has no
false negatives (Rasmussen, Stoye and Myers, "Efficient q-gram Filters", 2006).

Each q-gram of an item is indexed once, and per-passage hits are counted over ranges within a band.
Items that need shorter q-grams are indexed separately, so that they do not slow the search for the
others. The indexes are broadcast, so documents are searched without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.llm.arrays import (
    segment_indices,
    to_list_array,
    lengths_to_offsets,
    split_by_cost,
    find_runs,
)
from ratioquant.llm.characters import to_code_points, fold, normalize_text, folding
from ratioquant.llm.frames import row_struct
from ratioquant.llm.workers import apply_text_udf
from ratioquant.operators.groups import join_dimension
from ratioquant.operators.measures import running_sum
from ratioquant.operators.ordered import add_running_global
from ratioquant.session import materialize, stage

_MATCH_FIELDS = {
    **dict.fromkeys(("item_id", "passage", "start", "end", "edits"), "bigint"),
    "is_short": "boolean",
}
_MATCHES = f"array<struct<{', '.join(map(': '.join, _MATCH_FIELDS.items()))}>>"

# Approximate batch sizes per task: q-gram hits held in memory, and candidate regions aligned together.
_HITS_AT_ONCE = 1 << 20
_REGIONS_AT_ONCE = 2048

# An index of this many characters takes about 130 MB.
_INDEX_CHARS = 6_000_000

# Fibonacci hashing multiplier (odd, near 2^32 divided by the golden ratio) and hash table size limits.
_MULTIPLIER = np.uint32(0x9E3779B1)
_SLOTS_PER_GRAM, _MAX_SLOT_BITS = 16, 24


@dataclass(frozen=True)
class LeakRule:
    """Leak detection settings. Texts are lowercased, with punctuation and whitespace collapsed to one space.

    An item is split into equal passages of ``passage_chars`` to twice as many characters, with 50%
    overlap; a shorter item is a single passage. A passage may differ by ``edit_percent`` of its length.
    An item under ``min_chars`` is short: it must match exactly, and is reported separately from leaks
    because uncontaminated texts contain it too. With ``min_chars=1``, every item can count as a leak.

    Sliding windows of exactly ``passage_chars`` are appended as extra passages. Their stride ensures that a
    verbatim quote of that length minus its edit budget (58 characters by default) is found at any offset.
    """

    edit_percent: int = 10
    passage_chars: int = 64
    min_chars: int = 20
    longest_gram: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 <= self.edit_percent < 50
            or min(self.passage_chars, self.min_chars, self.longest_gram) < 1
        ):
            raise ValueError(
                "edit_percent must be from 0 to 49, and lengths must be positive"
            )

    def passages(self, text: str) -> list[str]:
        normalized = normalize_text(text, folding())
        return (
            [normalized[start:end] for start, end in self.spans(len(normalized))]
            if normalized
            else []
        )

    def spans(self, length: int) -> list[tuple[int, int]]:
        """Return the start and end offsets of each passage for an item of the given length."""
        if length < self.min_chars:
            return [(0, length)]
        num_segments = 2 * max(length // self.passage_chars, 1)
        bounds = [length * i // num_segments for i in range(num_segments + 1)]
        last = max(length - self.passage_chars, 0)
        stride = self.passage_chars * self.edit_percent // 100 + 1
        windows = [
            (start, min(start + self.passage_chars, length))
            for start in [*range(0, last, stride), last]
        ]
        return list(dict.fromkeys([*zip(bounds, bounds[2:]), *windows]))


class PassageIndex:
    """Search index over benchmark items, grouped into ``tiers`` by the q-gram length they support."""

    def __init__(self, items: Sequence[tuple[int | None, str]], rule: LeakRule):
        normalized_texts = [normalize_text(text, folding()) for _, text in items]
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
        self.is_short = np.array(
            [len(normalized) < rule.min_chars for normalized in normalized_texts], bool
        )
        by_tier = defaultdict(dict)
        for item_idx, (normalized, is_short) in enumerate(
            zip(normalized_texts, self.is_short)
        ):
            size_class = (
                min(len(normalized), rule.longest_gram).bit_length()
                if is_short
                else len(normalized) >= rule.passage_chars
            )
            if normalized:
                by_tier[is_short, size_class][item_idx] = normalized
        self.tiers = [
            _QGramTier(group, rule, 0 if is_short else rule.edit_percent)
            for (is_short, _), group in by_tier.items()
        ]

    def search(self, texts: Sequence[str]) -> pa.ListArray:
        """Return each text's lowest-distance match for every passage it contains. Ties go to the earliest match."""
        # No alignment within budget can span a gap as wide as a band, so the texts can be concatenated for one search.
        gap = max((tier.band for tier in self.tiers), default=1)
        folded = fold(texts, folding(), gap)
        verified = [
            matches for tier in self.tiers for matches in tier.matches(folded.codes)
        ]
        item, passage, start, end, edits = np.concatenate(
            [np.empty((5, 0), np.int64), *verified], axis=1
        )
        text_idx = folded.text_at((start + end) // 2)
        text_start = folded.bounds[text_idx]
        text_length = np.diff(folded.bounds)[text_idx] - gap
        start = (folded.origin.take(start, mode="clip") - text_start).clip(
            0, text_length
        )
        end = (folded.origin.take(end - 1, mode="clip") + 1 - text_start).clip(
            0, text_length
        )
        order = np.lexsort((end, start, edits, passage, item, text_idx))
        best = order[find_runs(text_idx[order], item[order], passage[order])[0]]
        item = item[best]
        fields = (column[best] for column in (passage, start, end, edits))
        structs = pa.StructArray.from_arrays(
            [self.item_ids.take(item), *fields, self.is_short[item]], [*_MATCH_FIELDS]
        )
        return to_list_array(structs, np.bincount(text_idx[best], minlength=len(texts)))


class _QGramTier:
    """Inverted q-gram index over concatenated items, with their passages sorted by start offset."""

    def __init__(self, items: dict[int, str], rule: LeakRule, edit_percent: int):
        self.codes, bounds = to_code_points(list(items.values()))
        spans = list(
            map(
                cache(lambda length: np.array(rule.spans(length))),
                np.diff(bounds).tolist(),
            )
        )
        item_idx, passage_idx = segment_indices(np.array(list(map(len, spans))))
        start, end = np.concatenate(spans).T + bounds[item_idx]
        passages = np.array(
            [np.array(list(items))[item_idx], passage_idx, start, end - start], np.int32
        )
        self.items, self.numbers, self.starts, self.lengths = passages[
            :, np.argsort(start)
        ].copy()
        self.budgets = self.lengths * edit_percent // 100
        self.band, self.longest = int(self.budgets.max()) + 1, int(self.lengths.max())
        # Use the largest q for which the lemma still guarantees at least one shared q-gram per passage.
        self.gram = int(
            (self.lengths // (self.budgets + 1)).min(initial=rule.longest_gram)
        )
        self.fewest = int(self._needed(slice(None)).min())

        self.slot_bits = min(
            (_SLOTS_PER_GRAM * len(self.codes)).bit_length(), _MAX_SLOT_BITS
        )
        slots = self._slots(self.codes)
        self.first_entry = np.zeros((1 << self.slot_bits) + 1, np.int32)
        np.add.at(self.first_entry, slots + 1, np.int32(1))
        np.cumsum(self.first_entry, dtype=np.int32, out=self.first_entry)
        self.places = np.argsort(slots).astype(np.int32)

    def matches(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the item, passage, start, end and edits of matches in a normalized text. May yield duplicates."""
        for text_positions, item_positions in self._hits(codes):
            passage, diagonal = self._regions(text_positions, item_positions)
            for batch in split_by_cost(np.ones(len(passage), int), _REGIONS_AT_ONCE):
                yield self._align(codes, passage[batch], diagonal[batch])

    def _needed(self, passage: np.ndarray | slice) -> np.ndarray:
        return self.lengths[passage] + 1 - (self.budgets[passage] + 1) * self.gram

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a table slot. Collisions can add false hits but never drop true ones."""
        hashes = np.zeros(max(len(codes) - self.gram + 1, 0), np.uint32)
        for offset in range(self.gram):
            hashes ^= codes[offset : offset + len(hashes)]
            hashes *= _MULTIPLIER
        return (hashes >> 32 - self.slot_bits).astype(np.int64)

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text position and item position of each shared q-gram, in overlapping batches."""
        slots = self._slots(codes)
        slot_starts = self.first_entry[slots]
        counts = self.first_entry[1:][slots] - slot_starts
        positions = np.flatnonzero(counts)
        overlap = self.longest + self.band
        for window in split_by_cost(counts[positions], _HITS_AT_ONCE):
            batch = positions[
                window.start : np.searchsorted(
                    positions, positions[window.stop - 1] + overlap
                )
            ]
            offsets = lengths_to_offsets(counts[batch])
            entries = np.arange(offsets[-1]) + np.repeat(
                slot_starts[batch] - offsets[:-1], counts[batch]
            )
            yield np.repeat(batch, counts[batch]), self.places[entries]

    def _regions(
        self, text_positions: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate passages, each with the first of ``2 * band`` diagonals on which it has enough hits.

        These bands overlap by half, so any alignment within budget lies entirely inside one of them.
        """
        shift = len(self.codes) + self.band
        stride = len(self.codes) + self.longest
        keys = (
            text_positions - item_positions + shift
        ) // self.band * stride + item_positions
        # Sort hits by band, then by item position.
        keys = np.sort(np.concatenate([keys, keys - stride]))
        # Deduplicate: the lemma counts a passage's q-grams, so repeated hits from a repetitive text count once.
        keys = keys[find_runs(keys)[0]]
        lead_keys = keys[self.fewest - 1 :]
        dense = np.flatnonzero(lead_keys - keys[: len(lead_keys)] < self.longest)
        band, position = np.divmod(keys[dense], stride)

        # For each dense run of hits, select the passages that may overlap it, skipping those the previous run selected.
        low, high = np.searchsorted(
            self.starts,
            np.array([position - self.longest, position], np.int32),
            "right",
        )
        low[1:] = np.maximum(low[1:], np.where(band[1:] == band[:-1], high[:-1], 0))
        run_idx, passage = segment_indices(high - low)
        band = band[run_idx]
        passage = passage + low[run_idx]
        start_key = band * stride + self.starts[passage]
        hits_start, hits_end = np.searchsorted(
            keys, [start_key, start_key + self.lengths[passage] - self.gram + 1]
        )
        is_candidate = hits_end - hits_start >= self._needed(passage)
        return (
            passage[is_candidate],
            (band * self.band - shift + self.starts[passage])[is_candidate],
        )

    def _align(
        self, codes: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Return the candidate regions whose best banded alignment is within the edit budget.

        Vectorized across regions, one passage character per step. Each DP cell encodes
        ``edits * width + start``, so taking the minimum also propagates the alignment's start offset.
        """
        width = 2 * self.band
        lengths = self.lengths[passage]
        steps = np.arange(lengths.max())[:, None]
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        passage_codes = self.codes.take(self.starts[passage] + steps, mode="clip")
        text_positions = diagonal + np.arange(len(steps) + width)[:, None]
        text_codes = np.where(
            text_positions < 0, 0, codes.take(text_positions, mode="clip")
        )
        edit_cost = np.int32(width)
        gap_costs = band_offsets * width
        cells = np.repeat(band_offsets, len(passage), axis=1)
        for step, chars in enumerate(passage_codes):
            costs = cells + (text_codes[step : step + width] != chars) * edit_cost
            np.minimum(costs[:-1], cells[1:] + edit_cost, out=costs[:-1])
            np.copyto(
                cells,
                np.minimum.accumulate(costs - gap_costs) + gap_costs,
                where=step < lengths,
            )
        edits, start = np.divmod(cells.min(axis=0), width)
        end = diagonal + lengths + cells.argmin(axis=0)
        alignments = np.stack(
            [self.items[passage], self.numbers[passage], diagonal + start, end, edits]
        )
        return alignments[:, edits <= self.budgets[passage]]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_chars: int = _INDEX_CHARS,
) -> DataFrame:
    """Add or replace ``leaks``: the passages of ``benchmark`` (``item_id``, ``text``) found in each row's full text.

    Each leak has the ``item_id``, the ``passage`` number, the ``start`` and ``end`` character offsets
    of the match in the original text, and its number of ``edits``. Short items are reported with the same
    schema in ``short_matches``. Null and empty texts have no leaks, items without a letter or digit never
    match, and duplicate items count once. Ids may be null. Every row is searched independently, including
    duplicate and very long rows. Other columns pass through, and empty input gives empty output.

    Each index holds about ``index_chars`` characters of the benchmark. A larger benchmark is sharded
    and takes one pass over the texts per shard, with the same result.
    """
    row = (
        F.col("row")
        .withField("leaks", _format_matches(short=False))
        .withField("short_matches", _format_matches(short=True))
    )
    return (
        _with_matches(docs, benchmark, rule, index_chars)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    index_chars: int = _INDEX_CHARS,
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a leak, and return the rest unchanged."""
    matches_df = _with_matches(docs, benchmark, rule, index_chars)
    return matches_df.filter(
        F.forall("matches", lambda match: match["is_short"])
    ).select("row.*")


def _format_matches(short: bool) -> Column:
    filtered = F.filter("matches", lambda match: match["is_short"] == short)
    return F.sort_array(
        F.transform(filtered, lambda match: match.dropFields("is_short"))
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, index_chars: int
) -> DataFrame:
    spark = docs.sparkSession
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if total_chars <= index_chars:
        return docs.select(
            row_struct(), _search_passages(spark, _broadcast_index(items, rule))
        )

    cumulative_df = add_running_global(
        items, ["item_id", "text"], so_far=running_sum(F.length("text"))
    )
    sharded_df = materialize(
        cumulative_df.withColumn("part", F.floor((F.col("so_far") - 1) / index_chars))
    )
    digest = F.sha2("text", 256).alias("digest")
    shard_matches = []
    for shard in range(math.ceil(total_chars / index_chars)):
        index = _broadcast_index(sharded_df.filter(F.col("part") == shard), rule)
        shard_matches.append(
            stage(
                docs.select(digest, _search_passages(spark, index)).select(
                    "digest", F.inline("matches")
                )
            )
        )
        index.destroy()
    by_digest = reduce(DataFrame.union, shard_matches).groupBy("digest")
    matches_df = materialize(
        by_digest.agg(F.collect_set(F.struct(*_MATCH_FIELDS)).alias("matches"))
    )
    joined_df = join_dimension(
        docs.select(row_struct(), digest), matches_df, ["digest"]
    )
    return joined_df.select(
        "row", F.coalesce("matches", F.array().cast(_MATCHES)).alias("matches")
    )


def _broadcast_index(items: DataFrame, rule: LeakRule) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        PassageIndex(items.select("item_id", "text").collect(), rule)
    )


def _search_passages(spark: SparkSession, index: Broadcast) -> Column:
    return apply_text_udf(
        spark, lambda texts: index.value.search(texts), _MATCHES
    ).alias("matches")
