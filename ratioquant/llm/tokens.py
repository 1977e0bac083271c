"""Exact token counting that encodes only a small fraction of the text.

No token spans a word and the space after it, so a text's token count is the sum over its pre-tokens
(words with their leading spaces). The most frequent pre-tokens in the corpus are encoded once and
broadcast as a compact hash table. Workers encode the rest on demand and keep the counts in an LRU
cache. Neither finding the frequent pre-tokens nor counting requires a shuffle.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratioquant.llm.arrays import lengths_to_offsets, segment_sums, hash_spans
from ratioquant.llm.characters import SPACE, build_category_mask
from ratioquant.llm.workers import map_batches, apply_text_udf, iter_text_batches
from ratioquant.session import materialize

_SUMMARY_SCHEMA = "pre_token binary, copies bigint"
_SUMMARIES_PER_MERGE = 16
_SUMMARY_PRUNE_FACTOR = 8

_PRE_TOKEN_CACHE_SIZE = 1 << 18
_MAX_CACHED_PRE_TOKEN_BYTES = 64

# SentencePiece encodes spaces as this character, and treats this character as a space in its input.
_METASPACE = "▁"

# Used to check that a tokenizer's per-pre-token counts add up to its whole-text count.
_PROBE_TEXTS = (
    "It's one of the  two,   isn't it? ",
    " a \n b\n\nc\t d\r\n",
    "x  y ▁ 12 345 <s> 日本 語",
    " ",
    "",
)


@dataclass(frozen=True)
class Tokenizer:
    """Holds the contents of a SentencePiece ``.model`` or ``tokenizers`` ``.json`` file, so workers need no file access."""

    content: bytes
    sentencepiece: bool

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a tokenizer, raising ``ValueError`` if it does not tokenize words independently."""
        path = Path(path)
        if path.suffix not in (".model", ".json"):
            raise ValueError(f"{path.name}: expected a .model or a .json file")
        tokenizer = cls(path.read_bytes(), path.suffix == ".model")
        if TokenCounter(tokenizer, []).count(_PROBE_TEXTS).tolist() != list(
            map(tokenizer.counter(), _PROBE_TEXTS)
        ):
            raise ValueError(f"{path.name}: its tokens depend on neighbouring words")
        return tokenizer

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function backed by the library, without added special tokens, truncation or padding."""
        if self.sentencepiece:
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))

        import tokenizers

        hf_tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return lambda text: len(hf_tokenizer.encode(text, add_special_tokens=False))

    @property
    def implied_prefix(self) -> bytes:
        """The prefix that the library implicitly prepends to every text it encodes."""
        return b" " if self.sentencepiece else b""


class TokenCountTable:
    """Open-addressing hash table from a pre-token's 64-bit hash to its token count, with a load factor of at most 0.5."""

    def __init__(self, hashes: np.ndarray, lengths: Sequence[int]):
        size = 1 << (2 * len(hashes)).bit_length()
        self.keys = np.zeros(size, np.uint64)
        self.lengths = np.full(size, -1, np.int16)
        for key, length in zip(hashes.tolist(), lengths):
            slot = key % size
            while self.lengths[slot] >= 0:
                slot = (slot + 1) % size
            self.keys[slot], self.lengths[slot] = key, length

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or -1 if it is not in the table."""
        counts = np.full(len(hashes), -1)
        pending = np.arange(len(hashes))
        slots = (hashes % np.uint64(len(self.keys))).astype(np.int64)
        while len(pending):
            is_resolved = (self.keys[slots] == hashes[pending]) | (
                self.lengths[slots] < 0
            )
            counts[pending[is_resolved]] = self.lengths[slots[is_resolved]]
            pending = pending[~is_resolved]
            slots = (slots[~is_resolved] + 1) % len(self.keys)
        return counts


class TokenCounter:
    """Counts tokens using a lookup table of frequent pre-tokens, falling back to a per-worker LRU cache."""

    def __init__(self, tokenizer: Tokenizer, frequent_pre_tokens: Sequence[bytes]):
        self.tokenizer = tokenizer
        hashes = _hash_pre_tokens(pa.array(frequent_pre_tokens, pa.large_binary()))
        self.table = TokenCountTable(
            hashes, list(map(self._encoder(), frequent_pre_tokens))
        )

    def count(self, texts: Sequence[str]) -> np.ndarray:
        pre_tokens, per_text_counts = split_pre_tokens(
            texts, self.tokenizer.implied_prefix
        )
        dict_encoded = pre_tokens.dictionary_encode()
        lengths = self.table.get(_hash_pre_tokens(dict_encoded.dictionary))
        misses = np.flatnonzero(lengths < 0)
        cached_count = self._cache
        lengths[misses] = [
            (
                cached_count(pre_token)
                if len(pre_token) <= _MAX_CACHED_PRE_TOKEN_BYTES
                else cached_count.__wrapped__(pre_token)
            )
            for pre_token in dict_encoded.dictionary.take(misses).to_numpy(
                zero_copy_only=False
            )
        ]
        return segment_sums(lengths[dict_encoded.indices.to_numpy()], per_text_counts)

    def _encoder(self) -> Callable[[bytes], int]:
        count_fn = self.tokenizer.counter()
        prefix_len = len(self.tokenizer.implied_prefix)
        return lambda pre_token: count_fn(pre_token[prefix_len:].decode())

    @cached_property
    def _cache(self) -> Callable[[bytes], int]:
        return lru_cache(_PRE_TOKEN_CACHE_SIZE)(self._encoder())


def count_tokens(
    docs_df: DataFrame, tokenizer: Tokenizer, table_size: int = 100_000
) -> DataFrame:
    """Add or replace ``n_tokens``, the number of tokens the library produces for each row's full text.

    Null text is treated as empty. ``table_size`` limits the number of pre-tokens in the broadcast table
    and does not affect the counts. Duplicate rows are each counted, and empty input gives empty output.
    """
    frequent_pre_tokens = (
        find_frequent_pre_tokens(docs_df, tokenizer.implied_prefix, table_size)
        if table_size
        else []
    )
    broadcast_counter = docs_df.sparkSession.sparkContext.broadcast(
        TokenCounter(tokenizer, frequent_pre_tokens)
    )
    token_count = apply_text_udf(
        docs_df.sparkSession,
        lambda texts: pa.array(broadcast_counter.value.count(texts)),
        "bigint",
    )
    return docs_df.withColumn("n_tokens", token_count)


def find_frequent_pre_tokens(
    docs_df: DataFrame, prefix: bytes, count: int
) -> list[bytes]:
    """Return the approximate top ``count`` pre-tokens by frequency across all texts.

    Each task builds a bounded-size summary, and the summaries are tree-reduced to one. They are
    exchanged through shared storage rather than shuffled by pre-token.
    """

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_batches(batch["text"]):
                pre_tokens, frequencies = (
                    split_pre_tokens(texts, prefix)[0].value_counts().flatten()
                )
                counts_batch = pa.record_batch(
                    {"pre_token": pre_tokens, "copies": frequencies}
                )
                yield counts_batch.filter(
                    pc.less_equal(
                        pc.binary_length(pre_tokens), _MAX_CACHED_PRE_TOKEN_BYTES
                    )
                )

    summaries_df = materialize(
        map_batches(
            docs_df.select("text"),
            lambda batches: _merge_top_counts(count_pre_tokens(batches), count),
            _SUMMARY_SCHEMA,
        )
    )
    while (num_partitions := summaries_df.rdd.getNumPartitions()) > 1:
        coalesced_df = summaries_df.coalesce(
            math.ceil(num_partitions / _SUMMARIES_PER_MERGE)
        )
        summaries_df = materialize(
            map_batches(
                coalesced_df,
                lambda batches: _merge_top_counts(batches, count),
                _SUMMARY_SCHEMA,
            )
        )
    return summaries_df.toArrow()["pre_token"].to_pylist()


def split_pre_tokens(
    texts: Sequence[str], prefix: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Prepend ``prefix`` to each non-empty text and return the pre-tokens and the number of pre-tokens per text.

    Texts are split before each space, unless it follows whitespace or is the last character of the text.
    """
    encoded = [prefix + text.encode() if text else b"" for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = lengths_to_offsets(list(map(len, encoded)))
    is_boundary = np.append(data == SPACE, False)
    space_positions = np.flatnonzero(is_boundary)
    is_boundary[
        space_positions[
            _build_whitespace_table()[_previous_code_points(data, space_positions)]
        ]
    ] = False
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    pre_tokens = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    return pre_tokens, np.diff(np.searchsorted(offsets, text_offsets))


def _previous_code_points(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Decode the code point preceding each position in UTF-8 data. Four-byte sequences map to ``sys.maxunicode``."""
    code_points = data[positions - 1].astype(np.int64)
    multibyte_idx = np.flatnonzero(code_points >= 0x80)
    last, second_last, third_last = (
        data.take(positions[multibyte_idx] - offset, mode="clip").astype(np.int64)
        for offset in (1, 2, 3)
    )
    low_bits = (second_last & 0x3F) << 6 | last & 0x3F
    code_points[multibyte_idx] = np.select(
        [second_last >= 0xC0, third_last >= 0xE0],
        [low_bits, (third_last & 0x0F) << 12 | low_bits],
        sys.maxunicode,
    )
    return code_points


@cache
def _build_whitespace_table() -> np.ndarray:
    """Build a boolean lookup table of the code points a tokenizer might drop or treat as whitespace."""
    table = build_category_mask("Z", "Cc", "Cf")
    table[ord(_METASPACE)] = True
    return table


def _hash_pre_tokens(pre_tokens: pa.LargeBinaryArray) -> np.ndarray:
    offsets = lengths_to_offsets(pc.binary_length(pre_tokens).to_numpy())
    return hash_spans(
        np.frombuffer(pre_tokens.buffers()[2] or b"", np.uint8),
        offsets[:-1],
        offsets[1:],
    )


def _merge_top_counts(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Sum pre-token frequencies, pruning to the top ``count`` whenever the buffer grows to several times that size."""
    schema = pa.schema({"pre_token": pa.binary(), "copies": pa.int64()})

    def aggregate_top_k(table: pa.Table) -> pa.Table:
        totals = table.group_by("pre_token", use_threads=False).aggregate(
            [("copies", "sum")]
        )
        return totals.rename_columns(schema.names).sort_by([("copies", "descending")])[
            :count
        ]

    buffer = schema.empty_table()
    for batch in batches:
        buffer = pa.concat_tables([buffer, pa.table(batch.cast(schema))])
        if len(buffer) > _SUMMARY_PRUNE_FACTOR * count:
            buffer = aggregate_top_k(buffer)
    yield from aggregate_top_k(buffer).to_batches()
