"""Vectorised normalisation and tokenisation of text batches, using flat arrays of characters and words."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from ratioquant.llm.arrays import lengths_to_offsets, hash_spans, spans

SPACE, LINE_FEED = ord(" "), ord("\n")

# A word is a run of any characters other than the six ASCII whitespace characters.
WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"

# Higher Unicode planes contain only tags, variation selectors and private-use characters.
_NUM_ASSIGNED_PLANES = 4


class TokenizedBatch(NamedTuple):
    """The hash and byte length of each word in a batch, in order, and the word count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


class NormalizedBatch(NamedTuple):
    """Normalised code points, their original positions in the batch, and the start offset of each text."""

    codes: np.ndarray
    origin: np.ndarray
    bounds: np.ndarray

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, self.origin[positions], side="right") - 1


@cache
def _unicode_categories() -> np.ndarray:
    categories = np.full(sys.maxunicode + 1, "Cn", "S2")
    categories[: _NUM_ASSIGNED_PLANES << 16] = [
        unicodedata.category(chr(code)) for code in range(_NUM_ASSIGNED_PLANES << 16)
    ]
    return categories


def build_category_mask(*prefixes: str) -> np.ndarray:
    """Return a boolean mask of the code points whose Unicode category starts with any of the prefixes."""
    return np.any(
        [
            np.strings.startswith(_unicode_categories(), prefix.encode())
            for prefix in prefixes
        ],
        axis=0,
    )


@cache
def folding(digits_as: str | None = None) -> np.ndarray:
    """Build a lookup table that lowercases letters, keeps marks, keeps or replaces digits, and maps the rest to spaces."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    cased = np.flatnonzero(build_category_mask("Lu", "Lt"))
    table[cased] = [ord(chr(code).lower()[0]) for code in cased]
    table[~build_category_mask("L", "M", "N")] = SPACE
    if digits_as:
        table[build_category_mask("N")] = ord(digits_as)
    return table


def to_code_points(
    texts: Sequence[str], separator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by ``separator``, and return the code points and text offsets."""
    joined = separator.join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), lengths_to_offsets(
        [len(text) + len(separator) for text in texts]
    )


def decode_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def fold(texts: Sequence[str], table: np.ndarray, gap: int) -> NormalizedBatch:
    """Normalise texts with a ``folding`` table, collapse repeated spaces, and append ``gap`` zeros to each text."""
    raw_codes, offsets = to_code_points(texts, " " * gap)
    codes = table.take(raw_codes)
    codes[offsets[1:, None] - np.arange(1, gap + 1)] = 0
    is_space = codes == SPACE
    source_positions = np.flatnonzero(
        np.concatenate([[True], ~(is_space[1:] & is_space[:-1])])
    )
    return NormalizedBatch(codes[source_positions], source_positions, offsets)


def normalize_text(text: str, table: np.ndarray) -> str:
    """Normalise a single text with a ``folding`` table, then collapse and trim whitespace."""
    return " ".join(
        decode_code_points(
            table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        ).split()
    )


def tokenize_words(texts: Sequence[str]) -> TokenizedBatch:
    """Tokenise each text into ``WORD_PATTERN`` matches, lowercasing ASCII letters only."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join(encoded).lower(), np.uint8)
    starts, ends = spans((data != SPACE) & ((data < 0x09) | (data > 0x0D)))
    counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in encoded]))
    )
    return TokenizedBatch(hash_spans(data, starts, ends), ends - starts, counts)
