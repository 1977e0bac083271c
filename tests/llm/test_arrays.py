import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratioquant.llm.arrays import (
    lengths_to_offsets,
    label_connected_components,
    hash_spans,
)
from ratioquant.llm.blocks import iter_complete_groups
from ratioquant.llm.characters import WORD_PATTERN, tokenize_words
from ratioquant.llm.workers import iter_text_batches
from tests.llm.corpus import smallest_in_group


@given(st.lists(st.text("a\0", max_size=20)))
@settings(deadline=None)
def test_span_hashes_match_iff_spans_are_equal(spans):
    offsets = lengths_to_offsets(list(map(len, spans)))
    hashes = hash_spans(
        np.frombuffer("".join(spans).encode(), np.uint8), offsets[:-1], offsets[1:]
    ).tolist()
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(hashes, spans)))


@given(st.lists(st.text("aAÉé \t\n\r\x1c\xa0", max_size=12), min_size=1))
@settings(deadline=None)
def test_tokenizer_splits_on_ascii_whitespace_and_lowercases_only_ascii(texts):
    expected = [re.findall(WORD_PATTERN, text.replace("A", "a")) for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    tokens = tokenize_words(texts)
    assert tokens.counts.tolist() == list(map(len, expected))
    assert (
        len(set(tokens.hashes))
        == len(set(all_words))
        == len(set(zip(tokens.hashes, all_words)))
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
@settings(deadline=None)
def test_connected_components_are_labelled_by_smallest_node(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(label_connected_components(20, left, right))
    ) == smallest_in_group(range(20), edges)


def test_groups_spanning_batches_are_not_split():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4], [5])
    ]
    assert [
        length
        for _, _, lengths in iter_complete_groups(iter(batches), "key")
        for length in lengths
    ] == [3, 3, 1, 1, 1]


def test_text_batches_are_size_bounded_and_include_every_text():
    # The first text is deliberately invalid UTF-8.
    column = pa.array([b"\xff", None, *[b"x" * 300_000] * 5]).view(pa.string())
    batches = [texts for _, texts in iter_text_batches(column)]
    assert [text[:1] for texts in batches for text in texts] == ["�", "", *"xxxxx"]
    assert max(sum(map(len, texts)) for texts in batches) < 900_000
