import os
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratioquant.llm.tokens import (
    TokenCountTable,
    TokenCounter,
    Tokenizer,
    count_tokens,
    find_frequent_pre_tokens,
)
from tests.comparison import explain_plan
from tests.llm.corpus import (
    conflicting_columns_preserved,
    documents,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_FILES = ("piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json")
TEXT_FRAGMENTS = [
    "the",
    "of",
    "'s",
    "é",
    "日本",
    "😀",
    "12",
    ".",
    "<s>",
    "<|endoftext|>",
    "▁",
    "́",
    *"   \n\r\t\0\xa0 ",
]


@cache
def loaded(name):
    tokenizer = Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], name))
    return (
        tokenizer,
        tokenizer.counter(),
        TokenCounter(tokenizer, [b" the", b" of", b"  the", " é".encode()]),
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=150)
def test_counts_match_full_text_encoding(name, texts):
    _, reference_count, counter = loaded(name)
    assert counter.count(texts).tolist() == list(map(reference_count, texts))


def test_lookup_table_resolves_hash_collisions():
    table = TokenCountTable(np.array([7, 15, 23], np.uint64), [1, 0, 3])
    assert table.get(np.array([23, 31, 7, 0, 15], np.uint64)).tolist() == [
        3,
        -1,
        1,
        -1,
        0,
    ]


def test_only_lookup_misses_are_encoded_and_cached():
    counter = TokenCounter(loaded(TOKENIZER_FILES[0])[0], [b" the"])
    counter.count(["the rare the rare"])
    counter.count(["rare the"])
    assert counter._cache.cache_info()[:2] == (1, 1)


def test_frequent_pre_tokens_come_from_all_partitions(spark):
    docs_df = documents(
        spark,
        [
            f"{generate_text(30, n)} common{' late late' if n > 30 else ''}"
            for n in range(40)
        ],
    )
    assert find_frequent_pre_tokens(docs_df.repartition(20), b" ", 5)[:2] == [
        b" common",
        b" late",
    ]


def test_edge_case_rows_are_counted_without_a_shuffle(spark):
    tokenizer, reference_count, _ = loaded(TOKENIZER_FILES[0])
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, "a b"),
        (3, "a b"),
        (4, generate_text(100_000, 1)),
        (5, "unbroken" * 5000),
    ]
    result_df = count_tokens(
        with_conflicting_columns(create_docs_df(spark, rows)), tokenizer, table_size=100
    )
    assert [row.n_tokens for row in result_df.collect()] == [
        reference_count(text or "") for _, text in rows
    ]
    assert conflicting_columns_preserved(
        result_df.collect()
    ) and "Exchange" not in explain_plan(result_df)


def test_empty_table(spark):
    assert (
        count_tokens(documents(spark, []), loaded(TOKENIZER_FILES[0])[0]).count() == 0
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="expected a .model or a .json"):
        Tokenizer.from_file("ranks.tiktoken")
