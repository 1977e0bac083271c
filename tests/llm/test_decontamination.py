"""Tests for benchmark decontamination. All benchmark items and their edits are synthetic."""

import random

import pytest

from ratioquant.llm import decontamination
from ratioquant.llm.decontamination import (
    LeakRule,
    PassageIndex,
    drop_contaminated,
    find_leaks,
)
from ratioquant.sources.tables import create_local_df
from tests.comparison import explain_plan
from tests.llm.corpus import (
    conflicting_columns_preserved,
    documents,
    create_docs_df,
    edit_distance_last_row,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "z", f"z{text[position]}"])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize(
    ("percent", "letters"), [(0, "abc"), (10, "abcdefgh"), (25, "ab")]
)
def test_search_matches_brute_force_alignment(monkeypatch, percent, letters):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 3000)
    rng = random.Random(percent)
    rule = LeakRule(edit_percent=percent, passage_chars=25)

    def random_string(length):
        return "".join(rng.choices(letters, k=length))

    items = [random_string(length) for length in (20, 31, 49, 60)]
    texts = [
        random_string(n % 3 * 9)
        + apply_random_edits(items[n % 4], n % 9, rng)
        + random_string(n % 5 * 4)
        for n in range(60)
    ]
    expected = [
        [
            (item_id, passage_index, edits)
            for item_id, item in enumerate(items)
            for passage_index, passage in enumerate(rule.passages(item))
            if 100
            * (edits := min(edit_distance_last_row(passage, text, free_start=True)))
            <= percent * len(passage)
        ]
        for text in texts
    ]
    results = PassageIndex(list(enumerate(items)), rule).search(texts).to_pylist()
    assert [
        [(leak["item_id"], leak["passage"], leak["edits"]) for leak in leaks]
        for leaks in results
    ] == expected
    assert any(expected)
    for text, leaks in zip(texts, results):
        for leak in leaks:
            passage = rule.passages(items[leak["item_id"]])[leak["passage"]]
            assert (
                edit_distance_last_row(passage, text[leak["start"] : leak["end"]])[-1]
                == leak["edits"]
            )


def test_detects_reformatted_and_partial_leaks_but_not_across_texts():
    question = "Which river, if any, runs through Éxample Town?"
    essay = generate_text(100, "essay")
    reformatted = "WHICH  river if any runs\nthrough éxample-town"
    texts = [
        f"«Q»: {reformatted}!",
        essay[150:260],
        essay[150:200],
        question[:22],
        question[22:],
    ]
    results = (
        PassageIndex([(1, question), (2, essay)], LeakRule()).search(texts).to_pylist()
    )
    assert [{leak["item_id"] for leak in leaks} for leaks in results] == [
        {1},
        {2},
        set(),
        set(),
        set(),
    ]
    assert texts[0][results[0][0]["start"] : results[0][0]["end"]] == reformatted


@pytest.mark.parametrize("length", [64, 65, 81, 127, 128, 200, 394])
def test_partial_quote_detection_depends_on_length_not_offset(length):
    item = generate_text(200, length).replace(" ", "")[:length]
    index = PassageIndex([(1, item)], LeakRule())
    for quote_length, should_match in [
        (57, False),
        (58, True),
        (min(length, 110), True),
    ]:
        quotes = [
            item[start : start + quote_length]
            for start in range(length - quote_length + 1)
        ]
        texts = quotes + [f"0123456789{quote}0123456789" for quote in quotes]
        assert {bool(leaks) for leaks in index.search(texts).to_pylist()} == {
            should_match
        }


def test_detects_whole_item_within_edit_budget_when_no_window_matches():
    item = generate_text(40, "item").replace(" ", "")[:70]
    (leaks,) = (
        PassageIndex([(1, item)], LeakRule())
        .search([f"{item[:30]}0000000{item[37:]}"])
        .to_pylist()
    )
    assert [(leak["passage"], leak["edits"]) for leak in leaks] == [(0, 7)]


def test_short_items_are_matched_exactly_and_reported_separately(spark):
    question = "日本で一番高い山の名前は何ですか"
    benchmark_df = create_local_df(
        spark, [(1, f"{question}？"), (2, "Why?"), (3, "7"), (4, "?!")], ITEMS_SCHEMA
    )
    docs_df = documents(
        spark, [question, question.replace("山", "川"), "But WHY, and why 7?", "wh y"]
    )
    results = find_leaks(docs_df, benchmark_df).collect()
    matches = [
        [
            (match.item_id, row.text[match.start : match.end])
            for match in row.short_matches
        ]
        for row in results
    ]
    assert matches == [[(1, question)], [], [(2, "WHY"), (3, "7")], []] and not any(
        row.leaks for row in results
    )
    assert drop_contaminated(docs_df, benchmark_df).count() == 4
    assert [
        row.doc_id
        for row in drop_contaminated(
            docs_df, benchmark_df, LeakRule(min_chars=10)
        ).collect()
    ] == [2, 3]


def test_short_item_does_not_reduce_qgram_size_of_other_tiers():
    items = [*(generate_text(40, n) for n in range(5)), "x" * 20, "y"]
    long_tier, medium_tier, short_tier = PassageIndex(
        list(enumerate(items)), LeakRule()
    ).tiers
    assert (long_tier.gram, medium_tier.gram, short_tier.gram) == (8, 6, 1)
    assert len(long_tier.places) <= sum(map(len, items[:5]))


def test_skips_alignment_when_text_only_repeats_one_item_word(monkeypatch):
    monkeypatch.delattr(decontamination._QGramTier, "_align")
    index = PassageIndex(
        [(1, f"{generate_text(20, 1)} repeated {generate_text(20, 2)}")], LeakRule()
    )
    assert index.search(["repeated " * 500]).to_pylist() == [[]]


def test_five_megabyte_benchmark_uses_single_corpus_scan(spark):
    text = random.Random(1).randbytes(2_500_000).hex()
    items = [text[start : start + 500] for start in range(0, len(text), 500)]
    docs_df = documents(
        spark, [f"{generate_text(30, 1)} {items[9876][100:180]}", generate_text(30, 2)]
    )
    leaks_df = find_leaks(
        docs_df, create_local_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    )
    assert explain_plan(leaks_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in explain_plan(leaks_df)
    assert [{leak.item_id for leak in row.leaks} for row in leaks_df.collect()] == [
        {9876},
        set(),
    ]


def test_sharded_index_finds_same_leaks_as_single_index(spark):
    items = [generate_text(20, n) for n in range(6)]
    benchmark_df = create_local_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    docs_df = documents(
        spark,
        [
            f"{items[0]} and {items[5]}",
            items[3],
            items[3],
            generate_text(50, "clean"),
            None,
        ],
    )
    single_index_df = find_leaks(docs_df, benchmark_df)
    assert [
        {leak.item_id for leak in row.leaks} for row in single_index_df.collect()
    ] == [{0, 5}, {3}, {3}, set(), set()]
    assert "Exchange" not in explain_plan(single_index_df)
    assert (
        sorted(find_leaks(docs_df, benchmark_df, index_chars=300).collect())
        == single_index_df.collect()
    )


def test_edge_case_rows(spark):
    item = generate_text(25, "item")
    null_id_item = generate_text(25, "unnamed")
    benchmark_df = create_local_df(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "the"), (None, null_id_item)],
        ITEMS_SCHEMA,
    )
    clean_rows = [(1, None), (2, ""), (None, "the end"), (3, "twice"), (3, "twice")]
    contaminated_rows = [
        (None, item),
        (3, null_id_item),
        (4, f"{generate_text(200_000, 'long')} {item}"),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, clean_rows + contaminated_rows)
    )
    results = drop_contaminated(
        docs_df.withColumn("leaks", docs_df["size"]),
        with_conflicting_columns(benchmark_df),
    ).collect()
    assert (
        [row[:2] for row in results] == clean_rows
        and conflicting_columns_preserved(results)
        and results[0].leaks == "mine"
    )


def test_empty_tables(spark):
    assert (
        find_leaks(
            documents(spark, []),
            create_local_df(spark, [(1, generate_text(20, 1))], ITEMS_SCHEMA),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            documents(spark, [generate_text(20, 1), ""]),
            create_local_df(spark, [], ITEMS_SCHEMA),
        )
        .first()
        .leaks
        == []
    )
