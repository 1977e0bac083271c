import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratioquant.llm import dealing, jaccard
from ratioquant.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    build_incidence_matrix,
    jaccard_join,
    count_overlaps,
)
from ratioquant.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from tests.builders import settings
from tests.llm.corpus import (
    conflicting_columns_preserved,
    documents,
    create_docs_df,
    generate_text,
    replace_random_words,
    smallest_in_group,
    with_conflicting_columns,
    words,
)


def shingles(text, width):
    tokens = text.lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def make_overlapping_corpus():
    """Return near-duplicates of varying similarity, sliding windows, texts sharing a passage, and very short texts."""
    base = generate_text(120, "base")
    passage = generate_text(70, "passage")
    chain = words(200, "chain")
    return [
        *(replace_random_words(base, n % 7, n) for n in range(50)),
        *(" ".join(chain[start : start + 100]) for start in range(96, 0, -8)),
        *(f"{passage} {generate_text(n, n)}" for n in range(1, 25)),
        *(generate_text(60, n) for n in range(10)),
        *["a b", "A  b", "b a", "a", "a a a a a a a", "a a a a a a a a a", "", " \n"],
    ]


def test_incidence_matrix_product_counts_shared_shingles():
    texts = make_overlapping_corpus()
    expected = [
        [len(shingles(left, 3) & shingles(right, 3)) for right in texts]
        for left in texts[40:]
    ]
    assert (
        count_overlaps(
            build_incidence_matrix(texts[40:], 3), build_incidence_matrix(texts, 3)
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("similarity", "limits"),
    [
        (SimilarityConfig(), {}),
        (SimilarityConfig(4, 85), {MAX_GROUP_ROWS: 6, MAX_BROADCAST_ROWS: 50}),
    ],
)
def test_pairs_and_components_match_brute_force(spark, monkeypatch, similarity, limits):
    monkeypatch.setattr(jaccard, "_COLUMN_BLOCK_ENTRIES", 2000)
    monkeypatch.setattr(jaccard, "_HOT_FROM", 30)
    if limits:
        monkeypatch.setattr(dealing, "_FAN_OUT", 4)
    texts = make_overlapping_corpus()
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    edges = [
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    component_ids = smallest_in_group(
        range(len(shingle_sets)), (edge[:2] for edge in edges)
    )
    with settings(spark, limits):
        join = jaccard_join(documents(spark, texts), similarity)
        assert sorted(join.components().collect()) == [
            (
                doc_id,
                len(doc_shingles),
                component_ids[doc_id],
                shingle_sets.index(doc_shingles) if doc_shingles else doc_id,
            )
            for doc_id, doc_shingles in enumerate(shingle_sets)
        ]
        representatives = set(map(shingle_sets.index, shingle_sets))
        assert sorted(join.pairs().collect()) == [
            edge for edge in edges if set(edge[:2]) <= representatives
        ]
        degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
        link_counts_df = join.link_counts().select("doc_id", "n_links")
        assert sorted(link_counts_df.collect()) == [
            (doc_id, degrees[doc_id]) for doc_id in range(len(texts))
        ]


def test_large_near_duplicate_cluster_skips_cross_slice_comparison(spark, monkeypatch):
    base = generate_text(200, "base")
    with settings(spark, {MAX_GROUP_ROWS: 20}):
        join = jaccard_join(
            documents(spark, [replace_random_words(base, 1, n) for n in range(300)])
        )
    assert join.blocks.members.agg(F.max("slices")).first()[0] >= 10
    monkeypatch.delattr(jaccard.Blocks, "against_all")
    assert {row.component_id for row in join.components().collect()} == {0}


def test_edge_case_rows_and_pair_exactly_at_threshold(spark):
    long_text = generate_text(120_000, "long")
    threshold_words = words(14, "tie")
    rows = [
        *[(1, None), (2, None), (3, ""), (None, "same"), (None, "same")],
        *[
            (4, "twice"),
            (4, "twice"),
            (5, "twice"),
            (6, "early text"),
            (6, "late text"),
        ],
        *[
            (7, long_text),
            (8, replace_random_words(long_text, 100, 1)),
            (9, f"{long_text[:400_000]} {generate_text(50_000, 'end')}"),
        ],
        *[
            (10, " ".join(threshold_words)),
            (11, " ".join(threshold_words[:12])),
            (12, " ".join(threshold_words[3:])),
        ],
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, rows))
    deduplicated = drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = deduplicated.orderBy("doc_id").collect()
    assert [row.doc_id for row in deduplicated] == [
        None,
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        9,
        10,
        12,
    ]
    assert deduplicated[6].text == "late text" and conflicting_columns_preserved(
        deduplicated
    )


def test_empty_table(spark):
    join = jaccard_join(documents(spark, []))
    assert join.components().count() == join.link_counts().count() == 0
