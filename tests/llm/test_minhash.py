"""Tests for near-duplicate detection with SuperMinHash. All texts are synthetic."""

import itertools
import re

import numpy as np
import pytest

from ratioquant.llm.arrays import GOLDEN_RATIO_64, mix64
from ratioquant.llm.jaccard import IncidenceMatrix, SimilarityConfig
from ratioquant.llm.minhash import (
    Banding,
    find_near_duplicates,
    drop_near_duplicates,
    compute_signatures,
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


def to_incidence(*sets):
    return IncidenceMatrix(
        np.concatenate(sets).astype(np.uint64), np.array(list(map(len, sets)))
    )


def brute_force_signature(shingles, num_slots):
    signature = [2**64 - 1] * num_slots
    for shingle in shingles:
        permutation = list(range(num_slots))
        for rank, random_bits in enumerate(
            mix64(
                shingle + np.arange(num_slots, dtype=np.uint64) * GOLDEN_RATIO_64
            ).tolist()
        ):
            swap_index = rank + (random_bits >> 32) * (num_slots - rank) // 2**32
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank * 2**32 + random_bits % 2**32
            )
    return signature


def brute_force_clusters(texts, config):
    shingle_size = config.shingle_words
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    similar_pairs = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= config.percent * len(left | right)
    ]
    cluster_ids = smallest_in_group(range(len(texts)), similar_pairs)
    return [
        (doc_id, len(shingles), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_early_termination_does_not_change_signatures():
    shingle_sets = [
        mix64(np.arange(size) + 1000 * size) for size in (1, 0, 2, 7, 40, 600)
    ]
    assert compute_signatures(to_incidence(*shingle_sets), 24).tolist() == [
        brute_force_signature(shingles, 24) for shingles in shingle_sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(2000 * 60)).reshape(2000, 60)
    num_slots = 128
    left_signatures, right_signatures = (
        compute_signatures(to_incidence(*unions[:, subset]), num_slots)
        for subset in (slice(45), slice(15, None))
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.003)
        and estimates.var() < 0.7 * 0.25 / num_slots
    )


@pytest.mark.parametrize("union", [5, 40, 1000])
def test_pairs_exactly_at_threshold_are_candidates(union):
    banding = Banding.suited_to(SimilarityConfig())
    unions = mix64(np.arange(1000 * union)).reshape(-1, union)
    matching_bands = (
        banding.keys(to_incidence(*unions))
        == banding.keys(to_incidence(*unions[:, union // 5 :]))
    ).sum(axis=1)
    assert banding == Banding() and matching_bands.min() >= banding.min_bands


def test_lower_threshold_gives_fewer_rows_per_band():
    bandings = {
        percent: Banding.suited_to(SimilarityConfig(percent=percent))
        for percent in (1, 30, 50, 80, 95, 100)
    }
    assert [banding.rows for banding in bandings.values()] == [1, 1, 2, 5, 11, 100]
    with pytest.raises(ValueError, match="min_bands"):
        Banding(bands=1)


@pytest.mark.parametrize(
    "limits", [{}, {MAX_GROUP_ROWS: 24, MAX_BROADCAST_ROWS: 5}], ids=["whole", "split"]
)
def test_clusters_match_brute_force(spark, limits):
    base = generate_text(150, "base")
    shared_passage = generate_text(80, "passage")
    sliding_window_words = words(400, "drift")
    texts = [replace_random_words(base, seed % 9, seed) for seed in range(70)]
    texts += [
        f"{generate_text(prefix_length, prefix_length)} {shared_passage}"
        for prefix_length in range(4, 44, 2)
    ]
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [generate_text(30, seed) for seed in range(20)]
    with settings(spark, limits):
        result = sorted(
            map(tuple, find_near_duplicates(documents(spark, texts)).collect())
        )
    assert (
        result == brute_force_clusters(texts, SimilarityConfig())
        and 25 < sum(row[-1] for row in result) < 100
    )


def test_edge_case_texts_and_threshold_boundary(spark):
    boundary_words = words(13, "edge")
    long_text = generate_text(150_000, "long")
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ÉTÉ",
        "été",
        "a b",
        "A\x0bB",
        "a\xa0b",
        "x x x x x x",
        "x x x x",
    ]
    texts += [" ".join(boundary_words[:count]) for count in (13, 11, 8)] + [
        long_text,
        f"{long_text} {generate_text(50_000, 'end')}",
    ]
    texts += [replace_random_words(long_text, 500, "few")]
    config = SimilarityConfig(shingle_words=4)
    result = sorted(
        map(tuple, find_near_duplicates(documents(spark, texts), config).collect())
    )
    assert result == brute_force_clusters(texts, config) and [
        row[2] for row in result[13:]
    ] == [13, 13, 15, 16, 17, 16]


def test_drop_near_duplicates_keeps_first_occurrence_and_preserves_columns(spark):
    text = generate_text(100, "copied")
    rows = [
        (2, text),
        (2, text),
        (1, replace_random_words(text, 1, 1)),
        (3, "a"),
        (3, "b"),
        (None, text),
        (4, None),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(create_docs_df(spark, rows))
    ).collect()
    assert {row[:2] for row in deduplicated} == {
        rows[2],
        (3, "b"),
        (None, text),
        (4, None),
    }
    assert len(deduplicated) == 4 and conflicting_columns_preserved(deduplicated)


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
