import numpy as np
import pytest

from ratioquant.llm import quality
from ratioquant.llm.boosting import BoostingConfig, fit_forest
from ratioquant.llm.quality import (
    filter_by_quality,
    train_quality_model,
    score_quality,
    compute_text_features,
)
from ratioquant.sources.tables import create_local_df
from tests.comparison import explain_plan
from tests.llm.corpus import (
    conflicting_columns_preserved,
    documents,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def example(number):
    """Return clean text for even numbers and deliberately corrupted text for odd numbers."""
    text = generate_text(30 + number % 50, number)
    return [text, text.upper().replace(" ", "!! "), text, f"{text[:5]} " * 40][
        number % 4
    ]


@pytest.fixture(scope="module")
def training(spark):
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 0),
    ]
    return documents(spark, map(example, range(200))), create_local_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def forest(training):
    return train_quality_model(*training)


def test_text_features_match_known_values():
    features = compute_text_features(["", "A b.\nA b.\nc 12#"])
    assert not any(values[0] for values in features.values())
    expected = {
        "capitals": 2 / 15,
        "digits": 2 / 15,
        "symbols": 1 / 15,
        "word_length": 10 / 6,
        "top_word": 2 / 6,
    }
    expected |= {"repeated_words": 2 / 6, "repeated_word_pairs": 1 / 5}
    expected |= {"finished_lines": 2 / 3, "repeated_lines": 1 / 3}
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)


def test_splits_match_exhaustive_search():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 20, (600, 4)).astype(float)
    labels = (rows @ [3, -2, 1, 0] + rng.normal(0, 9, 600) > 19).astype(int)
    forest = fit_forest(rows, labels, BoostingConfig(trees=1, depth=2, feature_share=1))
    prior = 1 / (1 + np.exp(-forest.bias))

    def compute_leaf_gain(mask):
        return (prior - labels[mask]).sum() ** 2 / (
            mask.sum() * prior * (1 - prior) + 1
        )

    def find_best_split(node_mask):
        splits = {
            (feature, value + 0.5): rows[:, feature] <= value
            for feature in range(4)
            for value in range(19)
        }
        return max(
            splits,
            key=lambda split: compute_leaf_gain(node_mask & splits[split])
            + compute_leaf_gain(node_mask & ~splits[split]),
        )

    root_split = find_best_split(np.ones(600, bool))
    left_mask = rows[:, root_split[0]] <= root_split[1]
    assert list(zip(forest.features[0], forest.thresholds[0])) == [
        root_split,
        find_best_split(left_mask),
        find_best_split(~left_mask),
    ]


def test_forest_learns_feature_interaction_and_scores_match_row_wise_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 1] > 0)).astype(int)
    forest = fit_forest(
        rows[:2000], labels[:2000], BoostingConfig(trees=30, feature_share=1)
    )
    scores = forest.probabilities(rows[2000:])
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.97
    for row, score in zip(rows[2000:2020], scores):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_filter_keeps_unseen_high_quality_texts_in_single_pass(spark, forest):
    filtered_df = filter_by_quality(
        documents(spark, map(example, range(200, 300))), forest
    )
    assert [row.doc_id for row in filtered_df.collect()] == list(range(0, 100, 2))
    assert (
        "Exchange" not in explain_plan(filtered_df)
        and explain_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    training, monkeypatch
):
    docs, labels = training
    monkeypatch.setattr(quality, "fit_forest", lambda rows, *_: rows)
    first_sample = train_quality_model(docs, labels, 50)
    second_sample = train_quality_model(docs.union(docs).repartition(3), labels, 50)
    assert len(first_sample) == 50 and np.array_equal(first_sample, second_sample)


def test_edge_case_rows(spark, forest):
    clean_text = example(300)
    text_with_corrupted_suffix = generate_text(100, 1) + example(301) * 3000
    rows = [
        (1, None),
        (2, ""),
        (3, text_with_corrupted_suffix),
        (None, clean_text),
        (4, clean_text),
        (4, clean_text),
    ]
    scored = score_quality(
        with_conflicting_columns(create_docs_df(spark, rows)), forest
    ).collect()
    assert scored[0].score == scored[1].score == 0 and scored[2].score < 0.3
    assert scored[3].score == scored[4].score == scored[
        5
    ].score > 0.7 and conflicting_columns_preserved(scored)


def test_empty_tables(spark, training, forest):
    assert score_quality(documents(spark, []), forest).count() == 0
    untrained_model = train_quality_model(documents(spark, []), training[1])
    assert (
        score_quality(documents(spark, ["text"]), untrained_model).first().score == 0.5
    )
