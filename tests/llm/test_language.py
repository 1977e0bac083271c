import re

import numpy as np
import pytest

from ratioquant.llm import language
from ratioquant.llm.arrays import mix64
from ratioquant.llm.language import (
    TextEncoder,
    identify_languages,
    train_language_model,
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

# Synthetic languages. The first two share most of their letters.
ALPHABETS = {"one": "aeinrstlo", "two": "aeinrsuch", "greek": "αειονστ"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(80, (lang, n), alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    return create_local_df(
        spark,
        [*rows, rows[0], (None, "none"), ("unlabelled", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_profile_equals_sum_of_ngram_vectors(order, monkeypatch):
    monkeypatch.setattr(language, "_WINDOW", 7)
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 3)
    encoder = TextEncoder(dimensions=256, order=order)
    profiles = encoder.bundle(["Éa, BAB-bab 12!", "ßo"], np.arange(2))
    for profile, normalized in zip(profiles, [" éa bab bab ", " ßo "]):
        ngrams = np.array(
            [
                list(map(ord, normalized[start : start + order]))
                for start in range(len(normalized) - order + 1)
            ]
        )
        assert (
            profile.tolist()
            == (1 - 2 * encoder.bind(ngrams).astype(int)).sum(axis=0).tolist()
        )


def test_reversed_ngram_has_uncorrelated_vector():
    forward, backward = TextEncoder().bind(
        np.array([list(map(ord, "abc")), list(map(ord, "cba"))])
    )
    assert (forward == backward).mean() == pytest.approx(0.5, abs=0.05)


def test_identifies_language_of_unseen_texts_without_shuffle(spark, model):
    expected_langs = [lang for lang in ALPHABETS for _ in range(10)]
    unseen_df = documents(
        spark,
        [
            generate_text(40, n, ALPHABETS[lang])
            for n, lang in enumerate(expected_langs)
        ],
    )
    predictions_df = identify_languages(unseen_df, model)
    assert [row.lang_pred for row in sorted(predictions_df.collect())] == expected_langs
    assert "Exchange" not in explain_plan(predictions_df)


def reference_profile(text):
    """Return the sum over all trigrams of the product of their characters' sign vectors, each rotated by position."""
    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    seeds = mix64(mix64(np.array(list(map(ord, normalized)))))[:, None] + np.arange(
        32, dtype=np.uint64
    )
    signs = 1.0 - 2 * np.unpackbits(mix64(seeds).view(np.uint8), axis=1)
    return (
        np.roll(signs[:-2], 128, axis=1) * np.roll(signs[1:-1], 64, axis=1) * signs[2:]
    ).sum(axis=0)


@pytest.mark.parametrize("languages_at_once", [1, 3])
def test_predictions_match_reference_for_any_block_size(
    spark, labelled, monkeypatch, languages_at_once
):
    monkeypatch.setattr(language, "_COMPONENTS_AT_ONCE", 2048 * languages_at_once)
    rows = labelled.dropna().collect()
    prototypes = {
        lang: sum(reference_profile(row.text) for row in rows if row.lang == lang)
        for lang in ALPHABETS
    }
    texts = [
        generate_text(1 + n % 5, n, alphabet).title()
        for n, alphabet in enumerate([*ALPHABETS.values(), "aeinrs"] * 5)
    ]
    for row in identify_languages(
        documents(spark, texts), train_language_model(labelled)
    ).collect():
        profile = reference_profile(row.text)
        cosines = {
            lang: profile
            @ prototype
            / np.linalg.norm(profile)
            / np.linalg.norm(prototype)
            for lang, prototype in prototypes.items()
        }
        assert (row.lang_pred, row.score) == (
            max(cosines, key=cosines.get),
            pytest.approx(max(cosines.values())),
        )


def test_training_ignores_partitioning_and_rows_with_nulls(labelled, model):
    retrained_model = train_language_model(labelled.repartition(3))
    assert retrained_model.languages == model.languages == ("greek", "one", "two")
    assert np.array_equal(retrained_model.prototypes, model.prototypes)


def test_edge_case_rows(spark, model):
    mostly_greek = f"{generate_text(2000, 1, ALPHABETS['one'])} {generate_text(200_000, 2, ALPHABETS['greek'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 ́"),
        (None, "ΣΤΑ"),
        (4, mostly_greek),
        (5, "στο"),
        (5, "στο"),
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, rows))
    predictions = identify_languages(
        docs_df.withColumn("score", docs_df["size"]), model
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert all(
        row.lang_pred == "greek" and 0 < row.score <= 1 for row in predictions[3:]
    )
    assert len(predictions) == len(rows) and conflicting_columns_preserved(predictions)


def test_ties_resolve_to_first_language_alphabetically(spark):
    tied_model = train_language_model(
        create_local_df(
            spark, [("same", "b"), ("same", "a")], "text string, lang string"
        )
    )
    assert tied_model.predict(["same"]).to_pylist() == [
        {"lang_pred": "a", "score": 1.0}
    ]


def test_empty_tables(spark, labelled, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    assert train_language_model(labelled.limit(0)).predict(["text"]).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]
