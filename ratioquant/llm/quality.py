"""Text quality classifier using gradient-boosted trees over document statistics.

The model is trained on a bounded sample of the labelled documents. It is only a few kilobytes of
arrays, so scoring is a single pass over the texts with no shuffle. All features are language-agnostic.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_indices,
    flatten_lists,
    to_list_array,
    segment_sums,
    find_runs,
    hash_spans,
    spans,
)
from ratioquant.llm.boosting import BoostingConfig, Forest, fit_forest
from ratioquant.llm.characters import (
    LINE_FEED,
    to_code_points,
    build_category_mask,
    tokenize_words,
)
from ratioquant.llm.workers import apply_text_udf

ACCEPTED_SCORE = 0.7

# Character classes, defined by Unicode category or by an explicit list. Later classes take precedence.
_BY_CATEGORY = {
    "unprintable": "C",
    "symbols": "P S",
    "letters": "L M",
    "capitals": "Lu",
    "digits": "N",
    "spaces": "Z",
}
_BY_LIST = {
    "spaces": "\t\n\v\f\r",
    "stops": ".。",
    "commas": ",;:、，",
    "exclamations": "!?！？",
    "quotes": "\"'()“”’«»",
}
_CLASSES = list(_BY_CATEGORY | _BY_LIST)

_SHORT_WORD, _LONG_WORD = 3, 20


def compute_text_features(texts: Sequence[str]) -> dict[str, np.ndarray]:
    """Return each text's feature values, keyed by feature name. All features are 0 for an empty text."""
    codes, offsets = to_code_points(texts, "\n")
    char_classes = _build_character_class_table().take(codes)
    return (
        _character_features(char_classes, offsets)
        | _word_features(texts)
        | _line_features(codes, char_classes, offsets)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a classifier that predicts ``quality`` (0 or 1) from text, joining ``labels`` to ``docs`` on ``doc_id``.

    Uses at most ``max_training_rows`` labelled documents, choosing those with the smallest id hashes.
    Other label values, null ids and labels for unknown documents are ignored, and duplicate rows
    count once. With no labels, every text that contains a word scores 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    hash_order = [F.xxhash64("doc_id"), "doc_id", "quality"]
    sample = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .distinct()
        .orderBy(*hash_order)
        .limit(max_training_rows)
    )
    features = apply_text_udf(docs.sparkSession, _build_feature_arrays, "array<double>")
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", features.alias("features"))
        .distinct()
        .orderBy(*hash_order, "features")
        .limit(max_training_rows)
        .toArrow()
    )
    feature_matrix = flatten_lists(examples["features"])[0].reshape(
        -1, len(compute_text_features([""]))
    )
    return fit_forest(feature_matrix, examples["quality"].to_numpy(), config)


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add or replace ``score``, the predicted probability that ``quality`` is 1.

    The score depends only on the row's full text, so identical texts score the same. Null texts and texts
    with no words score 0. Other columns pass through, and empty input produces empty output.
    """
    return docs.withColumn("score", _score_column(docs.sparkSession, forest))


def filter_by_quality(
    docs: DataFrame, forest: Forest, min_score: float = ACCEPTED_SCORE
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, with their columns unchanged."""
    return docs.filter(_score_column(docs.sparkSession, forest) >= min_score)


def _score_column(spark: SparkSession, forest: Forest) -> Column:
    def score_batch(texts: Sequence[str]) -> pa.Array:
        return pa.array(
            forest.probabilities(_build_feature_matrix(texts))
            * [bool(text) and not text.isspace() for text in texts]
        )

    return apply_text_udf(spark, score_batch, "double")


def _build_feature_matrix(texts: Sequence[str]) -> np.ndarray:
    return np.column_stack(list(compute_text_features(texts).values()))


def _build_feature_arrays(texts: Sequence[str]) -> pa.Array:
    feature_matrix = _build_feature_matrix(texts)
    return to_list_array(
        feature_matrix.ravel(), np.full(len(feature_matrix), feature_matrix.shape[1])
    )


@cache
def _build_character_class_table() -> np.ndarray:
    table = np.zeros(len(build_category_mask("L")), np.uint8)
    for name, categories in _BY_CATEGORY.items():
        table[build_category_mask(*categories.split())] = _CLASSES.index(name)
    for name, characters in _BY_LIST.items():
        table[list(map(ord, characters))] = _CLASSES.index(name)
    return table


def _character_features(
    char_classes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    text_spans = zip(offsets[:-1], offsets[1:] - 1)
    counts = np.array(
        [
            np.bincount(char_classes[start:end], minlength=len(_CLASSES))
            for start, end in text_spans
        ]
    )
    total = counts.sum(axis=1)
    return {"characters": np.log1p(total)} | {
        name: _safe_ratio(count, total) for name, count in zip(_CLASSES, counts.T)
    }


def _word_features(texts: Sequence[str]) -> dict[str, np.ndarray]:
    hashes, lengths, counts = tokenize_words(texts)
    bigram_ends = np.flatnonzero(segment_indices(counts)[1])
    bigram_counts = np.maximum(counts - 1, 0)
    repeated_word_ratio, top_word_ratio = _repetition_ratios(hashes, counts)
    repeated_bigram_ratio, top_bigram_ratio = _repetition_ratios(
        hashes[bigram_ends - 1] * GOLDEN_RATIO_64 + hashes[bigram_ends], bigram_counts
    )
    mean_length = _safe_ratio(segment_sums(lengths, counts), counts)
    return {
        "words": np.log1p(counts),
        "word_length": mean_length,
        "word_length_variance": _safe_ratio(segment_sums(lengths**2, counts), counts)
        - mean_length**2,
        "single_characters": _safe_ratio(segment_sums(lengths == 1, counts), counts),
        "short_words": _safe_ratio(
            segment_sums(lengths <= _SHORT_WORD, counts), counts
        ),
        "long_words": _safe_ratio(segment_sums(lengths >= _LONG_WORD, counts), counts),
        "repeated_words": repeated_word_ratio,
        "top_word": top_word_ratio,
        "repeated_word_pairs": repeated_bigram_ratio,
        "top_word_pair": top_bigram_ratio,
    }


def _line_features(
    codes: np.ndarray, char_classes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    starts, ends = spans(codes != LINE_FEED)
    counts = np.diff(np.searchsorted(starts, offsets))
    return {
        "lines": np.log1p(counts),
        "line_length": np.log1p(
            _safe_ratio(segment_sums(ends - starts, counts), counts)
        ),
        "finished_lines": _safe_ratio(
            segment_sums(char_classes[ends - 1] == _CLASSES.index("stops"), counts),
            counts,
        ),
        "repeated_lines": _repetition_ratios(hash_spans(codes, starts, ends), counts)[
            0
        ],
    }


def _repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that repeat an earlier one and the most common item's fraction."""
    index_bits = len(counts).bit_length()
    text_idx = np.repeat(np.arange(len(counts)), counts)
    starts, frequencies = find_runs(
        np.sort(text_idx.astype(np.uint64) << 64 - index_bits | hashes >> index_bits)
    )
    max_frequency = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequency, text_idx[starts], frequencies)
    return _safe_ratio(
        counts - np.bincount(text_idx[starts], minlength=len(counts)), counts
    ), _safe_ratio(max_frequency, counts)


def _safe_ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)
