"""Language identification with hyperdimensional profiles.

Each letter maps to a random bipolar vector. An n-gram's vector is the elementwise product of its letter
vectors, each rotated by its position, and a text's profile is the sum of its n-gram vectors. A language's
prototype is the sum of its texts' profiles, and a text is assigned the language with the highest cosine
similarity (Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016).

Integer sums are order-independent, so training and prediction are deterministic regardless of
partitioning. Training shuffles one vector per language per task; prediction requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.llm.arrays import mix64, split_by_cost, find_runs
from ratioquant.llm.characters import fold, folding
from ratioquant.llm.frames import row_struct
from ratioquant.llm.workers import map_batches, apply_text_udf, iter_text_batches
from ratioquant.session import materialize, stage

UNDETERMINED = "und"

# Maximum total number of prototype components per broadcast (32 MB).
_COMPONENTS_AT_ONCE = 1 << 22

# Chunk sizes for encoding long texts, in characters and in distinct n-grams.
_WINDOW = 1 << 20
_GRAMS_AT_ONCE = 1024

_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class TextEncoder:
    """Encodes texts as profile vectors, ignoring case and treating non-letters as spaces."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 64 or not 1 <= self.order <= self.dimensions // 64:
            raise ValueError(
                "dimensions must be a multiple of 64, and at least 64 times a positive order"
            )

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each row of code points as a bit vector, where 0 represents +1 and 1 represents -1."""
        word_idx = np.arange(self.dimensions // 64, dtype=np.uint64)
        packed_bits = np.zeros((len(ngrams), len(word_idx)), np.uint64)
        for position, code_points in enumerate(ngrams.T):
            alphabet, letter_idx = np.unique(code_points, return_inverse=True)
            vectors = mix64(
                mix64(mix64(alphabet) + np.uint64(self.seed))[:, None] + word_idx
            )
            packed_bits ^= np.roll(vectors, self.order - 1 - position, axis=1)[
                letter_idx
            ]
        return np.unpackbits(packed_bits.view(np.uint8), axis=1)

    def bundle(self, texts: Sequence[str], group_ids: np.ndarray) -> np.ndarray:
        """Sum the text profiles by group. Row ``k`` of the result is the sum for group ID ``k``."""
        profiles = np.zeros((group_ids.max() + 1, self.dimensions))
        normalized = fold(
            [f" {text} " for text in texts], folding(digits_as=" "), gap=self.order
        )
        char_group_ids = np.repeat(
            group_ids, np.diff(np.searchsorted(normalized.origin, normalized.bounds))
        )
        ngrams = np.lib.stride_tricks.sliding_window_view(normalized.codes, self.order)
        for start in range(0, len(ngrams), _WINDOW):
            chunk = ngrams[start : start + _WINDOW]
            self._add(profiles, chunk, char_group_ids[start : start + len(chunk)])
        return profiles

    def _add(
        self, profiles: np.ndarray, ngrams: np.ndarray, group_ids: np.ndarray
    ) -> None:
        """Encode each distinct n-gram once and add it to each profile in place, weighted by its count."""
        unique_ngrams, ngram_idx = _unique_rows(ngrams)
        cells, counts = np.unique(
            ngram_idx * len(profiles) + group_ids, return_counts=True
        )
        ngram_idx, profile_idx = np.divmod(cells, len(profiles))
        counts[~unique_ngrams.all(axis=1)[ngram_idx]] = 0
        cell_offsets = np.append(find_runs(ngram_idx)[0], len(ngram_idx))
        for chunk in split_by_cost(np.ones(len(unique_ngrams), int), _GRAMS_AT_ONCE):
            cell_slice = slice(cell_offsets[chunk.start], cell_offsets[chunk.stop])
            updated_rows, row_idx = np.unique(
                profile_idx[cell_slice], return_inverse=True
            )
            occurrences = np.zeros(
                (len(updated_rows), chunk.stop - chunk.start), np.float32
            )
            occurrences[row_idx, ngram_idx[cell_slice] - chunk.start] = counts[
                cell_slice
            ]
            negative_counts = occurrences @ self.bind(unique_ngrams[chunk]).astype(
                np.float32
            )
            profiles[updated_rows] += (
                occurrences.sum(axis=1, keepdims=True) - 2 * negative_counts
            )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A nearest-prototype classifier with one unit-length prototype for each of the sorted ``languages``.

    If the prototypes do not fit in one broadcast, ``later`` holds the remaining languages' sums as a
    materialized DataFrame.
    """

    encoder: TextEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray
    later: DataFrame | None = None

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        """Return the predicted language of each text and the cosine similarity to its prototype."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            similarities = (
                _l2_normalize(self.encoder.bundle(texts, np.arange(len(texts))))
                @ self.prototypes.T
            )
            has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
            labels[has_letters] = np.array(self.languages, object)[
                similarities[has_letters].argmax(axis=1)
            ]
            scores[has_letters] = (
                similarities[has_letters].max(axis=1).clip(0, 1).round(9)
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame, encoder: TextEncoder = TextEncoder()
) -> LanguageModel:
    """Train one prototype per ``lang`` by summing the profiles of the ``text`` column.

    Rows with a null in either column are ignored. Duplicate rows are counted each time.
    """

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                labels = batch["lang"][rows].dictionary_encode()
                profiles = encoder.bundle(texts, labels.indices.to_numpy())
                for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                    totals[language] += profile
        for language, total in totals.items():
            yield pa.record_batch(
                {
                    "lang": [language] * len(total),
                    "axis": np.arange(len(total)),
                    "total": total,
                }
            )

    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_sums = map_batches(
        labelled, sum_profiles_by_language, "lang string, axis bigint, total double"
    )
    return _load_first_block(
        materialize(
            partial_sums.groupBy("lang", "axis").agg(F.sum("total").alias("total"))
        ),
        encoder,
    )


def _load_first_block(totals: DataFrame, encoder: TextEncoder) -> LanguageModel:
    max_languages = max(_COMPONENTS_AT_ONCE // encoder.dimensions, 1)
    remaining = None
    lang_rows = (
        totals.filter(F.col("axis") == 0)
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_rows) > max_languages:
        totals, remaining = totals.filter(
            F.col("lang") < lang_rows[-1].lang
        ), totals.filter(F.col("lang") >= lang_rows[-1].lang)
    table = totals.toArrow().sort_by([("lang", "ascending"), ("axis", "ascending")])
    prototypes = _l2_normalize(
        table["total"].to_numpy().reshape(-1, encoder.dimensions)
    )
    return LanguageModel(
        encoder, tuple(table["lang"].unique().to_pylist()), prototypes, remaining
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity from 0 to 1), replacing any columns with those names.

    Each row is classified independently on its full text, without truncation. Text that is null or has
    no letters gets ``und`` and 0, as does every text if the model has no languages. Ties go to the
    language that sorts first. Other columns pass through, and empty input produces empty output. A model
    with thousands of languages requires one pass over the texts per broadcast block of prototypes.
    """

    def predict_column(broadcast: Broadcast) -> Column:
        return apply_text_udf(
            spark,
            lambda texts: broadcast.value.predict(texts),
            "lang_pred string, score double",
        )

    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(replace(model, later=None))
    predictions = docs.select(row_struct(), predict_column(model_bc).alias("verdict"))
    while model.later is not None:
        predictions = stage(predictions)
        model = _load_first_block(model.later, model.encoder)
        model_bc.destroy()
        model_bc = spark.sparkContext.broadcast(replace(model, later=None))
        best = F.when(
            F.col("rival.score") > F.col("verdict.score"), F.col("rival")
        ).otherwise(F.col("verdict"))
        rescored = predictions.select("*", "row.text").withColumn(
            "rival", predict_column(model_bc)
        )
        predictions = rescored.select("row", best.alias("verdict"))
    row = (
        F.col("row")
        .withField("lang_pred", F.col("verdict.lang_pred"))
        .withField("score", F.col("verdict.score"))
    )
    return predictions.select(row.alias("row")).select("row.*")


def _unique_rows(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of code points and the inverse index mapping each input row to one of them."""
    inverse = ngrams[:, 0].astype(np.int64)
    for code_points in ngrams.T[1:] if ngrams.shape[1] > 1 else ngrams.T:
        inverse = (
            pa.array(inverse << _CODE_POINT_BITS | code_points)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    unique_idx = np.empty(inverse.max() + 1, np.int64)
    unique_idx[inverse] = np.arange(len(inverse))
    return ngrams[unique_idx], inverse


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
