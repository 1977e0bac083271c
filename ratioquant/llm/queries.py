"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

Each query takes ``(spark, folder)``. Where the result can be expressed in SQL, a DuckDB reference
query is defined next to it, and the tests compare the two.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.llm import (
    chat,
    decontamination,
    jaccard,
    language,
    lines,
    minhash,
    mixing,
    neighbours,
    quality,
    sharding,
    tokens,
)
from ratioquant.llm.boosting import Forest
from ratioquant.sources.tables import read_table, read_tables

TRAINING_HASH_RING = sharding.HashRing(shards=24)
TRAINING_MIX = mixing.MixConfig(volume=1.5, max_epochs=2)
WEIGHT_CYCLE = (3, 1, 2)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
RECORD_HEADER_BYTES = 8
STRICT_DUPLICATE_SIMILARITY = jaccard.SimilarityConfig(shingle_words=4, percent=85)
NEAR_DUPLICATE_SIMILARITY = jaccard.SimilarityConfig(shingle_words=4, percent=80)
QUERY_SAMPLE_INTERVAL = 100


def _in_fold(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of them; the other 20% are ``held_out``."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _in_fold(5, 0).alias("held_out")
    )
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as training text with assistant reply spans, dropping prefixes of longer conversations."""
    return chat.format_chats(read_table(spark, folder, "conversations"))


FORMATTED_CHATS_SQL = """
WITH turns AS (
    SELECT *, '<|im_start|>' || coalesce(role, 'unknown') || chr(10) AS header,
        coalesce(text, '') || '<|im_end|>' || chr(10) AS body,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, sha256(text)) AS position
    FROM (SELECT DISTINCT conv_id, turn, role, text FROM conversations)
), placed AS (
    SELECT *, (sum(length(header || body)) OVER (PARTITION BY conv_id ORDER BY position))::BIGINT AS stop FROM turns
), whole AS (
    SELECT conv_id, count(*) AS n_turns, list(to_json([role, text])::VARCHAR ORDER BY position) AS content,
        string_agg(header || body, '' ORDER BY position) AS text,
        list({'start': stop - length(body), 'end': stop} ORDER BY position) FILTER (role = 'assistant') AS spans
    FROM placed GROUP BY conv_id
)
SELECT conv_id, 0 AS part, 1 AS n_parts, n_turns, count(*) OVER (PARTITION BY content) AS n_copies, text,
    coalesce(spans, []) AS spans
FROM whole
WHERE NOT EXISTS (
    FROM whole longer WHERE longer.n_turns > whole.n_turns AND longer.content[:whole.n_turns] = whole.content)
QUALIFY conv_id = min(conv_id) OVER (PARTITION BY content)
"""


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot (balanced by row count), size and checksum. Null text counts as 0 bytes."""
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (_text_bytes() + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(records, TRAINING_HASH_RING).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by ``QUERY_SAMPLE_INTERVAL``."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), count=10
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its smallest ``doc_id``."""
    return jaccard.jaccard_join(
        read_table(spark, folder, "documents"), STRICT_DUPLICATE_SIMILARITY
    ).components()


def _components_sql(similarity: jaccard.SimilarityConfig) -> str:
    """Build SQL for each document's ``shingles`` and ``component_id``, comparing all pairs that share a shingle."""
    end_offset = similarity.shingle_words - 1
    return rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_sort(list_distinct([array_to_string(words[i:i + {end_offset}], ' ')
        FOR i IN generate_series(1, greatest(len(words) - {end_offset}, sign(len(words))))])) AS shingles
    FROM worded
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= {similarity.percent} * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""


NEAR_DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS representative
FROM ({_components_sql(STRICT_DUPLICATE_SIMILARITY)})
"""


def kept_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's MinHash near-duplicate cluster and whether deduplication keeps the document."""
    return minhash.find_near_duplicates(
        read_table(spark, folder, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


KEPT_NEAR_COPIES_SQL = f"""
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM ({_components_sql(NEAR_DUPLICATE_SIMILARITY)})
"""


def plan_training_mix(docs: DataFrame) -> mixing.Mix:
    """Plan the production mix, assigning ``WEIGHT_CYCLE`` weights to sources in sorted order with nulls last."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE), TRAINING_MIX
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the production mix samples from each document, along with its source's target."""
    return plan_training_mix(read_table(spark, folder, "documents")).usage()


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and report the removed lines for each document."""
    return lines.dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def train_production_quality_model(docs: DataFrame, labels: DataFrame) -> Forest:
    """Train the production quality classifier, holding out the labels of 25% of the documents."""
    return quality.train_quality_model(docs, labels.filter(~_in_fold(4, 2)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the acceptance threshold."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    return quality.score_quality(
        docs, train_production_quality_model(docs, labels)
    ).select(
        "doc_id",
        _in_fold(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= quality.ACCEPTED_SCORE).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and their positions, and short-item matches."""
    docs, benchmark = read_tables(spark, folder, "documents", "benchmark")
    return decontamination.find_leaks(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_distinct("leaks.item_id").alias("item_ids"),
        "leaks",
        F.col("short_matches.item_id").alias("short_item_ids"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    The tokenizer is loaded from ``tokenizer_folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = tokens.Tokenizer.from_file(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return tokens.count_tokens(
        read_table(spark, folder, "documents"), tokenizer
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
