"""Tests for the LLM queries and the corpus pipeline, run against the test tables."""

import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from ratioquant.llm import queries
from ratioquant.session import stage
from ratioquant.sources.tables import create_local_df, read_table
from tests.comparison import assert_same_rows, run_sql
from tests.executors import collect_before_and_after_executor_loss
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def join_documents(result_df, data_dir):
    docs = table(data_dir, "documents")
    joined = result_df.toPandas().merge(
        docs[["doc_id", "text", "lang"]], validate="one_to_one"
    )
    assert len(joined) == len(docs)
    return joined


def hash_buckets(docs, num_buckets):
    return docs.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_buckets
    )


def test_near_duplicate_groups_match_reference_sql(spark, medium_tables):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, medium_tables)
    assert_same_rows(queries.near_duplicate_groups(spark, medium_tables), expected)


def test_kept_near_copies_match_reference_sql(spark, medium_tables):
    expected = run_sql(queries.KEPT_NEAR_COPIES_SQL, medium_tables)
    assert_same_rows(queries.kept_near_copies(spark, medium_tables), expected)


def test_formatted_chats_match_reference_sql(spark, medium_tables):
    assert_same_rows(
        queries.formatted_chats(spark, medium_tables),
        run_sql(queries.FORMATTED_CHATS_SQL, medium_tables),
    )


def test_language_classifier_accuracy_on_held_out_documents(spark, medium_tables):
    result = join_documents(
        queries.document_languages(spark, medium_tables), medium_tables
    )
    assert (
        result.held_out.equals(hash_buckets(result, 5) == 0)
        and result.score.between(0, 1).all()
    )
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98


def test_quality_classifier_recall_on_held_out_documents(spark, medium_tables):
    result = join_documents(
        queries.document_quality(spark, medium_tables), medium_tables
    )
    assert (
        result.held_out.equals(hash_buckets(result, 4) == 2)
        and (result.predicted == (result.score >= 0.7)).all()
    )
    labelled = result[result.held_out].merge(table(medium_tables, "labels"))
    assert (labelled.predicted == labelled.quality).groupby(
        labelled.quality
    ).mean().min() >= 0.85


def test_token_counts_match_sentencepiece(spark, medium_tables):
    result = join_documents(queries.token_counts(spark, medium_tables), medium_tables)
    tokenizer = sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    assert result.n_tokens.tolist() == list(
        map(len, tokenizer.encode(result.text.tolist()))
    )
    assert result.n_bytes.equals(
        result.text.str.encode("utf-8").str.len()
    ) and result.over_limit.equals(result.n_tokens > 4096)


def test_shards_are_balanced_and_report_record_size_and_checksum(spark, small_tables):
    result = join_documents(queries.document_shards(spark, small_tables), small_tables)
    encoded = result.text.str.encode("utf-8")
    assert result["size"].equals(encoded.str.len() + 8) and result.text_crc32.equals(
        encoded.map(zlib.crc32)
    )
    assert (
        set(result.shard) == set(range(24)) and np.ptp(result.shard.value_counts()) <= 1
    )


def test_nearest_embeddings_have_high_recall_against_exact_search(spark, medium_tables):
    embeddings = table(medium_tables, "embeddings").sort_values("vec_id")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(np.float64)
    expected = {
        (query_id, neighbour_id)
        for query_id, query_vector in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - query_vector, axis=1))[1:11]
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, medium_tables).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.formatted_chats,
        queries.document_shards,
        queries.nearest_embeddings,
        queries.deduplicated_lines,
    ],
)
def test_shuffled_results_are_unchanged_after_executor_loss(spark, small_tables, query):
    before, after = collect_before_and_after_executor_loss(query(spark, small_tables))
    assert before and before == after


@pytest.fixture(scope="module")
def stages(spark, small_tables):
    """Return each stage's output for the test documents plus synthetic and edge-case rows."""
    docs = (
        table(small_tables, "documents")
        .merge(table(small_tables, "labels"))
        .drop_duplicates("text", keep=False)
    )
    quality_texts = docs[(docs.quality == 1) & (docs.n_chars > 2000)].text.tolist()
    new_texts = [" ".join(reversed(text.split(" "))) for text in quality_texts]
    benchmark_text = table(small_tables, "benchmark").text[0]
    extra_rows = [
        (1000, new_texts[0]),
        (1001, new_texts[0]),
        (1002, f"{new_texts[0]} The end."),
        (1003, f"{new_texts[1]} {benchmark_text}"),
    ]
    extra_rows += [
        (1004, new_texts[2]),
        (1004, new_texts[2]),
        (None, new_texts[3]),
        (1005, None),
        (1006, ""),
    ]
    df = read_table(spark, small_tables, "documents")
    df = with_conflicting_columns(
        df.unionByName(
            create_local_df(spark, extra_rows, "doc_id bigint, text string"), True
        )
    )
    outputs = {"input": df}
    for name, transform in corpus_pipeline.STAGES:
        outputs[name] = df = stage(transform(spark, df, small_tables))
    return outputs


def test_filter_stages_drop_targeted_rows_and_keep_clean_documents(stages):
    def collect_synthetic_ids(stage_name):
        return sorted(
            row.doc_id
            for row in stages[stage_name]
            .where("doc_id BETWEEN 1000 AND 1004")
            .collect()
        )

    assert collect_synthetic_ids("quality") == [1000, 1001, 1002, 1003, 1004, 1004]
    assert collect_synthetic_ids("near_duplicates") == [1000, 1003, 1004]
    assert collect_synthetic_ids("decontamination") == [1000, 1004]
    assert (
        stages["input"].count()
        > stages["quality"].count()
        > stages["decontamination"].count()
        > 140
    )


def test_quality_stage_filters_labelled_and_unlabelled_documents_identically(
    spark, small_tables
):
    labelled_df = read_table(spark, small_tables, "documents")
    unlabelled_df = labelled_df.withColumn("doc_id", labelled_df.doc_id + 1_000_000)
    results = [
        corpus_pipeline.filter_quality(spark, df, small_tables).select("text").collect()
        for df in (labelled_df, unlabelled_df)
    ]
    assert sorted(results[0]) == sorted(results[1]) and len(results[1]) > 140


def test_mixing_upsamples_by_half_and_sharding_preserves_all_rows(stages):
    before, mixed, sharded = (
        stages[name].collect() for name in ("decontamination", "mixing", "sharding")
    )
    word_counts = [
        sum(len((row.text or "").split()) for row in rows if row.doc_id is not None)
        for rows in (before, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=11)
    assert sorted(row[:2] for row in sharded) == sorted(row[:2] for row in mixed)
    assert len({(row.shard, row.slot) for row in sharded}) == len(
        sharded
    ) and conflicting_columns_preserved(sharded)
    assert stages["mixing"].dtypes == stages["input"].dtypes


def test_repeats_are_rarely_adjacent_and_texts_are_substrings_of_originals(stages):
    original_texts = {
        row.doc_id: row.text for row in stages["decontamination"].collect()
    }
    ordered_rows = stages["sharding"].orderBy("shard", "slot").collect()
    assert all(row.text in original_texts[row.doc_id] for row in ordered_rows)
    num_repeats = len(ordered_rows) - len({row.doc_id for row in ordered_rows})
    assert (
        sum(
            prev.doc_id == curr.doc_id
            for prev, curr in itertools.pairwise(ordered_rows)
        )
        < num_repeats / 10
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", None),
        ("near_duplicates", {1, 2, 3}),
        ("decontamination", {1, 2, 3, 4}),
        ("mixing", {3, 4}),
        ("sharding", {1, 2, 3, 4}),
    ],
)
def test_each_stage_handles_null_empty_and_very_long_texts(
    spark, small_tables, name, kept
):
    long_text = generate_text(150_000, "long")
    docs_df = create_docs_df(
        spark, [(1, None), (2, ""), (3, long_text), (4, long_text)]
    ).withColumn("source", F.lit("web"))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_tables).collect()
    ids = {row.doc_id for row in result}
    assert ids == kept if kept else ids in (set(), {3, 4})
    assert all(row.text in long_text for row in result if row.doc_id > 2)


def test_pipeline_handles_empty_corpus(spark, small_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_tables, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, small_tables, tmp_path, monkeypatch, capsys
):
    calls = []

    def halve(spark, docs_df, data_dir):
        calls.append("halve")
        return docs_df.where("doc_id % 2 = 0")

    def fail_once(spark, docs_df, data_dir):
        calls.append("fail_once")
        return docs_df.where(
            f"assert_true(doc_id < 100 OR {calls.count('fail_once')} > 1) IS NULL"
        )

    stages = [("half", halve), ("fragile", fail_once), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.main([small_tables, str(tmp_path)])
    corpus_pipeline.main([small_tables, str(tmp_path)])

    output = pd.read_parquet(capsys.readouterr().out.strip())
    ids = table(small_tables, "documents").doc_id
    assert calls == ["halve", "fail_once", "fail_once"]
    assert (
        sorted(output.doc_id) == sorted(ids[ids % 2 == 0])
        and output.shard.nunique() == 24
    )
