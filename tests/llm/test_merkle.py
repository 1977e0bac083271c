"""Tests for the Merkle manifest. All documents and their modifications are synthetic."""

import pytest
from pyspark.sql import functions as F

from ratioquant.llm.merkle import (
    TreeLayout,
    build_manifest,
    proof_digest_column,
    verify,
)
from ratioquant.sources.tables import create_local_df
from tests.comparison import explain_plan
from tests.executors import collect_before_and_after_executor_loss
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.plain import build_reference_manifest, sha256

EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (-7, None, "", 0, ""),
    (10, "", "-", None, "1:a"),
    (9, "", None, 1, "-"),
    (3, "é", "fr", 2, "déjà 😀"),
    (3, "é", "fr", 2, "déjà 😀"),
    (3, "é", "fr", 2, "same id, other text"),
    (4, "￿", "en", 5, generate_text(200_000, "long")),
    (5, "😀", "en", 5, "after all of the basic plane, by its bytes"),
    (6, "Z", "en", 5, "before lower case"),
]


def create_corpus_df(spark, rows):
    return create_local_df(
        spark,
        rows,
        "doc_id bigint, source string, lang string, n_chars bigint, text string",
    )


def make_source_rows(*sizes):
    return [
        (7 * row, f"s{n}", "en", row, f"text {row}")
        for n, size in enumerate(sizes)
        for row in range(size)
    ]


def collect_manifest(manifest):
    rows = manifest.proofs().orderBy("source", "rank").collect()
    return [
        (row.doc_id, row.leaf, row.subroot, row.root, list(map(tuple, row.proof)))
        for row in rows
    ]


def test_manifest_matches_reference_for_sizes_near_powers_of_fan_out(spark):
    rows = make_source_rows(1, 2, 15, 16, 17, 256, 257, 4096, 4097, *[1] * 8)
    assert collect_manifest(
        build_manifest(create_corpus_df(spark, rows[::-1]))
    ) == build_reference_manifest(rows)


def test_edge_case_rows_with_deep_tree_and_conflicting_columns(spark, nothing_fits):
    rows = EDGE_CASE_ROWS + make_source_rows(9, 10, 28, 1)
    docs = with_conflicting_columns(create_corpus_df(spark, rows)).withColumns(
        dict.fromkeys(["tree", "rank", "hash"], F.lit(1))
    )
    manifest = build_manifest(docs, TreeLayout(fan_out=3, block_levels=1))
    expected = build_reference_manifest(rows, fan_out=3)
    assert collect_manifest(manifest) == expected and manifest.root() == expected[0][3]
    assert manifest.sources.orderBy("source").first() == (None, 2, expected[0][2])


def test_single_leaf_is_root_and_empty_corpus_has_no_root(spark):
    manifest = build_manifest(create_corpus_df(spark, EDGE_CASE_ROWS[:1]))
    (row,) = (
        verify(manifest.proofs(), F.col("leaf"))
        .withColumn("digest", proof_digest_column())
        .collect()
    )
    assert row.leaf == row.subroot == row.root == row.folded_root and (
        row.proof,
        row.digest,
    ) == ([], sha256())
    empty_manifest = build_manifest(create_corpus_df(spark, []))
    assert (
        empty_manifest.root() is None
        and empty_manifest.proofs().isEmpty()
        and empty_manifest.sources.isEmpty()
    )


def test_only_unchanged_rows_pass_verification(spark):
    layout, doc_id = TreeLayout(), F.col("doc_id")
    received_leaf = layout.leaf(
        text=F.when(doc_id == 7, F.upper("text")).when(doc_id != 14, F.col("text")),
        lang=F.when(doc_id == 21, "de").otherwise(F.col("lang")),
    )
    manifest = build_manifest(
        create_corpus_df(spark, make_source_rows(40, 1)),
        layout,
        received=F.when(doc_id != 28, received_leaf),
    )
    rows = (
        verify(manifest.proofs(), F.col("received"))
        .withColumn("digest", proof_digest_column())
        .collect()
    )
    assert sorted(row.doc_id for row in rows if not row.verified) == [7, 14, 21, 28]
    for row in rows:
        assert row.digest == sha256(
            *(sibling for step in row.proof for sibling in step.left + step.right)
        )


def test_proofs_survive_executor_loss_and_are_not_shuffled(spark):
    proofs = build_manifest(create_corpus_df(spark, make_source_rows(300, 5))).proofs()
    before, after = collect_before_and_after_executor_loss(proofs)
    assert len(before) == 305 and before == after
    last_stage = explain_plan(proofs.select("*")).partition("Exchange")[0]
    assert last_stage.count("Generate") == 3 and "Join" not in last_stage


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        TreeLayout(fan_out=1)
