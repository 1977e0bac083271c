"""Tests for batch job outputs and for job behavior on rerun or interruption."""

from datetime import timedelta
from pathlib import Path

import pytest

from ratioquant import FenceRule
from ratioquant.plans import late_replicates, validation
from ratioquant.plans.quantify import filter_merged
from ratioquant.plans.reviews import ReviewedHits
from ratioquant.queries import quantification, steps
from ratioquant.session import OUTPUT_DIR
from ratioquant.sources.sample_files import read_by_sample
from ratioquant.sources.store import Store
from tests.builders import (
    NAN,
    START_TIME,
    column,
    heavy,
    index_by_key,
    light,
    make_ratio_rows,
    settings,
    table,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def merged(spark):
    outlier = {
        "protein_entry": "Z",
        "ratio": 50.0,
        "protein_description": "of the outlier",
        "protein_accession": None,
    }
    peptides = [outlier, *make_ratio_rows({"B": [1, 2], "Z": [1, 1], "LONE": [1]})]
    pairs = make_ratio_rows({"A": [2, 2], "Z": [1]})
    return table(spark, "merged_peptides", peptides), table(
        spark, "merged_pairs", pairs
    )


def test_rerun_replaces_previous_reports(spark, tmp_path, merged):
    peptides_df, pairs_df = merged
    other_sample_df = table(
        spark, "merged_peptides", make_ratio_rows({"P": [1, 1]}, sample="withdrawn")
    )
    filter_merged(
        peptides_df.union(other_sample_df),
        pairs_df,
        str(tmp_path),
        file_format="parquet",
    )
    filter_merged(
        peptides_df,
        pairs_df,
        str(tmp_path),
        FenceRule(iqr_factor=10),
        file_format="parquet",
    )
    latest_df = read_by_sample(
        spark, f"{Store(spark, str(tmp_path)).latest()}/proteins_filtered", "parquet"
    )
    assert sorted(latest_df.select("sample", "protein_entry", "num_obs").collect()) == [
        ("S1", "A", 2),
        ("S1", "Z", 4),
    ]


@pytest.mark.parametrize(
    "query",
    [
        steps.write_observations,
        steps.write_proteins,
        quantification.merged_csv_round_trip,
    ],
)
def test_write_query_can_be_rerun_with_same_output_dir(
    spark, small_tables, tmp_path, query
):
    with settings(spark, {OUTPUT_DIR: tmp_path}):
        first_run, second_run = (query(spark, small_tables).toArrow() for _ in range(2))
    assert_same_rows(second_run, first_run)
    assert first_run.num_rows and Store(spark, str(tmp_path)).count() == 2


def test_late_arriving_hits_update_only_affected_samples(spark, tmp_path):
    after_cutoff = START_TIME + timedelta(hours=24, microseconds=1)
    at_cutoff = START_TIME + timedelta(hours=24)
    peptides = [
        *make_ratio_rows({"kept": [1, 1]}, sample="other", loaded_at=at_cutoff),
        *make_ratio_rows({"updated": [1, 1], "deleted": [-1, -1], "inserted": [1]}),
        *make_ratio_rows({"updated": [1], "deleted": [-1]}, loaded_at=after_cutoff),
    ]
    fragments = [
        heavy(protein_entry="inserted"),
        light(protein_entry="inserted", loaded_at=after_cutoff),
    ]
    hit_dfs = table(spark, "peptide_hits", peptides), table(
        spark, "fragment_hits", fragments
    )
    protein_table = late_replicates.ProteinTable(spark, str(tmp_path))
    protein_table.requantify(*(df.filter(~late_replicates.is_late()) for df in hit_dfs))
    before_df = protein_table.read()
    affected_samples = late_replicates.find_samples_with_late_hits(*hit_dfs)
    protein_table.requantify(*hit_dfs, samples=affected_samples)
    after_df = protein_table.read()

    changes_df = late_replicates.diff_protein_tables(
        before_df, after_df, affected_samples
    ).select("protein_entry", "action")
    assert dict(changes_df.collect()) == {
        "kept": "keep",
        "updated": "update",
        "deleted": "delete",
        "inserted": "insert",
    }
    assert set(
        column(
            spark.read.parquet(f"{Store(spark, str(tmp_path)).latest()}/proteins"),
            "sample",
        )
    ) == {"S1"}
    protein_table.requantify(*hit_dfs, samples=affected_samples)
    assert sorted(protein_table.read().collect()) == sorted(after_df.collect())


def test_review_merge_handles_out_of_order_and_duplicate_reviews(spark, tmp_path):
    def make_review(review_id, source_row, hour, verdict, new_ratio=None):
        reviewed_at = START_TIME + timedelta(hours=hour)
        return dict(
            review_id=review_id,
            source_row=source_row,
            reviewed_at=reviewed_at,
            verdict=verdict,
            new_ratio=new_ratio,
        )

    first_batch = [
        make_review(1, 1, 1, "reject"),
        make_review(2, 2, 5, "correct", 7.0),
        make_review(3, 9, 1, "correct", 9.0),
    ]
    second_batch = [
        make_review(4, 1, 2, "accept"),
        make_review(5, 2, 4, "reject"),
        make_review(6, 3, 1, "accept"),
        make_review(7, 3, 1, "reject"),
        make_review(8, 4, 1, "correct", NAN),
    ]
    hits = ReviewedHits(spark, str(tmp_path))
    hits.add_hits(table(spark, "peptide_hits", [{}] * 5))
    hits.merge(table(spark, "ratio_reviews", first_batch))
    assert column(hits.read(), "source_row") == [2, 3, 4, 5]
    for batch in (second_batch, first_batch + second_batch + first_batch):
        hits.merge(table(spark, "ratio_reviews", batch))
        actual = {
            source_row: (hit.ratio, hit.review_id)
            for source_row, hit in index_by_key(hits.read(), "source_row").items()
        }
        assert actual == {1: (1, 4), 2: (7, 2), 4: (1, 8), 5: (1, None)}
        assert column(hits.unmatched(), "review_id") == [3]

    hits.add_hits(table(spark, "peptide_hits", [{"source_row": 2}, {"source_row": 9}]))
    hits.merge(hits.unmatched())
    assert column(hits.read(), "ratio") == [1, 1, 1, 7, 9]
    assert hits.unmatched().isEmpty()


def test_validation_errors_are_written_and_counted(spark, tmp_path):
    unlisted_decoy = {"protein_entry": "X", "db_type": "Reverse"}
    hits_df = table(
        spark,
        "fragment_hits",
        [{}, {"intensity": 0.0}, {"sample": "new", "intensity": NAN}, unlisted_decoy],
    )
    table_names = ("peptide_hits", "sample_sheet", "injections", "protein_catalog")
    errors_df = validation.find_validation_errors(
        hits_df, *(table(spark, name, [{}, {}]) for name in table_names)
    )
    validation.write_problems(errors_df, str(tmp_path))
    counts_df = spark.read.parquet(
        f"{Store(spark, str(tmp_path)).latest()}/problem_counts"
    )
    assert dict(counts_df.collect()) == {
        "bad_intensity": 2,
        "unknown_sample": 1,
        "unknown_run": 1,
        "unknown_peptide": 1,
    }
