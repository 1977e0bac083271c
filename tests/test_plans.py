"""Tests for the physical plan properties that matter at scale."""

import re

import pytest

from ratioquant.operators.pairing import compatible_pairs
from ratioquant.plans.ingest import ExportFolder
from ratioquant.queries import diagnostics, identifications, instruments, steps, studies
from ratioquant.queries.inputs import EXPORT_NAMING
from ratioquant.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from ratioquant.sources.tables import read_table
from tests.builders import settings
from tests.comparison import explain_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 5000,
        },
    ):
        yield


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_requantify_shuffles_once_and_prunes_columns(spark, small_tables):
    plan = explain_plan(steps.requantify(spark, small_tables))
    assert count_shuffles(plan) == 1
    assert (
        "ReadSchema: struct<sample:string,protein_entry:string,pair_ratio:double>"
        in plan
    )


def test_pairing_uses_inner_join_with_predicate_pushdown(spark, small_tables):
    plan = explain_plan(
        compatible_pairs(read_table(spark, small_tables, "fragment_hits"))
    )
    assert count_shuffles(plan) == 2
    assert "Outer" not in plan
    for pushed_filter in (
        "EqualTo(loss_type,None)",
        "LessThan(product_ppm,20.0)",
        "GreaterThan(precursor_ppm,-10.0)",
    ):
        assert plan.count(pushed_filter) == 2


def test_skewed_groups_are_scored_with_broadcast_join(spark, medium_tables):
    with settings(spark, {MAX_GROUP_ROWS: 500}):
        plan = explain_plan(steps.keep_passing(spark, medium_tables))
    assert count_shuffles(plan) == 1
    assert "BroadcastHashJoin" in plan
    assert "EqualNullSafe(sample,REFSTD)" in plan


def test_small_files_are_parsed_without_exchange(spark, small_tables):
    with settings(spark, {MAX_BROADCAST_ROWS: 1}):
        plan = explain_plan(
            ExportFolder(
                read_table(spark, small_tables, "export_files").coalesce(1),
                EXPORT_NAMING,
            ).parse()
        )
    assert "file_bytes" in plan and "Exchange" not in plan


def test_valid_and_bad_records_are_read_with_partition_pruning(spark, small_tables):
    export_folder = ExportFolder(
        read_table(spark, small_tables, "export_files"), EXPORT_NAMING
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*isnotnull\(reason",
        explain_plan(export_folder.problems()["bad_records"]),
    )
    assert all(
        re.search(r"PartitionFilters: \[[^]]*isnull\(reason", explain_plan(hits_df))
        for hits_df in export_folder.hits()
    )


def test_listing_exports_does_not_read_file_content(spark, small_tables):
    assert "file_bytes" not in explain_plan(
        steps.assign_replicates(spark, small_tables)
    )


@pytest.mark.parametrize(
    "query",
    [
        diagnostics.pairing_yield,
        diagnostics.ppm_limit_sweep,
        diagnostics.coeluting_precursors,
    ],
)
def test_pair_counts_are_computed_without_join(spark, small_tables, query):
    assert "Join" not in explain_plan(query(spark, small_tables))


@pytest.mark.parametrize(
    "query",
    [
        diagnostics.summed_intensity_ratios,
        diagnostics.review_sample,
        studies.top_changed_proteins,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", explain_plan(query(spark, small_tables))
    )


@pytest.mark.parametrize(
    "query",
    [
        steps.observation_id,
        steps.annotate_proteins,
        studies.normalized_protein_ratios,
        identifications.sequence_coverage,
        instruments.mass_error_since_calibration,
        instruments.standard_control_chart,
    ],
)
def test_plans_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, small_tables, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python",
        explain_plan(query(spark, small_tables)),
    )
