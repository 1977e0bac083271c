"""Tests that results are unchanged when Spark recomputes partitions after executor loss."""

import pytest
from pyspark.sql import functions as F

from ratioquant.queries import quantification
from tests.executors import collect_before_and_after_executor_loss


def test_executor_loss_reruns_shuffle_map_tasks(spark):
    timestamps_df = (
        spark.range(4)
        .select(F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")))
        .repartition(2)
    )
    assert sorted(timestamps_df.collect()) == sorted(timestamps_df.collect())
    before, after = collect_before_and_after_executor_loss(timestamps_df)
    assert not set(before) & set(after)


@pytest.mark.parametrize(
    "query", [quantification.fragment_ratios, quantification.combine_observations]
)
def test_pairs_and_row_numbers_are_unchanged_after_executor_loss(
    spark, small_tables, any_group_size, query
):
    before, after = collect_before_and_after_executor_loss(query(spark, small_tables))
    assert before and before == after


def test_reports_are_unchanged_after_executor_loss(spark, small_tables):
    before, after = collect_before_and_after_executor_loss(
        quantification.quantify_project(spark, small_tables)
    )
    assert before and before == after
