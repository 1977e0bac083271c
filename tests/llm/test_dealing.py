import numpy as np
import pytest
from pyspark.sql import functions as F

from ratioquant.llm import dealing
from ratioquant.llm.dealing import Entries, shuffle_entries, pack_entries, unpacked
from tests.comparison import explain_plan
from tests.executors import collect_before_and_after_executor_loss


def to_sorted_entries(batches):
    return sorted(
        entry
        for batch in batches
        for entry in zip(*(column.tolist() for column in batch))
    )


def make_random_entries(doc_ids, blocks):
    rng = np.random.default_rng(blocks)
    codes = rng.integers(-(1 << 31), 1 << 31, len(doc_ids), np.int32)
    return Entries(rng.integers(0, blocks, len(doc_ids), np.int32), doc_ids, codes)


def distribute_entries(spark, count, blocks):
    def generate_entries(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield Entries(
                (ids * 7 % blocks).astype(np.int32), ids // 10, ids.astype(np.int32)
            )

    return shuffle_entries(spark.range(0, count, 1, 5), generate_entries, blocks)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_packing_round_trips_with_extreme_ids(width):
    entries = make_random_entries(
        np.tile([0, -(1 << 63), (1 << 63) - 1, -1, 5, 5], 50), blocks=300
    )
    assert to_sorted_entries(
        unpacked([pack_entries(entries, width)])
    ) == to_sorted_entries([entries])


def test_bytes_per_entry_stay_bounded_as_block_count_grows():
    doc_ids = 10**12 + np.arange(dealing._GATHERED_ENTRIES) // 300
    for blocks, max_bytes in [(8, 4.1), (64, 4.3), (4096, 5), (1 << 24, 7)]:
        packed = pack_entries(
            make_random_entries(doc_ids, blocks),
            dealing._shuffle_range_widths(blocks)[0],
        )
        assert (
            len(packed) <= dealing._FAN_OUT and packed.nbytes / len(doc_ids) < max_bytes
        )


@pytest.mark.parametrize(("fan_out", "shuffles"), [(50, 1), (8, 2), (4, 3)])
def test_shuffle_routes_every_entry_to_its_block(spark, monkeypatch, fan_out, shuffles):
    monkeypatch.setattr(dealing, "_FAN_OUT", fan_out)
    shuffled_df = distribute_entries(spark, 3000, blocks=50)
    assert explain_plan(shuffled_df).count("Exchange ") == shuffles
    shuffled_table = shuffled_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert len(shuffled_table.group_by(["block", "task"]).aggregate([])) == 50
    actual = to_sorted_entries(
        unpacked(shuffled_table.drop_columns("task").to_batches())
    )
    assert actual == sorted((n * 7 % 50, n // 10, n) for n in range(3000))


def test_multi_stage_shuffle_recovers_from_executor_loss(spark, monkeypatch):
    monkeypatch.setattr(dealing, "_FAN_OUT", 8)
    block_sizes_df = (
        distribute_entries(spark, 3000, blocks=50)
        .groupBy("block")
        .agg(F.sum(F.length("codes")))
    )
    before, after = collect_before_and_after_executor_loss(block_sizes_df)
    assert len(before) == 50 and before == after


def test_no_entries(spark):
    assert distribute_entries(spark, 0, blocks=5).count() == 0
