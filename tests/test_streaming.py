"""Test that streaming jobs match their batch equivalents across micro-batches, restarts and failures."""

import re
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratioquant.queries import streams
from ratioquant.queries.inputs import EXPORT_NAMING
from ratioquant.schema import FRAGMENT, EXPORT_KINDS, PEPTIDE
from ratioquant.session import MAX_BROADCAST_ROWS
from ratioquant.sources.store import Store
from ratioquant.sources.tables import create_local_df, read_table, stream_table
from ratioquant.streaming import commits
from ratioquant.streaming.arrivals import ExportIngest, SampleReadinessTracker
from ratioquant.streaming.fragments import FragmentCleaningJob, FragmentPairingJob
from ratioquant.streaming.history import BucketedHistoryTable
from ratioquant.streaming.instruments import MassErrorMonitor
from ratioquant.streaming.proteins import ProteinMoments, RequantificationJob
from tests.builders import (
    START_TIME,
    column,
    make_export_name,
    make_export_csv,
    make_file_rows,
    make_ratio_rows,
    settings,
    table,
)
from tests.comparison import assert_same_rows, explain_plan, run_sql


class StreamHarness:
    """Feed tables incrementally to a streaming job's input directory and check the job's output."""

    def __init__(self, spark, base_dir: Path, tables: str) -> None:
        self.spark = spark
        self.inbox = base_dir / "in"
        self.output = str(base_dir / "out")
        self.tables = tables

    def deliver(self, table_name: str, arrow_table) -> None:
        table_dir = self.inbox / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    def stream(self, table_name: str):
        return stream_table(self.spark, str(self.inbox), table_name, batch_bytes=1)

    def play(self, start_query, *table_names: str) -> None:
        """Split each table into three random chunks; run the job on the first, then restart it with the other two."""
        for chunk_ids in ([0], [1, 2]):
            for table_name in table_names:
                arrow_table = pq.read_table(f"{self.tables}/{table_name}.parquet")
                chunk_row_indices = np.array_split(
                    np.random.default_rng(3).permutation(arrow_table.num_rows), 3
                )
                for chunk_id in chunk_ids:
                    self.deliver(
                        table_name, arrow_table.take(chunk_row_indices[chunk_id])
                    )
            start_query(*map(self.stream, table_names)).awaitTermination()
            if chunk_ids == [0]:
                self.forget_first_batch()
        assert Store(self.spark, self.output).count() == 3

    def forget_first_batch(self) -> None:
        """Simulate a crash after the first batch is stored but before Spark commits it to the checkpoint."""
        for file_name in ("0", ".0.crc"):
            Path(self.output, "_progress", "commits", file_name).unlink(missing_ok=True)

    def expect(self, actual_df, expected_sql: str) -> None:
        assert_same_rows(actual_df, run_sql(expected_sql, self.tables))


@pytest.fixture
def feed(spark, tmp_path, small_tables) -> StreamHarness:
    return StreamHarness(spark, tmp_path, small_tables)


def test_ingests_each_file_exactly_once(spark, feed):
    job = ExportIngest(spark, feed.output, EXPORT_NAMING)
    feed.play(job.start, "export_files")
    ledger_df = job.table("ledger")
    feed.expect(ledger_df, streams.STREAM_EXPORT_INGEST_SQL)
    assert job.table(PEPTIDE).count() + job.table(FRAGMENT).count() == sum(
        column(ledger_df, "loaded_records")
    )
    assert job.table("quarantine").count() == sum(column(ledger_df, "bad_records"))


def test_watch_ingests_in_batches_and_records_empty_files_once(spark, feed):
    job = ExportIngest(spark, feed.output, EXPORT_NAMING)
    file_contents = [
        make_export_csv(PEPTIDE, [{}]),
        "",
        make_export_csv(PEPTIDE, []),
        "",
    ]
    feed.inbox.mkdir()
    for injections in ([0, 1, 2], [3]):
        for injection in injections:
            (feed.inbox / make_export_name("S 1", injection, PEPTIDE)).write_text(
                file_contents[injection]
            )
        job.watch(str(feed.inbox), files_per_batch=2).awaitTermination()
    ledger_rows = (
        job.table("ledger")
        .orderBy("file_path")
        .select("status", "loaded_records")
        .collect()
    )
    assert (
        ledger_rows == [("ok", 1), ("empty", 0), ("ok", 0), ("empty", 0)]
        and Store(spark, feed.output).count() == 3
    )


def test_history_lookup_scans_few_files_as_history_grows(spark, tmp_path):
    history = BucketedHistoryTable(
        Store(spark, str(tmp_path)), "rows", ["sample"], buckets=4, fan_in=2, tiers=2
    )
    lookup_df = create_local_df(spark, [("A", 0)], "sample string, batch int")
    for batch_id in range(9):
        with history.store.commit() as version_dir:
            history.add(
                version_dir,
                create_local_df(
                    spark, [(sample, batch_id) for sample in "ABCDEF"], lookup_df.schema
                ),
            )
        if batch_id >= 5:
            related_df = history.related(lookup_df)
            assert column(related_df, "batch") == list(range(batch_id + 1))
            assert len({Path(file).parents[1] for file in related_df.inputFiles()}) <= 3
    assert re.search(r"PartitionFilters: \[.*bucket#\d+ = \d", explain_plan(related_df))


def test_every_hit_is_either_clean_or_rejected(spark, feed):
    job = FragmentCleaningJob(spark, feed.output)
    feed.play(job.start, "fragment_hits")
    feed.expect(job.clean(), streams.STREAM_CLEAN_FRAGMENTS_SQL)
    all_hits_df = (
        job.clean().select("source_row").union(job.rejected().select("source_row"))
    )
    feed.expect(all_hits_df, "SELECT source_row FROM fragment_hits")


def test_pairs_hits_across_batches(spark, feed):
    job = FragmentPairingJob(spark, feed.output)
    feed.play(job.start, "fragment_hits")
    feed.expect(job.pairs(), streams.STREAM_PAIR_FRAGMENTS_SQL)


def test_moments_accumulate_across_batches(spark, feed):
    job = ProteinMoments(spark, feed.output)
    feed.play(job.start, "peptide_hits")
    feed.expect(job.read(), streams.STREAM_PROTEIN_MOMENTS_SQL)
    assert "RocksDB" in Path(feed.output, "_progress", "offsets", "0").read_text()


def test_late_hits_update_their_windows(spark, feed):
    job = MassErrorMonitor(spark, feed.output)
    feed.play(
        lambda hits_df: job.start(
            hits_df, read_table(spark, feed.tables, "injections")
        ),
        "peptide_hits",
    )
    feed.expect(job.read(), streams.STREAM_MASS_ERROR_WINDOWS_SQL)


def test_large_injection_log_yields_exact_windows_without_explode_or_broadcast(
    spark, feed
):
    ppm_by_hour = {0: 3.0, 1: None, 2: -12.0, 3: 4.0, 4: 6.0}
    hits = [
        {"acquired_at": START_TIME + timedelta(hours=hour), "precursor_ppm": ppm}
        for hour, ppm in ppm_by_hour.items()
    ]
    unmatched_hit = {"replicate": 9, "db_type": "Reverse"}
    feed.deliver(
        "peptide_hits",
        table(spark, "peptide_hits", [*hits * 3, unmatched_hit]).toArrow(),
    )
    job = MassErrorMonitor(spark, feed.output, length="3 hours", step="2 hours")
    with settings(
        spark,
        {MAX_BROADCAST_ROWS: 1, "spark.sql.execution.arrow.maxRecordsPerBatch": 7},
    ):
        query = job.start(
            feed.stream("peptide_hits"),
            table(spark, "injections", [{}, {}, {"replicate": 2}]),
        )
        query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "Join" in plan and "Broadcast" not in plan and "Generate" not in plan
    window_stats = {
        (row[0], (row[1].timestamp() - START_TIME.timestamp()) / 3600): row[2:]
        for row in job.read().collect()
    }
    assert window_stats == {
        ("MS1", -2): (3, 0, 0, 3.0, 3.0),
        ("MS1", 0): pytest.approx((9, 0, 3, -4.5, (153 / 2) ** 0.5)),
        ("MS1", 2): pytest.approx((9, 0, 3, -2 / 3, (196 / 3) ** 0.5)),
        ("MS1", 4): (3, 0, 0, 6.0, 6.0),
        (None, -2): (1, 1, 0, None, None),
        (None, 0): (1, 1, 0, None, None),
    }


def test_requantifies_proteins_from_all_received_ratios(spark, feed):
    job = RequantificationJob(spark, feed.output)
    feed.play(job.start, "merged_peptides", "merged_pairs")
    feed.expect(job.read(), streams.STREAM_REQUANTIFY_SQL)


def test_deletes_protein_when_its_ratios_no_longer_pass_filtering(spark, feed):
    job = RequantificationJob(spark, feed.output)
    feed.deliver("merged_pairs", table(spark, "merged_pairs").toArrow())
    for ratios_by_protein, expected in (
        ({"A": [-1, -1], "B": [1, 1], "C": [1]}, ["A", "B"]),
        ({"A": [-1], "C": [1]}, ["B", "C"]),
    ):
        feed.deliver(
            "merged_peptides",
            table(
                spark, "merged_peptides", make_ratio_rows(ratios_by_protein)
            ).toArrow(),
        )
        job.start(
            feed.stream("merged_peptides"), feed.stream("merged_pairs")
        ).awaitTermination()
        assert column(job.read(), "protein_entry") == expected


def test_emits_sample_ready_event_once(spark, feed):
    job = SampleReadinessTracker(spark, feed.output, EXPORT_NAMING)
    for injections, expected_events in (((5, 6), 0), ((7,), 1), ((1,), 1)):
        file_rows = [
            {
                **make_file_rows({make_export_name("S1", injection, kind): ""})[0],
                "modified_at": START_TIME + timedelta(hours=injection),
            }
            for injection in injections
            for kind in EXPORT_KINDS
        ]
        feed.deliver("export_files", table(spark, "export_files", file_rows).toArrow())
        job.start(feed.stream("export_files")).awaitTermination()
        assert job.announcements().count() == expected_events
    sample = job.samples().first()
    assert (sample.peptide_files, sample.ready, sample.ready_at - sample.first_at) == (
        4,
        True,
        timedelta(hours=5),
    )


def test_batch_retried_after_partial_failure_is_committed_once(spark, feed):
    store, attempts = Store(spark, feed.output), []

    def flaky_write(batch_df, version_dir):
        batch_df.write.parquet(f"{version_dir}/hits")
        attempts.append(version_dir)
        if len(attempts) == 1:
            raise ConnectionError

    feed.deliver("peptide_hits", table(spark, "peptide_hits", [{}, {}]).toArrow())
    with pytest.raises(StreamingQueryException):
        commits.start(
            feed.stream("peptide_hits"), store, flaky_write
        ).awaitTermination()
    commits.start(feed.stream("peptide_hits"), store, flaky_write).awaitTermination()
    assert column(store.appended("hits"), "source_row") == [1, 2]
