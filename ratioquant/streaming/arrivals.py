"""Incremental ingestion of export files and tracking of sample readiness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratioquant.config import ExportNaming
from ratioquant.operators.measures import running_count
from ratioquant.operators.ordered import add_running_global, top_n_per_group
from ratioquant.schema import EXPORT_KINDS
from ratioquant.session import materialize
from ratioquant.sources import exports
from ratioquant.sources.files import select_first_splits, read_listed_files
from ratioquant.sources.folders import Folder
from ratioquant.sources.store import KeyedTable, Store
from ratioquant.sources.tables import write_table
from ratioquant.streaming import commits


class ExportIngest:
    """Ingests each new file exactly once into the ``peptide``, ``fragment``, ``quarantine`` and ``ledger`` tables.

    Records include their file's ``injection``. Replicate numbers depend on files that may not have
    arrived yet, so they are assigned at read time; see ``exports.assign_replicate_numbers``.
    """

    def __init__(
        self, spark: SparkSession, output: str, naming: ExportNaming = ExportNaming()
    ) -> None:
        self._store = Store(spark, output)
        self._seen = KeyedTable(self._store, "seen", ["file_path"])
        self._naming = naming

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Ingest a streaming file table. Do not combine this with folder ingestion on the same output."""
        return commits.start(
            exports.parse_file_names(files_df, self._naming),
            self._store,
            self._load,
            trigger_interval,
        )

    def watch(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int = 1000,
    ) -> StreamingQuery:
        """Call ``load_new`` at every ``trigger_interval``, or once if no interval is given."""
        return commits.start_periodic_job(
            self._store.spark,
            lambda: self.load_new(input_dir, files_per_batch),
            trigger_interval,
        )

    def load_new(self, input_dir: str, files_per_batch: int = 1000) -> int:
        """Ingest the unprocessed files in a folder, oldest first, and return their count.

        New files are found by anti-joining the folder listing, including empty files, with the stored
        file names, so the driver holds no file list. Each batch commits its file names and records
        atomically. Names that start with a dot or underscore are skipped: upload a file under such
        a name, then rename it once it is complete.
        """
        spark = self._store.spark
        source = Folder.at(spark, input_dir)
        pending_df = source.listing(spark).filter(~F.col("file_path").rlike("^[._]"))
        if self._store.count():
            pending_df = materialize(
                pending_df.join(self._seen.read(), "file_path", "anti")
            )
        if not (file_count := pending_df.count()):
            return 0
        numbered_df = add_running_global(
            pending_df, ["modified_at", "file_path"], place=running_count()
        )
        for offset in range(0, file_count, files_per_batch):
            batch_df = materialize(
                numbered_df.filter(
                    F.col("place").between(offset + 1, offset + files_per_batch)
                ).drop("place")
            )
            with self._store.commit() as folder:
                self._load(
                    exports.parse_file_names(
                        read_listed_files(source, batch_df), self._naming
                    ),
                    folder,
                )
                self._seen.merge(folder, batch_df.select("file_path"))
        return file_count

    def table(self, name: str) -> DataFrame:
        return self._store.appended(name)

    def _load(self, files_df: DataFrame, folder: str) -> None:
        status = F.when(F.col("kind").isNull(), "ignored").otherwise(F.col("status"))
        checked_df = exports.check_headers(files_df).withColumn("status", status)
        records_df = exports.parse_records(
            checked_df.filter(F.col("status") == exports.OK), ("sample", "injection")
        ).persist()
        counts_df = records_df.groupBy("file_path").agg(
            F.count_if(F.col("reason").isNull()).alias("loaded_records"),
            F.count("reason").alias("bad_records"),
        )
        file_status_df = select_first_splits(checked_df).select(
            "file_path", "sample", "kind", "status"
        )
        tables = {
            **{kind: exports.sound_records(records_df, kind) for kind in EXPORT_KINDS},
            "quarantine": exports.bad_records(records_df),
            "ledger": file_status_df.join(counts_df, "file_path", "left").fillna(0),
        }
        try:
            for name, df in tables.items():
                df.write.parquet(f"{folder}/{name}")
        finally:
            records_df.unpersist()


class SampleReadinessTracker:
    """Counts each sample's exports and emits a single ready event once it has the expected number of each kind.

    State per sample is bounded to two counts and the earliest few arrival times, regardless of file count.
    """

    def __init__(
        self, spark: SparkSession, output: str, naming: ExportNaming = ExportNaming()
    ) -> None:
        self._store = Store(spark, output)
        self._state = KeyedTable(self._store, "samples", ["sample"])
        self._naming = naming

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        arrivals_df = exports.find_exports(files_df, self._naming).select(
            "sample", "kind", "modified_at"
        )
        return commits.start(arrivals_df, self._store, self._advance, trigger_interval)

    def samples(self) -> DataFrame:
        """Return all samples seen so far. A late file with an older timestamp can still move ``ready_at`` earlier."""
        return self._describe(self._state.read())

    def announcements(self) -> DataFrame:
        """Return one row per ready sample, as of the batch that completed it."""
        return self._store.appended("announcements")

    def _describe(self, state_df: DataFrame) -> DataFrame:
        expected_count = self._naming.expected_replicates
        count_columns = [f"{kind}_files" for kind in EXPORT_KINDS]
        is_ready = F.least(*count_columns) >= expected_count
        first_times, ready_times = (
            [F.get(f"{kind}_times", index) for kind in EXPORT_KINDS]
            for index in (0, expected_count - 1)
        )
        return state_df.select(
            "sample",
            *count_columns,
            is_ready.alias("ready"),
            F.least(*first_times).alias("first_at"),
            F.when(is_ready, F.greatest(*ready_times)).alias("ready_at"),
        )

    def _advance(self, arrivals_df: DataFrame, folder: str) -> None:
        expected_count = self._naming.expected_replicates
        time_by_kind = {
            kind: F.when(F.col("kind") == kind, F.col("modified_at"))
            for kind in EXPORT_KINDS
        }
        counts_df = arrivals_df.groupBy("sample").agg(
            *(
                F.count(time_by_kind[kind]).alias(f"{kind}_files")
                for kind in EXPORT_KINDS
            )
        )
        earliest_df = (
            top_n_per_group(
                arrivals_df, ["sample", "kind"], ["modified_at"], expected_count
            )
            .groupBy("sample")
            .agg(
                *(
                    F.collect_list(time_by_kind[kind]).alias(f"{kind}_times")
                    for kind in EXPORT_KINDS
                )
            )
        )
        partials_df = counts_df.join(earliest_df, "sample").withColumn(
            "announced", F.lit(False)
        )
        if self._store.count():
            previous_df = self._state.read().join(counts_df, "sample", "semi")
            partials_df = partials_df.unionByName(
                previous_df.withColumn(
                    "announced", F.least(*counts_df.columns[1:]) >= expected_count
                )
            )
        merged_times = {
            f"{kind}_times": F.sort_array(F.flatten(F.collect_list(f"{kind}_times")))
            for kind in EXPORT_KINDS
        }
        state_df = materialize(
            partials_df.groupBy("sample").agg(
                *(
                    F.sum(f"{kind}_files").alias(f"{kind}_files")
                    for kind in EXPORT_KINDS
                ),
                *(
                    F.slice(times, 1, expected_count).alias(name)
                    for name, times in merged_times.items()
                ),
                F.bool_or("announced").alias("announced"),
            )
        )
        self._state.merge(folder, state_df.drop("announced"))
        self._describe(state_df.filter(~F.col("announced"))).filter(
            "ready"
        ).write.parquet(f"{folder}/announcements")
