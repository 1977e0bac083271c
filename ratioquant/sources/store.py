"""Versioned output folders with atomic commits.

A job writes all its tables to a new numbered subfolder and then creates a commit marker for it.
Readers see only committed subfolders, so a failed job exposes no partial output and a rerun
replaces earlier results atomically. The ``_latest`` file then points to the current subfolder.
Nothing is ever deleted: retention of superseded versions is left to the folder's owner.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.operators.joins import null_safe_join
from ratioquant.operators.ordered import top_n_per_group
from ratioquant.schema import InputError
from ratioquant.session import resolve_hadoop_path

_COMMIT_MARKERS_DIR = "_committed"
_LATEST_POINTER = "_latest"


@dataclass(frozen=True)
class Store:
    """A store that keeps each commit's tables under ``<root>/<version>-<token>/<table>``."""

    spark: SparkSession
    root: str

    def count(self) -> int:
        """Return the number of commits. Scanning starts at the latest pointer, so cost does not grow with history."""
        filesystem, pointer_path = resolve_hadoop_path(
            self.spark, f"{self.root}/{_LATEST_POINTER}"
        )
        count = 0
        if filesystem.exists(pointer_path):
            with closing(filesystem.open(pointer_path)) as stream:
                count = int(stream.readAllBytes().partition(b"-")[0] or 0)
        while self.folder(count):
            count += 1
        return count

    def folder(self, version: int) -> str | None:
        """Return the folder of a zero-based commit version, or None if there is no such commit."""
        filesystem, marker_dir = resolve_hadoop_path(
            self.spark, f"{self.root}/{_COMMIT_MARKERS_DIR}/{version:08d}"
        )
        markers = (
            filesystem.listStatus(marker_dir) if filesystem.exists(marker_dir) else []
        )
        return (
            f"{self.root}/{version:08d}-{markers[0].getPath().getName()}"
            if len(markers)
            else None
        )

    @contextmanager
    def commit(self) -> Iterator[str]:
        """Yield a new output folder, and commit it if the block exits without an error."""
        version = f"{self.count():08d}"
        token = uuid.uuid4().hex[:8]
        yield f"{self.root}/{version}-{token}"
        filesystem, marker_path = resolve_hadoop_path(
            self.spark, f"{self.root}/{_COMMIT_MARKERS_DIR}/{version}/{token}"
        )
        filesystem.create(marker_path, False).close()
        with closing(
            filesystem.create(
                resolve_hadoop_path(self.spark, f"{self.root}/{_LATEST_POINTER}")[1],
                True,
            )
        ) as stream:
            stream.write(f"{version}-{token}".encode())

    def folders(self, start_version: int = 0) -> list[str]:
        """Return the committed folders from ``start_version`` onward. At least one commit must exist."""
        return [
            *map(self.folder, range(start_version, self.count() - 1)),
            self.latest(),
        ]

    def latest(self) -> str:
        """Return the latest commit's folder, which holds the current results of a full-refresh job."""
        if not (count := self.count()):
            raise InputError(f"{self.root}: nothing has been stored here yet")
        return self.folder(count - 1)

    def appended(self, table: str) -> DataFrame:
        """Read an append-only Parquet table across all commits."""
        return self.spark.read.parquet(
            *(f"{folder}/{table}" for folder in self.folders())
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table in a store, supporting upserts and deletes by key.

    Each commit stores only its changes. A full snapshot is written instead every ``snapshot_every``
    commits, which bounds the number of deltas a reader has to merge.
    """

    store: Store
    name: str
    keys: Sequence[str]
    snapshot_every: int = 32

    def read(self) -> DataFrame:
        snapshot_version = (
            max(self.store.count() - 1, 0) // self.snapshot_every * self.snapshot_every
        )
        snapshot_path, *delta_paths = (
            f"{folder}/{self.name}" for folder in self.store.folders(snapshot_version)
        )
        df = self.store.spark.read.parquet(snapshot_path)
        if delta_paths:
            changes_df = self.store.spark.read.schema(df.schema).parquet(*delta_paths)
            versioned_df = changes_df.withColumn("_file", F.col("_metadata.file_path"))
            latest_df = top_n_per_group(
                versioned_df, self.keys, [F.desc("_file")], 1, "_age"
            ).drop("_file", "_age")
            df = self._overlay(df, latest_df)
        return df.filter(~F.col("_deleted")).drop("_deleted")

    def merge(
        self, folder: str, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Write upserts and deletes to the folder of an open commit. Expects at most one change per key."""
        changes_df = upserts.withColumn("_deleted", F.lit(False))
        if deletes is not None:
            tombstones_df = deletes.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        commit_count = self.store.count()
        if commit_count and commit_count % self.snapshot_every == 0:
            changes_df = self._overlay(
                self.read().withColumn("_deleted", F.lit(False)), changes_df
            )
        changes_df.write.parquet(f"{folder}/{self.name}")

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return null_safe_join(
            base_df, changes_df.select(*self.keys), self.keys, "anti"
        ).unionByName(changes_df)
