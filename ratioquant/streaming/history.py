"""Bucketed storage for the rows a stream has received so far, optimized for per-batch key lookups."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.operators.restriction import restrict
from ratioquant.session import materialize
from ratioquant.sources.store import Store


@dataclass(frozen=True)
class BucketedHistoryTable:
    """A table in a versioned store, hash-partitioned by sample into ``buckets`` folders and sorted by ``keys``.

    Each commit writes one segment. Every ``fan_in``-th commit compacts the segments written since the
    previous compaction, and this repeats for ``tiers`` levels, the highest being a full snapshot. A
    batch therefore reads at most ``tiers * (fan_in - 1) + 1`` segments regardless of the stream's age,
    and only the buckets of its own samples. The layout must not change during the lifetime of a store.
    """

    store: Store
    name: str
    keys: Sequence[str]
    buckets: int = 32
    fan_in: int = 6
    tiers: int = 3

    def related(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``batch_df``."""
        batch_keys_df = materialize(
            self._bucketed(batch_df.select(*self.keys).distinct())
        )
        bucket_ids = [
            row.bucket for row in batch_keys_df.select("bucket").distinct().collect()
        ]
        stored_df = self._segments(self._bucketed(batch_df), 0).filter(
            F.col("bucket").isin(bucket_ids)
        )
        return restrict(stored_df.drop("bucket"), batch_keys_df.drop("bucket"))

    def add(self, commit_dir: str, batch_df: DataFrame) -> None:
        """Write the segment for an in-progress commit, compacting earlier segments when due."""
        bucketed_df = self._bucketed(batch_df)
        end = self.store.count() + 1
        segment_df = bucketed_df.unionByName(
            self._segments(bucketed_df, self._start(end))
        ).hint("rebalance", "bucket")
        segment_df.sortWithinPartitions("bucket", *self.keys).write.partitionBy(
            "bucket"
        ).parquet(f"{commit_dir}/{self.name}")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.hash("sample"), F.lit(self.buckets)))

    def _segments(self, template_df: DataFrame, start_commit: int) -> DataFrame:
        """Read the rows of all commits from ``start_commit`` onward, using the schema of ``template_df``."""
        reader = self.store.spark.read.schema(template_df.schema)
        segments = (
            reader.parquet(f"{self.store.folder(end - 1)}/{self.name}")
            for end in self._ends(start_commit)
        )
        return reduce(DataFrame.unionByName, segments, template_df.limit(0))

    def _ends(self, start_commit: int) -> Iterator[int]:
        end = self.store.count()
        while end > start_commit:
            yield end
            end = self._start(end)

    def _start(self, end: int) -> int:
        """Return the first commit covered by the segment of commit ``end - 1``."""
        tier = max(
            tier for tier in range(self.tiers + 1) if end % self.fan_in**tier == 0
        )
        return 0 if tier == self.tiers else end - self.fan_in**tier
