"""Temporary tables whose disk space is released as soon as they are no longer needed.

Spark keeps shuffle files and checkpoints until they are garbage collected, so a multi-step job may
hold all of them at once. Here, a step's shuffle files are deleted once its result is written, and the
results are deleted when their ``workspace`` exits. Steps with very large shuffles run in sequential waves.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.session import resolve_hadoop_path, create_scratch_dir

# The tables are short-lived and hold mostly hashes, ids and distinct texts, so dictionary encoding does not pay off.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}


class Workspace:
    """A scratch directory of Parquet tables, created by the ``workspace`` context manager."""

    def __init__(self, spark: SparkSession, scratch_dir: str) -> None:
        self._spark = spark
        self._folder = scratch_dir

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and clean up its upstream shuffle files."""
        return self._append(df, uuid.uuid4().hex)

    def in_waves(
        self,
        df: DataFrame,
        key: str,
        num_waves: int,
        transform: Callable[[DataFrame, "Workspace"], DataFrame],
    ) -> DataFrame:
        """Hash-partition a materialized ``df`` by ``key``, apply ``transform`` to each wave and stage the combined output.

        Each wave gets its own workspace and leaves only its result on disk.
        """
        table_name = uuid.uuid4().hex
        for wave in range(num_waves):
            with workspace(self._spark) as wave_workspace:
                result_df = self._append(
                    transform(
                        df.filter(F.pmod(F.xxhash64(key), F.lit(num_waves)) == wave),
                        wave_workspace,
                    ),
                    table_name,
                )
        return result_df

    def _append(self, df: DataFrame, table_name: str) -> DataFrame:
        # Shuffle cleanup is only exposed on RDDs. The internal RDD keeps rows in the JVM, in their binary format.
        internal_rdd = df._jdf.queryExecution().toRdd()
        path = f"{self._folder}/{table_name}"
        java_df = self._spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, df._jdf.schema(), False
        )
        DataFrame(java_df, self._spark).write.options(**_WRITE_OPTIONS).parquet(
            path, mode="append"
        )
        internal_rdd.cleanShuffleDependencies(False)
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace in a new scratch directory that is deleted on exit. Materialize results that must outlive it."""
    scratch_dir = create_scratch_dir(spark)
    try:
        yield Workspace(spark, scratch_dir)
    finally:
        filesystem, path = resolve_hadoop_path(spark, scratch_dir)
        filesystem.delete(path, True)
