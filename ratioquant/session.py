"""Spark session configuration and the shared directory for intermediate results."""

import io
import re
import sys
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_GROUP_ROWS = "spark.ratioquant.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.ratioquant.maxBroadcastRows"
OUTPUT_DIR = "spark.ratioquant.outputDir"

# Without its native library, Hadoop spawns chmod for each local file and directory. vfork halves that overhead.
_VFORK_LAUNCH_CONF = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
}

_PACKAGE_DIR = Path(__file__).parent
_ship_lock = threading.Lock()
_shipped_contexts = weakref.WeakSet()

Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("ratioquant").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.checkpoint.compress": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(_VFORK_LAUNCH_CONF if sys.platform == "linux" else {}),
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that one task may receive. The default is about 64 MB of hits."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcasting per-group statistics."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "100000"))


def task_count(spark: SparkSession) -> int:
    """Return the partition count for stages bound by row or file count, which Spark must not coalesce by size."""
    default_parallelism = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return default_parallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), default_parallelism)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ratioquant-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/ratioquant-{uuid.uuid4().hex}"
    filesystem, path = resolve_hadoop_path(spark, scratch_dir)
    if filesystem.mkdirs(path):
        filesystem.deleteOnExit(path)
    return scratch_dir


def get_output_dir(spark: SparkSession) -> str:
    """Return the configured directory for a named query's reports and models, or a new scratch directory."""
    return spark.conf.get(OUTPUT_DIR, None) or create_scratch_dir(spark)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def ship_library(spark: SparkSession) -> None:
    """Ship the package as a zip file so that executors can import it without having it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        scratch_dir = create_scratch_dir(spark)
        filesystem, path = resolve_hadoop_path(
            spark, f"{scratch_dir}/{Path(scratch_dir).name}.zip"
        )
        with closing(filesystem.create(path)) as stream:
            stream.write(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.makeQualified(path).toString())
        _shipped_contexts.add(spark.sparkContext)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Like ``materialize``, but writes Parquet so that readers of wide tables can prune columns.

    Pass low-cardinality columns as ``partition_columns`` to enable partition pruning.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/table"
    df.write.partitionBy(*partition_columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
