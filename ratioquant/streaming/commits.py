"""Exactly-once micro-batch writes across stream restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratioquant.session import create_scratch_dir
from ratioquant.sources.store import KeyedTable, Store

_ROCKSDB_STATE_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch_df, folder)`` for each micro-batch, using the batch ID as the commit version.

    All tables of a batch are committed atomically, and a batch replayed after a failure is rewritten
    only if it was never committed. The query triggers at every ``trigger_interval``, such as
    ``"1 minute"``. Without an interval, it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.folder(batch_id):
            # Already committed, but a stateful query only updates its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit() as folder:
            write_batch(batch_df, folder)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/_progress"
    )
    return _with_trigger(writer, trigger_interval).foreachBatch(process_batch).start()


def start_periodic_job(
    spark: SparkSession, job: Callable[[], object], trigger_interval: str | None = None
) -> StreamingQuery:
    """Run a job that tracks its own progress as a streaming query, at every ``trigger_interval`` or once if unset."""
    ticks_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = ticks_df.writeStream.option(
        "checkpointLocation", create_scratch_dir(spark)
    )
    return (
        _with_trigger(writer, trigger_interval).foreachBatch(lambda *_: job()).start()
    )


def _with_trigger(
    writer: DataStreamWriter, trigger_interval: str | None
) -> DataStreamWriter:
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start_upserts(
    aggregates_df: DataFrame, table: KeyedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting the rows that each batch updates.

    State grows with the number of keys, so it is kept off-heap in RocksDB unless the session overrides this.
    """
    conf = aggregates_df.sparkSession.conf
    for option, default in _ROCKSDB_STATE_CONF.items():
        conf_key = f"spark.sql.streaming.stateStore.{option}"
        conf.set(conf_key, conf.get(conf_key, default))
    return start(
        aggregates_df,
        table.store,
        lambda batch_df, folder: table.merge(folder, batch_df),
        trigger_interval,
        "update",
    )
