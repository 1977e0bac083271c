"""Streaming monitoring of instrument mass errors."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratioquant.analysis.instruments import deduplicate_runs
from ratioquant.config import HitRules
from ratioquant.functions.numeric import indicator, finite_or_null
from ratioquant.operators.quality import is_decoy, within_tolerance
from ratioquant.schema import RUN_KEYS
from ratioquant.session import get_max_broadcast_rows
from ratioquant.sources.store import KeyedTable, Store
from ratioquant.streaming import commits


class MassErrorMonitor:
    """Aggregate hits, decoys and mass errors per instrument over sliding windows of acquisition time.

    The state is one small row per instrument and window. There is no watermark, so a late hit updates
    its windows regardless of their age. Runs missing from the injection log count under a null instrument.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: HitRules = HitRules(),
        length: str = "24 hours",
        step: str = "6 hours",
    ) -> None:
        self._table = KeyedTable(
            Store(spark, output), "windows", ["instrument", "window_start"]
        )
        self._rules = rules
        self._window = (length, step)

    def start(
        self,
        hits: DataFrame,
        injections: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        ppm_error = F.when(~is_decoy(), finite_or_null("precursor_ppm"))
        partial_sums_df = _sum_by_run_and_pane(
            hits.filter(F.col("acquired_at").isNotNull()),
            math.gcd(
                *(
                    _duration_to_micros(hits.sparkSession, duration)
                    for duration in self._window
                )
            ),
            hits=F.lit(1).cast("long"),
            decoys=indicator(is_decoy()),
            outside_limit=indicator(
                ~within_tolerance(ppm_error, self._rules.precursor_ppm_limit)
            ),
            measured=indicator(ppm_error.isNotNull()),
            errors=ppm_error.cast("double"),
            squares=(ppm_error * ppm_error).cast("double"),
        )
        metrics = {
            **{name: F.sum(name) for name in ("hits", "decoys", "outside_limit")},
            "mean_ppm": F.try_divide(F.sum("errors"), F.sum("measured")),
            "rms_ppm": F.sqrt(F.try_divide(F.sum("squares"), F.sum("measured"))),
        }
        windowed_df = (
            _join_instrument(partial_sums_df, injections)
            .groupBy("instrument", F.window("acquired_at", *self._window))
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .select("instrument", F.col("window.start").alias("window_start"), *metrics)
        )
        return commits.start_upserts(windowed_df, self._table, trigger_interval)

    def read(self) -> DataFrame:
        return self._table.read()


def _duration_to_micros(spark: SparkSession, duration: str) -> int:
    """Convert a duration to microseconds as ``F.window`` parses it, via the end of the window starting at the epoch."""
    epoch_window_df = spark.range(0, 1, 1, 1).select(
        F.window(F.timestamp_micros("id"), duration)
    )
    return epoch_window_df.select(F.unix_micros("window.end")).first()[0]


def _sum_by_run_and_pane(
    hits: DataFrame, pane_micros: int, /, **measures: Column
) -> DataFrame:
    """Compute partial sums of ``measures`` per run and time pane of ``pane_micros`` microseconds.

    In the output, ``acquired_at`` is the start of the pane. Streaming aggregations are always stateful,
    so each Arrow batch is instead pre-aggregated in the task that reads it.
    """
    group_keys = [*RUN_KEYS, "acquired_at"]
    measure_names = list(measures)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(group_keys, use_threads=False)
                .aggregate([(name, "sum") for name in measure_names])
            )
            yield from sums.rename_columns([*group_keys, *measure_names]).to_batches()

    pane_start = F.window("acquired_at", f"{pane_micros} microseconds")["start"].alias(
        "acquired_at"
    )
    measures_df = hits.select(
        *RUN_KEYS,
        pane_start,
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return measures_df.mapInArrow(sum_batches, measures_df.schema.simpleString())


def _join_instrument(partial_sums_df: DataFrame, injections: DataFrame) -> DataFrame:
    """Left-join each run's instrument, choosing the join strategy by row count.

    Spark would otherwise broadcast any injection log whose files are small, however many rows it has.
    """
    can_broadcast = injections.count() <= get_max_broadcast_rows(
        partial_sums_df.sparkSession
    )
    runs_df = deduplicate_runs(injections).select(*RUN_KEYS, "instrument")
    return partial_sums_df.join(
        runs_df.hint("broadcast" if can_broadcast else "merge"), list(RUN_KEYS), "left"
    )
