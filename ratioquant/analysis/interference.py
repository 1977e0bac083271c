"""Estimate interference risk by counting co-eluting peptides."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratioquant.functions.numeric import is_true
from ratioquant.operators.groups import Groups, SmallGroups, group_by
from ratioquant.operators.quality import drop_decoys
from ratioquant.schema import RUN_KEYS


def count_coeluting(
    hits: DataFrame, seconds: int = 30, drift_bins: int = 2
) -> DataFrame:
    """For each peptide hit, count the other peptides in its run that elute within ``seconds``.

    ``coeluting`` counts all of them, and ``unresolved`` only those that ion mobility does not
    separate either. To avoid a self-join, the tolerance windows of each peptide's hits are merged
    into time intervals, and a sweep line counts the intervals open at each hit. The sweep runs once
    per drift bucket (the ``lane`` column) and once ignoring drift.
    """

    def add_counts(rows: DataFrame, by_run: Groups) -> DataFrame:
        if isinstance(by_run, SmallGroups):
            with_counts = _count_coeluting_by_run(
                by_run.colocate(rows), seconds, drift_bins
            )
        else:
            position_counts = _count_coeluting_by_time_block(
                rows.drop("source_row").distinct(), seconds, drift_bins
            )
            with_counts = by_run.refine(rows, "time", "drift").lookup(
                rows, position_counts, "inner"
            )
        return with_counts.select(
            "source_row", *RUN_KEYS, "peptide_seq", "coeluting", "unresolved"
        )

    valid_hits = drop_decoys(hits).dropna(subset=["peptide_seq", "retention_sec"])
    time = F.col("retention_sec").cast("long")
    drift = F.col("drift_bin").cast("long")
    positions = valid_hits.select(
        "source_row", *RUN_KEYS, "peptide_seq", time.alias("time"), drift.alias("drift")
    )
    return group_by(positions, *RUN_KEYS).apply(positions, add_counts)


def _count_coeluting_by_run(
    hits: DataFrame, seconds: int, drift_bins: int
) -> DataFrame:
    """Add ``coeluting`` and ``unresolved`` to the hits of runs that fit in a single task."""
    time, drift = F.col("time"), F.col("drift")

    def with_overlap_count(
        rows: DataFrame, output_col: str, *bucket_keys: str
    ) -> DataFrame:
        peptide_window = Window.partitionBy(
            *bucket_keys, *RUN_KEYS, "peptide_seq"
        ).orderBy(time)
        run_window = Window.partitionBy(*bucket_keys, *RUN_KEYS).orderBy(time)
        gaps = {
            "opens": time - F.lag(time).over(peptide_window),
            "closes": F.lead(time).over(peptide_window) - time,
        }
        num_opened = F.count_if("opens").over(
            run_window.rangeBetween(Window.unboundedPreceding, seconds)
        )
        num_closed = F.count_if("closes").over(
            run_window.rangeBetween(Window.unboundedPreceding, -seconds - 1)
        )
        with_boundaries = rows.withColumns(
            {boundary: ~is_true(gap <= 2 * seconds) for boundary, gap in gaps.items()}
        )
        return with_boundaries.withColumn(output_col, num_opened - num_closed - 1)

    nearby_buckets = F.explode_outer(F.sequence(drift - drift_bins, drift + drift_bins))
    bucket_counts = with_overlap_count(
        with_overlap_count(hits, "coeluting").withColumn("lane", nearby_buckets),
        "unresolved",
        "lane",
    )
    hit_counts = bucket_counts.filter(F.col("lane").eqNullSafe(drift))
    return hit_counts.withColumn(
        "unresolved", F.when(drift.isNull(), 0).otherwise(F.col("unresolved"))
    )


def _drift_buckets(tolerance: int) -> Column:
    """Explode into a null bucket that ignores drift, plus each bin within ``tolerance`` of the row's drift bin."""
    null_bucket = F.array(F.lit(None).cast("long"))
    return F.explode(
        F.coalesce(
            F.concat(
                null_bucket,
                F.sequence(F.col("drift") - tolerance, F.col("drift") + tolerance),
            ),
            null_bucket,
        )
    )


def _count_coeluting_by_time_block(
    positions: DataFrame, seconds: int, drift_bins: int
) -> DataFrame:
    """Compute ``coeluting`` and ``unresolved`` per observed time and drift bin, for runs of any size.

    Time is split into blocks as wide as a hit's tolerance window, so each hit covers the end of one
    block and the start of the next. A peptide's hits therefore merge into at most two intervals per
    block, and a window partition has at most one row per second, regardless of the number of hits.
    """
    block_width = 2 * seconds + 1
    time, bucket = F.col("time"), F.col("lane")
    start = time - seconds
    end = time + seconds + 1
    null_time = F.lit(None).cast("long")

    def floor_to_block(time_col: Column) -> Column:
        return (time_col - F.pmod(time_col, F.lit(block_width))).alias("block")

    boundaries = F.array(
        F.struct(
            floor_to_block(start), start.alias("enters"), null_time.alias("leaves")
        ),
        F.struct(floor_to_block(end), null_time.alias("enters"), end.alias("leaves")),
    )
    partition_keys = (*RUN_KEYS, "lane", "block")
    query_points = positions.select(
        *RUN_KEYS, _drift_buckets(0).alias("lane"), floor_to_block(time), "time"
    )
    intervals = (
        positions.withColumn("lane", _drift_buckets(drift_bins))
        .select(*RUN_KEYS, "lane", "peptide_seq", F.inline(boundaries))
        .groupBy(*partition_keys, "peptide_seq")
        .agg(F.min("enters").alias("enters"), F.max("leaves").alias("leaves"))
    )

    def make_event(boundary_col: str, event_time: Column, delta: int) -> Column:
        return F.struct(
            F.when(F.col(boundary_col).isNotNull(), event_time).alias("time"),
            F.lit(delta).alias("change"),
        )

    events = F.array(
        make_event("leaves", F.col("block"), 1),
        make_event("leaves", F.col("leaves"), -1),
        make_event("enters", F.greatest("enters", "leaves"), 1),
    )
    overlap_counts = (
        intervals.select(*partition_keys, F.inline(events))
        .filter(time.isNotNull())
        .unionByName(query_points, allowMissingColumns=True)
        .groupBy(*partition_keys, "time")
        .agg(
            F.sum("change").alias("change"),
            F.bool_or(F.col("change").isNull()).alias("probed"),
        )
        .withColumn(
            "others",
            F.sum("change").over(Window.partitionBy(*partition_keys).orderBy("time"))
            - 1,
        )
        .filter("probed")
    )
    same_time_window = Window.partitionBy(*RUN_KEYS, "time")
    return overlap_counts.select(
        *RUN_KEYS,
        "time",
        bucket.alias("drift"),
        F.max(F.when(bucket.isNull(), F.col("others")))
        .over(same_time_window)
        .alias("coeluting"),
        F.when(bucket.isNull(), 0).otherwise(F.col("others")).alias("unresolved"),
    )
