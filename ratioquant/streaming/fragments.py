"""Streaming jobs that clean fragment hits and pair them across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratioquant.config import HitRules
from ratioquant.operators import quality
from ratioquant.operators.pairing import pair_compatible_hits
from ratioquant.operators.quality import HEAVY
from ratioquant.schema import ION_KEYS, RUN_KEYS
from ratioquant.session import materialize
from ratioquant.sources.store import Store
from ratioquant.streaming import commits
from ratioquant.streaming.history import BucketedHistoryTable


class FragmentCleaningJob:
    """Appends valid, labelled hits to ``clean`` and the rest to ``rejected``, with the first failed check in ``fault``."""

    def __init__(
        self, spark: SparkSession, output: str, rules: HitRules = HitRules()
    ) -> None:
        self._store = Store(spark, output)
        self._rules = rules

    def start(
        self, hits_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        failed_check = quality.first_failed_check(quality.fragment_checks(self._rules))
        checked_df = quality.label_channels(
            quality.project_fragments(hits_df), self._rules
        ).withColumn("fault", failed_check)
        return commits.start(checked_df, self._store, self._route, trigger_interval)

    def clean(self) -> DataFrame:
        return self._store.appended("clean")

    def rejected(self) -> DataFrame:
        return self._store.appended("rejected")

    @staticmethod
    def _route(hits_df: DataFrame, folder: str) -> None:
        hits_df.filter(F.col("fault").isNull()).drop("fault").write.parquet(
            f"{folder}/clean"
        )
        hits_df.filter(F.col("fault").isNotNull()).write.parquet(f"{folder}/rejected")


class FragmentPairingJob:
    """Appends each compatible pair in the micro-batch in which its second hit arrives.

    A matching hit may arrive months late, so a stream-stream join could never evict state and would
    end up holding the whole archive. Hits are stored in a ``BucketedHistoryTable`` instead, so each
    batch reads only the affected runs, and skewed ion keys are tiled as in batch pairing.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: HitRules = HitRules(),
        buckets: int = 32,
    ) -> None:
        self._store = Store(spark, output)
        self._history = BucketedHistoryTable(self._store, "hits", RUN_KEYS, buckets)
        self._rules = rules

    def start(
        self, hits_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        required_columns = (
            "source_row",
            *ION_KEYS,
            "channel",
            "match_type",
            "intensity",
        )
        return commits.start(
            quality.clean_fragments(hits_df, self._rules).select(*required_columns),
            self._store,
            self._pair,
            trigger_interval,
        )

    def pairs(self) -> DataFrame:
        return self._store.appended("pairs")

    def _pair(self, hits_df: DataFrame, folder: str) -> None:
        new_df = materialize(hits_df)
        self._history.add(folder, new_df)
        if self._store.count():
            history_df = materialize(self._history.related(new_df))
            is_heavy = F.col("channel") == HEAVY
            new_heavy_pairs_df = pair_compatible_hits(
                new_df.unionByName(history_df.filter(~is_heavy)), self._rules
            )
            old_heavy_pairs_df = pair_compatible_hits(
                new_df.filter(~is_heavy).unionByName(history_df.filter(is_heavy)),
                self._rules,
            )
            pairs_df = new_heavy_pairs_df.unionByName(old_heavy_pairs_df)
        else:
            pairs_df = pair_compatible_hits(new_df, self._rules)
        pairs_df.select(
            "source_row_heavy", "source_row_light", *ION_KEYS, "pair_ratio"
        ).write.parquet(f"{folder}/pairs")
