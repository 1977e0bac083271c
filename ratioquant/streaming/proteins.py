"""Protein tables that are updated incrementally from a stream of ratios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratioquant.config import FenceRule, HitRules
from ratioquant.functions.numeric import coefficient_of_variation
from ratioquant.operators.observations import pool_observations
from ratioquant.operators.proteins import summarize_filtered_ratios
from ratioquant.operators.quality import clean_peptides
from ratioquant.schema import PROTEIN_GROUP_KEYS
from ratioquant.session import materialize
from ratioquant.sources.store import KeyedTable, Store
from ratioquant.streaming import commits
from ratioquant.streaming.history import BucketedHistoryTable


class ProteinMoments:
    """Maintain running statistics of each protein's precursor ratio, without outlier filtering.

    The state is a few aggregates per protein and sample. There is no watermark, because a
    replicate must be included however late it arrives.
    """

    def __init__(
        self, spark: SparkSession, output: str, rules: HitRules = HitRules()
    ) -> None:
        self._table = KeyedTable(Store(spark, output), "moments", PROTEIN_GROUP_KEYS)
        self._rules = rules

    def start(
        self, hits: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        moments_df = (
            clean_peptides(hits, self._rules)
            .filter(F.col("protein_entry").isNotNull())
            .groupBy(*PROTEIN_GROUP_KEYS)
            .agg(
                F.count("*").alias("num_obs"),
                F.avg("ratio").alias("mean"),
                F.stddev_samp("ratio").alias("std"),
                coefficient_of_variation("ratio").alias("cv"),
                F.min("ratio").alias("lowest"),
                F.max("ratio").alias("highest"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
        return commits.start_upserts(moments_df, self._table, trigger_interval)

    def read(self) -> DataFrame:
        return self._table.read()


class RequantificationJob:
    """Maintain the outlier-filtered protein table over all ratios received so far.

    A new ratio can shift the IQR fences and reclassify earlier ratios, and exact quartiles cannot be
    updated from a summary. The ratios are therefore stored in a ``BucketedHistoryTable``, and each
    batch requantifies the proteins it affects. Proteins with no ratios left after filtering are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rule: FenceRule = FenceRule(),
        buckets: int = 32,
    ) -> None:
        self._store = Store(spark, output)
        self._history = BucketedHistoryTable(
            self._store, "ratios", PROTEIN_GROUP_KEYS, buckets
        )
        self._table = KeyedTable(self._store, "proteins", PROTEIN_GROUP_KEYS)
        self._rule = rule

    def start(
        self, peptides: DataFrame, pairs: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return commits.start(
            pool_observations(peptides, pairs).select(*PROTEIN_GROUP_KEYS, "ratio"),
            self._store,
            self._requantify,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _requantify(self, batch_df: DataFrame, commit_dir: str) -> None:
        new_ratios_df = materialize(batch_df)
        self._history.add(commit_dir, new_ratios_df)
        if not self._store.count():
            self._table.merge(
                commit_dir, summarize_filtered_ratios(new_ratios_df, self._rule)
            )
            return
        affected_keys_df = new_ratios_df.select(*PROTEIN_GROUP_KEYS).distinct()
        history_df = materialize(self._history.related(new_ratios_df))
        proteins_df = materialize(
            summarize_filtered_ratios(new_ratios_df.unionByName(history_df), self._rule)
        )
        self._table.merge(
            commit_dir,
            proteins_df,
            deletes=affected_keys_df.join(
                proteins_df, list(PROTEIN_GROUP_KEYS), "anti"
            ),
        )
