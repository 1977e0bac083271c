"""Incrementally update a stored protein table by requantifying only samples with late-arriving replicates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.config import FenceRule, HitRules
from ratioquant.functions.numeric import is_true
from ratioquant.operators.groups import group_by
from ratioquant.operators.proteins import quantify_hits
from ratioquant.operators.restriction import restrict
from ratioquant.schema import PROTEIN_GROUP_KEYS, SUMMARY_COLUMNS
from ratioquant.session import materialize
from ratioquant.sources.store import KeyedTable, Store

GRACE_PERIOD = timedelta(hours=24)


def is_late(grace_period: timedelta = GRACE_PERIOD) -> Column:
    """Return whether a hit was loaded more than ``grace_period`` after its run began; false if either time is null."""
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("acquired_at")
    return is_true(delay_micros > grace_period // timedelta(microseconds=1))


def find_samples_with_late_hits(
    peptide_hits: DataFrame,
    fragment_hits: DataFrame,
    grace_period: timedelta = GRACE_PERIOD,
) -> DataFrame:
    peptide_samples, fragment_samples = (
        hits.filter(is_late(grace_period)).select("sample")
        for hits in (peptide_hits, fragment_hits)
    )
    return materialize(peptide_samples.union(fragment_samples).distinct())


class ProteinTable:
    """The filtered protein ratios of all samples, stored in ``output``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: HitRules = HitRules(),
        rule: FenceRule = FenceRule(),
    ) -> None:
        self._store = Store(spark, output)
        self._table = KeyedTable(self._store, "proteins", PROTEIN_GROUP_KEYS)
        self._rules = rules
        self._rule = rule

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        return self._table.read()

    def requantify(
        self,
        peptide_hits: DataFrame,
        fragment_hits: DataFrame,
        samples: DataFrame | None = None,
    ) -> None:
        """Recompute the rows of ``samples`` (all samples by default) from the given hits and merge them in.

        A new ratio can shift the outlier fences, so proteins may be deleted as well as upserted.
        The operation is idempotent.
        """

        def filter_to_samples(df: DataFrame) -> DataFrame:
            return df if samples is None else restrict(df, samples)

        upserts = quantify_hits(
            filter_to_samples(peptide_hits),
            filter_to_samples(fragment_hits),
            self._rules,
            self._rule,
        )
        deletes = None
        if self._store.count():
            upserts = materialize(upserts)
            deletes = filter_to_samples(self.read()).join(
                upserts, list(PROTEIN_GROUP_KEYS), "anti"
            )
        with self._store.commit() as folder:
            self._table.merge(folder, upserts, deletes)


def diff_protein_tables(
    old: DataFrame, new: DataFrame, requantified_samples: DataFrame
) -> DataFrame:
    """Return one row per protein in either snapshot, with its ``action``: insert, delete, update or keep."""
    old_values = old.select(
        *PROTEIN_GROUP_KEYS,
        F.col("median").alias("old_median"),
        F.col("num_obs").alias("old_num_obs")
    )
    joined = materialize(
        old_values.join(
            new.select(*PROTEIN_GROUP_KEYS, *SUMMARY_COLUMNS),
            list(PROTEIN_GROUP_KEYS),
            "full",
        )
    )
    action = (
        F.when(F.col("old_num_obs").isNull(), "insert")
        .when(F.col("num_obs").isNull(), "delete")
        .when(F.col("touched"), "update")
        .otherwise("keep")
    )
    flagged = group_by(joined, "sample").lookup(
        joined, requantified_samples.withColumn("touched", F.lit(True))
    )
    return flagged.select(
        *PROTEIN_GROUP_KEYS,
        action.alias("action"),
        "old_median",
        "old_num_obs",
        *SUMMARY_COLUMNS
    )
