"""Merge analysts' review decisions into a stored table of peptide hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.functions.numeric import finite_or_null
from ratioquant.operators.groups import group_by
from ratioquant.schema import require_columns
from ratioquant.session import materialize
from ratioquant.sources.store import KeyedTable, Store

# Field order matters: structs compare field by field, so the latest review wins and ties go to the highest ID.
_DECISION_FIELDS = ("reviewed_at", "review_id", "verdict", "new_ratio")
_DECISION_SCHEMA = "struct<reviewed_at: timestamp, review_id: bigint, verdict: string, new_ratio: double>"


class ReviewedHits:
    """Peptide hits, each stored with its measured ratio and latest review decision.

    Rejected hits are soft-deleted so that a later ``accept`` can restore them.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._hits = KeyedTable(Store(spark, f"{output}/hits"), "hits", ["source_row"])
        self._unmatched = KeyedTable(
            Store(spark, f"{output}/unmatched"), "reviews", ["review_id"]
        )

    def add_hits(self, hits: DataFrame) -> None:
        """Insert hits that are not stored yet. Existing hits keep their decisions."""
        require_columns(hits, ("source_row", "ratio"), "peptide hits")
        if self._hits.store.count():
            hits = hits.join(self._hits.read(), "source_row", "anti")
        with self._hits.store.commit() as folder:
            self._hits.merge(
                folder, hits.withColumn("decision", F.lit(None).cast(_DECISION_SCHEMA))
            )

    def merge(self, reviews: DataFrame) -> None:
        """Merge a full or partial batch of reviews. The merge is idempotent and order-independent.

        Only hits whose latest decision changes are written. Reviews of unknown hits go to the
        unmatched table and are removed from it if they are resent after their hit is stored.
        """
        require_columns(reviews, ("source_row", *_DECISION_FIELDS), "reviews")
        distinct_reviews = materialize(
            reviews.select("source_row", *_DECISION_FIELDS).distinct()
        )
        stored_hits = self._hits.read()
        latest_decisions = distinct_reviews.groupBy("source_row").agg(
            F.max(F.struct(*_DECISION_FIELDS)).cast(_DECISION_SCHEMA).alias("last")
        )
        hits_to_update = stored_hits.join(latest_decisions, "source_row").filter(
            F.col("decision").isNull() | (F.col("last") > F.col("decision"))
        )
        with self._hits.store.commit() as folder:
            self._hits.merge(
                folder,
                hits_to_update.withColumn("decision", F.col("last")).drop("last"),
            )

        flagged_reviews = group_by(distinct_reviews, "source_row").lookup(
            distinct_reviews,
            stored_hits.select("source_row", F.lit(True).alias("known")),
        )
        resolved_reviews = None
        if self._unmatched.store.count():
            resolved_reviews = flagged_reviews.filter("known").join(
                self.unmatched(), "review_id", "semi"
            )
        with self._unmatched.store.commit() as folder:
            self._unmatched.merge(
                folder,
                flagged_reviews.filter(F.col("known").isNull()).drop("known"),
                resolved_reviews,
            )

    def read(self) -> DataFrame:
        """Return the non-rejected hits with ratio corrections applied, ready for quantification."""
        verdict = F.col("decision.verdict")
        ratio = F.coalesce(
            F.when(verdict == "correct", finite_or_null(F.col("decision.new_ratio"))),
            finite_or_null("ratio"),
        )
        active_hits = self._hits.read().filter(~verdict.eqNullSafe("reject"))
        review_columns = {
            "ratio": ratio,
            "review_id": F.col("decision.review_id"),
            "verdict": verdict,
        }
        return active_hits.withColumns(review_columns).drop("decision")

    def unmatched(self) -> DataFrame:
        """Return the reviews that did not match a stored hit."""
        return self._unmatched.read()
