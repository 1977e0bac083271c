"""Absolute protein abundance, which cannot be derived from a two-channel ratio.

A long protein yields more peptides, and so more signal, than a short one of the same abundance. Its
summed intensity is therefore divided by the number of theoretically observable peptides (the iBAQ
measure of Schwanhäusser et al., 2011).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.config import HitRules
from ratioquant.functions.numeric import is_positive
from ratioquant.operators.groups import Groups, group_by, join_dimension
from ratioquant.operators.quality import clean_fragments
from ratioquant.schema import RUN_KEYS
from ratioquant.session import materialize

_CHANNEL_KEYS = ("sample", "channel")


@dataclass(frozen=True)
class DigestionConfig:
    """The enzyme's cleavage regex and the range of peptide lengths that the instrument can detect.

    The default is trypsin, which cleaves after lysine and arginine unless proline follows.
    """

    cleavage: str = "(?<=[KR])(?!P)"
    shortest: int = 6
    longest: int = 30

    def observable(self, residues_col: str) -> Column:
        """Count the distinct peptides within the detectable length range."""
        observable_peptides = F.filter(
            F.split(residues_col, self.cleavage),
            lambda peptide: F.length(peptide).between(self.shortest, self.longest),
        )
        return F.size(F.array_distinct(observable_peptides)).cast("long")


def compute_absolute_abundance(
    fragment_hits: DataFrame,
    catalog: DataFrame,
    rules: HitRules = HitRules(),
    digestion: DigestionConfig = DigestionConfig(),
) -> DataFrame:
    """Compute ``abundance`` and its ``share`` of the channel total per sample, channel and catalog protein.

    All clean hits with a positive intensity are included, paired or not. ``intensity`` is their sum
    divided by the number of replicates in which the sample has any such hit. A protein without an
    ``observable`` peptide is kept, with null abundance and share.
    """
    observable_counts = materialize(
        catalog.select(
            "protein_entry", digestion.observable("residues").alias("observable")
        )
    )
    hits = clean_fragments(fragment_hits, rules).filter(
        is_positive("intensity") & F.col("protein_entry").isNotNull()
    )
    catalog_hits = join_dimension(hits, observable_counts, ["protein_entry"], "inner")

    # Grouping sets produce the protein totals per channel and separate rows for each sample's runs in one pass.
    protein_keys = (*_CHANNEL_KEYS, "protein_entry", "observable")
    grouped = catalog_hits.groupingSets(
        [protein_keys, RUN_KEYS], *protein_keys, "replicate"
    )
    totals = materialize(
        grouped.agg(F.count("*").alias("hits"), F.sum("intensity").alias("intensity"))
    )

    def add_shares(df: DataFrame, groups: Groups) -> DataFrame:
        abundances = (
            groups.attach(df, replicates=F.count("replicate"))
            .filter(F.col("protein_entry").isNotNull())
            .withColumn("intensity", F.col("intensity") / F.col("replicates"))
            .withColumn("abundance", F.try_divide("intensity", "observable"))
        )
        with_channel_total = groups.refine(df, "channel").attach(
            abundances, all_proteins=F.sum("abundance")
        )
        return with_channel_total.withColumn(
            "share", F.try_divide("abundance", "all_proteins")
        )

    shares = group_by(totals, "sample").apply(totals, add_shares)
    return shares.select(
        *_CHANNEL_KEYS,
        "protein_entry",
        "hits",
        "intensity",
        "observable",
        "abundance",
        "share"
    )
