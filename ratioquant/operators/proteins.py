"""Protein-level results: one light/heavy ratio for each protein in each sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.config import FenceRule, HitRules
from ratioquant.operators import fences
from ratioquant.operators.groups import Groups, group_by
from ratioquant.operators.observations import pool_observations, source_order_columns
from ratioquant.operators.pairing import match_ok, compute_weighted_ratios
from ratioquant.operators.quality import clean_peptides
from ratioquant.schema import ANNOTATION_COLUMNS, PROTEIN_GROUP_KEYS, SUMMARY_COLUMNS
from ratioquant.session import materialize

PROTEIN_COLUMNS = (*PROTEIN_GROUP_KEYS, *ANNOTATION_COLUMNS, *SUMMARY_COLUMNS)


def get_first_annotations(peptides: DataFrame) -> DataFrame:
    """Return the accession and description of each protein's first peptide per sample, even if they are null."""
    first_annotation = F.min_by(
        F.struct(*ANNOTATION_COLUMNS), F.struct(*source_order_columns(peptides))
    )
    return (
        peptides.filter(F.col("protein_entry").isNotNull())
        .groupBy(*PROTEIN_GROUP_KEYS)
        .agg(first_annotation.alias("annotation"))
        .select(*PROTEIN_GROUP_KEYS, "annotation.*")
    )


def add_annotations(proteins: DataFrame, peptides: DataFrame) -> DataFrame:
    """Add accession and description. Both are null for proteins that only have fragment hits."""
    return proteins.join(
        get_first_annotations(peptides), list(PROTEIN_GROUP_KEYS), "left"
    )


def summarize_filtered_ratios(
    observations: DataFrame,
    rule: FenceRule = FenceRule(),
    protein_groups: Groups | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Summarize the pooled observations of each reportable protein after outlier removal."""
    summaries = fences.summarize(
        observations,
        protein_groups or group_by(observations, *PROTEIN_GROUP_KEYS),
        rule,
        weight,
    )
    is_reportable = (F.col("num_obs") > 0) & (
        F.col("pool_num_obs") >= rule.min_report_obs
    )
    return summaries.filter(is_reportable).select(*PROTEIN_GROUP_KEYS, *SUMMARY_COLUMNS)


def pool_hit_ratios(
    peptide_hits: DataFrame, fragment_hits: DataFrame, rules: HitRules = HitRules()
) -> tuple[DataFrame, str | None]:
    """Pool search hits into observations weighted by ``copies``; see ``pairing.compute_weighted_ratios``."""
    peptides = clean_peptides(peptide_hits, rules).withColumn("copies", F.lit(1))
    pairs, weight = compute_weighted_ratios(fragment_hits, rules)
    return pool_observations(peptides, pairs.filter(match_ok(rules))), weight


def quantify_hits(
    peptide_hits: DataFrame,
    fragment_hits: DataFrame,
    rules: HitRules = HitRules(),
    rule: FenceRule = FenceRule(),
) -> DataFrame:
    """Compute the filtered protein table directly from search hits, skipping the row-level reports.

    Only the group keys, ratios and weights are selected from the pairing join, so this is the
    cheaper option when individual observations are not needed.
    """
    observations, weight = pool_hit_ratios(peptide_hits, fragment_hits, rules)
    ratios = summarize_filtered_ratios(
        materialize(observations.select(*PROTEIN_GROUP_KEYS, "ratio", "copies")),
        rule,
        weight=weight,
    )
    return add_annotations(ratios, clean_peptides(peptide_hits, rules)).select(
        *PROTEIN_COLUMNS
    )
