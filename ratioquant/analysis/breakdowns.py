"""Protein ratios broken down by peptide or replicate, or computed from unique peptides only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.config import FenceRule, HitRules
from ratioquant.functions.numeric import coefficient_of_variation
from ratioquant.operators import fences
from ratioquant.operators.fences import has_passed
from ratioquant.operators.groups import group_by, join_dimension
from ratioquant.operators.measures import median, running_count
from ratioquant.operators.proteins import pool_hit_ratios
from ratioquant.operators.sequences import match_peptides_to_proteins
from ratioquant.schema import PROTEIN_GROUP_KEYS, SUMMARY_COLUMNS
from ratioquant.session import materialize


def ratios_by_peptide(values: DataFrame, rule: FenceRule = FenceRule()) -> DataFrame:
    """Filter outliers per peptide and compare each peptide's median to the median across its protein's peptides."""
    identified_values = values.filter(F.col("peptide_seq").isNotNull())
    protein_groups = group_by(identified_values, *PROTEIN_GROUP_KEYS)
    summaries = fences.summarize(
        identified_values, protein_groups.refine(identified_values, "peptide_seq"), rule
    )
    peptides, protein_groups = protein_groups.recount(
        summaries.filter(F.col("num_obs") > 0).select(
            *PROTEIN_GROUP_KEYS, "peptide_seq", *SUMMARY_COLUMNS
        )
    )
    with_protein_stats = protein_groups.attach(
        peptides, peptides=F.count("*"), usual=median("median")
    )
    return with_protein_stats.withColumn(
        "relative_ratio", F.try_divide("median", "usual")
    ).drop("usual")


def ratios_by_replicate(
    peptide_hits: DataFrame, fragment_hits: DataFrame, rules: HitRules = HitRules()
) -> DataFrame:
    """Return each protein's median ratio in its first three replicates, and the spread across all replicates."""
    values, weight = pool_hit_ratios(peptide_hits, fragment_hits, rules)
    ratios = materialize(
        values.select(*PROTEIN_GROUP_KEYS, "replicate", "ratio", "copies")
    )
    protein_groups = group_by(ratios, *PROTEIN_GROUP_KEYS)
    medians = protein_groups.refine(ratios, "replicate").aggregate(
        ratios, value=median("ratio", weight)
    )
    medians, protein_groups = protein_groups.recount(medians)
    pivoted_medians = (
        F.max(F.when(F.col("place") == position, F.col("value"))).alias(
            f"{name}_median"
        )
        for position, name in enumerate(("first", "second", "third"), start=1)
    )
    return (
        protein_groups.running(medians, ["replicate"], place=running_count())
        .groupBy(*PROTEIN_GROUP_KEYS)
        .agg(
            F.count("*").alias("replicates"),
            *pivoted_medians,
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.when(F.count("*") > 1, coefficient_of_variation("value")).alias(
                "between_cv"
            ),
        )
    )


def ratios_from_unique_peptides(
    values: DataFrame, catalog: DataFrame, rule: FenceRule = FenceRule()
) -> DataFrame:
    """Quantify proteins using only peptides that occur in exactly one catalog protein."""
    matches_by_peptide = match_peptides_to_proteins(values, catalog).groupBy(
        "peptide_seq"
    )
    unique_protein = F.when(F.count("*") == 1, F.min("protein_entry"))
    unique_peptides = materialize(
        matches_by_peptide.agg(unique_protein.alias("protein_entry")).dropna()
    )
    filtered_values = join_dimension(
        values, unique_peptides, ["peptide_seq", "protein_entry"], "semi"
    )
    passed_peptide_count = F.count_distinct(F.when(has_passed(), F.col("peptide_seq")))
    summaries = fences.summarize(
        filtered_values,
        group_by(filtered_values, *PROTEIN_GROUP_KEYS),
        rule,
        peptides=passed_peptide_count,
    )
    return summaries.filter(F.col("num_obs") > 0).select(
        *PROTEIN_GROUP_KEYS, "peptides", *SUMMARY_COLUMNS
    )
