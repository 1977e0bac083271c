"""Diagnostics for hit cleaning and pairing: rejection counts, pairing yield and sensitivity to ppm limits."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratioquant.analysis.totals import with_grand_total
from ratioquant.config import HitRules
from ratioquant.functions.numeric import finite_or_null, is_true, sum_or_zero
from ratioquant.operators import quality
from ratioquant.operators.groups import group_by, join_dimension
from ratioquant.operators.measures import median
from ratioquant.operators.pairing import (
    match_compatibility_class,
    match_ok,
    compute_weighted_ratios,
)
from ratioquant.operators.quality import HEAVY, LIGHT, clean_fragments, clean_peptides
from ratioquant.schema import ION_KEYS, PROTEIN_GROUP_KEYS, RUN_KEYS
from ratioquant.session import materialize


def compute_fragment_funnel(hits: DataFrame, rules: HitRules = HitRules()) -> DataFrame:
    """Count each run's rejected fragment hits by first failed check, and its remaining hits by channel."""
    checks = quality.fragment_checks(rules)
    kept_label = F.when(quality.is_heavy(rules), "kept_heavy").otherwise("kept_light")
    classified_hits = hits.withColumn(
        "fate", F.coalesce(quality.first_failed_check(checks), kept_label)
    )
    outcome_counts = (
        F.count_if(F.col("fate") == outcome).alias(outcome)
        for outcome in (*checks, "kept_heavy", "kept_light")
    )
    return classified_hits.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("hits"), *outcome_counts
    )


def compute_peptide_rollup(
    hits: DataFrame, sample_sheet: DataFrame, rules: HitRules = HitRules()
) -> DataFrame:
    """Count peptide hits by outcome, and the proteins and peptides kept, per run, sample, study and overall.

    Hits are pre-aggregated by run and peptide, so that the rollup expands far fewer rows.
    """
    checks = quality.peptide_checks(rules)
    outcome = F.col("fate")
    hit_counts = (
        hits.withColumn(
            "fate", F.coalesce(quality.first_failed_check(checks), F.lit("kept"))
        )
        .withColumns(
            {
                name: F.when(outcome == "kept", F.col(name))
                for name in ("protein_entry", "peptide_seq")
            }
        )
        .groupBy(*RUN_KEYS, "fate", "protein_entry", "peptide_seq")
        .count()
    )
    level = F.lit(["run", "sample", "study", "all"])[F.bit_count(F.grouping_id())]
    totals = (
        join_dimension(
            hit_counts, sample_sheet.select("sample", "study"), ["sample"], counted=hits
        )
        .rollup("study", *RUN_KEYS)
        .agg(
            level.alias("level"),
            F.sum("count").alias("hits"),
            *(
                sum_or_zero("count", where=outcome == name).alias(name)
                for name in (*checks, "kept")
            ),
            F.count_distinct("protein_entry").alias("proteins"),
            F.count_distinct("peptide_seq").alias("peptides"),
        )
    )
    count_cols = ("hits", *checks, "kept", "proteins", "peptides")
    return with_grand_total(
        totals.select("level", "study", *RUN_KEYS, *count_cols), hits, count_cols
    )


def compute_pairing_yield(hits: DataFrame, rules: HitRules = HitRules()) -> DataFrame:
    """Summarize each run's pairs, unpaired hits and the join fan-out caused by repeated ions.

    An ion's pair count is the product of its heavy and light hit counts, so pairs are never materialized.
    """
    heavy, light = F.col("heavy"), F.col("light")
    ion_counts = (
        clean_fragments(hits, rules)
        .groupBy(
            *ION_KEYS, match_compatibility_class("match_type", rules).alias("class")
        )
        .agg(
            *(
                F.count_if(F.col("channel") == channel).alias(channel.lower())
                for channel in (HEAVY, LIGHT)
            )
        )
        .groupBy(*ION_KEYS)
        .agg(
            F.sum(heavy).alias("heavy"),
            F.sum(light).alias("light"),
            sum_or_zero(heavy * light, where=F.col("class").isNotNull()).alias(
                "compatible"
            ),
        )
    )
    return ion_counts.groupBy(*RUN_KEYS).agg(
        F.sum(heavy).alias("heavy_hits"),
        F.sum(light).alias("light_hits"),
        sum_or_zero(heavy, where=light == 0).alias("heavy_unpaired"),
        sum_or_zero(light, where=heavy == 0).alias("light_unpaired"),
        F.sum(heavy * light).alias("pairs"),
        F.sum("compatible").alias("compatible_pairs"),
        F.count_if(heavy * light > 1).alias("multiplied_ions"),
        F.max(heavy * light).alias("most_pairs"),
    )


def summarize_match_types(hits: DataFrame, rules: HitRules = HitRules()) -> DataFrame:
    """Compute the pair count, sample count and median ratio for each combination of heavy and light match type."""
    match_type_cols = ("match_type_heavy", "match_type_light")
    ratios, weight = compute_weighted_ratios(hits, rules)
    ratios = materialize(
        ratios.select(*match_type_cols, "sample", "pair_ratio", "copies")
    )
    match_type_stats = group_by(ratios, *match_type_cols).aggregate(
        ratios,
        pairs=F.sum("copies"),
        samples=F.count_distinct("sample"),
        median_ratio=median("pair_ratio", weight),
    )
    share = F.col("pairs") / ratios.agg(F.sum("copies")).scalar()
    return match_type_stats.select(
        *match_type_cols,
        match_ok(rules).alias("match_ok"),
        "pairs",
        "samples",
        share.alias("share"),
        "median_ratio",
    )


def sweep_ppm_limits(
    hits: DataFrame,
    precursor_limits: Sequence[float] = (5, 10, 20),
    product_limits: Sequence[float] = (10, 20, 40),
    rules: HitRules = HitRules(),
) -> DataFrame:
    """Count clean hits, compatible pairs and proteins for every combination of ppm limits in a single pass."""
    settings = dict(enumerate(product(precursor_limits, product_limits)))
    loosest_rules = replace(
        rules,
        precursor_ppm_limit=max(precursor_limits),
        product_ppm_limit=max(product_limits),
    )
    ion_aggs, protein_aggs, total_aggs = [], [], []
    for index, (precursor_limit, product_limit) in settings.items():
        within_limits = quality.within_tolerance(
            F.col("precursor_ppm"), precursor_limit
        )
        within_limits &= quality.within_tolerance(F.col("product_ppm"), product_limit)
        heavy_col, light_col, clean_col, pairs_col = (
            f"{name}_{index}" for name in ("heavy", "light", "clean", "pairs")
        )
        ion_aggs += [
            F.count_if(within_limits & (F.col("channel") == HEAVY)).alias(heavy_col),
            F.count_if(within_limits & (F.col("channel") == LIGHT)).alias(light_col),
        ]
        protein_aggs += [
            F.sum(F.col(heavy_col) + F.col(light_col)).alias(clean_col),
            sum_or_zero(
                F.col(heavy_col) * F.col(light_col), where=F.col("class").isNotNull()
            ).alias(pairs_col),
        ]
        total_aggs.append(
            F.struct(
                F.lit(precursor_limit).alias("precursor_limit"),
                F.lit(product_limit).alias("product_limit"),
                sum_or_zero(clean_col).alias("clean_hits"),
                sum_or_zero(pairs_col).alias("pairs"),
                F.count_if(
                    F.col("protein_entry").isNotNull() & (F.col(pairs_col) > 0)
                ).alias("proteins"),
            )
        )
    ion_counts = (
        clean_fragments(hits, loosest_rules)
        .groupBy(
            *ION_KEYS, match_compatibility_class("match_type", rules).alias("class")
        )
        .agg(*ion_aggs)
    )
    protein_counts = ion_counts.groupBy(*PROTEIN_GROUP_KEYS).agg(*protein_aggs)
    return protein_counts.agg(F.array(*total_aggs).alias("settings")).select(
        F.inline("settings")
    )


def single_channel_proteins(
    peptide_hits: DataFrame, fragment_hits: DataFrame, rules: HitRules = HitRules()
) -> DataFrame:
    """Find each sample's proteins whose clean fragments are all heavy or all light, and so cannot be paired."""
    peptide_stats = (
        clean_fragments(fragment_hits, rules)
        .filter(F.col("protein_entry").isNotNull())
        .groupBy(*PROTEIN_GROUP_KEYS, "replicate", "peptide_seq")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("channel") == HEAVY).alias("heavy"),
            F.sum(finite_or_null("intensity")).alias("intensity"),
        )
    )
    heavy_count = F.sum("heavy")
    hit_count = F.sum("hits")
    protein_stats = peptide_stats.groupBy(*PROTEIN_GROUP_KEYS).agg(
        F.when(heavy_count == hit_count, HEAVY)
        .when(heavy_count == 0, LIGHT)
        .alias("channel"),
        hit_count.alias("hits"),
        F.count_distinct("replicate").alias("replicates"),
        F.count_distinct("peptide_seq").alias("peptides"),
        F.sum("intensity").alias("total_intensity"),
    )
    proteins_with_ratio = (
        clean_peptides(peptide_hits, rules).select(*PROTEIN_GROUP_KEYS).distinct()
    )
    return (
        protein_stats.filter(F.col("channel").isNotNull())
        .join(
            proteins_with_ratio.withColumn("has_peptide_ratio", F.lit(True)),
            list(PROTEIN_GROUP_KEYS),
            "left",
        )
        .withColumn("has_peptide_ratio", is_true(F.col("has_peptide_ratio")))
    )
