"""Quality metrics for the peptide and protein identifications behind the ratios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratioquant.config import HitRules
from ratioquant.functions.numeric import is_finite, sum_or_zero
from ratioquant.operators.groups import join_dimension
from ratioquant.operators.measures import running_min, running_sum
from ratioquant.operators.ordered import add_running_global
from ratioquant.operators.quality import (
    clean_peptides,
    drop_decoys,
    is_decoy,
    within_tolerance,
)
from ratioquant.operators.sequences import find_occurrences, join_residues
from ratioquant.schema import ANNOTATION_COLUMNS, PROTEIN_GROUP_KEYS
from ratioquant.session import materialize


def compute_q_values(hits: DataFrame) -> DataFrame:
    """Compute a project-wide q-value for each scored hit by target-decoy estimation.

    The false discovery rate (FDR) at a score is the ratio of decoys to targets at or above it. A hit's
    ``q_value`` is the minimum FDR of any threshold that accepts it. Both are computed once per distinct score.
    """
    scored = hits.filter(is_finite("score")).select(
        "source_row", "sample", "score", is_decoy().alias("is_decoy")
    )
    decoy = F.col("is_decoy")
    score_counts = scored.groupBy("score").agg(
        F.count_if(decoy).alias("decoys"), F.count_if(~decoy).alias("targets")
    )
    cumulative = add_running_global(
        score_counts,
        [F.desc("score")],
        wrong=running_sum("decoys"),
        right=running_sum("targets"),
    )
    fdr_by_score = cumulative.select(
        "score", F.least(F.try_divide("wrong", "right"), F.lit(1.0)).alias("rate")
    )
    q_values = materialize(
        add_running_global(fdr_by_score, ["score"], q_value=running_min("rate")).drop(
            "rate"
        )
    )
    return join_dimension(scored, q_values, ["score"], "inner")


def compute_sequence_coverage(
    hits: DataFrame, catalog: DataFrame, rules: HitRules = HitRules()
) -> DataFrame:
    """Compute the fraction of each catalog protein's residues covered by each sample's peptides.

    Each peptide is located once, regardless of how many samples contain it. Intervals are aggregated
    by start position first, so the size of a window partition is bounded by the protein length.
    """
    join_keys = ["protein_entry", "peptide_seq"]
    valid_hits = drop_decoys(hits).filter(
        within_tolerance(F.col("precursor_ppm"), rules.precursor_ppm_limit)
    )
    sample_peptides = materialize(
        valid_hits.filter(F.col("peptide_seq") != "")
        .select("sample", *join_keys)
        .distinct()
    )
    position_cols = F.length("residues").alias("length"), find_occurrences(
        "residues", "peptide_seq"
    ).alias("starts")
    positions = materialize(
        join_residues(sample_peptides.select(*join_keys).distinct(), catalog).select(
            *join_keys, *position_cols
        )
    )
    start, end = F.col("start"), F.col("end")
    intervals = (
        join_dimension(sample_peptides, positions, join_keys, "inner")
        .select(
            *PROTEIN_GROUP_KEYS,
            "length",
            "peptide_seq",
            F.posexplode_outer("starts").alias("repeat", "start"),
        )
        .groupBy(*PROTEIN_GROUP_KEYS, "length", "start")
        .agg(
            F.max(start + F.length("peptide_seq")).alias("end"),
            F.count_if(F.coalesce("repeat", F.lit(0)) == 0).alias("peptides"),
        )
    )
    preceding_window = (
        Window.partitionBy(*PROTEIN_GROUP_KEYS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        end - F.greatest(start, F.max(end).over(preceding_window)), F.lit(0)
    )
    return (
        intervals.withColumn("new", newly_covered)
        .groupBy(*PROTEIN_GROUP_KEYS)
        .agg(
            F.sum("peptides").alias("peptides"),
            sum_or_zero("peptides", where=start.isNull()).alias("unplaced"),
            F.sum("new").alias("covered"),
            F.try_divide(F.sum("new"), F.max("length")).alias("coverage"),
        )
    )


def find_conflicting_annotations(
    hits: DataFrame, catalog: DataFrame, rules: HitRules = HitRules()
) -> DataFrame:
    """Find proteins with multiple annotations in a sample; report the first, most frequent and catalog values."""
    variants = (
        clean_peptides(hits, rules)
        .filter(F.col("protein_entry").isNotNull())
        .groupBy(*PROTEIN_GROUP_KEYS, *ANNOTATION_COLUMNS)
        .agg(
            F.count("*").alias("hits"),
            F.min(F.struct("replicate", "source_row")).alias("first_seen"),
        )
    )
    annotation = F.struct(*ANNOTATION_COLUMNS)
    proteins = variants.groupBy(*PROTEIN_GROUP_KEYS).agg(
        F.count("*").alias("annotations"),
        F.min_by(annotation, "first_seen").alias("first"),
        F.min_by(annotation, F.struct(-F.col("hits"), "first_seen")).alias("usual"),
    )
    accessions = catalog.select(
        "protein_entry", F.col("protein_accession").alias("catalog_accession")
    )
    return join_dimension(
        proteins.filter(F.col("annotations") > 1),
        accessions,
        ["protein_entry"],
        counted=hits,
    ).select(
        *PROTEIN_GROUP_KEYS,
        "annotations",
        *(
            F.col(f"{prefix}.protein_{field}").alias(f"{prefix}_{field}")
            for prefix in ("first", "usual")
            for field in ("accession", "description")
        ),
        F.col("first").eqNullSafe(F.col("usual")).alias("first_is_usual"),
        "catalog_accession",
    )
