"""Archive-wide summaries, each computed in a single pass with partial aggregates of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.analysis.totals import with_grand_total
from ratioquant.config import FenceRule
from ratioquant.operators.fences import fence_bounds
from ratioquant.operators.groups import join_dimension
from ratioquant.operators.quality import drop_decoys


def approximate_quartiles(
    values: DataFrame, rule: FenceRule = FenceRule(), rank_error: float = 0.001
) -> DataFrame:
    """Estimate each protein's quartiles and fences across samples, with relative rank error at most ``rank_error``."""
    protein_quartiles = values.groupBy("protein_entry").agg(
        F.count("*").alias("num_obs"),
        F.percentile_approx("ratio", [0.25, 0.5, 0.75], round(1 / rank_error)).alias(
            "quartiles"
        ),
    )
    q1, q2, q3 = (F.col("quartiles")[index] for index in range(3))
    lower, upper = fence_bounds(q1, q3, rule.iqr_factor)
    stat_cols = {"q1": q1, "median": q2, "q3": q3, "lower": lower, "upper": upper}
    return protein_quartiles.withColumns(stat_cols).drop("quartiles")


def approximate_identifications(
    hits: DataFrame, sample_sheet: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct protein, peptide and ion counts per study and overall using HyperLogLog sketches.

    The default precision has a standard error of 0.8%. The overall counts merge the per-study
    sketches to avoid rescanning the hits.
    """
    entity_keys = {
        "proteins": ["protein_entry"],
        "peptides": ["peptide_seq"],
        "ions": ["peptide_seq", "fragment_str"],
    }

    def build_sketch(columns: list[str]) -> Column:
        return F.hll_sketch_agg(
            F.when(F.concat(*columns).isNotNull(), F.xxhash64(*columns)), precision_bits
        )

    study_sketches = (
        join_dimension(
            drop_decoys(hits), sample_sheet.select("sample", "study"), ["sample"]
        )
        .groupBy("study")
        .agg(
            F.count("*").alias("hits"),
            *(
                build_sketch(columns).alias(name)
                for name, columns in entity_keys.items()
            ),
        )
    )
    totals = study_sketches.rollup("study").agg(
        F.when(F.grouping("study") == 1, "all").otherwise("study").alias("level"),
        F.sum("hits").alias("hits"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in entity_keys
        ),
    )
    count_cols = ("hits", *entity_keys)
    return with_grand_total(
        totals.select("level", "study", *count_cols), drop_decoys(hits), count_cols
    )


def find_frequent_peptides(hits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the peptides that account for at least ``min_share`` of all hits with a non-null peptide.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch would.
    """
    identified_hits = hits.filter(F.col("peptide_seq").isNotNull())
    counts = identified_hits.groupBy("peptide_seq").agg(
        F.count("*").alias("estimated_hits")
    )
    with_total = counts.withColumn(
        "total_hits", counts.agg(F.sum("estimated_hits")).scalar()
    )
    return with_total.filter(F.col("estimated_hits") / F.col("total_hits") >= min_share)
