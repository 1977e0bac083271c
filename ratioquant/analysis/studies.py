"""Comparisons of filtered protein ratios between the samples of a study."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.config import FenceRule
from ratioquant.functions.distributions import hypergeometric_pmf, student_t_two_sided
from ratioquant.functions.numeric import is_true, has_multiple_values
from ratioquant.operators import comoments
from ratioquant.operators.groups import Groups, group_by, join_dimension
from ratioquant.operators.measures import median, running_count, running_min
from ratioquant.operators.ordered import top_n_per_group
from ratioquant.operators.proteins import summarize_filtered_ratios
from ratioquant.schema import PROTEIN_GROUP_KEYS
from ratioquant.session import materialize
from ratioquant.sources.store import Store

TREATED, CONTROL = "treated", "control"
STUDY_PROTEIN_KEYS = ("study", "protein_entry")


def normalized_arm() -> Column:
    """Return the sample sheet's ``arm`` column, trimmed and lowercased."""
    return F.lower(F.trim("arm"))


def swap_corrected_log2(ratio_col: str) -> Column:
    """Return the log2 of a ratio, negated for label-swapped samples."""
    return F.when(F.col("label_swap"), -F.log2(ratio_col)).otherwise(F.log2(ratio_col))


def with_study_design(
    df: DataFrame, sample_sheet: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each sample's ``study``, ``arm`` and ``label_swap`` from the sample sheet."""
    return join_dimension(
        df, sample_sheet.select("sample", "study", "arm", "label_swap"), ["sample"], how
    )


def normalize(
    values_df: DataFrame, sample_sheet: DataFrame, rule: FenceRule = FenceRule()
) -> DataFrame:
    """Convert filtered protein medians to swap-corrected log2 ratios and median-center them per sample.

    Most proteins do not change, so a sample's median estimates its mixing error.
    """
    sample_groups = group_by(values_df, "sample")
    ratios_df = summarize_filtered_ratios(
        values_df, rule, sample_groups.refine(values_df, "protein_entry")
    )
    ratios_df, sample_groups = sample_groups.recount(
        ratios_df.filter(F.col("median") > 0).select(*PROTEIN_GROUP_KEYS, "median")
    )
    design_df = sample_sheet.select("sample", "study", "arm", "label_swap")
    log_ratios_df = sample_groups.lookup(ratios_df, design_df).withColumn(
        "log_ratio", swap_corrected_log2("median")
    )
    centered = F.col("log_ratio") - F.col("mixing_error")
    return sample_groups.attach(log_ratios_df, mixing_error=median("log_ratio")).select(
        *PROTEIN_GROUP_KEYS,
        "study",
        "arm",
        "label_swap",
        "log_ratio",
        centered.alias("centered"),
    )


def build_matrix_cells(proteins_df: DataFrame, sample_sheet: DataFrame) -> DataFrame:
    """Return each study's protein-by-sample matrix in long format, with one row per observed cell."""
    sample_studies_df = sample_sheet.filter(F.col("study").isNotNull()).select(
        "sample", "study"
    )
    return materialize(
        join_dimension(
            proteins_df.select(*PROTEIN_GROUP_KEYS, "median"),
            sample_studies_df,
            ["sample"],
            "inner",
        )
    )


def build_ratio_matrix(cells_df: DataFrame) -> DataFrame:
    """Return one row per study and protein, with its medians aligned to the study's sorted ``samples``.

    The arrays hold one element per sample in the study. For very large studies, use the long-format cells instead.
    """
    study_samples_df = materialize(
        cells_df.groupBy("study").agg(
            F.sort_array(F.collect_set("sample")).alias("samples")
        )
    )
    positions_df = study_samples_df.select(
        F.posexplode("samples").alias("place", "sample")
    )
    sparse_rows_df = materialize(
        join_dimension(cells_df, positions_df, ["sample"], "inner")
        .groupBy(*STUDY_PROTEIN_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("place", "median"))).alias("cells"))
    )

    def null_array(length: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("double"), length)

    def left_pad_with_nulls(cell: Column, index: Column) -> Column:
        previous_position = F.coalesce(F.get("cells", index - 1)["place"], F.lit(-1))
        return F.array_append(
            null_array(cell["place"] - previous_position - 1), cell["median"]
        )

    num_trailing_nulls = F.size("samples") - F.element_at("cells", -1)["place"] - 1
    return (
        group_by(sparse_rows_df, "study")
        .lookup(sparse_rows_df, study_samples_df, "inner")
        .select(
            *STUDY_PROTEIN_KEYS,
            "samples",
            F.concat(
                F.flatten(F.transform("cells", left_pad_with_nulls)),
                null_array(num_trailing_nulls),
            ).alias("ratios"),
            F.size("cells").cast("long").alias("present"),
            (F.size("cells") / F.size("samples")).alias("completeness"),
        )
    )


def write_matrices(cells_df: DataFrame, output: str) -> None:
    """Write the matrix cells as Parquet, partitioned by study and sorted by protein and sample."""
    sort_cols = ["protein_entry", "sample"]
    sorted_df = (
        group_by(cells_df, "study")
        .arrange(cells_df, sort_cols)
        .sortWithinPartitions("study", *sort_cols)
    )
    with Store(cells_df.sparkSession, output).commit() as version_dir:
        sorted_df.write.partitionBy("study").parquet(f"{version_dir}/matrices")


def get_top_changed_proteins(proteins_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` up- and down-regulated proteins per sample, breaking ties by observation count."""
    ratio = F.col("median")
    direction = F.when(ratio > 1, "up").when((ratio >= 0) & (ratio < 1), "down")
    changed_df = proteins_df.withColumn("direction", direction).filter(
        F.col("direction").isNotNull()
    )
    order_by = [
        F.when(ratio > 1, -ratio).otherwise(ratio),
        F.desc("num_obs"),
        "protein_entry",
    ]
    return top_n_per_group(changed_df, ["sample", "direction"], order_by, count).select(
        "sample",
        "direction",
        "place",
        "protein_entry",
        "protein_description",
        "median",
        "num_obs",
    )


def adjust_p_values(tests_df: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of ``p_value`` over each study's proteins."""
    tests_df = materialize(tests_df)
    p_value_desc = [F.desc("p_value"), "protein_entry"]

    def add_q_values(df: DataFrame, study_groups: Groups) -> DataFrame:
        ranked_df = study_groups.running(
            study_groups.attach(df, _tests=F.count("*")),
            p_value_desc,
            _weaker=running_count(),
        )
        scaled_p_value = F.col("p_value") * (
            F.col("_tests") / (F.col("_tests") - F.col("_weaker") + 1)
        )
        return study_groups.running(
            ranked_df, p_value_desc, q_value=running_min(scaled_p_value)
        ).drop("_tests", "_weaker")

    return group_by(tests_df, "study").apply(tests_df, add_q_values)


def compare_arms(normalized_df: DataFrame) -> DataFrame:
    """Run Welch's t-test of treated against control for each study and protein with at least two values per arm."""

    def summarize_arm(arm: str) -> Column:
        value = F.when(normalized_arm() == arm, F.col("centered"))
        variance_of_mean = F.when(
            has_multiple_values(value), F.try_divide(F.var_samp(value), F.count(value))
        ).otherwise(0.0)
        return F.struct(
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            variance_of_mean.alias("error"),
        ).alias(arm)

    treated, control = F.col(TREATED), F.col(CONTROL)
    arm_stats_df = (
        normalized_df.filter(F.col("study").isNotNull())
        .groupBy(*STUDY_PROTEIN_KEYS)
        .agg(*map(summarize_arm, (TREATED, CONTROL)))
    )
    squared_std_error = treated["error"] + control["error"]
    mean_difference = treated["mean"] - control["mean"]
    degrees_of_freedom = 1 / sum(
        (stats["error"] / squared_std_error) ** 2 / (stats["n"] - 1)
        for stats in (treated, control)
    )
    tests_df = arm_stats_df.filter(
        (treated["n"] >= 2) & (control["n"] >= 2) & (squared_std_error > 0)
    ).select(
        *STUDY_PROTEIN_KEYS,
        treated["n"].alias("n_treated"),
        control["n"].alias("n_control"),
        mean_difference.alias("difference"),
        (mean_difference / F.sqrt(squared_std_error)).alias("t_value"),
        degrees_of_freedom.alias("degrees"),
    )
    p_value = student_t_two_sided(F.col("t_value"), F.col("degrees"))
    return adjust_p_values(tests_df.withColumn("p_value", p_value))


def compare_label_swaps(normalized_df: DataFrame) -> DataFrame:
    """Decompose each protein's change in treated samples into a true ``effect`` and a ``label_bias``."""
    is_swapped = is_true(F.col("label_swap"))
    centered = F.col("centered")
    means_df = (
        normalized_df.filter(F.col("study").isNotNull() & (normalized_arm() == TREATED))
        .groupBy(*STUDY_PROTEIN_KEYS)
        .agg(
            F.count_if(~is_swapped).alias("n_forward"),
            F.count_if(is_swapped).alias("n_swapped"),
            F.avg(F.when(~is_swapped, centered)).alias("forward_mean"),
            F.avg(F.when(is_swapped, centered)).alias("swapped_mean"),
        )
    )
    forward_mean = F.col("forward_mean")
    swapped_mean = F.col("swapped_mean")
    return means_df.filter(F.least("n_forward", "n_swapped") > 0).withColumns(
        {
            "effect": (forward_mean + swapped_mean) / 2,
            "label_bias": (forward_mean - swapped_mean) / 2,
            "consistent": F.signum(forward_mean) * F.signum(swapped_mean) > 0,
        }
    )


def correlate_samples(normalized_df: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute the pairwise correlation and RMS difference of a study's samples over their shared proteins."""
    cells_df = normalized_df.filter(F.col("study").isNotNull()).select(
        "study", "sample", "protein_entry", "centered"
    )
    partial_moments_df = comoments.compute_tiled_moments(
        cells_df.toDF("matrix", "item", "feature", "value")
    )
    moments_df = comoments.merged_moments(partial_moments_df, matrix=F.max("matrix"))
    return moments_df.filter(F.col("shared") >= min_shared).select(
        F.col("item_a").alias("sample_a"),
        F.col("item_b").alias("sample_b"),
        F.col("matrix").alias("study"),
        F.col("shared").alias("shared_proteins"),
        comoments.pearson_correlation().alias("correlation"),
        comoments.rms_difference().alias("rms_difference"),
    )


def correlate_proteins(
    normalized_df: DataFrame, min_shared: int = 3, tile_samples: int = 2048
) -> DataFrame:
    """Compute the pairwise correlation of proteins over their shared samples, across all studies.

    Small studies are packed whole into shared tiles and counted per tile. Only a study with more than
    ``tile_samples / 4`` samples is processed as a separate matrix.
    """
    cells_df = materialize(
        normalized_df.select("study", *PROTEIN_GROUP_KEYS, "centered")
    )
    study = F.col("study")
    is_large = F.col("samples") > tile_samples / 4
    study_sizes_df = materialize(
        cells_df.groupBy(study).agg(F.count_distinct("sample").alias("samples"))
    )
    with_sizes_df = join_dimension(cells_df, study_sizes_df, ["study"])
    routed_df = with_sizes_df.select(
        F.when(is_large, study),
        F.when(~is_large, study),
        "protein_entry",
        "sample",
        "centered",
    )
    renamed_df = routed_df.toDF("matrix", "cohort", "item", "feature", "value")
    partial_moments_df = comoments.compute_tiled_moments(
        renamed_df, tile_features=tile_samples
    )
    moments_df = comoments.merged_moments(
        partial_moments_df, studies=F.sum("cohorts") + F.count_distinct("matrix")
    )
    return moments_df.filter(F.col("shared") >= min_shared).select(
        F.col("item_a").alias("protein_a"),
        F.col("item_b").alias("protein_b"),
        F.col("shared").alias("shared_samples"),
        "studies",
        comoments.pearson_correlation().alias("correlation"),
    )


def compute_pathway_enrichment(
    normalized_df: DataFrame, catalog: DataFrame, min_change: float = 1.0
) -> DataFrame:
    """Run an exact hypergeometric test for over-representation of changed proteins, per study and pathway."""
    proteins_df = materialize(
        normalized_df.filter(F.col("study").isNotNull() & (normalized_arm() == TREATED))
        .groupBy(*STUDY_PROTEIN_KEYS)
        .agg((F.abs(F.avg("centered")) >= min_change).alias("is_changed"))
    )
    memberships_df = catalog.select(
        "protein_entry", F.array_distinct(F.array_compact("pathways")).alias("pathways")
    )
    universe_df = join_dimension(
        proteins_df, memberships_df, ["protein_entry"], "inner"
    )
    study_counts_df = universe_df.groupBy("study").agg(
        F.count("*").alias("universe"), F.count_if("is_changed").alias("changed")
    )
    pathway_counts_df = (
        universe_df.select(
            "study", "is_changed", F.explode("pathways").alias("pathway")
        )
        .groupBy("study", "pathway")
        .agg(
            F.count("*").alias("members"),
            F.count_if("is_changed").alias("changed_members"),
        )
    )
    changed_members = F.col("changed_members")
    tail_outcomes = F.when(
        changed_members > 0, F.sequence(changed_members, F.least("members", "changed"))
    )
    pmf = hypergeometric_pmf(
        F.col("outcome"), F.col("universe"), F.col("changed"), F.col("members")
    )
    return (
        pathway_counts_df.join(study_counts_df, "study")
        .withColumn("outcome", F.explode_outer(tail_outcomes))
        .withColumn("mass", F.when(changed_members > 0, pmf).otherwise(1.0))
        .groupBy(
            "study", "pathway", "universe", "changed", "members", "changed_members"
        )
        .agg(F.least(F.sum("mass"), F.lit(1.0)).alias("p_value"))
    )
