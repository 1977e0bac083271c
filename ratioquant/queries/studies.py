"""Queries that compare samples and their proteins within and across studies."""

from pyspark.sql import DataFrame, SparkSession

from ratioquant.analysis import mixed_model, studies
from ratioquant.learning import imputation, profiles
from ratioquant.operators.proteins import pool_hit_ratios, quantify_hits
from ratioquant.queries.inputs import (
    FILTERED_RATIOS_SQL,
    read_hit_tables,
    read_pooled_observations,
)
from ratioquant.queries.quantification import QUANTIFY_PROJECT_SQL
from ratioquant.session import get_output_dir
from ratioquant.sources.tables import read_table


def _read_normalized_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return studies.normalize(
        read_pooled_observations(spark, folder),
        read_table(spark, folder, "sample_sheet"),
    )


_NORMALIZED_SQL = f"""
SELECT *, log_ratio - median(log_ratio) OVER (PARTITION BY sample) AS centered FROM (
    SELECT sample, protein_entry, study, arm, lower(trim(arm)) AS role, coalesce(label_swap, false) AS swapped,
        CASE WHEN label_swap THEN -1 ELSE 1 END * log2(median) AS log_ratio
    FROM ({FILTERED_RATIOS_SQL}) LEFT JOIN sample_sheet USING (sample) WHERE median > 0)"""


def normalized_protein_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return filtered log2 ratios, corrected for label swaps and median-centered to remove mixing errors."""
    return _read_normalized_ratios(spark, folder).drop("label_swap")


NORMALIZED_PROTEIN_RATIOS_SQL = (
    f"SELECT * EXCLUDE (role, swapped) FROM ({_NORMALIZED_SQL})"
)


def protein_ratio_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each study's protein-by-sample matrix of filtered ratios, including missing values."""
    cells = studies.build_matrix_cells(
        quantify_hits(*read_hit_tables(spark, folder)),
        read_table(spark, folder, "sample_sheet"),
    )
    studies.write_matrices(cells, get_output_dir(spark))
    return studies.build_ratio_matrix(cells)


PROTEIN_RATIO_MATRIX_SQL = f"""
WITH cells AS (FROM ({QUANTIFY_PROJECT_SQL}) JOIN sample_sheet USING (sample) WHERE study IS NOT NULL)
SELECT study, protein_entry, list(sample ORDER BY sample) AS samples, list(median ORDER BY sample) AS ratios,
    count(median) AS present, count(median) / count(*) AS completeness
FROM (SELECT DISTINCT study, sample FROM cells) JOIN (SELECT DISTINCT study, protein_entry FROM cells) USING (study)
LEFT JOIN cells USING (study, sample, protein_entry) GROUP BY study, protein_entry"""


def top_changed_proteins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five upregulated and top five downregulated proteins per sample."""
    return studies.get_top_changed_proteins(
        quantify_hits(*read_hit_tables(spark, folder))
    )


TOP_CHANGED_PROTEINS_SQL = f"""
SELECT sample, if(median > 1, 'up', 'down') AS direction, row_number() OVER (
        PARTITION BY sample, direction ORDER BY if(median > 1, -median, median), num_obs DESC,
        protein_entry)::INT AS place,
    protein_entry, protein_description, median, num_obs
FROM ({QUANTIFY_PROJECT_SQL}) WHERE median >= 0 AND median <> 1 QUALIFY place <= 5"""


def differential_proteins(spark: SparkSession, folder: str) -> DataFrame:
    """Run Welch's t-test of treated versus control for each study and protein, with q-values."""
    return studies.compare_arms(_read_normalized_ratios(spark, folder))


def mixed_model_protein_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate treatment effects with a mixed model of all ratios, nested in peptides, replicates and samples."""
    ratios_df, weight = pool_hit_ratios(*read_hit_tables(spark, folder))
    return mixed_model.estimate_fold_changes(
        ratios_df, read_table(spark, folder, "sample_sheet"), weight
    )


def label_swap_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each protein changes in the same direction when the light and heavy labels are swapped."""
    return studies.compare_label_swaps(_read_normalized_ratios(spark, folder))


LABEL_SWAP_CONSISTENCY_SQL = f"""
SELECT study, protein_entry, count(*) FILTER (NOT swapped) AS n_forward, count(*) FILTER (swapped) AS n_swapped,
    avg(centered) FILTER (NOT swapped) AS forward_mean, avg(centered) FILTER (swapped) AS swapped_mean,
    (forward_mean + swapped_mean) / 2 AS effect, (forward_mean - swapped_mean) / 2 AS label_bias,
    forward_mean > 0 AND swapped_mean > 0 OR forward_mean < 0 AND swapped_mean < 0 AS consistent
FROM ({_NORMALIZED_SQL}) WHERE study IS NOT NULL AND role = 'treated'
GROUP BY study, protein_entry HAVING n_forward > 0 AND n_swapped > 0"""


def sample_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise sample correlations within each study to detect failed or mislabelled samples."""
    return studies.correlate_samples(_read_normalized_ratios(spark, folder))


_CORRELATION_SQL = """CASE WHEN min(a.centered) < max(a.centered) AND min(b.centered) < max(b.centered)
    THEN corr(a.centered, b.centered) END AS correlation"""

SAMPLE_CORRELATION_SQL = f"""
WITH cells AS ({_NORMALIZED_SQL})
SELECT a.sample AS sample_a, b.sample AS sample_b, study, count(*) AS shared_proteins, {_CORRELATION_SQL},
    sqrt(avg(pow(a.centered - b.centered, 2))) AS rms_difference
FROM cells a JOIN cells b USING (study, protein_entry) WHERE a.sample < b.sample GROUP BY ALL HAVING count(*) >= 3"""


def protein_coregulation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise protein correlations over the samples that contain both proteins."""
    return studies.correlate_proteins(_read_normalized_ratios(spark, folder))


PROTEIN_COREGULATION_SQL = f"""
WITH cells AS ({_NORMALIZED_SQL})
SELECT a.protein_entry AS protein_a, b.protein_entry AS protein_b, count(*) AS shared_samples,
    count(DISTINCT a.study) AS studies, {_CORRELATION_SQL}
FROM cells a JOIN cells b USING (sample) WHERE a.protein_entry < b.protein_entry GROUP BY ALL HAVING count(*) >= 3"""


def pathway_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Test each pathway for over-representation among each study's changed proteins."""
    return studies.compute_pathway_enrichment(
        _read_normalized_ratios(spark, folder),
        read_table(spark, folder, "protein_catalog"),
    )


def _log_binomial_sql(n: str, k: str) -> str:
    return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"


PATHWAY_ENRICHMENT_SQL = f"""
WITH proteins AS (
    SELECT *, count(*) OVER per_study AS universe, count(*) FILTER (is_changed) OVER per_study AS changed FROM (
        SELECT study, protein_entry, abs(avg(centered)) >= 1 AS is_changed FROM ({_NORMALIZED_SQL})
        WHERE study IS NOT NULL AND role = 'treated' GROUP BY ALL)
    JOIN protein_catalog USING (protein_entry) WINDOW per_study AS (PARTITION BY study))
SELECT *, if(changed_members = 0, 1, list_sum(list_transform(generate_series(changed_members, least(members, changed)),
    lambda k: exp({_log_binomial_sql("changed", "k")} + {_log_binomial_sql("universe - changed", "members - k")}
        - {_log_binomial_sql("universe", "members")})))) AS p_value
FROM (
    SELECT study, pathway, universe, changed, count(*) AS members, count(*) FILTER (is_changed) AS changed_members
    FROM (SELECT *, unnest(list_distinct(pathways)) AS pathway FROM proteins) GROUP BY ALL)"""


def cluster_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Group samples into four clusters by protein profile."""
    return profiles.cluster(
        _read_normalized_ratios(spark, folder), get_output_dir(spark)
    )


def sample_principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Project samples onto the first three principal components to reveal batch effects and outliers."""
    return profiles.compute_principal_components(
        _read_normalized_ratios(spark, folder), get_output_dir(spark)
    )


def impute_missing_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in each study's protein-by-sample matrix with model predictions."""
    return imputation.impute(
        _read_normalized_ratios(spark, folder), get_output_dir(spark)
    )
