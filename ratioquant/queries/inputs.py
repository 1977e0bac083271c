"""Shared query inputs and their SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from ratioquant.config import ExportNaming
from ratioquant.operators import observations
from ratioquant.sources.tables import read_tables

# The facility's export file prefix and the QC standard it injects between samples.
EXPORT_NAMING = ExportNaming(prefix="EXP_")
QC_STANDARD_SAMPLE = "QCSTD"


def read_hit_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "peptide_hits", "fragment_hits")


def read_merged_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "merged_peptides", "merged_pairs")


def read_merged_observations(spark: SparkSession, folder: str) -> DataFrame:
    return observations.combine(*read_merged_tables(spark, folder))


def read_pooled_observations(spark: SparkSession, folder: str) -> DataFrame:
    return observations.pool_observations(*read_merged_tables(spark, folder))


NOT_DECOY_SQL = "db_type IS DISTINCT FROM 'Reverse'"
ION_SQL = "sample, replicate, protein_entry, peptide_seq, fragment_str, fragment_seq"
CHANNEL_SQL = "CASE WHEN contains(modification, 'SILAC') THEN 'Heavy' ELSE 'Light' END"
FRAGMENT_COLUMNS_SQL = """protein_entry, db_type, match_type, modification, peptide_seq, fragment_type, fragment_index,
    loss_type, fragment_str, fragment_seq, fragment_site, intensity, product_ppm, precursor_ppm"""
SUMMARY_SQL = """quantile_cont(ratio, 0.5) AS median, avg(ratio) AS mean, stddev_samp(ratio) AS std,
    stddev_pop(ratio) / nullif(avg(ratio), 0) AS cv, count(ratio) AS num_obs"""
STATISTICS_SQL = "median, mean, std, cv, num_obs, q1, q3, iqr, lower, upper"

CLEAN_PEPTIDES_SQL = f"SELECT * FROM peptide_hits WHERE {NOT_DECOY_SQL} AND abs(precursor_ppm) < 10 AND isfinite(ratio)"

INTACT_FRAGMENTS_SQL = f"""
SELECT *, {CHANNEL_SQL} AS channel FROM fragment_hits
WHERE fragment_type IS DISTINCT FROM 'b' AND {NOT_DECOY_SQL} AND loss_type = 'None'"""

CLEAN_FRAGMENTS_SQL = (
    f"{INTACT_FRAGMENTS_SQL} AND abs(product_ppm) < 20 AND abs(precursor_ppm) < 10"
)

OBSERVATIONS_SQL = """
SELECT * REPLACE (CASE WHEN isfinite(ratio) THEN ratio END AS ratio) FROM (
    SELECT 'P' AS obs_type, * FROM merged_peptides
    UNION ALL BY NAME
    SELECT 'F' AS obs_type, * EXCLUDE (pair_ratio), pair_ratio AS ratio, fragment_str AS peptide_mhp
    FROM merged_pairs)"""

VALUES_SQL = f"SELECT * FROM ({OBSERVATIONS_SQL}) WHERE protein_entry IS NOT NULL AND ratio IS NOT NULL"


def paired_sql(labelled_hits_sql: str, join_type: str = "JOIN") -> str:
    """Build SQL that joins heavy hits to light hits and adds their ratio and match type compatibility flag."""
    join_keys = ION_SQL.split(", ")
    channel_columns = """source_row db_type match_type modification fragment_type fragment_index loss_type fragment_site
        intensity product_ppm precursor_ppm""".split()
    return f"""
WITH labelled AS ({labelled_hits_sql})
SELECT {", ".join(f"coalesce(h.{key}, l.{key}) AS {key}" for key in join_keys)},
    {", ".join(f"h.{column} AS {column}_heavy, l.{column} AS {column}_light" for column in channel_columns)},
    CASE WHEN isfinite(l.intensity / nullif(h.intensity, 0)) THEN l.intensity / h.intensity END AS pair_ratio,
    coalesce(h.match_type = l.match_type
        OR h.match_type IN ('PepFrag1', 'PepFrag2') AND l.match_type IN ('PepFrag1', 'PepFrag2'), false) AS match_ok
FROM (FROM labelled WHERE channel = 'Heavy') h {join_type} (FROM labelled WHERE channel = 'Light') l
    ON {" AND ".join(f"h.{key} IS NOT DISTINCT FROM l.{key}" for key in join_keys)}"""


def scored_sql(source_sql: str, group_keys: str = "sample, protein_entry") -> str:
    """Build SQL that adds the ten group statistics and the outlier filter's pass flag to each row."""
    return f"""
WITH judged AS ({source_sql}),
pools AS (
    SELECT {group_keys}, {SUMMARY_SQL}, quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.75) AS q3,
        q3 - q1 AS iqr, q1 - 0.2 * iqr AS lower, q3 + 0.2 * iqr AS upper
    FROM judged GROUP BY {group_keys})
SELECT *, CASE WHEN num_obs >= 3 AND ratio >= 0 AND ratio BETWEEN lower AND upper THEN 1
    WHEN num_obs = 2 AND cv <= 0.2 AND ratio IS NOT NULL THEN 1 ELSE 0 END AS passed
FROM judged LEFT JOIN pools USING ({group_keys})"""


def filtered_summary_sql(
    source_sql: str, group_keys: str = "sample, protein_entry"
) -> str:
    """Build SQL that computes summary statistics per group after outlier removal."""
    return f"SELECT {group_keys}, {SUMMARY_SQL} FROM ({scored_sql(source_sql, group_keys)}) WHERE passed = 1 GROUP BY {group_keys}"


def annotated_sql(proteins_sql: str, peptides_sql: str, order_by: str) -> str:
    """Build SQL that annotates each protein with the accession and description of its first peptide."""
    return f"""
SELECT * FROM ({proteins_sql}) LEFT JOIN (
    SELECT sample, protein_entry, protein_accession, protein_description FROM ({peptides_sql})
    QUALIFY row_number() OVER (PARTITION BY sample, protein_entry ORDER BY {order_by}) = 1
) USING (sample, protein_entry)"""


def hit_ratios_sql(condition: str = "true") -> str:
    """Build SQL that selects the peptide and pair ratios of the loaded hits matching ``condition``."""
    return f"""
SELECT 'P' AS obs_type, sample, replicate, protein_entry, ratio FROM ({CLEAN_PEPTIDES_SQL} AND {condition})
UNION ALL
SELECT 'F', sample, replicate, protein_entry, pair_ratio
FROM ({paired_sql(f"{CLEAN_FRAGMENTS_SQL} AND {condition}")}) WHERE match_ok"""


PAIRS_SQL = paired_sql(CLEAN_FRAGMENTS_SQL)
SCORED_SQL = scored_sql(OBSERVATIONS_SQL)
SCORED_VALUES_SQL = scored_sql(VALUES_SQL)
FILTERED_RATIOS_SQL = filtered_summary_sql(VALUES_SQL)
