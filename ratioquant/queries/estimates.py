"""Queries that estimate ratios using alternatives to the standard workflow."""

from pyspark.sql import DataFrame, SparkSession

from ratioquant.analysis import abundance, archive, breakdowns, robust
from ratioquant.queries.inputs import (
    CLEAN_FRAGMENTS_SQL,
    SUMMARY_SQL,
    VALUES_SQL,
    hit_ratios_sql,
    read_hit_tables,
    read_pooled_observations,
    scored_sql,
    filtered_summary_sql,
)
from ratioquant.sources.tables import read_table, read_tables


def peptide_level_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute outlier-filtered ratios per peptide to reveal peptides that deviate from their protein."""
    return breakdowns.ratios_by_peptide(read_pooled_observations(spark, folder))


PEPTIDE_LEVEL_RATIOS_SQL = f"""
SELECT *, count(*) OVER protein AS peptides, median / nullif(median(median) OVER protein, 0) AS relative_ratio
FROM ({filtered_summary_sql(VALUES_SQL, "sample, protein_entry, peptide_seq")})
WINDOW protein AS (PARTITION BY sample, protein_entry)"""


def replicate_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each protein's median ratio across replicates, since merging them hides an outlier injection."""
    return breakdowns.ratios_by_replicate(*read_hit_tables(spark, folder))


REPLICATE_AGREEMENT_SQL = f"""
SELECT sample, protein_entry, count(*) AS replicates, list(level ORDER BY replicate)[1] AS first_median,
    list(level ORDER BY replicate)[2] AS second_median, list(level ORDER BY replicate)[3] AS third_median,
    min(level) AS lowest, max(level) AS highest,
    CASE WHEN count(*) > 1 THEN stddev_pop(level) / nullif(avg(level), 0) END AS between_cv
FROM (
    SELECT sample, protein_entry, replicate, median(ratio) AS level FROM ({hit_ratios_sql()})
    WHERE protein_entry IS NOT NULL AND ratio IS NOT NULL GROUP BY ALL)
GROUP BY sample, protein_entry"""


def unique_peptide_quantification(spark: SparkSession, folder: str) -> DataFrame:
    """Compute protein ratios using only peptides that are unique to one protein."""
    catalog = read_table(spark, folder, "protein_catalog")
    return breakdowns.ratios_from_unique_peptides(
        read_pooled_observations(spark, folder), catalog
    )


_UNIQUE_VALUES_SQL = f"""
FROM ({VALUES_SQL}) JOIN (
    SELECT peptide_seq, min(protein_entry) AS protein_entry
    FROM (SELECT DISTINCT peptide_seq FROM ({VALUES_SQL}) WHERE peptide_seq <> '')
    JOIN protein_catalog ON contains(residues, peptide_seq) GROUP BY peptide_seq HAVING count(*) = 1
) USING (peptide_seq, protein_entry)"""

UNIQUE_PEPTIDE_QUANTIFICATION_SQL = f"""
SELECT sample, protein_entry, count(DISTINCT peptide_seq) AS peptides, {SUMMARY_SQL}
FROM ({scored_sql(_UNIQUE_VALUES_SQL)}) WHERE passed = 1 GROUP BY sample, protein_entry"""


def iterated_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat IQR trimming until no more values are removed, to catch masked outliers."""
    return robust.trim_outliers_iteratively(read_pooled_observations(spark, folder))


ITERATED_FENCES_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT sample, protein_entry, count(*) AS num_start, 0 AS rounds, list(ratio) AS ratios
    FROM ({VALUES_SQL}) WHERE ratio >= 0 GROUP BY sample, protein_entry HAVING count(*) >= 3
    UNION ALL
    SELECT sample, protein_entry, num_start, rounds + 1,
        list_filter(ratios, lambda r: r BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS kept
    FROM (
        SELECT *, list_aggregate(ratios, 'quantile_cont', 0.25) AS q1,
            list_aggregate(ratios, 'quantile_cont', 0.75) AS q3
        FROM steps)
    WHERE len(kept) < len(ratios))
SELECT sample, protein_entry, num_start, rounds, {SUMMARY_SQL} FROM (
    SELECT sample, protein_entry, num_start, max(rounds) AS rounds, unnest(arg_max(ratios, rounds)) AS ratio
    FROM steps GROUP BY sample, protein_entry, num_start)
GROUP BY sample, protein_entry, num_start, rounds"""


def huber_protein_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate protein ratios with a Huber M-estimator, which down-weights outliers instead of removing them."""
    return robust.estimate_huber_ratios(read_pooled_observations(spark, folder))


HUBER_PROTEIN_RATIOS_SQL = f"""
WITH RECURSIVE bisection AS (
    SELECT sample, protein_entry, list(log2(ratio)) AS logs, 1.4826 * mad(log2(ratio)) AS scale,
        median(log2(ratio)) AS level, scale AS stride, 0 AS step
    FROM ({VALUES_SQL}) WHERE ratio > 0 GROUP BY sample, protein_entry HAVING count(*) >= 2
    UNION ALL
    SELECT sample, protein_entry, logs, scale, level + stride * sign(list_sum(
        list_transform(logs, lambda x: greatest(least(x - level, 1.345 * scale), -1.345 * scale)))),
        stride / 2, step + 1
    FROM bisection WHERE step < 50)
SELECT sample, protein_entry, len(logs) AS num_obs, scale, pow(2, level) AS robust_ratio FROM bisection
WHERE step = 50"""


def median_polish(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate protein ratios across a study's samples, using median polish to remove per-peptide bias."""
    return robust.fit_median_polish(
        read_pooled_observations(spark, folder),
        read_table(spark, folder, "sample_sheet"),
    )


MEDIAN_POLISH_SQL = f"""
WITH RECURSIVE sweeps AS (
    SELECT study, protein_entry, sample, peptide_seq,
        median(CASE WHEN label_swap THEN -1 ELSE 1 END * log2(ratio)) AS cell,
        0::DOUBLE AS sample_effect, 0::DOUBLE AS peptide_effect, true AS by_sample, 0 AS step
    FROM ({VALUES_SQL}) JOIN sample_sheet USING (sample)
    WHERE ratio > 0 AND peptide_seq IS NOT NULL AND study IS NOT NULL GROUP BY study, protein_entry, sample, peptide_seq
    UNION ALL
    SELECT study, protein_entry, sample, peptide_seq, cell - shift, sample_effect + if(by_sample, shift, 0),
        peptide_effect + if(by_sample, 0, shift), NOT by_sample, step + 1
    FROM (
        SELECT *, median(cell) OVER (PARTITION BY study, protein_entry, if(by_sample, sample, peptide_seq)) AS shift
        FROM sweeps WHERE step < 20)),
levels AS (
    SELECT study, protein_entry, median(peptide_effect) AS level
    FROM (SELECT DISTINCT study, protein_entry, peptide_seq, peptide_effect FROM sweeps WHERE step = 20) GROUP BY ALL)
SELECT sample, protein_entry, study, count(*) AS peptides, pow(2, max(sample_effect + level)) AS polished_ratio
FROM sweeps JOIN levels USING (study, protein_entry) WHERE step = 20 GROUP BY ALL"""


def bootstrap_median_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each protein's median ratio."""
    return robust.bootstrap_medians(read_pooled_observations(spark, folder))


def approx_protein_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each protein's ratio quartiles across all samples with a quantile sketch."""
    return archive.approximate_quartiles(read_pooled_observations(spark, folder))


def absolute_protein_abundance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate protein abundance per sample and channel, normalized by observable peptide count to adjust for length."""
    return abundance.compute_absolute_abundance(
        *read_tables(spark, folder, "fragment_hits", "protein_catalog")
    )


ABSOLUTE_PROTEIN_ABUNDANCE_SQL = rf"""
WITH digested AS (
    SELECT protein_entry, len(list_distinct(list_filter(
        string_split(replace(regexp_replace(residues, '([KR])', '\1|', 'g'), '|P', 'P'), '|'),
        lambda piece: length(piece) BETWEEN 6 AND 30))) AS observable
    FROM protein_catalog),
used AS (
    SELECT *, count(DISTINCT replicate) OVER (PARTITION BY sample) AS replicates
    FROM ({CLEAN_FRAGMENTS_SQL}) JOIN digested USING (protein_entry) WHERE isfinite(intensity) AND intensity > 0),
summed AS (
    SELECT sample, channel, protein_entry, count(*) AS hits, sum(intensity) / replicates AS intensity, observable,
        sum(intensity) / replicates / nullif(observable, 0) AS abundance
    FROM used GROUP BY sample, channel, protein_entry, observable, replicates)
SELECT *, abundance / sum(abundance) OVER (PARTITION BY sample, channel) AS share FROM summed"""
