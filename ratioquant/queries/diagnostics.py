"""Diagnostic queries on the effects of cleaning, pairing and outlier removal."""

from pyspark.sql import DataFrame, SparkSession

from ratioquant.analysis import cleaning, filtering, intensities, interference
from ratioquant.queries.inputs import (
    CLEAN_FRAGMENTS_SQL,
    CLEAN_PEPTIDES_SQL,
    INTACT_FRAGMENTS_SQL,
    ION_SQL,
    NOT_DECOY_SQL,
    OBSERVATIONS_SQL,
    PAIRS_SQL,
    SCORED_SQL,
    SCORED_VALUES_SQL,
    VALUES_SQL,
    read_hit_tables,
    read_merged_observations,
    read_pooled_observations,
    paired_sql,
    filtered_summary_sql,
)
from ratioquant.sources.tables import read_table, read_tables


def fragment_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fragment hits removed by each quality filter, per run."""
    return cleaning.compute_fragment_funnel(read_table(spark, folder, "fragment_hits"))


def _count_outcomes_sql(outcomes: str) -> str:
    return ", ".join(
        f"count(*) FILTER (fate = '{outcome}') AS {outcome}"
        for outcome in outcomes.split()
    )


FRAGMENT_FILTER_FUNNEL_SQL = f"""
SELECT sample, replicate, count(*) AS hits,
    {_count_outcomes_sql("b_ion decoy neutral_loss product_error precursor_error kept_heavy kept_light")}
FROM (
    SELECT *, CASE WHEN fragment_type = 'b' THEN 'b_ion' WHEN db_type = 'Reverse' THEN 'decoy'
        WHEN loss_type IS DISTINCT FROM 'None' THEN 'neutral_loss'
        WHEN (abs(product_ppm) < 20) IS NOT TRUE THEN 'product_error'
        WHEN (abs(precursor_ppm) < 10) IS NOT TRUE THEN 'precursor_error'
        WHEN contains(modification, 'SILAC') THEN 'kept_heavy' ELSE 'kept_light' END AS fate
    FROM fragment_hits)
GROUP BY sample, replicate"""


def peptide_filter_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the peptide hits removed and retained by the filters, per run, sample, study and overall."""
    return cleaning.compute_peptide_rollup(
        *read_tables(spark, folder, "peptide_hits", "sample_sheet")
    )


PEPTIDE_FILTER_ROLLUP_SQL = f"""
SELECT CASE grouping(study, sample, replicate) WHEN 0 THEN 'run' WHEN 1 THEN 'sample' WHEN 3 THEN 'study' ELSE 'all' END
    AS level, study, sample, replicate, count(*) AS hits, {_count_outcomes_sql("decoy precursor_error no_ratio kept")},
    count(DISTINCT protein_entry) FILTER (fate = 'kept') AS proteins,
    count(DISTINCT peptide_seq) FILTER (fate = 'kept') AS peptides
FROM (
    SELECT *, CASE WHEN db_type = 'Reverse' THEN 'decoy'
        WHEN (abs(precursor_ppm) < 10) IS NOT TRUE THEN 'precursor_error'
        WHEN isfinite(ratio) THEN 'kept' ELSE 'no_ratio' END AS fate
    FROM peptide_hits LEFT JOIN sample_sheet USING (sample))
GROUP BY ROLLUP (study, sample, replicate)"""


def pairing_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count paired and unpaired fragment hits per run, and the join fan-out from duplicate ion keys."""
    return cleaning.compute_pairing_yield(read_table(spark, folder, "fragment_hits"))


PAIRING_YIELD_SQL = f"""
SELECT sample, replicate, count(DISTINCT source_row_heavy) AS heavy_hits,
    count(DISTINCT source_row_light) AS light_hits,
    count(*) FILTER (source_row_light IS NULL) AS heavy_unpaired,
    count(*) FILTER (source_row_heavy IS NULL) AS light_unpaired,
    count(source_row_heavy + source_row_light) AS pairs, count(*) FILTER (match_ok) AS compatible_pairs,
    count(DISTINCT ({ION_SQL})) FILTER (ion_pairs > 1) AS multiplied_ions, max(ion_pairs) AS most_pairs
FROM (
    SELECT *, count(source_row_heavy + source_row_light) OVER (PARTITION BY {ION_SQL}) AS ion_pairs
    FROM ({paired_sql(CLEAN_FRAGMENTS_SQL, "FULL JOIN")}))
GROUP BY sample, replicate"""


def match_type_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate fragment pairs by heavy and light match type to show what the compatibility rule drops."""
    return cleaning.summarize_match_types(read_table(spark, folder, "fragment_hits"))


MATCH_TYPE_CROSSTAB_SQL = f"""
SELECT match_type_heavy, match_type_light, match_ok, count(*) AS pairs, count(DISTINCT sample) AS samples,
    count(*) / sum(count(*)) OVER () AS share, median(pair_ratio) AS median_ratio
FROM ({PAIRS_SQL}) GROUP BY match_type_heavy, match_type_light, match_ok"""


def ppm_limit_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fragment pairs and proteins retained across a grid of mass error limits."""
    return cleaning.sweep_ppm_limits(read_table(spark, folder, "fragment_hits"))


def _ppm_limit_outcome_sql(precursor_limit: int, product_limit: int) -> str:
    clean_sql = f"{INTACT_FRAGMENTS_SQL} AND abs(precursor_ppm) < {precursor_limit} AND abs(product_ppm) < {product_limit}"
    return f"""
SELECT {precursor_limit} AS precursor_limit, {product_limit} AS product_limit,
    (SELECT count(*) FROM ({clean_sql})) AS clean_hits, count(*) AS pairs,
    count(DISTINCT (sample, protein_entry)) FILTER (protein_entry IS NOT NULL) AS proteins
FROM ({paired_sql(clean_sql)}) WHERE match_ok"""


PPM_LIMIT_SWEEP_SQL = " UNION ALL ".join(
    _ppm_limit_outcome_sql(precursor_limit, product_limit)
    for precursor_limit in (5, 10, 20)
    for product_limit in (10, 20, 40)
)


def single_channel_proteins(spark: SparkSession, folder: str) -> DataFrame:
    """Find proteins with fragments in only one channel, since pairing drops these on/off changes."""
    return cleaning.single_channel_proteins(*read_hit_tables(spark, folder))


SINGLE_CHANNEL_PROTEINS_SQL = f"""
SELECT sample, protein_entry, min(channel) AS channel, count(*) AS hits, count(DISTINCT replicate) AS replicates,
    count(DISTINCT peptide_seq) AS peptides, sum(intensity) FILTER (isfinite(intensity)) AS total_intensity,
    EXISTS (FROM ({CLEAN_PEPTIDES_SQL}) p WHERE p.sample = f.sample AND p.protein_entry = f.protein_entry)
        AS has_peptide_ratio
FROM ({CLEAN_FRAGMENTS_SQL}) f WHERE protein_entry IS NOT NULL
GROUP BY sample, protein_entry HAVING count(DISTINCT channel) = 1"""


def summed_intensity_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute protein ratios from summed fragment intensities to cross-check the unweighted ratios."""
    return intensities.compute_weighted_ratios(
        read_table(spark, folder, "merged_pairs")
    )


_PAIRS_WITH_SIGNAL_SQL = """
SELECT *, intensity_light AS light, intensity_heavy AS heavy FROM merged_pairs
WHERE protein_entry IS NOT NULL AND isfinite(light) AND isfinite(heavy) AND light > 0 AND heavy > 0"""

SUMMED_INTENSITY_RATIOS_SQL = f"""
SELECT sample, protein_entry, count(*) AS pairs, sum(light) / sum(heavy) AS sum_ratio,
    sum(light) FILTER (place <= 3) / sum(heavy) FILTER (place <= 3) AS top3_ratio,
    sum(light * heavy) / sum(heavy * heavy) AS slope
FROM (
    SELECT *, row_number() OVER (PARTITION BY sample, protein_entry ORDER BY light + heavy DESC, source_row) AS place
    FROM ({_PAIRS_WITH_SIGNAL_SQL}))
GROUP BY sample, protein_entry"""


def light_heavy_spectrum_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cosine similarity of the light and heavy fragment spectra per peptide and run."""
    return intensities.compute_spectrum_similarity(
        read_table(spark, folder, "fragment_hits")
    )


LIGHT_HEAVY_SPECTRUM_SIMILARITY_SQL = f"""
SELECT sample, replicate, protein_entry, peptide_seq, count(*) AS ions, count(light * heavy) AS shared_ions,
    coalesce(sum(light * heavy), 0) / sqrt(sum(light * light) * sum(heavy * heavy)) AS cosine
FROM (
    SELECT sample, replicate, protein_entry, peptide_seq, fragment_str,
        sum(intensity) FILTER (channel = 'Light') AS light, sum(intensity) FILTER (channel = 'Heavy') AS heavy
    FROM ({CLEAN_FRAGMENTS_SQL})
    WHERE protein_entry || peptide_seq || fragment_str IS NOT NULL AND isfinite(intensity) AND intensity > 0
    GROUP BY ALL)
GROUP BY ALL HAVING count(light) > 0 AND count(heavy) > 0"""


def ratio_spread_by_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the dispersion of fragment ratios by intensity decile."""
    return intensities.spread_by_intensity(read_table(spark, folder, "merged_pairs"))


RATIO_SPREAD_BY_INTENSITY_SQL = f"""
WITH used AS (
    SELECT source_row, least(light, heavy) AS weaker,
        abs(log2(pair_ratio) - median(log2(pair_ratio)) OVER pool) AS deviation
    FROM ({_PAIRS_WITH_SIGNAL_SQL}) WHERE isfinite(pair_ratio) AND pair_ratio > 0
    WINDOW pool AS (PARTITION BY sample, protein_entry) QUALIFY count(*) OVER pool >= 3)
SELECT decile, count(*) AS pairs, min(weaker) AS min_intensity, max(weaker) AS max_intensity,
    median(deviation) AS median_deviation, quantile_cont(deviation, 0.9) AS p90_deviation
FROM (
    SELECT *, (10 * (row_number() OVER (ORDER BY weaker, source_row) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM used)
GROUP BY decile"""


def coeluting_precursors(spark: SparkSession, folder: str) -> DataFrame:
    """Count the other peptides that co-elute with each hit, with and without ion mobility separation."""
    return interference.count_coeluting(read_table(spark, folder, "peptide_hits")).drop(
        "peptide_seq"
    )


COELUTING_PRECURSORS_SQL = f"""
WITH used AS (FROM peptide_hits WHERE {NOT_DECOY_SQL} AND peptide_seq IS NOT NULL AND retention_sec IS NOT NULL)
SELECT a.source_row, a.sample, a.replicate, count(DISTINCT b.peptide_seq) AS coeluting,
    count(DISTINCT b.peptide_seq) FILTER (abs(a.drift_bin::BIGINT - b.drift_bin) <= 2) AS unresolved
FROM used a LEFT JOIN used b ON a.sample = b.sample AND a.replicate = b.replicate
    AND a.peptide_seq <> b.peptide_seq AND abs(a.retention_sec::BIGINT - b.retention_sec) <= 30
GROUP BY ALL"""


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count peptide and fragment observations per sample by reason for passing or failing the outlier filter."""
    return filtering.summarize_filter_outcomes(read_merged_observations(spark, folder))


REJECTION_REASONS_SQL = f"""
SELECT sample, obs_type,
    CASE WHEN protein_entry IS NULL THEN 'no_protein' WHEN ratio IS NULL THEN 'no_ratio' WHEN num_obs = 1 THEN 'lone'
        WHEN num_obs = 2 AND cv <= 0.2 THEN 'rescued' WHEN num_obs = 2 THEN 'two_disagree'
        WHEN ratio < 0 THEN 'negative'
        WHEN ratio < lower THEN 'below' WHEN ratio > upper THEN 'above' ELSE 'inside' END AS outcome,
    count(*) AS observations, count(*) / sum(count(*)) OVER (PARTITION BY sample, obs_type) AS share
FROM ({SCORED_SQL}) GROUP BY sample, obs_type, outcome"""


def fence_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report retained observations and precision across a grid of IQR factors and minimum observation counts."""
    return filtering.sweep_fence_settings(read_pooled_observations(spark, folder))


FENCE_PARAMETER_SWEEP_SQL = f"""
WITH settings AS (
    SELECT iqr_factor, unnest([3, 5, 10]) AS min_obs FROM unnest([0.1, 0.2, 0.5, 1.5]::DOUBLE[]) t(iqr_factor)),
kept AS (
    SELECT iqr_factor, min_obs, count(*) AS survivors, stddev_pop(ratio) / nullif(avg(ratio), 0) AS survivor_cv
    FROM ({SCORED_VALUES_SQL}) JOIN settings ON num_obs = 2 AND cv <= 0.2
        OR num_obs >= min_obs AND ratio >= 0 AND ratio BETWEEN q1 - iqr_factor * iqr AND q3 + iqr_factor * iqr
    GROUP BY iqr_factor, min_obs, sample, protein_entry)
SELECT iqr_factor, min_obs, coalesce(sum(kept.survivors), 0)::BIGINT AS survivors, count(kept.survivors) AS proteins,
    median(survivor_cv) FILTER (kept.survivors >= 2) AS median_cv
FROM settings LEFT JOIN kept USING (iqr_factor, min_obs) GROUP BY iqr_factor, min_obs"""


def filter_effect_by_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observation counts and precision before and after outlier removal, per sample."""
    return filtering.summarize_filter_effect(read_pooled_observations(spark, folder))


_POOLS_BEFORE_AND_AFTER_SQL = f"""
SELECT sample, protein_entry, num_obs, mean, cv, count(kept) AS kept_obs, avg(kept) AS kept_mean,
    stddev_pop(kept) / nullif(avg(kept), 0) AS kept_cv
FROM (SELECT *, CASE WHEN passed = 1 THEN ratio END AS kept FROM ({SCORED_VALUES_SQL})) GROUP BY ALL"""

FILTER_EFFECT_BY_SAMPLE_SQL = f"""
SELECT sample, count(*) AS proteins_before, count(*) FILTER (kept_obs > 0) AS proteins_after,
    sum(num_obs)::BIGINT AS values_before, sum(kept_obs)::BIGINT AS values_after,
    median(cv) FILTER (kept_obs >= 2) AS cv_before, median(kept_cv) FILTER (kept_obs >= 2) AS cv_after,
    median(abs(kept_mean - mean)) FILTER (kept_obs >= 2) AS median_shift
FROM ({_POOLS_BEFORE_AND_AFTER_SQL}) WHERE num_obs >= 2 GROUP BY sample"""


def mixing_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare accuracy before and after outlier removal for samples with a known mixing ratio."""
    return filtering.evaluate_mixture_accuracy(
        read_pooled_observations(spark, folder),
        read_table(spark, folder, "sample_sheet"),
    )


MIXING_ACCURACY_SQL = f"""
SELECT mix_ratio, stage, count(*) AS proteins, median(miss) AS bias, median(abs(miss)) AS median_abs_error,
    sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT mix_ratio, unnest(['before', 'after']) AS stage, log2(unnest([mean, kept_mean]) / mix_ratio) AS miss
    FROM ({_POOLS_BEFORE_AND_AFTER_SQL}) JOIN sample_sheet USING (sample)
    WHERE isfinite(mix_ratio) AND mix_ratio > 0 AND mean > 0 AND kept_mean > 0)
GROUP BY mix_ratio, stage"""


def precursor_fragment_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the agreement between precursor and fragment ratios before pooling, per sample."""
    return filtering.compare_precursor_fragment_ratios(
        read_pooled_observations(spark, folder)
    )


PRECURSOR_FRAGMENT_AGREEMENT_SQL = f"""
SELECT * EXCLUDE (fits)
    REPLACE (CASE WHEN fits THEN correlation END AS correlation, CASE WHEN fits THEN slope END AS slope)
FROM (
    SELECT sample, count(f - p) AS both_kinds, count(*) - count(f) AS peptide_only,
        count(*) - count(p) AS fragment_only,
        avg(f - p) AS mean_difference, stddev_samp(f - p) AS difference_std, corr(p, f) AS correlation,
        regr_slope(f, p) AS slope, both_kinds >= 3 AND count(DISTINCT p) FILTER (f IS NOT NULL) > 1
            AND count(DISTINCT f) FILTER (p IS NOT NULL) > 1 AS fits
    FROM (
        SELECT sample, median(log2(ratio)) FILTER (obs_type = 'P') AS p,
            median(log2(ratio)) FILTER (obs_type = 'F') AS f
        FROM ({VALUES_SQL}) WHERE ratio > 0 GROUP BY sample, protein_entry)
    GROUP BY sample)"""


def fragment_evidence_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Count the proteins per sample that become quantifiable when fragment and precursor ratios are pooled."""
    return filtering.compute_fragment_gain(read_merged_observations(spark, folder))


FRAGMENT_EVIDENCE_GAIN_SQL = f"""
SELECT sample, count(p.num_obs) AS by_peptides, count(f.num_obs) AS by_fragments, count(b.num_obs) AS by_both,
    count(b.num_obs) FILTER (p.num_obs IS NULL) AS gained, count(p.num_obs) FILTER (b.num_obs IS NULL) AS lost
FROM (SELECT DISTINCT sample, protein_entry FROM ({OBSERVATIONS_SQL}))
LEFT JOIN ({filtered_summary_sql(f"{VALUES_SQL} AND obs_type = 'P'")}) p USING (sample, protein_entry)
LEFT JOIN ({filtered_summary_sql(f"{VALUES_SQL} AND obs_type = 'F'")}) f USING (sample, protein_entry)
LEFT JOIN ({filtered_summary_sql(VALUES_SQL)}) b USING (sample, protein_entry)
GROUP BY sample"""


def interference_prone_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Rank fragment ions by outlier rejection rate, as a basis for an exclusion list."""
    return filtering.rank_rejected_ions(read_pooled_observations(spark, folder))


INTERFERENCE_PRONE_FRAGMENTS_SQL = f"""
SELECT peptide_seq, fragment_str, count(*) AS tested, count(*) FILTER (passed = 0) AS rejected,
    count(DISTINCT sample) AS samples, rejected / tested AS rejected_share,
    rank() OVER (PARTITION BY peptide_seq ORDER BY rejected_share DESC) AS ion_rank
FROM ({SCORED_VALUES_SQL}) WHERE obs_type = 'F' AND num_obs >= 3 AND peptide_seq || fragment_str IS NOT NULL
GROUP BY peptide_seq, fragment_str"""


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly select five retained and five rejected observations per sample for manual review."""
    return filtering.sample_for_inspection(read_pooled_observations(spark, folder))
