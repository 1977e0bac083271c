"""Queries that run the quantification workflow on loaded hits and merged samples."""

from pyspark.sql import DataFrame, SparkSession

from ratioquant.functions.numeric import finite_or_null
from ratioquant.operators import fences, observations, pairing
from ratioquant.operators.groups import group_by
from ratioquant.operators.proteins import PROTEIN_COLUMNS
from ratioquant.plans import late_replicates, preprocess, resume, validation
from ratioquant.plans.quantify import filter_merged, quantify_loaded_hits
from ratioquant.plans.reviews import ReviewedHits
from ratioquant.queries.inputs import (
    CLEAN_FRAGMENTS_SQL,
    CLEAN_PEPTIDES_SQL,
    FILTERED_RATIOS_SQL,
    ION_SQL,
    NOT_DECOY_SQL,
    OBSERVATIONS_SQL,
    PAIRS_SQL,
    SCORED_SQL,
    SCORED_VALUES_SQL,
    STATISTICS_SQL,
    SUMMARY_SQL,
    annotated_sql,
    hit_ratios_sql,
    read_hit_tables,
    read_merged_observations,
    read_merged_tables,
    read_pooled_observations,
    paired_sql,
    scored_sql,
    filtered_summary_sql,
)
from ratioquant.schema import (
    ANNOTATION_COLUMNS,
    FRAGMENT,
    ION_KEYS,
    EXPORT_KINDS,
    OPTIONAL_COLUMNS,
    PEPTIDE,
    PROTEIN_GROUP_KEYS,
    REQUIRED_COLUMNS,
    RUN_KEYS,
    STATISTIC_COLUMNS,
)
from ratioquant.session import get_output_dir
from ratioquant.sources.merged import read_merged
from ratioquant.sources.store import Store
from ratioquant.sources.tables import read_table, read_tables


def preprocess_peptides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peptide hits from all replicates that have a usable precursor ratio."""
    peptides_df = preprocess.merge_peptides(
        read_table(spark, folder, "peptide_hits"), get_output_dir(spark)
    )
    measurement_columns = (
        "modification",
        "match_type",
        "score",
        "charge",
        "retention_sec",
        "drift_bin",
    )
    return peptides_df.select(
        "source_row",
        *RUN_KEYS,
        *REQUIRED_COLUMNS[PEPTIDE],
        *OPTIONAL_COLUMNS[PEPTIDE],
        *measurement_columns,
    )


PREPROCESS_PEPTIDES_SQL = (
    f"SELECT * EXCLUDE (acquired_at, loaded_at) FROM ({CLEAN_PEPTIDES_SQL})"
)


def preprocess_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the compatible pairs of clean heavy and light fragment hits, with their ratios."""
    pairs_df = preprocess.merge_pairs(
        read_table(spark, folder, "fragment_hits"), get_output_dir(spark)
    )
    channel_columns = [
        f"{name}_{channel}"
        for channel in ("heavy", "light")
        for name in REQUIRED_COLUMNS[FRAGMENT]
        if name not in ION_KEYS
    ]
    return pairs_df.select(
        "source_row_heavy",
        "source_row_light",
        *ION_KEYS,
        *channel_columns,
        "pair_ratio",
    )


PREPROCESS_FRAGMENTS_SQL = (
    f"SELECT * EXCLUDE (match_ok) FROM ({PAIRS_SQL}) WHERE match_ok"
)


def fragment_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return fragment pairs and their ratios, including unpaired hits and incompatible pairs."""
    return pairing.compute_fragment_ratios(
        read_table(spark, folder, "fragment_hits")
    ).select(
        "source_row_heavy",
        "source_row_light",
        *ION_KEYS,
        "match_type_heavy",
        "match_type_light",
        "intensity_heavy",
        "intensity_light",
        "pair_ratio",
        "match_ok",
    )


FRAGMENT_RATIOS_SQL = f"""
SELECT source_row_heavy, source_row_light, {ION_SQL}, match_type_heavy, match_type_light,
    intensity_heavy, intensity_light, pair_ratio, match_ok
FROM ({paired_sql(CLEAN_FRAGMENTS_SQL, "FULL JOIN")})"""


def quantify_project(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess and filter the loaded hits, returning each protein's ratio per sample after outlier removal."""
    reports = quantify_loaded_hits(
        *read_hit_tables(spark, folder), get_output_dir(spark)
    )
    return reports.proteins_filtered.select(*PROTEIN_COLUMNS)


QUANTIFY_PROJECT_SQL = annotated_sql(
    filtered_summary_sql(hit_ratios_sql()), CLEAN_PEPTIDES_SQL, "replicate, source_row"
)


def combine_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Union the merged peptide and fragment ratios and assign stable IDs and report positions."""
    observations_df = read_merged_observations(spark, folder)
    return observations.number(
        observations_df, group_by(observations_df, "sample")
    ).select(
        "sample",
        "obs_id",
        "obs_type",
        "source_row",
        "report_position",
        "protein_entry",
        *ANNOTATION_COLUMNS,
        "peptide_seq",
        "peptide_mhp",
        "fragment_seq",
        "intensity_heavy",
        "intensity_light",
        "ratio",
    )


COMBINE_OBSERVATIONS_SQL = f"""
SELECT sample, obs_type || '_' || (row_number() OVER (PARTITION BY sample, obs_type ORDER BY source_row) - 1) AS obs_id,
    obs_type, source_row, row_number() OVER (PARTITION BY sample ORDER BY obs_type DESC, source_row) AS report_position,
    protein_entry, protein_accession, protein_description, peptide_seq, peptide_mhp, fragment_seq,
    intensity_heavy, intensity_light, ratio
FROM ({OBSERVATIONS_SQL})"""


def protein_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ten ratio statistics, including the IQR fences, for each protein in each merged sample."""
    observations_df = read_pooled_observations(spark, folder)
    return fences.compute_pool_statistics(
        observations_df, group_by(observations_df, *PROTEIN_GROUP_KEYS)
    )


PROTEIN_STATISTICS_SQL = f"SELECT DISTINCT sample, protein_entry, {STATISTICS_SQL} FROM ({SCORED_VALUES_SQL})"


def _write_and_read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return getattr(
        filter_merged(
            *read_merged_tables(spark, folder), get_output_dir(spark), names=[name]
        ),
        name,
    )


def score_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return every merged observation with its protein's statistics and a pass flag."""
    scored_df = _write_and_read_report(spark, folder, "scored")
    return scored_df.select(
        "obs_type",
        "source_row",
        *PROTEIN_GROUP_KEYS,
        "ratio",
        *STATISTIC_COLUMNS,
        "passed",
    )


SCORE_OBSERVATIONS_SQL = f"""
SELECT obs_type, source_row, sample, protein_entry, ratio, {STATISTICS_SQL}, passed FROM ({SCORED_SQL})"""


def filter_merged_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Run the outlier filter on merged samples, write all four reports and return the passing observations."""
    reports = filter_merged(*read_merged_tables(spark, folder), get_output_dir(spark))
    return reports.survivors.select(
        "obs_type",
        "source_row",
        *PROTEIN_GROUP_KEYS,
        "peptide_seq",
        "ratio",
        *STATISTIC_COLUMNS,
    )


FILTER_MERGED_SAMPLES_SQL = f"""
SELECT obs_type, source_row, sample, protein_entry, peptide_seq, ratio, {STATISTICS_SQL}
FROM ({SCORED_SQL}) WHERE passed = 1"""


def proteins_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Return the protein report for merged samples before outlier removal, numbered by first appearance."""
    return _write_and_read_report(spark, folder, "proteins_unfiltered").select(
        *PROTEIN_COLUMNS, "report_position"
    )


_POOL_SUMMARIES_SQL = f"""
SELECT sample, protein_entry, {SUMMARY_SQL}, row_number() OVER (
    PARTITION BY sample ORDER BY min(source_row) FILTER (obs_type = 'P') NULLS LAST, min(source_row)) AS report_position
FROM ({OBSERVATIONS_SQL}) WHERE protein_entry IS NOT NULL GROUP BY sample, protein_entry HAVING count(ratio) >= 2"""

PROTEINS_UNFILTERED_SQL = annotated_sql(
    _POOL_SUMMARIES_SQL, "FROM merged_peptides", "source_row"
)


def proteins_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Return the protein report for merged samples after outlier removal."""
    return _write_and_read_report(spark, folder, "proteins_filtered").select(
        *PROTEIN_COLUMNS
    )


PROTEINS_FILTERED_SQL = annotated_sql(
    FILTERED_RATIOS_SQL, "FROM merged_peptides", "source_row"
)


def fence_any_table(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the outlier filter to a non-protein table, summarizing event values by event type."""
    return fences.summarize_without_outliers(
        read_table(spark, folder, "events"), ["event_type"], "value"
    )


_EVENT_VALUES_SQL = "SELECT event_type, value AS ratio FROM events WHERE event_type IS NOT NULL AND isfinite(value)"

FENCE_ANY_TABLE_SQL = f"""
SELECT event_type, count(*) AS num_values, lower, upper, {SUMMARY_SQL} FROM (
    SELECT event_type, lower, upper, CASE WHEN passed = 1 THEN ratio END AS ratio
    FROM ({scored_sql(_EVENT_VALUES_SQL, "event_type")}))
GROUP BY event_type, lower, upper"""


def merged_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write merged samples to the intermediate CSV files used between preprocessing and filtering, then read them back."""
    with Store(spark, get_output_dir(spark)).commit() as merged_dir:
        preprocess.write_merged_samples(*read_merged_tables(spark, folder), merged_dir)
    peptides_df, pairs_df = (
        read_merged(spark, merged_dir, kind) for kind in EXPORT_KINDS
    )
    combined_df = peptides_df.unionByName(
        pairs_df.withColumnRenamed("pair_ratio", "ratio"), allowMissingColumns=True
    )
    string_columns = (
        "protein_entry",
        "protein_description",
        "peptide_seq",
        "fragment_str",
    )
    return combined_df.select(
        "sample",
        "kind",
        "row_index",
        *string_columns,
        finite_or_null("ratio").alias("ratio"),
    )


MERGED_CSV_ROUND_TRIP_SQL = f"""
SELECT sample, CASE obs_type WHEN 'P' THEN 'peptide' ELSE 'fragment' END AS kind,
    row_number() OVER (PARTITION BY sample, obs_type ORDER BY source_row) - 1 AS row_index,
    nullif(protein_entry, '') AS protein_entry, nullif(protein_description, '') AS protein_description,
    nullif(peptide_seq, '') AS peptide_seq, nullif(fragment_str, '') AS fragment_str, ratio
FROM ({OBSERVATIONS_SQL})"""


def validate_loaded_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Report fragment hits that are incomplete or reference an unknown sample, run, protein or peptide."""
    table_names = (
        "fragment_hits",
        "peptide_hits",
        "sample_sheet",
        "injections",
        "protein_catalog",
    )
    errors_df = validation.find_validation_errors(
        *read_tables(spark, folder, *table_names)
    )
    return validation.write_problems(errors_df, get_output_dir(spark))


VALIDATE_LOADED_HITS_SQL = f"""
SELECT source_row, problem, sample, replicate FROM (UNPIVOT (
    SELECT source_row, sample, replicate,
        protein_entry || peptide_seq || fragment_str || fragment_seq IS NULL AS missing_key,
        modification IS NULL AS missing_label,
        (isfinite(intensity) AND intensity > 0) IS NOT TRUE AS bad_intensity,
        (isfinite(product_ppm) AND isfinite(precursor_ppm)) IS NOT TRUE AS missing_error,
        NOT EXISTS (FROM sample_sheet s WHERE s.sample = f.sample) AS unknown_sample,
        NOT EXISTS (FROM injections i WHERE i.sample = f.sample AND i.replicate = f.replicate) AS unknown_run,
        protein_entry IS NOT NULL AND {NOT_DECOY_SQL}
            AND NOT EXISTS (FROM protein_catalog c WHERE c.protein_entry = f.protein_entry) AS unknown_protein,
        peptide_seq IS NOT NULL AND NOT EXISTS (FROM peptide_hits p
            WHERE p.sample = f.sample AND p.replicate = f.replicate
                AND p.peptide_seq = f.peptide_seq) AS unknown_peptide
    FROM fragment_hits f
) ON COLUMNS(* EXCLUDE (source_row, sample, replicate)) INTO NAME problem VALUE applies) WHERE applies"""


def resume_quantification(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a quantification after half of its samples, resume it and return its progress ledger."""
    hit_tables = read_hit_tables(spark, folder)
    output_dir = get_output_dir(spark)
    resume.quantify_pending(*hit_tables, output_dir, batches=2, stop_after=1)
    resume.quantify_pending(*hit_tables, output_dir, batches=1)
    return resume.read_ledger(spark, output_dir)


RESUME_QUANTIFICATION_SQL = f"""
SELECT sample, count(ratio) FILTER (obs_type = 'P') AS peptide_ratios,
    count(ratio) FILTER (obs_type = 'F') AS pair_ratios,
    count(*) FILTER (passed = 1) AS survivors, count(DISTINCT protein_entry) FILTER (num_obs >= 2) AS proteins_before,
    count(DISTINCT protein_entry) FILTER (passed = 1) AS proteins_after
FROM (SELECT sample FROM peptide_hits UNION SELECT sample FROM fragment_hits)
LEFT JOIN ({scored_sql(hit_ratios_sql())}) USING (sample) GROUP BY sample"""


def upsert_late_replicates(spark: SparkSession, folder: str) -> DataFrame:
    """Update a stored protein table with hits that arrived more than a day late and return the diff."""
    hit_tables = read_hit_tables(spark, folder)
    protein_table = late_replicates.ProteinTable(spark, get_output_dir(spark))
    protein_table.requantify(
        *(df.filter(~late_replicates.is_late()) for df in hit_tables)
    )
    before_df = protein_table.read()
    affected_samples = late_replicates.find_samples_with_late_hits(*hit_tables)
    protein_table.requantify(*hit_tables, samples=affected_samples)
    return late_replicates.diff_protein_tables(
        before_df, protein_table.read(), affected_samples
    )


_IS_LATE_SQL = (
    "coalesce(epoch_us(loaded_at) - epoch_us(acquired_at) > 86400000000, false)"
)

UPSERT_LATE_REPLICATES_SQL = f"""
SELECT sample, protein_entry,
    CASE WHEN earlier.num_obs IS NULL THEN 'insert' WHEN later.num_obs IS NULL THEN 'delete'
        WHEN sample IN (SELECT sample FROM peptide_hits WHERE {_IS_LATE_SQL}
            UNION SELECT sample FROM fragment_hits WHERE {_IS_LATE_SQL}) THEN 'update' ELSE 'keep' END AS action,
    earlier.median AS old_median, earlier.num_obs AS old_num_obs, later.median, later.mean, later.std, later.cv,
    later.num_obs
FROM ({filtered_summary_sql(hit_ratios_sql(f"NOT {_IS_LATE_SQL}"))}) earlier
FULL JOIN ({filtered_summary_sql(hit_ratios_sql())}) later USING (sample, protein_entry)"""


def merge_ratio_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored peptide hits after applying analysts' rejections and corrections."""
    reviewed_hits = ReviewedHits(spark, get_output_dir(spark))
    reviewed_hits.add_hits(read_table(spark, folder, "peptide_hits"))
    reviewed_hits.merge(read_table(spark, folder, "ratio_reviews"))
    return reviewed_hits.read().select(
        "source_row", *RUN_KEYS, "protein_entry", "ratio", "review_id", "verdict"
    )


MERGE_RATIO_REVIEWS_SQL = """
SELECT source_row, sample, replicate, protein_entry,
    CASE WHEN verdict = 'correct' AND isfinite(new_ratio) THEN new_ratio WHEN isfinite(ratio) THEN ratio END AS ratio,
    review_id, verdict
FROM peptide_hits LEFT JOIN (
    FROM ratio_reviews QUALIFY row_number() OVER (PARTITION BY source_row ORDER BY reviewed_at DESC, review_id DESC) = 1
) USING (source_row)
WHERE verdict IS DISTINCT FROM 'reject'"""
