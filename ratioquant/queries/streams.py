"""Streaming queries that process all available input and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from ratioquant.operators.quality import HIT_ID_COLUMNS
from ratioquant.queries.exports import (
    CHECKED_EXPORTS_SQL,
    EXPORT_RECORDS_SQL,
    NAMED_EXPORTS_SQL,
)
from ratioquant.queries.inputs import (
    CLEAN_FRAGMENTS_SQL,
    CLEAN_PEPTIDES_SQL,
    FILTERED_RATIOS_SQL,
    FRAGMENT_COLUMNS_SQL,
    ION_SQL,
    EXPORT_NAMING,
    NOT_DECOY_SQL,
    PAIRS_SQL,
    SUMMARY_SQL,
)
from ratioquant.queries.instruments import LOGGED_RUNS_SQL
from ratioquant.schema import FRAGMENT, REQUIRED_COLUMNS
from ratioquant.session import get_output_dir
from ratioquant.sources.tables import read_table, stream_table
from ratioquant.streaming.arrivals import ExportIngest, SampleReadinessTracker
from ratioquant.streaming.fragments import FragmentCleaningJob, FragmentPairingJob
from ratioquant.streaming.instruments import MassErrorMonitor
from ratioquant.streaming.proteins import ProteinMoments, RequantificationJob


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each export file exactly once as it arrives and return the ingestion ledger."""
    job = ExportIngest(spark, get_output_dir(spark), EXPORT_NAMING)
    job.start(stream_table(spark, folder, "export_files")).awaitTermination()
    return job.table("ledger")


STREAM_EXPORT_INGEST_SQL = f"""
SELECT file_path, sample, kind, coalesce(status, 'ignored') AS status,
    coalesce(records - bad, 0) AS loaded_records, coalesce(bad, 0) AS bad_records
FROM export_files LEFT JOIN ({CHECKED_EXPORTS_SQL}) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS records, count(reason) AS bad FROM ({EXPORT_RECORDS_SQL}) GROUP BY ALL)
    USING (file_path)"""


def stream_sample_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each sample has at least three exports of each kind, and when it became ready."""
    job = SampleReadinessTracker(spark, get_output_dir(spark), EXPORT_NAMING)
    job.start(stream_table(spark, folder, "export_files")).awaitTermination()
    return job.samples()


STREAM_SAMPLE_READINESS_SQL = f"""
SELECT sample, count(*) FILTER (kind = 'peptide') AS peptide_files,
    count(*) FILTER (kind = 'fragment') AS fragment_files,
    peptide_files >= 3 AND fragment_files >= 3 AS ready, min(modified_at) AS first_at,
    CASE WHEN ready THEN max(modified_at) FILTER (arrival = 3) END AS ready_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY sample, kind ORDER BY modified_at) AS arrival FROM ({NAMED_EXPORTS_SQL}))
GROUP BY sample"""


def stream_clean_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and label fragment hits as they arrive. Rejected hits are stored separately."""
    job = FragmentCleaningJob(spark, get_output_dir(spark))
    job.start(stream_table(spark, folder, "fragment_hits")).awaitTermination()
    return job.clean().select(*HIT_ID_COLUMNS, "channel", *REQUIRED_COLUMNS[FRAGMENT])


STREAM_CLEAN_FRAGMENTS_SQL = f"""
SELECT source_row, sample, replicate, channel, {FRAGMENT_COLUMNS_SQL} FROM ({CLEAN_FRAGMENTS_SQL})"""


def stream_pair_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each fragment ratio once both its heavy and light hits have arrived."""
    job = FragmentPairingJob(spark, get_output_dir(spark))
    job.start(stream_table(spark, folder, "fragment_hits")).awaitTermination()
    return job.pairs()


STREAM_PAIR_FRAGMENTS_SQL = f"""
SELECT source_row_heavy, source_row_light, {ION_SQL}, pair_ratio FROM ({PAIRS_SQL}) WHERE match_ok"""


def stream_protein_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a running, unfiltered estimate of each protein's precursor ratio."""
    job = ProteinMoments(spark, get_output_dir(spark))
    job.start(stream_table(spark, folder, "peptide_hits")).awaitTermination()
    return job.read()


STREAM_PROTEIN_MOMENTS_SQL = f"""
SELECT * EXCLUDE (median) FROM (
    SELECT sample, protein_entry, {SUMMARY_SQL}, min(ratio) AS lowest, max(ratio) AS highest,
        max(loaded_at) AS last_loaded_at
    FROM ({CLEAN_PEPTIDES_SQL}) WHERE protein_entry IS NOT NULL GROUP BY sample, protein_entry)"""


def stream_requantify(spark: SparkSession, folder: str) -> DataFrame:
    """Update the filtered protein table incrementally as merged ratios arrive."""
    job = RequantificationJob(spark, get_output_dir(spark))
    job.start(
        *(
            stream_table(spark, folder, name)
            for name in ("merged_peptides", "merged_pairs")
        )
    ).awaitTermination()
    return job.read()


STREAM_REQUANTIFY_SQL = FILTERED_RATIOS_SQL


def stream_mass_error_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate mass errors and decoy counts per instrument over one-day windows with a six-hour slide."""
    job = MassErrorMonitor(spark, get_output_dir(spark))
    job.start(
        stream_table(spark, folder, "peptide_hits"),
        read_table(spark, folder, "injections"),
    ).awaitTermination()
    return job.read()


STREAM_MASS_ERROR_WINDOWS_SQL = f"""
SELECT instrument, window_start, count(*) AS hits, count(*) FILTER (db_type = 'Reverse') AS decoys,
    count(*) FILTER (abs(ppm) >= 10) AS outside_limit, avg(ppm) AS mean_ppm, sqrt(avg(ppm * ppm)) AS rms_ppm
FROM (
    SELECT *, CASE WHEN {NOT_DECOY_SQL} AND isfinite(precursor_ppm) THEN precursor_ppm END AS ppm,
        to_timestamp(21600 * (floor(epoch_us(acquired_at) / 21600e6) - unnest([0, 1, 2, 3]))) AS window_start
    FROM peptide_hits LEFT JOIN ({LOGGED_RUNS_SQL}) USING (sample, replicate) WHERE acquired_at IS NOT NULL)
GROUP BY instrument, window_start"""
