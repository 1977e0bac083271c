"""Queries for instrument calibration and quality control."""

from pyspark.sql import DataFrame, SparkSession

from ratioquant.analysis import instruments
from ratioquant.queries.inputs import (
    CLEAN_PEPTIDES_SQL,
    NOT_DECOY_SQL,
    QC_STANDARD_SAMPLE,
    read_hit_tables,
)
from ratioquant.schema import RUN_KEYS
from ratioquant.session import get_output_dir
from ratioquant.sources.tables import publish_table, read_tables

LOGGED_RUNS_SQL = (
    "SELECT DISTINCT sample, replicate, instrument, started_at FROM injections"
)

_RUN_ERRORS_SQL = f"""
SELECT sample, replicate, count(*) AS hits, median(precursor_ppm) AS median_ppm,
    avg((abs(precursor_ppm) >= 10)::INT) AS outside_share
FROM peptide_hits WHERE {NOT_DECOY_SQL} AND isfinite(precursor_ppm) GROUP BY sample, replicate"""


def recalibrate_mass_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Correct fragment hits for their run's systematic mass error and flag those that move into or out of tolerance."""
    recalibrated_df = instruments.recalibrate(*read_hit_tables(spark, folder))
    published_df = publish_table(
        recalibrated_df, get_output_dir(spark), "recalibrated_hits"
    )
    return published_df.select(
        "source_row", *RUN_KEYS, "offset_ppm", "corrected_ppm", "outcome"
    )


RECALIBRATE_MASS_ERRORS_SQL = f"""
SELECT source_row, sample, replicate, coalesce(median_ppm, 0) AS offset_ppm,
    precursor_ppm - offset_ppm AS corrected_ppm,
    CASE WHEN round(abs(corrected_ppm), 6) < 10 THEN if(abs(precursor_ppm) < 10, 'kept', 'gained')
        ELSE if(abs(precursor_ppm) < 10, 'lost', 'outside') END AS outcome
FROM fragment_hits LEFT JOIN ({_RUN_ERRORS_SQL}) USING (sample, replicate) WHERE isfinite(precursor_ppm)"""


def mass_error_since_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's mass error and the time since its instrument was last calibrated."""
    tables = read_tables(spark, folder, "peptide_hits", "injections", "calibrations")
    return instruments.errors_since_calibration(*tables)


MASS_ERROR_SINCE_CALIBRATION_SQL = f"""
SELECT sample, replicate, run.instrument, calibration_id,
    (epoch_us(started_at) - epoch_us(calibrated_at)) / 3.6e9 AS age_hours,
    coalesce(hits, 0) AS hits, median_ppm, outside_share
FROM ({LOGGED_RUNS_SQL}) run LEFT JOIN ({_RUN_ERRORS_SQL}) USING (sample, replicate)
LEFT JOIN calibrations ON calibrations.instrument = run.instrument AND calibrated_at <= started_at
QUALIFY row_number() OVER (PARTITION BY sample, replicate ORDER BY calibrated_at DESC, calibration_id DESC) = 1"""


def standard_control_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Track the QC standard's log ratio across each instrument's runs and flag runs outside the control limits."""
    return instruments.build_control_chart(
        *read_tables(spark, folder, "peptide_hits", "injections"), QC_STANDARD_SAMPLE
    )


STANDARD_CONTROL_CHART_SQL = f"""
SELECT replicate, instrument, log_ratio, count(*) OVER recent AS baseline_runs,
    avg(log_ratio) OVER recent AS baseline_mean,
    stddev_samp(log_ratio) OVER recent AS baseline_std,
    coalesce(baseline_runs >= 5 AND abs(log_ratio - baseline_mean) > 3 * baseline_std, false) AS out_of_control
FROM (
    SELECT sample, replicate, median(log2(ratio)) AS log_ratio FROM ({CLEAN_PEPTIDES_SQL})
    WHERE sample = '{QC_STANDARD_SAMPLE}' AND ratio > 0 GROUP BY ALL)
JOIN ({LOGGED_RUNS_SQL}) USING (sample, replicate)
WINDOW recent AS (PARTITION BY instrument ORDER BY started_at, replicate ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""
