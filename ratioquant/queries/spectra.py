"""Queries on ion m/z, elution time and drift."""

from pyspark.sql import DataFrame, SparkSession

from ratioquant.analysis import alignment, background, library
from ratioquant.queries.inputs import CLEAN_FRAGMENTS_SQL, ION_SQL, read_hit_tables
from ratioquant.session import get_output_dir
from ratioquant.sources.tables import publish_table, read_table, read_tables


def _places(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "fragment_positions", "background_peaks")


def correct_fragment_interference(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate interference from co-eluting ions and correct the fragment pair ratios for it."""
    return background.correct_fragments(
        *read_hit_tables(spark, folder), *_places(spark, folder)
    )


def recover_unpaired_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Recover ratios for unpaired fragments by matching the missing partner ion to an unassigned peak."""
    return background.recover_unpaired(
        read_table(spark, folder, "fragment_hits"), *_places(spark, folder)
    )


RECOVER_UNPAIRED_FRAGMENTS_SQL = f"""
WITH wanted AS (
    SELECT *, 8.0142::DOUBLE * len(regexp_extract_all(fragment_seq, 'K'))
        + 10.00827::DOUBLE * len(regexp_extract_all(fragment_seq, 'R')) AS shift,
        CASE WHEN shift > 0 AND isfinite(mz) THEN mz + if(channel = 'Light', shift, -shift) END AS partner_mz
    FROM (FROM ({CLEAN_FRAGMENTS_SQL}) QUALIFY count(DISTINCT channel) OVER (PARTITION BY {ION_SQL}) = 1)
    LEFT JOIN fragment_positions USING (source_row)),
met AS (
    SELECT h.source_row, h.sample, h.replicate, protein_entry, channel, partner_mz,
        count(peak_id) OVER (PARTITION BY source_row) AS candidates, peak_id,
        if(channel = 'Light', h.intensity / p.intensity, p.intensity / nullif(h.intensity, 0)) AS ratio
    FROM wanted h LEFT JOIN (FROM background_peaks WHERE isfinite(intensity) AND intensity > 0) p
        ON p.sample = h.sample AND p.replicate = h.replicate AND abs(p.mz - partner_mz) < 0.00002 * partner_mz
        AND abs(p.elution_sec::BIGINT - h.elution_sec) <= 30 AND abs(p.drift_bin::BIGINT - h.drift_bin) <= 2
    QUALIFY row_number() OVER (PARTITION BY source_row ORDER BY abs(p.elution_sec - h.elution_sec), peak_id) = 1)
SELECT * EXCLUDE (ratio), CASE WHEN isfinite(ratio) THEN ratio END AS recovered_ratio FROM met"""


def build_spectral_library(spark: SparkSession, folder: str) -> DataFrame:
    """Build a consensus spectrum per peptidoform: relative intensity, m/z, elution time and drift of recurring ions."""
    spectra_df = library.build_consensus_spectra(
        *read_tables(spark, folder, "fragment_hits", "fragment_positions")
    )
    return publish_table(spectra_df, get_output_dir(spark), "library")


BUILD_SPECTRAL_LIBRARY_SQL = f"""
WITH strongest AS (
    FROM ({CLEAN_FRAGMENTS_SQL})
    WHERE peptide_seq || modification || fragment_str IS NOT NULL AND isfinite(intensity) AND intensity > 0
    QUALIFY row_number() OVER (
        PARTITION BY sample, replicate, peptide_seq, modification, fragment_str
        ORDER BY intensity DESC, source_row) = 1),
lines AS (
    SELECT *, intensity / max(intensity) OVER spectrum AS height FROM strongest
    WINDOW spectrum AS (PARTITION BY sample, replicate, peptide_seq, modification) QUALIFY count(*) OVER spectrum >= 3),
forms AS (SELECT peptide_seq, modification, count(DISTINCT (sample, replicate)) AS spectra FROM lines GROUP BY ALL)
SELECT peptide_seq, modification, fragment_str, spectra, count(*) AS seen,
    median(height) / max(median(height)) OVER (PARTITION BY peptide_seq, modification) AS relative_intensity,
    median(mz) FILTER (isfinite(mz)) AS mz, median(elution_sec::DOUBLE) AS elution_sec,
    median(drift_bin::DOUBLE) AS drift_bin
FROM lines JOIN forms USING (peptide_seq, modification) LEFT JOIN fragment_positions USING (source_row)
GROUP BY peptide_seq, modification, fragment_str, spectra HAVING seen >= 2 AND 2 * seen >= spectra"""


def align_retention_times(spark: SparkSession, folder: str) -> DataFrame:
    """Align the retention times of peptide hits to a common scale across runs."""
    return alignment.align_times(read_table(spark, folder, "peptide_hits"))
