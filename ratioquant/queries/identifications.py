"""Queries on the identifications underlying the ratios: counts, confidence and protein inference."""

from pyspark.sql import DataFrame, SparkSession

from ratioquant.analysis import archive, identifications, inference
from ratioquant.learning import outlier_risk, rescoring, retention
from ratioquant.queries.inputs import CLEAN_PEPTIDES_SQL, NOT_DECOY_SQL
from ratioquant.schema import PROTEIN_GROUP_KEYS
from ratioquant.session import get_output_dir
from ratioquant.sources.tables import read_table, read_tables


def decoy_q_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the project-wide q-value (minimum false discovery rate) of each scored peptide hit."""
    return identifications.compute_q_values(read_table(spark, folder, "peptide_hits"))


DECOY_Q_VALUES_SQL = f"""
SELECT source_row, sample, score, is_decoy, min(rate) OVER (ORDER BY score) AS q_value FROM (
    SELECT *, least(1,
        count(*) FILTER (is_decoy) OVER better / nullif(count(*) FILTER (NOT is_decoy) OVER better, 0)) AS rate
    FROM (SELECT *, NOT ({NOT_DECOY_SQL}) AS is_decoy FROM peptide_hits WHERE isfinite(score))
    WINDOW better AS (ORDER BY score DESC))"""


def sequence_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each protein's sequence covered by a sample's peptides."""
    return identifications.compute_sequence_coverage(
        *read_tables(spark, folder, "peptide_hits", "protein_catalog")
    )


SEQUENCE_COVERAGE_SQL = f"""
WITH found AS (
    SELECT DISTINCT sample, protein_entry, peptide_seq FROM peptide_hits
    WHERE {NOT_DECOY_SQL} AND abs(precursor_ppm) < 10 AND peptide_seq <> ''),
located AS (
    SELECT protein_entry, peptide_seq, length(residues) AS letters, flatten(list_transform(
        list_filter(generate_series(1, length(residues)),
            lambda i: substr(residues, i, length(peptide_seq)) = peptide_seq),
        lambda i: range(i, i + length(peptide_seq)))) AS places
    FROM (SELECT DISTINCT protein_entry, peptide_seq FROM found) JOIN protein_catalog USING (protein_entry))
SELECT sample, protein_entry, count(*) AS peptides, count(*) FILTER (len(places) = 0) AS unplaced,
    list_unique(flatten(list(places)))::BIGINT AS covered, covered / nullif(max(letters), 0) AS coverage
FROM found JOIN located USING (protein_entry, peptide_seq) GROUP BY sample, protein_entry"""


def annotation_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find proteins with conflicting annotations, where the reported value depends on peptide row order."""
    return identifications.find_conflicting_annotations(
        *read_tables(spark, folder, "peptide_hits", "protein_catalog")
    )


ANNOTATION_CONFLICTS_SQL = f"""
WITH variants AS (
    SELECT sample, protein_entry, {{'accession': protein_accession, 'description': protein_description}} AS annotation,
        count(*) AS hits, min([replicate, source_row]) AS first_seen
    FROM ({CLEAN_PEPTIDES_SQL}) WHERE protein_entry IS NOT NULL GROUP BY ALL),
proteins AS (
    SELECT sample, protein_entry, count(*) AS annotations, first(annotation ORDER BY first_seen) AS earliest,
        first(annotation ORDER BY hits DESC, first_seen) AS usual
    FROM variants GROUP BY ALL HAVING count(*) > 1)
SELECT sample, protein_entry, annotations, earliest.accession AS first_accession,
    earliest.description AS first_description,
    usual.accession AS usual_accession, usual.description AS usual_description,
    earliest IS NOT DISTINCT FROM usual AS first_is_usual, protein_accession AS catalog_accession
FROM proteins LEFT JOIN protein_catalog USING (protein_entry)"""


def protein_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group proteins into connected components linked by shared peptides."""
    return inference.group_proteins(read_table(spark, folder, "peptide_hits"))


PROTEIN_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT protein_entry, peptide_seq, count(*) OVER (PARTITION BY peptide_seq) AS candidates FROM peptide_hits
    WHERE {NOT_DECOY_SQL} AND protein_entry || peptide_seq IS NOT NULL GROUP BY protein_entry, peptide_seq),
reachable AS (
    SELECT protein_entry, protein_entry AS other FROM links
    UNION
    SELECT r.protein_entry, b.protein_entry
    FROM reachable r JOIN links a ON a.protein_entry = r.other JOIN links b USING (peptide_seq))
SELECT DISTINCT protein_entry, group_entry, count(DISTINCT protein_entry) OVER whole AS group_proteins,
    count(DISTINCT peptide_seq) OVER whole AS group_peptides,
    count(*) FILTER (candidates = 1) OVER (PARTITION BY protein_entry) AS own_peptides
FROM links JOIN (SELECT protein_entry, min(other) AS group_entry FROM reachable GROUP BY ALL) USING (protein_entry)
WINDOW whole AS (PARTITION BY group_entry)"""


def parsimonious_proteins(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each peptide to one protein from a parsimonious set that covers all peptides."""
    return inference.assign_peptides(read_table(spark, folder, "peptide_hits"))


def approx_distinct_identifications(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct protein, peptide and ion counts per study and for the whole archive."""
    return archive.approximate_identifications(
        *read_tables(spark, folder, "fragment_hits", "sample_sheet")
    )


def frequent_peptides(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent peptides in the archive, such as standards, contaminants and carry-over."""
    return archive.find_frequent_peptides(read_table(spark, folder, "fragment_hits"))


FREQUENT_PEPTIDES_SQL = """
SELECT peptide_seq, count(*) AS estimated_hits, (sum(count(*)) OVER ())::BIGINT AS total_hits
FROM fragment_hits WHERE peptide_seq IS NOT NULL GROUP BY peptide_seq QUALIFY estimated_hits * 500 >= total_hits"""


def rescore_peptide_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore each scored peptide hit with a confidence that separates targets from decoys better than its raw score."""
    rescored = rescoring.rescore(
        read_table(spark, folder, "peptide_hits"), get_output_dir(spark)
    )
    return rescored.select("source_row", "sample", "is_decoy", "confidence")


def predict_outlier_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the outlier risk of each merged fragment pair using only the pair's own features."""
    predictions = outlier_risk.estimate_risk(
        read_table(spark, folder, "merged_pairs"), get_output_dir(spark)
    )
    return predictions.select("source_row", *PROTEIN_GROUP_KEYS, "is_outlier", "risk")


def predict_retention_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observed and sequence-predicted retention times of each high-confidence peptide."""
    return retention.train_retention_model(
        read_table(spark, folder, "peptide_hits"), get_output_dir(spark)
    )
