"""Substring search for peptides in protein sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.operators.groups import group_by, join_dimension
from ratioquant.session import materialize, task_count

# Seven residues are nearly unique in a proteome, so few candidates fail the full comparison.
_SEED_LENGTH = 7


def match_peptides_to_proteins(peptides: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each distinct ``peptide_seq`` to every ``protein_entry`` whose residues contain it.

    To avoid a cross join, each peptide's prefix (its seed) is equi-joined to protein substrings
    of the same length, and only the resulting candidates are compared in full.
    """
    width = F.least(F.octet_length("peptide_seq"), F.lit(_SEED_LENGTH))
    distinct_peptides = (
        peptides.select("peptide_seq").filter(F.col("peptide_seq") != "").distinct()
    )
    seeds = materialize(
        distinct_peptides.withColumns(
            {"width": width, "seed": _seed_hash(F.col("peptide_seq"), F.lit(1), width)}
        )
    )
    seed_widths = [row.width for row in seeds.select("width").distinct().collect()]

    # Cast to binary so that seeking to a substring's offset takes constant time.
    sequences = catalog.select(
        "protein_entry", F.col("residues").cast("binary").alias("letters")
    )
    start_positions = F.sequence(F.lit(1), F.greatest(F.length("letters"), F.lit(1)))
    substring_hashes = F.transform(
        start_positions,
        lambda start: _seed_hash(F.col("letters"), start, F.col("width")),
    )
    substrings = (
        sequences.repartition(task_count(catalog.sparkSession), "protein_entry")
        .withColumn("width", F.explode(F.lit(seed_widths).cast("array<int>")))
        .select(
            "protein_entry", F.explode(F.array_distinct(substring_hashes)).alias("seed")
        )
    )
    candidates = join_dimension(
        substrings, seeds.select("seed").distinct(), ["seed"], "semi"
    ).join(seeds, "seed")
    with_residues = join_residues(
        candidates.select("protein_entry", "peptide_seq"), catalog
    )
    return with_residues.filter(
        F.col("residues").contains(F.col("peptide_seq"))
    ).select("peptide_seq", "protein_entry")


def join_residues(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join to the catalog on ``protein_entry`` to add each protein's ``residues``.

    To handle skew, the rows of a protein with very many peptides are spread over several tasks.
    """
    non_null_df = materialize(df.dropna(subset="protein_entry"))
    return group_by(non_null_df, "protein_entry").lookup(
        non_null_df, catalog.select("protein_entry", "residues"), "inner"
    )


def _seed_hash(text: Column, start: Column, width: Column) -> Column:
    return F.xxhash64(width, F.substring(text.cast("binary"), start, width))


def find_occurrences(residues: str, peptide: str) -> Column:
    """Return all 1-based start positions of the peptide in the residues, including overlapping matches."""

    def find_next(previous_start: Column) -> Column:
        return F.position(peptide, residues, previous_start + 1)

    def append_next(acc: Column, _: Column) -> Column:
        last_start = F.element_at(acc, -1)
        return F.when(last_start == 0, acc).otherwise(
            F.array_append(acc, find_next(last_start))
        )

    # The number of characters covered by non-overlapping matches is an upper bound on the match count.
    max_occurrences = F.length(residues) - F.length(F.replace(residues, peptide))
    initial = F.array(find_next(F.lit(0))).cast("array<int>")
    return F.array_remove(
        F.aggregate(F.array_repeat(F.lit(0), max_occurrences), initial, append_next), 0
    )
