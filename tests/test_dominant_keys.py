"""Data skew tests: one protein has most of the peptides, or one peptide most of the ions. Sequences are synthetic."""

from pyspark.sql import functions as F

from ratioquant.analysis.filtering import rank_rejected_ions
from ratioquant.operators.sequences import join_residues
from ratioquant.session import MAX_GROUP_ROWS
from ratioquant.sources.tables import create_local_df
from tests.builders import settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_join_residues_spreads_skewed_protein_across_partitions(spark):
    row_id = F.col("id")
    protein_entry = (
        F.when(row_id < 900, "BIG")
        .when(row_id < 950, "SMALL")
        .when(row_id < 990, "WITHDRAWN")
    )
    peptides_df = spark.range(0, 1000, 1, 16).withColumn("protein_entry", protein_entry)
    proteins = [("BIG", "AAK"), ("SMALL", "CCR"), (None, "DDK")]
    catalog_df = create_local_df(
        spark, proteins, "protein_entry string, residues string"
    )
    with settings(spark, {MAX_GROUP_ROWS: 100, **LARGE_DATA_CONF}):
        joined_rows = (
            join_residues(peptides_df, catalog_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted((row.id, row.residues) for row in joined_rows) == [
        (n, "AAK" if n < 900 else "CCR") for n in range(950)
    ]
    assert len({row.task for row in joined_rows if row.protein_entry == "BIG"}) >= 4


def test_tied_ions_share_a_rank(spark, any_group_size):
    outlier_counts = {"y1": 2, "y2": 1, "y3": 1, "y4": 0, "y5": 0, "y6": 0}
    rows = [
        ("S", "P", "F", "AAK", ion, 50.0 if index < count else 1.0)
        for ion, count in outlier_counts.items()
        for index in range(10)
    ]
    rows += [("S", "P", "P", "AAK", None, ratio) for ratio in (0.5, 1.5)] * 60
    key_schema = "sample string, protein_entry string, obs_type string, peptide_seq string, fragment_str string"
    ranked_df = rank_rejected_ions(
        create_local_df(spark, rows, f"{key_schema}, ratio double")
    ).orderBy("fragment_str")
    assert ranked_df.select("rejected", "ion_rank").collect() == [
        (2, 1),
        (1, 2),
        (1, 2),
        (0, 4),
        (0, 4),
        (0, 4),
    ]
