"""Tests for hit cleaning, channel labelling and heavy/light pairing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratioquant import HitRules
from ratioquant.analysis.cleaning import summarize_match_types, compute_pairing_yield
from ratioquant.operators import pairing, quality
from ratioquant.operators.proteins import quantify_hits
from ratioquant.schema import InputError
from ratioquant.session import MAX_GROUP_ROWS
from tests.builders import INF, NAN, column, heavy, light, settings, table

FILTER_CASES = {
    "fragment_type": (["y", "B", None], ["b"]),
    "db_type": (["Regular", "reverse", None], ["Reverse"]),
    "loss_type": (["None"], ["H2O", "none", None]),
    "product_ppm": ([-19.99, 0.0, 19.99], [-20.0, 20.0, NAN, None]),
    "precursor_ppm": ([-9.99, 0.0, 9.99], [-10.0, 10.0, NAN, None]),
}

# Each case is (hits for one ion, expected outer join row count, expected ratios of the compatible pairs).
ION_CASES = {
    "plain": ([heavy(), light(200)], 1, [2]),
    "equivalent types": ([heavy(), light(50, match_type="PepFrag2")], 1, [0.5]),
    "other equal types": (
        [heavy(match_type="VarMod"), light(match_type="VarMod")],
        1,
        [1],
    ),
    "incompatible types": ([heavy(), light(match_type="VarMod")], 1, []),
    "both types null": ([heavy(match_type=None), light(match_type=None)], 1, []),
    "unpaired": ([heavy()], 1, []),
    "many unpaired": ([light()] * 5, 5, []),
    "different replicates": ([heavy(), light(replicate=2)], 2, []),
    "different samples": ([heavy(), light(sample="S10")], 2, []),
    "many to many": (
        [heavy(100), heavy(200), light(100), light(400)],
        4,
        [0.5, 1, 2, 4],
    ),
    "null key": ([heavy(fragment_seq=None), light(300, fragment_seq=None)], 1, [3]),
    "null is not empty": ([heavy(fragment_seq=None), light(fragment_seq="")], 2, []),
    "zero heavy": ([heavy(0), light()], 1, [None]),
    "infinite light": ([heavy(), light(INF)], 1, [None]),
}


@pytest.fixture
def ion_hits(spark):
    return table(
        spark,
        "fragment_hits",
        [
            {**hit, "peptide_seq": ion}
            for ion, case in ION_CASES.items()
            for hit in case[0]
        ],
    )


@pytest.mark.parametrize("name", FILTER_CASES)
def test_fragment_filters(spark, name):
    valid_values, invalid_values = FILTER_CASES[name]
    hits_df = table(
        spark,
        "fragment_hits",
        [{name: value} for value in valid_values + invalid_values],
    )
    assert column(quality.clean_fragments(hits_df), "source_row") == list(
        range(1, len(valid_values) + 1)
    )


def test_clean_peptides_keeps_finite_ratios_of_any_sign(spark):
    hits_df = table(
        spark,
        "peptide_hits",
        [{"ratio": ratio} for ratio in (-1.0, 0.0, 1.25, None, NAN, INF)],
    )
    assert column(quality.clean_peptides(hits_df), "ratio") == [-1, 0, 1.25]


def test_heavy_marker_is_case_sensitive(spark):
    modifications = ["SILAC K+8", "Oxidation;SILAC R+10", "None", "silac", None]
    labelled_df = quality.label_channels(
        table(
            spark, "fragment_hits", [{"modification": text} for text in modifications]
        )
    )
    assert column(labelled_df.filter(F.col("channel") == "Heavy"), "source_row") == [
        1,
        2,
    ]
    assert column(labelled_df.filter(F.col("channel") == "Light"), "source_row") == [
        3,
        4,
        5,
    ]


def test_input_error_lists_missing_columns(spark):
    with pytest.raises(InputError, match="fragment hits.*loss_type, intensity"):
        pairing.compatible_pairs(
            table(spark, "fragment_hits").drop("intensity", "loss_type")
        )
    with pytest.raises(InputError, match="peptide hits.*protein_accession"):
        quality.clean_peptides(table(spark, "peptide_hits").drop("protein_accession"))


def test_pairing_returns_expected_row_counts_and_ratios(ion_hits, any_group_size):
    outer_rows = pairing.compute_fragment_ratios(ion_hits).collect()
    inner_rows = pairing.compatible_pairs(ion_hits).collect()
    for ion, (_, expected_count, expected_ratios) in ION_CASES.items():
        assert sum(row.peptide_seq == ion for row in outer_rows) == expected_count, ion
        for pairs in (outer_rows, inner_rows):
            assert (
                sorted(
                    row.pair_ratio
                    for row in pairs
                    if row.peptide_seq == ion and row.match_ok
                )
                == expected_ratios
            ), ion


def test_hit_rules_are_configurable(spark):
    rules = HitRules(
        product_ppm_limit=50,
        heavy_marker="Label",
        equivalent_match_types=("VarMod", "InSource"),
    )
    hits = [
        light(50, modification="Label+6", match_type="VarMod"),
        light(match_type="InSource", product_ppm=40.0),
    ]
    assert column(
        pairing.compatible_pairs(table(spark, "fragment_hits", hits), rules),
        "pair_ratio",
    ) == [2]


def test_skewed_join_key_is_split_across_partitions_without_duplicates(spark):
    hits_df = table(spark, "fragment_hits", [heavy()] * 300 + [light()] * 200)
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, {MAX_GROUP_ROWS: 400, **shuffle_conf}):
        pairs_df = pairing.compatible_pairs(hits_df).select(
            "source_row_heavy", "source_row_light", F.spark_partition_id()
        )
        pairs = pairs_df.collect()
    assert len(pairs) == len({pair[:2] for pair in pairs}) == 300 * 200
    assert max(Counter(pair[2] for pair in pairs).values()) < len(pairs) / 4


def test_duplicate_hits_are_aggregated_without_materializing_pairs(spark):
    base_df = table(
        spark, "fragment_hits", [heavy(100), light(200), light(500), light(700)]
    )
    duplicated_df = base_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    hits_df = duplicated_df.withColumn(
        "source_row", F.col("copy") * 4 + F.col("source_row")
    )
    assert compute_pairing_yield(hits_df).first().compatible_pairs == 3 * 10**10
    crosstab = summarize_match_types(hits_df).first()
    assert (crosstab.pairs, crosstab.median_ratio) == (3 * 10**10, 5)
    protein = quantify_hits(
        table(spark, "peptide_hits", [{"ratio": 99.0}]), hits_df
    ).first()
    assert (protein.num_obs, protein.median, protein.mean) == (
        3 * 10**10,
        5,
        pytest.approx(14 / 3),
    )
