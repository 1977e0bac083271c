"""Tests for the ML models: accuracy on held-out rows and absence of data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratioquant.learning import imputation, outlier_risk, profiles, rescoring, retention
from ratioquant.learning.crossfit import FoldModels, fit_regressions
from ratioquant.session import MAX_BROADCAST_ROWS, SHUFFLE_PARTITIONS
from ratioquant.sources.store import Store
from ratioquant.sources.tables import read_table
from tests.builders import (
    INF,
    NAN,
    column,
    index_by_key,
    make_ratio_rows,
    settings,
    table,
)
from tests.comparison import assert_same_rows


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_positive = is_positive.sum()
    return (
        scores.rank()[is_positive].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * (~is_positive).sum())


def read_latest_table(spark, output_dir, name: str):
    return spark.read.parquet(f"{Store(spark, str(output_dir)).latest()}/{name}")


def matrix_to_normalized_df(spark, matrix: np.ndarray):
    """Convert a sample-by-protein matrix to a long-format DataFrame, skipping missing (NaN) values."""
    cells = [
        (f"S{i:02d}", f"P{j:02d}", value)
        for (i, j), value in np.ndenumerate(matrix)
        if not np.isnan(value)
    ]
    return table(
        spark,
        "normalized",
        [dict(zip(("sample", "protein_entry", "centered"), cell)) for cell in cells],
    )


def test_confidence_outperforms_search_score_without_label_leakage(
    spark, medium_tables, tmp_path
):
    hits_df = read_table(spark, medium_tables, "peptide_hits")
    rescored_df = rescoring.rescore(hits_df, str(tmp_path))
    scores_pdf = rescored_df.select("score", "confidence", "is_decoy").toPandas()
    aucs = {
        f"auc_{name}": roc_auc(scores_pdf[name], ~scores_pdf["is_decoy"])
        for name in ("score", "confidence")
    }
    assert 1 - aucs["auc_confidence"] < 0.6 * (1 - aucs["auc_score"])
    assert scores_pdf["confidence"].between(0, 1).all()
    assert dict(
        read_latest_table(spark, tmp_path, "metrics").collect()
    ) == pytest.approx(aucs)

    def select_qc_standard(df):
        return df.where(F.col("sample") == "QCSTD").select("source_row", "confidence")

    reloaded_df = rescoring.add_confidence(
        rescored_df.drop("confidence"), FoldModels.load(spark, str(tmp_path))
    )
    assert_same_rows(select_qc_standard(reloaded_df), select_qc_standard(rescored_df))
    relabeled_df = hits_df.withColumn(
        "db_type",
        F.when(F.col("sample") == "QCSTD", "Reverse").otherwise(F.col("db_type")),
    )
    assert_same_rows(
        select_qc_standard(rescoring.rescore(relabeled_df, str(tmp_path))),
        select_qc_standard(rescored_df),
        1e-5,
    )


def test_confidence_defaults_to_half_without_decoys(spark, tmp_path):
    invalid_features = {
        "precursor_ppm": NAN,
        "charge": 0,
        "drift_bin": -1,
        "peptide_seq": "",
        "ratio": INF,
    }
    hits_df = table(
        spark,
        "peptide_hits",
        [
            {},
            {"sample": "S2", **invalid_features},
            {"score": NAN, "db_type": "Reverse"},
        ],
    )
    assert column(rescoring.rescore(hits_df, str(tmp_path)), "confidence") == [0.5, 0.5]


def test_risk_ranks_outliers_first_without_label_leakage(
    spark, medium_tables, tmp_path
):
    pairs_df = read_table(spark, medium_tables, "merged_pairs")
    scored_df = outlier_risk.estimate_risk(pairs_df, str(tmp_path))
    scores_pdf = scored_df.select("risk", "is_outlier").toPandas()
    assert scores_pdf["risk"].between(0, 1).all()
    labeled_pdf = scores_pdf.dropna()
    auc = roc_auc(labeled_pdf["risk"], labeled_pdf["is_outlier"].astype(bool))
    assert auc > 0.8
    assert dict(
        read_latest_table(spark, tmp_path, "metrics").collect()
    ) == pytest.approx({"auc_risk": auc})

    def select_reference_standard(df):
        return df.where(F.col("sample") == "REFSTD").select("source_row", "risk")

    reloaded_df = outlier_risk.add_risk(
        scored_df.select(*pairs_df.columns), str(tmp_path)
    )
    assert_same_rows(
        select_reference_standard(reloaded_df), select_reference_standard(scored_df)
    )
    perturbed_ratio = F.pow(
        "pair_ratio", F.when(F.col("sample") == "REFSTD", 2).otherwise(1)
    )
    relabeled_df = outlier_risk.estimate_risk(
        pairs_df.withColumn("pair_ratio", perturbed_ratio), str(tmp_path)
    )
    assert_same_rows(
        select_reference_standard(relabeled_df),
        select_reference_standard(scored_df),
        1e-5,
    )


def test_outliers_are_labeled_only_for_proteins_with_enough_ratios(spark, tmp_path):
    ratio_groups = {
        "known": [0.9, 1, 2, 4, 4.1, 0, NAN, None],
        "thin": [7, 70],
        None: [1, 1, 1],
    }
    scored_df = outlier_risk.estimate_risk(
        table(spark, "merged_pairs", make_ratio_rows(ratio_groups)), str(tmp_path)
    )
    labels = dict(scored_df.select("pair_ratio", "is_outlier").collect())
    assert labels == {
        0.9: True,
        1: False,
        2: False,
        4: False,
        4.1: True,
        7: None,
        70: None,
    }
    assert set(column(scored_df, "risk")) == {0.5}


def test_retention_time_is_predicted_from_sequence_only(spark, tmp_path):
    rng = np.random.default_rng(4)
    coefficients = dict(zip(retention.AMINO_ACIDS, rng.uniform(0, 300, 20)))
    sequences = [
        "".join(rng.choice(list(coefficients), rng.integers(7, 20))) for _ in range(200)
    ]
    times = {
        sequence: round(sum(map(coefficients.get, sequence))) for sequence in sequences
    }
    rows = [
        {"peptide_seq": seq, "retention_sec": time + offset}
        for seq, time in times.items()
        for offset in (-4, 0, 50)
    ]
    excluded_rows = [
        {"score": 6.9},
        {"score": NAN},
        {"db_type": "Reverse"},
        {"peptide_seq": ""},
        {"retention_sec": None},
    ]
    outlier = {
        "peptide_seq": sequences[0][::-1],
        "retention_sec": times[sequences[0]] + 900,
    }
    hits_df = table(
        spark,
        "peptide_hits",
        [*rows, outlier, *({"retention_sec": 5, **row} for row in excluded_rows)],
    )
    actual = index_by_key(
        retention.train_retention_model(hits_df, str(tmp_path)), "peptide_seq"
    )

    assert actual.pop(outlier["peptide_seq"]).predicted_sec == pytest.approx(
        times[sequences[0]], abs=2
    )
    assert {seq: (row.hits, row.observed_sec) for seq, row in actual.items()} == {
        s: (3, t) for s, t in times.items()
    }
    assert (
        np.median(
            [abs(row.predicted_sec - row.observed_sec) for row in actual.values()]
        )
        < 25
    )
    assert (
        dict(read_latest_table(spark, tmp_path, "metrics").collect())[
            "median_error_sec"
        ]
        < 25
    )


def test_imputes_missing_values_without_target_leakage(spark, tmp_path):
    rng = np.random.default_rng(8)
    true_means = rng.normal(size=(6, 1, 12, 1)) + rng.normal(size=(6, 2, 12, 1))
    cells = [
        dict(
            study=f"ST{s}",
            arm=("Control ", None)[a],
            protein_entry=f"P{p}",
            sample=f"{s}{a}{n}",
            centered=value,
        )
        for (s, a, p, n), value in np.ndenumerate(
            true_means + rng.normal(0, 0.2, (6, 2, 12, 20))
        )
    ]
    observed_cells = [cell for cell in cells if rng.random() < 0.5]

    def impute(rows):
        normalized_df = table(
            spark, "normalized", [*rows, {"study": None, "centered": 1.0}]
        )
        return index_by_key(
            imputation.impute(normalized_df, str(tmp_path)), "sample", "protein_entry"
        )

    actual = impute(observed_cells)
    assert len(actual) == len(cells)
    assert all(
        row.completed == (row.predicted if row.observed is None else row.observed)
        for row in actual.values()
    )
    errors = [
        abs(actual[cell["sample"], cell["protein_entry"]].predicted - cell["centered"])
        for cell in cells
    ]
    assert np.mean(errors) < 0.2
    assert dict(read_latest_table(spark, tmp_path, "metrics").collect())[
        "withheld_cells"
    ] == len(observed_cells)
    first_key = observed_cells[0]["sample"], observed_cells[0]["protein_entry"]
    perturbed = impute([{**observed_cells[0], "centered": 500.0}, *observed_cells[1:]])
    assert perturbed[first_key].predicted == pytest.approx(actual[first_key].predicted)


def test_regularization_shrinks_weights_on_small_data_without_zeroing_them(spark):
    df = spark.range(25).withColumn("unit", F.lit("only"))
    models = fit_regressions(
        df, {"x": F.col("id")}, 2 * F.col("id"), "unit", folds=2, prior_rows=100
    )
    assert max(model.get("x", 0) for model in models.weights) == pytest.approx(
        2 * 25 / 125, rel=0.01
    )


def test_clustering_recovers_ground_truth_clusters(spark, tmp_path):
    rng = np.random.default_rng(9)
    true_labels = np.arange(40) % 4
    matrix = rng.normal(0, 3, (4, 30))[true_labels] + rng.normal(0, 0.2, (40, 30))
    matrix[rng.random(matrix.shape) < 0.1] = np.nan
    clustered_df = profiles.cluster(
        matrix_to_normalized_df(spark, matrix), str(tmp_path)
    )
    clustered_pdf = clustered_df.orderBy("sample").toPandas()
    dense = np.nan_to_num(matrix)
    centroids = np.array(
        [dense[true_labels == cluster].mean(axis=0) for cluster in range(4)]
    )

    assert clustered_pdf["cluster"].tolist() == (true_labels + 1).tolist()
    assert (
        clustered_pdf["proteins"].tolist() == (~np.isnan(matrix)).sum(axis=1).tolist()
    )
    np.testing.assert_allclose(
        clustered_pdf["distance"],
        np.linalg.norm(dense - centroids[true_labels], axis=1),
    )
    centroids_pdf = (
        read_latest_table(spark, tmp_path, "cluster_means")
        .orderBy("cluster", "protein_entry")
        .toPandas()
    )
    np.testing.assert_allclose(centroids_pdf["mean"], centroids.ravel())


def test_clusters_are_non_empty_and_independent_of_partition_count(spark, tmp_path):
    noise_df = matrix_to_normalized_df(
        spark, np.random.default_rng(10).normal(size=(30, 8))
    )
    results = []
    for num_partitions in (1, 2, 8):
        conf = {
            SHUFFLE_PARTITIONS: num_partitions,
            "spark.sql.adaptive.enabled": False,
            MAX_BROADCAST_ROWS: 50 // num_partitions,
        }
        with settings(spark, conf):
            results.append(
                profiles.cluster(
                    noise_df.repartition(num_partitions), str(tmp_path)
                ).toArrow()
            )
        assert_same_rows(results[-1], results[0])
    assert set(results[0]["cluster"].to_pylist()) == {1, 2, 3, 4}


def test_initially_empty_clusters_are_populated(spark, tmp_path):
    clustered_df = profiles.cluster(
        matrix_to_normalized_df(spark, np.arange(6.0)[:, None]),
        str(tmp_path),
        clusters=6,
    )
    assert column(clustered_df, "cluster") == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize(
    ("matrix", "expected"),
    [([[1, 0], [1, NAN], [2, 2], [1, 0]], [1, 1, 2, 1]), ([[0, 0], [NAN, 0]], [1, 1])],
)
def test_identical_profiles_share_a_cluster(spark, tmp_path, matrix, expected):
    clustered_df = profiles.cluster(
        matrix_to_normalized_df(spark, np.array(matrix, float)), str(tmp_path)
    ).orderBy("sample")
    assert clustered_df.select("cluster", "distance").collect() == [
        (cluster, 0) for cluster in expected
    ]


@pytest.mark.parametrize("shape", [(90, 80), (3, 40), (30, 2), (1, 5)])
def test_principal_components_match_numpy_svd(spark, tmp_path, shape):
    rng = np.random.default_rng(12)
    matrix = rng.normal(1, 1, shape)
    matrix[:, 1:][rng.random((shape[0], shape[1] - 1)) < 0.3] = np.nan
    pca_pdf = (
        profiles.compute_principal_components(
            matrix_to_normalized_df(spark, matrix), str(tmp_path)
        )
        .orderBy("sample")
        .toPandas()
    )
    centered = np.nan_to_num(matrix) - np.nan_to_num(matrix).mean(axis=0)
    eigenvalues = np.r_[np.linalg.svd(centered, compute_uv=False) ** 2, 0, 0][:3]
    scores = pca_pdf[["pc1", "pc2", "pc3"]].to_numpy()

    np.testing.assert_allclose(
        pca_pdf["norm"], np.linalg.norm(centered, axis=1), atol=1e-9
    )
    np.testing.assert_allclose(
        scores.T @ scores, np.diag(eigenvalues), rtol=1e-4, atol=1e-8
    )
    np.testing.assert_allclose(scores.mean(axis=0), 0, atol=1e-9)
    variance_ratios = (
        read_latest_table(spark, tmp_path, "explained_variance")
        .orderBy("axis")
        .toPandas()["share"]
    )
    np.testing.assert_allclose(
        variance_ratios * (centered**2).sum(), eigenvalues, rtol=1e-4, atol=1e-8
    )
    loadings = (
        read_latest_table(spark, tmp_path, "loadings")
        .toPandas()[["pc1", "pc2", "pc3"]]
        .to_numpy()
    )
    np.testing.assert_allclose(
        loadings.T @ loadings, np.diag(eigenvalues > 1e-9), atol=1e-9
    )
