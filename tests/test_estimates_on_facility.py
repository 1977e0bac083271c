"""Check statistical properties of queries that have no reference SQL, using the facility tables."""

import numpy as np
import pandas as pd

from ratioquant.queries import diagnostics, identifications, inputs, studies
from tests.comparison import run_sql


def load_profile_matrix(data_dir: str) -> pd.DataFrame:
    ratios = run_sql(studies.NORMALIZED_PROTEIN_RATIOS_SQL, data_dir).to_pandas()
    return (
        ratios.pivot(index="sample", columns="protein_entry", values="centered")
        .fillna(0)
        .sort_index()
    )


def test_samples_are_assigned_to_nearest_centroid(spark, medium_tables):
    result = (
        studies.cluster_samples(spark, medium_tables)
        .toPandas()
        .set_index("sample")
        .sort_index()
    )
    matrix = load_profile_matrix(medium_tables)
    centroids = matrix.groupby(result["cluster"]).mean().to_numpy()
    distances = np.linalg.norm(matrix.to_numpy()[:, None] - centroids, axis=2)
    assert result["cluster"].unique().tolist() == [1, 2, 3, 4]
    np.testing.assert_allclose(result["distance"], distances.min(axis=1), atol=1e-9)


def test_principal_component_variances_match_svd(spark, medium_tables):
    result = studies.sample_principal_components(spark, medium_tables).toPandas()
    matrix = load_profile_matrix(medium_tables)
    top_eigenvalues = np.linalg.svd(matrix - matrix.mean(), compute_uv=False)[:3] ** 2
    np.testing.assert_allclose(
        (result[["pc1", "pc2", "pc3"]] ** 2).sum(), top_eigenvalues, rtol=1e-3
    )


def test_imputation_outperforms_zero_baseline(spark, medium_tables):
    imputed = studies.impute_missing_ratios(spark, medium_tables).toPandas()
    assert np.isfinite(imputed["completed"]).all()
    assert (imputed["predicted"] - imputed["observed"]).abs().mean() <= 0.9 * imputed[
        "observed"
    ].abs().mean()


def test_retention_time_prediction_halves_median_baseline_error(spark, medium_tables):
    peptides = identifications.predict_retention_time(spark, medium_tables).toPandas()
    observed = peptides["observed_sec"]
    assert (peptides["predicted_sec"] - observed).abs().median() <= (
        observed - observed.median()
    ).abs().median() / 2


def test_review_sample_covers_every_stratum_uniformly(spark, medium_tables):
    sampled = diagnostics.review_sample(spark, medium_tables).toPandas()
    scored = (
        run_sql(inputs.SCORED_VALUES_SQL, medium_tables)
        .to_pandas()
        .sort_values(["obs_type", "source_row"])
    )
    strata = scored.groupby(["sample", "passed"])
    scored = scored.assign(
        rank=strata.cumcount(), stratum_size=strata.transform("size")
    )
    matched = sampled.merge(scored, on=list(sampled.columns))
    assert len(matched) == len(sampled) == strata.size().clip(upper=5).sum()
    assert abs(
        ((matched["rank"] + 0.5) / matched["stratum_size"]).mean() - 0.5
    ) <= 1.5 / np.sqrt(len(sampled))


def test_mixed_model_effects_correlate_with_median_based_baseline(spark, medium_tables):
    fits = studies.mixed_model_protein_changes(spark, medium_tables).toPandas()
    baseline_sql = f"""
        SELECT study, protein_entry,
            avg(level) FILTER (arm = 'treated') - avg(level) FILTER (arm = 'control') AS difference
        FROM (
            SELECT *, if(label_swap, -1, 1) * (log2(median) - median(log2(median)) OVER (PARTITION BY sample)) AS level
            FROM ({studies.QUANTIFY_PROJECT_SQL}) JOIN sample_sheet USING (sample) WHERE median > 0)
        GROUP BY ALL"""
    joined = fits.merge(run_sql(baseline_sql, medium_tables).to_pandas())
    assert joined["effect"].corr(joined["difference"]) > 0.9
