"""Check statistical methods against brute-force references and synthetic data with known effects."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratioquant.analysis import archive, filtering, mixed_model, robust, studies
from ratioquant.operators import comoments
from ratioquant.sources.store import Store
from ratioquant.sources.tables import create_local_df
from tests.builders import INF, NAN, index_by_key, make_ratio_rows, table, values

INVALID_RATIO_ROWS = make_ratio_rows({None: [1, 2, 3], "unusable": [None, NAN, INF]})


@pytest.fixture
def generator() -> np.random.Generator:
    return np.random.default_rng(11)


def test_iterative_outlier_trimming_matches_reference(
    spark, generator, split_if_exhaustive
):
    groups = {
        f"P{size}": generator.lognormal(size=size).tolist() for size in (2, 3, 4, 9, 20)
    }
    groups |= {
        "masked": [1, 1.1, 1.2, 1.3, 1.4, 2.5, 4, 90, -5],
        "flat": [2, 2, 2, 2],
        "too few": [1, 2, -1],
    }
    actual = index_by_key(
        robust.trim_outliers_iteratively(
            values(spark, make_ratio_rows(groups) + INVALID_RATIO_ROWS)
        ),
        "protein_entry",
    )
    assert actual.keys() == groups.keys() - {"P2", "too few"}
    assert actual["masked"].rounds > 1
    for protein, row in actual.items():
        history = [[ratio for ratio in groups[protein] if ratio >= 0]]
        while len(history) < 2 or history[-1] != history[-2]:
            q1, q3 = np.percentile(history[-1], [25, 75])
            history.append(
                [
                    ratio
                    for ratio in history[-1]
                    if q1 - 1.5 * (q3 - q1) <= ratio <= q3 + 1.5 * (q3 - q1)
                ]
            )
        expected = (
            len(history[0]),
            len(history) - 2,
            len(history[-1]),
            np.median(history[-1]),
            np.mean(history[-1]),
        )
        assert (
            row.num_start,
            row.rounds,
            row.num_obs,
            row.median,
            row.mean,
        ) == pytest.approx(expected)


def test_huber_location_solves_estimating_equation(
    spark, generator, split_if_exhaustive
):
    groups = {
        f"P{size}": np.exp2(generator.standard_t(2, size)).tolist()
        for size in (2, 3, 4, 7, 50, 400)
    }
    groups |= {
        "ties": [1, 1, 2, 2, 4, 4, 900],
        "tight": [3, 3 + 1e-13, 3 + 2e-13, 80],
        "flat": [2, 2, 2, 64],
    }
    rows = make_ratio_rows(groups | {"one positive": [4, 0, -1]}) + INVALID_RATIO_ROWS
    actual = index_by_key(
        robust.estimate_huber_ratios(values(spark, rows)), "protein_entry"
    )
    assert actual.keys() == groups.keys()
    for protein, ratios in groups.items():
        log_ratios, location = np.log2(ratios), math.log2(actual[protein].robust_ratio)
        scale = 1.4826 * np.median(np.abs(log_ratios - np.median(log_ratios)))
        psi_below, psi_above = (
            np.clip(log_ratios - location + eps, -1.345 * scale, 1.345 * scale).sum()
            for eps in (1e-9, -1e-9)
        )
        assert actual[protein].scale == pytest.approx(scale)
        assert psi_below >= 0 >= psi_above, protein
    assert actual["flat"].robust_ratio == 2


def test_median_polish_removes_peptide_bias(spark, split_if_exhaustive):
    true_ratios = {"A": 1, "B": 2, "C": 8, "D": 0.5}
    biases = {"low": 0.5, "plain": 1, "high": 2}
    rows = [
        {
            "sample": sample,
            "peptide_seq": peptide,
            "ratio": (true_ratio * bias) ** (-1 if sample == "D" else 1),
        }
        for sample, true_ratio in true_ratios.items()
        for peptide, bias in biases.items()
    ]
    sample_sheet_df = table(
        spark,
        "sample_sheet",
        [{"sample": sample, "label_swap": sample == "D"} for sample in true_ratios],
    )
    polished_df = robust.fit_median_polish(
        values(spark, rows + INVALID_RATIO_ROWS), sample_sheet_df, sweeps=2
    )
    assert dict(
        polished_df.select("sample", "polished_ratio").collect()
    ) == pytest.approx(true_ratios)


def test_bootstrap_intervals_match_monte_carlo_resampling(
    spark, generator, split_if_exhaustive
):
    groups = {
        f"P{size}": generator.lognormal(size=size)
        for size in (*range(3, 13), 25, 40, 301)
    }
    groups |= {"ties": np.array([-1.0, 0, 0, 2, 2, 2, 2, 9]), "flat": np.ones(4)}
    rows = (
        make_ratio_rows(
            {name: ratios.tolist() for name, ratios in groups.items()} | {"two": [1, 2]}
        )
        + INVALID_RATIO_ROWS
    )
    actual = index_by_key(
        robust.bootstrap_medians(values(spark, rows)), "protein_entry"
    )
    assert actual.keys() == groups.keys()
    for protein, ratios in groups.items():
        medians = np.median(generator.choice(ratios, (20_000, len(ratios))), axis=1)
        bounds = np.quantile(medians, [0.01, 0.05, 0.95, 0.99], method="inverted_cdf")
        assert (actual[protein].num_obs, actual[protein].median) == (
            len(ratios),
            np.median(ratios),
        )
        assert bounds[0] <= actual[protein].ci_low <= bounds[1], protein
        assert bounds[2] <= actual[protein].ci_high <= bounds[3], protein


def two_sided_p_value(t_value: float, dof: float) -> float:
    grid = np.linspace(0, abs(t_value), 400_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 1 - 2 * np.trapezoid(scale * (1 + grid**2 / dof) ** (-(dof + 1) / 2), grid)


def test_welch_t_test_and_fdr_adjustment_match_reference(
    spark, generator, split_if_exhaustive
):
    testable = {
        f"P{n}": (
            generator.normal(n / 3, 1, 2 + n % 4),
            generator.normal(0, 2, 5 - n % 3),
        )
        for n in range(9)
    }
    testable |= {
        "copy": testable["P8"],
        "one constant": ([0.1] * 3, [1.0, 2.0]),
        "equal": ([1.0, 3.0], [0.0, 4.0]),
    }
    untestable = {"constant": ([0.1] * 3, [0.7] * 3), "thin": ([1.0], [1.0, 2.0])}
    rows = [
        {"study": study, "protein_entry": protein, "arm": arm, "centered": float(value)}
        for study in ("ST", "other", None)
        for protein, groups in (testable | untestable).items()
        for arm, group in zip(
            (" Treated", "control ", "mix", None), (*groups, [9.0], [9.0])
        )
        for value in group
    ]
    actual = index_by_key(
        studies.compare_arms(table(spark, "normalized", rows)), "study", "protein_entry"
    )
    assert actual.keys() == set(itertools.product(("ST", "other"), testable))
    p_values = [actual["ST", protein].p_value for protein in testable]
    for protein, groups in testable.items():
        squared_sems = [np.var(group, ddof=1) / len(group) for group in groups]
        t_value = (np.mean(groups[0]) - np.mean(groups[1])) / math.sqrt(
            sum(squared_sems)
        )
        dof = sum(squared_sems) ** 2 / sum(
            squared_sem**2 / (len(group) - 1)
            for squared_sem, group in zip(squared_sems, groups)
        )
        row = actual["ST", protein]
        q_value = min(
            p * len(testable) / sum(other <= p for other in p_values)
            for p in p_values
            if p >= row.p_value
        )
        expected = (t_value, dof, two_sided_p_value(t_value, dof), q_value)
        assert (row.t_value, row.degrees, row.p_value, row.q_value) == pytest.approx(
            expected, abs=1e-8
        )


def test_merged_tile_moments_match_full_matrix(spark, generator):
    matrix = np.where(
        generator.random((14, 30)) < 0.6, generator.normal(size=(14, 30)), np.nan
    )
    matrix[0], matrix[1] = 0.1, 5 + 1e-6 * matrix[1]
    records = [
        (None, f"{i:02d}", str(j), float(value))
        for (i, j), value in np.ndenumerate(matrix)
        if value == value
    ]
    cells_df = create_local_df(
        spark, records, "matrix string, item string, feature string, value double"
    )
    moments_df = comoments.merged_moments(
        comoments.compute_tiled_moments(cells_df, 4, 7)
    )
    metrics_df = moments_df.withColumns(
        {
            "correlation": comoments.pearson_correlation(),
            "distance": comoments.rms_difference(),
        }
    )
    actual = index_by_key(metrics_df, "item_a", "item_b")
    assert len(actual) == 14 * 13 / 2
    for i, j in itertools.combinations(range(14), 2):
        a, b = matrix[[i, j]][:, ~np.isnan(matrix[i] + matrix[j])]
        row = actual[f"{i:02d}", f"{j:02d}"]
        expected = (
            len(a),
            np.corrcoef(a, b)[0, 1] if i else None,
            np.sqrt(np.mean((a - b) ** 2)),
        )
        assert (row.shared, row.correlation, row.distance) == pytest.approx(expected)


def test_studies_packed_into_shared_tiles_are_counted_correctly(
    spark, generator, monkeypatch
):
    sample_studies = [
        *(f"small {n // 2}" for n in range(40)),
        *["large"] * 30,
        None,
        None,
    ]
    cells = [
        {
            "sample": str(sample),
            "study": study,
            "protein_entry": protein,
            "centered": generator.normal(),
        }
        for sample, study in enumerate(sample_studies)
        for protein in "ABC"[: 2 + (sample % 4 == 0)]
    ]
    partial_row_counts = []
    original_merge = comoments.merged_moments

    def merge_spy(partials_df, **kwargs):
        partial_row_counts.append(partials_df.count())
        return original_merge(partials_df, **kwargs)

    monkeypatch.setattr(comoments, "merged_moments", merge_spy)
    correlations_df = studies.correlate_proteins(
        table(spark, "normalized", cells), tile_samples=20
    )
    assert sorted(row[:4] for row in correlations_df.collect()) == [
        ("A", "B", 72, 21),
        ("A", "C", 18, 11),
        ("B", "C", 18, 11),
    ]
    assert partial_row_counts[0] <= 3 * 5


def test_matrices_are_stored_in_long_format(spark, tmp_path):
    records = [("S1", "B", 2.0, "ST"), ("S2", "A", 1.0, "ST"), ("S1", "A", 3.0, "ST")]
    cells_df = create_local_df(
        spark,
        records,
        "sample string, protein_entry string, median double, study string",
    )
    studies.write_matrices(cells_df, str(tmp_path))
    assert (
        spark.read.parquet(f"{Store(spark, str(tmp_path)).latest()}/matrices").collect()
        == records[::-1]
    )


def test_mixed_model_recovers_effects_and_variance_components(spark, generator):
    std_devs = {
        "sample_variance": 0.2,
        "replicate_variance": 0.15,
        "peptide_variance": 0.3,
        "error_variance": 0.25,
    }
    num_proteins, num_changed, num_samples = 120, 6, 8
    shape = (num_proteins, num_samples, 3, 3, 3)
    log_ratios = sum(
        generator.normal(0, std_dev, shape[:depth] + (1,) * (5 - depth))
        for depth, std_dev in enumerate(std_devs.values(), start=2)
    )
    effects = np.r_[[2, -2] * (num_changed // 2), np.zeros(num_proteins - num_changed)]
    log_ratios[:, : num_samples // 2] += effects.reshape(-1, 1, 1, 1, 1)
    log_ratios += generator.normal(0, 1, (1, num_samples, 1, 1, 1))
    log_ratios[:, 1::2] *= -1
    rows = [
        {
            "protein_entry": str(p),
            "sample": str(s),
            "replicate": r,
            "peptide_seq": "K" * k or None,
            "ratio": 2.0**log_ratio,
        }
        for (p, s, r, k, _), log_ratio in np.ndenumerate(log_ratios)
    ]
    rows += make_ratio_rows({"one arm only": [1, 2, 0, -1, NAN]}, sample="0")
    rows += make_ratio_rows({"0": [99]}, sample="unregistered")
    design = [
        {
            "sample": str(s),
            "arm": "Treated" if s < 4 else "control",
            "label_swap": s % 2 == 1,
        }
        for s in range(8)
    ]
    fits = mixed_model.estimate_fold_changes(
        values(spark, rows), table(spark, "sample_sheet", design)
    ).toPandas()
    fits = fits.set_index(fits["protein_entry"].astype(int)).sort_index()

    assert (
        len(fits) == num_proteins
        and set(fits["num_obs"]) == {num_samples * 27}
        and set(fits["degrees"]) == {6}
    )
    for component, std_dev in std_devs.items():
        assert fits[component].mean() == pytest.approx(std_dev**2, rel=0.25), component
    assert np.std((fits["effect"] - effects) / fits["std_error"]) == pytest.approx(
        1.1, abs=0.25
    )
    assert (fits["q_value"][:num_changed] < 0.05).all()
    assert (fits["p_value"][num_changed:] < 0.05).mean() < 0.1


def test_stratified_sample_is_complete_uniform_and_deterministic(spark):
    rows = [
        row
        for n in range(100)
        for row in make_ratio_rows({"P": [1] * 40 + [9, 9]}, sample=f"S{n}")
    ] + INVALID_RATIO_ROWS
    sampled = filtering.sample_for_inspection(values(spark, rows)).toPandas()
    assert set(
        sampled.groupby(["sample", "passed", "stratum_size"])
        .size()
        .droplevel("sample")
        .items()
    ) == {
        ((0, 2), 2),
        ((1, 40), 5),
    }
    assert len(sampled) == sampled["source_row"].nunique() == 700
    positions = ((sampled.query("passed == 1")["source_row"] - 1) % 42 + 0.5) / 40
    assert positions.mean() == pytest.approx(0.5, abs=0.04)
    sampled_after_repartition = filtering.sample_for_inspection(
        values(spark, rows).repartition(3)
    ).toPandas()
    assert set(sampled_after_repartition["source_row"]) == set(sampled["source_row"])


def test_approximate_quartiles_are_within_rank_tolerance(spark, generator):
    ratios = generator.normal(size=20_000)
    rows = (
        make_ratio_rows({"large": ratios.tolist(), "single": [-2]}) + INVALID_RATIO_ROWS
    )
    actual = index_by_key(
        archive.approximate_quartiles(values(spark, rows)), "protein_entry"
    )
    assert actual.keys() == {"large", "single"}
    ranks = [
        np.mean(ratios <= actual["large"][name]) for name in ("q1", "median", "q3")
    ]
    assert ranks == pytest.approx([0.25, 0.5, 0.75], abs=0.002)
    assert tuple(actual["single"]) == ("single", 1, -2, -2, -2, -2, -2)


def test_approximate_distinct_counts_are_within_tolerance(spark):
    edge_case_rows = [
        {
            "sample": "unregistered",
            "protein_entry": None,
            "peptide_seq": "",
            "fragment_str": None,
        }
    ]
    generated_df = spark.range(60_000).select(
        F.lit("S1").alias("sample"),
        F.pmod("id", F.lit(700)).cast("string").alias("protein_entry"),
        F.pmod("id", F.lit(20_000)).cast("string").alias("peptide_seq"),
        F.col("id").cast("string").alias("fragment_str"),
    )
    hits_df = table(
        spark, "fragment_hits", [*edge_case_rows, {"db_type": "Reverse"}]
    ).unionByName(generated_df, allowMissingColumns=True)
    actual = index_by_key(
        archive.approximate_identifications(
            hits_df, table(spark, "sample_sheet", [{}])
        ),
        "level",
        "study",
    )
    assert actual["study", None][2:] == (1, 0, 1, 0)
    assert (actual["study", "ST"].hits, actual["all", None].hits) == (60_000, 60_001)
    for key in (("study", "ST"), ("all", None)):
        assert actual[key][3:] == pytest.approx((700, 20_000, 60_000), rel=0.03)
