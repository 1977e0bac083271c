"""Tests for background peak handling and retention time alignment, using synthetic data with known effects."""

import itertools
import math

import numpy as np
import pytest

from ratioquant.analysis import alignment, background, library
from ratioquant.operators.peaks import Tolerance, join_nearby_peaks
from ratioquant.queries import spectra
from tests.builders import INF, NAN, heavy, index_by_key, light, table


def place(mz, elution_sec=100, drift_bin=10, **columns) -> dict:
    return {"mz": mz, "elution_sec": elution_sec, "drift_bin": drift_bin, **columns}


def create_peaks_df(spark, rows):
    return table(
        spark,
        "background_peaks",
        [{"peak_id": peak_id, **row} for peak_id, row in enumerate(rows)],
    )


def test_grid_join_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    positions = (
        rng.uniform(400, 400.2, 400),
        rng.integers(-60, 60, 400),
        rng.integers(0, 4, 400),
    )
    rows = list(map(place, *positions))
    expected = [
        (target_id, peak_id)
        for (target_id, a), (peak_id, b) in itertools.product(enumerate(rows), repeat=2)
        if abs(a["mz"] - b["mz"]) < 2e-5 * a["mz"]
        and abs(a["elution_sec"] - b["elution_sec"]) <= 5
        and abs(a["drift_bin"] - b["drift_bin"]) <= 1
    ]
    peaks_df = create_peaks_df(
        spark, [*rows, place(None), place(NAN), place(400.1, None)]
    )
    assert (
        sorted(
            join_nearby_peaks(peaks_df, peaks_df, Tolerance(20, 5, 1))
            .select("peak_id", "peak.peak_id")
            .collect()
        )
        == expected
    )


def test_correction_subtracts_interference_and_preserves_unaffected_pairs(spark):
    rng = np.random.default_rng(2)
    hits, peaks, ground_truth = [], [], {}
    for protein, ion in itertools.product(range(60), range(8)):
        ion_key = {"protein_entry": f"P{protein}", "fragment_str": f"y{ion}"}
        signals, interference = np.array([1000, 2000]) * np.exp2(
            rng.normal(0, 0.03, 2)
        ), np.zeros(2)
        mz_values = [300.0 + 10 * protein + ion, 300.5 + 10 * protein + ion]
        if ion < 2 or (ion, protein) == (2, 0):
            ppm = rng.uniform(-20, 20)
            seconds = int(rng.integers(-8, 9))
            drift = int(rng.integers(2))
            peaks += [
                place(
                    mz_values[ion % 2] * (1 + ppm / 1e6),
                    100 + seconds,
                    10 + drift,
                    intensity=3000.0,
                )
            ] * 2
            interference[ion % 2] = (
                3000
                * 0.7
                * math.exp(-((ppm / 18) ** 2 + (seconds / 8) ** 2 + drift**2) / 2)
            )
        if (ion, protein) == (2, 0):
            # This ion's true ratio differs from its protein's ratio, but the interference masks the difference.
            signals[1] = 2 * (signals[0] + interference[0])
        ground_truth[len(hits) + 1] = signals, interference
        hits += [
            make_hit(signal, **ion_key, **place(mz))
            for make_hit, signal, mz in zip(
                (heavy, light), signals + interference, mz_values
            )
        ]
    input_dfs = (
        table(spark, "peptide_hits"),
        table(spark, "fragment_hits", hits),
        table(spark, "fragment_positions", hits),
    )
    actual = index_by_key(
        background.correct_fragments(*input_dfs, create_peaks_df(spark, peaks)),
        "source_row_heavy",
    )

    for source_row, (signals, interference) in ground_truth.items():
        pair = actual[source_row]
        assert signals + interference - [
            pair.corrected_heavy,
            pair.corrected_light,
        ] == pytest.approx(interference, rel=0.05)
        true_ratio = pytest.approx(signals[1] / signals[0], rel=0.03)
        assert pair.corrected_ratio == (
            true_ratio if interference.any() else pair.pair_ratio
        )
        assert [pair.peaks_heavy, pair.peaks_light] == list(2 * (interference > 0))
    assert (
        actual[5].corrected_ratio
        > 1.3 * actual[5].protein_ratio
        == pytest.approx(2.6, rel=0.05)
    )


def test_correction_keeps_intensities_positive_and_skips_invalid_values(spark):
    intensities = [300.0, 100.0, 90.0, 10.0, 0.0, -5.0, INF, None]
    hits = [heavy(signal, **place(500.0)) for signal in intensities] + [
        light(**place(None))
    ]
    peaks = [
        place(500.0),
        *(place(500.0, intensity=signal) for signal in (0.0, NAN, None)),
    ]
    peaks += [
        place(500.0251),
        place(500.0, 131),
        place(500.0, drift_bin=13),
        place(500.0, replicate=2),
    ]
    input_dfs = (
        table(spark, "peptide_hits"),
        table(spark, "fragment_hits", hits),
        table(spark, "fragment_positions", hits),
    )
    pairs = (
        background.correct_fragments(*input_dfs, create_peaks_df(spark, peaks))
        .orderBy("source_row_heavy")
        .collect()
    )
    assert [pair.corrected_heavy for pair in pairs] == [200, 5, 4.5, *intensities[3:]]
    assert {
        (pair.peaks_heavy, pair.peaks_light, pair.corrected_light) for pair in pairs
    } == {(1, 0, 100)}
    assert [pair.corrected_ratio for pair in pairs[3:]] == [10, None, -20, 0, None]


def test_recover_unpaired_selects_nearest_peak_by_elution_time(spark):
    hits = [
        light(50.0, fragment_seq="KAR", **place(500.0)),
        heavy(50.0, fragment_seq="AK", **place(600.0)),
        light(fragment_seq="ak", **place(700.0)),
        *(heavy(**place(800.0)), light(match_type=None, **place(800.0))),
    ]
    peaks = [
        place(518.0225, 130),
        place(518.0225, 90, intensity=25.0),
        place(518.0225, 110),
        place(518.0225, 131),
    ]
    peaks += [
        place(591.9858, intensity=200.0),
        place(591.9858, drift_bin=13),
        place(591.9858, replicate=2),
    ]
    input_dfs = table(spark, "fragment_hits", hits), table(
        spark, "fragment_positions", hits
    )
    recovered_df = background.recover_unpaired(
        *input_dfs, create_peaks_df(spark, peaks)
    )
    actual_df = recovered_df.select(
        "source_row", "candidates", "peak_id", "recovered_ratio"
    )
    assert sorted(actual_df.collect()) == [
        (1, 3, 1, 2),
        (2, 1, 4, 4),
        (3, 0, None, None),
    ]


def test_consensus_spectra_keep_frequent_ions_with_median_values(spark):
    runs = {
        1: {"a": 8, "b": 4, "c": 2},
        2: {"a": 5, "b": 10, "rare": 1},
        3: {"a": 1, "c": 1},
    }
    hits = [
        light(float(intensity), replicate=run, fragment_str=ion, **place(100.0 * run))
        for run, ions in runs.items()
        for ion, intensity in ions.items()
    ]
    hits.append(light(1.0, fragment_str="a", **place(999.0)))
    consensus_df = library.build_consensus_spectra(
        table(spark, "fragment_hits", hits), table(spark, "fragment_positions", hits)
    )
    actual_df = consensus_df.select(
        "fragment_str", "spectra", "seen", "relative_intensity", "mz"
    )
    assert sorted(actual_df.collect()) == [("a", 2, 2, 1, 150), ("b", 2, 2, 1, 150)]


def test_alignment_corrects_linear_drift_despite_outlier_anchors(spark):
    rng = np.random.default_rng(3)
    drift_params = zip(rng.normal(0, 60, 12), rng.normal(1, 0.03, 12))
    hits = [
        dict(
            replicate=run,
            peptide_seq=str(time),
            retention_sec=round(intercept + slope * time + 900 * (n % 9 == run)),
        )
        for run, (intercept, slope) in enumerate(drift_params)
        for n, time in enumerate(range(600, 5000, 150))
    ]
    hits += [
        {"replicate": 99, "retention_sec": 5},
        {"peptide_seq": "600", "retention_sec": 7, "score": NAN},
        {},
    ]
    aligned = (
        alignment.align_times(table(spark, "peptide_hits", hits))
        .toPandas()
        .sort_values("source_row")
    )
    assert (
        aligned.is_anchor.tolist() == [True] * (len(hits) - 3) + [False] * 2
        and aligned.aligned_sec.iloc[-2] == 5
    )
    times = aligned.aligned_sec[:-2].to_numpy().reshape(12, -1)
    assert np.quantile(np.abs(times - np.median(times, axis=0)), 0.85) < 1


def test_alignment_reduces_spread_and_preserves_scale_on_facility_tables(
    spark, medium_tables
):
    hits_df = spark.read.parquet(f"{medium_tables}/peptide_hits.parquet").select(
        "source_row", "peptide_seq"
    )
    anchors = (
        spectra.align_retention_times(spark, medium_tables)
        .where("is_anchor")
        .join(hits_df, "source_row")
        .toPandas()
    )
    times = anchors[["retention_sec", "aligned_sec"]]
    mad_before, mad_after = (
        (times - times.groupby(anchors.peptide_seq).transform("median")).abs().median()
    )
    assert mad_after <= 0.2 * mad_before
    assert (
        abs(anchors.slope.median() - 1) < 0.01
        and abs((anchors.aligned_sec - anchors.retention_sec).median()) < 30
    )


def test_correction_reduces_deviation_from_protein_ratio_on_facility_tables(
    spark, medium_tables
):
    pairs = spectra.correct_fragment_interference(spark, medium_tables).toPandas()
    is_isolated = pairs.peaks_heavy + pairs.peaks_light == 0
    assert pairs.corrected_ratio[is_isolated].equals(pairs.pair_ratio[is_isolated])
    ratios = pairs.loc[
        (pairs.pair_ratio > 0) & (pairs.protein_ratio > 0),
        ["pair_ratio", "corrected_ratio"],
    ]
    errors = np.log2(ratios.div(pairs.protein_ratio, axis=0)).abs().groupby(is_isolated)
    excess_before, excess_after = errors.median().loc[False] - errors.median().loc[True]
    mean_before, mean_after = errors.mean().loc[False]
    assert excess_after < excess_before / 3 and mean_after < 0.45 * mean_before
