"""Tests for the IQR outlier filter, using ratio groups with known results."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from ratioquant import FenceRule
from ratioquant.operators import fences
from ratioquant.operators.groups import SmallGroups, group_by
from ratioquant.operators.observations import combine
from ratioquant.operators.proteins import summarize_filtered_ratios
from ratioquant.schema import PROTEIN_GROUP_KEYS, SUMMARY_COLUMNS, InputError
from ratioquant.sources.tables import create_local_df
from tests.builders import INF, NAN, index_by_key, make_ratio_rows, table, values
from tests.comparison import assert_same_rows

# Each case is (input ratios, expected (q1, q3, lower, upper, std, cv), ratios that pass the filter).
CASES = {
    "OUT": (
        [1, 1.25, 1.5, 1.75, 8],
        (1.25, 1.75, 1.15, 1.85, 2.975945, 0.985839),
        [1.25, 1.5, 1.75],
    ),
    "FENCE": ([4, 5, 7, 10, 11], (5, 10, 4, 11, 3.04959, 0.3686), [4, 5, 7, 10, 11]),
    "THREE": ([1, 2, 3], (1.5, 2.5, 1.3, 2.7, 1, 0.408248), [2]),
    "FLAT": ([2, 2, 2], (2, 2, 2, 2, 0, 0), [2, 2, 2]),
    "NEG": ([-1, -1, 0, 1, 1], (-1, 1, -1.4, 1.4, 1, None), [0, 1, 1]),
    "AGREE": (
        [1, 1.25],
        (1.0625, 1.1875, 1.0375, 1.2125, 0.176777, 0.111111),
        [1, 1.25],
    ),
    "EDGE": ([2, 3], (2.25, 2.75, 2.15, 2.85, 0.707107, 0.2), [2, 3]),
    "APART": ([1, 2], (1.25, 1.75, 1.15, 1.85, 0.707107, 0.333333), []),
    "NEGPAIR": ([-4, -1], (-3.25, -1.75, -3.55, -1.45, 2.12132, -0.6), [-4, -1]),
    "ZERO": ([0, 0], (0, 0, 0, 0, 0, None), []),
    "ONE": ([1.5], (1.5, 1.5, 1.5, 1.5, None, 0), []),
}
RATIOS = {protein: ratios for protein, (ratios, _, _) in CASES.items()}


def survivors(spark, ratio_groups, rule=FenceRule()) -> dict[str, list[float]]:
    scored = fences.score(
        values(spark, make_ratio_rows(ratio_groups)),
        SmallGroups(PROTEIN_GROUP_KEYS),
        rule,
    ).collect()
    return {
        name: sorted(
            row.ratio for row in scored if row.protein_entry == name and row.passed
        )
        for name in ratio_groups
    }


def test_score_computes_statistics_and_flags_outliers(spark, any_group_size):
    df = values(spark, make_ratio_rows(RATIOS))
    scored = group_by(df, *PROTEIN_GROUP_KEYS).apply(df, fences.score).collect()
    for protein, (ratios, expected_stats, expected_inliers) in CASES.items():
        protein_rows = [row for row in scored if row.protein_entry == protein]
        assert [row.num_obs for row in protein_rows] == [len(ratios)] * len(ratios)
        actual_stats = tuple(
            protein_rows[0][name]
            for name in ("q1", "q3", "lower", "upper", "std", "cv")
        )
        assert actual_stats == pytest.approx(expected_stats, abs=1e-6), protein
        assert (
            sorted(row.ratio for row in protein_rows if row.passed) == expected_inliers
        ), protein


def test_summarizes_inliers_without_refiltering(spark, any_group_size):
    actual = index_by_key(
        summarize_filtered_ratios(values(spark, make_ratio_rows(RATIOS))),
        "protein_entry",
    )
    expected = {
        "OUT": (1.5, 1.5, 0.25, 0.136083, 3),
        "FENCE": (7, 7.4, 3.04959, 0.3686, 5),
        "THREE": (2, 2, None, 0, 1),
        "FLAT": (2, 2, 0, 0, 3),
        "NEG": (1, 0.666667, 0.57735, 0.707107, 3),
        "AGREE": (1.125, 1.125, 0.176777, 0.111111, 2),
        "EDGE": (2.5, 2.5, 0.707107, 0.2, 2),
        "NEGPAIR": (-2.5, -2.5, 2.12132, -0.6, 2),
    }
    assert actual.keys() == expected.keys()
    for protein, summary in expected.items():
        assert tuple(
            actual[protein][name] for name in SUMMARY_COLUMNS
        ) == pytest.approx(summary, abs=1e-6), protein


def test_weighted_rows_match_duplicated_rows(spark, any_group_size):
    df = values(
        spark,
        make_ratio_rows(
            RATIOS | {"TWINS": [3, 3], "MANY": [0.1] * 7 + [0.2] * 4 + [0.3, 0.4, 9]}
        ),
    )
    counts_df = df.groupBy(*PROTEIN_GROUP_KEYS, "ratio").count()
    weighted_df = fences.summarize(
        counts_df, group_by(counts_df, *PROTEIN_GROUP_KEYS), weight="count"
    )
    assert_same_rows(
        weighted_df, fences.summarize(df, SmallGroups(PROTEIN_GROUP_KEYS)), 1e-12
    )


def test_rows_missing_protein_or_ratio_are_retained_and_marked_failed(
    spark, any_group_size
):
    ratio_groups = {None: [2, 2, 2, 2], "GAPS": [1, 1, NAN, INF, None], "EMPTY": [None]}
    df = combine(
        table(spark, "merged_peptides"),
        table(spark, "merged_pairs", make_ratio_rows(ratio_groups)),
    )
    scored_df = (
        group_by(df, *PROTEIN_GROUP_KEYS).apply(df, fences.score).orderBy("source_row")
    )
    assert [
        tuple(row)
        for row in scored_df.select("ratio", "num_obs", "median", "passed").collect()
    ] == [
        *[(2, None, None, 0)] * 4,
        *[(1, 2, 1, 1)] * 2,
        *[(None, 2, 1, 0)] * 3,
        (None, 0, None, 0),
    ]


def test_min_obs_does_not_affect_low_cv_pair_exception(spark):
    inliers = survivors(spark, RATIOS, FenceRule(min_obs=5))
    assert (inliers["FLAT"], inliers["AGREE"], inliers["OUT"]) == (
        [],
        [1, 1.25],
        [1.25, 1.5, 1.75],
    )


def test_single_value_can_pass_but_is_excluded_from_summary(spark):
    rule = FenceRule(min_obs=1)
    assert survivors(spark, {"ONE": [1.5]}, rule) == {"ONE": [1.5]}
    assert summarize_filtered_ratios(
        values(spark, make_ratio_rows({"ONE": [1.5]})), rule
    ).isEmpty()


def test_samples_are_filtered_independently(spark):
    rows = make_ratio_rows({"P": [1, 2, 3]}) + make_ratio_rows(
        {"P": [50, 60, 70]}, sample="S10"
    )
    actual = index_by_key(summarize_filtered_ratios(values(spark, rows)), "sample")
    assert (actual["S1"].median, actual["S10"].median) == (2, 60)


# Multiples of 1/16 and power-of-two IQR factors keep the floating-point arithmetic exact.
RATIO_GROUPS_STRATEGY = strategies.lists(
    strategies.lists(
        strategies.integers(-16, 160).map(lambda n: n / 16), min_size=3, max_size=12
    ),
    min_size=8,
    max_size=20,
)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(RATIO_GROUPS_STRATEGY)
def test_inliers_match_numpy_across_scales_and_iqr_factors(spark, ratio_lists):
    ratio_groups = {
        f"{n} x {scale}": [scale * r for r in ratios]
        for n, ratios in enumerate(ratio_lists)
        for scale in (1, 8)
    }
    for factor in (0.25, 2.0):
        expected = {}
        for name, ratios in ratio_groups.items():
            q1, q3 = np.percentile(ratios, [25, 75])
            margin = factor * (q3 - q1)
            expected[name] = sorted(
                ratio for ratio in ratios if max(q1 - margin, 0) <= ratio <= q3 + margin
            )
        assert survivors(spark, ratio_groups, FenceRule(iqr_factor=factor)) == expected


def test_supports_arbitrary_column_names(spark):
    records = [(1, "x", n) for n in (10, 20, 30)] + [
        (1, None, 5),
        (2, "x", 7),
        (2, "x", None),
    ]
    df = create_local_df(spark, records, "`site.id` int, passed string, `load.kg` int")
    actual = index_by_key(
        fences.summarize_without_outliers(
            df, ["site.id", "passed"], "load.kg", FenceRule(iqr_factor=0.5)
        ),
        "site.id",
    )
    assert (
        actual[1].num_values,
        actual[1].lower,
        actual[1].upper,
        actual[1].num_obs,
    ) == (3, 10, 30, 3)
    assert (actual[2].num_values, actual[2].num_obs, actual[2].median) == (1, 0, None)
    with pytest.raises(InputError, match="weight"):
        fences.summarize_without_outliers(df, ["passed"], "weight")


@pytest.mark.parametrize(
    "wrong", [{"iqr_factor": -0.1}, {"iqr_factor": NAN}, {"min_obs": 0}]
)
def test_rejects_invalid_rule_parameters(wrong):
    with pytest.raises(ValueError):
        FenceRule(**wrong)
