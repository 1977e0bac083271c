"""Background correction of fragment intensities and recovery of unpaired hits, using a run's unassigned peaks."""

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.config import HitRules
from ratioquant.functions.numeric import finite_or_null, is_positive, sum_or_zero
from ratioquant.operators.groups import group_by
from ratioquant.operators.measures import median
from ratioquant.operators.observations import combine, is_fragment
from ratioquant.operators.pairing import pair_compatible_hits
from ratioquant.operators.peaks import POSITION_COLUMNS, Tolerance, join_nearby_peaks
from ratioquant.operators.quality import LIGHT, clean_fragments, clean_peptides
from ratioquant.schema import ION_KEYS, PROTEIN_GROUP_KEYS, RUN_KEYS
from ratioquant.session import materialize, stage

# The mass that the heavy label adds to lysine and to arginine.
LABEL_SHIFTS = {"K": 8.0142, "R": 10.00827}

_CHANNELS = ("heavy", "light")

# Peaks within this tolerance can interfere with an ion's signal.
NEIGHBOUR_TOLERANCE = Tolerance(ppm=50, seconds=30, drift_bins=2)

# An identified ion keeps at least this fraction of its measured intensity after correction.
_MIN_SIGNAL_FRACTION = 0.05

# A predicted background of at least this multiple of the measured intensity is implausible and is not subtracted.
_MAX_BACKGROUND_FRACTION = 1.25

# The typical noise of an interference-free ratio, and the parameter step below which the fit has converged.
_RATIO_NOISE_SCALE = 0.1
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class PeakShape:
    """Gaussian interference model.

    A peak adds ``share`` of its intensity to an ion at its centre. The other fields are the widths along each axis.
    """

    share: float = 1.0
    ppm: float = 25.0
    seconds: float = 12.0
    drift_bins: float = 1.5

    def squared_offsets(self, neighbour: Column) -> list[Column]:
        return [
            (neighbour[name] / getattr(self, name)) ** 2
            for name in ("ppm", "seconds", "drift_bins")
        ]

    def signal(self, neighbour: Column) -> Column:
        return (
            neighbour["intensity"]
            * self.share
            * F.exp(-sum(self.squared_offsets(neighbour)) / 2)
        )

    def own_signal(self, intensity: Column, neighbours: Column) -> Column:
        """Subtract the neighbours' background from a positive intensity, which stays positive and never increases."""
        background = _sum_over_neighbours(neighbours, self.signal)
        corrected = F.greatest(intensity - background, _MIN_SIGNAL_FRACTION * intensity)
        is_plausible = (
            is_positive(intensity)
            & (background < _MAX_BACKGROUND_FRACTION * intensity)
            & (corrected > 0)
        )
        return F.when(is_plausible, corrected).otherwise(intensity)


def correct_fragments(
    peptide_hits: DataFrame,
    fragment_hits: DataFrame,
    positions: DataFrame,
    peaks: DataFrame,
    rules: HitRules = HitRules(),
    prior_shape: PeakShape = PeakShape(),
    tolerance: Tolerance = NEIGHBOUR_TOLERANCE,
    min_ratios: int = 3,
) -> DataFrame:
    """Return every compatible pair with each hit's corrected intensity and count of peaks within ``tolerance``.

    A hit is corrected using only its own intensity, its neighbours and one project-wide peak shape.
    The correction does not depend on its partner or its protein, so real variance is preserved.
    The shape is fitted, starting from ``prior_shape``, on the pairs whose protein has at least
    ``min_ratios`` interference-free ratios in the sample.

    Hits without a neighbour or without a positive intensity are left unchanged. A duplicate peak is
    counted twice but subtracted once. For comparison, ``protein_ratio`` is the median of all
    uncorrected ratios of the protein in the sample.
    """
    hits = clean_fragments(fragment_hits, rules)
    neighbours = materialize(
        _find_neighbour_peaks(hits.join(positions, "source_row"), peaks, tolerance)
    )
    pairs = pair_compatible_hits(
        hits.join(neighbours, "source_row", "left").fillna({"peaks": 0}), rules
    )
    channel_cols = _channel_columns("source_row", "intensity", "peaks", "neighbours")
    ratios = combine(clean_peptides(peptide_hits, rules), pairs)
    ratios = stage(
        ratios.select(*RUN_KEYS, "protein_entry", "obs_type", "ratio", *channel_cols)
    )

    has_interference = F.coalesce("neighbours_heavy", "neighbours_light").isNotNull()
    pooled_ratio = F.when(F.col("protein_entry").isNotNull(), F.col("ratio"))
    reference_ratio = F.when(~has_interference & is_positive("ratio"), pooled_ratio)
    pairs = stage(
        group_by(ratios, *PROTEIN_GROUP_KEYS)
        .attach(
            ratios,
            protein_ratio=median(pooled_ratio),
            center=median(reference_ratio),
            votes=F.count(reference_ratio),
        )
        .filter(is_fragment())
        .withColumn(
            "expected_ratio", F.when(F.col("votes") >= min_ratios, F.col("center"))
        )
    )
    both_positive = is_positive("intensity_heavy") & is_positive("intensity_light")
    shape = fit_peak_shape(
        pairs.filter(
            has_interference & both_positive & F.col("expected_ratio").isNotNull()
        ),
        prior_shape,
    )

    corrected = {
        channel: shape.own_signal(
            F.col(f"intensity_{channel}"), F.col(f"neighbours_{channel}")
        )
        for channel in _CHANNELS
    }
    return pairs.withColumns(
        {f"corrected_{channel}": corrected[channel] for channel in _CHANNELS}
    ).select(
        *_channel_columns("source_row"),
        *RUN_KEYS,
        "protein_entry",
        *_channel_columns("intensity"),
        F.col("ratio").alias("pair_ratio"),
        *_channel_columns("peaks", "corrected"),
        finite_or_null(F.try_divide("corrected_light", "corrected_heavy")).alias(
            "corrected_ratio"
        ),
        "protein_ratio",
    )


def fit_peak_shape(pairs: DataFrame, prior_shape: PeakShape) -> PeakShape:
    """Fit the peak shape to the pairs' expected ratios, using robust Gauss-Newton steps on the log parameters.

    Each iteration runs one aggregation. The prior has the weight of a few pairs, so it dominates when
    there is little data. The maximum step size decays on each iteration, which guarantees termination.
    """
    pairs = materialize(
        pairs.select("expected_ratio", *_channel_columns("intensity", "neighbours"))
    )
    expected_ratio = F.col("expected_ratio")
    noise = _RATIO_NOISE_SCALE * F.least(
        "intensity_light", expected_ratio * F.col("intensity_heavy")
    )

    def scaled_light_excess(signal_fn: Callable[[Column], Column]) -> Column:
        heavy, light = (
            _sum_over_neighbours(F.col(col_name), signal_fn)
            for col_name in _channel_columns("neighbours")
        )
        return (light - expected_ratio * heavy) / noise

    def width_derivative(shape: PeakShape, axis: int) -> Column:
        return scaled_light_excess(
            lambda neighbour: shape.signal(neighbour)
            * shape.squared_offsets(neighbour)[axis]
        )

    log_prior = np.log(astuple(prior_shape))
    log_params = log_prior
    max_step = 0.5
    num_params = len(log_prior)
    while True:
        shape = PeakShape(*np.exp(log_params).tolist())
        residual = (
            F.col("intensity_light") - expected_ratio * F.col("intensity_heavy")
        ) / noise - scaled_light_excess(shape.signal)
        terms = F.array(
            scaled_light_excess(shape.signal),
            *(width_derivative(shape, axis) for axis in range(num_params - 1)),
            residual,
        )
        term_cols = [F.col("terms")[index] for index in range(num_params + 1)]
        product_sums = (
            sum_or_zero(left * right / (1 + term_cols[-1] ** 2))
            for left in term_cols[:num_params]
            for right in term_cols
        )
        normal_equations = np.reshape(
            pairs.select(F.explode(F.array(terms)).alias("terms"))
            .agg(*product_sums)
            .first(),
            (num_params, -1),
        )
        step = np.linalg.solve(
            normal_equations[:, :num_params] + np.eye(num_params),
            normal_equations[:, num_params] + log_prior - log_params,
        ).clip(-max_step, max_step)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return shape
        log_params = log_params + step
        max_step = 0.8 * max_step


def _find_neighbour_peaks(
    hits: DataFrame, peaks: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Count the nearby ``peaks`` of each hit and collect the intensity and offsets of each distinct one."""
    nearby_peaks = join_nearby_peaks(
        hits.select("source_row", *RUN_KEYS, *POSITION_COLUMNS),
        peaks.drop("peak_id"),
        tolerance,
    )
    mz_offset, time_offset, drift_offset = (
        F.col(f"peak.{name}") - F.col(name) for name in POSITION_COLUMNS
    )
    offsets = (
        (mz_offset / F.col("mz") * 1e6).alias("ppm"),
        time_offset.alias("seconds"),
        drift_offset.alias("drift_bins"),
    )
    distinct_neighbours = F.sort_array(
        F.collect_set(F.struct("peak.intensity", *offsets))
    )
    return nearby_peaks.groupBy("source_row").agg(
        F.count("*").alias("peaks"), distinct_neighbours.alias("neighbours")
    )


def _channel_columns(*names: str) -> list[str]:
    return [f"{name}_{channel}" for name in names for channel in _CHANNELS]


def _sum_over_neighbours(
    neighbours: Column, value_fn: Callable[[Column], Column]
) -> Column:
    total = F.aggregate(
        neighbours, F.lit(0.0), lambda acc, neighbour: acc + value_fn(neighbour)
    )
    return F.coalesce(total, F.lit(0.0))


def recover_unpaired(
    fragment_hits: DataFrame,
    positions: DataFrame,
    peaks: DataFrame,
    rules: HitRules = HitRules(),
    tolerance: Tolerance = Tolerance(ppm=20, seconds=30, drift_bins=2),
) -> DataFrame:
    """Return every clean unpaired hit, with the ratio recovered from a peak at its partner's expected position.

    ``partner_mz`` is the hit's m/z shifted by the label mass; it is null for an ion without a labelled
    residue. Of the nearby ``candidates``, the nearest in time is selected, with ties broken by lowest ``peak_id``.
    """
    hits = clean_fragments(fragment_hits, rules).select(
        "source_row", *ION_KEYS, "channel", "intensity"
    )
    is_light = F.col("channel") == LIGHT
    ion_groups = group_by(hits, *RUN_KEYS).refine(hits, *ION_KEYS[len(RUN_KEYS) :])
    flagged_hits = ion_groups.attach(
        hits, all_light=F.bool_and(is_light), any_light=F.bool_or(is_light)
    )
    mass_shift = sum(
        mass * F.regexp_count("fragment_seq", F.lit(residue))
        for residue, mass in LABEL_SHIFTS.items()
    )
    partner_mz = F.when(
        mass_shift > 0,
        finite_or_null("mz") + F.when(is_light, mass_shift).otherwise(-mass_shift),
    )
    unpaired_hits = flagged_hits.filter(F.col("all_light") == F.col("any_light")).join(
        positions, "source_row", "left"
    )
    partner_positions = materialize(unpaired_hits.withColumn("mz", partner_mz))

    time_diff = F.abs(F.col("peak.elution_sec") - F.col("elution_sec"))
    nearest = F.min(F.struct(time_diff, "peak.peak_id", "peak.intensity")).alias(
        "nearest"
    )
    matches = (
        join_nearby_peaks(partner_positions, peaks, tolerance)
        .groupBy("source_row")
        .agg(F.count("*").alias("candidates"), nearest)
    )
    hit_intensity = F.col("intensity")
    peak_intensity = F.col("nearest.intensity")
    ratio = F.when(is_light, F.try_divide(hit_intensity, peak_intensity)).otherwise(
        F.try_divide(peak_intensity, hit_intensity)
    )
    return partner_positions.join(matches, "source_row", "left").select(
        "source_row",
        *RUN_KEYS,
        "protein_entry",
        "channel",
        F.col("mz").alias("partner_mz"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "nearest.peak_id",
        finite_or_null(ratio).alias("recovered_ratio"),
    )
