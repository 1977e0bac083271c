"""Range join that finds background peaks near a position in m/z, elution time and drift."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratioquant.functions.numeric import is_positive
from ratioquant.schema import RUN_KEYS

POSITION_COLUMNS = ("mz", "elution_sec", "drift_bin")

# Grid cell width as a multiple of the tolerance, chosen so that most search ranges fall in a single cell.
_TOLERANCES_PER_CELL = 8


@dataclass(frozen=True)
class Tolerance:
    """Limits for matching two positions. ``ppm`` is exclusive; ``seconds`` and ``drift_bins`` are inclusive."""

    ppm: float
    seconds: int
    drift_bins: int


def join_nearby_peaks(
    targets: DataFrame, peaks: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Join each target to every positive-intensity peak within tolerance in its run, as the struct ``peak``.

    Uses an equi-join on grid cells over log m/z and time. This avoids a cross join within each run and
    keeps a contaminant at a single m/z from becoming a hot key. Null values never match.
    """
    mz = F.col("mz")
    time = F.col("elution_sec").cast("long")
    drift = F.col("drift_bin").cast("long")
    relative_tolerance = tolerance.ppm / 1e6
    axes = {
        "_mz_cell": (F.log(mz), -1.001 * math.log1p(-relative_tolerance)),
        "_time_cell": (time, max(tolerance.seconds, 1)),
    }

    def cell_index(position: Column, radius: float) -> Column:
        return F.floor(position / (_TOLERANCES_PER_CELL * radius))

    valid_peaks = peaks.filter(is_positive("mz") & is_positive("intensity"))
    binned_peaks = valid_peaks.select(
        *RUN_KEYS,
        F.struct("*").alias("peak"),
        *(cell_index(*axis).alias(name) for name, axis in axes.items())
    )
    probes = targets.filter(is_positive("mz"))
    for name, (position, radius) in axes.items():
        candidate_cells = F.sequence(
            cell_index(position - radius, radius), cell_index(position + radius, radius)
        )
        probes = probes.withColumn(name, F.explode(candidate_cells))
    within_tolerance = (
        (F.abs(F.col("peak.mz") - mz) < relative_tolerance * mz)
        & (F.abs(F.col("peak.elution_sec") - time) <= tolerance.seconds)
        & (F.abs(F.col("peak.drift_bin") - drift) <= tolerance.drift_bins)
    )
    return (
        probes.join(binned_peaks, [*RUN_KEYS, *axes])
        .filter(within_tolerance)
        .drop(*axes)
    )
