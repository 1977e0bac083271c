"""Compute moments for pairwise row correlations of sparse matrices using tiled matrix multiplication.

A self-join would emit one row for every pair of cells in a column. Instead, each task multiplies
two dense tiles of bounded size and emits one row per item pair. Moments are centred, so they stay
accurate for constant or nearly constant values.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratioquant.functions.numeric import clip
from ratioquant.operators.groups import join_dimension
from ratioquant.session import materialize, task_count

_TILE_SCHEMA = """matrix string, item_a string, item_b string, shared bigint, cohorts bigint,
    mean_a double, mean_b double, scatter_a double, scatter_b double, coscatter double"""

# A scatter (sum of squared deviations) below this fraction of the raw sum of squares has lost too
# much precision to cancellation, and is recomputed from the values.
_CANCELLED = 1e-6
_REDONE_AT_ONCE = 512


def compute_tiled_moments(
    cells: DataFrame, tile_items: int = 512, tile_features: int = 2048
) -> DataFrame:
    """Compute moments over the shared features of each item pair in a matrix, with ``item_a < item_b``.

    ``cells`` has the columns ``matrix``, ``item``, ``feature`` and ``value``. A matrix with many
    features yields several partial rows per pair; combine them with ``merged_moments``. Features may
    belong to a ``cohort``, which must be small relative to a tile because it is never split across
    tiles. ``cohorts`` counts the cohorts in the tile in which the pair shares a feature.
    """
    cells = materialize(
        cells
        if "cohort" in cells.columns
        else cells.withColumn("cohort", F.lit(None).cast("string"))
    )
    block_counts = cells.groupBy("matrix").agg(
        F.ceil(F.count_distinct("item") / tile_items).alias("bands"),
        F.ceil(F.count_distinct("feature") / tile_features).alias("slabs"),
    )
    replicated_cells = join_dimension(
        cells, materialize(block_counts), ["matrix"]
    ).select(
        *cells.columns,
        F.pmod(F.xxhash64(F.coalesce("cohort", "feature")), "slabs").alias("slab"),
        F.pmod(F.xxhash64("item"), "bands").alias("band"),
        F.explode(F.sequence(F.lit(0), F.col("bands") - 1)).alias("facing"),
    )

    def centre_rows(
        values: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's mean and deviations. Shifting by one of its values makes them exact for constant rows."""
        reference = np.take_along_axis(values, mask.argmax(axis=1)[:, None], axis=1)
        mean_offset = (values - reference).mean(axis=1, where=mask, keepdims=True)
        return (reference + mean_offset).ravel(), (
            values - reference - mean_offset
        ) * mask

    def compute_tile_moments(tile: pd.DataFrame) -> pd.DataFrame:
        col_idx, features = pd.factorize(tile["feature"])

        def to_dense(
            cell_mask: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            row_idx, items = pd.factorize(tile["item"][cell_mask])
            values, present = np.zeros((2, len(items), len(features)))
            values[row_idx, col_idx[cell_mask]] = tile["value"][cell_mask]
            present[row_idx, col_idx[cell_mask]] = 1
            return np.asarray(items), values, present

        band = tile["band"].to_numpy()
        other_band = tile["facing"].to_numpy()
        (items_a, a, mask_a), (items_b, b, mask_b) = to_dense(
            band <= other_band
        ), to_dense(band >= other_band)
        shared_counts = mask_a @ mask_b.T
        pair_idx = idx_a, idx_b = np.nonzero(
            np.triu(shared_counts, 1) if band[0] == other_band[0] else shared_counts
        )
        cohort_counts = np.zeros(shared_counts.shape, np.int64)
        for cohort_cols in (
            pd.Series(col_idx).groupby(tile["cohort"].to_numpy()).unique()
        ):
            cohort_counts += mask_a[:, cohort_cols] @ mask_b[:, cohort_cols].T > 0

        count = shared_counts[pair_idx]
        sum_sq = np.array(
            [((a * a) @ mask_b.T)[pair_idx], (mask_a @ (b * b).T)[pair_idx]]
        )
        means = np.array([(a @ mask_b.T)[pair_idx], (mask_a @ b.T)[pair_idx]]) / count
        scatters = sum_sq - count * means**2
        coscatter = (a @ b.T)[pair_idx] - count * means.prod(axis=0)
        unstable_idx = np.flatnonzero(
            (scatters <= _CANCELLED * sum_sq).any(axis=0) & (count > 1)
        )
        for batch in np.split(
            unstable_idx, range(_REDONE_AT_ONCE, len(unstable_idx), _REDONE_AT_ONCE)
        ):
            shared_mask = mask_a[idx_a[batch]] * mask_b[idx_b[batch]] > 0
            means[:, batch], deviations = zip(
                centre_rows(a[idx_a[batch]], shared_mask),
                centre_rows(b[idx_b[batch]], shared_mask),
            )
            scatters[:, batch], coscatter[batch] = np.square(deviations).sum(
                axis=2
            ), np.prod(deviations, axis=0).sum(axis=1)
        pair_keys = {
            "matrix": tile["matrix"].iloc[0],
            "item_a": items_a[idx_a],
            "item_b": items_b[idx_b],
        }
        item_stats = dict(
            zip(("mean_a", "mean_b", "scatter_a", "scatter_b"), (*means, *scatters))
        )
        pair_stats = {
            "shared": count.astype("int64"),
            "cohorts": cohort_counts[pair_idx],
            "coscatter": coscatter,
        }
        return pd.DataFrame(pair_keys | item_stats | pair_stats)

    tile_key = ("matrix", "slab", "low_band", "high_band")
    tiles = replicated_cells.withColumns(
        {
            "low_band": F.least("band", "facing"),
            "high_band": F.greatest("band", "facing"),
        }
    )
    partitioned_tiles = tiles.repartition(task_count(cells.sparkSession), *tile_key)
    is_ordered = F.col("item_a") < F.col("item_b")
    ordered_columns = {
        f"{name}_{side}": F.when(is_ordered, F.col(f"{name}_{side}")).otherwise(
            F.col(f"{name}_{other_side}")
        )
        for name in ("item", "mean", "scatter")
        for side, other_side in ("ab", "ba")
    }
    return (
        partitioned_tiles.groupBy(*tile_key)
        .applyInPandas(compute_tile_moments, _TILE_SCHEMA)
        .withColumns(ordered_columns)
    )


def merged_moments(partial: DataFrame, **further: Column) -> DataFrame:
    """Merge partial moments into one row per item pair, adding the within-tile and between-tile scatter."""
    pair_keys = ("item_a", "item_b")
    shared_count = F.col("shared")
    reference_means = {
        f"start_{side}": F.min(f"mean_{side}").over(Window.partitionBy(*pair_keys))
        for side in "ab"
    }
    offsets = {side: F.col(f"mean_{side}") - F.col(f"start_{side}") for side in "ab"}

    def mean_offset(side: str) -> Column:
        return F.sum(shared_count * offsets[side]) / F.sum(shared_count)

    def between_tile_scatter(left: str, right: str) -> Column:
        return F.sum(shared_count * offsets[left] * offsets[right]) - F.sum(
            shared_count
        ) * mean_offset(left) * mean_offset(right)

    aggregates = {
        "shared": F.sum(shared_count),
        **{f"mean_{side}": F.min(f"start_{side}") + mean_offset(side) for side in "ab"},
        **{
            f"scatter_{side}": F.sum(f"scatter_{side}")
            + between_tile_scatter(side, side)
            for side in "ab"
        },
        "coscatter": F.sum("coscatter") + between_tile_scatter("a", "b"),
        **further,
    }
    return (
        partial.withColumns(reference_means)
        .groupBy(*pair_keys)
        .agg(*(column.alias(name) for name, column in aggregates.items()))
    )


def pearson_correlation() -> Column:
    """Compute the correlation from merged moments; null if either item is constant over the shared features."""
    return clip(
        F.try_divide("coscatter", F.sqrt("scatter_a") * F.sqrt("scatter_b")), -1, 1
    )


def rms_difference() -> Column:
    """Compute the root mean square difference between two items from merged moments."""
    diff_scatter = F.greatest(
        F.col("scatter_a") + F.col("scatter_b") - 2 * F.col("coscatter"), F.lit(0.0)
    )
    return F.sqrt(
        diff_scatter / F.col("shared") + (F.col("mean_a") - F.col("mean_b")) ** 2
    )
