"""K-means clustering and PCA of samples represented as sparse vectors of protein ratios.

The matrix is kept in coordinate format, one row per cell, and per-sample and per-protein state stays in DataFrames.
Both algorithms alternate between aggregating cells by sample and by protein.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ratioquant.functions.numeric import sum_or_zero, has_multiple_values
from ratioquant.operators.groups import group_by
from ratioquant.session import materialize, get_max_broadcast_rows
from ratioquant.sources.store import Store
from ratioquant.sources.tables import write_records, write_table

_OVERSAMPLING_DIMS = 13
_RESIDUAL_TOLERANCE = 2e-3
_EPSILON = 1e-12

# Reassign a sample only if the improvement exceeds rounding error, so that assignments cannot oscillate.
_MIN_IMPROVEMENT = 1e-10


@dataclass(frozen=True)
class Axis:
    """One matrix dimension (samples or proteins). ``spread`` joins a table with one row per member to the cells."""

    members: DataFrame
    count: int
    spread: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, cells: DataFrame, key: str, **aggregations: Column) -> "Axis":
        members = materialize(
            cells.groupBy(key).agg(
                *(expr.alias(name) for name, expr in aggregations.items())
            )
        )
        count = members.count()
        if count <= get_max_broadcast_rows(cells.sparkSession):
            return cls(
                members, count, lambda table: cells.join(F.broadcast(table), key)
            )
        groups = group_by(cells, key)
        return cls(members, count, lambda table: groups.lookup(cells, table, "inner"))


def _materialize_cells(normalized: DataFrame) -> DataFrame:
    return materialize(normalized.select("sample", "protein_entry", "centered"))


def _fixed_point_sum(value: Column) -> Column:
    """Sum in fixed-point arithmetic so that, unlike a sum of doubles, the result is independent of row order."""
    return F.coalesce(F.sum(value.cast("decimal(38, 20)")).cast("double"), F.lit(0.0))


def _distance_to(center: Column, squared_norm: Column) -> Column:
    """Aggregate a sample's cells into its Euclidean distance to a dense vector, without expanding implicit zeros."""
    remainder = squared_norm - F.sum(center * center)
    zeros_contribution = F.when(
        remainder > _EPSILON * squared_norm, remainder
    ).otherwise(0.0)
    return F.sqrt(F.sum((F.col("centered") - center) ** 2) + zeros_contribution)


def cluster(
    normalized: DataFrame, output: str, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster the samples with k-means and write the centroids to ``output``.

    Samples are initially assigned by a hash of their profile, then reassigned to the nearest centroid until
    convergence. An empty cluster is then reseeded with the profile furthest from its centroid, and iteration
    resumes. The result is deterministic. Clusters are numbered from 1 in order of their first sample;
    ``distance`` is the distance to the centroid.
    """
    cells = _materialize_cells(normalized)
    value = F.col("centered")
    label = F.col("label")
    signature = F.bit_xor(
        F.when(value != 0, F.xxhash64(F.lit(seed), "protein_entry", value)).otherwise(0)
    )
    samples = Axis.of(cells, "sample", signature=signature)
    proteins = Axis.of(cells, "protein_entry", samples=F.count("*"))

    initial_columns = {
        "label": F.pmod("signature", F.lit(clusters)).cast("int"),
        "gap": F.lit(0.0),
        "moved": F.lit(True),
    }
    labels = samples.members.withColumns(initial_columns)
    cluster_ids = range(clusters)
    while True:
        stats = _collect_cluster_stats(labels)
        converged = not any(row.moved for row in stats.values())
        empty_ids = set(cluster_ids) - stats.keys()
        candidates = [row.furthest for row in stats.values() if row.furthest]
        if converged and empty_ids and candidates:
            is_new_seed = F.col("signature") == max(candidates).signature
            labels = labels.withColumns(
                {
                    "label": F.when(is_new_seed, min(empty_ids)).otherwise(label),
                    "moved": is_new_seed,
                }
            )
            continue
        centroids = materialize(
            _compute_centroids(
                samples.spread(labels),
                [stats[i].size if i in stats else 0 for i in cluster_ids],
            )
        )
        squared_norms = centroids.agg(
            *(_fixed_point_sum(F.col("means")[i] ** 2) for i in cluster_ids)
        ).first()
        if converged:
            break
        labels = materialize(
            _assign_nearest_centroid(
                labels, proteins.spread(centroids), {i: squared_norms[i] for i in stats}
            )
        )

    ordered_ids = sorted(stats, key=lambda i: stats[i].first)
    cluster_number = F.array_position(
        F.lit(ordered_ids).cast("array<int>"), label
    ).cast("int")
    labelled_cells = materialize(
        samples.spread(
            labels.select("sample", "label", cluster_number.alias("cluster"))
        )
    )
    cluster_centroids = (
        labelled_cells.select("cluster", "protein_entry", "label")
        .distinct()
        .join(centroids, "protein_entry")
    )
    with Store(cells.sparkSession, output).commit() as folder:
        cluster_means = cluster_centroids.select(
            "cluster", "protein_entry", F.col("means")[label].alias("mean")
        )
        cluster_means.write.parquet(f"{folder}/cluster_means")
    distance = _distance_to(
        F.col("means")[label], F.max(F.lit(list(squared_norms))[label])
    )
    return (
        group_by(labelled_cells, "protein_entry")
        .lookup(labelled_cells, centroids, "inner")
        .groupBy("sample")
        .agg(
            F.count("*").alias("proteins"),
            F.max("cluster").alias("cluster"),
            distance.alias("distance"),
        )
    )


def _collect_cluster_stats(labels: DataFrame) -> dict[int, Row]:
    """Collect statistics per non-empty cluster. ``furthest`` is null unless it has multiple distinct profiles."""
    stats = labels.groupBy("label").agg(
        F.count("*").alias("size"),
        F.min("sample").alias("first"),
        F.bool_or("moved").alias("moved"),
        F.when(
            has_multiple_values("signature"), F.max(F.struct("gap", "signature"))
        ).alias("furthest"),
    )
    return {row.label: row for row in stats.collect()}


def _compute_centroids(labelled_cells: DataFrame, sizes: list[int]) -> DataFrame:
    """Return a ``means`` array for each protein, indexed by cluster label."""
    sums = (
        _fixed_point_sum(F.when(F.col("label") == label, F.col("centered")))
        for label in range(len(sizes))
    )
    means = F.array(*(total / max(size, 1) for total, size in zip(sums, sizes)))
    return labelled_cells.groupBy("protein_entry").agg(means.alias("means"))


def _assign_nearest_centroid(
    labels: DataFrame, cells_with_means: DataFrame, squared_norms: dict[int, float]
) -> DataFrame:
    """Run one k-means assignment step. ``gap`` is the squared distance to the assigned centroid."""

    def build_candidate(label: int) -> Column:
        value = F.col("centered")
        squared_distance = squared_norms[label] + _fixed_point_sum(
            value * (value - 2 * F.col("means")[label])
        )
        return F.struct(squared_distance.alias("gap"), F.lit(label).alias("label"))

    candidates = map(build_candidate, squared_norms)
    best = F.array_min("gaps")
    current = F.filter("gaps", lambda candidate: candidate["label"] == F.col("label"))[
        0
    ]
    moved = best["gap"] < current["gap"] - _MIN_IMPROVEMENT
    return (
        labels.join(
            cells_with_means.groupBy("sample").agg(F.array(*candidates).alias("gaps")),
            "sample",
        )
        .select(
            "sample",
            "signature",
            moved.alias("moved"),
            F.when(moved, best).otherwise(current).alias("choice"),
        )
        .select("sample", "signature", "moved", "choice.*")
    )


def compute_principal_components(
    normalized: DataFrame, output: str, components: int = 3, seed: int = 0
) -> DataFrame:
    """Return each sample's distance from the mean profile and its principal component scores ``pc1``, ...

    Writes the protein loadings and each component's explained variance to ``output``.
    """
    spark = normalized.sparkSession
    cells = _materialize_cells(normalized)
    value = F.col("centered")
    mean = F.col("mean")
    samples = Axis.of(cells, "sample", proteins=F.count("*"))
    proteins = Axis.of(
        cells,
        "protein_entry",
        mean=F.sum(value) / max(samples.count, 1),
        squares=F.sum(value**2),
    )
    sum_squares, mean_sq_norm = proteins.members.agg(
        sum_or_zero("squares"), sum_or_zero(mean**2)
    ).first()
    eigenvalues, eigenvectors = _compute_top_eigenpairs(
        samples, proteins, components, _EPSILON * sum_squares, seed
    )

    names = [f"pc{number}" for number in range(1, components + 1)]
    explained_variance = [
        (
            (
                name,
                eigenvalue / (samples.count - 1),
                eigenvalue / (sum_squares - samples.count * mean_sq_norm),
            )
            if eigenvalue
            else (name, 0.0, 0.0)
        )
        for name, eigenvalue in zip(names, eigenvalues.tolist())
    ]
    loading_columns = (
        F.col("axes")[index].alias(name) for index, name in enumerate(names)
    )
    with Store(spark, output).commit() as folder:
        loadings = eigenvectors.join(proteins.members, "protein_entry").select(
            "protein_entry", mean, *loading_columns
        )
        loadings = write_table(loadings, f"{folder}/loadings")
        write_records(
            spark,
            explained_variance,
            "axis string, variance double, share double",
            f"{folder}/explained_variance",
        )

    offsets = loadings.agg(*(sum_or_zero(mean * F.col(name)) for name in names)).first()
    scores = (
        (F.sum(value * F.col(name)) - offset).alias(name)
        for name, offset in zip(names, offsets)
    )
    norm = _distance_to(mean, F.lit(mean_sq_norm)).alias("norm")
    return (
        proteins.spread(loadings)
        .groupBy("sample")
        .agg(F.count("*").alias("proteins"), norm, *scores)
    )


def _compute_top_eigenpairs(
    samples: Axis, proteins: Axis, components: int, min_eigenvalue: float, seed: int
) -> tuple[np.ndarray, DataFrame]:
    """Compute the scatter matrix's top eigenvalues and eigenvectors (``axes``) by restarted block Krylov iteration.

    Each protein's row holds its entries of a few basis vectors and of their images under the matrix.
    Only their Gram matrix is collected to the driver. It yields the Ritz vectors, whose
    residuals extend the basis in the next iteration. Eigenvectors beyond the matrix's rank are zero.
    """
    block_size = components + _OVERSAMPLING_DIMS
    random_block = F.array(
        *(
            F.xxhash64(F.lit(seed), F.lit(index), "protein_entry") / 2.0**63
            for index in range(block_size)
        )
    )
    empty_array = F.array().cast("array<double>")
    state = proteins.members.withColumns(
        {"basis": empty_array, "images": empty_array, "block": random_block}
    )
    num_added = block_size
    while True:
        expanded = state.join(
            _multiply_by_scatter_matrix(samples, proteins, state, num_added),
            "protein_entry",
        )
        rows = materialize(
            expanded.select(
                "protein_entry",
                F.concat("basis", "block", "images", "image").alias("row"),
            )
        )
        gram = _compute_gram_matrix(rows)
        eigenvalues, basis, images = _compute_ritz_pairs(
            gram, 3 * block_size, min_eigenvalue
        )
        residuals = (images - basis * eigenvalues)[:, :block_size]
        residual_norms = np.sqrt(
            np.einsum("ij,ik,kj->j", residuals, gram, residuals).clip(0)
        )
        # Residuals far below the largest eigenvalue are indistinguishable from rounding error in the Gram matrix.
        unconverged = residual_norms > np.maximum(
            _RESIDUAL_TOLERANCE * eigenvalues[:block_size],
            1e-6 * eigenvalues.max(initial=0),
        )
        if not unconverged[:components].any():
            padding = (0, max(components - len(eigenvalues), 0))
            eigenvectors = _multiply_row(
                np.pad(basis[:, :components], ((0, 0), padding))
            ).alias("axes")
            return np.pad(eigenvalues[:components], padding), rows.select(
                "protein_entry", eigenvectors
            )
        column_weights = {
            "basis": basis,
            "images": images,
            "block": residuals[:, unconverged] / residual_norms[unconverged],
        }
        state = materialize(
            rows.select(
                "protein_entry",
                *(
                    _multiply_row(weights).alias(name)
                    for name, weights in column_weights.items()
                ),
            )
        )
        num_added = int(unconverged.sum())


def _compute_ritz_pairs(
    gram: np.ndarray, count: int, min_eigenvalue: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the largest Ritz values and the weights that map a row to the Ritz vectors and to their images."""
    basis_size = len(gram) // 2
    squared_norms, directions = np.linalg.eigh(gram[:basis_size, :basis_size])
    independent = squared_norms > 1e-9 * squared_norms.max(initial=0)
    orthonormal = directions[:, independent] / np.sqrt(squared_norms[independent])
    ritz_values, rotation = np.linalg.eigh(
        orthonormal.T @ gram[:basis_size, basis_size:] @ orthonormal
    )
    top_indices = np.flatnonzero(ritz_values > min_eigenvalue)[::-1][:count]
    weights = orthonormal @ rotation[:, top_indices]
    return (
        ritz_values[top_indices],
        np.vstack([weights, 0 * weights]),
        np.vstack([0 * weights, weights]),
    )


def _multiply_by_scatter_matrix(
    samples: Axis, proteins: Axis, state: DataFrame, width: int
) -> DataFrame:
    """Multiply ``block`` by the scatter matrix to get ``image``. Centring the projections keeps the cells sparse."""

    def weighted_sums(vector_column: str) -> Column:
        return F.array(
            *(
                F.sum(F.col("centered") * F.col(vector_column)[index])
                for index in range(width)
            )
        )

    by_sample = proteins.spread(state.select("protein_entry", "block")).groupBy(
        "sample"
    )
    projections = materialize(by_sample.agg(weighted_sums("block").alias("position")))
    mean_projection = projections.agg(
        F.array(*(F.avg(F.col("position")[index]) for index in range(width)))
    ).first()[0]
    centred = projections.withColumn(
        "position",
        F.zip_with("position", F.lit(mean_projection), lambda x, mean: x - mean),
    )
    return (
        samples.spread(centred)
        .groupBy("protein_entry")
        .agg(weighted_sums("position").alias("image"))
    )


def _compute_gram_matrix(rows: DataFrame) -> np.ndarray:
    """Compute ``M.T @ M`` for the tall-and-skinny matrix ``M`` stored in the ``row`` column."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["row"].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.record_batch(
                {
                    "entry": np.arange(matrix.shape[1] ** 2),
                    "product": (matrix.T @ matrix).ravel(),
                }
            )

    partial_grams = rows.select("row").mapInArrow(
        compute_partial_grams, "entry bigint, product double"
    )
    entries = (
        partial_grams.groupBy("entry")
        .sum("product")
        .toArrow()
        .sort_by("entry")
        .column(1)
        .to_numpy()
    )
    return entries.reshape(2 * [math.isqrt(len(entries))])


def _multiply_row(weights: np.ndarray) -> Column:
    """Multiply the ``row`` column by a small local matrix."""

    @F.arrow_udf("array<double>")
    def multiply(rows: pa.Array) -> pa.Array:
        product = rows.flatten().to_numpy().reshape(len(rows), -1) @ weights
        return pa.FixedSizeListArray.from_arrays(
            product.ravel(), weights.shape[1]
        ).cast(pa.list_(pa.float64()))

    return multiply("row")
