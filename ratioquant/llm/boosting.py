"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Splits are chosen among quantile bins using the second-order gain of Chen and Guestrin (2016). Every
tree is complete and laid out as a binary heap, so inference is vectorised over all rows and trees,
one level at a time.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. Each tree samples a small ``feature_share`` so that no single feature dominates."""

    trees: int = 120
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.1
    l2_penalty: float = 1.0
    min_gain: float = 0.3
    feature_share: float = 0.2
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble with one array row per tree. Node ``n`` leads to ``2n + 1``, or ``2n + 2`` above its threshold."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of features."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (rows[row, self.features[tree, node]] > self.thresholds[tree, node])
            )
        return _sigmoid(
            self.bias + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit a forest by minimising log loss on 0/1 labels. With no training rows, it always predicts 0.5."""
    splits_shape = (config.trees, 2**config.depth - 1)
    bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    forest = Forest(
        bias,
        np.zeros(splits_shape, np.int64),
        np.full(splits_shape, np.inf),
        np.zeros((splits_shape[0], splits_shape[1] + 1)),
    )
    if not len(rows):
        return forest

    edges = np.array([_compute_bin_edges(column, config.bins) for column in rows.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ]
    )
    rng = np.random.default_rng(config.seed)
    margins = np.full(len(rows), bias)
    for tree in range(config.trees):
        sampled_features = rng.permutation(len(binned))[
            : max(round(config.feature_share * len(binned)), 1)
        ]
        predictions = _sigmoid(margins)
        gradient, hessian = predictions - labels, predictions * (1 - predictions)
        node = np.zeros(len(rows), np.int64)
        for width in 2 ** np.arange(config.depth):
            best_index, split_bin = _find_best_splits(
                binned[sampled_features], node, width, gradient, hessian, config
            )
            feature = sampled_features[best_index]
            level = slice(width - 1, 2 * width - 1)
            forest.features[tree, level], forest.thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            node = 2 * node + (
                binned[feature[node], np.arange(len(rows))] > split_bin[node]
            )
        grad_sum, hess_sum = (
            np.bincount(node, values, 2**config.depth) for values in (gradient, hessian)
        )
        forest.leaves[tree] = (
            -config.learning_rate * grad_sum / (hess_sum + config.l2_penalty)
        )
        margins += forest.leaves[tree, node]
    return forest


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge, the midpoint of two adjacent values. The last edge is infinite.

    Half of the edges are placed at quantiles. The rest are placed in the widest gaps between values,
    which are the best split points for a small, well-separated class.
    """
    values = np.unique(column)
    quantile_indices = np.searchsorted(
        values,
        np.quantile(
            column, np.arange(1, num_bins // 2) / (num_bins // 2), method="lower"
        ),
    )
    gap_indices = np.argsort(-np.diff(values), kind="stable")[: num_bins // 2]
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(values) - 1], gap_indices
    )
    return np.pad(
        (values[lower_indices] + values[lower_indices + 1]) / 2,
        (0, num_bins - len(lower_indices)),
        constant_values=np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left-side bin for each node in a level. Low-gain splits send all rows left."""
    histogram_indices = binned + node * config.bins

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, num_nodes * config.bins).reshape(num_nodes, -1)
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def leaf_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + config.l2_penalty)

    left_grad = cumulative_histograms(gradient)
    left_hess = cumulative_histograms(hessian)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = (
        leaf_score(left_grad, left_hess)
        + leaf_score(total_grad - left_grad, total_hess - left_hess)
        - leaf_score(total_grad, total_hess)
    )
    feature, split_bin = np.divmod(
        gains.reshape(num_nodes, -1).argmax(axis=1), config.bins
    )
    return feature, np.where(
        gains.max(axis=(1, 2)) > config.min_gain, split_bin, config.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
