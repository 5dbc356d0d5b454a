"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row. The children of node n are 2n + 1 and 2n + 2.

    A sample goes right if its value for the node's feature exceeds the threshold. Nodes that do
    not split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row, vectorised over all rows and trees."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), len(trees)), np.int32)
        for _ in range(self.leaves.shape[1].bit_length() - 1):
            go_right = (
                samples[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return _sigmoid(
            self.base + self.leaves[trees, nodes - self.features.shape[1]].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    n_bins: int = 128,
    learning_rate: float = 0.2,
    l2: float = 1.0,
    min_samples_leaf: int = 2,
) -> BoostedTrees:
    """Fit with Newton steps on the logistic loss. With no samples, the model predicts 0.5."""
    n_samples, n_features = samples.shape
    edges = np.stack([_bin_edges(column, n_bins) for column in samples.T])
    binned = np.stack(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T)], axis=1
    )
    flat_bins = binned + np.arange(n_features) * n_bins
    rows = np.arange(n_samples)
    base_margin = float(np.log((labels.sum() + 1) / (n_samples - labels.sum() + 1)))
    n_internal = 2**depth - 1
    model = BoostedTrees(
        base_margin,
        np.zeros((n_trees, n_internal), int),
        np.zeros((n_trees, n_internal)),
        np.zeros((n_trees, n_internal + 1)),
    )
    margins = np.full(n_samples, base_margin)
    for tree in range(n_trees):
        probs = _sigmoid(margins)
        gradient, hessian, nodes = (
            probs - labels,
            probs * (1 - probs),
            np.zeros(n_samples, int),
        )
        for level in range(depth):
            shape, level_nodes = (2**level, n_features, n_bins), slice(
                2**level - 1, 2 ** (level + 1) - 1
            )
            histogram_idx = (flat_bins + nodes[:, None] * n_features * n_bins).ravel()
            histograms = [
                np.bincount(histogram_idx, values, np.prod(shape)).reshape(shape)
                for values in (
                    np.repeat(gradient, n_features),
                    np.repeat(hessian, n_features),
                    None,
                )
            ]
            feature, split_bin = _find_best_splits(
                np.stack(histograms), l2, min_samples_leaf
            )
            model.features[tree, level_nodes] = feature
            model.thresholds[tree, level_nodes] = edges[feature, split_bin]
            nodes = 2 * nodes + (binned[rows, feature[nodes]] > split_bin[nodes])
        gradient_sum, hessian_sum = (
            np.bincount(nodes, values, n_internal + 1) for values in (gradient, hessian)
        )
        model.leaves[tree] = -learning_rate * gradient_sum / (hessian_sum + l2)
        margins += model.leaves[tree, nodes]
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values. The last edge is infinite."""
    distinct, counts = np.unique(values, return_counts=True)
    split_idx = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins)
    )
    split_idx = split_idx[split_idx < len(distinct) - 1]
    return np.append(
        (distinct[split_idx] + distinct[split_idx + 1]) / 2,
        np.full(n_bins - len(split_idx), np.inf),
    )


def _find_best_splits(
    histograms: np.ndarray, l2: float, min_samples_leaf: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of each node's highest-gain split.

    Falls back to the last bin if no split has a positive gain.
    """
    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left
    gains = sum(
        sign * g**2 / (h + l2)
        for sign, (g, h, _) in ((1, left), (1, right), (-1, total))
    )
    gains = np.where(
        np.minimum(left[2], right[2]) >= min_samples_leaf, gains, 0
    ).reshape(len(gains), -1)
    best = np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), gains.shape[1] - 1)
    return np.divmod(best, histograms.shape[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
