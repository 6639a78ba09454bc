"""Histogram gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_HESSIAN = 0.1


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one row per tree. Node n has children 2n+1 and 2n+2.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict class 1 probabilities, traversing each level for all samples and trees at once."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), n_trees), dtype=np.intp)
        for _ in range(n_splits.bit_length()):
            goes_right = (
                samples[row, self.features[tree, node]] > self.thresholds[tree, node]
            )
            node = 2 * node + 1 + goes_right
        return sigmoid(self.bias + self.leaves[tree, node - n_splits].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit trees by minimising log loss with Newton steps. With no samples, predictions are 0.5."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((n_trees, 2**depth - 1), dtype=np.intp)
    thresholds = np.full(features.shape, np.inf)
    leaves = np.zeros((n_trees, 2**depth))
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])

    log_odds = np.full(len(samples), bias)
    for tree in range(n_trees):
        predicted = sigmoid(log_odds)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        node = np.zeros(len(samples), dtype=np.intp)
        for level in range(depth):
            feature, split_bin = _best_splits(bins, node, 2**level, gradient, hessian)
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[tree, level_nodes], thresholds[tree, level_nodes] = (
                feature,
                edges[feature, split_bin],
            )
            node = 2 * node + (
                bins[np.arange(len(samples)), feature[node]] > split_bin[node]
            )
        gradient_sums, hessian_sums = (
            np.bincount(node, values, 2**depth) for values in (gradient, hessian)
        )
        leaves[tree] = -learning_rate * gradient_sums / (hessian_sums + _L2_PENALTY)
        log_odds += leaves[tree, node]
    return BoostedTrees(bias, features, thresholds, leaves)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper edges of quantile bins, midway between distinct values. The last is infinite."""
    edges = np.full(_BINS, np.inf)
    if len(values):
        distinct = np.append(np.unique(values), np.inf)
        quantiles = np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
        lower_indices = np.unique(np.searchsorted(distinct, quantiles))
        edges[: len(lower_indices)] = (
            distinct[lower_indices] + distinct[lower_indices + 1]
        ) / 2
    return edges


def _best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_features = bins.shape[1]
    histogram_indices = (
        (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
    ).ravel()

    def compute_child_sums(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            histogram_indices,
            np.repeat(values, n_features),
            n_nodes * n_features * _BINS,
        )
        left_sums = histogram.reshape(n_nodes, n_features, _BINS).cumsum(axis=2)
        return np.stack([left_sums, left_sums[:, :, -1:] - left_sums]).reshape(
            2, n_nodes, -1
        )

    gradient_sums = compute_child_sums(gradient)
    hessian_sums = compute_child_sums(hessian)
    split_scores = (gradient_sums**2 / (hessian_sums + _L2_PENALTY)).sum(axis=0)
    gain = np.where(
        hessian_sums.min(axis=0) >= _MIN_LEAF_HESSIAN,
        split_scores - split_scores[:, -1:],
        0,
    )
    no_split_bin = _BINS - 1
    return np.divmod(
        np.where(gain.max(axis=1) > 1e-9, gain.argmax(axis=1), no_split_bin), _BINS
    )
