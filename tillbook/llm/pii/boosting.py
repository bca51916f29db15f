"""Gradient-boosted decision trees for binary classification, with calibrated probabilities.

The trees are stored as plain arrays, so tasks can score spans locally without a shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np

_NUM_TREES = 80
_TREE_DEPTH = 5
_NUM_BINS = 32
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``i`` has the children ``2i`` and ``2i + 1``."""

    split_features: np.ndarray
    split_values: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's raw margin, the sum of its leaf values across all trees."""
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        for feature_ids, thresholds, leaves in zip(
            self.split_features, self.split_values, self.leaves
        ):
            node = np.ones(len(features), int)
            for _ in range(_TREE_DEPTH):
                node = 2 * node + (features[rows, feature_ids[node]] > thresholds[node])
            total += leaves[node - 2**_TREE_DEPTH]
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(features) + self.intercept)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out rows using Platt scaling."""
        inputs = np.column_stack([self.margins(features), np.ones(len(labels))])
        n_pos, n_neg = labels.sum(), (~labels).sum()
        targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        coefs = np.zeros(2)
        for _ in range(30):
            p = _sigmoid(inputs @ coefs)
            hessian = (inputs.T * (p * (1 - p))) @ inputs + 1e-6 * np.eye(2)
            coefs -= np.linalg.solve(hessian, inputs.T @ (p - targets))
        return replace(self, slope=float(coefs[0]), intercept=float(coefs[1]))


def fit_trees(features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Minimise the logistic loss with Newton steps, choosing splits from histograms."""
    bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    margins, trees = np.zeros(len(labels)), []
    for _ in range(_NUM_TREES):
        p = _sigmoid(margins)
        feature_ids, split_bins, leaves, leaf_ids = _grow_tree(
            bins, labels - p, p * (1 - p)
        )
        margins += leaves[leaf_ids]
        trees.append((feature_ids, bin_edges[feature_ids, split_bins], leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return ascending bin edges at midpoints between distinct values, ending with infinity."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _NUM_BINS).round().astype(int)]


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Grow a tree level-wise; return split features and bins, leaf values and each row's leaf."""
    feature_ids = np.zeros(2**_TREE_DEPTH, int)
    split_bins = np.zeros(2**_TREE_DEPTH, int)
    rows, node = np.arange(len(residuals)), np.zeros(len(residuals), int)
    for n_nodes in 2 ** np.arange(_TREE_DEPTH):
        node_bins = node * _NUM_BINS + bins
        res_sum, hess_sum = (
            _left_sums(node_bins, values, n_nodes) for values in (residuals, hessians)
        )
        gain = res_sum**2 / (hess_sum + _L2_PENALTY)
        gain += (res_sum[..., -1:] - res_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + _L2_PENALTY
        )
        level = slice(n_nodes, 2 * n_nodes)
        feature_ids[level], split_bins[level] = divmod(
            gain.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
        )
        node = 2 * node + (
            bins[feature_ids[level][node], rows] > split_bins[level][node]
        )
    res_sum, hess_sum = (
        np.bincount(node, values, 2**_TREE_DEPTH) for values in (residuals, hessians)
    )
    return (
        feature_ids,
        split_bins,
        _LEARNING_RATE * res_sum / (hess_sum + _L2_PENALTY),
        node,
    )


def _left_sums(node_bins: np.ndarray, values: np.ndarray, n_nodes: int) -> np.ndarray:
    """Sum ``values`` over the left child's rows for each node, feature and candidate split."""
    histograms = np.array(
        [np.bincount(bins, values, n_nodes * _NUM_BINS) for bins in node_bins]
    )
    return (
        histograms.reshape(len(node_bins), n_nodes, _NUM_BINS)
        .swapaxes(0, 1)
        .cumsum(axis=2)
    )
