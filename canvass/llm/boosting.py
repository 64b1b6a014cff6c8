"""Gradient-boosted trees for binary classification, stored as arrays for vectorized batch scoring.

Splits and leaf values use the second-order method of Chen and Guestrin (2016) on binned features.
"""

from dataclasses import dataclass

import numpy as np

from canvass.llm.logistic import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    The root is node 1. A sample at node n moves to child 2n + 1 if its feature value exceeds the
    node's threshold, and to child 2n otherwise.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit trees sequentially to the gradients and Hessians of the logistic loss."""
        edges = np.array([_compute_bin_edges(column) for column in samples.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)]
        )
        features, split_bins = np.zeros((2, trees, 2**depth), np.int64)
        leaves = np.zeros((trees, 2**depth))
        margins = np.zeros(len(samples))
        for feature, split_bin, leaf in zip(features, split_bins, leaves):
            probs = sigmoid(margins)
            gradients, hessians = probs - labels, probs * (1 - probs)
            nodes = np.ones(len(samples), np.int64)
            for n_nodes in 2 ** np.arange(depth):
                level = slice(n_nodes, 2 * n_nodes)
                feature[level], split_bin[level] = _find_best_splits(
                    bins, nodes - n_nodes, n_nodes, gradients, hessians
                )
                nodes = 2 * nodes + (
                    bins[np.arange(len(samples)), feature[nodes]] > split_bin[nodes]
                )
            leaf_ids = nodes - len(leaf)
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, x, len(leaf)) for x in (gradients, hessians)
            )
            leaf[:] = -learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
            margins += leaf[leaf_ids]
        return cls(features, edges[features, split_bins], leaves)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample."""
        tree_ids = np.arange(len(self.leaves))
        n_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_ids)), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], 1)
            nodes = 2 * nodes + (values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - n_leaves].sum(axis=1)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    edges = midpoints[:: len(midpoints) // (_NUM_BINS - 1) + 1]
    return np.concatenate([edges, np.full(_NUM_BINS - len(edges), np.inf)])


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and last left-child bin of each node's highest-gain split."""
    n_features = bins.shape[1]
    flat_bins = (
        (nodes[:, None] * n_features + np.arange(n_features)) * _NUM_BINS + bins
    ).ravel()

    def compute_split_sums(values: np.ndarray) -> np.ndarray:
        hist = np.bincount(
            flat_bins, np.repeat(values, n_features), n_nodes * n_features * _NUM_BINS
        )
        left_sums = hist.reshape(n_nodes, n_features, _NUM_BINS).cumsum(axis=2)
        return np.array([left_sums, left_sums[:, :, -1:] - left_sums])

    gains = (
        compute_split_sums(gradients) ** 2
        / (compute_split_sums(hessians) + _L2_PENALTY)
    ).sum(axis=0)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS)
