"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row, where node ``i`` has children ``2i+1`` and ``2i+2``.

    Attributes:
        features, thresholds: An example goes right if its feature is above the threshold. A node
            that does not split has an infinite threshold.
        leaves: Each leaf's contribution to the log-odds, which start at ``bias``.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Each level is vectorized over examples and trees."""
        num_trees, num_internal = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(examples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(examples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.bias + self.leaves[tree, node - num_internal].sum(axis=1))


@dataclass(frozen=True)
class GradientBoostingTrainer:
    """Trainer that minimizes logistic loss with Newton boosting.

    Attributes:
        bins: Maximum number of quantile bins per feature.
        penalty: L2 penalty on leaf values.
        min_leaf_rows: Minimum number of examples on each side of a split.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_leaf_rows: int = 3

    def fit(self, examples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble to 0/1 labels. With no examples, the model always predicts 0.5."""
        num_internal = 2**self.depth - 1
        ensemble = TreeEnsemble(
            bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            features=np.zeros((self.trees, num_internal), np.int64),
            thresholds=np.full((self.trees, num_internal), np.inf),
            leaves=np.zeros((self.trees, num_internal + 1)),
        )
        if not len(labels):
            return ensemble
        bin_edges = np.quantile(
            examples, np.arange(1, self.bins + 1) / self.bins, axis=0
        ).T
        bin_edges[:, -1] = np.inf
        binned = np.stack(
            [np.searchsorted(*feature) for feature in zip(bin_edges, examples.T)]
        )
        row = np.arange(len(labels))
        margin = np.full(len(labels), ensemble.bias)
        for tree in range(self.trees):
            probs = _sigmoid(margin)
            gradient, hessian = probs - labels, probs * (1 - probs)
            node = np.zeros(len(labels), np.int64)
            for width in 2 ** np.arange(self.depth):
                feature, split_bin = self._best_splits(
                    binned, node, width, gradient, hessian
                )
                ensemble.features[tree, width - 1 : 2 * width - 1] = feature
                ensemble.thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                    feature, split_bin
                ]
                node = 2 * node + (binned[feature[node], row] > split_bin[node])
            grad_sum, hess_sum = (
                np.bincount(node, w, num_internal + 1) for w in (gradient, hessian)
            )
            ensemble.leaves[tree] = (
                -self.learning_rate * grad_sum / (hess_sum + self.penalty)
            )
            margin += ensemble.leaves[tree, node]
        return ensemble

    def _best_splits(
        self,
        binned: np.ndarray,
        node: np.ndarray,
        width: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level."""
        hist_indices = binned + node * self.bins
        histograms = np.array(
            [
                [
                    np.bincount(indices, weights, width * self.bins)
                    for indices in hist_indices
                ]
                for weights in (gradient, hessian, None)
            ]
        )
        left = (
            histograms.reshape(3, len(binned), width, self.bins)
            .swapaxes(1, 2)
            .cumsum(axis=-1)
        )
        parent = left[..., -1:]
        right = parent - left

        def score(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.penalty)

        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        gain = (is_valid * (score(left) + score(right) - score(parent))).reshape(
            width, -1
        )
        feature, split_bin = np.divmod(gain.argmax(axis=1), self.bins)
        return feature, np.where(gain.max(axis=1) > 0, split_bin, self.bins - 1)
