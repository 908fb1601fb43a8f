"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete, with the children of node ``i`` at ``2i + 1`` and ``2i + 2``. Prediction is therefore
vectorized over all rows and trees, one array lookup per level. A node with no useful split sends all rows left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """Fitted trees, one per row: each internal node's ``feature`` and ``threshold``, and the ``leaf`` log-odds."""

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix."""
        n_trees, n_internal = self.feature.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(features))[:, None]
        nodes = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    features[rows, self.feature[trees, nodes]]
                    > self.threshold[trees, nodes]
                )
            )
        return _sigmoid(self.bias + self.leaf[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class Booster:
    """Newton boosting with logistic loss. ``penalty`` is L2 leaf regularization; ``min_leaf`` is a row count."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 64
    penalty: float = 1.0
    min_leaf: int = 3

    def fit(self, features: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble. With no rows it predicts 0.5; with a single class it tends towards that class."""
        n_internal = 2**self.depth - 1
        ensemble = TreeEnsemble(
            bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            feature=np.zeros((self.n_trees, n_internal), np.int64),
            threshold=np.full((self.n_trees, n_internal), np.inf),
            leaf=np.zeros((self.n_trees, n_internal + 1)),
        )
        if not len(labels):
            return ensemble
        edges = np.array([self._bin_edges(column) for column in features.T])
        bins = np.array(
            [
                np.searchsorted(col_edges, column)
                for col_edges, column in zip(edges, features.T, strict=True)
            ]
        )
        log_odds = np.full(len(labels), ensemble.bias)
        rows = np.arange(len(labels))
        for tree in range(self.n_trees):
            probabilities = _sigmoid(log_odds)
            residual, hessian = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(labels), np.int64)
            for level in range(self.depth):
                feature, split_bin = self._best_splits(
                    bins, nodes, 2**level, residual, hessian
                )
                level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
                (
                    ensemble.feature[tree, level_slice],
                    ensemble.threshold[tree, level_slice],
                ) = (feature, edges[feature, split_bin])
                nodes = 2 * nodes + (bins[feature[nodes], rows] > split_bin[nodes])
            residual_sum, hessian_sum = (
                np.bincount(nodes, weights, n_internal + 1)
                for weights in (residual, hessian)
            )
            ensemble.leaf[tree] = (
                self.learning_rate * residual_sum / (hessian_sum + self.penalty)
            )
            log_odds += ensemble.leaf[tree, nodes]
        return ensemble

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return upper bin edges: midpoints between adjacent values, chosen at quantiles and in the widest gaps."""
        values = np.unique(column)
        midpoints = np.append((values[:-1] + values[1:]) / 2, np.inf)
        n_gaps = self.n_bins // 4
        quantiles = np.quantile(
            column, np.linspace(0, 1, self.n_bins - n_gaps - 1), method="lower"
        )
        edge_indices = np.union1d(
            np.searchsorted(values, quantiles), np.argsort(-np.diff(values))[:n_gaps]
        )
        return np.pad(
            midpoints[edge_indices],
            (0, self.n_bins - len(edge_indices)),
            constant_values=np.inf,
        )

    def _best_splits(
        self,
        bins: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        residual: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin of the left child for each node of a level."""
        hist_indices = nodes * self.n_bins + bins

        def sum_left_right(weights: np.ndarray | None) -> np.ndarray:
            histograms = np.array(
                [
                    np.bincount(indices, weights, n_nodes * self.n_bins)
                    for indices in hist_indices
                ]
            )
            left = (
                histograms.reshape(len(bins), n_nodes, self.n_bins)
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )
            return np.stack([left, left[:, :, -1:] - left])

        scores = (
            sum_left_right(residual) ** 2 / (sum_left_right(hessian) + self.penalty)
        ).sum(axis=0)
        is_valid = sum_left_right(None).min(axis=0) >= self.min_leaf
        gains = np.where(is_valid, scores - scores[:, :, -1:], 0).reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.n_bins)
        return feature, np.where(gains.max(axis=1) > 0, split_bin, self.n_bins - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
