"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class Forest:
    """An ensemble of equal-depth trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    A sample goes right when its `feature` exceeds `threshold`. A node that does not split has an
    infinite threshold. `value` holds each leaf's contribution to the log odds.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees level by level."""
        trees = np.arange(len(self.value))
        rows = np.arange(len(features))[:, None]
        node = np.zeros((len(features), len(trees)), np.int32)
        for _ in range(self.value.shape[1].bit_length() - 1):
            goes_right = (
                features[rows, self.feature[trees, node]] > self.threshold[trees, node]
            )
            node = 2 * node + 1 + goes_right
        return _sigmoid(self.bias + self.value[trees, node].sum(axis=1))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile bin edges for dense regions with equal-width edges for the tails."""
    fractions = np.linspace(0, 1, _BINS // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.001, 0.999])
    return np.unique(
        [*np.quantile(values, fractions), *(low + fractions * (high - low))]
    )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
    min_leaf_rows: int = 2,
    l2: float = 1.0,
    min_gain: float = 1.0,
) -> Forest:
    """Fit histogram-based boosted trees, minimizing logistic loss with Newton steps.

    `monotone_constraints` has one entry per feature: 1 if the probability must be non-decreasing,
    -1 if non-increasing, and 0 if unconstrained. A split's child weights must follow that order,
    and their midpoint bounds all descendant weights, so the constraint holds for the whole tree.
    """
    num_rows, num_features = features.shape
    shape = (num_trees if num_rows else 0, 2 ** (depth + 1) - 1)
    bias = float(np.log((labels.sum() + 1) / (num_rows - labels.sum() + 1)))
    forest = Forest(
        bias, np.zeros(shape, np.int32), np.full(shape, np.inf), np.zeros(shape)
    )
    if not num_rows:
        return forest
    binned = np.stack(
        [np.searchsorted(_bin_edges(column), column) for column in features.T], 1
    )
    bin_ids = binned + _BINS * np.arange(num_features)
    signs = np.array(monotone_constraints)[:, None]
    log_odds = np.full(num_rows, bias)

    def compute_weight_and_gain(
        sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        weight = np.clip(-sums[0] / (sums[1] + l2), low, high)
        return weight, -weight * (2 * sums[0] + weight * (sums[1] + l2))

    def grow_node(
        tree: int, node: int, rows: np.ndarray, low: float, high: float
    ) -> None:
        node_sums = grad_stats[:, rows].sum(axis=1)
        weight, parent_gain = compute_weight_and_gain(node_sums, low, high)
        if 2 * node + 1 >= shape[1]:
            forest.value[tree, node] = learning_rate * weight
            log_odds[rows] += learning_rate * weight
            return
        node_bins = bin_ids[rows].ravel()
        histograms = [
            np.bincount(
                node_bins, np.repeat(stat[rows], num_features), _BINS * num_features
            )
            for stat in grad_stats
        ]
        left_sums = np.reshape(histograms, (3, num_features, _BINS)).cumsum(axis=2)
        child_sums = np.stack([left_sums, node_sums[:, None, None] - left_sums], axis=1)
        child_weights, child_gains = compute_weight_and_gain(child_sums, low, high)
        is_valid_split = (child_sums[2].min(axis=0) >= min_leaf_rows) & (
            signs * (child_weights[1] - child_weights[0]) >= 0
        )
        gain = np.where(is_valid_split, child_gains.sum(axis=0) - parent_gain, -np.inf)
        feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, split_bin] < min_gain:
            grow_node(tree, 2 * node + 1, rows, low, high)
            return
        values = features[rows, feature]
        goes_right = binned[rows, feature] > split_bin
        forest.feature[tree, node] = feature
        forest.threshold[tree, node] = (
            values[~goes_right].max() + values[goes_right].min()
        ) / 2
        midpoint = child_weights[:, feature, split_bin].mean()
        lower = (low, midpoint)
        upper = (midpoint, high)
        inherited = (low, high)
        bounds = {1: (lower, upper), -1: (upper, lower), 0: (inherited, inherited)}[
            monotone_constraints[feature]
        ]
        grow_node(tree, 2 * node + 1, rows[~goes_right], *bounds[0])
        grow_node(tree, 2 * node + 2, rows[goes_right], *bounds[1])

    for tree_index in range(num_trees):
        probs = _sigmoid(log_odds)
        grad_stats = np.stack([probs - labels, probs * (1 - probs), np.ones(num_rows)])
        grow_node(tree_index, 0, np.arange(num_rows), -np.inf, np.inf)
    return forest
