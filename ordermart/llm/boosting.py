"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3


class BoostedTrees(NamedTuple):
    """A flattened tree ensemble. A row goes to ``lefts[node]``, or to ``lefts[node] + 1`` if its feature exceeds the
    threshold. Leaves point to themselves with an infinite threshold, so every traversal can take ``depth`` steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    values: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-wise traversal, vectorised over rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            nodes = self.lefts[nodes] + (
                np.take_along_axis(rows, self.features[nodes], 1)
                > self.thresholds[nodes]
            )
        return sigmoid(self.bias + self.values[nodes].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit the ensemble by Newton boosting on the logistic loss, using feature quantiles as split candidates.

    The predicted probability is non-decreasing in features with constraint 1 and non-increasing in features with
    constraint -1. With no training rows, the model always predicts 0.5.
    """
    quantiles = np.arange(1, _BINS) / _BINS
    bin_edges = (
        np.quantile(rows, quantiles, axis=0).T
        if len(rows)
        else np.zeros((len(constraints), _BINS - 1))
    )
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), bias)
    signs = np.array(constraints)
    roots, nodes = [], []

    for _ in range(trees):
        predicted = sigmoid(log_odds)
        grad_stats = np.stack(
            [labels - predicted, predicted * (1 - predicted), np.ones(len(labels))]
        )
        roots.append(len(nodes))
        nodes.append(None)
        stack = [(roots[-1], np.arange(len(labels)), max_depth, (-np.inf, np.inf))]
        while stack:
            node, indices, remaining_depth, bounds = stack.pop()
            split = (
                _find_best_split(bins[indices], grad_stats[:, indices], signs, bounds)
                if remaining_depth
                else None
            )
            if split is None:
                value = (
                    learning_rate
                    * _newton_step(grad_stats[:, indices].sum(axis=1), bounds)[0]
                )
                nodes[node] = (0, np.inf, node, value)
                log_odds[indices] += value
                continue
            feature, split_bin, mid = split
            # Enforce monotonicity: the midpoint is an upper bound for one subtree and a lower bound for the other.
            child_bounds = (
                [(bounds[0], mid), (mid, bounds[1])][:: signs[feature]]
                if signs[feature]
                else [bounds] * 2
            )
            left_mask = bins[indices, feature] <= split_bin
            nodes[node] = (feature, bin_edges[feature, split_bin], len(nodes), 0.0)
            for mask, subtree_bounds in zip((left_mask, ~left_mask), child_bounds):
                stack.append(
                    (len(nodes), indices[mask], remaining_depth - 1, subtree_bounds)
                )
                nodes.append(None)
    return BoostedTrees(bias, max_depth, np.array(roots), *map(np.array, zip(*nodes)))


def _find_best_split(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    signs: np.ndarray,
    bounds: tuple[float, float],
) -> tuple[int, int, float] | None:
    """Return the highest-gain split as (feature, last left bin, midpoint of child values), or None if none gains."""
    flat_bins = (bins + _BINS * np.arange(len(signs))).ravel()
    histograms = [
        np.bincount(flat_bins, np.repeat(values, len(signs)), _BINS * len(signs))
        for values in grad_stats
    ]
    left = np.reshape(histograms, (len(grad_stats), len(signs), _BINS)).cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    (left_value, left_gain), (right_value, right_gain) = _newton_step(
        left, bounds
    ), _newton_step(right, bounds)
    is_valid = (np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS) & (
        signs[:, None] * (right_value - left_value) >= 0
    )
    gains = np.where(
        is_valid, left_gain + right_gain - _newton_step(parent, bounds)[1], 0
    )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] > 1e-6
        else None
    )


def _newton_step(
    grad_stats: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
    residual = grad_stats[0]
    hessian = grad_stats[1] + _L2_PENALTY
    value = np.clip(residual / hessian, *bounds)
    return value, value * (residual - hessian * value / 2)
