"""Gradient-boosted trees for binary classification, with monotonic constraints.

Trees are grown on histograms with second-order gains (Chen and Guestrin, 2016). A constrained
split bounds its descendant leaves by the midpoint of its two child values, so every tree, and hence
the ensemble, is monotonic in that feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``ridge`` is the L2 penalty that shrinks low-support leaves."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 3
    ridge: float = 1.0


@dataclass(frozen=True)
class GradientBoostedTrees:
    """A tree ensemble with all nodes stored in flat arrays.

    A row goes to node ``left``, or to ``left + 1`` if its ``feature`` exceeds ``threshold``. Leaves
    point to themselves, so all rows traverse all trees in ``depth`` vectorized steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> GradientBoostedTrees:
    """Fit a classifier to 0/1 labels. With no training rows, the model always predicts 0.5.

    Args:
        monotone_constraints: Per feature, 1 if the probability must be non-decreasing, -1 if it
            must be non-increasing, and 0 if it is unconstrained.
    """
    builder = _TreeBuilder(features, labels, np.asarray(monotone_constraints), params)
    roots = [
        0,
        *(builder.add_tree() for _ in range(params.trees if len(labels) else 0)),
    ]
    return GradientBoostedTrees(
        *map(np.array, zip(*builder.nodes, strict=True)), np.array(roots), params.depth
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def _split_thresholds(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return midpoints between adjacent values: half at quantiles and half in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), num_bins // 2)
    )
    gap_indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct))[: num_bins // 2 - 1]
    )
    gap_indices = gap_indices[gap_indices < len(distinct) - 1]
    return (distinct[gap_indices] + distinct[gap_indices + 1]) / 2


class _TreeBuilder:
    """Appends trees to ``nodes``, fitting each to the residuals of the previous trees."""

    def __init__(self, features, labels, monotone_constraints, params: BoostingParams):
        self.labels = labels
        self.directions = monotone_constraints
        self.settings = params
        self.thresholds = [
            _split_thresholds(column, params.bins) for column in features.T
        ]
        self.bins = np.array([*map(np.searchsorted, self.thresholds, features.T)])
        prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        self.nodes = [(0, np.inf, 0, prior)]
        self.margins = np.full(len(labels), prior)

    def add_tree(self) -> int:
        predicted = _sigmoid(self.margins)
        root = len(self.nodes)
        stats = [
            self.labels - predicted,
            predicted * (1 - predicted),
            np.ones_like(predicted),
        ]
        self.nodes.append(None)
        self._grow(
            root, np.arange(len(predicted)), np.array(stats), 0, (-np.inf, np.inf)
        )
        return root

    def _grow(
        self, node: int, row_indices, stats, depth: int, bounds: tuple[float, float]
    ) -> None:
        """Grow a subtree. ``stats`` holds each row's residual, Hessian and a count of 1."""
        split = (
            self._best_split(row_indices, stats, bounds)
            if depth < self.settings.depth
            else None
        )
        if split is None:
            value = (
                self._leaf(stats.sum(axis=1), bounds)[0] * self.settings.learning_rate
            )
            self.nodes[node] = (0, np.inf, node, value)
            self.margins[row_indices] += value
            return
        feature, split_bin, midpoint = split
        left = len(self.nodes)
        left_mask = self.bins[feature, row_indices] <= split_bin
        self.nodes[node] = (feature, self.thresholds[feature][split_bin], left, 0.0)
        self.nodes += [None, None]
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        bounds_by_constraint = {
            0: (bounds, bounds),
            1: (lower, upper),
            -1: (upper, lower),
        }
        for side, mask in enumerate((left_mask, ~left_mask)):
            child_bounds = bounds_by_constraint[self.directions[feature]][side]
            self._grow(
                left + side, row_indices[mask], stats[:, mask], depth + 1, child_bounds
            )

    def _leaf(self, stat_sums: np.ndarray, bounds: tuple[float, float]) -> tuple:
        """Return the optimal leaf value within ``bounds`` and its gain, given summed statistics."""
        residual = stat_sums[0]
        hessian = stat_sums[1] + self.settings.ridge
        value = np.clip(residual / hessian, *bounds)
        return value, value * (2 * residual - hessian * value)

    def _best_split(self, row_indices, stats, bounds) -> tuple[int, int, float] | None:
        """Return (feature, last left bin, midpoint of child values), or None if there is no gain."""
        bins = self.bins[:, row_indices]
        num_bins = self.settings.bins
        left = np.cumsum(
            [[np.bincount(b, stat, num_bins) for b in bins] for stat in stats], 2
        )
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = self._leaf(
            left, bounds
        ), self._leaf(right, bounds)
        is_valid = (np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows) & (
            self.directions[:, None] * (right_value - left_value) >= 0
        )
        gains = is_valid * (
            left_gain + right_gain - self._leaf(stats.sum(axis=1), bounds)[1]
        )
        feature = gains.max(axis=1).argmax()
        # Bins that are empty at this node tie on gain; pick the middle one for the widest margin.
        ties = np.flatnonzero(gains[feature] == gains[feature].max())
        split_bin = ties[len(ties) // 2]
        if gains[feature, split_bin] < 1e-6:
            return None
        return (
            feature,
            split_bin,
            (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
        )
