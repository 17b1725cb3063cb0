"""Gradient-boosted trees and isotonic calibration, for a bounded sample of dense features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 80
DEPTH = 3
LEARNING_RATE = 0.15
RIDGE = 2.0
MAX_CUTS = 63


@dataclass(frozen=True)
class BoostedTrees:
    """Symmetric (oblivious) trees trained with logistic loss. All nodes at a level share the same split.

    Attributes:
        bias: Initial log-odds.
        features: Split feature index for each tree and level.
        cuts: Split threshold for each tree and level. Rows above the threshold go right.
        leaves: Log-odds contribution of each leaf in each tree.
    """

    bias: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit trees sequentially using histogram-based Newton boosting."""
        candidates = [_split_candidates(column) for column in rows.T]
        binned = np.array(
            [
                np.searchsorted(thresholds, column)
                for thresholds, column in zip(candidates, rows.T)
            ]
        )
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        model = cls(
            bias,
            np.zeros((TREES, DEPTH), int),
            np.zeros((TREES, DEPTH)),
            np.zeros((TREES, 2**DEPTH)),
        )
        margins = np.full(len(labels), bias)
        for tree in range(TREES):
            predicted = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - predicted, predicted * (1 - predicted)
            nodes = np.zeros(len(labels), np.int64)
            for level in range(DEPTH):
                gains = np.array(
                    [
                        _split_gains(nodes, 2**level, bins, residuals, hessians)
                        for bins in binned
                    ]
                )
                feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
                model.features[tree, level], model.cuts[tree, level] = (
                    feature,
                    candidates[feature][split_bin],
                )
                nodes = 2 * nodes + (binned[feature] > split_bin)
            step = np.bincount(nodes, residuals, 2**DEPTH) / (
                np.bincount(nodes, hessians, 2**DEPTH) + RIDGE
            )
            model.leaves[tree] = LEARNING_RATE * step
            margins += model.leaves[tree][nodes]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row."""
        nodes = (rows[:, self.features] > self.cuts) @ (2 ** np.arange(DEPTH)[::-1])
        return self.bias + self.leaves[np.arange(TREES), nodes].sum(axis=1)


def _split_candidates(column: np.ndarray) -> np.ndarray:
    """Return `MAX_CUTS` thresholds, spread over a feature's distinct values so that rare values are represented."""
    distinct = np.unique(column)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) > MAX_CUTS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, MAX_CUTS).astype(int)]
    return np.append(midpoints, np.full(MAX_CUTS - len(midpoints), np.inf))


def _split_gains(
    nodes: np.ndarray,
    num_nodes: int,
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the split gain for each threshold of one feature, summed over all nodes at a level."""
    hist_indices = nodes * (MAX_CUTS + 1) + bins
    cum_residual, cum_hessian = (
        np.bincount(hist_indices, weights, num_nodes * (MAX_CUTS + 1))
        .reshape(num_nodes, -1)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    left = cum_residual**2 / (cum_hessian + RIDGE)
    right = (cum_residual[:, -1:] - cum_residual) ** 2 / (
        cum_hessian[:, -1:] - cum_hessian + RIDGE
    )
    return (left + right).sum(axis=0)[:-1]


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from margins to positive-class probabilities."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit isotonic regression by pooling adjacent violators (PAVA). Empty input maps every margin to 0."""
        values, groups, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float]] = []
        for pool in zip(
            counts.tolist(),
            np.bincount(groups, labels).tolist(),
            (values * counts).tolist(),
        ):
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = tuple(map(sum, zip(pool, pools.pop())))
            pools.append(pool)
        sizes, positives, margin_sums = np.array(pools or [(1.0, 0.0, 0.0)]).T
        return cls(margin_sums / sizes, positives / sizes)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, interpolating between pool means to preserve ranking within pools."""
        return np.interp(margins, self.margins, self.shares)
