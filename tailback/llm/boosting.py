"""Gradient-boosted trees with isotonic calibration, fitted on a bounded sample and applied inside tasks."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

N_TREES = 80
TREE_DEPTH = 3
LEARNING_RATE = 0.12

_N_BINS = 64
_L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, whose leaves add up to log-odds."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Minimise the logistic loss by Newton steps, splitting on quantiles of each feature."""
        n_rows, n_features = rows.shape
        edges = np.full((n_features, _N_BINS), np.inf)
        if n_rows:
            edges[:, :-1] = np.quantile(
                rows, np.arange(1, _N_BINS) / _N_BINS, axis=0, method="lower"
            ).T
        bins = np.stack(
            [
                np.searchsorted(own_edges, values)
                for own_edges, values in zip(edges, rows.T)
            ]
        )
        base = float(np.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 0.5)))
        margins = np.full(n_rows, base)
        splits = np.zeros((N_TREES, 2**TREE_DEPTH - 1), np.int64)
        leaves = np.zeros((N_TREES, 2**TREE_DEPTH))
        for tree in range(N_TREES):
            chance = _sigmoid(margins)
            slopes, curvatures, nodes = (
                labels - chance,
                chance * (1 - chance),
                np.zeros(n_rows, np.int64),
            )
            for width in 2 ** np.arange(TREE_DEPTH):
                best = splits[tree, width - 1 : 2 * width - 1] = _find_best_splits(
                    bins, nodes, width, slopes, curvatures
                )
                nodes = 2 * nodes + (
                    bins[(best // _N_BINS)[nodes], np.arange(n_rows)]
                    > (best % _N_BINS)[nodes]
                )
            slope, curvature = (
                np.bincount(nodes, values, 2**TREE_DEPTH)
                for values in (slopes, curvatures)
            )
            leaves[tree] = LEARNING_RATE * slope / (curvature + _L2_REGULARIZATION)
            margins += leaves[tree, nodes]
        return cls(base, splits // _N_BINS, edges.ravel()[splits], leaves)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of each row."""
        trees = np.arange(N_TREES)
        nodes = np.zeros((len(rows), N_TREES), np.int64)
        for _ in range(TREE_DEPTH):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.base + self.leaves[trees, nodes - (2**TREE_DEPTH - 1)].sum(axis=1)


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees, and a rising map from their log-odds to probabilities."""

    trees: BoostedTrees
    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> CalibratedTrees:
        """Fit the trees on all rows, and the map on what trees that had not seen a fold predicted for it."""
        unseen = np.zeros(len(rows))
        for fold in np.unique(folds):
            inside = folds == fold
            unseen[inside] = BoostedTrees.fit(rows[~inside], labels[~inside]).margins(
                rows[inside]
            )
        return cls(
            BoostedTrees.fit(rows, labels), *fit_isotonic_regression(unseen, labels)
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row; 0 if there was nothing to learn from."""
        if not len(self.margins):
            return np.zeros(len(rows))
        return np.interp(self.trees.margins(rows), self.margins, self.chances)


class _IsotonicBlock(NamedTuple):
    """The examples whose scores lie from ``low`` to ``high``."""

    low: float
    high: float
    size: int
    positives: float


def fit_isotonic_regression(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators. Returns the scores at both ends of each pool, and the pool's mean label for each."""
    values, which, counts = np.unique(scores, return_inverse=True, return_counts=True)
    pools: list[_IsotonicBlock] = []
    for pool in map(_IsotonicBlock, values, values, counts, np.bincount(which, labels)):
        while (
            pools and pools[-1].positives * pool.size >= pool.positives * pools[-1].size
        ):
            lower = pools.pop()
            pool = _IsotonicBlock(
                lower.low,
                pool.high,
                lower.size + pool.size,
                lower.positives + pool.positives,
            )
        pools.append(pool)
    ends = [end for pool in pools for end in (pool.low, pool.high)]
    return np.array(ends), np.repeat([pool.positives / pool.size for pool in pools], 2)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    slopes: np.ndarray,
    curvatures: np.ndarray,
) -> np.ndarray:
    """For each node, the last cell (feature and bin) on the left of its most useful split."""
    histograms = np.empty((2, n_nodes, len(bins), _N_BINS))
    first_cells = nodes * _N_BINS
    for feature, own_bins in enumerate(bins):
        cells = first_cells + own_bins
        for histogram, values in zip(histograms, (slopes, curvatures)):
            histogram[:, feature] = np.bincount(
                cells, values, n_nodes * _N_BINS
            ).reshape(n_nodes, _N_BINS)
    slope, curvature = histograms.cumsum(axis=3)
    left = slope**2 / (curvature + _L2_REGULARIZATION)
    right = (slope[..., -1:] - slope) ** 2 / (
        curvature[..., -1:] - curvature + _L2_REGULARIZATION
    )
    return (left + right).reshape(n_nodes, -1).argmax(axis=1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
