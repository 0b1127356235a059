"""Gradient-boosted trees with isotonic calibration, for a bounded table of dense features.

Trees are grown level-wise from histograms, using Newton steps on the logistic loss (Friedman,
2001). Their summed margin is calibrated to a probability with the pool-adjacent-violators algorithm
(Zadrozny and Elkan, 2002), fitted on out-of-fold margins.
"""

from typing import NamedTuple

import numpy as np

_BINS = 64
_LEARNING_RATE = 0.2
_SHRINKAGE = 1.0
_MIN_LEAF_ROWS = 3


class Forest(NamedTuple):
    """Complete binary trees, one per array row, stored as node splits and leaf values."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of the feature matrix `values`."""
        total = np.full(len(values), self.base)
        rows = np.arange(len(values))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(values), np.intp)
            for _ in range(len(features).bit_length()):
                nodes = (
                    2 * nodes + 1 + (values[rows, features[nodes]] > thresholds[nodes])
                )
            total += leaves[nodes - len(features)]
        return total


class CalibratedForest(NamedTuple):
    """A forest with a monotonic calibration curve from `margins` to observed positive `rates`."""

    forest: Forest
    margins: np.ndarray
    rates: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.forest.margins(values), self.margins, self.rates)


def fit_calibrated(
    values: np.ndarray, labels: np.ndarray, folds: np.ndarray, trees: int, depth: int
) -> CalibratedForest:
    """Fit a forest on all rows and calibrate it on out-of-fold margins.

    With no training rows, every predicted probability is 0.
    """
    oof = np.zeros(len(labels))
    for fold in np.unique(folds):
        mask = folds == fold
        oof[mask] = fit_forest(values[~mask], labels[~mask], trees, depth).margins(
            values[mask]
        )
    return CalibratedForest(
        fit_forest(values, labels, trees, depth), *fit_isotonic(oof, labels)
    )


def fit_forest(
    values: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> Forest:
    """Fit `trees` boosted trees of the given `depth` to `labels` in [0, 1]."""
    base = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    shape = (trees if len(labels) else 0, 2**depth - 1)
    leaves = np.zeros((shape[0], 2**depth))
    forest = Forest(base, np.zeros(shape, np.intp), np.full(shape, np.inf), leaves)
    bin_edges = np.array([_compute_bin_edges(column) for column in values.T])
    bins = np.stack([np.searchsorted(*pair) for pair in zip(bin_edges, values.T)])
    margins = np.full(len(labels), base)
    rows = np.arange(len(labels))
    for features, thresholds, leaves in zip(*forest[1:]):
        probs = 0.5 + 0.5 * np.tanh(0.5 * margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, num_nodes, residuals, hessians
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            features[level], thresholds[level] = feature, bin_edges[feature, split_bin]
            nodes = 2 * nodes + (bins[feature[nodes], rows] > split_bin[nodes])
        resid_sum, hess_sum = (
            np.bincount(nodes, w, len(leaves)) for w in (residuals, hessians)
        )
        leaves[:] = _LEARNING_RATE * resid_sum / (hess_sum + _SHRINKAGE)
        margins += leaves[nodes]
    return forest


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression and return the mean margin and mean label of each pooled block."""
    distinct, inverse = np.unique(margins, return_inverse=True)
    blocks = []
    for margin, count, total in zip(
        distinct, np.bincount(inverse), np.bincount(inverse, labels)
    ):
        block = np.array([count, margin * count, total])
        while blocks and blocks[-1][2] * block[0] >= block[2] * blocks[-1][0]:
            block += blocks.pop()
        blocks.append(block)
    counts, margin_sums, label_sums = np.array(blocks or [[1.0, 0, 0]]).T
    return margin_sums / counts, label_sums / counts


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values. The last is always infinite."""
    distinct = np.unique(column)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.arange(_BINS - 1) * len(midpoints) // (_BINS - 1)]
    return np.pad(
        midpoints.astype(float), (0, _BINS - len(midpoints)), constant_values=np.inf
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last left-child bin for each node of a level.

    If no split improves the score, all bins go to the left child.
    """
    hist_idx = nodes * _BINS + bins

    def sum_left_right(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        sums = [
            np.bincount(i, weights, num_nodes * _BINS).reshape(num_nodes, _BINS)
            for i in hist_idx
        ]
        left = np.stack(sums, axis=1).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    resid_sums, hess_sums, row_counts = map(sum_left_right, (residuals, hessians, None))
    score = sum(g**2 / (h + _SHRINKAGE) for g, h in zip(resid_sums, hess_sums))
    is_valid = np.minimum(*row_counts) >= _MIN_LEAF_ROWS
    is_valid[:, 0, -1] = True
    return np.divmod(
        np.where(is_valid, score, -1).reshape(num_nodes, -1).argmax(axis=1), _BINS
    )
