"""Gradient-boosted trees for binary classification and isotonic calibration of their margins, fit on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64

# With a thousand candidate splits, some always show a small gain by chance. A node is not split below this gain.
_MIN_GAIN = 8.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array. Node ``n`` has children ``2n`` and ``2n + 1``.

    A sample goes to the right child if its feature value exceeds the node's threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 50,
        depth: int = 3,
        learning_rate: float = 0.2,
        l2_reg: float = 2.0,
    ) -> BoostedTrees:
        """Fit the trees by Newton boosting on the logistic loss, choosing splits from gradient histograms."""
        edges = np.array([_compute_bin_edges(column) for column in samples.T])
        bins = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, samples.T)
            ]
        )
        base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        shape = (trees, 1 << depth)
        margins = np.full(len(labels), base)
        rows = np.arange(len(labels))
        features = np.zeros(shape, np.int64)
        thresholds = np.zeros(shape)
        leaves = np.zeros(shape)
        for tree in range(trees):
            probabilities = 1 / (1 + np.exp(-margins))
            derivatives = labels - probabilities, probabilities * (1 - probabilities)
            node_idx = np.zeros(len(labels), np.int64)
            for num_nodes in (1 << level for level in range(depth)):
                feature, split_bin = _find_best_splits(
                    bins + node_idx * _NUM_BINS, derivatives, num_nodes, l2_reg
                )
                features[tree, num_nodes : 2 * num_nodes] = feature
                thresholds[tree, num_nodes : 2 * num_nodes] = edges[feature, split_bin]
                node_idx = 2 * node_idx + (
                    bins[feature[node_idx], rows] > split_bin[node_idx]
                )
            gradient, hessian = (
                np.bincount(node_idx, weights, 1 << depth) for weights in derivatives
            )
            leaves[tree] = learning_rate * gradient / (hessian + l2_reg)
            margins += leaves[tree, node_idx]
        return cls(base, features, thresholds, leaves)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of each sample."""
        margins = np.full(len(samples), self.base)
        rows = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (samples[rows, features[node]] > thresholds[node])
            margins += leaves[node - len(leaves)]
        return margins


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values. The last edge and any unused edges are infinite."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    node_bins: np.ndarray, derivatives: tuple, num_nodes: int, l2_reg: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the last bin of the left child for each node of a tree level."""
    gradient, hessian = (
        np.stack(
            [
                np.bincount(bins, weights, num_nodes * _NUM_BINS).reshape(
                    num_nodes, _NUM_BINS
                )
                for bins in node_bins
            ],
            axis=1,
        ).cumsum(axis=2)
        for weights in derivatives
    )
    right_gradient = gradient[..., -1:] - gradient
    right_hessian = hessian[..., -1:] - hessian
    gains = gradient**2 / (hessian + l2_reg) + right_gradient**2 / (
        right_hessian + l2_reg
    )
    # Choosing the last bin sends every sample to the left child, which means no split.
    gains[..., -1] += _MIN_GAIN
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)


@dataclass(frozen=True)
class IsotonicCalibration:
    """A monotonically increasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibration:
        """Fit with the pool adjacent violators algorithm (PAVA). Each pool becomes one knot at its mean margin."""
        values, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for count, positives, total in zip(
            counts, np.bincount(inverse, labels), values * counts
        ):
            while pools and pools[-1][1] * count >= positives * pools[-1][0]:
                count, positives, total = (
                    current + pooled
                    for current, pooled in zip((count, positives, total), pools.pop())
                )
            pools.append((count, positives, total))
        counts, positives, totals = np.array(pools).T
        return cls(totals / counts, positives / counts)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)
