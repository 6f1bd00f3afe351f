"""Gradient-boosted trees and isotonic calibration for a bounded sample of dense feature vectors."""

from dataclasses import dataclass

import numpy as np

from tillstar.llm.batches import sigmoid

_BINS = 64
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order: node i has children 2i + 1 and 2i + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), np.int64)
        row_ids = np.arange(len(rows))
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (rows[row_ids, self.features[nodes]] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    base_margin: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> "BoostedTrees":
        """Fit histogram-based trees, minimizing logistic loss with one Newton step per tree.

        Each tree subsamples half of the features so the model does not rely on any single one.
        """
        bin_edges = np.array([_compute_bin_edges(column) for column in rows.T])
        bins = np.array(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        margins = np.full(len(rows), base_margin)
        trees = []
        rng = np.random.default_rng(0)
        for _ in range(num_trees):
            probs = sigmoid(margins)
            feature_subset = rng.permutation(len(bin_edges))[
                : (len(bin_edges) + 1) // 2
            ]
            features, splits, leaf_values = _grow_tree(
                bins[feature_subset], labels - probs, probs - probs**2, depth
            )
            trees.append(
                Tree(
                    feature_subset[features],
                    bin_edges[feature_subset[features], splits],
                    learning_rate * leaf_values,
                )
            )
            margins += trees[-1].predict(rows)
        return cls(base_margin, tuple(trees))

    def chances(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.base_margin + sum(tree.predict(rows) for tree in self.trees)
        )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct feature values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple:
    """Grow a tree level-wise. Return split features, split bins (last left bin) and leaf values."""
    nodes, row_ids = np.zeros(len(residuals), np.int64), np.arange(len(residuals))
    features, splits = [], []
    for level in range(depth):
        hist_indices, hist_size = nodes * _BINS + bins, 2**level * _BINS
        left_residual, left_hessian = (
            np.array(
                [np.bincount(indices, weights, hist_size) for indices in hist_indices]
            )
            .reshape(len(bins), -1, _BINS)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        right_residual = left_residual[..., -1:] - left_residual
        right_hessian = left_hessian[..., -1:] - left_hessian
        gains = left_residual**2 / (left_hessian + _LEAF_PENALTY)
        gains += right_residual**2 / (right_hessian + _LEAF_PENALTY)
        feature, split = np.divmod(
            gains.swapaxes(0, 1).reshape(2**level, -1).argmax(axis=1), _BINS
        )
        nodes = 2 * nodes + (bins[feature[nodes], row_ids] > split[nodes])
        features.append(feature)
        splits.append(split)
    residual_sum, hessian_sum = (
        np.bincount(nodes, weights, 2**depth) for weights in (residuals, hessians)
    )
    return (
        np.concatenate(features),
        np.concatenate(splits),
        residual_sum / (hessian_sum + _LEAF_PENALTY),
    )


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing, piecewise linear map from raw probabilities to observed positive rates."""

    chances: tuple[float, ...] = (0.0, 1.0)
    rates: tuple[float, ...] = (0.0, 1.0)

    @classmethod
    def fit(cls, probs: np.ndarray, labels: np.ndarray) -> "IsotonicCurve":
        """Fit by pooling adjacent violators (PAVA). One point per pool preserves ranks within it."""
        unique_probs, group_ids, counts = np.unique(
            probs, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float]] = []
        for count, positives, prob_sum in zip(
            counts, np.bincount(group_ids, labels), unique_probs * counts
        ):
            while pools and pools[-1][1] * count >= positives * pools[-1][0]:
                count, positives, prob_sum = np.add(
                    pools.pop(), (count, positives, prob_sum)
                )
            pools.append((count, positives, prob_sum))
        counts, positives, prob_sums = np.array(pools).T
        # Clip by half a sample at each end so a single-class pool never predicts exactly 0 or 1.
        rates = np.clip(positives / counts, 0.5 / len(labels), 1 - 0.5 / len(labels))
        return cls((0.0, *(prob_sums / counts), 1.0), (0.0, *rates, 1.0))

    def __call__(self, probs: np.ndarray) -> np.ndarray:
        return np.interp(probs, self.chances, self.rates)
