"""Gradient-boosted trees with logistic loss, for training sets that fit in memory."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32
L2_REGULARIZATION = 1.0
MIN_SPLIT_GAIN = 1.0


def _find_best_split(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> tuple | None:
    """Return (feature, last left bin) of the highest-gain split, or None if its gain is too low."""
    left_g, left_h = (
        np.cumsum(
            [np.bincount(feature_bins, weights, NUM_BINS) for feature_bins in bins],
            axis=1,
        )
        for weights in (gradient, hessian)
    )
    g, h = gradient.sum(), hessian.sum()
    gain = left_g**2 / (left_h + L2_REGULARIZATION) + (g - left_g) ** 2 / (
        h - left_h + L2_REGULARIZATION
    )
    best_split = np.unravel_index(gain.round(9).argmax(), gain.shape)
    return (
        best_split
        if gain[best_split] - g**2 / (h + L2_REGULARIZATION) > MIN_SPLIT_GAIN
        else None
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at quantiles of all and of distinct values."""
    distinct = np.unique(values)
    quantile_levels = np.linspace(0, 1, NUM_BINS // 2, endpoint=False)
    quantiles = np.union1d(
        *(np.quantile(x, quantile_levels, method="lower") for x in (values, distinct))
    )
    indices = np.searchsorted(distinct, quantiles[quantiles < distinct[-1]])
    return (distinct[indices] + distinct[indices + 1]) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node n has children 2n and 2n + 1."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        max_depth: int = 3,
        learning_rate: float = 0.25,
    ) -> "BoostedTrees":
        """Fit the ensemble using Newton boosting on binned features."""
        shape = (n_trees if len(samples) else 0, 1 << max_depth)
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        model = cls(
            base_margin,
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
        )
        bin_edges = [_compute_bin_edges(values) for values in samples.T if len(values)]
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], np.uint8
        )
        margins = np.full(len(samples), base_margin)
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probability = 1 / (1 + np.exp(-margins))
            gradient, hessian = labels - probability, probability * (1 - probability)
            node_ids = np.ones(len(samples), np.int64)
            for parent in range(1, len(leaves)):
                node_rows = np.flatnonzero(node_ids == parent)
                node_ids[node_rows] *= 2
                if split := _find_best_split(
                    bins[:, node_rows], gradient[node_rows], hessian[node_rows]
                ):
                    feature, split_bin = split
                    features[parent], thresholds[parent] = (
                        feature,
                        bin_edges[feature][split_bin],
                    )
                    node_ids[node_rows] += bins[feature, node_rows] > split_bin
            leaf_ids = node_ids - len(leaves)
            gradient_sums, hessian_sums = (
                np.bincount(leaf_ids, x, len(leaves)) for x in (gradient, hessian)
            )
            leaves[:] = (
                learning_rate * gradient_sums / (hessian_sums + L2_REGULARIZATION)
            )
            margins += leaves[leaf_ids]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        margins = np.full(len(samples), self.base)
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node_ids = np.ones(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node_ids = 2 * node_ids + (
                    samples[row_indices, features[node_ids]] > thresholds[node_ids]
                )
            margins += leaves[node_ids - len(leaves)]
        return margins
