"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters: number of trees, tree depth, bins per feature, learning rate and regularization.

    Each tree is trained on a random ``feature_share`` of the features, so the model never relies on a single
    feature that happens to separate a small training set.
    """

    n_trees: int = 120
    depth: int = 3
    n_bins: int = 128
    learning_rate: float = 0.1
    l2: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over samples and trees, one level at a time."""
        n_trees, n_internal = self.features.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return sigmoid(
            self.base + self.leaves[tree_ids, node_ids - n_internal].sum(axis=1)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Minimize log loss with Newton boosting. Features must be finite. With no samples, the model predicts 0.5."""
    n_internal = 2**settings.depth - 1
    model = BoostedTrees(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((settings.n_trees, n_internal), np.intp),
        thresholds=np.full((settings.n_trees, n_internal), np.inf),
        leaves=np.zeros((settings.n_trees, n_internal + 1)),
    )
    if not len(samples):
        return model
    bin_edges = np.array(
        [_compute_bin_edges(values, settings.n_bins) for values in samples.T]
    )
    bins = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)]
    )
    log_odds = np.full(len(samples), model.base)
    sample_ids = np.arange(len(samples))
    rng = np.random.default_rng(settings.seed)
    features_per_tree = math.ceil(settings.feature_share * len(bins))

    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probability = sigmoid(log_odds)
        gradient, hessian = probability - labels, probability * (1 - probability)
        node_ids, feature_subset = (
            np.zeros(len(samples), np.intp),
            rng.permutation(len(bins))[:features_per_tree],
        )
        for n_nodes in 2 ** np.arange(settings.depth):
            best_idx, split_bin = _find_best_splits(
                bins[feature_subset], node_ids, n_nodes, gradient, hessian, settings
            )
            split_feature = feature_subset[best_idx]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[level], thresholds[level] = (
                split_feature,
                bin_edges[split_feature, split_bin],
            )
            node_ids = 2 * node_ids + (
                bins[split_feature[node_ids], sample_ids] > split_bin[node_ids]
            )
        gradient_sums, hessian_sums = (
            np.bincount(node_ids, values, len(leaves)) for values in (gradient, hessian)
        )
        leaves[:] = (
            -settings.learning_rate * gradient_sums / (hessian_sums + settings.l2)
        )
        log_odds += leaves[node_ids]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges: half at quantiles, and half evenly spaced so some fall in gaps between classes."""
    quantiles = np.quantile(values, np.linspace(0, 1, n_bins // 2, endpoint=False))
    uniform_edges = np.linspace(
        values.min(), values.max(), n_bins - len(quantiles) + 1
    )[1:-1]
    return np.sort(np.concatenate([quantiles, uniform_edges, [np.inf]]))


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    n_bins = settings.n_bins
    flat_bins = node_ids * n_bins + bins
    histograms = [
        [np.bincount(idx, values, n_nodes * n_bins) for idx in flat_bins]
        for values in (gradient, hessian, None)
    ]
    left = (
        np.array(histograms, float)
        .reshape(3, len(bins), n_nodes, n_bins)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2)

    is_valid_split = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(
        is_valid_split, score_node(left) + score_node(right) - score_node(parent), 0.0
    )
    best_feature = gains.max(axis=-1).argmax(axis=0)
    gains = gains[best_feature, np.arange(n_nodes)]
    # Empty bins produce tied gains. Pick the middle tied bin to maximize the margin.
    best_bins = [
        np.flatnonzero(gain == gain.max())[np.count_nonzero(gain == gain.max()) // 2]
        for gain in gains
    ]
    return best_feature, np.where(gains.max(axis=1) > 1e-9, best_bins, n_bins - 1)
