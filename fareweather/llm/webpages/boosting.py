"""Gradient-boosted trees for binary classification (Friedman, 2001).

The trees are oblivious: all nodes at a level share the same split (Prokhorenkova et al., 2018). A
tree can therefore score a whole batch with one comparison per level, inside the task that holds
the pages, without exploding DOM nodes into separate rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fareweather.llm.logistic import sigmoid

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting settings. Each tree samples about ``rows_per_tree`` rows, favouring large errors."""

    trees: int = 80
    depth: int = 6
    learning_rate: float = 0.3
    ridge: float = 2.0
    rows_per_tree: int = 4_000
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Oblivious trees, each with a feature and threshold per level and a log-odds term per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample in a matrix of shape (n_features, n_samples)."""
        trees = zip(self.features, self.thresholds, self.leaves)
        return sum(
            leaves.take(_find_leaf_indices(feature_matrix, features, thresholds))
            for features, thresholds, leaves in trees
        )


def fit_trees(
    feature_matrix: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> BoostedTrees:
    """Fit boosted trees to boolean labels using Newton steps on the logistic loss.

    ``feature_matrix`` has shape (n_features, n_samples).
    """
    thresholds = np.array(
        [_compute_split_thresholds(values) for values in feature_matrix]
    )
    bins = np.array(
        [
            np.searchsorted(*pair).astype(np.uint8)
            for pair in zip(thresholds, feature_matrix)
        ]
    )
    rng = np.random.default_rng(config.seed)
    log_odds = np.zeros(len(labels))
    trees = []
    for _ in range(config.trees):
        probs = sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampling_weights = np.abs(residuals) + np.abs(residuals).mean() + 1e-12
        sampling_probs = np.minimum(
            config.rows_per_tree * sampling_weights / sampling_weights.sum(), 1
        )
        sampled = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        weighted = (
            values[sampled] / sampling_probs[sampled]
            for values in (residuals, hessians)
        )
        split_features, split_bins = _find_best_splits(
            bins.take(sampled, axis=1), *weighted, config
        )
        leaf_indices = _find_leaf_indices(
            feature_matrix, split_features, thresholds[split_features, split_bins]
        )
        residual_sums, hessian_sums = (
            np.bincount(leaf_indices, v, 2**config.depth) for v in (residuals, hessians)
        )
        leaves = config.learning_rate * residual_sums / (hessian_sums + config.ridge)
        log_odds += leaves[leaf_indices]
        trees.append((split_features, thresholds[split_features, split_bins], leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return quantile thresholds, starting at the minimum so rare binary features can be split."""
    return np.sort(values)[np.arange(_NUM_BINS - 1) * len(values) // (_NUM_BINS - 1)]


def _find_leaf_indices(
    feature_matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(feature_matrix.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_indices += leaf_indices + (feature_matrix[feature] > threshold)
    return leaf_indices


def _find_best_splits(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> np.ndarray:
    """Select the best split feature and bin for each level using gradient histograms."""
    leaf_indices = np.zeros(bins.shape[1], int)
    splits = []
    for level in range(config.depth):
        histogram_indices = leaf_indices * _NUM_BINS + bins
        cum_residuals, cum_hessians = (
            np.array(
                [
                    np.bincount(row, values, 2**level * _NUM_BINS)
                    for row in histogram_indices
                ]
            )
            .reshape(len(bins), -1, _NUM_BINS)
            .cumsum(axis=2)
            for values in (residuals, hessians)
        )
        child_sums = (
            (cum_residuals, cum_hessians),
            (
                cum_residuals[..., -1:] - cum_residuals,
                cum_hessians[..., -1:] - cum_hessians,
            ),
        )
        gain = sum(r**2 / (h + config.ridge) for r, h in child_sums).sum(axis=1)[:, :-1]
        feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        leaf_indices += leaf_indices + (bins[feature] > split_bin)
        splits.append((feature, split_bin))
    return np.array(splits).T
