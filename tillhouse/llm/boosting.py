"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are binned once, and each level of a tree is split using gradient histograms, as
in Ke et al., "LightGBM" (2017).
"""

from dataclasses import dataclass

import numpy as np

BINS = 64
ROWS_PER_TRAVERSAL = 4_096


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `ridge` is an L2 penalty that shrinks leaves with few samples."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 3
    feature_share: float = 0.6


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row, where node `i` has children `2i+1` and `2i+2`.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        batches = np.array_split(samples, len(samples) // ROWS_PER_TRAVERSAL + 1)
        return sigmoid(
            self.base + np.concatenate([self._margins(batch) for batch in batches])
        )

    def _margins(self, samples: np.ndarray) -> np.ndarray:
        """Sum each sample's leaf values using a vectorized, level-wise traversal of all trees."""
        trees = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - num_internal].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit trees by Newton boosting on logistic loss. With no samples, the model predicts 0.5."""
    num_internal = 2**params.depth - 1
    ensemble = TreeEnsemble(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal), np.intp),
        thresholds=np.full((params.trees, num_internal), np.inf),
        leaves=np.zeros((params.trees, num_internal + 1)),
    )
    if not len(labels):
        return ensemble
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.column_stack(list(map(np.searchsorted, edges, samples.T)))
    margins = np.full(len(labels), ensemble.base)
    rng = np.random.default_rng(0)
    features_per_tree = int(np.ceil(params.feature_share * len(edges)))
    for tree in range(params.trees):
        feature_subset = rng.permutation(len(edges))[:features_per_tree]
        probs = sigmoid(margins)
        gradients, hessians = labels - probs, probs * (1 - probs)
        features, split_bins, leaf_ids = _grow_tree(
            bins[:, feature_subset], gradients, hessians, params
        )
        grad_sum, hess_sum = (
            np.bincount(leaf_ids, w, num_internal + 1) for w in (gradients, hessians)
        )
        ensemble.features[tree] = feature_subset[features]
        ensemble.thresholds[tree] = edges[feature_subset[features], split_bins]
        ensemble.leaves[tree] = (
            params.learning_rate * grad_sum / (hess_sum + params.ridge)
        )
        margins += ensemble.leaves[tree, leaf_ids]
    return ensemble


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of `BINS` quantile bins.

    Each edge is halfway between a quantile and the next distinct value, or infinity if none exists.
    """
    quantiles = np.quantile(column, np.arange(1, BINS + 1) / BINS, method="lower")
    values = np.append(np.unique(column), np.inf)
    return (quantiles + values[np.searchsorted(values, quantiles, side="right")]) / 2


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Returns each internal node's split feature and split bin (the highest bin sent left), and each
    sample's leaf index.
    """
    num_samples, num_features = bins.shape
    offset_bins = bins + BINS * np.arange(num_features)
    weights = (
        np.repeat(gradients, num_features),
        np.repeat(hessians, num_features),
        None,
    )
    nodes, splits = np.zeros(num_samples, np.intp), []
    for level in range(params.depth):
        shape = (2**level, num_features, BINS)
        flat_indices = (offset_bins + nodes[:, None] * num_features * BINS).ravel()
        histograms = [
            np.bincount(flat_indices, w, np.prod(shape)).reshape(shape) for w in weights
        ]
        features, split_bins = _best_splits(np.array(histograms), params)
        nodes = 2 * nodes + (
            bins[np.arange(num_samples), features[nodes]] > split_bins[nodes]
        )
        splits.append((features, split_bins))
    return *np.concatenate(splits, axis=1), nodes


def _best_splits(
    histograms: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin of each node's highest-gain split.

    `histograms` holds gradient sums, hessian sums and sample counts by node, feature and bin.
    """
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.ridge)

    valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(valid, score(left) + score(right) - score(parent), 0).reshape(
        len(valid), -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), BINS)
    return features, np.where(gains.max(axis=1) > 0, split_bins, BINS - 1)
