"""Histogram gradient-boosted trees with logistic loss, stored in flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``l2`` regularizes leaf values; ``min_leaf`` is the minimum leaf size."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 255
    l2: float = 1.0
    min_leaf: int = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the node's threshold. Unsplit nodes have an
    infinite threshold. ``leaves`` and ``bias`` are log-odds.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1, traversing all trees level by level."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Fit an ensemble to labels in [0, 1]. With no samples, the model always predicts 0.5."""
    edges = np.stack([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins, trees = np.full(len(labels), bias), []
    for _ in range(params.trees):
        probs = _sigmoid(margins)
        tree, leaf_indices = _grow_tree(
            binned, labels - probs, probs * (1 - probs), params
        )
        margins += tree[-1][leaf_indices]
        trees.append(tree)
    features, bins, leaves = map(np.stack, zip(*trees))
    return TreeEnsemble(bias, features, edges[features, bins], leaves)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return upper bin edges that split the distinct values about evenly, padded with infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= bins:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, bins - 1).astype(int)]
    return np.concatenate([midpoints, np.full(bins - len(midpoints), np.inf)])


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Fit one tree. Return its (split features, split bins, leaf values) and each sample's leaf."""
    nodes, sample_indices = np.zeros(len(residuals), np.intp), np.arange(len(residuals))
    features, bins = [], []
    for level in range(params.depth):
        histogram_indices, size = nodes * params.bins + binned, params.bins << level
        histograms = [
            [np.bincount(indices, weights, size) for indices in histogram_indices]
            for weights in (residuals, hessians, None)
        ]
        shape = (len(histograms), len(binned), 1 << level, params.bins)
        split_feature, split_bin = _find_best_splits(
            np.reshape(histograms, shape).swapaxes(1, 2), params
        )
        nodes = 2 * nodes + (
            binned[split_feature[nodes], sample_indices] > split_bin[nodes]
        )
        features.append(split_feature)
        bins.append(split_bin)
    residual_sums, hessian_sums = (
        np.bincount(nodes, v, 1 << params.depth) for v in (residuals, hessians)
    )
    leaves = params.learning_rate * residual_sums / (hessian_sums + params.l2)
    return (np.concatenate(features), np.concatenate(bins), leaves), nodes


def _find_best_splits(
    histograms: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and bin from (statistic, node, feature, bin) histograms."""

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    meets_min_leaf = np.minimum(left[2], right[2]) >= params.min_leaf
    gains = np.where(
        meets_min_leaf, leaf_score(left) + leaf_score(right) - leaf_score(parent), 0
    ).reshape(left.shape[1], -1)
    split_feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return split_feature, np.where(gains.max(axis=1) > 1e-9, split_bin, params.bins - 1)
