"""Histogram-based gradient-boosted decision trees for binary classification, grown level by level."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from loadledger.llm.arrays import sigmoid

_BINS = 32
_L2_PENALTY = 20.0
_LEARNING_RATE = 0.3
_MAX_LEAF_VALUE = 3.0
_ROWS_PER_TREE = 12_000
_FEATURES_PER_TREE = 0.7
_BATCH_ROWS = 8192


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees in heap order, one per row. Values above a node's threshold go right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample by summing its leaf values across all trees."""
        logits = np.zeros(len(samples))
        for start in range(0, len(samples), _BATCH_ROWS):
            values = samples[start:][:_BATCH_ROWS].ravel()
            row_offsets = np.arange(0, len(values), samples.shape[1])
            for features, thresholds, leaves in zip(*self):
                node = np.ones(len(row_offsets), np.intp)
                while node[0] < len(leaves):
                    node += node + (
                        values.take(row_offsets + features.take(node))
                        > thresholds.take(node)
                    )
                logits[start:][:_BATCH_ROWS] += leaves.take(node - len(leaves))
        return logits


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Fit a tree on binned features; return each node's split feature and last left bin, and each leaf's Newton step."""
    features, split_bins = np.zeros((2, 1 << depth), np.intp)
    node = np.zeros(len(bins), np.intp)
    bin_offsets = bins + np.arange(bins.shape[1]) * _BINS
    histogram_weights = [
        np.repeat(values, bins.shape[1]) for values in (gradients, hessians)
    ]
    for level_width in 1 << np.arange(depth):
        histogram_size = bins.shape[1] * _BINS
        histogram_indices = (node[:, None] * histogram_size + bin_offsets).ravel()
        g, h = (
            np.bincount(histogram_indices, weights, level_width * histogram_size)
            .reshape(level_width, -1, _BINS)
            .cumsum(axis=2)
            for weights in histogram_weights
        )
        gains = g**2 / (h + _L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _L2_PENALTY
        )
        best_feature, best_bin = np.divmod(
            gains.reshape(level_width, -1).argmax(axis=1), _BINS
        )
        (
            features[level_width : 2 * level_width],
            split_bins[level_width : 2 * level_width],
        ) = (best_feature, best_bin)
        node = 2 * node + (
            bins[np.arange(len(bins)), best_feature[node]] > best_bin[node]
        )
    leaf_values = -np.bincount(node, gradients, 1 << depth) / (
        np.bincount(node, hessians, 1 << depth) + _L2_PENALTY
    )
    return features, split_bins, leaf_values.clip(-_MAX_LEAF_VALUE, _MAX_LEAF_VALUE)


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, num_trees: int, depth: int, seed: int = 0
) -> BoostedTrees:
    """Fit boosted trees to minimise log loss, with per-tree feature subsampling and gradient-based row sampling."""
    model = BoostedTrees(
        *(
            np.zeros((num_trees, 1 << depth), dtype)
            for dtype in (np.intp, np.float32, float)
        )
    )
    if not len(samples):
        return model
    rng = np.random.default_rng(seed)
    logits = np.zeros(len(samples))
    bin_edges = np.quantile(
        samples, np.arange(_BINS) / (_BINS - 1), axis=0, method="lower"
    ).T
    bin_edges[:, -1] = np.inf
    bins = np.column_stack(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(bin_edges, samples.T)]
    )
    for tree_index in range(num_trees):
        predictions = sigmoid(logits)
        gradients, hessians = predictions - labels, predictions * (1 - predictions)
        sampling_weights = np.abs(gradients) + 1e-4
        sampling_probs = np.minimum(
            1, _ROWS_PER_TREE * sampling_weights / sampling_weights.sum()
        )
        row_indices = np.flatnonzero(rng.random(len(samples)) < sampling_probs)
        feature_indices = rng.permutation(samples.shape[1])[
            : int(np.ceil(_FEATURES_PER_TREE * samples.shape[1]))
        ]
        weighted_derivatives = (
            values[row_indices] / sampling_probs[row_indices]
            for values in (gradients, hessians)
        )
        features, split_bins, leaf_values = _grow_tree(
            bins[row_indices][:, feature_indices], *weighted_derivatives, depth
        )
        model.features[tree_index], model.thresholds[tree_index] = (
            feature_indices[features],
            bin_edges[feature_indices[features], split_bins],
        )
        model.leaves[tree_index] = _LEARNING_RATE * leaf_values
        logits += BoostedTrees(
            *(array[tree_index : tree_index + 1] for array in model)
        ).log_odds(samples)
    return model
