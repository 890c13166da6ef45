"""A NumPy random forest for training small models in one task, using binned features and Poisson bootstraps like MLlib."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from burnshed.model.settings import ForestSettings

# Trees are trained and evaluated in small batches so that the working arrays fit in the CPU cache.
_CACHED_PAIRS = 1 << 16


def fit_predict_forest(
    features: np.ndarray,
    labels: np.ndarray,
    test_features: np.ndarray,
    settings: ForestSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit a forest to labelled features and return the mean tree prediction for each row of ``test_features``."""
    bins, thresholds = bin_features(features, settings.max_bins)
    vote_sum = np.zeros(len(test_features))
    batch_size = max(1, _CACHED_PAIRS // labels.size)
    for batch_start in range(0, settings.trees, batch_size):
        bootstrap_counts = rng.poisson(
            size=(min(batch_size, settings.trees - batch_start), labels.size)
        )
        tree_batch = fit_trees(
            bins, thresholds, labels.astype(int), bootstrap_counts, settings, rng
        )
        chunks = np.array_split(
            test_features,
            1 + len(test_features) * len(bootstrap_counts) // _CACHED_PAIRS,
        )
        vote_sum += np.concatenate(
            [tree_batch.votes(chunk).sum(axis=0) for chunk in chunks]
        )
    return vote_sum / settings.trees


class TreeBatch(NamedTuple):
    """A batch of decision trees stored as arrays indexed by node.

    A row goes to the ``high`` child if its ``feature`` exceeds the ``threshold``, and to ``low`` otherwise.
    A leaf points to itself. ``vote`` is the fraction of positive samples in a node.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    vote: np.ndarray

    def votes(self, features: np.ndarray) -> np.ndarray:
        """Return the prediction of each tree (first axis) for each row of ``features``."""
        values = features.ravel()
        row_offset = np.arange(len(features)) * features.shape[1]
        children = np.column_stack([self.low, self.high]).astype(np.intp).ravel()
        node = self.roots.astype(np.intp)[:, None]
        while True:
            is_high = values.take(
                row_offset + self.feature.take(node)
            ) > self.threshold.take(node)
            next_node = children.take(2 * node + is_high)
            if (next_node == node).all():
                return self.vote.take(next_node)
            node = next_node


def bin_features(features: np.ndarray, max_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's quantile bin and each feature's thresholds, which are midpoints between adjacent values."""
    sorted_values = np.nan_to_num(np.sort(features, axis=0)).astype(float)
    num_bins = min(max_bins, len(features))
    ranks = np.arange(1, num_bins) * len(features) // num_bins
    thresholds = ((sorted_values[ranks - 1] + sorted_values[ranks]) / 2).T
    return (
        np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(thresholds, features.T)
            ]
        ),
        thresholds,
    )


def fit_trees(
    bins: np.ndarray,
    thresholds: np.ndarray,
    labels: np.ndarray,
    bootstrap_counts: np.ndarray,
    settings: ForestSettings,
    rng: np.random.Generator,
) -> TreeBatch:
    """Fit one tree per row of ``bootstrap_counts`` (times each basin was sampled), growing all trees level by level."""
    node, row = np.nonzero(bootstrap_counts)
    weight = bootstrap_counts[node, row].astype(np.int32)
    num_nodes = len(bootstrap_counts)
    levels, level_offset = [], 0
    for depth in range(settings.max_depth + 1):
        negatives, positives = np.bincount(
            labels.take(row) * num_nodes + node, weight, 2 * num_nodes
        ).reshape(2, num_nodes)
        size = negatives + positives
        feature = np.zeros(num_nodes, int)
        split_bin = np.zeros(num_nodes, int)
        gain = np.zeros(num_nodes)
        can_split = (
            (size >= 2 * settings.min_leaf_rows)
            & (positives > 0)
            & (positives < size)
            & (depth < settings.max_depth)
        )
        if can_split.any():
            node, row, weight = _filter_samples_by_node(can_split, node, row, weight)
            candidate_features = rng.random((can_split.sum(), bins.shape[1])).argsort(
                axis=1
            )[:, : settings.features_per_split]
            feature[can_split], split_bin[can_split], gain[can_split] = (
                _find_best_splits(
                    (np.cumsum(can_split) - 1).take(node),
                    row,
                    weight,
                    labels,
                    bins,
                    thresholds.shape[1] + 1,
                    candidate_features,
                    settings.min_leaf_rows,
                )
            )
        is_split = gain > 1e-9
        child = 2 * (np.cumsum(is_split) - 1)
        low = level_offset + np.where(is_split, num_nodes + child, np.arange(num_nodes))
        levels.append(
            (
                feature,
                thresholds[feature, split_bin],
                low,
                low + is_split,
                positives / np.maximum(size, 1),
            )
        )
        if not is_split.any():
            break
        node, row, weight = _filter_samples_by_node(is_split, node, row, weight)
        node = child.take(node) + (
            bins.take(row * bins.shape[1] + feature.take(node)) > split_bin.take(node)
        )
        level_offset = level_offset + num_nodes
        num_nodes = 2 * is_split.sum()
    return TreeBatch(
        np.arange(len(bootstrap_counts)), *map(np.concatenate, zip(*levels))
    )


def _filter_samples_by_node(
    node_mask: np.ndarray, node: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    """Filter ``node`` and the parallel ``arrays`` to the samples whose node is selected by ``node_mask``."""
    indices = np.flatnonzero(node_mask.take(node))
    return [column.take(indices) for column in (node, *arrays)]


def _find_best_splits(
    node: np.ndarray,
    row: np.ndarray,
    weight: np.ndarray,
    labels: np.ndarray,
    bins: np.ndarray,
    num_bins: int,
    candidate_features: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best candidate feature, the bin to split after, and the decrease in Gini impurity."""
    num_nodes = len(candidate_features)
    label_node_index = labels.take(row) * num_nodes + node
    row_offset = row * bins.shape[1]
    bin_offsets = bins.ravel() * (2 * num_nodes)
    counts = np.zeros((candidate_features.shape[1], num_bins, 2, num_nodes), np.int32)
    for feature, histogram in zip(np.ascontiguousarray(candidate_features.T), counts):
        np.add.at(
            histogram.reshape(-1),
            bin_offsets.take(row_offset + feature.take(node)) + label_node_index,
            weight,
        )
    # Adding whole slices is several times faster than a cumulative sum along the bin axis.
    for bin_index in range(1, num_bins):
        counts[:, bin_index] += counts[:, bin_index - 1]
    best_candidate, split_bin, gain = find_best_splits_from_counts(
        counts, min_leaf_rows
    )
    return candidate_features[np.arange(num_nodes), best_candidate], split_bin, gain


def find_best_splits_from_counts(
    cumulative_counts: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best candidate index, the bin to split after, and the decrease in Gini impurity.

    ``cumulative_counts`` holds row counts up to and including each bin, with axes (candidate feature, bin, label, node).
    """
    _, num_bins, _, num_nodes = cumulative_counts.shape
    low_positives = cumulative_counts[:, :-1, 1].astype(float)
    positives = cumulative_counts[0, -1, 1].astype(float)
    low_size = (cumulative_counts[:, :-1, 0] + cumulative_counts[:, :-1, 1]).astype(
        float
    )
    size = cumulative_counts[0, -1, 0] + positives
    gain = np.multiply(low_positives, size, out=low_positives)
    buffer = positives * low_size
    gain -= buffer
    gain *= gain
    np.subtract(size, low_size, out=buffer)
    gain *= (low_size >= min_leaf_rows) & (buffer >= min_leaf_rows)
    buffer *= low_size
    gain /= np.maximum(buffer, 1, out=buffer)
    gain = gain.reshape(-1, num_nodes)
    max_gain = gain.max(axis=0)
    best_candidate, split_bin = np.divmod(
        (gain == max_gain).argmax(axis=0), num_bins - 1
    )
    return best_candidate, split_bin, max_gain / np.maximum(size, 1)
