"""Histogram-based random forest for large tables, trained level by level on Spark (Panda et al. 2009).

The algorithm matches MLlib's: binned features, a Poisson bootstrap of all rows for each tree, and the best Gini split
among a random feature subset at each node. However, a task processes one tree at a time over many rows, whereas MLlib
passes each row through all trees, so the working set stays in the CPU cache. Only the trees are collected to the driver.

Trees are complete binary trees. The children of a level's node ``j`` are the next level's ``j`` and ``j + width``. A
leaf routes all its rows to the first child, using a split with an infinite threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.model.settings import ForestSettings
from burnshed.model.trees import find_best_splits_from_counts
from burnshed.operators.arrays import Arrays, map_groups
from burnshed.operators.sampling import sample_by_hash
from burnshed.workspace import checkpoint

# Complete trees double in size with every level, and a row's bin and label are packed into one byte.
MAX_DEPTH, MAX_BINS = 10, 128

# Each task emits a histogram for every node of its trees, so it needs this many rows to amortize the overhead.
_BLOCK_ROWS = 400_000
_MIN_BLOCKS = 2
_CHUNK_ROWS = 1 << 15
# Bin thresholds are quantiles of a sample of the same size that MLlib uses.
_QUANTILE_SAMPLE_ROWS = 10_000
# Votes are rounded to multiples of this value, so their sum is exact regardless of summation order.
_VOTE_PRECISION = 2.0**-32
# A tree's bootstrap weights for a chunk are a slice of one shared Poisson sequence, at one of this many random offsets.
_BOOTSTRAP_OFFSETS = 1 << 18


@dataclass(frozen=True)
class BinnedForest:
    """A fitted forest: ``thresholds`` by feature and bin, and per-tree ``splits``, leaf ``votes`` and feature ``gains``.

    A split is an index into the flattened thresholds. Each feature's last threshold is infinite.
    """

    thresholds: np.ndarray
    splits: np.ndarray
    votes: np.ndarray
    gains: np.ndarray

    def importances(self) -> np.ndarray:
        """Return each feature's normalized Gini decrease, averaged over the trees with at least one split."""
        gains = self.gains[self.gains.any(axis=1)]
        return (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )

    def score(self, features: Column) -> Column:
        """Return a column with the mean tree vote for a feature array column."""

        def predict_batch(feature_arrays: pa.Array) -> pa.Array:
            return pa.array(
                self.mean_votes(
                    feature_arrays.flatten()
                    .to_numpy()
                    .reshape(len(feature_arrays), len(self.thresholds))
                )
            )

        return F.arrow_udf(predict_batch, "double")(features)

    def mean_votes(self, features: np.ndarray) -> np.ndarray:
        """Return the mean tree vote for each row of a batch. Rows with identical bins are deduplicated before scoring."""
        bins = _assign_bins(features, self.thresholds)
        _, unique_idx, inverse_idx = np.unique(
            bins.view(f"V{bins.shape[1]}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        vote_sums = np.zeros(len(unique_idx))
        bin_thresholds = np.indices(self.thresholds.shape, np.uint8)[1]
        for start in range(0, len(unique_idx), _CHUNK_ROWS):
            chunk = bins[unique_idx[start : start + _CHUNK_ROWS]]
            above = _compute_split_bitmasks(chunk, bin_thresholds)
            trees_per_batch = _CHUNK_ROWS // len(chunk)
            for tree in range(0, len(self.splits), trees_per_batch):
                leaves = _nodes_reached(
                    above, self.splits[tree : tree + trees_per_batch], len(chunk)
                )
                for votes, leaf in zip(self.votes[tree:], leaves):
                    vote_sums[start : start + _CHUNK_ROWS] += votes.take(
                        leaf, mode="wrap"
                    )
        return vote_sums[inverse_idx] / len(self.splits)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the Parquet tables ``trees`` and ``features``."""
        for name, columns in (
            ("trees", ("splits", "votes", "gains")),
            ("features", ("thresholds",)),
        ):
            table = pa.table(
                {column: list(getattr(self, column)) for column in columns}
            )
            indexed_table = table.append_column("number", pa.array(range(len(table))))
            spark.createDataFrame(indexed_table).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BinnedForest:
        """Load a forest saved under ``path``."""
        trees_df, features_df = (
            spark.read.parquet(f"{path}/{name}") for name in ("trees", "features")
        )
        return cls(
            **_stack_array_columns(trees_df, "number"),
            **_stack_array_columns(features_df, "number"),
        )


def fit_binned_forest(
    examples: DataFrame,
    count: int,
    settings: ForestSettings,
    tree_batch_sizes: Sequence[int],
) -> BinnedForest:
    """Fit a forest on all ``count`` rows of :class:`~burnshed.model.examples.Examples`, in one pass per tree level.

    Each task builds histograms for one block of rows and one batch of trees, sized by ``tree_batch_sizes``. The counts
    are integers, so the result is independent of the cluster and of row order.
    """
    keyed_df = examples.select(
        F.xxhash64("debris_flow", "place").alias("key"), "features", "debris_flow"
    )
    thresholds = _compute_bin_thresholds(keyed_df, count, settings.max_bins)
    num_blocks = max(_MIN_BLOCKS, math.ceil(count / _BLOCK_ROWS))
    partitioned_df = keyed_df.withColumn(
        "block", F.expr(f"int(pmod(key, {num_blocks}))")
    ).repartitionById(num_blocks, "block")
    encode = partial(_encode_chunks, thresholds=thresholds)
    chunks_df = checkpoint(
        map_groups(partitioned_df, encode, ["block"], "chunk int, codes binary")
    )

    empty = np.zeros((settings.trees, 0), np.int32)
    forest = BinnedForest(
        thresholds, empty, empty, np.zeros((settings.trees, len(thresholds)))
    )
    for _ in range(settings.max_depth):
        histogram_dfs = (
            chunks_df.mapInArrow(
                partial(_count, forest.splits, trees, settings),
                "tree int, counts binary",
            )
            for trees in np.split(
                np.arange(settings.trees), np.cumsum(tree_batch_sizes)[:-1]
            )
        )
        by_tree_df = reduce(DataFrame.union, histogram_dfs).repartition(
            len(tree_batch_sizes), "tree"
        )
        schema = "tree int, splits array<int>, votes array<double>, gains array<double>"
        level = _stack_array_columns(
            by_tree_df.mapInArrow(
                partial(_find_best_splits, forest.splits, settings), schema
            ),
            "tree",
        )
        splits = np.hstack([forest.splits, level["splits"]])
        forest = replace(
            forest,
            splits=splits,
            votes=level["votes"],
            gains=forest.gains + level["gains"],
        )
    return forest


def _compute_bin_thresholds(
    keyed_df: DataFrame, count: int, num_bins: int
) -> np.ndarray:
    """Return each feature's midpoints between adjacent distinct values: all if they fit, else those nearest the quantiles."""
    sample = _stack_array_columns(
        sample_by_hash(
            keyed_df.select("key", "features"), "key", _QUANTILE_SAMPLE_ROWS, count
        ),
        "key",
    )["features"]
    thresholds = np.full((sample.shape[1], num_bins), np.inf)
    for feature_thresholds, column in zip(thresholds, sample.T.astype(float)):
        values, counts = np.unique(column, return_counts=True)
        split_idx = np.arange(len(values) - 1)
        if len(split_idx) >= num_bins:
            ranks = np.arange(1, num_bins) * len(column) / num_bins
            split_idx = np.unique(
                np.abs(counts.cumsum()[:-1] - ranks[:, None]).argmin(axis=1)
            )
        feature_thresholds[: len(split_idx)] = (
            values[split_idx] + values[split_idx + 1]
        ) / 2
    return thresholds


def _assign_bins(features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the bin index for each row and feature: the number of thresholds that the value exceeds."""
    bins = np.zeros(features.shape[::-1], np.uint8)
    for feature_bins, column, feature_thresholds in zip(
        bins, features.T.astype(float, order="C"), thresholds
    ):
        for threshold in feature_thresholds:
            feature_bins += column > threshold
    return np.ascontiguousarray(bins.T)


def _encode_chunks(block: Arrays, thresholds: np.ndarray) -> Arrays:
    """Encode a block as chunks of byte codes, with ``2 * bin + label`` for each row and feature."""
    order = np.argsort(block["key"])
    codes = (
        2 * _assign_bins(block["features"], thresholds)
        + block["debris_flow"].astype(np.uint8)[:, None]
    )[order]
    chunks = [
        codes[start : start + _CHUNK_ROWS].tobytes()
        for start in range(0, len(codes), _CHUNK_ROWS)
    ]
    return {"chunk": range(len(chunks)), "codes": chunks}


def _count(
    splits: np.ndarray,
    trees: np.ndarray,
    settings: ForestSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each tree's histogram of bootstrap rows by candidate feature, bin, label and node of the deepest level."""
    width = splits.shape[1] + 1
    num_features = len(settings.features)
    num_slots = 2 * settings.max_bins * width
    candidates = [_sample_candidate_features(tree, width, settings) for tree in trees]
    counts = np.zeros((len(trees), settings.features_per_split, num_slots), np.int32)
    code_thresholds = np.tile(
        np.arange(1, 2 * settings.max_bins, 2, dtype=np.uint8), (num_features, 1)
    )
    poisson_draws = (
        _make_rng(settings, 0)
        .poisson(size=_BOOTSTRAP_OFFSETS + _CHUNK_ROWS)
        .astype(np.int32)
    )
    sampled_idx = np.flatnonzero(poisson_draws)
    weights = poisson_draws[poisson_draws > 0]
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        codes = np.frombuffer(chunk["codes"], np.uint8).reshape(-1, num_features)
        offsets = _make_rng(settings, 1, chunk["block"], chunk["chunk"]).integers(
            _BOOTSTRAP_OFFSETS, size=settings.trees
        )[trees]
        if width == 1:
            # At the root all rows share the same candidate features, so their columns can be counted directly.
            columns = codes.T.astype(np.intp, order="C")
            for offset, tree_candidates, histograms in zip(offsets, candidates, counts):
                for (feature,), histogram in zip(tree_candidates, histograms):
                    np.add.at(
                        histogram,
                        columns[feature],
                        poisson_draws[offset : offset + len(codes)],
                    )
            continue
        # Route the chunk through all trees before counting, so only one step's arrays occupy the CPU cache at a time.
        above = _compute_split_bitmasks(codes, code_thresholds)
        nodes = [
            _nodes_reached(above, splits[tree, None], len(codes))[0] for tree in trees
        ]
        sample_slices = map(
            slice,
            sampled_idx.searchsorted(offsets),
            sampled_idx.searchsorted(offsets + len(codes)),
        )
        columns = np.ascontiguousarray(codes.T)
        for reached, offset, sample_slice, tree_candidates, histograms in zip(
            nodes, offsets, sample_slices, candidates, counts
        ):
            _add_drawn(
                histograms,
                columns,
                tree_candidates,
                reached,
                sampled_idx[sample_slice] - offset,
                weights[sample_slice],
            )
    for tree, histograms in zip(trees, counts):
        by_code = histograms.reshape(len(histograms), width, -1).swapaxes(1, 2)
        yield pa.record_batch(
            {"tree": pa.array([tree], pa.int32()), "counts": [by_code.tobytes()]}
        )


def _add_drawn(
    histograms: np.ndarray,
    columns: np.ndarray,
    candidates: np.ndarray,
    reached: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add the ``weights`` of one tree's bootstrap ``rows`` to its histograms, by candidate feature, node and code."""
    num_slots = histograms.shape[1]
    reached = reached.take(rows, mode="wrap")
    node_offsets = reached.astype(np.min_scalar_type(num_slots)) * (
        num_slots // candidates.shape[1]
    )
    node_ids = reached.astype(np.intp)
    indices = np.empty_like(rows)
    for column_offsets, histogram in zip(candidates * columns.shape[1], histograms):
        column_offsets.take(node_ids, out=indices, mode="wrap")
        indices += rows
        indices[:] = node_offsets + columns.take(indices, mode="wrap")
        np.add.at(histogram, indices, weights)


def _find_best_splits(
    splits: np.ndarray, settings: ForestSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each tree's histograms, then yield the best splits of its deepest nodes and the votes of their children."""
    width = splits.shape[1] + 1
    num_bins = settings.max_bins
    totals = {}
    for batch in batches:
        for tree, counts in zip(batch["tree"].to_pylist(), batch["counts"]):
            totals[tree] = totals.get(tree, 0.0) + np.frombuffer(
                counts.as_buffer(), np.int32
            )
    node_ids = np.arange(width)
    no_split = num_bins - 1
    for tree, counts in totals.items():
        cumulative_counts = counts.reshape(-1, num_bins, 2, width).cumsum(axis=1)
        best_candidate, split_bin, gain = find_best_splits_from_counts(
            cumulative_counts, settings.min_leaf_rows
        )
        is_split = gain > 1e-9
        if width > 1:
            is_split &= np.tile(splits[tree, -width // 2 :] != no_split, 2)
        feature = (
            _sample_candidate_features(tree, width, settings)[best_candidate, node_ids]
            * is_split
        )
        split_bin = np.where(is_split, split_bin, no_split)
        left_counts = cumulative_counts[best_candidate, split_bin, :, node_ids]
        child_counts = np.vstack(
            [left_counts, cumulative_counts[0, -1].T - left_counts]
        )
        votes = child_counts[:, 1] / np.maximum(child_counts.sum(axis=1), 1)
        result = {
            "splits": [(feature * num_bins + split_bin).astype(np.int32)],
            "votes": [np.rint(votes / _VOTE_PRECISION) * _VOTE_PRECISION],
            "gains": [
                np.bincount(
                    feature, np.where(is_split, gain, 0), len(settings.features)
                )
            ],
        }
        yield pa.record_batch({"tree": pa.array([tree], pa.int32()), **result})


def _sample_candidate_features(
    tree: int, width: int, settings: ForestSettings
) -> np.ndarray:
    """Sample the candidate features (first axis) for each node of a level."""
    sort_keys = _make_rng(settings, 2, tree, width).random(
        (len(settings.features), width)
    )
    return sort_keys.argsort(axis=0)[: settings.features_per_split]


def _make_rng(settings: ForestSettings, *stream_key: int) -> np.random.Generator:
    """Create an RNG seeded by ``stream_key``, so every task and pass can reproduce the draws without storing them."""
    return np.random.default_rng([settings.seed % 2**64, *stream_key])


def _compute_split_bitmasks(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a bitmask for each split, marking the rows that exceed its threshold."""
    columns = np.zeros((values.shape[1], -(-len(values) // 64) * 64), thresholds.dtype)
    columns[:, : len(values)] = values.T
    bitmasks = [
        np.packbits(column > feature_thresholds[:, None], axis=1)
        for column, feature_thresholds in zip(columns, thresholds)
    ]
    return np.concatenate(bitmasks).view(np.uint64)


def _nodes_reached(above: np.ndarray, splits: np.ndarray, rows: int) -> np.ndarray:
    """Return the node each row reaches in each tree after all ``splits``. Bitmasks route 64 rows at a time."""
    num_leaves = splits.shape[1] + 1
    node_masks = np.empty((num_leaves, len(splits), above.shape[1]), np.uint64)
    node_masks[0] = ~np.uint64(0)
    node_ids = np.zeros((len(splits), rows), np.min_scalar_type(num_leaves - 1))
    for width in (1 << level for level in range(num_leaves.bit_length() - 1)):
        left = node_masks[:width]
        right = node_masks[width : 2 * width]
        above.take(
            splits[:, width - 1 : 2 * width - 1].T, axis=0, out=right, mode="clip"
        )
        right &= left
        if 2 * width < num_leaves:
            left ^= right
        node_ids += np.unpackbits(
            np.bitwise_or.reduce(right).view(np.uint8), axis=1, count=rows
        ) * node_ids.dtype.type(width)
    return node_ids


def _stack_array_columns(rows: DataFrame, order: str) -> dict[str, np.ndarray]:
    """Collect a DataFrame of bounded size, sort it by ``order`` and stack each array column into a matrix."""
    table = rows.toArrow().sort_by(order).drop_columns(order)
    return {name: np.stack(table[name].to_numpy()) for name in table.column_names}
