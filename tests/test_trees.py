import tracemalloc

import numpy as np
import pytest

from burnshed.model.trees import find_best_splits_from_counts


def test_finds_best_splits_with_bounded_peak_memory():
    cum_counts = (
        np.random.default_rng(0)
        .poisson(0.3, (3, 32, 2, 2000))
        .astype(float)
        .cumsum(axis=1)
    )
    cum_counts = np.stack(
        [
            cum_counts[0],
            np.minimum(cum_counts[1], cum_counts[0, -1]),
            np.minimum(cum_counts[2], cum_counts[0, -1]),
        ]
    )
    tracemalloc.start()
    try:
        best_feature, best_bin, best_gain = find_best_splits_from_counts(cum_counts, 2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * cum_counts.nbytes

    def impurity(counts):
        return counts.prod() / counts.sum()

    def impurity_decrease(left, parent):
        is_valid_split = min(left.sum(), (parent - left).sum()) >= 2
        return (
            impurity(parent) - impurity(left) - impurity(parent - left)
            if is_valid_split
            else 0
        )

    for node in range(20):
        gains = np.array(
            [
                [
                    impurity_decrease(left, cum_counts[0, -1, :, node])
                    for left in feature[:-1, :, node]
                ]
                for feature in cum_counts
            ]
        )
        assert (
            best_gain[node]
            == pytest.approx(gains.max())
            == gains[best_feature[node], best_bin[node]]
        )
