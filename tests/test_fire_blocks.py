import numpy as np
import pandas as pd
import pytest

from burnshed.model.fire_blocks import build_block_cv_plan, evaluate_by_fire
from burnshed.model.settings import ForestSettings
from burnshed.plans import models
from tests.helpers import assert_frames_equal, make_df, to_pandas

BASINS_SCHEMA = "huc_id string, fire_id bigint, signal double, debris_flow int"
TINY_FOREST = ForestSettings(
    trees=10, max_depth=3, features=("signal",), fire_sample_rows=100
)


def make_fire_rows(fire_id, size, label_fn):
    """Generate basin rows with a random signal. ``label_fn`` receives the signal and an independent noise value."""
    samples = np.random.default_rng(fire_id).random((size, 2)).tolist()
    return [
        (f"{fire_id:02d}{i:04d}", fire_id, pair[0], int(label_fn(*pair)))
        for i, pair in enumerate(samples)
    ]


def by_signal(signal, chance):
    return signal + chance / 5 > 0.7


def test_blocks_are_balanced_contiguous_id_ranges(spark, cluster_sized):
    sizes = {1: 203, 2: 3, 3: 1, 4: 8}
    rows = [
        row
        for fire_id, size in sizes.items()
        for row in make_fire_rows(fire_id, size, by_signal)
    ]
    plan = to_pandas(build_block_cv_plan(make_df(spark, rows[::-1], BASINS_SCHEMA), 4))
    for fire_id, fire_plan in plan.groupby("fire_id"):
        test_rows = fire_plan[fire_plan.is_test].sort_values("huc_id")
        num_blocks = min(sizes[fire_id], 4)
        assert (
            len(fire_plan) == num_blocks * sizes[fire_id]
            and test_rows.huc_id.nunique() == len(test_rows) == sizes[fire_id]
        )
        assert test_rows.cv_fold.is_monotonic_increasing and set(
            test_rows.cv_fold
        ) == set(range(num_blocks))
        assert np.ptp(test_rows.cv_fold.value_counts()) <= 1
    with pytest.raises(ValueError, match="two blocks"):
        build_block_cv_plan(make_df(spark, rows, BASINS_SCHEMA), 1)


def test_only_fire_with_predictive_signal_beats_base_rate(spark):
    rows = [
        *make_fire_rows(1, 300, by_signal),
        *make_fire_rows(2, 300, lambda signal, chance: chance > 0.6),
        *make_fire_rows(3, 20, lambda signal, chance: False),
        *make_fire_rows(4, 1, lambda signal, chance: True),
        *(("050000", 5, None, 0), ("050001", 5, float("nan"), 1)),
    ]
    metrics = (
        to_pandas(evaluate_by_fire(make_df(spark, rows, BASINS_SCHEMA), TINY_FOREST))
        .set_index("fire_id")
        .sort_index()
    )
    assert list(metrics.n_folds) == [5, 5, 5, 1, 2] and list(metrics.n_modelled) == [
        5,
        5,
        0,
        0,
        0,
    ]
    assert (
        metrics.brier_skill[1] > 0.6
        and metrics.auc_roc[1] > 0.95
        and metrics.brier_skill[2] < 0.05
    )
    assert (
        pd.isna(metrics.brier_skill[3])
        and metrics.brier_skill[4] == metrics.brier_skill[5] == 0
    )
    assert list(metrics.brier_score.loc[3:]) == [0, 0.25, 1]


def test_per_fire_spatial_cv_matches_fold_plan(spark, data_dir, world):
    expected = (
        world.sql("per_fire_fold_plan")
        .groupby("fire_id", as_index=False)
        .agg(
            n_samples=("n_test", "sum"),
            n_positive=("n_test_positive", "sum"),
            n_folds=("cv_fold", "count"),
            n_modelled=("is_modelled", "sum"),
        )
    )
    actual = to_pandas(
        models.per_fire_spatial_cv(
            spark, data_dir, ForestSettings(trees=10, max_depth=3)
        )
    )
    assert_frames_equal(actual[expected.columns], expected, ["fire_id"])
    assert actual.brier_score.between(0, 1).all()
