from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from burnshed.model.settings import ForestSettings
from burnshed.model.transfer import (
    compute_learning_curve,
    evaluate_by_fold,
    with_group_folds,
)
from burnshed.operators.uncertainty import compute_roc_auc_intervals
from burnshed.plans import models
from tests.helpers import assert_frames_equal, make_df, to_pandas

PREDICTIONS_SCHEMA = "name string, fire_id bigint, prob double, debris_flow int"
TINY_FOREST = ForestSettings(trees=10, max_depth=3)


def compute_auc_and_stderr_brute_force(predictions):
    """Compute ROC AUC and its standard error, clustered by fire, from all positive-negative pairs."""
    positives, negatives = (
        predictions[predictions.debris_flow == label] for label in (1, 0)
    )
    concordance = (
        np.sign(np.subtract.outer(positives.prob.to_numpy(), negatives.prob.to_numpy()))
        + 1
    ) / 2
    pos_residuals, neg_residuals = (
        pd.Series(concordance.mean(axis) - concordance.mean())
        .groupby(samples.fire_id.fillna(-1).to_numpy())
        .sum()
        / len(samples)
        for axis, samples in ((1, positives), (0, negatives))
    )
    products = (
        pos_residuals * pos_residuals,
        neg_residuals * neg_residuals,
        2 * pos_residuals.mul(neg_residuals, fill_value=0),
    )
    return concordance.mean(), np.sqrt(
        sum(terms.sum() * len(terms) / (len(terms) - 1) for terms in products)
    )


def test_auc_intervals_match_brute_force(spark, cluster_sized):
    rng = np.random.default_rng(0)
    probs = rng.random(300).round(1)
    samples = list(zip(probs.tolist(), (rng.random(300) < probs).astype(int).tolist()))
    fire_ids = [7] * 100 + [None] * 5 + rng.integers(0, 60, 195).tolist()
    rows = [
        *(("fires", fire_id, *sample) for fire_id, sample in zip(fire_ids, samples)),
        *(("alone", i, *sample) for i, sample in enumerate(samples)),
        *(("copied", i, *sample) for i, sample in enumerate(samples) for _ in range(3)),
        *(
            ("few", i, *sample)
            for i, sample in enumerate([(0.1, 0), (0.6, 0), (0.5, 1), (0.9, 1)])
        ),
    ]
    degenerate_rows = [
        ("one label", 1, 0.2, 1),
        ("one label", 2, 0.4, 1),
        ("one fire", 1, 0.2, 0),
        ("one fire", 1, 0.4, 1),
    ]
    result = to_pandas(
        compute_roc_auc_intervals(
            make_df(spark, rows + degenerate_rows, PREDICTIONS_SCHEMA),
            ["name"],
            "fire_id",
        )
    ).set_index("name")
    for name, predictions in pd.DataFrame(
        rows, columns=["name", "fire_id", "prob", "debris_flow"]
    ).groupby("name"):
        auc, stderr = compute_auc_and_stderr_brute_force(predictions)
        low, high = np.clip([auc - 1.959964 * stderr, auc + 1.959964 * stderr], 0, 1)
        assert result.loc[name].tolist() == pytest.approx(
            [predictions.fire_id.nunique(dropna=False), auc, stderr, low, high]
        )
    assert (
        result.auc_error["copied"] == pytest.approx(result.auc_error["alone"])
        and result.auc_high["few"] == 1
    )
    assert (
        result.loc[["one label", "one fire"], ["auc_error", "auc_low", "auc_high"]]
        .isna()
        .all(axis=None)
    )
    assert np.isnan(result.auc_roc["one label"]) and result.auc_roc["one fire"] == 1


def test_folds_are_grouped_by_fire_balanced_and_order_independent(spark):
    fire_ids = [None] * 9 + [
        fire_id for fire_id in range(200) for _ in range(1 + fire_id % 9)
    ]
    rows = [(str(i), fire_id, -1) for i, fire_id in enumerate(fire_ids)]
    basins = make_df(spark, rows, "huc_id string, fire_id bigint, cv_fold int")
    assignments = to_pandas(with_group_folds(basins, folds=4))
    assert (
        len(assignments) == len(fire_ids)
        and (assignments.groupby("fire_id", dropna=False).cv_fold.nunique() == 1).all()
    )
    assert np.bincount(assignments.cv_fold).tolist() == pytest.approx(
        [len(fire_ids) / 4] * 4, abs=9
    )
    assert_frames_equal(
        with_group_folds(
            basins.repartition(3).sortWithinPartitions(F.rand(1)), folds=4
        ),
        assignments,
        ["huc_id"],
    )


def test_held_out_fire_labels_do_not_leak_into_training(spark):
    rows = [
        (f"{fire_id}-{i}", fire_id, 1.0, fire_id)
        for fire_id in (0, 1)
        for i in range(4)
    ]
    basins = make_df(
        spark, rows, "huc_id string, fire_id bigint, signal double, debris_flow int"
    )
    metrics = to_pandas(
        evaluate_by_fold(basins, replace(TINY_FOREST, features=("signal",)), folds=2)
    ).set_index("cv_fold")
    assert metrics.brier_score.to_dict() == {"0": 1, "1": 1, "all": 1}
    assert metrics.loc[
        "all", ["n_samples", "n_positive", "n_groups", "auc_roc"]
    ].tolist() == [8, 4, 2, 0]


def test_invalid_arguments_are_rejected():
    with pytest.raises(ValueError, match="two folds"):
        with_group_folds(None, folds=1)
    with pytest.raises(ValueError, match="a bound"):
        compute_learning_curve(None, [])
    with pytest.raises(ValueError, match="confidence"):
        compute_roc_auc_intervals(None, ["name"], "fire_id", 95)


def test_unseen_fire_metrics_match_last_learning_curve_point(spark, data_dir, world):
    matrix = world.sql("training_matrix")
    fires = world.query("SELECT DISTINCT fire_id FROM past_basins")
    metrics = to_pandas(
        models.unseen_fire_skill(spark, data_dir, TINY_FOREST, folds=2)
    ).set_index("cv_fold")
    count_cols = ["n_samples", "n_positive", "n_groups"]
    assert metrics.loc["all", count_cols].tolist() == [
        len(matrix),
        matrix.debris_flow.sum(),
        len(fires),
    ]
    assert (
        metrics.drop("all")[count_cols].sum().tolist()
        == metrics.loc["all", count_cols].tolist()
    )
    assert (
        0.5 < metrics.auc_low["all"] < metrics.auc_roc["all"] < metrics.auc_high["all"]
    )

    curve = to_pandas(
        models.model_learning_curve(
            spark, data_dir, TINY_FOREST, folds=2, shares=(0.05, 1)
        )
    )
    subset_metrics, full_metrics = (
        row for _, row in curve.set_index("training_rows").sort_index().iterrows()
    )
    assert full_metrics.tolist() == metrics.loc[
        "all"
    ].tolist() and full_metrics.name == len(matrix)
    assert (
        subset_metrics[count_cols].tolist() == full_metrics[count_cols].tolist()
        and subset_metrics.auc_roc < full_metrics.auc_roc
    )
