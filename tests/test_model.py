import logging
import os
import threading
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from burnshed.model.examples import Examples
from burnshed.model.features import to_examples, compute_fingerprints
from burnshed.model.forest import CalibratedForest, compute_gini_importances
from burnshed.model.settings import FEATURES, ForestSettings
from burnshed.model.trees import bin_features, fit_trees
from burnshed.model.validation import (
    build_fold_plan,
    get_max_concurrent_folds,
    predict_out_of_fold,
    permutation_importance,
    compute_pooled_metrics,
)
from burnshed.plans import models
from burnshed.workspace import checkpoint, run_with_concurrency_limit
from tests.helpers import assert_frames_equal, make_df, compute_roc_auc, to_pandas

SMALL_FOREST = ForestSettings(
    trees=30, max_depth=4, features=("signal", "weak", "noise", "constant")
)
BASINS_SCHEMA = "huc_id string, fire_id bigint, signal double, weak double, noise double, constant double, debris_flow int"


def make_basin_rows(count, seed, fire_id=1, region="01"):
    """Generate basin rows whose label depends strongly on ``signal``, weakly on ``weak`` and on no other feature."""
    rng = np.random.default_rng(seed)
    signal, weak, noise, label_noise = rng.normal(size=(4, count))
    noise[::17] = np.nan
    labels = 2 * signal + weak / 2 + label_noise > 1
    return [
        (
            f"{region}{fire_id:04d}{i:06d}",
            fire_id,
            signal[i],
            weak[i],
            noise[i],
            1.0,
            int(labels[i]),
        )
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def training(spark):
    return make_df(spark, make_basin_rows(400, 1), BASINS_SCHEMA)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_df(spark, make_basin_rows(400, 2), BASINS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return CalibratedForest(SMALL_FOREST).fit(training)


def assert_model_quality(scored, min_auc=0.85):
    scored = to_pandas(scored)
    assert scored.debris_flow_prob.between(0, 1).all()
    assert compute_roc_auc(scored.debris_flow, scored.debris_flow_prob) >= min_auc
    assert scored.debris_flow_prob.mean() == pytest.approx(
        scored.debris_flow.mean(), abs=0.05
    )


def test_tree_chooses_best_split_at_every_node():
    rng = np.random.default_rng(0)
    values = rng.random((30, 1)).astype(np.float32)
    labels = rng.integers(0, 2, 30)
    bootstrap_weights = rng.poisson(size=(20, 30))
    settings = ForestSettings(max_depth=3, min_leaf_rows=3, features=("x",))
    trees = fit_trees(
        *bin_features(values, 32), labels, bootstrap_weights, settings, rng
    )

    def gini_impurity(weights):
        return 2 * (weights @ labels) * (weights @ (1 - labels)) / weights.sum()

    def check_node(node, weights, depth):
        assert trees.vote[node] == pytest.approx(
            weights @ labels / weights.sum(), abs=1e-6
        )
        splits = [
            (
                weights * (values[:, 0] <= threshold),
                weights * (values[:, 0] > threshold),
            )
            for threshold in (trees.threshold[node], *values[:, 0])
        ]
        candidate_impurities = [
            gini_impurity(left) + gini_impurity(right)
            for left, right in splits[1:]
            if min(left.sum(), right.sum()) >= 3 and depth < 3
        ]
        if trees.low[node] == node:
            assert (
                min(candidate_impurities, default=np.inf)
                > gini_impurity(weights) - 1e-9
            )
        else:
            assert sum(map(gini_impurity, splits[0])) == pytest.approx(
                min(candidate_impurities)
            )
            check_node(trees.low[node], splits[0][0], depth + 1)
            check_node(trees.high[node], splits[0][1], depth + 1)

    for root, weights in zip(trees.roots, bootstrap_weights):
        check_node(root, weights, 0)


def test_folds_are_stratified_by_label(training, cluster_sized):
    counts = (
        to_pandas(Examples.prepare(training, SMALL_FOREST).with_folds())
        .value_counts(["debris_flow", "fold"])
        .unstack()
    )
    assert list(counts.columns) == [0, 1, 2]
    assert (np.ptp(counts.to_numpy(), axis=1) <= 1).all() and np.ptp(
        counts.sum().to_numpy()
    ) <= 1


def test_excluding_group_assigns_same_folds_as_filtering_input(training):
    grouped_df = training.withColumn(
        "basin_group", F.expr("if(noise > 0.5, 'ä', right(huc_id, 1))")
    )
    examples = Examples.prepare(grouped_df, SMALL_FOREST, grouped=True)
    remaining = examples.without(
        next(group for group in examples.groups() if group.name == "4")
    )
    expected = Examples.prepare(
        grouped_df.where("basin_group != '4'"), SMALL_FOREST, grouped=True
    )
    assert (
        remaining.counts == expected.counts
        and remaining.with_folds().collect() == expected.with_folds().collect()
    )


def test_training_row_limit_preserves_label_ratio_and_scores_all_rows(training, unseen):
    examples = Examples.prepare(training, SMALL_FOREST)
    sampled = to_pandas(examples.at_most(150).with_folds())
    assert len(sampled) == sampled.huc_id.nunique() == 150
    assert sampled.debris_flow.sum() == round(150 * examples.counts.positives / 400)
    assert (
        np.ptp(
            sampled.value_counts(["debris_flow", "fold"]).unstack().to_numpy(), axis=1
        )
        <= 1
    ).all()
    assert examples.at_most(400) is examples
    scored = to_pandas(
        CalibratedForest(replace(SMALL_FOREST, training_rows=150))
        .fit_examples(examples)
        .score(unseen)
    )
    assert (
        len(scored) == 400
        and compute_roc_auc(scored.debris_flow, scored.debris_flow_prob) >= 0.85
    )


def test_fit_and_score_matches_fitted_model_scores(model, training):
    scored_df = CalibratedForest(SMALL_FOREST).fit_and_score(
        Examples.prepare(training, SMALL_FOREST)
    )
    columns = ["huc_id", "debris_flow", "debris_flow_prob"]
    assert_frames_equal(
        scored_df.select(columns), model.score(training).select(columns), ["huc_id"], 0
    )


def test_tree_batches_merge_into_one_forest_of_distinct_trees(
    spark, training, unseen, tmp_path, monkeypatch
):
    monkeypatch.setattr("burnshed.model.forest._GROVE_TREES", 11)
    fitted = CalibratedForest(replace(SMALL_FOREST, trees=31)).fit(
        training, with_importances=False
    )
    fitted.save(spark, str(tmp_path))
    nodes_df = spark.read.parquet(f"{tmp_path}/forests/0/data")
    assert (
        nodes_df.groupBy("treeID")
        .agg(F.sum("nodeData.prediction"))
        .drop("treeID")
        .distinct()
        .count()
        == 31
    )
    assert_frames_equal(
        CalibratedForest.load(spark, str(tmp_path)).score(unseen),
        fitted.score(unseen),
        ["huc_id"],
        0,
    )


def test_model_generalizes_and_ranks_signal_feature_first(model, unseen):
    assert_model_quality(model.score(unseen))
    assert list(model.importances)[0] == "signal" and model.importances["constant"] == 0
    assert sum(model.importances.values()) == pytest.approx(1)


def test_gini_importances_match_spark_ml(spark):
    rows = [
        (*row[:-1], int(row[2] > 0 and row[3] > -0.3))
        for row in make_basin_rows(400, 9)
    ]
    basins_df = make_df(spark, rows, BASINS_SCHEMA)
    settings = replace(SMALL_FOREST, trees=1, max_depth=12, min_leaf_rows=1)
    examples_df = (
        to_examples(basins_df, settings.features)
        .repartition(2, "huc_id")
        .sortWithinPartitions("features")
    )
    classifier = RandomForestClassifier(
        labelCol="debris_flow",
        impurity="gini",
        numTrees=1,
        maxDepth=12,
        featureSubsetStrategy="2",
        seed=settings.seed,
    )
    expected = classifier.fit(
        examples_df.withColumn("features", array_to_vector("features"))
    ).featureImportances
    assert compute_gini_importances(basins_df, settings) == pytest.approx(
        dict(zip(settings.features, expected.toArray())), abs=0.01
    )


def test_scoring_uses_no_python_udfs(model, unseen, capsys):
    model.score(unseen).explain()
    assert "Python" not in capsys.readouterr().out


def test_fit_is_independent_of_row_order_and_partitioning(
    model, training, unseen, cluster_sized
):
    refitted = CalibratedForest(SMALL_FOREST).fit(
        training.repartition(5).sortWithinPartitions("weak")
    )
    assert_frames_equal(refitted.score(unseen), model.score(unseen), ["huc_id"], 0)
    assert refitted.importances == model.importances


@pytest.mark.parametrize("calibration", ["sigmoid", "isotonic"])
def test_model_save_load_round_trip(spark, training, unseen, tmp_path, calibration):
    fitted = CalibratedForest(replace(SMALL_FOREST, calibration=calibration)).fit(
        training
    )
    fitted.save(spark, str(tmp_path))
    loaded = CalibratedForest.load(spark, str(tmp_path))
    assert (loaded.settings, loaded.importances) == (
        fitted.settings,
        fitted.importances,
    )
    assert_frames_equal(loaded.score(unseen), fitted.score(unseen), ["huc_id"], 0)


def test_missing_features_default_to_zero_with_warning(model, unseen, caplog):
    with caplog.at_level(logging.WARNING):
        partial_df = model.score(unseen.select("noise", "signal", "huc_id"))
    assert "['weak', 'constant']" in caplog.text
    zeroed_df = model.score(
        unseen.withColumns({"weak": F.lit(0.0), "constant": F.lit(float("inf"))})
    )
    assert_frames_equal(
        partial_df.select("huc_id", "debris_flow_prob"),
        zeroed_df.select("huc_id", "debris_flow_prob"),
        ["huc_id"],
        0,
    )


def test_invalid_usage_raises(spark, training, tmp_path):
    unfitted = CalibratedForest(SMALL_FOREST)
    with pytest.raises(RuntimeError, match="not fitted"):
        unfitted.score(training)
    with pytest.raises(RuntimeError, match="not fitted"):
        unfitted.save(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="not fitted"):
        models.write_validation_report(unfitted, training, training, str(tmp_path))
    with pytest.raises(ValueError, match="3 basins of each label"):
        unfitted.fit(
            training.withColumn(
                "debris_flow", F.expr("int(right(huc_id, 6) < '000002')")
            )
        )
    with pytest.raises(ValueError, match="Calibration"):
        ForestSettings(calibration="linear")


def test_out_of_fold_predictions_have_no_label_leakage(spark, monkeypatch):
    checkpointed = []
    monkeypatch.setattr(
        "burnshed.model.examples.checkpoint",
        lambda df: checkpointed.append(df) or checkpoint(df),
    )
    basins_df = make_df(
        spark,
        make_basin_rows(150, 6)
        + make_basin_rows(150, 7, region="02")
        + make_basin_rows(150, 8, region="03"),
        BASINS_SCHEMA,
    )
    flipped_df = basins_df.withColumn(
        "debris_flow", F.expr("if(huc_id LIKE '02%', 1 - debris_flow, debris_flow)")
    )
    before, after = (
        to_pandas(predict_out_of_fold(df, SMALL_FOREST))
        for df in (basins_df, flipped_df)
    )
    assert_model_quality(before)
    assert len(checkpointed) == 2, "each validation prepares its examples once"
    assert_frames_equal(
        *(
            pdf.query("fold_group == '02'").drop(columns="debris_flow")
            for pdf in (before, after)
        ),
        ["huc_id"],
        0,
    )


def test_fold_concurrency_scales_with_cores_up_to_memory_limit():
    def max_folds(cores, memory_gib, examples=20_000):
        return get_max_concurrent_folds(
            examples, ForestSettings(), cores, memory_gib << 30
        )

    assert (
        2
        == max_folds(8, 8)
        < max_folds(80, 64)
        < max_folds(800, 64)
        < max_folds(8_000, 512)
    )
    assert 1 == max_folds(8_000, 1) < max_folds(8_000, 16) < max_folds(8_000, 64)
    assert max_folds(800, 64, examples=10**9) == 2


def test_jobs_run_up_to_concurrency_limit_and_stop_on_failure(spark):
    barrier = threading.Barrier(5, timeout=60)
    started = []

    def failing_job():
        started.append(None)
        raise ArithmeticError

    run_with_concurrency_limit(spark, [barrier.wait] * 10, lambda: 5)
    with pytest.raises(ArithmeticError):
        run_with_concurrency_limit(spark, iter(lambda: failing_job, None), lambda: 3)
    assert len(started) == 3


def test_archive_cross_validation_meets_auc_and_calibration_thresholds(spark, data_dir):
    held_out_df = models.spatial_cv_predictions(
        spark, os.path.join(os.path.dirname(data_dir), "sf0.01")
    )
    predictions = to_pandas(held_out_df)
    metrics = compute_pooled_metrics(
        held_out_df.withColumnRenamed("fold_region", "fold_group")
    ).first()
    assert (
        len(predictions) >= 1_000
        and metrics.n_folds == 5
        and predictions.debris_flow_prob.between(0, 1).all()
    )
    assert metrics.auc_roc >= 0.75 and metrics.ece <= 0.08
    assert metrics.brier_score < min(0.2, predictions.debris_flow.var(ddof=0))


def test_folds_without_enough_labels_predict_the_mean(spark):
    basins_df = make_df(
        spark,
        [
            (*row[:-1], int(index == 0))
            for index, row in enumerate(
                make_basin_rows(4, 9) + make_basin_rows(1, 9, region="02")
            )
        ],
        BASINS_SCHEMA,
    )
    by_region_df = predict_out_of_fold(basins_df, SMALL_FOREST).select(
        "fold_group", "debris_flow_prob"
    )
    assert set(by_region_df.collect()) == {("01", 0), ("02", 0.25)}
    all_held_out_df = predict_out_of_fold(basins_df, SMALL_FOREST, F.col("fire_id"))
    assert {row.debris_flow_prob for row in all_held_out_df.collect()} == {0.5}


def test_fold_plan_supports_many_groups(spark):
    fold_plan_df = build_fold_plan(spark.range(1_100), F.col("id"))
    assert fold_plan_df.agg(F.count("*"), F.count_if("is_test")).first() == (
        1_100**2,
        1_100,
    )


def test_signal_feature_has_highest_permutation_importance(model, unseen):
    result = to_pandas(permutation_importance(model, unseen)).set_index("feature")
    scored = to_pandas(model.score(unseen))
    assert result.baseline_auc.to_numpy() == pytest.approx(
        compute_roc_auc(scored.debris_flow, scored.debris_flow_prob)
    )
    assert result.importance["signal"] > 0.25 and abs(result.importance["noise"]) < 0.02
    assert result.importance["constant"] == 0


def test_fingerprint_depends_only_on_content(spark):
    def hashes_by_scope(*rows):
        matrix_df = make_df(
            spark, rows, "huc_id string, a double, b double, debris_flow int"
        )
        return dict(
            compute_fingerprints(matrix_df, ["a", "b"])
            .select("data_scope", "data_hash")
            .collect()
        )

    first_row = ("011", 1.0, 2.0, 1)
    second_row = ("012", 1.0, 2.0, 0)
    other_region_row = ("021", 0.0, 0.0, 0)
    original = hashes_by_scope(first_row, second_row, other_region_row)
    assert original == hashes_by_scope(other_region_row, second_row, first_row) and all(
        len(value) == 8 for value in original.values()
    )
    for changed in (
        hashes_by_scope(first_row, other_region_row),
        hashes_by_scope(("011", 2.0, 1.0, 1), second_row, other_region_row),
        hashes_by_scope((*first_row[:3], 0), (*second_row[:3], 1), other_region_row),
    ):
        assert [changed[scope] == original[scope] for scope in ("all", "01", "02")] == [
            False,
            False,
            True,
        ]


@pytest.mark.parametrize(
    "job", [models.model_train_sigmoid, models.model_train_isotonic]
)
def test_training_on_archive(spark, data_dir, world, job):
    result = to_pandas(job(spark, data_dir))
    assert_frames_equal(
        result[["huc_id", "debris_flow"]],
        world.sql("training_matrix")[["huc_id", "debris_flow"]],
        ["huc_id"],
    )
    assert_model_quality(result, 0.8)


def test_trains_one_model_per_fire_with_enough_labels(spark, data_dir, world):
    result = to_pandas(models.per_fire_models(spark, data_dir))
    has_enough_labels = result.groupby("fire_id").debris_flow.transform(
        lambda labels: min(labels.sum(), (1 - labels).sum()) >= 3
    )
    assert len(result) == len(world.sql("training_matrix"))
    assert result.is_trained.equals(
        has_enough_labels
    ) and result.debris_flow_prob.notna().equals(has_enough_labels)
    assert_model_quality(result.dropna(), 0.8)


def test_feature_ranking(spark, data_dir):
    result = to_pandas(models.feature_importance(spark, data_dir)).sort_values(
        "importance_rank"
    )
    assert set(result.feature) == set(FEATURES) and list(
        result.importance_rank
    ) == list(range(1, 12))
    assert (
        result.importance.is_monotonic_decreasing
        and result.importance.sum() == pytest.approx(1)
    )


def test_validation_report(spark, data_dir, tmp_path):
    settings = ForestSettings(trees=30)
    report = models.model_validation_report(
        spark, data_dir, str(tmp_path), settings
    ).first()
    held_out, in_sample = (
        to_pandas(job(spark, data_dir, settings))
        for job in (models.spatial_cv_predictions, models.model_train_sigmoid)
    )
    fingerprint = (
        models.data_fingerprint(spark, data_dir).where("data_scope = 'all'").first()
    )
    assert (report.n_samples, report.n_positive, report.data_hash) == fingerprint[1:]
    assert (report.n_folds, report.feature_columns) == (
        held_out.fold_region.nunique(),
        list(FEATURES),
    )
    assert report.auc_roc == round(
        compute_roc_auc(held_out.debris_flow, held_out.debris_flow_prob), 4
    )
    assert report.brier_score == round(
        ((held_out.debris_flow - held_out.debris_flow_prob) ** 2).mean(), 4
    )
    confusion_counts = (
        pd.crosstab(in_sample.debris_flow_pred, in_sample.debris_flow)
        .to_numpy()
        .ravel()
        .tolist()
    )
    assert [
        report.true_negative,
        report.false_negative,
        report.false_positive,
        report.true_positive,
    ] == confusion_counts
    for curve in ("roc_curve", "pr_curve"):
        assert (
            len(pd.read_parquet(f"{tmp_path}/{curve}"))
            == in_sample.debris_flow_prob.nunique() + 1
        )
    assert (
        pd.read_parquet(f"{tmp_path}/calibration_curve").case_count.sum()
        == report.n_samples
    )
