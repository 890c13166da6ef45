from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from burnshed.model import binned
from burnshed.model.binned import BinnedForest, _count, fit_binned_forest
from burnshed.model.examples import Examples
from burnshed.model.forest import CalibratedForest, compute_gini_importances
from burnshed.model.validation import predict_out_of_fold
from tests.helpers import assert_frames_equal, make_df, to_pandas
from tests.test_model import (
    BASINS_SCHEMA,
    SMALL_FOREST,
    assert_model_quality,
    make_basin_rows,
)


@pytest.fixture(scope="module")
def training(spark):
    return make_df(
        spark,
        make_basin_rows(600, 1) + make_basin_rows(600, 2, region="02"),
        BASINS_SCHEMA,
    )


@pytest.fixture
def large(monkeypatch):
    """Force the binned forest implementation regardless of table size."""
    monkeypatch.setattr("burnshed.model.forest._MLLIB_EXAMPLES", 0)


def test_trains_on_large_table_without_mllib(spark, monkeypatch):
    monkeypatch.setattr("burnshed.model.forest.ForestLearner", None)
    basins = spark.range(70_000).selectExpr(
        "string(id) AS huc_id",
        "id % 10 AS signal",
        "id % 7 AS noise",
        "int(id % 10 > 6) AS debris_flow",
    )
    importances = compute_gini_importances(
        basins, replace(SMALL_FOREST, features=("signal", "noise"))
    )
    assert importances["signal"] > 0.8 and sum(importances.values()) == pytest.approx(1)


def test_mean_votes_match_naive_tree_traversal():
    rng = np.random.default_rng(0)
    thresholds = np.sort(rng.random((3, 8)))
    splits = rng.integers(0, 24, (5, 511))
    votes = rng.random((5, 512))
    rows = rng.random((33_000, 3)).astype(np.float32)
    expected = np.zeros(33_000)
    for tree_splits, tree_votes in zip(splits, votes):
        node = np.zeros(len(rows), int)
        for width in 2 ** np.arange(9):
            feature, split_bin = np.divmod(tree_splits[width - 1 + node], 8)
            node += width * (
                rows[np.arange(len(rows)), feature] > thresholds[feature, split_bin]
            )
        expected += tree_votes[node] / len(splits)
    assert BinnedForest(thresholds, splits, votes, None).mean_votes(
        rows
    ) == pytest.approx(expected)


def test_fit_uses_all_blocks_and_respects_min_leaf_rows(spark, monkeypatch):
    monkeypatch.setattr("burnshed.model.binned._BLOCK_ROWS", 50)
    basins = spark.range(200).selectExpr(
        "string(id) AS huc_id", "int(id < 20) AS x", "int(id < 20) AS debris_flow"
    )
    settings = replace(
        SMALL_FOREST, features=("x",), trees=200, max_depth=2, min_leaf_rows=20
    )
    forest = fit_binned_forest(
        Examples.prepare(basins, settings).rows, 200, settings, [100, 100]
    )
    # The Poisson bootstrap weights of 20 rows sum to at least 20 with probability 0.53.
    is_split = forest.gains[:, 0] > 0
    assert (
        is_split.mean() == pytest.approx(0.53, abs=0.1)
        and (forest.votes[is_split, :2] == [0, 1]).all()
    )


def test_root_histograms_skip_tree_traversal(monkeypatch):
    settings = replace(SMALL_FOREST, features=("a", "b", "c", "d"), trees=3)
    trees = np.arange(3)
    codes = (
        np.random.default_rng(0)
        .integers(2 * settings.max_bins, size=(900, 1), dtype=np.uint8)
        .repeat(4, axis=1)
    )
    chunks = [pa.record_batch({"block": [0], "chunk": [0], "codes": [codes.tobytes()]})]

    def histograms(splits):
        buffers = (
            batch["counts"][0].as_py()
            for batch in _count(splits, trees, settings, chunks)
        )
        return np.frombuffer(b"".join(buffers), np.int32).reshape(
            -1, splits.shape[1] + 1
        )

    children = histograms(np.full((3, 1), 10))
    monkeypatch.setattr("burnshed.model.binned._nodes_reached", None)
    assert (
        children.any(axis=0).all()
        and (histograms(np.zeros((3, 0), int))[:, 0] == children.sum(axis=1)).all()
    )


def test_binned_forest_matches_mllib(training, monkeypatch):
    settings = replace(SMALL_FOREST, trees=200)
    mllib_model = CalibratedForest(settings).fit(training)
    monkeypatch.setattr("burnshed.model.forest._MLLIB_EXAMPLES", 0)
    binned_model = CalibratedForest(settings).fit(training)
    scores = to_pandas(
        mllib_model.with_probability(binned_model.score(training), "by_mllib")
    )
    assert (scores.debris_flow_prob - scores.by_mllib).abs().mean() < 0.02
    assert (
        binned_model.importances == pytest.approx(mllib_model.importances, abs=0.03)
        and binned_model.importances["constant"] == 0
    )


def test_loaded_model_streaming_scores_match_refit_on_repartitioned_data(
    spark, training, tmp_path, large
):
    fitted = CalibratedForest(SMALL_FOREST).fit(training)
    fitted.save(spark, f"{tmp_path}/model")
    loaded = CalibratedForest.load(spark, f"{tmp_path}/model")
    training.write.parquet(f"{tmp_path}/basins")
    scores = loaded.score(
        spark.readStream.schema(BASINS_SCHEMA).parquet(f"{tmp_path}/basins")
    )
    writer = scores.writeStream.option(
        "checkpointLocation", f"{tmp_path}/state"
    ).trigger(availableNow=True)
    writer.start(f"{tmp_path}/scores").awaitTermination()
    expected = CalibratedForest(SMALL_FOREST).fit_and_score(
        Examples.prepare(training.repartition(5), SMALL_FOREST)
    )
    columns = ["huc_id", "debris_flow_prob"]
    assert_frames_equal(
        spark.read.parquet(f"{tmp_path}/scores").select(columns),
        expected.select(columns),
        ["huc_id"],
        0,
    )
    assert loaded.importances == fitted.importances


def test_out_of_fold_predictions_have_no_label_leakage(training, large):
    flipped = training.withColumn(
        "debris_flow", F.expr("if(huc_id LIKE '02%', 1 - debris_flow, debris_flow)")
    )
    before, after = (
        to_pandas(predict_out_of_fold(df, SMALL_FOREST)) for df in (training, flipped)
    )
    assert_model_quality(before)
    assert_frames_equal(
        *(
            pdf.query("fold_group == '02'").drop(columns="debris_flow")
            for pdf in (before, after)
        ),
        ["huc_id"],
        0,
    )


def test_histograms_match_naive_traversal_of_bootstrap_sample(monkeypatch):
    settings = replace(SMALL_FOREST, features=("a", "b", "c", "d"), trees=3)
    trees = np.arange(3)
    rng = np.random.default_rng(0)
    bins = settings.max_bins
    calls = []
    codes = (
        2 * rng.integers(bins, size=(900, 4)) + rng.integers(2, size=(900, 1))
    ).astype(np.uint8)
    splits = rng.integers(4 * bins, size=(3, 7))
    for name in ("_nodes_reached", "_add_drawn"):
        func = getattr(binned, name)
        monkeypatch.setattr(
            binned,
            name,
            lambda *args, func=func: calls.append(func.__name__) or func(*args),
        )
    chunks = [pa.record_batch({"block": [0], "chunk": [0], "codes": [codes.tobytes()]})]
    actual = [
        batch["counts"][0].as_py() for batch in _count(splits, trees, settings, chunks)
    ]
    assert calls == ["_nodes_reached"] * 3 + ["_add_drawn"] * 3

    weights = binned._make_rng(settings, 0).poisson(
        size=binned._BOOTSTRAP_OFFSETS + len(codes)
    )
    offsets = binned._make_rng(settings, 1, 0, 0).integers(
        binned._BOOTSTRAP_OFFSETS, size=3
    )
    for tree, offset, counts in zip(trees, offsets, actual):
        expected = np.zeros((2, 2 * bins, 8), np.int32)
        candidates = binned._sample_candidate_features(tree, 8, settings)
        for row, weight in zip(codes, weights[offset:]):
            node = 0
            for width in (1, 2, 4):
                feature, split_bin = divmod(splits[tree, width - 1 + node], bins)
                node += width * (row[feature] // 2 > split_bin)
            expected[[0, 1], row[candidates[:, node]], node] += weight
        assert counts == expected.tobytes()


def test_mean_votes_deduplicates_rows_with_identical_bins(monkeypatch):
    rng = np.random.default_rng(0)
    row_counts = []
    nodes_reached = binned._nodes_reached
    thresholds = np.array([[0.25, 0.5, 0.75, np.inf]] * 3)
    forest = BinnedForest(
        thresholds, rng.integers(0, 12, (5, 15)), rng.random((5, 16)), None
    )
    rows = (rng.integers(0, 65, (300, 3)) / 64 * [1, 1, 0]).astype(np.float32)
    expected = [forest.mean_votes(row[None])[0] for row in rows]
    monkeypatch.setattr(
        binned,
        "_nodes_reached",
        lambda *args: row_counts.append(args[-1]) or nodes_reached(*args),
    )
    assert forest.mean_votes(rows).tolist() == expected and row_counts == [16]
    assert forest.mean_votes(rows[:0]).size == 0
