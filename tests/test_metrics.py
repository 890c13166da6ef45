import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from burnshed.operators.calibration import (
    apply_calibration,
    fit_curves,
    compute_isotonic_knots,
)
from burnshed.operators.metrics import (
    estimate_roc_auc,
    compute_probability_metrics,
    count_labels_by_score,
)
from burnshed.plans import providers
from tests.helpers import assert_frames_equal, make_df, compute_roc_auc, to_pandas


def make_predictions(spark, **groups):
    rows = [
        (name, float(prob), int(label))
        for name, (probs, labels) in groups.items()
        for prob, label in zip(probs, labels, strict=True)
    ]
    return make_df(spark, rows, "provider string, prob double, debris_flow int")


def fit_isotonic_brute_force(positives, counts):
    """Fit isotonic regression with the max-min formula.

    Each fitted value is the maximum over start indices of the minimum over end indices of the pooled positive rate.
    """
    positives = np.cumsum([0, *positives])
    counts = np.cumsum([0, *counts])
    fitted = np.zeros(len(counts) - 1)
    for start in range(len(fitted)):
        rates = (positives[start + 1 :] - positives[start]) / (
            counts[start + 1 :] - counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(rates[::-1])[::-1]
        )
    return fitted


def assert_is_platt_optimum(pdf):
    """Assert that the logit is linear in the score and the gradient of the convex loss is zero."""
    positives = pdf.debris_flow.sum()
    target = np.where(
        pdf.debris_flow == 1,
        (positives + 1) / (positives + 2),
        1 / (len(pdf) - positives + 2),
    )
    scaled = (pdf.prob - pdf.prob.min()) / (np.ptp(pdf.prob) or 1)
    residual = pdf.calibrated_prob - target
    assert abs(residual.mean()) < 1e-9 and abs((residual * scaled).mean()) < 1e-9
    unsaturated = pdf.calibrated_prob.between(1e-6, 1 - 1e-6)
    logit = np.log(
        pdf.calibrated_prob[unsaturated] / (1 - pdf.calibrated_prob[unsaturated])
    )
    design = np.vander(scaled[unsaturated], 2)
    assert design @ np.linalg.lstsq(design, logit)[0] == pytest.approx(
        logit.to_numpy(), abs=1e-6
    )


def test_metrics_match_hand_computed_values(spark):
    predictions = make_predictions(
        spark,
        mixed=([0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1]),
        certain_and_wrong=([1.0], [0]),
        on_a_bin_edge=([0.3, 0.25], [1, 0]),
        tied=([0.5, 0.5], [0, 1]),
    )
    assert {
        row[0]: row[3:]
        for row in compute_probability_metrics(predictions, ["provider"]).collect()
    } == {
        "mixed": pytest.approx((0.75, 0.158125, 2 / 3, 0.3375, 5 / 6)),
        "certain_and_wrong": (None, 1, 0, 0, None),
        "on_a_bin_edge": pytest.approx((1, 0.27625, 0, 0.225, 1)),
        "tied": pytest.approx((0.5, 0.25, 2 / 3, 0, 0.5)),
    }


def test_exact_roc_auc_across_partitions(spark, cluster_sized):
    rng = np.random.default_rng(1)
    probs = rng.random(3000).round(3)
    labels = rng.random(3000) < probs
    result = compute_probability_metrics(
        make_predictions(spark, big=(probs, labels)), ["provider"]
    ).first()
    assert result.auc_roc == pytest.approx(compute_roc_auc(labels, probs))


def test_estimated_roc_auc_is_within_tolerance(spark, data_dir, world):
    result = to_pandas(providers.auc_roc_approx(spark, data_dir)).set_index(
        ["provider", "huc_region"]
    )
    cases = world.sql("provider_cases")
    groups = cases.groupby(["provider", cases.huc_id.str[:2]])
    assert len(result) == len(groups)
    for key, group in groups:
        exact = (
            compute_roc_auc(group.outcome, group.prob)
            if group.outcome.nunique() == 2
            else np.nan
        )
        assert tuple(result.loc[key]) == pytest.approx(
            (len(group), group.outcome.sum(), exact), abs=0.005, nan_ok=True
        )


def test_estimated_roc_auc_is_exact_for_tightly_clustered_probabilities(spark):
    predictions = make_predictions(
        spark,
        crowded=(np.arange(10) * 1e-9, np.arange(10) > 6),
        spread=([0.1, 0.9], [1, 0]),
    )
    assert dict(
        estimate_roc_auc(predictions, ["provider"])
        .select("provider", "auc_roc")
        .collect()
    ) == {
        "crowded": 1,
        "spread": 0,
    }


def test_sigmoid_recalibration(spark, data_dir, world):
    result = to_pandas(providers.sigmoid_recalibration(spark, data_dir))
    expected = world.sql("provider_cases").rename(columns={"outcome": "debris_flow"})
    assert_frames_equal(
        result.drop(columns="calibrated_prob"), expected, ["provider", "huc_id"]
    )
    for _, group in result.groupby("provider"):
        assert_is_platt_optimum(group)


def test_sigmoid_calibration_edge_cases(spark):
    rng = np.random.default_rng(2)
    probs = rng.random(400)
    predictions = make_predictions(
        spark,
        single=([0.3], [1]),
        one_label=(probs[:9], [0] * 9),
        one_score=([0.1] * 7, [1, 1, 0, 0, 0, 0, 0]),
        separable=(probs, probs > 0.9),
        reversed=(probs, rng.random(400) > probs),
        crowded=(0.5 + probs * 1e-6, rng.random(400) < probs),
        crowded_with_outlier=([*(probs * 1e-6), 1], [*(probs > 0.5), 1]),
        rare=([0] * 399 + [1], [0] * 399 + [1]),
    )
    curves = fit_curves(
        count_labels_by_score(predictions, ["provider"]), ["provider"], "sigmoid"
    )
    result = predictions.join(curves, "provider").withColumn(
        "calibrated_prob", apply_calibration("sigmoid", F.col("prob"), F.col("curve"))
    )
    for _, group in to_pandas(result).groupby("provider"):
        assert_is_platt_optimum(group)


def test_isotonic_recalibration_across_partitions(
    spark, data_dir, world, cluster_sized
):
    counts = (
        world.sql("provider_cases")
        .groupby(["provider", "prob"])
        .outcome.agg(case_count="count", positive_count="sum")
        .reset_index()
    )
    expected = pd.concat(
        group.assign(
            calibrated_prob=fit_isotonic_brute_force(
                group.positive_count, group.case_count
            )
        )
        for _, group in counts.groupby("provider")
    )
    assert_frames_equal(
        providers.isotonic_recalibration(spark, data_dir),
        expected,
        ["provider", "prob"],
        0,
    )


def test_isotonic_curve_interpolates_between_knots_and_clips_out_of_range(spark):
    counts = count_labels_by_score(
        make_predictions(spark, one=([0.2, 0.4, 0.5, 0.8], [0, 1, 0, 1])), ["provider"]
    )
    calibrated_cols = (
        apply_calibration("isotonic", F.lit(score), F.col("curve"))
        for score in (0.0, 0.25, 0.45, 0.65, 0.8, 1.0)
    )
    assert tuple(
        fit_curves(counts, ["provider"], "isotonic").select(*calibrated_cols).first()
    ) == pytest.approx((0, 0.125, 0.5, 0.75, 1, 1))


@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(0, 4)).filter(any),
        min_size=1,
        max_size=30,
    )
)
def test_isotonic_knots_match_brute_force_least_squares_fit(label_counts):
    positives, negatives = np.transpose(label_counts)
    scores = np.arange(len(label_counts)) / len(label_counts)
    knots = compute_isotonic_knots(
        {
            "low": scores,
            "high": scores,
            "positives": positives,
            "cases": positives + negatives,
        }
    )
    assert np.interp(scores, knots["scores"], knots["values"]) == pytest.approx(
        fit_isotonic_brute_force(positives, positives + negatives)
    )
