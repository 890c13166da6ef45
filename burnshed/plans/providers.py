"""Jobs that evaluate probabilities from third-party providers against observed outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.operators import metrics
from burnshed.operators.calibration import apply_calibration, fit_isotonic, fit_sigmoid
from burnshed.operators.outcomes import basin_region, with_labels
from burnshed.operators.partitioning import join_lookup
from burnshed.sources.basins import read_supplied_probs
from burnshed.sources.tables import Tables
from burnshed.workspace import materialize

ALERT_THRESHOLDS = (0.1, 0.25, 0.5, 0.75, 0.9)

_PROVIDER_KEYS = ["provider"]


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, Brier score, F1, calibration error and average precision per provider."""
    return metrics.compute_probability_metrics(
        _load_labelled_predictions(spark, data_dir), _PROVIDER_KEYS
    )


def confusion_counts(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = ALERT_THRESHOLDS
) -> DataFrame:
    """Compute confusion matrix counts per provider at each alert threshold."""
    return metrics.compute_confusion_counts(
        _load_labelled_predictions(spark, data_dir), _PROVIDER_KEYS, thresholds
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per provider."""
    return metrics.roc_curve(
        _load_labelled_predictions(spark, data_dir), _PROVIDER_KEYS
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve per provider."""
    return metrics.pr_curve(_load_labelled_predictions(spark, data_dir), _PROVIDER_KEYS)


def calibration_curve(
    spark: SparkSession, data_dir: str, bins: int = metrics.CALIBRATION_BINS
) -> DataFrame:
    """Compute the calibration curve (predicted probability vs. observed frequency) per provider."""
    return metrics.calibration_curve(
        _load_labelled_predictions(spark, data_dir), _PROVIDER_KEYS, bins
    )


def auc_roc_approx(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Estimate ROC AUC per provider and region within ``tolerance``, cheaply enough for routine monitoring."""
    predictions = _load_labelled_predictions(spark, data_dir).withColumn(
        "huc_region", basin_region()
    )
    return metrics.estimate_roc_auc(predictions, ["provider", "huc_region"], tolerance)


def sigmoid_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply per-provider sigmoid calibration to correct over- or under-confident probabilities."""
    predictions = materialize(_load_labelled_predictions(spark, data_dir))
    curves = fit_sigmoid(
        metrics.count_labels_by_score(predictions, _PROVIDER_KEYS), _PROVIDER_KEYS
    )
    return join_lookup(
        predictions, curves, _PROVIDER_KEYS, spread_by=["huc_id"]
    ).select(
        "provider",
        "huc_id",
        "prob",
        "debris_flow",
        apply_calibration("sigmoid", F.col("prob"), F.col("curve")).alias(
            "calibrated_prob"
        ),
    )


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration curve per provider and evaluate it at each of their distinct probabilities."""
    counts = materialize(
        metrics.count_labels_by_score(
            _load_labelled_predictions(spark, data_dir), _PROVIDER_KEYS
        )
    )
    return join_lookup(
        counts, fit_isotonic(counts, _PROVIDER_KEYS), _PROVIDER_KEYS, spread_by=["prob"]
    ).select(
        "provider",
        "prob",
        F.expr("positives + negatives AS case_count"),
        F.expr("positives AS positive_count"),
        apply_calibration("isotonic", F.col("prob"), F.col("curve")).alias(
            "calibrated_prob"
        ),
    )


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return with_labels(read_supplied_probs(tables), tables.read("basin_labels"))
