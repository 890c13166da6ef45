"""Jobs that train and validate the debris-flow model on historical basins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.model import features, fire_blocks, transfer, validation
from burnshed.model.examples import Examples
from burnshed.model.forest import CalibratedForest, compute_gini_importances
from burnshed.model.per_fire import leave_one_basin_out, per_fire_probabilities
from burnshed.model.settings import CALIBRATION_FOLDS, ForestSettings
from burnshed.operators import metrics
from burnshed.operators.outcomes import predict_label, with_labels
from burnshed.operators.partitioning import (
    attach_scalar_columns,
    ensure_scan_parallelism,
)
from burnshed.sinks.publishing import publishing
from burnshed.sources.basins import read_historical_basins
from burnshed.sources.tables import Tables
from burnshed.workspace import (
    run_concurrently,
    make_unique_path,
    materialize,
    temporary_stages,
    write_json,
)

_REPORT_CURVES = (metrics.roc_curve, metrics.pr_curve, metrics.calibration_curve)
_REPORT_COLUMNS = (
    "n_samples",
    "n_positive",
    "n_folds",
    "feature_columns",
    *validation.SKILL_METRICS,
    "average_precision",
    *metrics.CONFUSION_COLUMNS,
    "data_hash",
)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix: eleven features with no missing values and a label for each basin."""
    tables = Tables(spark, data_dir)
    return features.training_matrix(
        read_historical_basins(tables), tables.read("basin_labels")
    )


def data_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the training data, overall and per region, so validation results can be traced to their input."""
    return features.compute_fingerprints(training_matrix(spark, data_dir))


def model_train_sigmoid(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train a sigmoid-calibrated forest on all basins and return each basin's probability and predicted label."""
    return _train_and_score(
        Tables(spark, data_dir), replace(settings, calibration="sigmoid")
    )


def model_train_isotonic(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score each basin with isotonic calibration, which makes fewer assumptions but needs a large training set."""
    return _train_and_score(
        Tables(spark, data_dir), replace(settings, calibration="isotonic")
    ).drop("debris_flow_pred")


def per_fire_models(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score each basin with a model trained only on its fire; the result is null if the fire has too few labels."""
    return per_fire_probabilities(
        load_labelled_archive(Tables(spark, data_dir)), settings
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank the features by Gini importance."""
    importances = compute_gini_importances(
        load_labelled_archive(Tables(spark, data_dir)), settings
    )
    ranks = pa.array(range(1, len(importances) + 1), pa.int32())
    ranked = pa.table(
        {
            "feature": list(importances),
            "importance": list(importances.values()),
            "importance_rank": ranks,
        }
    )
    return spark.createDataFrame(ranked)


def permutation_importance(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Measure the drop in ranking performance when each feature is permuted across basins."""
    basins = load_labelled_archive(Tables(spark, data_dir))
    return validation.permutation_importance(
        CalibratedForest(settings).fit(basins, with_importances=False), basins
    )


def cv_fold_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test assignment of each basin in each leave-one-region-out fold."""
    tables = Tables(spark, data_dir)
    plan = validation.build_fold_plan(
        with_labels(tables.read("past_basins"), tables.read("basin_labels"))
    )
    return plan.selectExpr(
        "fold_group AS fold_region",
        "huc_id",
        "basin_group AS huc_region",
        "is_test",
        "debris_flow",
    )


def spatial_cv_predictions(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return each basin's out-of-fold probability from leave-one-region-out cross-validation."""
    predictions = validation.predict_out_of_fold(
        load_labelled_archive(Tables(spark, data_dir)), settings
    )
    return predictions.withColumnRenamed("fold_group", "fold_region")


def leave_one_basin_out_cv(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Evaluate each per-fire model with leave-one-basin-out cross-validation."""
    return leave_one_basin_out(load_labelled_archive(Tables(spark, data_dir)), settings)


def per_fire_fold_plan(
    spark: SparkSession, data_dir: str, num_blocks: int = fire_blocks.CV_BLOCKS
) -> DataFrame:
    """Summarize each fire's blocks of neighbouring basins and which folds have enough labels to train on."""
    tables = Tables(spark, data_dir)
    basins = with_labels(
        tables.read("past_basins").select("huc_id", "fire_id"),
        tables.read("basin_labels"),
    )
    return fire_blocks.summarize_block_folds(
        fire_blocks.build_block_cv_plan(basins, num_blocks)
    )


def per_fire_spatial_cv(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = ForestSettings(),
    num_blocks: int = fire_blocks.CV_BLOCKS,
) -> DataFrame:
    """Evaluate each per-fire model with spatial block cross-validation, which needs only a few fits per fire."""
    with temporary_stages(spark):
        return fire_blocks.evaluate_by_fire(
            load_labelled_archive(Tables(spark, data_dir)), settings, num_blocks
        )


def unseen_fire_skill(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = ForestSettings(),
    folds: int = transfer.GROUP_FOLDS,
) -> DataFrame:
    """Cross-validate on held-out fires, returning per-fold and pooled metrics with an interval for ROC AUC."""
    with temporary_stages(spark):
        return transfer.evaluate_by_fold(
            load_labelled_archive(Tables(spark, data_dir)), settings, folds=folds
        )


def model_learning_curve(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = ForestSettings(),
    folds: int = 2,
    shares: Sequence[float] = (1 / 32, 1 / 8, 1),
) -> DataFrame:
    """Tune ``training_rows`` by evaluating on held-out fires at each fraction of the archive in ``shares``."""
    with temporary_stages(spark):
        basins = load_labelled_archive(Tables(spark, data_dir))
        total_rows = basins.count()
        row_limits = [
            max(math.ceil(fraction * total_rows), 2 * CALIBRATION_FOLDS)
            for fraction in shares
        ]
        return transfer.compute_learning_curve(
            basins, row_limits, settings, folds=folds
        )


def model_validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on the historical basins and publish a report with :func:`write_validation_report`."""
    tables = Tables(spark, data_dir)
    model = CalibratedForest(settings).fit(
        load_labelled_archive(tables), with_importances=False
    )
    output_dir = output_dir or make_unique_path(spark, "validation")
    return write_validation_report(
        model,
        ensure_scan_parallelism(read_historical_basins(tables)),
        tables.read("basin_labels"),
        output_dir,
    )


def write_validation_report(
    model: CalibratedForest,
    basins: DataFrame,
    labels: DataFrame,
    output_dir: str,
    group: Column | None = None,
    diagnose_held_out: bool = False,
) -> DataFrame:
    """Publish ``metrics`` as JSON and three curves as Parquet, then read back and return the metrics.

    ROC AUC, Brier score, F1 and calibration error come from leave-one-group-out cross-validation
    (by region, by default). Curves, confusion counts and average precision are computed in-sample,
    and are therefore optimistic, unless ``diagnose_held_out`` is set.
    """
    model.require_fitted()
    spark = basins.sparkSession
    feature_names = model.settings.features
    curve_fns = {curve_fn.__name__: curve_fn for curve_fn in _REPORT_CURVES}
    with temporary_stages(spark), publishing(
        spark, output_dir, "metrics", *curve_fns
    ) as staging_dir:
        labelled = materialize(with_labels(basins, labels))
        held_out = validation.predict_out_of_fold(labelled, model.settings, group)
        predictions = materialize(
            validation.pool_predictions(
                held_out if diagnose_held_out else model.score(labelled)
            )
        )
        report = attach_scalar_columns(
            features.training_matrix(basins, labels, feature_names).agg(
                *features.fingerprint_columns(feature_names)
            ),
            validation.compute_pooled_metrics(held_out),
            metrics.compute_probability_metrics(predictions, ["scope"]).select(
                *validation.round_metrics("average_precision")
            ),
            metrics.compute_confusion_counts(predictions, ["scope"]).select(
                *metrics.CONFUSION_COLUMNS
            ),
        )
        report = report.withColumn(
            "feature_columns", F.lit(list(feature_names))
        ).select(*_REPORT_COLUMNS)

        def write_curve(name: str) -> None:
            curve_fns[name](predictions, ["scope"]).drop("scope").write.parquet(
                f"{staging_dir}/{name}"
            )

        curve_writers = (partial(write_curve, name) for name in curve_fns)
        run_concurrently(
            spark, partial(write_json, report, f"{staging_dir}/metrics"), *curve_writers
        )
    return spark.read.schema(report.schema).json(f"{output_dir}/metrics")


def load_labelled_archive(tables: Tables) -> DataFrame:
    """Load the historical basins with their labels, materialized because training makes several passes."""
    return materialize(
        with_labels(
            ensure_scan_parallelism(read_historical_basins(tables)),
            tables.read("basin_labels"),
        )
    )


def train_and_save_archive_model(
    tables: Tables, settings: ForestSettings = ForestSettings(), path: str | None = None
) -> str:
    """Train a model on the historical basins, save it and return its path."""
    path = path or make_unique_path(tables.spark, "model")
    CalibratedForest(settings).fit(load_labelled_archive(tables)).save(
        tables.spark, path
    )
    return path


def _train_and_score(tables: Tables, settings: ForestSettings) -> DataFrame:
    with temporary_stages(tables.spark):
        examples = Examples.prepare(load_labelled_archive(tables), settings)
    scored = (
        CalibratedForest(settings)
        .fit_and_score(examples)
        .select("huc_id", "debris_flow", "debris_flow_prob")
    )
    return scored.withColumn(
        "debris_flow_pred", predict_label(F.col("debris_flow_prob"))
    )
