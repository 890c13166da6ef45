"""End-to-end pipeline from rasters, rain and outlines to basin scores, risk tiers and published products."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.model.forest import CalibratedForest
from burnshed.model.validation import SKILL_METRICS, cross_validate
from burnshed.operators.hazard import compute_hazard_index, tier_count_aggregates
from burnshed.operators.outcomes import with_labels
from burnshed.operators.partitioning import attach_scalar_columns
from burnshed.plans.features import build_basin_features, load_fires, load_outlines
from burnshed.plans.models import train_and_save_archive_model
from burnshed.settings import HazardSettings
from burnshed.sinks.delimited import read_csv
from burnshed.sinks.products import PRODUCTS, write_products
from burnshed.sinks.publishing import publishing
from burnshed.sources.basins import DEFAULT_PROVIDER, read_provider_probs
from burnshed.sources.tables import Tables
from burnshed.sources.watersheds import OutlineFiles
from burnshed.workspace import (
    run_concurrently,
    make_unique_path,
    materialize,
    temporary_stages,
    write_json,
)

_BASIN_COLUMNS = (
    "huc_id",
    "fire_id",
    "pct_high_severity",
    "slope_p90",
    "max_accum_24h_mm",
    "burn_area_km2",
)
_SCORE_COLUMNS = ("debris_flow_prob", "hazard_score", "risk_tier")
HEADLINE_COLUMNS = (*_BASIN_COLUMNS, *_SCORE_COLUMNS)


@dataclass(frozen=True)
class HazardRun:
    """Result of a run: the output directory, the basin table and one-row summary read back from it, and the model."""

    folder: str
    basins: DataFrame
    summary: DataFrame
    model: CalibratedForest | None


def run_hazard(
    tables: Tables,
    output_dir: str,
    settings: HazardSettings = HazardSettings(),
    *,
    outline_files: OutlineFiles | None = None,
    labels: DataFrame | None = None,
    model_path: str | None = None,
    probabilities: DataFrame | None = None,
    save_model_to: str | None = None,
    validate: bool = False,
    validation_group: Column | None = None,
) -> HazardRun:
    """Score every basin of every fire and publish the products to ``output_dir``, overwriting any existing ones.

    Basins are read from ``outline_files`` if given, otherwise from the ``watersheds`` table. Probabilities come from,
    in order of precedence: precomputed ``probabilities`` (one ``debris_flow_prob`` per ``huc_id``), the model saved at
    ``model_path``, or a model trained on ``labels``. Set ``save_model_to`` to save the trained model and its feature
    importances. With ``validate``, the summary also includes cross-validation metrics on held-out regions, or on the
    groups defined by ``validation_group``. Validation does not affect the scores.
    """
    should_train = model_path is None and probabilities is None
    if should_train and labels is None:
        raise ValueError(
            "A run needs labels to train on, a saved model or ready-made probabilities."
        )
    if validate and labels is None:
        raise ValueError("Cross-validation needs labels.")
    if save_model_to and not should_train:
        raise ValueError("Only a run that trains a model can save one.")
    spark = tables.spark
    model = CalibratedForest.load(spark, model_path) if model_path else None
    forest_settings = model.settings if model else settings.forest

    with temporary_stages(spark), publishing(
        spark, output_dir, "summary", *PRODUCTS
    ) as staging_dir:
        outlines = load_outlines(tables, settings, outline_files)
        basins = build_basin_features(tables, outlines, settings)
        if labels is not None:
            basins = materialize(with_labels(basins, labels))
        if should_train:
            model = CalibratedForest(forest_settings).fit(
                basins, with_importances=bool(save_model_to)
            )
        if save_model_to:
            model.save(spark, save_model_to)
        if probabilities is None:
            predictions = model.with_probability(basins)
        else:
            predictions = basins.join(
                probabilities.select("huc_id", "debris_flow_prob"), "huc_id", "left"
            )
        scored = materialize(
            compute_hazard_index(
                materialize(predictions),
                settings.weights,
                unscored_tier=settings.unscored_tier,
            )
        )

        summary = _count_basins(scored)
        if validate:
            summary = attach_scalar_columns(
                summary, cross_validate(basins, forest_settings, validation_group)
            )
        run_concurrently(
            spark,
            lambda: write_json(summary, f"{staging_dir}/summary"),
            lambda: write_products(
                scored,
                outlines,
                load_fires(tables, outlines, settings),
                staging_dir,
                settings.formats,
            ),
        )
    if "parquet" in settings.formats:
        published = spark.read.schema(scored.schema).parquet(f"{output_dir}/basins")
    else:
        published = read_csv(spark, f"{output_dir}/basins_csv", scored.schema)
    return HazardRun(
        output_dir,
        published,
        spark.read.schema(summary.schema).json(f"{output_dir}/summary"),
        model,
    )


def hazard_run_supplied(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: HazardSettings = HazardSettings(),
    provider: str = DEFAULT_PROVIDER,
) -> DataFrame:
    """Run the pipeline with provider-supplied probabilities."""
    tables = Tables(spark, data_dir)
    run = run_hazard(
        tables,
        _resolve_output_dir(spark, output_dir),
        settings,
        probabilities=read_provider_probs(tables, provider),
    )
    return run.basins.select(*HEADLINE_COLUMNS)


def hazard_run_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: HazardSettings = HazardSettings(),
) -> DataFrame:
    """Train a single model on the labelled basins of all current fires, and use it to score their basins."""
    tables = Tables(spark, data_dir)
    run = run_hazard(
        tables,
        _resolve_output_dir(spark, output_dir),
        settings,
        labels=tables.read("basin_labels"),
    )
    return run.basins.select(*HEADLINE_COLUMNS, "debris_flow")


def hazard_run_pretrained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: HazardSettings = HazardSettings(),
    model_path: str | None = None,
) -> DataFrame:
    """Score new, unlabelled fires with a saved model. If none is given, first train and save one on the archive."""
    tables = Tables(spark, data_dir)
    model_path = model_path or train_and_save_archive_model(tables, settings.forest)
    run = run_hazard(
        tables, _resolve_output_dir(spark, output_dir), settings, model_path=model_path
    )
    return run.basins.select(*HEADLINE_COLUMNS)


def hazard_run_cross_validated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: HazardSettings = HazardSettings(),
) -> DataFrame:
    """Train and score with leave-one-region-out cross-validation. Return tier counts and validation metrics."""
    tables = Tables(spark, data_dir)
    run = run_hazard(
        tables,
        _resolve_output_dir(spark, output_dir),
        settings,
        labels=tables.read("basin_labels"),
        validate=True,
    )
    return run.summary.select(
        "total_basins",
        "n_positive",
        "n_folds",
        *tier_count_aggregates(),
        *SKILL_METRICS,
    )


def hazard_run_keep_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: HazardSettings = HazardSettings(),
) -> DataFrame:
    """Train a model and save it under ``model``, then reload it in a second run to reproduce the scores.

    Returns both runs' results joined on ``huc_id``, with the saved feature importances in the model's feature order.
    """
    tables = Tables(spark, data_dir)
    base_dir = _resolve_output_dir(spark, output_dir)
    labels = tables.read("basin_labels")
    model_path = f"{base_dir}/model"
    trained = run_hazard(
        tables, f"{base_dir}/trained", settings, labels=labels, save_model_to=model_path
    )
    reloaded = run_hazard(
        tables, f"{base_dir}/reloaded", settings, model_path=model_path
    )
    reloaded_scores = reloaded.basins.selectExpr(
        "huc_id",
        "debris_flow_prob AS reloaded_prob",
        "hazard_score AS reloaded_score",
        "risk_tier AS reloaded_tier",
    )
    importances = reloaded.model.importances
    feature_names = reloaded.model.settings.features
    importance_columns = {
        "importances": F.lit([importances[name] for name in feature_names]),
        "top_feature": F.lit(next(iter(importances))),
    }
    trained_scores = trained.basins.select(
        *_BASIN_COLUMNS, "debris_flow", *_SCORE_COLUMNS
    )
    return trained_scores.join(reloaded_scores, "huc_id").withColumns(
        importance_columns
    )


def _count_basins(scored: DataFrame) -> DataFrame:
    counts = {"total_basins": F.count("*"), **tier_count_aggregates()}
    if "debris_flow" in scored.columns:
        counts["n_positive"] = F.count_if(F.col("debris_flow") == 1)
    return scored.agg(*(count.alias(name) for name, count in counts.items()))


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or make_unique_path(spark, "hazard-run")
