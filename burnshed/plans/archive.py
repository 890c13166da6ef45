"""Jobs that score, report on and backtest the historical basin archive using third-party probabilities."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.operators import hazard
from burnshed.operators.hazard import COMPONENTS, DEFAULT_WEIGHTS, Weights
from burnshed.operators.outcomes import (
    evaluate_against_reports,
    compute_flow_rate_by_tier,
)
from burnshed.sinks.delimited import read_csv, write_csv
from burnshed.sinks.html_report import read_reports
from burnshed.sinks.products import FIRE_PRODUCTS, write_fire_reports
from burnshed.sinks.publishing import publishing
from burnshed.sources.basins import (
    DEFAULT_PROVIDER,
    read_field_reports,
    read_historical_basins,
    read_provider_probs,
)
from burnshed.sources.tables import Tables
from burnshed.workspace import (
    make_unique_path,
    materialize,
    materialize_with_metrics,
    write_and_reload,
    temporary_stages,
)

logger = logging.getLogger(__name__)

_SCORE_COLUMNS = ("debris_flow_prob", "hazard_score", "risk_tier")


def hazard_index(
    spark: SparkSession,
    data_dir: str,
    weights: Weights = DEFAULT_WEIGHTS,
    provider: str = DEFAULT_PROVIDER,
) -> DataFrame:
    """Compute each basin's hazard score (0 to 100 within its fire), risk tier and normalized components."""
    scored = hazard.compute_hazard_index(
        _load_basins(Tables(spark, data_dir), provider), weights
    )
    return scored.select(
        "huc_id", "fire_id", *_SCORE_COLUMNS, *(f"norm_{name}" for name in COMPONENTS)
    )


def rescore_scenarios(
    spark: SparkSession, data_dir: str, scenarios: Mapping[str, Weights]
) -> DataFrame:
    """Rescore basins under alternative weights and identify those that change tier."""
    return hazard.score_weight_scenarios(
        _load_basins(Tables(spark, data_dir)), scenarios
    )


def insurance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fire's four risk tiers: basins, burned area, means and recommendation."""
    tables = Tables(spark, data_dir)
    return hazard.tier_summary(_scored(tables), tables.read("fires"))


def event_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each fire."""
    tables = Tables(spark, data_dir)
    return hazard.compute_event_kpis(_scored(tables), tables.read("fires"))


def basin_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fire's basins from most to least hazardous."""
    return hazard.rank_basins(_scored(Tables(spark, data_dir)))


def portfolio_top_basins(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the most hazardous basins across all fires, normalized globally so that scores are comparable."""
    return hazard.get_top_basins(
        hazard.compute_hazard_index(_load_basins(Tables(spark, data_dir)), within=()),
        count,
    )


def observed_event_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest predictions by joining each field report to its basin's probability and tier."""
    evaluated, counts = materialize_with_metrics(
        _evaluate_field_reports(Tables(spark, data_dir)),
        reports=F.count("*"),
        correct=F.count_if("is_correct"),
    )
    accuracy_pct = 100 * counts["correct"] / max(counts["reports"], 1)
    logger.info(
        "%d of %d field reports were predicted correctly (%.1f%%).",
        counts["correct"],
        counts["reports"],
        accuracy_pct,
    )
    return evaluated


def observed_rate_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed debris flow rate by region and tier, to check that higher tiers have higher rates."""
    return compute_flow_rate_by_tier(_evaluate_field_reports(Tables(spark, data_dir)))


def index_table_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the scored basins as Parquet and CSV, and return the union of both outputs read back from storage."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "hazard-table")
    with temporary_stages(spark), publishing(
        spark, output_dir, "parquet", "csv"
    ) as staging_dir:
        table = hazard.with_event_name(
            _scored(tables), tables.read("fires")
        ).selectExpr("huc_id", "* EXCEPT (huc_id)")
        write_csv(
            write_and_reload(table, f"{staging_dir}/parquet"), f"{staging_dir}/csv"
        )
    parquet_df = spark.read.schema(table.schema).parquet(f"{output_dir}/parquet")
    csv_df = read_csv(spark, f"{output_dir}/csv", table.schema)
    combined_df = parquet_df.withColumn("file_format", F.lit("parquet")).unionByName(
        csv_df.withColumn("file_format", F.lit("csv"))
    )
    return combined_df.select(
        "huc_id",
        "file_format",
        "fire_id",
        "event_name",
        "burn_area_km2",
        *_SCORE_COLUMNS,
    )


def hazard_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an HTML report for every fire, and return the reports read back from storage."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "reports")
    with temporary_stages(spark), publishing(
        spark, output_dir, *FIRE_PRODUCTS
    ) as staging_dir:
        write_fire_reports(
            materialize(_scored(tables)), tables.read("fires"), staging_dir
        )
    return read_reports(spark, f"{output_dir}/reports")


def _load_basins(tables: Tables, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Join historical basins to provider probabilities. Materialized because normalization reads the result twice."""
    return materialize(
        read_historical_basins(tables).join(
            read_provider_probs(tables, provider), "huc_id", "left"
        )
    )


def _scored(tables: Tables) -> DataFrame:
    return hazard.compute_hazard_index(_load_basins(tables))


def _evaluate_field_reports(tables: Tables) -> DataFrame:
    return evaluate_against_reports(_scored(tables), read_field_reports(tables))
