"""Write the output products of a hazard run for downstream consumers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from burnshed.operators.hazard import compute_event_kpis, rank_basins, tier_summary
from burnshed.sinks.delimited import write_csv
from burnshed.sinks.geoparquet import write_geoparquet
from burnshed.sinks.html_report import write_reports
from burnshed.workspace import run_concurrently, write_and_reload

FORMATS = ("html", "parquet")
FIRE_PRODUCTS = ("event_kpis", "tier_summary", "ranking", "reports")
PRODUCTS = ("basins", "basins_csv", *FIRE_PRODUCTS)


def write_products(
    hazard_df: DataFrame,
    outlines: DataFrame,
    fires_df: DataFrame,
    folder: str,
    formats: Collection[str] = FORMATS,
) -> None:
    """Write ``basins_csv``, the per-fire tables and, depending on ``formats``, GeoParquet ``basins`` and ``reports``.

    ``hazard_df`` is scanned several times, so it should be materialized.
    """
    writers = [
        lambda: write_csv(hazard_df, f"{folder}/basins_csv"),
        lambda: write_fire_reports(
            hazard_df, fires_df, folder, with_html="html" in formats
        ),
    ]
    if "parquet" in formats:
        geometries_df = outlines.select(
            "huc_id", "basin_name", "outline_crs", "geometry"
        )
        writers.append(
            lambda: write_geoparquet(
                hazard_df.join(geometries_df, "huc_id", "left"), f"{folder}/basins"
            )
        )
    run_concurrently(hazard_df.sparkSession, *writers)


def write_fire_reports(
    hazard_df: DataFrame, fires_df: DataFrame, folder: str, with_html: bool = True
) -> None:
    """Write the ``event_kpis``, ``tier_summary`` and ``ranking`` tables and, optionally, their HTML ``reports``."""
    kpis_df, tiers_df, ranking_df = run_concurrently(
        hazard_df.sparkSession,
        lambda: write_and_reload(
            compute_event_kpis(hazard_df, fires_df), f"{folder}/event_kpis"
        ),
        lambda: write_and_reload(
            tier_summary(hazard_df, fires_df), f"{folder}/tier_summary"
        ),
        lambda: write_and_reload(rank_basins(hazard_df), f"{folder}/ranking"),
    )
    if with_html:
        write_reports(kpis_df, tiers_df, ranking_df, f"{folder}/reports")
