"""Jobs that ingest and aggregate rainfall from the hourly weather grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.functions.clock import TimeBound, epoch_hours_to_timestamp
from burnshed.operators import rain
from burnshed.operators.rain import TRIGGER_MM, TRIGGER_WINDOW_H, WINDOWS_H
from burnshed.sinks.rain_store import RainStore
from burnshed.sources.basins import read_field_reports
from burnshed.sources.rain import (
    RAIN_VARIABLE,
    BoundingBox,
    read_event_rain,
    read_rain,
    read_revisions,
)
from burnshed.sources.tables import Tables
from burnshed.sources.watersheds import read_outlines
from burnshed.workspace import make_unique_path

STUDY_AREA = BoundingBox(min_lon=-121.5, min_lat=40.5, max_lon=-117.96875, max_lat=42.0)


def rain_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variable: str = RAIN_VARIABLE,
) -> DataFrame:
    """Write deduplicated rainfall readings in millimetres, partitioned by date."""
    store = RainStore(spark, output_dir or make_unique_path(spark, "rain"))
    store.load(read_rain(Tables(spark, data_dir), variable))
    return store.read().drop("revised_at", "merge_action")


def rain_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revisions into the rain table, running the initial load first if the table does not exist."""
    tables = Tables(spark, data_dir)
    store = RainStore(spark, output_dir or make_unique_path(spark, "rain"))
    if not store.table.exists():
        store.load(read_rain(tables))
    store.correct(read_revisions(tables))
    return store.read().drop("rain_date")


def rain_extract(
    spark: SparkSession,
    data_dir: str,
    start: TimeBound | None = "2023-12-24 06:00",
    end: TimeBound | None = "2024-01-10",
    bbox: BoundingBox | None = STUDY_AREA,
) -> DataFrame:
    """Return the distinct readings in a time range and bounding box. Pass None to leave a bound open."""
    return read_rain(Tables(spark, data_dir), start=start, end=end, box=bbox).distinct()


def rain_rolling_totals(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = WINDOWS_H
) -> DataFrame:
    """Compute rolling rainfall totals for each grid point and hour in the input."""
    totals = rain.compute_rolling_totals(
        _load_packed_days(Tables(spark, data_dir)), windows
    )
    return (
        totals.withColumn("hour_no", epoch_hours_to_timestamp(F.col("hour_no")))
        .withColumnRenamed("hour_no", "valid_time")
        .drop("day")
    )


def rain_30day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall and its rolling 30-day total per grid point, a proxy for antecedent soil moisture."""
    return rain.compute_daily_totals(
        _load_packed_days(Tables(spark, data_dir)), span_days=30
    )


def rain_point_peaks(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = WINDOWS_H
) -> DataFrame:
    """Compute each grid point's peak rainfall and the end time of its wettest 24-hour window."""
    return rain.compute_point_peaks(_load_packed_days(Tables(spark, data_dir)), windows)


def rain_nth_peak(
    spark: SparkSession, data_dir: str, window: int = TRIGGER_WINDOW_H, top_n: int = 3
) -> DataFrame:
    """Compute design-storm depths: each grid point's highest and latest totals over complete windows."""
    return rain.compute_nth_peaks(
        _load_packed_days(Tables(spark, data_dir)), window, top_n
    )


def rain_basin_stats(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = WINDOWS_H,
    trigger_mm: float = TRIGGER_MM,
) -> DataFrame:
    """Compute each basin's peak rainfall in its fire's event window and whether it reached the trigger threshold."""
    tables = Tables(spark, data_dir)
    outlines = read_outlines(tables)
    points = rain.event_points(outlines, tables.read("fires"))
    return rain.compute_basin_rain_stats(
        rain.pack_days(read_event_rain(tables, points)),
        outlines,
        points,
        windows,
        trigger_mm,
    )


def observed_event_rain(
    spark: SparkSession, data_dir: str, trigger_mm: float = TRIGGER_MM
) -> DataFrame:
    """Compute antecedent rainfall for each field report, to validate the trigger threshold against observations."""
    tables = Tables(spark, data_dir)
    return rain.compute_antecedent_rain(
        _load_packed_days(tables), read_outlines(tables), read_field_reports(tables)
    ).select(
        "report_id",
        "huc_id",
        "debris_flow_observed",
        *(f"rain_{window}h_mm" for window in WINDOWS_H),
        F.coalesce(F.col("rain_24h_mm") >= trigger_mm, F.lit(False)).alias("exceeded"),
    )


def rain_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of 24-hour rainfall totals per fire, for setting local trigger thresholds."""
    tables = Tables(spark, data_dir)
    return rain.estimate_fire_rain_quantiles(
        _load_packed_days(tables), read_outlines(tables)
    )


def _load_packed_days(tables: Tables) -> DataFrame:
    return rain.pack_days(read_rain(tables))
