"""Backfill of daily hazard scores, showing on which day of a storm each basin became hazardous."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burnshed.functions.clock import to_epoch_day
from burnshed.operators import rain
from burnshed.operators.hazard import COMPONENTS, compute_hazard_index
from burnshed.operators.partitioning import join_lookup
from burnshed.operators.rain import EVENT_SERIES_KEYS, TRIGGER_WINDOW_H
from burnshed.plans.features import (
    build_basin_features,
    load_fires,
    load_outlines,
    load_weather_points,
)
from burnshed.settings import HazardSettings
from burnshed.sinks.publishing import publishing
from burnshed.sources.basins import read_provider_probs
from burnshed.sources.rain import read_event_rain
from burnshed.sources.tables import Tables
from burnshed.workspace import (
    run_concurrently,
    make_unique_path,
    materialize,
    temporary_stages,
)


def hazard_daily_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: HazardSettings = HazardSettings(),
) -> DataFrame:
    """Publish ``history``, partitioned by ``as_of_date``: each basin's score as if its event window ended on that date.

    Covers the dates in the event window for which any rain data exists. Burn, terrain and rolling rain totals are
    computed only once: the peak as of each date is the running maximum of the daily peaks.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "hazard-history")
    with temporary_stages(spark), publishing(
        spark, output_dir, "history"
    ) as staging_dir:
        outlines = load_outlines(tables, settings)
        features, peaks = run_concurrently(
            spark,
            lambda: build_basin_features(tables, outlines, settings, with_rain=False),
            lambda: materialize(_compute_cumulative_peaks(tables, outlines, settings)),
        )
        static_features = features.join(read_provider_probs(tables), "huc_id", "left")
        static_features = static_features.select(
            "huc_id", *(name for name in COMPONENTS if name in static_features.columns)
        )
        daily_features = materialize(peaks.join(static_features, "huc_id")).selectExpr(
            "* EXCEPT (days)", "inline(days)"
        )
        scored = compute_hazard_index(
            daily_features,
            settings.weights,
            ["fire_id", "as_of_date"],
            settings.unscored_tier,
        )
        exceedance_flag = F.when(
            F.col("max_accum_24h_mm") >= settings.rain_trigger_mm, 1
        ).otherwise(0)
        history = scored.select(
            "huc_id",
            "as_of_date",
            "fire_id",
            "max_accum_24h_mm",
            exceedance_flag.alias("precip_exceedance_flag"),
            "hazard_score",
            "risk_tier",
        )
        history.hint("rebalance", "as_of_date").write.partitionBy("as_of_date").parquet(
            f"{staging_dir}/history"
        )
    return (
        spark.read.schema(history.schema)
        .parquet(f"{output_dir}/history")
        .select(history.columns)
    )


def _compute_cumulative_peaks(
    tables: Tables, outlines: DataFrame, settings: HazardSettings
) -> DataFrame:
    """Return one row per basin, with a ``days`` array of each ``as_of_date`` and the ``max_accum_24h_mm`` to date.

    Days are packed into arrays, bounded by the number of dates, to avoid shuffling one row per basin and day.
    """
    points = load_weather_points(tables, outlines, settings)
    windows = [TRIGGER_WINDOW_H]
    days = rain.select_event_days(
        rain.pack_days(read_event_rain(tables, points, settings.rain_variable)), points
    )
    daily_peaks = (
        rain.compute_rolling_totals(days, windows, EVENT_SERIES_KEYS)
        .groupBy(*EVENT_SERIES_KEYS, "day")
        .agg(*rain.peak_aggregates(windows))
    )
    prior_days_window = (
        Window.partitionBy(*EVENT_SERIES_KEYS)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a day that sets a new running maximum at its weather point can raise a basin's peak.
    point_peaks = (
        daily_peaks.withColumn("record", F.max("peak_24h_mm").over(prior_days_window))
        .where("peak_24h_mm > record OR record IS NULL AND peak_24h_mm IS NOT NULL")
        .groupBy(*EVENT_SERIES_KEYS)
        .agg(F.expr("collect_list(struct(day, peak_24h_mm AS peak)) AS records"))
    )
    basin_peaks = (
        join_lookup(
            points, materialize(point_peaks), EVENT_SERIES_KEYS, spread_by=["huc_id"]
        )
        .selectExpr("huc_id", "inline(records)")
        .groupBy("huc_id", "day")
        .agg(F.max("peak").alias("peak"))
        .groupBy("huc_id")
        .agg(F.expr("collect_list(struct(day, peak)) AS records"))
    )
    available_days = (
        tables.read("rain_hours")
        .agg(F.array_sort(F.collect_set(to_epoch_day("valid_time"))))
        .scalar()
    )
    basins = rain.with_event_window(
        outlines.select("huc_id", "fire_id"), load_fires(tables, outlines, settings)
    )
    running_max_sql = "array_max(transform(records, record -> if(record.day <= today, record.peak, null)))"
    day_struct_sql = f"struct(date_from_unix_date(today) AS as_of_date, {running_max_sql} AS max_accum_24h_mm)"
    event_days_sql = "filter(calendar, today -> today BETWEEN first_day AND last_day)"
    return (
        basins.join(basin_peaks, "huc_id", "left")
        .withColumn("calendar", available_days)
        .selectExpr(
            "huc_id",
            "fire_id",
            f"transform({event_days_sql}, today -> {day_struct_sql}) AS days",
        )
    )
