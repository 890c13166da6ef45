"""Streaming jobs that process incoming weather files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.functions.clock import HOURS_PER_DAY, epoch_hours_to_timestamp
from burnshed.operators.rain import (
    POINT_KEYS,
    WINDOWS_H,
    compute_rolling_totals,
    get_lookback_days,
    pack_days,
    peak_aggregates,
)
from burnshed.plans.refresh import get_or_create_hazard_store
from burnshed.settings import HazardSettings
from burnshed.sinks.keyed_table import KeyedTable
from burnshed.sinks.rain_store import RainStore
from burnshed.sources.rain import convert_to_millimetres
from burnshed.sources.tables import Tables
from burnshed.streaming.runner import StreamSettings, run_incremental_update
from burnshed.workspace import make_unique_path, materialize

DAY_PARTITION = ("rain_date", "date_from_unix_date(day)")


class DailyRainAggregator:
    """Stores all readings and maintains a summary of the rolling totals per point and day.

    A summary row in ``digests`` holds the day's peak totals and its ``latest`` hour and total. A reading, however late
    it arrives, only affects the few days whose rolling windows include it, so only those are recomputed and rewritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, windows: tuple[int, ...]
    ) -> None:
        self.windows = windows
        self.days = KeyedTable(
            spark, f"{folder}/days", (*POINT_KEYS, "day"), *DAY_PARTITION
        )
        self.digests = KeyedTable(
            spark, f"{folder}/digests", (*POINT_KEYS, "day"), *DAY_PARTITION
        )

    def absorb(self, weather_df: DataFrame) -> DataFrame:
        """Merge a batch of weather rows and return the updated daily summaries."""
        incoming_df = materialize(pack_days(convert_to_millimetres(weather_df)))
        hourly_max = F.array(
            *(F.expr(f"max(hours[{hour}])") for hour in range(HOURS_PER_DAY))
        )
        self.days.merge(
            incoming_df,
            lambda df: df.groupBy(*POINT_KEYS, "day").agg(hourly_max.alias("hours")),
        )

        lookback_days = get_lookback_days(self.windows)
        day_keys_df = (
            incoming_df.selectExpr(
                *POINT_KEYS,
                "day",
                f"explode(sequence({-lookback_days}, {lookback_days})) AS later",
            )
            .groupBy(*POINT_KEYS, F.expr("day + later AS day"))
            .agg(F.expr("max(later) >= 0 AS is_changed"))
        )
        days_df = self.days.read_around(day_keys_df).join(
            day_keys_df.hint("merge"), [*POINT_KEYS, "day"]
        )
        latest = F.max(F.struct("hour_no", F.col("accum_24h_mm").alias("total"))).alias(
            "latest"
        )
        totals_df = compute_rolling_totals(
            days_df, self.windows, wanted=F.col("is_changed")
        )
        summary_df = materialize(
            totals_df.groupBy(*POINT_KEYS, "day").agg(
                *peak_aggregates(self.windows), latest
            )
        )
        self.digests.upsert(summary_df)
        return summary_df

    def of(self, points_df: DataFrame) -> DataFrame:
        """Return all daily summaries for the given points."""
        return self.digests.read().join(points_df, list(POINT_KEYS), "left_semi")


def stream_rain_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Append incoming readings to the rain table without duplicates. Return its aggregates per point and date."""
    output_dir = output_dir or make_unique_path(spark, "rain-stream")
    store = RainStore(spark, f"{output_dir}/rain")
    run_incremental_update(
        store.table,
        Tables(spark, data_dir),
        "rain_hours",
        lambda batch_df: store.append(convert_to_millimetres(batch_df)),
        output_dir,
        stream,
    )
    return (
        store.read()
        .groupBy(*POINT_KEYS, "rain_date")
        .agg(
            F.expr("int(count(*)) AS listed_hours"),
            F.expr("int(count(precip_mm_h)) AS valid_hours"),
            F.expr("sum(precip_mm_h) AS day_mm"),
            F.expr("max(precip_mm_h) AS max_mm_h"),
        )
    )


def stream_rain_peaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Incrementally update each point's latest 24-hour total and its peak rolling totals.

    Each batch's totals are merged into the stored maxima. A point's history is rescanned only in the rare case that
    a late-arriving negative reading lowers a total that is currently stored as the peak or latest value.
    """
    output_dir = output_dir or make_unique_path(spark, "rain-peaks")
    aggregator = DailyRainAggregator(spark, output_dir, WINDOWS_H)
    peaks_table = KeyedTable.bucketed(
        spark, f"{output_dir}/peaks", POINT_KEYS, stream.buckets
    )
    peak_cols = [f"peak_{window}h_mm" for window in WINDOWS_H]
    time_fields = {"latest": "hour_no", **dict.fromkeys(peak_cols, "day")}

    def select_candidates(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *POINT_KEYS,
            "latest",
            *(f"struct({name} AS total, day) AS {name}" for name in peak_cols),
        )

    def process_batch(batch_df: DataFrame) -> None:
        candidates_df = select_candidates(aggregator.absorb(batch_df))
        if peaks_table.exists():
            existing_df = peaks_table.read_around(candidates_df).join(
                candidates_df, list(POINT_KEYS), "left_semi"
            )
            decrease_conditions = (
                f"new.{name}.{field} = old.{name}.{field} AND new.{name} < old.{name}"
                for name, field in time_fields.items()
            )
            joined_df = existing_df.alias("old").join(
                candidates_df.alias("new"), list(POINT_KEYS)
            )
            stale_keys_df = materialize(
                joined_df.where(" OR ".join(decrease_conditions)).select(*POINT_KEYS)
            )
            candidates_df = candidates_df.unionByName(
                existing_df.join(stale_keys_df, list(POINT_KEYS), "left_anti")
            )
            if not stale_keys_df.isEmpty():
                candidates_df = candidates_df.unionByName(
                    select_candidates(aggregator.of(stale_keys_df))
                )
        peaks_table.upsert(
            candidates_df.groupBy(*POINT_KEYS).agg(
                *(F.max(name).alias(name) for name in time_fields)
            )
        )

    return run_incremental_update(
        peaks_table,
        Tables(spark, data_dir),
        "rain_hours",
        process_batch,
        output_dir,
        stream,
    ).select(
        *POINT_KEYS,
        epoch_hours_to_timestamp(F.col("latest.hour_no")).alias("latest_time"),
        F.col("latest.total").alias("latest_24h_mm"),
        *(F.col(name)["total"].alias(name) for name in peak_cols),
    )


def stream_rain_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    settings: HazardSettings = HazardSettings(),
) -> DataFrame:
    """Apply incoming corrections to the rain table and rescore the affected fires from their stored features."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "revision-stream")
    store = get_or_create_hazard_store(tables, output_dir, settings)

    def process_batch(batch_df: DataFrame) -> None:
        store.correct_rain(convert_to_millimetres(batch_df))

    run_incremental_update(
        store.basins, tables, "rain_revisions", process_batch, output_dir, stream
    )
    return store.changes(
        *(
            f"{stat}_accum_{w}h_mm"
            for w in settings.rain_windows_h
            for stat in ("mean", "max")
        )
    )
