"""Streaming jobs that detect when 24-hour rainfall reaches the trigger threshold, per weather point and per basin.

The state store holds the readings needed to compute the totals for each point and day. A reading, however late,
updates two state rows, and only those are emitted. Reads of the stored tables are then pruned to the affected dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burnshed.functions.clock import HOURS_PER_DAY, epoch_hours_to_timestamp
from burnshed.operators.partitioning import join_lookup
from burnshed.operators.rain import (
    EVENT_SERIES_KEYS,
    POINT_KEYS,
    TRIGGER_MM,
    select_event_days,
    event_points,
    pack_days_with_previous_day,
    compute_24h_totals,
)
from burnshed.sinks.keyed_table import KeyedTable
from burnshed.sources.rain import convert_to_millimetres
from burnshed.sources.tables import Tables
from burnshed.sources.watersheds import read_outlines
from burnshed.streaming.rain import DAY_PARTITION
from burnshed.streaming.runner import StreamSettings, run_stateful_update
from burnshed.workspace import make_unique_path, materialize

_SPELL_COLUMNS = ("spell_start", "spell_end", "spell_hours", "peak_24h_mm")


def stream_rain_exceedance_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    trigger_mm: float = TRIGGER_MM,
) -> DataFrame:
    """Maintain a table of spells: consecutive hours in which a point's 24-hour rainfall is at least ``trigger_mm``.

    A spell has one row per date it covers, with its hours and peak on that date. The spells that a changed day may
    extend, merge or split can therefore be looked up without scanning the full history.
    """
    output_dir = output_dir or make_unique_path(spark, "rain-spells")
    spells = KeyedTable(
        spark, f"{output_dir}/spells", (*POINT_KEYS, "first_hour"), *DAY_PARTITION
    )

    def read_spells_for_days(days: DataFrame) -> DataFrame:
        return materialize(
            spells.read_around(days).join(days, days.columns, "left_semi")
        )

    def process_batch(days: DataFrame) -> None:
        wet_runs = _find_daily_wet_runs(
            compute_24h_totals(days).where(F.col("accum_24h_mm") >= trigger_mm)
        )
        if not spells.exists():
            return spells.replace_all(_add_spell_stats(wet_runs))
        affected_spells = read_spells_for_days(
            days.selectExpr(*POINT_KEYS, "explode(sequence(day - 1, day + 1)) AS day")
        )
        spell_days_sql = "explode(sequence(unix_date(date(spell_start)), unix_date(date(spell_end)))) AS day"
        existing_rows = read_spells_for_days(
            affected_spells.select(*POINT_KEYS, *_SPELL_COLUMNS)
            .distinct()
            .selectExpr(*POINT_KEYS, "spell_start", spell_days_sql)
        )
        unchanged_runs = existing_rows.join(
            days, [*POINT_KEYS, "day"], "left_anti"
        ).select(wet_runs.columns)
        recomputed_rows = materialize(
            _add_spell_stats(wet_runs.union(unchanged_runs)).select(
                existing_rows.columns
            )
        )
        new_rows = recomputed_rows.subtract(existing_rows)
        spells.upsert(
            new_rows, replacing=new_rows.union(existing_rows.subtract(recomputed_rows))
        )

    changes = _stream_changed_days(Tables(spark, data_dir), stream)
    stored_spells = run_stateful_update(
        spells, changes, "update", process_batch, output_dir, stream
    )
    return stored_spells.where("day = unix_date(date(spell_start))").select(
        *POINT_KEYS, *_SPELL_COLUMNS
    )


def stream_basin_rain_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    trigger_mm: float = TRIGGER_MM,
) -> DataFrame:
    """Maintain an alert for each basin whose 24-hour rainfall reached ``trigger_mm`` during its fire's event window.

    The ``wet_days`` table stores a ``wet_hours`` bitmask per point and date. Each stored alert holds the basin-level
    equivalent in ``alert_days``, where a micro-batch replaces only the days it changes.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "rain-alerts")
    points = event_points(read_outlines(tables), tables.read("fires"))
    series_day_keys = [*EVENT_SERIES_KEYS, "day"]
    wet_days = KeyedTable(
        spark, f"{output_dir}/wet_days", tuple(series_day_keys), *DAY_PARTITION
    )
    alerts = KeyedTable.bucketed(
        spark, f"{output_dir}/alerts", ["huc_id"], stream.buckets
    )

    def compute_wet_day_updates(days: DataFrame) -> DataFrame:
        """Return the rows to upsert. A day turned dry by a late negative reading keeps its row so retries find it."""
        previous_day_in_event = F.expr(
            "if(day > first_day, eve, transform(eve, mm -> null))"
        )
        wet_bit = F.when(
            F.col("accum_24h_mm") >= trigger_mm, F.expr("shiftleft(1, hour)")
        ).otherwise(0)
        updates = (
            compute_24h_totals(
                select_event_days(days, points).withColumn("eve", previous_day_in_event)
            )
            .groupBy(*series_day_keys)
            .agg(
                F.bit_or(wet_bit).alias("wet_hours"),
                F.max("accum_24h_mm").alias("peak"),
            )
        )
        if not wet_days.exists():
            return updates.where("wet_hours > 0")
        existing_keys = wet_days.read_around(days).selectExpr(
            *series_day_keys, "true AS was_wet"
        )
        return (
            updates.join(existing_keys, series_day_keys, "left")
            .where("wet_hours > 0 OR was_wet")
            .drop("was_wet")
        )

    def process_batch(days: DataFrame) -> None:
        updates = materialize(compute_wet_day_updates(days))
        wet_days.upsert(updates)
        affected_keys = materialize(
            join_lookup(points, updates, EVENT_SERIES_KEYS, ["huc_id"])
            .select("huc_id", "day")
            .distinct()
        )
        basin_point_days = materialize(
            join_lookup(points, affected_keys, ["huc_id"], spread_by=POINT_KEYS)
        )
        basin_days = (
            basin_point_days.join(
                wet_days.read_around(basin_point_days), series_day_keys
            )
            .groupBy("huc_id", "fire_id", "day")
            .agg(F.bit_or("wet_hours").alias("wet_hours"), F.max("peak").alias("peak"))
        )
        if alerts.exists():
            existing_alerts = alerts.read_around(affected_keys).join(
                affected_keys, "huc_id", "left_semi"
            )
            existing_alerts = existing_alerts.select(
                "huc_id", "fire_id", F.inline("alert_days")
            )
            basin_days = basin_days.unionByName(
                existing_alerts.join(affected_keys, affected_keys.columns, "left_anti")
            )
        alerts.upsert(
            _aggregate_basin_alerts(basin_days.where("wet_hours > 0")),
            replacing=affected_keys,
        )

    current_alerts = run_stateful_update(
        alerts,
        _stream_changed_days(tables, stream),
        "update",
        process_batch,
        output_dir,
        stream,
    )
    return current_alerts.drop("alert_days")


def _stream_changed_days(tables: Tables, stream: StreamSettings) -> DataFrame:
    return pack_days_with_previous_day(
        convert_to_millimetres(tables.stream("rain_hours", stream.files_per_batch))
    )


def _find_daily_wet_runs(wet_hours: DataFrame) -> DataFrame:
    """Find each day's runs of consecutive wet hours (gaps and islands: hour minus row number is constant per run)."""
    run_id = F.col("hour_no") - F.row_number().over(
        Window.partitionBy(*POINT_KEYS, "day").orderBy("hour_no")
    )
    agg_exprs = (
        "min(hour_no) AS first_hour",
        "max(hour_no) AS last_hour",
        "max(accum_24h_mm) AS day_peak_mm",
    )
    return (
        wet_hours.withColumn("run", run_id)
        .groupBy(*POINT_KEYS, "day", "run")
        .agg(*map(F.expr, agg_exprs))
        .drop("run")
    )


def _add_spell_stats(wet_runs: DataFrame) -> DataFrame:
    """Group adjacent runs into spells and add the spell's start, end, duration and peak to each run."""
    point_window = Window.partitionBy(*POINT_KEYS).orderBy("first_hour")
    spell_window = Window.partitionBy(*POINT_KEYS, "spell")
    first_hour = F.min("first_hour").over(spell_window)
    last_hour = F.max("last_hour").over(spell_window)
    spell_stats = (
        epoch_hours_to_timestamp(first_hour),
        epoch_hours_to_timestamp(last_hour),
        last_hour - first_hour + 1,
        F.max("day_peak_mm").over(spell_window),
    )
    return (
        wet_runs.withColumn(
            "spell", F.col("first_hour") - 1 > F.lag("last_hour").over(point_window)
        )
        .withColumn("spell", F.count_if("spell").over(point_window))
        .withColumns(dict(zip(_SPELL_COLUMNS, spell_stats)))
        .drop("spell")
    )


def _aggregate_basin_alerts(basin_days: DataFrame) -> DataFrame:
    def highest_bit_hour_sql(bitmask: str) -> str:
        return f"day * {HOURS_PER_DAY} + length(bin({bitmask})) - 1"

    return basin_days.groupBy("huc_id", "fire_id").agg(
        epoch_hours_to_timestamp(
            F.expr(f"min({highest_bit_hour_sql('wet_hours & -wet_hours')})")
        ).alias("first_alert"),
        epoch_hours_to_timestamp(
            F.expr(f"max({highest_bit_hour_sql('wet_hours')})")
        ).alias("last_alert"),
        F.expr("int(sum(bit_count(wet_hours))) AS alert_hours"),
        F.expr("max(peak) AS max_accum_24h_mm"),
        F.expr("sort_array(collect_list(struct(day, wet_hours, peak))) AS alert_days"),
    )
