"""Rolling rainfall totals per weather point, and their peaks per basin.

Readings are first packed into one row per point and day. This deduplicates them map-side and cuts
the number of shuffled records by a factor of 24. Window functions then only need to look back a few
rows, and their partition size is bounded by the number of calendar days. Totals are based on clock
hours rather than row counts, so a missing hour never pulls an older reading into the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnshed.functions.clock import (
    HOURS_PER_DAY,
    to_epoch_day,
    epoch_hours_to_timestamp,
)
from burnshed.functions.crs import LONLAT
from burnshed.functions.grid import cell_centre
from burnshed.functions.staging import with_columns_barrier
from burnshed.operators.cover import rasterize_outlines, explode_spans
from burnshed.operators.ordering import estimate_percentiles
from burnshed.operators.partitioning import join_lookup, repartition_by_key
from burnshed.workspace import materialize

POINT_KEYS = ("latitude", "longitude")
# An event series is one point's readings between the first and last day of an event window.
EVENT_SERIES_KEYS = (*POINT_KEYS, "first_day", "last_day")

WINDOWS_H = (6, 24, 72)
# Debris flows become likely once this much rain falls within this many hours.
TRIGGER_MM = 25.0
TRIGGER_WINDOW_H = 24
GRID_SPACING_DEG = 1 / 64

_OPEN_BOUND_DAYS = 1 << 30
_TERMS_PER_STEP = 24


def pack_days(readings: DataFrame) -> DataFrame:
    """Pack readings into one row per point and ``day``, with a 24-element ``hours`` array.

    An element is null if the hour has no input row, and NaN if it has a row but no reading.
    """
    return (
        _index_by_day_and_hour(readings)
        .groupBy(*POINT_KEYS, "day")
        .agg(_build_hourly_array(0).alias("hours"))
    )


def pack_days_with_previous_day(readings: DataFrame) -> DataFrame:
    """Pack readings like :func:`pack_days`, adding the previous day's hours as ``eve``.

    Each row then holds everything needed for its 24-hour totals. This is a single aggregation, so a
    streaming query can maintain it as state.
    """
    duplicated = _index_by_day_and_hour(readings).selectExpr(
        "*", "explode(array(0, 1)) AS ahead"
    )
    return (
        duplicated.selectExpr(
            *POINT_KEYS,
            "day + ahead AS day",
            f"hour - ahead * {HOURS_PER_DAY} AS hour",
            "mm",
        )
        .groupBy(*POINT_KEYS, "day")
        .agg(
            _build_hourly_array(0).alias("hours"),
            _build_hourly_array(-HOURS_PER_DAY).alias("eve"),
        )
        .where("array_max(hours) IS NOT NULL")
    )


def compute_24h_totals(days: DataFrame) -> DataFrame:
    """Compute ``accum_24h_mm`` for each ``hour`` present in the output of :func:`pack_days_with_previous_day`."""
    with_lookback = days.selectExpr(
        "* EXCEPT (eve)",
        "reverse(transform(eve || hours, mm -> nanvl(mm, null))) AS recent",
    )
    return _with_window_totals(_listed_hours(with_lookback), [TRIGGER_WINDOW_H])


def compute_rolling_totals(
    days: DataFrame,
    windows: Sequence[int] = WINDOWS_H,
    series: Sequence[str] = POINT_KEYS,
    wanted: Column | None = None,
) -> DataFrame:
    """Compute ``accum_<w>h_mm`` for each hour present in the input, or null if the window has no readings.

    ``hour_no`` is the number of hours since the Unix epoch. Days that fail the optional ``wanted`` filter
    are excluded from the output, but still contribute to the totals of later days.
    """
    days = _with_lookback_readings(days, windows, series)
    totals = _with_window_totals(
        _listed_hours(days if wanted is None else days.where(wanted)), windows
    )
    return totals.select(
        *series, "day", "hour_no", *(f"accum_{window}h_mm" for window in windows)
    )


def compute_point_peaks(
    days: DataFrame, windows: Sequence[int] = WINDOWS_H
) -> DataFrame:
    """Compute each point's peak totals and the end time of its peak 24-hour window (the earliest, if tied)."""
    totals = compute_rolling_totals(days, sorted({*windows, TRIGGER_WINDOW_H}))
    peak_24h = F.expr(
        "max(struct(accum_24h_mm, -hour_no AS earliness)) FILTER (WHERE accum_24h_mm IS NOT NULL)"
    )
    return totals.groupBy(*POINT_KEYS).agg(
        *peak_aggregates(windows),
        epoch_hours_to_timestamp(-peak_24h["earliness"]).alias("peak_24h_end"),
    )


def peak_aggregates(windows: Sequence[int]) -> list[Column]:
    """Return the ``peak_<w>h_mm`` aggregate expressions for the output of :func:`compute_rolling_totals`."""
    return [
        F.max(f"accum_{window}h_mm").alias(f"peak_{window}h_mm") for window in windows
    ]


def compute_series_peaks(
    days: DataFrame,
    windows: Sequence[int] = WINDOWS_H,
    series: Sequence[str] = POINT_KEYS,
) -> DataFrame:
    """Compute the :func:`peak_aggregates` of each series without exploding to one row per hour.

    The ``series`` columns must be numeric. Totals use the same additions as :func:`compute_rolling_totals`,
    vectorized over batches of days.
    """
    peak_names = {window: f"peak_{window}h_mm" for window in windows}
    hashed = days.select(
        F.xxhash64(*series).alias("series_hash"), *series, "day", "hours"
    )
    sorted_days = repartition_by_key(hashed, "series_hash").sortWithinPartitions(
        "series_hash", *series, "day"
    )
    schema = days.select(
        *series,
        *(F.lit(None).cast("double").alias(name) for name in peak_names.values()),
    ).schema
    daily_peaks = sorted_days.mapInArrow(
        partial(
            _compute_daily_peaks, list(series), peak_names, get_lookback_days(windows)
        ),
        schema,
    )
    return daily_peaks.groupBy(*series).agg(
        *(F.max(name).alias(name) for name in peak_names.values())
    )


def compute_nth_peaks(
    days: DataFrame, window: int = TRIGGER_WINDOW_H, top_n: int = 3
) -> DataFrame:
    """For each point and n from 1 to ``top_n``, return the nth-largest total and the total at the nth-latest hour.

    Only windows with a reading for every hour are included. Hours are counted back from the last hour of
    the whole table, not of each point.
    """
    if top_n < 1:
        raise ValueError(f"top_n must be at least 1; got {top_n}.")
    total_col = f"accum_{window}h_mm"
    totals = _with_window_totals(
        _listed_hours(_with_lookback_readings(days, [window], POINT_KEYS)),
        [window],
        complete=True,
    )

    def take_top_n(array_sql: str, name: str) -> Column:
        return F.expr(f"slice(sort_array({array_sql}, false), 1, {top_n}) AS {name}")

    per_point = materialize(
        totals.groupBy(*POINT_KEYS, "day")
        .agg(
            take_top_n(f"collect_list({total_col})", "highest"),
            take_top_n(f"collect_list(struct(hour_no, {total_col}))", "latest"),
        )
        .groupBy(*POINT_KEYS)
        .agg(
            *(
                take_top_n(f"flatten(collect_list({name}))", name)
                for name in ("highest", "latest")
            )
        )
    )
    last_hour = per_point.select(F.expr("max(latest[0].hour_no)")).scalar()
    offset = F.col("top_n") - 1
    return per_point.withColumn(
        "top_n", F.explode(F.sequence(F.lit(1), F.lit(top_n)))
    ).select(
        *POINT_KEYS,
        "top_n",
        F.get("highest", offset).alias(f"peak_{window}h_mm"),
        F.try_element_at(F.map_from_entries("latest"), last_hour - offset).alias(
            f"latest_{window}h_mm"
        ),
    )


def compute_daily_totals(days: DataFrame, span_days: int = 30) -> DataFrame:
    """Compute each input day's rainfall, plus the total and reading count over the trailing ``span_days``."""
    trailing_window = (
        Window.partitionBy(*POINT_KEYS).orderBy("day").rangeBetween(1 - span_days, 0)
    )
    return (
        days.selectExpr(*POINT_KEYS, "day", "explode(hours) AS mm")
        .groupBy(*POINT_KEYS, "day")
        .agg(
            F.expr("sum(nanvl(mm, null)) AS day_mm"),
            F.expr("count(nanvl(mm, null)) AS readings"),
        )
        .select(
            *POINT_KEYS,
            F.date_from_unix_date("day").alias("rain_date"),
            "day_mm",
            F.sum("day_mm").over(trailing_window).alias(f"accum_{span_days}d_mm"),
            F.sum("readings").over(trailing_window).cast("int").alias("valid_hours"),
        )
    )


def find_basin_points(
    outlines: DataFrame, spacing: float = GRID_SPACING_DEG, carried: Sequence[str] = ()
) -> DataFrame:
    """Find the weather points whose grid cells intersect each basin.

    Points lie on integer multiples of ``spacing`` degrees.
    """
    half_width = math.ceil(180 / spacing)
    half_height = math.ceil(90 / spacing)
    global_grid = {
        "crs": LONLAT,
        "x0": -(half_width + 0.5) * spacing,
        "y0": (half_height + 0.5) * spacing,
        "dx": spacing,
        "dy": spacing,
        "width": 2 * half_width + 1,
        "height": 2 * half_height + 1,
    }
    header = {name: F.lit(value) for name, value in global_grid.items()}
    # A spacing such as 0.1 is not exact in floating point; rounding to ten decimals recovers the nominal coordinates.
    longitude, latitude = (F.round(degrees, 10) for degrees in cell_centre())
    basin_cols = ["huc_id", "fire_id", *carried]
    cells = explode_spans(
        rasterize_outlines(outlines.withColumns(header), basin_cols)
    ).withColumns(header)
    return cells.select(
        *basin_cols, latitude.alias("latitude"), longitude.alias("longitude")
    )


def event_points(
    outlines: DataFrame, fires: DataFrame, spacing: float = GRID_SPACING_DEG
) -> DataFrame:
    """Materialize :func:`find_basin_points` for reuse, with the ``first_day`` and ``last_day`` of each event window."""
    return materialize(
        find_basin_points(
            with_event_window(outlines, fires),
            spacing,
            carried=["first_day", "last_day"],
        )
    )


def with_event_window(basins: DataFrame, fires: DataFrame) -> DataFrame:
    """Add each basin's event window as epoch days ``first_day`` and ``last_day``, with sentinels for open bounds."""
    event_windows = fires.select(
        "fire_id",
        to_epoch_day("event_start").alias("first_day"),
        to_epoch_day("event_end").alias("last_day"),
    )
    joined = join_lookup(
        basins, event_windows, ["fire_id"], spread_by=["huc_id"], how="left"
    )
    return joined.fillna({"first_day": -_OPEN_BOUND_DAYS, "last_day": _OPEN_BOUND_DAYS})


def select_event_days(days: DataFrame, points: DataFrame) -> DataFrame:
    """Select the days in each event series. Basins and fires with the same point and window share one series."""
    series = points.select(*EVENT_SERIES_KEYS).distinct()
    return days.join(series, list(POINT_KEYS)).where(
        "day BETWEEN first_day AND last_day"
    )


def compute_basin_rain_stats(
    days: DataFrame,
    basins: DataFrame,
    points: DataFrame,
    windows: Sequence[int] = WINDOWS_H,
    trigger_mm: float = TRIGGER_MM,
) -> DataFrame:
    """Compute the mean and maximum of each basin's point peaks within the event window, plus the exceedance flag.

    ``points`` is the output of :func:`event_points`. Rain before the event window is excluded. The flag
    is 0 if ``windows`` does not include 24 hours.
    """
    peaks = compute_series_peaks(
        select_event_days(days, points), windows, EVENT_SERIES_KEYS
    )
    stats = (
        join_lookup(points, materialize(peaks), EVENT_SERIES_KEYS, spread_by=["huc_id"])
        .groupBy("huc_id")
        .agg(
            *(
                F.expr(f"{stat}(peak_{w}h_mm) AS {stat}_accum_{w}h_mm")
                for w in windows
                for stat in ("mean", "max")
            )
        )
    )
    exceeded = (
        F.col("max_accum_24h_mm") >= trigger_mm
        if TRIGGER_WINDOW_H in windows
        else F.lit(False)
    )
    all_basins = basins.select("huc_id", "fire_id").join(stats, "huc_id", "left")
    return all_basins.withColumn(
        "precip_exceedance_flag", F.when(exceeded, 1).otherwise(0)
    )


def compute_antecedent_rain(
    days: DataFrame,
    outlines: DataFrame,
    reports: DataFrame,
    windows: Sequence[int] = WINDOWS_H,
    spacing: float = GRID_SPACING_DEG,
) -> DataFrame:
    """Add ``rain_<w>h_mm`` to each report: the maximum total across its basin's points, ending at ``observed_at``.

    Reports with no timestamp or an unknown basin are dropped.
    """
    basin_hour_keys = ["huc_id", "day", "hour"]
    dated_reports = reports.where("observed_at IS NOT NULL").withColumns(
        {"day": to_epoch_day("observed_at"), "hour": F.hour("observed_at")}
    )
    dated_reports = materialize(
        join_lookup(
            dated_reports,
            outlines.select("huc_id"),
            ["huc_id"],
            spread_by=["report_id"],
        )
    )
    # Deduplicate so that each basin is looked up at most once per hour, regardless of its report count.
    basin_hours = dated_reports.select(*basin_hour_keys).distinct()
    point_hours = materialize(
        join_lookup(
            find_basin_points(outlines, spacing),
            basin_hours,
            ["huc_id"],
            spread_by=POINT_KEYS,
        )
    )
    # A report can fall on a day without rows and still be preceded by rain.
    missing_days = (
        point_hours.select(*POINT_KEYS, "day")
        .distinct()
        .join(days, [*POINT_KEYS, "day"], "left_anti")
    )
    with_lookback = _with_lookback_readings(
        days.unionByName(missing_days, allowMissingColumns=True), windows, POINT_KEYS
    )
    totals = (
        _with_window_totals(
            point_hours.join(with_lookback, [*POINT_KEYS, "day"]), windows
        )
        .groupBy(*basin_hour_keys)
        .agg(
            *(
                F.max(f"accum_{window}h_mm").alias(f"rain_{window}h_mm")
                for window in windows
            )
        )
    )
    return join_lookup(
        dated_reports, totals, basin_hour_keys, spread_by=["report_id"], how="left"
    ).drop("day", "hour")


def estimate_fire_rain_quantiles(
    days: DataFrame,
    outlines: DataFrame,
    percentiles: Sequence[int] = (90, 95, 99),
    rank_error: float = 0.002,
    spacing: float = GRID_SPACING_DEG,
) -> DataFrame:
    """Estimate percentiles of the 24-hour totals across all weather points of each fire's basins."""
    points = (
        find_basin_points(outlines, spacing).select("fire_id", *POINT_KEYS).distinct()
    )
    hours = _listed_hours(
        _with_lookback_readings(days, [TRIGGER_WINDOW_H], POINT_KEYS).join(
            points.hint("merge"), list(POINT_KEYS)
        )
    )
    totals = _with_window_totals(hours, [TRIGGER_WINDOW_H]).selectExpr(
        "fire_id", "accum_24h_mm AS total"
    )
    quantiles = {f"p{percentile}_mm": percentile / 100 for percentile in percentiles}
    estimates = estimate_percentiles(
        totals, ["fire_id"], "total", quantiles, rank_error, "total_count"
    )
    return estimates.where("total_count > 0")


def get_lookback_days(windows: Sequence[int]) -> int:
    """Return the number of preceding days needed to cover the longest window."""
    if not windows or min(windows) < 1:
        raise ValueError(
            f"Windows must be at least one hour long; got {list(windows)}."
        )
    return math.ceil((max(windows) - 1) / HOURS_PER_DAY)


def _index_by_day_and_hour(readings: DataFrame) -> DataFrame:
    return readings.select(
        *POINT_KEYS,
        to_epoch_day("valid_time").alias("day"),
        F.hour("valid_time").alias("hour"),
        F.coalesce("precip_mm_h", F.lit(math.nan)).alias("mm"),
    )


def _build_hourly_array(start_hour: int) -> Column:
    elements = ", ".join(
        f"max(mm) FILTER (WHERE hour = {hour})"
        for hour in range(start_hour, start_hour + HOURS_PER_DAY)
    )
    return F.expr(f"array({elements})")


def _with_lookback_readings(
    days: DataFrame, windows: Sequence[int], series: Sequence[str]
) -> DataFrame:
    """Add ``recent``: the hourly readings for the day and its lookback period, newest first and null if missing."""
    lookback_days = get_lookback_days(windows)
    lookback_window = (
        Window.partitionBy("series_hash", *series)
        .orderBy("day")
        .rangeBetween(-lookback_days, 0)
    )
    null_day = f"array_repeat(double(null), {HOURS_PER_DAY})"
    day_arrays = ", ".join(
        f"coalesce(try_element_at(by_day, day - {lag}), {null_day})"
        for lag in range(lookback_days + 1)
    )
    return (
        # Partition by a hash, because Spark would not reuse a partitioning on floating-point keys for the window.
        repartition_by_key(
            days.withColumn("series_hash", F.xxhash64(*series)), "series_hash"
        )
        .withColumn(
            "by_day",
            F.expr("struct(day, reverse(transform(hours, mm -> nanvl(mm, null))))"),
        )
        .withColumn(
            "by_day", F.map_from_entries(F.collect_list("by_day").over(lookback_window))
        )
        .selectExpr("* EXCEPT (by_day, series_hash)", f"concat({day_arrays}) AS recent")
    )


def _compute_daily_peaks(
    series: list[str],
    names: dict[int, str],
    back: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each day's peak totals from batches sorted by series and day.

    The last ``back`` rows are carried over to the next batch so that windows can cross batch boundaries.
    """
    carryover = []
    for batch in batches:
        days = pa.Table.from_batches([*carryover, batch])
        hours = days["hours"].combine_chunks().flatten()
        is_present = (
            hours.is_valid().to_numpy(zero_copy_only=False).reshape(-1, HOURS_PER_DAY).T
        )
        lookback = _build_lookback_matrix(
            days,
            series,
            hours.to_numpy(zero_copy_only=False).reshape(-1, HOURS_PER_DAY).T,
            back,
        )
        is_valid = ~np.isnan(lookback)
        lookback[~is_valid] = 0
        total = np.zeros(is_present.shape)
        has_reading = np.zeros(is_present.shape, bool)
        peaks = {}
        for lag in range(max(names)):
            lag_slice = slice(back * HOURS_PER_DAY - lag, len(lookback) - lag)
            total += lookback[lag_slice]
            has_reading |= is_valid[lag_slice]
            if lag + 1 in names:
                has_total = is_present & has_reading
                peak = pa.array(
                    np.where(has_total, total, -np.inf).max(axis=0),
                    mask=~has_total.any(axis=0),
                )
                peaks[lag + 1] = peak[len(days) - len(batch) :]
        yield pa.record_batch(
            [*batch.select(series).columns, *map(peaks.get, names)],
            [*series, *names.values()],
        )
        carryover = days.slice(max(len(days) - back, 0)).to_batches()


def _build_lookback_matrix(
    days: pa.Table, series: list[str], hours: np.ndarray, back: int
) -> np.ndarray:
    """Build a matrix with one column per day, holding ``hours`` for the ``back`` preceding days and the day itself.

    Missing readings are NaN.
    """
    day = days["day"].to_numpy()
    keys = [days[name].to_numpy() for name in series]
    lookback = np.full((back + 1, HOURS_PER_DAY, len(day)), np.nan)
    lookback[back] = hours
    for lag in range(1, back + 1):
        gap = day[lag:] - day[:-lag]
        matches = np.flatnonzero(
            np.logical_and.reduce(
                [gap <= back, *(key[lag:] == key[:-lag] for key in keys)]
            )
        )
        lookback[back - gap[matches], :, matches + lag] = hours[:, matches].T
    return lookback.reshape(-1, len(day))


def _listed_hours(days: DataFrame) -> DataFrame:
    hours = days.selectExpr(
        "* EXCEPT (hours)", "posexplode(hours) AS (hour, listed)"
    ).where("listed IS NOT NULL")
    return hours.selectExpr("*", f"day * {HOURS_PER_DAY} + hour AS hour_no")


def _with_window_totals(
    hours: DataFrame, windows: Sequence[int], complete: bool = False
) -> DataFrame:
    """Add ``accum_<w>h_mm``, the total for each window ending at ``hour``.

    A total is null if the window has no readings or, when ``complete`` is set, if any reading is missing.

    The sums are unrolled so that they compile to plain additions, and each window builds on the next
    shorter one. A sliding window frame would evaluate every term of every window in interpreted mode.
    """
    hours = hours.selectExpr(
        "*", f"{HOURS_PER_DAY - 1} - hour AS newest", "0D AS total"
    )
    start = 0
    for end in sorted(
        {*windows, *range(_TERMS_PER_STEP, max(windows), _TERMS_PER_STEP)}
    ):
        readings = (f"get(recent, newest + {lag})" for lag in range(start, end))
        terms = (
            readings
            if complete
            else (f"coalesce({reading}, 0D)" for reading in readings)
        )
        hours, start = (
            with_columns_barrier(hours, total=" + ".join(["total", *terms])),
            end,
        )
        if end in windows:
            has_reading = f"recent[newest] IS NOT NULL OR array_max(slice(recent, newest + 1, {end})) IS NOT NULL"
            hours = hours.selectExpr(
                "*", f"if({has_reading}, total, null) AS accum_{end}h_mm"
            )
    return hours
