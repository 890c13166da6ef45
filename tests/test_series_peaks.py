"""Tests that rainfall peaks computed from daily rows match the peaks of the hourly rolling totals."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from burnshed.operators import rain
from tests.helpers import assert_frames_equal, box, make_df, make_outlines

START = datetime(2024, 1, 1)
READINGS_SCHEMA = (
    "latitude double, longitude double, valid_time timestamp_ntz, precip_mm_h double"
)


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_peaks_match_rolling_totals_across_gaps_nulls_and_arrow_batches(
    spark, batch_rows
):
    rng = np.random.default_rng(0)
    windows = [72, 1, 30, 6]
    readings = [
        (
            float(point),
            0.0,
            START + timedelta(days=day, hours=hour),
            None if point == 0 or hour == 5 else rng.normal(),
        )
        for point in range(30)
        for day in range(9)
        if rng.random() < 0.6
        for hour in range(24)
        if rng.random() < 0.3
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    daily_df = rain.pack_days(make_df(session, readings, READINGS_SCHEMA))
    expected = (
        rain.compute_rolling_totals(daily_df, windows)
        .groupBy(*rain.POINT_KEYS)
        .agg(*rain.peak_aggregates(windows))
    )
    assert_frames_equal(
        rain.compute_series_peaks(daily_df, windows), expected, list(rain.POINT_KEYS), 0
    )


def test_basin_peaks_do_not_explode_to_hourly_rows(spark, monkeypatch):
    monkeypatch.setattr(rain, "_listed_hours", None)
    daily_df = rain.pack_days(
        make_df(
            spark,
            [(40.0, -120.0, START + timedelta(hours=h), 1.0) for h in range(50)],
            READINGS_SCHEMA,
        )
    )
    basins = make_outlines(
        spark, {"wet": [[box(-120.001, 39.999, -119.999, 40.001)]]}, "EPSG:4326"
    )
    points = rain.event_points(basins, make_df(spark, [(1, None, None, None)], "fires"))
    (basin,) = rain.compute_basin_rain_stats(daily_df, basins, points).collect()
    assert (basin.max_accum_6h_mm, basin.max_accum_24h_mm, basin.max_accum_72h_mm) == (
        6,
        24,
        50,
    )
