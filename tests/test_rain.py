from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from burnshed.operators.rain import (
    find_basin_points,
    compute_basin_rain_stats,
    event_points,
    compute_rolling_totals,
    compute_nth_peaks,
    pack_days,
)
from burnshed.plans import rain
from burnshed.sinks.rain_store import RainStore
from burnshed.sources.rain import read_rain
from burnshed.sources.tables import Tables
from tests.brute.world import RAIN_WINDOW_HOURS
from tests.helpers import (
    make_arrow_table,
    assert_approx_quantile,
    assert_frames_equal,
    box,
    write_input_file,
    make_df,
    make_outlines,
    to_pandas,
)

START = datetime(2024, 1, 1)
READINGS_SCHEMA = (
    "latitude double, longitude double, valid_time timestamp_ntz, precip_mm_h double"
)


def make_readings(spark, hourly_precip):
    return make_df(
        spark,
        [
            (40.0, -120.0, START + timedelta(hours=hour), mm)
            for hour, mm in hourly_precip
        ],
        READINGS_SCHEMA,
    )


def test_rolling_windows_are_time_based_and_ignore_duplicates(spark):
    days_df = pack_days(
        make_readings(
            spark,
            [
                (22, None),
                (23, 1.0),
                (23, 1.0),
                (24, None),
                (25, None),
                (26, -0.5),
                (200, 4.0),
            ],
        )
    )
    totals = (
        compute_rolling_totals(days_df, [1, 2, 177, 178]).orderBy("hour_no").collect()
    )
    assert [row[4:] for row in totals] == [
        (None, None, None, None),
        (1.0, 1.0, 1.0, 1.0),
        (None, 1.0, 1.0, 1.0),
        (None, None, 1.0, 1.0),
        (-0.5, -0.5, 0.5, 0.5),
        (4.0, 4.0, 3.5, 4.5),
    ]


def test_outlier_affects_only_windows_containing_it(spark):
    days_df = pack_days(
        make_readings(spark, [(0, 1e30), (1, 0.25), (2, 0.5), (30, 1.0)])
    )
    totals_df = compute_rolling_totals(days_df, [2, 30]).orderBy("hour_no")
    assert [row[4:] for row in totals_df.collect()] == [
        (1e30, 1e30),
        (1e30, 1e30),
        (0.75, 1e30),
        (1.0, 1.75),
    ]


def test_nth_highest_and_nth_latest_differ(spark):
    peaks_df = compute_nth_peaks(
        pack_days(make_readings(spark, enumerate([1.0, 9.0, 2.0, 1.0]))),
        window=2,
        top_n=4,
    ).orderBy("top_n")
    assert [row[3:] for row in peaks_df.collect()] == [
        (11.0, 3.0),
        (10.0, 11.0),
        (3.0, 10.0),
        (None, None),
    ]


@pytest.mark.parametrize(
    "fires, expected",
    [
        ([], (55.0, 1)),
        ([(1, None, date(2024, 1, 2), None)], (25.0, 1)),
        ([(1, None, None, date(2024, 1, 1))], (30.0, 1)),
        ([(1, None, date(2024, 1, 2), date(2024, 1, 1))], (None, 0)),
    ],
    ids=[
        "unknown fire",
        "earlier rain does not count",
        "last day is whole",
        "empty window",
    ],
)
def test_event_window(spark, fires, expected):
    basins_df = make_outlines(
        spark, {"a": [[box(-120.001, 40.001, -120.0, 40.002)]]}, "EPSG:4326"
    )
    days_df = pack_days(make_readings(spark, [(23, 30.0), (24, 25.0)]))
    stats_df = compute_basin_rain_stats(
        days_df, basins_df, event_points(basins_df, make_df(spark, fires, "fires"))
    )
    assert (
        stats_df.select("max_accum_24h_mm", "precip_exceedance_flag").first()
        == expected
    )


def test_custom_grid_spacing(spark):
    basins_df = make_outlines(
        spark, {"a": [[box(-120.32, 40.68, -120.22, 40.72)]]}, "EPSG:4326"
    )
    assert sorted(row[2:] for row in find_basin_points(basins_df, 0.1).collect()) == [
        (40.7, -120.3),
        (40.7, -120.2),
    ]


def test_error_lists_missing_columns(spark, data_dir, tmp_path):
    with pytest.raises(KeyError, match="snow.*t2m"):
        rain.rain_ingest(spark, data_dir, variable="snow")
    write_input_file(
        tmp_path,
        "rain_hours",
        make_arrow_table(
            [(1.0, 1.0, 1.0)], "latitude double, longitude double, tp float"
        ),
    )
    with pytest.raises(KeyError, match="valid_time"):
        read_rain(Tables(spark, str(tmp_path)))


def test_unbounded_extract_returns_all_rows(spark, data_dir, world):
    assert rain.rain_extract(spark, data_dir, None, None, None).count() == len(
        world.sql("rain_ingest")
    )


def test_store_keeps_latest_revision_regardless_of_arrival_order(spark, tmp_path):
    def make_revisions(*revisions):
        rows = [
            (
                40.0,
                -120.0,
                START + timedelta(hours=hour),
                mm,
                START + timedelta(days=revision_day),
            )
            for hour, mm, revision_day in revisions
        ]
        return make_df(spark, rows, f"{READINGS_SCHEMA}, revised_at timestamp_ntz")

    store = RainStore(spark, str(tmp_path))
    readings_df = make_readings(spark, [(0, 1.0), (1, 2.0), (1, 2.0), (30, 3.0)])
    store.correct(make_revisions((0, None, 9), (60, 7.0, 9)))
    store.load(readings_df)
    store.correct(make_revisions((0, 5.0, 8), (1, 2.0, 8), (1, 6.0, 7)))
    store.load(readings_df)
    stored_rows = (
        store.read()
        .orderBy("valid_time")
        .select("precip_mm_h", "merge_action")
        .collect()
    )
    assert stored_rows == [
        (None, "updated"),
        (2.0, "updated"),
        (3.0, "kept"),
        (7.0, "inserted"),
    ]


def test_basin_stats(spark, data_dir, world):
    assert_frames_equal(
        rain.rain_basin_stats(spark, data_dir), world.rain_stats(), ["huc_id"]
    )


def test_rain_totals_before_observed_events(spark, data_dir, world):
    reports = world.query(
        "SELECT DISTINCT report_id, huc_id, debris_flow_observed, observed_at FROM observed_events"
    )
    series_by_point, rows = world.rain_series(), []
    dated_reports = reports[reports.huc_id.isin(world.rain_points)].dropna(
        subset="observed_at"
    )
    for *report, observed_at in dated_reports.itertuples(index=False):
        basin_series = [
            series_by_point[point]
            for point in world.rain_points[report[1]]
            if point in series_by_point
        ]
        totals = [
            pd.Series(
                [
                    mm[
                        observed_at
                        - timedelta(hours=hours, microseconds=-1) : observed_at
                    ].sum(min_count=1)
                    for mm in basin_series
                ],
                dtype=float,
            ).max()
            for hours in RAIN_WINDOW_HOURS
        ]
        rows.append((*report, *totals, totals[1] >= 25))
    result = rain.observed_event_rain(spark, data_dir)
    assert_frames_equal(
        result, pd.DataFrame(rows, columns=result.columns), ["report_id"]
    )


def test_per_fire_quantiles_are_within_rank_error_bound(spark, data_dir, world):
    fire_points = {
        (basin.fire_id, *point)
        for basin in world.basins
        for point in world.rain_points[basin.huc_id]
    }
    totals = pd.DataFrame(
        list(fire_points), columns=["fire_id", "latitude", "longitude"]
    ).merge(world.sql("rain_rolling_totals"))
    expected = dict(
        list(totals.dropna(subset="accum_24h_mm").groupby("fire_id").accum_24h_mm)
    )
    result = to_pandas(rain.rain_quantiles_approx(spark, data_dir))
    assert dict(zip(result.fire_id, result.total_count)) == {
        fire_id: len(values) for fire_id, values in expected.items()
    }
    for row in result.itertuples():
        for estimate, quantile in (
            (row.p90_mm, 0.9),
            (row.p95_mm, 0.95),
            (row.p99_mm, 0.99),
        ):
            assert_approx_quantile(
                estimate, np.array(expected[row.fire_id]), quantile, 0.002
            )


def test_late_arriving_reading_does_not_overwrite_correction(spark, tmp_path):
    store = RainStore(spark, str(tmp_path))
    store.correct(
        make_readings(spark, [(0, 9.0)]).selectExpr("*", "valid_time AS revised_at")
    )
    store.append(make_readings(spark, [(0, 1.0), (1, 2.0)]))
    assert sorted(store.read().select("precip_mm_h", "merge_action").collect()) == [
        (2, "kept"),
        (9, "updated"),
    ]
