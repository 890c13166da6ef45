"""Run jobs on small synthetic inputs and compare the output with hand-calculated results."""

from datetime import date, datetime

import pytest

from burnshed.plans import archive, providers, rain
from tests.helpers import make_arrow_table, write_input_file

FEATURES_SCHEMA = "huc_id string, fire_id long, pct_high_severity double, slope_p90 double, max_accum_24h_mm double"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    basins = [
        ("01a", 1, 0.0, 10.0, 0.0, 1.25),
        ("01b", 1, 20.0, 20.0, 50.0, 2.0),
        ("01c", 1, 40.0, 30.0, 100.0, None),
        ("02d", 2, 80.0, 50.0, 100.0, 4.0),
        ("02e", 2, None, 10.0, 0.0, float("nan")),
    ]
    write_input_file(
        path,
        "past_basins",
        make_arrow_table(basins, f"{FEATURES_SCHEMA}, burn_area_km2 double"),
    )
    write_input_file(
        path,
        "supplied_probs",
        [
            (basin[0], "agency", prob)
            for basin, prob in zip(basins, (0.0, 0.25, 0.5, 1.0, 0.5))
        ],
    )
    write_input_file(
        path,
        "basin_labels",
        [("01b", 1), ("01c", 1), ("01c", 0), ("02d", 1), ("02e ", 1)],
    )
    write_input_file(path, "fires", [(1, "Ridge", None, None)])
    reports = [
        (1, "01a", 0),
        (1, "01a", 0),
        (2, "01a", 1),
        (3, "01c", 1),
        (4, "01c", 9),
        (5, "02e", 0),
        (6, "1a", 1),
    ]
    write_input_file(path, "observed_events", [(*report, None) for report in reports])
    readings = [
        ((1, 1, 0), 0.5),
        ((1, 1, 0), 0.5),
        ((1, 1, 23), 0.25),
        ((1, 30, 5), None),
        ((1, 31, 0), 0.125),
    ]
    write_input_file(
        path,
        "rain_hours",
        [
            (datetime(2024, *time_parts), 40.0, -120.0, metres)
            for time_parts, metres in readings
        ],
    )
    return str(path)


def rows(job, spark, folder, *columns):
    return sorted(map(tuple, job(spark, folder).select(*columns or "*").collect()))


def test_event_kpis(spark, folder):
    assert rows(archive.event_kpis, spark, folder) == [
        (1, "Ridge", 3, 1, 1, 0, 1, 0, 3.2),
        (2, "Wildfire Event", 2, 1, 0, 0, 1, 0, 4.0),
    ]


def test_portfolio_scores_are_normalized_across_fires(spark, folder):
    actual = rows(
        archive.portfolio_top_basins,
        spark,
        folder,
        "hazard_rank",
        "huc_id",
        "hazard_score",
        "risk_tier",
    )
    assert actual == [
        (1, "02d", 100, "Critical"),
        (2, "01c", 55, "High"),
        (3, "01b", 27.5, "Moderate"),
        (4, "01a", 0, "Low"),
    ]


def test_rescore_scenarios(spark, folder):
    rescored = archive.rescore_scenarios(
        spark, folder, {"burn": {"pct_high_severity": 1.0}}
    ).orderBy("huc_id")
    assert [(row.hazard_score, row.tier_changed) for row in rescored.collect()] == [
        (0, False),
        (50, False),
        (100, False),
        (0, True),
        (0, False),
    ]


def test_backtest_against_observed_events(spark, folder):
    assert rows(
        archive.observed_event_check,
        spark,
        folder,
        "report_id",
        "hazard_score",
        "is_correct",
    ) == [
        (1, 0, True),
        (2, 0, False),
        (3, 100, True),
        (4, 100, False),
        (5, 0, False),
    ]
    assert rows(archive.observed_rate_by_tier, spark, folder) == [
        ("01", "Critical", 2, 1, 1, 1, 0.5),
        ("01", "Low", 2, 1, 1, 1, 0.5),
        ("02", "Low", 1, 1, 0, 0, 0),
    ]


def test_roc_pr_and_calibration_curves(spark, folder):
    assert rows(
        providers.roc_curve, spark, folder, "point_idx", "threshold", "fpr", "tpr"
    ) == [
        (0, None, 0, 0),
        (1, 1, 0, 1 / 3),
        (2, 0.5, 1 / 2, 2 / 3),
        (3, 0.25, 1 / 2, 1),
        (4, 0, 1, 1),
    ]
    actual = rows(
        providers.pr_curve,
        spark,
        folder,
        "point_idx",
        "precision_value",
        "recall_value",
    )
    assert actual == [
        (0, 1, 0),
        (1, 1, 1 / 3),
        (2, 2 / 3, 2 / 3),
        (3, 3 / 4, 1),
        (4, 3 / 5, 1),
    ]
    actual = rows(
        providers.calibration_curve,
        spark,
        folder,
        "bin_idx",
        "case_count",
        "mean_prob",
        "positive_share",
    )
    assert actual == [(0, 1, 0, 0), (2, 1, 0.25, 1), (4, 2, 0.5, 0.5), (9, 1, 1, 1)]


def test_thirty_day_totals(spark, folder):
    assert rows(
        rain.rain_30day_totals,
        spark,
        folder,
        "rain_date",
        "day_mm",
        "accum_30d_mm",
        "valid_hours",
    ) == [
        (date(2024, 1, 1), 750, 750, 2),
        (date(2024, 1, 30), None, 750, 2),
        (date(2024, 1, 31), 125, 125, 1),
    ]
