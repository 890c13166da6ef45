"""Tests that building and correcting a hazard store does not repeat expensive steps."""

from datetime import datetime, timedelta
from unittest.mock import Mock

from burnshed.operators.rain import event_points, pack_days
from burnshed.plans.refresh import HazardStore
from burnshed.sources.basins import read_provider_probs
from burnshed.sources.tables import Tables
from tests.helpers import make_df

START = datetime(2024, 1, 1)


def make_readings(spark, rows):
    rows = [
        (latitude, -120.0, START + timedelta(hours=hour), mm)
        for latitude, hour, mm in rows
    ]
    return make_df(
        spark,
        rows,
        "latitude double, longitude double, valid_time timestamp_ntz, precip_mm_h double",
    )


def make_corrections(spark, rows):
    return make_readings(spark, rows).selectExpr("*", "valid_time AS revised_at")


def test_stored_readings_are_packed_before_shuffle(
    spark, tmp_path, cluster_sized, monkeypatch, capsys
):
    def spy_pack_days(df):
        df.explain()
        assert " Exchange " not in capsys.readouterr().out
        return pack_days(df)

    store = HazardStore(spark, str(tmp_path))
    basin_df = spark.sql("SELECT 'a' AS huc_id, 1L AS fire_id")
    point_exprs = (
        "40D AS latitude",
        "-120D AS longitude",
        "19723 AS first_day",
        "19724 AS last_day",
    )
    basin_df.selectExpr("*", *point_exprs).write.parquet(f"{tmp_path}/points")
    store.basins.replace_all(
        basin_df.selectExpr("*", "0.5D AS debris_flow_prob", "0D AS pct_high_severity")
    )
    store.rain.load(
        make_readings(spark, [(40.0, 0, 1.0), (40.0, 1, 2.0), (41.0, 1, 90.0)])
    )
    monkeypatch.setattr("burnshed.plans.refresh.pack_days", spy_pack_days)
    store.correct_rain(make_corrections(spark, [(40.0, 1, 30.0)]))
    assert store.basins.read().select(
        "max_accum_24h_mm", "precip_exceedance_flag"
    ).collect() == [(31.0, 1)]


def test_store_build_computes_event_points_once(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "burnshed.plans.features.event_points",
        event_points_spy := Mock(wraps=event_points),
    )
    tables = Tables(spark, data_dir)
    HazardStore(spark, str(tmp_path)).build(tables, read_provider_probs(tables))
    assert event_points_spy.call_count == 1
