"""Tests that jobs minimize shuffles of their largest tables."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from burnshed.operators.hazard import compute_hazard_index
from burnshed.plans import history
from burnshed.settings import HazardSettings
from burnshed.sources.tables import Tables
from burnshed.workspace import materialize
from tests.helpers import box, write_input_file, make_outlines

START = datetime(2024, 1, 1)


@pytest.fixture
def shuffles(capsys):
    def count_exchanges(df):
        df.explain()
        return capsys.readouterr().out.count(" Exchange ")

    return count_exchanges


def test_normalization_shuffles_basins_once_and_salts_skewed_fire(
    spark, cluster_sized, shuffles, monkeypatch
):
    monkeypatch.setattr(
        "burnshed.operators.partitioning.ROWS_PER_SALT", 100, raising=False
    )
    basins = spark.range(8000).selectExpr(
        "string(id) AS huc_id",
        "if(id < 800, id div 2, -1) AS fire_id",
        "id % 2 * 0.5D AS debris_flow_prob",
        "0D AS pct_high_severity",
    )
    scored_df = compute_hazard_index(materialize(basins))
    assert shuffles(scored_df) == 2
    correct_count = F.count_if(F.expr("hazard_score = 100 * debris_flow_prob"))
    partition_counts = (
        scored_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), correct_count)
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts)
        == sum(row[2] for row in partition_counts)
        == 8000
    )
    assert max(row[1] for row in partition_counts) < 2500


def test_cumulative_peaks_are_packed_into_one_row_per_basin(
    spark, tmp_path, cluster_sized
):
    write_input_file(
        tmp_path, "fires", [(1, None, date(2024, 1, 2), date(2024, 1, 14))]
    )
    precip_m_by_day = {0: 0.5, 2: None, 4: 0.125, 6: 0.0625, 8: 0.25, 20: 1.0}
    write_input_file(
        tmp_path,
        "rain_hours",
        [
            (START + timedelta(days=day), 40.0, -120.0, tp)
            for day, tp in precip_m_by_day.items()
        ],
    )
    basins = make_outlines(
        spark, {"wet": [[box(-120.001, 39.999, -119.999, 40.001)]]}, "EPSG:4326"
    )
    (basin,) = history._compute_cumulative_peaks(
        Tables(spark, str(tmp_path)), basins, HazardSettings()
    ).collect()
    assert [(day.day, peak) for day, peak in basin.days] == [
        (3, None),
        (5, 125),
        (7, 125),
        (9, 250),
    ]
