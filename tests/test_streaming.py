"""Streaming jobs must produce correct results despite out-of-order rows, duplicates and mid-batch failures."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from burnshed.model.forest import CalibratedForest
from burnshed.operators.burn import classified_cells
from burnshed.sinks.editions import VersionedFireTable
from burnshed.sinks.keyed_table import KeyedTable
from burnshed.sinks.rain_store import RainStore
from burnshed.sources.tables import Tables
from burnshed.streaming import alerts, basins, burn, rain
from burnshed.streaming.runner import StreamSettings
from tests.helpers import CELL_KEY, assert_frames_equal, box, write_input_file, geojson

POINT_KEY = ["latitude", "longitude"]
ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1, buckets=3)


@pytest.fixture
def arrivals(data_dir, tmp_path):
    """Return a factory for an input directory with one empty table, and its rows as 3 shuffled, overlapping batches."""

    def prepare(source):
        input_dir = tmp_path / "inbox"
        (input_dir / f"{source}.parquet").mkdir(parents=True)
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem != source:
                (input_dir / table_path.name).symlink_to(table_path)
        rows = pq.read_table(f"{data_dir}/{source}.parquet")
        order = np.random.default_rng(1).permutation(len(rows))
        half = len(rows) // 2
        late_count = min(len(rows) // 4, 25)
        return input_dir, [
            rows.take(indices)
            for indices in (
                order[:half],
                order[half // 2 : -late_count],
                np.r_[order[-late_count:], order[:2]],
            )
        ]

    return prepare


@pytest.fixture
def replay(spark, arrivals, tmp_path, monkeypatch):
    def run(job, source, result_table):
        input_dir, (first, second, third) = arrivals(source)
        original_commit = KeyedTable._commit

        def fail_on_result_commit(table, *args):
            if table.path.endswith(f"/{result_table}"):
                raise InterruptedError
            original_commit(table, *args)

        def fail_on_cell_write(bands):
            return classified_cells(bands).withColumn(
                "dnbr", F.raise_error("InterruptedError").cast("double")
            )

        def run_job():
            return job(
                spark, str(input_dir), str(tmp_path / "output"), ONE_FILE_PER_BATCH
            )

        write_input_file(input_dir, source, first)
        run_job()
        write_input_file(input_dir, source, second)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(KeyedTable, "_commit", fail_on_result_commit)
            patch.setattr(VersionedFireTable, "replace_fires", fail_on_result_commit)
            patch.setattr(burn, "classified_cells", fail_on_cell_write)
            run_job()
        write_input_file(input_dir, source, third)
        return run_job()

    return run


def test_rain_ingest(replay, world):
    assert_frames_equal(
        replay(rain.stream_rain_ingest, "rain_hours", "rain"),
        world.sql("rain_per_day"),
        [*POINT_KEY, "rain_date"],
    )


def test_rain_peaks(replay, world):
    assert_frames_equal(
        replay(rain.stream_rain_peaks, "rain_hours", "peaks"),
        world.sql("rain_latest_and_peaks"),
        POINT_KEY,
    )


def test_exceedance_spells(replay, world):
    result = replay(alerts.stream_rain_exceedance_spells, "rain_hours", "spells")
    assert_frames_equal(
        result, world.sql("rain_exceedance_spells"), [*POINT_KEY, "spell_start"]
    )


def make_rain_hour_rows(*readings):
    return [
        (datetime(2024, 1, 1) + timedelta(hours=hour), 40.0, -120.0, mm / 1000)
        for hour, mm in readings
    ]


def test_new_reading_rewrites_only_affected_date_partitions(spark, tmp_path):
    def run_and_list_written_partitions():
        rain.stream_rain_peaks(spark, str(tmp_path), str(tmp_path / "output"))
        latest_versions = (
            max((tmp_path / "output" / table).glob("version=*"))
            for table in ("days", "digests")
        )
        return [
            sorted(day.name[-5:] for day in version.glob("rain_date=*"))
            for version in latest_versions
        ]

    write_input_file(
        tmp_path,
        "rain_hours",
        make_rain_hour_rows(*((hour, 1) for hour in range(0, 24 * 40, 2))),
    )
    assert list(map(len, run_and_list_written_partitions())) == [40, 40]
    write_input_file(tmp_path, "rain_hours", make_rain_hour_rows((24 * 9 + 1, 5)))
    assert run_and_list_written_partitions() == [
        ["01-10"],
        ["01-10", "01-11", "01-12", "01-13"],
    ]


def test_late_negative_reading_lowers_peaks_and_removes_spells(spark, tmp_path):
    for batch in (
        make_rain_hour_rows((0, 15.625), (240, 31.25)),
        make_rain_hour_rows((239, -23.4375)),
    ):
        write_input_file(tmp_path, "rain_hours", batch)
        peaks = rain.stream_rain_peaks(spark, str(tmp_path), str(tmp_path / "peaks"))
        spells = alerts.stream_rain_exceedance_spells(
            spark, str(tmp_path), str(tmp_path / "spells")
        )
        assert spells.count() == len(batch) - 1
    assert peaks.first()[3:] == (7.8125, 15.625, 15.625, 15.625)


def write_monitored_basin(folder):
    """Write one basin that contains the point used by :func:`make_rain_hour_rows`, with an unbounded event window."""
    write_input_file(folder, "fires", [(1, "Storm", None, None)])
    write_input_file(
        folder,
        "watersheds",
        [("01", 1, None, None, geojson([box(-120.001, 39.999, -119.999, 40.001)]))],
    )


@pytest.mark.parametrize(
    "job", [alerts.stream_rain_exceedance_spells, alerts.stream_basin_rain_alerts]
)
def test_incremental_read_size_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, job
):
    original_read, row_counts = KeyedTable.read, []

    def counting_read(table, partitions=None):
        df = original_read(table, partitions)
        row_counts.append(df.count())
        return df

    def count_rows_read_for_new_hour(storms):
        write_input_file(
            tmp_path,
            "rain_hours",
            make_rain_hour_rows(*((120 * storm + 12, 31.25) for storm in storms)),
        )
        job(spark, str(tmp_path), str(tmp_path / "output"))
        write_input_file(
            tmp_path, "rain_hours", make_rain_hour_rows((120 * storms[-1] + 13, 0))
        )
        row_counts.clear()
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "read", counting_read)
            result = job(spark, str(tmp_path), str(tmp_path / "output"))
        assert sum(row[-2] for row in result.collect()) == storms[-1] + 2 + (
            storms[0] > 0
        )
        return row_counts[:-1]

    write_monitored_basin(tmp_path)
    assert count_rows_read_for_new_hour(range(2)) == count_rows_read_for_new_hour(
        range(2, 30)
    )


def test_late_readings_merge_and_split_multi_day_spells(spark, tmp_path):
    def ingest_and_get_spell_hours(*readings):
        write_input_file(tmp_path, "rain_hours", make_rain_hour_rows(*readings))
        spells = alerts.stream_rain_exceedance_spells(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return [row.spell_hours for row in spells.orderBy("spell_start").collect()]

    assert ingest_and_get_spell_hours(
        *((hour, 31.25) for hour in range(240) if hour != 120)
    ) == [120, 119]
    assert ingest_and_get_spell_hours((120, 0), (-30, 31.25)) == [1, 240]
    assert ingest_and_get_spell_hours((-1, -1_000)) == [1, 217]


def test_rain_revisions(replay, world, spark, tmp_path):
    before = world.supplied_scores()
    after = world.supplied_scores("rain_revision_upsert")
    expected = after.assign(
        previous_score=before.hazard_score,
        previous_tier=before.risk_tier,
        tier_changed=before.risk_tier != after.risk_tier,
    )
    result = replay(rain.stream_rain_revisions, "rain_revisions", "basins")
    assert_frames_equal(result, expected[result.columns], ["huc_id"])
    stored = RainStore(spark, f"{tmp_path}/output/rain").read().drop("rain_date")
    assert_frames_equal(
        stored, world.sql("rain_revision_upsert"), [*POINT_KEY, "valid_time"]
    )


def test_basin_alerts(replay, world):
    rows = []
    for basin in world.basins:
        point_exceedances = [
            totals[totals >= 25]
            for totals in world.event_totals(basin, world.rain_series(), 24)
            if totals.max() >= 25
        ]
        if point_exceedances:
            hours = pd.concat(point_exceedances)
            rows.append(
                (
                    basin.huc_id,
                    basin.fire_id,
                    hours.index.min(),
                    hours.index.max(),
                    hours.index.nunique(),
                    hours.max(),
                )
            )
    result = replay(alerts.stream_basin_rain_alerts, "rain_hours", "alerts")
    assert_frames_equal(result, pd.DataFrame(rows, columns=result.columns), ["huc_id"])


def test_basin_burn_stats(replay, world):
    expected = world.burn_stats(world.grids("dnbr"), world.masks("dnbr"))
    assert_frames_equal(
        replay(burn.stream_burn_basin_stats, "burn_cells", "stats"),
        expected,
        ["huc_id"],
    )


def test_burn_moments_are_not_double_counted_after_post_merge_failure(
    spark, arrivals, world, tmp_path, monkeypatch
):
    input_dir, batches = arrivals("burn_cells")
    original_merge, cell_counts = KeyedTable.merge, []

    def fail_after_second_merge(table, moments, combine):
        original_merge(table, moments, combine)
        cell_counts.append(moments.agg(F.sum("valid_cells")).first()[0] or 0)
        if len(cell_counts) == 2:
            raise InterruptedError

    for batch in batches:
        write_input_file(input_dir, "burn_cells", batch)
    monkeypatch.setattr(KeyedTable, "merge", fail_after_second_merge)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        burn.stream_burn_basin_stats(
            spark, str(input_dir), str(tmp_path / "output"), ONE_FILE_PER_BATCH
        )
    result = burn.stream_burn_basin_stats(
        spark, str(input_dir), str(tmp_path / "output"), ONE_FILE_PER_BATCH
    )
    expected = world.burn_stats(world.grids("dnbr"), world.masks("dnbr"))
    assert_frames_equal(result, expected, ["huc_id"])
    assert (
        sum(cell_counts) - cell_counts[1] == expected.valid_cells.sum()
    ), "only the repeated batch sums up a cell again"


def test_band_dnbr(replay, world):
    assert_frames_equal(
        replay(burn.stream_band_dnbr, "band_tiles", "cells"),
        world.sql("burn_map_from_bands"),
        CELL_KEY,
    )


def test_observed_accuracy(replay, world):
    result = replay(basins.stream_observed_accuracy, "observed_events", "accuracy")
    assert_frames_equal(
        result, world.sql("provider_daily_accuracy"), ["provider", "observed_date"]
    )


def test_streaming_scores_match_batch_scores_of_saved_model(
    spark, data_dir, arrivals, tmp_path
):
    input_dir, (first, *_) = arrivals("past_basins")
    all_basins = pq.read_table(f"{data_dir}/past_basins.parquet")
    for batch in (
        first,
        all_basins.join(first.select(["huc_id"]), "huc_id", join_type="left anti"),
    ):
        write_input_file(input_dir, "past_basins", batch)
        result = basins.stream_basin_scoring(
            spark, str(input_dir), str(tmp_path / "output")
        )
    batch_scores = CalibratedForest.load(
        spark, str(tmp_path / "output" / "model")
    ).score(Tables(spark, data_dir).read("past_basins"))
    assert_frames_equal(result, batch_scores.select(result.columns), ["huc_id"], 0)


def test_stream_starts_with_empty_source(spark, arrivals):
    input_dir, _ = arrivals("rain_hours")
    assert rain.stream_rain_peaks(spark, str(input_dir)).collect() == []
    assert alerts.stream_rain_exceedance_spells(spark, str(input_dir)).collect() == []
