"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from burnshed.operators.partitioning import BROADCAST_LIMIT_SETTING, join_lookup
from burnshed.operators.regrid import reproject
from burnshed.plans import archive, burn, providers, rain, rasters, terrain, watersheds
from burnshed.sources.rain import read_event_rain
from burnshed.sources.rasters import read_dem
from burnshed.sources.tables import Tables
from burnshed.workspace import (
    SHARED_FOLDER_CONFIG_KEY,
    checkpoint,
    run_concurrently,
    materialize,
    get_shared_folder,
    temporary_stages,
)

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
JIT_BYTECODE_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_time_and_bbox_filters_are_pushed_down(spark, data_dir, explain):
    plan = explain(rain.rain_extract(spark, data_dir))
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert all(
        f"GreaterThanOrEqual({column}," in pushed_filters
        for column in ("valid_time", "latitude", "longitude")
    )
    assert "t2m" not in plan


@pytest.mark.parametrize(
    "job",
    [
        burn.burn_basin_stats,
        terrain.terrain_basin_stats,
        rain.rain_point_peaks,
        archive.basin_ranking,
        providers.roc_curve,
    ],
)
def test_jobs_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, data_dir, explain, cluster_sized, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python|InArrow",
        explain(job(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        terrain.ruggedness_cells,
        terrain.terrain_basin_stats,
        terrain.slope_by_severity,
        rasters.dem_resample,
        rasters.dem_reproject_metric,
        rain.rain_rolling_totals,
        watersheds.watershed_reproject,
    ],
)
def test_per_cell_codegen_stays_under_jit_limit(spark, data_dir, explain, job):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(job(session, data_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_BYTECODE_LIMIT


@pytest.mark.parametrize(
    ("build", "most_exchanges"),
    [
        (
            lambda spark, input_dir: reproject(
                read_dem(Tables(spark, input_dir))
            ).cells(),
            9,
        ),
        (terrain.slope_by_severity, 14),
    ],
)
def test_elevation_is_scanned_once_when_headers_cannot_be_broadcast(
    spark, data_dir, explain, build, most_exchanges
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    for config_key in (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold"):
        session.conf.set(config_key, "-1")
    plan = explain(build(session, data_dir), "simple")
    assert len(re.findall(r"FileScan parquet \[[^]]*elevation", plan)) == 1
    assert len(re.findall(r"- Exchange ", plan)) <= most_exchanges


def test_event_window_filters_are_pushed_down_to_rain_scan(spark, data_dir, explain):
    points_df = spark.sql(
        "SELECT 40D AS latitude, -120D AS longitude, 19723 AS first_day, 19724 AS last_day"
    )
    pushed_filters = re.search(
        r"PushedFilters: .*",
        explain(read_event_rain(Tables(spark, data_dir), points_df)),
    )[0]
    assert (
        "GreaterThanOrEqual(valid_time,2024-01-01T00:00)" in pushed_filters
        and "LessThan(valid_time,2024-01-03" in pushed_filters
    )


def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, cluster_sized
):
    skewed_df = spark.range(8000).selectExpr("id", "if(id % 10 = 0, id, 0) AS fire_id")
    lookup_df = spark.range(4000).selectExpr("id AS fire_id", "-id AS value")
    joined_df = join_lookup(
        skewed_df, lookup_df, ["fire_id"], spread_by=["id"], how="left"
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("value"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts),
        sum(row[2] for row in partition_counts),
    ) == (8000, 7600)
    assert max(row[1] for row in partition_counts) < 2500


def test_salted_join_computes_expensive_input_once(spark, cluster_sized):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = (
        spark.range(500)
        .selectExpr("id", "id % 7 AS fire_id")
        .mapInArrow(count_rows, "id long, fire_id long")
    )
    joined_df = join_lookup(
        df,
        spark.range(7).selectExpr("id AS fire_id", "-id AS value"),
        ["fire_id"],
        ["id"],
    )
    assert sorted(joined_df.select("id", "value").collect()) == [
        (n, -(n % 7)) for n in range(500)
    ]
    assert rows_computed.value == 500


def test_salted_join_keeps_all_rows_of_nondeterministic_input(spark, cluster_sized):
    df = spark.range(300).selectExpr(
        "id AS fire_id", "java_method('java.util.UUID', 'randomUUID') AS name"
    )
    assert (
        len(
            join_lookup(
                df, spark.range(300).toDF("fire_id"), ["fire_id"], ["name"]
            ).collect()
        )
        == 300
    )


def test_salted_join_does_not_materialize_file_scan(spark, cluster_sized):
    df = (
        materialize(spark.range(100))
        .where("id > 9")
        .selectExpr("id", "explode(array(0L, 1L, 5L)) AS fire_id")
    )
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    assert (
        join_lookup(df, spark.range(2).toDF("fire_id"), ["fire_id"], ["id"]).count()
        == 180
    )
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY)
    assert all(
        shared_folder in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert (
        checkpoint(spark.range(3)).count() == 3
        and shared_folder in spark.sparkContext.getCheckpointDir()
    )


def test_temporary_stages_deletes_only_stages_created_in_its_scope(spark):
    existing_df = materialize(spark.range(3))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with temporary_stages(spark):
        run_concurrently(
            spark, lambda: materialize(existing_df), lambda: materialize(existing_df)
        )
        assert len(set(Path(get_shared_folder(spark)).iterdir()) - paths_before) == 2
    assert (
        set(Path(get_shared_folder(spark)).iterdir()) == paths_before
        and existing_df.count() == 3
    )


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(cluster_session)
