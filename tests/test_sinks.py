import html
import json
import re
import struct

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from burnshed.functions.geometry import from_wkb
from burnshed.plans import archive, rasters, watersheds
from burnshed.sinks.delimited import read_csv, write_csv
from burnshed.sinks.geoparquet import write_geoparquet
from burnshed.sinks.keyed_table import KeyedTable
from burnshed.sinks.publishing import is_published, publishing
from burnshed.sinks.rasters import TileFormat, read_tiles, write_tile_pyramid
from burnshed.sinks.versions import require_current_version, new_version
from burnshed.sources.watersheds import reproject_outlines, read_geoparquet_outlines
from burnshed.sources.tiles import read_tile_raster
from burnshed.workspace import temporary_stages
from tests.brute.geodesy import transform_coordinates
from tests.brute.grids import Grid, classify_severity
from tests.helpers import (
    CELL_KEY,
    assert_frames_equal,
    box,
    make_cell_table,
    make_df,
    make_outlines,
    make_raster,
    to_pandas,
)


def wkb_polygon(rings, order="<"):
    body = b"".join(
        struct.pack(f"{order}I", len(ring)) + np.array(ring, f"{order}f8").tobytes()
        for ring in rings
    )
    return struct.pack(f"{order}BII", order == "<", 3, len(rings)) + body


def test_interrupted_run_leaves_previous_version_current(spark, tmp_path):
    path = str(tmp_path / "with space")
    with pytest.raises(FileNotFoundError):
        require_current_version(spark, path)
    with new_version(spark, path) as first_version:
        pass
    with pytest.raises(InterruptedError), new_version(spark, path):
        raise InterruptedError
    assert require_current_version(spark, path) == first_version
    with new_version(spark, path) as third_version:
        assert require_current_version(spark, path) == first_version
    assert require_current_version(spark, path) == third_version != first_version


def test_rerun_archives_previous_outputs_and_preserves_unrelated_files(spark, tmp_path):
    def publish(row_count, *outputs, interrupt=False):
        with publishing(spark, str(tmp_path), "table", "extra") as staging_dir:
            for name in outputs:
                spark.range(row_count).write.parquet(f"{staging_dir}/{name}")
            if interrupt:
                raise InterruptedError

    (tmp_path / "notes.txt").write_text("mine")
    assert not is_published(spark, str(tmp_path))
    publish(3, "table", "extra")
    with pytest.raises(InterruptedError):
        publish(4, "table", interrupt=True)
    assert len(pd.read_parquet(tmp_path / "table")) == 3
    publish(5, "table")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 5 and is_published(
        spark, str(tmp_path)
    )
    assert sorted(path.name for path in tmp_path.glob("[!_.]*")) == [
        "notes.txt",
        "table",
    ]
    assert [
        len(pd.read_parquet(path)) for path in tmp_path.glob("_superseded/*/[et]*")
    ] == [3, 3]


def test_rerunning_exports_does_not_duplicate_basins(spark, data_dir, tmp_path):
    for _ in range(2):
        outline_count = watersheds.geoparquet_export(
            spark, data_dir, f"{tmp_path}/outlines"
        ).count()
        scored_count = (
            archive.index_table_export(spark, data_dir, f"{tmp_path}/index").count()
            // 2
        )
    assert (
        len(pd.read_parquet(tmp_path / "outlines"))
        == spark.read.parquet(f"{tmp_path}/outlines/basins").count()
        == outline_count
    )
    assert len(pd.read_parquet(tmp_path / "index" / "parquet")) == scored_count
    assert (
        sum(len(pd.read_csv(file)) for file in tmp_path.glob("index/csv/*.csv"))
        == scored_count
    )


def test_job_cleans_up_only_its_own_superseded_versions(spark, tmp_path):
    for _ in range(2):
        table = KeyedTable.bucketed(spark, str(tmp_path), ["id"], buckets=1)
        for end in (1, 2, 3):
            with temporary_stages(spark):
                table.upsert(spark.range(end))
    assert (
        sorted(path.name[-1] for path in tmp_path.iterdir()) == ["3", "6"]
        and table.read().count() == 3
    )


def test_keyed_table_rewrites_only_affected_partitions(spark, tmp_path):
    def make_records(*pairs):
        return make_df(spark, pairs, "id int, text string")

    table = KeyedTable(spark, str(tmp_path), ("id",), "decade", "id div 10")
    table.upsert(make_records())
    assert table.read().collect() == []
    table.upsert(make_records((1, "a"), (2, "b"), (11, "c"), (21, "d")))
    unaffected_files = table.read([2]).inputFiles()
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            make_records((1, "lost")),
            lambda combined_df: combined_df.withColumn(
                "text", F.raise_error("stopped").cast("string")
            ),
        )
    table.upsert(
        make_records((1, "A")),
        replacing=make_records((1, None), (11, None)).select("id"),
    )
    for _ in range(2):
        table.insert_new(make_records((2, "ignored"), (3, "e")))
    assert sorted(table.read().collect()) == [(1, "A"), (2, "b"), (3, "e"), (21, "d")]
    assert table.read([2]).inputFiles() == unaffected_files
    assert [version_dir[-1] for version_dir in table.unused_versions()] == ["3", "1"]
    with pytest.raises(ValueError, match="is split by"):
        KeyedTable.bucketed(spark, str(tmp_path), ["id"]).read()


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("burnshed.sinks.keyed_table._MAX_PIECES", 2)
    table = KeyedTable.bucketed(spark, str(tmp_path), ["id"], buckets=1)
    for end in (2, 3, 5):
        table.insert_new(spark.range(end))
    assert sorted(row.id for row in table.read().collect()) == list(range(5))
    assert len(table.read().inputFiles()) == 1 and len(table.unused_versions()) == 2


def test_compaction_rewrites_entire_partition_regardless_of_oldest_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("burnshed.sinks.keyed_table._MAX_PIECES", 2)
    table = KeyedTable(spark, str(tmp_path), ("id",), "decade", "id div 10")
    table.append(spark.range(9, 11))
    unaffected_files = table.read([1]).inputFiles()
    for start in range(4):
        table.append(spark.range(start, start + 1))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 9, 10]
    assert (
        len(table.read([0]).inputFiles()) == 1
        and table.read([1]).inputFiles() == unaffected_files
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic names covering CSV edge cases: nulls, whitespace, quoting, escaping and encoding.
    names = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '""',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "dos\r\nend",
        "\r",
        "Cañada",
        "#x",
        "null",
    ]
    numbers = [None, 0.1 + 0.2, 1e-300, -1.7976931348623157e308]
    df = make_df(
        spark,
        [(name, f"00{i}", numbers[i % 4], name) for i, name in enumerate(names)],
        "a string, id string, x double, b string",
    )
    write_csv(df.coalesce(2), str(tmp_path / "csv"))
    assert set(read_csv(spark, str(tmp_path / "csv"), df.schema).collect()) == set(
        df.collect()
    )


def test_tile_round_trip_preserves_all_cells(spark, tmp_path):
    rng = np.random.default_rng(1)
    values = np.where(rng.random((21, 37)) < 0.2, np.nan, rng.integers(0, 99, (21, 37)))
    values[8:16, 16:24] = values[18:, 32:] = np.nan
    grids = {1: Grid(values), 2: Grid(np.ones((1, 1)))}
    write_tile_pyramid(
        make_raster(spark, grids), str(tmp_path), TileFormat(tile_size=8, factors=(4,))
    )
    assert_frames_equal(
        read_tile_raster(spark, str(tmp_path)).cells().select(*CELL_KEY, "value"),
        make_cell_table(grids),
        CELL_KEY,
        0,
    )
    tiles = read_tiles(spark, str(tmp_path)).where("fire_id = 1").collect()
    assert len(tiles) == 3 * 5 - 1 + 2 and all(
        len(tile["values"]) == tile.tile_height * tile.tile_width for tile in tiles
    )
    assert {
        (tile.factor, tile.dx, tile.width, tile.height, tile.nodata) for tile in tiles
    } == {
        (1, 30, 37, 21, -9999),
        (4, 120, 10, 6, -9999),
    }


def test_integer_tiles_truncate_toward_zero_and_write_nodata_on_overflow(
    spark, tmp_path
):
    values = np.array([[1.9, 2.9, -1.9, -2.1, 127.9, 128, -128.5, -9.5, np.nan, 1e30]])
    write_tile_pyramid(
        make_raster(spark, {1: Grid(values)}),
        str(tmp_path),
        TileFormat("int8", -9, factors=(2,)),
    )
    tiles = read_tiles(spark, str(tmp_path))
    assert dict(tiles.select("factor", "values").collect()) == {
        1: [1, 2, -1, -2, 127, -9, -128, -9, -9, -9],
        2: [2, -2, 127, -128, -9],
    }
    assert {
        str(pq.read_schema(file).field("values").type.value_type)
        for file in tmp_path.glob("tiles/*/*.parquet")
    } == {"int8"}
    with pytest.raises(ValueError, match="void marker"):
        TileFormat("int8")


def test_burn_tiles(spark, data_dir, world):
    levels = []
    for fire, grid in world.grids("dnbr").items():
        cells = make_cell_table({fire: grid})
        truncated = cells.assign(
            value=np.trunc(cells.value), product="dnbr", stored_type="int16"
        )
        severity = cells.assign(
            value=classify_severity(cells.value), product="severity", stored_type="int8"
        )
        stored = pd.concat(
            [truncated.query("-32768 <= value <= 32767 and value != -9999"), severity]
        )
        for factor in (1, 2, 4, 8, 16, 32):
            blocks = stored.assign(
                factor=factor,
                row_idx=stored.row_idx // factor,
                col_idx=stored.col_idx // factor,
            )
            levels.append(
                blocks.groupby(
                    [*CELL_KEY, "product", "stored_type", "factor"], as_index=False
                ).value.mean()
            )
    means = pd.concat(levels)
    tile_key = ["fire_id", "product", "factor", "tile_row", "tile_col"]
    rounded = means.assign(
        value=np.trunc(means.value + np.sign(means.value) / 2),
        tile_row=means.row_idx // 256,
        tile_col=means.col_idx // 256,
    )
    expected = rounded.groupby([*tile_key, "stored_type"], as_index=False).value.agg(
        valid_cells="count", min_value="min", max_value="max", sum_value="sum"
    )
    assert_frames_equal(
        rasters.burn_raster_export(spark, data_dir), expected, tile_key, 0
    )


def test_from_wkb_decodes_both_byte_orders(spark):
    ring = box(0.1, 0.2, 0.3, 0.4)
    blobs = [
        wkb_polygon([ring]),
        wkb_polygon([ring], ">"),
        None,
        wkb_polygon([ring])[:-3],
        struct.pack("<BIdd", 1, 1, 0, 0),
    ]
    decoded = (
        make_df(spark, [(blob,) for blob in blobs], "wkb binary")
        .select(from_wkb("wkb"))
        .collect()
    )
    assert [row[0] for row in decoded] == [[[list(map(tuple, ring))]]] * 2 + [None] * 3


@pytest.mark.parametrize("crs", ["EPSG:4326", "EPSG:5070", "EPSG:32611"])
def test_geoparquet_writes_geo_metadata_and_round_trips(spark, tmp_path, crs):
    multipolygon = [
        [box(-118, 40, -117, 41), box(-117.6, 40.4, -117.5, 40.5)],
        [box(-116, 40, -115, 41), box(-116, 40, -115.5, 40.5)],
    ]
    path = tmp_path / "geo parquet"
    write_geoparquet(
        make_outlines(
            spark, {f"0{i}": multipolygon for i in range(7)} | {"bad": []}, "EPSG:4326"
        ).coalesce(1),
        str(path),
        crs,
        3,
    )
    (footer,) = map(pq.read_metadata, path.glob("*.parquet"))
    geometry_metadata = json.loads(footer.metadata[b"geo"])["columns"]["geometry"]
    assert (geometry_metadata["encoding"], geometry_metadata["crs"]["id"]["code"]) == (
        "WKB",
        int(crs[5:]),
    )
    assert [
        footer.row_group(index).num_rows for index in range(footer.num_row_groups)
    ] == [3, 3, 2]
    restored = dict(
        reproject_outlines(read_geoparquet_outlines(spark, str(path)), "EPSG:4326")
        .select("huc_id", "geometry")
        .collect()
    )
    assert restored.pop("bad") is None
    assert np.array(list(restored.values())) == pytest.approx(
        np.array([multipolygon] * 7), abs=1e-11
    )


def test_geoparquet_export(spark, data_dir, world):
    result = {
        row.huc_id: row
        for row in watersheds.geoparquet_export(spark, data_dir).collect()
    }
    agency_probs = (
        world.sql("provider_cases")
        .query("provider == 'agency'")
        .set_index("huc_id")
        .prob
    )
    assert len(result) == len(world.basins)
    for basin in world.basins:
        row = result[basin.huc_id]
        assert row[1:5] == (
            basin.fire_id,
            basin.basin_name,
            basin.event_name,
            agency_probs.get(basin.huc_id),
        )
        if not basin.polygons:
            assert row[5:] == (None,) * 6
            continue
        vertices = transform_coordinates(
            *np.concatenate([ring for polygon in basin.polygons for ring in polygon]).T,
            basin.crs,
            "EPSG:4326",
        )
        assert row[6:] == pytest.approx(
            (vertices.shape[1], *vertices.min(axis=1), *vertices.max(axis=1)), abs=1e-11
        )
        if basin.crs == "EPSG:4326":
            assert row.outline_wkb == struct.pack(
                "<BII", 1, 6, len(basin.polygons)
            ) + b"".join(map(wkb_polygon, basin.polygons))
