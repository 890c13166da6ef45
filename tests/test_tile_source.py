"""Tests for reading rasters and running the full pipeline from tile pyramids."""

import re
from functools import partial

import numpy as np
import pandas as pd
import pytest

from burnshed.__main__ import main
from burnshed.operators.regrid import source_windows
from burnshed.operators.terrain import compute_basin_terrain_stats
from burnshed.plans.features import load_dem
from burnshed.settings import HazardSettings
from burnshed.sinks.rasters import TileFormat, write_tile_pyramid
from burnshed.sources.rasters import read_burn, read_dem
from burnshed.sources.tables import Tables
from burnshed.sources.tiles import read_tile_raster
from tests.brute.grids import Grid
from tests.helpers import assert_frames_equal, box, make_outlines, make_raster

TERRAIN = Grid(np.random.default_rng(0).integers(0, 500, (96, 96)) * 1.0)


@pytest.fixture(scope="module")
def pyramid(spark, tmp_path_factory):
    """Write a tile pyramid for two fires of 6 x 6 tiles each and return its path."""
    path = str(tmp_path_factory.mktemp("pyramid"))
    write_tile_pyramid(
        make_raster(spark, {1: TERRAIN, 2: TERRAIN}),
        path,
        TileFormat("int16", tile_size=16, factors=(2,)),
    )
    return path


@pytest.fixture(scope="module")
def basin(spark):
    """Return a basin of fire 1 that exactly covers the third tile of the third row."""
    west = TERRAIN.x0 + 32 * 30
    north = TERRAIN.y0 - 32 * 30
    return make_outlines(
        spark, {"01": [[box(west, north - 16 * 30, west + 16 * 30, north)]]}
    )


def test_reads_only_tiles_near_basins_without_shuffle(spark, pyramid, basin, capsys):
    windows = partial(source_windows, outlines=basin, crs=TERRAIN.crs, reach=1)
    raster = read_tile_raster(spark, pyramid, windows=windows)
    metadata_length_key = "spark.sql.maxMetadataStringLength"
    spark.conf.set(metadata_length_key, 2_000)
    raster.strips.explain()
    spark.conf.unset(metadata_length_key)
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: \[[^]]*factor#\d+ = 1", plan)
        and "Exchange hashpartitioning" not in plan
    )
    assert re.search(
        r"PushedFilters: \[[^]]*Not\(EqualTo\(fire_id,1\)\)[^]]*LessThanOrEqual\(tile_col,3\)",
        plan,
    )
    extent = (
        raster.cells()
        .selectExpr("count(*)", "max(fire_id)", "min(row_idx)", "max(col_idx)")
        .first()
    )
    assert extent == (9 * 16 * 16, 1, 16, 63)
    assert sorted(raster.grids.select("fire_id", "width", "height").collect()) == [
        (1, 96, 96),
        (2, 96, 96),
    ]


def test_tile_pruning_preserves_stats_after_downsampling_and_reprojection(
    spark, pyramid, basin
):
    tables = Tables(spark, "", {"dem_tiles": pyramid})
    settings = HazardSettings(dem_cell_size_m=70, ruggedness_window=5)
    pruned, unpruned = (
        load_dem(tables, settings, outlines).stored() for outlines in (basin, None)
    )
    assert pruned.cells().count() < unpruned.cells().count()
    assert_frames_equal(
        *(
            compute_basin_terrain_stats(dem, basin, (50, 90), 5)
            for dem in (pruned, unpruned)
        ),
        ["huc_id"],
    )


def test_cli_runs_from_tiles_with_input_path_overrides(
    spark, data_dir, world, tmp_path
):
    tables = Tables(spark, data_dir)
    write_tile_pyramid(
        read_burn(tables), f"{tmp_path}/burn", TileFormat(tile_size=24, factors=(4,))
    )
    write_tile_pyramid(
        read_dem(tables), f"{tmp_path}/dem", TileFormat(tile_size=16, factors=(2,))
    )
    table_by_option = {
        "rain": "rain_hours",
        "watersheds": "watersheds",
        "fires": "fires",
        "supplied-probs": "supplied_probs",
    }
    options = [
        f"--{option}={tables.path(name)}" for option, name in table_by_option.items()
    ]
    options += [
        f"--burn-tiles={tmp_path}/burn",
        f"--dem-tiles={tmp_path}/dem",
        "--provider=agency",
    ]
    main([f"{tmp_path}/nowhere", f"{tmp_path}/output", *options])
    basins = pd.read_parquet(f"{tmp_path}/output/basins")
    expected = world.supplied_scores()
    assert_frames_equal(basins[expected.columns], expected, ["huc_id"])
