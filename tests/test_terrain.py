import numpy as np
import pandas as pd
import pytest

from burnshed.operators.terrain import (
    compute_aspect,
    compute_basin_terrain_stats,
    ruggedness,
    slope,
    compute_slope_by_severity,
)
from burnshed.plans import terrain
from burnshed.sources.rasters import read_burn, read_dem
from burnshed.sources.tables import Tables
from burnshed.sources.watersheds import read_outlines
from tests.brute.grids import Grid, classify_severity
from tests.helpers import (
    CELL_KEY,
    assert_approx_quantile,
    assert_frames_equal,
    box,
    make_cell_table,
    make_outlines,
    make_raster,
    to_pandas,
)


@pytest.fixture(scope="module")
def awkward_grids():
    """Return edge-case grids: one multi-tile grid with nodata on tile boundaries, and several smaller than a window."""
    rng = np.random.default_rng(2)
    multi_tile = np.where(
        rng.random((129, 70)) < 0.01, np.nan, rng.integers(0, 50, (129, 70))
    )
    multi_tile[64, 64] = multi_tile[63, 10] = np.nan
    shapes = [(1, 1), (1, 5), (5, 1), (2, 2), (2, 3)]
    return {
        0: Grid(multi_tile, dx=10.0, dy=20.0),
        **{
            i: Grid(rng.integers(0, 9, shape) * 1.0)
            for i, shape in enumerate(shapes, 1)
        },
    }


@pytest.fixture(scope="module")
def basin_stats(world):
    return world.terrain_stats(world.grids("dem"), world.masks("dem"))


def test_slope_handles_tile_boundaries_edges_and_nodata(spark, awkward_grids):
    expected = make_cell_table(
        {fire_id: Grid(grid.slope()) for fire_id, grid in awkward_grids.items()},
        "slope_deg",
    )
    assert_frames_equal(
        slope(make_raster(spark, awkward_grids)).select(*CELL_KEY, "slope_deg"),
        expected,
        CELL_KEY,
    )


@pytest.mark.parametrize("window", [1, 3, 9])
def test_ruggedness_reflect_padding_handles_any_window_size(
    spark, awkward_grids, window
):
    expected = make_cell_table(
        {
            fire_id: Grid(grid.ruggedness(window))
            for fire_id, grid in awkward_grids.items()
        },
        "tri",
    )
    assert_frames_equal(
        ruggedness(make_raster(spark, awkward_grids), tri=window).dropna(),
        expected,
        CELL_KEY,
    )


def test_even_ruggedness_window_is_rejected(spark, data_dir):
    with pytest.raises(ValueError, match="odd"):
        terrain.ruggedness_cells(spark, data_dir, window=4)


def test_aspect_of_planes(spark):
    rows, cols = np.indices((3, 3)) * 30.0
    planes = {
        1: Grid(cols),
        2: Grid(rows),
        3: Grid(-cols),
        4: Grid(-rows),
        5: Grid(cols - rows),
        6: Grid(rows * 0 + 7),
    }
    bearings = (
        compute_aspect(make_raster(spark, planes))
        .select("fire_id", "aspect_deg", "uphill_deg")
        .distinct()
        .collect()
    )
    assert sorted(map(tuple, bearings)) == [
        (1, 270, 90),
        (2, 0, 180),
        (3, 90, 270),
        (4, 180, 0),
        (5, 225, 45),
        (6, -1, -1),
    ]


def test_nodata_is_excluded_per_layer(spark):
    values = np.indices((3, 3))[1] * 30.0
    values[1, 1] = np.nan
    dem = make_raster(spark, {1: Grid(values, x0=0.0, y0=90.0)})
    basins = make_outlines(spark, {"middle": [[box(40, 40, 50, 50)]]})
    assert compute_basin_terrain_stats(dem, basins, percentiles=[12.5]).drop(
        "huc_id", "fire_id"
    ).first().asDict() == {
        "slope_p12_5": 45.0,
        "slope_mean": 45.0,
        "elevation_mean": None,
        "elevation_range": None,
        "tri_mean": None,
    }


def test_basin_stats(spark, data_dir, basin_stats):
    assert_frames_equal(
        terrain.terrain_basin_stats(spark, data_dir), basin_stats, ["huc_id"]
    )


def test_percentiles_match_for_basins_above_in_memory_limit(
    spark, data_dir, basin_stats, cluster_sized
):
    tables = Tables(spark, data_dir)
    assert_frames_equal(
        compute_basin_terrain_stats(
            read_dem(tables), read_outlines(tables), in_memory_values=300
        ),
        basin_stats,
        ["huc_id"],
    )


def test_approx_percentiles_are_within_rank_error(spark, data_dir, world, basin_stats):
    result = to_pandas(
        terrain.terrain_basin_percentiles_approx(spark, data_dir)
    ).set_index("huc_id")
    assert set(result.index) == set(basin_stats.huc_id)
    slopes = {fire_id: grid.slope() for fire_id, grid in world.grids("dem").items()}
    for basin, mask in world.masks("dem"):
        if basin.huc_id in result.index:
            row = result.loc[basin.huc_id]
            values = pd.Series(slopes[basin.fire_id][mask]).dropna()
            assert row.slope_count == len(values)
            for percentile in (50, 75, 90):
                assert_approx_quantile(
                    row[f"slope_p{percentile}"], values, percentile / 100, 0.01
                )


def test_slope_by_severity(spark, data_dir, world):
    rows = []
    for fire_id, dem in world.grids("dem").items():
        if fire_id in world.grids("dnbr"):
            slopes = dem.slope()
            dnbr = world.grids("dnbr")[fire_id].sampled_on(dem)
            valid_mask = ~np.isnan(slopes + dnbr)
            for code, values in pd.Series(slopes[valid_mask]).groupby(
                classify_severity(dnbr[valid_mask])
            ):
                rows.append(
                    (
                        fire_id,
                        code,
                        len(values),
                        values.mean(),
                        np.percentile(values, 90),
                    )
                )
    expected = pd.DataFrame(
        rows,
        columns=["fire_id", "severity_code", "cell_count", "slope_mean", "slope_p90"],
    )
    tables = Tables(spark, data_dir)
    sort_based_result = compute_slope_by_severity(
        read_dem(tables), read_burn(tables), in_memory_values=2000
    )
    for result in (terrain.slope_by_severity(spark, data_dir), sort_based_result):
        assert_frames_equal(result, expected, ["fire_id", "severity_code"])
