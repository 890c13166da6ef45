import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from burnshed.functions.crs import (
    UTM_SOUTH,
    reproject_coordinates,
    reproject_points_sql,
    utm_crs,
)
from burnshed.functions.grid import corner_utm_zone
from burnshed.operators.raster import Raster
from burnshed.operators.regrid import fill_voids, build_overviews, reproject, resample
from burnshed.operators.terrain import slope
from burnshed.plans import rasters
from burnshed.sources.rasters import read_grids
from burnshed.sources.tables import Tables
from tests.brute.geodesy import GEOGRAPHIC_CRS_CODES, transform_coordinates
from tests.brute.grids import Grid
from tests.helpers import (
    CELL_KEY,
    assert_approx_quantile,
    assert_frames_equal,
    make_cell_table,
    write_input_file,
    make_df,
    make_raster,
    to_pandas,
)

CRS_CODES = (
    "EPSG:4326",
    "EPSG:5070",
    "EPSG:32610",
    "EPSG:32611",
    "EPSG:4269",
    "EPSG:26911",
    "EPSG:32711",
    "EPSG:3857",
)


def make_cells_with_coordinates(grids, coord_cols, value_col):
    cells = make_cell_table(grids, value_col)
    centres = [
        np.stack(grid.centres())[:, ~np.isnan(grid.values)] for grid in grids.values()
    ]
    return cells.assign(**dict(zip(coord_cols, np.concatenate(centres, axis=1))))[
        [*CELL_KEY, *coord_cols, value_col]
    ]


def make_values_with_gaps(seed, shape):
    rng = np.random.default_rng(seed)
    return np.where(rng.random(shape) < 0.1, np.nan, rng.integers(0, 1000, shape))


def test_transforms_between_all_crs_pairs_are_accurate_to_10_micrometres(spark):
    rng = np.random.default_rng(1)
    lon = rng.uniform(-126, -112, 20)
    lat = rng.uniform(-45, 70, 20)
    rows = [
        (source, target, *map(float, source_xy), *map(float, expected_xy))
        for source in CRS_CODES
        for target in CRS_CODES
        for source_xy, expected_xy in zip(
            transform_coordinates(lon, lat, CRS_CODES[0], source).T,
            transform_coordinates(lon, lat, CRS_CODES[0], target).T,
        )
    ]
    points = make_df(
        spark,
        rows,
        "source string, target string, a double, b double, want_x double, want_y double",
    )
    array_sql = reproject_points_sql(
        "array(struct(a AS x, b AS y))", "source", "target"
    )
    reprojected_df = reproject_coordinates(
        points, F.col("a"), F.col("b"), "source", "target"
    )
    for result in map(
        to_pandas, (reprojected_df, points.selectExpr("*", f"inline({array_sql})"))
    ):
        metres_per_unit = np.where(result.target.isin(GEOGRAPHIC_CRS_CODES), 111000, 1)
        error_m = (
            np.hypot(result.x - result.want_x, result.y - result.want_y)
            * metres_per_unit
        )
        assert error_m.max() < 1e-5
        assert (error_m[result.source == result.target] == 0).all()


def test_projection_origins(spark):
    points = make_df(
        spark,
        [("EPSG:5070", -96.0, 23.0), ("EPSG:32611", -117.0, 90.0)],
        "crs string, a double, b double",
    )
    albers, pole = (
        reproject_coordinates(points, F.col("a"), F.col("b"), "EPSG:4326", "crs")
        .select("x", "y")
        .collect()
    )
    assert tuple(albers) == pytest.approx((0, 0), abs=1e-6)
    # The meridian from the equator to the pole is 10,001,965.729 m long on WGS 84.
    assert tuple(pole) == pytest.approx((500000, 0.9996 * 10001965.729), abs=1e-3)


def test_reference_points_for_web_mercator_utm_south_and_nad83(spark):
    reference_points = [
        ("EPSG:3857", 180.0, 85.0511287798066, 20037508.3428, 20037508.3428),
        ("EPSG:3857", -90.0, -45.0, -10018754.1714, -5621521.4862),
        ("EPSG:32756", 153.0, 0.0, 500000.0, 10000000.0),
        ("EPSG:32756", 153.0, -90.0, 500000.0, 10000000 - 0.9996 * 10001965.72931),
        # The meridian from the equator to the pole is 0.08 mm shorter on GRS 80.
        ("EPSG:26911", -117.0, 90.0, 500000.0, 0.9996 * 10001965.72923),
        ("EPSG:4269", -117.5, 34.25, -117.5, 34.25),
    ]
    points = make_df(
        spark,
        reference_points,
        "crs string, a double, b double, want_x double, want_y double",
    )
    for point in reproject_coordinates(
        points, F.col("a"), F.col("b"), "EPSG:4326", "crs"
    ).collect():
        assert (point.x, point.y) == pytest.approx(
            (point.want_x, point.want_y), abs=3e-5
        )


def test_reprojects_each_raster_to_its_southern_utm_zone(spark):
    locations = {1: (150.3, -33.7, "EPSG:32756"), 2: (-71.2, -35.1, "EPSG:32719")}
    grids = {
        fire: Grid(make_values_with_gaps(fire, (30, 70)), "EPSG:4326", x, y, 3e-4, 3e-4)
        for fire, (x, y, _) in locations.items()
    }
    reprojected = reproject(
        make_raster(spark, grids),
        utm_crs(corner_utm_zone(), UTM_SOUTH),
        30,
        corners_only=True,
    )
    expected = {
        fire: grid.reprojected(locations[fire][2], 30) for fire, grid in grids.items()
    }
    assert_frames_equal(
        reprojected.cells().select(*CELL_KEY, "value"),
        make_cell_table(expected),
        CELL_KEY,
        0,
    )
    assert sorted(reprojected.grids.select("fire_id", "crs", "x0", "y0").collect()) == [
        (fire, grid.crs, grid.x0, grid.y0) for fire, grid in expected.items()
    ]


def test_unsupported_crs_fails(spark, tmp_path):
    with pytest.raises(ValueError, match="Unsupported CRS"):
        reproject(make_raster(spark, {1: Grid(np.ones((2, 2)))}), "EPSG:26945")
    write_input_file(
        tmp_path,
        "raster_grids",
        [(1, "dem", "EPSG:26945", 0.0, 0.0, 1.0, 1.0, 1, 1, None)],
    )
    with pytest.raises(Exception, match="Unsupported CRS: EPSG:26945"):
        read_grids(Tables(spark, str(tmp_path))).collect()


@pytest.mark.parametrize(
    "job, layer, name",
    [(rasters.burn_ingest, "dnbr", "dnbr"), (rasters.dem_ingest, "dem", "elevation")],
)
def test_ingest_stores_cells_headers_and_profile(
    spark, data_dir, world, tmp_path, job, layer, name
):
    grids = world.grids(layer, True)
    assert_frames_equal(
        job(spark, data_dir, str(tmp_path)),
        make_cells_with_coordinates(grids, ["longitude", "latitude"], name),
        CELL_KEY,
        1e-13,
    )
    stored = pd.read_parquet(tmp_path / "grids").merge(
        pd.read_parquet(tmp_path / "profile")
    )
    assert {
        row.fire_id: (row.x0, row.y0, (row.height, row.width), row.valid_cells)
        for row in stored.itertuples()
    } == {
        fire: (grid.x0, grid.y0, grid.values.shape, np.isfinite(grid.values).sum())
        for fire, grid in grids.items()
    }


def test_metric_reprojection(spark, data_dir, world):
    grids = {
        fire: grid.reprojected("EPSG:5070", 30, spare=3)
        for fire, grid in world.grids("dem").items()
    }
    expected = make_cells_with_coordinates(grids, ["x", "y"], "elevation").drop(
        columns=["row_idx", "col_idx"]
    )
    assert_frames_equal(
        rasters.dem_reproject_metric(spark, data_dir),
        expected,
        ["fire_id", "x", "y"],
        0,
    )


def test_resampling(spark, data_dir, world):
    expected = make_cell_table(
        {fire: grid.resampled(30) for fire, grid in world.grids("dem").items()},
        "elevation",
    )
    assert_frames_equal(rasters.dem_resample(spark, data_dir), expected, CELL_KEY)


def test_raster_quantiles_are_within_rank_error_bound(spark, data_dir, world):
    result = to_pandas(rasters.raster_quantiles_approx(spark, data_dir))
    assert len(result) == sum(
        np.isfinite(grid.values).any()
        for layer in ("dem", "dnbr")
        for grid in world.grids(layer).values()
    )
    for row in result.itertuples():
        values = world.grids(row.layer)[row.fire_id].values
        values = values[~np.isnan(values)]
        assert row.valid_cells == values.size
        for estimate, quantile in ((row.p02, 0.02), (row.p50, 0.5), (row.p98, 0.98)):
            assert_approx_quantile(estimate, values, quantile, 0.005)


def test_reprojection_across_tiles_from_utm_and_non_square_cells(spark, cluster_sized):
    grids = {
        1: Grid(
            make_values_with_gaps(1, (70, 135)),
            "EPSG:32611",
            300000.0,
            4000020.0,
            30.0,
            30.0,
        ),
        2: Grid(make_values_with_gaps(2, (66, 9)), dx=10.0, dy=45.0),
        3: Grid(make_values_with_gaps(3, (1, 1))),
        4: Grid(
            make_values_with_gaps(4, (5, 5)), "EPSG:4326", -118.0, 40.0, 0.001, 0.002
        ),
    }
    expected = make_cell_table(
        {fire: grid.reprojected() for fire, grid in grids.items()}
    )
    assert_frames_equal(
        reproject(make_raster(spark, grids)).cells().select(*CELL_KEY, "value"),
        expected,
        CELL_KEY,
        0,
    )


def test_reprojected_extent_covers_curved_edges_of_wide_raster(spark):
    grid = Grid(
        make_values_with_gaps(5, (4, 200)), "EPSG:4326", -101.0, 40.0, 0.05, 0.05
    )
    cells = reproject(make_raster(spark, {1: grid}), "EPSG:5070", 2000).cells()
    assert (
        cells.count()
        == np.isfinite(grid.reprojected("EPSG:5070", 2000, spare=20).values).sum()
    )


def test_cost_scales_with_populated_cells_not_declared_extent(spark):
    header = make_df(
        spark,
        [(1, "dem", "EPSG:5070", -2e6, 3e6, 1.0, 1.0, 2_000_000, 2_000_000, None)],
        "raster_grids",
    )
    block = [
        (1, 1_500_000 + row, 700_000 + col, 5.0)
        for row in range(10)
        for col in range(10)
    ]
    sparse_raster = Raster.from_cells(
        make_df(spark, block, "dem_cells"), header, "elevation"
    )
    assert 100 <= reproject(sparse_raster).cells().count() <= 140
    assert resample(sparse_raster, 1).cells().count() == 100


def test_upsampling_and_downsampling_across_tiles(spark):
    grids = {
        1: Grid(make_values_with_gaps(6, (130, 70)), dx=10.0, dy=25.0),
        2: Grid(make_values_with_gaps(7, (3, 67)), dx=90.0, dy=15.0),
        3: Grid(make_values_with_gaps(8, (65, 65))),
        4: Grid(np.ones((1, 1)), dx=10.0, dy=10.0),
    }
    result = to_pandas(
        resample(make_raster(spark, grids), 30).cells().select(*CELL_KEY, "value")
    )
    assert_frames_equal(
        result,
        make_cell_table({fire: grid.resampled(30) for fire, grid in grids.items()}),
        CELL_KEY,
    )
    assert_frames_equal(
        result.query("fire_id == 3"), make_cell_table({3: grids[3]}), CELL_KEY, 0
    )


def test_masks_invalid_values_and_drops_out_of_bounds_cells(spark):
    header = make_df(
        spark,
        [(1, "dem", "EPSG:5070", 0.0, 0.0, 1.0, 1.0, 6, 1, -9999.0)],
        "raster_grids",
    )
    in_bounds = [
        (1, 0, 0, 7.0),
        (1, 0, 0, 7.0),
        (1, 0, 1, -9999.0),
        (1, 0, 2, np.nan),
        (1, 0, 3, -np.inf),
        (1, 0, 4, None),
    ]
    out_of_bounds = [
        (1, 0, 6, 1.0),
        (1, 1, 0, 1.0),
        (1, -1, 0, 1.0),
        (1, 0, -3, 1.0),
        (2, 0, 0, 1.0),
    ]
    raster = Raster.from_cells(
        make_df(spark, in_bounds + out_of_bounds, "dem_cells"), header, "elevation"
    )
    assert dict(raster.listed_cells().select("col_idx", "value").collect()) == {
        0: 7.0,
        1: None,
        2: None,
        3: None,
        4: None,
    }
    assert raster.tiles().rows.first()["values"] == [7.0, None, None, None, None, None]
    assert dict(fill_voids(raster, 0).cells().select("col_idx", "value").collect()) == {
        0: 7.0,
        **dict.fromkeys(range(1, 6), 0.0),
    }


def test_overviews_average_source_cells_not_finer_overviews(spark):
    values = np.full((4, 4), np.nan)
    values[0, :3], values[3, 3] = (1, 2, 9), 100
    overviews = (
        build_overviews(make_raster(spark, {1: Grid(values)}), (2, 3, 4))
        .where("factor > 2")
        .select("factor", "valid_cells", "value")
    )
    assert sorted(map(tuple, overviews.collect())) == [
        (3, 1, 100.0),
        (3, 3, 4.0),
        (4, 4, 28.0),
    ]


def test_reprojection_preserves_plane_slope_for_any_source_grid(spark):
    def make_plane(crs, cell_size):
        (x0,), (y0,) = transform_coordinates([-120.0], [40.0], "EPSG:4326", crs)
        grid = Grid(np.empty((70, 90)), crs, float(x0), float(y0), cell_size, cell_size)
        x, y = transform_coordinates(*grid.centres(), crs, "EPSG:5070")
        grid.values = np.tan(np.radians(20)) * (
            0.6 * (x - x.mean()) + 0.8 * (y - y.mean())
        )
        return grid

    sources = [
        ("EPSG:4326", 1 / 2048),
        ("EPSG:4326", 1 / 4096),
        ("EPSG:32611", 45.0),
        ("EPSG:5070", 40.0),
    ]
    dem = make_raster(
        spark, {fire: make_plane(*source) for fire, source in enumerate(sources)}
    )
    slopes = (
        to_pandas(slope(reproject(dem, "EPSG:5070", 30, bilinear=True)))
        .groupby("fire_id")
        .slope_deg
    )
    assert slopes.quantile([0.2, 0.9]).tolist() == pytest.approx(
        [20] * 2 * len(sources), abs=0.01
    )
