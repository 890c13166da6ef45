import numpy as np
import pytest
from pyspark.sql import functions as F

from burnshed.functions.burn import GAP_FREE_RANGES, nbr, severity_code
from burnshed.operators.burn import (
    BANDS,
    align_bands,
    compute_basin_burn_stats,
    compute_burn_map,
)
from burnshed.plans import burn
from tests.brute.grids import Grid
from tests.helpers import assert_frames_equal, box, make_df, make_outlines, make_raster


def codes(spark, values, **options):
    df = make_df(spark, [(value,) for value in values], "dnbr double")
    return [
        row[0] for row in df.select(severity_code(F.col("dnbr"), **options)).collect()
    ]


def test_severity_lower_bounds_are_inclusive(spark):
    assert codes(spark, [-500, -250, 100, 270, 440, 660, 1299.9]) == [
        -2,
        -1,
        1,
        2,
        3,
        4,
        4,
    ]


def test_gaps_extremes_and_nulls_are_unburned_unless_ranges_are_gap_free(spark):
    values = [-501, -251, -101, 99, 269, 439, 659.5, 1300, None]
    assert codes(spark, values) == [0] * 9
    assert codes(spark, values, ranges=GAP_FREE_RANGES) == [0, 0, 0, 0, 1, 2, 3, 4, 0]


def test_later_range_takes_precedence_and_unknown_classes_are_rejected(spark):
    assert codes(spark, [5, 15], ranges={"high": (0, 20), "low": (10, 30)}) == [4, 1]
    with pytest.raises(ValueError, match="scorched"):
        codes(spark, [0], ranges={"scorched": (0, 1)})


def test_nbr_is_clipped_and_handles_zero_denominator(spark):
    bands = make_df(
        spark,
        [(0.5, 0.1), (0.0, 0.0), (0.2, -0.2), (-1e-10, 0.0), (None, 0.3)],
        "nir double, swir double",
    )
    ratios = [
        row[0] for row in bands.select(nbr(F.col("nir"), F.col("swir"))).collect()
    ]
    assert ratios == [pytest.approx(2 / 3), 0.0, 1.0, -1.0, None]


def test_bands_are_aligned_by_cell_centre_not_index(spark, cluster_sized):
    # CRS, origin and cell size of the two post-fire bands, keyed by fire ID.
    post_fire_grids = {
        1: ("EPSG:32611", 60.0, -30.0, 30.0),
        2: ("EPSG:32611", 15.0, 0.0, 30.0),
        3: ("EPSG:32612", 0.0, 0.0, 30.0),
        4: ("EPSG:32611", 0.0, 0.0, 90.0),
    }
    headers, tiles = [], []
    for fire_id, post_grid in post_fire_grids.items():
        for layer, value in zip(BANDS, (0.5, 0.1, 0.2, 0.4)):
            crs, x0, y0, size = (
                post_grid
                if layer.startswith("post")
                else ("EPSG:32611", 0.0, 0.0, 30.0)
            )
            headers.append((fire_id, layer, crs, x0, y0, size, size, 3, 3, -9999.0))
            tiles += [(fire_id, layer, 0, 0, [value] * 1024)] * 2
    cells = compute_burn_map(
        make_df(spark, tiles, "band_tiles"), make_df(spark, headers, "raster_grids")
    ).collect()
    assert sorted(cell[:3] for cell in cells) == [(1, 1, 2), (1, 2, 2), (4, 1, 1)]
    assert all(
        cell.dnbr == pytest.approx(1000) and cell.severity_code == 4 for cell in cells
    )


def test_bands_are_aligned_by_tile_without_per_cell_aggregation(spark, capsys):
    # The second band has twice the cell size, and its first cell is centred on row 1, column 3 of the first band.
    headers = [
        (1, "pre_nir", "EPSG:32611", 0.0, 0.0, 30.0, 30.0, 70, 70, -9999.0),
        (1, "pre_swir", "EPSG:32611", 75.0, -15.0, 60.0, 60.0, 32, 32, 5.0),
    ]
    tiles = [
        (1, "pre_nir", row, col, [3.0 * row + col] * 1024)
        for row in range(3)
        for col in range(3)
    ]
    tiles += [
        (1, "pre_swir", 0, 0, [float(i) for i in range(1024)]),
        (1, "pre_swir", 0, 0, [0.5, None, 0.5]),
    ]
    cells = align_bands(
        make_df(spark, tiles, "band_tiles"),
        make_df(spark, headers, "raster_grids"),
        BANDS[:2],
    )
    positions = {i: (1 + i // 32 * 2, 3 + i % 32 * 2) for i in range(1024) if i != 5}
    expected = [
        (1, row, col, row // 32 * 3 + col // 32, max(i, 0.5))
        for i, (row, col) in positions.items()
    ]
    cells.explain()
    assert not [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Aggregate" in line and "row_idx" in line
    ]
    assert sorted(map(tuple, cells.collect())) == expected


def test_basin_stats_match_hand_computed_values(spark):
    grid = Grid(
        np.array([[50.0, 200.0, 500.0, 700.0, np.nan]]),
        "EPSG:5070",
        0.0,
        100.0,
        200.0,
        100.0,
    )
    basins = make_outlines(
        spark,
        {
            "all": [[box(0, 0, 1000, 100)]],
            "one": [[box(410, 1, 411, 2)]],
            "void": [[box(800, 0, 900, 50)]],
        },
    )
    stats = {
        row.huc_id: row[2:]
        for row in compute_basin_burn_stats(
            make_raster(spark, {1: grid}), basins
        ).collect()
    }
    assert stats == {
        "all": pytest.approx(
            (4, 362.5, np.std([50, 200, 500, 700]), 700, 50, 25, 0.06)
        ),
        "one": pytest.approx((1, 500, 0, 500, 100, 0, 0.02)),
    }


def test_basin_stats_from_precomputed_dnbr(spark, data_dir, world):
    assert_frames_equal(
        burn.burn_basin_stats(spark, data_dir),
        world.burn_stats(world.grids("dnbr"), world.masks("dnbr")),
        ["huc_id"],
    )


def test_basin_stats_from_bands(spark, data_dir, world):
    grids = world.grids_of("pre_nir", world.sql("burn_map_from_bands"), "dnbr")
    assert_frames_equal(
        burn.burn_basin_stats_from_bands(spark, data_dir),
        world.burn_stats(grids, world.masks("pre_nir")),
        ["huc_id"],
    )
