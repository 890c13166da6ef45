"""Tests for collecting a basin's slope values in multi-cell patches."""

import numpy as np
import pytest

from burnshed.operators.raster import Raster
from burnshed.operators.terrain import compute_basin_terrain_stats, slope
from tests.helpers import box, make_df, make_outlines, to_pandas


def count_collect_list_input_rows(df):
    """Return the input row count of the last partial ``collect_list`` aggregation in the executed plan."""
    node = df._jdf.queryExecution().executedPlan()
    while "partial_collect_list" not in node.simpleString(100):
        node = node.children().head()
    node = node.children().head()
    while not node.metrics().contains("numOutputRows"):
        node = node.children().head()
    return node.metrics().apply("numOutputRows").value()


def test_exact_percentiles_aggregate_far_fewer_rows_than_cells(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    heights = np.random.default_rng(0).random((70, 70))
    cells = [
        (1, row, col, 50 * float(height))
        for (row, col), height in np.ndenumerate(heights)
        if height > 0.05
    ]
    grids = make_df(
        session,
        [(1, "dem", "EPSG:5070", 0.0, 700.0, 10.0, 10.0, 70, 70, None)],
        "raster_grids",
    )
    dem = Raster.from_cells(make_df(session, cells, "dem_cells"), grids, "elevation")
    stats = compute_basin_terrain_stats(
        dem,
        make_outlines(session, {"whole": [[box(0, 0, 700, 700)]]}),
        [0, 50, 90, 100],
    )
    (basin,) = stats.collect()
    slopes = to_pandas(slope(dem)).slope_deg
    actual = [
        basin.slope_p0,
        basin.slope_p50,
        basin.slope_p90,
        basin.slope_p100,
        basin.slope_mean,
    ]
    assert actual == pytest.approx(
        [*np.percentile(slopes, [0, 50, 90, 100]), slopes.mean()], rel=1e-12
    )
    assert count_collect_list_input_rows(stats) < heights.size / 10


def test_large_raster_is_repartitioned_by_cell_count(spark, monkeypatch, capsys):
    monkeypatch.setattr("burnshed.operators.terrain._CELLS_PER_TASK", 100)
    grids = make_df(
        spark,
        [(1, "dem", "EPSG:5070", 0.0, 400.0, 10.0, 10.0, 40, 40, None)],
        "raster_grids",
    )
    cells = [(1, row, col, 10.0 * col) for row, col in np.ndindex(40, 40)]
    dem = Raster.from_cells(make_df(spark, cells, "dem_cells"), grids, "elevation")
    outlines = make_outlines(
        spark, {"north": [[box(0, 200, 400, 400)]], "south": [[box(0, 0, 400, 200)]]}
    )
    stats = compute_basin_terrain_stats(dem, outlines, in_memory_values=1000)
    stats.explain()
    assert ", 16), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert [basin.slope_p90 for basin in stats.collect()] == pytest.approx([45, 45])
