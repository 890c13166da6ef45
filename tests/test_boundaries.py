"""Tests that rasterization only resolves the boundary of polygons that may have retraced edges."""

import math

from burnshed.operators import cover
from tests.helpers import make_df, make_outlines

TRIANGLE = [[5, 6], [34, 7], [6, 33], [5, 6]]
TRIANGLE_CELLS = {
    (0, 0),
    (1, 0),
    (1, 1),
    (2, 0),
    (2, 1),
    (2, 2),
    (2, 3),
    (3, 0),
    (3, 1),
    (3, 2),
    (3, 3),
}


def touched(spark, ring):
    grids = make_df(
        spark,
        [(1, "dem", "EPSG:5070", 0.0, 40.0, 10.0, 10.0, 8, 4, None)],
        "raster_grids",
    )
    cells = cover.explode_spans(
        cover.rasterize_basins(make_outlines(spark, {"basin": [[ring]]}), grids)
    )
    return sorted((cell.row_idx, cell.col_idx) for cell in cells.collect())


def test_simple_polygon_is_rasterized_without_sorting_edges(spark, monkeypatch):
    guarded_expr = (
        f"if(assert_true(size(sides) = 0) IS NULL, {cover._BOUNDARY_ENDS}, null)"
    )
    monkeypatch.setattr(cover, "_BOUNDARY_ENDS", guarded_expr)
    assert (
        touched(spark, TRIANGLE)
        == touched(spark, TRIANGLE[::-1])
        == sorted(TRIANGLE_CELLS)
    )


def test_spike_collinear_with_origin_adds_no_cells(spark):
    spiked_ring = [[5, 6], [34, 7], [68, 14], [34, 7], [6, 33], [5, 6]]
    assert touched(spark, spiked_ring) == sorted(TRIANGLE_CELLS)


def test_edges_are_shuffled_in_batches_and_cover_the_same_cells(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    angles = [2 * math.pi * (i + 0.3) / 1000 for i in range(1000)]
    ring = [
        [1000 + 903 * math.cos(angle), 1000 + 903 * math.sin(angle)] for angle in angles
    ]
    grids = make_df(
        session,
        [(1, "dem", "EPSG:5070", 0.0, 2000.0, 10.0, 10.0, 200, 200, None)],
        "raster_grids",
    )
    cells = cover.explode_spans(
        cover.rasterize_basins(
            make_outlines(session, {"round": [[ring + ring[:1]]]}), grids
        )
    )
    actual = sorted((cell.row_idx, cell.col_idx) for cell in cells.collect())
    offsets = [max(index - 100, 99 - index) * 10 for index in range(200)]
    assert actual == [
        (row, col)
        for row in range(200)
        for col in range(200)
        if math.hypot(offsets[row], offsets[col]) < 903
    ]
    plan_node = cells._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() < 50
