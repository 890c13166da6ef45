"""Tests that basin values are rasterized per span rather than per cell."""

from burnshed.operators.cover import rasterize_basins
from burnshed.plans.hazard_map import rasterize_basin_values
from tests.helpers import box, make_df, make_outlines


def test_rasterizes_max_value_without_exploding_to_cells(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    grids_df = make_df(
        session,
        [(1, "dem", "EPSG:5070", 0.0, 40.0, 10.0, 10.0, 100, 4, None)],
        "raster_grids",
    )
    boxes = {
        "low": box(35, 5, 1200, 35),
        "high": box(160, 10, 475, 30),
        "unscored": box(0, 0, 900, 40),
    }
    outlines_df = make_outlines(
        session, {name: [[ring]] for name, ring in boxes.items()}
    )
    scores_df = make_df(
        session,
        [("low", 1.5), ("high", 7.0), ("unscored", None)],
        "huc_id string, score double",
    )
    cells_df = rasterize_basin_values(outlines_df, scores_df, "score", grids_df).cells()
    expected = {
        (row, col): 7.0 if row in (1, 2) and 16 <= col < 48 else 1.5
        for row in range(4)
        for col in range(3, 100)
    }
    assert {
        (cell.row_idx, cell.col_idx): cell.value for cell in cells_df.collect()
    } == expected
    plan_node = cells_df._jdf.queryExecution().executedPlan()
    while "partial_max" not in plan_node.simpleString(100):
        plan_node = plan_node.children().head()
    while plan_node.nodeName() != "Generate":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numOutputRows").value() < len(expected) / 5


def test_passthrough_column_adds_no_shuffle(spark, capsys):
    grids_df = make_df(
        spark,
        [(1, "dem", "EPSG:5070", 0.0, 40.0, 10.0, 10.0, 100, 4, None)],
        "raster_grids",
    )
    scored_df = make_outlines(spark, {"basin": [[box(35, 5, 900, 35)]]}).selectExpr(
        "*", "fire_id / 2 AS score"
    )
    shuffle_counts = []
    for passthrough_cols in ([], ["score"]):
        rasterize_basins(scored_df, grids_df, passthrough_cols).explain()
        shuffle_counts.append(capsys.readouterr().out.count(" Exchange "))
    assert shuffle_counts[0] == shuffle_counts[1]
