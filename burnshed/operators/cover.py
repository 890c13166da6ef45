"""Spatial join between basin outlines and grid cells.

A basin touches a cell if their overlap has nonzero area. The join is a scanline fill: edges are
split by grid row, and a window function scans each row from west to east. The result is a table
of row *spans*, whose size scales with the perimeter of the outlines rather than their area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnshed.functions.geometry import reproject_geometry
from burnshed.functions.grid import HEADER_COLUMNS
from burnshed.functions.staging import with_columns_barrier
from burnshed.operators.partitioning import join_lookup, repartition_by_key

# Edges are partitioned into bands of this many grid rows before splitting, to spread a large outline across tasks.
_BAND_ROWS = 64
# Consecutive edges are shuffled together, in chains of at most this many.
_EDGES_PER_CHAIN = 32

# SQL template that evaluates an expression for every polygon edge, with endpoints a and b.
_TRANSFORM_EDGES_SQL = """
    flatten(transform(polygon, ring -> zip_with(
        slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) -> {})))
"""

# Slope and intercept of the line through an edge. Adding zero normalizes negative zero.
_SLOPE_SQL = "try_divide(b.y - a.y, b.x - a.x)"
_INTERCEPT_SQL = """
    CASE WHEN a.x = b.x THEN a.x WHEN a.y = b.y THEN a.y ELSE (a.y * b.x - b.y * a.x) / (b.x - a.x) END + 0D
"""
_EDGE_SQL = f"struct({_SLOPE_SQL} AS slope, {_INTERCEPT_SQL} AS intercept, a.x AS xa, a.y AS ya, b.x AS xb, b.y AS yb)"

# Both endpoints of every edge, sorted along its line. Consecutive pairs form the true boundary: a segment
# that is traced twice (a spike, or a hole that runs along the shell) bounds no area and cancels out.
_BOUNDARY_ENDS = """
    sort_array(CAST(
        arrays_zip(sides.slope || sides.slope, sides.intercept || sides.intercept,
                   sides.xa || sides.xb, sides.ya || sides.yb)
        AS array<struct<slope: double, intercept: double, x: double, y: double>>))
"""


def rasterize_basins(
    outlines: DataFrame, grids: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Rasterize each basin to row spans on its fire's grid.

    ``carried`` lists columns of either input to pass through. If a fire has several grids, these columns
    must uniquely identify each grid.
    """
    outlines_with_grid = join_lookup(outlines, grids, ["fire_id"], spread_by=["huc_id"])
    return rasterize_outlines(outlines_with_grid, ["huc_id", "fire_id", *carried])


def rasterize_outlines(outlines_with_grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return disjoint spans of touched cells, as ``row_idx``, ``first_col`` and ``last_col`` per key.

    Each row of ``outlines_with_grid`` has a ``geometry`` in ``outline_crs`` and a grid header. The result
    also has ``box_cells``, an upper bound on the number of cells that the outline touches.
    """
    preceding_window = (
        Window.partitionBy(*keys, "row_band", "row_idx")
        .orderBy("first_col", F.desc("last_col"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # No edge intersects the cells between a segment and the preceding ones. By the even-odd rule, they are inside
    # the basin if some polygon has crossed the row an odd number of times so far, leaving the running XOR nonzero.
    next_uncovered_col = F.max("last_col").over(preceding_window) + 1
    is_inside = F.bit_xor("crossing_mark").over(preceding_window) != 0
    first_col = F.when(is_inside, next_uncovered_col).otherwise(
        F.greatest("first_col", next_uncovered_col)
    )
    return (
        _split_edges_by_row(
            _edges(
                _explode_row_bands(_build_edge_chains(outlines_with_grid, keys), keys)
            ),
            keys,
        )
        .select(*keys, "box_cells", "row_idx", first_col.alias("first_col"), "last_col")
        .where("first_col <= last_col")
    )


def explode_spans(spans: DataFrame) -> DataFrame:
    """Expand spans to one row per cell."""
    return spans.selectExpr(
        "* EXCEPT (box_cells, first_col, last_col)",
        "explode(sequence(first_col, last_col)) AS col_idx",
    )


def _build_edge_chains(outlines_with_grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each boundary into chains of connected edges, with vertex coordinates in ``xs`` and ``ys``.

    Only collinear edges can overlap, so a polygon without any is used as is and skips the sort.
    """

    def bbox_cells_sql(axis: str, size: str, extent: str) -> str:
        return f"least((array_max(points.{axis}) - array_min(points.{axis})) / {size} + 2, {extent})"

    rings_sql = f"transform(polygon, ring -> struct(ring.x AS xs, ring.y AS ys, {_EDGES_PER_CHAIN} AS run, 0 AS gap))"
    endpoints_sql = f"transform(array({_TRANSFORM_EDGES_SQL.format(_EDGE_SQL)}), sides -> {_BOUNDARY_ENDS})"
    pairs_sql = f"transform({endpoints_sql}, ends -> struct(ends.x AS xs, ends.y AS ys, 1 AS run, 1 AS gap))"
    return (
        outlines_with_grid.where("geometry IS NOT NULL")
        .withColumn("geometry", reproject_geometry("geometry", "outline_crs", "crs"))
        .withColumn("points", F.expr("flatten(flatten(geometry))"))
        .withColumn(
            "box_cells",
            F.expr(
                f"{bbox_cells_sql('x', 'dx', 'width')} * {bbox_cells_sql('y', 'dy', 'height')}"
            ),
        )
        .selectExpr(
            *keys,
            *HEADER_COLUMNS,
            "box_cells",
            "posexplode_outer(geometry) AS (polygon_idx, polygon)",
        )
        .selectExpr("*", f"{_TRANSFORM_EDGES_SQL.format(_INTERCEPT_SQL)} AS lines")
        .selectExpr(
            "* EXCEPT (polygon, lines)",
            f"if(size(array_distinct(lines)) = size(lines), {rings_sql}, {pairs_sql}) AS chains",
        )
        .selectExpr("* EXCEPT (chains)", "inline_outer(chains)")
        .selectExpr("*", "explode(sequence(1, size(xs) - 1, run + gap)) AS i")
        .selectExpr(
            "* EXCEPT (xs, ys, run, gap, i)",
            "slice(xs, i, run + 1) AS xs",
            "slice(ys, i, run + 1) AS ys",
        )
    )


def _explode_row_bands(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replicate each edge chain to every ``row_band`` it crosses, or to all bands if a vertex failed to reproject."""
    north = "y0 - array_max(ys)"
    south = "y0 - array_min(ys)"
    banded = runs.selectExpr(
        "*", *_row_range_sql(f"nanvl({north}, 0D)", f"greatest({north}, {south})")
    ).selectExpr(
        "* EXCEPT (crs, first_row, last_row)",
        f"""explode(if(first_row <= last_row,
                       sequence(first_row div {_BAND_ROWS}, last_row div {_BAND_ROWS}), array())) AS row_band""",
    )
    # Exclude floating-point keys: Spark would not recognize that partitioning as the one the scanline window needs.
    partition_keys = (
        name
        for name, dtype in runs.select(*keys).dtypes
        if dtype not in ("float", "double")
    )
    return repartition_by_key(banded, *partition_keys, "row_band")


def _edges(runs: DataFrame) -> DataFrame:
    """Return the edges that cross each chain's band, with ``first_row`` and ``last_row`` clipped to that band.

    Coordinates are offsets east (``x1``, ``x2``) and south (``y1``, ``y2``) of the grid origin.
    """
    exploded = runs.selectExpr("*", "explode(sequence(0, size(xs) - 2)) AS i")
    # Orient edges eastward (northward if vertical) so that rounding does not depend on a ring's winding order.
    edges = (
        with_columns_barrier(
            exploded,
            turn="if(xs[i] > xs[i + 1] OR xs[i] = xs[i + 1] AND ys[i] > ys[i + 1], 1, 0)",
        )
        .selectExpr("*", "i + turn AS a", "i + 1 - turn AS b")
        .selectExpr(
            "*",
            "xs[a] - x0 AS x1",
            "y0 - ys[a] AS y1",
            "xs[b] - x0 AS x2",
            "y0 - ys[b] AS y2",
        )
        .selectExpr("*", *_row_range_sql("least(y1, y2)", "greatest(y1, y2)"))
    )
    return with_columns_barrier(
        edges,
        first_row=f"int(greatest(first_row, row_band * {_BAND_ROWS}))",
        last_row=f"int(least(last_row, (row_band + 1) * {_BAND_ROWS} - 1))",
    ).where("first_row <= last_row AND (x1 != x2 OR y1 != y2)")


def _row_range_sql(north: str, south: str) -> tuple[str, str]:
    """Build SQL for the ``first_row`` and ``last_row`` whose interior overlaps a range of offsets south of the origin."""
    first, last = (
        _clamp_to_grid_sql(f"({offset})", "dy", "height") for offset in (north, south)
    )
    return f"int(floor({first})) AS first_row", f"int(ceil({last})) - 1 AS last_row"


def _split_edges_by_row(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split edges into one segment per grid row, with the range of columns whose interior it intersects.

    The range is empty if the segment lies on a column border. A segment that crosses the row's centre
    line has a hash of its polygon index as its ``crossing_mark``.
    """

    def clipped_x_sql(endpoint: int) -> str:
        y = f"least(greatest(y{endpoint}, row_idx * dy), (row_idx + 1D) * dy)"
        return f"if(y1 = y2 OR y{endpoint} = {y}, x{endpoint}, x1 + ({y} - y1) * (x2 - x1) / (y2 - y1))"

    return (
        edges.selectExpr("*", "explode(sequence(first_row, last_row)) AS row_idx")
        .selectExpr(
            "*", f"{clipped_x_sql(1)} AS start_x", f"{clipped_x_sql(2)} AS end_x"
        )
        .selectExpr(
            *keys,
            "box_cells",
            "row_band",
            "row_idx",
            f"int(floor({_clamp_to_grid_sql('least(start_x, end_x)', 'dx', 'width')})) AS first_col",
            f"int(ceil({_clamp_to_grid_sql('greatest(start_x, end_x)', 'dx', 'width')})) - 1 AS last_col",
            """if((y1 <= (row_idx + 0.5D) * dy) != (y2 <= (row_idx + 0.5D) * dy), xxhash64(polygon_idx), 0)
               AS crossing_mark""",
        )
    )


def _clamp_to_grid_sql(offset: str, size: str, extent: str) -> str:
    return f"least(greatest({offset} / {size}, 0), {extent})"
