"""Raster grid header expressions: ``crs``, origin ``x0``/``y0``, cell size ``dx``/``dy``, ``width``, ``height``.

The origin is the north-west corner; rows increase southward and columns eastward. Cells include their west and
north edges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from burnshed.functions.crs import LONLAT, reproject_points_sql, utm_zone

HEADER_COLUMNS = ("crs", "x0", "y0", "dx", "dy", "width", "height")
HEADER_SCHEMA = (
    "crs string, x0 double, y0 double, dx double, dy double, width int, height int"
)

# Ground distance per degree: an approximation for cell sizes and areas, and more precise values for gradients.
METRES_PER_DEGREE = 111000
METRES_PER_DEGREE_LONGITUDE = 111320
METRES_PER_DEGREE_LATITUDE = 110540


def cell_centre(prefix: str = "") -> tuple[Column, Column]:
    """Return the centre x and y of cell ``row_idx``, ``col_idx``. ``prefix`` is prepended to header column names."""
    return F.expr(f"{prefix}x0 + (col_idx + 0.5D) * {prefix}dx"), F.expr(
        f"{prefix}y0 - (row_idx + 0.5D) * {prefix}dy"
    )


def point_to_cell(prefix: str = "") -> tuple[Column, Column]:
    """Return the row and column index of the cell containing point ``x``, ``y``. Indices may be out of bounds."""
    return F.expr(f"floor(({prefix}y0 - y) / {prefix}dy)"), F.expr(
        f"floor((x - {prefix}x0) / {prefix}dx)"
    )


def corner_utm_zone() -> Column:
    """Return the UTM zone number of the grid's north-west corner."""
    return utm_zone(
        F.expr(reproject_points_sql("array(struct(x0 AS x, y0 AS y))", "crs", LONLAT))[
            0
        ]["x"]
    )


def ground_cell_size() -> dict[str, Column]:
    """Return ``cell_x_m`` and ``cell_y_m``, the cell dimensions in metres at the grid's central latitude."""
    cell_width_sql = (
        f"dx * {METRES_PER_DEGREE_LONGITUDE} * cos(radians(y0 - height * dy / 2))"
    )
    return {
        "cell_x_m": F.expr(f"if(crs = '{LONLAT}', {cell_width_sql}, dx)"),
        "cell_y_m": F.expr(
            f"if(crs = '{LONLAT}', dy * {METRES_PER_DEGREE_LATITUDE}, dy)"
        ),
    }


def cell_area_km2() -> Column:
    """Return the cell area. Longitude/latitude cells are treated as squares of side ``dx``, regardless of latitude."""
    return F.expr(
        f"if(crs = '{LONLAT}', pow(dx * {METRES_PER_DEGREE // 1000}, 2), dx * dy / 1e6)"
    )
