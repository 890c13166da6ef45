"""Drainage properties computed from a cell's eight neighbours."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from burnshed.operators.raster import CELL_KEYS, Raster


class Direction(NamedTuple):
    """The offset to a neighbouring cell and its D8 code."""

    name: str
    south: int
    east: int
    code: int


# The eight directions with their standard D8 codes, clockwise from north. Ties are broken in this order.
DIRECTIONS = (
    Direction("n", -1, 0, 64),
    Direction("ne", -1, 1, 128),
    Direction("e", 0, 1, 1),
    Direction("se", 1, 1, 2),
    Direction("s", 1, 0, 4),
    Direction("sw", 1, -1, 8),
    Direction("w", 0, -1, 16),
    Direction("nw", -1, -1, 32),
)
TERMINAL, FLAT, PIT = 0, -1, -2

_DIRECTION_NAMES = [direction.name for direction in DIRECTIONS]


def fill_pits(dem: Raster) -> DataFrame:
    """Raise each cell that lies below eight valid neighbours to the lowest of them."""
    min_neighbour_sql = f"if({' + '.join(_DIRECTION_NAMES)} IS NULL, null, least({', '.join(_DIRECTION_NAMES)}))"
    return _with_neighbours(dem).selectExpr(
        *CELL_KEYS,
        "elevation",
        f"greatest(elevation, {min_neighbour_sql}) AS filled_elevation",
        f"({min_neighbour_sql} > elevation) IS TRUE AS is_pit",
    )


def compute_flow_direction(dem: Raster) -> DataFrame:
    """Compute each cell's D8 direction of steepest descent on the unfilled surface, or mark it as flat or pit.

    Distances are in the raster's native units, whether metres or degrees.
    """

    def distance_sql(direction: Direction) -> str:
        return (
            "sqrt(dx * dx + dy * dy)"
            if direction.south and direction.east
            else "dy" if direction.south else "dx"
        )

    slope_exprs = {
        f"drop_{direction.name}": f"(elevation - {direction.name}) / {distance_sql(direction)}"
        for direction in DIRECTIONS
    }
    when_clauses = " ".join(
        f"WHEN drop_{direction.name} = steepest THEN {direction.code}"
        for direction in DIRECTIONS
    )
    return with_receiver(
        _with_neighbours(dem)
        .selectExpr(
            *CELL_KEYS, *(f"{expr} AS {name}" for name, expr in slope_exprs.items())
        )
        .selectExpr("*", f"greatest({', '.join(slope_exprs)}, -1D) AS steepest")
        .selectExpr(
            *CELL_KEYS,
            f"CASE WHEN steepest < 0 THEN {PIT} WHEN steepest = 0 THEN {FLAT} {when_clauses} END AS flow_dir",
        )
    )


def with_receiver(cells: DataFrame) -> DataFrame:
    """Add ``to_row`` and ``to_col``, the cell that ``flow_dir`` points to, or null if there is none."""

    def offset_sql(axis: str) -> str:
        return f"CASE flow_dir {' '.join(f'WHEN {direction.code} THEN {getattr(direction, axis)}' for direction in DIRECTIONS)} END"

    return cells.selectExpr(
        "*",
        f"row_idx + {offset_sql('south')} AS to_row",
        f"col_idx + {offset_sql('east')} AS to_col",
    )


def _with_neighbours(dem: Raster) -> DataFrame:
    tiles = dem.tiles(margin=1)
    neighbour_exprs = (
        f"{tiles.neighbour_sql(direction.south, direction.east)} AS {direction.name}"
        for direction in DIRECTIONS
    )
    cells = tiles.positions().selectExpr(
        *CELL_KEYS,
        "dx",
        "dy",
        f"{tiles.neighbour_sql()} AS elevation",
        *neighbour_exprs,
    )
    return cells.where("elevation IS NOT NULL")
