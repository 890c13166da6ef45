"""Raster tiling for drainage computations, and the halo exchange of seam cells between tiles."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.operators.arrays import Arrays
from burnshed.operators.drainage.neighbours import DIRECTIONS
from burnshed.operators.raster import Raster
from burnshed.workspace import checkpoint

TILE_KEYS = ("fire_id", "tile_row", "tile_col")
DRAINAGE_TILE_SIZE = 512

# A cell's ID within its raster is row * ROW_STRIDE + column.
ROW_STRIDE = 1 << 32


class Tile:
    """A tile and its one-cell halo, stored as flattened arrays. A *slot* is an index into these arrays.

    ``own`` holds the slots of the tile's valid cells, and ``around`` their neighbours' slots, one row per direction.
    """

    def __init__(self, row: Arrays) -> None:
        self.row = row
        stride = row["stride"]
        self.slots = np.arange((row["tile_height"] + 2) * stride)
        local_row, local_col = np.divmod(self.slots, stride)
        self.cell = (local_row + row["top"] - 1) * ROW_STRIDE + (
            local_col + row["left"] - 1
        )
        self.elevation = self.layer("values")
        self.valid = ~np.isnan(self.elevation)
        self.is_own = (
            self.valid
            & (local_row > 0)
            & (local_row <= row["tile_height"])
            & (local_col > 0)
            & (local_col < stride - 1)
        )
        self.own = np.flatnonzero(self.is_own)
        self.steps = np.array(
            [[direction.south * stride + direction.east] for direction in DIRECTIONS]
        )
        self.around = self.own + self.steps
        self.is_exit = ~self.valid[self.around].all(axis=0)

    def layer(self, name: str) -> np.ndarray:
        """Return an array column as one double per slot, with NaN for missing values."""
        values = np.full(self.slots.size, np.nan)
        if self.row[name] is not None:
            values[: len(self.row[name])] = self.row[name]
        return values

    def received(self, name: str) -> tuple[np.ndarray, Arrays] | None:
        """Return the slots and fields of the seam cells that :func:`attach_seam_cells` added as ``name``, if any."""
        fields = self.row.get(name)
        return (
            None
            if fields is None
            else (np.searchsorted(self.cell, fields["cell"]), fields)
        )

    def locate(self, slots: np.ndarray) -> dict[str, np.ndarray]:
        """Return the raster ``row_idx`` and ``col_idx`` of the given slots."""
        return dict(
            zip(("row_idx", "col_idx"), np.divmod(self.cell[slots], ROW_STRIDE))
        )


def is_on_seam(cells: np.ndarray, size: int, height: int, width: int) -> np.ndarray:
    """Return a mask of the cells adjacent to a boundary between two ``size`` by ``size`` blocks."""

    def is_on_boundary(index: np.ndarray, extent: int) -> np.ndarray:
        offset = index % size
        return ((offset == 0) & (index > 0)) | (
            (offset == size - 1) & (index < extent - 1)
        )

    rows, cols = np.divmod(cells, ROW_STRIDE)
    return is_on_boundary(rows, height) | is_on_boundary(cols, width)


def build_drainage_tiles(dem: Raster, size: int) -> DataFrame:
    """Split the DEM into tiles with a one-cell halo, one row per :class:`Tile`."""
    return dem.tiles(margin=1, size=size).rows.withColumn("tile_size", F.lit(size))


def resolve_seams(
    tiles: DataFrame, dem: Raster, size: int, *phases: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``phases`` in order to the tiles of multi-tile rasters. Single-tile rasters have no seams and skip them."""
    has_seams = F.greatest("width", "height") > size
    if dem.grids.where(has_seams).isEmpty():
        return tiles
    tiles = checkpoint(tiles)
    resolved = tiles.where(has_seams)
    for phase in phases:
        resolved = phase(resolved)
    return tiles.where(~has_seams).unionByName(resolved, allowMissingColumns=True)


def replicate_seam_cells(seam_cells: DataFrame) -> DataFrame:
    """Replicate each seam cell to the tile that contains it (``is_own``) and to every tile it borders.

    ``seam_cells`` must have ``fire_id``, ``tile_size`` and ``cell``. Any other columns are passed through.
    """
    row_sql = f"(cell div {ROW_STRIDE})"
    col_sql = f"(cell % {ROW_STRIDE})"

    def explode_tile_indices(index_sql: str) -> str:
        return f"explode(sequence(int(greatest({index_sql} - 1, 0) div tile_size), int(({index_sql} + 1) div tile_size)))"

    return (
        seam_cells.selectExpr("*", f"{explode_tile_indices(row_sql)} AS tile_row")
        .selectExpr("*", f"{explode_tile_indices(col_sql)} AS tile_col")
        .selectExpr(
            "*",
            f"tile_row = {row_sql} div tile_size AND tile_col = {col_sql} div tile_size AS is_own",
        )
        .drop("tile_size")
    )


def collect_seam_cells(replicated_cells: DataFrame, name: str) -> DataFrame:
    """Collect :func:`replicate_seam_cells` output into an array ``name`` per tile, bounded by the tile's perimeter."""
    return replicated_cells.groupBy(*TILE_KEYS).agg(
        F.collect_list(F.struct(*replicated_cells.drop(*TILE_KEYS).columns)).alias(name)
    )


def attach_seam_cells(tiles: DataFrame, seam_cells: DataFrame, name: str) -> DataFrame:
    """Left join each tile to the seam cells in or adjacent to it, as the array column ``name``."""
    return tiles.join(
        collect_seam_cells(replicate_seam_cells(seam_cells), name),
        list(TILE_KEYS),
        "left",
    )
