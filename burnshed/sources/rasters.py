"""Readers for elevation rasters, burn maps and reflectance bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.functions.crs import ALBERS, LONLAT, normalize_crs
from burnshed.operators.partitioning import ensure_scan_parallelism
from burnshed.operators.raster import Raster
from burnshed.sources.tables import Tables
from burnshed.sources.tiles import WindowProvider, read_tile_raster


def read_grids(tables: Tables, *layers: str) -> DataFrame:
    """Read grid headers for ``layers`` (default: all). A missing CRS means Albers for elevation, otherwise lon/lat."""
    grids = tables.read("raster_grids")
    if layers:
        grids = grids.where(F.col("layer").isin(*layers))
    default_crs = F.when(F.col("layer") == "dem", ALBERS).otherwise(LONLAT)
    return grids.withColumn("crs", normalize_crs(F.col("crs"), default_crs))


def read_dem(tables: Tables, windows: WindowProvider | None = None) -> Raster:
    """Read each fire's elevation raster, in metres, on its native grid.

    If ``tables`` has a ``dem_tiles`` location, read from that pyramid and skip tiles outside ``windows``.
    """
    if "dem_tiles" in tables.locations:
        return read_tile_raster(tables.spark, tables.path("dem_tiles"), windows=windows)
    return Raster.from_cells(
        tables.read("dem_cells"), read_grids(tables, "dem"), "elevation"
    )


def read_burn(tables: Tables, windows: WindowProvider | None = None) -> Raster:
    """Read each fire's input dNBR raster on its native grid, using ``burn_tiles`` if set (see :func:`read_dem`)."""
    if "burn_tiles" in tables.locations:
        return read_tile_raster(
            tables.spark, tables.path("burn_tiles"), windows=windows
        )
    return Raster.from_cells(
        tables.read("burn_cells"), read_grids(tables, "dnbr"), "dnbr"
    )


def read_band_tiles(tables: Tables) -> DataFrame:
    """Read the raw reflectance tiles, including duplicates."""
    return ensure_scan_parallelism(tables.read("band_tiles"))
