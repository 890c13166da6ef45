"""Jobs that derive slope and ruggedness from the elevation rasters, each on its native grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from burnshed.operators import terrain
from burnshed.operators.raster import CELL_KEYS
from burnshed.operators.terrain import RUGGEDNESS_WINDOW, SLOPE_PERCENTILES
from burnshed.sources.rasters import read_burn, read_dem
from burnshed.sources.tables import Tables
from burnshed.sources.watersheds import read_outlines


def slope_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's gradient and slope in degrees."""
    return terrain.slope(read_dem(Tables(spark, data_dir))).select(
        *CELL_KEYS, "grad_x", "grad_y", "slope_deg"
    )


def aspect_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's downslope (aspect) and upslope compass directions."""
    return terrain.compute_aspect(read_dem(Tables(spark, data_dir)))


def ruggedness_cells(
    spark: SparkSession,
    data_dir: str,
    window: int = RUGGEDNESS_WINDOW,
    wide_window: int = 7,
) -> DataFrame:
    """Compute each cell's terrain ruggedness index at two window sizes, dropping cells where ``tri`` is null."""
    dem = read_dem(Tables(spark, data_dir))
    return terrain.ruggedness(dem, tri=window, tri_wide=wide_window).where(
        "tri IS NOT NULL"
    )


def terrain_basin_stats(
    spark: SparkSession, data_dir: str, percentiles: Sequence[float] = SLOPE_PERCENTILES
) -> DataFrame:
    """Compute slope, relief and ruggedness statistics per basin, with exact slope percentiles."""
    tables = Tables(spark, data_dir)
    return terrain.compute_basin_terrain_stats(
        read_dem(tables), read_outlines(tables), percentiles
    )


def terrain_basin_percentiles_approx(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[float] = SLOPE_PERCENTILES,
    rank_error: float = 0.01,
) -> DataFrame:
    """Estimate slope percentiles per basin within ``rank_error``, avoiding a full sort of very large basins."""
    tables = Tables(spark, data_dir)
    return terrain.estimate_basin_slope_percentiles(
        read_dem(tables), read_outlines(tables), percentiles, rank_error
    )


def slope_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate slope by fire and severity class, to show whether steeper terrain burned more severely."""
    tables = Tables(spark, data_dir)
    return terrain.compute_slope_by_severity(read_dem(tables), read_burn(tables))
