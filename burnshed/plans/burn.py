"""Jobs that map burn severity and aggregate it per fire and per basin."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.functions.burn import (
    GAP_FREE_RANGES,
    STANDARD_RANGES,
    ClassRanges,
    severity_code,
    severity_class_name,
)
from burnshed.operators.burn import (
    BANDS,
    compute_basin_burn_stats,
    compute_burn_map,
    compute_nbr,
    compute_severity_areas,
)
from burnshed.operators.raster import CELL_KEYS, Raster
from burnshed.sinks.rasters import write_cells
from burnshed.sources.rasters import read_band_tiles, read_burn, read_grids
from burnshed.sources.tables import Tables
from burnshed.sources.watersheds import read_outlines
from burnshed.workspace import make_unique_path

SEVERITY_SCHEMES = {"standard": STANDARD_RANGES, "gap_free": GAP_FREE_RANGES}


def nbr_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pre-fire and post-fire normalized burn ratio (NBR) of every cell with imagery."""
    tables = Tables(spark, data_dir)
    tiles = read_band_tiles(tables)
    grids = read_grids(tables, *BANDS)
    return compute_nbr(tiles, grids, "pre").unionByName(
        compute_nbr(tiles, grids, "post")
    )


def burn_map_from_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: ClassRanges = STANDARD_RANGES,
) -> DataFrame:
    """Compute and write each fire's dNBR and severity rasters from its four reflectance bands."""
    tables = Tables(spark, data_dir)
    cells = compute_burn_map(
        read_band_tiles(tables), read_grids(tables, *BANDS), ranges
    )
    return write_cells(
        cells,
        read_grids(tables, BANDS[0]),
        "dnbr",
        output_dir or make_unique_path(spark, "burn-map"),
    )


def severity_class(
    spark: SparkSession, data_dir: str, ranges: ClassRanges = STANDARD_RANGES
) -> DataFrame:
    """Classify every input burn cell by severity. Nodata cells are classified as unburned."""
    cells = (
        read_burn(Tables(spark, data_dir))
        .listed_cells()
        .selectExpr(*CELL_KEYS, "value AS dnbr")
    )
    classified = cells.withColumn("severity_code", severity_code(F.col("dnbr"), ranges))
    return classified.withColumn(
        "severity_name", severity_class_name(F.col("severity_code"))
    )


def severity_area_by_fire(
    spark: SparkSession,
    data_dir: str,
    schemes: Mapping[str, ClassRanges] = SEVERITY_SCHEMES,
) -> DataFrame:
    """Compute each fire's area per severity class under each classification scheme."""
    return compute_severity_areas(read_burn(Tables(spark, data_dir)), schemes)


def burn_basin_stats(
    spark: SparkSession, data_dir: str, ranges: ClassRanges = STANDARD_RANGES
) -> DataFrame:
    """Compute burn severity statistics per basin from the input burn maps."""
    tables = Tables(spark, data_dir)
    return compute_basin_burn_stats(read_burn(tables), read_outlines(tables), ranges)


def burn_basin_stats_from_bands(
    spark: SparkSession, data_dir: str, ranges: ClassRanges = STANDARD_RANGES
) -> DataFrame:
    """Compute burn severity statistics per basin directly from imagery, for use before a burn map is available."""
    tables = Tables(spark, data_dir)
    cells = compute_burn_map(read_band_tiles(tables), read_grids(tables, *BANDS))
    burn = Raster.from_cells(cells, read_grids(tables, BANDS[0]).drop("nodata"), "dnbr")
    return compute_basin_burn_stats(burn, read_outlines(tables), ranges)
