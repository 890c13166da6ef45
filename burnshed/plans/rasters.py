"""Jobs that load, regrid, catalogue and publish rasters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.functions.burn import severity_code
from burnshed.functions.crs import ALBERS, LONLAT
from burnshed.functions.grid import cell_centre
from burnshed.operators.burn import BANDS, unpack_band_cells
from burnshed.operators.ordering import estimate_percentiles
from burnshed.operators.profile import profile_rasters
from burnshed.operators.raster import CELL_KEYS, Raster
from burnshed.operators.regrid import (
    OVERVIEW_FACTORS,
    fill_voids,
    build_overviews,
    reproject,
    resample,
)
from burnshed.sinks.rasters import (
    TileFormat,
    read_tiles,
    write_cells,
    write_tile_pyramid,
)
from burnshed.sources.rasters import read_burn, read_dem, read_grids
from burnshed.sources.tables import Tables
from burnshed.workspace import run_concurrently, make_unique_path, temporary_stages

COMMON_CELL_SIZE_M = 30.0


def burn_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crs: str = LONLAT,
    fill_value: float | None = None,
) -> DataFrame:
    """Write the source burn rasters in a common CRS, with nodata cells dropped or set to ``fill_value``."""
    with temporary_stages(spark):
        burn = reproject(read_burn(Tables(spark, data_dir)), crs)
        burn = burn if fill_value is None else fill_voids(burn, fill_value)
        return _write_raster(
            burn, "dnbr", crs, output_dir or make_unique_path(spark, "burn")
        )


def dem_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crs: str = LONLAT,
    cell_size_m: float | None = None,
) -> DataFrame:
    """Write the elevation rasters in a common CRS, optionally resampled to ``cell_size_m``."""
    with temporary_stages(spark):
        dem = reproject(
            read_dem(Tables(spark, data_dir)),
            crs,
            cell_size_m,
            bilinear=cell_size_m is not None,
        )
        return _write_raster(
            dem, "elevation", crs, output_dir or make_unique_path(spark, "dem")
        )


def dem_reproject_metric(
    spark: SparkSession, data_dir: str, cell_size_m: float = COMMON_CELL_SIZE_M
) -> DataFrame:
    """Return elevation by cell centre in Albers equal-area metres, for accurate slopes and areas."""
    x, y = cell_centre()
    cells = reproject(read_dem(Tables(spark, data_dir)), ALBERS, cell_size_m).cells()
    return cells.select(
        "fire_id", x.alias("x"), y.alias("y"), F.col("value").alias("elevation")
    )


def dem_resample(
    spark: SparkSession, data_dir: str, cell_size_m: float = COMMON_CELL_SIZE_M
) -> DataFrame:
    """Resample the elevation rasters to a common cell size, keeping each raster's CRS."""
    return (
        resample(read_dem(Tables(spark, data_dir)), cell_size_m)
        .cells()
        .selectExpr(*CELL_KEYS, "value AS elevation")
    )


def raster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raster's shape, cell size and value range for data quality checks before a run."""
    tables = Tables(spark, data_dir)
    tiles = tables.read("band_tiles").dropDuplicates(
        ["fire_id", "layer", "tile_row", "tile_col"]
    )
    cells = _load_layer_values(tables).unionByName(
        unpack_band_cells(tiles, read_grids(tables, *BANDS)).select(
            "fire_id", "layer", "value"
        )
    )
    return profile_rasters(read_grids(tables), cells, "value", ["fire_id", "layer"])


def raster_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (2, 50, 98),
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate elevation and dNBR percentiles, giving outlier-robust ranges for quality checks and colour scales."""
    quantiles = {f"p{percentile:02d}": percentile / 100 for percentile in percentiles}
    values = _load_layer_values(Tables(spark, data_dir))
    return estimate_percentiles(
        values,
        ["fire_id", "layer"],
        "value",
        quantiles,
        rank_error,
        count="valid_cells",
    )


def overview_pyramid(
    spark: SparkSession, data_dir: str, factors: Sequence[int] = OVERVIEW_FACTORS
) -> DataFrame:
    """Build mean dNBR overviews at each downsampling factor, for zoomed-out maps."""
    return build_overviews(
        read_burn(Tables(spark, data_dir)), factors
    ).withColumnRenamed("value", "mean_dnbr")


def tiled_raster_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish elevation as a tile pyramid, then read it back and return per-tile statistics."""
    output_dir = output_dir or make_unique_path(spark, "dem-tiles")
    write_tile_pyramid(read_dem(Tables(spark, data_dir)), output_dir)
    tile_cols = (
        "fire_id",
        "factor",
        "tile_row",
        "tile_col",
        "tile_height",
        "tile_width",
    )
    return (
        read_tiles(spark, output_dir)
        .selectExpr(*tile_cols, "nodata", "explode(values) AS value")
        .where("value != nodata")
        .groupBy(*tile_cols)
        .agg(
            F.count("*").alias("valid_cells"),
            *(
                F.expr(f"{stat}(double(value)) AS {stat}_value")
                for stat in ("min", "max", "mean")
            ),
        )
    )


def burn_raster_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dnbr_format: TileFormat = TileFormat("int16", nodata=-9999, tile_size=256),
    severity_format: TileFormat = TileFormat("int8", nodata=-128, tile_size=256),
) -> DataFrame:
    """Publish the ``dnbr`` and ``severity`` tile pyramids, then read them back and return per-tile statistics."""
    output_dir = output_dir or make_unique_path(spark, "burn-tiles")

    def publish_pyramid(
        product: str, raster: Raster, tile_format: TileFormat
    ) -> DataFrame:
        write_tile_pyramid(raster, f"{output_dir}/{product}", tile_format)
        return read_tiles(spark, f"{output_dir}/{product}").withColumn(
            "product", F.lit(product)
        )

    with temporary_stages(spark):
        burn = read_burn(Tables(spark, data_dir)).stored()
        dnbr, severity = run_concurrently(
            spark,
            partial(publish_pyramid, "dnbr", burn, dnbr_format),
            partial(
                publish_pyramid,
                "severity",
                burn.map_values(severity_code),
                severity_format,
            ),
        )
    tile_cols = ("fire_id", "product", "factor", "tile_row", "tile_col", "stored_type")
    return (
        dnbr.unionByName(severity)
        .selectExpr(*tile_cols, "nodata", "explode(values) AS value")
        .where("value != nodata")
        .groupBy(*tile_cols)
        .agg(
            F.count("*").alias("valid_cells"),
            *(
                F.expr(f"{stat}(value + 0) AS {stat}_value")
                for stat in ("min", "max", "sum")
            ),
        )
    )


def _write_raster(
    raster: Raster, value_col: str, crs: str, output_dir: str
) -> DataFrame:
    axes = ("longitude", "latitude") if crs == LONLAT else ("x", "y")
    centre_cols = (
        coordinate.alias(axis) for coordinate, axis in zip(cell_centre(), axes)
    )
    return write_cells(
        raster.cells().select(
            *CELL_KEYS, *centre_cols, F.col("value").alias(value_col)
        ),
        raster.grids,
        value_col,
        output_dir,
    )


def _load_layer_values(tables: Tables) -> DataFrame:
    dem = read_dem(tables).cells().selectExpr("fire_id", "'dem' AS layer", "value")
    return dem.unionByName(
        read_burn(tables).cells().selectExpr("fire_id", "'dnbr' AS layer", "value")
    )
