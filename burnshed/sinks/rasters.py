"""Raster storage: plain cell tables, and compressed tile pyramids that can be queried by extent and zoom level."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from burnshed.functions.grid import HEADER_COLUMNS, HEADER_SCHEMA
from burnshed.operators.profile import profile_rasters
from burnshed.operators.raster import Raster
from burnshed.operators.regrid import OVERVIEW_FACTORS, build_overviews
from burnshed.sinks.files import read_text, write_text
from burnshed.sinks.publishing import publishing, require_published
from burnshed.workspace import run_concurrently, write_and_reload

logger = logging.getLogger(__name__)

# Supported tile storage dtypes, mapped to their Spark SQL types.
STORED_TYPES = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "float32": "float",
    "float64": "double",
}

_LEVEL_KEY = ("fire_id", "factor")
_LEVEL_SCHEMA = (
    f"fire_id bigint, factor int, {HEADER_SCHEMA}, stored_type string, nodata double"
)
_TILE_BOUNDS_COLUMNS = (
    "tile_row",
    "tile_col",
    "top",
    "left",
    "tile_height",
    "tile_width",
)
# Readers decode an entire row group at once, so limit the number of tiles in each.
_TILES_PER_ROW_GROUP = 64


@dataclass(frozen=True)
class TileFormat:
    """Storage options for a tile pyramid. ``nodata`` marks missing cells and must be representable in ``stored_type``."""

    stored_type: str = "float32"
    nodata: float = -9999
    tile_size: int = 512
    factors: tuple[int, ...] = OVERVIEW_FACTORS
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.stored_type not in STORED_TYPES:
            raise ValueError(
                f"The stored type must be one of {list(STORED_TYPES)}; got {self.stored_type!r}."
            )
        if np.float64(self.nodata).astype(self.stored_type).item() != self.nodata:
            raise ValueError(
                f"The void marker {self.nodata} is no value of type {self.stored_type}."
            )

    @property
    def is_whole(self) -> bool:
        """Whether the storage type is an integer type."""
        return self.stored_type.startswith("int")

    @property
    def carried_type(self) -> str:
        """The intermediate type for assembling tiles: the narrowest floating-point type that holds every stored value."""
        return "float" if np.can_cast(self.stored_type, np.float32) else "double"

    def stored(self, value: Column) -> Column:
        """Cast a value to the storage type, truncating toward zero for integers. Null if out of range or ``nodata``."""
        return F.nullif(
            value.try_cast(STORED_TYPES[self.stored_type]), F.lit(self.nodata)
        )


def write_cells(
    cells_df: DataFrame, grids_df: DataFrame, value_col: str, path: str
) -> DataFrame:
    """Publish ``cells``, ``grids`` and a ``profile`` of each raster's shape and range; return the stored cells."""
    spark = cells_df.sparkSession
    observation = Observation()
    with publishing(spark, path, "cells", "grids", "profile") as staging_path:
        written_dfs = run_concurrently(
            spark,
            lambda: write_and_reload(
                grids_df.select("fire_id", *HEADER_COLUMNS), f"{staging_path}/grids"
            ),
            lambda: write_and_reload(cells_df, f"{staging_path}/cells"),
        )
        metric_exprs = (
            "count(*) AS rasters",
            "sum(valid_cells) AS cells",
            "min(min_value) AS least",
            "max(max_value) AS greatest",
        )
        profile_rasters(*written_dfs, value_col).observe(
            observation, *map(F.expr, metric_exprs)
        ).write.parquet(f"{staging_path}/profile")
    logger.info(
        "Stored %s: %s. Each raster is described in %s/profile.",
        value_col,
        observation.get,
        path,
    )
    return spark.read.schema(cells_df.schema).parquet(f"{path}/cells")


def write_tile_pyramid(
    raster: Raster, path: str, tile_format: TileFormat = TileFormat()
) -> None:
    """Publish a raster (factor 1) and its overviews as ``tiles`` partitioned by factor, along with their ``grids``.

    Overviews average the stored values; for integer types, the mean is rounded half away from zero. Every tile includes
    its level's header, storage type and nodata value, so a client needs nothing else to georeference and decode it.
    """
    spark = raster.grids.sparkSession
    nodata = F.lit(tile_format.nodata).cast(STORED_TYPES[tile_format.stored_type])
    raster = raster.map_values(tile_format.stored, tile_format.carried_type)
    levels_df = raster.grids.withColumn(
        "factor", F.explode(F.lit([1, *tile_format.factors]))
    ).withColumns(
        {
            **{
                cell_size: F.col(cell_size) * F.col("factor")
                for cell_size in ("dx", "dy")
            },
            **{
                dimension: F.ceil(F.col(dimension) / F.col("factor")).cast("int")
                for dimension in ("width", "height")
            },
        }
    )
    strips_df = raster.strips.withColumn("factor", F.lit(1))
    if tile_format.factors:
        mean_sql = f"{tile_format.carried_type}({'round(value)' if tile_format.is_whole else 'value'})"
        strips_df = strips_df.unionByName(
            Raster.from_cells(
                build_overviews(raster, tile_format.factors),
                levels_df,
                mean_sql,
                _LEVEL_KEY,
            ).strips
        )
    # The cast cannot overflow: out-of-range values are already null, and a mean of in-range values is also in range.
    padded_values = F.concat(
        F.transform(
            "values",
            lambda value: F.coalesce(
                value.cast(STORED_TYPES[tile_format.stored_type]), nodata
            ),
        ),
        F.array_repeat(nodata, F.expr("tile_height * tile_width - size(values)")),
    )
    level_cols = (
        *_LEVEL_KEY,
        *HEADER_COLUMNS,
        F.lit(tile_format.stored_type).alias("stored_type"),
        nodata.cast("double").alias("nodata"),
    )
    tiles_df = (
        Raster(levels_df, strips_df, _LEVEL_KEY)
        .tiles(size=tile_format.tile_size)
        .rows.where("array_max(values) IS NOT NULL")
    )
    tiles_df = tiles_df.select(
        *level_cols, *_TILE_BOUNDS_COLUMNS, padded_values.alias("values")
    )
    writer = tiles_df.sortWithinPartitions(
        "factor", "fire_id", "tile_row", "tile_col"
    ).write.partitionBy("factor")
    writer = writer.option("parquet.block.row.count.limit", _TILES_PER_ROW_GROUP)
    with publishing(spark, path, "tiles", "grids", "stored_type") as staging_path:
        run_concurrently(
            spark,
            lambda: writer.parquet(
                f"{staging_path}/tiles", compression=tile_format.compression
            ),
            lambda: levels_df.select(
                *level_cols, F.lit(tile_format.tile_size).alias("tile_size")
            ).write.parquet(f"{staging_path}/grids"),
        )
        write_text(spark, f"{staging_path}/stored_type", tile_format.stored_type)


def read_tiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the tiles of a published pyramid. Filters on ``factor``, ``fire_id`` and the tile indexes are pushed down."""
    require_published(spark, path)
    values_ddl = (
        f"`values` array<{STORED_TYPES[read_text(spark, f'{path}/stored_type')]}>"
    )
    schema = ", ".join(
        [_LEVEL_SCHEMA, *(f"`{name}` int" for name in _TILE_BOUNDS_COLUMNS), values_ddl]
    )
    return spark.read.schema(schema).parquet(f"{path}/tiles")


def read_tile_cells(spark: SparkSession, path: str, factor: int = 1) -> DataFrame:
    """Read one level of a published pyramid as one row per cell with its ``value``, excluding nodata cells."""
    return (
        read_tiles(spark, path)
        .where(F.col("factor") == factor)
        .selectExpr("*", "posexplode(values) AS (slot, value)")
        .where("value != nodata")
        .selectExpr(
            "fire_id",
            "top + int(slot div tile_width) AS row_idx",
            "`left` + slot % tile_width AS col_idx",
            "value",
        )
    )


def read_levels(spark: SparkSession, path: str) -> DataFrame:
    """Read the header, storage type, nodata value and ``tile_size`` per fire and ``factor`` of a published pyramid."""
    require_published(spark, path)
    return spark.read.schema(f"{_LEVEL_SCHEMA}, tile_size int").parquet(f"{path}/grids")
