"""Read rasters directly from published tile pyramids. Tiles are split into strips map-side, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.functions.crs import LONLAT, normalize_crs
from burnshed.functions.grid import HEADER_COLUMNS
from burnshed.operators.partitioning import broadcast_if_small
from burnshed.operators.raster import STRIP_WIDTH, Raster
from burnshed.sinks.rasters import read_levels, read_tiles
from burnshed.workspace import materialize

# Maps raster headers to the cell windows to read: fire_id, first_row, last_row, first_col and last_col.
WindowProvider = Callable[[DataFrame], DataFrame]

_TILE_KEY = ["fire_id", "tile_row", "tile_col"]
# Maximum number of fire extents pushed down as Parquet filters. Fires with the most tiles to skip take priority.
_MAX_PUSHDOWN_EXTENTS = 64


def read_tile_raster(
    spark: SparkSession,
    path: str,
    factor: int = 1,
    windows: WindowProvider | None = None,
) -> Raster:
    """Read one pyramid level, by default full resolution. Grids, tile size and nodata value come from its files.

    If ``windows`` is given, only overlapping tiles are read. The grids always keep their full extent, and
    cells in absent or skipped tiles are treated as missing.
    """
    header_overrides = {"crs": normalize_crs(F.col("crs"), F.lit(LONLAT))}
    tiles, levels = (
        read(spark, path).where(F.col("factor") == factor)
        for read in (read_tiles, read_levels)
    )
    size = next((level.tile_size for level in levels.take(1)), STRIP_WIDTH)
    if size is None:
        raise ValueError(
            f"The grids under {path} do not state their tile size; publish the pyramid again."
        )
    grids = levels.withColumns(header_overrides).select(
        "fire_id", *HEADER_COLUMNS, "nodata"
    )
    if windows is not None:
        tiles = _filter_overlapping_tiles(tiles, windows(grids), grids, size)
    strips = _tiles_to_strips(tiles.withColumns(header_overrides))
    if size % STRIP_WIDTH:
        # Tile boundaries fall inside strips, so partial strips from adjacent tiles must be merged.
        merged_values = F.array(
            *(F.expr(f"max(values[{slot}])") for slot in range(STRIP_WIDTH))
        )
        strips = strips.groupBy(*strips.drop("values").columns).agg(
            merged_values.alias("values")
        )
    return Raster(grids, strips)


def _filter_overlapping_tiles(
    tiles: DataFrame, windows: DataFrame, grids: DataFrame, size: int
) -> DataFrame:
    def tile_indices_sql(axis: str) -> str:
        return f"explode(sequence(int(first_{axis} div {size}), int(last_{axis} div {size}))) AS tile_{axis}"

    required_tiles = materialize(
        windows.selectExpr("*", tile_indices_sql("row"))
        .selectExpr(*_TILE_KEY[:2], tile_indices_sql("col"))
        .distinct()
    )
    bounds = (
        "min(tile_row) AS north",
        "max(tile_row) AS south",
        "min(tile_col) AS west",
        "max(tile_col) AS east",
    )
    skipped_count_sql = f"ceil(height / {size}) * ceil(width / {size}) - (south - north + 1L) * (east - west + 1) AS skipped"
    # A fire with no required tiles gets an empty extent.
    extents = grids.join(
        required_tiles.groupBy("fire_id").agg(*map(F.expr, bounds)), "fire_id", "left"
    )
    extents = extents.fillna({"north": 1, "south": 0, "west": 1, "east": 0}).selectExpr(
        "*", skipped_count_sql
    )
    predicates = [
        f"(fire_id != {fire.fire_id} OR tile_row BETWEEN {fire.north} AND {fire.south}"
        f" AND tile_col BETWEEN {fire.west} AND {fire.east})"
        for fire in extents.where("skipped > 0")
        .orderBy(F.desc("skipped"))
        .take(_MAX_PUSHDOWN_EXTENTS)
    ]
    return tiles.where(" AND ".join(["true", *predicates])).join(
        broadcast_if_small(required_tiles), _TILE_KEY, "left_semi"
    )


def _tiles_to_strips(tiles: DataFrame) -> DataFrame:
    """Split tiles into strips, dropping all-nodata strips and padding with null outside the tile."""
    lossless_type = (
        "double"
        if dict(tiles.dtypes)["values"] in ("array<int>", "array<double>")
        else "float"
    )
    start = "greatest(first_col, `left`)"
    end = f"least(first_col + {STRIP_WIDTH}, `left` + tile_width)"
    slice_sql = f"CAST(slice(values, (row_idx - top) * tile_width + {start} - `left` + 1, {end} - {start}) AS array<{lossless_type}>)"
    padded_sql = f"array_repeat(null, {start} - first_col) || run || array_repeat(null, first_col + {STRIP_WIDTH} - {end})"
    strip_starts_sql = f"sequence(`left` - `left` % {STRIP_WIDTH}, `left` + tile_width - 1, {STRIP_WIDTH})"
    return (
        tiles.selectExpr(
            "*", "explode(sequence(top, top + tile_height - 1)) AS row_idx"
        )
        .selectExpr("*", f"explode({strip_starts_sql}) AS first_col")
        .selectExpr("*", f"{slice_sql} AS run")
        .where("array_min(run) != nodata OR array_max(run) != nodata")
        .selectExpr(
            "fire_id",
            "row_idx",
            "first_col",
            f"{padded_sql} AS values",
            *HEADER_COLUMNS,
            "nodata",
        )
    )
