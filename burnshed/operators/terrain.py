"""Slope, aspect and ruggedness of elevation rasters, per cell and per basin."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnshed.functions.burn import STANDARD_RANGES, ClassRanges, severity_code
from burnshed.functions.grid import HEADER_COLUMNS, ground_cell_size
from burnshed.functions.staging import with_columns_barrier
from burnshed.operators.cover import rasterize_basins
from burnshed.operators.ordering import (
    MAX_IN_MEMORY_VALUES,
    aggregate_with_percentiles,
    estimate_percentiles,
    with_percentiles,
)
from burnshed.operators.partitioning import get_shuffle_partitions
from burnshed.operators.raster import CELL_KEYS, Raster, Tiles
from burnshed.operators.regrid import OTHER_HEADER_COLUMNS, overlay, with_other_header
from burnshed.workspace import checkpoint, materialize, materialize_with_metrics

SLOPE_PERCENTILES = (50, 75, 90)
RUGGEDNESS_WINDOW = 3

# A cell is flat if both gradient magnitudes are below this threshold. Its aspect is undefined and set to FLAT_ASPECT.
FLAT_GRADIENT_THRESHOLD = 1e-6
FLAT_ASPECT = -1.0

_SQUARES_PER_STEP = 20
# Side length, in cells, of the square patches that slopes are packed into before they are collected per basin.
_PATCH_SIDE = 4
# Target number of basin cells per task for large rasters, since each task holds its patches in memory.
_CELLS_PER_TASK = 2_000_000


def slope(dem: Raster) -> DataFrame:
    """Compute ``grad_x`` (eastward), ``grad_y`` (southward) and ``slope_deg`` per cell, with the grid header columns.

    Uses central differences, and one-sided differences at the grid edge. Central differences don't read
    the cell itself, so an isolated nodata cell inside the raster still gets a slope.
    """
    return _compute_slope_cells(dem.tiles(margin=1))


def compute_aspect(dem: Raster) -> DataFrame:
    """Compute compass bearings of steepest descent (``aspect_deg``) and ascent (``uphill_deg``); -1 for flat cells."""

    def bearing_sql(offset_deg: int) -> str:
        degrees = f"(degrees(atan2(grad_x, -grad_y)) + {offset_deg}) % 360"
        return f"if(greatest(abs(grad_x), abs(grad_y)) < {FLAT_GRADIENT_THRESHOLD}, {FLAT_ASPECT}D, {degrees})"

    return slope(dem).selectExpr(
        *CELL_KEYS,
        f"{bearing_sql(180)} AS aspect_deg",
        f"{bearing_sql(360)} AS uphill_deg",
    )


def ruggedness(dem: Raster, **windows: int) -> DataFrame:
    """Compute the terrain ruggedness index (TRI) of every valid cell, with one column per named window size.

    TRI is the square root of the sum of squared elevation differences within the window. The window is
    reflected at the grid edges, and the result is null if it contains a nodata cell.
    """
    positions = dem.tiles(margin=max(map(window_reach, windows.values()))).positions()
    cells = positions.where(f"{Tiles.neighbour_sql()} IS NOT NULL")
    return _with_ruggedness(cells, **windows).select(*CELL_KEYS, *windows)


def compute_basin_terrain_stats(
    dem: Raster,
    outlines: DataFrame,
    percentiles: Sequence[float] = SLOPE_PERCENTILES,
    ruggedness_window: int = RUGGEDNESS_WINDOW,
    in_memory_values: int = MAX_IN_MEMORY_VALUES,
) -> DataFrame:
    """Compute exact slope percentiles, mean slope, relief and mean ruggedness for each basin with a valid slope.

    Slope and ruggedness also use neighbouring cells outside the basin. Nulls are skipped independently per layer.
    """
    quantiles = _build_slope_quantiles(percentiles)
    tiles = dem.tiles(margin=max(1, window_reach(ruggedness_window))).with_columns(
        ground_cell_size()
    )
    spans = rasterize_basins(outlines, dem.grids)
    is_large = None
    num_partitions = None
    if _any_grid_exceeds(dem, in_memory_values):
        spans, metrics = materialize_with_metrics(
            spans,
            large=F.count_if(F.col("box_cells") > in_memory_values),
            cells=F.expr("sum(last_col - first_col + 1)"),
        )
        num_partitions = max(
            get_shuffle_partitions(spans), (metrics["cells"] or 0) // _CELLS_PER_TASK
        )
        if metrics["large"]:
            tiles = replace(tiles, rows=checkpoint(tiles.rows))
            is_large = F.col("box_cells") > in_memory_values
    cells = _with_ruggedness(
        _with_slope(tiles.positions_in(spans, num_partitions)), tri=ruggedness_window
    )
    basins = (
        _aggregate_patches(cells, is_large)
        .groupBy("huc_id", "fire_id")
        .agg(
            F.expr(
                "sort_array(flatten(collect_list(if(packed > 0, slopes, null)))) AS _sorted"
            ),
            F.expr("sum(packed) AS packed"),
            F.expr("sum(sum_slope_deg) / sum(count_slope_deg) AS slope_mean"),
            F.expr("sum(sum_elevation) / sum(count_elevation) AS elevation_mean"),
            F.expr("max(highest) - min(lowest) AS elevation_range"),
            F.expr("sum(sum_tri) / sum(count_tri) AS tri_mean"),
        )
    )
    stats = with_percentiles(
        basins,
        F.col("packed"),
        cells,
        ["huc_id", "fire_id"],
        "slope_deg",
        quantiles,
        is_large,
    )
    stat_columns = ("slope_mean", "elevation_mean", "elevation_range", "tri_mean")
    return stats.where("slope_mean IS NOT NULL").select(
        "huc_id", "fire_id", *quantiles, *stat_columns
    )


def estimate_basin_slope_percentiles(
    dem: Raster,
    outlines: DataFrame,
    percentiles: Sequence[float] = SLOPE_PERCENTILES,
    rank_error: float = 0.01,
) -> DataFrame:
    """Estimate slope percentiles per basin using mergeable sketches, each within ``rank_error`` of its true rank."""
    positions = (
        dem.tiles(margin=1)
        .with_columns(ground_cell_size())
        .positions_in(rasterize_basins(outlines, dem.grids))
    )
    slopes = _with_slope(positions).where("grad_x IS NOT NULL AND grad_y IS NOT NULL")
    return estimate_percentiles(
        slopes,
        ["huc_id", "fire_id"],
        "slope_deg",
        _build_slope_quantiles(percentiles),
        rank_error,
        count="slope_count",
    )


def compute_slope_by_severity(
    dem: Raster,
    burn: Raster,
    ranges: ClassRanges = STANDARD_RANGES,
    in_memory_values: int = MAX_IN_MEMORY_VALUES,
) -> DataFrame:
    """Compute the cell count, mean slope and exact 90th percentile slope per fire and severity class."""
    tiles = dem.tiles(margin=1)
    slopes = _compute_slope_cells(
        replace(tiles, rows=with_other_header(tiles.rows, "top", dem, burn)),
        *OTHER_HEADER_COLUMNS,
    )
    cells = overlay(slopes, burn, "dnbr").select(
        "fire_id",
        severity_code(F.col("dnbr"), ranges).alias("severity_code"),
        "slope_deg",
        F.expr(f"bigint(width) * height > {in_memory_values} AS is_large"),
    )
    has_large_grid = _any_grid_exceeds(dem, in_memory_values)
    return aggregate_with_percentiles(
        materialize(cells) if has_large_grid else cells,
        ["fire_id", "severity_code"],
        "slope_deg",
        _build_slope_quantiles([90]),
        [F.expr("count(*) AS cell_count"), F.expr("avg(slope_deg) AS slope_mean")],
        F.col("is_large") if has_large_grid else None,
    )


def window_reach(window: int) -> int:
    """Return the radius, in cells, of a square window."""
    if window < 1 or window % 2 == 0:
        raise ValueError(
            f"The ruggedness window must be a positive odd number; got {window}."
        )
    return window // 2


def _aggregate_patches(cells: DataFrame, is_large: Column | None) -> DataFrame:
    """Pre-aggregate each basin's cells into square patches, with a NaN-padded ``slopes`` array (all NaN if large).

    Spark sorts the input rows of a list aggregation and quickly spills to disk. Patches cut the row count about
    tenfold, and building them needs no shuffle because each patch lies within one tile.
    """
    side = _PATCH_SIDE
    slot_index = F.expr(f"row_idx % {side} * {side} + col_idx % {side}")
    slot_exprs = (
        f"coalesce(max(slope_deg) FILTER (WHERE place = {slot}), double('nan'))"
        for slot in range(side * side)
    )
    agg_specs = product(("sum", "count"), ("slope_deg", "elevation", "tri"))
    return (
        cells.withColumn(
            "place", slot_index if is_large is None else F.when(~is_large, slot_index)
        )
        .groupBy(
            "huc_id",
            "fire_id",
            "tile_row",
            "tile_col",
            *(F.expr(f"{name} div {side}") for name in CELL_KEYS[1:]),
        )
        .agg(
            F.expr(f"array({', '.join(slot_exprs)}) AS slopes"),
            F.expr("count(place, slope_deg) AS packed"),
            F.expr("max(elevation) AS highest"),
            F.expr("min(elevation) AS lowest"),
            *(
                F.expr(f"{agg_func}({name}) AS {agg_func}_{name}")
                for agg_func, name in agg_specs
            ),
        )
    )


def _any_grid_exceeds(raster: Raster, max_cells: int) -> bool:
    return not raster.grids.where(f"bigint(width) * height > {max_cells}").isEmpty()


def _build_slope_quantiles(percentiles: Sequence[float]) -> dict[str, float]:
    if not all(0 <= percentile <= 100 for percentile in percentiles):
        raise ValueError(
            f"Percentiles must lie between 0 and 100; got {list(percentiles)}."
        )
    return {
        f"slope_p{percentile:g}".replace(".", "_"): percentile / 100
        for percentile in percentiles
    }


def _compute_slope_cells(tiles: Tiles, *extra_columns: str) -> DataFrame:
    cells = _with_slope(tiles.with_columns(ground_cell_size()).positions())
    return cells.where("grad_x IS NOT NULL AND grad_y IS NOT NULL").select(
        *CELL_KEYS, *HEADER_COLUMNS, *extra_columns, "grad_x", "grad_y", "slope_deg"
    )


def _with_slope(positions: DataFrame) -> DataFrame:
    neighbour = Tiles.neighbour_sql
    offsets = positions.selectExpr(
        "*",
        "if(col_idx > 0, -1, 0) AS west",
        "if(col_idx < width - 1, 1, 0) AS east",
        "if(row_idx > 0, -1, 0) AS north",
        "if(row_idx < height - 1, 1, 0) AS south",
    )
    gradients = with_columns_barrier(
        offsets,
        grad_x=f"try_divide({neighbour(east='east')} - {neighbour(east='west')}, (east - west) * cell_x_m)",
        grad_y=f"try_divide({neighbour(south='south')} - {neighbour(south='north')}, (south - north) * cell_y_m)",
    )
    return gradients.selectExpr(
        "*", "degrees(atan(sqrt(grad_x * grad_x + grad_y * grad_y))) AS slope_deg"
    )


def _with_ruggedness(positions: DataFrame, **windows: int) -> DataFrame:
    """Add ``elevation`` and one TRI column per window. Squared differences are summed in batches of window rows."""

    def window_offsets(window: int) -> range:
        return range(-window_reach(window), window_reach(window) + 1)

    def reflected_offset_sql(offset: int, index: str, extent: str) -> str:
        """Build SQL for an offset along one axis, reflected at the grid edges as many times as needed."""
        reflected = (
            f"abs(pmod({index} + {offset + 0.5}D + {extent}, 2D * {extent}) - {extent})"
        )
        return (
            f"if({index} + {offset}D BETWEEN 0 AND {extent} - 1D, {offset}, int({reflected}) - {index})"
            if offset
            else "0"
        )

    def squared_diffs(window: int, row_offsets: Sequence[int]) -> list[str]:
        neighbours = product(
            (dy for dy in row_offsets if dy in window_offsets(window)),
            window_offsets(window),
        )
        return [
            f"pow(get(values, `line {dy}` + `across {dx}`) - elevation, 2)"
            for dy, dx in neighbours
        ]

    all_offsets = window_offsets(max(windows.values()))
    offset_exprs = {
        f"across {dx}": reflected_offset_sql(dx, "col_idx", "width")
        for dx in all_offsets
    }
    offset_exprs |= {
        f"line {dy}": f"slot + {reflected_offset_sql(dy, 'row_idx', 'height')} * stride"
        for dy in all_offsets
    }
    cells = with_columns_barrier(
        positions,
        elevation=Tiles.neighbour_sql(),
        **offset_exprs,
        **dict.fromkeys(windows, "0D"),
    )
    rows_per_batch = max(1, _SQUARES_PER_STEP // sum(windows.values()))
    for start in range(0, len(all_offsets), rows_per_batch):
        batch = all_offsets[start : start + rows_per_batch]
        cells = with_columns_barrier(
            cells,
            **{
                name: " + ".join([name, *squared_diffs(size, batch)])
                for name, size in windows.items()
            },
        )
    return cells.withColumns({name: F.sqrt(name) for name in windows})
