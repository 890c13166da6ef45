"""Raster regridding: reprojection, resampling, overviews and overlays.

Target cells are generated from the source tiles that cover them, which avoids a cell-level join
and skips empty parts of a grid entirely.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnshed.functions.crs import (
    LONLAT,
    normalize_crs_name,
    reproject_coordinates,
    reproject_points_sql,
    crs_sql,
)
from burnshed.functions.grid import (
    HEADER_COLUMNS,
    METRES_PER_DEGREE,
    cell_centre,
    point_to_cell,
)
from burnshed.functions.staging import with_columns_barrier
from burnshed.operators.partitioning import (
    repartition_round_robin,
    is_broadcastable,
    join_lookup_by_band,
    join_lookup,
)
from burnshed.operators.raster import (
    BAND_ROWS,
    CELL_KEYS,
    STRIP_WIDTH,
    TILE_SIZE,
    Raster,
    Tiles,
)
from burnshed.workspace import materialize, materialize_with_metrics

OVERVIEW_FACTORS = (2, 4, 8, 16, 32)
OTHER_HEADER_COLUMNS = tuple(f"other_{name}" for name in HEADER_COLUMNS)


def reproject(
    raster: Raster,
    crs: str | Column = LONLAT,
    cell_size_m: float | None = None,
    bilinear: bool = False,
    corners_only: bool = False,
) -> Raster:
    """Reproject rasters to ``crs``, using nearest-neighbour sampling at each target cell's centre by default.

    Rasters already in ``crs`` keep their grid. The rest get square cells of ``cell_size_m`` (default: the source cell
    width), aligned to integer multiples of that size. A geographic target grid covers the raster's four corners; a
    projected one covers its full curved boundary, unless ``corners_only`` is set. ``crs`` may also be an expression
    over the header columns that selects a projected CRS per raster, such as its UTM zone.

    With ``bilinear``, values are interpolated as in :func:`resample`, and rasters already in ``crs`` are also resampled
    if ``cell_size_m`` is given. Use this when computing slopes: nearest-neighbour sampling creates stair-step artifacts
    that overstate the slope, even on a plane.
    """

    def resample_if_needed(rasters: Raster) -> Raster:
        return resample(rasters, cell_size_m) if bilinear and cell_size_m else rasters

    def with_target_grid(headers: DataFrame) -> DataFrame:
        return _with_target_grid(
            headers.withColumn("own_target", target_crs_col),
            target_crs,
            cell_size_m,
            corners_only,
        )

    is_literal_crs = isinstance(crs, str)
    target_crs, target_crs_col = (
        (normalize_crs_name(crs), F.lit(normalize_crs_name(crs)))
        if is_literal_crs
        else ("own_target", crs)
    )
    same_crs = raster.where(F.col("crs") == target_crs_col)
    to_reproject = raster.where(F.col("crs") != target_crs_col)
    grids, metrics = materialize_with_metrics(
        _select_target_grids(with_target_grid(to_reproject.grids)), moved=F.count("*")
    )
    if not metrics["moved"]:
        return resample_if_needed(raster)
    tiles = to_reproject.tiles(margin=int(bilinear))
    warped = _warp_cells(
        replace(tiles, rows=with_target_grid(tiles.rows)), target_crs, bilinear
    )
    merged = resample_if_needed(same_crs).union(
        Raster.from_cells(warped, grids, "value")
    )
    # A literal CRS lets the optimizer eliminate later conversions to the same CRS.
    return (
        replace(merged, grids=merged.grids.withColumn("crs", target_crs_col))
        if is_literal_crs
        else merged
    )


def source_windows(
    grids: DataFrame,
    outlines: DataFrame,
    crs: str = LONLAT,
    cell_size_m: float | None = None,
    reach: int = 0,
) -> DataFrame:
    """Compute the window of its fire's raster that each basin needs for regridding to ``crs`` and ``cell_size_m``.

    Returns ``first_row``, ``last_row``, ``first_col`` and ``last_col``. The window includes every source cell that
    contributes to a target cell in the basin's bounding box, padded by ``reach`` cells. Basins outside the raster
    are omitted.
    """
    same_crs_header = (
        _resampled_header_sql(cell_size_m)
        if cell_size_m
        else [f"{name} AS new_{name}" for name in HEADER_COLUMNS]
    )
    reprojected = _with_target_grid(grids.where(F.col("crs") != crs), crs, cell_size_m)
    headers = materialize(
        reprojected.unionByName(
            grids.where(F.col("crs") == crs).selectExpr("*", *same_crs_header)
        )
    )

    def with_bounding_window(df: DataFrame, prefix: str, padding: int) -> DataFrame:
        row_template = f"({prefix}y0 - array_%s(points.y)) / {prefix}dy"
        col_template = f"(array_%s(points.x) - {prefix}x0) / {prefix}dx"
        return with_columns_barrier(
            df,
            first_row=f"greatest(floor({row_template % 'max'} - {padding}), 0)",
            last_row=f"least(floor({row_template % 'min'} + {padding}), {prefix}height - 1)",
            first_col=f"greatest(floor({col_template % 'min'} - {padding}), 0)",
            last_col=f"least(floor({col_template % 'max'} + {padding}), {prefix}width - 1)",
        ).where("first_row <= last_row AND first_col <= last_col")

    joined = join_lookup(
        outlines.where("geometry IS NOT NULL"),
        headers,
        ["fire_id"],
        spread_by=["huc_id"],
    )
    vertices = with_columns_barrier(
        joined,
        points=reproject_points_sql("flatten(flatten(geometry))", "outline_crs", crs),
    )
    num_cols = "(last_col - first_col + 1)"
    num_rows = "(last_row - first_row + 1)"
    steps = f"int(ceil(greatest({num_cols}, {num_rows}) / {STRIP_WIDTH}))"
    border = _outline_sql("first_col", "first_row", num_cols, num_rows, steps, "new_")
    target_windows = with_columns_barrier(
        with_bounding_window(vertices, "new_", reach + 1), points=border
    )
    # Pad by two cells: one for curvature between the border points, and one for interpolation.
    windows = with_bounding_window(
        with_columns_barrier(
            target_windows, points=reproject_points_sql("points", crs, "crs")
        ),
        "",
        2,
    )
    return windows.select("fire_id", "first_row", "last_row", "first_col", "last_col")


def resample(raster: Raster, cell_size_m: float) -> Raster:
    """Resample to square cells with bilinear interpolation, preserving each raster's CRS and origin.

    Missing neighbours are ignored and the remaining weights are renormalized.
    """
    if cell_size_m <= 0:
        raise ValueError(f"The cell size must be positive; got {cell_size_m}.")
    target_header = _resampled_header_sql(cell_size_m)
    tiles = raster.tiles(margin=1)
    candidates = _explode_target_cells(
        tiles.rows.selectExpr("*", *target_header),
        rows=("top * dy / new_dy", "(top + tile_height) * dy / new_dy"),
        cols=("`left` * dx / new_dx", "(`left` + tile_width) * dx / new_dx"),
    )
    row_coord = "(row_idx + 0.5D) * new_dy / dy"
    col_coord = "(col_idx + 0.5D) * new_dx / dx"
    cells = _interpolate_bilinear(tiles, candidates, row_coord, col_coord)
    return Raster.from_cells(
        cells,
        _select_target_grids(raster.grids.selectExpr("fire_id", *target_header)),
        "value",
    )


def build_overviews(
    raster: Raster, factors: Sequence[int] = OVERVIEW_FACTORS
) -> DataFrame:
    """Downsample by each factor, returning the ``valid_cells`` count and mean ``value`` per factor x factor block.

    Blocks never cross tile boundaries, so the aggregation reuses the tiles' partitioning.
    """
    if not factors or min(factors) < 2:
        raise ValueError(f"Overview factors must be 2 or more; got {list(factors)}.")
    factor_lcm = math.lcm(*factors)
    tiles = raster.tiles(size=factor_lcm * math.ceil(TILE_SIZE / factor_lcm))
    tile_keys = ("fire_id", "tile_row", "tile_col")
    # If all factors are even, pre-aggregate 2x2 blocks directly from the tile array.
    block_size = math.gcd(2, *factors)
    values = [
        f"if(col_idx < width - {col_offset}, {tiles.neighbour_sql(row_offset, col_offset)}, null)"
        for row_offset in range(block_size)
        for col_offset in range(block_size)
    ]
    blocks = with_columns_barrier(
        tiles.positions().where(
            f"row_idx % {block_size} = 0 AND col_idx % {block_size} = 0"
        ),
        cells=" + ".join(f"int({value} IS NOT NULL)" for value in values),
        total=" + ".join(f"coalesce({value}, 0)" for value in values),
    ).where("cells > 0")
    return (
        blocks.withColumn("factor", F.explode(F.lit(sorted(set(factors)))))
        .groupBy(
            *tile_keys,
            "factor",
            F.expr("int(row_idx div factor) AS row_idx"),
            F.expr("int(col_idx div factor) AS col_idx"),
        )
        .agg(
            F.expr("sum(cells) AS valid_cells"),
            F.expr("sum(total) / sum(cells) AS value"),
        )
        .drop("tile_row", "tile_col")
    )


def with_other_header(
    packed: DataFrame, start_row: str, raster: Raster, other: Raster
) -> DataFrame:
    """Join the header of ``other``, as ``OTHER_HEADER_COLUMNS``, to the strips or tiles of ``raster``.

    Call this before exploding them into cells. ``start_row`` is SQL for the first row of each strip or tile.
    """
    headers = other.grids.select("fire_id", *HEADER_COLUMNS).toDF(
        "fire_id", *OTHER_HEADER_COLUMNS
    )
    if is_broadcastable(headers):
        return packed.join(F.broadcast(headers), "fire_id")
    headers = headers.join(
        raster.grids.selectExpr(
            "fire_id", f"(height - 1) div {BAND_ROWS} AS last_band"
        ),
        "fire_id",
    )
    return join_lookup_by_band(
        packed, headers, ["fire_id"], f"{start_row} div {BAND_ROWS}", "last_band"
    ).drop("last_band")


def overlay(cells: DataFrame, other: Raster, output_col: str) -> DataFrame:
    """Sample ``other`` at each cell's centre and add the value as ``output_col``.

    ``cells`` must include its own header columns and ``OTHER_HEADER_COLUMNS``. Cells with no valid value
    in ``other`` are dropped.
    """
    projected = reproject_coordinates(
        cells, *cell_centre(), source="crs", target="other_crs"
    )
    row, col = point_to_cell("other_")
    in_bounds = projected.withColumns({"other_row": row, "other_col": col}).where(
        "other_row BETWEEN 0 AND other_height - 1 AND other_col BETWEEN 0 AND other_width - 1"
    )
    strip_keys = ["fire_id", "other_row", "first_col"]
    strips = other.masked_strips().selectExpr(
        "fire_id", "row_idx AS other_row", "first_col", "values AS other_values"
    )
    return (
        in_bounds.selectExpr(
            *cells.columns,
            "int(other_row) AS other_row",
            f"int(other_col - other_col % {STRIP_WIDTH}) AS first_col",
            f"int(other_col % {STRIP_WIDTH}) AS other_slot",
        )
        .join(strips.hint("merge"), strip_keys)
        .selectExpr(*cells.columns, f"double(other_values[other_slot]) AS {output_col}")
        .where(f"{output_col} IS NOT NULL")
    )


def fill_voids(raster: Raster, fill_value: float) -> Raster:
    """Fill every missing cell of each grid with ``fill_value``, including cells absent from the input."""
    strip_keys = ["fire_id", "row_idx", "first_col"]
    rows = repartition_round_robin(
        raster.grids.selectExpr(
            "fire_id", "width", "explode(sequence(0, height - 1)) AS row_idx"
        )
    )
    all_strips = rows.selectExpr(
        "fire_id",
        "row_idx",
        f"explode(sequence(0, width - 1, {STRIP_WIDTH})) AS first_col",
    )
    fill = F.lit(float(fill_value))
    filled = F.coalesce(
        F.transform("values", lambda value: F.coalesce(value, fill)),
        F.array_repeat(fill, STRIP_WIDTH),
    )
    strips = all_strips.join(
        raster.masked_strips().select(*strip_keys, "values").hint("merge"),
        strip_keys,
        "left",
    )
    return Raster.from_strips(
        strips.withColumn("values", filled), raster.grids.drop("nodata")
    )


def _interpolate_bilinear(
    tiles: Tiles, candidates: DataFrame, row_coord: str, col_coord: str
) -> DataFrame:
    """Interpolate each target cell from the four source cells around its centre.

    ``row_coord`` and ``col_coord`` are SQL for the centre's fractional position in the source grid.
    """
    with_source_coords = candidates.selectExpr(
        "*",
        f"floor({row_coord}) AS source_row",
        f"floor({col_coord}) AS source_col",
        f"floor({row_coord} - 0.5D) AS north",
        f"floor({col_coord} - 0.5D) AS west",
        f"{row_coord} - 0.5D - floor({row_coord} - 0.5D) AS to_south",
        f"{col_coord} - 0.5D - floor({col_coord} - 0.5D) AS to_east",
    )
    corners = {
        "nw": ("north", "west", "(1 - to_south) * (1 - to_east)"),
        "ne": ("north", "west + 1", "(1 - to_south) * to_east"),
        "sw": ("north + 1", "west", "to_south * (1 - to_east)"),
        "se": ("north + 1", "west + 1", "to_south * to_east"),
    }
    weighted_sum = " + ".join(
        f"coalesce({name} * {weight}, 0)" for name, (_, _, weight) in corners.items()
    )
    total_weight = " + ".join(
        f"if({name} IS NULL, 0, {weight})" for name, (_, _, weight) in corners.items()
    )
    interpolated = f"least(greatest(({weighted_sum}) / weights, least(nw, ne, sw, se)), greatest(nw, ne, sw, se))"
    return (
        _filter_to_source_tile(with_source_coords)
        .selectExpr(
            "*",
            *(
                f"{tiles.value_sql(row, col)} AS {name}"
                for name, (row, col, _) in corners.items()
            ),
        )
        .selectExpr("*", f"{total_weight} AS weights")
        .selectExpr(
            "fire_id",
            "row_idx",
            "col_idx",
            f"if(weights > 1e-9, {interpolated}, null) AS value",
        )
    )


def _warp_cells(tiles: Tiles, crs: str, bilinear: bool) -> DataFrame:
    """Generate target cells over each tile's projected outline, and sample those whose centre falls in the tile."""
    # Pad by one cell on every side to allow for curvature between the outline points.
    outline = _outline_sql(
        "`left` - 1", "top - 1", "tile_width + 2", "tile_height + 2", steps="2"
    )
    with_outline = tiles.rows.withColumn("reach", F.expr(outline))
    candidates = _explode_target_cells(
        with_outline.withColumn(
            "reach", F.expr(reproject_points_sql("reach", "crs", crs))
        ),
        rows=(
            "(new_y0 - array_max(reach.y)) / new_dy",
            "(new_y0 - array_min(reach.y)) / new_dy",
        ),
        cols=(
            "(array_min(reach.x) - new_x0) / new_dx",
            "(array_max(reach.x) - new_x0) / new_dx",
        ),
    )
    projected = reproject_coordinates(
        candidates, *cell_centre("new_"), source=crs, target="crs"
    )
    if bilinear:
        return _interpolate_bilinear(
            tiles,
            with_columns_barrier(
                projected, down="(y0 - y) / dy", across="(x - x0) / dx"
            ),
            "down",
            "across",
        )
    source_row, source_col = point_to_cell()
    value_type = tiles.rows.schema["values"].dataType.elementType
    return (
        _filter_to_source_tile(
            projected.withColumns({"source_row": source_row, "source_col": source_col})
        )
        .select(
            *CELL_KEYS,
            F.expr(tiles.value_sql("source_row", "source_col"))
            .cast(value_type)
            .alias("value"),
        )
        .where("value IS NOT NULL")
    )


def _outline_sql(
    left: str, top: str, num_cols: str, rows: str, steps: str, prefix: str = ""
) -> str:
    """Return SQL for the boundary points of a block of cells, with each side densified into ``steps`` segments."""

    def point_sql(col_fraction: str, row_fraction: str) -> str:
        x = f"({left} + ({num_cols}) * {col_fraction}) * {prefix}dx"
        y = f"({top} + ({rows}) * {row_fraction}) * {prefix}dy"
        return f"struct({prefix}x0 + {x} AS x, {prefix}y0 - {y} AS y)"

    forward = f"(i / {steps})"
    backward = f"(1 - i / {steps})"
    sides = ", ".join(
        (
            point_sql(forward, "0"),
            point_sql("1", forward),
            point_sql(backward, "1"),
            point_sql("0", backward),
        )
    )
    return f"flatten(transform(sequence(0, {steps} - 1), i -> array({sides})))"


def _with_target_grid(
    headers: DataFrame, crs: str, cell_size_m: float | None, corners_only: bool = False
) -> DataFrame:
    """Add the header of the target grid described in :func:`reproject`, as columns prefixed with ``new_``."""
    size_m = (
        f"{float(cell_size_m)!r}D"
        if cell_size_m
        else f"if(crs = '{LONLAT}', dx * {METRES_PER_DEGREE}, dx)"
    )
    if crs == LONLAT:
        size = f"{size_m} / {METRES_PER_DEGREE}"
        steps = "1"
    else:
        size = size_m
        steps = f"int(least(ceil(greatest(width, height) / {STRIP_WIDTH}), 1024))"
    border = _outline_sql("0", "0", "width", "height", "1" if corners_only else steps)
    headers = headers.withColumn("border", F.expr(border))
    west = "floor(array_min(border.x) / size)"
    east = "ceil(array_max(border.x) / size)"
    south = "floor(array_min(border.y) / size)"
    north = "ceil(array_max(border.y) / size)"
    return with_columns_barrier(
        headers, size=size, border=reproject_points_sql("border", "crs", crs)
    ).selectExpr(
        "* EXCEPT (size, border)",
        *_target_header_sql(
            crs_sql(crs),
            f"{west} * size",
            f"{north} * size",
            "size",
            f"{east} - {west}",
            f"{north} - {south}",
        ),
    )


def _resampled_header_sql(cell_size_m: float) -> list[str]:
    size = f"if(crs = '{LONLAT}', {cell_size_m / METRES_PER_DEGREE!r}D, {float(cell_size_m)!r}D)"
    width = f"ceil(width * dx / {size} - 0.5D)"
    height = f"ceil(height * dy / {size} - 0.5D)"
    return _target_header_sql("crs", "x0", "y0", size, width, height)


def _target_header_sql(
    crs: str, x0: str, y0: str, size: str, width: str, height: str
) -> list[str]:
    """Return SQL for the header of a grid with square cells, as columns prefixed with ``new_``."""
    values = (crs, x0, y0, size, size, f"int({width})", f"int({height})")
    return [f"{value} AS new_{name}" for name, value in zip(HEADER_COLUMNS, values)]


def _select_target_grids(headers: DataFrame) -> DataFrame:
    return headers.selectExpr(
        "fire_id", *(f"new_{name} AS {name}" for name in HEADER_COLUMNS)
    )


def _explode_target_cells(
    tiles: DataFrame, rows: tuple[str, str], cols: tuple[str, str]
) -> DataFrame:
    """Explode each tile into the target cells within the fractional ``rows`` and ``cols`` ranges."""
    bounds = with_columns_barrier(
        tiles,
        from_row=f"int(greatest(floor({rows[0]}), 0))",
        to_row=f"int(least(floor({rows[1]}), new_height - 1))",
        from_col=f"int(greatest(floor({cols[0]}), 0))",
        to_col=f"int(least(floor({cols[1]}), new_width - 1))",
    )
    return (
        bounds.where("from_row <= to_row AND from_col <= to_col")
        .selectExpr("*", "explode(sequence(from_row, to_row)) AS row_idx")
        .selectExpr("*", "explode(sequence(from_col, to_col)) AS col_idx")
    )


def _filter_to_source_tile(candidates: DataFrame) -> DataFrame:
    """Deduplicate target cells by keeping each one only in the tile that contains its source cell."""
    return candidates.where(
        "source_row BETWEEN top AND top + tile_height - 1 AND source_col BETWEEN `left` AND `left` + tile_width - 1"
    )
