"""Compute burn maps from reflectance bands and aggregate them per fire and per basin."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnshed.functions.burn import (
    STANDARD_RANGES,
    ClassRanges,
    is_burned,
    is_severe,
    nbr,
    severity_code,
)
from burnshed.functions.grid import cell_area_km2
from burnshed.operators.cover import rasterize_basins
from burnshed.operators.partitioning import join_lookup_by_band, repartition_by_key
from burnshed.operators.raster import Raster, valid_value_sql

# The four band layers. Burn maps use the grid of the first.
BANDS = ("pre_nir", "pre_swir", "post_nir", "post_swir")
BAND_TILE_SIZE = 32
DNBR_SCALE = 1000.0

# Two cell centres are treated as equal if they are closer than this fraction of a cell.
CENTRE_TOLERANCE = 1e-7


def unpack_band_cells(tiles: DataFrame, grids: DataFrame) -> DataFrame:
    """Explode band tiles into valid cells with the columns of ``grids``. Duplicate tiles produce duplicate cells."""
    tile_size = BAND_TILE_SIZE
    return (
        _join_tiles_to_grids(tiles, grids)
        .selectExpr("*", "posexplode(pixels) AS (slot, pixel)")
        .selectExpr(
            *grids.columns,
            f"tile_row * {tile_size} + int(slot div {tile_size}) AS row_idx",
            f"tile_col * {tile_size} + slot % {tile_size} AS col_idx",
            f"double({valid_value_sql('pixel')}) AS value",
        )
        .where("value IS NOT NULL AND row_idx < height AND col_idx < width")
    )


def compute_band_alignment(grids: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Return the headers of layers that share the CRS of ``layers[0]``, with their offset and scale on that base grid.

    Row ``r`` of a layer is centred on base row ``row_shift + r * row_step``, and likewise for columns.
    """
    fire_window = Window.partitionBy("fire_id", "crs")
    base_grid = F.first(
        F.when(F.col("layer") == layers[0], F.struct("x0", "y0", "dx", "dy")),
        ignorenulls=True,
    )
    return (
        grids.where(F.col("layer").isin(*layers))
        .withColumn("base", base_grid.over(fire_window))
        .where("base IS NOT NULL")
        .selectExpr(
            "* EXCEPT (base)",
            "(base.y0 - y0 + dy / 2) / base.dy - 0.5D AS row_shift",
            "(x0 - base.x0 + dx / 2) / base.dx - 0.5D AS col_shift",
            "dy / base.dy AS row_step",
            "dx / base.dx AS col_step",
        )
    )


def align_cells_to_base_grid(
    tiles: DataFrame, grids: DataFrame, layers: Sequence[str]
) -> DataFrame:
    """Return each layer's valid cells whose centres match a cell centre of ``layers[0]``, reindexed to that grid."""
    row_sql = "(row_shift + row_idx * row_step)"
    col_sql = "(col_shift + col_idx * col_step)"
    return (
        unpack_band_cells(tiles, compute_band_alignment(grids, layers))
        .where(
            f"abs({row_sql} - rint({row_sql})) < {CENTRE_TOLERANCE} AND abs({col_sql} - rint({col_sql})) < {CENTRE_TOLERANCE}"
        )
        .selectExpr(
            "fire_id",
            "layer",
            f"try_cast(rint({row_sql}) AS INT) AS row_idx",
            f"try_cast(rint({col_sql}) AS INT) AS col_idx",
            "value",
        )
    )


def align_bands(tiles: DataFrame, grids: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Pivot layers into columns, keeping the cells of ``layers[0]`` where every layer has a valid cell with the same centre.

    Layers are merged per tile and exploded afterwards, so no task holds aggregation state for every cell.
    """
    tile_size = BAND_TILE_SIZE
    tile_keys = ("fire_id", "base_row", "base_col")
    elementwise_max_sql = "(merged, piece) -> zip_with(merged, piece, (one, other) -> greatest(one, other))"
    return (
        repartition_by_key(_split_by_base_tile(tiles, grids, layers), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            *(
                F.expr(f"collect_set(if(layer = '{layer}', piece, null)) AS {layer}")
                for layer in layers
            )
        )
        .where(" AND ".join(f"size({layer}) > 0" for layer in layers))
        .selectExpr(
            *tile_keys,
            *(
                f"reduce(slice({layer}, 2, size({layer})), {layer}[0], {elementwise_max_sql}) AS {layer}"
                for layer in layers
            ),
        )
        .selectExpr("*", f"explode(sequence(0, {tile_size * tile_size - 1})) AS slot")
        .selectExpr(
            "fire_id",
            f"base_row * {tile_size} + int(slot div {tile_size}) AS row_idx",
            f"base_col * {tile_size} + slot % {tile_size} AS col_idx",
            *(f"double({layer}[slot]) AS {layer}" for layer in layers),
        )
        .dropna()
    )


def _split_by_base_tile(
    tiles: DataFrame, grids: DataFrame, layers: Sequence[str]
) -> DataFrame:
    """Split each tile's valid cells into one ``piece`` per tile of ``layers[0]`` with which it shares a cell centre."""
    tile_size = BAND_TILE_SIZE

    def base_indexes_sql(axis: str, extent: str, count: str) -> str:
        position = f"({axis}_shift + own * {axis}_step)"
        is_aligned = f"own < {extent} AND rint({position}) >= 0 AND abs({position} - rint({position})) < {CENTRE_TOLERANCE}"
        layer_indexes = f"sequence(tile_{axis} * {tile_size}, tile_{axis} * {tile_size} + {count} - 1)"
        return f"transform({layer_indexes}, own -> if({is_aligned}, try_cast(rint({position}) AS INT), null)) AS {axis}s"

    def base_tiles_sql(axis: str) -> str:
        overlapping_tiles = f"array_distinct(transform(array_compact({axis}s), index -> int(index div {tile_size})))"
        source_index = (
            f"int(nullif(array_position({axis}s, base * {tile_size} + step), 0)) - 1"
        )
        source_indexes = (
            f"transform(sequence(0, {tile_size - 1}), step -> {source_index})"
        )
        return f"inline(transform({overlapping_tiles}, base -> struct(base, {source_indexes}))) AS (base_{axis}, source_{axis}s)"

    aligned_pixels_sql = f"transform(source_rows, r -> transform(source_cols, c -> get(pixels, r * {tile_size} + c)))"
    return (
        _join_tiles_to_grids(tiles, compute_band_alignment(grids, layers))
        .selectExpr(
            "fire_id",
            "layer",
            f"transform(pixels, pixel -> {valid_value_sql('pixel')}) AS pixels",
            base_indexes_sql(
                "row", "height", f"int(greatest(ceil(size(pixels) / {tile_size}), 1))"
            ),
            base_indexes_sql("col", "width", str(tile_size)),
        )
        .selectExpr("*", base_tiles_sql("row"))
        .selectExpr("*", base_tiles_sql("col"))
        .selectExpr(
            "fire_id",
            "layer",
            "base_row",
            "base_col",
            f"flatten({aligned_pixels_sql}) AS piece",
        )
    )


def _join_tiles_to_grids(tiles: DataFrame, grids: DataFrame) -> DataFrame:
    tile_size = BAND_TILE_SIZE
    return join_lookup_by_band(
        tiles, grids, ["fire_id", "layer"], "tile_row", f"(height - 1) div {tile_size}"
    ).where(
        f"tile_row BETWEEN 0 AND (height - 1) div {tile_size} AND tile_col BETWEEN 0 AND (width - 1) div {tile_size}"
    )


def compute_nbr(tiles: DataFrame, grids: DataFrame, phase: str) -> DataFrame:
    """Compute each cell's ``nbr`` before (``phase="pre"``) or after (``"post"``) the fire, on the near-infrared grid."""
    nir, swir = f"{phase}_nir", f"{phase}_swir"
    return align_bands(tiles, grids, [nir, swir]).select(
        "fire_id",
        F.lit(phase).alias("phase"),
        "row_idx",
        "col_idx",
        nbr(F.col(nir), F.col(swir)).alias("nbr"),
    )


def compute_burn_map(
    tiles: DataFrame,
    grids: DataFrame,
    ranges: ClassRanges = STANDARD_RANGES,
    scale: float = DNBR_SCALE,
) -> DataFrame:
    """Compute ``dnbr`` and ``severity_code`` for cells covered by all four bands, on the ``pre_nir`` grid."""
    return classified_cells(align_bands(tiles, grids, BANDS), ranges, scale)


def classified_cells(
    bands: DataFrame, ranges: ClassRanges = STANDARD_RANGES, scale: float = DNBR_SCALE
) -> DataFrame:
    """Compute ``dnbr`` and ``severity_code`` from cells that have a column for each of the four bands."""
    pre_nir, pre_swir, post_nir, post_swir = map(F.col, BANDS)
    dnbr = (nbr(pre_nir, pre_swir) - nbr(post_nir, post_swir)) * scale
    cells = bands.select("fire_id", "row_idx", "col_idx", dnbr.alias("dnbr"))
    return cells.withColumn("severity_code", severity_code(F.col("dnbr"), ranges))


def compute_severity_areas(
    burn: Raster, schemes: Mapping[str, ClassRanges]
) -> DataFrame:
    """Compute the cell count, area and percentage of each severity class per fire and classification scheme."""
    code_cols = {
        f"code_{i}": severity_code(F.col("value"), ranges)
        for i, ranges in enumerate(schemes.values())
    }
    scheme_structs = [
        F.struct(F.lit(name).alias("scheme"), F.col(code).alias("severity_code"))
        for name, code in zip(schemes, code_cols)
    ]
    return (
        burn.cells()
        .withColumns({"cell_area": cell_area_km2(), **code_cols})
        .groupBy("fire_id", "cell_area", *code_cols)
        .count()
        .select("fire_id", "cell_area", "count", F.inline(F.array(*scheme_structs)))
        .groupBy("fire_id", "cell_area", "scheme", "severity_code")
        .agg(F.sum("count").alias("cell_count"))
        .selectExpr(
            "* EXCEPT (cell_area)",
            "cell_count * cell_area AS area_km2",
            "100 * cell_count / sum(cell_count) OVER (PARTITION BY fire_id, scheme) AS pct_of_valid",
        )
    )


def compute_basin_burn_stats(
    burn: Raster, outlines: DataFrame, ranges: ClassRanges = STANDARD_RANGES
) -> DataFrame:
    """Compute dNBR statistics, severity percentages and burned area for each basin that touches a valid cell."""
    tiles = burn.tiles().with_columns({"cell_area": cell_area_km2()})
    cells = tiles.positions_in(rasterize_basins(outlines, burn.grids)).withColumn(
        "dnbr", F.expr(tiles.neighbour_sql())
    )
    return burn_stats(compute_burn_moments(cells, ["huc_id", "fire_id"], ranges))


def compute_burn_moments(
    cells: DataFrame, keys: Sequence[str], ranges: ClassRanges = STANDARD_RANGES
) -> DataFrame:
    """Compute mergeable partial aggregates of the non-null ``dnbr`` values. ``cells`` must have a ``cell_area``.

    ``squares`` is the sum of squared deviations from the mean.
    """
    return (
        cells.where("dnbr IS NOT NULL")
        .withColumn("code", severity_code(F.col("dnbr"), ranges))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("valid_cells"),
            F.avg("dnbr").alias("mean_dnbr"),
            (F.var_pop("dnbr") * F.count("*")).alias("squares"),
            F.max("dnbr").alias("max_dnbr"),
            F.max("cell_area").alias("cell_area"),
            F.count_if(is_severe(F.col("code"))).alias("severe_cells"),
            F.count_if(is_burned(F.col("code"))).alias("burned_cells"),
        )
    )


def merge_burn_moments(moments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge the moments of each basin's disjoint parts (Chan, Golub and LeVeque 1983) and compute any ``extra_aggs``."""
    basin_window = Window.partitionBy("huc_id", "fire_id")
    mean = F.expr("sum(valid_cells * mean_dnbr)").over(basin_window) / F.sum(
        "valid_cells"
    ).over(basin_window)
    return (
        moments.withColumn("mean", mean)
        .groupBy("huc_id", "fire_id")
        .agg(
            F.max("mean").alias("mean_dnbr"),
            F.expr("sum(squares + valid_cells * pow(mean_dnbr - mean, 2)) AS squares"),
            *(F.max(name).alias(name) for name in ("max_dnbr", "cell_area")),
            *(
                F.sum(name).alias(name)
                for name in ("valid_cells", "severe_cells", "burned_cells")
            ),
            *extra_aggs,
        )
    )


def burn_stats(moments: DataFrame) -> DataFrame:
    """Derive each basin's burn statistics from its moments. Percentages are relative to all valid cells."""
    return moments.selectExpr(
        "huc_id",
        "fire_id",
        "valid_cells",
        "mean_dnbr",
        "sqrt(squares / valid_cells) AS std_dnbr",
        "max_dnbr",
        "100 * severe_cells / valid_cells AS pct_high_severity",
        "100 * (valid_cells - burned_cells) / valid_cells AS pct_unburned",
        "burned_cells * cell_area AS burn_area_km2",
    )
