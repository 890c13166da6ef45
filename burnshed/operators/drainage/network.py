"""Datasets derived from flow routing: channel networks, per-basin flow statistics and upstream burn severity."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.functions.burn import (
    STANDARD_RANGES,
    ClassRanges,
    is_severe,
    severity_code,
)
from burnshed.operators.cover import rasterize_basins
from burnshed.operators.drainage.neighbours import with_receiver
from burnshed.operators.drainage.routing import route_flow
from burnshed.operators.drainage.tiles import DRAINAGE_TILE_SIZE
from burnshed.operators.raster import CELL_KEYS, Raster
from burnshed.operators.regrid import OTHER_HEADER_COLUMNS, overlay, with_other_header

# A cell is part of a stream channel if at least this many cells drain through it.
CHANNEL_THRESHOLD_CELLS = 100


def extract_channel_network(
    flow: DataFrame, threshold: int = CHANNEL_THRESHOLD_CELLS
) -> DataFrame:
    """Return the channel cells of a routed raster, each with its receiver and number of inflowing channel cells."""
    channels = with_receiver(flow.where(F.col("flow_accum") >= threshold))
    # Emit each cell plus an inflow marker row for its receiver, to avoid a self-join and recomputing the routing.
    cell_struct = "struct(row_idx, col_idx, flow_accum, to_row, to_col)"
    inflow_struct = "struct(to_row AS row_idx, to_col AS col_idx, null AS flow_accum, null AS to_row, null AS to_col)"
    return (
        channels.selectExpr(
            "fire_id",
            f"inline(if(to_row IS NULL, array({cell_struct}), array({cell_struct}, {inflow_struct})))",
        )
        .groupBy(*CELL_KEYS)
        .agg(
            *(F.max(name).alias(name) for name in ("flow_accum", "to_row", "to_col")),
            F.expr("int(count_if(flow_accum IS NULL)) AS channel_inflows"),
        )
    )


def compute_basin_flow_stats(
    flow: DataFrame,
    grids: DataFrame,
    outlines: DataFrame,
    threshold: int = CHANNEL_THRESHOLD_CELLS,
) -> DataFrame:
    """Compute each basin's valid cell count, maximum flow accumulation and channel cell count.

    Flow accumulation includes inflow from outside the basin.
    """
    tiles = Raster.from_cells(flow, grids.drop("nodata"), "double(flow_accum)").tiles()
    return (
        tiles.positions_in(rasterize_basins(outlines, grids))
        .selectExpr(
            "huc_id", "fire_id", f"bigint({tiles.neighbour_sql()}) AS flow_accum"
        )
        .where("flow_accum IS NOT NULL")
        .groupBy("huc_id", "fire_id")
        .agg(
            F.count("*").alias("valid_cells"),
            F.max("flow_accum").alias("max_flow_accum"),
            F.count_if(F.col("flow_accum") >= threshold).alias("channel_cells"),
        )
    )


def compute_upstream_burn_share(
    dem: Raster,
    burn: Raster,
    threshold: int = CHANNEL_THRESHOLD_CELLS,
    ranges: ClassRanges = STANDARD_RANGES,
    tile_size: int = DRAINAGE_TILE_SIZE,
) -> DataFrame:
    """For each channel cell, count the contributing cells covered by the burn map and those that burned severely."""
    dem_with_burn_header = replace(
        dem, strips=with_other_header(dem.strips, "row_idx", dem, burn)
    )
    dnbr_cells = overlay(
        dem_with_burn_header.cells(*OTHER_HEADER_COLUMNS).drop("value"), burn, "dnbr"
    )
    severity_weights = dnbr_cells.withColumn(
        "severe", is_severe(severity_code(F.col("dnbr"), ranges)).cast("float")
    )
    flow = route_flow(
        dem,
        Raster.from_cells(severity_weights, dem.grids.drop("nodata"), "severe"),
        tile_size,
    )
    return flow.where(F.col("flow_accum") >= threshold).selectExpr(
        *CELL_KEYS,
        "flow_accum",
        "weighted_cells AS mapped_cells",
        "bigint(weight_sum) AS severe_cells",
        "try_divide(100 * weight_sum, weighted_cells) AS pct_high_severity",
    )
