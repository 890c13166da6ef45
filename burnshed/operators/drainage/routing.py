"""Flow routing over the conditioned surface: flow directions, flow accumulation and outlets.

Within a tile, paths are traced with NumPy. Across tiles they form a much smaller forest, whose
nodes are the cells where flow enters a tile. Spark traverses that forest by pointer doubling, so
the number of passes is logarithmic in the maximum number of seams that any path crosses.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.operators.arrays import Arrays, flat_map_rows
from burnshed.operators.drainage.depressions import (
    compute_filled_surface,
    with_filled_surface,
)
from burnshed.operators.drainage.flats import find_flats, with_flat_seams
from burnshed.operators.drainage.neighbours import DIRECTIONS, TERMINAL
from burnshed.operators.drainage.tiles import (
    DRAINAGE_TILE_SIZE,
    ROW_STRIDE,
    TILE_KEYS,
    Tile,
    attach_seam_cells,
    build_drainage_tiles,
    resolve_seams,
)
from burnshed.operators.partitioning import join_lookup
from burnshed.operators.raster import Raster
from burnshed.workspace import materialize_with_metrics

_DIRECTION_CODES = np.array([direction.code for direction in DIRECTIONS])


class FlowPaths(NamedTuple):
    """Per-slot flow paths: the terminal or margin slot where each ends, its step count, and the accumulated totals."""

    end: np.ndarray
    steps: np.ndarray
    loads: dict[str, np.ndarray]


def route_flow(
    dem: Raster, weights: Raster | None = None, tile_size: int = DRAINAGE_TILE_SIZE
) -> DataFrame:
    """Fill depressions (including pits), resolve flats, and trace the flow path from every valid cell.

    Returns ``flow_dir`` (0 for a terminal cell), ``flow_accum`` (the cells draining through this one,
    itself included), ``outlet_row``, ``outlet_col`` and ``path_steps``. With ``weights``, a raster on the
    same grids, ``weighted_cells`` counts the contributing cells that have a weight and ``weight_sum`` sums those weights.
    """
    tiles = build_drainage_tiles(dem, tile_size)
    if weights is not None:
        weight_tiles = build_drainage_tiles(weights, tile_size).selectExpr(
            *TILE_KEYS, "values AS weights"
        )
        tiles = tiles.join(weight_tiles.hint("merge"), list(TILE_KEYS), "left")
    schema = f"row_idx int, col_idx int, flow_dir int, outlet_row int, outlet_col int, path_steps bigint, {_build_accumulator_ddl(tiles)}"
    tiles = resolve_seams(
        tiles, dem, tile_size, with_filled_surface, with_flat_seams, _with_seam_inflows
    )
    return flat_map_rows(tiles, _route_tile, ["fire_id"], schema)


def _get_accumulator_types(tiles: DataFrame) -> dict[str, str]:
    weight_types = (
        {"weighted_cells": "bigint", "weight_sum": "double"}
        if "weights" in tiles.columns
        else {}
    )
    return {"flow_accum": "bigint", **weight_types}


def _build_accumulator_ddl(tiles: DataFrame) -> str:
    return ", ".join(
        f"{name} {dtype}" for name, dtype in _get_accumulator_types(tiles).items()
    )


def _with_seam_inflows(tiles: DataFrame) -> DataFrame:
    """Attach to tiles the total inflow and final outlet of each cell where flow crosses a seam.

    An entry is *open* while its ``target`` is a downstream entry, and closed once the target is its outlet.
    In each pass, an open entry adds its accumulated totals to its target, then points to its target's target.
    """
    accumulator_columns = list(_get_accumulator_types(tiles))
    schema = f"cell bigint, target bigint, steps bigint, is_open boolean, {_build_accumulator_ddl(tiles)}"
    partial_entries = flat_map_rows(
        tiles, _trace_seam_paths, ["fire_id", "tile_size"], schema
    )
    while True:
        aggregated = partial_entries.groupBy("fire_id", "cell").agg(
            *(
                F.max(name).alias(name)
                for name in ("tile_size", "target", "steps", "is_open")
            ),
            *(F.sum(name).alias(name) for name in accumulator_columns),
        )
        entries, metrics = materialize_with_metrics(
            aggregated.where("flow_accum > 0"), open=F.count_if("is_open")
        )
        if not metrics["open"]:
            return attach_seam_cells(tiles, entries, "entries")
        open_entries = entries.where("is_open")
        next_hops = entries.selectExpr(
            "fire_id", "cell AS target", "struct(target, steps, is_open) AS next"
        )
        advanced_entries = join_lookup(
            open_entries, next_hops, ["fire_id", "target"], spread_by=["cell"]
        ).selectExpr(
            "fire_id",
            "tile_size",
            "cell",
            "next.target",
            "steps + next.steps AS steps",
            "next.is_open",
            *accumulator_columns,
        )
        contributions = open_entries.selectExpr(
            "fire_id", "target AS cell", *accumulator_columns
        )
        partial_entries = (
            entries.where("NOT is_open")
            .unionByName(advanced_entries)
            .unionByName(contributions, allowMissingColumns=True)
        )


def _find_receivers(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return the D8 code of each cell the tile owns, and the receiver of each slot (itself if it has none)."""
    dx, dy = tile.row["dx"], tile.row["dy"]
    diagonal = np.sqrt(dx * dx + dy * dy)
    distances = np.array(
        [
            [
                (
                    diagonal
                    if direction.south and direction.east
                    else dy if direction.south else dx
                )
            ]
            for direction in DIRECTIONS
        ]
    )
    surface = compute_filled_surface(tile)
    flats = find_flats(tile, surface)

    drop = surface[tile.own] - surface[tile.around]
    is_flat = flats.is_flat[tile.own]
    rise = flats.rise()
    drop[:, is_flat] = np.where(
        drop[:, is_flat] == 0,
        rise[tile.own[is_flat]] - rise[tile.around[:, is_flat]],
        0,
    )
    slope = np.fmax(drop, 0) / distances
    direction_idx = slope.argmax(axis=0)
    has_receiver = slope.any(axis=0)

    receiver = tile.slots.copy()
    receiver[tile.own] += np.where(has_receiver, tile.steps[direction_idx, 0], 0)
    return np.where(has_receiver, _DIRECTION_CODES[direction_idx], TERMINAL), receiver


def _init_accumulators(tile: Tile) -> dict[str, np.ndarray]:
    accumulators = {"flow_accum": tile.is_own.astype(np.int64)}
    if "weights" in tile.row:
        weights = tile.layer("weights")
        has_weight = tile.is_own & ~np.isnan(weights)
        accumulators.update(
            weighted_cells=has_weight.astype(np.int64),
            weight_sum=np.where(has_weight, weights, 0.0),
        )
    return accumulators


def _trace_flow_paths(
    receiver: np.ndarray, accumulators: dict[str, np.ndarray]
) -> FlowPaths:
    """Trace paths by pointer doubling, updating ``accumulators`` in place. Each pass doubles the distance covered."""
    end = receiver.copy()
    steps = (end != np.arange(end.size)).astype(np.int64)
    active_slots = np.flatnonzero(steps)
    jump_length = 1
    while active_slots.size:
        target = end[active_slots]
        for accumulator in accumulators.values():
            np.add.at(accumulator, target, accumulator[active_slots])
        steps[active_slots] += steps[target]
        end[active_slots] = end[target]
        jump_length *= 2
        active_slots = active_slots[steps[active_slots] == jump_length]
    return FlowPaths(end, steps, accumulators)


def _trace_seam_paths(row: Arrays) -> Arrays:
    """Return the tile's outflow into each margin cell, and the path target of each owned cell next to the margin."""
    tile = Tile(row)
    paths = _trace_flow_paths(_find_receivers(tile)[1], _init_accumulators(tile))
    is_margin = tile.valid & ~tile.is_own
    outflow_slots = np.flatnonzero(is_margin & (paths.loads["flow_accum"] > 0))
    slots = np.concatenate(
        [outflow_slots, tile.own[is_margin[tile.around].any(axis=0)]]
    )
    end = paths.end[slots]
    next_hops = {
        "target": tile.cell[end],
        "steps": paths.steps[slots],
        "is_open": is_margin[end],
    }
    return {
        "cell": tile.cell[slots],
        **{
            name: np.ma.masked_array(values, is_margin[slots])
            for name, values in next_hops.items()
        },
        **{
            name: accumulator[slots] * is_margin[slots]
            for name, accumulator in paths.loads.items()
        },
    }


def _route_tile(row: Arrays) -> Arrays:
    tile = Tile(row)
    accumulators = _init_accumulators(tile)
    outlet = tile.cell.copy()
    downstream_steps = np.zeros(tile.slots.size, np.int64)
    if entries := tile.received("entries"):
        slots, fields = entries
        is_inflow = fields["is_own"]
        for name, accumulator in accumulators.items():
            accumulator[slots[is_inflow]] += fields[name][is_inflow]
        outlet[slots[~is_inflow]] = fields["target"][~is_inflow]
        downstream_steps[slots[~is_inflow]] = fields["steps"][~is_inflow]
    direction_codes, receiver = _find_receivers(tile)
    paths = _trace_flow_paths(receiver, accumulators)
    end = paths.end[tile.own]
    outlet_row, outlet_col = np.divmod(outlet[end], ROW_STRIDE)
    return {
        **tile.locate(tile.own),
        "flow_dir": direction_codes,
        "outlet_row": outlet_row,
        "outlet_col": outlet_col,
        "path_steps": paths.steps[tile.own] + downstream_steps[end],
        **{name: accumulator[tile.own] for name, accumulator in paths.loads.items()},
    }
