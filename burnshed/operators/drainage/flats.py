"""Flat resolution: an artificial gradient across lakes and filled depressions (Barnes, Lehman and Mulla 2014).

Each flat cell is assigned its distances to the flat's outflow and from its higher rim. These are computed per tile, and
flats that cross tiles are contracted to a sparse graph (:mod:`burnshed.operators.drainage.seam_graph`). The graphs of a
*region*, the largest block of tiles that fits in one task, are searched together. This resolves every flat contained in
the region, so the next pass handles only flats that cross region boundaries and can use larger regions. The number of
passes is therefore logarithmic in a flat's length, unless a single flat is too large for one task, in which case it
needs an extra pass for each region it crosses.
"""

from __future__ import annotations

import logging
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.operators.arrays import Arrays, map_groups, flat_map_rows
from burnshed.operators.drainage.depressions import (
    Edges,
    contract_graph,
    compute_filled_surface,
    with_filled_surface,
)
from burnshed.operators.drainage.seam_graph import (
    FORWARD_NEIGHBOUR_OFFSETS,
    UNREACHED,
    SeamGraph,
    find_covering_squares,
)
from burnshed.operators.drainage.tiles import (
    DRAINAGE_TILE_SIZE,
    TILE_KEYS,
    Tile,
    replicate_seam_cells,
    attach_seam_cells,
    build_drainage_tiles,
    resolve_seams,
)
from burnshed.operators.partitioning import (
    broadcast_if_small,
    join_lookup,
    repartition_by_key,
)
from burnshed.operators.raster import Raster
from burnshed.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Maximum nodes in a region's graph. An open-water tile has about 4,000, and a shoreline tile several times that.
REGION_NODES = 2_000_000

_REGION_KEYS = ("fire_id", "tile_size", "region")
_GRAPH_COLUMNS = "cell bigint, side bigint, level double, to_low bigint, from_high bigint, flat_id bigint"
_STATE_COLUMNS = ("to_low", "from_high", "flat_id")


class Flats(NamedTuple):
    """Per-slot flat state: outflow and rim distances, and the flat's minimum cell ID and maximum ``from_high``."""

    is_flat: np.ndarray
    to_low: np.ndarray
    from_high: np.ndarray
    flat_id: np.ndarray
    farthest: np.ndarray

    def rim_distance(self) -> np.ndarray:
        """Return ``from_high``, with 0 throughout any flat that has no higher rim."""
        return np.where(self.from_high == UNREACHED, 0, self.from_high)

    def rise(self) -> np.ndarray:
        """Return the artificial height, which decreases toward the outflow and, less steeply, away from the rim."""
        return np.where(
            self.is_flat, 2 * self.to_low + self.farthest - self.rim_distance(), 0
        )


def resolve_flats(dem: Raster, tile_size: int = DRAINAGE_TILE_SIZE) -> DataFrame:
    """Compute ``to_low``, ``from_high`` and ``rise`` for filled-surface cells with no lower neighbour or exit."""
    tiles = resolve_seams(
        build_drainage_tiles(dem, tile_size),
        dem,
        tile_size,
        with_filled_surface,
        with_flat_seams,
    )
    return flat_map_rows(
        tiles,
        _resolve_tile_flats,
        ["fire_id"],
        "row_idx int, col_idx int, to_low int, from_high int, rise int",
    )


def with_flat_seams(tiles: DataFrame) -> DataFrame:
    """Attach the final distances of the seam cells where level terrain crosses a tile boundary.

    Once those are resolved, one more pass over the tiles computes each flat's maximum rim distance.
    """
    distances = _resolve_seam_distances(
        materialize(
            flat_map_rows(tiles, _build_tile_graph, _REGION_KEYS[:2], _GRAPH_COLUMNS)
        )
    )
    tiles_with_flats = attach_seam_cells(tiles, distances, "flats").where(
        "flats IS NOT NULL"
    )
    tile_maxima = flat_map_rows(
        tiles_with_flats,
        _compute_max_rim_distances,
        ["fire_id"],
        "flat_id bigint, farthest bigint",
    )
    flat_maxima = materialize(
        tile_maxima.groupBy("fire_id", "flat_id").agg(
            F.max("farthest").alias("farthest")
        )
    )
    return attach_seam_cells(
        tiles,
        materialize(
            join_lookup(
                distances, flat_maxima, ["fire_id", "flat_id"], spread_by=["cell"]
            )
        ),
        "flats",
    )


def find_flats(tile: Tile, surface: np.ndarray) -> Flats:
    """Label a tile's flats and compute their distances, seeded with any values attached to its margin cells."""
    elevation = surface[tile.own]
    neighbour_elevation = surface[tile.around]
    is_flat = ~tile.is_exit & (neighbour_elevation >= elevation).all(axis=0)
    is_own_flat = np.zeros(surface.size, bool)
    is_own_flat[tile.own] = is_flat

    to_low, from_high = np.full((2, surface.size), UNREACHED)
    to_low[tile.own[~is_flat]] = 0
    from_high[tile.own[is_flat & (neighbour_elevation > elevation).any(axis=0)]] = 0
    flats = Flats(
        is_own_flat.copy(),
        to_low,
        from_high,
        tile.cell.copy(),
        np.zeros(surface.size, np.int64),
    )
    if seam_state := tile.received("flats"):
        slots, fields = seam_state
        is_margin = ~fields["is_own"]
        for name in fields.keys() & set(Flats._fields):
            getattr(flats, name)[slots[is_margin]] = fields[name][is_margin]
        flats.is_flat[slots[is_margin]] = fields["to_low"][is_margin] > 0

    edge_mask = (neighbour_elevation == elevation) & is_flat
    src = np.broadcast_to(tile.own, edge_mask.shape)[edge_mask]
    dst = tile.around[edge_mask]
    for distance in (to_low, from_high):
        _propagate_distances(
            distance,
            np.unique(dst[distance[dst] < UNREACHED]),
            is_own_flat,
            surface,
            tile.steps,
        )

    is_flat_edge = flats.is_flat[dst]
    component = contract_graph(
        Edges(src[is_flat_edge], dst[is_flat_edge], np.zeros(is_flat_edge.sum())),
        np.zeros(surface.size, bool),
    )[0]
    np.minimum.at(flats.flat_id, component, flats.flat_id.copy())
    np.maximum.at(
        flats.farthest,
        component,
        np.where(is_own_flat, flats.rim_distance(), flats.farthest),
    )
    return flats._replace(
        flat_id=flats.flat_id[component], farthest=flats.farthest[component]
    )


def _propagate_distances(
    distance: np.ndarray,
    frontier: np.ndarray,
    is_passable: np.ndarray,
    surface: np.ndarray,
    offsets: np.ndarray,
) -> None:
    """Update ``distance`` in place by breadth-first search from ``frontier``, over passable cells of equal elevation."""
    while frontier.size:
        # An offset from a margin cell may be clipped or wrap to the opposite side; either way it stays in the margin.
        neighbours = np.clip(frontier + offsets, 0, surface.size - 1)
        new_distance = np.broadcast_to(distance[frontier] + 1, neighbours.shape)
        is_shorter = (
            is_passable[neighbours]
            & (surface[neighbours] == surface[frontier])
            & (new_distance < distance[neighbours])
        )
        np.minimum.at(distance, neighbours[is_shorter], new_distance[is_shorter])
        frontier = np.unique(neighbours[is_shorter])


def _resolve_seam_distances(graph: DataFrame) -> DataFrame:
    """Search successively larger regions, each with its surrounding seam cells, until all cross-region flats converge.

    Distances and IDs decrease monotonically, so the loop always terminates, and only once they are final.
    """
    node_columns = ("cell", "side", "level", *_STATE_COLUMNS)
    resolved = []
    while True:
        replicated = replicate_seam_cells(
            graph.withColumn("size", F.col("tile_size"))
        ).withColumnRenamed("size", "tile_size")
        regions = materialize(_assign_regions(replicated.where("is_own")))
        region_nodes = replicated.where("is_own OR side = 0").join(
            broadcast_if_small(regions), [*TILE_KEYS, "tile_size"]
        )
        region_nodes = (
            repartition_by_key(region_nodes, *_REGION_KEYS)
            .groupBy(*_REGION_KEYS, *node_columns)
            .agg(F.expr("any(is_own) AS is_own"))
        )
        updated = map_groups(
            region_nodes,
            _search_region,
            _REGION_KEYS,
            f"{_GRAPH_COLUMNS}, leaves boolean, changed boolean",
        )
        updated, metrics = materialize_with_metrics(
            updated, changes=F.expr("count_if(leaves AND changed)")
        )
        if not metrics["changes"]:
            logger.info(
                "The flats across seams settled in %d passes.", len(resolved) + 1
            )
            return (
                reduce(DataFrame.union, resolved, updated)
                .where("side = 0")
                .select(*_REGION_KEYS[:2], "cell", *_STATE_COLUMNS)
            )
        resolved.append(updated.where("NOT leaves"))
        graph = updated.where("leaves").drop("region")


def _assign_regions(graph: DataFrame) -> DataFrame:
    """Assign each tile a ``region``: the largest aligned block of 1, 2, 4, ... tiles a side whose graph fits in a task."""
    tile_node_counts = graph.groupBy(*TILE_KEYS, "tile_size").agg(
        F.expr("sum(greatest(4 * (side - 1), 1)) AS nodes")
    )
    candidates = tile_node_counts.selectExpr(
        "*", "explode(sequence(0, 31)) AS scale"
    ).selectExpr(
        "*",
        "concat_ws('/', scale, shiftright(tile_row, scale), shiftright(tile_col, scale)) AS region",
    )
    eligible_regions = candidates.groupBy(*_REGION_KEYS, "scale").agg(
        F.sum("nodes").alias("nodes")
    )
    eligible_regions = eligible_regions.where(f"nodes <= {REGION_NODES} OR scale = 0")
    regions_by_tile = candidates.join(
        eligible_regions, list(_REGION_KEYS), "semi"
    ).groupBy(*TILE_KEYS, "tile_size")
    return regions_by_tile.agg(F.max_by("region", "scale").alias("region"))


def _find_flat_seam_slots(tile: Tile, surface: np.ndarray) -> np.ndarray:
    return tile.own[
        ((surface[tile.around] == surface[tile.own]) & ~tile.is_own[tile.around]).any(
            axis=0
        )
    ]


def _build_tile_graph(row: Arrays) -> Arrays:
    """Return the seam cells where level terrain leaves a tile (``side`` 0) and squares covering the flats between them."""
    tile = Tile(row)
    surface = compute_filled_surface(tile)
    flats = find_flats(tile, surface)
    seam_slots = _find_flat_seam_slots(tile, surface)
    flat_seam_slots = seam_slots[flats.is_flat[seam_slots]]
    # Skip flats whose seam cells form one contiguous row or column: no path through the interior is shorter.
    row_runs, col_runs = (
        np.unique_counts(
            flats.flat_id[np.setdiff1d(flat_seam_slots, flat_seam_slots + offset)]
        )
        for offset in (1, row["stride"])
    )
    crosses_tile = flats.is_flat & np.isin(
        flats.flat_id, row_runs.values[np.minimum(row_runs.counts, col_runs.counts) > 1]
    )
    corners, side_lengths = find_covering_squares(tile.cell[crosses_tile])
    slots = np.concatenate([seam_slots, np.searchsorted(tile.cell, corners)])
    columns = {"cell": tile.cell, "level": surface, **flats._asdict()}
    return {
        "side": np.concatenate([0 * seam_slots, side_lengths]),
        **{name: values[slots] for name, values in columns.items()},
    }


def _search_region(region: Arrays) -> Arrays:
    """Update a region's own seam cells and squares by graph search, and flag those whose flat ``leaves`` the region."""
    cell = region["cell"]
    level = region["level"]
    is_square = region["side"] > 0
    is_flat = region["to_low"] > 0
    new_state = {name: region[name].copy() for name in _STATE_COLUMNS}
    outlets = np.flatnonzero(~is_flat)
    outlets = outlets[np.argsort(cell[outlets])]
    for offset in (
        (*FORWARD_NEIGHBOUR_OFFSETS, *-FORWARD_NEIGHBOUR_OFFSETS)
        if outlets.size
        else ()
    ):
        candidates = outlets[
            np.searchsorted(cell[outlets], cell + offset) % len(outlets)
        ]
        new_state["to_low"][
            is_flat & (cell[candidates] == cell + offset) & (level[candidates] == level)
        ] = 1

    graph = SeamGraph(cell[is_square], region["side"][is_square], cell[is_flat])
    leaves_region = np.zeros(len(cell), bool)
    for name, search in zip(
        _STATE_COLUMNS, (graph.distances, graph.distances, graph.least_connected)
    ):
        new_state[name][is_flat] = search(new_state[name][is_flat])
    leaves_region[is_flat] = np.isin(
        new_state["flat_id"][is_flat], new_state["flat_id"][is_flat & ~region["is_own"]]
    )
    flags = {
        "leaves": leaves_region,
        "changed": np.any(
            [new_state[name] != region[name] for name in _STATE_COLUMNS], axis=0
        ),
    }
    return {
        name: values[region["is_own"]]
        for name, values in {**region, **new_state, **flags}.items()
    }


def _compute_max_rim_distances(row: Arrays) -> Arrays:
    tile = Tile(row)
    surface = compute_filled_surface(tile)
    flats = find_flats(tile, surface)
    seam_slots = _find_flat_seam_slots(tile, surface)
    flat_ids, first_idx = np.unique(flats.flat_id[seam_slots], return_index=True)
    return {"flat_id": flat_ids, "farthest": flats.farthest[seam_slots[first_idx]]}


def _resolve_tile_flats(row: Arrays) -> Arrays:
    tile = Tile(row)
    flats = find_flats(tile, compute_filled_surface(tile))
    slots = np.flatnonzero(flats.is_flat & tile.is_own)
    return {
        **tile.locate(slots),
        "to_low": flats.to_low[slots],
        "from_high": flats.rim_distance()[slots],
        "rise": flats.rise()[slots],
    }
