"""Distributed filling of closed depressions of any size.

A cell fills to the lowest level at which some path leads from it to an exit. The raster is modelled
as a graph whose edges connect neighbouring cells, weighted by the higher of their two elevations,
and connect every exit to a single sink node, the *ocean*. Each tile contracts its graph to its seam
cells; blocks of tiles then contract theirs to the seams between blocks, and so on until only the
ocean remains. Spill levels are then propagated back down the hierarchy. This is the spill graph of
Barnes (2016), merged in stages: the number of passes is logarithmic in the raster's side length,
regardless of the shape of its depressions. If the graph between the largest blocks is still too
large for one task, it is first reduced by distributed random-mate contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.operators.arrays import Arrays, map_groups, flat_map_rows
from burnshed.operators.drainage.tiles import (
    DRAINAGE_TILE_SIZE,
    ROW_STRIDE,
    TILE_KEYS,
    Tile,
    attach_seam_cells,
    build_drainage_tiles,
    is_on_seam,
    resolve_seams,
)
from burnshed.operators.partitioning import join_lookup
from burnshed.operators.raster import Raster
from burnshed.workspace import checkpoint, materialize, materialize_with_metrics

OCEAN = -1

# Number of child blocks (or tiles) along each side of a block.
BLOCK_MERGE_FACTOR = 4
# Maximum number of block merge stages, since a block's edge count grows with its side length.
BLOCK_STAGES = 3
# Maximum number of edges between the largest blocks that a single task processes.
TASK_EDGES = 2_000_000

_BLOCK_KEYS = (*TILE_KEYS, "tile_size", "block_size", "height", "width")
_EDGE_COLUMNS = "a bigint, b bigint, level double"


class Edges(NamedTuple):
    """Undirected edges between nodes ``a`` and ``b``, weighted by spill ``level``."""

    a: np.ndarray
    b: np.ndarray
    level: np.ndarray


def fill_depressions(dem: Raster, tile_size: int = DRAINAGE_TILE_SIZE) -> DataFrame:
    """Compute ``filled_elevation`` and ``fill_depth`` per valid cell. Water exits at the grid edge and at nodata cells."""
    tiles = resolve_seams(
        build_drainage_tiles(dem, tile_size), dem, tile_size, _with_spill_levels
    )
    cells = flat_map_rows(
        tiles,
        _fill_tile,
        ["fire_id"],
        "row_idx int, col_idx int, elevation double, filled_elevation double",
    )
    return cells.withColumn(
        "fill_depth", F.col("filled_elevation") - F.col("elevation")
    )


def with_filled_surface(tiles: DataFrame) -> DataFrame:
    """Add the filled ``surface`` to each tile and checkpoint it, for phases that read a tile more than once."""

    def compute_surface_column(row: Arrays) -> Arrays:
        return {"surface": [compute_filled_surface(Tile(row))]}

    return checkpoint(
        flat_map_rows(
            _with_spill_levels(tiles),
            compute_surface_column,
            tiles.columns,
            "surface array<double>",
        )
    )


def compute_filled_surface(tile: Tile) -> np.ndarray:
    """Return the filled elevation of each slot in a tile. Any seams must already be resolved."""
    if tile.row.get("surface") is not None:
        return tile.row["surface"]
    anchor, floor, _ = _contract_tile(tile)
    anchor_level = np.full(anchor.size, -np.inf)
    if spill := tile.received("spill"):
        slots, fields = spill
        anchor_level[slots] = fields["level"]
    return np.where(tile.valid, np.maximum(floor, anchor_level[anchor])[:-1], np.nan)


def contract_graph(
    edges: Edges, is_fixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Edges]:
    """Repeatedly merge each non-fixed node along its minimum-level edge, until all edges connect fixed nodes.

    This is Boruvka contraction, which preserves the lowest spill level between the remaining nodes. Returns
    each node's ``anchor`` and ``floor``, such that it fills to ``max(floor, level of anchor)``, and the
    edges that remain between anchors.
    """
    a, b, level = edges
    nodes = np.arange(is_fixed.size)
    anchor = nodes
    floor = np.full(is_fixed.size, -np.inf)
    while not (is_fixed[a] & is_fixed[b]).all():
        min_level = np.full(is_fixed.size, np.inf)
        min_edge = np.full(is_fixed.size, level.size)
        for endpoint in (a, b):
            np.minimum.at(min_level, endpoint, level)
        for endpoint in (a, b):
            ties = np.flatnonzero(level == min_level[endpoint])
            np.minimum.at(min_edge, endpoint[ties], ties)
        merging_nodes = np.flatnonzero(~is_fixed & (min_edge < level.size))
        parent = nodes.copy()
        parent[merging_nodes] = (
            a[min_edge[merging_nodes]] + b[min_edge[merging_nodes]] - merging_nodes
        )
        # Break two-node cycles by making the lower index the root.
        parent = np.where((parent[parent] == nodes) & (nodes < parent), nodes, parent)
        floor = np.maximum(floor, np.where(parent == nodes, -np.inf, min_level)[anchor])
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        anchor = parent[anchor]
        a = parent[a]
        b = parent[b]
        is_cross_edge = a != b
        a = a[is_cross_edge]
        b = b[is_cross_edge]
        level = level[is_cross_edge]
    return anchor, floor, Edges(a, b, level)


def _with_spill_levels(tiles: DataFrame) -> DataFrame:
    """Attach the final spill level of every seam cell to its adjacent tiles."""
    *lower_stages, top_stage = _contract_block_hierarchy(tiles)
    levels = top_stage.drop("anchor")
    for stage in reversed(lower_stages):
        anchors = levels.selectExpr(
            "fire_id", "cell AS anchor", "level AS anchor_level"
        )
        stage_levels = join_lookup(
            stage, anchors, ["fire_id", "anchor"], spread_by=["cell"], how="left"
        )
        stage_levels = stage_levels.withColumn(
            "level", F.greatest("level", "anchor_level")
        )
        levels = levels.union(materialize(stage_levels.select(levels.columns)))
    return attach_seam_cells(tiles, levels, "spill")


def _contract_block_hierarchy(tiles: DataFrame) -> Iterator[DataFrame]:
    """Contract successively larger blocks, yielding each stage's merged ``cell``, ``anchor`` and floor ``level``."""
    parent_block_keys = {
        "tile_row": F.expr(f"int(tile_row div {BLOCK_MERGE_FACTOR})"),
        "tile_col": F.expr(f"int(tile_col div {BLOCK_MERGE_FACTOR})"),
        "block_size": F.col("block_size") * BLOCK_MERGE_FACTOR,
    }
    root_block_keys = {
        "tile_row": F.lit(0),
        "tile_col": F.lit(0),
        "block_size": F.lit(ROW_STRIDE),
    }
    edges = flat_map_rows(
        tiles.selectExpr("*", "bigint(tile_size) AS block_size"),
        _extract_seam_edges,
        _BLOCK_KEYS,
        _EDGE_COLUMNS,
    )
    for stage in count():
        edges = edges.withColumns(
            parent_block_keys if stage < BLOCK_STAGES else root_block_keys
        )
        if (
            stage >= BLOCK_STAGES
            and not edges.groupBy("fire_id")
            .count()
            .where(f"count > {TASK_EDGES}")
            .isEmpty()
        ):
            merged, edges = _contract_random_mates(edges, seed=stage)
            yield merged
            continue
        blocks = map_groups(
            edges, _contract_block, _BLOCK_KEYS, f"{_EDGE_COLUMNS}, merged boolean"
        )
        blocks, metrics = materialize_with_metrics(
            blocks, edges=F.count_if(~F.col("merged"))
        )
        yield blocks.where("merged").selectExpr(
            "fire_id", "tile_size", "a AS cell", "b AS anchor", "level"
        )
        if not metrics["edges"]:
            return
        edges = blocks.where("NOT merged").drop("merged")


def _contract_random_mates(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one step of :func:`contract_graph` using joins. Return the merged cells (about 25%) and the remaining edges.

    A seeded hash picks about half the cells as roots. The others merge only into roots, so no chains form.
    """

    def can_merge_sql(column: str) -> str:
        return f"({column} != {OCEAN} AND xxhash64({column}, {seed}) < 0)"

    directed_edges = edges.selectExpr(
        "*",
        "inline(array(struct(a AS cell, b AS anchor), struct(b AS cell, a AS anchor)))",
    )
    min_edge_expr = F.expr(
        f"min(struct(level, {can_merge_sql('anchor')} AS is_blocked, anchor)) AS lowest"
    )
    min_edges = (
        directed_edges.where(can_merge_sql("cell"))
        .groupBy("fire_id", "tile_size", "cell")
        .agg(min_edge_expr)
    )
    merged = min_edges.where("NOT lowest.is_blocked").selectExpr(
        "* EXCEPT (lowest)", "lowest.anchor", "lowest.level"
    )
    merged = materialize(merged)
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        anchors = merged.selectExpr("fire_id", f"cell AS {endpoint}", "anchor")
        joined = join_lookup(
            edges,
            anchors,
            ["fire_id", endpoint],
            spread_by=[other_endpoint],
            how="left",
        )
        edges = joined.withColumn(endpoint, F.coalesce("anchor", endpoint)).drop(
            "anchor"
        )
    grouped = edges.where("a != b").groupBy(
        *_BLOCK_KEYS, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return merged, materialize(grouped.agg(F.min("level").alias("level")))


def _contract_tile(tile: Tile) -> tuple[np.ndarray, np.ndarray, Edges]:
    """Contract a tile to its seam cells and the ocean, which is the node after the last slot."""
    edge_mask = tile.valid[tile.around] & ((tile.steps > 0) | ~tile.is_own[tile.around])
    src = np.broadcast_to(tile.own, edge_mask.shape)[edge_mask]
    dst = tile.around[edge_mask]
    exits = tile.own[tile.is_exit]
    edges = Edges(
        np.concatenate([src, exits]),
        np.concatenate([dst, np.full(exits.size, tile.slots.size)]),
        np.concatenate(
            [
                np.maximum(tile.elevation[src], tile.elevation[dst]),
                tile.elevation[exits],
            ]
        ),
    )
    return contract_graph(
        edges,
        np.append(
            is_on_seam(
                tile.cell, tile.row["tile_size"], tile.row["height"], tile.row["width"]
            ),
            True,
        ),
    )


def _extract_seam_edges(row: Arrays) -> Arrays:
    tile = Tile(row)
    return _deduplicate_edges(
        _contract_tile(tile)[2], np.append(tile.cell, OCEAN)
    )._asdict()


def _contract_block(block: Arrays) -> Arrays:
    """Return each merged cell with its anchor and floor, followed by the edges between the block's seam cells."""
    cells, endpoints = np.unique(
        np.stack([block["a"], block["b"]]), return_inverse=True
    )
    is_fixed = (cells == OCEAN) | is_on_seam(
        cells, block["block_size"][0], block["height"][0], block["width"][0]
    )
    anchor, floor, remaining = contract_graph(
        Edges(*endpoints.reshape(2, -1), block["level"]), is_fixed
    )
    merged = Edges(cells[~is_fixed], cells[anchor[~is_fixed]], floor[~is_fixed])
    remaining = _deduplicate_edges(remaining, cells)
    combined = Edges(*map(np.concatenate, zip(merged, remaining)))
    return {**combined._asdict(), "merged": np.arange(combined.a.size) < merged.a.size}


def _deduplicate_edges(edges: Edges, cells: np.ndarray) -> Edges:
    level_order = np.argsort(edges.level)
    pair_keys = np.minimum(edges.a, edges.b) * cells.size + np.maximum(edges.a, edges.b)
    unique_idx = level_order[np.unique(pair_keys[level_order], return_index=True)[1]]
    return Edges(
        cells[edges.a[unique_idx]], cells[edges.b[unique_idx]], edges.level[unique_idx]
    )


def _fill_tile(row: Arrays) -> Arrays:
    tile = Tile(row)
    return {
        **tile.locate(tile.own),
        "elevation": tile.elevation[tile.own],
        "filled_elevation": compute_filled_surface(tile)[tile.own],
    }
