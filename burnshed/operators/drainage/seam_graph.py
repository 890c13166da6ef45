"""A sparse graph that preserves shortest-path distances between the cells of flat areas.

Flat cells are merged quadtree-style into aligned squares, and only a square's border cells become nodes.
Any two of them are at most ``side - 1`` steps apart, and exactly that if on opposite sides, which is modelled by one hub
node per square. Cells on adjacent sides are connected by a diagonal edge plus a path along the border.
"""

from __future__ import annotations

import numpy as np

from burnshed.operators.drainage.depressions import Edges, contract_graph
from burnshed.operators.drainage.tiles import ROW_STRIDE

UNREACHED = 1 << 60

# Cell ID offsets of the east, south-west, south and south-east neighbours.
FORWARD_NEIGHBOUR_OFFSETS = np.array([1, ROW_STRIDE - 1, ROW_STRIDE, ROW_STRIDE + 1])

# Edge weights are in half steps, so the edges into and out of a hub can have the same integer weight.
_STEP = 2


def find_covering_squares(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the north-west corners and side lengths of the largest aligned squares that exactly cover ``cells``."""
    corners, sides, side = [cells[:0]], [cells[:0]], 1
    while cells.size:
        parents, parent_idx, child_counts = np.unique(
            cells & ~(side * (ROW_STRIDE + 1)), return_inverse=True, return_counts=True
        )
        corners.append(cells[child_counts[parent_idx] < 4])
        sides.append(np.full(len(corners[-1]), side))
        cells, side = parents[child_counts == 4], 2 * side
    return np.concatenate(corners), np.concatenate(sides)


class SeamGraph:
    """Sparse graph over squares of flat cells. Method inputs and outputs have one value per flat cell in ``ports``."""

    def __init__(
        self, corners: np.ndarray, sides: np.ndarray, ports: np.ndarray
    ) -> None:
        cells_per_side = np.maximum(sides - 1, 1)
        square_idx = np.repeat(np.arange(len(sides)), cells_per_side)
        offset = _concat_ranges(cells_per_side)
        max_offset = sides[square_idx] - 1
        row_offset = np.concatenate(
            [0 * offset, offset, max_offset, max_offset - offset]
        )
        col_offset = np.concatenate(
            [offset, max_offset, max_offset - offset, 0 * offset]
        )
        square_idx = np.tile(square_idx, 4)
        max_offset = np.tile(max_offset, 4)
        border_cells = corners[square_idx] + row_offset * ROW_STRIDE + col_offset
        cells = np.unique(np.concatenate([border_cells, ports]))

        edges = []
        for step in FORWARD_NEIGHBOUR_OFFSETS:
            neighbour_idx = np.searchsorted(cells, cells + step)
            source_idx = np.flatnonzero(
                np.append(cells, -1)[neighbour_idx] == cells + step
            )
            edges.append(
                (source_idx, neighbour_idx[source_idx], np.full(len(source_idx), _STEP))
            )
        border_nodes = np.searchsorted(cells, border_cells)
        for step, num_steps in (
            (
                FORWARD_NEIGHBOUR_OFFSETS[1],
                np.minimum(max_offset - row_offset, col_offset),
            ),
            (
                FORWARD_NEIGHBOUR_OFFSETS[3],
                max_offset - np.maximum(row_offset, col_offset),
            ),
        ):
            is_multi_step = num_steps > 1
            edges.append(
                (
                    border_nodes[is_multi_step],
                    np.searchsorted(
                        cells,
                        border_cells[is_multi_step] + num_steps[is_multi_step] * step,
                    ),
                    _STEP * num_steps[is_multi_step],
                )
            )
        edges.append(
            (
                border_nodes[max_offset > 1],
                len(cells) + square_idx[max_offset > 1],
                max_offset[max_offset > 1],
            )
        )

        self._edges = Edges(*map(np.concatenate, zip(*edges)))
        self._nodes = len(cells) + len(sides)
        self._ports = np.searchsorted(cells, ports)

    def distances(self, upper_bounds: np.ndarray) -> np.ndarray:
        """Return each port's shortest distance in steps, given upper bounds. Runs Dijkstra one frontier at a time."""
        src, dst, edge_weights = self._edges
        order = np.argsort(np.concatenate([src, dst]))
        targets = np.concatenate([dst, src])[order]
        weights = np.tile(edge_weights, 2)[order]
        degrees = np.bincount(targets, minlength=self._nodes)
        starts = np.cumsum(degrees) - degrees

        distance = np.full(self._nodes, _STEP * UNREACHED)
        np.minimum.at(distance, self._ports, _STEP * upper_bounds)
        pending = self._ports[upper_bounds < UNREACHED]
        while pending.size:
            is_final = distance[pending] < distance[pending].min() + _STEP
            frontier = pending[is_final]
            out_edges = np.repeat(starts[frontier], degrees[frontier]) + _concat_ranges(
                degrees[frontier]
            )
            neighbours = targets[out_edges]
            pending = np.concatenate(
                [
                    pending[~is_final],
                    np.unique(neighbours[distance[neighbours] == _STEP * UNREACHED]),
                ]
            )
            np.minimum.at(
                distance,
                neighbours,
                np.repeat(distance[frontier], degrees[frontier]) + weights[out_edges],
            )
        return distance[self._ports] // _STEP

    def least_connected(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum port label in each port's connected component."""
        component_ids = contract_graph(self._edges, np.zeros(self._nodes, bool))[0][
            self._ports
        ]
        min_labels = np.full(self._nodes, np.iinfo(np.int64).max)
        np.minimum.at(min_labels, component_ids, labels)
        return min_labels[component_ids]


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each of the counts."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
