"""Reference D8 hydrology for an untiled raster, using priority-flood, breadth-first search and flow path tracing."""

import heapq
import math
from collections import deque

import numpy as np

D8_OFFSETS = {
    64: (-1, 0),
    128: (-1, 1),
    1: (0, 1),
    2: (1, 1),
    4: (1, 0),
    8: (1, -1),
    16: (0, -1),
    32: (-1, -1),
}


class ReferenceHydrology:
    def __init__(self, grid):
        self.grid = grid
        self.elevation = {
            cell: float(value)
            for cell, value in np.ndenumerate(grid.values)
            if not np.isnan(value)
        }
        self.beside = {
            (row, col): {
                code: (row + row_offset, col + col_offset)
                for code, (row_offset, col_offset) in D8_OFFSETS.items()
                if (row + row_offset, col + col_offset) in self.elevation
            }
            for row, col in self.elevation
        }
        self.filled = self._flood()
        self.flats = self._flats()
        self.direction = {cell: self._direction(cell) for cell in self.elevation}
        self.receiver = {
            cell: self.beside[cell][code]
            for cell, code in self.direction.items()
            if code
        }

    def path(self, cell):
        cells = [cell]
        while cells[-1] in self.receiver:
            cells.append(self.receiver[cells[-1]])
        return cells

    def accumulated(self, weights):
        totals = dict.fromkeys(self.elevation, 0)
        for cell in self.elevation:
            if weight := int(weights[cell]):
                for path_cell in self.path(cell):
                    totals[path_cell] += weight
        return totals

    def _flood(self):
        filled = {
            cell: elevation
            for cell, elevation in self.elevation.items()
            if len(self.beside[cell]) < 8
        }
        queue = sorted((elevation, cell) for cell, elevation in filled.items())
        while queue:
            spill_elevation, cell = heapq.heappop(queue)
            for neighbour in self.beside[cell].values():
                if neighbour not in filled:
                    filled[neighbour] = max(spill_elevation, self.elevation[neighbour])
                    heapq.heappush(queue, (filled[neighbour], neighbour))
        return filled

    def _steps_from(self, sources, allowed_cells):
        distances = dict.fromkeys(sources, 0)
        queue = deque(sources)
        while queue:
            cell = queue.popleft()
            for neighbour in self.beside[cell].values():
                if neighbour in allowed_cells and neighbour not in distances:
                    distances[neighbour] = distances[cell] + 1
                    queue.append(neighbour)
        return distances

    def _flats(self):
        """Return ``(to_low, from_high, rise)`` per flat cell.

        These are the distance to an outlet, the distance from the flat's high edge, and the elevation increment used
        to resolve flow direction.
        """
        filled, resolved = self.filled, {}
        flat_cells = {
            cell
            for cell, neighbours in self.beside.items()
            if len(neighbours) == 8
            and min(map(filled.get, neighbours.values())) >= filled[cell]
        }
        for seed in flat_cells:
            if seed not in resolved:
                component = self._steps_from([seed], flat_cells)
                low_edge = [
                    c
                    for c in component
                    if any(
                        n not in flat_cells and filled[n] == filled[c]
                        for n in self.beside[c].values()
                    )
                ]
                high_edge = [
                    c
                    for c in component
                    if any(filled[n] > filled[c] for n in self.beside[c].values())
                ]
                low_dist, high_dist = self._steps_from(
                    low_edge, flat_cells
                ), self._steps_from(high_edge or component, flat_cells)
                max_high_dist = max(high_dist.values())
                resolved.update(
                    {
                        c: (
                            low_dist[c] + 1,
                            high_dist[c],
                            2 * (low_dist[c] + 1) + max_high_dist - high_dist[c],
                        )
                        for c in component
                    }
                )
        return resolved

    def _direction(self, cell):
        best_code, max_slope = 0, 0
        for code, neighbour in self.beside[cell].items():
            drop = self.filled[cell] - self.filled[neighbour]
            if cell in self.flats and drop == 0:
                drop = self.flats[cell][2] - self.flats.get(neighbour, (0, 0, 0))[2]
            slope = drop / math.sqrt(
                (D8_OFFSETS[code][0] * self.grid.dy) ** 2
                + (D8_OFFSETS[code][1] * self.grid.dx) ** 2
            )
            if slope > max_slope:
                best_code, max_slope = code, slope
        return best_code
