"""Reference raster operations on dense arrays, with NaN for missing cells."""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np

from tests.brute.geodesy import transform_coordinates


@dataclass
class Grid:
    values: np.ndarray
    crs: str = "EPSG:5070"
    x0: float = -1_800_000.0
    y0: float = 2_300_010.0
    dx: float = 30.0
    dy: float = 30.0

    def centres(self):
        rows, cols = np.indices(self.values.shape)
        return self.x0 + (cols + 0.5) * self.dx, self.y0 - (rows + 0.5) * self.dy

    def at(self, rows, cols):
        height, width = self.values.shape
        in_bounds = (rows >= 0) & (rows < height) & (cols >= 0) & (cols < width)
        return np.where(
            in_bounds,
            self.values[(rows * in_bounds).astype(int), (cols * in_bounds).astype(int)],
            np.nan,
        )

    def blended_at(self, rows, cols):
        weighted_sum = np.zeros(rows.shape)
        total_weight = np.zeros(rows.shape)
        for row in (np.floor(rows), np.floor(rows) + 1):
            for col in (np.floor(cols), np.floor(cols) + 1):
                value = self.at(row, col)
                weight = (
                    (1 - abs(rows - row)) * (1 - abs(cols - col)) * ~np.isnan(value)
                )
                weighted_sum = weighted_sum + weight * np.nan_to_num(value)
                total_weight = total_weight + weight
        return weighted_sum / np.where(total_weight > 1e-9, total_weight, np.nan)

    def sampled_on(self, target, bilinear=False):
        x, y = transform_coordinates(*target.centres(), target.crs, self.crs)
        rows, cols, (height, width) = (
            (self.y0 - y) / self.dy,
            (x - self.x0) / self.dx,
            self.values.shape,
        )
        if not bilinear:
            return self.at(np.floor(rows), np.floor(cols))
        in_bounds = (rows >= 0) & (rows < height) & (cols >= 0) & (cols < width)
        return np.where(in_bounds, self.blended_at(rows - 0.5, cols - 0.5), np.nan)

    def reprojected(self, crs="EPSG:4326", size=None, spare=0, bilinear=False):
        if self.crs == crs:
            return self
        size, (height, width) = size or self.dx / 111000, self.values.shape
        x, y = transform_coordinates(
            [self.x0, self.x0 + width * self.dx] * 2,
            np.repeat([self.y0, self.y0 - height * self.dy], 2),
            self.crs,
            crs,
        )
        west = math.floor(x.min() / size) - spare
        north = math.ceil(y.max() / size) + spare
        shape = (
            north - math.floor(y.min() / size) + spare,
            math.ceil(x.max() / size) - west + spare,
        )
        target = Grid(np.empty(shape), crs, west * size, north * size, size, size)
        target.values = self.sampled_on(target, bilinear)
        return target

    def resampled(self, resolution_m):
        size, (height, width) = (
            resolution_m / 111000 if self.crs == "EPSG:4326" else resolution_m
        ), self.values.shape

        def get_sample_positions(num_cells, source_size):
            offsets = (np.arange(int(num_cells * source_size / size) + 2) + 0.5) * size
            return offsets[offsets < num_cells * source_size] / source_size - 0.5

        rows, cols = np.meshgrid(
            get_sample_positions(height, self.dy),
            get_sample_positions(width, self.dx),
            indexing="ij",
        )
        return Grid(self.blended_at(rows, cols), self.crs, self.x0, self.y0, size, size)

    def slope(self):
        if min(self.values.shape) < 2:
            return np.full(self.values.shape, np.nan)
        spacing = self.dy, self.dx
        if self.crs == "EPSG:4326":
            spacing = self.dy * 110540, self.dx * 111320 * math.cos(
                math.radians(self.y0 - len(self.values) * self.dy / 2)
            )
        return np.degrees(np.arctan(np.hypot(*np.gradient(self.values, *spacing))))

    def ruggedness(self, window=3):
        neighbourhoods = np.lib.stride_tricks.sliding_window_view(
            np.pad(self.values, window // 2, "symmetric"), (window, window)
        )
        return np.sqrt(
            ((neighbourhoods - self.values[..., None, None]) ** 2).sum(axis=(2, 3))
        )

    def cell_area(self):
        return (
            (self.dx * 111) ** 2 if self.crs == "EPSG:4326" else self.dx * self.dy / 1e6
        )

    def touched(self, polygons, crs):
        """Rasterize the polygons into a mask of the cells they overlap with non-zero area."""
        mask = np.zeros(self.values.shape, bool)
        for polygon in polygons:
            for row, west, east in _decompose_into_trapezoids(polygon, crs, self):
                mask[row, max(math.floor(west), 0) : max(math.ceil(east), 0)] = True
        return mask


def classify_severity(dnbr):
    ranges = {
        -2: (-500, -251),
        -1: (-250, -101),
        1: (100, 269),
        2: (270, 439),
        3: (440, 659),
        4: (660, 1300),
    }
    return sum(
        code * ((dnbr >= low) & (dnbr < high)) for code, (low, high) in ranges.items()
    )


def _decompose_into_trapezoids(polygon, crs, grid):
    """Split a polygon into trapezoids in exact arithmetic, yielding the row and column range of each non-empty one."""
    x0, y0, dx, dy = map(Fraction, (grid.x0, grid.y0, grid.dx, grid.dy))
    edges_by_row = defaultdict(list)
    for ring in polygon:
        vertices = [
            ((y0 - Fraction(y)) / dy, (Fraction(x) - x0) / dx)
            for x, y in transform_coordinates(*np.transpose(ring), crs, grid.crs).T
        ]
        for (top, top_col), (bottom, bottom_col) in map(sorted, pairwise(vertices)):
            for row in (
                range(max(math.floor(top), 0), min(math.ceil(bottom), len(grid.values)))
                if top < bottom
                else ()
            ):
                slope = (bottom_col - top_col) / (bottom - top)
                edges_by_row[row].append(
                    (max(top, row), min(bottom, row + 1), slope, top_col - slope * top)
                )
    for row, edges in edges_by_row.items():
        crossings = {
            (b[3] - a[3]) / (a[2] - b[2])
            for a, b in combinations(edges, 2)
            if _edges_cross(a, b)
        }
        for upper, lower in pairwise(
            sorted(crossings | {endpoint for edge in edges for endpoint in edge[:2]})
        ):
            active_edges = [
                (slope * upper + intercept, slope * lower + intercept)
                for top, bottom, slope, intercept in edges
                if top <= upper < bottom
            ]
            active_edges.sort(key=sum)
            yield from (
                (row, min(west), max(east))
                for west, east in zip(active_edges[::2], active_edges[1::2])
                if west != east
            )


def _edges_cross(a, b):
    top, bottom = max(a[0], b[0]), min(a[1], b[1])
    return (
        top < bottom and a[2] != b[2] and top < (b[3] - a[3]) / (a[2] - b[2]) < bottom
    )
