"""Loads a folder of input tables and computes the expected per-basin results in memory."""

import json
from functools import cache, cached_property
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from burnshed.plans.sql import load_statement
from tests.brute.grids import Grid, classify_severity
from tests.brute.water import ReferenceHydrology

RAIN_WINDOW_HOURS = (6, 24, 72)
BURN_COLUMNS = [
    "valid_cells",
    "mean_dnbr",
    "std_dnbr",
    "max_dnbr",
    "pct_high_severity",
    "pct_unburned",
    "burn_area_km2",
]
TERRAIN_COLUMNS = [
    "slope_p50",
    "slope_p75",
    "slope_p90",
    "slope_mean",
    "elevation_mean",
    "elevation_range",
    "tri_mean",
]


def parse_outline(text):
    """Parse a GeoJSON outline into a list of polygons. Return an empty list if it is invalid."""
    try:
        geometry = json.loads(text)
        polygons = {
            "Polygon": [geometry["coordinates"]],
            "MultiPolygon": geometry["coordinates"],
        }[geometry["type"]]
        rings = [ring for polygon in polygons for ring in polygon]
        is_numeric = all(
            len(point) == 2 and {type(coord) for coord in point} <= {int, float}
            for ring in rings
            for point in ring
        )
        is_closed = all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings)
        return polygons if all(polygons) and is_numeric and is_closed else []
    except (TypeError, ValueError, KeyError):
        return []


def add_hazard_scores(basins):
    """Add ``hazard_score`` and ``risk_tier`` columns, computed from the four score components of each basin."""
    score = 0
    for column, weight, cap in (
        ("debris_flow_prob", 0.5, 1),
        ("pct_high_severity", 0.25, 100),
        ("slope_p90", 0.15, 60),
        ("max_accum_24h_mm", 0.1, 150),
    ):
        value = basins[column].astype(float).clip(upper=cap)
        low, high = (
            value.groupby(basins["fire_id"]).transform(agg) for agg in ("min", "max")
        )
        score = score + weight * ((value - low) / (high - low)).mask(low == high, 0)
    score = 100 * score
    tier = np.select(
        [score < 25, score < 50, score < 75], ["Low", "Moderate", "High"], "Critical"
    )
    return basins.assign(hazard_score=score.round(2), risk_tier=tier)


class World:
    def __init__(self, folder):
        self.database = duckdb.connect()
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self.database.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )

    def query(self, text):
        return self.database.sql(text).to_arrow_table().to_pandas()

    def sql(self, name):
        return self.query(load_statement(name))

    @cache
    def grids(self, layer, lonlat=False):
        if lonlat:
            return {
                fire_id: grid.reprojected()
                for fire_id, grid in self.grids(layer).items()
            }
        return self.grids_of(
            layer,
            self.query(
                f"SELECT * FROM ({load_statement('listed_cells')}) WHERE layer = '{layer}'"
            ),
            "value",
        )

    def grids_of(self, layer, cells, value_col):
        grids = {}
        for header in self.sql("headers").query("layer == @layer").itertuples():
            values = np.full((header.height, header.width), np.nan)
            fire_cells = cells[cells["fire_id"] == header.fire_id]
            values[fire_cells["row_idx"], fire_cells["col_idx"]] = fire_cells[value_col]
            grids[header.fire_id] = Grid(
                values, header.crs, header.x0, header.y0, header.dx, header.dy
            )
        return grids

    @cached_property
    def water(self):
        return {
            fire_id: ReferenceHydrology(grid)
            for fire_id, grid in self.grids("dem").items()
        }

    @cached_property
    def basins(self):
        watersheds = self.query(
            "SELECT * REPLACE (coalesce(crs, 'EPSG:4326') AS crs) FROM watersheds LEFT JOIN fires USING (fire_id)"
        )
        return list(
            watersheds.assign(
                polygons=watersheds["geojson"].map(parse_outline)
            ).itertuples()
        )

    @cache
    def masks(self, layer, lonlat=False):
        return self.masks_on(self.grids(layer, lonlat))

    def masks_on(self, grids):
        """Return a ``(basin, cell mask)`` pair for each basin whose fire has a grid."""
        return [
            (basin, grids[basin.fire_id].touched(basin.polygons, basin.crs))
            for basin in self.basins
            if basin.fire_id in grids
        ]

    @staticmethod
    def burn_stats(grids, masks):
        rows = []
        for basin, mask in masks:
            grid = grids[basin.fire_id]
            dnbr = grid.values[mask & ~np.isnan(grid.values)]
            if dnbr.size:
                severity = classify_severity(dnbr)
                metrics = (
                    100 * (severity >= 3).mean(),
                    100 * (severity <= 0).mean(),
                    (severity >= 1).sum() * grid.cell_area(),
                )
                rows.append(
                    (
                        basin.huc_id,
                        basin.fire_id,
                        dnbr.size,
                        dnbr.mean(),
                        dnbr.std(),
                        dnbr.max(),
                        *metrics,
                    )
                )
        return pd.DataFrame(rows, columns=["huc_id", "fire_id", *BURN_COLUMNS])

    @staticmethod
    def terrain_stats(grids, masks):
        layers = {
            fire_id: (grid.slope(), grid.values, grid.ruggedness())
            for fire_id, grid in grids.items()
        }
        rows = []
        for basin, mask in masks:
            slope, elevation, ruggedness = (
                pd.Series(layer[mask]).dropna() for layer in layers[basin.fire_id]
            )
            if len(slope):
                metrics = (
                    slope.mean(),
                    elevation.mean(),
                    elevation.max() - elevation.min(),
                    ruggedness.mean(),
                )
                rows.append(
                    (
                        basin.huc_id,
                        basin.fire_id,
                        *np.percentile(slope, [50, 75, 90]),
                        *metrics,
                    )
                )
        return pd.DataFrame(rows, columns=["huc_id", "fire_id", *TERRAIN_COLUMNS])

    @cached_property
    def rain_points(self):
        """The ``(latitude, longitude)`` of the weather grid cells that overlap each basin, keyed by ``huc_id``."""
        points = self.sql("rain_revision_upsert")
        west = points.longitude.min()
        north = points.latitude.max()
        shape = (
            int(np.ptp(points.latitude) * 64) + 1,
            int(np.ptp(points.longitude) * 64) + 1,
        )
        weather_grid = Grid(
            np.empty(shape),
            "EPSG:4326",
            west - 1 / 128,
            north + 1 / 128,
            1 / 64,
            1 / 64,
        )
        return {
            basin.huc_id: [
                (north - row / 64, west + col / 64)
                for row, col in np.argwhere(
                    weather_grid.touched(basin.polygons, basin.crs)
                )
            ]
            for basin in self.basins
        }

    @cache
    def rain_series(self, source="rain_ingest"):
        readings = self.sql(source).set_index("valid_time").sort_index()
        return {
            point: rows["precip_mm_h"]
            for point, rows in readings.groupby(["latitude", "longitude"])
        }

    def rain_stats(self, source="rain_ingest", **overrides):
        series, rows = self.rain_series(source), []
        for basin in (basin._replace(**overrides) for basin in self.basins):
            row = {"huc_id": basin.huc_id, "fire_id": basin.fire_id}
            for window in RAIN_WINDOW_HOURS:
                peaks = pd.Series(
                    [
                        totals.max()
                        for totals in self.event_totals(basin, series, window)
                    ],
                    dtype=float,
                )
                row.update(
                    {
                        f"mean_accum_{window}h_mm": peaks.mean(),
                        f"max_accum_{window}h_mm": peaks.max(),
                    }
                )
            rows.append(
                {**row, "precip_exceedance_flag": int(row["max_accum_24h_mm"] >= 25)}
            )
        return pd.DataFrame(rows)

    def event_totals(self, basin, series, window):
        """Return the rolling totals within the event window for each of the basin's weather points."""
        period = slice(
            *(
                None if pd.isna(day) else str(day)
                for day in (basin.event_start, basin.event_end)
            )
        )
        return [
            series[point][period].rolling(f"{window}h").sum()
            for point in self.rain_points[basin.huc_id]
            if point in series
        ]

    @cache
    def features(self, rain_source="rain_ingest"):
        rain = self.rain_stats(rain_source)
        burn = self.burn_stats(self.grids("dnbr", True), self.masks("dnbr", True)).drop(
            columns="valid_cells"
        )
        terrain = self.terrain_stats(self.grids("dem", True), self.masks("dem", True))
        return (
            rain[["huc_id", "fire_id"]]
            .merge(burn, how="left")
            .merge(terrain, how="left")
            .merge(rain)
        )

    def supplied_scores(self, rain_source="rain_ingest"):
        agency_probs = (
            self.sql("provider_cases")
            .query("provider == 'agency'")
            .set_index("huc_id")["prob"]
        )
        features = self.features(rain_source)
        return add_hazard_scores(
            features.assign(debris_flow_prob=features["huc_id"].map(agency_probs))
        )
