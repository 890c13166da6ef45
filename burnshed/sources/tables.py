"""Locations and schemas of the input Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "fires": "fire_id bigint, event_name string, event_start date, event_end date",
    "raster_grids": (
        "fire_id bigint, layer string, crs string, x0 double, y0 double, dx double, dy double,"
        " width int, height int, nodata float"
    ),
    "dem_cells": "fire_id bigint, row_idx int, col_idx int, elevation float",
    "burn_cells": "fire_id bigint, row_idx int, col_idx int, dnbr float",
    "band_tiles": "fire_id bigint, layer string, tile_row int, tile_col int, pixels array<float>",
    "rain_hours": "valid_time timestamp_ntz, latitude double, longitude double, tp float",
    "rain_revisions": "valid_time timestamp_ntz, latitude double, longitude double, tp float, revised_at timestamp_ntz",
    "watersheds": "huc_id string, fire_id bigint, basin_name string, crs string, geojson string",
    "past_basins": (
        "huc_id string, fire_id bigint, pct_high_severity double, mean_dnbr double, max_dnbr double, std_dnbr double,"
        " slope_p50 double, slope_p75 double, slope_p90 double, slope_mean double, tri_mean double,"
        " elevation_range double, max_accum_24h_mm double, max_accum_72h_mm double, precip_exceedance_flag int,"
        " burn_area_km2 double"
    ),
    "basin_labels": "huc_id string, debris_flow int",
    "supplied_probs": "huc_id string, provider string, prob double",
    "observed_events": "report_id bigint, huc_id string, debris_flow_observed int, observed_at timestamp_ntz",
}


@dataclass(frozen=True)
class Tables:
    """Input locations. Each table is the file or folder ``<folder>/<name>.parquet`` unless overridden in ``locations``.

    The ``burn_tiles`` and ``dem_tiles`` locations point to published pyramids, used instead of cells and grid headers.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return self.locations.get(name, f"{self.folder}/{name}.parquet").rstrip("/")

    def require(self, name: str, columns: Sequence[str]) -> list[str]:
        """Return the columns present in the table's files, raising ``KeyError`` if any of ``columns`` is missing.

        Reading with a declared schema would silently fill a missing column with nulls.
        """
        actual_cols = self.spark.read.parquet(self.path(name)).columns
        missing_cols = [column for column in columns if column not in actual_cols]
        if missing_cols:
            raise KeyError(f"{name} lacks {missing_cols}; it has {actual_cols}.")
        return actual_cols

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(schema or SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches either a file or a folder.
        parent, separator, basename = self.path(name).rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{basename}}}")
