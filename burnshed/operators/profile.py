"""Raster profiling (shape and value range) for detecting bad input data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.functions.grid import cell_area_km2, ground_cell_size


def profile_rasters(
    grids: DataFrame,
    cells: DataFrame,
    value_col: str,
    keys: Sequence[str] = ("fire_id",),
) -> DataFrame:
    """Return one row per raster header with its shape, ground cell size, and count, min, max and mean of valid values."""
    value_stats = cells.groupBy(*keys).agg(
        F.count(value_col).alias("valid_cells"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        F.avg(value_col).alias("mean_value"),
    )
    cell_size_columns = {**ground_cell_size(), "cell_area_km2": cell_area_km2()}
    return (
        grids.join(value_stats, list(keys), "left")
        .fillna({"valid_cells": 0})
        .withColumns(cell_size_columns)
        .select(
            *keys,
            "crs",
            "width",
            "height",
            "valid_cells",
            "min_value",
            "max_value",
            "mean_value",
            *cell_size_columns,
        )
    )
