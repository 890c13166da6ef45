"""Helpers for building small test inputs and comparing results."""

import json
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from burnshed.operators.raster import Raster
from burnshed.sources.tables import SCHEMAS
from burnshed.sources.watersheds import parse_outlines

CELL_KEY = ["fire_id", "row_idx", "col_idx"]


def to_pandas(rows):
    return rows.toArrow().to_pandas() if isinstance(rows, DataFrame) else rows


def assert_frames_equal(actual, expected, keys, tolerance=1e-9):
    """Assert that both frames are equal, ignoring row order but not column order, and that ``keys`` are unique."""
    actual, expected = (
        to_pandas(df).sort_values(keys, ignore_index=True) for df in (actual, expected)
    )
    assert not actual.duplicated(keys).any()
    pd.testing.assert_frame_equal(
        actual,
        expected,
        check_dtype=False,
        check_exact=not tolerance,
        rtol=tolerance,
        atol=tolerance,
    )


def assert_approx_quantile(estimate, values, quantile, rank_error):
    sorted_values = np.sort(values)
    min_rank = np.floor((quantile - rank_error) * len(sorted_values))
    max_rank = np.ceil((quantile + rank_error) * len(sorted_values)) + 1
    low, high = sorted_values[
        np.clip([min_rank, max_rank], 1, len(sorted_values)).astype(int) - 1
    ]
    assert low - 1e-9 <= estimate <= high + 1e-9


def compute_roc_auc(labels, probabilities):
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(probabilities)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def make_arrow_table(rows, schema):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_input_file(folder, table_name, rows):
    """Append one Parquet file to an input table. ``rows`` is a list of tuples or an Arrow table."""
    (folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(rows, table_name)
    pq.write_table(
        table, folder / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    )


def make_header_row(fire_id, layer, grid, nodata=None):
    return (
        fire_id,
        layer,
        grid.crs,
        grid.x0,
        grid.y0,
        grid.dx,
        grid.dy,
        grid.values.shape[1],
        grid.values.shape[0],
        nodata,
    )


def make_cell_rows(grids):
    return [
        (fire_id, row, col, float(value))
        for fire_id, grid in grids.items()
        for (row, col), value in np.ndenumerate(grid.values)
        if not np.isnan(value)
    ]


def make_cell_table(grids, value_col="value"):
    return pd.DataFrame(make_cell_rows(grids), columns=[*CELL_KEY, value_col])


def make_raster(spark, grids):
    """Create a Raster from dense grids keyed by fire ID. NaN cells are omitted."""
    headers_df = make_df(
        spark,
        [make_header_row(fire_id, "dem", grid) for fire_id, grid in grids.items()],
        "raster_grids",
    )
    return Raster.from_cells(
        make_df(spark, make_cell_rows(grids), "dem_cells"), headers_df, "elevation"
    )


def box(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def geojson(*polygons):
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def make_outlines(spark, polygons_by_basin, crs="EPSG:5070"):
    """Create parsed outlines for fire 1 from lists of polygons keyed by basin ID."""
    return parse_outlines(
        make_df(
            spark,
            [
                (huc_id, 1, None, crs, geojson(*polygons))
                for huc_id, polygons in polygons_by_basin.items()
            ],
            "watersheds",
        )
    )
