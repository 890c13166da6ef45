"""Read and write GeoParquet 1.0, which GIS tools can open directly.

Spark's writer cannot add the ``geo`` metadata to the Parquet footer, so each task writes its own file with Arrow.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from burnshed.functions import crs as projections
from burnshed.functions.crs import ALBERS, LONLAT
from burnshed.functions.geometry import reproject_geometry, from_wkb, to_wkb
from burnshed.sinks.files import resolve_arrow_path, make_folder, task_file

ROW_GROUP_ROWS = 50_000


def write_geoparquet(
    df: DataFrame, path: str, crs: str = LONLAT, row_group_size: int = ROW_GROUP_ROWS
) -> None:
    """Write ``df`` to a new folder, reprojecting ``geometry`` from ``outline_crs`` to ``crs`` as WKB multipolygons."""
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": ["MultiPolygon"],
        "crs": _crs_to_projjson(crs),
    }
    geo_metadata = {
        "version": "1.0.0",
        "primary_column": "geometry",
        "columns": {"geometry": column_metadata},
    }
    wkb = to_wkb(reproject_geometry("geometry", "outline_crs", crs))
    encoded_df = df.withColumn("geometry", wkb).drop("outline_crs")
    schema = to_arrow_schema(encoded_df.schema.toNullable()).with_metadata(
        {"geo": json.dumps(geo_metadata)}
    )
    folder_uri = make_folder(df.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
        with task_file(folder_uri, file_name) as stream, pq.ParquetWriter(
            stream, schema, compression="zstd"
        ) as writer:
            buffer = schema.empty_table()
            for batch in batches:
                buffer = pa.concat_tables(
                    [buffer, pa.Table.from_batches([batch]).cast(schema)]
                )
                while len(buffer) >= row_group_size:
                    writer.write_table(buffer[:row_group_size], row_group_size)
                    buffer = buffer[row_group_size:]
            if len(buffer):
                writer.write_table(buffer)
        yield pa.record_batch({"file": [file_name]})

    encoded_df.mapInArrow(write_partition, "file string").count()


def read_geoparquet(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoParquet, exposing the primary geometry column as ``outline_wkb``, ``geometry`` and ``outline_crs``."""
    df = spark.read.parquet(path)
    fs, first_file = resolve_arrow_path(df.inputFiles()[0])
    geo_metadata = json.loads(
        pq.read_metadata(first_file, filesystem=fs).metadata[b"geo"]
    )
    geometry_col = geo_metadata["primary_column"]
    crs_id = (
        geo_metadata["columns"][geometry_col].get("crs") or {"id": {"code": "CRS84"}}
    ).get("id", {})
    crs = (
        LONLAT
        if crs_id.get("code") == "CRS84"
        else f"{crs_id.get('authority')}:{crs_id.get('code')}"
    )
    return df.withColumnRenamed(geometry_col, "outline_wkb").withColumns(
        {"geometry": from_wkb("outline_wkb"), "outline_crs": F.lit(crs)}
    )


def _crs_to_projjson(crs: str) -> dict[str, Any]:
    """Build the PROJJSON definition of a CRS, as required by GeoParquet."""

    def build_coordinate_system(
        subtype: str, unit: str, *axes: tuple[str, str, str]
    ) -> dict[str, Any]:
        axis_definitions = [
            dict(zip(("name", "abbreviation", "direction"), axis), unit=unit)
            for axis in axes
        ]
        return {"subtype": subtype, "axis": axis_definitions}

    datum, ellipsoid_name, flattening = (
        ("North American Datum 1983", "GRS 1980", projections.GRS80_FLATTENING)
        if crs.startswith((ALBERS, projections.NAD83_LONLAT, projections.UTM_NAD83))
        else ("World Geodetic System 1984", "WGS 84", projections.WGS84_FLATTENING)
    )
    ellipsoid = {
        "name": ellipsoid_name,
        "semi_major_axis": projections.EQUATOR_RADIUS_M,
        "inverse_flattening": 1 / flattening,
    }
    geographic_crs = {
        "type": "GeographicCRS",
        "name": datum,
        "datum": {
            "type": "GeodeticReferenceFrame",
            "name": datum,
            "ellipsoid": ellipsoid,
        },
        "coordinate_system": build_coordinate_system(
            "ellipsoidal",
            "degree",
            ("Geodetic latitude", "Lat", "north"),
            ("Geodetic longitude", "Lon", "east"),
        ),
    }
    crs_id = {"id": {"authority": "EPSG", "code": int(crs.partition(":")[2])}}
    if projections.normalize_crs_name(crs) == LONLAT:
        return {**geographic_crs, **crs_id}
    if crs == ALBERS:
        method = "Albers Equal Area"
        parameters = [
            ("Latitude of false origin", projections.ALBERS_ORIGIN[1], "degree"),
            ("Longitude of false origin", projections.ALBERS_ORIGIN[0], "degree"),
            (
                "Latitude of 1st standard parallel",
                projections.ALBERS_PARALLELS[0],
                "degree",
            ),
            (
                "Latitude of 2nd standard parallel",
                projections.ALBERS_PARALLELS[1],
                "degree",
            ),
            ("Easting at false origin", 0, "metre"),
            ("Northing at false origin", 0, "metre"),
        ]
    elif crs == projections.WEB_MERCATOR:
        method = "Popular Visualisation Pseudo Mercator"
        parameters = [
            ("Latitude of natural origin", 0, "degree"),
            ("Longitude of natural origin", 0, "degree"),
            ("False easting", 0, "metre"),
            ("False northing", 0, "metre"),
        ]
    else:
        method = "Transverse Mercator"
        parameters = [
            ("Latitude of natural origin", 0, "degree"),
            ("Longitude of natural origin", int(crs[-2:]) * 6 - 183, "degree"),
            ("Scale factor at natural origin", projections.UTM_SCALE, "unity"),
            ("False easting", projections.UTM_FALSE_EASTING_M, "metre"),
            (
                "False northing",
                projections.UTM_SOUTH_FALSE_NORTHING_M
                * crs.startswith(projections.UTM_SOUTH),
                "metre",
            ),
        ]
    return {
        "type": "ProjectedCRS",
        "name": crs,
        "base_crs": geographic_crs,
        "conversion": {
            "name": method,
            "method": {"name": method},
            "parameters": [
                dict(zip(("name", "value", "unit"), parameter))
                for parameter in parameters
            ],
        },
        "coordinate_system": build_coordinate_system(
            "Cartesian", "metre", ("Easting", "E", "east"), ("Northing", "N", "north")
        ),
        **crs_id,
    }
