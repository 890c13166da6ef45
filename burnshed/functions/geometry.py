"""Helpers for multi-polygon geometries stored as nested arrays of polygons, rings and ``struct<x, y>`` points."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from burnshed.functions.crs import reproject_points_sql

GEOMETRY_TYPE = "array<array<array<struct<x: double, y: double>>>>"

# Well-known binary (WKB) byte-order flag and geometry type codes.
LITTLE_ENDIAN = 1
WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6


def reproject_geometry(col_name: str, source: str, target: str) -> Column:
    """Reproject every point of a geometry column, preserving point count and order."""
    return F.expr(reproject_points_sql(col_name, source, target, depth=3))


def geometry_stats(col_name: str) -> dict[str, Column]:
    """Return part counts and the bounding box of a longitude/latitude geometry; all null for a null geometry."""
    points_sql = f"flatten(flatten({col_name}))"
    return {
        "polygon_count": F.expr(f"array_size({col_name})"),
        "ring_count": F.expr(f"array_size(flatten({col_name}))"),
        "point_count": F.expr(f"array_size({points_sql})"),
        "min_lon": F.expr(f"array_min({points_sql}.x)"),
        "min_lat": F.expr(f"array_min({points_sql}.y)"),
        "max_lon": F.expr(f"array_max({points_sql}.x)"),
        "max_lat": F.expr(f"array_max({points_sql}.y)"),
    }


def to_wkb(geometry: Column | str) -> Column:
    """Encode a geometry as a WKB multi-polygon."""
    return F.arrow_udf(_encode_wkb, "binary")(geometry)


def from_wkb(wkb: Column | str) -> Column:
    """Decode a two-dimensional WKB polygon or multi-polygon. Return null for any other input."""
    return F.arrow_udf(_decode_wkb, GEOMETRY_TYPE)(wkb)


def _encode_wkb(geometries: pa.Array) -> pa.Array:
    polygons = geometries.flatten()
    rings = polygons.flatten()
    points = np.column_stack(
        [axis.to_numpy() for axis in rings.flatten().flatten()]
    ).astype("<f8")
    ring_points = iter(np.split(points, np.cumsum(rings.value_lengths().to_numpy())))
    ring_counts = iter(polygons.value_lengths().to_pylist())

    def encode_next_ring() -> bytes:
        ring = next(ring_points)
        return struct.pack("<I", len(ring)) + ring.tobytes()

    def encode_geometry(wkb_type: int, parts: list[bytes]) -> bytes:
        return struct.pack("<BII", LITTLE_ENDIAN, wkb_type, len(parts)) + b"".join(
            parts
        )

    def encode_next_polygon() -> bytes:
        return encode_geometry(
            WKB_POLYGON, [encode_next_ring() for _ in range(next(ring_counts))]
        )

    encoded = [
        (
            None
            if count is None
            else encode_geometry(
                WKB_MULTIPOLYGON, [encode_next_polygon() for _ in range(count)]
            )
        )
        for count in geometries.value_lengths().to_pylist()
    ]
    return pa.array(encoded, pa.binary())


def _decode_wkb(blobs: pa.Array) -> pa.Array:
    geometries = [_parse_wkb_polygons(blob) for blob in blobs.to_pylist()]
    polygons = [polygon for geometry in geometries for polygon in geometry or ()]
    rings = [ring for polygon in polygons for ring in polygon]
    coordinates = np.concatenate([np.empty(0), *rings])
    nested = pa.StructArray.from_arrays(
        [coordinates[::2], coordinates[1::2]], ["x", "y"]
    )
    for sizes in (
        [len(ring) // 2 for ring in rings],
        [len(polygon) for polygon in polygons],
    ):
        nested = pa.ListArray.from_arrays(np.cumsum([0, *sizes]), nested)
    offsets = np.cumsum([0, *(len(geometry or ()) for geometry in geometries)])
    return pa.ListArray.from_arrays(
        offsets, nested, mask=pa.array([g is None for g in geometries], pa.bool_())
    )


def _parse_wkb_polygons(blob: bytes | None) -> list[list[np.ndarray]] | None:
    offset = 0

    def read(dtype: str, count: int = 1) -> np.ndarray:
        nonlocal offset
        values = np.frombuffer(blob, dtype, count, offset)
        offset += values.nbytes
        return values

    def parse_geometry() -> list[list[np.ndarray]]:
        byte_order = "<" if read("u1").item() == LITTLE_ENDIAN else ">"
        wkb_type, n_parts = read(f"{byte_order}u4", 2)
        if wkb_type == WKB_MULTIPOLYGON:
            return [polygon for _ in range(n_parts) for polygon in parse_geometry()]
        if wkb_type != WKB_POLYGON:
            raise ValueError(f"WKB type {wkb_type} is not a polygon.")
        return [
            [
                read(f"{byte_order}f8", 2 * read(f"{byte_order}u4").item())
                for _ in range(n_parts)
            ]
        ]

    try:
        return parse_geometry() if blob else None
    except ValueError:
        return None
