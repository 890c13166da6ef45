"""Read basin outlines from GeoJSON or GeoParquet.

Every reader returns ``huc_id``, ``fire_id``, ``basin_name``, ``outline_crs``, ``geometry`` and
``problem``. Invalid outlines are kept, with a null geometry and the reason in ``problem``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.functions.crs import LONLAT, SUPPORTED_CRS_PATTERN, normalize_crs_name
from burnshed.functions.geometry import reproject_geometry
from burnshed.operators.partitioning import join_lookup, ensure_scan_parallelism
from burnshed.sinks.geoparquet import read_geoparquet
from burnshed.sources.geojson import read_collection_members
from burnshed.sources.tables import Tables
from burnshed.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

_FEATURE_SCHEMA = "properties map<string, string>, geometry string"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_GEOMETRY_ERROR_SQL = f"""
    CASE WHEN NOT outline_crs RLIKE '{SUPPORTED_CRS_PATTERN}' THEN 'unsupported_crs'
         WHEN flatten(flatten(geometry)) IS NULL THEN 'bad_coordinates'
         WHEN size(geometry) = 0 OR exists(geometry, polygon -> size(polygon) = 0) THEN 'empty_list'
         WHEN exists(flatten(flatten(geometry)), p -> (abs(p.x) + abs(p.y) < double('inf')) IS NOT TRUE)
             THEN 'bad_coordinates'
         WHEN exists(flatten(geometry), ring -> size(ring) < 4) THEN 'short_ring'
         WHEN exists(flatten(geometry), ring -> ring[0] != element_at(ring, -1)) THEN 'open_ring'
    END
"""


@dataclass(frozen=True)
class OutlineFiles:
    """User-supplied outlines in GeoJSON feature collections and GeoParquet datasets, each a file, folder or glob.

    ``id_col`` and ``name_col`` are the properties or columns holding the basin ID and name. ``fire_id`` applies to all
    basins; if None, it is read from the property or column of that name. Each GeoParquet dataset declares its own CRS.
    ``geojson_lines`` are files with one feature per line, which unlike collections can be read in parallel.
    """

    geojson: Sequence[str] = ()
    geoparquet: Sequence[str] = ()
    id_col: str = "huc12"
    name_col: str = "name"
    fire_id: int | None = None
    geojson_lines: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read and union the outlines from all files."""
        readers = (
            (read_geojson_outlines, self.geojson),
            (read_geojson_line_outlines, self.geojson_lines),
            (read_geoparquet_outlines, self.geoparquet),
        )
        reader_kwargs = {
            "fire_id": self.fire_id,
            "id_col": self.id_col,
            "name_col": self.name_col,
        }
        if not (
            outline_dfs := [
                read(spark, path, **reader_kwargs)
                for read, paths in readers
                for path in paths
            ]
        ):
            raise ValueError("No outline file is given.")
        return reduce(DataFrame.unionByName, outline_dfs)


def read_outlines(
    tables: Tables,
    crs: str | None = None,
    files: OutlineFiles | None = None,
    strict_crs: bool = False,
) -> DataFrame:
    """Parse and materialize outlines from ``files`` or the ``watersheds`` table, optionally reprojecting to ``crs``.

    Logs a warning if any are invalid. An unknown CRS makes an outline invalid, or raises if ``strict_crs`` is set.
    """
    if files is None:
        tables.require("watersheds", ["huc_id"])
    outlines = (
        files.read(tables.spark)
        if files
        else parse_outlines(ensure_scan_parallelism(tables.read("watersheds")))
    )
    outlines = outlines.withColumn(
        "unknown_crs",
        F.expr(f"if(outline_crs RLIKE '{SUPPORTED_CRS_PATTERN}', null, outline_crs)"),
    )
    metric_exprs = {
        "basins": F.count("*"),
        "unusable": F.count("problem"),
        "unknown_crs": F.min("unknown_crs"),
    }
    outlines, metrics = materialize_with_metrics(
        reproject_outlines(outlines, crs) if crs else outlines, **metric_exprs
    )
    outlines = outlines.drop("unknown_crs")
    if strict_crs and metrics["unknown_crs"] is not None:
        normalize_crs_name(metrics["unknown_crs"])
    if metrics["unusable"]:
        logger.warning(
            "%(unusable)d of %(basins)d basins have an unusable outline and touch no cell.",
            metrics,
        )
    # A literal CRS lets the optimizer eliminate later reprojections to the same CRS.
    return outlines.withColumn("outline_crs", F.lit(crs)) if crs else outlines


def read_geojson_outlines(
    spark: SparkSession,
    path: str,
    fire_id: int | None = None,
    id_col: str = "huc12",
    name_col: str = "name",
) -> DataFrame:
    """Read GeoJSON ``FeatureCollection`` files of any size, assuming lon/lat unless a file declares an EPSG ``crs``."""
    member = F.from_json(
        "json", f"type string, {_FEATURE_SCHEMA}", {"mode": "FAILFAST"}
    ).alias("member")
    members = materialize(
        read_collection_members(spark, path).select("file", member)
    ).select("file", "member.*")
    crs_members = members.where(
        "type = 'name' AND NOT endswith(properties.name, 'CRS84')"
    ).groupBy("file")
    crs_by_file = crs_members.agg(
        F.regexp_replace(
            F.min("properties.name"), "^urn:ogc:def:crs:EPSG:.*:", "EPSG:"
        ).alias("crs")
    )
    features = members.where("coalesce(type = 'Feature', geometry IS NOT NULL)")
    features_with_crs = join_lookup(
        features, materialize(crs_by_file), ["file"], spread_by=["geometry"], how="left"
    )
    return _parse_feature_outlines(features_with_crs, fire_id, id_col, name_col)


def read_geojson_line_outlines(
    spark: SparkSession,
    path: str,
    fire_id: int | None = None,
    id_col: str = "huc12",
    name_col: str = "name",
) -> DataFrame:
    """Read outlines from files with one GeoJSON ``Feature`` per line. Files are splittable, so they can be any size."""
    features = ensure_scan_parallelism(
        spark.read.schema(_FEATURE_SCHEMA).json(path, mode="FAILFAST")
    )
    return _parse_feature_outlines(
        features.withColumn("crs", F.lit(LONLAT)), fire_id, id_col, name_col
    )


def _parse_feature_outlines(
    features: DataFrame, fire_id: int | None, id_col: str, name_col: str
) -> DataFrame:
    def require_property(name: str) -> Column:
        error_message = F.concat(
            F.lit(f"A feature lacks {name}; it has "),
            F.map_keys("properties").cast("string"),
        )
        return F.coalesce(F.col("properties")[name], F.raise_error(error_message))

    return parse_outlines(
        features.select(
            require_property(id_col).alias("huc_id"),
            (require_property("fire_id") if fire_id is None else F.lit(fire_id))
            .cast("bigint")
            .alias("fire_id"),
            F.col("properties")[name_col].alias("basin_name"),
            "crs",
            F.col("geometry").alias("geojson"),
        )
    )


def read_geoparquet_outlines(
    spark: SparkSession,
    path: str,
    fire_id: int | None = None,
    id_col: str = "huc_id",
    name_col: str = "basin_name",
) -> DataFrame:
    """Read outlines from GeoParquet files that share one CRS. ``basin_name`` is null if ``name_col`` is missing."""
    df = read_geoparquet(spark, path)
    if missing_cols := [
        name
        for name in ([id_col, "fire_id"] if fire_id is None else [id_col])
        if name not in df.columns
    ]:
        raise KeyError(
            f"{path} lacks {' and '.join(missing_cols)}; it has {df.columns}."
        )
    problem = F.expr(
        "CASE WHEN outline_wkb IS NULL THEN 'no_outline' WHEN geometry IS NULL THEN 'not_a_polygon' END"
    )
    basin_cols = {
        "huc_id": F.col(id_col).cast("string"),
        "fire_id": (F.col("fire_id") if fire_id is None else F.lit(fire_id)).cast(
            "bigint"
        ),
        "basin_name": (F.col(name_col) if name_col in df.columns else F.lit(None)).cast(
            "string"
        ),
    }
    return _validate_outlines(
        df.withColumns({**basin_cols, "crs": F.col("outline_crs"), "problem": problem})
    )


def reproject_outlines(outlines: DataFrame, crs: str) -> DataFrame:
    """Reproject all outlines to ``crs``."""
    return outlines.withColumns(
        {
            "geometry": reproject_geometry("geometry", "outline_crs", crs),
            "outline_crs": F.lit(crs),
        }
    )


def parse_outlines(watersheds: DataFrame) -> DataFrame:
    """Parse each basin's ``geojson`` text and ``crs`` into a validated multi-polygon."""

    def coordinates_sql(depth: int) -> str:
        schema = f"coordinates {'array<' * depth}double{'>' * depth}"
        return f"from_json(geojson, '{schema}', {_STRICT_JSON_OPTIONS}).coordinates"

    # The JSON parser stops after the first value. Wrapping the text as the first element of a two-element
    # array makes it reject trailing content and truncated geometries.
    items_sql = f"from_json(concat('[', geojson, ',{{}}]'), 'array<struct<type: string>>', {_STRICT_JSON_OPTIONS})"
    parsed = watersheds.selectExpr(
        "*", f"explode(array({items_sql})) AS items"
    ).selectExpr(
        "*",
        """CASE WHEN geojson IS NULL THEN 'no_outline'
                    WHEN NOT array_size(items) <=> 2 THEN 'malformed_json'
                    WHEN (items[0].type IN ('Polygon', 'MultiPolygon')) IS NOT TRUE THEN 'not_a_polygon'
               END AS problem""",
        f"""transform(
                    CASE get(items, 0).type WHEN 'Polygon' THEN array({coordinates_sql(3)})
                                            WHEN 'MultiPolygon' THEN {coordinates_sql(4)} END,
                    polygon -> transform(polygon, ring -> transform(
                        ring, xy -> if(size(xy) = 2, struct(xy[0] AS x, xy[1] AS y), null)))) AS geometry""",
    )
    return _validate_outlines(parsed)


def _validate_outlines(parsed: DataFrame) -> DataFrame:
    return (
        parsed.withColumn("outline_crs", F.coalesce("crs", F.lit(LONLAT)))
        .withColumn("problem", F.expr(f"coalesce(problem, {_GEOMETRY_ERROR_SQL})"))
        .selectExpr(
            "huc_id",
            "fire_id",
            "basin_name",
            "outline_crs",
            "if(problem IS NULL, geometry, null) AS geometry",
            "problem",
        )
    )
