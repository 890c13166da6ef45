"""Jobs that load, reproject and publish basin outlines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.functions.crs import (
    ALBERS,
    LONLAT,
    reproject_coordinates,
    reproject_points_sql,
    utm_crs,
    utm_zone,
)
from burnshed.functions.geometry import geometry_stats
from burnshed.operators.cover import rasterize_basins, explode_spans
from burnshed.operators.hazard import with_event_name
from burnshed.sinks.geoparquet import read_geoparquet, write_geoparquet
from burnshed.sinks.publishing import publishing
from burnshed.sources.basins import DEFAULT_PROVIDER, read_provider_probs
from burnshed.sources.rasters import read_grids
from burnshed.sources.tables import Tables
from burnshed.sources.watersheds import read_outlines
from burnshed.workspace import run_concurrently, make_unique_path, temporary_stages

BASIN_COLUMNS = ("huc_id", "fire_id", "basin_name")


def watershed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid outlines in lon/lat, quarantine invalid ones with a reason, and return per-basin geometry stats."""
    output_dir = output_dir or make_unique_path(spark, "watersheds")
    with temporary_stages(spark), publishing(
        spark, output_dir, "usable", "rejected"
    ) as staging_dir:
        outlines = read_outlines(Tables(spark, data_dir), LONLAT)
        valid_df = outlines.where("problem IS NULL").drop("problem")
        rejected_df = outlines.where("problem IS NOT NULL").select(
            *BASIN_COLUMNS, "problem"
        )
        run_concurrently(
            spark,
            lambda: valid_df.write.parquet(f"{staging_dir}/usable"),
            lambda: rejected_df.write.parquet(f"{staging_dir}/rejected"),
        )
    written_df = spark.read.schema(outlines.schema).parquet(
        f"{output_dir}/usable", f"{output_dir}/rejected"
    )
    stat_cols = geometry_stats("geometry")
    return written_df.withColumns(stat_cols).selectExpr(
        *BASIN_COLUMNS, "problem IS NULL AS is_usable", *stat_cols
    )


def watershed_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each outline vertex to lon/lat, Albers and the UTM zone of its basin's first vertex."""
    first_point = F.expr(
        reproject_points_sql("slice(geometry[0][0], 1, 1)", "outline_crs", LONLAT)
    )[0]
    points = (
        read_outlines(Tables(spark, data_dir))
        .withColumn("utm_zone", utm_zone(first_point["x"]))
        .withColumn("utm_crs", utm_crs(F.col("utm_zone")))
        .selectExpr(
            "* EXCEPT (geometry)", "posexplode(geometry) AS (polygon_idx, polygon)"
        )
        .selectExpr("* EXCEPT (polygon)", "posexplode(polygon) AS (ring_idx, ring)")
        .selectExpr("* EXCEPT (ring)", "posexplode(ring) AS (point_idx, point)")
    )
    cols_by_crs = {
        LONLAT: ("longitude", "latitude"),
        ALBERS: ("albers_x", "albers_y"),
        "utm_crs": ("utm_x", "utm_y"),
    }
    for target_crs, output_cols in cols_by_crs.items():
        points = reproject_coordinates(
            points,
            F.col("point.x"),
            F.col("point.y"),
            "outline_crs",
            target_crs,
            into=output_cols,
        )
    vertex_keys = ("huc_id", "polygon_idx", "ring_idx", "point_idx")
    return points.select(
        *vertex_keys,
        *cols_by_crs[LONLAT],
        *cols_by_crs[ALBERS],
        "utm_zone",
        *cols_by_crs["utm_crs"],
    )


def basin_cell_cover(
    spark: SparkSession, data_dir: str, layers: Sequence[str] = ("dem", "dnbr")
) -> DataFrame:
    """Rasterize each basin onto its fire's grids and return every cell it touches."""
    tables = Tables(spark, data_dir)
    spans = rasterize_basins(
        read_outlines(tables), read_grids(tables, *layers), ["layer"]
    )
    return explode_spans(spans).select(
        "huc_id", "layer", "row_idx", "col_idx", "fire_id"
    )


def geoparquet_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    provider: str = DEFAULT_PROVIDER,
) -> DataFrame:
    """Publish ``basins`` with names, probabilities and outlines as GeoParquet, then read back and return the rows."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "outlines")
    with temporary_stages(spark), publishing(
        spark, output_dir, "basins"
    ) as staging_dir:
        basins = with_event_name(
            read_outlines(tables).drop("problem"), tables.read("fires"), default=None
        )
        write_geoparquet(
            basins.join(read_provider_probs(tables, provider), "huc_id", "left"),
            f"{staging_dir}/basins",
        )
    written_df = read_geoparquet(spark, f"{output_dir}/basins").withColumns(
        geometry_stats("geometry")
    )
    bbox_cols = ("min_lon", "min_lat", "max_lon", "max_lat")
    return written_df.select(
        *BASIN_COLUMNS,
        "event_name",
        "debris_flow_prob",
        "outline_wkb",
        "point_count",
        *bbox_cols,
    )
