"""Jobs that join burn, terrain and rain statistics into one row per basin."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.functions.crs import ALBERS, LONLAT
from burnshed.operators.burn import compute_basin_burn_stats
from burnshed.operators.cover import rasterize_basins
from burnshed.operators.drainage import compute_basin_flow_stats, route_flow
from burnshed.operators.partitioning import join_lookup
from burnshed.operators.rain import (
    EVENT_SERIES_KEYS,
    compute_basin_rain_stats,
    select_event_days,
    event_points,
    pack_days,
)
from burnshed.operators.raster import Raster
from burnshed.operators.regrid import reproject, source_windows
from burnshed.operators.terrain import compute_basin_terrain_stats, window_reach
from burnshed.settings import HazardSettings
from burnshed.sinks.publishing import publishing
from burnshed.sources.rain import READING_KEY, read_event_rain
from burnshed.sources.rasters import read_burn, read_dem
from burnshed.sources.tables import Tables
from burnshed.sources.watersheds import OutlineFiles, read_outlines
from burnshed.workspace import (
    run_concurrently,
    make_unique_path,
    materialize,
    materialize_with_metrics,
    temporary_stages,
)

logger = logging.getLogger(__name__)


def load_outlines(
    tables: Tables, settings: HazardSettings, files: OutlineFiles | None = None
) -> DataFrame:
    """Load basin outlines, reprojecting up front only if rasters and weather data will all be in lon/lat.

    This ensures that no outline is reprojected twice. An unknown CRS fails the job, since its basins would otherwise
    have no data and rank as Critical.
    """
    return read_outlines(
        tables, LONLAT if settings.crs == LONLAT else None, files, strict_crs=True
    )


def load_fires(
    tables: Tables, outlines: DataFrame, settings: HazardSettings
) -> DataFrame:
    """Load fires and apply any event name and window overrides to all of them, even those missing from ``fires``."""
    event_settings = {
        name: getattr(settings, name)
        for name in ("event_name", "event_start", "event_end")
    }
    if not (
        overrides := {
            name: F.lit(value)
            for name, value in event_settings.items()
            if value is not None
        }
    ):
        return tables.read("fires")
    all_fires = (
        outlines.select("fire_id")
        .distinct()
        .join(tables.read("fires"), "fire_id", "left")
    )
    return materialize(all_fires.withColumns(overrides))


def load_weather_points(
    tables: Tables, outlines: DataFrame, settings: HazardSettings
) -> DataFrame:
    """Return each basin's weather points with its event window."""
    return event_points(
        outlines, load_fires(tables, outlines, settings), settings.rain_spacing_deg
    )


def load_burn(tables: Tables, settings: HazardSettings, outlines: DataFrame) -> Raster:
    """Load the burn maps in the configured CRS, covering at least the extent of the basins."""
    return reproject(
        read_burn(tables, partial(source_windows, outlines=outlines, crs=settings.crs)),
        settings.crs,
    )


def load_dem(
    tables: Tables, settings: HazardSettings, outlines: DataFrame | None = None
) -> Raster:
    """Load the DEM in the configured CRS and cell size.

    With ``outlines``, it may be cropped to those basins and their neighbouring cells, unless flow routing is enabled.
    """
    cell_size = settings.dem_cell_size_m
    radius = max(window_reach(settings.ruggedness_window), 1)
    get_windows = partial(
        source_windows,
        outlines=outlines,
        crs=settings.crs,
        cell_size_m=cell_size,
        reach=radius,
    )
    dem = read_dem(
        tables, None if outlines is None or settings.with_drainage else get_windows
    )
    return reproject(dem, settings.crs, cell_size, bilinear=cell_size is not None)


def build_basin_features(
    tables: Tables,
    outlines: DataFrame,
    settings: HazardSettings = HazardSettings(),
    with_rain: bool = True,
    known_points: DataFrame | None = None,
) -> DataFrame:
    """Compute burn, terrain and rain statistics for every basin, with nulls where data is missing.

    The three grids are never aligned with each other. They are aggregated concurrently and joined on ``huc_id``.
    Pass the result of :func:`load_weather_points` as ``known_points`` to avoid recomputing it.
    """
    tables.require("rain_hours", [*READING_KEY, settings.rain_variable])

    def build_burn() -> DataFrame:
        stats = compute_basin_burn_stats(
            load_burn(tables, settings, outlines), outlines, settings.severity_ranges
        )
        return stats.drop("valid_cells")

    def build_terrain() -> DataFrame:
        dem = load_dem(tables, settings, outlines)
        dem = dem.stored() if settings.with_drainage else dem
        stats = compute_basin_terrain_stats(
            dem, outlines, settings.slope_percentiles, settings.ruggedness_window
        )
        if not settings.with_drainage:
            return stats
        flow = compute_basin_flow_stats(route_flow(dem), dem.grids, outlines)
        return stats.join(flow.select("huc_id", "max_flow_accum"), "huc_id", "full")

    def build_rain() -> DataFrame:
        points = (
            load_weather_points(tables, outlines, settings)
            if known_points is None
            else known_points
        )
        days = pack_days(read_event_rain(tables, points, settings.rain_variable))
        return compute_basin_rain_stats(
            days, outlines, points, settings.rain_windows_h, settings.rain_trigger_mm
        )

    builders = (
        (build_burn, build_terrain, build_rain)
        if with_rain
        else (build_burn, build_terrain)
    )
    feature_dfs = run_concurrently(
        tables.spark,
        *(
            lambda build=build: materialize(build().drop("fire_id"))
            for build in builders
        ),
    )
    features, counts = materialize_with_metrics(
        reduce(
            lambda acc, df: acc.join(df, "huc_id", "left"),
            feature_dfs,
            outlines.select("huc_id", "fire_id"),
        ),
        basins=F.count("*"),
        burn=F.count("mean_dnbr"),
        terrain=F.count("slope_mean"),
        rain=F.count(
            f"max_accum_{settings.rain_windows_h[0]}h_mm" if with_rain else F.lit(None)
        ),
    )
    logger.info(
        "Of %(basins)d basins, %(burn)d have burn, %(terrain)d terrain and %(rain)d rain statistics.",
        counts,
    )
    return features


def basin_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: HazardSettings = HazardSettings(),
) -> DataFrame:
    """Build and publish the ``features`` table used by the model and the hazard index."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "features")
    with temporary_stages(spark), publishing(
        spark, output_dir, "features"
    ) as staging_dir:
        features = build_basin_features(
            tables, load_outlines(tables, settings), settings
        )
        features.write.parquet(f"{staging_dir}/features")
    return spark.read.schema(features.schema).parquet(f"{output_dir}/features")


def basin_feature_table_metric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table on equal-area grids with a 30 m DEM, adding each basin's maximum flow accumulation.

    This makes burned areas accurate and terrain statistics comparable across fires, regardless of source resolution.
    """
    return basin_feature_table(
        spark,
        data_dir,
        output_dir,
        HazardSettings(crs=ALBERS, dem_cell_size_m=30.0, with_drainage=True),
    )


def basin_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report burn, elevation and rain data coverage per basin. A basin with no data would silently rank as Critical."""
    tables = Tables(spark, data_dir)
    outlines = read_outlines(tables)

    def count_raster_cells(raster: Raster, prefix: str) -> DataFrame:
        spans = materialize(rasterize_basins(outlines, raster.grids))
        tiles = raster.tiles()
        touched_counts = spans.groupBy("huc_id").agg(
            F.expr(f"sum(last_col - first_col + 1) AS {prefix}_touched")
        )
        valid_counts = (
            tiles.positions_in(spans)
            .groupBy("huc_id")
            .agg(F.expr(f"count({tiles.neighbour_sql()}) AS {prefix}_valid"))
        )
        return materialize(touched_counts.join(valid_counts, "huc_id", "left"))

    def count_rain_points() -> DataFrame:
        points = event_points(outlines, tables.read("fires"))
        days = pack_days(
            read_event_rain(tables, points).where("precip_mm_h IS NOT NULL")
        )
        series_with_data = materialize(
            select_event_days(days, points).select(*EVENT_SERIES_KEYS).distinct()
        )
        return (
            join_lookup(points, series_with_data, EVENT_SERIES_KEYS, ["huc_id"])
            .groupBy("huc_id")
            .agg(F.count("*").alias("rain_points"))
        )

    count_dfs = run_concurrently(
        spark,
        lambda: count_raster_cells(read_burn(tables), "burn"),
        lambda: count_raster_cells(read_dem(tables), "dem"),
        count_rain_points,
    )
    basin_counts = reduce(
        lambda acc, df: acc.join(df, "huc_id", "left"),
        count_dfs,
        outlines.select("huc_id", "fire_id", "problem"),
    )
    return basin_counts.fillna(0).selectExpr(
        "* EXCEPT (problem)",
        """CASE WHEN problem IS NOT NULL THEN 'unusable_outline'
                WHEN burn_valid = 0 THEN 'no_burn'
                WHEN dem_valid = 0 THEN 'no_terrain'
                WHEN rain_points = 0 THEN 'no_rain'
                ELSE 'ok' END AS coverage""",
    )
