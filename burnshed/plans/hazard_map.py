"""Job that exports basin hazard scores as raster tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burnshed.operators.cover import rasterize_basins
from burnshed.operators.hazard import compute_hazard_index
from burnshed.operators.raster import Raster, pack_spans_into_strips
from burnshed.plans.features import build_basin_features, load_dem, load_outlines
from burnshed.settings import HazardSettings
from burnshed.sinks.rasters import read_tile_cells, write_tile_pyramid
from burnshed.sources.basins import read_provider_probs
from burnshed.sources.tables import Tables
from burnshed.workspace import make_unique_path, materialize, temporary_stages


def hazard_raster_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: HazardSettings = HazardSettings(),
) -> DataFrame:
    """Score basins with provider probabilities, rasterize the scores onto the DEM grid and publish them as tiles."""
    tables = Tables(spark, data_dir)
    output_dir = output_dir or make_unique_path(spark, "hazard-tiles")
    with temporary_stages(spark):
        outlines = load_outlines(tables, settings)
        basins = build_basin_features(tables, outlines, settings).join(
            read_provider_probs(tables), "huc_id", "left"
        )
        scores = compute_hazard_index(materialize(basins), settings.weights)
        score_raster = rasterize_basin_values(
            outlines, scores, "hazard_score", load_dem(tables, settings).grids
        )
        write_tile_pyramid(score_raster, output_dir)
    return read_tile_cells(spark, output_dir).withColumnRenamed("value", "hazard_score")


def rasterize_basin_values(
    outlines: DataFrame, basins: DataFrame, column: str, grids: DataFrame
) -> Raster:
    """Rasterize ``column`` onto ``grids``, taking the maximum value where several basins touch a cell."""
    outlines_with_values = outlines.join(
        basins.select("huc_id", column).dropna(), "huc_id"
    )
    spans = rasterize_basins(outlines_with_values, grids, carried=[column])
    return Raster.from_strips(
        pack_spans_into_strips(spans, f"float({column})"), grids.drop("nodata")
    )
