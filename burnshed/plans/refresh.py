"""Incremental refresh of the basin table from rainfall revisions, without reprocessing rasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.operators.hazard import compute_hazard_index
from burnshed.operators.partitioning import is_broadcastable, join_lookup
from burnshed.operators.rain import (
    EVENT_SERIES_KEYS,
    POINT_KEYS,
    compute_basin_rain_stats,
    select_event_days,
    pack_days,
)
from burnshed.plans.features import (
    build_basin_features,
    load_outlines,
    load_weather_points,
)
from burnshed.settings import HazardSettings
from burnshed.sinks.editions import VersionedFireTable
from burnshed.sinks.publishing import publishing
from burnshed.sinks.rain_store import RainStore
from burnshed.sources.basins import read_provider_probs
from burnshed.sources.rain import compute_event_extent, read_rain, read_revisions
from burnshed.sources.tables import Tables
from burnshed.workspace import (
    run_concurrently,
    make_unique_path,
    materialize,
    temporary_stages,
)


class HazardStore:
    """Storage for the scored ``basins``, plus the ``rain`` table and per-basin weather points needed to refresh them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: HazardSettings = HazardSettings(),
    ) -> None:
        self.spark, self.settings = spark, settings
        self.basins = VersionedFireTable(spark, f"{path}/basins")
        self.rain = RainStore(spark, f"{path}/rain")
        self._path = path

    def build(self, tables: Tables, probabilities: DataFrame) -> None:
        """Score all basins on unrevised rainfall and save that baseline as ``previous_score`` and ``previous_tier``."""
        outlines = load_outlines(tables, self.settings)
        points = load_weather_points(tables, outlines, self.settings)

        def write_points() -> None:
            with publishing(self.spark, self._path, "points") as staging_dir:
                points.write.parquet(f"{staging_dir}/points")

        features, *_ = run_concurrently(
            self.spark,
            lambda: build_basin_features(
                tables, outlines, self.settings, known_points=points
            ),
            lambda: self.rain.load(read_rain(tables, self.settings.rain_variable)),
            write_points,
        )
        scored = self._scored(features.join(probabilities, "huc_id", "left"))
        self.basins.replace_all(
            scored.selectExpr(
                "*", "hazard_score AS previous_score", "risk_tier AS previous_tier"
            )
        )

    def correct_rain(self, revisions: DataFrame) -> None:
        """Upsert rainfall revisions and rescore the affected fires. If interrupted, retry with the same revisions.

        Scores are normalized per fire, so every basin of an affected fire is rescored and written, and no others.
        """
        points = self.spark.read.parquet(f"{self._path}/points")
        revised_keys = (
            select_event_days(pack_days(revisions), points)
            .select(*EVENT_SERIES_KEYS)
            .distinct()
        )
        affected_fires = (
            join_lookup(points, revised_keys, EVENT_SERIES_KEYS, spread_by=["huc_id"])
            .select("fire_id")
            .distinct()
        )
        fires, _ = run_concurrently(
            self.spark,
            lambda: materialize(affected_fires),
            lambda: self.rain.correct(revisions),
        )
        if fires.isEmpty():
            return
        points = materialize(
            join_lookup(points, fires, ["fire_id"], spread_by=["huc_id"])
        )
        basins = materialize(self.basins.read(fires))
        readings = self.rain.read().where(
            compute_event_extent(points).covers_readings()
        )
        # Other points are dropped after packing anyway, so pre-filtering is not worth shuffling the hourly rows.
        if is_broadcastable(points):
            readings = readings.join(
                F.broadcast(points.select(*POINT_KEYS).distinct()),
                list(POINT_KEYS),
                "left_semi",
            )
        rain_stats = compute_basin_rain_stats(
            pack_days(readings),
            basins,
            points,
            self.settings.rain_windows_h,
            self.settings.rain_trigger_mm,
        )
        self.basins.replace_fires(
            self._scored(
                basins.drop(*rain_stats.drop("huc_id").columns).join(
                    rain_stats, "huc_id"
                )
            )
        )

    def changes(self, *features: str) -> DataFrame:
        """Return each basin's requested features, rain exceedance flag, and baseline and current score and tier."""
        score_cols = ("previous_score", "previous_tier", "hazard_score", "risk_tier")
        tier_changed = "NOT risk_tier <=> previous_tier AS tier_changed"
        return self.basins.read().selectExpr(
            "huc_id",
            "fire_id",
            *features,
            "precip_exceedance_flag",
            *score_cols,
            tier_changed,
        )

    def _scored(self, basins: DataFrame) -> DataFrame:
        return compute_hazard_index(
            materialize(basins),
            self.settings.weights,
            unscored_tier=self.settings.unscored_tier,
        )


def hazard_refresh_revised_rain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: HazardSettings = HazardSettings(),
) -> DataFrame:
    """Apply rainfall revisions to the basin table, building it if needed, and compare scores with the baseline."""
    tables = Tables(spark, data_dir)
    store = get_or_create_hazard_store(
        tables, output_dir or make_unique_path(spark, "hazard-store"), settings
    )
    with temporary_stages(spark):
        store.correct_rain(read_revisions(tables))
    return store.changes("max_accum_24h_mm")


def get_or_create_hazard_store(
    tables: Tables, path: str, settings: HazardSettings
) -> HazardStore:
    """Return the store at ``path``, building it with the default provider's probabilities if it does not exist."""
    store = HazardStore(tables.spark, path, settings)
    if not store.basins.exists():
        with temporary_stages(tables.spark):
            store.build(tables, read_provider_probs(tables))
    return store
