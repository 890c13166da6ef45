"""A versioned basin table with per-fire overwrites, whose write cost depends only on the changed fires.

Each commit writes a new version directory of plain Parquet, clustered by fire, containing only the changed fires.
A fire's current rows come from the latest version that contains it. Commits are atomic and never overwrite files,
so an interrupted job loses no data. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.operators.partitioning import join_lookup
from burnshed.sinks.files import exists, write_text
from burnshed.sinks.versions import (
    SUCCESS_MARKER,
    require_current_version,
    find_current_version,
    new_version,
    versions,
)

# Marks a version as a full snapshot, so readers can skip all earlier versions.
_COMMIT_MARKER = "_WHOLE"


@dataclass(frozen=True)
class VersionedFireTable:
    """A versioned table stored at ``path``. Rows must have ``fire_id`` and ``huc_id`` columns."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return find_current_version(self.spark, self.path) is not None

    def read(self, fires: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``fires``, whose ID range is pushed down to the scan."""
        schema = self.spark.read.parquet(
            require_current_version(self.spark, self.path)
        ).schema.add("version", "long")
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*self._editions())
        )
        if fires is not None:
            df = df.where(
                F.col("fire_id").between(
                    *fires.agg(F.min("fire_id"), F.max("fire_id")).first()
                )
            )
        latest_versions = df.groupBy("fire_id").agg(F.max("version").alias("version"))
        if fires is not None:
            latest_versions = latest_versions.join(fires, "fire_id", "left_semi")
        return join_lookup(
            df, latest_versions, ["fire_id", "version"], spread_by=["huc_id"]
        ).drop("version")

    def replace_all(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        self._commit(df, is_whole=True)

    def replace_fires(self, df: DataFrame) -> None:
        """Replace all stored rows of each fire present in ``df``."""
        self._commit(df, is_whole=False)

    def compact(self) -> None:
        """Rewrite the current rows as a full snapshot, so earlier versions are no longer read and can be deleted."""
        self.replace_all(self.read())

    def _editions(self) -> Iterator[str]:
        for version_dir in versions(self.spark, self.path):
            if exists(self.spark, f"{version_dir}/{SUCCESS_MARKER}"):
                yield version_dir
                if exists(self.spark, f"{version_dir}/{_COMMIT_MARKER}"):
                    return

    def _commit(self, df: DataFrame, is_whole: bool) -> None:
        with new_version(self.spark, self.path) as version_dir:
            # Range partitioning by fire and basin keeps small fires together and splits large ones across tasks.
            df.orderBy("fire_id", "huc_id").write.mode("append").parquet(version_dir)
            if is_whole:
                write_text(self.spark, f"{version_dir}/{_COMMIT_MARKER}", "")
