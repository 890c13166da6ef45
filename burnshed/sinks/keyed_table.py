"""A partitioned Parquet table that supports upserts.

Each commit writes only the affected partitions to a new version, along with a manifest that maps
every partition to the versions holding its data. Commits are atomic and upserts are idempotent,
so an interrupted job can simply be rerun. Only one writer at a time is supported.
Within ``temporary_stages``, a job cleans up the versions that it wrote and later superseded.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burnshed.sinks.files import read_text, write_text
from burnshed.sinks.versions import (
    require_current_version,
    find_current_version,
    new_version,
    versions,
)
from burnshed.workspace import mark_temporary, materialize_with_metrics

DEFAULT_BUCKETS = 8

_MANIFEST = "_manifest.json"
# Once appends have fragmented a partition across this many versions, the next append compacts it.
_MAX_PIECES = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table keyed by ``keys`` and partitioned by the ``partition`` column, computed from ``partition_sql``.

    The manifest lists every partition, so partition values must have low cardinality (e.g. dates or hash buckets).
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    partition: str
    partition_sql: str
    _written: set[str] = field(
        default_factory=set, init=False, compare=False, repr=False
    )

    @classmethod
    def bucketed(
        cls,
        spark: SparkSession,
        path: str,
        keys: Iterable[str],
        buckets: int = DEFAULT_BUCKETS,
        by: Iterable[str] = (),
    ) -> KeyedTable:
        """Return a table hash-partitioned on its keys, or on the SQL expressions ``by`` derived from them."""
        keys = tuple(keys)
        return cls(
            spark,
            path,
            keys,
            "bucket",
            f"pmod(xxhash64({', '.join(by or keys)}), {buckets})",
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return find_current_version(self.spark, self.path) is not None

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the current rows from the given partitions, or from all partitions by default."""
        manifest = self._manifest()
        partition_versions = manifest["partitions"]
        paths = [
            self._piece(value, version)
            for value in (
                partition_versions if partitions is None else set(map(str, partitions))
            )
            for version in partition_versions.get(value, ())
        ]
        schema = StructType.fromJson(manifest["schema"])
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the current rows, pruned to the partitions of ``df`` and the min/max range of its first key column."""
        first_key = F.col(self.keys[0])
        partitions, min_key, max_key = df.agg(
            F.collect_set(F.expr(self.partition_sql)),
            F.min(first_key),
            F.max(first_key),
        ).first()
        return self.read(partitions).where(first_key.between(min_key, max_key))

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df, {})

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys.

        If given, ``replacing`` specifies the keys to replace and must include every key in ``df``. Any of its keys
        without a matching row in ``df`` is deleted.
        """
        if not self.exists():
            return self.replace_all(df)
        staged_df, affected_partitions = self._staged(
            df if replacing is None else replacing
        )
        unchanged_df = self.read(affected_partitions).join(
            staged_df, list(self.keys), "left_anti"
        )
        self._commit(
            (staged_df if replacing is None else df).unionByName(unchanged_df),
            self._partitions_except(affected_partitions),
        )

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Union ``df`` with the existing rows and store the result of ``combine``, which must return one row per key."""
        if not self.exists():
            return self.replace_all(combine(df))
        df, affected_partitions = self._staged(df)
        self._commit(
            combine(self.read(affected_partitions).unionByName(df)),
            self._partitions_except(affected_partitions),
        )

    def insert_new(self, df: DataFrame) -> None:
        """Append the rows whose key is not already in the table. ``df`` must not contain duplicate keys."""
        if not self.exists():
            return self.replace_all(df)
        df, affected_partitions = self._staged(df)
        self.append(
            df.join(self.read(affected_partitions), list(self.keys), "left_anti")
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating. Readers must then combine rows that share a key."""
        partitions = self._manifest()["partitions"] if self.exists() else {}
        retained = {
            value: version_names
            for value, version_names in partitions.items()
            if len(version_names) < _MAX_PIECES
        }
        fragmented = partitions.keys() - retained.keys()
        self._commit(
            df.unionByName(self.read(fragmented)) if fragmented else df, retained
        )

    def unused_versions(self) -> list[str]:
        """List older version folders that the manifest no longer references, for a retention policy to delete."""
        current = require_current_version(self.spark, self.path)
        referenced = {
            version
            for version_names in self._manifest()["partitions"].values()
            for version in version_names
        }
        return [
            folder
            for folder in versions(self.spark, self.path)
            if folder < current and _basename(folder) not in referenced
        ]

    def _piece(self, value: str, version: str) -> str:
        return f"{self.path}/{version}/{self.partition}={value}"

    def _manifest(self) -> dict[str, Any]:
        manifest = json.loads(
            read_text(
                self.spark,
                f"{require_current_version(self.spark, self.path)}/{_MANIFEST}",
            )
        )
        if manifest["partition_sql"] != self.partition_sql:
            raise ValueError(
                f"{self.path} is split by {manifest['partition_sql']}, not by {self.partition_sql}."
            )
        return manifest

    def _partitions_except(self, values: Iterable[Any]) -> dict[str, list[str]]:
        excluded = set(map(str, values))
        return {
            value: version_names
            for value, version_names in self._manifest()["partitions"].items()
            if value not in excluded
        }

    def _staged(self, df: DataFrame) -> tuple[DataFrame, list[Any]]:
        df, metrics = materialize_with_metrics(
            df, partitions=F.collect_set(F.expr(self.partition_sql))
        )
        return df, metrics["partitions"]

    def _commit(self, df: DataFrame, partitions: dict[str, list[str]]) -> None:
        observation = Observation()
        partitioned_df = df.withColumn(self.partition, F.expr(self.partition_sql)).hint(
            "rebalance", self.partition
        )
        partitioned_df = partitioned_df.observe(
            observation, F.collect_set(self.partition).alias("values")
        )
        with new_version(self.spark, self.path) as folder:
            writer = partitioned_df.sortWithinPartitions(
                self.partition, self.keys[0]
            ).write
            writer.partitionBy(self.partition).mode("append").parquet(folder)
            for value in observation.get["values"]:
                partitions.setdefault(str(value), []).append(_basename(folder))
            manifest = {
                "schema": df.schema.jsonValue(),
                "partition_sql": self.partition_sql,
                "partitions": partitions,
            }
            write_text(self.spark, f"{folder}/{_MANIFEST}", json.dumps(manifest))
        for superseded_version in self._written.difference(*partitions.values()):
            mark_temporary(f"{self.path}/{superseded_version}")
            self._written.remove(superseded_version)
        self._written.add(_basename(folder))


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]
