"""Rainfall table with one row per point and hour, partitioned by date. The latest correction takes precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.sinks.keyed_table import KeyedTable
from burnshed.sources.rain import READING_KEY
from burnshed.workspace import materialize


class RainStore:
    """Store for rain readings and corrections. Writes are idempotent and independent of order and batching."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, READING_KEY, "rain_date", "date(valid_time)"
        )

    def load(self, readings_df: DataFrame) -> None:
        """Merge original readings into the table without overwriting corrections."""
        self.table.merge(_as_original_readings(readings_df), _get_latest_readings)

    def append(self, readings_df: DataFrame) -> None:
        """Like :meth:`load`, but appends files. A date is rewritten only if a correction arrived before its reading."""
        incoming_df = materialize(
            _get_latest_readings(_as_original_readings(readings_df))
        )
        self.table.insert_new(incoming_df)
        early_corrections_df = self.table.read_around(incoming_df).where(
            "NOT was_delivered"
        )
        if not (
            late_readings_df := incoming_df.join(
                early_corrections_df, list(READING_KEY), "left_semi"
            )
        ).isEmpty():
            self.table.merge(late_readings_df, _get_latest_readings)

    def correct(self, revisions_df: DataFrame) -> None:
        """Merge corrections, rewriting only the affected dates. A null ``precip_mm_h`` retracts a reading."""
        self.table.merge(
            revisions_df.withColumn("was_delivered", F.lit(False)), _get_latest_readings
        )

    def read(self) -> DataFrame:
        """Return all readings with ``rain_date``, ``revised_at`` and the ``merge_action`` that produced each row."""
        return self.table.read().selectExpr(
            *READING_KEY,
            f"{self.table.partition_sql} AS rain_date",
            "precip_mm_h",
            "revised_at",
            """CASE WHEN revised_at IS NULL THEN 'kept'
                    WHEN was_delivered THEN 'updated'
                    ELSE 'inserted' END AS merge_action""",
        )


def _as_original_readings(readings_df: DataFrame) -> DataFrame:
    return readings_df.withColumns(
        {"revised_at": F.lit(None).cast("timestamp_ntz"), "was_delivered": F.lit(True)}
    )


def _get_latest_readings(issues: DataFrame) -> DataFrame:
    return issues.groupBy(*READING_KEY).agg(
        F.expr(
            "if(max(revised_at) IS NULL, max(precip_mm_h), max_by(precip_mm_h, revised_at)) AS precip_mm_h"
        ),
        F.expr("max(revised_at) AS revised_at"),
        F.expr("any(was_delivered) AS was_delivered"),
    )
