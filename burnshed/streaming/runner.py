"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from burnshed.sinks.editions import VersionedFireTable
from burnshed.sinks.keyed_table import DEFAULT_BUCKETS, KeyedTable
from burnshed.sources.tables import Tables
from burnshed.workspace import make_unique_path, mark_temporary, temporary_stages

# RocksDB keeps state on executor disks, and each batch uploads only its changelog. Session settings take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    Without a trigger ``interval`` such as "5 minutes", the query processes all available files and stops.
    ``buckets`` is the number of partitions in its stored tables and cannot change after the first run.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    buckets: int = DEFAULT_BUCKETS


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    settings: StreamSettings,
) -> None:
    """Run a streaming query until it terminates, checkpointing under ``output_dir``."""
    for name, value in _STATE_STORE_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        **trigger
    ).start().awaitTermination()


def run_incremental_update(
    target: KeyedTable | VersionedFireTable,
    tables: Tables,
    source: str,
    process_batch: Callable[[DataFrame], None],
    output_dir: str,
    settings: StreamSettings,
) -> DataFrame:
    """Update ``target`` by calling ``process_batch`` on each micro-batch of table ``source``, then return its rows."""

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_stages(tables.spark):
            process_batch(batch_df)

    stream_df = tables.stream(source, settings.files_per_batch)
    run_stream(
        tables.spark,
        stream_df.writeStream.foreachBatch(handle_batch),
        output_dir,
        settings,
    )
    if not target.exists():
        process_batch(tables.spark.createDataFrame([], stream_df.schema))
    return target.read()


def run_stateful_update(
    target: KeyedTable,
    changes_df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame], None],
    output_dir: str,
    settings: StreamSettings,
) -> DataFrame:
    """Like :func:`run_incremental_update`, but for a stateful operator's output, with the batch ID added as ``batch``.

    Each micro-batch is materialized first, because every additional action on it would rerun the stateful operator.
    """
    spark = target.spark

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(spark):
            mark_temporary(path := make_unique_path(spark, "stage"))
            batch_df.write.parquet(path)
            # Read with the outer session, because the micro-batch session has adaptive query execution disabled.
            process_batch(
                spark.read.schema(batch_df.schema)
                .parquet(path)
                .withColumn("batch", F.lit(batch_id).cast("long"))
            )

    run_stream(
        spark,
        changes_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch),
        output_dir,
        settings,
    )
    if not target.exists():
        handle_batch(spark.createDataFrame([], changes_df.schema), -1)
    return target.read()
