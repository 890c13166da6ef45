"""Spark session configuration for local mode. On a cluster, use the session the job is submitted with."""

from __future__ import annotations

from pyspark.sql import SparkSession

_LOCAL_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Batch jobs benefit more from GC throughput than from short pauses.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    # The jobs share many stages, so caching generated code avoids repeated compilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_local_builder(
    cores: int | str = "*", memory: str = "8g", shuffle_partitions: int = 8
) -> SparkSession.Builder:
    """Return a session builder tuned for local mode; add any extra config and call ``getOrCreate``."""
    resource_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": shuffle_partitions,
    }
    return (
        SparkSession.builder.appName("burnshed")
        .master(f"local[{cores}]")
        .config(map={**_LOCAL_SPARK_CONF, **resource_conf})
    )
