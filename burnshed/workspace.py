"""Shared storage for intermediate results, so that jobs survive the loss of any executor."""

from __future__ import annotations

import gc
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any, TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

T = TypeVar("T")

_temporary_stage_paths: ContextVar[list[str] | None] = ContextVar(
    "stages_made", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Falls back to a temporary folder only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach."
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="burnshed-")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for any location that Spark can read."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new folder as JSON Lines, including null fields."""
    rows.write.json(path, ignoreNullFields=False)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by staging a Parquet table on shared storage.

    Unlike an RDD checkpoint, the table gives the planner accurate size statistics and supports column pruning.
    """
    path = make_unique_path(rows.sparkSession, "stage")
    mark_temporary(path)
    return write_and_reload(rows, path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    staged_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, observation.get


def mark_temporary(path: str) -> None:
    """Register a folder created by this run for deletion by the enclosing :func:`temporary_stages` block, if any."""
    if (temp_paths := _temporary_stage_paths.get()) is not None:
        temp_paths.append(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths that were materialized or marked as temporary within the block."""
    temp_paths: list[str] = []
    token = _temporary_stage_paths.set(temp_paths)
    try:
        yield
    finally:
        _temporary_stage_paths.reset(token)
        for path in temp_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Reliably checkpoint to shared storage. Use for rows too wide for the vectorized Parquet reader, such as tiles."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    checkpoint_dir = sc.getCheckpointDir()
    if (
        checkpoint_dir is None
        or urlparse(folder).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def release_driver_memory(spark: SparkSession) -> None:
    """Release driver memory left over from completed steps of a long job back to the operating system.

    Spark only cleans up unused broadcasts after garbage collection, and the Python and JVM allocators both hold on to
    their peak allocation. Without this, each step would start at the peak memory usage of the previous steps.
    """
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    getattr(spark._jvm, "java.lang.System").gc()
    # Not every JVM can trim its native heap.
    with suppress(Py4JJavaError):
        _run_jvm_diagnostic(spark, "systemTrimNativeHeap")


def _run_jvm_diagnostic(spark: SparkSession, command: str) -> None:
    """Run a ``jcmd`` diagnostic command. Uses reflection, as Py4J can only access MBeans via their public interface."""
    interface = getattr(spark._jvm, "java.lang.Class").forName(
        "javax.management.MBeanServer"
    )
    invoke = next(
        method for method in interface.getMethods() if method.getName() == "invoke"
    )
    arguments = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "java.lang.Object"), 4
    )
    arguments[0] = getattr(spark._jvm, "javax.management.ObjectName")(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = command
    invoke.invoke(
        getattr(
            spark._jvm, "java.lang.management.ManagementFactory"
        ).getPlatformMBeanServer(),
        arguments,
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def run_with_concurrency_limit(
    spark: SparkSession,
    jobs: Iterable[Callable[[], None]],
    get_limit: Callable[[], int],
) -> None:
    """Run jobs with at most ``get_limit()`` in flight. A failure stops further submissions and is re-raised.

    The limit is re-evaluated before each submission, so it can adapt as the cluster scales up or down.
    """
    with ThreadPoolExecutor(max_workers=sys.maxsize) as pool:
        running = set()
        for job in jobs:
            while len(running) >= max(get_limit(), 1):
                finished, running = wait(running, return_when=FIRST_COMPLETED)
                for future in finished:
                    future.result()
            running.add(
                pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            )
        for future in running:
            future.result()
