"""Versioning for stored tables.

Each commit writes a new ``version=<n>`` folder and adds the success marker last. Readers use the latest
committed version, so an interrupted job leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from burnshed.sinks.files import exists, make_folder, write_text
from burnshed.workspace import resolve_hadoop_path

SUCCESS_MARKER = "_COMPLETE"


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty folder and commit it as the current version of ``path`` if the block exits without error."""
    latest_folder = next(versions(spark, path), None)
    folder = f"{path.rstrip('/')}/version={int(latest_folder.rpartition('=')[2]) + 1 if latest_folder else 1:08d}"
    make_folder(spark, folder)
    yield folder
    write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")


def versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Iterate over all version folders under ``path``, newest first, including uncommitted ones."""
    fs, pattern = resolve_hadoop_path(spark, f"{path}/version=*")
    statuses = fs.globStatus(pattern) or []
    return (
        f"{path.rstrip('/')}/{statuses[index].getPath().getName()}"
        for index in reversed(range(len(statuses)))
    )


def find_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest committed version folder under ``path``, or None if there is none."""
    return next(
        (
            folder
            for folder in versions(spark, path)
            if exists(spark, f"{folder}/{SUCCESS_MARKER}")
        ),
        None,
    )


def require_current_version(spark: SparkSession, path: str) -> str:
    """Return the latest committed version folder under ``path``, or raise ``FileNotFoundError`` if there is none."""
    folder = find_current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"Nothing has been published under {path}.")
    return folder
