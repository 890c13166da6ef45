"""Publish products to stable paths, replacing the output of the previous run.

A run writes to a staging folder. Once all writes succeed, the previous products move to ``_superseded`` and the staged
ones replace them. Readers ignore names that start with an underscore, so they never see duplicate rows, even after an
interrupted run. Nothing is deleted, and other files in the output folder are left untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from burnshed.sinks.files import exists, make_folder, move, write_text

SUCCESS_MARKER = "_COMPLETE"


@contextmanager
def publishing(spark: SparkSession, folder: str, *products: str) -> Iterator[str]:
    """Yield a staging folder, then publish its ``products`` to ``folder`` if the block exits without error.

    A listed product that this run did not write is unpublished, so stale output cannot be mistaken for current output.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{folder}/_drafts/{run_id}"
    make_folder(spark, staging_path)
    yield staging_path
    for name in (SUCCESS_MARKER, *products):
        if exists(spark, f"{folder}/{name}"):
            move(spark, f"{folder}/{name}", f"{folder}/_superseded/{run_id}/{name}")
    for name in products:
        if exists(spark, f"{staging_path}/{name}"):
            move(spark, f"{staging_path}/{name}", f"{folder}/{name}")
    write_text(spark, f"{folder}/{SUCCESS_MARKER}", run_id)


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the complete output of a run."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def require_published(spark: SparkSession, folder: str) -> None:
    """Raise ``FileNotFoundError`` unless ``folder`` contains the complete output of a run."""
    if not is_published(spark, folder):
        raise FileNotFoundError(f"Nothing complete has been published under {folder}.")
