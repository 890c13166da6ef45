"""Deterministic, bounded-size sampling that is independent of row order and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(
    df: DataFrame, hash_col: str, limit: int, total_rows: int
) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``hash_col``, in ascending order.

    ``hash_col`` must be a uniformly distributed 64-bit hash. ``total_rows``, the row count of ``df``, is
    used to prefilter by a hash threshold, so only slightly more than ``limit`` rows reach the sort
    regardless of the number of tasks.
    """
    fraction = (limit + 8 * math.sqrt(limit) + 32) / max(total_rows, 1)
    if fraction < 1:
        df = df.where(F.col(hash_col) < int(fraction * 2**64) - 2**63)
    return df.orderBy(hash_col).limit(limit)
