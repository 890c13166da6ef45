"""Range-partition a table by ``doc_id`` with precomputed boundaries, so that a retried task sees the same rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IdRanges:
    """Consecutive id ranges, defined by their inclusive upper bounds. Null ids belong to the first range."""

    highest: tuple[int, ...]

    @classmethod
    def of(cls, docs: DataFrame, max_ranges: int) -> IdRanges:
        """Compute at most ``max_ranges`` ranges with roughly equal document counts. Only the id column is read."""
        quantiles = F.lit(np.arange(1, max_ranges + 1) / max_ranges)
        approx_bounds = docs.agg(
            F.percentile_approx("doc_id", quantiles, max(10_000, 10 * max_ranges))
        ).first()[0]
        upper_bounds = (
            docs.groupBy(cls(tuple(approx_bounds or ())).number())
            .agg(F.max("doc_id").alias("id"))
            .dropna()
        )
        return cls(tuple(sorted(row.id for row in upper_bounds.collect())))

    def __len__(self) -> int:
        return max(len(self.highest), 1)

    def number(self) -> Column:
        """Return the zero-based range index of each row's ``doc_id``, using binary search."""
        steps = F.lit([1 << power for power in reversed(range(len(self).bit_length()))])

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                self.highest_of(index + step - 1) < F.col("doc_id"), index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    def highest_of(self, index: Column) -> Column:
        """Return the upper bound of the range at ``index``, or null if there is none."""
        return F.get(F.lit(np.array(self.highest, dtype=np.int64)), index)
