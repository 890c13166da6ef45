"""Labelled training examples, prepared once and reused across fits.

Within each label, basins get a row index, ``place``, ordered by group and then by a seeded hash. Holding out a group,
drawing a bounded sample and assigning calibration folds then only require arithmetic on that index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.model.features import to_examples
from burnshed.model.settings import CALIBRATION_FOLDS, ForestSettings
from burnshed.operators.ordering import (
    range_partition_with_metrics,
    with_running_totals,
)
from burnshed.workspace import checkpoint

# Each task emits a histogram for every node of every tree, so it needs this many rows to amortize the overhead.
_EXAMPLES_PER_TASK = 100_000
_MIN_TASKS = 2


class LabelCounts(NamedTuple):
    """Number of basins without and with a debris flow."""

    negatives: int
    positives: int

    def sampled(self, limit: int | None) -> LabelCounts:
        """Return the counts for a stratified sample of at most ``limit`` basins, with at least one per label and fold."""
        if limit is None or sum(self) <= limit:
            return self
        positives = min(
            max(round(limit * self.positives / sum(self)), CALIBRATION_FOLDS),
            limit - CALIBRATION_FOLDS,
        )
        return LabelCounts(limit - positives, positives)

    def own_sql(self) -> str:
        """Return a SQL expression that selects the count for each row's label."""
        return f"if(debris_flow = 1, {self.positives}L, {self.negatives}L)"


class HoldoutGroup(NamedTuple):
    """A group of basins that are held out together."""

    name: str
    counts: LabelCounts


@dataclass(frozen=True)
class Examples:
    """Deterministically partitioned rows of ``huc_id``, ``features``, ``debris_flow``, ``basin_group`` and ``place``."""

    rows: DataFrame
    counts: LabelCounts

    @classmethod
    def prepare(
        cls, basins: DataFrame, settings: ForestSettings, grouped: bool = False
    ) -> Examples:
        """Index, count and checkpoint labelled basins. If ``grouped``, they must have a string ``basin_group`` column."""
        examples_df = to_examples(
            basins,
            settings.features,
            "basin_group" if grouped else F.lit("").alias("basin_group"),
        )
        sort_cols = [
            "basin_group",
            F.xxhash64(F.lit(settings.seed), "huc_id"),
            "huc_id",
        ]
        partitioned_df, label_counts = range_partition_with_metrics(
            examples_df, ["debris_flow"], sort_cols, **_label_count_aggregates()
        )
        indexed_df = with_running_totals(
            partitioned_df, ["debris_flow"], sort_cols, place=F.lit(1)
        )
        return cls._stored(
            indexed_df.withColumn("place", F.col("place") - 1),
            LabelCounts(**label_counts),
        )

    def groups(self) -> Iterator[HoldoutGroup]:
        """Iterate over the holdout groups, fetching them to the driver lazily."""
        counts_df = self.rows.groupBy("basin_group").agg(
            *_label_count_aggregates().values()
        )
        return (
            HoldoutGroup(name, LabelCounts(*counts))
            for name, *counts in counts_df.toLocalIterator()
        )

    def without(self, group: HoldoutGroup) -> Examples:
        """Exclude ``group`` and reindex the remaining rows contiguously, without a sort or checkpoint."""
        offset = F.when(
            F.col("basin_group") > group.name, F.expr(group.counts.own_sql())
        ).otherwise(0)
        remaining_df = self.rows.where(F.col("basin_group") != group.name).withColumn(
            "place", F.col("place") - offset
        )
        return Examples(
            remaining_df,
            LabelCounts(
                *(
                    total - held_out
                    for total, held_out in zip(self.counts, group.counts)
                )
            ),
        )

    def at_most(self, limit: int | None) -> Examples:
        """Downsample to at most ``limit`` examples at evenly spaced indices, preserving label and group proportions."""
        sample_counts = self.counts.sampled(limit)
        if sample_counts == self.counts:
            return self

        def sample_index_sql(index_expr: str) -> str:
            return f"CAST({index_expr} AS decimal(18, 0)) * {sample_counts.own_sql()} div {self.counts.own_sql()}"

        sampled_df = self.rows.where(
            f"{sample_index_sql('place + 1')} > {sample_index_sql('place')}"
        )
        return self._stored(
            sampled_df.withColumn("place", F.expr(sample_index_sql("place"))),
            sample_counts,
        )

    def with_folds(self) -> DataFrame:
        """Add the calibration ``fold``. The two labels are assigned round-robin in opposite order to balance fold sizes."""
        return self.rows.selectExpr(
            "*",
            f"int(pmod(if(debris_flow = 1, place, -1 - place), {CALIBRATION_FOLDS})) AS fold",
        )

    @classmethod
    def _stored(cls, df: DataFrame, counts: LabelCounts) -> Examples:
        """Repartition, sort and checkpoint the rows for reproducibility, since MLlib seeds its bootstrap by partition.

        Sorting by features improves cache locality, because similar rows follow similar paths through the trees.
        """
        partitioned_df = df.repartition(
            get_task_count(sum(counts)), "huc_id"
        ).sortWithinPartitions("features", "huc_id")
        return cls(checkpoint(partitioned_df), counts)


def get_task_count(num_examples: int) -> int:
    """Return the task count for ``num_examples``. It ignores cluster size so that models do not depend on the cluster."""
    return max(_MIN_TASKS, math.ceil(num_examples / _EXAMPLES_PER_TASK))


def _label_count_aggregates() -> dict:
    return {
        name: F.count_if(F.col("debris_flow") == label)
        for label, name in enumerate(LabelCounts._fields)
    }
