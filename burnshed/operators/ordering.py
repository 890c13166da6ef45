"""Running totals, ranks and exact percentiles for groups that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnshed.operators.partitioning import join_lookup
from burnshed.workspace import materialize, materialize_with_metrics

# Maximum number of values per group to sort in memory when computing percentiles.
MAX_IN_MEMORY_VALUES = 250_000


def range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows by ``keys`` and ``order``, and add the partition ID as ``slice_id``.

    Range boundaries are sampled, so the result is materialized: a retried task must see the same partitions.
    """
    return materialize(_repartition_with_slice_id(rows, keys, order))


def range_partition_with_metrics(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`range_partition`, but also return aggregate metrics collected during materialization."""
    return materialize_with_metrics(
        _repartition_with_slice_id(rows, keys, order), **metrics
    )


def with_running_totals(
    partitioned: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **terms: Column,
) -> DataFrame:
    """Add the running sum of each term within its group to the result of :func:`range_partition`.

    ``order`` must have no ties. Each partition is summed independently, then offset by the preceding partitions' totals.
    """
    partition_keys = [*keys, "slice_id"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in terms
            ),
        )
        .dropna()
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(term).over(running_window) + F.coalesce(f"_before_{name}", F.lit(0))
        for name, term in terms.items()
    }
    # Only a partition's first group can continue from an earlier partition, so `offsets` has at most one row per partition.
    with_totals = partitioned.join(
        F.broadcast(offsets), partition_keys, "left"
    ).withColumns(totals)
    return with_totals.drop("slice_id", *(f"_before_{name}" for name in terms))


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, without shuffling a whole group to one task."""
    return with_running_totals(
        range_partition(rows, keys, order), keys, order, **{name: F.lit(1)}
    )


def aggregate_with_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    aggregates: Sequence[Column],
    is_large: Column | None,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` plus exact, linearly interpolated percentiles of ``value_col``.

    ``percentiles`` maps output column names to fractions. ``is_large`` flags all rows of the groups that
    may exceed ``MAX_IN_MEMORY_VALUES``, or is None if no group can. Flagged groups use a distributed sort.
    """
    small_group_value = (
        F.col(value_col) if is_large is None else F.when(~is_large, F.col(value_col))
    )
    grouped = rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(small_group_value)).alias("_sorted"), *aggregates
    )
    return with_percentiles(
        grouped, F.size("_sorted"), rows, keys, value_col, percentiles, is_large
    )


def with_percentiles(
    grouped: DataFrame,
    count: Column,
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    is_large: Column | None,
) -> DataFrame:
    """Add percentile columns to ``grouped``, whose ``_sorted`` array starts with each group's ``count`` sorted values.

    This is the last step of :func:`aggregate_with_percentiles`. Large groups have an empty array; only they reread ``rows``.
    """
    percentile_columns = {}
    for name, fraction in percentiles.items():
        position = fraction * (count - 1)
        lower, upper = (
            F.get("_sorted", round_fn(position).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        percentile_columns[name] = _interpolate(lower, upper, position)
    if is_large is not None:
        large_group_percentiles = _compute_percentiles_by_rank(
            rows.where(is_large & F.col(value_col).isNotNull()),
            keys,
            value_col,
            percentiles,
        )
        grouped = grouped.join(large_group_percentiles, list(keys), "left")
        percentile_columns = {
            name: F.coalesce(F.col(name), in_memory)
            for name, in_memory in percentile_columns.items()
        }
    return grouped.withColumns(percentile_columns).drop("_sorted")


def estimate_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    rank_error: float,
    count: str,
) -> DataFrame:
    """Return approximate percentiles per group from a mergeable sketch, and the exact non-null count as ``count``."""
    if not 0 < rank_error < 1:
        raise ValueError(f"The rank error must lie between 0 and 1; got {rank_error}.")
    # Sketches lose some precision in every merge, so use four times the requested accuracy.
    sketch = F.percentile_approx(
        value_col, list(percentiles.values()), math.ceil(4 / rank_error)
    )
    grouped = rows.groupBy(*keys).agg(
        F.count(value_col).alias(count), sketch.alias("estimates")
    )
    return grouped.select(
        *keys,
        count,
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(percentiles)),
    )


def _repartition_with_slice_id(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return rows.repartitionByRange(*keys, *order).withColumn(
        "slice_id", F.spark_partition_id()
    )


def _compute_percentiles_by_rank(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    value_counts = range_partition(
        rows.groupBy(*keys, value_col).count(), keys, [value_col]
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    ranked = join_lookup(
        with_running_totals(value_counts, keys, [value_col], through=F.col("count")),
        group_sizes,
        keys,
        [value_col],
    )
    percentile_columns = []
    for name, fraction in percentiles.items():
        position = fraction * (F.col("size") - 1)
        lower, upper = (
            F.min(F.when(F.col("through") > round_fn(position), F.col(value_col)))
            for round_fn in (F.floor, F.ceil)
        )
        percentile_columns.append(
            _interpolate(lower, upper, F.max(position)).alias(name)
        )
    return ranked.groupBy(*keys).agg(*percentile_columns)


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    return lower + (upper - lower) * (position - F.floor(position))
