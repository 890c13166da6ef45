"""Join and repartitioning helpers that keep tasks balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnshed.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.burnshed.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 << 20
SALTS_PER_PARTITION = 4
ROWS_PER_SALT = 50_000

# Logical plan nodes that neither shuffle nor call Python.
_NARROW_PLAN_NODES = {"Project", "Filter", "Generate"}


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return _estimate_size_in_bytes(df) <= int(limit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. Otherwise both join sides are shuffled, so keys should not be skewed."""
    return F.broadcast(df) if is_broadcastable(df) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, such as the headers of each fire.

    A lookup within the broadcast threshold is broadcast. Otherwise ``df`` is salted by the hash of
    ``spread_by``, and each lookup row is replicated only for the salts that occur: a hot key spreads
    across the cluster, while a rare key needs only one or two copies. Finding those salts takes a second
    pass over the keys, so ``df`` is materialized first to avoid recomputation, unless it is a simple
    scan. :func:`join_lookup_by_band` avoids both the second pass and the materialization.
    """
    keys = list(keys)
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df)
    df = df if _is_simple_scan(df) else materialize(df)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))
    replicated_lookup = salted.select(*keys, "_salt").distinct().join(lookup, keys)
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like an inner :func:`join_lookup` against the aggregated table.

    Group sizes are counted in the same aggregation, so only groups of more than ``ROWS_PER_SALT`` rows are salted. Those
    are few enough to broadcast, and the aggregates of all other groups are shuffled without replication.
    """
    keys = list(keys)
    if is_broadcastable(grouped := df.groupBy(*keys).agg(*aggregates)):
        return df.join(F.broadcast(grouped), keys)
    df = df if _is_simple_scan(df) else materialize(df)
    num_salts = F.expr(
        f"least(ceil(count(*) / {ROWS_PER_SALT}), {SALTS_PER_PARTITION * get_shuffle_partitions(df)})"
    )
    grouped = materialize(df.groupBy(*keys).agg(*aggregates, num_salts.alias("_salts")))
    hot_keys = F.broadcast(grouped.where("_salts > 1").select(*keys, "_salts"))
    salt = F.pmod(F.xxhash64(*spread_by), F.coalesce("_salts", F.lit(1)))
    salted = df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_salts")
    replicated_groups = grouped.selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, _salts - 1)) AS _salt"
    )
    return salted.join(replicated_groups.hint("merge"), [*keys, "_salt"]).drop("_salt")


def join_lookup_by_band(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    band_expr: str,
    max_band_expr: str,
) -> DataFrame:
    """Like an inner :func:`join_lookup`, but read ``df`` only once by salting on a band index of known range.

    The SQL expression ``band_expr`` gives each row's zero-based band within its key, and ``max_band_expr`` gives the
    highest band that a lookup row expects. Rows outside that range may be dropped.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys))
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df)
    replicated_lookup = lookup.selectExpr(
        "*",
        f"explode(sequence(0, int(least({max_band_expr}, {num_salts - 1})))) AS _salt",
    )
    salted = df.selectExpr("*", f"int(pmod({band_expr}, {num_salts})) AS _salt")
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"]).drop("_salt")


def repartition_round_robin(df: DataFrame, min_partitions: int = 0) -> DataFrame:
    """Spread compute-heavy rows evenly over the default parallelism, or over ``min_partitions`` if that is larger."""
    return df.repartition(
        max(min_partitions, df.sparkSession.sparkContext.defaultParallelism)
    )


def ensure_scan_parallelism(scan: DataFrame) -> DataFrame:
    """Apply :func:`repartition_round_robin` if the scan has fewer partitions than the default parallelism."""
    return (
        repartition_round_robin(scan)
        if scan.rdd.getNumPartitions()
        < scan.sparkSession.sparkContext.defaultParallelism
        else scan
    )


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition packed rows by key. Their size understates their cost, so a fixed count prevents AQE coalescing."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def attach_scalar_columns(df: DataFrame, *single_row_dfs: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to ``df``, using scalar subqueries instead of a join."""
    subqueries = {
        f"_part_{index}": single_row_df.select(F.struct("*")).scalar()
        for index, single_row_df in enumerate(single_row_dfs)
    }
    return df.withColumns(subqueries).select(
        *df.columns, *(f"{name}.*" for name in subqueries)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_simple_scan(df: DataFrame) -> bool:
    """Return whether the plan is a single scan plus narrow, deterministic operators, so it is cheap and safe to rerun."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in _NARROW_PLAN_NODES and node.deterministic():
        node = node.child()
    return node.children().isEmpty()


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores row reduction by filters or grouping."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
