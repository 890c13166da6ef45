"""Compare shingle sets in tiles of bounded size, including the sets of oversized candidate clusters.

In an oversized cluster, each set is indexed by a prefix of its rarest shingles, long enough that two linked sets must
share a posting list (the prefix filter of Chaudhuri et al. 2006). A shingle's position in that order bounds the size
of a matching set, its ``reach`` (Xiao et al. 2008). These filters prune pages that share only boilerplate, but not
groups of near-duplicates. Each set is therefore first compared with the most typical set in its posting lists, its
*hub*, which connects such a group in linear time. Only sets that are still in different components, and within each
other's size bounds, are then compared block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from burnshed.llm.components import connected_components
from burnshed.operators.ordering import range_partition, with_running_totals
from burnshed.operators.partitioning import (
    broadcast_if_small,
    join_lookup,
    repartition_by_key,
)
from burnshed.workspace import materialize, materialize_with_metrics

# Bounds the broadcast size: fewer than N posting lists can each hold more than 1/N of all postings.
MAX_BROADCAST_POSTING_LISTS = 10_000

# Minimum weight of a set, in shingles. This bounds the number of sets in a block as well as their total size.
_MIN_SET_WEIGHT = 2_000

_TILE_KEYS = ("owner", "row", "column")

# Both callbacks take a tile's sets, their component roots and a probe count N. The first N sets are compared with the
# remaining sets, or with each other if none remain. A LinkFunction returns the roots after merging the linked sets.
LinkFunction = Callable[[Sequence[np.ndarray], np.ndarray, int], np.ndarray]
CompareFunction = Callable[
    [Sequence[np.ndarray], np.ndarray, int], Mapping[str, Sequence]
]


def shingle_set_weight() -> Column:
    """Return the block capacity that a set uses, based on its ``n_shingles``."""
    return F.greatest("n_shingles", F.lit(_MIN_SET_WEIGHT))


def build_diagonal_tiles(sets: DataFrame, block: Column | None = None) -> DataFrame:
    """Assign the sets of each ``owner``, or of each of its blocks, to one tile for all-pairs comparison."""
    block = F.lit(0) if block is None else block
    return sets.withColumns(
        {"row": block, "column": block, "root": F.col("set_id"), "probing": F.lit(True)}
    )


def compare_tiles(
    tiles: DataFrame, compare: CompareFunction, columns: str
) -> DataFrame:
    """Apply ``compare`` to each tile. ``columns`` is the output schema as a DDL string."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probing", "descending")])
        num_probes = np.count_nonzero(tile["probing"].to_numpy())
        return pa.table(
            compare(tile["hashes"].to_numpy(), tile["root"].to_numpy(), num_probes),
            schema,
        )

    tiles = repartition_by_key(
        tiles.select(*_TILE_KEYS, "probing", "root", "hashes"), *_TILE_KEYS
    )
    return tiles.groupBy(*_TILE_KEYS).applyInArrow(compare_tile, columns)


def link_tiles(tiles: DataFrame, link: LinkFunction) -> DataFrame:
    """Return edges from a ``node`` to a lower ``root``: at most one per set in a tile, rather than one per pair."""

    def merge_components(
        sets: Sequence[np.ndarray], old_roots: np.ndarray, num_probes: int
    ) -> dict[str, np.ndarray]:
        new_roots = link(sets, old_roots, num_probes)
        nodes, indices = np.unique(old_roots[new_roots != old_roots], return_index=True)
        return {"node": nodes, "root": new_roots[new_roots != old_roots][indices]}

    return compare_tiles(tiles, merge_components, "node long, root long")


def link_candidate_sets(
    sets: DataFrame, ratio: tuple[int, int], link: LinkFunction, block_shingles: int
) -> DataFrame:
    """Return edges that connect all similar sets, directly or transitively.

    ``sets`` is a materialized DataFrame with ``set_id``, ``n_shingles`` and ``hashes``. ``ratio`` is the Jaccard
    similarity threshold as ``(numerator, denominator)``.
    """
    postings = build_prefix_postings(sets, ratio)
    roots = connected_components(
        link_tiles(
            _join_shingle_hashes(_build_hub_tiles(postings, block_shingles), sets), link
        )
    )
    with_roots = postings.join(
        broadcast_if_small(roots.withColumnRenamed("node", "set_id")), "set_id", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "set_id")).drop("typicality")
    )
    return roots.unionByName(
        link_tiles(build_candidate_tiles(with_roots, sets, block_shingles), link)
    )


def build_prefix_postings(sets: DataFrame, ratio: tuple[int, int]) -> DataFrame:
    """Return each set's rarest shared shingles as ``value``, with their ``reach`` and the set's ``typicality``.

    Typicality is the fraction of a set's shingles that are shared and over half as frequent as its median shared one.
    """
    numerator, denominator = ratio
    shingles = sets.select("set_id", "n_shingles", F.explode("hashes").alias("value"))
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "value"))).alias(
        "shared"
    )
    min_overlap = f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    prefix = f"slice(shared.value, 1, int(size(shared) - {min_overlap} + 1))"
    return materialize(
        filter_shared_postings(shingles)
        .groupBy("set_id", "n_shingles")
        .agg(rarest_first)
        .where(f"size(shared) >= {min_overlap}")
        .selectExpr(
            "*",
            "size(filter(shared, one -> 2 * one.length > shared[int(size(shared) div 2)].length)) / n_shingles"
            " AS typicality",
        )
        .selectExpr("*", f"posexplode({prefix}) AS (place, value)")
        .selectExpr(
            "* EXCEPT (shared, place)",
            f"bigint(size(shared) - place) * {numerator + denominator} div {numerator} - n_shingles AS reach",
        )
    )


def filter_shared_postings(postings: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep postings whose ``value`` occurs more than once, adding the posting list ``length`` and any ``aggregates``.

    Hot keys use a separate broadcast join to avoid skew, so no task gets more than a small share of the postings.
    """
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), *aggregates
    )
    list_stats, metrics = materialize_with_metrics(
        list_stats.where(F.col("length") > 1), postings=F.sum("length")
    )
    hot_keys = F.broadcast(
        list_stats.where(
            F.col("length") * MAX_BROADCAST_POSTING_LISTS > (metrics["postings"] or 0)
        )
    )
    cold_postings = postings.join(hot_keys, "value", "anti").join(
        list_stats.hint("merge"), "value"
    )
    return postings.join(hot_keys, "value").unionByName(cold_postings)


def build_candidate_tiles(
    postings: DataFrame, sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles that cover every candidate pair of sets with different ``root`` values in ``postings``.

    Posting lists with the same minimum root share an ``owner``. Each owner's sets are split into blocks of similar
    size or reach, with the largest component last. Two blocks are paired only if they can produce a new link.
    """
    list_stats = (
        postings.groupBy("value").agg(*_min_max_aggregates()).where("lowest < highest")
    )
    candidates = materialize(
        join_lookup(postings, materialize(list_stats), ["value"], ["set_id"])
        .where("smallest <= reach AND n_shingles <= farthest")
        .groupBy(F.col("lowest").alias("owner"), "set_id", "root", "n_shingles")
        .agg(F.max("reach").alias("reach"))
    )
    components = candidates.groupBy("owner", "root").agg(
        F.sum(shingle_set_weight()).alias("weight")
    )
    largest_components = components.groupBy("owner").agg(
        *map(F.expr, ("max(struct(weight, root)).root AS core", "count(*) AS n"))
    )
    candidates = join_lookup(
        candidates,
        materialize(largest_components.where("n > 1")),
        ["owner"],
        ["set_id"],
    ).selectExpr(
        "* EXCEPT (core, n)",
        "root = core AS in_core",
        "if(root = core, n_shingles, reach) AS measure",
    )
    sort_keys = ["in_core", "measure", "set_id"]
    with_totals = with_running_totals(
        range_partition(candidates, ["owner"], sort_keys),
        ["owner"],
        sort_keys,
        block=shingle_set_weight(),
    )
    assignments = materialize(
        with_totals.withColumn("block", F.expr(f"(block - 1) div {block_shingles}"))
    )

    blocks = materialize(
        assignments.groupBy("owner", "block").agg(
            *_min_max_aggregates(), F.bool_and("in_core").alias("in_core")
        )
    )
    probe_blocks = blocks.where("NOT in_core").select(
        "owner", F.struct("*").alias("one")
    )
    block_pairs = join_lookup(blocks, probe_blocks, ["owner"], ["block"]).where(
        "one.block <= block AND one.smallest <= farthest AND smallest <= one.farthest"
        " AND least(one.lowest, lowest) < greatest(one.highest, highest)"
    )
    tile_blocks = block_pairs.selectExpr(
        "owner",
        "one.block AS row",
        "block AS `column`",
        "explode(array_distinct(array(one.block, block))) AS block",
    )
    tiles = join_lookup(
        assignments, materialize(tile_blocks), ["owner", "block"], ["set_id"]
    )
    return _join_shingle_hashes(
        tiles.withColumn("probing", F.col("block") == F.col("row")), sets
    )


def _min_max_aggregates() -> list[Column]:
    exprs = (
        "min(root) AS lowest",
        "max(root) AS highest",
        "min(n_shingles) AS smallest",
        "max(reach) AS farthest",
    )
    return list(map(F.expr, exprs))


def _build_hub_tiles(postings: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each hub's sets into blocks and replicate the hub to every block."""
    hubs = postings.groupBy("value").agg(
        F.max(F.struct("typicality", "n_shingles", "set_id")).alias("hub")
    )
    hub_members = materialize(
        join_lookup(postings, materialize(hubs), ["value"], ["set_id"])
        .where("hub.n_shingles <= reach AND hub.set_id != set_id")
        .groupBy("set_id", "n_shingles")
        .agg(F.max("hub")["set_id"].alias("owner"))
    )
    block_counts = materialize(
        hub_members.groupBy("owner").agg(
            F.ceil(F.sum(shingle_set_weight()) / block_shingles).alias("blocks")
        )
    )
    assignments = join_lookup(
        hub_members, block_counts, ["owner"], ["set_id"]
    ).selectExpr("owner", "set_id", "pmod(xxhash64(set_id), blocks) AS block")
    hub_replicas = block_counts.selectExpr(
        "owner", "owner AS set_id", "explode(sequence(0, blocks - 1)) AS block"
    )
    return build_diagonal_tiles(assignments.unionByName(hub_replicas), F.col("block"))


def _join_shingle_hashes(tiles: DataFrame, sets: DataFrame) -> DataFrame:
    assignments = materialize(tiles.select(*_TILE_KEYS, "probing", "root", "set_id"))
    return sets.select("set_id", "hashes").join(
        broadcast_if_small(assignments), "set_id"
    )
