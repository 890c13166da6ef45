"""Connected components by alternating small-star and large-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.operators.partitioning import join_lookup
from burnshed.workspace import materialize, materialize_with_metrics

# Maximum number of edges to process in a single task (about 100 MB of memory).
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the minimum node in its component, given edges from ``node`` to a smaller ``root``.

    The minimum node itself has no output row. Each iteration is materialized to truncate the lineage, and the
    iteration count is logarithmic in the longest path. A node's neighbours are never collected in one place.
    The edge count never increases, and once it is at most ``max_edges_per_task`` a single task finishes the job.
    """
    edges, metrics = materialize_with_metrics(
        edges.select("node", "root"), links=F.count("*"), moved=F.count("*")
    )
    while metrics["moved"]:
        if metrics["links"] <= max_edges_per_task:
            return materialize(
                edges.repartition(1).mapInArrow(_contract_to_stars, edges.schema)
            )
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        # Small star: reconnect each node's other smaller neighbours to its minimum neighbour.
        needs_reconnect = F.col("root") != F.col("lowest")
        small_star_edges = join_lookup(
            edges, min_neighbours, ["node"], ["root"]
        ).select(
            F.when(needs_reconnect, F.col("root"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("lowest").alias("root"),
            needs_reconnect.alias("moved"),
        )
        # Large star: redirect each edge to the minimum neighbour of its root.
        large_star_edges = join_lookup(
            small_star_edges,
            min_neighbours.withColumnRenamed("node", "root"),
            ["root"],
            ["node"],
            "left",
        )
        distinct_edges = large_star_edges.groupBy(
            "node", F.coalesce("lowest", "root").alias("root")
        ).agg(F.bool_or(F.col("moved") | F.col("lowest").isNotNull()).alias("moved"))
        materialized_edges, metrics = materialize_with_metrics(
            distinct_edges, links=F.count("*"), moved=F.count_if("moved")
        )
        edges = materialized_edges.drop("moved")
    return edges


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find in memory: link each root to its minimum neighbour and compress paths until convergence."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    yield pa.record_batch([nodes, nodes[parent]], edges.column_names).filter(
        nodes != nodes[parent]
    )
