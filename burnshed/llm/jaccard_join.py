"""Exact self-join of documents on the Jaccard similarity of their word shingles, using PartEnum signatures.

1. Compute signatures for every text and cluster the rows that share one. Similar sets always share a signature, so
   links never cross clusters and singleton clusters need no further processing.
2. Recompute the shingles of the distinct sets in the remaining clusters. A cluster that fits in a block is handled by
   a single task, which verifies the pairs that share a signature against their full sets.
3. Split larger clusters into tiles of two blocks with :mod:`burnshed.llm.crowds` and verify them in the same way.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnshed.llm import crowds
from burnshed.llm.components import connected_components
from burnshed.llm.part_enum import PartEnum
from burnshed.llm.sketches import compute_shingle_sets
from burnshed.llm.texts import to_list_array, row_key, with_text_columns
from burnshed.operators.partitioning import broadcast_if_small, join_lookup
from burnshed.workspace import (
    make_unique_path,
    materialize,
    write_and_reload,
    temporary_stages,
)

SHINGLE_WORDS = 3
BLOCK_SHINGLES = 1_000_000

# Sample one in this many rows to detect hot signatures. This affects only how they are shuffled, not the results.
_ROWS_PER_SAMPLE = 50


class JaccardPairs(NamedTuple):
    """The ``links`` between equivalence classes of identical shingle sets, and the ``members`` of those classes."""

    links: DataFrame
    members: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows similar to each row (0 if it has no words).

        Duplicates of the row and of its matches are included, using class sizes instead of enumerating pairs.
        """
        class_sizes = materialize(
            self.members.dropna(subset="class_id").groupBy("class_id").count()
        )
        directed_edges = self.links.selectExpr(
            "stack(2, one, other, other, one) AS (linked, class_id)"
        )
        neighbor_sizes = join_lookup(
            directed_edges, class_sizes, ["class_id"], ["linked"]
        ).selectExpr("linked AS class_id", "count")
        class_link_counts = materialize(
            neighbor_sizes.union(class_sizes)
            .groupBy("class_id")
            .agg(F.expr("sum(count) - 1 AS n_links"))
        )
        with_counts = join_lookup(
            self.members, class_link_counts, ["class_id"], ["doc_id"], "left"
        ).fillna({"n_links": 0})
        return with_counts.select(*self.members.columns, "n_links")


def find_jaccard_groups(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    shingle_words: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents whose shingle sets meet the scheme's similarity threshold, directly or transitively.

    Texts are split on ASCII whitespace and A-Z is lowercased; a text with fewer than ``shingle_words`` words forms one
    shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the group) and ``component_size``
    for every row. A task holds at most two blocks of about ``block_shingles`` shingles; this does not affect results.

    Null texts and texts without words match nothing, and long texts are never truncated. Rows are grouped by text
    only: a duplicate id does not link rows, and duplicate rows get identical results. A group's id is null only if
    all of its ids are null. Empty input returns no rows, and other input columns are ignored.
    """
    spark = docs.sparkSession
    with temporary_stages(spark):
        rows, sets, candidates = _cluster_by_signature(
            docs, scheme, shingle_words, block_shingles
        )
        links = crowds.link_tiles(
            crowds.build_diagonal_tiles(candidates.where("NOT crowded")), scheme.link
        )
        if not (oversized_clusters := candidates.where("crowded")).isEmpty():
            links = links.unionByName(
                crowds.link_candidate_sets(
                    oversized_clusters, scheme.ratio, scheme.link, block_shingles
                )
            )
        with_roots = materialize(
            _with_component_root(sets, connected_components(links), "root").drop(
                "source"
            )
        )
        groups = with_roots.groupBy("root").agg(
            F.min("lowest").alias("component"), F.sum("copies").alias("size")
        )
        labels = join_lookup(
            with_roots, materialize(groups), ["root"], ["set_id"]
        ).select("digest", "component", "size")
        labelled = join_lookup(
            rows, materialize(labels), ["digest"], ["row_id"], "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "coalesce(size, 1) AS component_size",
        )
        return write_and_reload(labelled, make_unique_path(spark, "jaccard-groups"))


def find_jaccard_pairs(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    shingle_words: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> JaccardPairs:
    """Return every similar pair, with the same threshold and edge-case handling as :func:`find_jaccard_groups`.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``class_id``. Rows with identical sets share a class id,
    which is null for texts without words. ``links`` lists each similar pair of classes once, as ``one`` < ``other``
    with their ``similarity``. A group of n near-duplicates can have O(n^2) links, while grouping it takes linear time.
    """
    spark = docs.sparkSession
    links_schema = "one long, other long, similarity double"
    output_dir = make_unique_path(spark, "jaccard-pairs")
    with temporary_stages(spark):
        rows, sets, candidates = _cluster_by_signature(
            docs, scheme, shingle_words, block_shingles
        )
        links = crowds.compare_tiles(
            crowds.build_diagonal_tiles(candidates.where("NOT crowded")),
            scheme.pairs,
            links_schema,
        )
        if not (oversized_clusters := candidates.where("crowded")).isEmpty():
            postings = crowds.build_prefix_postings(
                oversized_clusters, scheme.ratio
            ).withColumn("root", F.col("set_id"))
            tiles = crowds.build_candidate_tiles(
                postings, oversized_clusters, block_shingles
            )
            links = links.unionByName(
                crowds.compare_tiles(tiles, scheme.pairs, links_schema).distinct()
            )
        members = join_lookup(
            rows,
            sets.selectExpr("digest", "set_id AS class_id"),
            ["digest"],
            ["row_id"],
            "left",
        )
        members = members.select("doc_id", "n_shingles", "class_id")
        return JaccardPairs(
            write_and_reload(links, f"{output_dir}/links"),
            write_and_reload(members, f"{output_dir}/members"),
        )


def _cluster_by_signature(
    docs: DataFrame, scheme: PartEnum, shingle_words: int, block_shingles: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows, their distinct sets, and the full sets in non-singleton clusters (cluster id in ``owner``)."""

    def compute_signatures(texts: list[bytes]) -> dict:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            "signatures": to_list_array(*scheme.signatures(shingle_sets)),
        }

    def compute_hashes(texts: list[bytes]) -> dict:
        return {"hashes": compute_shingle_sets(texts, shingle_words)}

    docs = docs.select(
        "doc_id", F.struct("doc_id", row_key().alias("key")).alias("source"), "text"
    )
    with_signatures = with_text_columns(
        docs,
        compute_signatures,
        "n_shingles long, digest binary, signatures array<long>",
    )
    with_signatures = materialize(
        with_signatures.drop("text").withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    rows = with_signatures.drop("signatures")
    by_digest = rows.where("n_shingles > 0").groupBy("digest", "n_shingles")
    sets = materialize(
        by_digest.agg(
            F.min("row_id").alias("set_id"),
            F.min("doc_id").alias("lowest"),
            F.count("*").alias("copies"),
            F.struct(
                *(
                    F.min_by(f"source.{name}", "row_id").alias(name)
                    for name in ("doc_id", "key")
                )
            ).alias("source"),
        )
    )

    clustered_sets = materialize(
        _with_component_root(
            sets, connected_components(_build_signature_edges(with_signatures)), "owner"
        )
    )
    is_oversized = (F.sum(crowds.shingle_set_weight()) > block_shingles).alias(
        "crowded"
    )
    clusters = materialize(
        clustered_sets.groupBy("owner")
        .agg(is_oversized, F.count("*").alias("sets"))
        .where("sets > 1")
    )
    candidates = join_lookup(clustered_sets, clusters, ["owner"], ["set_id"])
    candidates = materialize(
        candidates.select("source", "set_id", "n_shingles", "owner", "crowded")
    )
    # Recomputing shingles for the candidates is cheaper than storing the full sets of all texts.
    texts = (
        docs.select("source", "text")
        .join(broadcast_if_small(candidates), "source")
        .dropDuplicates(["set_id"])
    )
    return (
        rows,
        sets,
        materialize(
            with_text_columns(texts, compute_hashes, "hashes array<long>").drop(
                "source", "text"
            )
        ),
    )


def _build_signature_edges(rows: DataFrame) -> DataFrame:
    """Connect rows that share a signature, with one edge from each row to a representative instead of all pairs.

    The representatives of hot signatures are broadcast, so that no task has to sort a large share of all postings.
    """
    postings = rows.select("row_id", F.explode("signatures").alias("signature"))
    sample_by_signature = postings.where(
        F.pmod(F.xxhash64("row_id"), F.lit(_ROWS_PER_SAMPLE)) == 0
    ).groupBy("signature")
    frequent = sample_by_signature.agg(
        F.count("*").alias("rows"), F.min("row_id").alias("leader")
    ).where("rows > 1")
    hot_keys = F.broadcast(
        materialize(
            frequent.orderBy(F.desc("rows"))
            .limit(crowds.MAX_BROADCAST_POSTING_LISTS)
            .drop("rows")
        )
    )
    representative = F.min("row_id").over(Window.partitionBy("signature"))
    cold_postings = postings.join(hot_keys, "signature", "anti").withColumn(
        "leader", representative
    )
    edges = (
        postings.join(hot_keys, "signature")
        .unionByName(cold_postings)
        .where("row_id != leader")
    )
    return edges.selectExpr(
        "greatest(row_id, leader) AS node", "least(row_id, leader) AS root"
    ).distinct()


def _with_component_root(
    sets: DataFrame, roots: DataFrame, output_col: str
) -> DataFrame:
    with_roots = sets.join(
        broadcast_if_small(roots.toDF("set_id", output_col)), "set_id", "left"
    )
    return with_roots.withColumn(output_col, F.coalesce(output_col, "set_id"))
