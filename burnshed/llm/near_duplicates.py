"""Near-duplicate detection with bottom-k MinHash sketches.

1. Identical shingle sets are deduplicated, and each distinct set is sketched by its k lowest hashes.
2. An inverted index maps each sketch hash to the sets that contain it. Similar sets share most of their hashes, so
   each set is indexed only under its rarest ones (prefix filtering).
3. Posting lists with the same minimum set id form a neighbourhood, so a cluster of duplicates is shuffled once rather
   than once per hash. Within bounded-size blocks, pair overlaps are counted from the posting lists, and candidates are
   filtered by their union's sketch and verified against the full sets. A block emits one edge per set, not all pairs.
4. Neighbourhoods larger than a block, such as large duplicate clusters or pages from one site, are split into tiles by
   :mod:`burnshed.llm.crowds` without losing any edges.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.llm import crowds
from burnshed.llm.components import connected_components
from burnshed.llm.sketches import SimilaritySettings, link_block, compute_shingle_sets
from burnshed.llm.texts import filter_by_row_key, row_key, with_text_columns
from burnshed.operators.partitioning import broadcast_if_small, join_lookup
from burnshed.workspace import (
    make_unique_path,
    materialize,
    materialize_with_metrics,
    write_and_reload,
    temporary_stages,
)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Text is split on ASCII whitespace, with A-Z lowercased. Returns one row per input row with ``doc_id``,
    ``n_shingles``, ``component_id`` (the group's lowest id), ``kept`` (whether the row has that id) and ``row_key``.
    Each task compares about one to two times ``block_shingles`` shingles at once; this does not affect the result.

    Text that is null or has no words matches nothing. Rows are grouped by text only, so a shared id does not link
    them, and exact duplicate rows get identical results. A null id is kept only if its group has no non-null id.
    Empty input returns no rows, and other input columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    with temporary_stages(spark):
        sketches = materialize(
            _shingle_documents(
                docs.withColumn("row_key", row_key()),
                similarity,
                similarity.sketch_size,
            )
        )
        sets = materialize(_deduplicate_sets(sketches))
        candidates = _with_full_shingle_sets(
            materialize(_find_candidate_neighbourhoods(sets, similarity)),
            docs,
            similarity,
        )
        roots = _find_set_components(
            materialize(candidates), similarity, block_shingles
        )
        return write_and_reload(
            _assign_component_ids(sketches, sets, roots),
            make_unique_path(spark, "near-duplicates"),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each group, with all columns. Exact duplicates are also removed."""
    row_counts = (
        find_near_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "row_key", "kept")
        .count()
    )
    duplicate_keys, metrics = materialize_with_metrics(
        row_counts.where("NOT kept OR count > 1"), repeated=F.count_if("kept")
    )
    unique_docs = filter_by_row_key(docs, duplicate_keys, "anti")
    if not metrics["repeated"]:
        return unique_docs
    # Deduplicate kept rows that have exact duplicates separately, so only those rows are shuffled.
    exact_duplicates = filter_by_row_key(
        docs, materialize(duplicate_keys.where("kept")), "semi"
    ).select("doc_id", row_key(), F.struct("*"))
    deduplicated = (
        exact_duplicates.toDF("doc_id", "row_key", "row")
        .dropDuplicates(["doc_id", "row_key"])
        .select("row.*")
    )
    return unique_docs.union(deduplicated)


def _shingle_documents(
    docs: DataFrame, similarity: SimilaritySettings, max_hashes: int | None = None
) -> DataFrame:
    """Replace ``text`` with its shingle set's size, digest and lowest ``max_hashes`` hashes (all if None)."""

    def shingle_batch(texts: list[bytes]) -> dict[str, list]:
        sets = compute_shingle_sets(texts, similarity.shingle_words)
        return {
            "n_shingles": [len(hashes) for hashes in sets],
            "digest": [
                hashlib.blake2b(hashes, digest_size=16).digest() for hashes in sets
            ],
            "hashes": [hashes[:max_hashes] for hashes in sets],
        }

    return with_text_columns(
        docs, shingle_batch, "n_shingles long, digest binary, hashes array<long>"
    ).drop("text")


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Assign a ``set_id`` to each distinct non-empty shingle set, represented by its lowest-id document."""
    first_doc = F.min(
        F.struct(
            F.isnull("doc_id").alias("unnamed"),
            "doc_id",
            "row_key",
            "n_shingles",
            "hashes",
        )
    )
    distinct_sets = (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(first_doc.alias("first"))
    )
    return distinct_sets.select(
        F.monotonically_increasing_id().alias("set_id"), "digest", "first.*"
    ).drop("unnamed")


def _find_candidate_neighbourhoods(
    sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the sets that may have a near-duplicate, each with the neighbourhood ids (``owners``) to search.

    Uses prefix filtering: a similar set lacks at most ``slack`` of a set's sketch hashes, or fewer for small sets,
    so the rarest hash they share is among the ``slack + 1`` rarest of each.
    """
    numerator, denominator = similarity.ratio
    owners_by_frequency = F.sort_array(
        F.collect_list(F.struct("length", "value", "owner"))
    )["owner"]
    postings = sets.select("set_id", F.explode("hashes").alias("value"))
    shared_postings = crowds.filter_shared_postings(
        postings, F.min("set_id").alias("owner")
    )
    owners_by_set = shared_postings.groupBy("set_id").agg(
        owners_by_frequency.alias("owners")
    )

    slack = F.least(
        F.lit(similarity.slack),
        F.expr(f"n_shingles * {denominator - numerator} div {numerator}"),
    )
    n_unshared = F.least("n_shingles", F.lit(similarity.sketch_size)) - F.size("owners")
    prefix_owners = F.array_distinct(
        F.slice("owners", 1, (slack + 1 - n_unshared).cast("int"))
    )
    candidates = owners_by_set.join(sets, "set_id").where(n_unshared <= slack)
    return candidates.select(
        "set_id", "digest", "doc_id", "row_key", prefix_owners.alias("owners")
    )


def _with_full_shingle_sets(
    candidates: DataFrame, docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Recompute the candidates' full shingle sets, which is cheaper than storing them for every document."""
    full_sets = _shingle_documents(
        filter_by_row_key(docs, candidates, "semi").select("text").distinct(),
        similarity,
    )
    return full_sets.join(
        broadcast_if_small(candidates.select("digest", "set_id", "owners")), "digest"
    ).drop("digest")


def _find_set_components(
    candidates: DataFrame, similarity: SimilaritySettings, block_shingles: int
) -> DataFrame:
    """Return each linked set as ``node``, with the lowest set id in its connected component as ``root``."""
    link_fn = partial(link_block, similarity=similarity)
    memberships = candidates.withColumn("owner", F.explode("owners"))
    sizes = memberships.groupBy("owner").agg(
        F.sum(crowds.shingle_set_weight()).alias("excess")
    )
    oversized, metrics = materialize_with_metrics(
        sizes.where(F.col("excess") > block_shingles), count=F.count("*")
    )
    memberships = join_lookup(memberships, oversized, ["owner"], ["set_id"], "left")
    edges = crowds.link_tiles(
        crowds.build_diagonal_tiles(memberships.where("excess IS NULL")), link_fn
    )
    if metrics["count"]:
        skewed_set_ids = materialize(
            memberships.where("excess IS NOT NULL").select("set_id").distinct()
        )
        skewed_sets = materialize(
            candidates.join(broadcast_if_small(skewed_set_ids), "set_id", "semi").drop(
                "owners"
            )
        )
        edges = edges.unionByName(
            crowds.link_candidate_sets(
                skewed_sets, similarity.ratio, link_fn, block_shingles
            )
        )
    return connected_components(edges)


def _assign_component_ids(
    sketches: DataFrame, sets: DataFrame, roots: DataFrame
) -> DataFrame:
    set_roots = sets.join(
        broadcast_if_small(roots.withColumnRenamed("node", "set_id")), "set_id", "left"
    )
    set_roots = materialize(
        set_roots.select("digest", "doc_id", F.coalesce("root", "set_id").alias("root"))
    )
    min_doc_ids = set_roots.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    component_by_digest = materialize(
        join_lookup(set_roots, min_doc_ids, ["root"], ["digest"]).select(
            "digest", "lowest"
        )
    )
    component_id = F.coalesce("lowest", "doc_id")
    return join_lookup(
        sketches, component_by_digest, ["digest"], ["row_key"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "row_key",
    )
