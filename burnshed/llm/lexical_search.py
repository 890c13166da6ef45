"""Rank all documents for many queries at once, computing the partial scores that queries share only once.

The corpus is stored as term frequencies per document. Queries are processed in blocks of bounded size, and the term
sets shared within a block are mined into a graph (:mod:`burnshed.llm.term_sharing`) that is broadcast to the
executors. Each task accumulates its documents' scores over the graph and keeps the top k for each query, so postings
are never shuffled and a term that occurs in every document costs no more than its postings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burnshed.llm.term_sharing import SharingGraph
from burnshed.llm.texts import limit_arrow_batch_size, with_text_columns
from burnshed.llm.words import ALPHANUMERIC, TokenizedTexts
from burnshed.operators.ordering import range_partition, with_running_totals
from burnshed.sinks.files import make_folder
from burnshed.sinks.publishing import publishing, require_published
from burnshed.workspace import (
    make_unique_path,
    materialize,
    materialize_with_metrics,
    temporary_stages,
)

BLOCK_TERMS = 65_536

# Minimum weight of a query, in terms. This bounds the number of queries in a block.
_MIN_TERMS = 32
# Each task scores documents in chunks sized to use about this many accumulator entries.
_ACCUMULATOR_ENTRIES = 1 << 21
_CANDIDATES_SCHEMA = "item_id long, doc_id long, score long"
_HITS_SCHEMA = "item_id long, rank int, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order. k1 is in tenths, b in percent.

    Let N be the document count, L the total term count, n the document length, df the document frequency and tf the
    term frequency. The term weight is ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``, the length normalization is
    ``m = 100 - b + b * n * N // L``, and the term adds ``w * (10 ** 9 * tf // (1000 * tf + k1 * m))`` to the score.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative, and b must lie between 0 and 100 percent; got {self}."
            )


@dataclass(frozen=True)
class TermIndex:
    """Stored term frequencies, with the number of non-empty ``documents`` and their total ``length`` in terms."""

    counts: DataFrame
    documents: int
    length: int

    @classmethod
    def of(cls, docs: DataFrame) -> TermIndex:
        """Build an index of ``docs`` that can be reused across searches."""
        return cls._measured(
            materialize(
                _with_term_frequencies(docs.select("doc_id", "text")).where(
                    "n_terms > 0"
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, *extra_paths: str) -> TermIndex:
        """Load and merge saved indexes, so that new crawls can be indexed incrementally.

        Term weights are not saved, so scores match those of a single index built from all of the documents.
        """
        paths = dict.fromkeys((path, *extra_paths))
        for index_path in paths:
            require_published(spark, index_path)
        return cls._measured(
            spark.read.parquet(*(f"{index_path}/counts" for index_path in paths))
        )

    def save(self, path: str) -> None:
        """Publish the term frequencies to ``path``, replacing any previous version."""
        with publishing(self.counts.sparkSession, path, "counts") as staging_dir:
            self.counts.write.parquet(f"{staging_dir}/counts")

    def search(
        self,
        items: DataFrame,
        top_k: int = 50,
        scoring: Bm25 = Bm25(),
        block_terms: int = BLOCK_TERMS,
    ) -> DataFrame:
        """Rank documents as in :func:`rank_documents`, with two index scans per block of ``block_terms`` terms."""
        if top_k < 1:
            raise ValueError(f"top_k must be at least 1; got {top_k}.")
        spark = items.sparkSession
        output_dir = make_unique_path(items.sparkSession, "hits")
        make_folder(spark, output_dir)
        with temporary_stages(spark):
            queries, metrics = materialize_with_metrics(
                _assign_query_blocks(items, block_terms), last=F.max("block")
            )
            for block_id in range(
                0 if metrics["last"] is None else metrics["last"] + 1
            ):
                block = self._weighed(
                    queries.where(F.col("block") == block_id), top_k, scoring
                )
                if len(block.terms):
                    self._write_hits(block, f"{output_dir}/{block_id}")
        return spark.read.schema(_HITS_SCHEMA).parquet(
            output_dir, recursiveFileLookup=True
        )

    @classmethod
    def _measured(cls, counts: DataFrame) -> TermIndex:
        return cls(
            counts, *counts.selectExpr("count(*)", "coalesce(sum(n_terms), 0)").first()
        )

    def _weighed(self, queries: DataFrame, top_k: int, scoring: Bm25) -> _QueryBlock:
        """Compute the IDF weight of each term in a block and mine the term sets that its queries share."""
        query_terms = F.broadcast(queries.select(F.explode("terms").alias("term")))
        term_stats = (
            self.counts.select(F.explode("terms").alias("term"))
            .join(query_terms, "term", "semi")
            .groupBy("term")
            .count()
        )
        idf = F.floor(
            1000 * F.ln((2.0 * self.documents + 2) / (2 * F.col("count") + 1))
        )
        term_stats, queries = (
            term_stats.withColumn("weight", idf).where("weight > 0").toArrow(),
            queries.toArrow(),
        )
        term_to_id = {
            term: term_id for term_id, term in enumerate(term_stats["term"].to_pylist())
        }
        query_term_ids = [
            [term_to_id[term] for term in terms if term in term_to_id]
            for terms in queries["terms"].to_pylist()
        ]
        return _QueryBlock(
            queries["item_id"].combine_chunks(),
            term_stats["term"].combine_chunks(),
            term_stats["weight"].to_numpy(),
            SharingGraph.mine(
                query_term_ids, term_stats["count"].to_numpy() / max(self.documents, 1)
            ),
            scoring,
            top_k,
            self.documents,
            self.length,
        )

    def _write_hits(self, block: _QueryBlock, path: str) -> None:
        limit_arrow_batch_size(self.counts.sparkSession)
        broadcast_block = self.counts.sparkSession.sparkContext.broadcast(block)
        candidates = self.counts.mapInArrow(
            lambda batches: broadcast_block.value.best(batches), _CANDIDATES_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("item_id").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        hits = candidates.select("item_id", rank.alias("rank"), "doc_id", "score")
        hits.where(F.col("rank") <= block.top_k).write.parquet(path)
        broadcast_block.destroy()


def rank_documents(
    docs: DataFrame, items: DataFrame, top_k: int = 50, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return the ``top_k`` documents with the highest positive scores for each ``item_id`` and its query ``text``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item's terms are
    deduplicated, and long texts are never truncated. Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and
    ``score``. Ties are broken by ascending ``doc_id``, nulls last.

    A null text has no terms: such an item has no hits, and such a document is excluded from the corpus statistics.
    Every row of ``docs`` is a document, including duplicates. Rows with the same ``item_id``, including null, form one
    query with the union of their terms. If either input is empty, so is the result. Other input columns are ignored.
    """
    with temporary_stages(docs.sparkSession):
        return TermIndex.of(docs).search(items, top_k, scoring)


@dataclass(frozen=True)
class _QueryBlock:
    """The broadcast state that a task needs to score its documents against a block of queries."""

    item_ids: pa.Array
    terms: pa.Array
    weights: np.ndarray
    graph: SharingGraph
    scoring: Bm25
    top_k: int
    documents: int
    length: int

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the top-k documents of one partition for each query."""
        top_hits = pa.table(
            dict.fromkeys(("query", "doc_id", "score"), pa.array([], pa.int64()))
        )
        thresholds = np.ones(self.graph.queries, np.int64)
        chunk_size = max(_ACCUMULATOR_ENTRIES // len(self.graph.children), 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            scores = self._scores(chunk)
            if len(chunk) > self.top_k:
                thresholds = np.maximum(
                    thresholds, np.partition(scores, -self.top_k)[:, -self.top_k]
                )
            query_idx, row_idx = np.nonzero(scores >= thresholds[:, None])
            candidates = pa.table(
                [query_idx, chunk["doc_id"].take(row_idx), scores[query_idx, row_idx]],
                schema=top_hits.schema,
            )
            sort_keys = [
                ("query", "ascending"),
                ("score", "descending"),
                ("doc_id", "ascending"),
            ]
            ranked = pa.concat_tables([top_hits, candidates]).sort_by(sort_keys)
            query_idx = ranked["query"].to_numpy()
            rank = np.arange(1, len(query_idx) + 1) - np.searchsorted(
                query_idx, query_idx
            )
            thresholds[query_idx[rank == self.top_k]] = ranked["score"].to_numpy()[
                rank == self.top_k
            ]
            top_hits = ranked.filter(rank <= self.top_k)
        yield from top_hits.set_column(
            0, "item_id", self.item_ids.take(top_hits["query"])
        ).to_batches()

    def _scores(self, docs: pa.RecordBatch) -> np.ndarray:
        k1 = self.scoring.k1_tenths
        b = self.scoring.b_percent
        length_norms = np.array(
            [
                100 - b + b * n * self.documents // self.length
                for n in docs["n_terms"].to_pylist()
            ]
        )
        term_ids = (
            pc.index_in(docs["terms"].flatten(), self.terms).fill_null(-1).to_numpy()
        )
        match_idx = np.flatnonzero(term_ids >= 0)
        row_idx = np.repeat(
            np.arange(len(docs)), docs["terms"].value_lengths().to_numpy()
        )[match_idx]
        tf = docs["counts"].flatten().to_numpy()[match_idx].astype(np.int64)
        impacts = self.weights[term_ids[match_idx]] * (
            10**9 * tf // (1000 * tf + k1 * length_norms[row_idx])
        )
        return self.graph.totals(term_ids[match_idx], row_idx, impacts, len(docs))


def _with_term_frequencies(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its term count, the hashes of its distinct terms, and their frequencies."""

    def count_terms(batch: list[bytes]) -> dict:
        tokens = TokenizedTexts.split(batch, ALPHANUMERIC, lower=True)
        term_counts = [
            np.unique_counts(hashes)
            for hashes in np.split(tokens.hashes().view(np.int64), tokens.offsets[1:-1])
        ]
        return {
            "n_terms": tokens.counts,
            "terms": [doc_terms.values for doc_terms in term_counts],
            "counts": [doc_terms.counts.astype(np.int32) for doc_terms in term_counts],
        }

    return with_text_columns(
        texts, count_terms, "n_terms long, terms array<long>, counts array<int>"
    ).drop("text")


def _assign_query_blocks(items: DataFrame, block_terms: int) -> DataFrame:
    """Return each item's distinct ``terms`` and ``block``. Only a block's last item can overflow ``block_terms``."""
    item_terms = _with_term_frequencies(
        items.select(F.col("item_id").cast("long"), "text")
    ).select("item_id", F.explode("terms"))
    queries = (
        item_terms.groupBy("item_id")
        .agg(F.collect_set("col").alias("terms"))
        .withColumn("all", F.lit(0))
    )
    weight = F.greatest(F.size("terms"), F.lit(_MIN_TERMS))
    with_totals = with_running_totals(
        range_partition(queries, ["all"], ["item_id"]),
        ["all"],
        ["item_id"],
        filled=weight,
    )
    return with_totals.select(
        "item_id",
        "terms",
        F.floor((F.col("filled") - weight) / block_terms).alias("block"),
    )
