import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from burnshed.llm.lexical_search import Bm25, TermIndex, rank_documents
from burnshed.llm.queries import benchmark_hits
from burnshed.llm.statements import BENCHMARK_HITS_SQL
from burnshed.llm.term_sharing import SharingGraph
from tests.helpers import assert_frames_equal
from tests.llm.samples import (
    CUMULATIVE_WEIGHTS,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
)


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def search_brute_force(docs, items, top_k=50, k1=20, b=50):
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    total_length = sum(tf.total() for _, tf in term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(term_freqs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    query_terms, hits = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(terms(text))
    for item_id, query in query_terms.items():
        scores = []
        for doc_id, tf in term_freqs:
            length_norm = 100 - b + b * tf.total() * len(term_freqs) // total_length
            score = sum(
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term in query & tf.keys()
            )
            scores += [(doc_id, score)] * (score > 0)
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [(item_id, rank, *hit) for rank, hit in enumerate(scores[:top_k], 1)]
    return Counter(hits)


def queries(spark, rows, *extra_columns):
    return documents(spark, rows, *extra_columns).withColumnRenamed("doc_id", "item_id")


def collect_hits(hits):
    return Counter(map(tuple, hits.collect()))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11)), min_size=1, max_size=25),
    st.integers(0, 1_000),
)
def test_sharing_graph_sums_each_query_term_once(term_sets, seed):
    rng = np.random.default_rng(seed)
    doc_fractions = rng.random(12) ** 3
    impacts = rng.integers(1, 10**9, (12, 30)) * (rng.random((12, 30)) < 0.5)
    term_ids, doc_ids = np.nonzero(impacts)
    totals = SharingGraph.mine(term_sets, doc_fractions).totals(
        term_ids, doc_ids, impacts[term_ids, doc_ids], 30
    )
    assert totals.tolist() == [
        impacts[list(query)].sum(axis=0).tolist() for query in term_sets
    ]


def test_sharing_graph_reuses_nested_term_sets():
    graph = SharingGraph.mine(
        [{0, 1, 2, 3, 4}, {0, 1, 2, 3, 5}, {0, 1, 6}, {0, 1, 7}], [0.9] * 8
    )
    assert graph.children == ([], [0], [1], [1], [0], [0])
    assert np.diff(graph.reader_offsets).tolist() == [1] * 8


def test_sharing_graph_reduces_posting_additions():
    rng = random.Random(0)
    vocabulary = range(len(CUMULATIVE_WEIGHTS))
    term_sets = [
        set(rng.choices(vocabulary, cum_weights=CUMULATIVE_WEIGHTS, k=40))
        for _ in range(300)
    ]
    doc_fractions = 1 - np.exp(
        -300 * np.diff(CUMULATIVE_WEIGHTS, prepend=0) / CUMULATIVE_WEIGHTS[-1]
    )
    naive_cost = sum(doc_fractions[list(query)].sum() for query in term_sets)
    assert (
        np.diff(SharingGraph.mine(term_sets, doc_fractions).reader_offsets)
        @ doc_fractions
        < 0.6 * naive_cost
    )


def test_hits_match_brute_force_regardless_of_block_size(spark, cluster_sized):
    docs = [(n, prose(5 + n % 90, n % 170) + " everywhere") for n in range(400)]
    items = [(n, prose(1 + 7 * (n % 9), 1_000 + n) + " Everywhere") for n in range(30)]
    index = TermIndex.of(documents(spark, docs))
    assert collect_hits(index.search(queries(spark, items))) == search_brute_force(
        docs, items
    )
    small_block_hits = index.search(
        queries(spark, items), 3, Bm25(12, 75), block_terms=400
    )
    assert collect_hits(small_block_hits) == search_brute_force(docs, items, 3, 12, 75)


def test_saved_segments_rank_like_a_single_index(spark, tmp_path):
    docs = [(n, prose(5 + n, n)) for n in range(90)]
    segments = {
        str(tmp_path / name): rows
        for name, rows in (("old", docs[:70]), ("new", docs[70:]), ("none", []))
    }
    for path, rows in segments.items():
        TermIndex.of(documents(spark, rows)).save(path)
    items = [(n, prose(12, 500 + n)) for n in range(5)]
    assert collect_hits(
        TermIndex.load(spark, *segments, *segments).search(queries(spark, items))
    ) == search_brute_force(docs, items)
    with pytest.raises(FileNotFoundError, match="absent"):
        TermIndex.load(spark, *segments, str(tmp_path / "absent"))


def test_breaks_ties_by_lowest_doc_id_across_batches_and_tasks(spark):
    docs = [
        (n * 7_919 % 40_009, "same words" if n % 3 else "other") for n in range(40_000)
    ]
    items = [(1, "words"), (2, "other, same")]
    assert collect_hits(
        rank_documents(documents(spark, docs), queries(spark, items))
    ) == search_brute_force(docs, items)


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = [*make_edge_case_rows(), (None, prose(40, 1))]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(40, 1)),
        (20, prose(40, 1)),
        (21, "one"),
        (21, "two_spaces"),
    ]
    items += [(None, prose(9, 4)), (22, "unheard-of"), (23, prose(100_000, 5))]
    colliding_columns = ("terms", "counts", "score", "block", "rank")
    hits = rank_documents(
        documents(spark, docs, *colliding_columns),
        queries(spark, items, *colliding_columns),
    )
    assert collect_hits(hits) == search_brute_force(docs, items)


def test_term_in_every_document_returns_no_hits(spark):
    assert (
        rank_documents(
            documents(spark, enumerate(["the"] * 600)), queries(spark, [(1, "the")])
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_documents_or_queries(spark, docs, items):
    hits = rank_documents(documents(spark, docs), queries(spark, items))
    assert (hits.count(), hits.columns) == (0, ["item_id", "rank", "doc_id", "score"])


def test_job_matches_reference_sql(spark, data_dir, corpus_sql):
    assert_frames_equal(
        benchmark_hits(spark, data_dir),
        corpus_sql(BENCHMARK_HITS_SQL),
        ["item_id", "rank"],
        0,
    )
