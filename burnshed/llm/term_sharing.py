"""Factor term sets shared by multiple queries into a DAG so that their partial scores are computed once."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from burnshed.llm.words import counts_to_offsets, concat_ranges

# Approximate cost of adding one posting to an accumulator, relative to adding one entry of a completed accumulator.
_POSTING_COST = 16


@dataclass(frozen=True)
class SharingGraph:
    """A DAG of partial sums. Each node sums a set of terms and earlier nodes; the last nodes are the queries.

    Term ids start at 0. Term ``t`` is an input to the nodes ``readers[reader_offsets[t]:reader_offsets[t + 1]]``.
    """

    queries: int
    children: tuple[list[int], ...]
    readers: np.ndarray
    reader_offsets: np.ndarray

    @classmethod
    def mine(
        cls, queries: Sequence[Collection[int]], doc_fractions: Sequence[float]
    ) -> SharingGraph:
        """Build the graph for ``queries``. ``doc_fractions`` is the fraction of documents containing each term."""
        num_terms = len(doc_fractions)
        nodes = _factor_shared_terms(
            queries, [_POSTING_COST * fraction for fraction in doc_fractions]
        )
        operands = np.fromiter(chain.from_iterable(nodes), np.int64)
        node_ids = np.repeat(np.arange(len(nodes)), [len(node) for node in nodes])
        term_ids = operands[operands < num_terms]
        return cls(
            len(queries),
            tuple(
                [operand - num_terms for operand in node if operand >= num_terms]
                for node in nodes
            ),
            node_ids[operands < num_terms][np.argsort(term_ids)],
            counts_to_offsets(np.bincount(term_ids, minlength=num_terms)),
        )

    def totals(
        self,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        num_docs: int,
    ) -> np.ndarray:
        """Sum (term, document, impact) postings into a score matrix with a row per query and ``num_docs`` columns.

        Each node has one accumulator over the documents, computed once regardless of how many queries use it.
        """
        starts = self.reader_offsets[terms]
        fan_out = self.reader_offsets[terms + 1] - starts
        sums = np.zeros((len(self.children), num_docs), np.int64)
        flat_indices = self.readers[
            concat_ranges(starts, fan_out)
        ] * num_docs + np.repeat(documents, fan_out)
        np.add.at(sums.reshape(-1), flat_indices, np.repeat(impacts, fan_out))
        for node, children in enumerate(self.children):
            for child in children:
                sums[node] += sums[child]
        return sums[len(sums) - self.queries :]


def _factor_shared_terms(
    queries: Sequence[Collection[int]], costs: list[float]
) -> list[set[int]]:
    """Return the shared sets followed by the rewritten queries. Shared set ``n`` is operand ``len(costs) + n``.

    Greedily pairs the operand that has the highest redundant cost with the partner that saves the most. The
    intersection of all queries containing that pair becomes a shared set, which is then treated as a regular operand.
    """
    queries, costs, shared_sets, queries_by_operand = (
        [set(query) for query in queries],
        list(costs),
        [],
        defaultdict(set),
    )
    for query_id, query in enumerate(queries):
        for term in query:
            queries_by_operand[term].add(query_id)

    def redundant_cost(operand: int) -> float:
        return (len(queries_by_operand[operand]) - 1) * costs[operand]

    # A pair must cost more than reading its sum, so cheap terms are only factored out together with expensive ones.
    expensive = [
        {term for term in query if costs[term] > 0.5 and redundant_cost(term)}
        for query in queries
    ]
    heap = sorted((-redundant_cost(term), term) for term in set().union(*expensive))
    while heap:
        _, operand = heapq.heappop(heap)
        pair_counts = Counter(
            chain.from_iterable(
                expensive[query_id] - {operand}
                for query_id in queries_by_operand[operand]
            )
        )
        savings = (
            (n - 1) * (costs[operand] + costs[other]) - n - 1
            for other, n in pair_counts.items()
        )
        best_saving, partner = max(zip(savings, pair_counts), default=(0, None))
        if best_saving <= 0:
            continue
        query_ids, node = queries_by_operand[operand] & queries_by_operand[
            partner
        ], len(costs)
        common_operands = set.intersection(
            *(queries[query_id] for query_id in query_ids)
        )
        for common_operand in common_operands:
            queries_by_operand[common_operand] -= query_ids
        for operands in chain.from_iterable(
            (queries[query_id], expensive[query_id]) for query_id in query_ids
        ):
            operands -= common_operands
            operands.add(node)
        shared_sets.append(common_operands)
        costs.append(1)
        queries_by_operand[node] = query_ids
        for candidate in (operand, node):
            heapq.heappush(heap, (-redundant_cost(candidate), candidate))
    return [*shared_sets, *queries]
