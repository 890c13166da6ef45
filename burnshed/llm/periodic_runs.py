"""Detect periodic runs (word-level tandem repeats) in text, as produced by looping generators and spam.

Suffixes that are adjacent in the suffix array are merged with union-find in descending order of longest common prefix
(LCP), as in Kruskal's algorithm. Each set keeps its positions sorted. When a union at LCP L makes two positions
adjacent that are d <= L apart, the d + L words starting at the first have period d. This period is minimal, since a
smaller one would have put another position between the two. If the words preceding the two positions differ, the span
is a maximal run, and it is reported exactly once.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from burnshed.llm.texts import to_list_array, with_text_columns
from burnshed.llm.words import TokenizedTexts, counts_to_offsets, concat_ranges

MIN_RUN_WORDS = 12

_RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_BLOCK_POSITIONS = 512


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Add ``n_words``, ``runs`` (sorted by start, then period) and ``collapsed`` (the text with its runs collapsed).

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``, a ``length`` of at
    least ``min_words`` and a minimal ``period`` of at most half its length, and cannot be extended in either direction.
    Runs may overlap or be nested. ``collapsed`` drops every word that falls after the first period of any run, and
    joins the remaining words with single spaces.

    A null or empty text has no words and no runs, and collapses to the empty string. Texts of any length are searched
    in full, in O(n log² n) time. Rows are processed independently regardless of id, and empty input gives empty
    output. Existing columns with these three names are overwritten and all others are preserved. No shuffle is needed.
    """
    _validate_min_words(min_words)
    return with_text_columns(
        docs, lambda texts: _analyze_batch(texts, min_words), _RUNS_SCHEMA
    )


def trim_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Add ``trimmed`` (the words of ``collapsed`` with their original whitespace) and ``n_cut_words``.

    Each word is removed together with its preceding whitespace, so line breaks and indentation are preserved and a text
    without runs is returned byte for byte. Edge cases and existing columns with these two names are handled as in
    :func:`find_periodic_runs`.
    """
    _validate_min_words(min_words)
    return with_text_columns(
        docs,
        lambda texts: _trim_batch(texts, min_words),
        "trimmed string, n_cut_words long",
    )


def find_maximal_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return (start, length, period) for each run, sorted by start and period. The last symbol must be unique."""
    left, right, lcp = _find_suffix_neighbours(symbols, (min_length + 1) // 2)
    # A group of suffixes all preceded by the same symbol cannot start a run. This prunes most positions inside runs.
    group_ids = np.cumsum(left != np.roll(right, 1))
    candidates = np.flatnonzero(
        np.bincount(group_ids, symbols[left - 1] != symbols[right - 1])[group_ids]
    )
    edges = np.column_stack([left, right, lcp])[
        candidates[np.argsort(-lcp[candidates])]
    ]

    union_find, runs = _SuffixUnionFind(), []
    for first, second, length in edges.tolist():
        for start, next_start in union_find.unite(first, second):
            period = next_start - start
            if (
                min_length - length <= period <= length
                and symbols[start - 1] != symbols[next_start - 1]
            ):
                runs.append((start, period + length, period))
    return np.array(sorted(runs, key=itemgetter(0, 2)), np.int64).reshape(-1, 3)


def _validate_min_words(min_words: int) -> None:
    if min_words < 2:
        raise ValueError(f"A run has two words at least; got {min_words}.")


def _analyze_batch(texts: list[bytes], min_words: int) -> dict:
    words = TokenizedTexts.split(texts)
    tokens = words.spelled()
    runs, keep_mask = _find_batch_runs(words, tokens, min_words)
    kept_words = to_list_array(
        tokens.filter(keep_mask), counts_to_offsets(keep_mask)[words.offsets]
    )
    return {
        "n_words": words.counts,
        "runs": runs,
        "collapsed": pc.binary_join(kept_words, b" ").view(pa.string()),
    }


def _trim_batch(texts: list[bytes], min_words: int) -> dict:
    words = TokenizedTexts.split(texts)
    dropped = np.flatnonzero(~_find_batch_runs(words, words.spelled(), min_words)[1])
    mask = np.ones(len(words.data), bool)
    offsets = counts_to_offsets([len(text) + 1 for text in texts])
    mask[offsets] = mask[
        concat_ranges(
            words.ends[dropped - 1], words.ends[dropped] - words.ends[dropped - 1]
        )
    ] = False
    data = np.frombuffer(words.data, np.uint8)
    trimmed = pa.array(
        [
            data[start:end][mask[start:end]].tobytes()
            for start, end in pairwise(offsets)
        ],
        pa.binary(),
    )
    return {
        "trimmed": trimmed.view(pa.string()),
        "n_cut_words": np.diff(np.searchsorted(dropped, words.offsets)),
    }


def _find_batch_runs(
    words: TokenizedTexts, tokens: pa.Array, min_words: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's runs and a per-word keep mask that is False after the first period of any run."""
    n_texts = len(words.counts)
    text_ids = np.repeat(np.arange(n_texts), words.counts)
    # Give each text a disjoint symbol range and a unique sentinel, so the whole batch can be searched in one pass.
    token_ids = tokens.dictionary_encode().indices.to_numpy() + text_ids * len(tokens)
    symbols = np.insert(token_ids, words.offsets[1:], -1 - np.arange(n_texts))
    starts, lengths, periods = find_maximal_runs(symbols, min_words).T

    text_starts = words.offsets + np.arange(n_texts + 1)
    run_rows = np.searchsorted(text_starts, starts, side="right") - 1
    opened, closed = (
        np.bincount(starts - run_rows + span, minlength=len(tokens) + 1)
        for span in (periods, lengths)
    )
    runs = pa.StructArray.from_arrays(
        [starts - text_starts[run_rows], lengths, periods],
        ["start", "length", "period"],
    )
    return (
        to_list_array(runs, np.searchsorted(starts, text_starts)),
        np.cumsum(opened - closed)[:-1] == 0,
    )


def _find_suffix_neighbours(
    symbols: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the adjacent suffix array pairs with an LCP of at least ``min_lcp``, and their LCPs.

    The suffix array is built by prefix doubling, re-sorting only the suffixes that are still tied. ``levels[k]`` ranks
    suffixes by their first 2 ** k symbols, and each LCP is computed by binary lifting over these levels.
    """
    suffix_array = np.argsort(symbols)
    tied = np.arange(len(symbols))
    keys = symbols[suffix_array]
    ranks = np.zeros(len(symbols), np.int64)
    levels = []
    while tied.size:
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        positions = suffix_array[tied]
        keys = ranks[positions] * len(symbols) + ranks[positions + (1 << len(levels))]
        key_order = np.argsort(keys)
        suffix_array[tied], keys = positions[key_order], keys[key_order]
        levels.append(ranks.astype(np.int32))

    prefix_ranks = levels[min(min_lcp.bit_length(), len(levels)) - 1][suffix_array]
    candidates = np.flatnonzero(prefix_ranks[:-1] == prefix_ranks[1:])
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    lcp = np.zeros(len(candidates), np.int64)
    for power, level in reversed(list(enumerate(levels))):
        lcp += (level[left + lcp] == level[right + lcp]) * (1 << power)
    meets_min_lcp = lcp >= min_lcp
    return left[meets_min_lcp], right[meets_min_lcp], lcp[meets_min_lcp]


class _SuffixUnionFind:
    """Union-find over suffix positions that keeps the members of each set sorted."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}
        self._members: dict[int, _SortedPositionSet] = {}

    def unite(self, left: int, right: int) -> Iterator[tuple[int, int]]:
        """Merge the smaller set into the larger one and yield the pairs of positions that become adjacent."""
        small, large = sorted(
            (self._find(left), self._find(right)),
            key=lambda root: self._members[root].size,
        )
        self._parents[small] = large
        moved = list(self._members.pop(small))
        for prev_moved, position, next_moved in zip(
            [None, *moved], moved, [*moved[1:], None]
        ):
            predecessor, successor = self._members[large].add(position)
            if predecessor != prev_moved:
                yield predecessor, position
            if successor is not None and (next_moved is None or successor < next_moved):
                yield position, successor

    def _find(self, position: int) -> int:
        while position in self._parents:
            position = self._parents[position]
        if position not in self._members:
            self._members[position] = _SortedPositionSet(position)
        return position


class _SortedPositionSet:
    """A sorted set stored in small blocks, so that an insert shifts one block rather than the whole set."""

    def __init__(self, position: int) -> None:
        self._blocks, self.size = [[position]], 1

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(self._blocks)

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Insert a position and return its predecessor and successor, each None if absent."""
        block_index = max(bisect(self._blocks, position, key=itemgetter(0)) - 1, 0)
        block = self._blocks[block_index]
        next_blocks = self._blocks[block_index + 1 : block_index + 2]
        index = bisect(block, position)
        predecessor = block[index - 1] if index else None
        successor = (
            block[index]
            if index < len(block)
            else next_blocks[0][0] if next_blocks else None
        )
        block.insert(index, position)
        if len(block) == 2 * _BLOCK_POSITIONS:
            self._blocks[block_index : block_index + 1] = (
                block[:_BLOCK_POSITIONS],
                block[_BLOCK_POSITIONS:],
            )
        self.size += 1
        return predecessor, successor
