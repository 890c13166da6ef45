"""PartEnum signatures (Arasu, Ganti and Kaushik 2006) and exact verification of sets that share a signature."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np

from burnshed.llm.words import splitmix64, counts_to_offsets, concat_ranges

# Narrower bands put more sets in two bands, while wider bands need more partitions. This factor minimizes the cost.
_BAND_GROWTH = 1.4
_MAX_SET_SIZE = 1 << 31


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme in which any two sets with Jaccard similarity of at least ``threshold`` share a signature.

    Sets are banded by size, and the band of a pair's smaller set bounds the pair's Hamming distance. Each band splits
    the shingle space into enough partitions that at least one contains no more than ``spoilt`` differences. Each
    partition is split again into ``parts`` parts, and every subset that omits ``spoilt`` of them yields a signature:
    the hash of the set's shingles in that subset.
    """

    threshold: float = 0.9
    parts: int = 3
    spoilt: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 <= self.spoilt < self.parts:
            raise ValueError(
                f"The threshold must lie in (0, 1], and a subset must keep a part; got {self}."
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def signatures(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated signatures of all sets and each set's start offset.

        Each set gets signatures for its own band and for the band of its smallest possible match. Bands whose sets are
        so small that only identical sets can meet the threshold are skipped.
        """
        numerator, denominator = self.ratio
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        bands = np.searchsorted(
            self._band_tops,
            np.column_stack([-(-sizes * numerator // denominator), sizes]),
        )
        max_distances = self._band_tops[bands] * (denominator - numerator) // numerator
        needs_signatures = (
            (max_distances > 0)
            & (np.diff(bands, prepend=-1) > 0)
            & (sizes > 0)[:, None]
        )
        set_indices = np.nonzero(needs_signatures)[0]
        bands = bands[needs_signatures]
        n_partitions = max_distances[needs_signatures] // (self.spoilt + 1) + 1

        shingles = np.concatenate(sets).view(np.uint64)[
            concat_ranges(counts_to_offsets(sizes)[set_indices], sizes[set_indices])
        ]
        part_offsets = counts_to_offsets(n_partitions * self.parts)
        part_indices = (shingles >> np.uint64(33)).view(np.int64) * np.repeat(
            np.diff(part_offsets), sizes[set_indices]
        ) >> 31
        part_hashes = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(
            part_hashes,
            part_indices + np.repeat(part_offsets[:-1], sizes[set_indices]),
            shingles,
        )

        subsets = list(combinations(range(self.parts), self.parts - self.spoilt))
        projections = (
            part_hashes.reshape(-1, self.parts)[:, subsets].sum(axis=2).ravel()
        )
        salts = splitmix64(
            concat_ranges(bands << 48, n_partitions * len(subsets)).view(np.uint64)
        )
        counts = np.bincount(
            set_indices, n_partitions * len(subsets), len(sets)
        ).astype(np.int64)
        return (projections + salts).view(np.int64), counts_to_offsets(counts)

    def link(
        self, sets: Sequence[np.ndarray], groups: np.ndarray, n_probes: int
    ) -> np.ndarray:
        """Merge the ``groups`` of similar sets in a tile. Sets already in the same group are not compared."""
        groups = groups.copy()
        for probe, matches, _ in self._similar(sets, groups, n_probes):
            groups_to_merge = np.append(groups[matches], groups[probe])
            groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
        return groups

    def pairs(
        self, sets: Sequence[np.ndarray], ids: np.ndarray, n_probes: int
    ) -> dict[str, list]:
        """Return all similar pairs in a tile as ``one`` (lower id), ``other`` and their Jaccard ``similarity``."""
        columns = {"one": [], "other": [], "similarity": []}
        for probe, matches, similarities in self._similar(sets, ids, n_probes):
            columns["one"] += np.minimum(ids[probe], ids[matches]).tolist()
            columns["other"] += np.maximum(ids[probe], ids[matches]).tolist()
            columns["similarity"] += similarities.tolist()
        return columns

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The maximum set size in each band. Similar sets always fall in the same or adjacent bands."""
        (numerator, denominator), bounds = self.ratio, [1]
        while (bound := bounds[-1]) < _MAX_SET_SIZE:
            bounds.append(
                max(
                    bound + 1,
                    int(bound * _BAND_GROWTH),
                    bound * denominator // numerator,
                )
            )
        return np.array(bounds)

    def _similar(
        self, sets: Sequence[np.ndarray], groups: np.ndarray, n_probes: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe, the similar sets in other groups that share a signature with it, and their similarities."""
        numerator, denominator = self.ratio
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = _RankEncodedRows(np.concatenate(sets), counts_to_offsets(sizes))
        signatures = _RankEncodedRows(*self.signatures(sets))
        max_overlaps = shingles.shared_counts()
        pending = np.arange(len(sets)) >= n_probes % len(sets)
        # Probe sets with the fewest unique shingles first, since their matches eliminate the most later comparisons.
        for probe in np.argsort((sizes - max_overlaps)[:n_probes], kind="stable"):
            pending[probe] = False
            min_overlaps = -(
                -numerator * (sizes + sizes[probe]) // (numerator + denominator)
            )
            is_candidate = (
                pending
                & (groups != groups[probe])
                & (np.minimum(max_overlaps, max_overlaps[probe]) >= min_overlaps)
            )
            if not is_candidate.any():
                continue
            candidates = np.flatnonzero(is_candidate)
            candidates = candidates[signatures.overlaps(probe, candidates) > 0]
            overlaps = shingles.overlaps(probe, candidates)
            if (is_similar := overlaps >= min_overlaps[candidates]).any():
                yield probe, candidates[is_similar], (
                    overlaps / (sizes[probe] + sizes[candidates] - overlaps)
                )[is_similar]


class _RankEncodedRows:
    """Rows of distinct values, encoded as dense ranks so membership can be tested with a boolean lookup table."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        _, self._ranks, self._holders = np.unique(
            values, return_inverse=True, return_counts=True
        )
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._marked = np.zeros(len(self._holders), bool)

    def shared_counts(self) -> np.ndarray:
        """Count the values in each row that also appear in another row."""
        return _row_sums((self._holders > 1)[self._ranks], self._sizes)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of ``row`` with each of ``other_rows``."""
        row_ranks = self._ranks[
            self._starts[row] : self._starts[row] + self._sizes[row]
        ]
        sizes = self._sizes[other_rows]
        self._marked[row_ranks] = True
        hits = self._marked[self._ranks[concat_ranges(self._starts[other_rows], sizes)]]
        self._marked[row_ranks] = False
        return _row_sums(hits, sizes)


def _row_sums(flags: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(flags)[counts_to_offsets(sizes)])
