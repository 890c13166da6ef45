"""Shingle sets, bottom-k sketches, and similarity comparison of a bounded block of sets within one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np

from burnshed.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    hash_word_windows,
)

_MISSING_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate threshold and sketch parameters.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. A sketch retains the ``sketch_size`` lowest hashes of a set. The sketch filters have a false negative
    rate below ``miss_chance`` for a pair exactly at the threshold, and a far lower rate for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.slack >= self.sketch_size
        ):
            raise ValueError(
                f"The threshold must lie in (0, 1], and the sketch be large enough for it; got {self}."
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), which avoids rounding errors for pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @cached_property
    def slack(self) -> int:
        """The maximum number of hashes in a near-duplicate pair's union sketch that may occur in only one set."""
        size = self.sketch_size
        mismatch_prob = 1 - self.threshold
        tail_prob = 0.0
        for count in range(size, 0, -1):
            tail_prob += (
                math.comb(size, count)
                * mismatch_prob**count
                * self.threshold ** (size - count)
            )
            if tail_prob > self.miss_chance:
                return count
        return 0


def compute_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under ``width`` words is a single shingle."""
    words = TokenizedTexts.split(texts, lower=True)
    hashes = words.hashes()
    shingles, _, offsets = hash_word_windows(hashes, words.offsets, width)
    sets = []
    for (start, end), (word_start, word_end) in zip(
        pairwise(offsets.tolist()), pairwise(words.offsets.tolist())
    ):
        text_shingles = shingles[start:end]
        if 0 < (num_words := word_end - word_start) < width:
            text_shingles = hash_word_windows(
                hashes[word_start:word_end], np.array([0, num_words]), num_words
            )[0]
        ordered = np.sort(text_shingles.view(np.int64))
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets


def link_block(
    sets: Sequence[np.ndarray],
    groups: np.ndarray,
    probes: int,
    similarity: SimilaritySettings,
) -> np.ndarray:
    """Merge the ``groups`` of near-duplicate sets and return the lowest id in each set's merged group.

    The first ``probes`` sets are compared with the remaining sets, or with each other if none remain.
    Pairs already in the same group are skipped, so a block of near duplicates takes linear time.
    """
    block = _ComparisonBlock(sets, similarity)
    groups = groups.copy()
    for probe in range(probes):
        first_candidate = probes if probes < len(sets) else probe + 1
        candidates = first_candidate + np.flatnonzero(
            groups[first_candidate:] != groups[probe]
        )
        for candidate_filter in (block.overlapping, block.estimated_alike, block.alike):
            if len(candidates):
                candidates = candidates[candidate_filter(probe, candidates)]
        if len(candidates):
            matched_groups = np.append(groups[candidates], groups[probe])
            groups[np.isin(groups, matched_groups)] = matched_groups.min()
    return groups


class _ComparisonBlock:
    """Three similarity filters of increasing cost. Hashes are replaced by their ranks within the block."""

    def __init__(
        self, sets: Sequence[np.ndarray], similarity: SimilaritySettings
    ) -> None:
        self._similarity = similarity
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._offsets = counts_to_offsets(self._sizes)
        distinct_hashes, self._members = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._marked = np.zeros(len(distinct_hashes), bool)

        self._retained = np.minimum(self._sizes, similarity.sketch_size)
        values = self._members[concat_ranges(self._offsets[:-1], self._retained)]
        self._sketches = np.full((len(sets), similarity.sketch_size), _MISSING_HASH)
        self._sketches[np.arange(similarity.sketch_size) < self._retained[:, None]] = (
            values
        )
        self._postings = np.repeat(np.arange(len(sets)), self._retained)[
            np.argsort(values)
        ]
        self._list_offsets = counts_to_offsets(
            np.bincount(values, minlength=len(distinct_hashes))
        )

    def overlapping(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of candidates that pass the size filter and appear in enough of the probe's posting lists."""
        values = self._sketches[probe, : self._retained[probe]]
        starts = self._list_offsets[values]
        postings = self._postings[
            concat_ranges(starts, self._list_offsets[values + 1] - starts)
        ]
        overlaps = np.bincount(postings, minlength=len(self._sizes))[candidates]
        sizes = self._sizes[candidates]
        probe_size = self._sizes[probe]
        passes_size_filter = self._reaches_threshold(
            np.minimum(sizes, probe_size), np.maximum(sizes, probe_size)
        )
        return passes_size_filter & (
            overlaps >= max(len(values) - self._similarity.slack, 1)
        )

    def estimated_alike(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of candidates that share enough of the pair's union sketch, a uniform sample of the union."""
        k = self._similarity.sketch_size
        merged = np.sort(
            np.hstack(
                [
                    self._sketches[candidates],
                    np.broadcast_to(self._sketches[probe], (len(candidates), k)),
                ]
            )
        )
        is_duplicate = np.diff(merged, prepend=-1) == 0
        in_union_sketch = (merged != _MISSING_HASH) & (
            np.cumsum(~is_duplicate, axis=1) <= k
        )
        shared = (in_union_sketch & is_duplicate).sum(axis=1)
        sampled = (in_union_sketch & ~is_duplicate).sum(axis=1)
        return sampled - shared <= self._similarity.slack

    def alike(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of candidates whose exact Jaccard similarity to the probe meets the threshold."""
        probe_set = self._members[self._offsets[probe] : self._offsets[probe + 1]]
        sizes = self._sizes[candidates]
        self._marked[probe_set] = True
        hits = self._marked[
            self._members[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._marked[probe_set] = False
        intersection_sizes = np.add.reduceat(
            hits, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return self._reaches_threshold(
            intersection_sizes, len(probe_set) + sizes - intersection_sizes
        )

    def _reaches_threshold(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        numerator, denominator = self._similarity.ratio
        return denominator * counts >= numerator * totals
