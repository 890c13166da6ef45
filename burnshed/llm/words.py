"""Vectorized tokenization, word hashing and n-gram hashing for batches of UTF-8 texts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of its first matching pattern, or 0. A word is a run of one nonzero class."""
    matches = (
        [n for n, pattern in enumerate(patterns, 1) if re.match(pattern, bytes([byte]))]
        for byte in range(256)
    )
    return bytes(class_ids[0] if class_ids else 0 for class_ids in matches)


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
ALPHANUMERIC_OR_PUNCTUATION = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09\x0B-\x0D]"
)

# Words up to this length are hashed in vectorized 8-byte blocks; longer words are rare and are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijective mixing function on unsigned 64-bit integers."""
    values = values + _GOLDEN_RATIO
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``starts[i]:starts[i] + counts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words ``offsets[t]:offsets[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: Sequence[bytes], class_table: bytes = NON_SPACE, lower: bool = False
    ) -> TokenizedTexts:
        """Tokenize a batch of texts into words. ``lower`` lowercases ASCII letters only."""
        data = b" ".join([b"", *texts, b""])
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_indices = np.flatnonzero(byte_classes[boundaries])
        starts = boundaries[start_indices]
        offsets = np.searchsorted(
            starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(
            data.lower() if lower else data,
            starts,
            boundaries[start_indices + 1],
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spelled(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_separators = pa.BinaryArray.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        lengths = self.ends - self.starts
        return span_hashes(
            self.data,
            self.starts,
            lengths if prefix_bytes is None else np.minimum(lengths, prefix_bytes),
        )


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data`` defined by ``starts`` and ``lengths``."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > offset)
        block = (
            uint64_view[starts[remaining] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
        )
        hashes[remaining] = splitmix64(splitmix64(hashes[remaining]) ^ block)
    for index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def hash_word_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every sliding window (n-gram) of ``width`` words, without crossing text boundaries.

    Returns the hashes, the index of each window's first word, and the offsets of each text's windows.
    """
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    window_starts = concat_ranges(offsets[:-1], window_counts)
    rolling_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for step in range(width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += hashes[step : step + len(rolling_hashes)]
    return (
        splitmix64(rolling_hashes[window_starts]),
        window_starts,
        counts_to_offsets(window_counts),
    )
