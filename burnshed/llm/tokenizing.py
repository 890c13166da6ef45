"""Encode texts as token ids, packed as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from burnshed.llm.words import build_byte_class_table, counts_to_offsets, span_hashes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each batch copies the segment cache once, so use larger batches than the default to amortize the cost.
TOKENIZER_BATCH_BYTES = 1 << 20

# (token ids, offsets): the offsets hold the start of each text's ids, followed by the end of the last text's.
EncodedBatch = tuple[np.ndarray, np.ndarray]

_WORDS_PER_CALL = 256
_SEGMENT_START_PATTERN = rb"[\x20\x09-\x0D.,!?;:]"
_SPACE, _PUNCTUATION, _ALPHANUMERIC = 1, 2, 3
_BYTE_CLASSES = build_byte_class_table(
    rb"[\x20\x09-\x0D]", _SEGMENT_START_PATTERN, rb"[0-9A-Za-z]", rb"[\x21-\x7E]"
)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class SegmentCache:
    """Encodes texts segment by segment (mostly words), caching the token ids of about ``limit`` distinct segments.

    Segments are looked up by hash. On a hash collision, the batch is encoded without the cache.
    """

    def __init__(
        self,
        encode_segments: Callable[[list[bytes]], EncodedBatch],
        limit: int = 1 << 20,
    ) -> None:
        self._encode_segments = encode_segments
        self._limit = limit
        self._forget()

    def encode(
        self, texts: Sequence[bytes], mark_segment_starts: Callable[[bytes], np.ndarray]
    ) -> EncodedBatch:
        """Encode a batch of texts. ``mark_segment_starts`` returns a mask of the bytes that start a segment."""
        data = b"".join(texts)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        is_boundary = np.append(mark_segment_starts(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = _to_binary_array(data, boundaries)
        entries = self._enter(
            segments, span_hashes(data, boundaries[:-1], np.diff(boundaries))
        )
        collision_free = self._segments.take(entries).equals(segments)
        _, byte_offsets, ids = (
            self._ids.take(entries) if collision_free else self._packed_ids(segments)
        ).buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int64)[
                np.searchsorted(boundaries, text_offsets)
            ]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(ids, TOKEN_ID_DTYPE, offsets[-1]), offsets

    def _forget(self) -> None:
        self._table = np.zeros(2 << self._limit.bit_length(), np.int32)
        self._hashes = np.zeros(1, np.uint64)
        self._segments = self._ids = pa.array([b""], pa.large_binary())

    def _enter(self, segments: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each segment's cache entry index, encoding and inserting any cache misses."""
        if len(self._hashes) > self._limit:
            self._forget()
        slots = hashes.view(np.int64) & (len(self._table) - 1)
        entries = self._table[slots]
        misses = np.flatnonzero(self._hashes[entries] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        self._table[slots[misses]] = entries[misses] = len(self._hashes) + inverse
        new_segments = segments.take(misses[first_indices])
        self._hashes = np.concatenate([self._hashes, new_hashes])
        self._segments = pa.concat_arrays([self._segments, new_segments])
        self._ids = pa.concat_arrays([self._ids, self._packed_ids(new_segments)])
        return entries

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        ids, offsets = self._encode_segments(segments.to_pylist())
        return _to_binary_array(
            ids.astype(TOKEN_ID_DTYPE).tobytes(), offsets * TOKEN_ID_DTYPE.itemsize
        )


class DocumentEncoder:
    """A ``tokenizers`` wrapper that appends ``end_id`` to each document and adds no other special tokens.

    The vocabulary file is read once and serialized with the job. Byte-level BPE never merges across the start of
    whitespace or of punctuation after a word, so each distinct word is encoded only once per task. The result is
    identical to encoding the full text. Other tokenizer types encode the full text directly.
    """

    def __init__(self, path: str | Path, end_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        self._by_word = _splits_at_word_boundaries(json.loads(self._definition))
        self.highest_id = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each text. Texts must be valid UTF-8."""
        if self._by_word:
            ids, offsets = self._cache.encode(texts, _mark_word_starts)
            ids_per_text = (ids[start:end] for start, end in pairwise(offsets.tolist()))
        else:
            encodings = self._tokenizer.encode_batch_fast(
                [text.decode() for text in texts], add_special_tokens=False
            )
            ids_per_text = (
                np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings
            )
        return [text_ids.tobytes() + self._end for text_ids in ids_per_text]

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_cache")
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> SegmentCache:
        tokenizer = self._tokenizer
        token_lengths = np.zeros(self.highest_id + 1, np.int64)
        vocabulary = tokenizer.get_vocab()
        token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

        def encode_words(words: list[bytes]) -> EncodedBatch:
            # Concatenate words wherever the tokenizer is guaranteed to split them again, which avoids most calls.
            data = b"".join(words)
            word_offsets = counts_to_offsets(list(map(len, words)))
            starts_chunk = ~_mark_word_starts(data)[word_offsets[:-1]]
            starts_chunk[::_WORDS_PER_CALL] = True
            chunks = [
                data[start:end].decode()
                for start, end in pairwise(
                    [*word_offsets[:-1][starts_chunk].tolist(), len(data)]
                )
            ]
            encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings),
                TOKEN_ID_DTYPE,
            )
            return ids, np.searchsorted(
                counts_to_offsets(token_lengths[ids]), word_offsets
            )

        return SegmentCache(encode_words)


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_affixes = config["model"].get("continuing_subword_prefix") or config[
        "model"
    ].get("end_of_word_suffix")
    may_span_words = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or not token["content"].isascii()
        or re.search(_SEGMENT_START_PATTERN, token["content"].encode())
        for token in config["added_tokens"]
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_affixes
        or may_span_words
    )


def _mark_word_starts(data: bytes) -> np.ndarray:
    """Mark whitespace after a known non-whitespace character, and punctuation after an ASCII letter or digit."""
    padded = b"   " + data
    values = np.frombuffer(padded, np.uint8)
    byte_classes = np.frombuffer(padded.translate(_BYTE_CLASSES), np.uint8)
    current = byte_classes[3:]
    previous = byte_classes[2:-1]
    # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    after_non_space = (previous > _SPACE) | (values[1:-2] > 0xC2) | (values[:-3] > 0xE3)
    return (current == _SPACE) & after_non_space | (current == _PUNCTUATION) & (
        previous == _ALPHANUMERIC
    )
