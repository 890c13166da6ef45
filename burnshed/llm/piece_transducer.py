"""SentencePiece encoding and decoding. Encoding finds the shortest path through a weighted finite-state transducer.

A model is compiled into a single transducer from bytes to piece ids:

- The normaliser applies the character map and maps spaces to the word-start marker. After composition with the pieces,
  their markers therefore match spaces.
- The pieces form a trie. The state at the end of a piece emits its id and weight, and returns to the start state.
- Every byte has its own fallback arc, weighted so that it is never taken where a piece matches. In a model without byte
  fallback, each run of these arcs emits a single unknown piece.

Weights are summed along a path and the minimum-weight path is chosen (the tropical semiring). In a unigram model, a
piece's weight is its negated score. BPE scores are merge priorities and are not additive. However, a piece sequence is
the BPE tokenization if and only if every adjacent pair is stable, meaning that BPE applied to the pair alone reproduces
it (Berglund, Martens and van der Merwe 2024, "Constructing a BPE Tokenization DFA"). A piece therefore has zero weight
if it forms a stable pair with its predecessor and infinite weight otherwise, so the shortest path matches BPE merging.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.llm.piece_model import PieceModel
from burnshed.llm.piece_normaliser import PieceNormaliser
from burnshed.llm.texts import limit_arrow_batch_size, to_list_array, with_text_columns
from burnshed.llm.tokenizing import TOKENIZER_BATCH_BYTES, EncodedBatch, SegmentCache
from burnshed.llm.words import counts_to_offsets

_NO_PIECE = -1
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_PAIR_CACHE_SIZE = 500_000
_DECODE_BATCH_IDS = 1 << 17


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, the piece ids of each full text, without BOS or EOS tokens.

    A null or empty text has no pieces, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, so
    duplicate rows and null ids pass through. An existing ``ids`` column is overwritten and all others are preserved.
    """
    transducer = PieceTransducer(model)

    def encode(texts: list[bytes]) -> dict[str, pa.Array]:
        ids, offsets = transducer.encode(texts)
        return {"ids": to_list_array(ids.astype(np.int32), offsets)}

    return with_text_columns(docs, encode, "ids array<int>", TOKENIZER_BATCH_BYTES)


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text decoded from each row's ``ids``.

    With byte fallback this equals the original text, except that normalisation is not reversed: a word-start marker
    decodes to a space. Null lists, null ids and control pieces produce no text. Out-of-vocabulary ids decode as the
    unknown piece, and fallback bytes that are invalid UTF-8 as U+FFFD.
    """
    # Surfaces for the first piece of a text, without the prefix space added by the normaliser.
    stripped = [
        surface.removeprefix(model.prefix) if text else surface
        for surface, text in zip(model.surfaces, model.texts)
    ]
    surfaces = pa.array(model.surfaces + stripped, pa.binary())
    vocab_size = len(stripped)
    unk_id = model.unknown_id
    has_surface = np.array([bool(surface) for surface in model.surfaces])

    def decode_chunk(lists: pa.ListArray) -> list[str]:
        flat_ids = lists.flatten()
        ids = flat_ids.fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id)
        emitted = np.flatnonzero(
            has_surface[ids] & flat_ids.is_valid().to_numpy(zero_copy_only=False)
        )
        ids = ids[emitted]
        offsets = np.searchsorted(
            emitted, counts_to_offsets(lists.value_lengths().fill_null(0))
        )
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        texts = pc.binary_join(to_list_array(surfaces.take(ids), offsets), b"")
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def decode(lists: pa.Array) -> pa.Array:
        chunk_ids = np.cumsum(lists.value_lengths().fill_null(0)) // _DECODE_BATCH_IDS
        bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(lists)]
        return pa.concat_arrays(
            [
                pa.array(decode_chunk(lists[lo:hi]), pa.string())
                for lo, hi in pairwise(bounds)
            ]
        )

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))


class PieceTransducer:
    """A compiled model. Composition is vectorized over many short text segments, advancing each one byte per step."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normalise = PieceNormaliser(model)
        prefixes = sorted(
            {piece[:end] for piece in model.ids for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._arcs_from = np.array(
            [(states[prefix[:-1]], prefix[-1]) for prefix in prefixes[1:]], np.int32
        )
        self._output = np.array(
            [model.ids.get(prefix, _NO_PIECE) for prefix in prefixes], np.int32
        )

        # Without byte fallback, the fallback arcs get placeholder ids past the end of the vocabulary.
        n_placeholders = 256 - len(model.byte_ids)
        self._texts = model.texts + [""] * n_placeholders
        self._size = np.array(
            [len(surface) for surface in model.surfaces] + [1] * n_placeholders,
            np.int32,
        )
        self._byte_piece = np.array(
            model.byte_ids or range(len(model.texts), len(self._texts)), np.int32
        )

        self._weight = (
            np.zeros(len(self._texts))
            if model.is_bpe
            else -np.pad(model.scores, (0, n_placeholders))
        )
        self._weight[self._byte_piece] = self._weight.max() + model.UNKNOWN_PENALTY
        self._weight[self._byte_piece[_CONTINUATION_BYTES]] = 0

        # If two bytes are never adjacent within a piece, no piece can span them, so the input can be split there.
        self._apart = np.ones((256, 256), bool)
        for left, right in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self._apart[left, right] = False
        self._apart[:, _CONTINUATION_BYTES] = False
        self._pair_weights: dict[int, float] = {}

    def encode(self, texts: Sequence[bytes]) -> EncodedBatch:
        """Return the concatenated ids of all texts and each text's offset into them."""
        ids, offsets = self._cache.encode(
            [self._normalise(text) for text in texts], self._segment_starts
        )
        return (
            (ids, offsets)
            if self._model.byte_ids
            else self._with_unknowns(ids, offsets)
        )

    @cached_property
    def _cache(self) -> SegmentCache:
        return SegmentCache(self._shortest_paths)

    @cached_property
    def _next_state(self) -> np.ndarray:
        """The trie's transition table, indexed by state and byte. An entry of 0 (the start state) means no arc."""
        table = np.zeros(
            (len(self._output), 256), np.min_scalar_type(len(self._output))
        )
        table[tuple(self._arcs_from.T)] = np.arange(1, len(self._output))
        return table

    def _with_unknowns(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedBatch:
        """Replace each run of placeholder ids within a text with a single unknown piece."""
        is_unknown = ids >= len(self._model.texts)
        continues_run = np.append(False, is_unknown) & np.append(is_unknown, False)
        continues_run[offsets] = False
        keep_mask = ~continues_run[:-1]
        return (
            np.where(is_unknown, self._model.unknown_id, ids)[keep_mask],
            counts_to_offsets(keep_mask)[offsets],
        )

    def _segment_starts(self, data: bytes) -> np.ndarray:
        byte_pairs = np.ndarray(len(data), ">u2", b" " + data, strides=(1,))
        return self._apart.ravel()[byte_pairs]

    def _shortest_paths(self, segments: list[bytes]) -> EncodedBatch:
        """Return each segment's ids. Each lattice node is a byte boundary and stores the best piece ending there."""
        data = np.frombuffer(b"\0".join([*segments, b""]), np.uint8)
        offsets = counts_to_offsets([len(segment) + 1 for segment in segments])
        is_final = np.zeros(len(data), bool)
        is_final[offsets[1:] - 1] = True
        distance = np.zeros(len(data))
        best_piece = np.full(len(data), _NO_PIECE, np.int32)

        frontier = offsets[:-1]
        nodes = np.zeros(0, int)
        states = np.zeros(0, int)
        while len(frontier):
            best_piece[frontier + 1] = fallback = self._byte_piece[data[frontier]]
            distance[frontier + 1] = distance[frontier] + self._weight[fallback]
            nodes = np.concatenate([frontier, nodes])
            states = np.concatenate([np.zeros(len(frontier), int), states])
            states = self._next_state[states, data[nodes]]
            nodes = nodes[states > 0] + 1
            states = states[states > 0]
            self._relax(distance, best_piece, nodes, self._output[states])
            is_active = ~is_final[nodes]
            frontier = frontier[~is_final[frontier + 1]] + 1
            nodes = nodes[is_active]
            states = states[is_active]

        on_path = np.zeros(len(data), bool)
        nodes = offsets[1:] - 1
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._size[best_piece[nodes]]
            nodes = nodes[best_piece[nodes] != _NO_PIECE]
        return best_piece[on_path], counts_to_offsets(on_path)[offsets]

    def _relax(
        self,
        distance: np.ndarray,
        best_piece: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        ends = ends[pieces != _NO_PIECE]
        pieces = pieces[pieces != _NO_PIECE]
        starts = ends - self._size[pieces]
        path_weights = distance[starts] + self._weight[pieces]
        if self._model.is_bpe:
            path_weights += self._neighbour_weights(best_piece[starts], pieces)
        np.minimum.at(distance, ends, path_weights)
        is_shortest = path_weights == distance[ends]
        best_piece[ends[is_shortest]] = pieces[is_shortest]

    def _neighbour_weights(
        self, prev_pieces: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        pairs = pa.array(
            prev_pieces.astype(np.int64) << 32 | pieces
        ).dictionary_encode()
        distinct_pairs = pairs.dictionary.to_numpy().tolist()
        weights = self._pair_weights
        if len(weights) > _PAIR_CACHE_SIZE:
            weights.clear()
        for pair in distinct_pairs:
            if pair not in weights:
                weights[pair] = (
                    0.0 if self._is_stable(pair >> 32, pair & 0xFFFFFFFF) else math.inf
                )
        return np.array([weights[pair] for pair in distinct_pairs])[
            pairs.indices.to_numpy()
        ]

    def _is_stable(self, prev_piece: int, piece: int) -> bool:
        texts = self._texts
        pair = (
            [texts[piece]]
            if prev_piece == _NO_PIECE or not texts[prev_piece]
            else [texts[prev_piece], texts[piece]]
        )
        return self._model.merge("".join(pair)) == pair
