"""Pack documents into fixed-length training sequences using online, bounded-space best-fit bin packing.

Each task streams its documents into a bounded number of open windows (bins). Each piece goes to the window with the
tightest fit; if none has room, the fullest is closed and a new one is opened. Only windows still open at the end of a
task are shuffled, and these are merged level by level.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from burnshed.llm.texts import limit_arrow_batch_size, iter_text_batches
from burnshed.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TOKENIZER_BATCH_BYTES,
    DocumentEncoder,
)
from burnshed.workspace import materialize_with_metrics

_PLACEMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "packer": pa.int64(),
    }
)

# Sequence id layout, from high to low bits: merge level, packer id within the level, per-packer counter.
_LEVEL_SHIFT, _PACKER_SHIFT = 56, 30


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    If a window must be closed with more than ``max_gap`` unused token slots, it is first filled with a prefix of the
    piece that did not fit. With ``max_gap = length``, only documents longer than a sequence are split.
    Each merge task combines the leftover windows of ``fan_in`` tasks.
    """

    length: int = 2048
    open_windows: int = 32
    max_gap: int = 16
    fan_in: int = 32

    def __post_init__(self) -> None:
        if min(self.length, self.open_windows, self.max_gap + 1, self.fan_in - 1) < 1:
            raise ValueError(
                f"Packing needs a length, a window, a gap of 0 or more and a fan-in of 2; got {self}."
            )


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize each document in full and assign every token to exactly one piece of one sequence.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``, packed ``ids``,
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive) and ``offset`` in the sequence (contiguous from 0).
    At most one sequence has more than ``max_gap`` unused token slots.

    Null or empty text encodes to just the EOS token. Every row is packed, including those with null or duplicate ids.
    Empty input returns no pieces, and other input columns are ignored.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _BestFitPacker(settings, 0, TaskContext.get().partitionId())
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_text_batches(batch["text"], TOKENIZER_BATCH_BYTES):
                yield packer.place(
                    _Piece.whole(next(doc_ids), ids) for ids in encoder.encode(texts)
                )
        yield packer.finish(close=False)

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    placements, max_packer_id = _materialize_level(
        texts.mapInArrow(pack_partition, from_arrow_schema(_PLACEMENT_SCHEMA))
    )
    pieces, levels = placements, count(1)
    while max_packer_id is not None:
        placements, max_packer_id = _materialize_level(
            _merge_leftovers(
                placements, settings, next(levels), max_packer_id < settings.fan_in
            )
        )
        pieces = pieces.unionByName(placements)
    return pieces.where(F.col("sequence_id").isNotNull()).drop("packer")


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into one row per sequence with ``sequence_id``, ``n_tokens`` and packed ``ids``.

    Sequences are padded to ``length`` unless their token count is a power of two, as those can be batched unpadded.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padded_ids = F.rpad(
        "ids",
        length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )


def _materialize_level(placements: DataFrame) -> tuple[DataFrame, int | None]:
    """Materialize one level's pieces and return them with the highest packer id that has leftovers, if any."""
    materialized, metrics = materialize_with_metrics(
        placements, last=F.max(F.when(F.col("sequence_id").isNull(), F.col("packer")))
    )
    return materialized, metrics["last"]


def _merge_leftovers(
    placements: DataFrame, settings: PackingSettings, level: int, is_final: bool
) -> DataFrame:
    # Using a single window at the final level leaves at most one sequence underfilled.
    level_settings = (
        replace(settings, open_windows=1)
        if is_final and settings.max_gap < settings.length
        else settings
    )

    def repack_group(group: pa.Table) -> pa.Table:
        longest_first = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        packer = _BestFitPacker(level_settings, level, group["packer"][0].as_py())
        closed_batch = packer.place(
            _Piece(**row) for row in longest_first.select(_Piece._fields).to_pylist()
        )
        return pa.Table.from_batches([closed_batch, packer.finish(close=is_final)])

    leftovers = placements.where("sequence_id IS NULL").withColumn(
        "packer", F.expr(f"packer div {settings.fan_in}")
    )
    return leftovers.groupBy("packer").applyInArrow(
        repack_group, from_arrow_schema(_PLACEMENT_SCHEMA)
    )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    @classmethod
    def whole(cls, doc_id: int | None, ids: bytes) -> _Piece:
        n_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
        return cls(doc_id, 0, n_tokens, ids, n_tokens)

    def part(self, start: int, end: int) -> _Piece:
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        return _Piece(
            self.doc_id,
            self.start + start,
            len(ids) // TOKEN_ID_DTYPE.itemsize,
            ids,
            self.doc_tokens,
        )


@dataclass
class _Window:
    free: int
    pieces: list[_Piece]

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.free -= piece.length


class _BestFitPacker:
    """Best-fit bin packer with a bounded number of open windows, sorted by ascending free space."""

    def __init__(self, settings: PackingSettings, level: int, packer_id: int) -> None:
        self._settings, self._number = settings, packer_id
        self._sequence_ids = count(level << _LEVEL_SHIFT | packer_id << _PACKER_SHIFT)
        self._open: list[_Window] = []

    def place(self, pieces: Iterable[_Piece]) -> pa.RecordBatch:
        """Pack the pieces and return the rows of any windows closed as a result."""
        length = self._settings.length
        chunks = (
            piece.part(start, start + length)
            for piece in pieces
            for start in range(0, piece.length, length)
        )
        return self._rows(
            [window for chunk in chunks for window in self._fit(chunk)], closed=True
        )

    def finish(self, close: bool) -> pa.RecordBatch:
        """Return the open windows' rows, as sequences if ``close`` is set or as leftovers with a null sequence id."""
        return self._rows(self._open, close)

    def _fit(self, piece: _Piece) -> Iterator[_Window]:
        best_idx = bisect_left(self._open, piece.length, key=attrgetter("free"))
        if (
            best_idx == self._settings.open_windows
            and piece.length < self._settings.length
        ):
            fullest = self._open.pop(0)
            if (gap := fullest.free) > self._settings.max_gap:
                fullest.add(piece.part(0, gap))
                piece = piece.part(gap, piece.length)
            yield fullest
            yield from self._fit(piece)
            return
        window = (
            self._open.pop(best_idx)
            if best_idx < len(self._open)
            else _Window(self._settings.length, [])
        )
        window.add(piece)
        if window.free:
            insort(self._open, window, key=attrgetter("free"))
        else:
            yield window

    def _rows(self, windows: list[_Window], closed: bool) -> pa.RecordBatch:
        rows = []
        for window in windows:
            sequence_id = next(self._sequence_ids) if closed else None
            offset = 0
            for piece in window.pieces:
                rows.append((*piece, sequence_id, offset, self._number))
                offset += piece.length
        return pa.record_batch(
            list(zip(*rows)) or [[]] * len(_PLACEMENT_SCHEMA), _PLACEMENT_SCHEMA
        )
