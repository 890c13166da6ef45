"""Parse the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

WORD_START_MARKER = "▁".encode()

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _MARK_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


class PieceModel:
    """A unigram or BPE model with word-start markers and no user-defined pieces. Other models raise ``ValueError``.

    ``surfaces`` maps each id to its bytes, with word-start markers replaced by spaces. ``texts`` holds the decoded
    surfaces of normal pieces and empty strings for the rest. ``ids`` maps the bytes of a normal piece to its id.
    """

    # Penalty for an unknown character, relative to the lowest-scoring piece.
    UNKNOWN_PENALTY = 10.0

    def __init__(self, path: str | Path) -> None:
        fields = list(_fields(Path(path).read_bytes()))
        pieces = [
            {_SCORE: bytes(4), _KIND: _NORMAL, **dict(_fields(body))}
            for number, body in fields
            if number == _PIECE
        ]
        trainer, normaliser = (
            dict(_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALISER)
        )
        kinds = [piece[_KIND] for piece in pieces]
        unsupported = {
            "an algorithm other than unigram or BPE": trainer.get(_ALGORITHM, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "a fallback for only some bytes": kinds.count(_BYTE) not in (0, 256),
            "user-defined or unused pieces": set(kinds)
            - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "no word marks before words": trainer.get(_MARK_AS_SUFFIX)
            or not normaliser.get(_MARKS_SPACES, True),
        }
        if any(unsupported.values()):
            raise ValueError(
                f"{path} has {' and '.join(reason for reason, found in unsupported.items() if found)}."
            )

        self.is_bpe = trainer.get(_ALGORITHM) == _BPE
        self.character_map = normaliser.get(_CHARACTER_MAP, b"")
        self.prefix = b" " if normaliser.get(_ADDS_PREFIX, True) else b""
        self.squeezes_spaces = bool(normaliser.get(_SQUEEZES_SPACES, True))
        self.unknown_id = kinds.index(_UNKNOWN)
        self.scores = [struct.unpack("<f", piece[_SCORE])[0] for piece in pieces]
        self.surfaces = [
            _piece_to_surface(piece[_TEXT], piece[_KIND]) for piece in pieces
        ]
        self.texts = [
            surface.decode() if kind == _NORMAL else ""
            for surface, kind in zip(self.surfaces, kinds)
        ]
        self.ids = {
            self.surfaces[index]: index
            for index, kind in enumerate(kinds)
            if kind == _NORMAL
        }
        self.byte_ids = sorted(
            (index for index, kind in enumerate(kinds) if kind == _BYTE),
            key=self.surfaces.__getitem__,
        )
        self._priorities = {
            text: score for text, score in zip(self.texts, self.scores) if text
        }

    def merge(self, text: str) -> list[str]:
        """Apply BPE to a short text by repeatedly merging the highest-scoring adjacent pair, leftmost on ties."""
        parts = list(text)
        while scores := [
            self._priorities.get(left + right, -math.inf)
            for left, right in pairwise(parts)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


def _piece_to_surface(text: bytes, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {
        _NORMAL: text.replace(WORD_START_MARKER, b" "),
        _UNKNOWN: " ⁇ ".encode(),
    }.get(kind, b"")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
