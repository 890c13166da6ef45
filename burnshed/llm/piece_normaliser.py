"""SentencePiece text normalisation: a transducer from raw text to the bytes that are segmented into pieces."""

from __future__ import annotations

import re

import numpy as np

from burnshed.llm.piece_model import WORD_START_MARKER, PieceModel

# Bit fields of a unit in the double-array trie that stores the model's character map.
_LABEL = 0x800000FF
_VALUE = 0x7FFFFFFF
_IS_FINAL = 1 << 8
_IS_FAR = 1 << 9
_OFFSET_SHIFT = 10


class PieceNormaliser:
    """Applies the model's character map, such as NFKC or case folding, followed by its whitespace rules."""

    def __init__(self, model: PieceModel) -> None:
        self._prefix = model.prefix
        self._squeezes_spaces = model.squeezes_spaces
        trie_end = 4 + int.from_bytes(model.character_map[:4], "little")
        self._units = np.frombuffer(model.character_map[4:trie_end], "<u4")
        self._replacements = model.character_map[trie_end:]

    def __call__(self, text: bytes) -> bytes:
        """Normalise a text, representing word-start markers as spaces. Invalid UTF-8 is replaced with U+FFFD."""
        if not text:
            return text
        text = text.decode(errors="replace").encode()
        if len(self._units):
            text = self._map_characters(text)
        if not self._squeezes_spaces:
            return self._prefix + text.replace(WORD_START_MARKER, b" ")
        collapsed = re.sub(b" +", b" ", text).lstrip(b" ")
        return (self._prefix + collapsed.replace(WORD_START_MARKER, b" ")).rstrip(b" ")

    def _map_characters(self, text: bytes) -> bytes:
        """Apply the character map from left to right, replacing the longest match at each position."""
        ends, outputs = self._longest_matches(text)
        starts = np.flatnonzero(ends)
        parts = []
        cursor = 0
        for start, end, output in zip(
            starts.tolist(), ends[starts].tolist(), outputs[starts].tolist()
        ):
            if start >= cursor:
                parts += (
                    text[cursor:start],
                    self._replacements[output : self._replacements.index(0, output)],
                )
                cursor = end
        return b"".join([*parts, text[cursor:]])

    def _longest_matches(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all positions at once. Return each match's end (0 if none) and replacement offset."""
        # 0xFF never occurs in valid UTF-8, so it is a sentinel that ends every traversal.
        data = np.frombuffer(text + b"\xff", np.uint8)
        ends, outputs = np.zeros((2, len(text)), np.int64)
        starts = np.arange(len(text))
        states = _offsets(self._units[:1])
        length = 0
        while len(starts):
            labels = data[starts + length]
            arcs = states ^ labels
            has_arc = self._units[arcs] & _LABEL == labels
            starts = starts[has_arc]
            arcs = arcs[has_arc]
            length = length + 1
            states = arcs ^ _offsets(self._units[arcs])
            is_final = self._units[arcs] & _IS_FINAL > 0
            ends[starts[is_final]] = starts[is_final] + length
            outputs[starts[is_final]] = self._units[states[is_final]] & _VALUE
        return ends, outputs


def _offsets(units: np.ndarray) -> np.ndarray:
    offsets = units >> _OFFSET_SHIFT
    return np.where(units & _IS_FAR, offsets << 8, offsets)
