"""Text quality filters based on simple counts and compression ratio bands.

Prose has a fairly stable compression ratio (compressed size / original size). A much lower ratio indicates repetitive
text, and a much higher one indicates encoded or random data. Short texts compress less well, so the thresholds depend
on length. Fixed-size chunks are also checked, since a repetitive half and a random half can average to a normal ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnshed.llm.texts import with_text_columns
from burnshed.llm.words import (
    TokenizedTexts,
    splitmix64,
    counts_to_offsets,
    hash_word_windows,
)

# (text length in bytes, min ratio, max ratio) accepted as prose at zstandard compression level 3.
PROSE_BANDS = (
    (16, 0.60, 1.60),
    (64, 0.50, 1.25),
    (128, 0.44, 1.10),
    (256, 0.38, 0.88),
    (1_024, 0.28, 0.72),
    (4_096, 0.20, 0.66),
    (16_384, 0.15, 0.62),
    (65_536, 0.12, 0.60),
)

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double,"
    " lowest_ratio double, highest_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A text needs at least ``min_words`` words, of which at most ``max_repeat_percent`` may be in repeated n-grams of
    ``window_words`` words. Ratio bounds are interpolated between the entries in ``bands`` by log length. At most
    ``max_chunk_percent`` of a text's ``chunk_bytes``-sized chunks may be below their band, and likewise above it.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1_024
    max_chunk_percent: int = 30

    def band(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratios for the given text lengths."""
        band_lengths, min_ratios, max_ratios = np.array(sorted(self.bands)).T
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(band_lengths), min_ratios), np.interp(
            log_lengths, np.log(band_lengths), max_ratios
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each full text, plus ``base_failed``, ``kept`` and the rejection ``reason``.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words``. ``ratio`` is the compression ratio, checked against ``lowest_ratio`` and ``highest_ratio``.

    A null or empty text has zero counts and a null ratio, and is rejected as too short. Values at a threshold pass.
    Rows are evaluated independently, so duplicates are preserved. Input columns are kept unless overwritten.
    """
    metrics_df = with_text_columns(
        docs,
        lambda texts: _compute_text_counts(texts, rules)
        | _compute_compression_stats(texts, rules),
        _METRICS_SCHEMA,
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    ratio = F.col("ratio")
    chunk_limit = rules.max_chunk_percent * F.col("n_chunks")
    reason = (
        F.when(too_short, "too short")
        .when(too_many_repeats, "repeated words")
        .when(ratio < F.col("lowest_ratio"), "repetitive")
        .when(ratio > F.col("highest_ratio"), "incompressible")
        .when(100 * F.col("n_repetitive_chunks") > chunk_limit, "repetitive chunks")
        .when(
            100 * F.col("n_incompressible_chunks") > chunk_limit,
            "incompressible chunks",
        )
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _compute_text_counts(texts: list[bytes], rules: QualityRules) -> dict:
    words = TokenizedTexts.split(texts)
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in non_blank_lines],
        "n_repeat_words": _count_repeated_words(words, rules.window_words),
    }


def _count_repeated_words(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    ngram_hashes, ngram_starts, offsets = hash_word_windows(
        words.hashes(), words.offsets, ngram_size
    )
    ngram_hashes ^= np.repeat(
        splitmix64(np.arange(len(offsets) - 1, dtype=np.uint64)), np.diff(offsets)
    )
    sort_order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[sort_order]) == 0)
    repeated_starts = ngram_starts[
        sort_order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    repeated_mask = np.zeros(len(words.starts), bool)
    for i in range(ngram_size):
        repeated_mask[repeated_starts + i] = True
    return np.diff(counts_to_offsets(repeated_mask)[words.offsets])


def _compute_compression_stats(texts: list[bytes], rules: QualityRules) -> dict:
    compress = zstandard.ZstdCompressor(rules.level, write_content_size=False).compress
    chunk_size = rules.chunk_bytes
    lengths = np.array([len(text) for text in texts])
    n_chunks = np.where(lengths > chunk_size, -(-lengths // chunk_size), 0)
    chunk_ratios = np.array(
        [
            len(compress(chunk)) / chunk_size
            for text in texts
            for chunk in _iter_chunks(text, chunk_size)
        ]
    )
    (min_ratios, max_ratios), (min_chunk_ratio, max_chunk_ratio) = rules.band(
        lengths
    ), rules.band(chunk_size)
    return {
        "ratio": [len(compress(text)) / len(text) if text else None for text in texts],
        "lowest_ratio": min_ratios,
        "highest_ratio": max_ratios,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": np.diff(
            counts_to_offsets(chunk_ratios < min_chunk_ratio)[
                counts_to_offsets(n_chunks)
            ]
        ),
        "n_incompressible_chunks": np.diff(
            counts_to_offsets(chunk_ratios > max_chunk_ratio)[
                counts_to_offsets(n_chunks)
            ]
        ),
    }


def _iter_chunks(text: bytes, size: int) -> Iterator[bytes]:
    """Yield chunks if the text exceeds ``size`` bytes. The last may overlap the previous one to keep sizes equal."""
    if len(text) > size:
        yield from (
            text[start : start + size] for start in range(0, len(text) - size, size)
        )
        yield text[-size:]
