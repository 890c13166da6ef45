"""Brute-force reference implementation of periodic run detection."""

import hashlib

import numpy as np


def split(text):
    return [word.decode() for word in (text or "").encode().split()]


def find_runs_brute_force(words, min_length=12):
    """Return (start, length, period) for each run. Periods are tried in ascending order, so the smallest is kept."""
    word_ids = {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(min_length, 2 * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def make_digest_row(doc_id, words):
    runs = find_runs_brute_force(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), collapse_runs(words, runs)
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )
