import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from burnshed.llm.periodic_runs import (
    find_periodic_runs,
    find_maximal_runs,
    trim_periodic_runs,
)
from burnshed.llm.queries import periodic_run_digests
from burnshed.llm.tables import read_table
from tests.llm.repeats import (
    collapse_runs,
    make_digest_row,
    find_runs_brute_force,
    split,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, rows_of, words


def find_runs(symbols, min_length):
    return list(
        map(tuple, find_maximal_runs(np.array([*symbols, -1]), min_length).tolist())
    )


def make_fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def looping_text(seed):
    """Generate synthetic text with repeated spans, which may be nested."""
    rng = random.Random(seed)
    tokens = words(5 + seed % 60, seed)
    for _ in range(seed % 4):
        start = rng.randrange(len(tokens))
        period = rng.choice([1, 2, 3, 7, 20])
        tokens[start:start] = (tokens[start : start + period] * 15)[
            : rng.randint(period, 60)
        ]
    return "".join(
        word + rng.choice([" ", " ", "\n", "\t ", "\r\n"]) for word in tokens
    )


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=7), st.integers(1, 6)),
        max_size=8,
    ),
    st.integers(2, 14),
)
def test_runs_match_brute_force(segments, min_length):
    symbols = [symbol for pattern, repeats in segments for symbol in pattern * repeats]
    assert find_runs(symbols, min_length) == find_runs_brute_force(symbols, min_length)


@pytest.mark.parametrize(
    "symbols",
    [
        make_fibonacci_word(4_000),
        [i.bit_count() % 2 for i in range(4_096)],
        [0] * 1_500 + [1] + [0] * 2_500 + [1] + [0] * 1_500,
        random.Random(0).choices([0, 1], k=5_000),
    ],
    ids=["fibonacci", "thue-morse", "long-classes", "coin-tosses"],
)
def test_highly_repetitive_sequences_match_brute_force(symbols):
    assert find_runs(symbols, 2) == find_runs_brute_force(symbols, 2)


def test_run_requires_twelve_words_and_two_periods_within_one_document(spark):
    seven_words = "a b c d e f g "
    texts = [
        "x " * 11,
        "x " * 12,
        "x " * 6,
        "x " * 6,
        seven_words + seven_words[:-2],
        seven_words * 2,
        "x X " * 6,
        "go " + "a b " * 7,
    ]
    result = rows_of(
        find_periodic_runs(
            documents(spark, enumerate(texts))
            .coalesce(1)
            .sortWithinPartitions("doc_id")
        )
    )
    runs = [[tuple(run.values()) for run in row["runs"]] for row in result]
    assert runs == [
        [],
        [(0, 12, 1)],
        [],
        [],
        [],
        [(0, 14, 7)],
        [(0, 12, 2)],
        [(1, 14, 2)],
    ]
    assert [row["collapsed"] for row in result[-3:]] == [
        seven_words.strip(),
        "x X",
        "go a b",
    ]


def test_digests_match_reference_on_repetitive_and_edge_case_rows(spark):
    tie_text = "a " * 12 + "b c " * 6
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, tie_text, *map(looping_text, range(200))]),
        (None, tie_text),
        (7, tie_text),
        (7, looping_text(3)),
    ]
    result = periodic_run_digests(documents(spark, rows, "runs", "longest", "start"))
    assert Counter(map(tuple, result.collect())) == Counter(
        make_digest_row(doc_id, split(text)) for doc_id, text in rows
    )


def test_trimming_removes_repeats_and_preserves_whitespace(spark):
    def trim_brute_force(text):
        runs = find_runs_brute_force(split(text))
        removed_positions = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        parts = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
        return "".join(
            part for pos, part in enumerate(parts) if pos not in removed_positions
        ), len(removed_positions)

    texts = [*EDGE_CASE_TEXTS, *map(looping_text, range(200)), looping_text(3)]
    precomputed = {
        "Title\n\n  "
        + "né no " * 100_000
        + "\n\tEnd\n": ("Title\n\n  né no \n\tEnd\n", 199_998)
    }
    docs = documents(
        spark, [(None, text) for text in (*texts, *precomputed)], "trimmed"
    )
    expected = [
        (None, text, *(precomputed.get(text) or trim_brute_force(text)))
        for text in (*texts, *precomputed)
    ]
    assert Counter(map(tuple, trim_periodic_runs(docs).collect())) == Counter(expected)
    assert trim_periodic_runs(documents(spark, [])).collect() == []


def test_handles_very_long_texts_and_column_name_collisions(spark):
    passage = split(prose(60_000, 1))
    texts = [
        " ".join(["start", *passage * 3]),
        "ha " * 200_000 + "oh " + "ha " * 200_000,
    ]
    result = rows_of(
        find_periodic_runs(
            documents(spark, enumerate(texts), "collapsed", "note")
        ).orderBy("doc_id")
    )
    for row, runs in zip(
        result,
        ([(1, 180_000, 60_000)], [(0, 200_000, 1), (200_001, 200_000, 1)]),
        strict=True,
    ):
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (row["collapsed"], row["note"]) == (
            collapse_runs(split(row["text"]), runs),
            "note",
        )


def test_handles_empty_input_and_null_text(spark):
    assert periodic_run_digests(documents(spark, [])).count() == 0
    assert list(
        map(tuple, periodic_run_digests(documents(spark, [(1, None)])).collect())
    ) == [make_digest_row(1, [])]


def test_digests_match_reference_on_corpus(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    expected = [
        make_digest_row(row["doc_id"], split(row["text"])) for row in rows_of(docs)
    ]
    assert Counter(map(tuple, periodic_run_digests(docs).collect())) == Counter(
        expected
    )
