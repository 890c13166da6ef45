"""Small test corpora. All texts are synthetic."""

import random

import numpy as np

from tests.helpers import make_df

SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se si so".split()
VOCABULARY = [
    "".join(random.Random(seed).choices(SYLLABLES, k=1 + seed % 4))
    for seed in range(4_000)
]
CUMULATIVE_WEIGHTS = np.cumsum(1 / np.arange(3, len(VOCABULARY) + 3)).tolist()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünïcödé ÉÀ 日本語のテキスト 😀 e\u0301 \u00a0 \u2003  x\x00y",
    "  two  spaces,\n\nblank lines\r\nand it's <|endoftext|> done!! ",
    "x" * 5_000,
]


def words(count, seed):
    return random.Random(seed).choices(
        VOCABULARY, cum_weights=CUMULATIVE_WEIGHTS, k=count
    )


def prose(count, seed):
    """Generate ``count`` words of text, with ten words per sentence and thirty per line."""
    tokens = words(count, seed)
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_near_duplicates(length, size, max_edits, seed):
    rng = random.Random(seed)
    original = words(length, seed)
    for _ in range(size):
        variant = list(original)
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + 1] = rng.choice(
                [[], ["new"], [variant[pos].upper()], [f"w{rng.random()}"]]
            )
        yield " ".join(variant)


def make_adversarial_corpus():
    """Build a corpus of hard cases for similarity joins.

    It contains a large near-duplicate cluster that straddles the threshold, several small clusters, a chain of
    overlapping texts, and texts dominated by one shared passage.
    """
    chain, passage = words(500, 50), words(70, 51)
    texts = [
        *make_near_duplicates(150, 160, 5, 0),
        *(
            text
            for seed in range(1, 25)
            for text in make_near_duplicates(6 * seed * seed, 3, seed, seed)
        ),
        *(" ".join(chain[start : start + 200]) for start in range(0, 300, 10)),
        *(" ".join(passage + words(1 + seed % 40, 100 + seed)) for seed in range(80)),
        *["Tiny text", "tiny\nTEXT", "tiny", "text tiny"],
    ]
    random.Random(0).shuffle(texts)
    return texts


def make_edge_case_rows():
    """Return rows with edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    duplicate_row = (100, prose(40, 1))
    other_rows = [
        (99, prose(150_000, 0)),
        duplicate_row,
        duplicate_row,
        (101, prose(30, 2)),
        (101, prose(35, 3)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *other_rows,
        (None, prose(25, 4)),
        (None, None),
    ]


def documents(spark, rows, *extra_columns):
    """Create a three-partition DataFrame of (doc_id, text) rows, plus a string column per name in ``extra_columns``."""
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *(f"`{name}` string" for name in extra_columns),
        ]
    )
    return make_df(spark, [(*row, *extra_columns) for row in rows], schema).repartition(
        3
    )


def rows_of(result):
    return result.toArrow().to_pylist()


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()
