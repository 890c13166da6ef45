import base64
import random
from collections import Counter

import zstandard

from burnshed.llm.compression_bands import apply_quality_rules
from burnshed.llm.queries import quality_rule_verdicts
from burnshed.llm.statements import TEXT_COUNTS_SQL
from tests.helpers import assert_frames_equal, to_pandas
from tests.llm.samples import documents, make_edge_case_rows, prose, rows_of

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text):
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_random_text(count):
    """Generate synthetic text from Base85-encoded random bytes."""
    rng = random.Random(count)
    return " ".join(base64.b85encode(rng.randbytes(24)).decode() for _ in range(count))


def make_boilerplate(count):
    """Generate highly repetitive text that contains no repeated word 5-gram."""
    return " ".join(
        f"unsubscribe-from-this-mailing-list-by-following-the-link number {n}"
        for n in range(count)
    )


def test_counts_and_ratios_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "\n", " é|\t", "<#>\r\n"], k=size))
        for size in range(60)
    ]
    rows = [*make_edge_case_rows(), *enumerate(fuzz_texts, 200)]
    result = rows_of(
        apply_quality_rules(documents(spark, rows, "n_words", "kept", "ratio", "other"))
    )
    assert len(result) == len(rows) and {row["other"] for row in result} == {"other"}
    compress = zstandard.ZstdCompressor(3, write_content_size=False).compress
    for row in result:
        text = row["text"] or ""
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_reference_counts(
            text
        )
        assert row["ratio"] == (
            len(compress(text.encode())) / len(text.encode()) if text else None
        )
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
        assert row["kept"] == (row["reason"] is None) and not (
            row["kept"] and row["base_failed"]
        )
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_rejection_reasons(spark):
    repeated_phrase = "one two three four five"
    cases = {
        **{prose(count, count): None for count in (10, 30, 100, 300, 1_000, 30_000)},
        prose(9, 0): "too short",
        f"{repeated_phrase} {prose(40, 0)} {repeated_phrase}": None,
        f"{repeated_phrase} {prose(39, 0)} {repeated_phrase}": "repeated words",
        make_boilerplate(6): "repetitive",
        make_boilerplate(300): "repetitive",
        make_random_text(20): "incompressible",
        make_random_text(2_000): "incompressible",
        f"{prose(1_000, 0)} {make_boilerplate(60)}": "repetitive chunks",
        f"{prose(2_000, 0)} {make_random_text(220)}": "incompressible chunks",
    }
    result = rows_of(
        apply_quality_rules(documents(spark, enumerate(cases))).orderBy("doc_id")
    )
    assert [row["reason"] for row in result] == list(cases.values())


def test_job_matches_reference_sql_and_keeps_high_quality_documents(
    spark, data_dir, corpus_sql
):
    result = to_pandas(quality_rule_verdicts(spark, data_dir))
    expected = corpus_sql(TEXT_COUNTS_SQL)
    assert_frames_equal(result[expected.columns], expected, ["doc_id"])
    high_quality = result[~result.base_failed].merge(
        corpus_sql("SELECT doc_id FROM labels WHERE quality = 1")
    )
    assert high_quality.kept.mean() >= 0.99
