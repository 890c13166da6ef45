import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from burnshed.llm.fingerprints import (
    DEFAULT_SKETCH_WIDTH,
    compare_versions,
    parse_fingerprint,
    decode_sketch_diff,
    subtract,
)
from burnshed.llm.versions import compute_version_similarity
from tests.helpers import make_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, rows_of


def paragraphs(text):
    return {
        line.rstrip("\r") for line in (text or "").split("\n") if line.encode().strip()
    }


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def compare_text_pairs(spark, pairs, **options):
    pairs_df = make_df(
        spark,
        [(*pair, 1, 2, 3) for pair in pairs],
        "a string, b string, likeness int, width int, cells int",
    )
    return compare_versions(pairs_df.repartition(4), "a", "b", **options)


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [
        tuple(make_paragraphs(rng.choices(range(size + 1), k=size)) for _ in "ab")
        for size in range(0, 240, 3)
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    pairs += [
        (make_paragraphs(range(20_000)), make_paragraphs(range(3, 20_002))),
        (make_paragraphs(range(3_000)), make_paragraphs(range(2_000, 5_000))),
        pairs[5],
    ]
    lines_df = make_df(
        spark,
        [
            (line,)
            for line in set().union(*(paragraphs(a) | paragraphs(b) for a, b in pairs))
        ],
        "line string",
    )
    line_hashes = dict(lines_df.select("line", F.xxhash64("line")).collect())
    result = rows_of(compare_text_pairs(spark, pairs))
    assert len(result) == len(pairs) and {row["cells"] for row in result} == {3}
    for row in result:
        old, new = paragraphs(row["a"]), paragraphs(row["b"])
        assert row["removed"] == sorted(line_hashes[line] for line in old - new)
        assert row["added"] == sorted(line_hashes[line] for line in new - old)
        assert row["likeness"] == (len(old & new) / len(old | new) if old | new else 1)
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == (old == new)


def test_sketch_width_scales_with_diff_size_not_text_length(spark):
    pairs = [
        (make_paragraphs(range(2_000)), make_paragraphs(range(2, 2_001))),
        (make_paragraphs(range(100)), make_paragraphs(range(100, 200))),
    ]
    small_edit, rewrite = rows_of(
        compare_text_pairs(spark, pairs).orderBy(F.desc("likeness"))
    )
    assert (
        small_edit["width"] == DEFAULT_SKETCH_WIDTH < rewrite["width"]
        and len(small_edit["old_fingerprint"]) < 2_000
    )


def test_compares_stored_fingerprints_without_source_texts(spark):
    pairs = [
        (make_paragraphs(range(50)), make_paragraphs(range(3, 52))),
        (None, make_paragraphs([1])),
        (None, ""),
        ("", make_paragraphs(range(500))),
    ]
    stored_df = spark.createDataFrame(
        compare_text_pairs(spark, pairs).drop("a", "b").toArrow()
    )
    sketch_diff = subtract(
        parse_fingerprint("old_fingerprint"), parse_fingerprint("new_fingerprint")
    )
    for row in rows_of(
        stored_df.withColumn(
            "change", decode_sketch_diff(sketch_diff, F.lit(DEFAULT_SKETCH_WIDTH))
        )
    ):
        assert row["change"]["complete"] == (row["width"] == DEFAULT_SKETCH_WIDTH)
        assert not row["change"]["complete"] or all(
            row["change"][side] == row[side] for side in ("removed", "added")
        )


def test_handles_empty_table_and_uses_no_python_udfs(spark):
    assert compare_text_pairs(spark, []).collect() == []
    plan = (
        compare_text_pairs(spark, [("a", "b")], width=2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("count", [0, 1, 30])
def test_similarity_to_edit_and_neighbour_with_null_and_duplicate_ids(spark, count):
    def jaccard_similarity(*texts):
        left, right = map(paragraphs, texts)
        return len(left & right) / len(left | right) if left | right else 1

    texts = [
        make_paragraphs(range(9)),
        make_paragraphs(range(9)).replace("\n", "\r\n"),
        make_paragraphs(range(5, 300)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n * 2 // 3 if n % 7 else None, texts[n % len(texts)]) for n in range(count)
    ]
    sorted_rows = sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=lambda row: (row[0] is not None, *row),
    )
    expected = []
    for (doc_id, text), (_, neighbour) in zip(
        sorted_rows, sorted_rows[-1:] + sorted_rows
    ):
        digest = hashlib.sha256((text + neighbour[:40]).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                digest,
                jaccard_similarity(text, text + neighbour[:40]),
                jaccard_similarity(text, neighbour),
            )
        )
    docs = documents(spark, rows, "edited", "range")
    result = compute_version_similarity(
        docs, lambda text, neighbour: F.concat(text, neighbour.substr(1, 40))
    )
    result = result.select(
        "doc_id", "n_chars", "edited_sha256", "near_edited", "near_next"
    )
    assert Counter(map(tuple, result.collect())) == Counter(expected)
