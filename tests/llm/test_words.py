import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from burnshed.llm.id_ranges import IdRanges
from burnshed.llm.texts import iter_text_batches
from burnshed.llm.words import TokenizedTexts, hash_word_windows
from tests.llm.samples import documents, rows_of


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [b"a", b"A", b"\0", b" ", b"\n", "é".encode(), b"abcdefgh" * 2]
            )
        ).map(b"".join)
    )
)
def test_word_and_window_hashes_are_consistent_and_collision_free(texts):
    expected = [re.findall(rb"[^\x20\x09-\x0D]+", text.lower()) for text in texts]
    tokenized = TokenizedTexts.split(texts, lower=True)
    assert tokenized.counts.tolist() == [len(tokens) for tokens in expected]
    for width in (1, 3):
        windows = [
            tuple(tokens[i : i + width])
            for tokens in expected
            for i in range(len(tokens) - width + 1)
        ]
        hashes = hash_word_windows(tokenized.hashes(), tokenized.offsets, width)[
            0
        ].tolist()
        assert (
            len(set(zip(windows, hashes, strict=True)))
            == len(set(windows))
            == len(set(hashes))
        )


def test_batches_are_size_bounded_and_do_not_split_texts():
    texts = ["abc", None, "x" * 50, "", "de", "fgh", "ijkl"]
    batches = list(iter_text_batches(pa.array(texts), 8))
    assert [text for batch in batches for text in batch] == [
        (text or "").encode() for text in texts
    ]
    assert all(sum(map(len, batch[1:])) < 8 for batch in batches)
    assert list(iter_text_batches(pa.array([], pa.string()))) == []


def test_id_ranges_are_ordered_and_balanced(spark):
    ids = [None, -(2**63), *(n**3 for n in range(400)), 2**63 - 2, 2**63 - 1]
    docs = documents(spark, [(doc_id, "") for doc_id in ids])
    ranges = IdRanges.of(docs, 7)
    range_by_doc_id = {
        row["doc_id"]: row["range"]
        for row in rows_of(docs.withColumn("range", ranges.number()))
    }
    range_indices = [range_by_doc_id[doc_id] for doc_id in ids]
    assert (
        range_indices == sorted(range_indices)
        and set(ranges.highest) <= set(ids)
        and ranges.highest[-1] == ids[-1]
    )
    assert (
        len(np.bincount(range_indices)) == len(ranges)
        and np.bincount(range_indices).max() < 65
    )
