import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from burnshed.llm.queries import BYTE_BPE_FILE, stored_token_digests
from burnshed.llm.token_store import TokenStoreSettings, TokenStore, write_token_store
from burnshed.llm.tokenizing import DocumentEncoder, SegmentCache, get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    rows_of,
    unpack,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000.,!'’7é日😀",
    "a",
    "The",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(get_tokenizer_path(BYTE_BPE_FILE), end_id=0)


@pytest.fixture(scope="module")
def short_store(spark, encoder, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("stores") / "short"
    docs = documents(spark, [(7 * i - 50, prose(40, i)) for i in range(600)])
    return (
        write_token_store(
            docs,
            encoder,
            str(store_dir),
            TokenStoreSettings(8 << 10, sample_rows=200, shards=4),
        ),
        store_dir,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    actual = encoder.encode([text.encode() for text in texts])
    assert list(map(unpack, actual)) == [[*plain_ids(text), 0] for text in texts]


@pytest.mark.parametrize("colliding", [False, True])
def test_segment_cache_handles_overflow_and_hash_collisions(monkeypatch, colliding):
    def encode_as_bytes(segments):
        cache_misses.extend(segments)
        return np.frombuffer(b"".join(segments), np.uint8), np.cumsum(
            [0, *map(len, segments)]
        )

    if colliding:
        monkeypatch.setattr(
            "burnshed.llm.tokenizing.span_hashes",
            lambda data, starts, sizes: sizes.view(np.uint64),
        )
    cache = SegmentCache(encode_as_bytes, limit=4)
    cache_misses = []
    for text in (b" a a a", b" a b c d", b" a"):
        assert (
            bytes(
                cache.encode([text], lambda data: np.frombuffer(data, np.uint8) == 32)[
                    0
                ].tolist()
            )
            == text
        )
    assert colliding or b"".join(sorted(cache_misses)) == b" a a b c d"


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = DocumentEncoder(path, end_id=9).encode([text.encode() for text in texts])
    assert list(map(unpack, actual)) == [[*encoding.ids, 9] for encoding in expected]


def test_edge_case_rows_and_32_bit_token_ids_round_trip(spark, plain_ids, tmp_path):
    rows = make_edge_case_rows()
    encoder = DocumentEncoder(get_tokenizer_path(BYTE_BPE_FILE), end_id=70_000)
    store = write_token_store(
        documents(spark, rows, "shard", "start", "frame"),
        encoder,
        f"{tmp_path}/with space",
    )
    actual = sorted(rows_of(store.read()), key=lambda row: row["start"])
    expected = [(doc_id, [*plain_ids(text), 70_000]) for doc_id, text in rows]
    assert sorted(
        ((row["doc_id"], unpack(row["ids"])) for row in actual), key=str
    ) == sorted(expected, key=str)
    assert [row["doc_id"] for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(len(unpack(row["ids"])) for row in actual[:-1]),
    ]


def test_reads_single_document_with_one_seek(short_store, plain_ids):
    store, store_dir = short_store
    (entry,) = rows_of(store.read(store.index.where("doc_id = 2050")))
    assert unpack(entry["ids"]) == [*plain_ids(prose(40, 300)), 0]
    frames = (store_dir / "frames" / f"shard-{entry['shard']:06d}.zst").read_bytes()
    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.zdict").read_bytes()
    )
    serialized = zstandard.ZstdDecompressor(dictionary).decompress(
        frames[entry["byte_offset"] :][: entry["byte_length"]]
    )
    assert list(memoryview(serialized).cast("H")) == unpack(entry["ids"])
    assert dictionary.dict_id() and entry["byte_length"] < 0.9 * len(
        zstandard.compress(serialized)
    )


def test_shards_store_frames_in_doc_id_order(short_store):
    store, store_dir = short_store
    entries = sorted(
        rows_of(store.index), key=lambda row: (row["shard"], row["byte_offset"])
    )
    assert [row["doc_id"] for row in entries] == [7 * i - 50 for i in range(600)]
    sizes = [path.stat().st_size for path in sorted((store_dir / "frames").iterdir())]
    assert sizes == [
        sum(row["byte_length"] for row in entries if row["shard"] == shard)
        for shard in range(4)
    ]


def test_long_texts_do_not_shrink_dictionary_training_sample(spark, encoder, tmp_path):
    short_rows = [(doc_id, prose(40, doc_id)) for doc_id in range(100)]
    long_rows = [(doc_id, "long " * 210) for doc_id in range(100, 3_000)]
    options = TokenStoreSettings(
        2 << 10, sample_rows=100, short_text_bytes=1 << 10, shards=2
    )
    short_only_dictionary, mixed_dictionary = (
        write_token_store(
            documents(spark, rows), encoder, str(tmp_path / name), options
        ).dictionary
        for name, rows in (
            ("alone", short_rows),
            ("among_long", short_rows + long_rows),
        )
    )
    assert (
        mixed_dictionary == short_only_dictionary
        and zstandard.ZstdCompressionDict(short_only_dictionary).dict_id()
    )


def test_logs_when_dictionary_cannot_be_trained(spark, encoder, tmp_path, caplog):
    write_token_store(
        documents(spark, [(1, "long " * 1_000)]), encoder, str(tmp_path / "store")
    )
    assert "0 short texts are too few" in caplog.text


def test_empty_store_rejects_overwrite_and_corrupt_dictionary(spark, encoder, tmp_path):
    store_dir = tmp_path / "store"
    assert (
        write_token_store(documents(spark, []), encoder, str(store_dir)).read().count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), encoder, str(store_dir))
    # Intentionally corrupt the dictionary.
    (store_dir / ".dictionary.zdict.crc").unlink(missing_ok=True)
    (store_dir / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore.open(spark, str(store_dir))


def test_job_matches_reference_encoding(spark, data_dir, corpus_sql, plain_ids):
    expected, start = [], 0
    for doc_id, text in corpus_sql(
        "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
    ).values:
        ids = [*plain_ids(text), 0]
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(b"".join(id_.to_bytes(4, "little") for id_ in ids)),
            )
        )
        start += len(ids)
    assert (
        sorted(row[:4] for row in stored_token_digests(spark, data_dir).collect())
        == expected
    )
