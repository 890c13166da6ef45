import random
import struct
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from burnshed.llm.piece_model import PieceModel
from burnshed.llm.piece_normaliser import PieceNormaliser
from burnshed.llm.piece_transducer import PieceTransducer, decode_pieces, encode_pieces
from burnshed.llm.queries import SENTENCEPIECE_FILE, piece_round_trip
from burnshed.llm.tokenizing import get_tokenizer_path
from tests.helpers import make_df
from tests.llm.samples import documents, make_edge_case_rows, rows_of

EDGE_CASE_FRAGMENTS = [
    *" \n\t▁.-=aeinst7é日😀𓀀\x00",
    "    ",
    "the",
    "ing",
    "tion",
    "<s>",
    "<0x41>",
    "....",
]
UNNORMALISED_FRAGMENTS = [
    *"aAbé  \n\t▁xＡｂ①ﬁ¨ｶﾞ각\u00a0\u200b\u0301\u0323\x00\x01\ufffd",
    "e\u0301",
    "\u1100\u1161\u11a8",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def transducer(model):
    return PieceTransducer(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(get_tokenizer_path(SENTENCEPIECE_FILE))
    )


def encode(transducer, texts):
    ids, offsets = transducer.encode([text.encode() for text in texts])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def write_unigram_model(path, byte_fallback=True, rule=None, more_pieces=()):
    """Write a synthetic unigram model with a three-letter alphabet, encoding the protobuf fields by hand."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(0)
    texts = [
        prefix + "".join(letters)
        for prefix in ("", "▁")
        for size in range(4)
        for letters in product("abé", repeat=size)
    ]
    pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)),
        *more_pieces,
    ]
    pieces += [
        (text, -rng.uniform(1, 9), 1)
        for text in texts
        if len(text) == 1 or text and rng.random() < 0.6
    ]
    piece_payloads = (
        encode_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type])
        for text, score, piece_type in pieces
    )
    trainer_spec = b"\x18\x01\x98\x02" + bytes([byte_fallback])
    identity_spec = encode_field(3, encode_field(1, b"identity"))
    normaliser_spec = (
        SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        if rule
        else identity_spec
    )
    path.write_bytes(
        b"".join(encode_field(1, payload) for payload in piece_payloads)
        + encode_field(2, trainer_spec)
        + normaliser_spec
    )
    return path


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map("".join)
        | st.text()
    )
)
def test_shortest_path_encoding_matches_bpe_merges(transducer, library, texts):
    assert encode(transducer, texts) == [library.encode(text) for text in texts]


def test_concatenated_pieces_match_sentencepiece(model, transducer, library):
    rng = random.Random(0)
    pieces = [text for text in model.texts if text]
    texts = [rng.choice(pieces) + piece + rng.choice(pieces) for piece in pieces] + [
        " " * size + "a" for size in range(70)
    ]
    assert encode(transducer, texts) == library.encode(texts)


@pytest.mark.parametrize("rule", [None, "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
def test_normalisation_matches_sentencepiece(tmp_path, rule):
    path = write_unigram_model(tmp_path / "mapped.model", rule=rule)
    rng = random.Random(2)
    normalise = PieceNormaliser(PieceModel(path))
    reference = SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices(UNNORMALISED_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(2_000)
    ]
    texts.append("".join(map(chr, [*range(0xD800), *range(0xE000, 0x30000)])))
    expected = [reference.normalize(text).replace("▁", " ") for text in texts]
    assert [normalise(text.encode()).decode() for text in texts] == expected


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("rule", [None, "nmt_nfkc_cf"])
def test_unigram_path_scores_match_sentencepiece(tmp_path, byte_fallback, rule):
    path = write_unigram_model(tmp_path / "unigram.model", byte_fallback, rule)
    rng = random.Random(1)
    reference = SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices("aabbé  x日", k=rng.randrange(30))) for _ in range(500)
    ]
    texts += [
        "".join(rng.choices(UNNORMALISED_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(500)
    ]
    for actual, expected in zip(
        encode(PieceTransducer(PieceModel(path)), texts), reference.encode(texts)
    ):
        assert reference.decode(actual) == reference.decode(expected)
        assert sum(map(reference.get_score, actual)) == pytest.approx(
            sum(map(reference.get_score, expected))
        )


def test_rejects_unsupported_models(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(
            write_unigram_model(
                tmp_path / "marked.model", more_pieces=[("<mask>", 0, 4)]
            )
        )
    with pytest.raises(ValueError, match="only some bytes"):
        PieceModel(
            write_unigram_model(
                tmp_path / "partial.model",
                byte_fallback=False,
                more_pieces=[("<0x41>", 0, 6)],
            )
        )


def test_edge_case_rows_round_trip(spark, model, library):
    rows = make_edge_case_rows()
    actual = rows_of(
        decode_pieces(
            encode_pieces(documents(spark, rows, "ids", "decoded", "other"), model),
            model,
        )
    )
    assert len(actual) == len(rows) and {row["other"] for row in actual} == {"other"}
    assert all(
        (row["ids"], row["decoded"])
        == (library.encode(row["text"] or ""), row["text"] or "")
        for row in actual
    )
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_decodes_special_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    valid_sequences = [
        [1, *word_ids, 2],
        [0, *word_ids],
        [*word_ids, 3 + 0xFF],
        library.encode("a▁b"),
    ]
    cases = [
        *((ids, library.decode(ids)) for ids in valid_sequences),
        (None, ""),
        ([None, *word_ids], "word"),
        ([-1, 10**6], " ⁇  ⁇ "),
    ]
    actual = rows_of(
        decode_pieces(make_df(spark, cases, "ids array<int>, expected string"), model)
    )
    assert [row["decoded"] for row in actual] == [row["expected"] for row in actual]


def test_job_matches_sentencepiece(spark, data_dir, corpus_sql, library):
    texts = corpus_sql("SELECT doc_id, coalesce(text, '') FROM documents").values
    actual = {
        row["doc_id"]: (row["ids"], row["restored"])
        for row in rows_of(piece_round_trip(spark, data_dir))
    }
    assert actual == {doc_id: (library.encode(text), True) for doc_id, text in texts}
