import random
import struct
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import to_sorted_tuples, documents, edge_case_rows, table
from tillhouse.llm import batches, piece_model, sentence_pieces
from tillhouse.llm.plans import PIECE_MODEL

TEXTS = st.lists(
    st.one_of(
        st.text(max_size=6),
        st.sampled_from([" ", "  ", " " * 17, "the", "aaa", "\r\n", "ﬁ①"]),
    ),
    max_size=12,
).map("".join)


def field(number, value):
    """Serialize a single protobuf field."""

    def varint(n):
        return bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + varint(n >> 7)

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def make_unigram_model(normaliser=b"", extra_kind=piece_model.NORMAL):
    """Build a synthetic unigram model without byte fallback, using random scores to avoid ties."""
    rng = random.Random(0)
    texts = {"".join(rng.choices("abcfi1", k=rng.randint(1, 4))) for _ in range(150)}
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("▁", -2.0, extra_kind)]
    pieces += [
        (prefix + text, -rng.uniform(1, 9), 1)
        for text in sorted(texts)
        for prefix in ("", "▁")
    ]
    entries = (
        field(1, text.encode()) + field(2, score) + field(3, kind)
        for text, score, kind in pieces
    )
    return b"".join(field(1, entry) for entry in entries) + normaliser


@cache
def codec_and_library(model_proto):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    return sentence_pieces.PieceCodec(piece_model.parse_model(model_proto)), reference


def assert_matches_sentencepiece(model_proto, texts):
    codec, reference = codec_and_library(model_proto)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row_ids) for row_ids in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        TEXTS | TEXTS.map(lambda text: text.replace("a", "▁")), min_size=1, max_size=4
    )
)
def test_shortest_path_matches_bpe_segmentation(texts):
    assert_matches_sentencepiece(batches.read_tokenizer_file(PIECE_MODEL), texts)


def test_sample_documents_and_random_piece_sequences_match_sentencepiece(
    data_root, monkeypatch
):
    monkeypatch.setattr(batches, "MEMO_BYTES", 2000)
    model_proto = batches.read_tokenizer_file(PIECE_MODEL)
    rng = random.Random(2)
    pieces = [
        piece.text.replace("▁", " ")
        for piece in piece_model.parse_model(model_proto).pieces
    ]
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    assert_matches_sentencepiece(
        model_proto, texts + ["".join(rng.choices(pieces, k=9)) for _ in range(4000)]
    )


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc_cf"])
@pytest.mark.parametrize(
    "prefix, trim", [(True, True), (False, True), (True, False), (False, False)]
)
def test_unigram_encoding_matches_sentencepiece_across_normalisers(rules, prefix, trim):
    normaliser = sentencepiece.SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=prefix,
        remove_extra_whitespaces=trim,
        escape_whitespaces=True,
    )
    texts = [
        "",
        " ",
        "  abc  fiab ",
        "ＡBc\u00a0 ﬁ①\tcab",
        "a ?? b?c é",
        "cabfic1 ifbac \u3000",
    ]
    codec, reference = codec_and_library(
        make_unigram_model(normaliser.serialized_model_proto())
    )
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_user_defined_pieces_are_not_split_or_normalised(kind):
    # Synthetic user-defined pieces that overlap with each other and with normal pieces.
    user_pieces = [
        "<Turn>",
        "<Turn>>",
        "n><T",
        "ﬁ①",
        "cabfi",
        "bfic",
        "▁[X]",
        "[Y]▁ab",
        "\n\n",
    ]
    normaliser = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf", add_dummy_prefix=True, escape_whitespaces=True
    ).serialized_model_proto()
    model_proto = (
        batches.read_tokenizer_file(PIECE_MODEL)
        if kind == "bpe"
        else make_unigram_model(normaliser)
    )
    for piece in user_pieces:
        model_proto += field(
            1, field(1, piece.encode()) + field(3, piece_model.USER_DEFINED)
        )
    rng = random.Random(3)
    fragments = [*user_pieces, *"abcfi1 ", "[X]", "[Y] ", "<Tur", "the", "\n", "Ａ"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(3000)]
    codec, reference = codec_and_library(model_proto)
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)
    assert_matches_sentencepiece(model_proto, ["ab<Turn>ﬁ① [X] c"])


def test_rejects_model_with_unused_pieces():
    with pytest.raises(ValueError, match="unused"):
        piece_model.parse_model(make_unigram_model(extra_kind=5))


def test_edge_case_rows_round_trip(spark):
    rows = edge_case_rows()
    reference = codec_and_library(batches.read_tokenizer_file(PIECE_MODEL))[1]
    encoded_df = sentence_pieces.encode(documents(spark, rows), PIECE_MODEL)
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(
        (doc_id, reference.encode(text or "")) for doc_id, text in rows
    )
    decoded_df = sentence_pieces.decode(encoded_df, PIECE_MODEL)
    assert to_sorted_tuples(decoded_df) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_literal_whitespace_marker_is_flagged_as_lossy(spark):
    result_df = sentence_pieces.round_trip(
        documents(spark, [(1, "a▁b"), (2, None)]), PIECE_MODEL
    )
    assert to_sorted_tuples(result_df.drop("ids")) == [(1, "a b", False), (2, "", True)]


def test_lossy_round_trip_is_flagged_without_decoded_text(spark):
    docs_df = documents(spark, [(1, "a▁b"), (2, "a b")])
    result_df = sentence_pieces.round_trip(docs_df, PIECE_MODEL, with_text=False)
    assert to_sorted_tuples(result_df.drop("ids")) == [(1, False), (2, True)]


def test_decode_handles_null_control_and_invalid_ids(spark):
    rows = [
        (1, None),
        (2, [1, 272, 2]),
        (3, [272, None, 32_000, -1]),
        (4, [272, 3 + 0xC3]),
    ]
    encoded_df = table(spark, rows, doc_id="int64", ids=pa.list_(pa.int32()))
    expected = [(1, ""), (2, "the"), (3, "the ⁇  ⁇  ⁇ "), (4, "the\ufffd")]
    assert to_sorted_tuples(sentence_pieces.decode(encoded_df, PIECE_MODEL)) == expected


def test_empty_table(spark):
    assert sentence_pieces.round_trip(documents(spark, []), PIECE_MODEL).count() == 0
