import json
import struct
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import to_sorted_tuples, documents, edge_case_rows, random_text
from tillhouse.llm import batches, range_coder, token_files
from tillhouse.llm.plans import BYTE_TOKENIZER

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x1c",
    "'s",
    "'",
    "the",
    "12",
    ".",
    "a,",
    "<|endoftext|>",
    "é",
]
TEXTS = st.lists(st.text(max_size=4) | st.sampled_from(FRAGMENTS), max_size=14).map(
    "".join
)


@cache
def encoder_and_library(name):
    tokenizer_json = batches.read_tokenizer_file(name)
    return token_files.TextEncoder(tokenizer_json), Tokenizer.from_buffer(
        tokenizer_json
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(TEXTS, min_size=1, max_size=5),
    st.sampled_from([BYTE_TOKENIZER, "word_bpe_49k.json"]),
)
def test_token_ids_match_reference_encoding_of_full_text(texts, name):
    encoder, reference = encoder_and_library(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_plain_words_bypass_pre_tokenizer(monkeypatch):
    encoder, reference = encoder_and_library(BYTE_TOKENIZER)
    monkeypatch.setattr(encoder, "_tokenizer", None)
    text = "Straße café слово 言葉 tokenizable tokenizable"
    assert encoder.encode(pa.array([text])).to_pylist() == [reference.encode(text).ids]


def test_pre_tokenizer_does_not_split_plain_words():
    characters = pa.array(map(chr, range(ord("!"), 0xD800)))
    letters = characters.filter(
        pc.match_substring_regex(characters, token_files.PLAIN_WORD)
    )
    pre_tokenizer = encoder_and_library(BYTE_TOKENIZER)[1].pre_tokenizer
    assert len(pre_tokenizer.pre_tokenize_str(" " + "".join(letters.to_pylist()))) == 1


def test_token_ids_match_reference_when_vocabulary_merges_separator():
    config = json.loads(batches.read_tokenizer_file(BYTE_TOKENIZER))
    config["added_tokens"] = []
    config["model"]["vocab"]["xĀ"] = len(config["model"]["vocab"])
    config["model"]["merges"].insert(0, ["x", "Ā"])
    tokenizer_json = json.dumps(config).encode()
    text = "six box x\0"
    actual = token_files.TextEncoder(tokenizer_json).encode(pa.array([text]))
    assert actual.to_pylist() == [
        Tokenizer.from_buffer(tokenizer_json).encode(text).ids
    ]


@pytest.mark.parametrize("run", [1, 2, 5, 100])
def test_word_starts_are_found_across_scan_chunk_boundaries(monkeypatch, run):
    monkeypatch.setattr(token_files, "SCAN_BYTES", run)
    data = np.frombuffer(b"one two,  Three<|endoftext|> 4", np.uint8)
    assert encoder_and_library(BYTE_TOKENIZER)[0]._word_starts(data).tolist() == [
        3,
        7,
        9,
        28,
    ]


def test_block_encoding_is_byte_compatible_with_existing_files():
    block = range_coder.encode_block(np.arange(300_000) ** 2 // 97 % 701, 50_257)
    assert (len(block), zlib.crc32(block[:-4])) == (189_932, 3_869_460_353)


@pytest.mark.parametrize("vocabulary", [1, 3, 50_257, range_coder.MAX_VOCABULARY])
@pytest.mark.parametrize("count", [1, 2, 1001, 70_003])
def test_block_encoding_round_trips(vocabulary, count):
    rng = np.random.default_rng(count)
    ids = np.minimum(rng.zipf(1.2, count) - 1, vocabulary - 1)
    assert (
        range_coder.decode_block(range_coder.encode_block(ids, vocabulary)) == ids
    ).all()


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)

    def bits_per_id(ids):
        block = range_coder.encode_block(ids.ravel(), 50_000)
        assert (range_coder.decode_block(block) == ids.ravel()).all()
        return 8 * len(block) / ids.size

    a, b = rng.integers(64, size=(2, 100_000))
    assert 6 < bits_per_id(np.stack([a, b], axis=1)) < 6.4
    # An order-0 model would need 7 and 7.6 bits per id. However, every second id is determined
    # by the previous id in the first case, and every third by the previous two in the second.
    assert bits_per_id(np.stack([a, 64 + a], axis=1)) < 4.1
    assert bits_per_id(np.stack([a, 64 + b, 128 + (a + b) % 64], axis=1)) < 5.8


def test_detects_corruption_anywhere_in_block():
    block = range_coder.encode_block(np.arange(100), 100)
    # Deliberate corruption: a bit flip in each byte, truncation, and a forged outer checksum.
    bit_flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    forged = bit_flipped[40][:-4] + zlib.crc32(bit_flipped[40][:-4]).to_bytes(
        4, "little"
    )
    for corrupt_block in [*bit_flipped, block[:-9], b"", forged]:
        with pytest.raises(range_coder.CorruptBlockError):
            range_coder.decode_block(corrupt_block)


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="vocabulary"):
        range_coder.encode_block(np.array([5]), 5)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, either_route, tmp_path):
    rows = edge_case_rows() + [(n, random_text(n, n % 50)) for n in range(400, 100, -1)]
    output_dir = tmp_path / "ids"
    token_files.write_token_files(
        documents(spark, rows), str(output_dir), BYTE_TOKENIZER, 2, block_ids=3000
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    reference = encoder_and_library(BYTE_TOKENIZER)[1]
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    expected = [
        (
            doc_id,
            offset,
            len(tokens),
            zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)),
            tokens,
        )
        for (doc_id, _), offset, tokens in zip(
            rows, accumulate(map(len, ids), initial=0), ids
        )
    ]
    assert to_sorted_tuples(
        token_files.read_token_files(spark, str(output_dir))
    ) == to_sorted_tuples(expected)
    blocks = pa.concat_tables(map(pq.read_table, sorted(output_dir.glob("*.parquet"))))
    assert len(blocks) > 5
    assert sum(blocks["doc_ids"].to_pylist(), []) == [doc_id for doc_id, _ in rows]


def test_empty_table(spark, tmp_path):
    token_files.write_token_files(
        documents(spark, []), str(tmp_path / "ids"), BYTE_TOKENIZER, 2
    )
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
