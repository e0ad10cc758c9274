"""Write a corpus as compressed token ID files and read it back.

The files are Parquet with one row per range-coded block of whole documents, so Spark can commit
them on any file system and split them across readers. Ordered by file name and then by `block`,
they hold the documents in ascending `doc_id` order. Each block stores its `offset`, the number of
preceding tokens in its partition, so a reader only needs per-partition totals to compute its
global start position.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm import batches, range_coder
from tillhouse.llm.corpus import is_broadcastable, valid_utf8_text
from tillhouse.operators.ranking import with_running_totals
from tillhouse.session import materialize

BLOCK_IDS = 4 * 2**20
# Each text slice is looked up against the entire word cache, so slices are larger than usual.
SLICE_BYTES = 6 * 2**20
# Scan for word boundaries in chunks of this many bytes, which fit in the CPU cache.
SCAN_BYTES = 2**17
# Uncached words are tokenized in batches of this size, as call overhead exceeds the per-word cost.
WORDS_PER_CALL = 128
# Words that byte-level BPE pre-tokenization never splits: an optional space, then Latin, Greek,
# Cyrillic, Japanese, Chinese or Korean characters that are letters in every Unicode version.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ſα-ωА-яぁ-んァ-ヶ一-龥가-힣]+$"
# Delimiter for tokenizing plain words as one string. Only safe if no BPE merge involves it.
DIVIDER = b"\0"
PLAIN_WORDS_PER_CALL = 32

_BLOCK_COLUMNS = "block int, `offset` long, doc_ids array<long>, lengths array<int>, n_ids long, data binary"
# Blocks are megabytes each and already compressed, so disable Parquet compression and limit
# write buffering.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[list[int]]:
    for text in texts.cast(pa.string()).to_pylist():
        yield tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class _PlainWordTokenizer:
    """Fast path for words matching `PLAIN_WORD` that skips regex pre-tokenization."""

    def __init__(self, tokenizer: Tokenizer, config: dict[str, Any]) -> None:
        self._merger = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merger.pre_tokenizer = byte_level
        delimiter = byte_level.pre_tokenize_str(DIVIDER.decode())[0][0]
        self._divider_id = self._merger.token_to_id(delimiter)

        model = config["model"]
        word_boundary_options = (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        self.is_exact = (
            model.get("type") == "BPE"
            and not any(map(model.get, word_boundary_options))
            and [token for token in model["vocab"] if delimiter in token] == [delimiter]
            and not any(token["content"].isalpha() for token in config["added_tokens"])
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return a list of token IDs for each word."""
        data, byte_offsets = batches.to_bytes_and_offsets(
            pc.binary_join_element_wise(words, b"", DIVIDER)
        )
        chunks = batches.from_bytes_and_offsets(
            data, np.append(byte_offsets[:-1:PLAIN_WORDS_PER_CALL], len(data))
        )
        ids = np.fromiter(
            chain.from_iterable(_tokenize(self._merger, chunks)), np.int32
        )
        delimiter_indices = np.flatnonzero(ids == self._divider_id)
        token_offsets = np.append(
            0, delimiter_indices - np.arange(len(delimiter_indices))
        )
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), np.delete(ids, delimiter_indices)
        )


class TextEncoder:
    """Encodes texts with a serialized `tokenizers` tokenizer, without adding special tokens.

    A standard byte-level BPE has a word boundary at a space followed by non-whitespace, and at the
    end of a run of letters. For these tokenizers, texts are split at those boundaries and each
    distinct word is tokenized once. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self.vocabulary = max(vocab.values()) + 1

        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(" " in token["content"] for token in added_tokens)
        )
        self._plain = _PlainWordTokenizer(self._tokenizer, config)
        self._memo = batches.WordTokenCache(self._encode_words)
        self._token_bytes = np.zeros(self.vocabulary, np.int32)
        self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        # In UTF-8, all non-ASCII whitespace starts with one of these bytes.
        self._never_opening = {0xC2, 0xE1, 0xE2, 0xE3}
        self._never_ending = set()
        for token in added_tokens:
            content = token["content"].encode()
            self._token_bytes[token["id"]] = len(content)
            self._never_opening.add(content[0])
            self._never_ending.update(byte for byte in content if byte < ord("A"))

    def _starts_in(self, data: np.ndarray) -> np.ndarray:
        prev_bytes = data[:-2]
        curr_bytes = data[1:-1]
        next_bytes = data[2:]
        is_word_start = (curr_bytes == ord(" ")) & (next_bytes > ord(" "))
        for byte in self._never_opening:
            is_word_start &= next_bytes != byte
        prev_lower = prev_bytes | 0x20
        is_word_end = (
            (prev_lower >= ord("a"))
            & (prev_lower <= ord("z"))
            & (curr_bytes < ord("A"))
        )
        for byte in self._never_ending:
            is_word_end &= curr_bytes != byte
        return np.flatnonzero(is_word_start | is_word_end) + 1

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        chunk_starts = range(0, len(data) + 1, SCAN_BYTES)
        return np.concatenate(
            [
                self._starts_in(data[start : start + SCAN_BYTES + 2]) + start
                for start in chunk_starts
            ]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        matches = pc.match_substring_regex(words.cast(pa.string()), PLAIN_WORD)
        is_plain = np.asarray(matches) & self._plain.is_exact
        encoder_masks = (
            (self._plain.encode, is_plain),
            (self._split_and_encode, ~is_plain),
        )
        ids = [
            encode(words.filter(mask)) for encode, mask in encoder_masks if mask.any()
        ]
        original_order = pc.inverse_permutation(np.argsort(~is_plain, stable=True))
        return pa.concat_arrays(ids).take(original_order)

    def _split_and_encode(self, words: pa.Array) -> pa.ListArray:
        data, byte_offsets = batches.to_bytes_and_offsets(words)
        joins_previous = np.isin(
            byte_offsets[:-1], self._word_starts(data), kind="table"
        ) & (np.diff(byte_offsets) > 1)
        joins_previous[::WORDS_PER_CALL] = False
        chunks = batches.from_bytes_and_offsets(
            data, np.append(byte_offsets[:-1][~joins_previous], len(data))
        )
        ids = np.fromiter(
            chain.from_iterable(_tokenize(self._tokenizer, chunks)), np.int32
        )
        token_offsets = np.cumsum(self._token_bytes[ids]).searchsorted(
            byte_offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token IDs for each text."""
        if self._by_word:
            return self._memo.ids_of(texts, self._word_starts)
        return pa.array(list(_tokenize(self._tokenizer, texts)), batches.ID_LISTS)


def _group_into_blocks(
    tokenized: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Group whole documents into blocks, closing each block once it reaches `block_ids` tokens."""
    pending, remaining_capacity = [], block_ids
    for batch in tokenized:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy() + 1)
            num_docs = min(
                cumulative_tokens.searchsorted(remaining_capacity) + 1, len(batch)
            )
            pending.append(batch[:num_docs])
            batch = batch[num_docs:]
            remaining_capacity = remaining_capacity - cumulative_tokens[num_docs - 1]
            if remaining_capacity <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_capacity = [], block_ids
    if pending:
        yield pa.concat_batches(pending)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each document, append `eos_id`, and write the token IDs to a new directory `path`.

    Null text is treated as empty and stored as just the EOS token. Documents are never split, so
    one longer than `block_ids` produces an oversized block. Rows with a null `doc_id` sort first.
    Rows with a duplicate `doc_id` are all written, ordered deterministically by a hash of the text.
    """
    encoder_factory = partial(TextEncoder, batches.read_tokenizer_file(tokenizer_path))
    shared_encoder = batches.WorkerSingleton(docs.sparkSession, encoder_factory)

    def encode_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, offset = shared_encoder.get(), 0
        tokenized = (
            pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )
            for batch in batches.split_batches(record_batches, SLICE_BYTES)
        )
        for block_index, block in enumerate(_group_into_blocks(tokenized, block_ids)):
            lengths = block["ids"].value_lengths().to_numpy()
            ids = np.insert(
                block["ids"].flatten().to_numpy(), np.cumsum(lengths), eos_id
            )
            yield pa.record_batch(
                {
                    "block": pa.array([block_index], pa.int32()),
                    "offset": [offset],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "lengths": [lengths + 1],
                    "n_ids": [len(ids)],
                    "data": [
                        range_coder.encode_block(
                            ids, max(encoder.vocabulary, eos_id + 1)
                        )
                    ],
                }
            )
            offset += len(ids)

    (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .withColumn("text", valid_utf8_text())
        .mapInArrow(encode_partition, _BLOCK_COLUMNS)
        .withColumn("part", spark_partition_id())
        .write.options(**_PARQUET_OPTIONS)
        .parquet(path)
    )


def _decode_documents(
    blocks: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        for row in range(len(batch)):
            ids = range_coder.decode_block(batch["data"][row].as_py())
            doc_offsets = np.append(
                0, np.cumsum(batch["lengths"][row].values.to_numpy())
            )
            if doc_offsets[-1] != len(ids):
                raise range_coder.CorruptBlockError(
                    "A block's documents do not add up to its ids."
                )
            columns = {
                "doc_id": batch["doc_ids"][row].values,
                "start": doc_offsets[:-1] + batch["start"][row].as_py(),
                "n_tokens": np.diff(doc_offsets),
                "ids_crc32": [
                    range_coder.ids_crc32(ids[start:end])
                    for start, end in pairwise(doc_offsets)
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    doc_offsets.astype(np.int32), ids
                )
            yield pa.record_batch(columns)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32`, `ids`.

    `start` is the total token count of all preceding documents. `n_tokens`, `ids_crc32` and `ids`
    include the EOS token. Set `with_ids=False` to audit the files without transferring token IDs
    out of the Python workers. Decoded IDs are never shuffled. A corrupt block fails the job.
    """
    blocks = spark.read.schema(f"part int, {_BLOCK_COLUMNS}").parquet(path)
    partition_sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    running_totals = with_running_totals(partition_sizes, ["part"], ["n_ids"])
    partition_offsets = materialize(
        running_totals.selectExpr("part", "n_ids_running - n_ids AS ids_before")
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if with_ids:
        schema += ", ids array<int>"
    return (
        blocks.join(
            (
                broadcast(partition_offsets)
                if is_broadcastable(partition_offsets)
                else partition_offsets
            ),
            "part",
        )
        .selectExpr("ids_before + `offset` AS start", "doc_ids", "lengths", "data")
        .mapInArrow(partial(_decode_documents, with_ids=with_ids), schema)
    )
