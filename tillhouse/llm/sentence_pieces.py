"""SentencePiece encoding and decoding that produces the same ids as the reference library.

The model file is broadcast and compiled once per worker. Texts are processed without a shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tillhouse.llm import batches
from tillhouse.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    Piece,
    PieceModel,
    parse_model,
)
from tillhouse.llm.transducer import TEXT_START, Transducer


class PieceCodec:
    """Convert between Arrow arrays of texts and arrays of token id lists."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._transducer = Transducer(model)
        self._memo = batches.WordTokenCache(self._encode_words)
        self._surfaces = pa.array(map(self._surface, model.pieces), pa.binary())
        self._unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)
        # Unless a piece spans a word boundary, all tokenization paths converge before the space
        # after a word. Flag the final bytes of characters that cannot be normalized to a space.
        self._ends_word = np.zeros(256, bool)
        if not any(
            SPACE_MARK in piece.text.lstrip(SPACE_MARK) for piece in model.pieces
        ):
            self._ends_word[
                ord("!") : ord("~") + 1 if model.character_map else None
            ] = True
            self._ends_word[[SPACE_MARK.encode()[-1], *TEXT_START]] = False

    def _surface(self, piece: Piece) -> bytes:
        if piece.kind in (NORMAL, USER_DEFINED):
            return piece.text.replace(SPACE_MARK, " ").encode()
        if piece.kind == BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        return self._model.unknown_surface if piece.kind == UNKNOWN else b""

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        space_offsets = np.flatnonzero(data == ord(" "))
        return space_offsets[self._ends_word[data[space_offsets - 1]]]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._transducer.shortest_path, words.to_pylist()), batches.ID_LISTS
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        prefixed_texts = pc.binary_join_element_wise(
            TEXT_START, texts.cast(pa.binary()), b""
        )
        return self._memo.ids_of(prefixed_texts, self._word_starts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        data, byte_offsets = batches.to_bytes_and_offsets(self._surfaces.take(flat_ids))
        list_offsets = ids.offsets.to_numpy()
        raw_texts = batches.from_bytes_and_offsets(
            data, byte_offsets[list_offsets - list_offsets[0]]
        ).to_pylist()
        return pa.array(map(self._without_prefix, raw_texts), pa.string())

    def _without_prefix(self, data: bytes) -> str:
        strip_prefix = self._model.adds_prefix or self._model.trims_spaces
        if strip_prefix and not data.startswith(self._model.unknown_surface):
            data = data.removeprefix(b" ")
        return data.decode(errors="replace")


def _load_codec(df: DataFrame, model_path: str) -> batches.WorkerSingleton[PieceCodec]:
    model = parse_model(batches.read_tokenizer_file(model_path))
    return batches.WorkerSingleton(df.sparkSession, partial(PieceCodec, model))


def encode(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each document without truncation, returning `doc_id` and `ids`.

    Null and empty texts produce no tokens. Rows are encoded independently, so null and duplicate
    `doc_id` values pass through.
    """
    codec = _load_codec(docs_df, model_path)
    return batches.map_texts(
        docs_df, lambda texts: [codec.get().encode(texts)], "ids array<int>"
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null list is treated as empty. Control ids produce no text, null and out-of-vocabulary ids
    decode as the unknown piece, and byte pieces that are not valid UTF-8 decode as U+FFFD.
    """
    codec = _load_codec(encoded_df, model_path)
    ids_df = encoded_df.select(
        "doc_id", coalesce("ids", array()).cast("array<int>").alias("ids")
    )
    return batches.map_last_column(
        ids_df, lambda ids: [codec.get().decode(ids)], "text string"
    )


def round_trip(
    docs_df: DataFrame, model_path: str, with_text: bool = True
) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `ids`, `decoded` and a `lossless` flag.

    A text changes only if the model's normalizer alters it or it contains the space marker U+2581.
    Set `with_text=False` to omit `decoded` and validate the ids without serializing the corpus
    back from Python.
    """
    codec = _load_codec(docs_df, model_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.get().encode(texts)
        decoded = codec.get().decode(ids)
        is_lossless = pc.equal(decoded, texts)
        return [ids, decoded, is_lossless] if with_text else [ids, is_lossless]

    decoded_ddl = "decoded string, " if with_text else ""
    return batches.map_texts(
        docs_df, encode_and_decode, f"ids array<int>, {decoded_ddl}lossless boolean"
    )
