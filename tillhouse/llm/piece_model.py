"""Parse the vocabulary and normalizer settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import Any, NamedTuple

# Supported piece types and model types, using the enum values from the file format.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6
UNIGRAM, BPE = 1, 2

SPACE_MARK = "▁"


class Piece(NamedTuple):
    """A vocabulary entry. Its token ID is its index in the vocabulary."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """The parts of a SentencePiece model needed for encoding and decoding."""

    pieces: list[Piece]
    merges: bool
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool
    unknown_surface: bytes


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while message[end] >= 0x80:
        end += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset : end + 1])),
        end + 1,
    )


def _fields(message: bytes) -> Iterator[tuple[int, Any]]:
    """Yield `(field_number, value)` from a protobuf message: ints for varints, else raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        value, offset = (
            _read_varint(message, offset)
            if wire_type in (0, 2)
            else ({1: 8, 5: 4}[wire_type], offset)
        )
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        yield field_number, value


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a unigram or BPE model.

    Raises `ValueError` if the model uses unsupported features that would cause incorrect encoding.
    """
    pieces, specs = [], {2: {}, 3: {}}
    for field_number, message in _fields(model_bytes):
        if field_number == 1:
            piece = dict(_fields(message))
            (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
            pieces.append(Piece(piece[1].decode(), score, piece.get(3, NORMAL)))
        elif field_number in specs:
            specs[field_number].update(_fields(message))
    trainer_spec, normalizer_spec = specs[2], specs[3]
    model_type = trainer_spec.get(3, UNIGRAM)
    whitespace_as_suffix = trainer_spec.get(24)
    escape_whitespaces = normalizer_spec.get(5, 1)
    if (
        model_type not in (UNIGRAM, BPE)
        or whitespace_as_suffix
        or not escape_whitespaces
    ):
        raise ValueError(
            "Only unigram and BPE models that mark the starts of words are supported."
        )
    if any(
        piece.kind not in (NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE)
        for piece in pieces
    ):
        raise ValueError("Models with pieces marked as unused are not supported.")
    return PieceModel(
        pieces,
        merges=model_type == BPE,
        character_map=normalizer_spec.get(2, b""),
        adds_prefix=bool(normalizer_spec.get(3, 1)),
        trims_spaces=bool(normalizer_spec.get(4, 1)),
        unknown_surface=trainer_spec.get(44, " ⁇ ".encode()),
    )
