"""Parse the vocabulary and normalisation settings from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

from twinsift.llm.normalizer import SPACE_MARK, Normalizer

DEFAULT_MODEL = "piece_bpe_32k.model"

# Field numbers and enum values of the public model format, sentencepiece_model.proto.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
CHARACTER_MAP = 2
ADD_LEADING_SPACE = 3
SQUEEZE_SPACES = 4
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM = 1

# Protobuf wire types, and the byte sizes of the fixed-width types.
VARINT, DELIMITED = 0, 2
FIXED_SIZES = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry, with space markers replaced by plain spaces."""

    text: str
    score: float
    kind: int


class PieceModel:
    """A parsed SentencePiece model. It is loaded on the driver and serialized with the tasks."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized
        self.pieces: list[Piece] = []
        specs: dict[int, dict] = {TRAINER_SPEC: {}, NORMALIZER_SPEC: {}}
        for field_number, message in fields(serialized):
            if field_number == PIECES:
                piece = dict(fields(message))
                text = piece[TEXT].replace(SPACE_MARK, b" ").decode()
                (score,) = struct.unpack("<f", piece.get(SCORE, bytes(4)))
                self.pieces.append(Piece(text, score, piece.get(KIND, NORMAL)))
            elif field_number in specs:
                specs[field_number].update(fields(message))

        trainer_spec, normalizer_spec = specs.values()
        if trainer_spec.get(SPACE_AS_SUFFIX):
            raise ValueError(
                "Models that attach spaces to the end of words are not supported."
            )
        self.is_unigram = trainer_spec.get(MODEL_TYPE, UNIGRAM) == UNIGRAM
        self.byte_fallback = bool(trainer_spec.get(BYTE_FALLBACK))
        self.normalizer = Normalizer(
            normalizer_spec.get(CHARACTER_MAP, b""),
            protected=[
                piece.text.encode()
                for piece in self.pieces
                if piece.kind == USER_DEFINED
            ],
            add_leading_space=bool(normalizer_spec.get(ADD_LEADING_SPACE, True)),
            squeeze_spaces=bool(normalizer_spec.get(SQUEEZE_SPACES, True)),
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``$TOKENIZER_DIR`` directory."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def without_normalizer(self) -> bytes:
        """Return the serialized model with normalisation disabled. Appended protobuf fields override earlier values."""
        overrides = (
            encode_field(CHARACTER_MAP, b"")
            + encode_field(ADD_LEADING_SPACE, 0)
            + encode_field(SQUEEZE_SPACES, 0)
        )
        return self.serialized + encode_field(NORMALIZER_SPEC, overrides)


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        value, offset = (
            (FIXED_SIZES[wire_type], offset)
            if wire_type in FIXED_SIZES
            else _read_varint(message, offset)
        )
        if wire_type != VARINT:
            value, offset = message[offset : offset + value], offset + value
        yield field_number, value


def encode_field(field_number: int, value: int | bytes) -> bytes:
    """Serialize a single varint or length-delimited protobuf field."""
    if isinstance(value, int):
        return _encode_varint(field_number * 8 + VARINT) + _encode_varint(value)
    return (
        _encode_varint(field_number * 8 + DELIMITED)
        + _encode_varint(len(value))
        + value
    )


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    if message[offset] < 128:
        return message[offset], offset + 1
    high_bits, end = _read_varint(message, offset + 1)
    return high_bits * 128 + message[offset] - 128, end


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )
