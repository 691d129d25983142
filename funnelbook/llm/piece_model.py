"""Converts a byte-level BPE vocabulary to a SentencePiece model, without training.

SentencePiece merges the adjacent pair with the highest score, breaking ties from the left. Using each token's negative
rank as its score reproduces the byte-level BPE merge order. SentencePiece merges characters rather than bytes, so each
byte is mapped to a distinct character and normalisation is disabled.
"""

import base64
import os
import struct
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa

from funnelbook.llm.arrays import flatten_bytes

# Byte b maps to the character U+0100 + b. None of these is whitespace, and each takes two bytes in UTF-8.
_BYTE_ALPHABET = np.frombuffer(
    "".join(chr(0x100 + byte) for byte in range(256)).encode(), np.uint16
)

# Scores are 32-bit floats, which represent integers exactly up to this limit.
_RANK_LIMIT = 2**24

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_DUMMY_PREFIX = 3
_REMOVE_SPACES = 4
_ESCAPE_SPACES = 5


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def bytes_to_chars(values: pa.Array) -> pa.Array:
    """Encode string or binary values as strings with one character per input byte."""
    data, offsets = flatten_bytes(values)
    return pa.LargeStringArray.from_buffers(
        len(values), pa.py_buffer(2 * offsets), pa.py_buffer(_BYTE_ALPHABET[data])
    )


def chars_to_bytes(encoded: pa.Array) -> pa.Array:
    """Decode the output of :func:`bytes_to_chars` back to bytes."""
    data, offsets = flatten_bytes(encoded)
    char_to_byte = np.zeros(2**16, np.uint8)
    char_to_byte[_BYTE_ALPHABET] = np.arange(256)
    buffers = [
        None,
        pa.py_buffer(offsets // 2),
        pa.py_buffer(char_to_byte[data.view(np.uint16)]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(encoded), buffers)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a vocabulary as a SentencePiece model, with pieces in rank order and the required ``<unk>`` last.

    Raises:
        ValueError: A single-byte token is missing, a token is empty, or the ranks are not unique values in [0, 2^24).
    """
    if b"" in ranks or any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs each of the 256 bytes as a token, and no empty token"
        )
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= rank < _RANK_LIMIT for rank in ranks.values()
    ):
        raise ValueError(f"ranks must be distinct numbers from 0 to {_RANK_LIMIT - 1}")

    tokens = sorted(ranks, key=ranks.get)
    texts = bytes_to_chars(pa.array(tokens, pa.binary())).to_pylist()
    scores = (-float(ranks[token]) for token in tokens)
    pieces = [
        _encode_field(_TEXT, text.encode()) + _encode_field(_SCORE, score)
        for text, score in zip(texts, scores)
    ]
    pieces.append(_encode_field(_TEXT, b"<unk>") + _encode_field(_KIND, _UNKNOWN))
    disabled_flags = b"".join(
        _encode_field(flag, 0)
        for flag in (_DUMMY_PREFIX, _REMOVE_SPACES, _ESCAPE_SPACES)
    )
    trainer = _encode_field(_TRAINER, _encode_field(_MODEL_TYPE, _BPE))
    normaliser = _encode_field(
        _NORMALISER, _encode_field(_NAME, b"identity") + disabled_flags
    )
    return b"".join(
        [*(_encode_field(_PIECE, piece) for piece in pieces), trainer, normaliser]
    )
