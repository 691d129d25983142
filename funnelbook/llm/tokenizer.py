"""Tokenizes texts with a byte-level ``tokenizers`` file, caching the token ids of each distinct piece.

A tokenizer never merges across pre-tokens, and a pre-token always ends where whitespace follows non-whitespace, or a
comma or period follows a letter. Texts are split into pieces at those boundaries, so a cached piece does not need to
be encoded again.
"""

import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from funnelbook.llm.arrays import (
    flat,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    slice_texts,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_REMEMBERED_BYTES = 48 * 1024 * 1024
_BYTES_PER_CALL = 8 * 1024
_CONTRACTION_CONTEXT = len("x'll")
_PROBE_TEXT = "It's  one test,\n\n of 12 cuts:\u00a0 déjà vu \n"


def default_tokenizer_path() -> Path:
    """Return the path of the default byte-level tokenizer under the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


def _is_safe_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions that are guaranteed to be pre-token boundaries."""
    current, prev1, prev2, prev3 = (
        data[np.maximum(positions - lag, 0)] for lag in range(4)
    )
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    may_follow_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    follows_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punct = (current == ord(",")) | (current == ord("."))
    return (is_space & ~may_follow_space) | (is_punct & follows_letter)


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe boundaries, and return the flattened pieces and each text's offsets into them."""
    data, offsets = flatten_bytes(texts)
    candidates = np.flatnonzero(data <= ord("."))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[candidates[_is_safe_boundary(data, candidates)]] = is_boundary[
        offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, using a bounded piece cache."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = (
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        # The number of characters on either side of a position that can affect whether it is a pre-token boundary.
        self.context = _CONTRACTION_CONTEXT + max(map(len, added_tokens), default=0)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in added_tokens else token
            )
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = "".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        if (
            self.encode(pa.array([probe]))[0].tolist()
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                "the tokenizer's pre-tokens do not end where texts are cut"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them."""
        pieces, piece_offsets = split_pieces(texts)
        ids, offsets = flat(self.recall(pieces))
        return ids, offsets[piece_offsets]

    def borders(self, text: str) -> list[int]:
        """Return the end byte offset of each pre-token, except those that end in whitespace.

        How a run of whitespace is split depends on what follows it, so it would encode differently at a piece's end.
        """
        boundaries, offset = [], 0
        for index, segment in enumerate(re.split(f"({self._added})", text)):
            is_added = index % 2
            spans = (
                [(segment, (0, None))]
                if is_added
                else self._tokenizer.pre_tokenizer.pre_tokenize_str(segment)
            )
            for pre_token in (segment[start:end] for _, (start, end) in spans):
                offset += len(pre_token.encode())
                if not pre_token[-1].isspace():
                    boundaries.append(offset)
        return boundaries

    def recall(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, encoding only the cache misses."""
        while self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent pieces are cached early, so evict the newer half.
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        dict_encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, *map(self.encode_pieces, slice_texts(misses, _BYTES_PER_CALL))]
        )
        self._pieces = pa.concat_arrays([self._pieces, misses])
        return self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Pieces that meet at a safe boundary are encoded in a single call."""
        data, offsets = flatten_bytes(pieces)
        boundaries, ids = offsets[1:-1], []
        for start, stop in pairwise(
            [0, *boundaries[~_is_safe_boundary(data, boundaries)], len(data)]
        ):
            [encoding] = self._tokenizer.encode_batch_fast(
                [bytes(data[start:stop]).decode()], add_special_tokens=False
            )
            ids += encoding.ids
        ids = np.array(ids, np.uint32)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            raise ValueError(
                "the tokenizer is not byte-level: its tokens do not add up to the text"
            )
        return to_list_array(np.searchsorted(token_offsets, offsets), ids)


def broadcast_encoder(
    spark: SparkSession, path: str | os.PathLike | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file to the executors, and return a function that tasks call to get an encoder.

    A Python worker keeps broadcast values between tasks, so the encoder and its piece cache are reused too.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path or default_tokenizer_path()).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
