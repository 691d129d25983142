"""Splits texts into pre-tokens, the units within which byte-level BPE applies its merges.

The default pattern only distinguishes letters, numbers and whitespace, so it is matched against a whole batch with a
few vectorised operations. Any other pattern falls back to a regex engine, one text at a time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, normalizers

from funnelbook.llm.arrays import flatten_bytes, is_run_start
from funnelbook.llm.words import Words

# The pattern used by public byte-level vocabularies: contractions, and runs of letters, numbers, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _SPACE = 1, 2, 3
# Unicode planes at or above this code point contain no letters, numbers or whitespace.
_CODE_POINT_LIMIT = 0x40000
_LOOKAHEAD = 4


def _character_classes() -> np.ndarray:
    """Return each code point's character class, using the tokenizer libraries' Unicode version rather than Python's."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, _CODE_POINT_LIMIT)]))
    classes = np.zeros(_CODE_POINT_LIMIT + 1, np.uint8)
    for char_class, complement in {
        _LETTER: r"\P{L}+",
        _NUMBER: r"\P{N}+",
        _SPACE: r"\S+",
    }.items():
        classes[
            list(
                map(
                    ord,
                    normalizers.Replace(Regex(complement), "").normalize_str(
                        characters
                    ),
                )
            )
        ] = char_class
    return classes


@dataclass(frozen=True)
class Splitter:
    """Pattern-based pre-tokenizer. The ``classes`` lookup table is only set for :data:`SPLIT_PATTERN`."""

    pattern: str
    classes: np.ndarray | None

    @classmethod
    def of(cls, pattern: str = SPLIT_PATTERN) -> "Splitter":
        """Create a splitter from a pattern, which must not contain capturing groups."""
        if regex.compile(pattern).groups:
            raise ValueError("write the groups of the split pattern as (?:...)")
        return cls(pattern, _character_classes() if pattern == SPLIT_PATTERN else None)

    def split(self, texts: pa.Array) -> Words:
        """Split texts into pre-tokens. The texts must be non-null, valid UTF-8."""
        if self.classes is None:
            matches = map(regex.compile(self.pattern).findall, texts.to_pylist())
            return Words.of(pa.array(matches, pa.list_(pa.large_string())))
        data, offsets = flatten_bytes(texts)
        bounds = self._cuts(np.pad(data, (0, _LOOKAHEAD)), offsets)
        encoded = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        ).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(bounds, offsets),
        )

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Label each byte with the class of the UTF-8 character it belongs to."""
        byte_classes = np.frombuffer(
            bytearray(data).translate(self.classes[:256].tobytes()), np.uint8
        )
        lead_indices = np.flatnonzero(data >= 0xC0)
        lengths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
        for length in (2, 3, 4):
            byte_indices = lead_indices[lengths == length] + np.arange(length)[:, None]
            code_points = data[byte_indices[0]].astype(np.int32) & (0x7F >> length)
            for continuation_indices in byte_indices[1:]:
                code_points = code_points << 6 | data[continuation_indices] & 0x3F
            byte_classes[byte_indices] = self.classes[
                np.minimum(code_points, _CODE_POINT_LIMIT)
            ]
        return byte_classes

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each pre-token, followed by the end offset of the last one."""
        byte_classes = self._classify(data)
        is_text_boundary = np.zeros(len(data), dtype=bool)
        is_text_boundary[offsets] = True
        is_token_start = is_run_start(byte_classes) | is_text_boundary
        is_space = byte_classes == _SPACE

        # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next token.
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:]
        )
        is_token_start[last_spaces + 1] = data[last_spaces] != ord(" ")
        while (is_continuation := data[last_spaces] >> 6 == 0b10).any():
            last_spaces -= is_continuation
        is_token_start[last_spaces] = True

        apostrophes = np.flatnonzero(is_token_start & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + offset] == byte)
                    & ~is_text_boundary[matches + offset]
                ]
            is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return np.flatnonzero(is_token_start[: offsets[-1] + 1])
