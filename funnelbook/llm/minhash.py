"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelbook.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    chunk_ranges,
    concat_ranges,
)
from funnelbook.llm.words import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_IN_CACHE = 50_000


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles, and the offsets delimiting the texts.

    A shingle is ``width`` consecutive words, ASCII-lowercased. A non-empty text with fewer words yields one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    padded_starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.ids) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, lengths)] = words.hashes()[words.ids]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for pos in range(width):
        hashes += padded[pos : pos + len(hashes)]
        hashes *= _HASH_MULTIPLIER

    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    shingles = hashes[concat_ranges(padded_starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


@dataclass(frozen=True)
class SignatureScheme:
    """Signature layout and multi-index hashing parameters (Norouzi, Punjani and Fleet, 2012).

    A signature consists of ``chunks`` 64-bit integers. Each holds ``chunk_symbols`` MinHash values of ``bits`` bits,
    one per byte. Signatures are compared by Hamming distance over symbols. If the distance is within
    :attr:`max_distance`, then by the pigeonhole principle some chunk differs in at most ``chunk_errors`` symbols.
    """

    chunks: int = 24
    chunk_symbols: int = 7
    chunk_errors: int = 1
    bits: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.chunks > 0
            and 0 <= self.chunk_errors < self.chunk_symbols <= 8
            and 1 <= self.bits <= 8
        ):
            raise ValueError(
                "a chunk holds up to 8 symbols of up to 8 bits, and more symbols than errors"
            )

    @property
    def max_distance(self) -> int:
        """The largest distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @classmethod
    def for_similarity(
        cls, similarity: float, num_symbols: int = 168, max_miss_rate: float = 1e-4
    ) -> "SignatureScheme":
        """Return the scheme with the longest chunks, and so the fewest false positives, within ``max_miss_rate``."""
        for chunk_symbols in range(8, 1, -1):
            if (scheme := cls(num_symbols // chunk_symbols, chunk_symbols)).miss_rate(
                similarity
            ) <= max_miss_rate:
                return scheme
        raise ValueError(
            f"{num_symbols} symbols are too few to find pairs of similarity {similarity}"
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that the signature distance exceeds :attr:`max_distance` at this Jaccard similarity."""
        num_symbols = self.chunks * self.chunk_symbols
        p_mismatch = (1 - similarity) * (1 - 2**-self.bits)
        tail = range(self.max_distance + 1, num_symbols + 1)
        return sum(
            math.comb(num_symbols, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (num_symbols - k)
            for k in tail
        )

    def error_masks(self) -> list[int]:
        """Return a bitmask for each combination of symbols allowed to differ.

        Chunks that differ in at most ``chunk_errors`` symbols are equal under at least one mask.
        """
        ignored_sets = combinations(range(self.chunk_symbols), self.chunk_errors)
        masks = (
            bytes(0 if symbol in ignored else 255 for symbol in range(8))
            for ignored in ignored_sets
        )
        return [int.from_bytes(mask, "little", signed=True) for mask in masks]

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each shingle set's signature as a row of chunks. Empty sets get an all-zero signature."""
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=self.chunks * self.chunk_symbols, dtype=np.uint32
        )
        values = (shingles >> 32).astype(np.uint32)
        sizes = np.diff(offsets)
        non_empty = np.flatnonzero(sizes)
        min_hashes = np.zeros((len(multipliers), len(non_empty)), np.uint32)
        for first, stop in chunk_ranges(sizes[non_empty], _SHINGLES_IN_CACHE):
            starts = offsets[non_empty[first:stop]]
            batch = values[starts[0] : offsets[non_empty[stop - 1] + 1]]
            starts = starts - starts[0]
            for row, multiplier in zip(min_hashes, multipliers | 1):
                np.minimum.reduceat(batch * multiplier, starts, out=row[first:stop])
        symbols = np.zeros((len(sizes), self.chunks, 8), np.uint8)
        truncated = min_hashes.T * _HASH_MULTIPLIER >> np.uint64(64 - self.bits)
        symbols[non_empty, :, : self.chunk_symbols] = truncated.reshape(
            len(non_empty), self.chunks, self.chunk_symbols
        )
        return symbols.view("<i8")[:, :, 0]


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the symbol-level Hamming distance between each signature in ``left`` and each in ``right``."""
    mismatches = left.view(np.uint8)[:, None, :] != right.view(np.uint8)[None, :, :]
    return np.bitwise_count(mismatches.view(np.uint64)).sum(axis=2, dtype=np.uint16)
