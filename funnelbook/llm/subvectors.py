"""Pages of integer vectors, losslessly dictionary-encoded per block of dimensions.

Short blocks of a quantised embedding have low cardinality, so a page holds far fewer distinct subvectors than codes.
A squared distance is the sum of the per-block squared distances, each computed once per distinct subvector.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from funnelbook.llm.arrays import is_run_start, to_list_array

PAGE_SCHEMA = "ids array<long>, blocks array<struct<width: int, dictionary: binary, codes: binary>>"

# Dictionary codes are 16 bits wide.
MAX_PAGE_ROWS = 2**16

# Keeps squared distances between vectors, and between vectors and their means, below 2^63.
_MAX_SQUARED_NORM = 2.0**60
_CENTROIDS_PER_STEP = 32
_ROWS_IN_CACHE = 2048
_BLOCKS_TYPE = pa.list_(
    pa.struct({"width": pa.int32(), "dictionary": pa.binary(), "codes": pa.binary()})
)


def _dictionary_encode(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary of the matrix's distinct rows, and each row's index into it."""
    n_rows, width = block.shape
    buffer = pa.py_buffer(np.ascontiguousarray(block, "<i8"))
    encoded = pa.Array.from_buffers(
        pa.binary(8 * width), n_rows, [None, buffer]
    ).dictionary_encode()
    dictionary = np.frombuffer(
        encoded.dictionary.buffers()[1], "<i8", len(encoded.dictionary) * width
    )
    return dictionary.reshape(-1, width), encoded.indices.to_numpy().astype("<u2")


@dataclass(frozen=True)
class Page:
    """Vector ids and, for each block, a dictionary of distinct subvectors and one code per vector."""

    ids: pa.Array
    blocks: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def encode(
        cls, ids: pa.Array, vectors: np.ndarray, block_dimensions: int
    ) -> "Page":
        """Encode up to :data:`MAX_PAGE_ROWS` vectors. The last block holds the remaining dimensions."""
        if (
            np.einsum("ij,ij->i", vectors, vectors, dtype=float).max()
            > _MAX_SQUARED_NORM
        ):
            raise OverflowError(
                "squared distances would not fit 64 bits; choose a smaller scale"
            )
        starts = range(0, vectors.shape[1], block_dimensions)
        return cls(
            ids,
            [
                _dictionary_encode(vectors[:, start : start + block_dimensions])
                for start in starts
            ],
        )

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Page"]:
        """Yield one page per :data:`PAGE_SCHEMA` row."""

        def parse_block(
            width: int, dictionary: bytes, codes: bytes
        ) -> tuple[np.ndarray, np.ndarray]:
            return np.frombuffer(dictionary, "<i8").reshape(-1, width), np.frombuffer(
                codes, "<u2"
            )

        for batch in batches:
            for ids, blocks in zip(batch["ids"], batch["blocks"]):
                yield cls(
                    ids.values, [parse_block(**fields) for fields in blocks.as_py()]
                )

    def to_arrow(self) -> pa.RecordBatch:
        """Return the page as a single :data:`PAGE_SCHEMA` row."""
        blocks = [
            (dictionary.shape[1], dictionary.tobytes(), codes.tobytes())
            for dictionary, codes in self.blocks
        ]
        return pa.record_batch(
            {
                "ids": to_list_array([0, len(self.ids)], self.ids),
                "blocks": pa.array([blocks], _BLOCKS_TYPE),
            }
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and squared distance. Ties go to the lowest index."""
        clusters = np.zeros(len(self.ids), np.int32)
        min_distances = np.full(len(self.ids), np.iinfo(np.int64).max)
        for start in range(0, len(centroids), _CENTROIDS_PER_STEP):
            distances = self._distances(centroids[start : start + _CENTROIDS_PER_STEP])
            is_nearer = (chunk_min := distances.min(axis=1)) < min_distances
            clusters[is_nearer], min_distances[is_nearer] = (
                start + distances.argmin(axis=1)[is_nearer],
                chunk_min[is_nearer],
            )
        return clusters, min_distances

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        distances, start = np.zeros((len(self.ids), len(centroids)), np.int64), 0
        for dictionary, codes in self.blocks:
            stop = start + dictionary.shape[1]
            distance_table = sum(
                (coords[:, None] - centroid_coords) ** 2
                for coords, centroid_coords in zip(
                    dictionary.T, centroids.T[start:stop]
                )
            )
            for row in range(0, len(codes), _ROWS_IN_CACHE):
                distances[row : row + _ROWS_IN_CACHE] += distance_table.take(
                    codes[row : row + _ROWS_IN_CACHE], axis=0
                )
            start = stop
        return distances

    def totals(self, clusters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids, vector counts and element-wise sums of the non-empty clusters."""
        order = np.argsort(clusters)
        starts = np.flatnonzero(is_run_start(clusters[order]))
        sums = [
            np.add.reduceat(dictionary.take(codes[order], axis=0), starts)
            for dictionary, codes in self.blocks
        ]
        return (
            clusters[order[starts]],
            np.diff(starts, append=len(order)),
            np.hstack(sums),
        )
