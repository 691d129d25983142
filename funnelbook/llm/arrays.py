"""Executor-side helpers for Arrow batches. Nested lists are represented as flat values plus offsets."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices of this size.
SLICE_BYTES = 2 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the start of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to a list array. This is the inverse of :func:`lists_to_matrix`."""
    return to_list_array(matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel())


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and zero-based offsets of a numeric list array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous (start, stop) ranges. Each may exceed ``target_size`` by less than its last item."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // target_size))
    return pairwise([*starts.tolist(), len(sizes)])


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise stay at peak memory usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to small slices and concatenate the results, for steps that produce several values per word."""
    results = pa.concat_arrays(
        [func(chunk) for chunk in slice_texts(texts, SLICE_BYTES // 4)]
    )
    release_memory()
    return results


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array into slices of about ``target_bytes`` without splitting any text."""
    return (
        texts[start:stop]
        for start, stop in chunk_ranges(
            pc.binary_length(texts).to_numpy(), target_bytes
        )
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` in the ``text`` column."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[start:stop]
    release_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans batches. Yield (batch, group offsets) pairs.

    The caller must ensure that group sizes are bounded.
    """
    pending_group = None
    for batch in batches:
        if not len(batch):
            continue
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        group_starts = np.flatnonzero(
            np.any([is_run_start(batch[key].to_numpy()) for key in keys], axis=0)
        )
        pending_group = batch[int(group_starts[-1]) :]
        if len(group_starts) > 1:
            yield batch[: int(group_starts[-1])], group_starts
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])
        release_memory()
