"""Builds the enhanced suffix array of a text block, and selects the anchors that partition windows into blocks."""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from funnelbook.llm.arrays import is_run_start

# Sentinel preceding the first byte of a text. Treated as unequal to every symbol, including itself.
TEXT_START = -1

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_STEP = 32_768


class AnchorSelector:
    """Selects an anchor for each window of ``length`` bytes: its minimum-hash substring of a third of that length.

    The choice depends only on the window's bytes, so identical windows have identical anchors, and adjacent windows
    usually share one (minimizers: Roberts et al., 2004).
    """

    def __init__(self, length: int) -> None:
        self.length = length
        self.anchor_bytes = max(length // 3, 1)
        self.choices = length - self.anchor_bytes + 1

    def stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Group the consecutive windows of each text into runs that share an anchor.

        Returns each run's text index, along with its ``start`` offset in that text, its number of ``windows``, the
        offset ``lead`` from its start to the anchor, and the anchor's hash ``bucket``.
        """
        change_points, anchors, hashes = self._changes(data)
        ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        boundaries = np.unique(np.concatenate([change_points, offsets, ends]))
        text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < ends[text_indices]
        starts = boundaries[:-1][in_bounds]
        n_windows = np.diff(boundaries)[in_bounds]
        text_indices = text_indices[in_bounds]
        run_indices = np.searchsorted(change_points, starts, side="right") - 1
        columns = {
            "start": starts - offsets[text_indices],
            "windows": n_windows,
            "lead": anchors[run_indices] - starts,
        }
        return text_indices, {
            **{name: values.astype(np.int32) for name, values in columns.items()},
            "bucket": hashes[run_indices],
        }

    def _changes(self, data: np.ndarray) -> np.ndarray:
        """Return the window offsets at which the anchor changes, with the new anchors' offsets and hashes."""
        chunk_size = _WINDOWS_PER_STEP + self.length - 1
        powers, inverses = (
            np.cumprod(np.full(chunk_size, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        powers *= np.uint64(_HASH_BASE)
        positions = np.arange(chunk_size, dtype=np.uint64)
        position_mask = np.uint64(2 ** chunk_size.bit_length() - 1)
        prefix_sums = np.zeros(chunk_size + 1, np.uint64)
        chunk_changes = [np.empty((3, 0), np.int64)]
        for start in range(0, len(data) - self.length + 1, _WINDOWS_PER_STEP):
            chunk = data[start : start + chunk_size]
            n_hashes = len(chunk) - self.anchor_bytes + 1
            np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
            hashes = (
                prefix_sums[self.anchor_bytes : len(chunk) + 1] - prefix_sums[:n_hashes]
            ) * inverses[:n_hashes]
            minimizers = hashes & ~position_mask | positions[:n_hashes]
            span = 1
            while step := min(span, self.choices - span):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                span = span + step
            windows = np.flatnonzero(is_run_start(minimizers))
            anchors = (minimizers[windows] & position_mask).astype(np.int64)
            chunk_changes.append(
                np.stack(
                    [start + windows, start + anchors, hashes[anchors].view(np.int64)]
                )
            )
        changes = np.concatenate(chunk_changes, axis=1)
        return changes[:, is_run_start(changes[1])]


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of short suffixes of ``data``, and each adjacent pair's longest common prefix length."""
    width = int(lengths.max()) + 1
    length_order = np.argsort(lengths, kind="stable")
    suffixes = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts[length_order]]
    suffixes *= np.arange(width, dtype=np.int32) < lengths[length_order, None].astype(
        np.int32
    )
    lexical_order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes = suffixes[lexical_order]
    order = length_order[lexical_order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[
        np.arange(len(mismatches)), np.minimum(lengths[order[1:]], lengths[order[:-1]])
    ] = True
    return order, mismatches.argmax(axis=1)


def maximal_intervals(
    adjacent_pairs: Iterable[tuple[int, bool]],
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up with a stack (Abouelhoda, Kurtz and Ohlebusch, 2004).

    A longest common prefix (LCP) interval holds all suffixes that share a prefix, where the following symbols are not
    all equal. If the preceding symbols are not all equal either (the interval is left-diverse), the prefix is a maximal
    repeat and the interval lists all its occurrences.

    Args:
        adjacent_pairs: For each pair of adjacent suffixes in sorted order: their LCP length, or 0 if it is below the
            minimum of interest, and whether their preceding symbols differ.

    Yields:
        The start index, exclusive end index and length of each maximal repeat. Indices refer to the sorted suffixes.
    """
    stack = []
    for i, (lcp, left_differs) in enumerate(chain(adjacent_pairs, [(0, False)])):
        start, is_left_diverse = i, False
        while stack and stack[-1][0] > lcp:
            length, start, was_left_diverse = stack.pop()
            if is_left_diverse := is_left_diverse or was_left_diverse:
                yield start, i + 1, length
        if stack and stack[-1][0] == lcp:
            stack[-1][2] |= is_left_diverse or left_differs
        elif lcp:
            stack.append([lcp, start, is_left_diverse or left_differs])
