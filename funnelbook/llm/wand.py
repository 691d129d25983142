"""Retrieves every item whose score reaches a threshold, using block-max WAND (Ding and Suel, 2011).

Blocks are ranges of item ids shared by all terms. Block upper bounds for a batch of queries are therefore computed in
one vectorized operation, and cursors only traverse the *live* blocks, whose upper bound reaches the threshold
(Dimopoulos, Nepomnyachiy and Suel, 2013). The bounds assume that each item's most frequent (non-essential) terms match,
up to a small fraction of the threshold, so the long posting lists of those terms are only read in live blocks.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from funnelbook.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
)

_BOUNDS_PER_STEP = 200_000
_ROUNDING_TOLERANCE = 1e-9
_NON_ESSENTIAL_FRACTION = 0.25


class _Cells:
    """The maximum impact and posting range of each *cell*, which is a (term, block) pair."""

    def __init__(self, cell_keys: np.ndarray, impacts: np.ndarray) -> None:
        starts = np.flatnonzero(is_run_start(cell_keys))
        self.keys = cell_keys[starts]
        self.postings = np.append(starts, len(cell_keys))
        self.maxima = np.maximum.reduceat(impacts, starts)


def _is_non_essential(
    terms: np.ndarray, items: np.ndarray, impacts: np.ndarray, budget: float
) -> np.ndarray:
    """Flag the postings of each item's most frequent terms while their cumulative impact stays within ``budget``."""
    order = np.lexsort((-np.bincount(terms)[terms], items))
    cumulative = np.cumsum(impacts[order])
    sum_before_item = np.maximum.accumulate(
        np.where(is_run_start(items[order]), cumulative - impacts[order], 0)
    )
    return (cumulative - sum_before_item <= budget - _ROUNDING_TOLERANCE)[
        np.argsort(order)
    ]


class BlockMaxIndex:
    """An inverted index of (item, impact) postings by term, for searches with a fixed positive ``threshold``.

    The score of an item is the sum of its impacts for the distinct terms of a query.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
        block_size: int = 4,
    ) -> None:
        order = np.lexsort((items, terms))
        terms = terms[order].astype(np.int64)
        self._items = items[order]
        self._impacts = impacts[order]
        self._threshold = threshold
        self._presumed = _NON_ESSENTIAL_FRACTION * threshold
        self._blocks = int(items.max(initial=0)) // block_size + 1
        keys = terms * self._blocks + self._items // block_size
        is_essential = ~_is_non_essential(
            terms, self._items, self._impacts, self._presumed
        )
        self._all, self._telling = _Cells(keys, self._impacts), _Cells(
            keys[is_essential], self._impacts[is_essential]
        )
        essential_terms, self._telling_blocks = np.divmod(
            self._telling.keys, self._blocks
        )
        self._term_cells = np.searchsorted(
            essential_terms, np.arange(terms.max(initial=0) + 2)
        )

    def search(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, item, score) for all scores at or above the threshold. Queries are lists of distinct terms."""
        cell_counts = np.diff(self._term_cells)[terms]
        for start, stop in chunk_ranges(
            np.diff(lengths_to_offsets(cell_counts)[offsets]), _BOUNDS_PER_STEP
        ):
            term_slice = slice(offsets[start], offsets[stop])
            cells = concat_ranges(
                self._term_cells[terms[term_slice]], cell_counts[term_slice]
            )
            base_keys = np.repeat(
                parent_indices(offsets[start : stop + 1]) * self._blocks,
                cell_counts[term_slice],
            )
            block_keys, inverse = np.unique(
                base_keys + self._telling_blocks[cells], return_inverse=True
            )
            upper_bounds = np.bincount(inverse, self._telling.maxima[cells])
            for live_key in block_keys[
                upper_bounds >= self._threshold - self._presumed - _ROUNDING_TOLERANCE
            ].tolist():
                query = start + live_key // self._blocks
                block = live_key % self._blocks
                for item, score in self._walk(
                    terms[offsets[query] : offsets[query + 1]], block
                ):
                    yield query, item, score

    def _walk(self, terms: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """Run WAND over one block. A cursor holds a term's block maximum and its reversed postings (current last)."""
        cell_keys, threshold, cursors = (
            terms * self._blocks + block,
            self._threshold,
            [],
        )
        cells = np.minimum(
            np.searchsorted(self._all.keys, cell_keys), len(self._all.keys) - 1
        )
        for cell in cells[self._all.keys[cells] == cell_keys]:
            postings = slice(*self._all.postings[cell : cell + 2])
            item_impacts = zip(
                self._items[postings].tolist(), self._impacts[postings].tolist()
            )
            cursors.append((float(self._all.maxima[cell]), list(item_impacts)[::-1]))

        while cursors := sorted(
            (cursor for cursor in cursors if cursor[1]),
            key=lambda cursor: cursor[1][-1],
        ):
            pivot = bisect_left(
                list(accumulate(maximum for maximum, _ in cursors)),
                threshold - _ROUNDING_TOLERANCE,
            )
            if pivot == len(cursors):
                return
            item = cursors[pivot][1][-1][0]
            if cursors[0][1][-1][0] < item:
                for _, postings in cursors[:pivot]:
                    while postings and postings[-1][0] < item:
                        postings.pop()
            elif (
                score := sum(
                    postings.pop()[1]
                    for _, postings in cursors
                    if postings[-1][0] == item
                )
            ) >= threshold:
                yield item, score
