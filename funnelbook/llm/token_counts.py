"""Maintains token counts incrementally, re-encoding only the edited regions of a document.

A document is split into *leaves*: runs of whole pre-tokens, whose token counts are additive. A segment tree stores the
character and token counts under each node. An edit is located by descending the character sums; the affected leaves
are re-encoded with a few characters of context, and the sums on their paths to the root are updated.
"""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelbook.llm.arrays import (
    slice_batches,
    flatten_bytes,
    is_run_start,
    lengths_to_offsets,
    parent_indices,
)
from funnelbook.llm.corpus import doc_id, store, valid_utf8_text
from funnelbook.llm.spans import Edit, replace, merge_overlapping_edits
from funnelbook.llm.tokenizer import Encoder, broadcast_encoder, split_pieces

LEAF_CHARACTERS = 96

_COUNTED_COLUMNS = ("doc_id", "text", "n_tokens", "tree")
_COUNTED_SCHEMA = "doc_id long, text string, n_tokens long, tree binary"
_EDITED_SCHEMA = (
    f"{_COUNTED_SCHEMA}, n_tokens_before long, n_edits long, n_chars_encoded long"
)
_ARROW_EDITS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "new": pa.string()})
)


class SegmentTree:
    """Sums of (characters, tokens). Node 1 is the root, and the children of node ``i`` are ``2i`` and ``2i + 1``."""

    def __init__(self, sums: np.ndarray) -> None:
        self.sums, self.width = sums, len(sums) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from (characters, tokens) rows, padded to a power of two with empty leaves."""
        level_size = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * level_size, 2), "<i4")
        sums[level_size : level_size + len(leaves)] = leaves
        while level_size := level_size // 2:
            sums[level_size : 2 * level_size] = (
                sums[2 * level_size : 4 * level_size : 2]
                + sums[2 * level_size + 1 : 4 * level_size : 2]
            )
        return cls(sums)

    @property
    def tokens(self) -> int:
        """The document's total token count."""
        return int(self.sums[1, 1])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing a character position."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.sums[node, 0]:
                node, start = node + 1, start + int(self.sums[node, 0])
        return node - self.width, start, start + int(self.sums[node, 0])

    def splice(self, start: int, stop: int, leaves: np.ndarray) -> "SegmentTree":
        """Replace a range of leaves in place, or return a rebuilt tree if the new leaves do not fit the range."""
        if len(leaves) > stop - start:
            old_leaves = self.sums[self.width :]
            tail = old_leaves[stop:]
            return SegmentTree.over(
                np.concatenate([old_leaves[:start], leaves, tail[tail[:, 0] > 0]])
            )
        low, high = self.width + start, self.width + stop
        self.sums[low:high] = 0
        self.sums[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.sums[low:high] = (
                self.sums[2 * low : 2 * high : 2]
                + self.sums[2 * low + 1 : 2 * high : 2]
            )
        return self


def _split_bounded_pieces(
    texts: pa.Array, encoder: Encoder, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Like :func:`split_pieces`, but also split pieces over ``max_bytes`` at the tokenizer's pre-token boundaries."""
    pieces, piece_offsets = split_pieces(texts)
    data, byte_offsets = flatten_bytes(pieces)
    text_offsets = byte_offsets[piece_offsets]
    oversized = np.flatnonzero(np.diff(byte_offsets) > max_bytes)
    if split_points := [
        byte_offsets[i] + boundary
        for i in oversized
        for boundary in encoder.borders(pieces[i].as_py())
    ]:
        byte_offsets = np.sort(np.append(byte_offsets, split_points), kind="stable")
        byte_offsets = byte_offsets[is_run_start(byte_offsets)]
    pieces = pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(byte_offsets, text_offsets)


def measure_leaves(
    texts: pa.Array, encoder: Encoder, leaf_characters: int
) -> list[np.ndarray]:
    """Return the (characters, tokens) counts of each text's leaves. A short remainder is merged into the last leaf."""
    pieces, piece_offsets = _split_bounded_pieces(texts, encoder, leaf_characters // 2)
    sizes = [pc.utf8_length(pieces), pc.list_value_length(encoder.recall(pieces))]
    prefix_sums = np.stack(
        [lengths_to_offsets(size.to_numpy()) for size in sizes], axis=1
    )
    text_indices = parent_indices(piece_offsets)
    text_starts = prefix_sums[piece_offsets, 0]
    last_leaf = np.maximum(
        (np.diff(text_starts) + leaf_characters // 2) // leaf_characters - 1, 0
    )
    leaf_indices = np.minimum(
        (prefix_sums[:-1, 0] - text_starts[text_indices]) // leaf_characters,
        last_leaf[text_indices],
    )
    leaf_starts = np.flatnonzero(
        is_run_start(text_indices) | is_run_start(leaf_indices)
    )
    leaves = np.diff(prefix_sums[np.append(leaf_starts, len(pieces))], axis=0)
    return [
        leaves[start:stop]
        for start, stop in pairwise(
            np.searchsorted(leaf_starts, piece_offsets).tolist()
        )
    ]


def count_batch_tokens(
    batch: pa.RecordBatch, encoder: Encoder, leaf_characters: int
) -> pa.RecordBatch:
    """Append the ``n_tokens`` and ``tree`` columns to a batch of documents."""
    trees = [
        SegmentTree.over(leaves)
        for leaves in measure_leaves(batch["text"], encoder, leaf_characters)
    ]
    batch = batch.append_column(
        "n_tokens", pa.array([tree.tokens for tree in trees], pa.int64())
    )
    return batch.append_column(
        "tree", pa.array([tree.sums.tobytes() for tree in trees], pa.binary())
    )


def _find_edited_regions(
    text: str, tree: SegmentTree, edits: list[tuple], context: int
) -> Iterator[tuple[int, int, str]]:
    """Yield each range of leaves affected by the edits, with its updated text.

    A region includes ``context`` unchanged characters on both sides of each edit, so its boundaries stay valid.
    """
    regions = []
    for edit in edits:
        first_leaf, start, _ = tree.locate(max(edit[0] - context, 0))
        last_leaf, _, end = tree.locate(max(min(edit[1] + context, len(text)) - 1, 0))
        if not regions or first_leaf >= regions[-1]["stop"]:
            regions.append({"first": first_leaf, "start": start, "edits": []})
        regions[-1] |= {"stop": last_leaf + 1, "end": end}
        regions[-1]["edits"].append(
            (edit[0] - regions[-1]["start"], edit[1] - regions[-1]["start"], edit[2])
        )
    for region in regions:
        yield region["first"], region["stop"], replace(
            text[region["start"] : region["end"]], region["edits"]
        )


def _normalize_edits(edits: list[dict], length: int) -> list[tuple[int, int, str]]:
    starts = [min(max(edit["start"], 0), length) for edit in edits]
    return merge_overlapping_edits(
        {
            (start, min(max(edit["end"], start), length), edit["new"])
            for start, edit in zip(starts, edits)
        }
    )


def edit_batch(
    batch: pa.RecordBatch, encoder: Encoder, leaf_characters: int
) -> pa.RecordBatch:
    """Apply a batch's ``edits`` column and update its token counts, re-encoding all affected regions in one call."""
    is_edited = pc.greater(pc.list_value_length(batch["edits"]), 0).fill_null(False)
    rows, regions = batch.filter(is_edited).to_pylist(), []
    for row in rows:
        edits = _normalize_edits(row["edits"], len(row["text"]))
        tree = SegmentTree(np.frombuffer(row["tree"], "<i4").reshape(-1, 2).copy())
        regions += [
            (row, *region)
            for region in _find_edited_regions(
                row["text"], tree, edits, encoder.context
            )
        ]
        row |= {
            "text": replace(row["text"], edits),
            "tree": tree,
            "n_edits": len(edits),
            "n_chars_encoded": 0,
        }
    region_leaves = measure_leaves(
        pa.array([region[-1] for region in regions], pa.string()),
        encoder,
        leaf_characters,
    )
    for (row, start, stop, text), leaves in reversed(list(zip(regions, region_leaves))):
        row |= {
            "tree": row["tree"].splice(start, stop, leaves),
            "n_chars_encoded": row["n_chars_encoded"] + len(text),
        }
    for row in rows:
        row |= {"n_tokens": row["tree"].tokens, "tree": row["tree"].sums.tobytes()}

    def update_column(name: str, column: pa.Array) -> pa.Array:
        return pc.replace_with_mask(
            column, is_edited, pa.array([row[name] for row in rows], column.type)
        )

    zeros = pa.array(np.zeros(len(batch), np.int64))
    columns = {name: update_column(name, batch[name]) for name in _COUNTED_COLUMNS}
    metrics = {
        name: update_column(name, zeros) for name in ("n_edits", "n_chars_encoded")
    }
    return pa.record_batch({**columns, "n_tokens_before": batch["n_tokens"], **metrics})


def count_tokens(
    docs: DataFrame,
    tokenizer: str | os.PathLike | None = None,
    leaf_characters: int = LEAF_CHARACTERS,
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and the segment ``tree`` for every row, treating null text as empty.

    The result can be persisted and updated incrementally with :func:`apply_edits`.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            count_batch_tokens(batch, encoder(), leaf_characters)
            for batch in slice_batches(batches)
        )

    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        count_partition, _COUNTED_SCHEMA
    )


def _group_edits_by_document(edits: DataFrame) -> DataFrame:
    offset_cols = [F.col(name).cast("long").alias(name) for name in ("start", "end")]
    distinct_edits = F.collect_set(
        F.struct(*offset_cols, valid_utf8_text("replacement").alias("new"))
    ).alias("edits")
    return store(
        edits.dropna(subset=["doc_id", "start", "end"])
        .groupBy("doc_id")
        .agg(distinct_edits)
    )


def apply_edits(
    counted_docs: DataFrame,
    edits: DataFrame,
    tokenizer: str | os.PathLike | None = None,
    leaf_characters: int = LEAF_CHARACTERS,
) -> DataFrame:
    """Apply edits to documents and update their token counts and trees, so that the result can be edited again.

    Adds ``n_tokens_before``, ``n_edits`` and ``n_chars_encoded``. All rows are returned, including unedited ones.

    Args:
        counted_docs: Output of :func:`count_tokens` or of this function, produced with the same tokenizer.
        edits: ``doc_id``, ``start``, ``end`` (code point offsets into the unedited text) and ``replacement``. An edit
            applies to all rows with its id, and is ignored if its id or either offset is null. A null replacement
            deletes the span, and offsets are clamped to the text. Identical edits are deduplicated, and overlapping
            edits are merged, keeping the first replacement.
    """
    encoder = broadcast_encoder(counted_docs.sparkSession, tokenizer)

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            edit_batch(batch, encoder(), leaf_characters)
            for batch in slice_batches(batches)
        )

    docs_with_edits = counted_docs.select(*_COUNTED_COLUMNS).join(
        _group_edits_by_document(edits), "doc_id", "left"
    )
    return docs_with_edits.mapInArrow(edit_partition, _EDITED_SCHEMA)


def edit_by_rule(
    counted_docs: DataFrame,
    rule: Callable[[pa.Array], list[list[Edit]]],
    tokenizer: str | os.PathLike | None = None,
    leaf_characters: int = LEAF_CHARACTERS,
) -> DataFrame:
    """Like :func:`apply_edits`, but derive the edits from each text, in one pass without a join or a shuffle.

    Edits are computed per row, so ids may be null or duplicated. Empty input returns no rows.

    Args:
        rule: Takes an array of non-null texts and returns the (start, end, replacement) edits for each.
    """
    encoder = broadcast_encoder(counted_docs.sparkSession, tokenizer)

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            edits = pa.array(rule(batch["text"]), _ARROW_EDITS_TYPE)
            yield edit_batch(
                batch.append_column("edits", edits), encoder(), leaf_characters
            )

    return counted_docs.select(*_COUNTED_COLUMNS).mapInArrow(
        edit_partition, _EDITED_SCHEMA
    )
