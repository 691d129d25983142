"""Finds and removes long repeated passages using enhanced suffix arrays.

A corpus-wide suffix array would not fit in one task, so suffixes are sharded by content. Texts are split into
overlapping *pieces* whose windows share an anchor. A *bucket* holds all pieces with that anchor, and therefore every
occurrence of each of its windows. Text is only shuffled for anchors that occur more than once, identical pieces are
deduplicated before sorting, and buckets with too many distinct pieces are split using longer anchors.

Each task sorts the suffixes in its buckets and scans their LCP interval tree for maximal repeats. A repeat that spans
several anchors appears as a chain of overlapping repeats covering the same bytes. That is enough for
:func:`remove_repeats`; :mod:`funnelbook.llm.repeat_groups` follows each chain from its head to recover the full length.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelbook.llm.arrays import (
    slice_batches,
    flat,
    flatten_bytes,
    is_run_start,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    chunk_ranges,
    concat_ranges,
    rebatch_by_group,
)
from funnelbook.llm.corpus import ROW_KEY, doc_id, row_key, repartition_by_keys, store
from funnelbook.llm.suffix_array import (
    TEXT_START,
    AnchorSelector,
    maximal_intervals,
    sort_suffixes,
)

MAX_BUCKET_PIECES = 1000

_SPLIT_FANOUT = 6
_SUFFIXES_PER_BLOCK = 30_000
_PIECE_KEY = ["bucket", "piece"]


def _as_bytes(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(doc_id(), *row_key(), text.alias("text"))


def _find_shared_pieces(texts: DataFrame, anchors: AnchorSelector) -> DataFrame:
    """Return each occurrence of a piece with a repeated anchor, with its ``bytes`` and preceding byte ``before``."""

    def segment_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, columns = anchors.stretches(*flatten_bytes(batch["text"]))
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in ROW_KEY} | columns
            )

    schema = "key_id long, key_hash long, start int, windows int, lead int, bucket long"
    segments = store(texts.mapInArrow(segment_texts, schema))
    shared_buckets = store(
        segments.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    segment_set = F.collect_set(F.struct("start", "windows", "lead", "bucket")).alias(
        "stretches"
    )
    candidates = store(
        segments.join(shared_buckets, "bucket", "left_semi")
        .groupBy(*ROW_KEY)
        .agg(segment_set)
    )
    with_text = texts.join(candidates, ROW_KEY).select(
        *ROW_KEY, "text", F.inline(F.sort_array("stretches"))
    )
    return _extract_pieces(
        with_text.withColumns({"skip": F.col("start"), "before": F.lit(TEXT_START)}),
        anchors.length,
    )


def _extract_pieces(segments: DataFrame, length: int) -> DataFrame:
    """Extract and materialise the pieces that start ``skip`` bytes into ``text`` and span ``windows`` windows."""
    prev_byte = F.expr(
        "if(skip = 0, before, int(conv(hex(substring(text, skip, 1)), 16, 10)))"
    ).alias("before")
    content = F.expr(f"substring(text, skip + 1, windows + {length - 1})").alias(
        "bytes"
    )
    pieces = segments.select(
        *ROW_KEY, "start", "windows", "lead", "bucket", prev_byte, content
    )
    return store(pieces.withColumn("piece", F.xxhash64("before", "bytes")))


def _split_into_bands(pieces: DataFrame, band_width: int, length: int) -> DataFrame:
    """Split pieces into bands by window-to-anchor distance. A band's anchor is the overlap of all its windows."""
    bands = F.expr(
        f"sequence(int((lead - windows + 1) div {band_width}), int(lead div {band_width}))"
    )
    min_distance = F.col("band") * band_width
    max_distance = F.col("band") * band_width + band_width - 1
    skip = F.greatest(F.col("lead") - max_distance, F.lit(0))
    band_anchor = F.substring(
        "bytes", F.col("lead") - min_distance + 1, length - band_width + 1
    )
    stop = F.least(F.col("lead") - min_distance + 1, F.col("windows"))
    updates = {
        "text": F.col("bytes"),
        "skip": skip,
        "start": F.col("start") + skip,
        "windows": stop - skip,
        "lead": F.col("lead") - skip,
        "bucket": F.xxhash64("bucket", "band", band_anchor),
    }
    return _extract_pieces(
        pieces.withColumn("band", F.explode(bands)).withColumns(updates), length
    )


def _split_skewed_buckets(
    pieces: DataFrame, anchors: AnchorSelector, bucket_pieces: int
) -> DataFrame:
    """Split skewed buckets into progressively narrower bands. A one-window band has at most 257 distinct pieces."""
    band_widths, balanced_parts = [1], []
    while band_widths[-1] * _SPLIT_FANOUT < anchors.choices:
        band_widths.append(band_widths[-1] * _SPLIT_FANOUT)
    for band_width in reversed(band_widths):
        counts = pieces.groupBy("bucket").agg(F.count_distinct("piece").alias("pieces"))
        skewed_buckets = store(
            counts.filter(F.col("pieces") > bucket_pieces).select("bucket")
        )
        if skewed_buckets.isEmpty():
            break
        balanced_parts.append(pieces.join(skewed_buckets, "bucket", "left_anti"))
        pieces = _split_into_bands(
            pieces.join(skewed_buckets, "bucket", "left_semi"),
            band_width,
            anchors.length,
        )
    return reduce(DataFrame.unionByName, balanced_parts, pieces)


def _differs_from_previous(symbols: np.ndarray) -> np.ndarray:
    return (symbols[1:] != symbols[:-1]) | (symbols[1:] == TEXT_START)


def _find_block_repeats(
    block: pa.RecordBatch, suffix_counts: np.ndarray, length: int
) -> pa.RecordBatch:
    """Return the start offsets of maximal repeats in each piece, with the longest length and a head flag per offset.

    The first suffix of a duplicated piece is included twice, so that it forms an interval even with no other match.
    """
    data, offsets = flatten_bytes(block["bytes"])
    duplicated = np.flatnonzero(block["copies"].to_numpy() > 1)
    piece_idx = np.concatenate(
        [parent_indices(lengths_to_offsets(suffix_counts)), duplicated]
    )
    starts = np.concatenate(
        [concat_ranges(offsets[:-1], suffix_counts), offsets[duplicated]]
    )
    order, lcp = sort_suffixes(data, starts, offsets[piece_idx + 1] - starts)
    piece_idx, starts, lcp = (
        piece_idx[order],
        starts[order],
        np.where(lcp >= length, lcp, 0),
    )
    is_first = starts == offsets[piece_idx]
    prev_bytes = data[starts - 1].astype(np.int32)
    tree_ids = lengths_to_offsets(lcp == 0)

    def in_left_diverse_tree(prev_differs: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                tree_ids[1:][prev_differs & (lcp > 0)], minlength=len(tree_ids)
            )[tree_ids]
            > 0
        )

    prev_differs = _differs_from_previous(np.where(is_first, TEXT_START, prev_bytes))
    candidates = np.flatnonzero(in_left_diverse_tree(prev_differs))
    intervals = maximal_intervals(
        zip(lcp[candidates[:-1]].tolist(), prev_differs[candidates[:-1]].tolist())
    )
    max_lengths = np.zeros(len(candidates), np.int32)
    for first, stop, repeat_length in reversed(list(intervals)):
        max_lengths[first:stop] = repeat_length

    is_head = in_left_diverse_tree(
        _differs_from_previous(
            np.where(is_first, block["before"].to_numpy()[piece_idx], prev_bytes)
        )
    )
    text_order = np.unique(starts[candidates], return_index=True)[1]
    matches = candidates[text_order]
    max_lengths = max_lengths[text_order]
    list_offsets = np.append(
        np.flatnonzero(is_run_start(piece_idx[matches])), len(matches)
    )
    columns = {
        "skips": (starts - offsets[piece_idx])[matches].astype(np.int32),
        "lengths": max_lengths,
        "heads": is_head[matches],
    }
    keys = {
        name: block[name].take(piece_idx[matches[list_offsets[:-1]]])
        for name in _PIECE_KEY
    }
    return pa.record_batch(
        keys
        | {
            name: to_list_array(list_offsets, values)
            for name, values in columns.items()
        }
    )


def _scan_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "bucket"):
        is_singleton = np.repeat(np.diff(offsets) == 1, np.diff(offsets))
        suffix_counts = np.where(is_singleton, 1, batch["windows"].to_numpy())
        for first, stop in chunk_ranges(
            np.add.reduceat(suffix_counts, offsets[:-1]), _SUFFIXES_PER_BLOCK
        ):
            rows = slice(int(offsets[first]), int(offsets[stop]))
            yield _find_block_repeats(batch[rows], suffix_counts[rows], length)


def with_repeats(docs: DataFrame, length: int, bucket_pieces: int) -> DataFrame:
    """Return ``doc_id`` and ``text`` with ``starts``, ``lengths`` and ``heads`` arrays describing their repeats."""
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    texts = _as_bytes(docs)
    anchors = AnchorSelector(length)
    pieces = _split_skewed_buckets(
        _find_shared_pieces(texts, anchors), anchors, bucket_pieces
    )
    distinct_pieces = pieces.groupBy(*_PIECE_KEY, "windows", "before", "bytes").agg(
        F.count("*").alias("copies")
    )
    repeats = repartition_by_keys(distinct_pieces, "bucket").sortWithinPartitions(
        "bucket"
    )
    repeats = repeats.mapInArrow(
        partial(_scan_buckets, length=length),
        "bucket long, piece long, skips array<int>, lengths array<int>, heads array<boolean>",
    )
    matches = F.struct(
        F.transform("skips", lambda offset: offset + F.col("start")).alias("starts"),
        "lengths",
        "heads",
    )
    doc_repeats = (
        pieces.join(store(repeats), _PIECE_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(matches).alias("found"))
    )
    array_columns = [
        F.flatten(f"found.{name}").alias(name)
        for name in ("starts", "lengths", "heads")
    ]
    return texts.join(
        store(doc_repeats.select(*ROW_KEY, *array_columns)), ROW_KEY, "left"
    ).drop(*ROW_KEY)


def merge_repeat_runs(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent repeats in a batch into runs, and return the row, start and end of each run."""
    (starts, list_offsets), (lengths, _) = flat(batch["starts"]), flat(batch["lengths"])
    rows = parent_indices(list_offsets)
    order = np.argsort(offsets[rows] + starts)
    starts = offsets[rows] + starts[order]
    ends = np.maximum.accumulate(starts + lengths[order])
    is_new_run = is_run_start(rows) | (starts > np.roll(ends, 1))
    rows = rows[is_new_run]
    return (
        rows,
        starts[is_new_run] - offsets[rows],
        ends[np.roll(is_new_run, -1)] - offsets[rows],
    )


def _remove_covered_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        rows, starts, ends = merge_repeat_runs(batch, offsets)
        list_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        cumulative_removed = lengths_to_offsets(ends - starts)[list_offsets]
        bounds = np.stack(
            [offsets[rows] + starts, offsets[rows] + ends], axis=1
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(data)),
        )
        buffers = [
            None,
            pa.py_buffer((offsets - cumulative_removed).astype(np.int32)),
            pa.py_buffer(data[keep_mask]),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(cumulative_removed),
                "spans": to_list_array(
                    list_offsets,
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                ),
                "kept": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
            }
        )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_pieces: int = MAX_BUCKET_PIECES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes for every row. All
    occurrences are removed, within and across texts, so duplicate rows end up empty unless they are shorter than
    ``min_bytes``. Ids do not affect matching, and null text is treated as empty. A span may start or end inside a
    multi-byte character.

    Args:
        bucket_pieces: Maximum distinct pieces in a bucket before it is split. Does not affect the result.
    """
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return (
        with_repeats(docs, min_bytes, bucket_pieces)
        .drop("heads")
        .mapInArrow(_remove_covered_bytes, schema)
    )
