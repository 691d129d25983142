"""Lists every maximal repeat in a corpus at its full length, with all its occurrences.

:mod:`funnelbook.llm.repeats` marks the offsets where maximal repeats start. The suffixes from each offset to the end of
the repeated text are grouped by their leading bytes, the *head*. Each group is one subtree of the corpus's LCP interval
tree and uses the same stack-based scan. A subtree too large for one task is first split along one of its paths.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelbook.llm.arrays import (
    slice_batches,
    flat,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
)
from funnelbook.llm.corpus import repartition_by_keys, store
from funnelbook.llm.repeats import MAX_BUCKET_PIECES, merge_repeat_runs, with_repeats
from funnelbook.llm.suffix_array import TEXT_START, maximal_intervals


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*(part.cast("binary") for part in parts))))


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, size) != np.frombuffer(
        right, np.uint8, size
    )
    return int(mismatches.argmax()) if mismatches.any() else size


def _with_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text with the start offsets of its repeats and the end offsets of the merged runs containing them."""
    for batch in slice_batches(batches):
        _, offsets = flatten_bytes(batch["text"])
        run_rows, run_starts, run_ends = merge_repeat_runs(batch, offsets)
        (starts, list_offsets), is_head = flat(batch["starts"]), batch[
            "heads"
        ].flatten().to_numpy(zero_copy_only=False)
        runs = (
            np.searchsorted(
                offsets[run_rows] + run_starts,
                offsets[parent_indices(list_offsets)] + starts,
                side="right",
            )
            - 1
        )
        heads = pa.StructArray.from_arrays(
            [starts, run_ends[runs].astype(np.int32)], ["start", "end"]
        ).filter(is_head)
        yield batch.select(["doc_id", "text"]).append_column(
            "heads", to_list_array(lengths_to_offsets(is_head)[list_offsets], heads)
        )


def _head_suffixes(docs: DataFrame, min_bytes: int, bucket_pieces: int) -> DataFrame:
    """Materialise ``doc_id``, ``start``, the preceding byte ``before``, the ``suffix``, and a ``digest`` of the two."""
    annotated = with_repeats(docs, min_bytes, bucket_pieces).filter(
        "starts IS NOT NULL"
    )
    heads = annotated.mapInArrow(
        _with_heads,
        "doc_id long, text binary, heads array<struct<start: int, end: int>>",
    )
    suffixes = heads.select("doc_id", "text", F.inline("heads")).selectExpr(
        "doc_id",
        "start",
        f"if(start = 0, {TEXT_START}, int(conv(hex(substring(text, start, 1)), 16, 10))) AS before",
        "substring(text, start + 1, end - start) AS suffix",
    )
    return store(
        suffixes.withColumn(
            "digest", _digest(F.format_string("%4d", "before"), F.col("suffix"))
        )
    )


def _partition_by_pivot(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each subtree along the path to a pivot suffix.

    Returns the members of the maximal repeats on that path, and the suffixes that branch off it, keyed by new heads.
    The interval at depth d of the path contains the suffixes that share at least d leading bytes with the pivot.
    """

    @F.arrow_udf("long")
    def lcp_length(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [_common_prefix_length(a.as_py(), b.as_py()) for a, b in zip(left, right)]
        )

    pivots = store(
        suffixes.groupBy("head").agg(F.min_by("suffix", "digest").alias("pivot"))
    )
    with_depth = store(
        suffixes.join(pivots, "head")
        .withColumn("depth", lcp_length("suffix", "pivot"))
        .drop("pivot")
    )
    window = Window.partitionBy("head").orderBy(F.desc("depth"))
    min_before = F.min("least").over(window)
    max_before = F.max("greatest").over(window)
    n_rows = F.sum("rows").over(window)
    paths = (
        with_depth.groupBy("head", "depth")
        .agg(
            F.min("before").alias("least"),
            F.max("before").alias("greatest"),
            F.sum("copies").alias("rows"),
        )
        .withColumn(
            "is_maximal",
            (n_rows > 1) & ((min_before != max_before) | (min_before == TEXT_START)),
        )
        .filter("is_maximal")
        .groupBy("head")
        .agg(F.collect_list("depth").alias("lengths"))
    )
    length = F.explode(F.filter("lengths", lambda length: length <= F.col("depth")))
    members = with_depth.join(store(paths), "head").withColumn("length", length)
    repeat_id = F.lower(F.hex(_digest(F.col("head"), F.col("length").cast("string"))))
    new_head = _digest(F.expr("substring(suffix, 1, depth + 1)"))
    branches = (
        with_depth.filter("depth < length(suffix)")
        .withColumn("head", new_head)
        .drop("depth")
    )
    return members.select(repeat_id.alias("repeat_id"), "length", "digest"), branches


def _scan_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan the sorted suffixes of each head as a stream, and yield the suffix digests of each maximal repeat."""

    def expand_and_record(rows: Iterator[dict], digests: list[bytes]) -> Iterator[dict]:
        for row in rows:
            for _ in range(min(row["copies"], 2)):
                digests.append(row["digest"])
                yield row

    def compare_suffixes(left: dict, right: dict) -> tuple[int, bool]:
        is_left_diverse = (
            left["before"] != right["before"] or left["before"] == TEXT_START
        )
        return _common_prefix_length(left["suffix"], right["suffix"]), is_left_diverse

    for head, rows in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        lambda row: row["head"],
    ):
        digests, groups = [], []
        for first, stop, length in maximal_intervals(
            compare_suffixes(*pair)
            for pair in pairwise(expand_and_record(rows, digests))
        ):
            repeat_id = xxhash.xxh3_128_hexdigest(head + digests[first], seed=length)
            groups.append(
                {
                    "repeat_id": repeat_id,
                    "length": length,
                    "digests": list(set(digests[first:stop])),
                }
            )
        if groups:
            yield pa.RecordBatch.from_pylist(groups)


def maximal_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_pieces: int = MAX_BUCKET_PIECES
) -> DataFrame:
    """Return every occurrence of every maximal repeat as ``repeat_id``, ``length``, ``doc_id`` and byte ``start``.

    A maximal repeat is a string of at least ``min_bytes`` that occurs more than once and cannot be extended at either
    end without losing an occurrence. Repeats may be nested. Each row is a separate text regardless of its id, and
    null text is treated as empty.

    Each near-duplicate of a text creates new repeats in all the others, so remove near-duplicates before running this.

    Args:
        bucket_pieces: Maximum distinct suffixes in a subtree before it is split. Only affects the ``repeat_id``.
    """
    positions = _head_suffixes(docs, min_bytes, bucket_pieces)
    suffixes = positions.groupBy("digest", "before", "suffix").agg(
        F.count("*").alias("copies")
    )
    suffixes = store(
        suffixes.withColumn("head", _digest(F.substring("suffix", 1, min_bytes)))
    )
    small_subtrees = []
    members = []
    while not (
        skewed_heads := store(
            suffixes.groupBy("head").count().filter(F.col("count") > bucket_pieces)
        )
    ).isEmpty():
        small_subtrees.append(suffixes.join(skewed_heads, "head", "left_anti"))
        path_members, suffixes = _partition_by_pivot(
            suffixes.join(skewed_heads, "head", "left_semi")
        )
        members.append(path_members)

    subtrees = repartition_by_keys(
        reduce(DataFrame.unionByName, small_subtrees, suffixes), "head"
    )
    subtrees = subtrees.sortWithinPartitions("head", "suffix", "before")
    groups = subtrees.mapInArrow(
        _scan_subtrees, "repeat_id string, length long, digests array<binary>"
    )
    members.append(
        groups.select("repeat_id", "length", F.explode("digests").alias("digest"))
    )
    occurrences = positions.join(reduce(DataFrame.union, members), "digest")
    return occurrences.select(
        "repeat_id", "length", "doc_id", F.col("start").cast("long")
    )
