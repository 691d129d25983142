"""Exact string similarity joins, implemented as equi-joins that scale with the number of true matches.

Strings are joined on 64-bit hashes. Every candidate pair is verified against the original strings, so a hash
collision only costs an extra comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelbook.operators.skew import find_hot_keys
from funnelbook.operators.stacking import union_by_name, union_with_label
from funnelbook.sources.workspace import materialize

# The fewest segments for which removing one leaves most of the string. Unrelated names often have one half in common.
_NUM_SEGMENTS = 3


def _with_text_hash(texts: DataFrame, side: str) -> DataFrame:
    """Rename the first (text) column to ``side``, drop rows with nulls and add a hash of the text."""
    return (
        texts.toDF(side, *texts.columns[1:])
        .dropna()
        .withColumn(f"{side}_id", F.xxhash64(side))
    )


def _build_blocking_keys(texts: DataFrame, slack: int) -> DataFrame:
    """Remove each segment in turn (``width`` characters from ``start``) and hash the rest as the blocking key ``frame``.

    Args:
        slack: Length tolerance. Also use the segment boundaries of strings up to this much shorter or longer.
    """
    length = F.length("text")
    segment_sizes = F.sequence(
        ((length - slack) / _NUM_SEGMENTS).cast("int"),
        ((length + slack) / _NUM_SEGMENTS).cast("int"),
    )
    start = F.col("part") * F.col("size") + 1
    width = length - (_NUM_SEGMENTS - 1) * F.col("size")
    return (
        texts.toDF("text")
        .withColumn("size", F.explode(segment_sizes))
        .withColumn("part", F.explode(F.lit(list(range(_NUM_SEGMENTS)))))
        .select("text", start.alias("start"), width.alias("width"))
        .withColumn(
            "frame", F.xxhash64("start", F.overlay("text", F.lit(""), "start", "width"))
        )
    )


def _find_candidate_edit_spans(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each ``text`` that may be one edit from a string on the other ``side``.

    ``first`` and ``last`` bound the position of the edit. Matching strings share a blocking key, but are not joined on
    it because a block can be arbitrarily large (e.g. numbered accounts). Strings with a hot blocking key are kept
    without checking the other side.
    """
    blocks = union_with_label(
        "side",
        {
            "left": _build_blocking_keys(left, slack=1),
            "right": _build_blocking_keys(right, slack=0),
        },
    )
    is_hot = F.col("frame").isin(find_hot_keys(blocks, "frame"))
    window = Window.partitionBy("frame")
    on_both_sides = F.min("side").over(window) != F.max("side").over(window)
    shared_blocks = (
        blocks.filter(~is_hot)
        .withColumn("is_shared", on_both_sides)
        .filter("is_shared")
    )
    return (
        union_by_name(shared_blocks, blocks.filter(is_hot))
        .groupBy("side", "text")
        .agg(
            F.min("start").alias("first"),
            F.max(F.col("start") + F.col("width") - 1).alias("last"),
        )
    )


def _hash_deletion_variants(texts: DataFrame, side: str) -> DataFrame:
    """Hash each original string (position 0) and its single-character deletions at positions ``first`` to ``last``."""
    text, position = F.col(side), F.col(f"{side}_cut")
    variant = F.when(position == 0, text).otherwise(
        F.overlay(text, F.lit(""), position, 1)
    )
    exploded = texts.withColumn(
        f"{side}_cut", F.explode(F.array_prepend(F.sequence("first", "last"), 0))
    )
    return exploded.select(f"{side}_id", position, F.xxhash64(variant).alias("rest"))


def find_one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all (``left``, ``right``) string pairs with a Levenshtein distance of exactly 1.

    Such strings are equal after deleting a character from one of them, or from both at the same position. This
    takes one row per character, so a blocking pass first narrows down the candidate strings and positions.

    Args:
        left: A single string column.
        right: A single string column.
    """
    spans = materialize(_find_candidate_edit_spans(left, right))
    left, right = (
        _with_text_hash(spans.filter(F.col("side") == side).drop("side"), side)
        for side in ("left", "right")
    )
    # Force a sort-merge join: Spark cannot tell that each string explodes into dozens of rows, and would broadcast
    # a side that is far too large.
    candidates = (
        _hash_deletion_variants(left, "left")
        .join(_hash_deletion_variants(right, "right").hint("shuffle_merge"), "rest")
        .filter("left_cut = right_cut OR left_cut = 0 OR right_cut = 0")
        .select("left_id", "right_id")
        .distinct()
    )
    pairs = candidates.join(left, "left_id").join(right, "right_id")
    return pairs.filter(F.levenshtein("left", "right", 1) == 1).select("left", "right")


def _word_prefix(words: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, 1, length), " ")


def find_word_prefix_pairs(texts: DataFrame, min_words: int) -> DataFrame:
    """Return all string pairs where ``stem`` is a proper whole-word prefix of ``longer``.

    Args:
        texts: A single string column, with words separated by single spaces.
        min_words: Minimum number of words in a prefix.
    """
    texts = texts.distinct()
    words = F.split("longer", " ")
    prefixes = (
        _with_text_hash(texts, "longer")
        .filter(F.size(words) > min_words)
        .withColumn("words", F.explode(F.sequence(F.lit(min_words), F.size(words) - 1)))
        .select(
            "longer", F.xxhash64(_word_prefix(words, F.col("words"))).alias("stem_id")
        )
    )
    pairs = prefixes.join(_with_text_hash(texts, "stem"), "stem_id")
    return pairs.filter(
        F.col("longer").startswith(F.concat("stem", F.lit(" ")))
    ).select("stem", "longer")
