"""Mixes sources to target weights by hash-based sampling, using only DataFrame operations.

Every document hashes to a deterministic position. A source is repeated in full as often as its target allows, and the
remainder is filled with the documents whose position is below a threshold. The threshold comes from a histogram of
word counts by source and leading bits of the position; only the bucket containing it is refined, using the next bits.
No document is sorted or shuffled. As positions are fixed, a smaller budget's mix is a subset of a larger budget's.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelbook.llm.corpus import doc_id, store, row_struct, valid_utf8_text
from funnelbook.operators.joins import broadcast_if_small

Weights = Mapping[str | None, float] | Sequence[float]

_POSITION_BITS = 44
# Number of leading position bits that define a bucket, in the initial histogram and in each refinement.
_BUCKET_BITS = (8, 20, 32, _POSITION_BITS)


def _source_key() -> Column:
    """Return a non-null join key for the source, which sorts by code point with the null source last."""
    source = F.col("source").cast("string")
    return F.struct(
        source.isNull().alias("unknown"), F.coalesce(source, F.lit("")).alias("name")
    ).alias("origin")


def _hash_position(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id(), valid_utf8_text()), 64 - _POSITION_BITS
    ).alias("position")


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.regexp_count(valid_utf8_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )
    return store(
        docs.select(
            doc_id(), _source_key(), _hash_position(seed), word_count.alias("size")
        )
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        weight_index = (F.row_number().over(Window.orderBy("origin")) - 1) % len(
            weights
        )
        return F.lit([float(weight) for weight in weights])[weight_index]
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())),
    )
    weight = F.when(F.col("origin.unknown"), float(weights.get(None, 0))).otherwise(
        weight_map[F.col("origin.name")]
    )
    return F.coalesce(weight, F.lit(0.0))


def _allocate_budgets(
    histogram: DataFrame, weights: Weights, budgets: Sequence[float], max_repeats: float
) -> DataFrame:
    """Allocate each budget across the sources by weight. The windows here run over only one row per source.

    Sources reach their cap in order of cap / weight. Each capped source raises the words per unit of weight left for
    the others, so the final rate is the maximum over that ordering.
    """
    sources = histogram.groupBy("origin").agg(F.sum("words").alias("source_size"))
    total_words = F.sum("source_size").over(Window.partitionBy())
    sources = sources.withColumns(
        {"weight": _source_weight(weights), "words": total_words}
    )
    sources = sources.withColumn(
        "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
    )
    cap = F.col("source_size") * float(max_repeats)
    asc_window = Window.partitionBy("budget").orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "origin"
    )
    preceding_caps = F.coalesce(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    desc_window = Window.partitionBy("budget").orderBy(
        F.try_divide(cap, "weight").desc_nulls_first(), F.desc("origin")
    )
    rate = F.try_divide(
        F.col("budget") * F.col("words") - preceding_caps,
        F.sum("weight").over(desc_window),
    )
    final_rate = F.coalesce(
        F.max("rate").over(Window.partitionBy("budget")), F.lit(0.0)
    )
    target = F.least(cap, final_rate * F.col("weight"))
    return sources.withColumn("rate", rate).select(
        "budget", "origin", "source_size", target.alias("target")
    )


def _bucket(bits: int) -> Column:
    return F.shiftright("position", _POSITION_BITS - bits).alias("bucket")


def _build_histogram(doc_sizes: DataFrame, bits: int) -> DataFrame:
    return doc_sizes.groupBy("origin", _bucket(bits)).agg(F.sum("size").alias("words"))


def _refine_thresholds(
    thresholds: DataFrame, histogram: DataFrame, extra_bits: int
) -> DataFrame:
    """Narrow each ``threshold`` to the sub-bucket in which its remaining word budget (``rest``) is exhausted."""
    buckets = histogram.withColumn("threshold", F.shiftright("bucket", extra_bits))
    words_before = F.sum("words").over(
        Window.partitionBy("budget", "origin").orderBy("bucket")
    ) - F.col("words")
    candidates = buckets.join(
        broadcast_if_small(thresholds), ["origin", "threshold"]
    ).withColumn("rest", F.col("rest") - words_before)
    group_cols = [
        name for name in thresholds.columns if name not in ("threshold", "rest")
    ]
    last_bucket_aggs = [
        F.max("bucket").alias("threshold"),
        F.min("rest").alias("rest"),
        F.max_by("words", "bucket").alias("words"),
    ]
    return store(
        candidates.filter("rest >= 0").groupBy(*group_cols).agg(*last_bucket_aggs)
    )


def _compute_thresholds(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_repeats: float
) -> DataFrame:
    """Return, per budget and source, the number of full ``passes`` and the position ``threshold`` for an extra copy."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_repeats) < 0
    ):
        raise ValueError(
            "a mix needs weights and budgets, and none of its figures may be negative"
        )
    histogram = store(_build_histogram(doc_sizes, _BUCKET_BITS[0]))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.greatest(F.col("target") - passes * F.col("source_size"), F.lit(0.0))
    targets = _allocate_budgets(histogram, weights, budgets, max_repeats)
    thresholds = targets.withColumns(
        {"passes": passes, "rest": remainder, "threshold": F.lit(0)}
    )
    thresholds = _refine_thresholds(thresholds, histogram, _BUCKET_BITS[0])
    for bits, next_bits in pairwise(_BUCKET_BITS):
        bucketed = doc_sizes.withColumn("threshold", _bucket(bits))
        doc_sizes = store(
            bucketed.join(
                broadcast_if_small(thresholds), ["origin", "threshold"], "left_semi"
            )
        )
        thresholds = _refine_thresholds(
            thresholds.drop("words"),
            _build_histogram(doc_sizes, next_bits),
            next_bits - bits,
        )
    round_up = (F.col("rest") * 2 > F.col("words")).cast("long")
    return broadcast_if_small(
        thresholds.withColumn("threshold", F.col("threshold") + round_up)
    )


def _copy_count() -> Column:
    return F.col("passes") + (F.col("position") < F.col("threshold")).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return, for every row and budget, the number of copies of the document in the mix.

    The columns are ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (of its source), ``taken`` (words,
    including repeats), ``copies``, ``source`` and ``budget``. Documents are never split, so a source misses its target
    by at most half the words at its threshold. Rows with the same id and text share a position and are sampled alike.
    Null is treated as a regular source, and a null text has no words. A source without words is not sampled.

    Args:
        weights: A mapping from source to weight, where unlisted sources default to zero; or a sequence of weights
            assigned round-robin to the sources, sorted by code point with null last.
        budgets: The sizes of the mixes, as multiples of the total word count.
        max_repeats: Caps each target at this multiple of its source's size. The excess is redistributed by weight.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    return doc_sizes.join(
        _compute_thresholds(doc_sizes, weights, budgets, max_repeats), "origin"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (_copy_count() * F.col("size")).alias("taken"),
        _copy_count().alias("copies"),
        F.when(~F.col("origin.unknown"), F.col("origin.name")).alias("source"),
        "budget",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, repeated according to its ``copies`` in :func:`plan_mix`."""
    thresholds = _compute_thresholds(
        _compute_doc_sizes(docs, seed), weights, [budget], max_repeats
    )
    rows = docs.select(row_struct(), _source_key(), _hash_position(seed)).join(
        thresholds, "origin"
    )
    return rows.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
    ).select("row.*")
