"""Builds mergeable sketches per group without a bottleneck in the merge stage."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGE_TASKS = 256


class Sketch(NamedTuple):
    """The SQL aggregates for a sketch type: one builds from the ``value`` column, the other merges the ``sketch`` column."""

    build: str
    merge: str


def distinct_count_sketch(precision: int) -> Sketch:
    """Define a HyperLogLog sketch with ``2 ** precision`` registers."""
    return Sketch(f"hll_sketch_agg(value, {precision})", "hll_union_agg(sketch)")


def quantile_sketch(size: int) -> Sketch:
    """Define a KLL sketch of doubles, which is exact for up to ``size`` values."""
    return Sketch(
        f"kll_sketch_agg_double(double(value), {size})",
        f"kll_merge_agg_double(sketch, {size})",
    )


def frequent_items_sketch(max_items: int) -> Sketch:
    """Define an approximate top-k sketch that tracks the ``max_items`` most frequent values."""
    return Sketch(
        f"approx_top_k_accumulate(value, {max_items})",
        f"approx_top_k_combine(sketch, {max_items})",
    )


def sketch_by(
    df: DataFrame, keys: Sequence[str], value_col: str, sketch: Sketch
) -> DataFrame:
    """Return a ``sketch`` and count (``rows``) of each group's non-null values, omitting groups that have none.

    Every map task emits one sketch per group. With many tasks, these would overload the group's single reducer, so
    they are merged in two stages.
    """
    values = df.select(*keys, F.col(value_col).alias("value")).filter(
        "value IS NOT NULL"
    )
    merge_task = (F.spark_partition_id() % _MERGE_TASKS).alias("merge_task")
    partial = values.groupBy(*keys, merge_task).agg(
        F.expr(sketch.build).alias("sketch"), F.count("*").alias("rows")
    )
    return partial.groupBy(*keys).agg(
        F.expr(sketch.merge).alias("sketch"), F.sum("rows").alias("rows")
    )
