"""Approximate quantiles of ledger amounts."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.sketches import quantile_sketch, sketch_by
from funnelbook.session import SKETCH_SETTINGS, default_settings
from funnelbook.sources.inputs import Source, open_inputs
from funnelbook.sources.workspace import materialize

QUANTILES = {"p50": Fraction(1, 2), "p90": Fraction(9, 10), "p99": Fraction(99, 100)}

_GROUP_KEYS = ("subsidiary_id", "source_type")
# This sketch size gives a rank standard error of 0.014% of the line count, a seventh of the report's 0.1% tolerance.
_AMOUNT_SKETCH = quantile_sketch(8192)


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 line amounts per subsidiary and source type. Each result is an actual ledger amount.

    The sketch stores doubles, and up to 1,601 distinct amounts can round to the same double. A second pass counts the
    lines below each estimate and the lines per amount that rounds to it, then picks the amount nearest the target rank.
    """
    lines = (
        open_inputs(spark, source)
        .read("ledger", *_GROUP_KEYS, "amount")
        .filter("amount IS NOT NULL")
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([float(quantile) for quantile in QUANTILES.values()])
    )
    sketches = sketch_by(lines, _GROUP_KEYS, "amount", _AMOUNT_SKETCH).withColumn(
        "group", F.struct(*_GROUP_KEYS)
    )
    with default_settings(spark, SKETCH_SETTINGS):
        estimates = materialize(
            sketches.select(
                "group", "rows", F.posexplode(quantiles).alias("place", "estimate")
            )
        )

    amount_as_double = F.col("amount").cast("double")
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*_GROUP_KEYS, "place").orderBy("amount")
    )
    amount_counts = (
        lines.join(
            broadcast_if_small(estimates),
            (F.struct(*_GROUP_KEYS) == F.col("group"))
            & (amount_as_double <= F.col("estimate")),
        )
        .groupBy(
            *_GROUP_KEYS,
            "rows",
            "place",
            F.when(amount_as_double == F.col("estimate"), F.col("amount")).alias(
                "amount"
            )
        )
        .count()
        .withColumn("before", cumulative_count - F.col("count"))
    )

    def select_nearest_amount(index: int, quantile: Fraction) -> Column:
        is_within_target_rank = (
            F.col("before") * quantile.denominator < F.col("rows") * quantile.numerator
        )
        amount = F.when(F.col("place") == index, F.col("amount"))
        return F.coalesce(F.max(F.when(is_within_target_rank, amount)), F.min(amount))

    quantile_cols = [
        select_nearest_amount(index, quantile).alias(name)
        for index, (name, quantile) in enumerate(QUANTILES.items())
    ]
    return amount_counts.groupBy(*_GROUP_KEYS, F.col("rows").alias("line_count")).agg(
        *quantile_cols
    )
