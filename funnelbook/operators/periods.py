"""Merges date intervals and fills gaps in period series.

Rows are pre-aggregated to one per key and day or period before the shuffle. Each window partition is therefore
bounded by the number of days or periods, however many input rows its key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelbook.functions.logic import all_not_null

# Sentinel epoch day, greater than any valid date.
_OPEN_END_DAY = 2**31


def merge_intervals(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Merge overlapping or adjacent date intervals for each key.

    An interval runs from ``start_col`` to ``end_col`` inclusive, and is open-ended if ``end_col`` is null. Intervals
    with a null key or start, or that end before they start, are ignored.

    Returns:
        ``key``, 1-based ``spell_number``, ``first_day``, ``last_day`` (null if open-ended) and ``span_count``.
    """
    end_day = F.coalesce(F.unix_date(end_col).cast("long"), F.lit(_OPEN_END_DAY))
    by_start = (
        intervals.filter(
            all_not_null(key, start_col) & (end_day >= F.unix_date(start_col))
        )
        .groupBy(key, F.col(start_col).alias("start"))
        .agg(F.max(end_day).alias("end"), F.count("*").alias("spans"))
    )
    window = Window.partitionBy(key).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_start.withColumn(
            "opens",
            F.coalesce(F.unix_date("start") > previous_max_end + 1, F.lit(True)),
        )
        .withColumn("spell_number", F.count_if("opens").over(window).cast("int"))
        .groupBy(key, "spell_number")
        .agg(
            F.min("start").alias("first_day"),
            F.date_from_unix_date(
                F.nullif(F.max("end"), F.lit(_OPEN_END_DAY)).cast("int")
            ).alias("last_day"),
            F.sum("spans").alias("span_count"),
        )
    )


def fill_missing_periods(
    df: DataFrame, key: str, period_col: str, last_period: int, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` by key and integer period, zero-filling gaps from each key's first period through ``last_period``.

    ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    df = df.filter(F.col(period_col) <= last_period).select(key, period_col, *measures)
    period_spine = df.groupBy(key).agg(
        F.sequence(F.min(period_col), F.lit(last_period)).alias(period_col)
    )
    zero_rows = period_spine.select(
        key,
        F.explode(period_col).alias(period_col),
        *(F.lit(0).alias(name) for name in measures)
    )
    return (
        df.unionByName(zero_rows)
        .groupBy(key, period_col)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
