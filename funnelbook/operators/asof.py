"""As-of joins on dates: forward within a horizon, and backward without one. Both avoid a per-key cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelbook.functions.logic import all_not_null
from funnelbook.operators.joins import join_dimensions
from funnelbook.operators.stacking import union_by_name
from funnelbook.sources.workspace import materialize

# One day per bit of a long, excluding the sign bit.
_PERIOD_DAYS = 63


def _period(day: Column) -> Column:
    return F.floor(day / _PERIOD_DAYS).cast("int")


def build_day_bitmaps(df: DataFrame, date_col: str, keys: Sequence[str]) -> DataFrame:
    """Aggregate dated rows into one bitmap per key and period, with one bit per day. This removes key skew."""
    day = F.unix_date(date_col)
    bits = df.filter(all_not_null(date_col)).withColumn(
        "_bit", F.pmod(day, _PERIOD_DAYS)
    )
    return merge_day_bitmaps(
        bits.withColumns(
            {"_period": _period(day), "_days": F.expr("shiftleft(1L, _bit)")}
        ),
        keys,
    )


def merge_day_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge bitmaps by ``keys`` and period with a bitwise OR, dropping rows with a null key."""
    return (
        bitmaps.filter(all_not_null(*keys))
        .groupBy(*keys, "_period")
        .agg(F.bit_or("_days").alias("_days"))
    )


def first_date_within(
    events: DataFrame,
    start_col: str,
    candidates: DataFrame,
    date_col: str,
    keys: Sequence[str],
    horizon_days: int,
) -> DataFrame:
    """Add to each distinct event the earliest candidate ``date_col`` from ``start_col`` through ``horizon_days`` later.

    Candidates are matched on ``keys``. The date is null if none falls within the horizon.
    """
    return first_date_in_bitmaps(
        events,
        start_col,
        build_day_bitmaps(candidates, date_col, keys),
        date_col,
        keys,
        horizon_days,
    )


def first_date_in_bitmaps(
    events: DataFrame,
    start_col: str,
    bitmaps: DataFrame,
    date_col: str,
    keys: Sequence[str],
    horizon_days: int,
) -> DataFrame:
    """Like :func:`first_date_within`, for candidates already aggregated by :func:`build_day_bitmaps`.

    An event joins only the two or three bitmaps that overlap its horizon, however many candidates its key has.
    """
    start_day = F.unix_date(start_col)
    periods = F.sequence(_period(start_day), _period(start_day + horizon_days))
    probes = events.withColumn("_period", F.explode_outer(periods))
    joined = (
        join_dimensions(
            probes, {(*keys, "_period"): bitmaps}, spread_by=events.columns, costly=True
        )
        .withColumn("_from", F.greatest(start_day, F.col("_period") * _PERIOD_DAYS))
        .withColumn("_ahead", F.expr(f"shiftright(_days, pmod(_from, {_PERIOD_DAYS}))"))
    )
    # The trailing zero count is the number of days until the next candidate. Subtracting 1 sets exactly those bits.
    next_day = F.col("_from") + F.expr("bit_count((_ahead - 1) & ~_ahead)")
    day_in_horizon = F.when(
        (F.col("_ahead") > 0) & (next_day <= start_day + horizon_days), next_day
    )
    return joined.groupBy(*events.columns).agg(
        F.date_from_unix_date(F.min(day_in_horizon)).alias(date_col)
    )


def latest_on_or_before(
    events: DataFrame,
    date_col: str,
    candidates: DataFrame,
    effective_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add to each event the non-key columns of its key's latest candidate with ``effective_col`` <= ``date_col``.

    Both are compared as calendar dates, and same-day ties go to the greatest candidate by ``order_by``. All events are
    preserved, including duplicates, with nulls where no candidate matches. A null key or date never matches.

    Both sides are aggregated to one row per key and day before the shuffle, so the forward-fill window holds at most
    one row per calendar day for each key. The matches are then attached to the events with a salted join. ``events`` is
    read more than once, so it should be materialized or cheap to recompute.
    """
    value_columns = [name for name in candidates.columns if name not in keys]
    entry = F.struct(
        F.struct(*order_by).alias("rank"), F.struct(*value_columns).alias("row")
    )
    candidate_entries = candidates.select(
        *keys, F.to_date(effective_col).alias("_day"), entry.alias("_entry")
    )
    dated_events = events.withColumn("_day", F.to_date(date_col))
    daily = (
        union_by_name(
            candidate_entries,
            dated_events.select(*keys, "_day", F.lit(True).alias("_is_asked")),
        )
        .filter(all_not_null(*keys, "_day"))
        .groupBy(*keys, "_day")
        .agg(
            F.max("_entry")["row"].alias("_winner"),
            F.bool_or("_is_asked").alias("_is_asked"),
        )
    )
    forward_filled = F.last("_winner", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_day")
    )
    matches = (
        daily.withColumn("_winner", forward_filled)
        .filter("_is_asked AND _winner IS NOT NULL")
        .drop("_is_asked")
    )
    joined = join_dimensions(
        dated_events, {(*keys, "_day"): materialize(matches)}, spread_by=events.columns
    )
    return joined.select(*events.columns, "_winner.*")
