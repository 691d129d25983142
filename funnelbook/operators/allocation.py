"""Allocates payments to claims in FIFO order, without joining the two.

Let C be the running total of claims and P the running total of payments. The total applied as of a day is P minus the
largest amount by which P has exceeded C so far: that overpayment had no open claim and stays unapplied. A claim is
settled on the first day the applied total reaches the claim's running total. Both are windows that share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelbook.functions.dates import month_number
from funnelbook.functions.money import MONEY_TOTAL_TYPE, total, total_or_zero


def settle_oldest_first(
    entries: DataFrame, keys: Sequence[str], day: str, claimed: str, paid: str
) -> DataFrame:
    """Apply each day's payments to the key's outstanding claims as of that day. Overpayments are not carried forward.

    Entries are aggregated by key and day before the shuffle, so each key has at most one row per calendar day.

    Args:
        entries: Rows with a date ``day`` and the amounts ``claimed`` and ``paid``, which are positive or null.

    Returns:
        One row per key and day: ``claimed`` and ``paid``, the claim amount eventually ``settled``, the date
        ``settled_on`` when it was paid in full, and the payment amount left ``unapplied``.
    """
    daily = entries.groupBy(*keys, day).agg(
        total_or_zero(claimed).alias("claimed"), total_or_zero(paid).alias("paid")
    )
    key_window = Window.partitionBy(*keys)
    date_window = key_window.orderBy(day)
    running_totals = (
        daily.withColumns(
            {
                "claims": F.sum("claimed").over(date_window),
                "payments": F.sum("paid").over(date_window),
            }
        )
        .withColumn(
            "excess",
            F.greatest(
                F.max(F.col("payments") - F.col("claims")).over(date_window), F.lit(0)
            ),
        )
        .withColumn(
            "unapplied",
            F.col("excess") - F.coalesce(F.lag("excess").over(date_window), F.lit(0)),
        )
        .withColumn("applied", F.col("payments") - F.col("excess"))
    )
    # Unpivot each day into two rows, cumulative claims and cumulative applied payments, so both sort by one amount.
    unpivoted = running_totals.selectExpr(
        "*", "stack(2, true, claims, false, applied) AS (is_claim, level)"
    )
    level_desc_window = key_window.orderBy(F.desc("level"), "is_claim")
    settlement_date = F.min(F.when(~F.col("is_claim"), F.col(day))).over(
        level_desc_window
    )
    outstanding = F.greatest(
        F.col("claims") - F.max("applied").over(key_window), F.lit(0)
    )
    result_columns = {
        "settled": F.greatest(F.col("claimed") - outstanding, F.lit(0)).cast(
            MONEY_TOTAL_TYPE
        ),
        "settled_on": F.when(F.col("claimed") > 0, settlement_date),
        "unapplied": F.col("unapplied").cast(MONEY_TOTAL_TYPE),
    }
    return (
        unpivoted.withColumns(result_columns)
        .filter("is_claim")
        .select(*daily.columns, *result_columns)
    )


def aged_balance_changes(
    settlements: DataFrame, keys: Sequence[str], day: str, ages: Sequence[int]
) -> DataFrame:
    """Return the changes in each key's month-end outstanding balance, for each minimum claim age in ``ages`` (days).

    Since the oldest claims are settled first, that balance is the claims that have reached the age minus all applied
    payments, floored at 0. It changes only in months when one of the two does, so an old claim is not repeated for
    every month it stays open. The input partitioning is preserved.

    Args:
        settlements: The output of :func:`settle_oldest_first`.

    Returns:
        ``keys``, ``age``, the ``month`` number and the ``change`` in the balance.
    """

    def make_flow(age: int, date: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(age).alias("age"),
            month_number(date).alias("month"),
            amount.alias("amount"),
        )

    applied = (F.col("paid") - F.col("unapplied")).cast(MONEY_TOTAL_TYPE)
    aged_claims = [
        make_flow(age, F.date_add(day, age), F.col("claimed")) for age in ages
    ]
    flows = F.inline(
        F.array(*aged_claims, *(make_flow(age, F.col(day), -applied) for age in ages))
    )
    by_month = (
        settlements.select(*keys, flows)
        .filter("amount != 0")
        .groupBy(*keys, "age", "month")
    )
    balance = (
        F.sum("amount")
        .over(Window.partitionBy(*keys, "age").orderBy("month"))
        .cast(MONEY_TOTAL_TYPE)
    )
    change = F.greatest(balance, F.lit(0)) - F.greatest(
        balance - F.col("amount"), F.lit(0)
    )
    return (
        by_month.agg(total("amount").alias("amount"))
        .withColumn("change", change.cast(MONEY_TOTAL_TYPE))
        .drop("amount")
    )
