"""Monetary expressions. Amounts stay decimal end to end, so totals are exact and independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,2)"
MONEY_TOTAL_TYPE = "decimal(29,2)"
WEIGHTED_TOTAL_TYPE = "decimal(35,6)"


def total(amount: Column | str) -> Column:
    """Sum amounts or subtotals into a fixed decimal type. Return null if all inputs are null."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Like :func:`total`, but return 0 if there are no non-null amounts."""
    return F.coalesce(total(amount), F.lit(0).cast(MONEY_TOTAL_TYPE))


def weight_by_probability(amount_col: str) -> Column:
    """Multiply a deal amount by ``deal_probability`` at full precision."""
    return F.col(amount_col) * F.col("deal_probability")


def weighted_total(weighted_amount: Column | str) -> Column:
    """Sum weighted amounts or their subtotals. Return null if all inputs are null."""
    return F.sum(weighted_amount).cast(WEIGHTED_TOTAL_TYPE)
