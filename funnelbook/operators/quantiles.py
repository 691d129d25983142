"""Exact quantiles from a histogram, for low-cardinality values such as day counts.

Only each group's distinct values are sorted, so no task has to hold all of a group's rows.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FREQUENCY = "frequency"


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count rows per group and value, including null. Group the result by ``keys`` to apply the aggregates below.

    Args:
        extra_aggs: Additional aggregates to compute per group and value.
    """
    window = Window.partitionBy(*keys)
    non_null_count = F.sum(F.when(F.isnotnull(value_col), F.col(FREQUENCY)))
    counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias(FREQUENCY), *extra_aggs
    )
    return counts.withColumns(
        {
            "_up_to_here": non_null_count.over(window.orderBy(value_col)),
            "_in_group": non_null_count.over(window),
        }
    )


def exact_quantile(value_col: str, quantile: Fraction) -> Column:
    """Return the smallest value whose cumulative fraction of the non-null values is at least ``quantile``."""
    reaches_quantile = (
        F.col("_up_to_here") * quantile.denominator
        >= F.col("_in_group") * quantile.numerator
    )
    return F.min(F.when(reaches_quantile, F.col(value_col)))


def histogram_mean(value_col: str) -> Column:
    """Return the frequency-weighted mean of the non-null values."""
    return F.sum(F.col(value_col) * F.col(FREQUENCY)) / F.max("_in_group")
