"""Measures shared by all ledger summaries.

Lines are pre-aggregated by their narrow keys before being joined to a dimension and rolled up by its wide
attributes. This limits skew: a product with a third of all lines is reduced to one row per task before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelbook.functions.money import total

# The input ledger columns and the measures computed from them.
MEASURE_INPUT_COLUMNS = ("amount", "gl_date")
DATE_RANGE_COLUMNS = ("earliest", "latest")
MEASURES = ("line_count", "total_amount", *DATE_RANGE_COLUMNS)


def aggregate_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Compute the line count, total amount and date range, grouped by ``keys``."""
    return lines.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        total("amount").alias("total_amount"),
        F.min("gl_date").alias("earliest"),
        F.max("gl_date").alias("latest"),
    )


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate the output of :func:`aggregate_lines` by ``keys``."""
    return totals.groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"),
        total("total_amount").alias("total_amount"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )
