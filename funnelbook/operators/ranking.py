"""Top-N and ranking operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence
from decimal import localcontext
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelbook.sources.workspace import materialize

RANGE_COLUMN = "_range"

_SPARK_DECIMAL_DIGITS = 38


def top_rows(df: DataFrame, order_by: Column, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, breaking ties on all columns from left to right for determinism."""
    return df.orderBy(order_by, *df.columns).limit(n)


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position_col``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    numbered_df = df.withColumn(
        position_col,
        F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)),
    )
    return numbered_df.filter(F.col(position_col) <= n)


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split rows into similarly sized range partitions by ``order_by``, with the partition ID in :data:`RANGE_COLUMN`.

    Partition boundaries are sampled, so the result is materialized to ensure all consumers see the same boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )


def _range_offsets(partitioned_df: DataFrame, value: Column) -> DataFrame:
    """Return the cumulative row count and sum of ``value`` preceding each range, plus the grand total.

    There is one range per shuffle partition.
    """
    totals = (
        partitioned_df.groupBy(RANGE_COLUMN)
        .agg(F.count("*").alias("rows"), F.sum(value).alias("total"))
        .toArrow()
        .sort_by(RANGE_COLUMN)
    )
    with localcontext(prec=_SPARK_DECIMAL_DIGITS):
        cum_counts, cum_sums = (
            pa.array(accumulate(totals[name].to_pylist(), initial=0), totals[name].type)
            for name in ("rows", "total")
        )
    offsets = {
        "_rows_before": cum_counts[:-1],
        "_total_before": cum_sums[:-1],
        "_total": pa.repeat(cum_sums[-1], len(totals)),
    }
    return partitioned_df.sparkSession.createDataFrame(
        pa.table({RANGE_COLUMN: totals[RANGE_COLUMN], **offsets})
    )


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    add_up: str | None = None,
) -> DataFrame:
    """Add a global 1-based rank by ``order_by`` in ``rank_col``. Ties share a rank and leave a gap.

    Each range partition is ranked in its own task, then offset by the totals of the preceding partitions.

    Args:
        add_up: Optional column to sum, which must not contain nulls. Adds its ``running_total`` up to and including
            each rank, and its ``grand_total``.
    """
    partitioned_df = partition_by_range(df, order_by)
    value = F.col(add_up) if add_up else F.lit(0)
    window = Window.partitionBy(RANGE_COLUMN).orderBy(*order_by)
    new_cols = [(F.col("_rows_before") + F.rank().over(window)).alias(rank_col)]
    if add_up:
        new_cols.append(
            (F.col("_total_before") + F.sum(value).over(window)).alias("running_total")
        )
        new_cols.append(F.col("_total").alias("grand_total"))
    return partitioned_df.join(
        F.broadcast(_range_offsets(partitioned_df, value)), RANGE_COLUMN
    ).select(*df.columns, *new_cols)
