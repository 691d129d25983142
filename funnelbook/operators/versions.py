"""Deduplicates records to the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelbook.functions.logic import all_not_null


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    precedence_cols: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the ``precedence_cols`` of the latest row for each key. Rows with a null in any key column are ignored.

    The latest row is the maximum by those columns in order, with nulls lowest. This uses an aggregate rather than a
    window, so each task shuffles one row per key however many versions it reads, and it also works on streams.

    Args:
        extra_aggs: Additional aggregates to compute over all rows of each key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    latest = (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.max(F.struct(*precedence_cols)).alias("latest"), *extra_aggs)
    )
    return latest.select(
        *("latest.*" if name == "latest" else name for name in latest.columns)
    )
