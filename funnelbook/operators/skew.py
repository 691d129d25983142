"""Detects data skew by finding hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.funnelbook.hotKeyRows"
HOT_KEY_ROWS = 20_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null values of ``key`` with an estimated row count of at least ``spark.funnelbook.hotKeyRows``.

    The estimate comes from a sample of that column. It only affects partitioning; callers produce the same result
    regardless of which keys are returned.
    """
    return find_hot_keys_by_column(df, [key])[key]


def find_hot_keys_by_column(df: DataFrame, keys: Sequence[str]) -> dict[str, list]:
    """Return the hot keys of several columns in a single pass. See :func:`find_hot_keys`."""
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    counts = (
        df.select(*keys)
        .sample(sample_threshold / threshold, seed=0)
        .groupingSets([[key] for key in keys], *keys)
        .count()
    )
    hot_counts = counts.dropna("all", subset=keys).filter(
        F.col("count") >= sample_threshold
    )
    top_counts = (
        hot_counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS * len(keys)).collect()
    )
    return {
        key: [row[key] for row in top_counts if row[key] is not None] for key in keys
    }
