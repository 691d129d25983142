"""Collapses each key's time series into runs of consecutive equal values (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelbook.functions.logic import all_not_null, is_true
from funnelbook.operators.ranking import RANGE_COLUMN, partition_by_range
from funnelbook.operators.skew import find_hot_keys


def value_runs(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Return one row per run of consecutive equal values. If values share a key and time, the greatest is used.

    Each non-hot key is processed by one task after a single shuffle. Hot keys are range-partitioned by time, and
    their runs are then merged across partition boundaries.

    Returns:
        ``key``, 1-based ``run_number``, ``value``, ``started_at``, and the following run's ``next_value`` and
        ``next_started_at``. Observations with a null in any of the three columns are ignored.
    """
    valid = (
        observations.filter(all_not_null(key, time_col, value_col))
        .select(key, time_col, value_col)
        .toDF("key", "time", "value")
    )
    hot_keys = find_hot_keys(valid, "key")
    is_hot = F.col("key").isin(hot_keys)

    runs = _find_runs_per_group(
        _deduplicate_observations(valid.filter(~is_hot).repartition("key")), "key"
    )
    if hot_keys:
        partitioned = partition_by_range(
            _deduplicate_observations(valid.filter(is_hot)), ["key", "time"]
        )
        runs = runs.unionByName(
            _merge_range_runs(_find_runs_per_group(partitioned, "key", RANGE_COLUMN))
        )
    return runs.selectExpr(
        f"key AS {key}",
        "run_number",
        "run.value AS value",
        "run.time AS started_at",
        "next.value AS next_value",
        "next.time AS next_started_at",
    )


def _deduplicate_observations(observations: DataFrame) -> DataFrame:
    return observations.groupBy("key", "time").agg(F.max("value").alias("value"))


def _find_runs_per_group(observations: DataFrame, *group_cols: str) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("time")
    run_starts = observations.withColumn(
        "previous", F.lag("value").over(window)
    ).filter("previous IS DISTINCT FROM value")
    run = F.struct("time", "value")
    return run_starts.select(
        *group_cols,
        F.row_number().over(window).alias("run_number"),
        run.alias("run"),
        F.lead(run).over(window).alias("next"),
    )


def _merge_range_runs(runs: DataFrame) -> DataFrame:
    """Merge runs across range partition boundaries and renumber them per key."""
    range_stats = runs.groupBy("key", RANGE_COLUMN).agg(
        F.count("*").alias("runs"),
        F.min("run").alias("first"),
        F.min("next").alias("second"),
        F.max("run").alias("last"),
    )
    window = Window.partitionBy("key").orderBy(RANGE_COLUMN)
    following_window = (
        Window.partitionBy("key")
        .orderBy(F.desc(RANGE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # If a range starts with the previous range's last value, it continues that run instead of starting a new one.
    is_continuation = is_true(
        F.col("first.value") == F.lag("last.value").over(window)
    ).cast("int")
    first_new_run = F.when(F.col("carried") == 1, F.col("second")).otherwise(
        F.col("first")
    )
    boundaries = range_stats.withColumn("carried", is_continuation).select(
        "key",
        RANGE_COLUMN,
        "carried",
        (F.sum(F.col("runs") - F.col("carried")).over(window) - F.col("runs")).alias(
            "shift"
        ),
        F.min(first_new_run).over(following_window).alias("after_range"),
    )
    # Safe to broadcast: there is at most one boundary row per shuffle partition, plus one per hot key.
    return (
        runs.join(F.broadcast(boundaries), ["key", RANGE_COLUMN])
        .filter("run_number > carried")
        .selectExpr(
            "key",
            "run_number + shift AS run_number",
            "run",
            "coalesce(next, after_range) AS next",
        )
    )
