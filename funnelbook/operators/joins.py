"""Joins that choose a strategy based on input size. Every broadcast is guarded by a size check."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelbook.functions.logic import all_of
from funnelbook.operators.skew import find_hot_keys_by_column
from funnelbook.sources.workspace import materialize

LOOKUP_BYTES_SETTING = "spark.funnelbook.lookupBytes"
LOOKUP_BYTES = 8 * 1024 * 1024

_SALT = "_salt"
_KEYS_SALT = "_keys_salt"
_BYTES_PER_KEY = 16
# Ids that differ only in this many low bits fall within roughly one page of a sorted Parquet file.
_PAGE_BITS = 14
_MAX_ID_RANGES = 200


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df``. A table of unknown size is treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Tell whether all the tables that ``df`` reads are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_source_bytes(df) <= _broadcast_threshold(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame derived from lookup tables, if those tables are small.

    Spark estimates a join's size as the product of its inputs, so it would shuffle a fact table even against a few
    joined lookup rows. Above ``spark.funnelbook.lookupBytes``, the strategy is left to adaptive query execution.
    """
    max_bytes = int(df.sparkSession.conf.get(LOOKUP_BYTES_SETTING, str(LOOKUP_BYTES)))
    return F.broadcast(df) if estimate_source_bytes(df) <= max_bytes else df


def _salt_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt(is_skewed: Column, spread_by: Sequence[str], num_salts: int) -> Column:
    return F.when(is_skewed, F.pmod(F.hash(*spread_by), num_salts)).otherwise(0)


def salted_join(
    fact: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join with a salt that spreads fact rows over all partitions if their first key is null or in ``hot_keys``.

    Dimension rows for hot keys are replicated for every salt value. The salt is a hash of ``spread_by`` rather than
    a random number, so partitioning is deterministic across task retries.
    """
    num_salts = _salt_count(fact)
    key = F.col(keys[0])
    is_hot = key.isin(list(hot_keys))
    fact_salt = _salt(key.isNull() | is_hot, spread_by, num_salts)
    dimension_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        fact.withColumn(_SALT, fact_salt)
        .join(dimension.withColumn(_SALT, dimension_salt), [*keys, _SALT], "left")
        .drop(_SALT)
    )


def _join_lookup_results(
    fact: DataFrame, lookup_results: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_results`` to the fact table using null-safe key equality."""
    aliases = {key: f"_found_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return fact.join(
        lookup_results.withColumnsRenamed(aliases), join_condition, "left"
    ).drop(*aliases.values())


def join_dimensions(
    fact: DataFrame,
    dimensions: Mapping[str | tuple[str, ...], DataFrame],
    spread_by: Sequence[str],
    costly: bool = False,
    wide: bool = False,
) -> DataFrame:
    """Left-join dimensions that grow with the data, given as a mapping from join key(s) to dimension.

    A dimension within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. If only the fact table is that small, a
    semi join on its keys filters the dimension before the shuffle. Otherwise the fact's hot and null keys are salted.

    Args:
        spread_by: Fact columns hashed into the salt. They should distinguish rows that share a join key.
        costly: Whether the fact is more than a filtered scan. If so, it is materialized before sizing and sampling.
        wide: Whether fact rows are much wider than their join keys and dimension columns. If so, and several joins
            would each shuffle them, the joins run on the distinct keys instead, and the fact is shuffled only once
            to join the results back.
    """
    large_joins = {
        on for on, dimension in dimensions.items() if not is_broadcastable(dimension)
    }
    if large_joins and costly:
        fact = materialize(fact)

    join_keys = {on: [on] if isinstance(on, str) else list(on) for on in dimensions}
    salted_cols = {join_keys[on][0] for on in large_joins if not is_broadcastable(fact)}
    hot_keys = find_hot_keys_by_column(fact, sorted(salted_cols)) if salted_cols else {}

    joined = fact
    if use_distinct_keys := wide and len(salted_cols) > 1:
        # A key combination can be hot only if each of its keys is.
        is_skewed = all_of(
            F.isnull(key) | F.col(key).isin(values) for key, values in hot_keys.items()
        )
        fact = fact.withColumn(
            _KEYS_SALT, _salt(is_skewed, spread_by, _salt_count(fact))
        )
        spread_by = [
            *dict.fromkeys(key for keys in join_keys.values() for key in keys),
            _KEYS_SALT,
        ]
        joined = fact.select(*spread_by).distinct()
    for on, dimension in dimensions.items():
        keys = join_keys[on]
        if on not in large_joins:
            joined = joined.join(F.broadcast(dimension), keys, "left")
        elif not salted_cols:
            joined = joined.join(
                dimension.join(F.broadcast(fact.select(*keys)), keys, "left_semi"),
                keys,
                "left",
            )
        else:
            joined = salted_join(joined, dimension, keys, hot_keys[keys[0]], spread_by)
    return (
        _join_lookup_results(fact, joined, spread_by).drop(_KEYS_SALT)
        if use_distinct_keys
        else joined
    )


def filter_by_id_ranges(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to ranges covering the batch's integer ids, enabling data skipping in files sorted by id.

    Ids are bucketed into progressively wider ranges until there are few enough for a single predicate.
    """
    bounds = batch.select(F.col(key).alias("low"), F.col(key).alias("high")).dropna()
    for bits in (*range(_PAGE_BITS, 63, 4), 63):
        bounds = bounds.groupBy(F.shiftright(F.col("low").cast("long"), bits))
        bounds = bounds.agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        ).select("low", "high")
        if (
            len(ranges := bounds.orderBy("low").limit(_MAX_ID_RANGES + 1).collect())
            <= _MAX_ID_RANGES
        ):
            break
        bounds = materialize(bounds)
    return table.filter(
        " OR ".join(f"`{key}` >= {low} AND `{key}` <= {high}" for low, high in ranges)
        or "false"
    )


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: str, batch_size: int | None = None
) -> DataFrame:
    """Filter ``table`` to the ids in ``batch`` with a semi join, if those ids are few enough to broadcast.

    This avoids shuffling a large table for a small batch. For a large batch, the table is returned unfiltered.

    Args:
        batch_size: Row count of the batch, if already known.
    """
    if (
        batch.count() if batch_size is None else batch_size
    ) * _BYTES_PER_KEY > _broadcast_threshold(batch):
        return table
    return table.join(F.broadcast(batch.select(key)), key, "left_semi")
