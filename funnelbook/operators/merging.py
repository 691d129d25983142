"""Stored tables that are updated incrementally.

Each batch writes only its changed rows, under its batch name. A name is never written twice, which makes replaying
a batch idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelbook.functions.logic import all_of
from funnelbook.operators.joins import (
    filter_by_batch_keys,
    estimate_source_bytes,
    filter_by_id_ranges,
)
from funnelbook.operators.stacking import union_by_name
from funnelbook.sources.schemas import quoted
from funnelbook.sources.tables import WRITE, StoredTable, column_list, create_view


class KeyedTable:
    """A merge-on-read table with one row per key, where later writes replace earlier ones. Key matching is null-safe.

    Args:
        schema: The table schema. Required only for writing.
        most_parts: Number of parts at which the next batch compacts all deltas into one. The base (the first part)
            is also rewritten only once the deltas have outgrown it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        most_parts: int = 24,
    ) -> None:
        self.stored = StoredTable(spark, path, schema)
        self.schema = schema or self.stored.read().schema
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in keys]
        self.most_parts = most_parts

    def has(self, batch_name: str) -> bool:
        """Return whether the batch has already been applied."""
        return self.stored.has(batch_name)

    def read(self) -> DataFrame:
        """Return the current row for each key. Only the deltas are deduplicated, not the large base."""
        writes = self.stored.live_writes
        base = self.stored.scan(writes[:1]).drop(WRITE)
        if len(writes) <= 1:
            return base
        return self._overlay(base, self._later_rows())

    def read_sql(self) -> str:
        """Return the SQL equivalent of :meth:`read`, pinned to the current live writes and unaffected by later batches."""
        writes = self.stored.live_writes
        columns = column_list(self.schema.names)
        base_sql = f"SELECT {columns} FROM {self.stored.scan_sql(writes[:1])}"
        if len(writes) <= 1:
            return base_sql
        latest_sql = f"SELECT max_by(struct({columns}), {WRITE}) AS newest FROM {self.stored.scan_sql(writes[1:])}"
        delta_sql = (
            f"SELECT newest.* FROM ({latest_sql} GROUP BY {column_list(self.keys)})"
        )
        join_condition = " AND ".join(
            f"earlier.{key} <=> later.{key}" for key in map(quoted, self.keys)
        )
        return f"SELECT * FROM ({base_sql}) AS earlier LEFT ANTI JOIN ({delta_sql}) AS later ON {join_condition} UNION ALL {delta_sql}"

    def share(self, view_name: str) -> DataFrame:
        """Publish the current rows as a catalog view for consumers without this library, and return the view."""
        return create_view(self.stored.spark, view_name, self.read_sql())

    def upsert(self, batch_name: str, updates: DataFrame) -> None:
        """Insert or replace the rows in ``updates``, which must have unique keys. Output files are sorted by key."""
        if self.has(batch_name):
            return
        writes = self.stored.live_writes
        if len(writes) < max(self.most_parts, 2):
            self.stored.put(batch_name, updates.sortWithinPartitions(*self.keys))
        elif estimate_source_bytes(
            self.stored.scan(writes[1:])
        ) < estimate_source_bytes(self.stored.scan(writes[:1])):
            compacted = self._overlay(self._later_rows(), updates)
            self.stored.replace_tail(
                compacted.sortWithinPartitions(*self.keys), batch_name
            )
        else:
            self.stored.replace(
                self._overlay(self.read(), updates).sortWithinPartitions(*self.keys),
                batch_name,
            )

    def _later_rows(self) -> DataFrame:
        latest = F.max_by(F.struct(*self.values), WRITE).alias("newest")
        deltas = self.stored.scan(self.stored.live_writes[1:])
        return deltas.groupBy(*self.keys).agg(latest).select(*self.keys, "newest.*")

    def _overlay(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        join_condition = all_of(
            F.col(f"earlier.{key}").eqNullSafe(F.col(f"later.{key}"))
            for key in self.keys
        )
        return (
            existing.alias("earlier")
            .join(updates.alias("later"), join_condition, "left_anti")
            .unionByName(updates)
        )


class VersionTable(KeyedTable):
    """Stores the latest version of each id, regardless of arrival order.

    The only key is an integer id. Versions are compared by the remaining columns in order, with nulls lowest.
    """

    def changes(self, batch: DataFrame, batch_size: int | None = None) -> DataFrame:
        """Return the ids that have a newer version in ``batch``, with the ``old`` and ``new`` versions as structs."""
        (key,) = self.keys
        version = F.struct(*self.values)
        null_version = F.when(F.lit(False), version)
        versions = batch.filter(F.isnotnull(key)).select(
            key, null_version.alias("old"), version.alias("new")
        )
        if self.stored.live_writes:
            # Stored versions increase monotonically, so the maximum across all parts is the current one.
            existing = filter_by_batch_keys(
                filter_by_id_ranges(self.stored.read(), batch, key),
                batch,
                key,
                batch_size,
            )
            versions = union_by_name(
                versions, existing.select(key, version.alias("old"))
            )
        latest = versions.groupBy(key).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        return latest.filter("new IS NOT NULL AND (old IS NULL OR new > old)")

    def apply(self, batch_name: str, changes: DataFrame) -> None:
        """Upsert the new versions returned by :meth:`changes`."""
        self.upsert(batch_name, changes.select(*self.keys, "new.*"))

    def merge(
        self, batch_name: str, batch: DataFrame, batch_size: int | None = None
    ) -> None:
        """Upsert the versions in ``batch`` that are newer than the stored ones. Pass ``batch_size`` to avoid a count."""
        if not self.has(batch_name):
            self.apply(batch_name, self.changes(batch, batch_size))


class TotalsTable(KeyedTable):
    """Stores a running total of every non-key column."""

    def add(self, batch_name: str, deltas: DataFrame) -> None:
        """Add ``deltas``, which may have multiple rows per key, and upsert the totals of the affected keys."""
        if self.has(batch_name):
            return
        combined = deltas.withColumn("is_delta", F.lit(True))
        if self.stored.live_writes:
            combined = union_by_name(combined, self.read())
        sums = [
            F.sum(name).cast(self.schema[name].dataType).alias(name)
            for name in self.values
        ]
        totals = combined.groupBy(*self.keys).agg(
            *sums, F.bool_or("is_delta").alias("is_touched")
        )
        self.upsert(batch_name, totals.filter("is_touched").select(*self.schema.names))
