"""Append-only tables that use compaction to keep reads fast as batches accumulate.

A stream that runs every minute would create half a million small parts a year, and every read would list them all.
To avoid this, the newest parts are periodically merged using size-tiered compaction. A row is rewritten only about
once each time its part doubles in size, and never once that part is large.
"""

from collections.abc import Sequence
from functools import cache
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelbook.sources import files
from funnelbook.sources.tables import WRITE, StoredTable

SMALL_PARTS_SETTING = "spark.funnelbook.smallParts"
SMALL_PARTS = 32
COMPACTED_BYTES_SETTING = "spark.funnelbook.settledBytes"
COMPACTED_BYTES = 2**30


def count_parts_to_compact(sizes: Sequence[int], part_threshold: int) -> int:
    """Return how many of the newest parts to compact, given their sizes oldest first, or 0 below ``part_threshold``.

    The oldest parts are skipped as long as each is larger than all newer parts combined.
    """
    if len(sizes) < max(part_threshold, 2):
        return 0
    return next(
        (
            len(sizes) - index
            for index, size in enumerate(sizes[:-2])
            if size <= sum(sizes[index + 1 :])
        ),
        2,
    )


class AppendOnlyTable(StoredTable):
    """A table with idempotent appends, keyed by batch name. Readers open it as a plain :class:`StoredTable`.

    Args:
        sort_by: Columns to sort each file by, to enable data skipping on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.sort_by = tuple(sort_by)
        self._bytes_of = cache(
            lambda write: files.folder_bytes(spark, files.join(path, write.folder))
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append a batch, unless one with the same name has already been appended.

        Compaction runs first, so the latest batch, the only one a stream may replay, can still be read by name.
        """
        if not self.has(name):
            self._merge_small_parts()
            self.put(name, self._in_order(df))

    def _merge_small_parts(self) -> None:
        part_threshold = int(self.spark.conf.get(SMALL_PARTS_SETTING, str(SMALL_PARTS)))
        if len(writes := self.live_writes) < part_threshold:
            return
        compacted_bytes = int(
            self.spark.conf.get(COMPACTED_BYTES_SETTING, str(COMPACTED_BYTES))
        )
        sizes_newest_first = list(
            takewhile(
                lambda size: size < compacted_bytes,
                map(self._bytes_of, reversed(writes)),
            )
        )
        if count := count_parts_to_compact(sizes_newest_first[::-1], part_threshold):
            # Rebalancing produces few files per partition, but splits partitions that are too large for one task.
            df = (
                self.scan(writes[-count:])
                .drop(WRITE)
                .hint("rebalance", *self.partition_by)
            )
            self.replace_since(writes[-count], self._in_order(df))

    def _in_order(self, df: DataFrame) -> DataFrame:
        return (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else df
        )
