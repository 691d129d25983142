"""Counts item co-occurrences across baskets without exploding each basket into pairs.

Each task builds one bitmap per item over its baskets and intersects the bitmaps; Spark then sums the partial counts.
The cost per basket and the shuffle volume depend on catalog size rather than basket size.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelbook.functions.logic import all_not_null
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.sources.workspace import materialize

# At Spark's default of 10,000 rows per Arrow batch, this keeps an item's bitmap to 20 kB.
_BATCHES_PER_CHUNK = 16

_COUNTS_SCHEMA = pa.schema(
    {"item_a": pa.int64(), "item_b": pa.int64(), "together": pa.int64()}
)


def count_cooccurrences(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Count baskets for each pair of integer items that co-occur. Duplicate rows and rows with a null are ignored.

    Returns:
        One row per pair with ``item_a`` < ``item_b``, and the number of baskets containing both items
        (``together``), containing each item (``with_a``, ``with_b``) and in total (``baskets``).
    """
    baskets = (
        df.filter(all_not_null(basket_col, item_col))
        .groupBy(basket_col)
        .agg(F.collect_set(F.col(item_col).cast("long")))
    )
    partial_counts = baskets.drop(basket_col).mapInArrow(
        _count_partition_pairs, "item_a long, item_b long, together long"
    )
    counts = materialize(
        partial_counts.groupBy("item_a", "item_b").agg(
            F.sum("together").alias("together")
        )
    )
    item_counts = counts.filter("item_a = item_b").drop("item_b")
    return (
        counts.filter("item_a < item_b")
        .join(broadcast_if_small(item_counts.toDF("item_a", "with_a")), "item_a")
        .join(broadcast_if_small(item_counts.toDF("item_b", "with_b")), "item_b")
        .withColumn(
            "baskets", counts.filter("item_a IS NULL").agg(F.sum("together")).scalar()
        )
    )


def _count_partition_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for pairs with ``item_a`` <= ``item_b``. Rows with both items null hold basket totals."""
    while chunk := [batch.column(0) for batch in islice(batches, _BATCHES_PER_CHUNK)]:
        baskets = pa.concat_arrays(chunk)
        catalog, item_indices = np.unique(
            baskets.flatten().to_numpy(), return_inverse=True
        )
        word_indices, bit_offsets = np.divmod(
            baskets.value_parent_indices().to_numpy().astype(np.uint64), np.uint64(64)
        )
        bitmaps = np.zeros((len(catalog), len(baskets) // 64 + 1), dtype=np.uint64)
        np.bitwise_or.at(
            bitmaps, (item_indices, word_indices), np.uint64(1) << bit_offsets
        )

        yield pa.record_batch([[None], [None], [len(baskets)]], schema=_COUNTS_SCHEMA)
        for index, item in enumerate(catalog):
            counts = np.bitwise_count(bitmaps[index] & bitmaps[index:]).sum(
                axis=1, dtype=np.int64
            )
            paired_items = catalog[index:][counts > 0]
            yield pa.record_batch(
                [np.full(len(paired_items), item), paired_items, counts[counts > 0]],
                schema=_COUNTS_SCHEMA,
            )
