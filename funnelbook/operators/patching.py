"""Merges partial updates into a wider table and reports which columns changed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATCH = "_patch"
IS_NEW = "is_new"
CHANGED = "changed_columns"


def patch_column(name: str) -> Column:
    """Return a field of the row's patch, or null if it has none. Usable in :func:`patch_rows` and on its result."""
    return F.col(PATCH)[name]


def patch_rows(
    table: DataFrame, patches: DataFrame, key: str, new_values: Mapping[str, Column]
) -> DataFrame:
    """Full-outer-join ``patches`` to ``table`` and overwrite the columns named in ``new_values``.

    The key must be unique and non-null on both sides, so the single join cannot be skewed. In addition to the table's
    columns, the result has :data:`IS_NEW`, which flags keys found only in ``patches``, and :data:`CHANGED`, which
    lists the columns whose value changed under null-safe comparison.

    Args:
        new_values: Expressions over the original row (all null for a new key) and :func:`patch_column` fields.
    """
    patch_structs = patches.select(
        key, F.struct(*(name for name in patches.columns if name != key)).alias(PATCH)
    )
    changed_cols = [
        F.when(~value.eqNullSafe(F.col(name)), name)
        for name, value in new_values.items()
    ]
    audit_cols = {
        IS_NEW: F.isnull(IS_NEW),
        CHANGED: F.array_compact(F.array(*changed_cols)),
    }
    return (
        table.withColumn(IS_NEW, F.lit(False))
        .join(patch_structs, key, "full")
        .withColumns({**new_values, **audit_cols})
    )
