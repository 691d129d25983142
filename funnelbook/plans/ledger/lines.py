"""Content hashing and deduplication for ledger lines that may be delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelbook.functions.dates import month_label
from funnelbook.sources.schemas import SCHEMAS

# Rows that match on all of these columns are duplicates. A line id alone is not enough, as ids can be reused.
LINE_CONTENT_COLUMNS = tuple(
    name for name in SCHEMAS["ledger"].names if name != "loaded_at"
)
DIGEST_COLUMNS = ("digest_high", "digest_low")


def with_month_and_digest(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` plus the ``gl_month`` partition column and the digest that identifies each line.

    The digest is two 64-bit hashes of all content columns, so lines can be compared without rereading descriptions.
    Spark's hash skips nulls, so null flags are hashed too, to distinguish the same value in different columns.
    """
    hash_inputs = [
        *LINE_CONTENT_COLUMNS,
        *(f"isnull({name})" for name in LINE_CONTENT_COLUMNS),
    ]
    high, low = DIGEST_COLUMNS
    digest_exprs = (
        f"xxhash64({', '.join(hash_inputs)}) AS {high}",
        f"xxhash64('{low}', {', '.join(hash_inputs[::-1])}) AS {low}",
    )
    return lines.select(
        *columns, *map(F.expr, digest_exprs), month_label("gl_date").alias("gl_month")
    )


def deduplicate_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` for each distinct line. Only these and the digest are shuffled, not the descriptions."""
    return (
        with_month_and_digest(lines, columns)
        .select(*DIGEST_COLUMNS, *columns)
        .distinct()
        .select(*columns)
    )
