"""Ordering of raw deal versions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def precedence_columns(*tiebreakers: str) -> tuple[str, ...]:
    """Return the columns that order versions: modification time, extraction time, then the given content columns.

    Breaking ties on content makes the latest version deterministic regardless of arrival order.
    """
    return ("modified_at", "extracted_at", *tiebreakers)


# Sort order for full version records.
VERSION_ORDER = precedence_columns(
    "stage_id",
    "pipeline_id",
    "deal_name",
    "deal_type",
    "is_closed_won",
    "amount",
    "is_archived",
)


def is_archived(flag: str = "is_archived") -> Column:
    """Return true if the version marks the deal as deleted in the CRM, and false (never null) otherwise."""
    return F.col(flag).eqNullSafe("true")
