"""Resolves dimension references by unique key, falling back to a code that may not be unique."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelbook.functions.logic import classify
from funnelbook.operators.joins import join_dimensions, is_broadcastable
from funnelbook.sources.workspace import materialize

# Link statuses of references that have a key or code but do not match exactly one row.
UNRESOLVED_LINK_STATUSES = ("ambiguous", "unknown")


class Reference(NamedTuple):
    """A dimension and the two join columns it shares with the fact table."""

    dimension: DataFrame
    key: str
    code: str

    def spelled(self) -> Column:
        """Return a non-null composite key string that is unique per (key, code) pair. The key must be an integer."""
        return F.concat_ws(
            ":", F.coalesce(F.col(self.key).cast("string"), F.lit("")), self.code
        )


def _with_match(df: DataFrame, name: str, reference: Reference) -> DataFrame:
    dimension, key, code = reference
    row = F.struct(*dimension.columns)
    by_key = dimension.select(key, row.alias("_by_key"))
    by_code = dimension.groupBy(code).agg(
        F.count("*").alias("_holders"), F.min(row).alias("_by_code")
    )
    link_conditions = {
        "key": F.isnotnull("_by_key"),
        "code": F.col("_holders") == 1,
        "ambiguous": F.col("_holders") > 1,
        "absent": F.isnull(key) & F.isnull(code),
    }
    matched_row = F.coalesce(
        "_by_key", F.when(link_conditions["code"], F.col("_by_code"))
    )
    match = F.struct(
        classify(link_conditions, "unknown").alias("link"),
        *(matched_row[col].alias(col) for col in dimension.columns),
    )
    return join_dimensions(
        df, {key: by_key, code: by_code}, spread_by=[key, code]
    ).select(*df.columns, match.alias(name))


def resolve_references(
    fact: DataFrame, spread_by: Sequence[str], **references: Reference
) -> DataFrame:
    """Add a struct named after each reference, with its ``link`` status and the dimension columns (null if unmatched).

    The status is 'key' if the key matches, regardless of the code, or else 'code' if exactly one row has the code.
    Unmatched references are 'ambiguous' if several rows have the code, 'absent' if key and code are both null, and
    'unknown' otherwise. Fact rows are never dropped or duplicated.

    For a large dimension, only the distinct (key, code) pairs are resolved, so the fact table is shuffled once
    instead of twice. Hot pairs are salted.

    Args:
        spread_by: Fact columns hashed into the salt. They should distinguish rows that share a (key, code) pair.
    """
    large_refs = {
        name: reference
        for name, reference in references.items()
        if not is_broadcastable(reference.dimension)
    }
    resolved = fact = materialize(fact) if large_refs else fact
    if large_refs:
        matches = {}
        for name, reference in large_refs.items():
            pairs = _with_match(
                materialize(fact.select(reference.key, reference.code).distinct()),
                name,
                reference,
            )
            matches[f"_{name}"] = materialize(
                pairs.select(reference.spelled().alias(f"_{name}"), name)
            )
        keyed_fact = fact.withColumns(
            {f"_{name}": reference.spelled() for name, reference in large_refs.items()}
        )
        resolved = join_dimensions(keyed_fact, matches, spread_by)
    for name in (name for name in references if name not in large_refs):
        resolved = _with_match(resolved, name, references[name])
    return resolved.select(*fact.columns, *references)
