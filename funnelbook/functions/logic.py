"""Predicates and CASE expressions built from lists of rules. Nulls follow SQL's three-valued logic."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def all_not_null(*columns: str) -> Column:
    """Return whether all the columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(F.isnotnull(name) for name in columns)


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def classify(
    cases: Mapping[str, Column], default: str | Column | None = None
) -> Column:
    """Return the label of the first matching case, or ``default`` if none match."""
    case_expr = None
    for label, condition in cases.items():
        case_expr = (
            F.when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def recode(value: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values using ``mapping``, leaving nulls and unmapped values unchanged."""
    if not mapping:
        return value
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(lookup_map, value), value)
