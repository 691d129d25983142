"""String matching, concatenation and parsing expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelbook.functions.logic import any_of
from funnelbook.functions.money import MONEY_TYPE

_PLAIN_AMOUNT_PATTERN = r"\A-?[0-9]{1,17}(\.[0-9]{1,2})?\z"


def contains_any(
    text: Column, terms: Sequence[str], case_sensitive: bool = True
) -> Column:
    """Return whether the text contains any of the terms as a literal substring."""
    if not case_sensitive:
        text, terms = F.lower(text), [term.lower() for term in terms]
    return any_of(text.contains(term) for term in terms)


def contains_none(
    text: Column, terms: Sequence[str], case_sensitive: bool = True
) -> Column:
    """Return whether the text is non-null and contains none of the terms."""
    return text.isNotNull() & ~contains_any(text, terms, case_sensitive)


def search(
    terms_by_column: Mapping[str, Sequence[str]], case_sensitive: bool = True
) -> Column:
    """Return whether any column contains one of its search terms."""
    return any_of(
        contains_any(F.col(name), terms, case_sensitive)
        for name, terms in terms_by_column.items()
    )


def like_any(
    text: Column, patterns: Sequence[str], case_sensitive: bool = True
) -> Column:
    """Return whether the text matches any of the ``LIKE`` patterns."""
    return any_of(
        text.like(pattern) if case_sensitive else text.ilike(pattern)
        for pattern in patterns
    )


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate first and last name with a space. Nulls are treated as empty, so the space is always present."""
    empty = F.lit("")
    return F.concat_ws(" ", F.coalesce(first_name, empty), F.coalesce(last_name, empty))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal string as money. Return null for other formats, such as '$900', '900,00' or '9e2'."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_PLAIN_AMOUNT_PATTERN), trimmed.try_cast(MONEY_TYPE))


def parse_flag(text: Column) -> Column:
    """Parse 'true' as 1 and 'false' as 0, ignoring case and surrounding spaces. Return null for anything else."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized == "true", 1).when(normalized == "false", 0)
