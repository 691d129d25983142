"""Date arithmetic. Timestamps are timezone-naive, so only :func:`as_of_date` depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# In a view, current_date() would be pinned to the time zone of the session that created the view.
_SESSION_DATE_SQL = """date(convert_timezone(
    'UTC', current_timezone(), TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(current_timestamp()))
))"""


def date_literal(value: date) -> Column:
    """Return a date literal, cast from a string so that no time zone or calendar conversion can shift it."""
    return F.lit(value.isoformat()).cast("date")


def as_of_date(as_of: date | None = None) -> Column:
    """Return ``as_of``, defaulting to the date at query evaluation in the querying session's time zone."""
    return F.expr(_SESSION_DATE_SQL) if as_of is None else date_literal(as_of)


def is_before(date_col: str, cutoff_date: date) -> Column:
    """Return whether the date or timestamp is before ``cutoff_date``, or null for null input."""
    return F.col(date_col) < date_literal(cutoff_date)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(end, start)


def month_label(date_col: Column | str) -> Column:
    """Format a date or timestamp as 'yyyy-MM'."""
    return F.date_format(date_col, "yyyy-MM")


def month_start(date_col: Column | str) -> Column:
    """Truncate to the first day of the month, which is a cheaper grouping key than the month label."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_number_of(value: date) -> int:
    """Return the :func:`month_number` of a Python date."""
    return value.year * 12 + value.month - 1


def month_start_from_number(month_index: Column) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), F.pmod(month_index, 12) + 1, F.lit(1)
    )
