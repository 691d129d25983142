"""Top-N queries that list the latest ledger lines for the reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelbook.operators.joins import join_dimensions, is_broadcastable
from funnelbook.operators.ranking import top_per_group, top_rows
from funnelbook.sources.inputs import Inputs


def _filter_to_latest_days(lines: DataFrame, n: int) -> DataFrame:
    """Filter to the date range that contains the latest ``n`` lines.

    Finding the cutoff reads only the date and filter columns. The ledger is stored roughly in date order, so the
    listing can then skip most of the data instead of decoding every description.
    """
    latest_dates = lines.select("gl_date").orderBy(F.desc("gl_date")).limit(n)
    non_null_count, cutoff_date = latest_dates.agg(
        F.count("gl_date"), F.min("gl_date").cast("string")
    ).first()
    return (
        lines.filter(F.col("gl_date") >= F.lit(cutoff_date).cast("date"))
        if non_null_count == n
        else lines
    )


def get_latest_lines(lines: DataFrame, n: int, lazy: bool) -> DataFrame:
    """Return the latest ``n`` lines by date. Null dates sort last, and ties are broken by each column in order.

    Args:
        lazy: Skip the eager cutoff lookup, for a result that may never be used. Evaluating it then costs a full scan.
    """
    return top_rows(
        lines if lazy or is_broadcastable(lines) else _filter_to_latest_days(lines, n),
        F.desc("gl_date"),
        n,
    )


def with_customers(
    lines: DataFrame, customers: DataFrame, join_key: str, lazy: bool
) -> DataFrame:
    """Left-join customers to a small set of lines. Unless ``lazy``, fetch the lines first to prefilter customers."""
    if lazy:
        return lines.join(customers, join_key, "left")
    return join_dimensions(
        lines, {join_key: customers}, spread_by=lines.columns, costly=True
    )


def get_latest_lines_with_customers(
    lines: DataFrame, inputs: Inputs, columns: Sequence[str], n: int, lazy: bool
) -> DataFrame:
    """Return the latest ``n`` rows of ``lines`` left-joined to all customers matching their ``customer_code``.

    The join preserves every line, so only the top ``n`` lines and the top ``n`` customers per code can appear in the
    result. Both sides are limited before the join, so the ledger is never shuffled.

    Args:
        columns: The output columns. ``customer_code`` must precede the columns from the customer dimension.
    """
    line_columns = [name for name in columns if name in lines.columns]
    customer_columns = [name for name in columns if name not in lines.columns]
    customers = inputs.read("ledger_customers", "customer_code", *customer_columns)
    candidates = top_per_group(customers, ["customer_code"], customer_columns, n)
    joined = with_customers(
        get_latest_lines(lines.select(*line_columns), n, lazy),
        candidates,
        "customer_code",
        lazy,
    )
    return top_rows(joined.select(*columns), F.desc("gl_date"), n)
