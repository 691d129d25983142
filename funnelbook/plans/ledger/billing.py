"""The division's backlog of unbilled sales orders."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelbook.functions.dates import (
    days_between,
    month_label,
    month_number_of,
    month_start_from_number,
    as_of_date,
)
from funnelbook.functions.logic import all_not_null
from funnelbook.functions.money import MONEY_TOTAL_TYPE, total
from funnelbook.operators.allocation import aged_balance_changes, settle_oldest_first
from funnelbook.operators.periods import fill_missing_periods
from funnelbook.plans.ledger.lines import deduplicate_lines
from funnelbook.plans.ledger.scopes import read_division_product_lines, is_posted
from funnelbook.rules import DEFAULT_RULES, REPORTING_DATE, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.views import publish_results, publish_table
from funnelbook.sources.workspace import materialize

BACKLOG = "order_backlog"

_ACCOUNT_KEYS = ("customer_key", "product_key")


def _compute_daily_settlements(inputs: Inputs, rules: Rules) -> DataFrame:
    is_order, is_invoice = (
        F.col("source_type") == source_type
        for source_type in (rules.order_type, rules.invoice_type)
    )
    is_valid = all_not_null("customer_key", "gl_date") & (F.col("amount") > 0)
    lines = read_division_product_lines(inputs, rules).filter(
        is_valid & (is_order | (is_invoice & is_posted()))
    )
    amounts = {
        "ordered": F.when(is_order, F.col("amount")),
        "invoiced": F.when(is_invoice, F.col("amount")),
    }
    entries = deduplicate_lines(
        lines, [*_ACCOUNT_KEYS, "gl_date", "source_type", "amount"]
    ).withColumns(amounts)
    return settle_oldest_first(entries, _ACCOUNT_KEYS, "gl_date", "ordered", "invoiced")


def run_order_billing(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = REPORTING_DATE,
    output: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the ``order_backlog`` table, and publish it and ``unapplied_invoices`` by name.

    ``unapplied_invoices`` has one row per invoiced customer and product, split into billed and unapplied amounts.
    """
    settlements = materialize(
        _compute_daily_settlements(open_inputs(spark, source), rules)
    )
    orders = settlements.filter("claimed > 0").select(
        *_ACCOUNT_KEYS,
        F.col("gl_date").alias("order_date"),
        F.col("claimed").alias("ordered_amount"),
        F.col("settled").alias("billed_amount"),
        (F.col("claimed") - F.col("settled"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("open_amount"),
        F.col("settled_on").alias("billed_on"),
        days_between("gl_date", F.coalesce("settled_on", as_of_date(as_of))).alias(
            "days_open"
        ),
    )
    amount_columns = {
        "invoiced_amount": "paid",
        "billed_amount": "settled",
        "unapplied_amount": "unapplied",
    }
    invoices = settlements.groupBy(*_ACCOUNT_KEYS).agg(
        *(total(column).alias(name) for name, column in amount_columns.items())
    )
    backlog = publish_table(orders, BACKLOG, output)
    return {BACKLOG: backlog} | publish_results(
        {"unapplied_invoices": invoices.filter("invoiced_amount > 0")}, output
    )


def order_billing_backlog(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Allocate the division's posted invoices to its sales orders, and return each order's unbilled amount and age.

    An order is the sum of the deduplicated order lines for one customer, product and day. Invoices are applied FIFO to
    open orders for the same customer and product dated on or before the invoice; any excess is not carried forward.
    ``days_open`` is measured to the invoice that completed the order, or to ``as_of`` if it is still open. Lines
    without a customer, a date or a positive amount are ignored.
    """
    return run_order_billing(spark, source, rules, as_of, output)[BACKLOG]


def _aging_bucket_deltas(age_thresholds: range) -> dict[str, Column]:
    """Return the balance delta for each aging column. A bucket holds what reached its threshold but not the next."""

    def delta_at_age(age: int) -> Column:
        return F.when(F.col("age") == age, F.col("change")).otherwise(0)

    bounded_buckets = {
        f"days_{lower}_to_{upper - 1}": delta_at_age(lower) - delta_at_age(upper)
        for lower, upper in pairwise([0, *age_thresholds])
    }
    return {
        "open_amount": delta_at_age(0),
        **bounded_buckets,
        f"days_{age_thresholds[-1]}_or_more": delta_at_age(age_thresholds[-1]),
    }


def backlog_aging(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date = REPORTING_DATE,
    months: int = 24,
    band_days: int = 30,
    bands: int = 4,
) -> DataFrame:
    """Report unbilled orders by product and aging bucket at the end of each of the ``months`` months before ``as_of``.

    Invoices are allocated as in :func:`order_billing_backlog`, but only those dated up to each month end, so aged
    backlog appears even if it was billed later. Age is measured from the order date to the last day of the month.
    Months in which a product has no open amount are omitted.

    Args:
        band_days, bands: The width in days and the number of aging buckets. The last bucket has no upper bound.
    """
    if band_days < 1 or bands < 2:
        raise ValueError("the ages need at least two bands of at least one day")
    last_month = month_number_of(as_of) - 1
    age_thresholds = range(band_days + 1, bands * band_days + 1, band_days)
    opening_month = last_month - months
    bucket_deltas = _aging_bucket_deltas(age_thresholds)
    changes = aged_balance_changes(
        _compute_daily_settlements(open_inputs(spark, source), rules),
        _ACCOUNT_KEYS,
        "gl_date",
        [0, *age_thresholds],
    )
    by_month = changes.groupBy(
        "product_key", F.greatest("month", F.lit(opening_month)).alias("month")
    )
    flows = materialize(
        by_month.agg(
            *(total(delta).alias(name) for name, delta in bucket_deltas.items())
        )
    )
    cumulative_window = Window.partitionBy("product_key").orderBy("month")
    return (
        fill_missing_periods(
            flows, "product_key", "month", last_month, list(bucket_deltas)
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window).cast(MONEY_TOTAL_TYPE)
                for name in bucket_deltas
            }
        )
        .filter((F.col("month") > opening_month) & (F.col("open_amount") > 0))
        .select(
            month_label(month_start_from_number(F.col("month"))).alias("report_month"),
            "product_key",
            *bucket_deltas,
        )
    )
