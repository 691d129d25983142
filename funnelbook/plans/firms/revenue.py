"""Attribute the division's ledger sales to won CRM deals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelbook.functions.dates import days_between
from funnelbook.functions.logic import all_not_null, classify
from funnelbook.functions.money import MONEY_TOTAL_TYPE, total
from funnelbook.operators.asof import latest_on_or_before
from funnelbook.operators.joins import join_dimensions
from funnelbook.plans.firms.bookings import BOOKING_HORIZON_DAYS, read_won_deals
from funnelbook.plans.firms.links import match_customers_to_companies
from funnelbook.plans.ledger.lines import deduplicate_lines
from funnelbook.plans.ledger.scopes import read_division_product_lines, is_sale
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.views import publish_results, publish_table
from funnelbook.sources.workspace import materialize

REVENUE = "division_revenue"

# Maps each revenue report to the column of the attributed deal that it groups by.
BREAKDOWNS = {
    "revenue_by_product_type": "product_type",
    "revenue_by_owner": "owner_id",
    "revenue_by_deal_source": "deal_source",
}

_SALE_COLUMNS = ("line_id", "gl_date", "customer_key", "product_key", "amount")
_ATTRIBUTION_COLUMNS = ("deal_id", *BREAKDOWNS.values())


def _attribution_order() -> list[Column]:
    """Return the sort keys that rank a company's won deals for attribution. The highest value takes precedence."""
    # Bitwise NOT reverses the id order; negation would overflow on the minimum value.
    return [F.col("close_date"), F.bitwise_not("deal_id")]


def attribute_sales_to_deals(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the division's deduplicated sales with their company, attributed deal and ``attribution`` status."""
    won_deals = read_won_deals(inputs, rules, "close_date", *_ATTRIBUTION_COLUMNS)
    company_lookup = match_customers_to_companies(inputs, rules).select(
        "customer_key", "company_id"
    )
    sales = deduplicate_lines(
        read_division_product_lines(inputs, rules).filter(is_sale(rules)), _SALE_COLUMNS
    )
    sales = materialize(
        join_dimensions(
            sales,
            {"customer_key": company_lookup},
            spread_by=_SALE_COLUMNS,
            costly=True,
        )
    )
    attributed = latest_on_or_before(
        sales, "gl_date", won_deals, "close_date", ["company_id"], _attribution_order()
    )
    attribution = classify(
        {"no_company": F.isnull("company_id"), "no_deal": F.isnull("deal_id")},
        "credited",
    )
    return attributed.select(
        *_SALE_COLUMNS,
        "company_id",
        "close_date",
        *_ATTRIBUTION_COLUMNS,
        attribution.alias("attribution"),
    )


def revenue_by(revenue: DataFrame, column: str) -> DataFrame:
    """Aggregate revenue by a deal column, keeping unattributed sales separate from deals where that column is null."""
    return revenue.groupBy("attribution", column).agg(
        F.count("*").alias("sale_count"),
        F.count_distinct("deal_id").alias("deal_count"),
        total("amount").alias("total_amount"),
    )


def run_revenue_attribution(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the ``division_revenue`` table, and publish it and its three :data:`BREAKDOWNS` by name."""
    revenue = publish_table(
        attribute_sales_to_deals(open_inputs(spark, source), rules).drop("close_date"),
        REVENUE,
        output,
    )
    return {REVENUE: revenue} | publish_results(
        {name: revenue_by(revenue, column) for name, column in BREAKDOWNS.items()},
        output,
    )


def division_revenue_attribution(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Attribute each division sale to one won deal, so revenue can be reported by product type, owner and source.

    Customers are matched to companies by name. A sale is attributed to the company's latest reportable won deal on or
    before the sale date, with no lookback limit; ties go to the lowest deal id. Sales are deduplicated and included
    whether or not they are posted. Each is labeled 'credited', 'no_deal', or 'no_company' (unknown or ambiguous name).
    """
    return run_revenue_attribution(spark, source, rules, output)[REVENUE]


def _build_attribution_windows(
    won_deals: DataFrame, matched_customers: DataFrame
) -> DataFrame:
    """Return each attributable won deal, the date it is superseded, and whether its company matches a ledger customer.

    Deals are reduced to one per company and day before the shuffle, so the number of days bounds each company's rows.
    """
    by_day = won_deals.filter(all_not_null("company_id", "closed_on")).groupBy(
        "company_id", "closed_on"
    )
    next_close_date = F.lead("closed_on").over(
        Window.partitionBy("company_id").orderBy("closed_on")
    )
    return (
        by_day.agg(
            F.max_by("deal_id", F.struct(*_attribution_order())).alias("deal_id")
        )
        .join(
            matched_customers.select("company_id")
            .distinct()
            .withColumn("is_linked", F.lit(True)),
            "company_id",
            "left",
        )
        .select(
            "deal_id",
            next_close_date.alias("superseded_on"),
            F.isnotnull("is_linked").alias("is_linked"),
        )
    )


def won_deal_revenue(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    horizon_days: int = BOOKING_HORIZON_DAYS,
) -> DataFrame:
    """Compare each reportable won deal's amount with its attributed revenue, giving a reason if it has none.

    A deal's attribution window runs from ``closed_on`` (inclusive) to ``superseded_on`` (exclusive). Its ``outcome`` is
    'booked', or else the first matching reason: 'no_company' or 'no_close_date' in the CRM, 'outranked' by another won
    deal for the same company and day, 'no_customer' if no ledger customer matches the company, or 'no_sale'. Of these
    reasons, only 'no_sale' is a business result; the others are limitations of the data or the attribution logic.

    Args:
        horizon_days: ``early_amount`` is the part of ``booked_amount`` sold within this many days of the close date.
    """
    inputs = open_inputs(spark, source)
    won_deals = read_won_deals(
        inputs, rules, "deal_id", "close_date", "amount"
    ).withColumn("closed_on", F.to_date("close_date"))
    is_early = days_between("close_date", "gl_date") <= horizon_days
    booked_revenue = (
        attribute_sales_to_deals(inputs, rules)
        .filter("attribution = 'credited'")
        .groupBy("deal_id")
        .agg(
            F.count("*").alias("sale_count"),
            total("amount").alias("booked_amount"),
            total(F.when(is_early, F.col("amount"))).alias("early_amount"),
        )
    )
    outcomes = {
        "booked": F.isnotnull("sale_count"),
        "no_company": F.isnull("company_id"),
        "no_close_date": F.isnull("closed_on"),
        "outranked": F.isnull("is_linked"),
        "no_customer": ~F.col("is_linked"),
    }
    return (
        won_deals.join(
            _build_attribution_windows(
                won_deals, match_customers_to_companies(inputs, rules)
            ),
            "deal_id",
            "left",
        )
        .join(booked_revenue, "deal_id", "left")
        .select(
            "deal_id",
            "company_id",
            "closed_on",
            "superseded_on",
            F.col("amount").alias("won_amount"),
            F.coalesce("sale_count", F.lit(0)).alias("sale_count"),
            *(
                F.coalesce(name, F.lit(0)).cast(MONEY_TOTAL_TYPE).alias(name)
                for name in ("booked_amount", "early_amount")
            ),
            classify(outcomes, "no_sale").alias("outcome"),
        )
    )
