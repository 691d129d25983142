"""Reconciles won CRM deals with ledger sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.money import MONEY_TOTAL_TYPE, total, total_or_zero
from funnelbook.operators.asof import (
    build_day_bitmaps,
    first_date_in_bitmaps,
    merge_day_bitmaps,
)
from funnelbook.operators.joins import join_dimensions
from funnelbook.operators.stacking import union_by_name
from funnelbook.plans.firms.links import read_company_name_keys, read_customer_name_keys
from funnelbook.plans.ledger.scopes import read_sales
from funnelbook.plans.matrix.details import is_won, read_reportable_deals
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs

# A won deal is expected to be booked as a sale within this many days.
BOOKING_HORIZON_DAYS = 90


def read_won_deals(inputs: Inputs, rules: Rules, *columns: str) -> DataFrame:
    """Return ``company_id`` and the given columns for reportable deals that were won."""
    deals = read_reportable_deals(
        inputs, rules, "is_closed_won", "company_id", *columns
    )
    return deals.filter(is_won()).select("company_id", *columns)


def won_deals_vs_ledger(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile won deals with sales for every normalized firm name on either side."""
    inputs = open_inputs(spark, source)

    def aggregate_with_name_key(
        df: DataFrame, name_keys: DataFrame, join_key: str, prefix: str
    ) -> DataFrame:
        totals = df.groupBy(join_key).agg(
            F.count("*").alias(f"{prefix}_count"),
            total("amount").alias(f"{prefix}_amount"),
        )
        return totals.join(name_keys, join_key).drop(join_key)

    won_totals = aggregate_with_name_key(
        read_won_deals(inputs, rules, "amount"),
        read_company_name_keys(inputs, rules),
        "company_id",
        "won",
    )
    sale_totals = aggregate_with_name_key(
        read_sales(inputs, rules, "customer_key", "amount"),
        read_customer_name_keys(inputs, rules),
        "customer_key",
        "sale",
    )
    return (
        union_by_name(won_totals, sale_totals)
        .filter("name_key IS NOT NULL")
        .groupBy("name_key")
        .agg(
            F.coalesce(F.sum("won_count"), F.lit(0)).alias("won_count"),
            total_or_zero("won_amount").alias("won_amount"),
            F.coalesce(F.sum("sale_count"), F.lit(0)).alias("sale_count"),
            total_or_zero("sale_amount").alias("sale_amount"),
        )
        .withColumn(
            "difference",
            (F.col("won_amount") - F.col("sale_amount")).cast(MONEY_TOTAL_TYPE),
        )
    )


def won_deal_first_sale(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    horizon_days: int = BOOKING_HORIZON_DAYS,
) -> DataFrame:
    """Find the first sale to each won deal's firm within ``horizon_days`` after close. A null date marks an unbooked deal."""
    inputs = open_inputs(spark, source)
    won_deals = (
        read_won_deals(inputs, rules, "deal_id", "close_date")
        .filter("close_date IS NOT NULL")
        .selectExpr("deal_id", "company_id", "date(close_date) AS closed_on")
    )
    sale_day_bitmaps = build_day_bitmaps(
        read_sales(inputs, rules, "customer_key", "gl_date"),
        "gl_date",
        ["customer_key"],
    )
    deals_with_first_sale = first_date_in_bitmaps(
        join_dimensions(
            won_deals,
            {"company_id": read_company_name_keys(inputs, rules)},
            spread_by=["deal_id"],
        ),
        "closed_on",
        merge_day_bitmaps(
            sale_day_bitmaps.join(
                read_customer_name_keys(inputs, rules), "customer_key"
            ),
            ["name_key"],
        ),
        "gl_date",
        keys=["name_key"],
        horizon_days=horizon_days,
    )
    return deals_with_first_sale.selectExpr(
        "deal_id",
        "closed_on",
        "gl_date AS first_sale_date",
        "datediff(gl_date, closed_on) AS days_to_sale",
    )
