"""Sales reports for the division's products, including the exception product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelbook.functions.dates import month_label, month_number, month_start
from funnelbook.functions.money import MONEY_TOTAL_TYPE, total_or_zero
from funnelbook.operators.cooccurrence import count_cooccurrences
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.ranking import rank_rows
from funnelbook.plans.ledger.scopes import read_division_products, read_division_sales
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Source, open_inputs


def division_monthly_sales(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report sales by product and month, with year-to-date totals and the same month's sales in the prior year."""
    inputs = open_inputs(spark, source)
    monthly_sales = (
        read_division_sales(inputs, rules, "gl_date", "amount")
        .filter("gl_date IS NOT NULL")
        .groupBy("product_key", month_start("gl_date").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            total_or_zero("amount").alias("total_amount"),
        )
    )
    prior_year_window = (
        Window.partitionBy("product_key")
        .orderBy(month_number("month"))
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("product_key", F.year("month")).orderBy("month")
    return (
        monthly_sales.withColumn(
            "prior_year_amount", F.max("total_amount").over(prior_year_window)
        )
        .join(broadcast_if_small(read_division_products(inputs, rules)), "product_key")
        .select(
            "product_key",
            month_label("month").alias("gl_month"),
            "product_name",
            "line_count",
            "total_amount",
            F.sum("total_amount")
            .over(ytd_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("year_to_date"),
            "prior_year_amount",
        )
    )


def customer_concentration(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank all customers with positive sales and compute the cumulative share of sales at each rank."""
    inputs = open_inputs(spark, source)
    totals = (
        read_division_sales(inputs, rules, "customer_key", "amount")
        .filter("customer_key IS NOT NULL")
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("line_count"),
            total_or_zero("amount").alias("total_amount"),
        )
        .filter("total_amount > 0")
        .join(
            inputs.read("ledger_customers", "customer_key", "customer_name"),
            "customer_key",
            "left",
        )
    )
    ranked = rank_rows(
        totals,
        [F.desc("total_amount"), "customer_key"],
        "sales_rank",
        add_up="total_amount",
    )
    share = F.col("running_total").cast("double") / F.col("grand_total").cast("double")
    return ranked.select(
        "customer_key",
        "customer_name",
        "line_count",
        "total_amount",
        "sales_rank",
        share.alias("cumulative_share"),
    )


def product_cross_sell_pairs(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    min_customers: int = 2,
) -> DataFrame:
    """Find product pairs bought by the same customers, as cross-sell leads.

    A ``lift`` above 1 means that more customers buy both than expected if purchases were independent.
    """
    purchases = read_division_sales(open_inputs(spark, source), rules, "customer_key")
    pairs = count_cooccurrences(purchases, "customer_key", "product_key").filter(
        F.col("together") >= min_customers
    )
    return pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together AS both_customers",
        "with_a AS a_customers",
        "with_b AS b_customers",
        "double(together) * baskets / (double(with_a) * with_b) AS lift",
    )
