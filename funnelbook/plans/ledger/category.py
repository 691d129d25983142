"""Ledger review by product. Joins products on the warehouse key and includes both posted and unposted lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.operators.joins import broadcast_if_small
from funnelbook.plans.ledger.listings import (
    get_latest_lines_with_customers,
    with_customers,
)
from funnelbook.plans.ledger.scopes import (
    in_subcategory,
    is_exception_product,
    is_sale,
    read_sales,
)
from funnelbook.plans.ledger.totals import (
    DATE_RANGE_COLUMNS,
    MEASURE_INPUT_COLUMNS,
    aggregate_lines,
    roll_up,
)
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.views import publish_results

SUMMARIES = "category_summaries"

# The grouping columns of the review's three summaries.
_BREAKDOWNS = {
    "product": ("product_name", "product_code", "subcategory_name", "class_name"),
    "exception": ("product_name", "subcategory_name", "class_name"),
    "posting": ("product_name", "source_type", "is_posting"),
}


def _read_products(inputs: Inputs) -> DataFrame:
    return inputs.read("products", "product_key", *_BREAKDOWNS["product"])


def _read_category_products(inputs: Inputs, rules: Rules) -> DataFrame:
    return broadcast_if_small(_read_products(inputs).filter(in_subcategory(rules)))


def _aggregate_by_product(inputs: Inputs, products: DataFrame) -> DataFrame:
    """Aggregate the given products' ledger lines by product, source type and posting flag."""
    keys = ("product_key", "source_type", "is_posting")
    lines = inputs.read("ledger", *keys, *MEASURE_INPUT_COLUMNS).join(
        products, "product_key", "left_semi"
    )
    return aggregate_lines(lines, *keys).join(products, "product_key")


def _disambiguate_column_names(names: list[str], other_names: list[str]) -> list[str]:
    """Prefix names that collide with ``other_names`` (case-insensitively) with ``dim_``, repeating until unique."""
    reserved_names = {name.lower() for name in other_names}
    used_names = {name.lower() for name in names + other_names}
    result = []
    for name in names:
        if name.lower() in reserved_names:
            while name.lower() in used_names:
                name = f"dim_{name}"
            used_names.add(name.lower())
        result.append(name)
    return result


def category_sales_lines(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    extra_columns: bool = False,
) -> DataFrame:
    """Extract every sales line in the subcategory with all ledger and product columns.

    Product columns whose names collide with ledger columns are prefixed with ``dim_``.
    """
    inputs = open_inputs(spark, source)
    lines = inputs.read("ledger", extra_columns=extra_columns).filter(is_sale(rules))
    products = inputs.read("products", extra_columns=extra_columns).filter(
        in_subcategory(rules)
    )
    renamed_products = products.toDF(
        *_disambiguate_column_names(products.columns, lines.columns)
    )
    return lines.join(
        broadcast_if_small(renamed_products),
        F.col("product_key") == F.col(renamed_products.columns[0]),
    )


def category_product_summary(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the subcategory's sales totals and date ranges by product, ordered by amount descending."""
    inputs = open_inputs(spark, source)
    totals = _aggregate_by_product(
        inputs, _read_category_products(inputs, rules)
    ).filter(is_sale(rules))
    return roll_up(totals, *_BREAKDOWNS["product"]).orderBy(F.desc("total_amount"))


def exception_product_summary(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the exception product's sales by product name, subcategory and class."""
    inputs = open_inputs(spark, source)
    totals = _aggregate_by_product(
        inputs,
        broadcast_if_small(_read_products(inputs).filter(is_exception_product(rules))),
    )
    return roll_up(totals.filter(is_sale(rules)), *_BREAKDOWNS["exception"]).drop(
        *DATE_RANGE_COLUMNS
    )


def posting_breakdown(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the subcategory's lines, including non-sales, by product, source type and posting flag."""
    inputs = open_inputs(spark, source)
    totals = _aggregate_by_product(inputs, _read_category_products(inputs, rules))
    return (
        roll_up(totals, *_BREAKDOWNS["posting"])
        .drop(*DATE_RANGE_COLUMNS)
        .orderBy("product_name", F.desc("is_posting"))
    )


def category_customer_lines(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    n: int = 20,
    lazy: bool = False,
) -> DataFrame:
    """Return the subcategory's latest ``n`` sales lines with product and customer names."""
    inputs = open_inputs(spark, source)
    lines = read_sales(
        inputs, rules, "product_key", "customer_code", *MEASURE_INPUT_COLUMNS
    )
    columns = (
        "gl_date",
        "amount",
        "customer_code",
        "customer_name",
        "product_name",
        "source_type",
    )
    lines_with_products = lines.join(
        _read_category_products(inputs, rules), "product_key"
    )
    return get_latest_lines_with_customers(
        lines_with_products, inputs, columns, n, lazy
    )


def customer_key_probe(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    n: int = 5,
    lazy: bool = False,
) -> DataFrame:
    """Spot-check the customer keys of ``n`` arbitrary lines in the subcategory against the customer dimension."""
    inputs = open_inputs(spark, source)
    sample_lines = (
        inputs.read("ledger", "customer_key", "product_key")
        .filter("customer_key IS NOT NULL")
        .join(_read_category_products(inputs, rules), "product_key", "left_semi")
        .limit(n)
    )
    customers = inputs.read("ledger_customers", "customer_key", "customer_name")
    customers = customers.withColumn("dim_customer_key", F.col("customer_key"))
    joined = with_customers(sample_lines, customers, "customer_key", lazy)
    return joined.select("customer_key", "dim_customer_key", "customer_name")


def _null_unless_grouped(column: str) -> Column:
    """Return the column's value for breakdowns that group by it, and null otherwise."""
    breakdowns = [name for name, columns in _BREAKDOWNS.items() if column in columns]
    return F.when(F.col("breakdown").isin(breakdowns), F.col(column))


def _build_summaries(inputs: Inputs, rules: Rules) -> DataFrame:
    """Build the three summaries in a single ledger scan. A line may contribute to more than one summary."""
    products = broadcast_if_small(
        _read_products(inputs).filter(
            in_subcategory(rules) | is_exception_product(rules)
        )
    )
    conditions = {
        "product": in_subcategory(rules) & is_sale(rules),
        "exception": is_exception_product(rules) & is_sale(rules),
        "posting": in_subcategory(rules),
    }
    breakdown = F.explode(
        F.array_compact(
            F.array(
                *(F.when(condition, name) for name, condition in conditions.items())
            )
        )
    )
    grouping_columns = {
        column: _null_unless_grouped(column)
        for columns in _BREAKDOWNS.values()
        for column in columns
    }
    totals = (
        _aggregate_by_product(inputs, products)
        .withColumn("breakdown", breakdown)
        .withColumns(grouping_columns)
    )
    return roll_up(totals, "breakdown", *grouping_columns)


def run_category_review(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    extra_columns: bool = False,
) -> dict[str, DataFrame]:
    """Run the full review and publish each result by name, also writing it to ``output`` if set.

    Without ``output``, results are evaluated lazily. ``extra_columns`` keeps undeclared columns in the extract.
    """
    inputs = open_inputs(spark, source)
    lazy = output is None
    results = {
        SUMMARIES: _build_summaries(inputs, rules),
        "category_sales_lines": category_sales_lines(
            spark, inputs, rules, extra_columns
        ),
        "category_customer_lines": category_customer_lines(
            spark, inputs, rules, lazy=lazy
        ),
        "customer_key_probe": customer_key_probe(spark, inputs, rules, lazy=lazy),
    }
    return publish_results(results, output)


def category_ledger_review(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    extra_columns: bool = False,
) -> DataFrame:
    """Review the sales of the division's products and return the product, exception and posting summaries."""
    return run_category_review(spark, source, rules, output, extra_columns)[SUMMARIES]
