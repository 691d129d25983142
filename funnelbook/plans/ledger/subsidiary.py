"""Ledger review by legal entity. Joins products and customers on their codes, which may not be unique."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.text import search
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.plans.ledger.listings import (
    get_latest_lines,
    get_latest_lines_with_customers,
)
from funnelbook.plans.ledger.scopes import is_posted, filter_to_division
from funnelbook.plans.ledger.totals import (
    DATE_RANGE_COLUMNS,
    MEASURE_INPUT_COLUMNS,
    MEASURES,
    aggregate_lines,
    roll_up,
)
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.views import publish_results

SUMMARIES = "subsidiary_summaries"

_PRODUCT_COLUMNS = ("product_name", "product_code", "short_name")
_ENTRY_COLUMNS = ("gl_date", "description", "line_description", "amount")
_DATE_NAMES = {"earliest": "earliest_date", "latest": "latest_date"}


def _read_posted_lines(inputs: Inputs, rules: Rules, *columns: str) -> DataFrame:
    lines = inputs.read("ledger", "subsidiary_id", "is_posting", *columns).filter(
        is_posted()
    )
    return filter_to_division(lines, inputs, rules).select(*columns)


def _with_products(totals: DataFrame, inputs: Inputs) -> DataFrame:
    """Left-join products on code, producing one row per match. Unmatched rows get a null product code and names."""
    products = broadcast_if_small(inputs.read("products", *_PRODUCT_COLUMNS))
    renamed_totals = totals.withColumnRenamed("product_code", "booked_code")
    return renamed_totals.join(
        products, F.col("booked_code") == F.col("product_code"), "left"
    )


def subsidiary_catalog(
    spark: SparkSession, source: Source, extra_columns: bool = False
) -> DataFrame:
    """List all subsidiaries ordered by name, to help identify those in the division."""
    return (
        open_inputs(spark, source)
        .read("subsidiaries", extra_columns=extra_columns)
        .orderBy("subsidiary_name")
    )


def product_search(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find active and inactive products whose names match the division's search terms."""
    products = open_inputs(spark, source).read("products")
    matches = products.filter(search(rules.product_search, rules.case_sensitive))
    return matches.drop("product_key").orderBy("product_name")


def subsidiary_product_summary(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the division's posted lines by product, largest total first. Unmatched lines roll up into one row."""
    inputs = open_inputs(spark, source)
    totals_by_code = aggregate_lines(
        _read_posted_lines(inputs, rules, "product_code", *MEASURE_INPUT_COLUMNS),
        "product_code",
    )
    summary = roll_up(_with_products(totals_by_code, inputs), *_PRODUCT_COLUMNS)
    return summary.withColumnsRenamed(_DATE_NAMES).orderBy(F.desc("total_amount"))


def transaction_type_summary(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the division's posted lines by transaction type, largest total first."""
    lines = _read_posted_lines(
        open_inputs(spark, source), rules, "transaction_type_id", *MEASURE_INPUT_COLUMNS
    )
    return (
        aggregate_lines(lines, "transaction_type_id")
        .drop(*DATE_RANGE_COLUMNS)
        .orderBy(F.desc("total_amount"))
    )


def subsidiary_recent_lines(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    n: int = 100,
    lazy: bool = False,
) -> DataFrame:
    """Return the division's latest ``n`` lines, regardless of posting status."""
    inputs = open_inputs(spark, source)
    foreign_keys = (
        "customer_code",
        "product_code",
        "subsidiary_id",
        "transaction_type_id",
    )
    lines = inputs.read(
        "ledger", *_ENTRY_COLUMNS, *foreign_keys, "status", "is_posting"
    )
    return get_latest_lines(filter_to_division(lines, inputs, rules), n, lazy)


def subsidiary_customer_lines(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    n: int = 20,
    lazy: bool = False,
) -> DataFrame:
    """Return the division's latest ``n`` posted lines, joined to customers on ``customer_code``."""
    inputs = open_inputs(spark, source)
    columns = (
        "customer_code",
        "customer_name",
        "customer_key",
        "external_id",
        "amount",
        "gl_date",
    )
    lines = _read_posted_lines(inputs, rules, "customer_code", *MEASURE_INPUT_COLUMNS)
    return get_latest_lines_with_customers(lines, inputs, columns, n, lazy)


def exception_product_lines(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    n: int = 50,
    lazy: bool = False,
) -> DataFrame:
    """Return the latest ``n`` posted lines for the exception product, with the subsidiary that booked each."""
    inputs = open_inputs(spark, source)
    products = inputs.read("products").filter(
        search(rules.exception_search, rules.case_sensitive)
    )
    lines = (
        inputs.read(
            "ledger", *_ENTRY_COLUMNS, "product_code", "subsidiary_id", "is_posting"
        )
        .filter(is_posted())
        .join(
            broadcast_if_small(products.select("product_code", "product_name")),
            "product_code",
        )
        .join(broadcast_if_small(inputs.read("subsidiaries")), "subsidiary_id", "left")
        .select(
            *_ENTRY_COLUMNS,
            "product_code",
            "product_name",
            "subsidiary_id",
            "subsidiary_name",
        )
    )
    return get_latest_lines(lines, n, lazy)


def _build_summaries(inputs: Inputs, rules: Rules) -> DataFrame:
    """Build the product and transaction type summaries in a single ledger scan."""
    keys = ("product_code", "transaction_type_id")
    totals = aggregate_lines(
        _read_posted_lines(inputs, rules, *keys, *MEASURE_INPUT_COLUMNS), *keys
    )
    is_product_breakdown = F.col("breakdown") == "product"
    exploded_totals = totals.withColumn(
        "breakdown", F.explode(F.lit(["product", "transaction_type"]))
    ).select(
        "breakdown",
        F.when(is_product_breakdown, F.col("product_code")).alias("product_code"),
        F.when(~is_product_breakdown, F.col("transaction_type_id")).alias(
            "transaction_type_id"
        ),
        *MEASURES,
    )
    summaries = roll_up(
        _with_products(exploded_totals, inputs),
        "breakdown",
        *_PRODUCT_COLUMNS,
        "transaction_type_id",
    )
    return summaries.withColumnsRenamed(_DATE_NAMES)


def run_subsidiary_review(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    extra_columns: bool = False,
) -> dict[str, DataFrame]:
    """Run the full review and publish each result by name, also writing it to ``output`` if set.

    Without ``output``, results are evaluated lazily. ``extra_columns`` keeps undeclared columns in the catalog.
    """
    inputs = open_inputs(spark, source)
    lazy = output is None
    results = {
        SUMMARIES: _build_summaries(inputs, rules),
        "subsidiary_catalog": subsidiary_catalog(spark, inputs, extra_columns),
        "product_search": product_search(spark, inputs, rules),
        "subsidiary_recent_lines": subsidiary_recent_lines(
            spark, inputs, rules, lazy=lazy
        ),
        "exception_product_lines": exception_product_lines(
            spark, inputs, rules, lazy=lazy
        ),
        "subsidiary_customer_lines": subsidiary_customer_lines(
            spark, inputs, rules, lazy=lazy
        ),
    }
    return publish_results(results, output)


def subsidiary_ledger_review(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    extra_columns: bool = False,
) -> DataFrame:
    """Review the lines booked by the division's subsidiaries and return totals by product and by transaction type."""
    return run_subsidiary_review(spark, source, rules, output, extra_columns)[SUMMARIES]
