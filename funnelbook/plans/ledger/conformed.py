"""Conformed ledger for reporting: deduplicated lines, each resolved to one product and one customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.logic import is_true
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.references import (
    UNRESOLVED_LINK_STATUSES,
    Reference,
    resolve_references,
)
from funnelbook.plans.ledger.lines import LINE_CONTENT_COLUMNS, deduplicate_lines
from funnelbook.plans.ledger.scopes import (
    read_division_subsidiaries,
    in_subcategory,
    is_exception_product,
)
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.views import publish_table

_PASSTHROUGH_COLUMNS = (
    "line_id",
    "gl_date",
    "amount",
    "subsidiary_id",
    "source_type",
    "is_posting",
)
# Maps the originally booked key and code columns to their names in the output tables.
_BOOKED_COLUMN_NAMES = {
    name: f"booked_{name}"
    for name in ("product_key", "product_code", "customer_key", "customer_code")
}


def build_conformed_lines(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return deduplicated lines with their resolved product and customer and their originally booked keys and codes."""
    products = inputs.read(
        "products", "product_key", "product_code", "product_name", "subcategory_name"
    )
    customers = inputs.read(
        "ledger_customers", "customer_key", "customer_code", "customer_name"
    )
    subsidiaries = (
        read_division_subsidiaries(inputs, rules)
        .distinct()
        .withColumn("in_subsidiary", F.lit(True))
    )
    resolved = resolve_references(
        deduplicate_lines(
            inputs.read("ledger", *LINE_CONTENT_COLUMNS),
            [*_PASSTHROUGH_COLUMNS, *_BOOKED_COLUMN_NAMES],
        ),
        spread_by=_PASSTHROUGH_COLUMNS,
        product=Reference(products, "product_key", "product_code"),
        customer=Reference(customers, "customer_key", "customer_code"),
    )
    scope_conditions = {
        "in_subcategory": in_subcategory(rules),
        "is_exception": is_exception_product(rules),
    }
    return (
        resolved.join(broadcast_if_small(subsidiaries), "subsidiary_id", "left")
        .select(
            *_PASSTHROUGH_COLUMNS,
            *(
                F.col(name).alias(booked_name)
                for name, booked_name in _BOOKED_COLUMN_NAMES.items()
            ),
            F.col("product.link").alias("product_link"),
            *(
                f"product.{name}"
                for name in ("product_key", "product_name", "subcategory_name")
            ),
            F.col("customer.link").alias("customer_link"),
            *(f"customer.{name}" for name in ("customer_key", "customer_name")),
            is_true(F.col("in_subsidiary")).alias("in_subsidiary"),
        )
        .withColumns(
            {name: is_true(condition) for name, condition in scope_conditions.items()}
        )
    )


def conformed_ledger(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Publish the deduplicated ledger, with one product and one customer per line, and the lines that need repair.

    A key missing from its dimension falls back to the line's code if that matches exactly one row; ``product_link``
    and ``customer_link`` hold the resolution status. Three flags indicate whether the line belongs to the division by
    legal entity, by the resolved product's subcategory, or as the exception product.

    Overwrites ``conformed_ledger`` with all lines, and ``ledger_repairs`` with those that have an 'ambiguous' or
    'unknown' link. Both tables keep the original keys and codes in ``booked_`` columns, which the result omits.
    """
    lines = publish_table(
        build_conformed_lines(open_inputs(spark, source), rules),
        "conformed_ledger",
        output,
    )
    unresolved = lines.filter(
        F.col("product_link").isin(*UNRESOLVED_LINK_STATUSES)
        | F.col("customer_link").isin(*UNRESOLVED_LINK_STATUSES)
    )
    publish_table(
        unresolved.select(
            *_PASSTHROUGH_COLUMNS,
            "product_link",
            "customer_link",
            *_BOOKED_COLUMN_NAMES.values(),
        ),
        "ledger_repairs",
        output,
    )
    return lines.drop(*_BOOKED_COLUMN_NAMES.values())
