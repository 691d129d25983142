"""Filters that select the division's lines from the group-wide ledger.

The legal entity scope covers subsidiaries with a matching name. The product scope covers one subcategory, plus one
exception product sold by the parent company. The two scopes give different results, and both are in use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelbook.functions.text import contains_any, like_any
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.plans.ledger.lines import LINE_CONTENT_COLUMNS
from funnelbook.rules import Rules
from funnelbook.sources.inputs import Inputs


def is_posted() -> Column:
    """True for a posted ledger line."""
    return F.col("is_posting") == 1


def is_sale(rules: Rules) -> Column:
    """True for a sales line, regardless of posting status."""
    return F.col("source_type").isin(list(rules.sales_types))


def in_subcategory(rules: Rules) -> Column:
    """True for a product in the division's subcategory."""
    return F.col("subcategory_name") == rules.subcategory


def is_exception_product(rules: Rules) -> Column:
    """True for the product that belongs to the division but is categorized and sold outside it."""
    return contains_any(
        F.col("product_name"), [rules.exception_product], rules.case_sensitive
    )


def read_division_subsidiaries(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the ids of the division's legal entities, with one row per matching name."""
    in_division = like_any(
        F.col("subsidiary_name"), rules.subsidiary_patterns, rules.case_sensitive
    )
    return inputs.read("subsidiaries").filter(in_division).select("subsidiary_id")


def filter_to_division(lines: DataFrame, inputs: Inputs, rules: Rules) -> DataFrame:
    """Filter lines to the division's legal entities. Duplicate subsidiary rows do not cause join fan-out."""
    return lines.join(
        broadcast_if_small(read_division_subsidiaries(inputs, rules)),
        "subsidiary_id",
        "left_semi",
    ).select(*lines.columns)


def read_division_products(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the keys and names of the subcategory's products and the exception product."""
    products = inputs.read(
        "products", "product_key", "product_name", "subcategory_name"
    )
    return products.filter(in_subcategory(rules) | is_exception_product(rules)).drop(
        "subcategory_name"
    )


def read_division_product_lines(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return all content columns of the lines for :func:`read_division_products`, including non-sales lines."""
    products = broadcast_if_small(read_division_products(inputs, rules))
    return inputs.read("ledger", *LINE_CONTENT_COLUMNS).join(
        products, "product_key", "left_semi"
    )


def read_sales(inputs: Inputs, rules: Rules, *columns: str) -> DataFrame:
    """Return ``source_type`` and the given columns for all sales lines across the group."""
    return inputs.read("ledger", "source_type", *columns).filter(is_sale(rules))


def read_division_sales(inputs: Inputs, rules: Rules, *columns: str) -> DataFrame:
    """Return ``product_key`` and the given columns of the sales lines for :func:`read_division_products`."""
    products = broadcast_if_small(read_division_products(inputs, rules))
    return read_sales(inputs, rules, "product_key", *columns).join(
        products, "product_key", "left_semi"
    )
