"""Audits of the join keys used by the reports, and reconciliation of the two definitions of the division's scope."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.logic import classify, is_true
from funnelbook.functions.money import total
from funnelbook.operators.joins import join_dimensions, broadcast_if_small
from funnelbook.operators.stacking import union_by_name, union_with_label
from funnelbook.plans.ledger.scopes import (
    read_division_subsidiaries,
    in_subcategory,
    is_exception_product,
    is_posted,
    is_sale,
)
from funnelbook.plans.ledger.totals import (
    DATE_RANGE_COLUMNS,
    MEASURE_INPUT_COLUMNS,
    aggregate_lines,
)
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs

# Each entry is (fact table, join key, lookup table). The join key has the same name in both tables.
FOREIGN_KEYS = (
    ("deals", "stage_id", "stages"),
    ("deals", "contact_id", "contacts"),
    ("deals", "company_id", "companies"),
    ("ledger", "product_code", "products"),
    ("ledger", "product_key", "products"),
    ("ledger", "customer_code", "ledger_customers"),
    ("ledger", "customer_key", "ledger_customers"),
    ("ledger", "subsidiary_id", "subsidiaries"),
)


def _count_foreign_key_matches(
    inputs: Inputs, fact_table: str, join_key: str, lookup_table: str
) -> DataFrame:
    """Count fact ``rows`` and lookup ``matches`` per join key value; ``matches`` is null for a null key."""
    fact_keys = inputs.read(fact_table, join_key).selectExpr(
        f"{join_key} AS value", "true AS in_fact"
    )
    lookup_keys = inputs.read(lookup_table, join_key).selectExpr(
        f"{join_key} AS value", "false AS in_fact"
    )
    count_exprs = (
        "count_if(in_fact) AS rows",
        "if(value IS NULL, NULL, count_if(NOT in_fact)) AS matches",
    )
    return (
        fact_keys.union(lookup_keys)
        .groupBy("value")
        .agg(*map(F.expr, count_exprs))
        .drop("value")
    )


def join_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit the foreign keys of deals and ledger lines for nulls, orphans and join fan-out.

    The joins are never executed. Only the join key is read from each side, and the join cardinality is derived from
    the row counts per key value.
    """
    inputs = open_inputs(spark, source)
    match_counts = {
        f"{fact}.{key}": _count_foreign_key_matches(inputs, fact, key, lookup)
        for fact, key, lookup in FOREIGN_KEYS
    }
    placeholder_rows = spark.tvf.explode(F.lit(list(match_counts))).toDF("link")
    metrics = {
        "fact_rows": "rows",
        "null_rows": "if(matches IS NULL, rows, 0)",
        "orphan_rows": "if(matches = 0, rows, 0)",
        "single_rows": "if(matches = 1, rows, 0)",
        "multiple_rows": "if(matches > 1, rows, 0)",
        "joined_rows": "rows * greatest(matches, 1)",
    }
    totals = [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}") for name, expr in metrics.items()
    ]
    return (
        union_by_name(union_with_label("link", match_counts), placeholder_rows)
        .groupBy("link")
        .agg(*totals)
    )


def _audit_key_and_code_matches(
    inputs: Inputs, table: str, key: str, code: str
) -> DataFrame:
    """Aggregate ledger lines by how their ``key`` and ``code`` columns match one dimension table."""
    dimension = inputs.read(table, key, code)
    lookups = {
        key: dimension.selectExpr(key, f"{code} AS code_of_key", "true AS key_found"),
        code: dimension.groupBy(code).agg(F.count("*").alias("code_matches")),
    }
    ledger_totals = aggregate_lines(
        inputs.read("ledger", key, code, *MEASURE_INPUT_COLUMNS), key, code
    ).drop(*DATE_RANGE_COLUMNS)
    key_unmatched = F.isnull("key_found")
    code_unmatched = F.isnull("code_matches")
    match_conditions = {
        "neither": key_unmatched & code_unmatched,
        "key_only": code_unmatched,
        "code_only": key_unmatched,
        "conflict": ~F.col(code).eqNullSafe(F.col("code_of_key")),
        "ambiguous": F.col("code_matches") > 1,
    }
    return (
        join_dimensions(ledger_totals, lookups, spread_by=[key, code], costly=True)
        .groupBy(classify(match_conditions, "agree").alias("verdict"))
        .agg(
            F.sum("line_count").alias("line_count"),
            total("total_amount").alias("total_amount"),
        )
    )


def ledger_join_path_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether joining ledger lines by code and by key resolves to the same product and the same customer."""
    inputs = open_inputs(spark, source)
    dimension_audits = {
        "product": _audit_key_and_code_matches(
            inputs, "products", "product_key", "product_code"
        ),
        "customer": _audit_key_and_code_matches(
            inputs, "ledger_customers", "customer_key", "customer_code"
        ),
    }
    return union_with_label("dimension", dimension_audits)


def ledger_scope_reconciliation(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the full ledger by the five filters that differ between the subsidiary and category reviews."""
    inputs = open_inputs(spark, source)
    subsidiaries = (
        read_division_subsidiaries(inputs, rules)
        .distinct()
        .withColumn("in_subsidiary", F.lit(True))
    )
    products = inputs.read(
        "products", "product_key", "product_name", "subcategory_name"
    ).select(
        "product_key",
        in_subcategory(rules).alias("in_subcategory"),
        is_exception_product(rules).alias("is_exception"),
    )
    flags = {
        "in_subsidiary": F.col("in_subsidiary"),
        "in_subcategory": F.col("in_subcategory"),
        "is_exception": F.col("is_exception"),
        "is_posted": is_posted(),
        "is_sale": is_sale(rules),
    }
    return (
        inputs.read(
            "ledger",
            "subsidiary_id",
            "product_key",
            "is_posting",
            "source_type",
            "amount",
        )
        .join(broadcast_if_small(subsidiaries), "subsidiary_id", "left")
        .join(broadcast_if_small(products), "product_key", "left")
        .groupBy(*(is_true(flag).alias(name) for name, flag in flags.items()))
        .agg(F.count("*").alias("line_count"), total("amount").alias("total_amount"))
    )
