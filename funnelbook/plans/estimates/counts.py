"""Approximate distinct counts of deals and customers, and line counts for the most frequent customers."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelbook.functions.dates import month_label, month_number, month_start
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.sketches import (
    distinct_count_sketch,
    frequent_items_sketch,
    sketch_by,
)
from funnelbook.plans.ledger.scopes import read_sales
from funnelbook.plans.profiling.catalogs import read_profiled_stages
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Source, open_inputs

# This precision gives a standard error of 0.8%, a sixth of the reports' 5% tolerance.
_DISTINCT_ID_SKETCH = distinct_count_sketch(14)

# A frequent-items sketch overcounts by at most this factor * row count / number of tracked items.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_stage_crosstab(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the distinct deal count per funnel and stage across all extracts.

    One HLL sketch is built per stage id. The sketches are then merged into crosstab cells and funnel totals.
    """
    inputs = open_inputs(spark, source)
    group_keys = ["pipeline_label", "stage_label"]
    stages = broadcast_if_small(
        read_profiled_stages(inputs, rules).select("stage_id", *group_keys)
    )
    deals = inputs.read("raw_deals", "deal_id", "stage_id").join(
        stages, "stage_id", "left_semi"
    )
    total_level = F.when(F.grouping("stage_label") == 1, "funnel").otherwise("cell")
    return (
        sketch_by(deals, ["stage_id"], "deal_id", _DISTINCT_ID_SKETCH)
        .join(stages, "stage_id")
        .groupingSets([group_keys, ["pipeline_label"]], *group_keys)
        .agg(
            total_level.alias("total_level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_deals"),
        )
        .select("total_level", *group_keys, "approx_deals")
    )


def approx_trailing_customers(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct purchasing customers per product subcategory, for each month and its trailing 12 months."""
    inputs = open_inputs(spark, source)
    purchases = (
        read_sales(inputs, rules, "product_key", "customer_key", "gl_date")
        .filter("gl_date IS NOT NULL")
        .join(
            broadcast_if_small(
                inputs.read("products", "product_key", "subcategory_name")
            ),
            "product_key",
        )
        .withColumn("month", month_start("gl_date"))
    )
    trailing_year_window = (
        Window.partitionBy("subcategory_name")
        .orderBy(month_number("month"))
        .rangeBetween(-11, 0)
    )
    return sketch_by(
        purchases, ["subcategory_name", "month"], "customer_key", _DISTINCT_ID_SKETCH
    ).select(
        "subcategory_name",
        month_label("month").alias("gl_month"),
        F.hll_sketch_estimate("sketch").alias("approx_month_customers"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(trailing_year_window)
        ).alias("approx_year_customers"),
    )


def approx_heavy_customers(
    spark: SparkSession, source: Source, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find heavy-hitter customer codes in the ledger that would skew per-customer reports.

    ``share`` and ``error`` are fractions of the lines with a customer code. Every code with a frequency of at least
    ``share`` is returned, and none below ``share - error``. Estimates never undercount, and overcount by at most ``error``.
    """
    if not 0 < 2 * error < share <= 1:
        raise ValueError(
            "the error must be above 0 and below half the share, which is at most 1"
        )
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    top_k = math.ceil(1 / (share - error))
    # Group by a constant so an empty ledger yields no rows. A global aggregation would yield an empty sketch.
    lines = (
        open_inputs(spark, source)
        .read("ledger", "customer_code")
        .withColumn("scope", F.lit(0))
    )
    return (
        sketch_by(
            lines, ["scope"], "customer_code", frequent_items_sketch(max_items_tracked)
        )
        .selectExpr(
            "rows",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (customer_code, approx_lines)",
        )
        .filter(F.col("approx_lines") / F.col("rows") >= share)
        .drop("rows")
    )
