"""Audits the deals excluded from the matrix and the stages that have no mapping rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.logic import classify, is_true
from funnelbook.functions.money import total
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.plans.matrix.details import (
    CROSS_SOLD_INPUT_COLUMNS,
    is_cross_sold,
    is_reportable,
)
from funnelbook.plans.matrix.stages import apply_stage_rules
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Source, open_inputs


def matrix_coverage_audit(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each curated deal once, grouped by its first exclusion reason (or 'staged') and cross-sold flag."""
    inputs = open_inputs(spark, source)
    stages = (
        apply_stage_rules(inputs)
        .groupBy("stage_id")
        .agg(
            (F.count("funnel_name") > 0).alias("in_division"),
            F.bool_or("is_reported").alias("is_reported"),
        )
    )
    exclusion_reasons = {
        "unnamed": F.isnull("deal_name"),
        "test": ~is_reportable(rules),
        "orphan_stage": F.isnull("in_division"),
        "other_funnel": ~F.col("in_division"),
        "dropped_stage": ~F.col("is_reported"),
    }
    cross_sold = is_true(is_reportable(rules) & is_cross_sold(rules))
    return (
        inputs.read(
            "deals", "deal_name", "stage_id", "amount", *CROSS_SOLD_INPUT_COLUMNS
        )
        .join(broadcast_if_small(stages), "stage_id", "left")
        .groupBy(
            classify(exclusion_reasons, "staged").alias("outcome"),
            cross_sold.alias("cross_sold"),
        )
        .agg(F.count("*").alias("deal_count"), total("amount").alias("total_amount"))
    )


def unmapped_stage_report(spark: SparkSession, source: Source) -> DataFrame:
    """List the reported stages that have no mapping rule, with their deal count and total amount.

    ``names_a_group`` flags a label that collides with an existing group name, giving that group two sort orders.
    """
    inputs = open_inputs(spark, source)
    groups = (
        inputs.read("label_rules")
        .filter("kind = 'stage'")
        .selectExpr("stage_group AS stage_label", "kind")
    )
    unmapped = (
        apply_stage_rules(inputs)
        .filter("is_reported AND rule_kind IS NULL")
        .join(broadcast_if_small(groups), "stage_label", "left")
        .selectExpr(
            "stage_id",
            "funnel_name AS pipeline_label",
            "stage_label",
            "kind IS NOT NULL AS names_a_group",
        )
        .distinct()
    )
    stage_totals = (
        inputs.read("deals", "stage_id", "amount")
        .groupBy("stage_id")
        .agg(F.count("*").alias("deals"), F.sum("amount").alias("amount"))
    )
    return (
        unmapped.join(stage_totals, "stage_id", "left")
        .groupBy("pipeline_label", "stage_label", "names_a_group")
        .agg(
            F.coalesce(F.sum("deals"), F.lit(0)).alias("deal_count"),
            total("amount").alias("total_amount"),
        )
    )
