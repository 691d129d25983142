"""Listings of the CRM lookup tables, with labels exactly as stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.operators.joins import broadcast_if_small
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs


def read_profiled_stages(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the raw stage rows of the profiled funnels, with no trimming, renaming or exclusions applied."""
    stages = inputs.read("stages")
    if rules.profiled_funnels is not None:
        return stages.filter(F.col("pipeline_label").isin(list(rules.profiled_funnels)))
    reported_funnels = (
        inputs.read("label_rules")
        .filter("kind = 'pipeline'")
        .selectExpr("label AS pipeline_label")
    )
    return stages.join(
        broadcast_if_small(reported_funnels), "pipeline_label", "left_semi"
    )


def get_profiled_stage_labels(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the distinct combinations of stage id, raw funnel label and raw stage label in the profiled funnels."""
    return (
        read_profiled_stages(inputs, rules)
        .select("stage_id", "pipeline_label", "stage_label")
        .distinct()
    )


def funnel_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct funnels in the stage lookup, ordered by label."""
    funnels = open_inputs(spark, source).read("stages", "pipeline_id", "pipeline_label")
    return funnels.distinct().orderBy("pipeline_label")


def stage_catalog(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the raw stages of the profiled funnels in display order."""
    return (
        read_profiled_stages(open_inputs(spark, source), rules)
        .select(
            "pipeline_label",
            "stage_label",
            "stage_id",
            "display_order",
            "probability",
            "is_closed",
        )
        .orderBy("pipeline_label", "display_order")
    )


def closed_stage_profile(spark: SparkSession, source: Source) -> DataFrame:
    """List distinct combinations of closed flag, probability and label, to check whether "lost" can be inferred."""
    stages = open_inputs(spark, source).read(
        "stages", "is_closed", "probability", "stage_label"
    )
    return (
        stages.filter("is_closed IS NOT NULL")
        .distinct()
        .orderBy("is_closed", "probability")
    )


def property_lookup(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    extra_columns: bool = False,
) -> DataFrame:
    """Look up ``rules.property_name`` in the field options, deal properties and API properties."""
    catalog = open_inputs(spark, source).read(
        "property_catalog", extra_columns=extra_columns
    )
    return catalog.filter(F.col("property_name") == rules.property_name)
