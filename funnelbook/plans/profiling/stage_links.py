"""Checks on the join between the full extract and the stage lookup, and previews of a report built on it.

Duplicate stage ids in the lookup intentionally inflate the row counts here, just as they would in a report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.ranking import top_rows
from funnelbook.plans.profiling.catalogs import read_profiled_stages
from funnelbook.plans.profiling.layers import read_full_extract
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs


def with_stage_labels(df: DataFrame, inputs: Inputs) -> DataFrame:
    """Left join the stage lookup to add funnel and stage labels and ``is_matched``. Duplicate stage ids fan out."""
    labels = inputs.read(
        "stages", "stage_id", "pipeline_label", "stage_label"
    ).withColumn("is_matched", F.lit(True))
    return df.join(broadcast_if_small(labels), "stage_id", "left").fillna(
        {"is_matched": False}
    )


def get_profiled_deals(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the full extract's deal ids in the profiled funnels, with their raw funnel and stage labels."""
    stages = read_profiled_stages(inputs, rules).select(
        "stage_id", "pipeline_label", "stage_label"
    )
    return read_full_extract(inputs, "deal_id", "stage_id").join(
        broadcast_if_small(stages), "stage_id"
    )


def stage_join_preview(spark: SparkSession, source: Source, n: int = 50) -> DataFrame:
    """Return the first ``n`` raw deals ordered by funnel id, with labels from the stage lookup."""
    inputs = open_inputs(spark, source)
    deals = read_full_extract(inputs, "deal_name", "pipeline_id", "stage_id").filter(
        "pipeline_id IS NOT NULL"
    )
    labeled_deals = with_stage_labels(deals, inputs).select(
        *deals.columns, "pipeline_label", "stage_label"
    )
    return top_rows(labeled_deals, F.asc("pipeline_id"), n)


def stage_join_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw deals with and without a matching stage. Both counts are null if there are no deals."""
    inputs = open_inputs(spark, source)
    stage_counts = with_stage_labels(
        read_full_extract(inputs, "stage_id").groupBy("stage_id").count(), inputs
    )
    matched_count = F.when(F.col("is_matched"), F.col("count")).otherwise(0)
    return stage_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_deals"),
        F.sum(F.col("count") - matched_count).alias("orphaned_stages"),
        F.sum(matched_count).alias("matched_stages"),
    )


def deal_stage_crosstab(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Preview the matrix report from raw data: distinct deals per funnel and stage label, omitting empty cells."""
    return (
        get_profiled_deals(open_inputs(spark, source), rules)
        .groupBy(F.col("pipeline_label").alias("deal_type"), "stage_label")
        .agg(F.count_distinct("deal_id").alias("deal_count"))
        .orderBy("deal_type", "stage_label")
    )


def funnel_totals(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the crosstab row totals. A deal in several stages counts once, so the cells may sum to more."""
    return (
        get_profiled_deals(open_inputs(spark, source), rules)
        .groupBy(F.col("pipeline_label").alias("deal_type"))
        .agg(F.count_distinct("deal_id").alias("total_deals"))
        .orderBy(F.desc("total_deals"))
    )


def _count_by_type_and_funnel(inputs: Inputs) -> DataFrame:
    deals_with_type = read_full_extract(inputs, "deal_type", "stage_id").filter(
        "deal_type IS NOT NULL"
    )
    stage_counts = with_stage_labels(
        deals_with_type.groupBy("deal_type", "stage_id").count(), inputs
    )
    return stage_counts.groupBy("deal_type", "pipeline_label").agg(
        F.sum("count").alias("cnt")
    )


def type_funnel_mapping(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether deal types map one-to-one to funnels. Unmatched deals have a null funnel label."""
    return _count_by_type_and_funnel(open_inputs(spark, source)).orderBy(
        "deal_type", "pipeline_label"
    )


def type_funnel_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """List the deal type and funnel label pairs that differ, most frequent first. Unmatched deals are excluded."""
    return (
        _count_by_type_and_funnel(open_inputs(spark, source))
        .filter("deal_type != pipeline_label")
        .orderBy(F.desc("cnt"))
    )
