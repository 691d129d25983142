"""Consistency checks of the curated deals against their stages and the raw extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.logic import classify
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.versions import latest_per_key
from funnelbook.plans.history.versions import is_archived, precedence_columns
from funnelbook.plans.matrix.stages import get_stage_outcomes
from funnelbook.sources.inputs import Source, open_inputs

_COMPARED_COLUMNS = ("stage_id", "pipeline_id", "deal_type")


def lost_flag_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Count deals by the outcome inferred from their stage and by their stored won and lost flags."""
    inputs = open_inputs(spark, source)
    flags = ("is_closed_won", "is_closed_lost")
    outcomes = {
        "unknown": F.isnull("closes"),
        "lost": F.col("loses"),
        "won": F.col("wins"),
        "closed_other": F.col("closes"),
    }
    return (
        inputs.read("deals", "stage_id", *flags)
        .groupBy("stage_id", *flags)
        .count()
        .join(broadcast_if_small(get_stage_outcomes(inputs)), "stage_id", "left")
        .groupBy(classify(outcomes, "open").alias("inferred"), *flags)
        .agg(F.sum("count").alias("deal_count"))
    )


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the curated table with the latest raw version of each deal and list the discrepancies."""
    inputs = open_inputs(spark, source)
    order_columns = precedence_columns(*_COMPARED_COLUMNS, "is_archived")
    raw = latest_per_key(
        inputs.read("raw_deals", "deal_id", *order_columns), "deal_id", order_columns
    )
    curated = inputs.read("deals", "deal_id", *_COMPARED_COLUMNS).select(
        "deal_id", F.struct(*_COMPARED_COLUMNS).alias("curated")
    )
    joined = raw.select(
        "deal_id", "is_archived", F.struct(*_COMPARED_COLUMNS).alias("raw")
    ).join(curated, "deal_id", "full")

    mismatches = [
        F.when(~F.col("raw")[name].eqNullSafe(F.col("curated")[name]), name)
        for name in _COMPARED_COLUMNS
    ]
    differing_columns = F.concat_ws(",", *mismatches)
    is_curated = F.isnotnull("curated")
    findings = {
        "missing_in_raw": F.isnull("raw"),
        "missing_in_curated": ~is_curated & ~is_archived(),
        "archived_but_present": is_curated & is_archived(),
        "differs": is_curated & (differing_columns != ""),
    }
    return (
        joined.withColumn("finding", classify(findings))
        .filter("finding IS NOT NULL")
        .select(
            "deal_id",
            "finding",
            F.when(F.col("finding") == "differs", differing_columns).alias(
                "differing_columns"
            ),
            F.col("raw.stage_id").alias("raw_stage_id"),
            F.col("curated.stage_id").alias("curated_stage_id"),
        )
    )
