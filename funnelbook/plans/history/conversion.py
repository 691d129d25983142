"""Conversion rates from each funnel stage to a won deal."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.versions import latest_per_key
from funnelbook.plans.history.stays import get_stage_intervals
from funnelbook.plans.history.versions import is_archived, precedence_columns
from funnelbook.plans.matrix.details import is_reportable
from funnelbook.plans.matrix.stages import stage_map, get_stage_outcomes
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Source, open_inputs


def funnel_conversion(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each matrix report cell with a mapped stage, count the deals that ever reached it and their outcomes.

    Unlike the matrix, which shows current stages, this uses the full stage history. A deal's last stage determines
    whether it was won or lost, and ``win_rate`` excludes open deals. Deals whose latest version is archived, unnamed
    or named as a test are excluded entirely. Cells that no deal reached have zero counts.
    """
    inputs = open_inputs(spark, source)
    cell_keys = ("pipeline_label", "stage_group")
    outcome = F.when(
        F.isnull("left_at") & (F.col("wins") | F.col("loses")), F.col("wins")
    )
    version_order = precedence_columns("deal_name", "is_archived")
    latest_deals = latest_per_key(
        inputs.read("raw_deals", "deal_id", *version_order), "deal_id", version_order
    )
    stages = stage_map(spark, inputs, rules)
    # Intervals in unreported stages share one null cell, so the number of report cells bounds the rows per deal.
    deal_cells = (
        get_stage_intervals(inputs)
        .join(
            latest_deals.filter(is_reportable(rules) & ~is_archived()),
            "deal_id",
            "left_semi",
        )
        .join(broadcast_if_small(stages), "stage_id", "left")
        .join(broadcast_if_small(get_stage_outcomes(inputs)), "stage_id", "left")
        .groupBy("deal_id", *cell_keys)
        .agg(F.max(outcome).alias("ending"))
    )
    conversion_stats = (
        deal_cells.withColumn(
            "is_won", F.max("ending").over(Window.partitionBy("deal_id"))
        )
        .filter("pipeline_label IS NOT NULL")
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("deals_reached"),
            F.count_if("is_won").alias("deals_won"),
            F.count_if(~F.col("is_won")).alias("deals_lost"),
            F.avg(F.col("is_won").cast("int")).alias("win_rate"),
        )
    )
    cells = stages.select(*cell_keys).distinct()
    return cells.join(conversion_stats, list(cell_keys), "left").fillna(
        0, ["deals_reached", "deals_won", "deals_lost"]
    )
