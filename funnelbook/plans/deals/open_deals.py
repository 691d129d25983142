"""Reports on deals in open stages of the division's funnels. Duplicate lookup rows do not cause join fan-out."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.dates import (
    days_between,
    month_label,
    month_start,
    as_of_date,
)
from funnelbook.functions.logic import classify
from funnelbook.functions.money import total, weight_by_probability, weighted_total
from funnelbook.operators.joins import join_dimensions, broadcast_if_small
from funnelbook.operators.quantiles import (
    FREQUENCY,
    exact_quantile,
    histogram,
    histogram_mean,
)
from funnelbook.operators.ranking import top_per_group
from funnelbook.plans.matrix.details import read_reportable_deals
from funnelbook.plans.matrix.stages import get_division_stages, stage_map
from funnelbook.rules import DEFAULT_RULES, REPORTING_DATE, Rules
from funnelbook.sources.inputs import Source, open_inputs

_IS_OPEN = "is_closed = 'false'"


def weighted_forecast(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forecast probability-weighted value and fees by funnel and expected closing month, with subtotals."""
    inputs = open_inputs(spark, source)
    open_stages = (
        get_division_stages(inputs)
        .filter(_IS_OPEN)
        .selectExpr("stage_id", "funnel_name AS pipeline_label")
        .distinct()
    )
    monthly_totals = (
        read_reportable_deals(
            inputs,
            rules,
            "stage_id",
            "expected_close_date",
            "estimated_value",
            "success_fee",
            "deal_probability",
        )
        .join(broadcast_if_small(open_stages), "stage_id")
        .groupBy("pipeline_label", month_start("expected_close_date").alias("month"))
        .agg(
            F.count("*").alias("deals"),
            F.sum("estimated_value").alias("value"),
            F.sum(weight_by_probability("estimated_value")).alias("expected_value"),
            F.sum(weight_by_probability("success_fee")).alias("expected_fee"),
        )
    )
    total_level = classify(
        {
            "all": F.grouping("pipeline_label") == 1,
            "funnel": F.grouping("close_month") == 1,
        },
        "month",
    )
    measures = {
        "deal_count": F.sum("deals"),
        "estimated_value": total("value"),
        "weighted_value": weighted_total("expected_value"),
        "weighted_fee": weighted_total("expected_fee"),
    }
    return (
        monthly_totals.withColumn("close_month", month_label("month"))
        .rollup("pipeline_label", "close_month")
        .agg(
            total_level.alias("total_level"),
            *(measure.alias(name) for name, measure in measures.items())
        )
        .select("total_level", "pipeline_label", "close_month", *measures)
    )


def stage_aging(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = REPORTING_DATE,
) -> DataFrame:
    """Summarize open deals' days in stage by funnel and stage group, with exact quantiles."""
    inputs = open_inputs(spark, source)
    group_keys = ["pipeline_label", "stage_group"]
    open_stages = (
        stage_map(spark, inputs, rules)
        .filter(_IS_OPEN)
        .select("stage_id", *group_keys)
        .distinct()
    )
    deal_ages = (
        read_reportable_deals(inputs, rules, "stage_id", "stage_entered_at")
        .join(broadcast_if_small(open_stages), "stage_id")
        .withColumn("days", days_between("stage_entered_at", as_of_date(as_of)))
    )
    return (
        histogram(deal_ages, group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            F.sum(FREQUENCY).alias("deal_count"),
            F.sum(F.when(F.col("days") > 90, F.col(FREQUENCY)).otherwise(0)).alias(
                "over_90_days"
            ),
            histogram_mean("days").alias("mean_days"),
            exact_quantile("days", Fraction(1, 2)).alias("median_days"),
            exact_quantile("days", Fraction(9, 10)).alias("p90_days"),
        )
    )


def stalest_deals(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = REPORTING_DATE,
    n: int = 10,
) -> DataFrame:
    """Return each owner's top ``n`` open deals by days in the current stage."""
    inputs = open_inputs(spark, source)
    columns = (
        "deal_id",
        "owner_id",
        "company_id",
        "stage_entered_at",
        "estimated_value",
        "deal_probability",
    )
    open_deals = (
        read_reportable_deals(inputs, rules, "stage_id", *columns)
        .filter("stage_entered_at IS NOT NULL")
        .join(
            broadcast_if_small(get_division_stages(inputs).filter(_IS_OPEN)),
            "stage_id",
            "left_semi",
        )
        .withColumn(
            "days_in_current_stage", days_between("stage_entered_at", as_of_date(as_of))
        )
    )
    top_deals = top_per_group(
        open_deals,
        ["owner_id"],
        [F.desc("days_in_current_stage"), "deal_id"],
        n,
        "list_position",
    )
    return join_dimensions(
        top_deals,
        {"company_id": inputs.read("companies")},
        spread_by=["deal_id"],
        costly=True,
    ).select(
        "owner_id",
        "list_position",
        "deal_id",
        "deal_name",
        "company_name",
        "days_in_current_stage",
        weight_by_probability("estimated_value").alias("expected_weighted_value"),
    )
