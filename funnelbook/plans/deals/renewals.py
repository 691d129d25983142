"""Membership renewal reporting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.dates import days_between, as_of_date
from funnelbook.functions.logic import recode
from funnelbook.functions.money import total
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.plans.matrix.details import read_reportable_deals, renewal_status
from funnelbook.rules import DEFAULT_RULES, REPORTING_DATE, Rules
from funnelbook.sources.inputs import Source, open_inputs


def renewal_outlook(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = REPORTING_DATE,
) -> DataFrame:
    """Aggregate membership counts and contract value by tier and renewal status to show overdue and upcoming renewals."""
    inputs = open_inputs(spark, source)
    reporting_date = as_of_date(as_of)
    delivered_stages = (
        inputs.read("stages", "stage_id", "stage_label")
        .filter(F.trim("stage_label") == rules.delivered_stage)
        .selectExpr("stage_id", "true AS is_delivered")
        .distinct()
    )
    membership_cols = (
        "member_status",
        "membership_tier",
        "membership_start_date",
        "renewal_date",
    )
    tier = recode(F.col("membership_tier"), rules.tier_names)
    status = renewal_status(
        days_between(reporting_date, "renewal_date"), F.col("is_delivered"), rules
    )
    return (
        read_reportable_deals(
            inputs, rules, "stage_id", "contract_value", *membership_cols
        )
        .filter("member_status IS NOT NULL")
        .join(broadcast_if_small(delivered_stages), "stage_id", "left")
        .groupBy(tier.alias("membership_tier"), status.alias("renewal_status"))
        .agg(
            F.count("*").alias("deal_count"),
            total("contract_value").alias("contract_value"),
            F.avg(days_between("membership_start_date", reporting_date)).alias(
                "mean_days_as_member"
            ),
        )
    )
