"""Deal win metrics by owner, sales route, cohort and segment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.dates import days_between, month_label, month_start
from funnelbook.functions.money import (
    total,
    total_or_zero,
    weight_by_probability,
    weighted_total,
)
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.ranking import rank_rows
from funnelbook.plans.matrix.details import (
    CROSS_SOLD_INPUT_COLUMNS,
    is_cross_sold,
    is_won,
    outcome,
    read_reportable_deals,
)
from funnelbook.plans.matrix.stages import get_division_stages
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Source, open_inputs

OWNER_ROLES = ("owner_name", "secondary_owner_name", "tertiary_owner_name")
COHORT_HORIZON_DAYS = (30, 90, 180)
SEGMENTS = ("create_year", "vertical", "deal_source", "deal_size")


def _won_amount() -> Column:
    return F.when(is_won(), F.col("amount"))


def owner_scorecard(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute deal count, wins, win rate and won amount per owner across all three owner roles.

    Names are trimmed and lowercased before comparison. A deal counts once per distinct owner, at its full amount.
    """
    primary_owner, *other_owners = (F.lower(F.trim(role)) for role in OWNER_ROLES)
    owner_deals = (
        read_reportable_deals(
            open_inputs(spark, source),
            rules,
            *OWNER_ROLES,
            "is_closed_won",
            "is_closed_lost",
            "amount",
        )
        .withColumns({"lead": primary_owner, "outcome": outcome()})
        .withColumn(
            "owner_name", F.explode(F.array_distinct(F.array("lead", *other_owners)))
        )
        .filter("owner_name != ''")
    )
    owner_metrics = owner_deals.groupBy("owner_name").agg(
        F.count("*").alias("deal_count"),
        F.count_if(F.col("owner_name") == F.col("lead")).alias("lead_count"),
        F.count_if(F.col("outcome") == 1).alias("won_count"),
        F.count_if(F.col("outcome") == 0).alias("lost_count"),
        F.avg("outcome").alias("win_rate"),
        total_or_zero(_won_amount()).alias("won_amount"),
    )
    ranked_owners = rank_rows(owner_metrics, [F.desc("won_amount")], "amount_rank")
    return ranked_owners.withColumn("amount_rank", F.col("amount_rank").cast("int"))


def deal_cohorts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate deals by creation month and source, counting total wins and wins within 30, 90 and 180 days."""
    columns = ("created_at_utc", "close_date", "deal_source", "is_closed_won", "amount")
    days_to_win = F.when(is_won(), days_between("created_at_utc", "close_date"))
    return (
        read_reportable_deals(open_inputs(spark, source), rules, *columns)
        .groupBy(month_start("created_at_utc").alias("create_month"), "deal_source")
        .agg(
            F.count("*").alias("deal_count"),
            F.count_if(is_won()).alias("won_count"),
            *(
                F.count_if(days_to_win.between(0, days)).alias(f"won_in_{days}_days")
                for days in COHORT_HORIZON_DAYS
            ),
            total(_won_amount()).alias("won_amount"),
        )
        .withColumn("create_month", month_label("create_month"))
    )


def won_deals_by_route(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count own-funnel, cross-sold and distinct wins per offer and close year."""
    inputs = open_inputs(spark, source)
    offers_by_stage = (
        get_division_stages(inputs)
        .groupBy("stage_id")
        .agg(F.collect_set("funnel_name").alias("own_offers"))
    )
    offers = F.array_union(
        F.coalesce("own_offers", F.array()), F.array("cross_sold_offer")
    )
    return (
        read_reportable_deals(
            inputs, rules, "stage_id", "close_date", "amount", *CROSS_SOLD_INPUT_COLUMNS
        )
        .filter(is_won())
        .join(broadcast_if_small(offers_by_stage), "stage_id", "left")
        .withColumn(
            "cross_sold_offer", F.when(is_cross_sold(rules), F.col("product_type"))
        )
        .withColumn("offer", F.explode(offers))
        .filter("offer IS NOT NULL")
        .groupBy("offer", F.year("close_date").alias("close_year"))
        .agg(
            F.count_if(F.array_contains("own_offers", F.col("offer"))).alias(
                "own_wins"
            ),
            F.count_if(F.col("cross_sold_offer") == F.col("offer")).alias(
                "cross_sold_wins"
            ),
            F.count("*").alias("distinct_wins"),
            total("amount").alias("won_amount"),
        )
    )


def deal_segment_totals(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Precompute deal totals for every combination of the report's filters.

    Deals are pre-aggregated at the finest grain because the cube expands each input row into 16 grouping sets.
    """
    columns = (
        "created_at_utc",
        *SEGMENTS[1:],
        "is_closed_won",
        "amount",
        "estimated_value",
        "deal_probability",
    )
    base_totals = (
        read_reportable_deals(open_inputs(spark, source), rules, *columns)
        .withColumn("create_year", F.year("created_at_utc"))
        .groupBy(*SEGMENTS)
        .agg(
            F.count("*").alias("deals"),
            F.count_if(is_won()).alias("wins"),
            F.sum("amount").alias("amount"),
            F.sum(weight_by_probability("estimated_value")).alias("expected_value"),
        )
    )
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(segment) == 0, segment) for segment in SEGMENTS)
    )
    measures = {
        "deal_count": F.sum("deals"),
        "won_count": F.sum("wins"),
        "total_amount": total("amount"),
        "weighted_value": weighted_total("expected_value"),
    }
    return (
        base_totals.cube(*SEGMENTS)
        .agg(
            grouped_by.alias("grouped_by"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grouped_by", *SEGMENTS, *measures)
    )
