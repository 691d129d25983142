"""Membership periods and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelbook.functions.dates import (
    month_label,
    month_number,
    month_number_of,
    month_start_from_number,
)
from funnelbook.operators.periods import merge_intervals, fill_missing_periods
from funnelbook.plans.matrix.details import read_reportable_deals
from funnelbook.rules import DEFAULT_RULES, REPORTING_DATE, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.views import publish_table

_EVENTS = ("join_count", "lapse_count", "return_count")


def membership_spells(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return each company's continuous membership periods (spells), with its earliest start date as ``member_since``."""
    interval_cols = ("company_id", "membership_start_date", "renewal_date")
    spells = merge_intervals(
        read_reportable_deals(inputs, rules, *interval_cols), *interval_cols
    ).withColumnRenamed("span_count", "deal_count")
    return spells.withColumn(
        "member_since", F.min("first_day").over(Window.partitionBy("company_id"))
    )


def _count_monthly_events(spells: DataFrame) -> DataFrame:
    """Count joins, lapses and returns by cohort and month. A lapse is dated the day after a spell ends."""
    start_event = F.when(F.col("spell_number") == 1, "join_count").otherwise(
        "return_count"
    )
    events = F.stack(
        F.lit(2),
        start_event,
        F.col("first_day"),
        F.lit("lapse_count"),
        F.date_add("last_day", 1),
    )
    return (
        spells.select("member_since", events.alias("event", "day"))
        .groupBy(
            month_number("member_since").alias("cohort"),
            month_number("day").alias("month"),
        )
        .agg(*(F.count_if(F.col("event") == name).alias(name) for name in _EVENTS))
    )


def membership_retention(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date = REPORTING_DATE,
    last_month: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute monthly retention, lapses and returns for company cohorts, defined by first membership month.

    A reportable deal makes its company a member from its membership start through its renewal date (open-ended if
    null), regardless of status and stage. Overlapping or adjacent memberships are merged into spells, which overwrite
    the ``membership_spells`` table. ``member_count`` is the month-end count, computed as a running total of spell
    starts and ends to avoid generating one row per company and month.

    Args:
        last_month: The last month to report, as 'yyyy-MM'. Defaults to the month before ``as_of``.
    """
    last_month_number = (
        month_number_of(date.fromisoformat(f"{last_month}-01"))
        if last_month
        else month_number_of(as_of) - 1
    )
    spells = publish_table(
        membership_spells(open_inputs(spark, source), rules),
        "membership_spells",
        output,
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    joins, lapses, returns = (F.sum(name).over(cumulative_window) for name in _EVENTS)
    return (
        fill_missing_periods(
            _count_monthly_events(spells), "cohort", "month", last_month_number, _EVENTS
        )
        .select(
            month_label(month_start_from_number(F.col("cohort"))).alias("cohort_month"),
            month_label(month_start_from_number(F.col("month"))).alias("report_month"),
            joins.alias("cohort_size"),
            (joins - lapses + returns).alias("member_count"),
            "lapse_count",
            "return_count",
        )
        .withColumn("retention", F.col("member_count") / F.col("cohort_size"))
    )
