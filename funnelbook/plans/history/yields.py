"""Each funnel's month-end open value, broken down by eventual outcome.

A deal's outcome is backfilled from the month it exited a funnel to its earlier changes in that funnel. The balance per
outcome is then a running total of those changes, which avoids exploding deals by month and avoids a self-join.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelbook.functions.dates import (
    month_label,
    month_number_of,
    month_start_from_number,
)
from funnelbook.functions.money import MONEY_TOTAL_TYPE, total
from funnelbook.operators.periods import fill_missing_periods
from funnelbook.operators.stacking import union_by_name
from funnelbook.plans.history.bridge import get_monthly_changes
from funnelbook.rules import DEFAULT_RULES, REPORTING_DATE, Rules
from funnelbook.sources.inputs import Source, open_inputs
from funnelbook.sources.workspace import materialize

_OUTCOMES = ("won", "lost", "removed", "undecided")
_AMOUNT_COLUMNS = (
    "open_amount",
    *(f"{outcome}_amount" for outcome in _OUTCOMES),
    "won_soon_amount",
)


def _aggregate_monthly_flows(changes: DataFrame) -> DataFrame:
    """Aggregate each funnel's balance changes by ``month``, deal outcome (``fate``) and ``exit_month``."""
    was_open, is_open = (
        F.array_contains(name, F.col("pipeline_label"))
        for name in ("was_open_in", "open_in")
    )
    exit_event = F.when(
        ~is_open,
        F.struct(F.coalesce("ending", F.lit("removed")).alias("fate"), "month"),
    )
    backfill_window = Window.partitionBy("deal_id", "pipeline_label").orderBy(
        F.desc("month")
    )
    value_delta = F.when(is_open, F.col("value")).otherwise(0) - F.when(
        was_open, F.col("old_value")
    ).otherwise(0)
    outcome = F.coalesce("exit.fate", F.lit("undecided"))
    return (
        changes.withColumn(
            "pipeline_label", F.explode(F.array_union("was_open_in", "open_in"))
        )
        .withColumn("exit", F.last(exit_event, ignorenulls=True).over(backfill_window))
        .groupBy(
            "pipeline_label",
            "month",
            outcome.alias("fate"),
            F.col("exit.month").alias("exit_month"),
        )
        .agg(
            (F.count_if(is_open) - F.count_if(was_open)).alias("deal_count"),
            total(value_delta).alias("open_amount"),
        )
    )


def _compute_month_end_balances(
    flows: DataFrame, last_month: int, horizon: int
) -> DataFrame:
    """Compute month-end running totals. Won value enters ``won_soon_amount`` up to ``horizon`` months before the win."""
    outcome_amounts = {
        f"{outcome}_amount": F.when(F.col("fate") == outcome, F.col("open_amount"))
        for outcome in _OUTCOMES
    }
    won_soon_flows = flows.filter("fate = 'won'").select(
        "pipeline_label",
        F.greatest("month", F.col("exit_month") - horizon).alias("month"),
        F.col("open_amount").alias("won_soon_amount"),
    )
    entries = union_by_name(flows.withColumns(outcome_amounts), won_soon_flows)
    cumulative_window = Window.partitionBy("pipeline_label").orderBy("month")
    return fill_missing_periods(
        entries, "pipeline_label", "month", last_month, ["deal_count", *_AMOUNT_COLUMNS]
    ).select(
        "pipeline_label",
        "month",
        F.sum("deal_count").over(cumulative_window).alias("deal_count"),
        *(
            F.sum(name).over(cumulative_window).cast(MONEY_TOTAL_TYPE).alias(name)
            for name in _AMOUNT_COLUMNS
        ),
    )


def funnel_value_yield(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date = REPORTING_DATE,
    months: int = 24,
    horizon: int = 3,
) -> DataFrame:
    """Break down each funnel's month-end open value by eventual outcome, to backtest weighted forecasts.

    Open status and valuation follow the value bridge, whose closing amounts equal ``open_amount`` here. Each deal uses
    its point-in-time value, and its outcome is its next exit from the funnel before the month of ``as_of``; a later
    re-entry is tracked separately. Months in which a funnel has no open deals are omitted.

    Args:
        horizon: ``won_soon_amount`` is the value won within this many months, and ``won_soon_share`` is its share of
            the open value. Both are null for recent months whose horizon has not yet elapsed.
    """
    last_month = month_number_of(as_of) - 1
    opening_month = last_month - months
    flows = materialize(
        _aggregate_monthly_flows(
            get_monthly_changes(
                open_inputs(spark, source), rules, opening_month, last_month
            )
        )
    )
    report_month = month_label(month_start_from_number(F.col("month"))).alias(
        "report_month"
    )
    return (
        _compute_month_end_balances(flows, last_month, horizon)
        .filter((F.col("month") > opening_month) & (F.col("deal_count") > 0))
        .withColumn(
            "won_soon_amount",
            F.when(F.col("month") + horizon <= last_month, F.col("won_soon_amount")),
        )
        .select(report_month, "pipeline_label", "deal_count", *_AMOUNT_COLUMNS)
        .withColumn(
            "won_soon_share",
            F.expr("try_divide(double(won_soon_amount), double(open_amount))"),
        )
    )
