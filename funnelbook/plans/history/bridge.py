"""Month-over-month bridge of each funnel's open value.

Each deal is processed only for the months in which it has a version. Unchanged deals are never expanded into rows:
they are derived as the remainder of the opening balance, which is the running total of all earlier movements.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelbook.functions.dates import (
    month_label,
    month_number,
    month_number_of,
    month_start_from_number,
)
from funnelbook.functions.logic import classify, is_true
from funnelbook.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, total_or_zero
from funnelbook.functions.text import parse_amount
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.periods import fill_missing_periods
from funnelbook.operators.versions import latest_per_key
from funnelbook.plans.history.versions import VERSION_ORDER, is_archived
from funnelbook.plans.matrix.details import is_reportable
from funnelbook.plans.matrix.stages import stage_map, get_stage_outcomes
from funnelbook.rules import DEFAULT_RULES, REPORTING_DATE, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.workspace import materialize

_MEASURES = ("deal_count", "opening_amount", "closing_amount")


def _classify_stages(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return each stage id with the funnels where it is open (``open_in``) and its won/lost outcome (``ending``)."""
    open_stages = stage_map(inputs.spark, inputs, rules).filter("is_closed = 'false'")
    funnels = open_stages.groupBy("stage_id").agg(
        F.collect_set("pipeline_label").alias("open_in")
    )
    outcome = classify({"lost": F.col("loses"), "won": F.col("wins")})
    return (
        get_stage_outcomes(inputs)
        .select("stage_id", outcome.alias("ending"))
        .join(broadcast_if_small(funnels), "stage_id", "left")
    )


def get_monthly_changes(
    inputs: Inputs, rules: Rules, opening_month: int, last_month: int
) -> DataFrame:
    """Return each deal's month-end state and previous state for every ``month`` in which it has a version.

    Versions up to ``opening_month`` are collapsed into that month, so the bridge's months bound the rows per deal.
    ``standing`` is 'open' if the deal is in a funnel, and otherwise gives the reason it is not.
    """
    versions = inputs.read("raw_deals", "deal_id", *VERSION_ORDER).filter(
        month_number("modified_at") <= last_month
    )
    versions = versions.withColumn(
        "month", F.greatest(month_number("modified_at"), F.lit(opening_month))
    )
    empty_array = F.array().cast("array<string>")
    deal_window = Window.partitionBy("deal_id").orderBy("month")
    status_conditions = {
        "archived": is_archived(),
        "not_real": ~is_true(is_reportable(rules)),
        "open": F.size("open_in") > 0,
    }
    return (
        latest_per_key(versions, ["deal_id", "month"], VERSION_ORDER)
        .join(broadcast_if_small(_classify_stages(inputs, rules)), "stage_id", "left")
        .select(
            "deal_id",
            "month",
            "stage_id",
            "ending",
            classify(
                status_conditions, F.coalesce("ending", F.lit("unreported"))
            ).alias("standing"),
            F.coalesce(
                F.when(is_reportable(rules) & ~is_archived(), F.col("open_in")),
                empty_array,
            ).alias("open_in"),
            F.coalesce(parse_amount(F.col("amount")), F.lit(0)).alias("value"),
        )
        .withColumn(
            "was_open_in", F.coalesce(F.lag("open_in").over(deal_window), empty_array)
        )
        .withColumns(
            {
                f"old_{name}": F.lag(name).over(deal_window)
                for name in ("value", "stage_id", "standing")
            }
        )
    )


def _get_funnel_movements(changes: DataFrame) -> DataFrame:
    """Return one row per funnel entry, repricing or exit. Each amount is null if the deal is not open at that point."""
    was_open, is_open = (
        F.array_contains(name, F.col("pipeline_label"))
        for name in ("was_open_in", "open_in")
    )
    movement = classify(
        {"entered": ~was_open, "repriced": is_open},
        F.coalesce("ending", F.lit("removed")),
    )
    return (
        changes.withColumn(
            "pipeline_label", F.explode(F.array_union("was_open_in", "open_in"))
        )
        .filter(~was_open | ~is_open | (F.col("value") != F.col("old_value")))
        .withColumn("movement", movement)
        .withColumn("opening_amount", F.when(was_open, F.col("old_value")))
        .withColumn("closing_amount", F.when(is_open, F.col("value")))
    )


def _aggregate_movements(movements: DataFrame) -> DataFrame:
    """Aggregate deal counts and amounts by funnel, month and movement type."""
    return movements.groupBy("pipeline_label", "month", "movement").agg(
        F.count("*").alias("deal_count"),
        total_or_zero("opening_amount").alias("opening_amount"),
        total_or_zero("closing_amount").alias("closing_amount"),
        F.count("opening_amount").alias("opening_count"),
        F.count("closing_amount").alias("closing_count"),
    )


def _compute_carryover(movements: DataFrame, last_month: int) -> DataFrame:
    """Return each month's unchanged carryover: its opening balance minus the deals that exited or were repriced."""
    flow_columns = [
        f"{side}_{measure}"
        for side in ("opening", "closing")
        for measure in ("count", "amount")
    ]
    cumulative_window = Window.partitionBy("pipeline_label").orderBy("month")

    def carryover(measure: str) -> Column:
        opening = F.col(f"opening_{measure}")
        closing = F.col(f"closing_{measure}")
        return F.sum(closing - opening).over(cumulative_window) - closing

    amount = carryover("amount").cast(MONEY_TOTAL_TYPE)
    carryover_columns = {
        "movement": F.lit("carried"),
        **dict(zip(_MEASURES, (carryover("count"), amount, amount))),
    }
    monthly = fill_missing_periods(
        movements, "pipeline_label", "month", last_month, flow_columns
    )
    return monthly.withColumns(carryover_columns).filter("deal_count > 0")


def funnel_value_bridge(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date = REPORTING_DATE,
    months: int = 24,
) -> DataFrame:
    """Break down the change in each funnel's open value for each of the ``months`` months before ``as_of``.

    A deal's month-end state comes from its latest raw version. It is open in its stage's funnels unless the stage is
    closed or the deal is archived or a test; invalid amounts count as 0. Relative to the previous month, a deal is
    'entered', 'repriced' or 'carried', or exits as 'won', 'lost' or 'removed' (any other reason). Each month's opening
    amounts sum to the previous month's closing amounts.
    """
    last_month = month_number_of(as_of) - 1
    opening_month = last_month - months
    movements = materialize(
        _aggregate_movements(
            _get_funnel_movements(
                get_monthly_changes(
                    open_inputs(spark, source), rules, opening_month, last_month
                )
            )
        )
    )
    report_month = month_label(month_start_from_number(F.col("month"))).alias(
        "report_month"
    )
    return (
        movements.unionByName(_compute_carryover(movements, last_month))
        .filter(F.col("month") > opening_month)
        .select(report_month, "pipeline_label", "movement", *_MEASURES)
    )


def funnel_value_movements(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date = REPORTING_DATE,
    months: int = 24,
) -> DataFrame:
    """Return deal-level detail for all bridge movements except 'carried', with the status and stage before and after.

    Each status is the first that matches: 'new' (no version yet), 'archived', 'not_real' (unnamed or a test), 'open'
    (in any funnel), 'lost', 'won', or 'unreported' (any other stage). This distinguishes new business from reopened
    deals and from deals that only changed funnels, which are open both before and after.
    """
    last_month = month_number_of(as_of) - 1
    opening_month = last_month - months
    movements = _get_funnel_movements(
        get_monthly_changes(
            open_inputs(spark, source), rules, opening_month, last_month
        )
    )
    return movements.filter(F.col("month") > opening_month).select(
        month_label(month_start_from_number(F.col("month"))).alias("report_month"),
        "pipeline_label",
        "movement",
        "deal_id",
        *(
            F.coalesce(name, F.lit(0)).cast(MONEY_TYPE).alias(name)
            for name in ("opening_amount", "closing_amount")
        ),
        F.coalesce("old_standing", F.lit("new")).alias("standing_before"),
        F.col("standing").alias("standing_after"),
        F.col("old_stage_id").alias("stage_id_before"),
        F.col("stage_id").alias("stage_id_after"),
    )
