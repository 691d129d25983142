"""Deal stage intervals and transitions, including test deals, archived deals and unknown stages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelbook.functions.dates import days_between, as_of_date
from funnelbook.operators.absorption import compute_absorption_probabilities
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.runs import value_runs
from funnelbook.plans.matrix.stages import get_stage_outcomes
from funnelbook.rules import REPORTING_DATE
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.tables import overwrite_table
from funnelbook.sources.workspace import materialize, output_folder


def get_stage_intervals(inputs: Inputs) -> DataFrame:
    """Return one row per contiguous interval a deal spent in a stage. Re-entering a stage starts a new interval."""
    columns = ("deal_id", "modified_at", "stage_id")
    return value_runs(inputs.read("raw_deals", *columns), *columns).selectExpr(
        "deal_id",
        "int(run_number) AS stay_number",
        "value AS stage_id",
        "started_at AS entered_at",
        "next_started_at AS left_at",
        "next_value AS next_stage_id",
    )


def _get_stage_transitions(inputs: Inputs) -> DataFrame:
    completed_intervals = get_stage_intervals(inputs).filter(
        "next_stage_id IS NOT NULL"
    )
    return completed_intervals.withColumnsRenamed(
        {"stage_id": "from_stage_id", "next_stage_id": "to_stage_id"}
    )


def deal_stage_history(
    spark: SparkSession,
    source: Source,
    as_of: date | None = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Overwrite and return the ``stage_history`` table, which records when each deal entered and left each stage.

    A deal's last interval is open-ended, so its duration is measured up to ``as_of``.
    """
    days_in_stage = days_between(
        "entered_at", F.coalesce(F.to_date("left_at"), as_of_date(as_of))
    )
    history = (
        get_stage_intervals(open_inputs(spark, source))
        .drop("next_stage_id")
        .withColumn("days_in_stage", days_in_stage)
    )
    return overwrite_table(
        history, output_folder(spark, output, "history"), "stage_history"
    )


def stage_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency of each stage transition and the mean days spent in the source stage before it."""
    transition_keys = ("from_stage_id", "to_stage_id")
    # Transitions are already partitioned by deal, so aggregating per deal first avoids shuffling deal ids.
    per_deal = (
        _get_stage_transitions(open_inputs(spark, source))
        .groupBy("deal_id", *transition_keys)
        .agg(
            F.count("*").alias("moves"),
            F.sum(days_between("entered_at", "left_at")).alias("days"),
        )
    )
    transition_totals = per_deal.groupBy(*transition_keys).agg(
        F.sum("moves").alias("move_count"),
        F.count("*").alias("deal_count"),
        F.sum("days").alias("days"),
    )
    outgoing_count = F.sum("move_count").over(Window.partitionBy("from_stage_id"))
    return transition_totals.select(
        *transition_keys,
        "move_count",
        "deal_count",
        (F.col("move_count") / outgoing_count).alias("move_share"),
        (F.col("days") / F.col("move_count")).alias("mean_days"),
    )


def stage_win_chances(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each stage's win probability from observed transitions, alongside its manually set probability.

    Deals are modeled as a Markov chain with historical transition rates, where won and lost stages are absorbing.
    """
    inputs = open_inputs(spark, source)
    transition_counts = materialize(
        _get_stage_transitions(inputs).groupBy("from_stage_id", "to_stage_id").count()
    )
    outcomes = get_stage_outcomes(inputs).select(
        "stage_id",
        "stated_probability",
        F.when(F.col("wins"), 1.0).when(F.col("loses"), 0.0).alias("result"),
    )
    terminal_stages = broadcast_if_small(
        outcomes.filter("result IS NOT NULL").select("stage_id", "result")
    )
    edges = (
        transition_counts.join(
            terminal_stages, F.col("from_stage_id") == F.col("stage_id"), "left_anti"
        )
        .join(terminal_stages, F.col("to_stage_id") == F.col("stage_id"), "left")
        .selectExpr(
            "from_stage_id AS source",
            "if(result IS NULL, to_stage_id, NULL) AS target",
            "double(count) AS weight",
            "count * coalesce(result, 0) AS gain",
        )
    )
    return (
        transition_counts.selectExpr(
            "stack(2, from_stage_id, count, to_stage_id, 0L) AS (stage_id, moves)"
        )
        .groupBy("stage_id")
        .agg(F.sum("moves").alias("moves_out"))
        .join(
            compute_absorption_probabilities(edges).toDF("stage_id", "chance"),
            "stage_id",
            "left",
        )
        .join(broadcast_if_small(outcomes), "stage_id", "left")
        .selectExpr(
            "stage_id",
            "moves_out",
            "coalesce(result, chance, 0) AS win_chance",
            "stated_probability",
        )
    )
