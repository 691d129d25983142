"""Applies ``label_rules`` to the raw stage lookup. Shared by all reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.logic import is_true
from funnelbook.operators.joins import broadcast_if_small
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs

STAGE_MAP_COLUMNS = (
    "pipeline_label",
    "pipeline_id",
    "stage_id",
    "is_closed",
    "probability",
    "stage_order",
    "stage_name",
    "stage_group",
    "stage_group_order",
)


def apply_stage_rules(inputs: Inputs) -> DataFrame:
    """Trim the stage labels and left join every stage row to its funnel and stage rules.

    ``funnel_name`` is the funnel's display name, null outside the division. ``rule_kind`` and the other ``rule_``
    columns come from the rule matching the stage label, if any. ``is_reported`` flags stages included in the matrix.
    """
    label_rules = inputs.read("label_rules")
    funnel_rules = label_rules.filter("kind = 'pipeline'").selectExpr(
        "label AS pipeline_label", "display_name AS funnel_name"
    )
    stage_rules = label_rules.filter("kind IN ('stage', 'excluded')").selectExpr(
        "label AS stage_label",
        "kind AS rule_kind",
        "display_name AS rule_name",
        "stage_group AS rule_group",
        "stage_group_order AS rule_order",
    )
    is_reported = "funnel_name IS NOT NULL AND stage_label IS NOT NULL AND rule_kind IS DISTINCT FROM 'excluded'"
    return (
        inputs.read("stages")
        .withColumn("stage_label", F.trim("stage_label"))
        .join(broadcast_if_small(funnel_rules), "pipeline_label", "left")
        .join(broadcast_if_small(stage_rules), "stage_label", "left")
        .withColumn("is_reported", F.expr(is_reported))
    )


def get_division_stages(inputs: Inputs) -> DataFrame:
    """Return the rows of :func:`apply_stage_rules` in the division's funnels, including lost and exit stages."""
    return apply_stage_rules(inputs).filter("funnel_name IS NOT NULL")


def stage_map(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter, clean, rename and group the raw stages.

    An unmapped label becomes its own group with the fallback sort order, so new CRM stages appear in the reports
    immediately. Duplicate lookup rows are preserved.
    """
    mapped_columns = {
        "pipeline_label": F.col("funnel_name"),
        "stage_order": F.col("display_order"),
        "stage_name": F.coalesce("rule_name", "stage_label"),
        "stage_group": F.coalesce("rule_group", "stage_label"),
        "stage_group_order": F.coalesce("rule_order", F.lit(rules.fallback_order)),
    }
    return (
        apply_stage_rules(open_inputs(spark, source))
        .filter("is_reported")
        .withColumns(mapped_columns)
        .select(*STAGE_MAP_COLUMNS)
    )


def get_stage_positions(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the stage map with ``pipeline_order``: one row per matching funnel row, or a null order if unmatched."""
    funnels = inputs.read("funnels").withColumnRenamed(
        "display_order", "pipeline_order"
    )
    return (
        stage_map(inputs.spark, inputs, rules)
        .join(broadcast_if_small(funnels), "pipeline_id", "left")
        .withColumnRenamed("probability", "stage_probability")
        .withColumn("source_pipeline", F.lit(rules.primary_source))
    )


def get_stage_outcomes(inputs: Inputs) -> DataFrame:
    """Return one row per stage id, flagging whether any of its lookup rows ``closes``, ``wins`` or ``loses`` a deal.

    A closed stage is won at probability 1 and lost at 0. ``stated_probability`` is the maximum for the stage id.
    """
    is_closed = F.col("is_closed") == "true"
    return (
        inputs.read("stages", "stage_id", "is_closed", "probability")
        .groupBy("stage_id")
        .agg(
            is_true(F.bool_or(is_closed)).alias("closes"),
            is_true(F.bool_or(is_closed & (F.col("probability") == 1))).alias("wins"),
            is_true(F.bool_or(is_closed & (F.col("probability") == 0))).alias("loses"),
            F.max("probability").alias("stated_probability"),
        )
    )
