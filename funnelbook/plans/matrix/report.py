"""The main matrix report: deal counts by funnel and stage group, including empty cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.ranking import rank_rows
from funnelbook.operators.stacking import union_by_name
from funnelbook.plans.matrix.details import (
    CROSS_SOLD_INPUT_COLUMNS,
    is_cross_sold,
    read_reportable_deals,
)
from funnelbook.plans.matrix.stages import get_stage_positions
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.views import publish_view

_CELL_KEYS = ("pipeline_label", "stage_group")


def _count_deals_by_cell(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return the deal count and minimum sort orders for each cell that has a stage or a deal.

    A deal's stage and cross-sold product determine its cells, so deals are pre-aggregated on those two keys. Deal ids
    are unique, so summing the partial counts gives distinct counts without shuffling the ids.
    """
    positions = get_stage_positions(inputs, rules).select(
        "stage_id", *_CELL_KEYS, "pipeline_order", "stage_group_order"
    )
    partial_counts = (
        read_reportable_deals(inputs, rules, "stage_id", *CROSS_SOLD_INPUT_COLUMNS)
        .groupBy(
            "stage_id",
            F.when(is_cross_sold(rules), F.col("product_type")).alias("offer"),
        )
        .agg(F.count("*").alias("deal_count"))
    )
    stage_cells = positions.groupBy("stage_id").agg(
        F.collect_set(F.struct(*_CELL_KEYS)).alias("cells")
    )
    cross_sold_cell = F.struct(
        F.col("offer").alias("pipeline_label"),
        F.lit(rules.won_group).alias("stage_group"),
    )
    cells = F.array_union(F.coalesce("cells", F.array()), F.array(cross_sold_cell))
    is_cross_sold_cell = F.struct(*_CELL_KEYS) == cross_sold_cell
    cell_counts = (
        partial_counts.join(broadcast_if_small(stage_cells), "stage_id", "left")
        .select("offer", "deal_count", F.inline(cells))
        .filter("pipeline_label IS NOT NULL")
        .withColumn("pipeline_order", F.when(is_cross_sold_cell, rules.fallback_order))
        .withColumn(
            "stage_group_order", F.when(is_cross_sold_cell, rules.won_group_order)
        )
    )
    return (
        union_by_name(cell_counts, positions.withColumn("deal_count", F.lit(0)))
        .groupBy(*_CELL_KEYS)
        .agg(
            F.sum("deal_count").alias("deal_count"),
            F.min("pipeline_order").alias("pipeline_order"),
            F.min("stage_group_order").alias("stage_group_order"),
        )
    )


def _build_report_rows(inputs: Inputs, rules: Rules) -> tuple[DataFrame, list[str]]:
    """Return one row per pipeline label, with its position and a map of counts by group, plus the sorted groups."""
    by_label = _count_deals_by_cell(inputs, rules).groupBy("pipeline_label")
    by_label = by_label.agg(
        F.min("pipeline_order").alias("pipeline_order"),
        F.map_from_entries(F.collect_list(F.struct("stage_group", "deal_count"))).alias(
            "counts"
        ),
        F.collect_list(F.struct("stage_group", "stage_group_order")).alias("orders"),
    )
    ranked = rank_rows(by_label, ["pipeline_order", "pipeline_label"], "row_position")
    # The pivot columns are safe to collect: at most one group per stage lookup row, plus the won group.
    group_orders = (
        ranked.select(F.inline("orders"))
        .groupBy("stage_group")
        .agg(F.min("stage_group_order"))
        .collect()
    )
    groups = [
        group for _, group in sorted((order, group) for group, order in group_orders)
    ]
    return ranked.withColumn("row_position", F.col("row_position").cast("int")), groups


def _column_names(groups: list[str]) -> list[str]:
    """Return a unique column name per group, appending its position on a collision. Ignores case, as Spark does."""
    used_names = {"row_position", "pipeline_label", ""}
    names = []
    for position, name in enumerate(groups, start=1):
        while name.lower() in used_names:
            name = f"{name} ({position})"
        used_names.add(name.lower())
        names.append(name)
    return names


def _pivot_report(report_rows: DataFrame, groups: list[str]) -> DataFrame:
    count_columns = [
        F.coalesce(F.try_element_at("counts", F.lit(group)), F.lit(0)).alias(name)
        for group, name in zip(groups, _column_names(groups))
    ]
    return report_rows.select("row_position", "pipeline_label", *count_columns).orderBy(
        "row_position"
    )


def deal_matrix_grid(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot the report to one row per funnel or cross-sold product and one column per stage group, both sorted."""
    return _pivot_report(*_build_report_rows(open_inputs(spark, source), rules))


def deal_matrix_report(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct deals for every funnel and stage group, and publish the grid as the view ``deal_matrix_grid``.

    Rows and columns are numbered by their minimum sort order, then by name.
    """
    report_rows, groups = _build_report_rows(open_inputs(spark, source), rules)
    publish_view(_pivot_report(report_rows, groups), "deal_matrix_grid")
    exploded_groups = F.posexplode(F.lit(groups).cast("array<string>")).alias(
        "index", "stage_group"
    )
    return report_rows.select("*", exploded_groups).select(
        *_CELL_KEYS,
        "row_position",
        (F.col("index") + 1).alias("column_position"),
        F.coalesce(F.try_element_at("counts", "stage_group"), F.lit(0)).alias(
            "deal_count"
        ),
    )
