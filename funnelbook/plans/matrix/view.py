"""The matrix view that the BI report reads.

A *placement* is a position on the grid. A deal has one for each reported lookup row of its stage, and one more if
it was cross-sold. Collecting them per deal lets the view scan the deals once and join contacts and companies once,
although a deal can appear under both sources.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.stacking import union_by_name
from funnelbook.plans.matrix.details import (
    DETAIL_COLUMNS,
    DETAIL_INPUT_COLUMNS,
    DETAIL_TYPES,
    date_dependent_measures,
    is_cross_sold,
    read_reportable_deals,
    with_measures,
    with_client_and_company_names,
)
from funnelbook.plans.matrix.stages import get_stage_positions
from funnelbook.rules import DEFAULT_RULES, REPORTING_DATE, Rules
from funnelbook.sources import files
from funnelbook.sources.inputs import Source, open_inputs
from funnelbook.sources.tables import StoredTable
from funnelbook.sources.views import publish_view

MATRIX_TABLES = ("deals", "stages", "funnels", "contacts", "companies", "label_rules")

PLACEMENT_COLUMNS = (
    "source_pipeline",
    "pipeline_label",
    "stage_name",
    "stage_group",
    "stage_group_order",
    "stage_order",
    "pipeline_order",
    "is_closed",
    "stage_probability",
    "pipeline_id",
)
MATRIX_COLUMNS = PLACEMENT_COLUMNS + DETAIL_COLUMNS

# These columns can differ between stages at the same position; the placeholder row takes the maximum of each.
_MERGED_COLUMNS = ("is_closed", "stage_probability")


def _cross_sold_placement(rules: Rules) -> dict[str, Column]:
    return {
        "source_pipeline": F.lit(rules.cross_sold_source),
        "pipeline_label": F.col("product_type"),
        "stage_name": F.lit(rules.won_stage),
        "stage_group": F.lit(rules.won_group),
        "stage_group_order": F.lit(rules.won_group_order),
        "stage_order": F.lit(rules.fallback_order),
        "pipeline_order": F.lit(rules.fallback_order),
        "is_closed": F.lit("true"),
        "stage_probability": F.lit(1.0).cast("float"),
        "pipeline_id": F.lit(rules.sales_funnel_id),
    }


def _is_delivered(rules: Rules) -> Column:
    return (F.col("stage_name") == rules.delivered_stage) & (
        F.col("source_pipeline") == rules.primary_source
    )


def _build_matrix_rows(
    deal_placements: DataFrame, rules: Rules, as_of: date | None
) -> DataFrame:
    return with_measures(deal_placements, rules, as_of, _is_delivered(rules)).select(
        *MATRIX_COLUMNS
    )


def _build_placeholders(positions: DataFrame) -> DataFrame:
    group_keys = [name for name in PLACEMENT_COLUMNS if name not in _MERGED_COLUMNS]
    return positions.groupBy(*group_keys).agg(
        *(F.max(name).alias(name) for name in _MERGED_COLUMNS)
    )


def build_matrix(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = None,
) -> DataFrame:
    """Return the union of staged deals, cross-sold deals and placeholder rows, without deduplication."""
    inputs = open_inputs(spark, source)
    positions = get_stage_positions(inputs, rules)
    stage_placements = positions.groupBy("stage_id").agg(
        F.collect_list(F.struct(*PLACEMENT_COLUMNS)).alias("staged")
    )
    cross_sold = is_cross_sold(rules)

    # To reduce shuffle size, filter to matrix deals before the dimension joins and add the wide placements afterwards.
    deals = (
        read_reportable_deals(inputs, rules, *DETAIL_INPUT_COLUMNS)
        .join(
            broadcast_if_small(
                stage_placements.select("stage_id", F.lit(True).alias("is_staged"))
            ),
            "stage_id",
            "left",
        )
        .filter(F.col("is_staged") | cross_sold)
    )
    cross_sold_struct = F.struct(
        *(value.alias(name) for name, value in _cross_sold_placement(rules).items())
    )
    placements = F.when(
        cross_sold, F.array_append(F.coalesce("staged", F.array()), cross_sold_struct)
    ).otherwise(F.col("staged"))
    deal_placements = (
        with_client_and_company_names(deals, inputs)
        .join(broadcast_if_small(stage_placements), "stage_id", "left")
        .withColumn("placements", placements)
        .drop("pipeline_id")
        .select("*", F.inline("placements"))
    )
    return union_by_name(
        _build_matrix_rows(deal_placements, rules, as_of),
        _build_placeholders(positions),
    )


def restate_matrix(matrix: DataFrame, rules: Rules, as_of: date | None) -> DataFrame:
    """Recompute the date-dependent measures for ``as_of`` without rebuilding the matrix from its inputs."""
    has_deal = F.isnotnull("deal_id")
    measures = date_dependent_measures(rules, as_of, _is_delivered(rules))
    return matrix.withColumns(
        {name: F.when(has_deal, measure) for name, measure in measures.items()}
    )


def publish_matrix(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = None,
    view: str = "deal_matrix",
    output: str | None = None,
) -> DataFrame:
    """Publish the matrix as a view and return its rows. Without ``as_of``, ages are computed at query time.

    Args:
        output: Write the rows to this folder and register the view in the catalog for other sessions and BI tools.
            The catalog view always computes ages and renewal statuses at query time, over the deals written by the
            last run.
    """
    matrix = build_matrix(spark, source, rules, as_of)
    if output is None:
        return publish_view(matrix, view)
    table = StoredTable(spark, files.join(str(output), "matrix_rows"))
    table.replace(matrix)
    return restate_matrix(
        table.share(view, lambda df: restate_matrix(df, rules, None)), rules, as_of
    )


def deal_matrix(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the matrix as of the reporting date as the view ``deal_matrix`` and return its rows."""
    return publish_matrix(spark, source, rules, as_of, output=output)


def matrix_staged_deals(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = REPORTING_DATE,
) -> DataFrame:
    """Map reportable deals to the division's funnels by stage.

    The only join key is ``stage_id``; the deal's own funnel id and lost flag are ignored. Duplicate lookup rows produce
    duplicate deal rows.
    """
    inputs = open_inputs(spark, source)
    positions = broadcast_if_small(get_stage_positions(inputs, rules))
    deals = (
        read_reportable_deals(inputs, rules, *DETAIL_INPUT_COLUMNS)
        .drop("pipeline_id")
        .join(positions, "stage_id", "left_semi")
    )
    return _build_matrix_rows(
        with_client_and_company_names(deals, inputs).join(positions, "stage_id"),
        rules,
        as_of,
    )


def matrix_cross_sold_deals(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = REPORTING_DATE,
) -> DataFrame:
    """Return deals cross-sold through the general sales funnel, labelled by product type and assigned the won stage."""
    inputs = open_inputs(spark, source)
    deals = read_reportable_deals(inputs, rules, *DETAIL_INPUT_COLUMNS).filter(
        is_cross_sold(rules)
    )
    return _build_matrix_rows(
        with_client_and_company_names(deals, inputs).withColumns(
            _cross_sold_placement(rules)
        ),
        rules,
        as_of,
    )


def matrix_placeholders(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a row with null deal columns for each reported stage position, so the report keeps its empty columns."""
    null_detail_columns = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in DETAIL_TYPES.items()
    ]
    return _build_placeholders(
        get_stage_positions(open_inputs(spark, source), rules)
    ).selectExpr(*PLACEMENT_COLUMNS, *null_detail_columns)
