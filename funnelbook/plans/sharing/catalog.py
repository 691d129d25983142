"""The reporting catalog: the results that analysts and BI tools query by name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from funnelbook.operators.completeness import count_nulls
from funnelbook.operators.stacking import union_with_label
from funnelbook.plans.ledger.category import category_sales_lines
from funnelbook.plans.ledger.subsidiary import subsidiary_catalog
from funnelbook.plans.matrix.view import publish_matrix
from funnelbook.plans.profiling.catalogs import property_lookup
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Source, open_inputs
from funnelbook.sources.views import publish_results, qualified_view_name

_MATRIX = "deal_matrix"


def publish_reports(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> dict[str, str]:
    """Publish the matrix and the review listings, and return their qualified view names for use in any session.

    The matrix's day counts and renewal statuses use the current date at query time. The listings keep all input
    columns, declared or not. Existing results are replaced; if an input lacks a required column, none are.

    Args:
        output: Directory to write the results to, with the views registered in the catalog. By default the views are
            recomputed from the inputs on each read and last for the lifetime of the application.
    """
    inputs = open_inputs(spark, source)
    listings = {
        "category_sales_lines": category_sales_lines(
            spark, inputs, rules, extra_columns=True
        ),
        "subsidiary_catalog": subsidiary_catalog(spark, inputs, extra_columns=True),
        "property_lookup": property_lookup(spark, inputs, rules, extra_columns=True),
    }
    publish_matrix(spark, inputs, rules, view=_MATRIX, output=output)
    return {
        name: qualified_view_name(spark, name, output)
        for name in (_MATRIX, *publish_results(listings, output))
    }


def compute_control_totals(spark: SparkSession, views: Mapping[str, str]) -> DataFrame:
    """Count the rows and per-column nulls of each published view, as read from the given session."""
    return union_with_label(
        "result_name",
        {name: count_nulls(spark.table(view)) for name, view in views.items()},
    )


def shared_reporting_catalog(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Publish the matrix and the listings with all columns, and return control totals computed in a new session.

    The new session receives only the view names. The totals have one row per result and column and are computed
    eagerly, so they reflect what was published even if the inputs change later.
    """
    views = publish_reports(spark, source, rules, output)
    return spark.createDataFrame(
        compute_control_totals(spark.newSession(), views).toArrow()
    )
