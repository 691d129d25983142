"""Column-level profiles of deal attributes: completeness, cardinality and validity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.logic import classify
from funnelbook.functions.text import is_blank
from funnelbook.operators.stacking import union_by_name
from funnelbook.plans.profiling.layers import deal_layers
from funnelbook.sources.inputs import Source, open_inputs
from funnelbook.sources.schemas import FULL, INCREMENTAL

REPORT_ATTRIBUTES = (
    "deal_id",
    "deal_name",
    "stage_id",
    "pipeline_id",
    "deal_type",
    "is_closed_won",
)
CHOICE_FIELDS = (
    "product_type",
    "deal_type",
    "deal_source",
    "vertical",
    "deal_size",
    "member_status",
    "membership_tier",
)


def deal_attribute_profile(
    spark: SparkSession, source: Source, attributes: Sequence[str] = REPORT_ATTRIBUTES
) -> DataFrame:
    """Compute null, blank and exact distinct counts and the most frequent value per layer and attribute.

    All metrics derive from the same value counts, so the layers are read and shuffled once.
    """
    string_columns = [F.col(name).cast("string").alias(name) for name in attributes]
    value_counts = (
        deal_layers(open_inputs(spark, source), [FULL, INCREMENTAL], *attributes)
        .unpivot("layer", string_columns, "column_name", "value")
        .groupBy("layer", "column_name", "value")
        .count()
    )
    value, row_count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("negated_rows"), value))
    )
    return value_counts.groupBy("layer", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
        F.sum(F.when(is_blank(value), row_count).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["negated_rows"], F.lit(0)).alias("top_count"),
    )


def option_value_audit(
    spark: SparkSession, source: Source, fields: Sequence[str] = CHOICE_FIELDS
) -> DataFrame:
    """Validate the deals' choice fields against the catalog, flagging unlisted values and unused options."""
    inputs = open_inputs(spark, source)
    used_values = inputs.read("deals", *fields).unpivot(
        [], list(fields), "property_name", "option_value"
    )
    options = inputs.read(
        "property_catalog", "property_name", "option_value", "listed_in"
    ).filter(
        (F.col("listed_in") == "field_options") & F.col("property_name").isin(*fields)
    )
    deal_count = F.count_if(F.isnull("listed_in"))
    verdict = classify(
        {"unlisted": F.count("listed_in") == 0, "unused": deal_count == 0}, "listed"
    )
    return (
        union_by_name(used_values, options)
        .filter("option_value IS NOT NULL")
        .groupBy("property_name", "option_value")
        .agg(verdict.alias("verdict"), deal_count.alias("deal_count"))
    )
