"""Value frequencies of deal attributes in each layer. Rows are counted without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.operators.stacking import union_with_label
from funnelbook.plans.profiling.layers import CURATED, deal_layers, read_full_extract
from funnelbook.sources.inputs import Source, open_inputs
from funnelbook.sources.schemas import FULL, INCREMENTAL


def _count_values_by_layer(layers: DataFrame, attribute: str) -> DataFrame:
    counts = layers.groupBy("layer", attribute).agg(F.count("*").alias("deal_count"))
    return counts.orderBy("layer", F.desc("deal_count"))


def deal_type_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per deal type in both extracts and the curated deals, to check where the attribute is populated."""
    layers = deal_layers(open_inputs(spark, source), [FULL, INCREMENTAL], "deal_type")
    return _count_values_by_layer(layers.filter("deal_type IS NOT NULL"), "deal_type")


def funnel_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per funnel id in the full extract and the curated deals, including ids missing from the lookup."""
    return _count_values_by_layer(
        deal_layers(open_inputs(spark, source), [FULL], "pipeline_id"), "pipeline_id"
    )


def won_flag_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per raw value of the won flag in the full extract."""
    flags = read_full_extract(open_inputs(spark, source), "is_closed_won")
    return flags.groupBy("is_closed_won").agg(F.count("*").alias("cnt"))


def deal_sample(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """Return any ``n`` raw and ``n`` curated deals with a funnel id, to check whether stages are ids or labels."""
    inputs = open_inputs(spark, source)
    columns = ("stage_id", "pipeline_id", "deal_name")
    layers = {
        FULL: read_full_extract(inputs, *columns),
        CURATED: inputs.read("deals", *columns),
    }
    return union_with_label(
        "layer",
        {
            name: df.filter("pipeline_id IS NOT NULL").limit(n)
            for name, df in layers.items()
        },
    )
