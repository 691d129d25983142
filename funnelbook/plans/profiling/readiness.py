"""The CRM readiness audit, which runs the profiling checks together."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.operators.stacking import union_by_name
from funnelbook.plans.profiling.catalogs import (
    closed_stage_profile,
    funnel_catalog,
    property_lookup,
    stage_catalog,
)
from funnelbook.plans.profiling.frequencies import deal_sample
from funnelbook.plans.profiling.layers import deal_layers, read_full_extract
from funnelbook.plans.profiling.stage_links import (
    get_profiled_deals,
    stage_join_preview,
    with_stage_labels,
)
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources.inputs import Inputs, Source, open_inputs
from funnelbook.sources.schemas import FULL, INCREMENTAL
from funnelbook.sources.views import publish_results

FINDINGS = "crm_findings"


def _finding(name: str | Column, item: str, sub_item: str | None = None) -> Column:
    """Build a struct of the finding ``name`` and the row's values in the ``item`` and ``sub_item`` columns."""
    sub_item_value = F.col(sub_item) if sub_item else F.lit(None).cast("string")
    return F.struct(
        F.lit(name).alias("finding"),
        F.col(item).alias("item"),
        sub_item_value.alias("sub_item"),
    )


def _aggregate_findings(counts: DataFrame, *findings: Column) -> DataFrame:
    """Explode each row's non-null findings and sum ``count`` per finding, item and sub-item."""
    exploded = counts.select("count", F.inline(F.array(*findings))).filter(
        "finding IS NOT NULL"
    )
    return exploded.groupBy("finding", "item", "sub_item").agg(
        F.sum("count").alias("n")
    )


def _value_findings(inputs: Inputs) -> DataFrame:
    attributes = ("deal_type", "pipeline_id", "is_closed_won")
    layer = F.col("layer")
    return _aggregate_findings(
        deal_layers(inputs, [FULL, INCREMENTAL], *attributes)
        .groupBy("layer", *attributes)
        .count(),
        F.when(
            F.isnotnull("deal_type"),
            _finding(F.concat(F.lit("type_"), layer), "deal_type"),
        ),
        F.when(
            layer != INCREMENTAL,
            _finding(F.concat(F.lit("usage_"), layer), "pipeline_id"),
        ),
        F.when(layer == FULL, _finding("won_flag", "is_closed_won")),
    )


def _join_findings(inputs: Inputs) -> DataFrame:
    counts = (
        read_full_extract(inputs, "deal_type", "stage_id")
        .groupBy("deal_type", "stage_id")
        .count()
    )
    outcome = F.when(F.col("is_matched"), "matched").otherwise("orphaned")
    return _aggregate_findings(
        with_stage_labels(counts, inputs).withColumn("outcome", outcome),
        _finding("stage_join", "outcome"),
        F.when(
            F.isnotnull("deal_type"), _finding("mapping", "deal_type", "pipeline_label")
        ),
        F.when(
            F.col("deal_type") != F.col("pipeline_label"),
            _finding("mismatch", "deal_type", "pipeline_label"),
        ),
    )


def _crosstab_findings(inputs: Inputs, rules: Rules) -> DataFrame:
    cell_keys = ["pipeline_label", "stage_label"]
    finding = F.when(F.grouping("stage_label") == 1, "total").otherwise("cell")
    return (
        get_profiled_deals(inputs, rules)
        .groupingSets([cell_keys, ["pipeline_label"]], *cell_keys)
        .agg(finding.alias("finding"), F.count_distinct("deal_id").alias("n"))
        .withColumnsRenamed({"pipeline_label": "item", "stage_label": "sub_item"})
    )


def run_crm_audit(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    extra_columns: bool = False,
) -> dict[str, DataFrame]:
    """Run every CRM check and publish each result by name, also writing it to ``output`` if given.

    ``crm_findings`` holds all the counts in one long-format table. The counts share scans of the deals, which are
    pre-aggregated by attribute before any join or explode. ``extra_columns`` keeps the undeclared columns of
    the property catalog.
    """
    inputs = open_inputs(spark, source)
    results = {
        FINDINGS: union_by_name(
            _value_findings(inputs),
            _join_findings(inputs),
            _crosstab_findings(inputs, rules),
        ),
        "funnel_catalog": funnel_catalog(spark, inputs),
        "stage_catalog": stage_catalog(spark, inputs, rules),
        "closed_stage_profile": closed_stage_profile(spark, inputs),
        "deal_sample": deal_sample(spark, inputs),
        "stage_join_preview": stage_join_preview(spark, inputs),
        "property_lookup": property_lookup(spark, inputs, rules, extra_columns),
    }
    return publish_results(results, output)


def crm_readiness_audit(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    extra_columns: bool = False,
) -> DataFrame:
    """Audit whether the raw and curated deals can support the matrix report, and return the findings."""
    return run_crm_audit(spark, source, rules, output, extra_columns)[FINDINGS]
