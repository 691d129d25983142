"""Streaming jobs over the raw deal records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelbook.operators.joins import broadcast_if_small
from funnelbook.operators.merging import KeyedTable, TotalsTable, VersionTable
from funnelbook.operators.stacking import union_by_name
from funnelbook.operators.versions import latest_per_key
from funnelbook.plans.history.versions import is_archived, precedence_columns
from funnelbook.plans.loads.validation import with_orphan_flag
from funnelbook.plans.profiling.catalogs import get_profiled_stage_labels
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources import files
from funnelbook.sources.appending import AppendOnlyTable
from funnelbook.sources.inputs import Source, open_inputs
from funnelbook.sources.tables import StoredTable
from funnelbook.sources.workspace import cached, output_folder
from funnelbook.streaming.runner import CATCH_UP, Pace, run_stream

_STATE_COLUMNS = ("stage_id", "pipeline_id", "deal_name", "is_archived")


def stream_deal_state(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each deal's latest version, archived or not, into ``deal_state/current`` and return the table."""
    folder = files.join(output_folder(spark, output, "stream"), "deal_state")
    records = open_inputs(spark, source).stream("raw_deals", pace.source_options)
    history_aggs = (
        F.min("extracted_at").alias("first_extracted_at"),
        F.count("*").alias("delivery_count"),
    )
    states = latest_per_key(
        records, "deal_id", precedence_columns(*_STATE_COLUMNS), *history_aggs
    ).select(
        "deal_id",
        *_STATE_COLUMNS,
        "modified_at",
        "first_extracted_at",
        "delivery_count",
    )
    table = KeyedTable(spark, files.join(folder, "current"), ["deal_id"], states.schema)

    def apply_batch(batch_name: str, batch_df: DataFrame) -> None:
        if table.has(batch_name):
            # Spark commits a batch's state only when the batch is consumed, so force evaluation on replay too.
            batch_df.count()
        table.upsert(batch_name, batch_df)

    run_stream(
        states,
        apply_batch,
        folder,
        pace,
        {"live_deal_state": table} if output else None,
    )
    return table.read()


def _compute_stage_deltas(changes: DataFrame) -> DataFrame:
    """Return deal count deltas: -1 for each stage a deal left and +1 for each stage it entered."""

    def build_deltas(version: str, delta: int) -> DataFrame:
        active_deals = changes.filter(
            F.isnotnull(version) & ~is_archived(f"{version}.is_archived")
        )
        return active_deals.select(
            f"{version}.stage_id", F.lit(delta).alias("deal_count")
        )

    return union_by_name(build_deltas("old", -1), build_deltas("new", 1))


def stream_stage_crosstab(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Publish the deal counts by funnel and stage to ``stage_crosstab/counts`` after each batch, and return them.

    Counts are updated incrementally: each batch applies deltas to the old and new stages of the deals it changes.
    """
    folder = files.join(output_folder(spark, output, "stream"), "stage_crosstab")
    inputs = open_inputs(spark, source)
    records = inputs.stream("raw_deals", pace.source_options).select(
        "deal_id", *precedence_columns("stage_id", "is_archived")
    )
    stage_labels = broadcast_if_small(get_profiled_stage_labels(inputs, rules))

    deals = VersionTable(
        spark, files.join(folder, "deals"), ["deal_id"], records.schema
    )
    stage_schema = StructType.fromDDL("stage_id string, deal_count long")
    stage_totals = TotalsTable(
        spark, files.join(folder, "stages"), ["stage_id"], stage_schema
    )
    crosstab_schema = StructType.fromDDL(
        "pipeline_label string, stage_label string, deal_count long"
    )
    crosstab = StoredTable(spark, files.join(folder, "counts"), crosstab_schema)

    def apply_batch(batch_name: str, batch_df: DataFrame) -> None:
        # Write the deals after the counts, so a replayed batch can still look up their previous stages.
        if not deals.has(batch_name):
            with cached(deals.changes(batch_df)) as changes:
                stage_totals.add(batch_name, _compute_stage_deltas(changes))
                deals.apply(batch_name, changes)
        nonempty_stages = (
            stage_totals.read().filter("deal_count > 0").join(stage_labels, "stage_id")
        )
        counts = nonempty_stages.groupBy("pipeline_label", "stage_label").agg(
            F.sum("deal_count").alias("deal_count")
        )
        crosstab.replace(counts)

    run_stream(
        records,
        apply_batch,
        folder,
        pace,
        {"live_stage_crosstab": crosstab} if output else None,
    )
    return crosstab.read()


def stream_orphan_monitor(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count by day the arriving records whose stage is unknown, and append them to ``orphan_monitor/quarantine``."""
    folder = files.join(output_folder(spark, output, "stream"), "orphan_monitor")
    inputs = open_inputs(spark, source)
    records = inputs.stream("raw_deals", pace.source_options)
    quarantine = AppendOnlyTable(
        spark, files.join(folder, "quarantine"), records.schema
    )
    schema = StructType.fromDDL(
        "extract_date date, extract_kind string, row_count long, orphan_count long"
    )
    totals = TotalsTable(
        spark,
        files.join(folder, "daily_counts"),
        ["extract_date", "extract_kind"],
        schema,
    )

    def apply_batch(batch_name: str, batch_df: DataFrame) -> None:
        quarantine.append(batch_name, batch_df.filter("is_orphan").drop("is_orphan"))
        count_exprs = ("1 AS row_count", "int(is_orphan) AS orphan_count")
        totals.add(
            batch_name,
            batch_df.selectExpr(
                "date(extracted_at) AS extract_date", "extract_kind", *count_exprs
            ),
        )

    views = (
        {"live_orphan_counts": totals, "live_orphans": quarantine} if output else None
    )
    run_stream(with_orphan_flag(records, inputs), apply_batch, folder, pace, views)
    return totals.read().withColumn(
        "orphan_share", F.col("orphan_count") / F.col("row_count")
    )
