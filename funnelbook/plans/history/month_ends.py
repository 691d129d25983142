"""Historical month-end snapshots of deal counts per stage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelbook.functions.dates import (
    month_number,
    month_number_of,
    month_start_from_number,
)
from funnelbook.operators.versions import latest_per_key
from funnelbook.plans.history.versions import is_archived, precedence_columns
from funnelbook.rules import REPORTING_DATE
from funnelbook.sources.inputs import Source, open_inputs


def month_end_stage_counts(
    spark: SparkSession, source: Source, as_of: date = REPORTING_DATE, months: int = 24
) -> DataFrame:
    """Reconstruct the deal count per stage at the end of each of the ``months`` months before ``as_of``.

    Deals are deduplicated to their latest version per month, so each window partition has at most ``months`` rows.
    Deals with the same stage and month range are aggregated before the range is exploded.
    """
    last_month = month_number_of(as_of) - 1
    first_month = last_month - months + 1
    version_order = precedence_columns("stage_id", "is_archived")
    versions = (
        open_inputs(spark, source)
        .read("raw_deals", "deal_id", *version_order)
        .filter(month_number("modified_at") <= last_month)
        .withColumn(
            "since", F.greatest(month_number("modified_at"), F.lit(first_month))
        )
    )
    valid_until = (
        F.lead("since", default=last_month + 1).over(
            Window.partitionBy("deal_id").orderBy("since")
        )
        - 1
    )
    interval_counts = (
        latest_per_key(versions, ["deal_id", "since"], version_order)
        .withColumn("until", valid_until)
        .filter(~is_archived())
        .groupBy("stage_id", "since", "until")
        .count()
    )
    return (
        interval_counts.withColumn("month", F.explode(F.sequence("since", "until")))
        .groupBy(
            F.last_day(month_start_from_number(F.col("month"))).alias("month_end"),
            "stage_id",
        )
        .agg(F.sum("count").alias("deal_count"))
    )
