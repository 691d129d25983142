"""Dated snapshots of the matrix. Ages and renewal statuses change daily, and the view keeps no history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.dates import date_literal
from funnelbook.functions.money import weighted_total
from funnelbook.plans.matrix.view import build_matrix, restate_matrix
from funnelbook.rules import DEFAULT_RULES, REPORTING_DATE, Rules
from funnelbook.sources import files
from funnelbook.sources.inputs import Source
from funnelbook.sources.tables import StoredTable
from funnelbook.sources.workspace import output_folder

# Snapshot dates for the month-end close: the reporting date, the next month, and a restatement of the reporting date.
CLOSING_SNAPSHOTS = (REPORTING_DATE, date(2026, 2, 1), REPORTING_DATE)


def deal_matrix_snapshots(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    dates: Sequence[date] = CLOSING_SNAPSHOTS,
    output: str | None = None,
    view: str = "matrix_snapshots",
) -> DataFrame:
    """Write the matrix as of each date to the table ``matrix_snapshots`` and return the table's control totals.

    An existing snapshot for the same date is overwritten; other dates are unaffected. Other sessions read the table
    through ``view`` in the catalog.
    """
    matrix = build_matrix(spark, source, rules)
    snapshot_table = StoredTable(
        spark, files.join(output_folder(spark, output, "snapshots"), "matrix_snapshots")
    )
    for as_of in dates:
        snapshot = restate_matrix(matrix, rules, as_of).select(
            date_literal(as_of).alias("as_of_date"), "*"
        )
        snapshot_table.put(as_of.isoformat(), snapshot)
        # Reuse the stored snapshot for the remaining dates, so the joins execute only once per run.
        matrix = snapshot_table.read(as_of.isoformat()).drop("as_of_date")
    return (
        snapshot_table.share(view)
        .groupBy("as_of_date", "source_pipeline", "renewal_status")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("deal_id").alias("deal_count"),
            F.sum("days_in_current_stage").alias("total_days_in_stage"),
            weighted_total("expected_weighted_value").alias("weighted_value"),
        )
    )
