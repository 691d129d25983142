"""Upserts CRM extracts into a table of current deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.operators.merging import VersionTable
from funnelbook.plans.history.versions import VERSION_ORDER, is_archived
from funnelbook.sources import files
from funnelbook.sources.appending import AppendOnlyTable
from funnelbook.sources.deliveries import SOURCE_FILE, Delivery, iter_deliveries
from funnelbook.sources.inputs import Source, open_inputs
from funnelbook.sources.schemas import FULL, INCREMENTAL
from funnelbook.sources.tables import column_list, create_view
from funnelbook.sources.workspace import output_folder


def _quarantine_null_ids(table: AppendOnlyTable, batch: Delivery) -> None:
    """Quarantine the batch's rows with a null id, excluding those already written by an earlier, overlapping batch."""
    if not table.has(batch.name) and (
        batch.summary.without_id or not table.live_writes
    ):
        rows = batch.rows.filter("deal_id IS NULL")
        table.append(
            batch.name,
            (
                rows.exceptAll(table.read().filter(batch.in_span))
                if table.live_writes
                else rows
            ),
        )


def deal_extract_upsert(
    spark: SparkSession, source: Source, period: str = "year", output: str | None = None
) -> DataFrame:
    """Load the full extract into ``current_deals``, upsert the incremental extract, and return the table.

    Archived deals are kept as tombstones so that a late-arriving older version cannot restore them. Rows with a null
    deal id are quarantined in ``rows_without_id``, preserving duplicates within a file. A rerun reads only the files
    not listed in ``loaded_files`` and resumes from their first incomplete batch.

    If ``output`` is set, the ``current_deals`` catalog view is updated only after the whole load completes.

    Args:
        period: The batch interval, by delivery time. Use 'year' for an initial load, 'day' or 'hour' for routine runs.
    """
    raw = open_inputs(spark, source).read("raw_deals")
    folder = output_folder(spark, output, "deals")
    schema = raw.select("deal_id", *VERSION_ORDER).schema
    deals_table = VersionTable(
        spark, files.join(folder, "current_deals"), ["deal_id"], schema
    )
    quarantine_schema = raw.withColumn(SOURCE_FILE, F.lit("")).schema
    quarantine_table = AppendOnlyTable(
        spark, files.join(folder, "rows_without_id"), quarantine_schema
    )

    extract_kind = F.when(F.col("extract_kind") == FULL, FULL).otherwise(INCREMENTAL)
    log_path = files.join(folder, "loaded_files", "raw_deals")
    null_id_count = F.count_if(F.isnull("deal_id"))
    for batch in iter_deliveries(
        raw,
        extract_kind,
        "extracted_at",
        period,
        log_path,
        also=[null_id_count.alias("without_id")],
    ):
        if not deals_table.has(batch.name):
            _quarantine_null_ids(quarantine_table, batch)
            deals_table.merge(batch.name, batch.rows, batch.summary.size)

    columns = [
        name for name in raw.columns if name not in ("is_archived", "extract_kind")
    ]
    if output is not None:
        view_sql = f"SELECT {column_list(columns)} FROM ({deals_table.read_sql()}) WHERE is_archived IS DISTINCT FROM 'true'"
        create_view(spark, "current_deals", view_sql)
    return deals_table.read().filter(~is_archived()).select(*columns)
