"""Loads ledger deliveries into a deduplicated table partitioned by accounting month."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelbook.functions.dates import days_between, month_label, month_start
from funnelbook.functions.money import total, total_or_zero
from funnelbook.operators.joins import filter_by_batch_keys
from funnelbook.operators.quantiles import FREQUENCY, exact_quantile, histogram
from funnelbook.operators.ranking import top_per_group
from funnelbook.operators.skew import find_hot_keys
from funnelbook.operators.stacking import union_by_name
from funnelbook.plans.ledger.lines import (
    DIGEST_COLUMNS,
    LINE_CONTENT_COLUMNS,
    with_month_and_digest,
)
from funnelbook.sources import files
from funnelbook.sources.appending import AppendOnlyTable
from funnelbook.sources.deliveries import Delivery, iter_deliveries
from funnelbook.sources.inputs import Source, open_inputs
from funnelbook.sources.schemas import SCHEMAS, conform_to_schema, quoted
from funnelbook.sources.tables import column_list, create_view
from funnelbook.sources.workspace import output_folder

# Each task writes one file per month it holds, so batches up to this size are repartitioned by month. Larger batches
# are partitioned by id block, or by digest, which distributes evenly and also suits the join with existing lines.
_ROWS_PER_TASK = 1_000_000
# Colocate lines whose ids differ only in this many low bits, since lines from one transaction compress well together.
_ID_BLOCK_BITS = 7


def months_of_batch() -> Column:
    """Return an aggregate of a batch's accounting months as ``months``. Only distinct months are formatted."""
    return F.transform(
        F.collect_set(month_start("gl_date")), lambda month: month_label(month)
    ).alias("months")


class LineTable:
    """A table of deduplicated ledger lines, partitioned by accounting month.

    A line is written with the timestamp of the first delivery processed. If an earlier delivery arrives out of order,
    only its digest and timestamp are written to the small side table ``earlier_stamps``, which :meth:`read` applies.

    Args:
        schema: The schema of the lines returned by :func:`with_month_and_digest`. Required only for writing.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.lines = AppendOnlyTable(
            spark, path, schema, partition_by=["gl_month"], sort_by=["gl_date"]
        )
        self.stamps = AppendOnlyTable(spark, f"{path}_earlier_stamps")

    def read(self) -> DataFrame:
        """Return each line with its earliest delivery timestamp."""
        lines = self.lines.read()
        if not self.stamps.live_writes:
            return lines
        corrections = (
            self.stamps.read()
            .groupBy(*DIGEST_COLUMNS)
            .agg(F.min("loaded_at").alias("earlier"))
        )
        corrected_lines = lines.join(
            corrections, list(DIGEST_COLUMNS), "left"
        ).withColumn("loaded_at", F.least("loaded_at", "earlier"))
        return corrected_lines.select(*lines.columns)

    def share(self, view_name: str) -> DataFrame:
        """Publish the current :meth:`read` snapshot as a catalog view and return it. Month filters prune partitions."""
        select_exprs = {name: quoted(name) for name in self.lines.read().columns}
        # A view infers the partition column's type from directory names, which fails if every date is null.
        select_exprs["gl_month"] = "string(gl_month) AS gl_month"
        from_clause = self.lines.scan_sql(self.lines.live_writes)
        digest_sql = column_list(DIGEST_COLUMNS)
        if correction_writes := self.stamps.live_writes:
            corrections_sql = f"SELECT {digest_sql}, min(loaded_at) AS earlier FROM {self.stamps.scan_sql(correction_writes)}"
            from_clause += f" LEFT JOIN ({corrections_sql} GROUP BY {digest_sql}) USING ({digest_sql})"
            select_exprs["loaded_at"] = "least(loaded_at, earlier) AS loaded_at"
        return create_view(
            self.lines.spark,
            view_name,
            f"SELECT {', '.join(select_exprs.values())} FROM {from_clause}",
        )

    def add_new(
        self, batch_name: str, batch: DataFrame, summary: Row | None = None
    ) -> None:
        """Append the lines not already in the table. The batch must come from :func:`with_month_and_digest`.

        Args:
            summary: The batch's ``size`` and :func:`months_of_batch`, if already computed.
        """
        if self.lines.has(batch_name):
            return
        summary = (
            summary or batch.agg(F.count("*").alias("size"), months_of_batch()).first()
        )
        if set(LINE_CONTENT_COLUMNS) <= set(batch.columns):
            new_lines = self._new_by_content(batch, summary)
        else:
            new_lines = self._new_by_digest(batch, summary, summary.size)
        self.lines.append(batch_name, new_lines.select(*batch.columns))

    def add_earlier_stamps(
        self, batch_name: str, batch: DataFrame, summary: Row
    ) -> None:
        """Record timestamp corrections for existing lines that have an earlier delivery time in this batch.

        ``summary`` comes from the batch's :class:`Delivery`. Usually all existing lines predate the batch's first
        row, in which case the batch is not read.
        """
        if (
            self.lines.has(batch_name)
            or self.stamps.has(batch_name)
            or not self.lines.live_writes
        ):
            return
        is_after_batch_start = F.col("loaded_at") > F.lit(summary.first).cast(
            "timestamp_ntz"
        )
        if self._in_months(summary).filter(is_after_batch_start).count():
            candidates = self._possible_copies(batch, summary, summary.size)
            existing = candidates.filter(is_after_batch_start).selectExpr(
                *DIGEST_COLUMNS, "loaded_at AS stored"
            )
            corrections = batch.join(existing, list(DIGEST_COLUMNS)).filter(
                "loaded_at < stored"
            )
            self.stamps.append(
                batch_name,
                corrections.groupBy(*DIGEST_COLUMNS).agg(
                    F.min("loaded_at").alias("loaded_at")
                ),
            )

    def _new_by_content(self, batch: DataFrame, summary: Row) -> DataFrame:
        """Return the new, deduplicated lines of a batch that has all content columns.

        Digests do not compress, so they are computed after the shuffle. Only rows that may already exist, have a null
        id or fall in a skewed id block are deduplicated by digest. Duplicates of a line always take the same path.
        """
        use_digest = F.isnull("line_id") | self._may_be_stored(summary)
        if summary.size <= _ROWS_PER_TASK:
            partition_key = month_start("gl_date")
        else:
            partition_key = F.shiftright("line_id", _ID_BLOCK_BITS)
            use_digest |= partition_key.isin(
                find_hot_keys(batch.select(partition_key.alias("block")), "block")
            )
        columns = batch.drop(*DIGEST_COLUMNS, "gl_month").columns
        new_rows = (
            batch.filter(~use_digest)
            .select(*columns, partition_key.alias("block"))
            .repartition("block")
        )
        deduped_by_content = top_per_group(
            new_rows, [*LINE_CONTENT_COLUMNS, "block"], ["loaded_at"], 1
        )
        deduped_by_digest = self._new_by_digest(batch.filter(use_digest), summary)
        return union_by_name(
            with_month_and_digest(deduped_by_content, columns),
            deduped_by_digest.select(*batch.columns),
        )

    def _new_by_digest(
        self, rows: DataFrame, summary: Row, row_count: int | None = None
    ) -> DataFrame:
        """Return the new, deduplicated lines in all or part of a batch. Pass ``row_count`` to avoid counting them."""
        if summary.size <= _ROWS_PER_TASK:
            grouped = rows.repartition("gl_month").groupBy(
                *rows.drop("loaded_at").columns
            )
            lines = grouped.agg(F.min("loaded_at").alias("loaded_at"))
        else:
            lines = top_per_group(rows, DIGEST_COLUMNS, ["loaded_at"], 1)
        if self.lines.live_writes:
            lines = lines.join(
                self._possible_copies(rows, summary, row_count),
                list(DIGEST_COLUMNS),
                "left_anti",
            )
        return lines

    def _may_be_stored(self, summary: Row) -> Column:
        """False for a row whose id or date exceeds the table's high-water mark for the batch's months."""
        if not self.lines.live_writes:
            return F.lit(False)
        max_id, max_unix_date = (
            self._in_months(summary)
            .agg(F.max("line_id"), F.max(F.unix_date("gl_date")))
            .first()
        )
        id_in_range = F.lit(False) if max_id is None else F.col("line_id") <= max_id
        date_in_range = (
            F.lit(False)
            if max_unix_date is None
            else F.col("gl_date") <= F.date_from_unix_date(F.lit(max_unix_date))
        )
        return id_in_range & (F.isnull("gl_date") | date_in_range)

    def _in_months(self, summary: Row) -> DataFrame:
        return self.lines.read().filter(
            F.isnull("gl_month") | F.col("gl_month").isin(summary.months)
        )

    def _possible_copies(
        self, batch: DataFrame, summary: Row, row_count: int | None
    ) -> DataFrame:
        """Prefilter existing lines by month and line id, which duplicates share, so small batches shuffle less."""
        existing, incoming = (
            df.withColumn("id", F.xxhash64("line_id"))
            for df in (self._in_months(summary), batch)
        )
        return filter_by_batch_keys(existing, incoming, "id", row_count)


def load_batch(table: LineTable, batch: Delivery) -> None:
    """Validate a batch against the declared schema and append its new lines with all columns."""
    columns = SCHEMAS["ledger"].names
    lines = with_month_and_digest(
        conform_to_schema(batch.rows, "ledger", columns), columns
    )
    table.add_earlier_stamps(batch.name, lines, batch.summary)
    table.add_new(batch.name, lines, batch.summary)


def ledger_incremental_load(
    spark: SparkSession, source: Source, period: str = "year", output: str | None = None
) -> DataFrame:
    """Load deliveries into the ``ledger_lines`` table and return its control totals by month.

    Each line keeps its earliest delivery timestamp and is written to its accounting month's partition, even if it
    arrives late. A rerun reads only files not listed in ``loaded_files`` and resumes from their first incomplete batch.

    If ``output`` is set, the ``ledger_lines`` catalog view is updated only after the whole load completes.

    Args:
        period: The batch interval, by delivery time. Use 'year' for an initial load and 'day' for nightly runs.
    """
    ledger = open_inputs(spark, source).read("ledger")
    folder = output_folder(spark, output, "ledger")
    table = LineTable(
        spark,
        files.join(folder, "ledger_lines"),
        with_month_and_digest(ledger, ledger.columns).schema,
    )
    log_path = files.join(folder, "loaded_files", "ledger")
    for batch in iter_deliveries(
        ledger, F.lit("load"), "loaded_at", period, log_path, also=[months_of_batch()]
    ):
        load_batch(table, batch)
    if output is not None:
        table.share("ledger_lines")
    return (
        table.read()
        .groupBy("gl_month")
        .agg(
            F.count("*").alias("line_count"),
            total("amount").alias("total_amount"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def ledger_delivery_audit(
    spark: SparkSession, source: Source, closing_days: int = 5
) -> DataFrame:
    """Report duplicates, late arrivals and delivery lag for each accounting month.

    The ledger reviews do not deduplicate rows; ``repeated_rows`` and ``repeated_amount`` measure the resulting
    overstatement. Lag is measured from a line's date to its first delivery. A line is late if it was first delivered
    more than ``closing_days`` after month end.
    """
    lines = (
        with_month_and_digest(
            open_inputs(spark, source).read("ledger"),
            ["gl_date", "amount", "loaded_at"],
        )
        .groupBy(*DIGEST_COLUMNS, "gl_date", "amount")
        .agg((F.count("*") - 1).alias("repeats"), F.min("loaded_at").alias("loaded_at"))
        .withColumns(
            {
                "month": month_start("gl_date"),
                "lag": days_between("gl_date", "loaded_at"),
            }
        )
    )
    is_late = days_between(F.last_day("gl_date"), "loaded_at") > closing_days
    lag_histogram = histogram(
        lines,
        ["month"],
        "lag",
        F.sum("repeats").alias("repeats"),
        total(F.col("amount") * F.col("repeats")).alias("repeated_amount"),
        F.count_if(is_late).alias("late_lines"),
    )
    return lag_histogram.groupBy(month_label("month").alias("gl_month")).agg(
        F.sum(FREQUENCY).alias("line_count"),
        F.sum("repeats").alias("repeated_rows"),
        total_or_zero("repeated_amount").alias("repeated_amount"),
        F.sum("late_lines").alias("late_lines"),
        exact_quantile("lag", Fraction(1, 2)).alias("median_lag_days"),
        exact_quantile("lag", Fraction(99, 100)).alias("p99_lag_days"),
    )
