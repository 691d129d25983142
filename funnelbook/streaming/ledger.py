"""Streaming totals of the division's ledger lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelbook.functions.money import MONEY_TOTAL_TYPE
from funnelbook.operators.merging import TotalsTable
from funnelbook.plans.ledger.lines import with_month_and_digest
from funnelbook.plans.ledger.scopes import is_posted, filter_to_division
from funnelbook.plans.loads.ledger import LineTable
from funnelbook.rules import DEFAULT_RULES, Rules
from funnelbook.sources import files
from funnelbook.sources.inputs import Source, open_inputs
from funnelbook.sources.workspace import cached, output_folder
from funnelbook.streaming.runner import CATCH_UP, Pace, run_stream

_DAILY_KEYS = ("gl_date", "subsidiary_id")


def stream_ledger_daily_totals(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the division's posted totals per day and subsidiary in ``ledger_daily/totals``, and return them.

    Late-arriving lines update the total for their GL date, and redelivered lines are deduplicated with no time limit.
    Tracking every line would outgrow a state store, so line digests are stored in a table partitioned by month, and
    each batch reads only the partitions that it affects.
    """
    folder = files.join(output_folder(spark, output, "stream"), "ledger_daily")
    inputs = open_inputs(spark, source)
    posted_lines = filter_to_division(
        inputs.stream("ledger", pace.source_options).filter(is_posted()), inputs, rules
    )
    lines = with_month_and_digest(
        posted_lines, ["line_id", *_DAILY_KEYS, "amount", "loaded_at"]
    )

    seen = LineTable(spark, files.join(folder, "lines"), lines.schema)
    schema = StructType.fromDDL(
        f"gl_date date, subsidiary_id long, line_count long, total_amount {MONEY_TOTAL_TYPE}"
    )
    totals = TotalsTable(spark, files.join(folder, "totals"), _DAILY_KEYS, schema)

    def apply_batch(batch_name: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            seen.add_new(batch_name, batch_df)
        totals.add(
            batch_name,
            seen.lines.read(batch_name).selectExpr(
                *_DAILY_KEYS, "1 AS line_count", "amount AS total_amount"
            ),
        )

    run_stream(
        lines,
        apply_batch,
        folder,
        pace,
        {"live_ledger_totals": totals} if output else None,
    )
    return totals.read()
