"""Runs a streaming query whose micro-batches update stored tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelbook.operators.merging import KeyedTable
from funnelbook.session import default_settings
from funnelbook.sources import files
from funnelbook.sources.tables import StoredTable

# Streaming defaults. Values already set on the session take precedence.
_STREAM_SETTINGS = {
    # Without this, a small cached batch is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The state has one row per deal, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Rate limit and trigger settings for a stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval for a long-running job, such as '1 minute'. By default the job stops
            after processing all available data.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    @property
    def source_options(self) -> dict[str, str]:
        """File source options. Overrides ``maxFileAge``, whose default skips files a week older than the latest."""
        options = {"maxFileAge": "36500d"}
        if self.files_per_batch is not None:
            options["maxFilesPerTrigger"] = str(self.files_per_batch)
        return options


CATCH_UP = Pace()


def run_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[str, DataFrame], None],
    folder: str,
    pace: Pace,
    views: Mapping[str, StoredTable | KeyedTable] | None = None,
) -> None:
    """Call ``apply_batch`` on each micro-batch of new or updated rows, blocking until the query terminates.

    A batch replayed after a failure has the same name and rows, which lets tables write it idempotently.

    Args:
        views: Tables to register in the catalog, by view name, at startup and after each completed batch.
    """

    def refresh_views() -> None:
        for view, table in (views or {}).items():
            table.share(view)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(f"batch-{batch_id}", batch_df)
        refresh_views()

    refresh_views()
    trigger = (
        {"availableNow": True}
        if pace.interval is None
        else {"processingTime": pace.interval}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with default_settings(stream_df.sparkSession, _STREAM_SETTINGS):
        query = writer.option(
            "checkpointLocation", files.join(folder, "checkpoint")
        ).start()
    query.awaitTermination()
