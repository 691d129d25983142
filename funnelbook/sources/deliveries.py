"""Split unprocessed source rows into batches for incremental loading."""

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from funnelbook.sources.file_log import (
    VERSION,
    FileLog,
    iter_new_file_versions,
    source_file_metadata,
    file_version_hash,
)

SOURCE_FILE = "source_file"
FILES_PER_PASS = 10_000


class Delivery(NamedTuple):
    """A batch of new rows from one feed and calendar period, including the :data:`SOURCE_FILE` column.

    ``name`` is deterministic for the same rows in the same files, so an interrupted load can skip completed batches.
    ``in_span`` is true for any row delivered between the batch's first and last timestamps, inclusive.
    ``summary`` holds the batch's ``size``, its ``first`` and ``last`` timestamps as strings, and any extra aggregates.
    """

    name: str
    rows: DataFrame
    in_span: Column
    summary: Row


def _in_files(versions: Sequence[int]) -> Column:
    """Build a file version predicate that lets Spark prune files before opening them. Matches all rows if empty."""
    return (
        F.expr(f"{VERSION} IN ({', '.join(map(str, versions))})")
        if versions
        else F.lit(True)
    )


def _digits(timestamp: str) -> str:
    return re.sub(r"\D", "", timestamp)


def _summarize_deliveries(
    df: DataFrame, feed: Column, delivered_at: str, period: str, also: Sequence[Column]
) -> list[Row]:
    grouped = df.groupBy(
        feed.alias("feed"),
        F.unix_seconds(F.date_trunc(period, delivered_at)).alias("period"),
    )
    summaries = grouped.agg(
        F.min(delivered_at).cast("string").alias("first"),
        F.max(delivered_at).cast("string").alias("last"),
        F.count("*").alias("size"),
        F.sort_array(F.collect_set(VERSION)).alias("files"),
        *also,
    ).collect()
    if any(summary.period is None for summary in summaries):
        raise ValueError(
            f"cannot batch by {period!r}: it is not a calendar period, or {delivered_at} is null"
        )
    return sorted(summaries)


def iter_deliveries(
    df: DataFrame,
    feed: Column,
    delivered_at: str,
    period: str,
    log_path: str | None = None,
    also: Sequence[Column] = (),
    files_per_pass: int = FILES_PER_PASS,
) -> Iterator[Delivery]:
    """Yield a batch for each feed and period with deliveries, ordered by feed name and then oldest first.

    Each batch reads only the files that contain its rows.

    Args:
        feed: Expression for each row's feed name, from a small fixed set.
        period: 'year', 'quarter', 'month', 'week', 'day' or 'hour'.
        log_path: Path of a table that records files once all their batches have been consumed. Logged files are not
            read again unless they change. A source that is not file-based is always scanned in full.
        also: Small extra aggregates for each batch's summary, computed in the same pass that discovers the batches.
        files_per_pass: Maximum number of new files per pass, processed oldest first. Limits the query plan size.
    """
    file_log = log_path and FileLog(df.sparkSession, log_path)
    metadata = source_file_metadata(df)
    if metadata is None:
        file_columns = {
            SOURCE_FILE: F.lit(None).cast("string"),
            VERSION: F.lit(None).cast("long"),
        }
        pages = [[]]
    else:
        file_columns = {
            SOURCE_FILE: metadata["file_path"],
            VERSION: file_version_hash(metadata),
        }
        pages = iter_new_file_versions(df, file_log, files_per_pass)

    rows = df.withColumns(file_columns)
    for page in pages:
        summaries = _summarize_deliveries(
            rows.filter(_in_files(page)), feed, delivered_at, period, also
        )
        for summary in summaries:
            first, last = (
                F.lit(bound).cast("timestamp_ntz")
                for bound in (summary.first, summary.last)
            )
            in_time_range = F.col(delivered_at).between(first, last)
            batch = rows.filter(
                _in_files(summary.files) & feed.isin(summary.feed) & in_time_range
            ).drop(VERSION)
            name = f"{summary.feed}-{_digits(summary.first)}-{_digits(summary.last)}-{summary.size}"
            yield Delivery(
                f"{name}-{zlib.crc32(str(summary.files).encode()):x}",
                batch,
                in_time_range,
                summary,
            )
        if file_log and (
            processed_versions := {
                version for summary in summaries for version in summary.files
            }
        ):
            file_log.enter(sorted(processed_versions))
