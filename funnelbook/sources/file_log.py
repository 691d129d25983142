"""Track processed source files in an append-only table.

A file is identified by a hash of its path, size and modification time, so a modified file counts as new. The file
listing is anti-joined with the log on the executors, and only new files are collected to the driver, a page at a time.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelbook.sources.appending import AppendOnlyTable

VERSION = "version"


def source_file_metadata(df: DataFrame) -> Column | None:
    """Return Spark's file ``_metadata`` column, or None if ``df`` does not read directly from one file source."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    return (
        metadata
        if df._jdf.queryExecution().analyzed().collectLeaves().size() == 1
        else None
    )


def file_version_hash(metadata: Column) -> Column:
    """Return the hash that identifies a file in the log, given its :func:`source_file_metadata`."""
    return F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )


def _list_source_files(df: DataFrame) -> DataFrame:
    """List the files under the paths that ``df`` reads, without opening them."""
    spark = df.sparkSession
    roots = (
        df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
        .location()
        .rootPaths()
        .mkString("\n")
    )
    escaped_paths = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", roots).splitlines()
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escaped_paths)
    )
    metadata = files.metadataColumn("_metadata")
    mtime = F.unix_micros(metadata["file_modification_time"]).alias("landed")
    return files.select(mtime, file_version_hash(metadata).alias(VERSION)).coalesce(
        spark.sparkContext.defaultParallelism
    )


class FileLog:
    """A log of the file versions that have already been loaded."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendOnlyTable(
            spark, path, StructType.fromDDL(f"{VERSION} long")
        )

    def without_known(self, files: DataFrame) -> DataFrame:
        """Drop the rows whose version is in the log."""
        return (
            files.join(self._table.read(), VERSION, "left_anti")
            if self._table.live_writes
            else files
        )

    def enter(self, versions: Sequence[int]) -> None:
        """Append the given file versions to the log as a new part."""
        table = self._table
        writes = self._table.live_writes
        df = table.spark.createDataFrame(pa.table({VERSION: versions})).coalesce(1)
        table.append(f"files-{writes[-1].number if writes else 0}", df)


def iter_new_file_versions(
    df: DataFrame, log: FileLog | None, page_size: int
) -> Iterator[list[int]]:
    """Yield the versions of ``df``'s source files not yet in the log, oldest first, in pages of up to ``page_size``."""
    new_files = remaining = (
        log.without_known(_list_source_files(df)) if log else _list_source_files(df)
    )
    while page := remaining.orderBy("landed", VERSION).take(page_size):
        yield [file.version for file in page]
        if len(page) < page_size:
            return
        remaining = new_files.filter(
            f"(landed, {VERSION}) > ({page[-1].landed}L, {page[-1].version}L)"
        )
