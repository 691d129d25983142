"""Parquet output tables with atomic writes, safe against reruns and partial failures.

Every write goes to a new numbered folder and is committed once Spark creates its ``_SUCCESS`` marker. Readers
therefore never see a partial write, and no files are overwritten or deleted. A table supports one writer at a time.
Each folder name references the previous committed write, so only the latest markers need to be checked.
"""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from funnelbook.sources import files
from funnelbook.sources.schemas import quoted

log = logging.getLogger(__name__)

# Each write's folder is also a partition of this column, whose values sort in write order.
WRITE = "write"
_FOLDER_PATTERN = re.compile(
    rf"{WRITE}=(\d+)-(?:after-(\d+)-)?(part|since|tail|whole)-([\w.-]+)"
)


class TableWrite(NamedTuple):
    """A write covering a named part, all parts since a write number, all but the first part, or the whole table."""

    number: int
    extent: str
    name: str
    after: int | None

    @property
    def folder(self) -> str:
        parent_ref = "" if self.after is None else f"after-{self.after}-"
        return f"{WRITE}={self.number:09d}-{parent_ref}{self.extent}-{self.name}"

    def is_named(self, name: str) -> bool:
        """Return whether the write has this name. A ``since`` write stores a write number instead and never matches."""
        return self.extent != "since" and self.name == name


class StoredTable:
    """A table made of named parts, such as one per batch or one per snapshot date.

    Args:
        schema: The table schema. If omitted, it is inferred from the DataFrame written or from existing files.
        partition_by: Partition columns within each part.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        matches = filter(
            None, map(_FOLDER_PATTERN.fullmatch, files.list_folder(spark, path))
        )
        self._started = [
            TableWrite(int(match[1]), match[3], match[4], match[2] and int(match[2]))
            for match in matches
        ]
        self._finished, parent_number = [], None
        for write in reversed(self._started):
            if write.number == parent_number or (
                parent_number is None and self._has_marker(write)
            ):
                self._finished.append(write)
                parent_number = write.after
        self._finished.reverse()

    @property
    def live_writes(self) -> list[TableWrite]:
        """The committed writes that have not been superseded, oldest first."""
        live: dict[tuple[str, str], TableWrite] = {}
        for write in self._finished:
            if write.extent == "whole":
                live.clear()
            elif write.extent == "tail":
                live = dict(sorted(live.items(), key=lambda entry: entry[1])[:1])
            elif write.extent == "since":
                live = {
                    key: existing
                    for key, existing in live.items()
                    if existing.number < int(write.name)
                }
            live[write.extent, write.name] = write
        return sorted(live.values())

    def has(self, name: str) -> bool:
        """Return whether a write with this name has ever been committed."""
        return any(write.is_named(name) for write in self._finished)

    def put(self, name: str, df: DataFrame) -> None:
        """Add a part, replacing any existing part with the same name."""
        self._write("part", name, df)

    def replace(self, df: DataFrame, name: str = "all") -> None:
        """Replace the whole table."""
        self._write("whole", name, df)

    def replace_tail(self, df: DataFrame, name: str) -> None:
        """Replace all parts but the oldest."""
        self._write("tail", name, df)

    def replace_since(self, first_write: TableWrite, df: DataFrame) -> None:
        """Replace ``first_write`` and all later parts."""
        self._write("since", str(first_write.number), df)

    def share(
        self, view: str, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Register and return a catalog view over the current live writes, for readers that do not use this library.

        Args:
            transform: A single projection of the table's columns, which the view evaluates on each read.
        """
        columns = column_list(self.read().columns)
        if transform:
            projection = (
                transform(self.read())._jdf.queryExecution().analyzed().projectList()
            )
            columns = ", ".join(
                projection.apply(index).sql() for index in range(projection.size())
            )
        return create_view(
            self.spark, view, f"SELECT {columns} FROM {self.scan_sql(self.live_writes)}"
        )

    def read(self, name: str | None = None) -> DataFrame:
        """Read the whole table, or only the named part."""
        return self.scan(
            write for write in self.live_writes if name is None or write.is_named(name)
        ).drop(WRITE)

    def scan(self, writes: Iterable[TableWrite]) -> DataFrame:
        """Read the given writes, with a ``write`` column identifying which one each row came from."""
        reader = self.spark.read.option("basePath", self.path)
        folders = [files.join(self.path, write.folder) for write in writes]
        if self.schema is not None:
            schema = StructType([*self.schema, StructField(WRITE, StringType())])
            return (
                reader.schema(schema).parquet(*folders)
                if folders
                else self.spark.createDataFrame([], schema)
            )
        if not folders:
            raise LookupError(f"no finished write of this kind in {self.path}")
        return reader.parquet(*folders)

    def scan_sql(self, writes: Sequence[TableWrite]) -> str:
        """Return the SQL equivalent of :meth:`scan` for the ``FROM`` clause of a view."""
        if not writes:
            fields = self.scan(writes).schema
            nulls = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                for field in fields
            )
            return f"(SELECT {', '.join(nulls)} WHERE false)"
        path = files.qualify_path(self.spark, self.path)
        path_glob = files.join(
            path, "{" + ",".join(write.folder for write in writes) + "}"
        )
        return f"parquet.{quoted(path_glob)} WITH ('basePath' = {path!r})"

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and aborted writes, whose Parquet files a retention job may delete.

        The job should keep their ``_SUCCESS`` markers, which record the batches that have been loaded.
        """
        live = self.live_writes
        unused = [
            write
            for write in self._started
            if live and write < live[-1] and write not in live
        ]
        return [files.join(self.path, write.folder) for write in unused]

    def _has_marker(self, write: TableWrite) -> bool:
        return files.exists(self.spark, files.join(self.path, write.folder, "_SUCCESS"))

    def _write(self, extent: str, name: str, df: DataFrame) -> None:
        last_started, last_finished = (
            writes[-1].number if writes else 0
            for writes in (self._started, self._finished)
        )
        write = TableWrite(last_started + 1, extent, name, after=last_finished or None)
        if not _FOLDER_PATTERN.fullmatch(write.folder):
            raise ValueError(
                f"the name of a part may hold only letters, digits, '_', '.' and '-': {name!r}"
            )
        self._started.append(write)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).parquet(
            files.join(self.path, write.folder)
        )
        self._finished.append(write)
        self.schema = df.schema
        log.info("wrote %s", files.join(self.path, write.folder))


def column_list(names: Iterable[str]) -> str:
    """Return the column names as a quoted, comma-separated SQL list."""
    return ", ".join(map(quoted, names))


def create_view(spark: SparkSession, view: str, query: str) -> DataFrame:
    """Create or replace a catalog view and return it, dropping any temporary view with the same name."""
    quoted_name = ".".join(map(quoted, view.split(".")))
    spark.catalog.dropTempView(view)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted_name} AS {query}")
    return spark.table(quoted_name)


def overwrite_table(
    df: DataFrame, folder: str, name: str, view: str | None = None
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``df`` and read it back, through ``view`` if given."""
    table = StoredTable(df.sparkSession, files.join(folder, name))
    table.replace(df)
    return table.share(view) if view else table.read()
