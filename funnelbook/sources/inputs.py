"""Reads input tables by logical name from files, the catalog or DataFrames."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelbook.sources import files
from funnelbook.sources.schemas import SCHEMAS, conform_to_schema, quoted

# Formats that do not preserve column types.
_TEXT_FORMATS = ("csv", "json")


@lru_cache(maxsize=128)
def _parquet_schema(
    spark: SparkSession, path: str, version: tuple[int, int]
) -> StructType:
    """Return a file's schema, cached per version. Inference runs a job that is slower than reading a small lookup."""
    return spark.read.parquet(path).schema


@dataclass(frozen=True)
class Location:
    """Where an input is stored and how its columns map to the declared schema.

    Attributes:
        path: A file or folder.
        table: The qualified or unqualified name of a table or view in the session's catalog.
        format: The Spark data source that reads ``path``, or one such as 'jdbc' that needs only its options.
        options: Options for that data source.
        columns: Spark SQL expressions that derive the declared columns that are stored differently, by column name.
        trim_trailing_spaces: Strip trailing spaces from all string columns, for data from a warehouse that ignores
            them in comparisons. This prevents predicate pushdown on the trimmed columns.
    """

    path: str | None = None
    table: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    trim_trailing_spaces: bool = False

    def __post_init__(self) -> None:
        if (self.path and self.table) or not (self.path or self.table or self.options):
            raise ValueError(
                "a location needs either a path, a table, or the options of a data source"
            )

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the raw data, without column mapping or trimming."""
        reader = spark.read.options(**self.options)
        if self.table:
            return reader.table(self.table)
        if (
            self.format == "parquet"
            and not self.options
            and (version := files.file_version(spark, self.path))
        ):
            reader = reader.schema(_parquet_schema(spark, self.path, version))
        return reader.format(self.format).load(self.path)

    def adapt(self, raw_df: DataFrame) -> DataFrame:
        """Apply the column mapping and trim trailing spaces, if configured."""
        df = (
            raw_df.withColumns(
                {name: F.expr(sql) for name, sql in self.columns.items()}
            )
            if self.columns
            else raw_df
        )
        if self.trim_trailing_spaces:
            df = df.withColumns(
                {
                    name: F.rtrim(quoted(name))
                    for name, dtype in df.dtypes
                    if dtype == "string"
                }
            )
        return df


InputLocation = str | os.PathLike | Location | DataFrame


class Inputs:
    """The input tables of a run. Each is opened once and reused across reads."""

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, InputLocation | Sequence[InputLocation]],
    ) -> None:
        self.spark = spark
        self._places = locations
        self._opened: dict[str, list[tuple[DataFrame, bool]]] = {}

    def read(self, name: str, *columns: str, extra_columns: bool = False) -> DataFrame:
        """Return the given columns of a table (by default all declared columns), cast to their declared types.

        Args:
            extra_columns: Also return source columns that are not in the declared schema.

        Raises:
            SchemaError: A column is missing or has an incompatible type.
        """
        if name not in self._opened:
            self._opened[name] = [
                self._open(location) for location in self._locate(name)
            ]
        declared = SCHEMAS[name].names
        selected = list(columns or declared)
        dfs = []
        for df, is_text in self._opened[name]:
            extra = [
                quoted(column)
                for column in df.columns
                if extra_columns and column.lower() not in declared
            ]
            dfs.append(
                conform_to_schema(df, name, selected, is_text).selectExpr(
                    *selected, *extra
                )
            )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )

    def check(self, *names: str) -> None:
        """Validate table schemas up front, so a job that reads them late fails before writing any output."""
        for name in names:
            self.read(name)

    def replacing(self, name: str, df: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the table ``name`` replaced by ``df``."""
        replaced = Inputs(self.spark, {**self._places, name: df})
        replaced._opened = {
            table: opened for table, opened in self._opened.items() if table != name
        }
        return replaced

    def stream(self, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
        """Return a table as a stream with its declared schema; ``options`` are passed to the streaming source."""
        dfs = [
            self._open_stream(name, location, options or {})
            for location in self._locate(name)
        ]
        return reduce(DataFrame.unionByName, dfs)

    def _locate(self, name: str) -> list[Location | DataFrame]:
        if name not in self._places:
            raise LookupError(f"the source names no location for the table {name}")
        configured = self._places[name]
        locations = (
            configured if isinstance(configured, (list, tuple)) else [configured]
        )
        return [
            loc if isinstance(loc, (Location, DataFrame)) else Location(os.fspath(loc))
            for loc in locations
        ]

    def _open(self, location: Location | DataFrame) -> tuple[DataFrame, bool]:
        if isinstance(location, DataFrame):
            return location, False
        return (
            location.adapt(location.load(self.spark)),
            location.format in _TEXT_FORMATS,
        )

    def _open_stream(
        self, name: str, location: Location | DataFrame, options: Mapping[str, str]
    ) -> DataFrame:
        declared = SCHEMAS[name]
        if isinstance(location, DataFrame):
            return conform_to_schema(location, name, declared.names).select(
                *declared.names
            )
        reader = self.spark.readStream.options(**{**options, **location.options})
        if location.table:
            df = reader.table(location.table)
        else:
            schema = self._stream_schema(declared, location)
            df = (
                reader.format(location.format)
                .schema(schema)
                .load(files.to_stream_path(self.spark, location.path))
            )
        is_text = location.format in _TEXT_FORMATS
        return conform_to_schema(
            location.adapt(df), name, declared.names, is_text
        ).select(*declared.names)

    def _stream_schema(self, declared: StructType, location: Location) -> StructType:
        """Return the declared schema, or the inferred one if existing files differ from it or columns are mapped.

        A file stream would fill a missing column with nulls, so such files are read with their own schema and then
        cast or rejected like any other input.
        """
        try:
            inferred = location.load(self.spark).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return declared
            raise
        return (
            declared
            if not location.columns and all(column in inferred for column in declared)
            else inferred
        )


Source = (
    str | os.PathLike | Mapping[str, InputLocation | Sequence[InputLocation]] | Inputs
)


def get_input_paths(folder: str | os.PathLike) -> dict[str, str]:
    """Map each input's logical name to its ``<name>.parquet`` path in ``folder``."""
    return {name: files.join(os.fspath(folder), f"{name}.parquet") for name in SCHEMAS}


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Return the input tables for a job's source.

    A source is a folder of ``<name>.parquet`` tables, or a mapping from logical names to paths, locations or
    DataFrames. If a name maps to several of those, they are unioned by column name.
    """
    if isinstance(source, Inputs):
        return source
    return Inputs(
        spark, source if isinstance(source, Mapping) else get_input_paths(source)
    )
