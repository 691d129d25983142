"""Test helpers for building small input tables and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from funnelbook.definitions import load_sql_definition
from funnelbook.operators.joins import LOOKUP_BYTES_SETTING
from funnelbook.operators.skew import HOT_KEY_ROWS_SETTING
from funnelbook.sources.schemas import SCHEMAS
from funnelbook.sources.tables import StoredTable

# Force large-data code paths on small tables: no broadcasts, a low hot-key threshold and no partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    LOOKUP_BYTES_SETTING: "-1",
    HOT_KEY_ROWS_SETTING: "8",
}

LABEL_RULES = [
    {
        "label": label,
        "kind": kind,
        "display_name": name,
        "stage_group": group,
        "stage_group_order": order,
    }
    for label, kind, name, group, order in [
        ("NW | A", "pipeline", "Alpha", "", 0),
        ("NW | B", "pipeline", "Beta", "", 0),
        ("Intake", "stage", "Intake", "Start", 1),
        ("Old Intake", "stage", "Intake", "Start", 1),
        ("Delivered", "stage", "Delivered", "Close / Member", 13),
        ("Lost", "excluded", "Lost", "", 0),
    ]
]


def stage(stage_id: str, label: str | None, **columns) -> dict:
    """Build a row for an open stage in the 'Alpha' funnel."""
    row = {
        "pipeline_id": "a",
        "pipeline_label": "NW | A",
        "display_order": 0,
        "is_closed": "false",
        "probability": 0.5,
    }
    return {**row, "stage_id": stage_id, "stage_label": label, **columns}


def make_deal(deal_id: int, **columns) -> dict:
    """Build a curated deal row that qualifies for reporting."""
    return {"deal_id": deal_id, "deal_name": f"Deal {deal_id}", **columns}


def version(
    deal_id: int | None, modified_at: str | None, stage_id: str | None, **columns
) -> dict:
    """Build a raw deal version from the incremental extract. ``extracted_at`` defaults to ``modified_at``."""
    row = {"extract_kind": "incr", "extracted_at": modified_at or "2025-01-01"}
    return {
        **row,
        "deal_id": deal_id,
        "modified_at": modified_at,
        "stage_id": stage_id,
        **columns,
    }


def make_ledger_line(line_id: int, **columns) -> dict:
    """Build a ledger line for a posted cash sale."""
    return {
        "line_id": line_id,
        "loaded_at": "2025-01-01",
        "source_type": "CashSale",
        "is_posting": 1,
        **columns,
    }


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value


def write_rows(folder: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a table. Missing columns are null; dates and decimals may be passed as strings."""
    schema = to_arrow_schema(SCHEMAS[name])
    typed_rows = [
        {
            column: _coerce_value(value, schema.field(column).type)
            for column, value in row.items()
        }
        for row in rows
    ]
    path = folder / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(typed_rows, schema),
        path / f"part-{len(list(path.iterdir())):03d}.parquet",
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables and return the folder as a source path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder, name, tables.pop(name, []))
    assert not tables, f"no such tables: {list(tables)}"
    return str(folder)


def read_rows(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view of every input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_sql_definition(name: str, folder: Path | str) -> list[tuple]:
    """Run the named SQL definition in DuckDB and return its rows."""
    return connect_duckdb(folder).sql(load_sql_definition(name)).fetchall()


def _nulls_first(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_nulls_first
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point values only."""
    actual = sorted(actual, key=_nulls_first)
    expected = sorted(expected, key=_nulls_first)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, abs_tol=1e-12)
            )
            assert a == b or is_close, f"{actual_row} != {expected_row}"


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, folder: Path | str
) -> None:
    """Assert that a result's columns, types and rows match the named SQL definition."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect_duckdb(folder).sql(load_sql_definition(name)).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _items(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _capture_executions(spark: SparkSession, action: Callable[[], object]) -> list:
    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        return _items(store.executionsList(max(store.executionsCount() - 200, 0), 200))

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    return [
        execution
        for execution in get_recent_executions()
        if execution.executionId() > last_id
    ]


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Return the physical plan of every query that Spark executes during ``action``."""
    return [
        execution.physicalPlanDescription()
        for execution in _capture_executions(spark, action)
    ]


def get_shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in a plan from :func:`capture_executed_plans`."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle records written during ``action``."""
    store = spark._jsparkSession.sharedState().statusStore()
    total = 0
    for execution in _capture_executions(spark, action):
        metric_ids = {
            m.accumulatorId()
            for m in _items(execution.metrics())
            if m.name() == "shuffle records written"
        }
        values = _items(store.executionMetrics(execution.executionId()).toList())
        total += sum(
            int(value._2().replace(",", ""))
            for value in values
            if value._1() in metric_ids
        )
    return total


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Interrupted(Exception):
    """Raised to simulate a mid-job failure."""


@contextmanager
def interrupted_at_write(monkeypatch, number: int):
    """Fail write ``number`` (counted across all tables), leaving its files without a ``_SUCCESS`` marker."""
    original_write = StoredTable._write
    written_paths = []

    def failing_write(table: StoredTable, *args) -> None:
        original_write(table, *args)
        written_paths.append(table.path)
        if len(written_paths) == number:
            (Path(table.path) / table.live_writes[-1].folder / "_SUCCESS").unlink()
            raise Interrupted

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_write", failing_write)
        yield
