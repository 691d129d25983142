"""Loads produce the same tables regardless of batching, reruns or interruptions."""

import os
import random
from contextlib import suppress
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from funnelbook import SchemaError, open_inputs
from funnelbook.plans import history, loads
from funnelbook.plans.ledger.lines import with_month_and_digest
from funnelbook.plans.loads.ledger import LineTable
from funnelbook.sources.deliveries import iter_deliveries
from funnelbook.sources.file_log import FileLog
from funnelbook.sources.inputs import get_input_paths
from funnelbook.sources.schemas import SCHEMAS
from funnelbook.sources.tables import StoredTable
from tests.support import (
    Interrupted,
    assert_matches_definition,
    assert_same_rows,
    capture_executed_plans,
    interrupted_at_write,
    make_ledger_line,
    collect_sorted_rows,
    settings,
    get_shuffled_columns,
    count_shuffled_rows,
    stage,
    version,
    write_rows,
    write_tables,
)

DEAL_EXTRACTS = [
    version(
        1, "2025-01-10", "snapshot", extract_kind="full", extracted_at="2025-02-01"
    ),
    version(1, "2025-01-05", "late and older", extracted_at="2025-03-01"),
    version(2, "2025-01-10", "deleted", is_archived="true"),
    version(2, "2025-01-05", "late and older", extracted_at="2025-03-01"),
    version(3, "2025-01-10", "deleted", is_archived="true"),
    version(3, "2025-03-10", "restored"),
    version(None, "2025-01-10", "no id"),
    version(None, "2025-01-10", "no id"),
]

LEDGER_EXTRACTS = [
    make_ledger_line(1, gl_date="2025-01-31", amount=1, loaded_at="2025-02-01"),
    make_ledger_line(1, gl_date="2025-01-31", amount=1, loaded_at="2025-02-02"),
    make_ledger_line(1, gl_date="2025-01-31", amount=1, loaded_at="2025-05-01"),
    make_ledger_line(1, gl_date="2025-01-31", amount=20, loaded_at="2025-04-01"),
    make_ledger_line(2, description="x", loaded_at="2025-02-01"),
    make_ledger_line(2, description="x", loaded_at="2025-05-01"),
    make_ledger_line(2, line_description="x", loaded_at="2025-04-01"),
    make_ledger_line(2, description="x", line_description="", loaded_at="2025-04-01"),
]


def stored(spark, output, name):
    return (LineTable if name == "ledger_lines" else StoredTable)(
        spark, str(output / name)
    ).read()


@pytest.mark.parametrize("failing_write", [1, 4, 6])
def test_deal_upsert_resumes_after_interruption(
    spark, tmp_path, monkeypatch, failing_write
):
    tables = write_tables(tmp_path / "in", raw_deals=DEAL_EXTRACTS)
    output = tmp_path / "out"
    with interrupted_at_write(monkeypatch, failing_write), pytest.raises(Interrupted):
        loads.deal_extract_upsert(spark, tables, "month", output)
    current = loads.deal_extract_upsert(spark, tables, "month", output)
    assert collect_sorted_rows(current, "deal_id", "stage_id") == [
        (1, "snapshot"),
        (3, "restored"),
    ]
    assert (
        collect_sorted_rows(stored(spark, output, "rows_without_id"), "stage_id")
        == [("no id",)] * 2
    )


def test_deal_upsert_rerun_processes_only_new_files(spark, tmp_path):
    tables = write_tables(tmp_path / "in", raw_deals=DEAL_EXTRACTS)
    output = tmp_path / "out"
    loads.deal_extract_upsert(spark, tables, "month", output)
    paths_before = set(output.glob("*/*"))
    loads.deal_extract_upsert(spark, tables, "month", output)
    assert set(output.glob("*/*")) == paths_before

    write_rows(tmp_path / "in", "raw_deals", [version(1, "2025-01-20", "landed late")])
    assert_matches_definition(
        loads.deal_extract_upsert(spark, tables, "month", output),
        "deal_extract_upsert",
        tables,
    )
    assert len(set(output.glob("current_deals/*")) - paths_before) == 1
    assert stored(spark, output, "rows_without_id").count() == 2


@pytest.mark.parametrize(
    ("period", "rows_per_task"), [("year", 100), ("day", 100), ("quarter", 0)]
)
def test_ledger_load_deduplicates_and_partitions_by_month(
    spark, tmp_path, monkeypatch, period, rows_per_task
):
    monkeypatch.setattr("funnelbook.plans.loads.ledger._ROWS_PER_TASK", rows_per_task)
    tables = write_tables(tmp_path / "in", ledger=LEDGER_EXTRACTS)
    output = tmp_path / "out"
    totals = loads.ledger_incremental_load(spark, tables, period, output)
    assert collect_sorted_rows(totals, "gl_month", "line_count", "total_amount") == [
        (None, 3, None),
        ("2025-01", 2, 21),
    ]
    assert_matches_definition(totals, "ledger_incremental_load", tables)
    assert list(output.glob("ledger_lines/*/gl_month=2025-01/*.parquet"))


@pytest.mark.parametrize("rows_per_task", [1_000, 0])
def test_new_lines_are_shuffled_once_without_digest(
    spark, tmp_path, monkeypatch, rows_per_task
):
    def load_lines_from(start_id: int) -> None:
        write_rows(
            tmp_path,
            "ledger",
            [
                make_ledger_line(start_id + n, gl_date="2025-01-31")
                for n in range(1_000)
            ],
        )
        loads.ledger_incremental_load(spark, tmp_path, output=tmp_path / "out")

    monkeypatch.setattr("funnelbook.plans.loads.ledger._ROWS_PER_TASK", rows_per_task)
    plans = "".join(capture_executed_plans(spark, lambda: load_lines_from(0)))
    assert any(
        "line_description" in columns and "digest" not in columns
        for columns in get_shuffled_columns(plans)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert (
            1_000 <= count_shuffled_rows(spark, lambda: load_lines_from(1_000)) < 1_100
        )


@pytest.mark.parametrize("rows_per_task", [100, 0])
def test_ledger_load_deduplicates_with_null_skewed_and_reused_ids(
    spark, tmp_path, monkeypatch, either_size, rows_per_task
):
    monkeypatch.setattr("funnelbook.plans.loads.ledger._ROWS_PER_TASK", rows_per_task)
    day, next_day = "2025-01-15", "2025-01-16"
    null_key_rows = [make_ledger_line(None), make_ledger_line(None, amount=1)]
    hot_key_rows = [
        make_ledger_line(500, gl_date=day, amount=amount)
        for amount in [*range(10), *[0] * 10]
    ]
    at_watermarks = [
        *hot_key_rows,
        make_ledger_line(-3, gl_date=day),
        make_ledger_line(900, gl_date=day),
        make_ledger_line(900),
        make_ledger_line(None, gl_date=day),
    ]
    new_rows = [
        make_ledger_line(901, gl_date=day),
        make_ledger_line(901),
        make_ledger_line(7, gl_date=next_day),
        make_ledger_line(7, gl_date=day, description=""),
    ]
    cumulative_rows, first_load_times = [], {}
    for month, rows in enumerate([null_key_rows, at_watermarks, new_rows * 2], start=2):
        cumulative_rows += rows
        write_rows(
            tmp_path,
            "ledger",
            [row | {"loaded_at": f"2025-0{month}-01"} for row in cumulative_rows],
        )
        first_load_times = {
            str(row): (row["line_id"], datetime(2025, month, 1)) for row in rows
        } | first_load_times
    tables = write_tables(tmp_path)
    totals = loads.ledger_incremental_load(spark, tables, "month", tmp_path / "out")
    assert_matches_definition(totals, "ledger_incremental_load", tables)
    lines = stored(spark, tmp_path / "out", "ledger_lines")
    assert_same_rows(
        collect_sorted_rows(lines, "line_id", "loaded_at"), first_load_times.values()
    )
    assert collect_sorted_rows(lines) == collect_sorted_rows(
        with_month_and_digest(lines, SCHEMAS["ledger"].names)
    )


def test_ledger_load_resumes_and_allows_changing_batch_period(
    spark, tmp_path, monkeypatch
):
    tables = write_tables(tmp_path / "in", ledger=LEDGER_EXTRACTS)
    output = tmp_path / "out"
    with interrupted_at_write(monkeypatch, 2), pytest.raises(Interrupted):
        loads.ledger_incremental_load(spark, tables, "month", output)
    for period in ("month", "year"):
        totals = loads.ledger_incremental_load(spark, tables, period, output)
        assert_matches_definition(totals, "ledger_incremental_load", tables)


def test_late_arriving_older_duplicate_backdates_loaded_at(spark, tmp_path):
    for loaded_at in ("2025-03-01", "2025-02-01"):
        write_rows(
            tmp_path / "in",
            "ledger",
            [make_ledger_line(1, gl_date="2025-01-31", loaded_at=loaded_at)],
        )
        totals = loads.ledger_incremental_load(
            spark, tmp_path / "in", "month", tmp_path / "out"
        )
        assert collect_sorted_rows(totals, "line_count", "last_loaded_at") == [
            (1, datetime.fromisoformat(loaded_at))
        ]


def test_older_duplicate_writes_one_row_despite_interruption(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "in"
    output = tmp_path / "out"
    write_rows(
        landing_dir,
        "ledger",
        [
            make_ledger_line(n, gl_date="2025-01-31", loaded_at="2025-03-01")
            for n in range(3_000)
        ],
    )
    loads.ledger_incremental_load(spark, landing_dir, output=output)
    files_before = set(output.glob("ledger_lines*/**/*.parquet"))

    write_rows(
        landing_dir,
        "ledger",
        [
            make_ledger_line(7, gl_date="2025-01-31", loaded_at=f"2025-0{month}-01")
            for month in (2, 2, 4)
        ],
    )
    with interrupted_at_write(monkeypatch, 2), pytest.raises(Interrupted):
        loads.ledger_incremental_load(spark, landing_dir, output=output)
    loads.ledger_incremental_load(spark, landing_dir, output=output)
    new_files = set(output.glob("ledger_lines*/**/*.parquet")) - files_before
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1
    stats_by_load_time = (
        stored(spark, output, "ledger_lines")
        .groupBy("loaded_at")
        .agg(F.count("*"), F.max("line_id"))
    )
    assert collect_sorted_rows(stats_by_load_time) == [
        (datetime(2025, 2, 1), 1, 7),
        (datetime(2025, 3, 1), 2_999, 2_999),
    ]


def test_large_file_log_is_append_only_and_not_inlined_in_plans(spark, tmp_path):
    tables = write_tables(tmp_path / "the firm's [new] books", ledger=LEDGER_EXTRACTS)
    log_dir = tmp_path / "log"
    FileLog(spark, str(log_dir)).enter(list(range(100_000)))
    ledger = spark.read.parquet(f"{tables}/ledger.parquet".replace("[", "\\["))
    batches = []
    for _ in range(2):
        deliveries = iter_deliveries(
            ledger, F.lit("load"), "loaded_at", "year", str(log_dir)
        )
        assert (
            max(
                map(
                    len,
                    capture_executed_plans(spark, lambda: batches.extend(deliveries)),
                )
            )
            < 20_000
        )
    assert [batch.summary.size for batch in batches] == [len(LEDGER_EXTRACTS)]
    assert [
        pq.read_metadata(file).num_rows for file in sorted(log_dir.rglob("*.parquet"))
    ] == [100_000, 1]


def test_new_files_are_paginated_and_modified_files_are_reprocessed(spark, tmp_path):
    def collect_ids_by_batch() -> list[list[int]]:
        ledger = open_inputs(spark, tmp_path).read("ledger")
        batches = iter_deliveries(
            ledger,
            F.lit("load"),
            "loaded_at",
            "year",
            str(tmp_path / "log"),
            files_per_pass=2,
        )
        return [
            [line_id for (line_id,) in collect_sorted_rows(batch.rows, "line_id")]
            for batch in batches
        ]

    for i in range(5):
        write_rows(tmp_path, "ledger", [make_ledger_line(i)])
        os.utime(file := max(tmp_path.glob("ledger.parquet/*")), (i, i))
    assert collect_ids_by_batch() == [[0, 1], [2, 3], [4]]
    file.touch()
    assert collect_ids_by_batch() == [[4]]


@pytest.mark.parametrize("from_files", [True, False])
def test_null_id_rows_are_quarantined_once_regardless_of_batch_boundaries(
    spark, tmp_path, from_files
):
    def load_and_count_null_ids(period: str, *new_rows: dict) -> int:
        write_rows(tmp_path, "raw_deals", new_rows)
        raw = spark.read.parquet(str(tmp_path / "raw_deals.parquet"))
        source = {
            "raw_deals": (
                raw if from_files else spark.createDataFrame(raw.collect(), raw.schema)
            )
        }
        loads.deal_extract_upsert(spark, source, period, tmp_path / "out")
        return stored(spark, tmp_path / "out", "rows_without_id").count()

    assert (
        load_and_count_null_ids(
            "month", version(None, "2025-01-10", "a"), version(None, "2025-02-10", "a")
        )
        == 2
    )
    assert (
        load_and_count_null_ids(
            "month", version(1, "2025-01-05", "earlier in its month")
        )
        == 2
    )
    assert load_and_count_null_ids("year") == 2
    assert load_and_count_null_ids("year", version(None, "2025-01-10", "a")) == 3


LOAD_CASES = {
    "ledger": (loads.ledger_incremental_load, LEDGER_EXTRACTS, "ledger_lines"),
    "raw_deals": (loads.deal_extract_upsert, DEAL_EXTRACTS, "rows_without_id"),
}


@pytest.mark.parametrize("seed", range(2))
@pytest.mark.parametrize("table", LOAD_CASES)
def test_random_arrival_order_batching_and_interruptions_match_full_load(
    spark, tmp_path, monkeypatch, table, seed
):
    (job, rows, stored_table), rng = LOAD_CASES[table], random.Random(seed)
    rows = rng.sample(rows, len(rows))
    landing_dir = tmp_path / "in"
    output = tmp_path / "out"
    for delivery in range(3):
        write_rows(landing_dir, table, rows[delivery::3])
        with interrupted_at_write(monkeypatch, rng.randint(2, 6)), suppress(
            Interrupted
        ):
            job(spark, landing_dir, rng.choice(["year", "month", "day"]), output)
    assert collect_sorted_rows(
        job(spark, landing_dir, "year", output)
    ) == collect_sorted_rows(job(spark, landing_dir, "year", tmp_path / "fresh"))
    assert collect_sorted_rows(
        stored(spark, output, stored_table)
    ) == collect_sorted_rows(stored(spark, tmp_path / "fresh", stored_table))

    paths_before = set(output.rglob("*"))
    job(spark, landing_dir, "day", output)
    assert set(output.rglob("*")) == paths_before


def test_ledger_load_skips_processed_files_and_does_not_shuffle_stored_digests(
    spark, tmp_path
):
    tables = write_tables(tmp_path / "in", ledger=LEDGER_EXTRACTS)
    loads.ledger_incremental_load(spark, tables, output=tmp_path / "out")
    # Corrupt the processed file, preserving its size and mtime, so that rereading it would fail.
    [file] = tmp_path.glob("in/ledger.parquet/*")
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    write_rows(
        tmp_path / "in",
        "ledger",
        [make_ledger_line(9, gl_date="2025-01-01", loaded_at="2025-06-01")],
    )
    source = {
        "ledger": spark.read.schema(SCHEMAS["ledger"]).parquet(
            f"{tables}/ledger.parquet"
        )
    }
    plans = capture_executed_plans(
        spark,
        lambda: loads.ledger_incremental_load(spark, source, "day", tmp_path / "out"),
    )
    assert stored(spark, tmp_path / "out", "ledger_lines").count() == 6
    assert any(
        "BroadcastHashJoin LeftSemi" in plan for plan in plans
    ) and "SortMergeJoin" not in "".join(plans)


def test_batch_scans_only_files_in_its_period(spark, tmp_path):
    for year in (2023, 2024, 2025):
        write_rows(
            tmp_path, "ledger", [make_ledger_line(year, loaded_at=f"{year}-06-01")]
        )
    for i, file in enumerate(sorted(tmp_path.glob("*/*.parquet"))):
        os.utime(file, (i, i))

    for batch in iter_deliveries(
        open_inputs(spark, tmp_path).read("ledger"), F.lit("load"), "loaded_at", "year"
    ):
        assert len(batch.rows.collect()) == 1
        scan = batch.rows._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numFiles").value() == 1


def test_load_accepts_multiple_source_paths(spark, tmp_path):
    tables = write_tables(tmp_path, ledger=LEDGER_EXTRACTS)
    totals = loads.ledger_incremental_load(
        spark, {"ledger": [f"{tables}/ledger.parquet"] * 2}
    )
    assert_matches_definition(totals, "ledger_incremental_load", tables)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.ledger_incremental_load, "ledger"),
        (loads.deal_extract_upsert, "raw_deals"),
        (loads.raw_deal_validation, "raw_deals"),
    ],
)
def test_missing_column_raises_schema_error_before_any_write(
    spark, data_dir, tmp_path, job, table
):
    input_paths = get_input_paths(data_dir / "sf0.001")
    with pytest.raises(SchemaError, match="amount"):
        job(
            spark,
            input_paths
            | {table: spark.read.parquet(input_paths[table]).drop("amount")},
            output=tmp_path,
        )
    assert not list(tmp_path.iterdir())


def test_unknown_period_raises_value_error(spark, tmp_path):
    with pytest.raises(ValueError, match="fortnight"):
        loads.ledger_incremental_load(
            spark, write_tables(tmp_path, ledger=LEDGER_EXTRACTS), "fortnight"
        )


def test_validation_quarantines_raw_values_and_overwrites_both_tables(spark, tmp_path):
    # The malformed amount and flag are synthetic test values.
    records = [
        version(1, "2025-01-01", "s", amount=" 9.5", is_closed_won="True"),
        version(2, "2025-01-01", "s", amount=" ", is_closed_won=""),
        version(3, "2025-01-01", "s", amount="$9", is_closed_won="yes"),
        version(4, "2025-01-01", "s", amount="9", is_closed_won="yes"),
        version(None, None, None, amount="$9"),
    ]
    tables = write_tables(
        tmp_path / "in", raw_deals=records, stages=[stage("s", "A")] * 2
    )
    output = tmp_path / "out"
    for _ in range(2):
        assert loads.raw_deal_validation(spark, tables, output).count() == len(records)
    accepted = stored(spark, output, "accepted_deals")
    quarantined = stored(spark, output, "quarantined_deals")
    assert collect_sorted_rows(accepted, "amount", "is_closed_won") == [
        (None, None),
        (Decimal("9.50"), 1),
    ]
    assert collect_sorted_rows(quarantined, "problem", "amount") == [
        ("bad_amount", "$9"),
        ("bad_flag", "9"),
        ("no_deal_id", "$9"),
    ]


def test_stage_history_is_overwritten_and_reentry_starts_new_interval(spark, tmp_path):
    stage_events = [("01", "a"), ("02", "a"), ("03", "a"), ("03", "b"), ("10", "a")]
    versions = [
        version(1, f"2025-12-{day}", stage_id) for day, stage_id in stage_events
    ]
    tables = write_tables(tmp_path / "in", raw_deals=versions)
    for _ in range(2):
        history.deal_stage_history(spark, tables, output=tmp_path / "out")
    intervals = collect_sorted_rows(
        stored(spark, tmp_path / "out", "stage_history"),
        "stay_number",
        "stage_id",
        "days_in_stage",
    )
    assert intervals == [(1, "a", 2), (2, "b", 7), (3, "a", 22)]
