"""Tests that compaction of small parts in append-only tables is transparent to readers and loads."""

import math
import random

import pyarrow.parquet as pq
import pytest

from funnelbook import streaming
from funnelbook.plans import loads
from funnelbook.sources.appending import (
    COMPACTED_BYTES_SETTING,
    SMALL_PARTS_SETTING,
    AppendOnlyTable,
    count_parts_to_compact,
)
from funnelbook.sources.tables import StoredTable
from tests.support import (
    Interrupted,
    assert_matches_definition,
    interrupted_at_write,
    make_ledger_line,
    collect_sorted_rows,
    settings,
    version,
    write_rows,
    write_tables,
)


@pytest.fixture
def merging_often(spark):
    with settings(spark, {SMALL_PARTS_SETTING: "2"}):
        yield


def get_live_write_extents(spark, path) -> list[str]:
    return [write.extent for write in StoredTable(spark, str(path)).live_writes]


@pytest.mark.parametrize(
    ("sizes", "count"),
    [
        ([1, 1, 1], 0),
        ([1, 1, 1, 1], 4),
        ([3, 1, 1, 1], 4),
        ([4, 1, 1, 1], 3),
        ([27, 9, 3, 1], 2),
        ([0, 0, 0, 0], 4),
    ],
)
def test_compacts_part_once_later_parts_reach_its_size(sizes, count):
    assert count_parts_to_compact(sizes, 4) == count


@pytest.mark.parametrize("spread", [0, 3])
def test_compaction_bounds_part_count_and_write_amplification(spread):
    rng = random.Random(0)
    sizes = []
    rewritten_bytes = 0
    n_batches = 100_000
    for _ in range(n_batches):
        if count := count_parts_to_compact(sizes, 32):
            sizes[-count:] = [sum(sizes[-count:])]
            rewritten_bytes += sizes[-1]
        sizes.append(int(1_000 * rng.lognormvariate(0, spread)))
        assert len(sizes) <= 32
    assert rewritten_bytes < sum(sizes) * math.log2(n_batches)


def test_compaction_preserves_rows_names_and_views_and_skips_large_parts(
    spark, tmp_path, merging_often
):
    large_df = spark.range(0, 20_000, 1, 1)
    small_df = spark.range(-1, 0, 1, 1)
    with settings(spark, {COMPACTED_BYTES_SETTING: "10000"}):
        table = AppendOnlyTable(spark, str(tmp_path))
        table.append("large", large_df)
        table.append("a", small_df)
        earlier_view = table.share("appended_rows")
        for name in ("b", "c", "a", "2", "large"):
            AppendOnlyTable(spark, str(tmp_path)).append(name, small_df)

    reopened = StoredTable(spark, str(tmp_path))
    assert (
        get_live_write_extents(spark, tmp_path) == ["part", "since", "part"]
        and reopened.live_writes[0].number == 1
    )
    assert collect_sorted_rows(reopened.read()) == [(-1,)] * 4 + collect_sorted_rows(
        large_df
    )
    assert collect_sorted_rows(reopened.read("2")) == [(-1,)]
    assert earlier_view.count() == 20_001 and len(reopened.unused_folders()) == 4


@pytest.mark.parametrize("failing_write", [3, 4])
def test_ledger_load_recovers_from_failure_during_or_after_compaction(
    spark, tmp_path, monkeypatch, merging_often, failing_write
):
    ledger_lines = [
        make_ledger_line(
            line_id, gl_date=gl_date, amount=line_id, loaded_at=f"2025-02-0{load_day}"
        )
        for load_day in (1, 2, 3)
        for line_id, gl_date in [
            (0, "2024-12-31"),
            (load_day, f"2025-01-{30 - load_day}"),
            (10 + load_day, None),
        ]
    ]
    tables = write_tables(tmp_path / "in", ledger=ledger_lines)
    output = tmp_path / "out"
    with interrupted_at_write(monkeypatch, failing_write), pytest.raises(Interrupted):
        loads.ledger_incremental_load(spark, tables, "day", output)
    totals = loads.ledger_incremental_load(spark, tables, "day", output)

    assert_matches_definition(totals, "ledger_incremental_load", tables)
    assert get_live_write_extents(spark, output / "ledger_lines") == ["since", "part"]
    assert spark.newSession().table("ledger_lines").count() == 7
    compacted_folder = (
        StoredTable(spark, str(output / "ledger_lines")).live_writes[0].folder
    )
    [january_file] = output.glob(
        f"ledger_lines/{compacted_folder}/gl_month=2025-01/*.parquet"
    )
    assert pq.ParquetFile(january_file).read()["line_id"].to_pylist() == [2, 1]


@pytest.mark.parametrize("failing_write", [5, 7])
@pytest.mark.parametrize(
    ("name", "appended"),
    [
        ("stream_ledger_daily_totals", "ledger_daily/lines"),
        ("stream_orphan_monitor", "orphan_monitor/quarantine"),
    ],
)
def test_stream_replays_batch_that_triggered_compaction(
    spark, tmp_path, monkeypatch, merging_often, name, appended, failing_write
):
    landing = tmp_path / "in"
    output = tmp_path / "out"
    job = getattr(streaming, name)
    for batch_id in range(3):
        sales = [
            make_ledger_line(line_id, gl_date="2025-01-01", subsidiary_id=1, amount=1)
            for line_id in (batch_id, 9)
        ]
        write_rows(landing, "ledger", sales)
        write_rows(landing, "raw_deals", [version(batch_id, "2025-01-01", "unknown")])
    write_tables(landing, subsidiaries=[{"subsidiary_id": 1, "subsidiary_name": "NW"}])

    pace = streaming.Pace(files_per_batch=1)
    with interrupted_at_write(monkeypatch, failing_write), pytest.raises(
        Exception, match="Interrupted"
    ):
        job(spark, landing, output=output, pace=pace)
    assert_matches_definition(
        job(spark, landing, output=output, pace=pace), name, landing
    )
    assert get_live_write_extents(spark, output / appended) == ["since", "part"]
    assert StoredTable(spark, str(output / appended)).read().count() == 3 + (
        "ledger" in name
    )
