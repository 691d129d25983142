"""Tests for reading batch-loaded and streaming tables by view name from another Spark session."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from funnelbook.operators.merging import KeyedTable
from funnelbook.plans import loads
from tests.support import (
    Interrupted,
    assert_matches_definition,
    interrupted_at_write,
    make_ledger_line,
    physical_plan,
    collect_sorted_rows,
    version,
    write_rows,
    write_tables,
)


def test_keyed_view_returns_latest_rows_as_of_last_share(spark, tmp_path):
    schema = StructType.fromDDL("`the key` int, newest string")
    reader_session = spark.newSession()
    table = KeyedTable(
        spark, str(tmp_path / "the firm's table"), ["the key"], schema, most_parts=3
    )
    expected = {}
    table.share("keyed_rows")
    for batch_id, batch in enumerate(
        [{1: "a", 2: "a", None: "a"}, {None: "b", 1: "b"}, {1: None}, {3: "d"}]
    ):
        table.upsert(
            f"batch-{batch_id}",
            spark.createDataFrame(list(batch.items()), schema).coalesce(1),
        )
        assert sorted(
            collect_sorted_rows(reader_session.table("keyed_rows")), key=str
        ) == sorted(expected.items(), key=str)
        table.share("keyed_rows")
        expected |= batch
    assert collect_sorted_rows(reader_session.table("keyed_rows")) == [
        (None, "b"),
        (1, None),
        (2, "a"),
        (3, "d"),
    ]


def test_partial_deal_load_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    reader_session = spark.newSession()
    write_tables(
        landing_dir,
        raw_deals=[version(deal_id, "2025-01-10", "first") for deal_id in (1, 2, 3)],
    )
    loads.deal_extract_upsert(spark, landing_dir, "month", output_dir)

    updates = [
        version(1, "2025-02-10", "moved"),
        version(2, "2025-03-10", "first", is_archived="true"),
    ]
    write_rows(landing_dir, "raw_deals", updates)
    with interrupted_at_write(monkeypatch, 2), pytest.raises(Interrupted):
        loads.deal_extract_upsert(spark, landing_dir, "month", output_dir)
    assert (
        collect_sorted_rows(reader_session.table("current_deals"), "stage_id")
        == [("first",)] * 3
    )

    loads.deal_extract_upsert(spark, landing_dir, "month", output_dir)
    assert collect_sorted_rows(
        reader_session.table("current_deals"), "deal_id", "stage_id"
    ) == [(1, "moved"), (3, "first")]
    assert_matches_definition(
        reader_session.table("current_deals"), "deal_extract_upsert", landing_dir
    )


def test_ledger_view_applies_corrections_and_prunes_month_partitions(spark, tmp_path):
    def load_and_read_ledger(*new_lines: dict):
        write_rows(tmp_path / "in", "ledger", new_lines)
        loads.ledger_incremental_load(spark, tmp_path / "in", output=tmp_path / "out")
        return spark.newSession().table("ledger_lines")

    empty_df = load_and_read_ledger()
    assert empty_df.count() == 0
    assert sorted(
        load_and_read_ledger(make_ledger_line(1, loaded_at="2025-03-01")).dtypes
    ) == sorted(empty_df.dtypes)
    lines_df = load_and_read_ledger(
        make_ledger_line(1, loaded_at="2025-02-01"),
        make_ledger_line(2, gl_date="2025-01-31", loaded_at="2025-04-01"),
    )
    assert collect_sorted_rows(lines_df, "line_id", "gl_month", "loaded_at") == [
        (1, None, datetime(2025, 2, 1)),
        (2, "2025-01", datetime(2025, 4, 1)),
    ]
    assert "PartitionFilters: [isnotnull(gl_month" in physical_plan(
        lines_df.filter("gl_month = '2025-01'")
    )
