"""Tests that streams match their SQL definitions across micro-batches, restarts and failures, in any arrival order."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from funnelbook import Location, streaming
from funnelbook.jobs import JOBS
from funnelbook.sources.tables import StoredTable
from funnelbook.streaming import Pace
from tests.support import (
    assert_matches_definition,
    interrupted_at_write,
    read_rows,
    collect_sorted_rows,
    version,
    write_rows,
    write_tables,
)

# Input table and number of writes per micro-batch for each stream.
STREAMS = {
    "stream_deal_state": ("raw_deals", 1),
    "stream_stage_crosstab": ("raw_deals", 3),
    "stream_orphan_monitor": ("raw_deals", 2),
    "stream_ledger_daily_totals": ("ledger", 2),
}
STREAM_VIEWS = dict(
    zip(
        STREAMS,
        [
            "live_deal_state",
            "live_stage_crosstab",
            "live_orphan_counts",
            "live_ledger_totals",
        ],
    )
)
FAILURE_POINTS = [
    (name, writes + step)
    for name, (_, writes) in STREAMS.items()
    for step in range(1, writes + 1)
]


@pytest.mark.parametrize(("name", "failing_write"), FAILURE_POINTS)
def test_stream_resumes_after_second_batch_fails(
    spark, data_dir, tmp_path, monkeypatch, name, failing_write
):
    sample_dir = data_dir / "sf0.001"
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    table, _ = STREAMS[name]
    rows = read_rows(sample_dir, table)
    rows += rows[::5]
    random.Random(failing_write).shuffle(rows)
    lookups = {
        lookup: read_rows(sample_dir, lookup)
        for lookup in ("stages", "label_rules", "subsidiaries")
    }
    write_tables(landing_dir, **lookups, **{table: rows[0::3]})
    write_rows(landing_dir, table, rows[1::3])

    with interrupted_at_write(monkeypatch, failing_write), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        JOBS[name](spark, landing_dir, output=output_dir, pace=Pace(files_per_batch=1))
    write_rows(landing_dir, table, rows[2::3])
    result_df = JOBS[name](
        spark, landing_dir, output=output_dir, pace=Pace(files_per_batch=1)
    )
    assert_matches_definition(result_df, name, landing_dir)
    assert collect_sorted_rows(
        spark.newSession().table(STREAM_VIEWS[name])
    ) == collect_sorted_rows(result_df.drop("orphan_share"))

    if name == "stream_orphan_monitor":
        quarantine_df = StoredTable(
            spark, str(output_dir / "orphan_monitor" / "quarantine")
        ).read()
        assert (
            quarantine_df.count()
            == sum(
                orphan_count
                for (orphan_count,) in collect_sorted_rows(result_df, "orphan_count")
            )
            > 0
        )
        assert collect_sorted_rows(
            spark.newSession().table("live_orphans")
        ) == collect_sorted_rows(quarantine_df)


def test_crosstab_removes_deal_from_previous_stage_count(spark, data_dir, tmp_path):
    stages = [
        row
        for row in read_rows(data_dir / "sf0.001", "stages")
        if row["pipeline_label"] == "NW | ACQ"
    ][:2]
    landing_dir = tmp_path / "in"
    write_tables(
        landing_dir,
        stages=stages,
        label_rules=read_rows(data_dir / "sf0.001", "label_rules"),
    )

    def ingest_and_get_counts(record: dict):
        write_rows(landing_dir, "raw_deals", [record])
        counts_df = streaming.stream_stage_crosstab(
            spark, landing_dir, output=tmp_path / "out"
        )
        return collect_sorted_rows(counts_df, "stage_label", "deal_count")

    first_stage, second_stage = stages
    assert ingest_and_get_counts(version(1, "2025-01-01", first_stage["stage_id"])) == [
        (first_stage["stage_label"], 1)
    ]
    assert ingest_and_get_counts(
        version(1, "2025-01-03", second_stage["stage_id"])
    ) == [(second_stage["stage_label"], 1)]
    assert (
        ingest_and_get_counts(
            version(1, "2025-01-04", second_stage["stage_id"], is_archived="true")
        )
        == []
    )
    assert (
        ingest_and_get_counts(version(1, "2025-01-02", first_stage["stage_id"])) == []
    )


def test_stream_starts_on_empty_directory_and_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    (tmp_path / "raw_deals.parquet").mkdir()
    assert streaming.stream_deal_state(spark, tmp_path).count() == 0
    assert spark.conf.getAll == original_conf


def test_stream_processes_late_file_with_old_modification_time(spark, tmp_path):
    landing_dir = tmp_path / "in"
    write_rows(landing_dir, "raw_deals", [version(1, "2025-01-01", "a")])
    streaming.stream_deal_state(spark, landing_dir, output=tmp_path / "out")
    write_rows(landing_dir, "raw_deals", [version(2, "2020-01-01", "a")])
    os.utime(max(landing_dir.glob("*/*.parquet")), (1, 1))
    assert (
        streaming.stream_deal_state(spark, landing_dir, output=tmp_path / "out").count()
        == 2
    )


def test_stream_reads_catalog_table_and_uses_rocksdb_state_store(
    spark, data_dir, tmp_path
):
    spark.read.parquet(
        str(data_dir / "sf0.001" / "raw_deals.parquet")
    ).write.saveAsTable("landed_deals")
    deal_state_df = streaming.stream_deal_state(
        spark, {"raw_deals": Location(table="landed_deals")}, output=tmp_path
    )
    assert_matches_definition(deal_state_df, "stream_deal_state", data_dir / "sf0.001")
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "deal_state" / "checkpoint" / "offsets" / "0").read_text()
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    (landing_dir / "raw_deals.parquet").mkdir(parents=True)
    with ThreadPoolExecutor() as executor:
        stream_future = executor.submit(
            streaming.stream_deal_state,
            spark,
            landing_dir,
            output_dir,
            Pace(interval="1 second"),
        )
        try:
            for batch_id in range(2):
                # Stage the file elsewhere and hard-link it in so the stream never reads a partially written file.
                write_rows(
                    tmp_path,
                    "raw_deals",
                    [version(1, f"2025-01-0{batch_id + 1}", f"stage {batch_id}")],
                )
                staged_file = max((tmp_path / "raw_deals.parquet").iterdir())
                os.link(
                    staged_file, landing_dir / "raw_deals.parquet" / staged_file.name
                )
                commit_file, deadline = (
                    output_dir
                    / "deal_state"
                    / "checkpoint"
                    / "commits"
                    / str(batch_id),
                    time.time() + 120,
                )
                while not (
                    commit_file.exists()
                    or stream_future.done()
                    or time.time() > deadline
                ):
                    time.sleep(0.1)
                assert collect_sorted_rows(
                    spark.newSession().table("live_deal_state"), "stage_id"
                ) == [(f"stage {batch_id}",)]
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(
        stream_future.result(), "stage_id", "delivery_count"
    ) == [("stage 1", 2)]
