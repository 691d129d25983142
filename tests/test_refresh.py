"""Tests for refreshing curated deals and the deal matrix from raw extracts. The malformed values are synthetic."""

from datetime import datetime

import pytest

from funnelbook import SchemaError
from funnelbook.plans import loads
from funnelbook.sources.inputs import get_input_paths
from funnelbook.sources.tables import StoredTable
from tests.support import (
    LABEL_RULES,
    Interrupted,
    make_deal,
    interrupted_at_write,
    collect_sorted_rows,
    stage,
    version,
    write_rows,
    write_tables,
)

STAGES = [
    stage("open", "Intake"),
    stage("next", "Delivered"),
    stage("lost", "Lost", is_closed="true", probability=0),
]
CURATED_DEAL = {
    "stage_id": "open",
    "stage_entered_at": "2024-06-01",
    "amount": 5,
    "owner_id": 7,
}


def make_matching_version(deal_id: int, day: int, stage_id: str, **overrides) -> dict:
    """Build a January 2025 deal version whose defaults match the curated deal."""
    columns = {"deal_name": f"Deal {deal_id}", "amount": "5", **overrides}
    return version(deal_id, f"2025-01-{day:02d}", stage_id, **columns)


@pytest.fixture
def tables(tmp_path) -> str:
    deals = [
        make_deal(deal_id, **CURATED_DEAL, is_closed_lost=int(deal_id == 3))
        for deal_id in range(1, 9)
    ]
    versions = [
        make_matching_version(2, 1, "open", amount=" 5.0 "),
        make_matching_version(3, 1, "open", amount=None),
        *(
            make_matching_version(4, day, stage_id)
            for day, stage_id in [(1, "lost"), (2, "open"), (3, "lost"), (4, "lost")]
        ),
        make_matching_version(5, 1, "next"),
        *[make_matching_version(5, 2, "next", amount="$9")] * 2,
        make_matching_version(6, 1, "open", is_archived="true"),
        make_matching_version(7, 1, "deleted stage", is_archived="true"),
        make_matching_version(
            8, 1, "open", is_archived="true", extracted_at="2025-03-01"
        ),
        make_matching_version(8, 2, "open", deal_name="deal 8", is_archived="True"),
        make_matching_version(10, 6, "next", is_closed_won="TRUE"),
        make_matching_version(11, 1, "open", is_closed_won="yes"),
        make_matching_version(12, 1, "open", is_archived="true"),
        version(None, "2025-01-01", "open"),
    ]
    return write_tables(
        tmp_path / "in",
        deals=deals,
        raw_deals=versions,
        stages=STAGES,
        label_rules=LABEL_RULES,
    )


def get_matrix_deal_ids(spark) -> list[int]:
    matrix = spark.newSession().table("deal_matrix")
    return [
        deal_id
        for (deal_id,) in collect_sorted_rows(
            matrix.filter("deal_id IS NOT NULL"), "deal_id"
        )
    ]


def test_each_refresh_action_produces_expected_column_values(
    spark, tables, tmp_path, either_size
):
    refreshed = loads.curated_deal_refresh(spark, tables, output=tmp_path / "out")
    columns = (
        "deal_id",
        "refresh_action",
        "stage_id",
        "stage_entered_at",
        "amount",
        "is_closed_lost",
        "owner_id",
    )
    original_entered_at = datetime(2024, 6, 1)
    assert collect_sorted_rows(refreshed, *columns) == [
        (1, "unchanged", "open", original_entered_at, 5, 0, 7),
        (2, "unchanged", "open", original_entered_at, 5, 0, 7),
        (3, "updated", "open", original_entered_at, None, 1, 7),
        (4, "updated", "lost", datetime(2025, 1, 3), 5, 1, 7),
        (5, "held", "open", original_entered_at, 5, 0, 7),
        (8, "updated", "open", original_entered_at, 5, 0, 7),
        (10, "inserted", "next", datetime(2025, 1, 6), 5, 0, None),
    ]
    held_versions = StoredTable(spark, str(tmp_path / "out" / "held_versions")).read()
    assert collect_sorted_rows(
        held_versions, "deal_id", "problem", "amount", "extract_kind"
    ) == [
        (5, "bad_amount", "$9", "incr"),
        (7, "unknown_stage", "5", "incr"),
        (11, "bad_flag", "5", "incr"),
    ]
    assert get_matrix_deal_ids(spark) == [1, 2, 3, 5, 8, 10]


def test_refresh_is_idempotent_except_for_refresh_action(spark, data_dir):
    input_paths = get_input_paths(data_dir / "sf0.01")
    first_run = loads.curated_deal_refresh(spark, input_paths)
    second_run = loads.curated_deal_refresh(spark, input_paths | {"deals": first_run})
    assert collect_sorted_rows(
        second_run.drop("refresh_action")
    ) == collect_sorted_rows(first_run.drop("refresh_action"))
    assert set(collect_sorted_rows(first_run, "refresh_action")) - set(
        collect_sorted_rows(second_run, "refresh_action")
    ) == {("inserted",), ("updated",)}
    assert set(second_run.inputFiles()) <= set(
        spark.table("global_temp.deal_matrix").inputFiles()
    )


def test_interrupted_refresh_keeps_previous_view_and_rerun_overwrites_outputs(
    spark, tables, tmp_path, monkeypatch
):
    output = tmp_path / "out"
    loads.curated_deal_refresh(spark, tables, output=output)
    write_rows(
        tmp_path / "in",
        "raw_deals",
        [
            make_matching_version(11, 9, "open"),
            make_matching_version(1, 9, "open", is_archived="true"),
        ],
    )
    for failing_write in (1, 2, 3):
        with interrupted_at_write(monkeypatch, failing_write), pytest.raises(
            Interrupted
        ):
            loads.curated_deal_refresh(spark, tables, output=output)
        assert get_matrix_deal_ids(spark) == [1, 2, 3, 5, 8, 10]

    assert loads.curated_deal_refresh(spark, tables, output=output).count() == 7
    assert get_matrix_deal_ids(spark) == [2, 3, 5, 8, 10, 11]
    assert collect_sorted_rows(
        StoredTable(spark, str(output / "held_versions")).read(), "deal_id"
    ) == [(5,), (7,)]


def test_invalid_matrix_only_input_raises_schema_error_before_any_write(
    spark, tables, tmp_path
):
    input_paths = get_input_paths(tables)
    contacts = spark.read.parquet(input_paths["contacts"]).drop("last_name")
    with pytest.raises(SchemaError, match="last_name"):
        loads.curated_deal_refresh(
            spark, input_paths | {"contacts": contacts}, output=tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def test_preview_lists_columns_that_would_change(spark, tables):
    assert collect_sorted_rows(loads.deal_refresh_preview(spark, tables)) == [
        ("held", None, 1, 5),
        ("inserted", None, 1, 10),
        ("removed", None, 2, 6),
        ("unchanged", None, 2, 1),
        ("updated", "amount", 1, 3),
        ("updated", "deal_name", 1, 8),
        ("updated", "is_closed_lost, stage_entered_at, stage_id", 1, 4),
    ]
