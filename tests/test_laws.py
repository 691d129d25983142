"""Tests for cross-job invariants that must hold for any input."""

from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelbook.plans import deals, history, ledger, matrix
from tests.support import (
    LABEL_RULES,
    assert_same_rows,
    collect_sorted_rows,
    stage,
    version,
    write_tables,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)

STAGE_IDS = st.sampled_from("abc")
STAGES = st.builds(
    stage,
    STAGE_IDS,
    st.sampled_from(["Delivered", " Intake", "Old Intake", "Lost", "New", None]),
)
DEALS = st.fixed_dictionaries(
    {
        "deal_name": st.sampled_from(["Real", "Real too", "TEST", None]),
        "stage_id": STAGE_IDS | st.none(),
        "pipeline_id": st.sampled_from(["7000100", None]),
        "is_closed_won": st.sampled_from([1, 0]),
        "product_type": st.sampled_from(["Alpha", "Other", "None", None]),
        "renewal_date": st.dates(date(2025, 12, 1), date(2026, 5, 1)) | st.none(),
    }
)
VERSIONS = st.builds(
    version, st.integers(1, 3), st.integers(1, 9).map("2025-0{}-01".format), STAGE_IDS
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(DEALS, min_size=20, max_size=40), st.lists(STAGES, min_size=3, max_size=8)
)
def test_matrix_is_union_of_components_and_report_counts_distinct_deals(
    spark, tmp_path_factory, rows, stages
):
    rows_with_ids = [{"deal_id": deal_id, **row} for deal_id, row in enumerate(rows)]
    tables = write_tables(
        tmp_path_factory.mktemp("law"),
        deals=rows_with_ids,
        stages=stages,
        label_rules=LABEL_RULES,
    )
    matrix_rows = matrix.deal_matrix(spark, tables).collect()
    component_jobs = (
        matrix.matrix_staged_deals,
        matrix.matrix_placeholders,
        matrix.matrix_cross_sold_deals,
    )
    assert_same_rows(
        matrix_rows,
        [row for job in component_jobs for row in job(spark, tables).collect()],
    )

    distinct_deals = {
        (row.pipeline_label, row.stage_group, row.deal_id)
        for row in matrix_rows
        if row.deal_id is not None
    }
    report_rows = matrix.deal_matrix_report(spark, tables).collect()
    assert Counter({row[:2]: row.deal_count for row in report_rows}) == Counter(
        entry[:2] for entry in distinct_deals
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(VERSIONS, min_size=15, max_size=40))
def test_stage_intervals_are_contiguous_and_all_but_last_end_in_transition(
    spark, tmp_path_factory, versions
):
    tables = write_tables(tmp_path_factory.mktemp("law"), raw_deals=versions)
    intervals = sorted(history.deal_stage_history(spark, tables).collect())
    for interval, next_interval in zip(intervals, [*intervals[1:], None]):
        if next_interval and next_interval.deal_id == interval.deal_id:
            assert interval.entered_at < interval.left_at == next_interval.entered_at
            assert interval.stage_id != next_interval.stage_id
        else:
            assert interval.left_at is None
    transition_count = sum(
        row.move_count for row in history.stage_transitions(spark, tables).collect()
    )
    assert transition_count == len(intervals) - len(
        {interval.deal_id for interval in intervals}
    )


def test_advancing_as_of_date_changes_only_date_dependent_columns(spark, data_dir):
    as_of = date(2026, 1, 1)
    before_df, after_df = (
        matrix.deal_details(spark, data_dir / "sf0.001", as_of=as_of + timedelta(n))
        for n in (0, 1)
    )
    static_cols = [
        name
        for name in before_df.columns
        if not name.startswith("days_") and name != "renewal_status"
    ]
    expected_df = before_df.selectExpr(
        *static_cols,
        "days_in_current_stage + 1",
        "days_until_renewal - 1",
        "days_as_member + 1",
    )
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(
        after_df,
        *static_cols,
        "days_in_current_stage",
        "days_until_renewal",
        "days_as_member",
    )


@pytest.mark.parametrize(
    ("job", "table", "count", "where"),
    [
        (matrix.matrix_coverage_audit, "deals", "deal_count", "true"),
        (ledger.ledger_scope_reconciliation, "ledger", "line_count", "true"),
        (
            ledger.ledger_join_path_audit,
            "ledger",
            "line_count",
            "dimension = 'customer'",
        ),
    ],
)
def test_audit_totals_match_source_row_count_and_amount(
    spark, data_dir, job, table, count, where
):
    source_df = spark.read.parquet(str(data_dir / "sf0.001" / f"{table}.parquet"))
    audit_df = (
        job(spark, data_dir / "sf0.001")
        .filter(where)
        .selectExpr(f"sum({count})", "sum(total_amount)")
    )
    assert audit_df.first() == source_df.selectExpr("count(*)", "sum(amount)").first()


def test_each_segment_grouping_set_sums_to_grand_total(spark, data_dir):
    totals_df = deals.deal_segment_totals(spark, data_dir / "sf0.001")
    grouping_sets_df = totals_df.groupBy("grouped_by").sum("deal_count", "total_amount")
    assert list(Counter(row[1:] for row in grouping_sets_df.collect()).values()) == [16]
