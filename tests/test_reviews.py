"""Tests for the CRM audit and ledger reviews: hand-written cases, sort orders, samples and published results."""

from collections import Counter
from dataclasses import replace

import pytest

from funnelbook.jobs import JOBS
from funnelbook.plans import ledger, profiling
from funnelbook.rules import DEFAULT_RULES
from funnelbook.sources.inputs import get_input_paths
from funnelbook.sources.tables import StoredTable
from tests.support import (
    LABEL_RULES,
    run_sql_definition,
    make_ledger_line,
    collect_sorted_rows,
    stage,
    version,
    write_tables,
)

SUBSIDIARIES = [
    {"subsidiary_id": 1, "subsidiary_name": name}
    for name in ("NW Group", "North and West")
]

# Sort columns for each job. A '-' prefix means descending; nulls sort as the lowest value.
SORT_ORDERS = {
    "deal_type_counts": ["layer", "-deal_count"],
    "funnel_usage": ["layer", "-deal_count"],
    "deal_stage_crosstab": ["deal_type", "stage_label"],
    "funnel_totals": ["-total_deals"],
    "type_funnel_mapping": ["deal_type", "pipeline_label"],
    "type_funnel_mismatch": ["-cnt"],
    "stage_join_preview": ["pipeline_id", "deal_name"],
    "funnel_catalog": ["pipeline_label"],
    "stage_catalog": ["pipeline_label", "display_order"],
    "closed_stage_profile": ["is_closed", "probability"],
    "subsidiary_catalog": ["subsidiary_name"],
    "product_search": ["product_name"],
    "subsidiary_product_summary": ["-total_amount"],
    "transaction_type_summary": ["-total_amount"],
    "subsidiary_recent_lines": ["-gl_date", "description"],
    "subsidiary_customer_lines": ["-gl_date", "customer_code"],
    "exception_product_lines": ["-gl_date", "description"],
    "category_product_summary": ["-total_amount"],
    "posting_breakdown": ["product_name", "-is_posting"],
    "category_customer_lines": ["-gl_date", "amount"],
}


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_sort_order(spark, data_dir, name):
    rows = JOBS[name](spark, data_dir / "sf0.001").collect()
    expected = list(rows)
    for key in reversed(SORT_ORDERS[name]):
        column = key.lstrip("-")
        expected.sort(
            key=lambda row: (row[column] is not None, row[column]),
            reverse=key.startswith("-"),
        )
    assert len(rows) > 1
    assert rows == expected


def test_profiling_handles_orphan_deals_and_duplicate_stages(spark, tmp_path):
    deal_stages = [(1, "twice"), (1, "other"), (2, "unknown"), (3, None)]
    tables = write_tables(
        tmp_path,
        raw_deals=[
            version(deal_id, None, stage_id, extract_kind="full", deal_type="T")
            for deal_id, stage_id in deal_stages
        ],
        stages=[
            stage("twice", "Intake"),
            stage("twice", "Intake"),
            stage("other", "Lost"),
        ],
        label_rules=LABEL_RULES,
    )
    assert collect_sorted_rows(profiling.stage_join_audit(spark, tables)) == [(5, 2, 3)]
    assert collect_sorted_rows(profiling.type_funnel_mapping(spark, tables)) == [
        ("T", None, 2),
        ("T", "NW | A", 3),
    ]
    assert collect_sorted_rows(profiling.type_funnel_mismatch(spark, tables)) == [
        ("T", "NW | A", 3)
    ]
    assert collect_sorted_rows(profiling.deal_stage_crosstab(spark, tables)) == [
        ("NW | A", "Intake", 1),
        ("NW | A", "Lost", 1),
    ]
    assert collect_sorted_rows(profiling.funnel_totals(spark, tables)) == [
        ("NW | A", 1)
    ]


def test_profiled_funnels_are_configurable(spark, data_dir):
    rules = replace(DEFAULT_RULES, profiled_funnels=["General Sales"])
    assert collect_sorted_rows(
        profiling.funnel_totals(spark, data_dir / "sf0.001", rules), "deal_type"
    ) == [("General Sales",)]


def test_subsidiary_and_category_reviews_use_different_filters_and_join_keys(
    spark, tmp_path
):
    products = [
        {
            "product_key": 1,
            "product_code": "P",
            "product_name": "Advice",
            "subcategory_name": "NW Advisory",
        },
        {
            "product_key": 2,
            "product_code": "P",
            "product_name": "Books",
            "subcategory_name": "Media",
        },
    ]
    lines = [
        make_ledger_line(
            1, subsidiary_id=1, product_key=1, product_code="P", amount=10
        ),
        make_ledger_line(
            2,
            subsidiary_id=1,
            product_key=1,
            product_code="P",
            amount=200,
            is_posting=0,
            source_type="SalesOrd",
        ),
        make_ledger_line(3, subsidiary_id=1, product_code="unknown"),
        make_ledger_line(
            4, subsidiary_id=9, product_key=1, amount=-3, source_type="Journal"
        ),
    ]
    tables = write_tables(
        tmp_path, ledger=lines, products=products, subsidiaries=SUBSIDIARIES
    )
    summary_columns = ("product_name", "line_count", "total_amount")
    expected_subsidiary_rows = [(None, 1, None), ("Advice", 1, 10), ("Books", 1, 10)]
    assert (
        collect_sorted_rows(
            ledger.subsidiary_product_summary(spark, tables), *summary_columns
        )
        == expected_subsidiary_rows
    )
    assert collect_sorted_rows(ledger.transaction_type_summary(spark, tables)) == [
        (None, 2, 10)
    ]
    assert collect_sorted_rows(
        ledger.category_product_summary(spark, tables), *summary_columns
    ) == [("Advice", 2, 210)]
    assert collect_sorted_rows(
        ledger.posting_breakdown(spark, tables), "total_amount"
    ) == [(-3,), (10,), (200,)]


def test_latest_lines_when_customer_join_fan_out_exceeds_limit(
    spark, tmp_path, either_size
):
    lines = [
        make_ledger_line(
            n, subsidiary_id=1, customer_code="C", amount=n, gl_date="2025-01-01"
        )
        for n in (1, 2)
    ]
    lines.append(make_ledger_line(3, subsidiary_id=1, customer_code="C", amount=0))
    customers = [
        {"customer_key": key, "customer_code": "C", "customer_name": "Same"}
        for key in range(9, 0, -1)
    ]
    tables = write_tables(
        tmp_path, ledger=lines, ledger_customers=customers, subsidiaries=SUBSIDIARIES
    )
    latest_df = ledger.subsidiary_customer_lines(spark, tables, n=3)
    assert collect_sorted_rows(latest_df, "customer_key", "amount") == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize(
    ("n", "amounts"), [(1, [2]), (3, [2, 3, 1]), (4, [2, 3, 1, 0])]
)
def test_recent_lines_rank_null_dates_last(spark, tmp_path, either_size, n, amounts):
    dates = [None, "2025-01-01", "2025-01-02", "2025-01-02", None]
    lines = [
        make_ledger_line(1, subsidiary_id=1, gl_date=day, amount=amount)
        for amount, day in enumerate(dates)
    ]
    latest_df = ledger.subsidiary_recent_lines(
        spark, write_tables(tmp_path, ledger=lines, subsidiaries=SUBSIDIARIES), n=n
    )
    assert [row.amount for row in latest_df.collect()] == amounts


def test_sales_lines_can_keep_undeclared_columns(spark, data_dir):
    input_paths = get_input_paths(data_dir / "sf0.001")
    inputs_with_note = {
        name: spark.read.parquet(input_paths[name]).selectExpr("*", "'x' AS note")
        for name in ("ledger", "products")
    }
    assert {"note", "dim_note"} <= set(
        ledger.category_sales_lines(spark, inputs_with_note, extra_columns=True).columns
    )
    assert "note" not in ledger.category_sales_lines(spark, inputs_with_note).columns


def test_deal_sample_returns_source_rows_from_both_layers(spark, data_dir):
    layer_rows = run_sql_definition("deal_layers", data_dir / "sf0.01")
    eligible_rows = [
        (layer, deal_stage, funnel, name)
        for layer, _, name, deal_stage, funnel, *_ in layer_rows
        if funnel is not None
    ]
    sample = collect_sorted_rows(profiling.deal_sample(spark, data_dir / "sf0.01"))
    assert Counter(row[0] for row in sample) == {"full": 20, "curated": 20}
    assert Counter(sample) <= Counter(eligible_rows)


def test_customer_key_probe(spark, tmp_path, either_size):
    key_pairs = [(1, 7), (1, 8), (1, None), (2, 7)]
    tables = write_tables(
        tmp_path,
        ledger=[
            make_ledger_line(
                1,
                product_key=product_key,
                customer_key=customer_key,
                source_type="Journal",
            )
            for product_key, customer_key in key_pairs
        ],
        products=[
            {"product_key": 1, "subcategory_name": "NW Advisory"},
            {"product_key": 2},
        ],
        ledger_customers=[{"customer_key": 7, "customer_name": "Alder"}],
    )
    assert collect_sorted_rows(ledger.customer_key_probe(spark, tables)) == [
        (7, 7, "Alder"),
        (8, None, None),
    ]
    assert ledger.customer_key_probe(spark, tables, n=1).count() == 1


@pytest.mark.parametrize(
    ("run", "row_counts"),
    [
        (profiling.run_crm_audit, {"deal_sample": 40, "stage_join_preview": 50}),
        (
            ledger.run_subsidiary_review,
            {"subsidiary_recent_lines": 100, "exception_product_lines": 50},
        ),
        (
            ledger.run_category_review,
            {"category_customer_lines": 20, "customer_key_probe": 5},
        ),
    ],
)
def test_review_publishes_and_stores_all_results(
    spark, data_dir, tmp_path, run, row_counts
):
    results = run(spark, data_dir / "sf0.01", output=tmp_path)
    assert row_counts.keys() < results.keys()
    for name in results:
        stored_count = StoredTable(spark, str(tmp_path / name)).read().count()
        assert (
            stored_count
            == spark.table(name).count()
            == row_counts.get(name, stored_count)
            > 0
        )
