"""Tests for reading published results from other Spark sessions using only the catalog."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from funnelbook import SchemaError
from funnelbook.plans import ledger, loads, matrix, profiling, sharing
from funnelbook.sources.inputs import get_input_paths
from funnelbook.sources.tables import StoredTable
from tests.support import (
    LABEL_RULES,
    make_deal,
    collect_sorted_rows,
    stage,
    write_tables,
)


def test_new_session_reads_snapshots_without_duplicates(spark, data_dir, tmp_path):
    matrix.deal_matrix_snapshots(spark, data_dir / "sf0.001", output=tmp_path)
    snapshots_df = spark.newSession().table("matrix_snapshots")
    assert collect_sorted_rows(snapshots_df.groupBy("as_of_date").count()) == [
        (date(2026, 1, 1), 178),
        (date(2026, 2, 1), 178),
    ]


def test_table_partitioned_by_month_can_be_shared(spark, data_dir, tmp_path):
    totals_df = loads.ledger_incremental_load(
        spark, data_dir / "sf0.001", output=tmp_path / "the firm's books"
    )
    StoredTable(spark, str(tmp_path / "the firm's books" / "ledger_lines")).share(
        "ledger_lines"
    )
    counts_df = spark.newSession().table("ledger_lines").groupBy("gl_month").count()
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        totals_df, "gl_month", "line_count"
    )


def test_reviews_pass_through_undeclared_columns(spark, data_dir, tmp_path):
    input_paths = get_input_paths(data_dir / "sf0.001")
    source = {
        name: spark.read.parquet(path).withColumn("memo", F.lit(name))
        for name, path in input_paths.items()
    }
    assert (
        "memo"
        in ledger.run_subsidiary_review(spark, source, extra_columns=True)[
            "subsidiary_catalog"
        ].columns
    )
    assert (
        "memo"
        in profiling.run_crm_audit(spark, source, extra_columns=True)[
            "property_lookup"
        ].columns
    )
    for extra_columns in (False, True):
        ledger.category_ledger_review(
            spark, source, output=tmp_path, extra_columns=extra_columns
        )
    sales_lines_df = spark.newSession().table("category_sales_lines")
    assert set(collect_sorted_rows(sales_lines_df, "memo", "dim_memo")) == {
        ("ledger", "products")
    }


@pytest.mark.parametrize("stored", [False, True])
def test_published_matrix_uses_current_date_of_reader_session(spark, tmp_path, stored):
    deals = [make_deal(1, stage_id="s", stage_entered_at="2025-01-01")]
    tables = write_tables(
        tmp_path / "in",
        deals=deals,
        stages=[stage("s", "Intake")],
        label_rules=LABEL_RULES,
    )
    view_name = sharing.publish_reports(
        spark, tables, output=tmp_path / "out" if stored else None
    )["deal_matrix"]
    ages = []
    # These time zones are 24 hours apart, so their current dates always differ.
    for time_zone in ("-12:00", "+12:00"):
        reader_session = spark.newSession()
        reader_session.conf.set("spark.sql.session.timeZone", time_zone)
        expected_age_sql = "datediff(current_date(), '2025-01-01')"
        ages += collect_sorted_rows(
            reader_session.sql(
                f"SELECT days_in_current_stage, {expected_age_sql} FROM {view_name} WHERE deal_id = 1"
            )
        )
    age = ages[0][1]
    assert ages == [(age, age), (age + 1, age + 1)]


def test_control_totals_include_nulls_duplicates_and_empty_results(spark, tmp_path):
    subsidiaries = [
        {"subsidiary_id": 1, "subsidiary_name": name} for name in ("", None, None)
    ]
    totals_df = sharing.shared_reporting_catalog(
        spark, write_tables(tmp_path, subsidiaries=subsidiaries)
    )
    assert collect_sorted_rows(totals_df.filter("row_count + null_count > 0")) == [
        ("subsidiary_catalog", "subsidiary_id", 3, 0),
        ("subsidiary_catalog", "subsidiary_name", 3, 2),
    ]
    assert totals_df.count() == 49 + 25 + 2 + 7


@pytest.mark.parametrize("stored", [False, True])
def test_republishing_preserves_control_totals_and_adds_one_row_per_new_column(
    spark, data_dir, tmp_path, stored
):
    input_paths = get_input_paths(data_dir / "sf0.001")
    output = tmp_path if stored else None
    before = set(
        collect_sorted_rows(
            sharing.shared_reporting_catalog(spark, input_paths, output=output)
        )
    )
    added_columns = {
        "ledger": ["Memo", "dim_memo"],
        "products": ["memo"],
        "subsidiaries": ["row_count"],
        "property_catalog": ["a.b `c`"],
        "deals": ["memo"],
    }
    extended_inputs = {
        name: spark.read.parquet(input_paths[name]).withColumns(
            dict.fromkeys(columns, F.lit(None).cast("int"))
        )
        for name, columns in added_columns.items()
    }
    after = set(
        collect_sorted_rows(
            sharing.shared_reporting_catalog(
                spark, input_paths | extended_inputs, output=output
            )
        )
    )
    assert before <= after and all(
        row_count == null_count > 0 for _, _, row_count, null_count in after - before
    )
    assert sorted(row[:2] for row in after - before) == [
        ("category_sales_lines", "Memo"),
        ("category_sales_lines", "dim_dim_memo"),
        ("category_sales_lines", "dim_memo"),
        ("property_lookup", "a.b `c`"),
        ("subsidiary_catalog", "row_count"),
    ]


def test_nothing_is_published_if_input_column_is_missing(spark, data_dir, tmp_path):
    input_paths = get_input_paths(data_dir / "sf0.001")
    property_catalog_df = spark.read.parquet(input_paths["property_catalog"]).drop(
        "label"
    )
    with pytest.raises(SchemaError, match="label"):
        sharing.publish_reports(
            spark,
            input_paths | {"property_catalog": property_catalog_df},
            output=tmp_path,
        )
    assert not list(tmp_path.iterdir())
