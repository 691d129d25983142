"""Tests for the conformed ledger and its list of lines needing repair."""

from pyspark.sql import functions as F

from funnelbook.plans import ledger
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_ledger_line,
    collect_sorted_rows,
    write_tables,
)

PRODUCTS = [
    {
        "product_key": 1,
        "product_code": "A",
        "product_name": "Advice",
        "subcategory_name": "NW Advisory",
    },
    {"product_key": 2, "product_code": "S", "product_name": "Owners Summit"},
    {"product_key": 3, "product_code": "twice"},
    {"product_key": 4, "product_code": "twice"},
    {"product_key": 5, "product_code": None},
]
CUSTOMERS = [
    {"customer_key": key, "customer_code": code, "customer_name": name}
    for key, code, name in [
        (1, "a", "Alder"),
        (2, "", "Birch"),
        (3, "twice", "Elm"),
        (4, "twice", "Fir"),
    ]
]


def test_keys_take_precedence_over_codes_and_unresolved_lines_are_reported(
    spark, tmp_path, either_size
):
    lines = [
        *(
            make_ledger_line(
                1,
                product_key=1,
                product_code="S",
                customer_key=3,
                loaded_at=f"2025-01-0{day}",
            )
            for day in (1, 2)
        ),
        make_ledger_line(
            2, product_key=99, product_code="S", customer_code="", subsidiary_id=1
        ),
        make_ledger_line(3, product_code="twice", customer_key=99, customer_code="a"),
        make_ledger_line(4),
        make_ledger_line(4, product_code="a", customer_code="twice"),
        make_ledger_line(5, product_key=5, customer_key=99),
    ]
    dimensions = {"products": PRODUCTS, "ledger_customers": CUSTOMERS}
    subsidiaries = [
        {"subsidiary_id": 1, "subsidiary_name": name}
        for name in ("NW One", "North by West")
    ]
    tables = write_tables(
        tmp_path / "in", ledger=lines, subsidiaries=subsidiaries, **dimensions
    )
    conformed_df = ledger.conformed_ledger(spark, tables, output=tmp_path / "out")

    flag_cols = ("in_subsidiary", "in_subcategory", "is_exception")
    assert collect_sorted_rows(
        conformed_df,
        "line_id",
        "product_link",
        "product_key",
        "customer_link",
        "customer_name",
        *flag_cols,
    ) == [
        (1, "key", 1, "key", "Elm", False, True, False),
        (2, "code", 2, "code", "Birch", True, False, True),
        (3, "ambiguous", None, "code", "Alder", False, False, False),
        (4, "absent", None, "absent", None, False, False, False),
        (4, "unknown", None, "ambiguous", None, False, False, False),
        (5, "key", 5, "unknown", None, False, False, False),
    ]
    booked_cols = [
        f"booked_{dimension}_{suffix}"
        for dimension in ("product", "customer")
        for suffix in ("key", "code")
    ]
    assert collect_sorted_rows(
        spark.newSession().table("ledger_repairs"), "line_id", *booked_cols
    ) == [
        (3, None, "twice", 99, "a"),
        (4, None, "a", None, "twice"),
        (5, 5, None, 99, None),
    ]


def test_rerun_overwrites_lines_and_monthly_totals_match_incremental_load(
    spark, data_dir, tmp_path
):
    for scale in ("sf0.01", "sf0.001"):
        conformed_df = ledger.conformed_ledger(spark, data_dir / scale, output=tmp_path)
    monthly_df = conformed_df.groupBy(F.date_format("gl_date", "yyyy-MM")).agg(
        F.count("*"), F.sum("amount")
    )
    assert_same_rows(
        collect_sorted_rows(monthly_df),
        [
            row[:3]
            for row in run_sql_definition("ledger_incremental_load", data_dir / scale)
        ],
    )
    is_unresolved = "arrays_overlap(array(product_link, customer_link), array('ambiguous', 'unknown'))"
    assert (
        spark.table("ledger_repairs").count()
        == conformed_df.filter(is_unresolved).count()
        > 0
    )
