"""Tests for revenue attribution to won deals and the underlying backward as-of join."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from funnelbook.operators.asof import latest_on_or_before
from funnelbook.plans import firms
from tests.support import (
    assert_same_rows,
    make_deal,
    make_ledger_line,
    collect_sorted_rows,
    write_tables,
)

PRODUCTS = [
    {"product_key": 1, "subcategory_name": "NW Advisory"},
    {"product_key": 2, "product_name": "Owners Summit 2025"},
    {"product_key": 3, "subcategory_name": "Events"},
]
COMPANIES = [
    {"company_id": n, "company_name": name}
    for n, name in enumerate(["Alder", "Birch", "Elm", "ELM Ltd"], 1)
]
CUSTOMERS = [
    {"customer_key": n, "customer_name": name}
    for n, name in enumerate(["Alder, Inc.", "Birch", "Elm"], 1)
]


def make_won_deal(deal_id: int, close_date: str | None, **columns) -> dict:
    return make_deal(
        deal_id,
        **{"company_id": 1, "is_closed_won": 1, "close_date": close_date, **columns},
    )


def make_revenue_line(line_id: int, gl_date: str | None, **columns) -> dict:
    return make_ledger_line(
        line_id,
        **{
            "gl_date": gl_date,
            "customer_key": 1,
            "product_key": 1,
            "amount": 2**line_id,
            **columns,
        },
    )


def test_attributes_each_sale_once_to_latest_won_deal_as_of_sale_date(
    spark, tmp_path, either_size
):
    deals = [
        make_won_deal(1, "2001-01-01", product_type="Alpha", owner_id=1),
        make_won_deal(2, "2025-03-10 08:00"),
        make_won_deal(4, "2025-03-10 23:59"),
        make_won_deal(3, "2025-03-10 23:59", owner_id=1, deal_source="Referral"),
        make_won_deal(5, "2025-04-01", deal_name="Dummy"),
        make_won_deal(6, "2025-04-01", is_closed_won=0),
        make_won_deal(7, None, company_id=2),
        make_won_deal(8, "2025-06-02", company_id=2),
        make_won_deal(9, "2025-01-01", company_id=3),
        make_won_deal(10, "2025-01-01", company_id=None),
    ]
    ledger = [
        make_revenue_line(0, "2025-03-09"),
        make_revenue_line(1, "2025-03-10", source_type="SalesOrd", is_posting=0),
        *(
            make_revenue_line(2, "2025-05-01", product_key=2, loaded_at=day)
            for day in ("2025-05-02", "2025-06-01")
        ),
        make_revenue_line(
            2, "2025-05-01", product_key=2, description="another line under the same id"
        ),
        make_revenue_line(3, None),
        make_revenue_line(4, "2025-06-01", customer_key=2),
        make_revenue_line(5, "2025-06-01", customer_key=3),
        make_revenue_line(6, "2025-06-01", customer_key=None),
        make_revenue_line(7, "2025-06-01", product_key=3),
        make_revenue_line(8, "2025-06-01", source_type="Invoice"),
    ]
    lookups = {"companies": COMPANIES, "ledger_customers": CUSTOMERS}
    tables = write_tables(
        tmp_path / "in", deals=deals, ledger=ledger, products=PRODUCTS, **lookups
    )
    results = firms.run_revenue_attribution(spark, tables, output=tmp_path / "out")

    assert collect_sorted_rows(
        spark.newSession().table("division_revenue"),
        "line_id",
        "company_id",
        "deal_id",
        "attribution",
    ) == [
        (0, 1, 1, "credited"),
        (1, 1, 3, "credited"),
        (2, 1, 3, "credited"),
        (2, 1, 3, "credited"),
        (3, 1, None, "no_deal"),
        (4, 2, None, "no_deal"),
        (5, None, None, "no_company"),
        (6, None, None, "no_company"),
    ]
    unattributed = [("no_company", None, 2, 0, 96), ("no_deal", None, 2, 0, 24)]
    assert [
        collect_sorted_rows(results[f"revenue_by_{dimension}"])
        for dimension in ("product_type", "owner", "deal_source")
    ] == [
        [("credited", None, 3, 1, 10), ("credited", "Alpha", 1, 1, 1), *unattributed],
        [("credited", 1, 4, 2, 11), *unattributed],
        [
            ("credited", None, 1, 1, 1),
            ("credited", "Referral", 3, 1, 10),
            *unattributed,
        ],
    ]


def test_won_deal_revenue_reports_revenue_or_no_revenue_reason(
    spark, tmp_path, either_size
):
    deals = [
        make_won_deal(1, "2025-01-01 18:00", amount=100),
        make_won_deal(2, "2025-01-01 18:00"),
        make_won_deal(3, "2025-06-01"),
        make_won_deal(4, "2025-09-01"),
        make_won_deal(5, None),
        make_won_deal(6, None, company_id=None),
        make_won_deal(7, "2025-01-01", company_id=3),
        make_won_deal(8, "2025-02-01", deal_name="Dummy"),
    ]
    ledger = [
        make_revenue_line(0, "2024-12-31"),
        make_revenue_line(1, "2025-04-01"),
        make_revenue_line(2, "2025-04-02"),
        make_revenue_line(3, "2025-06-01", amount=None),
    ]
    lookups = {
        "companies": COMPANIES,
        "ledger_customers": [*CUSTOMERS, {"customer_key": 9, "customer_name": "ALDER"}],
    }
    tables = write_tables(
        tmp_path, deals=deals, ledger=ledger * 2, products=PRODUCTS, **lookups
    )
    assert collect_sorted_rows(
        firms.won_deal_revenue(spark, tables).drop("company_id", "closed_on")
    ) == [
        (1, date(2025, 6, 1), 100, 2, 6, 2, "booked"),
        (2, None, None, 0, 0, 0, "outranked"),
        (3, date(2025, 9, 1), None, 1, 0, 0, "booked"),
        (4, None, None, 0, 0, 0, "no_sale"),
        (5, None, None, 0, 0, 0, "no_close_date"),
        (6, None, None, 0, 0, 0, "no_company"),
        (7, None, None, 0, 0, 0, "no_customer"),
    ]


def test_asof_join_matches_brute_force_search(spark, as_if_large):
    rng = random.Random(0)

    def make_dated_rows(count: int) -> list[tuple]:
        days = [None, *(date(2025, 1, 1) + timedelta(day) for day in range(40))]
        return [
            (rng.choice([None, 0, 0, 0, *range(12)]), rng.choice(days), row_id)
            for row_id in range(count)
        ]

    events = make_dated_rows(300) * 2
    candidates = make_dated_rows(120)

    def find_latest_match(key: int | None, day: date | None) -> tuple:
        matches = [
            row[1:]
            for row in candidates
            if None not in (key, day, row[1]) and row[0] == key and row[1] <= day
        ]
        return max(matches, default=(None, None))

    joined_df = latest_on_or_before(
        spark.createDataFrame(events, "key int, day date, event int"),
        "day",
        spark.createDataFrame(candidates, "key int, since date, candidate int"),
        "since",
        ["key"],
        ["candidate"],
    )
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(*event, *find_latest_match(*event[:2])) for event in events],
    )


def test_asof_join_spreads_skewed_key_across_partitions_without_duplicating_rows(
    spark, as_if_large
):
    skewed_df = spark.range(200_000).selectExpr(
        "0 AS key", "date_from_unix_date(int(id % 3)) AS day", "id"
    )
    joined_df = latest_on_or_before(
        skewed_df,
        "day",
        skewed_df.toDF("key", "since", "winner"),
        "since",
        ["key"],
        ["winner"],
    )
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.min("winner").alias("lowest")
    )
    row_counts, min_matched_ids = zip(
        *collect_sorted_rows(partition_stats_df, "rows", "lowest")
    )
    assert (
        sum(row_counts) == 200_000
        and max(row_counts) < 80_000
        and min(min_matched_ids) == 199_997
    )
