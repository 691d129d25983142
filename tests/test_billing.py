"""Tests for matching invoices to orders and the underlying FIFO allocation."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from funnelbook.operators.allocation import settle_oldest_first
from funnelbook.plans import ledger
from tests.support import make_ledger_line, collect_sorted_rows, write_tables


def make_billing_line(source_type: str, day: int, amount: int, **columns) -> dict:
    defaults = {"customer_key": 1, "product_key": 1, "gl_date": f"2025-12-{day:02d}"}
    return make_ledger_line(
        day, **{**defaults, "source_type": source_type, "amount": amount, **columns}
    )


def test_invoices_apply_to_oldest_orders_and_never_to_future_orders(spark, tmp_path):
    lines = [
        make_billing_line("Invoice", 1, 7),
        make_billing_line("SalesOrd", 2, 60, is_posting=0),
        make_billing_line("SalesOrd", 2, 40),
        make_billing_line("SalesOrd", 2, 40, loaded_at="2025-12-31"),
        make_billing_line("SalesOrd", 3, 50),
        make_billing_line("Invoice", 4, 100),
        make_billing_line("Invoice", 5, 999, is_posting=0),
        make_billing_line("Invoice", 6, -999),
        make_billing_line("SalesOrd", 9, 10),
        make_billing_line("Invoice", 9, 80),
        make_billing_line("SalesOrd", 20, 30),
        make_billing_line("Invoice", 21, 5),
        make_billing_line("SalesOrd", 22, 1),
        make_billing_line("Invoice", 25, 3, product_key=2),
        make_billing_line("SalesOrd", 26, 3, customer_key=None),
        make_billing_line("SalesOrd", 27, 4, customer_key=2, gl_date="2026-01-03"),
    ]
    products = [
        {"product_key": key, "subcategory_name": "NW Advisory"} for key in (1, 2)
    ]
    tables = write_tables(tmp_path / "in", ledger=lines, products=products)
    for _ in range(2):
        results = ledger.run_order_billing(spark, tables, output=tmp_path / "out")
    assert collect_sorted_rows(results["order_backlog"].drop("product_key")) == [
        (1, date(2025, 12, 2), 100, 100, 0, date(2025, 12, 4), 2),
        (1, date(2025, 12, 3), 50, 50, 0, date(2025, 12, 9), 6),
        (1, date(2025, 12, 9), 10, 10, 0, date(2025, 12, 9), 0),
        (1, date(2025, 12, 20), 30, 5, 25, None, 12),
        (1, date(2025, 12, 22), 1, 0, 1, None, 10),
        (2, date(2026, 1, 3), 4, 0, 4, None, -2),
    ]
    assert collect_sorted_rows(results["unapplied_invoices"]) == [
        (1, 1, 192, 165, 27),
        (1, 2, 3, 0, 3),
    ]


def test_allocation_matches_fifo_queue_reference(spark):
    rng = random.Random(0)
    first_day = date(2025, 1, 1)
    entries = [
        (rng.randrange(25), first_day + timedelta(rng.randrange(30)), rng.randint(1, 4))
        for _ in range(900)
    ]
    entries = [
        (key, day, *rng.sample([amount, None], 2)) for key, day, amount in entries
    ]

    expected, queues = {}, defaultdict(list)
    for key, day in sorted({entry[:2] for entry in entries}):
        claimed, paid = (
            sum(entry[index] or 0 for entry in entries if entry[:2] == (key, day))
            for index in (2, 3)
        )
        totals = expected[key, day] = {
            "claimed": claimed,
            "paid": paid,
            "settled": 0,
            "settled_on": None,
            "unapplied": paid,
        }
        queues[key] += [totals] * claimed
        while totals["unapplied"] and queues[key]:
            claim = queues[key].pop(0)
            totals["unapplied"] -= 1
            claim["settled"] += 1
            claim["settled_on"] = day if claim["settled"] == claim["claimed"] else None

    entries_df = spark.createDataFrame(
        entries, "key int, day date, due int, received int"
    )
    result_df = settle_oldest_first(entries_df, ["key"], "day", "due", "received")
    assert collect_sorted_rows(result_df) == [
        (*group_key, *outcome.values()) for group_key, outcome in expected.items()
    ]


def test_backlog_ages_until_billing_month(spark, tmp_path):
    lines = [
        make_billing_line("SalesOrd", 1, 1, gl_date="2019-06-01"),
        make_billing_line("SalesOrd", 2, 20, gl_date="2024-12-31"),
        make_billing_line(
            "SalesOrd", 2, 20, gl_date="2024-12-31", loaded_at="2025-06-01"
        ),
        make_billing_line("SalesOrd", 3, 300, gl_date="2025-01-01"),
        make_billing_line("Invoice", 4, 11, gl_date="2025-02-28"),
        make_billing_line("Invoice", 5, 999, gl_date="2025-05-01"),
        make_billing_line("SalesOrd", 6, 4, gl_date="2025-06-30"),
        make_billing_line("Invoice", 7, 4, gl_date="2025-07-01"),
        make_billing_line("Invoice", 8, 999, gl_date="2025-01-15", customer_key=2),
    ]
    tables = write_tables(
        tmp_path,
        ledger=lines,
        products=[{"product_key": 1, "subcategory_name": "NW Advisory"}],
    )
    assert collect_sorted_rows(
        ledger.backlog_aging(spark, tables, as_of=date(2025, 7, 15), months=6).drop(
            "product_key"
        )
    ) == [
        ("2025-01", 321, 300, 20, 0, 1),
        ("2025-02", 310, 0, 310, 0, 0),
        ("2025-03", 310, 0, 0, 310, 0),
        ("2025-04", 310, 0, 0, 0, 310),
        ("2025-06", 4, 4, 0, 0, 0),
    ]
    yearly_aging_df = ledger.backlog_aging(
        spark, tables, as_of=date(2025, 2, 1), months=1, band_days=365, bands=2
    )
    assert collect_sorted_rows(
        yearly_aging_df, "days_0_to_365", "days_366_or_more"
    ) == [(320, 1)]
    with pytest.raises(ValueError, match="two bands"):
        ledger.backlog_aging(spark, tables, bands=1)
