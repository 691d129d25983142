"""Tests for membership spells (continuous membership periods) and cohort retention."""

from datetime import date

from funnelbook.plans import deals
from tests.support import make_deal, collect_sorted_rows, write_tables

MEMBERSHIPS = [
    (1, "2025-01-10", "2025-02-10"),
    (1, "2025-01-12", "2025-01-13"),
    (1, "2025-01-10", "2025-01-10"),
    (1, "2025-02-11", "2025-02-28"),
    (1, "2025-04-30", None),
    (1, "2025-06-01", "2025-06-02"),
    (2, "2025-01-01", "2025-01-01"),
    (2, "2025-01-03", "2025-01-30"),
    (3, "2024-12-05", "2024-12-04"),
    (3, "2025-03-31", "9999-12-31"),
    (4, "2025-05-01", None),
    (5, None, "2025-03-01"),
    (None, "2025-01-01", None),
]


def test_builds_membership_spells_and_monthly_cohort_retention(spark, tmp_path):
    rows = [
        make_deal(
            deal_id,
            company_id=company_id,
            membership_start_date=start,
            renewal_date=end,
        )
        for deal_id, (company_id, start, end) in enumerate(MEMBERSHIPS)
    ]
    rows.append(
        make_deal(
            99,
            deal_name="Ops Testing",
            company_id=2,
            membership_start_date="2024-01-01",
        )
    )
    tables = write_tables(tmp_path / "in", deals=rows)

    for cutoff_kwargs in ({"last_month": "2025-04"}, {"as_of": date(2025, 5, 31)}):
        assert collect_sorted_rows(
            deals.membership_retention(
                spark, tables, output=tmp_path / "out", **cutoff_kwargs
            )
        ) == [
            ("2025-01", "2025-01", 2, 1, 2, 1, 0.5),
            ("2025-01", "2025-02", 2, 1, 0, 0, 0.5),
            ("2025-01", "2025-03", 2, 0, 1, 0, 0.0),
            ("2025-01", "2025-04", 2, 1, 0, 1, 0.5),
            ("2025-03", "2025-03", 1, 1, 0, 0, 1.0),
            ("2025-03", "2025-04", 1, 1, 0, 0, 1.0),
        ]
    assert collect_sorted_rows(
        spark.newSession().table("membership_spells").drop("member_since")
    ) == [
        (1, 1, date(2025, 1, 10), date(2025, 2, 28), 4),
        (1, 2, date(2025, 4, 30), None, 2),
        (2, 1, date(2025, 1, 1), date(2025, 1, 1), 1),
        (2, 2, date(2025, 1, 3), date(2025, 1, 30), 1),
        (3, 1, date(2025, 3, 31), date(9999, 12, 31), 1),
        (4, 1, date(2025, 5, 1), None, 1),
    ]
