"""Test deal reports against hand-computed rows, covering both sides of each boundary."""

from datetime import date, timedelta
from decimal import Decimal

from funnelbook.plans import deals, history, matrix, profiling
from tests.support import (
    LABEL_RULES,
    assert_same_rows,
    make_deal,
    collect_sorted_rows,
    stage,
    version,
    write_tables,
)

STAGES = [
    *[stage("open", "Intake")] * 2,
    stage("open", " Old Intake "),
    stage("beta", "New", pipeline_label="NW | B"),
    stage("won", "Delivered ", is_closed="true", probability=1.0),
    stage("lost", "Lost", is_closed="true", probability=0.0),
    stage("other", "Intake", pipeline_label="Elsewhere"),
]


def offset_reporting_date(days: int) -> str:
    """Return the reporting date plus `days` as an ISO date string."""
    return (date(2026, 1, 1) + timedelta(days)).isoformat()


def write_crm_tables(folder, **tables) -> str:
    return write_tables(
        folder, **{"stages": STAGES, "label_rules": LABEL_RULES, **tables}
    )


def test_weighted_forecast_counts_deal_once_despite_duplicate_stages(spark, tmp_path):
    january_fields = {"stage_id": "open", "expected_close_date": "2026-01-31T23:59:59"}
    rows = [
        make_deal(
            1,
            **january_fields,
            estimated_value=100,
            success_fee=10,
            deal_probability="0.3333",
        ),
        make_deal(2, **january_fields, estimated_value=50),
        make_deal(3, stage_id="open"),
        make_deal(4, stage_id="beta", estimated_value=8, deal_probability="0.5"),
        make_deal(5, **january_fields, deal_name="a TEST", estimated_value=1),
        make_deal(6, stage_id="won", estimated_value=1),
        make_deal(7, stage_id="other", estimated_value=1),
    ]
    weighted_value = Decimal("33.33")
    weighted_fee = Decimal("3.333")
    assert collect_sorted_rows(
        deals.weighted_forecast(spark, write_crm_tables(tmp_path, deals=rows))
    ) == [
        ("all", None, None, 4, 158, weighted_value + 4, weighted_fee),
        ("funnel", "Alpha", None, 3, 150, weighted_value, weighted_fee),
        ("funnel", "Beta", None, 1, 8, 4, None),
        ("month", "Alpha", None, 1, None, None, None),
        ("month", "Alpha", "2026-01", 2, 150, weighted_value, weighted_fee),
        ("month", "Beta", None, 1, 8, 4, None),
    ]


def test_stage_aging_counts_day_91_but_not_day_90(spark, tmp_path):
    rows = [
        make_deal(
            age,
            stage_id="open",
            stage_entered_at=f"{offset_reporting_date(-age)}T23:59",
        )
        for age in (-1, 20, 90, 91)
    ]
    rows += [make_deal(200, stage_id="open"), make_deal(201, stage_id="beta")]
    rows += [make_deal(202, stage_id="won", stage_entered_at=offset_reporting_date(-9))]
    assert collect_sorted_rows(
        deals.stage_aging(spark, write_crm_tables(tmp_path, deals=rows))
    ) == [
        ("Alpha", "Start", 5, 1, 50.0, 20, 91),
        ("Beta", "New", 1, 0, None, None, None),
    ]


def test_stalest_deals_break_ties_by_id_not_time_of_day(spark, tmp_path):
    rows = [
        make_deal(
            n,
            stage_id="open",
            owner_id=7,
            stage_entered_at=f"{offset_reporting_date(-5)}T{23 - n}:00",
        )
        for n in range(1, 13)
    ]
    rows += [
        make_deal(
            20,
            stage_id="beta",
            stage_entered_at=offset_reporting_date(2),
            company_id=1,
            estimated_value=6,
            deal_probability=0.5,
        )
    ]
    rows += [
        make_deal(21, stage_id="open"),
        make_deal(22, stage_id="lost", stage_entered_at=offset_reporting_date(-99)),
    ]
    tables = write_crm_tables(
        tmp_path, deals=rows, companies=[{"company_id": 1, "company_name": "Alder"}]
    )
    assert collect_sorted_rows(deals.stalest_deals(spark, tables)) == [
        (None, 1, 20, "Deal 20", "Alder", -2, 3),
        *((7, n, n, f"Deal {n}", None, 5, None) for n in range(1, 11)),
    ]


def test_renewal_outlook_boundary_dates(spark, tmp_path):
    member_fields = {"member_status": "", "membership_tier": "Standard"}
    rows = [
        make_deal(
            days,
            **member_fields,
            renewal_date=offset_reporting_date(days),
            contract_value=days,
            membership_start_date=offset_reporting_date(-days),
        )
        for days in (-1, 0, 90, 91)
    ]
    rows += [
        make_deal(
            200, **member_fields, renewal_date=offset_reporting_date(-1), stage_id="won"
        ),
        make_deal(201, member_status="x"),
        make_deal(202),
    ]
    assert collect_sorted_rows(
        deals.renewal_outlook(spark, write_crm_tables(tmp_path, deals=rows))
    ) == [
        (None, "No Renewal Date", 1, None, None),
        ("Full Member", "Active", 1, 91, 91.0),
        ("Full Member", "Past Due", 1, -1, -1.0),
        ("Full Member", "Past Due - Delivered", 1, None, None),
        ("Full Member", "Within 90 Days", 2, 90, 45.0),
    ]


def test_owner_scorecard_ranks_ties_equally_with_gaps(spark, tmp_path, either_size):
    owner_fields = {
        "owner_name": " Ash ",
        "secondary_owner_name": "ASH",
        "tertiary_owner_name": "Bo",
    }
    rows = [
        make_deal(1, **owner_fields, is_closed_won=1, is_closed_lost=1, amount=5),
        make_deal(
            2, owner_name="bo", secondary_owner_name=" ", is_closed_lost=1, amount=9
        ),
        make_deal(3, tertiary_owner_name="Cy"),
    ]
    assert collect_sorted_rows(
        deals.owner_scorecard(spark, write_crm_tables(tmp_path, deals=rows))
    ) == [
        ("ash", 1, 1, 1, 0, 1.0, 5, 1),
        ("bo", 2, 1, 1, 1, 0.5, 5, 1),
        ("cy", 1, 0, 0, 0, None, 0, 3),
    ]


def test_deal_cohorts_include_last_day_of_each_window(spark, tmp_path):
    won_fields = {
        "created_at_utc": f"{offset_reporting_date(0)}T23:00",
        "is_closed_won": 1,
        "deal_source": "Web",
        "amount": 1,
    }
    rows = [
        make_deal(days, **won_fields, close_date=offset_reporting_date(days))
        for days in (-1, 0, 30, 31, 90, 91, 180, 181)
    ]
    assert collect_sorted_rows(
        deals.deal_cohorts(
            spark,
            write_crm_tables(
                tmp_path,
                deals=[*rows, make_deal(200, **won_fields), make_deal(201, amount=3)],
            ),
        )
    ) == [
        (None, None, 1, 0, 0, 0, 0, None),
        ("2026-01", "Web", 9, 9, 2, 4, 6, 9),
    ]


def test_won_deal_matching_both_routes_counts_once(spark, tmp_path):
    won_fields = {
        "is_closed_won": 1,
        "close_date": "2025-12-31T23:59",
        "pipeline_id": "7000100",
    }
    rows = [
        make_deal(1, **won_fields, stage_id="open", product_type="Alpha", amount=1),
        make_deal(2, **won_fields, stage_id="won", product_type="Beta", amount=10),
        make_deal(3, **won_fields, product_type="None", amount=100),
        make_deal(4, is_closed_won=1, stage_id="lost"),
    ]
    assert collect_sorted_rows(
        deals.won_deals_by_route(spark, write_crm_tables(tmp_path, deals=rows))
    ) == [
        ("Alpha", None, 1, 0, 1, None),
        ("Alpha", 2025, 2, 1, 2, 11),
        ("Beta", 2025, 0, 1, 1, 10),
    ]


def test_month_end_counts_exclude_deal_archived_on_last_day(spark, tmp_path):
    versions = [
        version(1, "2025-10-31T23:59:59", "a"),
        version(1, "2025-11-30T23:59:59", "a", is_archived="true"),
        *[version(2, "2025-11-01", "a", extracted_at="2026-03-01")] * 2,
        version(2, "2025-12-01", None),
        version(3, "2026-01-01", "a"),
    ]
    assert collect_sorted_rows(
        history.month_end_stage_counts(
            spark, write_crm_tables(tmp_path, raw_deals=versions)
        )
    ) == [
        (date(2025, 10, 31), "a", 1),
        (date(2025, 11, 30), "a", 1),
        (date(2025, 12, 31), None, 1),
    ]


def test_conversion_keeps_empty_cells_and_skips_test_and_archived_deals(
    spark, tmp_path
):
    def make_versions(deal_id: int, *stage_ids: str, **latest_overrides) -> list[dict]:
        deal_versions = [
            version(
                deal_id, offset_reporting_date(index - 9), stage_id, deal_name="Real"
            )
            for index, stage_id in enumerate(stage_ids)
        ]
        return [*deal_versions[:-1], deal_versions[-1] | latest_overrides]

    versions = (
        make_versions(1, "open", "other", "open", "won")
        + make_versions(2, "open", "lost")
        + make_versions(3, "open")
    )
    versions += make_versions(4, "beta", "won", deal_name="TEST") + make_versions(
        5, "beta", "open", is_archived="true"
    )
    assert collect_sorted_rows(
        history.funnel_conversion(spark, write_crm_tables(tmp_path, raw_deals=versions))
    ) == [
        ("Alpha", "Close / Member", 1, 1, 0, 1.0),
        ("Alpha", "Start", 3, 1, 1, 0.5),
        ("Beta", "New", 0, 0, 0, None),
    ]


def test_unmapped_stages_count_each_deal_once(spark, tmp_path):
    stages = [
        *STAGES,
        stage("x", "Start"),
        stage("x", " Start"),
        stage("y", "intake"),
        stage("z", None),
    ]
    rows = [
        make_deal(1, stage_id="x", amount=2, deal_name="TEST"),
        make_deal(2, stage_id="x"),
        make_deal(3, stage_id="y"),
    ]
    assert collect_sorted_rows(
        matrix.unmapped_stage_report(
            spark, write_crm_tables(tmp_path, stages=stages, deals=rows)
        )
    ) == [
        ("Alpha", "Start", True, 2, 2),
        ("Alpha", "intake", False, 1, None),
        ("Beta", "New", False, 0, None),
    ]


def test_stage_marked_both_won_and_lost_is_inferred_as_lost(spark, tmp_path):
    stages = [
        *STAGES,
        stage("lost", "x", is_closed="true", probability=1.0),
        stage("half", "x", is_closed="true"),
    ]
    stage_ids = ["lost", "won", "half", "open", "open", "gone", None]
    rows = [
        make_deal(n, stage_id=stage_id, is_closed_won=int(n < 2))
        for n, stage_id in enumerate(stage_ids)
    ]
    assert collect_sorted_rows(
        profiling.lost_flag_inference(
            spark, write_crm_tables(tmp_path, stages=stages, deals=rows)
        )
    ) == [
        ("closed_other", 0, None, 1),
        ("lost", 1, None, 1),
        ("open", 0, None, 2),
        ("unknown", 0, None, 2),
        ("won", 1, None, 1),
    ]


def test_layer_reconciliation_uses_latest_raw_version(spark, tmp_path):
    versions = [
        version(1, offset_reporting_date(-2), "old"),
        version(1, offset_reporting_date(-1), None),
        version(3, None, "r"),
    ]
    versions += [
        version(n, offset_reporting_date(0), "r", is_archived="true") for n in (4, 5)
    ]
    versions += [
        version(6, offset_reporting_date(0), "r", deal_type=""),
        version(None, offset_reporting_date(0), "r"),
    ]
    rows = [make_deal(1), *(make_deal(n, stage_id="c") for n in (2, 4, 6))]
    assert collect_sorted_rows(
        profiling.layer_reconciliation(
            spark, write_crm_tables(tmp_path, deals=rows, raw_deals=versions)
        )
    ) == [
        (2, "missing_in_raw", None, None, "c"),
        (3, "missing_in_curated", None, "r", None),
        (4, "archived_but_present", None, "r", "c"),
        (6, "differs", "stage_id,deal_type", "r", "c"),
    ]


def test_profile_breaks_ties_lexicographically_and_trims_only_spaces_for_blanks(
    spark, tmp_path
):
    rows = [
        make_deal(n + 8, deal_type=deal_type)
        for n, deal_type in enumerate(["b", "b", "B", "B", "", " ", "\t", None])
    ]
    profile = {
        row[1]: row
        for row in collect_sorted_rows(
            profiling.deal_attribute_profile(
                spark, write_crm_tables(tmp_path, deals=rows)
            )
        )
    }
    assert len(profile) == 6
    assert profile["deal_id"] == ("curated", "deal_id", 8, 0, 0, 8, "10", 1)
    assert profile["deal_type"] == ("curated", "deal_type", 8, 1, 2, 5, "B", 2)
    assert profile["stage_id"] == ("curated", "stage_id", 8, 8, 0, 0, None, 0)


def test_options_properties_and_flags_use_exact_matching(spark, tmp_path):
    def make_entry(
        name: str, value: str | None, listed_in: str = "field_options"
    ) -> dict:
        return {"property_name": name, "option_value": value, "listed_in": listed_in}

    catalog = [make_entry("product_type", value) for value in ("A", "A", "B", None)]
    catalog += [
        make_entry("product_type", "C", "api_properties"),
        make_entry("Product_Type", "D"),
        make_entry("product_type ", "E"),
    ]
    rows = [
        make_deal(n, product_type=value)
        for n, value in enumerate(["A", "A", "a", "C", None])
    ] + [make_deal(9, vertical="")]
    versions = [
        version(1, None, None, extract_kind="full", is_closed_won=flag)
        for flag in ("true", "true", "True", None)
    ]
    tables = write_crm_tables(
        tmp_path,
        deals=rows,
        property_catalog=catalog,
        raw_deals=[*versions, version(1, None, None)],
    )
    assert collect_sorted_rows(profiling.option_value_audit(spark, tables)) == [
        ("product_type", "A", "listed", 2),
        ("product_type", "B", "unused", 0),
        ("product_type", "C", "unlisted", 1),
        ("product_type", "a", "unlisted", 1),
        ("vertical", "", "unlisted", 1),
    ]
    assert_same_rows(
        collect_sorted_rows(profiling.property_lookup(spark, tables), "option_value"),
        zip([None, "A", "A", "B", "C"]),
    )
    assert collect_sorted_rows(profiling.won_flag_counts(spark, tables)) == [
        (None, 1),
        ("True", 1),
        ("true", 2),
    ]


def test_readiness_audit_counts_joined_rows_and_distinct_deals(spark, tmp_path):
    full_extract = {"extract_kind": "full", "pipeline_id": "a"}
    versions = [
        version(1, None, "open", **full_extract, deal_type="NW | B"),
        version(2, None, "gone", **full_extract, deal_type="X"),
    ]
    tables = write_crm_tables(
        tmp_path,
        raw_deals=[*versions, version(3, None, "open", deal_type="X")],
        deals=[make_deal(1)],
    )
    assert collect_sorted_rows(profiling.crm_readiness_audit(spark, tables)) == [
        ("cell", "NW | A", " Old Intake ", 1),
        ("cell", "NW | A", "Intake", 1),
        ("mapping", "NW | B", "NW | A", 3),
        ("mapping", "X", None, 1),
        ("mismatch", "NW | B", "NW | A", 3),
        ("stage_join", "matched", None, 3),
        ("stage_join", "orphaned", None, 1),
        ("total", "NW | A", None, 1),
        ("type_full", "NW | B", None, 1),
        ("type_full", "X", None, 1),
        ("type_incr", "X", None, 1),
        ("usage_curated", None, None, 1),
        ("usage_full", "a", None, 2),
        ("won_flag", None, None, 2),
    ]
