"""Tests for the monthly bridge of each funnel's open deal value."""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from funnelbook.plans import history
from tests.support import LABEL_RULES, collect_sorted_rows, stage, version, write_tables

STAGES = [
    *[stage("a", "Intake")] * 2,
    stage("a2", "Old Intake"),
    stage("b", "Intake", pipeline_label="NW | B"),
    stage("both", "Intake"),
    stage("both", "Intake", pipeline_label="NW | B"),
    stage("won", "Delivered", is_closed="true", probability=1),
    stage("lost", "Lost", is_closed="true", probability=0),
    stage("lost", "Delivered", is_closed="true", probability=1),
]


def make_priced_version(
    deal_id: int | None, modified_at: str | None, stage_id: str, amount: str, **columns
) -> dict:
    return version(
        deal_id,
        modified_at,
        stage_id,
        **{"deal_name": "Deal", "amount": amount, **columns}
    )


def test_bridge_classifies_all_movement_types(spark, tmp_path, either_size):
    versions = [
        make_priced_version(deal_id, "2020-05-05", "a", str(2**deal_id))
        for deal_id in range(7)
    ]
    versions += [
        make_priced_version(0, "2025-01-05", "lost", "9"),
        make_priced_version(0, "2025-01-31 23:59", "a2", "1.00"),
        # The unparseable amount is synthetic test data.
        make_priced_version(1, "2025-01-05", "a", "n/a"),
        make_priced_version(2, "2025-01-05", "won", "400"),
        make_priced_version(3, "2025-01-05", "lost", "8", is_archived="true"),
        make_priced_version(4, "2025-01-05", "a", "16", is_archived="true"),
        make_priced_version(4, "2025-03-01", "a", "17"),
        make_priced_version(5, "2025-01-05", "a", "32", deal_name="TEST"),
        make_priced_version(6, "2025-01-05", "b", "64"),
        make_priced_version(7, "2025-01-05", "both", "128"),
        make_priced_version(7, "2025-04-01", "won", "128"),
        make_priced_version(8, None, "a", "256"),
        make_priced_version(None, "2025-01-05", "a", "512"),
    ]
    tables = write_tables(
        tmp_path, raw_deals=versions * 2, stages=STAGES, label_rules=LABEL_RULES
    )
    assert collect_sorted_rows(
        history.funnel_value_bridge(spark, tables, as_of=date(2025, 4, 20), months=3)
    ) == [
        ("2025-01", "Alpha", "carried", 1, 1, 1),
        ("2025-01", "Alpha", "entered", 1, 0, 128),
        ("2025-01", "Alpha", "lost", 1, 8, 0),
        ("2025-01", "Alpha", "removed", 3, 112, 0),
        ("2025-01", "Alpha", "repriced", 1, 2, 0),
        ("2025-01", "Alpha", "won", 1, 4, 0),
        ("2025-01", "Beta", "entered", 2, 0, 192),
        ("2025-02", "Alpha", "carried", 3, 129, 129),
        ("2025-02", "Beta", "carried", 2, 192, 192),
        ("2025-03", "Alpha", "carried", 3, 129, 129),
        ("2025-03", "Alpha", "entered", 1, 0, 17),
        ("2025-03", "Beta", "carried", 2, 192, 192),
    ]


def test_opening_amount_equals_prior_closing_regardless_of_month_range(spark, data_dir):
    bridge_rows = collect_sorted_rows(
        history.funnel_value_bridge(spark, data_dir / "sf0.01")
    )
    opening, closing = Counter(), Counter()
    for month, funnel, _, _, opening_amount, closing_amount in bridge_rows:
        opening[month, funnel] += opening_amount
        closing[month, funnel] += closing_amount
    months, funnels = (sorted({key[index] for key in opening}) for index in (0, 1))
    assert len(months) == 24
    for prev_month, month in zip(months, months[1:]):
        assert [opening[month, funnel] for funnel in funnels] == [
            closing[prev_month, funnel] for funnel in funnels
        ]

    two_month_df = history.funnel_value_bridge(
        spark, data_dir / "sf0.01", as_of=date(2025, 7, 1), months=2
    )
    assert collect_sorted_rows(two_month_df) == [
        row for row in bridge_rows if row[0] in ("2025-05", "2025-06")
    ]


def test_movements_report_deal_status_before_and_after(spark, tmp_path):
    # Entry n holds the (December, January) versions of deal n.
    transitions = [
        (None, {"stage_id": "a"}),
        ({"stage_id": "a"}, {"stage_id": "b"}),
        ({"stage_id": "lost"}, {"stage_id": "a"}),
        ({"stage_id": "a"}, {"stage_id": "won", "is_archived": "true"}),
        ({"stage_id": "a"}, {"stage_id": "a", "deal_name": None}),
        ({"stage_id": "a"}, {"stage_id": None}),
        ({"stage_id": "a"}, {"stage_id": "a2"}),
        (None, {"stage_id": "won"}),
    ]
    versions = [
        make_priced_version(deal_id, modified_at, amount="5", **state)
        for deal_id, states in enumerate(transitions)
        for modified_at, state in zip(["2024-12-31", "2025-01-01"], states)
        if state
    ]
    tables = write_tables(
        tmp_path, raw_deals=versions * 2, stages=STAGES, label_rules=LABEL_RULES
    )
    movements_df = history.funnel_value_movements(
        spark, tables, as_of=date(2025, 2, 1), months=1
    )
    assert collect_sorted_rows(
        movements_df,
        "deal_id",
        "pipeline_label",
        "movement",
        "standing_before",
        "standing_after",
    ) == [
        (0, "Alpha", "entered", "new", "open"),
        (1, "Alpha", "removed", "open", "open"),
        (1, "Beta", "entered", "open", "open"),
        (2, "Alpha", "entered", "lost", "open"),
        (3, "Alpha", "won", "open", "archived"),
        (4, "Alpha", "removed", "open", "not_real"),
        (5, "Alpha", "removed", "open", "unreported"),
    ]


def test_aggregated_movements_match_bridge(spark, data_dir):
    movements_df = history.funnel_value_movements(spark, data_dir / "sf0.01")
    grouped = movements_df.groupBy("report_month", "pipeline_label", "movement")
    bridge_df = history.funnel_value_bridge(spark, data_dir / "sf0.01").filter(
        "movement != 'carried'"
    )
    assert (
        collect_sorted_rows(
            grouped.agg(F.count("*"), F.sum("opening_amount"), F.sum("closing_amount"))
        )
        == collect_sorted_rows(bridge_df)
        != []
    )


def test_yield_attributes_open_value_to_outcome_of_same_funnel_interval(
    spark, tmp_path
):
    versions = [
        make_priced_version(deal_id, "2020-05-05", "a", str(10**deal_id))
        for deal_id in range(4)
    ]
    versions += [
        make_priced_version(0, "2025-02-10", "a2", "2"),
        make_priced_version(0, "2025-03-10", "won", "7"),
        make_priced_version(1, "2025-02-10", "lost", "10"),
        make_priced_version(1, "2025-03-10", "a", "20"),
        make_priced_version(2, "2025-02-10", "b", "100"),
        make_priced_version(2, "2025-03-31", "won", "100"),
        make_priced_version(3, "2025-04-01", "won", "1000"),
    ]
    tables = write_tables(
        tmp_path, raw_deals=versions * 2, stages=STAGES, label_rules=LABEL_RULES
    )
    assert collect_sorted_rows(
        history.funnel_value_yield(
            spark, tables, as_of=date(2025, 4, 20), months=3, horizon=1
        )
    ) == [
        ("2025-01", "Alpha", 4, 1111, 1, 10, 100, 1000, 0, 0),
        ("2025-02", "Alpha", 2, 1002, 2, 0, 0, 1000, 2, 2 / 1002),
        ("2025-02", "Beta", 1, 100, 100, 0, 0, 0, 100, 1),
        ("2025-03", "Alpha", 2, 1020, 0, 0, 0, 1020, None, None),
    ]


def test_yield_outcomes_sum_to_bridge_closing_amounts(spark, data_dir):
    grouped = history.funnel_value_bridge(spark, data_dir / "sf0.01").groupBy(
        "report_month", "pipeline_label"
    )
    outcomes_df = history.funnel_value_yield(spark, data_dir / "sf0.01").selectExpr(
        "report_month",
        "pipeline_label",
        "won_amount + lost_amount + removed_amount + undecided_amount",
    )
    expected = [
        row for row in collect_sorted_rows(grouped.sum("closing_amount")) if row[-1]
    ]
    assert (
        [row for row in collect_sorted_rows(outcomes_df) if row[-1]] == expected != []
    )
