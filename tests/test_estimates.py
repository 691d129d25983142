"""Check estimates against their error bounds, and win probabilities against a long-run Markov chain."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest

from funnelbook.definitions import load_sql_definition
from funnelbook.plans import estimates, history
from tests.support import (
    LABEL_RULES,
    connect_duckdb,
    run_sql_definition,
    make_ledger_line,
    collect_sorted_rows,
    stage,
    version,
    write_tables,
)


def assert_within_five_percent(
    estimated: list[tuple], exact: list[tuple], num_keys: int
) -> None:
    exact_by_key = {row[:num_keys]: row[num_keys:] for row in exact}
    assert len(estimated) == len(exact_by_key) > 0
    for row in estimated:
        assert row[num_keys:] == pytest.approx(
            exact_by_key[row[:num_keys]], rel=0.05, abs=2
        )


def test_stage_crosstab(spark, data_dir):
    exact = run_sql_definition("exact_stage_crosstab", data_dir / "sf0.1")
    assert_within_five_percent(
        collect_sorted_rows(estimates.approx_stage_crosstab(spark, data_dir / "sf0.1")),
        exact,
        3,
    )


def test_stage_crosstab_with_cardinality_beyond_sketch_exact_range(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        stages=[stage("0", "Intake"), stage("1", None)],
        label_rules=LABEL_RULES,
    )
    source = {
        name: f"{source_dir}/{name}.parquet" for name in ("stages", "label_rules")
    }
    source["raw_deals"] = spark.range(2_000_000).selectExpr(
        "id DIV 2 AS deal_id", "string(id % 2) AS stage_id"
    )
    levels = [("cell", "Intake"), ("cell", None), ("funnel", None)]
    exact = [(level, "NW | A", label, 1_000_000) for level, label in levels]
    assert_within_five_percent(
        collect_sorted_rows(estimates.approx_stage_crosstab(spark, source)), exact, 3
    )


def test_trailing_customers(spark, data_dir):
    exact = run_sql_definition("exact_trailing_customers", data_dir / "sf0.1")
    estimated = collect_sorted_rows(
        estimates.approx_trailing_customers(spark, data_dir / "sf0.1")
    )
    assert_within_five_percent(estimated, exact, 2)


def test_amount_quantiles(spark, data_dir):
    groups = run_sql_definition("sorted_amounts", data_dir / "sf0.1")
    amounts_by_group = dict(groups)
    estimated = collect_sorted_rows(
        estimates.approx_amount_quantiles(spark, data_dir / "sf0.1")
    )
    assert len(estimated) == len(amounts_by_group)
    for subsidiary, source_type, count, *quantiles in estimated:
        amounts = amounts_by_group[subsidiary, source_type]
        assert count == len(amounts)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = count / 1000 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= math.ceil(probability * count)
                <= max_rank + tolerance
            )


def test_amount_quantiles_merge_across_many_partitions(spark):
    group_exprs = ("1L AS subsidiary_id", "'Invoice' AS source_type")
    ledger_df = spark.range(0, 3_000_000, 1, 300).selectExpr(
        *group_exprs, "id / 100 AS amount"
    )
    ((count, *quantiles),) = collect_sorted_rows(
        estimates.approx_amount_quantiles(spark, {"ledger": ledger_df}).drop(
            *ledger_df.columns
        )
    )
    assert count == 3_000_000
    assert list(map(float, quantiles)) == pytest.approx(
        [15_000, 27_000, 29_700], abs=30
    )


def test_amount_quantiles_preserve_decimal_precision_for_large_amounts(spark, tmp_path):
    large_amounts = [
        Decimal("99999999999999999.99") - Decimal(cents) / 100 for cents in (2, 1, 0)
    ]
    lines = [make_ledger_line(1, amount=amount) for amount in large_amounts] + [
        make_ledger_line(2, subsidiary_id=1, amount="0.07"),
        make_ledger_line(3),
    ]
    quantiles_df = estimates.approx_amount_quantiles(
        spark, write_tables(tmp_path, ledger=lines)
    )
    assert collect_sorted_rows(quantiles_df, "line_count", "p50", "p99") == [
        (1, *[Decimal("0.07")] * 2),
        (3, *large_amounts[1:]),
    ]


def test_finds_heavy_hitters_among_many_infrequent_customers(spark):
    case_prefix = "CASE WHEN id % 1000 < 330 THEN 'third' WHEN id % 1000 < 335 THEN 'just in' WHEN id % 1000 < 338 THEN 'out'"
    customer_code_expr = (
        f"if(id < 1e6, {case_prefix} ELSE string(id) END, NULL) AS customer_code"
    )
    ledger_df = spark.range(0, 1_100_000, 1, 20).selectExpr(customer_code_expr)
    heavy_hitters = dict(
        collect_sorted_rows(
            estimates.approx_heavy_customers(spark, {"ledger": ledger_df})
        )
    )
    assert heavy_hitters == pytest.approx(
        {"third": 330_000, "just in": 5_000}, abs=1_000
    )


def test_win_probabilities_match_markov_chain_on_sample_data(spark, data_dir):
    conn = connect_duckdb(data_dir / "sf0.01")
    transitions = [
        row[:3] for row in conn.sql(load_sql_definition("stage_transitions")).fetchall()
    ]
    closed_stages_sql = "select stage_id, probability from stages where is_closed = 'true' and probability in (0, 1)"
    outcome_by_stage = dict(sorted(conn.sql(closed_stages_sql).fetchall()))
    stages = sorted(
        {stage_id for transition in transitions for stage_id in transition[:2]}
    )
    transition_counts = np.zeros((len(stages), len(stages)))
    for source, target, count in transitions:
        transition_counts[stages.index(source), stages.index(target)] = count * (
            source not in outcome_by_stage
        )
    transition_counts[np.diag_indices(len(stages))] += (
        transition_counts.sum(axis=1) == 0
    )
    limiting_matrix = np.linalg.matrix_power(
        transition_counts / transition_counts.sum(axis=1, keepdims=True), 2**14
    )
    expected = limiting_matrix @ [
        outcome_by_stage.get(stage_id, 0) for stage_id in stages
    ]

    probabilities = collect_sorted_rows(
        history.stage_win_chances(spark, data_dir / "sf0.01"), "stage_id", "win_chance"
    )
    assert dict(probabilities) == pytest.approx(dict(zip(stages, expected)), abs=1e-9)


def test_win_probabilities_handle_cycles_sink_stages_and_reopened_deals(
    spark, tmp_path
):
    paths = [
        ["a", "b", "a", "won"],
        ["a", "lost", "won"],
        ["b", "stuck"],
        ["x", "y", "x"],
        ["idle"],
    ]
    versions = [
        version(n, f"2025-01-0{day + 1}", stage_id)
        for n, path in enumerate(paths)
        for day, stage_id in enumerate(path)
    ]
    stages = [
        stage(name, name, is_closed="true", probability=p)
        for name, p in [("won", 1), ("won", 0), ("lost", 0)]
    ]
    probabilities_df = history.stage_win_chances(
        spark, write_tables(tmp_path, raw_deals=versions, stages=stages)
    )
    assert collect_sorted_rows(probabilities_df) == [
        ("a", 3, pytest.approx(0.4), None),
        ("b", 2, pytest.approx(0.2), None),
        ("lost", 1, 0, 0),
        ("stuck", 0, 0, None),
        ("won", 0, 1, 1),
        ("x", 1, 0, None),
        ("y", 1, 0, None),
    ]
