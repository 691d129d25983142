"""Models outperform simple baselines on held-out data, with no leakage from the rows they score."""

import pytest
from pyspark.sql import functions as F

from funnelbook.definitions import load_sql_definition
from funnelbook.plans import models
from funnelbook.sources.inputs import get_input_paths
from tests.support import (
    LABEL_RULES,
    assert_same_rows,
    connect_duckdb,
    make_deal,
    make_ledger_line,
    collect_sorted_rows,
    write_tables,
)


def evaluate_sql_metric(folder, predictions, metric_name: str) -> tuple:
    connection = connect_duckdb(folder)
    connection.register("predictions", predictions.toArrow())
    return connection.sql(load_sql_definition(metric_name)).fetchall()[0]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def samples(data_dir, request):
    return data_dir / request.param


def test_win_model_ranks_won_deals_above_lost_deals(spark, samples):
    predictions = models.deal_win_model(spark, samples)
    auc, invalid_count = evaluate_sql_metric(samples, predictions, "deal_win_quality")
    assert auc >= 0.65
    assert invalid_count == 0


def test_days_to_close_model_beats_median_baseline(spark, samples):
    predictions = models.days_to_close_model(spark, samples)
    error, baseline_error = evaluate_sql_metric(
        samples, predictions, "days_to_close_quality"
    )
    assert error <= 0.8 * baseline_error


def test_product_type_model_beats_funnel_baseline(spark, samples):
    predictions = models.product_type_model(spark, samples)
    accuracy, baseline_accuracy = evaluate_sql_metric(
        samples, predictions, "product_type_quality"
    )
    assert accuracy >= baseline_accuracy + 0.03


def test_subcategory_model_beats_subsidiary_baseline(spark, samples):
    predictions = models.ledger_subcategory_model(spark, samples)
    accuracy, baseline_accuracy, unscored_count = evaluate_sql_metric(
        samples, predictions, "ledger_subcategory_quality"
    )
    assert accuracy >= baseline_accuracy + 0.05
    assert unscored_count == 0


def test_forecast_beats_monthly_mean_baseline(spark, data_dir):
    predictions = models.sales_forecast(spark, data_dir / "sf0.1")
    error, baseline_error, misreported_count = evaluate_sql_metric(
        data_dir / "sf0.1", predictions, "sales_forecast_quality"
    )
    assert error <= 0.8 * baseline_error
    assert misreported_count == 0


@pytest.mark.parametrize(
    ("job", "table", "is_scored", "column", "altered"),
    [
        (
            models.deal_win_model,
            "deals",
            "created_at_utc >= '2025-01-01'",
            "is_closed_won",
            "1",
        ),
        (
            models.days_to_close_model,
            "deals",
            "created_at_utc >= '2025-01-01'",
            "close_date",
            "created_at_utc",
        ),
        (
            models.product_type_model,
            "deals",
            "created_at_utc >= '2025-01-01'",
            "product_type",
            "'None'",
        ),
        (
            models.ledger_subcategory_model,
            "ledger",
            "gl_date >= '2025-01-01'",
            "product_key",
            "product_key + 97",
        ),
        (
            models.sales_forecast,
            "ledger",
            "gl_date >= '2025-07-01'",
            "amount",
            "-amount",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, data_dir, job, table, is_scored, column, altered
):
    input_paths = get_input_paths(data_dir / "sf0.001")
    relabeled = spark.read.parquet(input_paths[table]).withColumn(
        column, F.expr(f"if({is_scored}, {altered}, {column})")
    )
    before = job(spark, input_paths)
    after = job(spark, input_paths | {table: relabeled})
    *keys, label_col, prediction_col = before.columns
    assert collect_sorted_rows(before, *keys, label_col) != collect_sorted_rows(
        after, *keys, label_col
    )
    assert_same_rows(
        collect_sorted_rows(before, *keys, prediction_col),
        collect_sorted_rows(after, *keys, prediction_col),
    )


@pytest.mark.parametrize("past_deals", [0, 1, 2])
def test_deal_models_score_null_and_unseen_values_with_minimal_training_data(
    spark, tmp_path, past_deals
):
    training_rows = [
        make_deal(
            1,
            created_at_utc="2024-01-01",
            close_date="2024-01-11",
            is_closed_won=1,
            product_type="Alpha",
        ),
        make_deal(
            2,
            created_at_utc="2024-01-01",
            is_closed_lost=1,
            product_type="None",
            vertical="Retail",
        ),
    ]
    scoring_rows = [
        {"deal_id": 3, "created_at_utc": "2025-01-01"},
        make_deal(4, created_at_utc="2025-06-01", amount=-5, vertical="Unseen"),
    ]
    tables = write_tables(
        tmp_path,
        deals=training_rows[:past_deals] + scoring_rows,
        label_rules=LABEL_RULES,
    )

    assert [
        0 < probability < 1
        for *_, probability in collect_sorted_rows(models.deal_win_model(spark, tables))
    ] == [True] * 2
    assert (
        collect_sorted_rows(models.days_to_close_model(spark, tables), "predicted_days")
        == [(10 if past_deals else 0,)] * 2
    )
    known_types = [row["product_type"] for row in training_rows[:past_deals]] or [None]
    assert [
        predicted_type in known_types
        for *_, predicted_type in collect_sorted_rows(
            models.product_type_model(spark, tables)
        )
    ] == [True] * 2


def test_subcategory_model_uses_end_of_long_description(spark, tmp_path):
    training_rows = [
        make_ledger_line(
            line_id, gl_date="2024-01-01", product_key=key, line_description=text
        )
        for line_id in range(30)
        for key, text in [(1, "retainer"), (2, "printed copy")]
    ]
    tables = write_tables(
        tmp_path,
        ledger=[
            *training_rows,
            make_ledger_line(99, line_description="note " * 5_000 + "PRINTED"),
        ],
        products=[
            {"product_key": 1, "subcategory_name": "Advice"},
            {"product_key": 2, "subcategory_name": "Books"},
        ],
    )
    assert collect_sorted_rows(models.ledger_subcategory_model(spark, tables)) == [
        (99, None, "Books")
    ]


def test_forecast_extrapolates_linear_trend(spark, tmp_path):
    lines = [
        make_ledger_line(
            month,
            subsidiary_id=subsidiary,
            gl_date=f"{2023 + month // 12}-{month % 12 + 1:02d}-15",
            amount=amount,
        )
        for month in range(30)
        for subsidiary, amount in [
            (1, 100 + 10 * month),
            (2, 300 + 30 * month),
            (3, None),
        ]
    ]
    forecast = collect_sorted_rows(
        models.sales_forecast(spark, write_tables(tmp_path, ledger=lines))
    )
    expected = [
        scale * (100 + 10 * month) for scale in (1, 3, 0) for month in range(30, 36)
    ]
    assert [row[-1] for row in forecast] == pytest.approx(expected)


def test_forecast_is_constant_after_eight_years_of_constant_sales(spark, tmp_path):
    days = [f"{2017 + month // 12}-{month % 12 + 1:02d}-15" for month in range(6, 102)]
    lines = [
        make_ledger_line(1, subsidiary_id=1, gl_date=day, amount=100) for day in days
    ]
    forecast = collect_sorted_rows(
        models.sales_forecast(spark, write_tables(tmp_path, ledger=lines))
    )
    assert [row[-1] for row in forecast] == pytest.approx([100] * 6)
