"""Forecasts monthly sales by subsidiary.

Most subsidiaries have too few sales to estimate their own trend or seasonality. The forecast is therefore top-down:
both are fitted on group totals, and the result is allocated to subsidiaries by their recent share of sales.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelbook.functions.dates import (
    month_label,
    month_number,
    month_number_of,
    month_start_from_number,
)
from funnelbook.functions.money import MONEY_TOTAL_TYPE, total_or_zero
from funnelbook.plans.ledger.scopes import read_sales
from funnelbook.rules import DEFAULT_RULES, FORECAST_CUTOFF, Rules
from funnelbook.sources.inputs import Source, open_inputs
from funnelbook.sources.workspace import materialize

# Half-lives of the exponential decay weights used for the group's curve and for each subsidiary's share of it.
_CURVE_HALF_LIFE_MONTHS = 36
_SHARE_HALF_LIFE_MONTHS = 12


def _fit_seasonal_trend(history: DataFrame, months: int) -> dict[int, float]:
    """Fit a linear trend with multiplicative monthly seasonality to group sales, collected as one row per month.

    Returns fitted values keyed by month offset from the cutoff, for each past month with sales and the next ``months``.
    """
    totals = (
        history.groupBy("month")
        .agg(F.sum("amount").cast("double"), F.sum("lines"))
        .collect()
    )
    if not totals:
        return dict.fromkeys(range(months), 0.0)
    offsets, sales, line_counts = map(np.array, zip(*sorted(totals)))
    season = offsets % 12
    weights = (line_counts * 2 ** (offsets / _CURVE_HALF_LIFE_MONTHS)).clip(
        min=np.finfo(float).eps
    )

    # Estimate the slope only from the same calendar month across years, so seasonality is not mistaken for trend.
    centered_offsets = (
        offsets
        - np.bincount(season, weights * offsets)[season]
        / np.bincount(season, weights)[season]
    )
    sum_of_squares = (weights * centered_offsets**2).sum()
    slope = (
        (weights * centered_offsets * sales).sum() / sum_of_squares
        if sum_of_squares
        else 0.0
    )
    timeline = np.concatenate([offsets, np.arange(months)])
    trend = np.average(sales, weights=weights) + slope * (
        timeline - np.average(offsets, weights=weights)
    )
    trend = trend.clip(min=0)

    expected_sales = np.bincount(season, weights * trend[: len(offsets)], 12)
    seasonal_factors = np.divide(
        np.bincount(season, weights * sales, 12),
        expected_sales,
        out=np.ones(12),
        where=expected_sales > 0,
    )
    return dict(
        zip(timeline.tolist(), (trend * seasonal_factors[timeline % 12]).tolist())
    )


def sales_forecast(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    cutoff: date = FORECAST_CUTOFF,
    months: int = 6,
) -> DataFrame:
    """Return forecast and actual sales per subsidiary for ``months`` months, starting with the month of ``cutoff``."""
    cutoff_month = month_number_of(cutoff)
    month_offset = F.col("month")
    monthly_sales = materialize(
        read_sales(
            open_inputs(spark, source), rules, "subsidiary_id", "gl_date", "amount"
        )
        .filter("subsidiary_id IS NOT NULL AND gl_date IS NOT NULL")
        .groupBy(
            "subsidiary_id", (month_number("gl_date") - cutoff_month).alias("month")
        )
        .agg(total_or_zero("amount").alias("amount"), F.count("*").alias("lines"))
    )
    curve = _fit_seasonal_trend(monthly_sales.filter(month_offset < 0), months)
    group_level = sum(
        value * 2 ** (offset / _SHARE_HALF_LIFE_MONTHS)
        for offset, value in curve.items()
        if offset < 0
    )
    forecast_factors = [
        curve[step] / group_level if group_level else 0.0 for step in range(months)
    ]

    subsidiary_level = F.sum(
        F.col("amount") * F.pow(F.lit(2), month_offset / _SHARE_HALF_LIFE_MONTHS)
    )
    return (
        monthly_sales.filter(month_offset < 0)
        .groupBy("subsidiary_id")
        .agg(subsidiary_level.alias("level"))
        .select("*", F.posexplode(F.lit(forecast_factors)).alias("month", "factor"))
        .join(monthly_sales, ["subsidiary_id", "month"], "left")
        .select(
            "subsidiary_id",
            month_label(month_start_from_number(month_offset + cutoff_month)).alias(
                "gl_month"
            ),
            F.coalesce("amount", F.lit(0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("actual_amount"),
            (F.col("level") * F.col("factor")).alias("forecast_amount"),
        )
    )
