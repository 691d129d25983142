from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelbook.functions.dates import (
    days_between,
    month_number,
    month_number_of,
    month_start_from_number,
    as_of_date,
)
from funnelbook.functions.logic import classify, recode
from funnelbook.functions.names import normalize_name, without_accents
from funnelbook.functions.text import (
    contains_any,
    contains_none,
    like_any,
    parse_amount,
    parse_flag,
)
from funnelbook.rules import DEFAULT_RULES


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input string to its expected value."""

    def assert_outputs(column_fn, expected: dict) -> None:
        input_df = spark.createDataFrame(zip(expected), "text string")
        assert (
            dict(input_df.select("text", column_fn(F.col("text"))).collect())
            == expected
        )

    return assert_outputs


def test_contains_none_rejects_nulls_and_substring_matches(check):
    check(
        lambda text: contains_none(text, ["TEST"]),
        {None: False, "CONTEST": False, "Latest": True, "": True},
    )
    check(
        lambda text: contains_none(text, ["TEST"], case_sensitive=False),
        {"Latest": False, "Last": True},
    )
    check(lambda text: contains_none(text, []), {None: False, "TEST": True})


def test_contains_any_matches_literals_and_like_any_matches_wildcards(check):
    check(
        lambda text: contains_any(text, ["5%", "a_b"]),
        {"50": False, "5%": True, "axb": False},
    )
    check(
        lambda text: like_any(text, ["%North%West%"]),
        {"North\nand West": True, "West and North": False, None: None},
    )
    check(
        lambda text: like_any(text, ["%North%West%"], case_sensitive=False),
        {"north west": True},
    )


def test_recode_preserves_unmapped_values(check):
    check(lambda text: recode(text, {"a": "A"}), {"a": "A", "b": "b", None: None})
    check(lambda text: recode(text, {}), {"a": "a"})


def test_classify_returns_first_matching_label(check):
    def classify_text(text):
        return classify(
            {"has a": text.contains("a"), "has b": text.contains("b")}, "neither"
        )

    check(classify_text, {"ab": "has a", "b": "has b", "c": "neither", None: "neither"})


def test_parse_amount_accepts_only_plain_decimals(check):
    check(
        parse_amount,
        {
            " 900 ": 900,
            "-0.5": Decimal("-0.5"),
            "9" * 17 + ".99": Decimal("9" * 17 + ".99"),
        },
    )
    # Synthetic amounts that are deliberately malformed.
    malformed = [
        "$900",
        "900,00",
        "9e2",
        "+9",
        "9.",
        ".9",
        "9.999",
        "9\n",
        "\t9",
        "9" * 18,
        "٩",
        "",
        None,
    ]
    check(parse_amount, dict.fromkeys(malformed))


def test_parse_flag(check):
    check(
        parse_flag,
        {" TRUE ": 1, "False": 0, "yes": None, "1": None, "true\n": None, None: None},
    )


def test_days_between_counts_calendar_days(check):
    expected = {
        "2025-12-31 23:59:59": 1,
        "2026-01-01 23:59:59": 0,
        "2026-01-02 00:00:00": -1,
        None: None,
    }
    check(
        lambda text: days_between(
            text.cast("timestamp_ntz"), as_of_date(date(2026, 1, 1))
        ),
        expected,
    )


def test_month_number_round_trip(check):
    check(
        lambda text: month_number(text.cast("date")),
        {"2025-12-31": month_number_of(date(2026, 1, 1)) - 1},
    )
    check(
        lambda text: month_start_from_number(month_number(text.cast("date"))),
        {"2024-12-31": date(2024, 12, 1), None: None},
    )


def test_normalize_name(check):
    expected = {
        "  Alder & Birch,  Inc. ": "alder birch",
        "ALDER-BIRCH\nLLC": "alder birch",
        "Alder Co Ltd": "alder co",
        "Co Alder": "co alder",
        "Alderco": "alderco",
        "Émile 42": "émile 42",
        "LLC": None,
        "---": None,
        None: None,
    }
    check(lambda text: normalize_name(text, DEFAULT_RULES.legal_forms), expected)


def test_without_accents_preserves_non_latin_scripts(check):
    check(
        without_accents,
        {
            "Émile Müller": "Emile Muller",
            "E\u0301mile": "Emile",
            "हिंदी": "हिंदी",
            None: None,
        },
    )
