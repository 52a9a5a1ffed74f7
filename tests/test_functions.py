"""Tests for column expressions, using synthetic edge-case values."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from martwright.functions import dates, grades, money, parsing, text
from tests.support import make_df, settings

VALID_DATES = {
    "2024-02-29": date(2024, 2, 29),
    "  02/03/2024 ": date(2024, 2, 3),
    "09-sEP-2021": date(2021, 9, 9),
    "31-Dec-9999": date(9999, 12, 31),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
}
INVALID_DATES = [
    *[None, "", "2023-02-29", "0000-01-01", "2023-05", "2023-6-8", "2023-06-08 approx"],
    *[
        "2023-06-08\n",
        "\t2023-06-08",
        "13/01/2023",
        "01-Foo-2023",
        "01-June-2023",
        "２０２３-01-01",
    ],
]

VALID_TIMESTAMPS = {
    "2023-03-12": datetime(2023, 3, 12),
    " 2023-03-12 02:30": datetime(2023, 3, 12, 2, 30),
    "2023-03-12T02:30Z": datetime(2023, 3, 12, 2, 30),
    "2023-03-12T23:59:59.9999999-08:00": datetime(2023, 3, 12, 23, 59, 59, 999_999),
    "2023-03-12 00:00:01.5+02:00": datetime(2023, 3, 12, 0, 0, 1, 500_000),
}
INVALID_TIMESTAMPS = [
    *[
        None,
        "2023-03-12Z",
        "2023-03-12 24:00",
        "2023-03-12 10:60",
        "2023-03-12 23:59:60",
    ],
    *[
        "2023-03-12 10",
        "2023-03-12 10:00:00.",
        "14:05:09",
        "1688169600000",
        "03/12/2023",
    ],
]

VALID_AMOUNTS = {
    " +1.005 ": "1.01",
    "-0.005": "-0.01",
    "-0.004": "0",
    ".5": "0.5",
    "7.": "7",
    "1.5e+3": "1500",
    "5E-3": "0.01",
    "99999999.994": "99999999.99",
    "0" * 50 + "1." + "4" * 50: "1.44",
    "0e99": "0",
    "1e-999999999": "0",
}
INVALID_AMOUNTS = [
    None,
    "",
    ".",
    "-",
    "1e",
    "99999999.995",
    "1e999999999",
    "NaN",
    "1,249",
    "1d",
    "1\t",
]

VALID_COUNTS = {
    "2.5": 3,
    "-2.5": -3,
    "0.4": 0,
    "1e1": 10,
    "9223372036854775807.4": 2**63 - 1,
}
INVALID_COUNTS = ["9223372036854775807.5", "4" * 45, "3 pcs", "Infinity", "٣"]


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(function, rows, *types):
        column_names = [f"argument_{i}" for i in range(len(types))]
        schema = ", ".join(["place int", *map(" ".join, zip(column_names, types))])
        input_df = make_df(spark, [(i, *row) for i, row in enumerate(rows)], schema)
        results = input_df.select("place", function(*map(col, column_names))).collect()
        return [value for _, value in sorted(results)]

    return evaluate_expression


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (parsing.parse_date, VALID_DATES, INVALID_DATES),
        (parsing.parse_time, VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
        (
            parsing.parse_money,
            {raw: Decimal(value) for raw, value in VALID_AMOUNTS.items()},
            INVALID_AMOUNTS,
        ),
        (parsing.parse_whole_number, VALID_COUNTS, INVALID_COUNTS),
    ],
)
def test_parsers_are_strict_and_never_raise(spark, evaluate, parse, good, bad, ansi):
    expected = good | dict.fromkeys(bad)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(expected, evaluate(parse, zip(expected), "string"))) == expected


def test_title_case_starts_words_after_ascii_separators_only(evaluate):
    expected = {
        "mary-JANE o'neil": "Mary-Jane O'neil",
        "a=b`c/d_e.f\tg\nh": "A=b`c/D_E.F\tG\nH",
        "éva öst": "Éva öst",
        "вЕЛ 🎁box 3rd--x ": "Вел 🎁box 3rd--X ",
        "": "",
        None: None,
    }
    assert evaluate(text.title_case, zip(expected), "string") == list(expected.values())


def test_title_case_handles_very_long_word(evaluate):
    assert evaluate(text.title_case, [("x" * 200_000,)], "string") == [
        "X" + "x" * 199_999
    ]


def test_is_blank_matches_only_null_empty_or_spaces(evaluate):
    values = [None, "", "  ", "\t", " ", " x"]
    assert evaluate(text.is_blank, zip(values), "string") == [True] * 3 + [False] * 3


def test_quotient_avoids_double_rounding(evaluate):
    rng = random.Random(1)
    cents = [
        (rng.randint(-(10**6), 10**6), rng.choice([800, 200, 7, 300]))
        for _ in range(300)
    ]
    cents += [(10**17, 2 * 10**19 + 1), (10**17, 2 * 10**19)]

    def reference_quotient(dividend, divisor):
        hundredths = math.floor(abs(Fraction(dividend, divisor)) * 100 + Fraction(1, 2))
        return Decimal(hundredths).copy_sign(dividend) / 100

    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in [*cents, (1, 0)]]
    results = evaluate(
        money.quotient, rows, money.MONEY_TOTAL_TYPE, money.MONEY_TOTAL_TYPE
    )
    assert results == [*(reference_quotient(*pair) for pair in cents), None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_gross_amount_fails_on_overflow(spark, evaluate, ansi):
    types = ("bigint", money.MONEY_TYPE)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(money.gross_amount, [(3, Decimal(2)), (3, None)], *types) == [
            6,
            None,
        ]
        with pytest.raises(PySparkException, match="does not fit"):
            evaluate(money.gross_amount, [(2, Decimal(50_000_000))], *types)


def test_date_differences_count_calendar_boundaries(evaluate):
    date_pairs = [
        (date(2024, 1, 31), date(2024, 2, 1)),
        (date(2023, 2, 1), date(2024, 1, 31)),
    ]
    assert evaluate(dates.months_apart, date_pairs, "date", "date") == [1, 11]

    timestamps = [(datetime(2024, 1, 31, 23, 59),), (datetime(2024, 2, 2),)]
    day_diffs = evaluate(
        lambda ts: dates.days_until(date(2024, 2, 1), ts), timestamps, "timestamp_ntz"
    )
    assert day_diffs == [1, -1]


def test_hour_start_is_unaffected_by_dst_gap(evaluate):
    hour_starts = evaluate(
        dates.hour_start, [(datetime(2023, 3, 12, 2, 45),)], "timestamp_ntz"
    )
    assert hour_starts == [datetime(2023, 3, 12, 2)]


def test_customer_tier_requires_both_spend_and_order_count(evaluate):
    rows = [
        (150_000, 3),
        (150_000, 2),
        (80_000, 1),
        (79_999, 9),
        (29_999, 9),
        (None, 0),
    ]
    tiers = ["PLATINUM", "GOLD", "SILVER", "SILVER", "BRONZE", "BRONZE"]
    assert evaluate(grades.customer_tier, rows, "int", "int") == tiers


def test_engagement_thresholds_are_inclusive(evaluate):
    statuses = evaluate(
        grades.engagement_status, zip([-5, 30, 31, 90, 91, 180, 181]), "int"
    )
    assert statuses == ["HIGHLY ACTIVE"] * 2 + ["ACTIVE"] * 2 + ["AT RISK"] * 2 + [
        "INACTIVE"
    ]
