"""Check column expressions against exact arithmetic in Python."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import combinations_with_replacement
from math import floor, isqrt
from random import Random
from statistics import variance

from pyspark.sql import functions as F

from cartlore.functions.dates import month_label, months_since, weekday_name
from cartlore.functions.gaps import gap_stddev, mean_gap
from cartlore.functions.money import line_revenue, percent, divide_rounded
from cartlore.functions.parsing import parse_date, parse_price
from tests.comparison import collect_tuples


def to_cents(value: Fraction) -> Fraction:
    return Fraction(floor(abs(value) * 100 + Fraction(1, 2)), 100) * (
        1 if value > 0 else -1
    )


def test_line_revenue_is_exact_at_type_limits(spark):
    lines = [
        (-(2**31), Decimal("99999999.99"), Decimal("-999.99")),
        (1, Decimal("0.01"), Decimal("99.99")),
    ]
    df = spark.createDataFrame(
        [*lines, (1, Decimal(1), None)],
        "quantity int, unit_price decimal(10,2), discount_percent decimal(5,2)",
    )
    expected = [
        (quantity * Fraction(price) * (1 - Fraction(discount) / 100),)
        for quantity, price, discount in lines
    ]
    assert collect_tuples(df.select(line_revenue())) == [*expected, (None,)]


def test_division_avoids_double_rounding(spark):
    rng, epsilon = Random(0), Decimal("0.000001")
    pairs = [
        (Decimal("0.014999"), Decimal(3)),
        (Decimal("-0.015"), Decimal(3)),
        (Decimal(10**20), epsilon * 3),
    ]
    for _ in range(500):
        divisor = Decimal(
            rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randrange(1, 14))
        )
        rounding_midpoint = (rng.randrange(-9999, 9999) + Decimal("0.5")) / rng.choice(
            [100, 10000]
        )
        pairs.append(
            (rounding_midpoint * divisor + rng.choice([-1, 0, 1]) * epsilon, divisor)
        )
    df = spark.createDataFrame(
        [*pairs, (Decimal(1), Decimal(0))], "a decimal(38,6), b decimal(38,6)"
    )

    ratios = [Fraction(a) / Fraction(b) for a, b in pairs]
    expected = [(to_cents(ratio), to_cents(100 * ratio)) for ratio in ratios]
    assert collect_tuples(df.select(divide_rounded("a", "b"), percent("a", "b"))) == [
        *expected,
        (None, None),
    ]


def test_gap_statistics_round_half_up(spark):
    samples = [
        gaps
        for size in range(6)
        for gaps in combinations_with_replacement([0, 1, 2, 3, 7, 10, 365], size)
    ]
    df = spark.createDataFrame(
        [(len(gaps), sum(gaps), sum(gap * gap for gap in gaps)) for gaps in samples],
        "n long, total long, squares long",
    )
    count, total, sum_of_squares = map(F.col, df.columns)
    expected = [
        (
            (2 * sum(gaps) + len(gaps)) // (2 * len(gaps)) if gaps else None,
            (
                (isqrt(floor(4 * variance(map(Fraction, gaps)))) + 1) // 2
                if len(gaps) > 1
                else None
            ),
        )
        for gaps in samples
    ]
    assert (
        collect_tuples(
            df.select(mean_gap(count, total), gap_stddev(count, total, sum_of_squares))
        )
        == expected
    )


def test_calendar_expressions(spark):
    df = spark.createDataFrame(
        [(date(2023, 12, 31), date(2024, 1, 1)), (None, None)], "a date, b date"
    )
    actual_df = df.select(months_since("a", "b"), month_label("a"), weekday_name("b"))
    assert collect_tuples(actual_df) == [
        (1, "2023-12", "Monday   "),
        (None, None, None),
    ]


def parse_texts(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_tuples(df.select("text", parser("text"))))


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {
        " 2024-02-29  ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "9999-12-31": date(9999, 12, 31),
    }
    # Deliberately malformed synthetic values.
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2025-1-5",
        "2025-01",
        "",
        "2025-01-05\n",
        "2025-01-05 tbc",
        "+2025-01-05",
        None,
    ]
    assert parse_texts(spark, parse_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_price_accepts_only_plain_decimals_in_range(spark):
    valid = {
        " +1.005 ": "1.01",
        "-1.005": "-1.01",
        "0.004" + "9" * 4000: "0",
        "0" * 4000 + "7": "7",
    }
    valid["99999999.994"] = "99999999.99"
    # Deliberately malformed synthetic values.
    invalid = [
        "99999999.995",
        "100000000",
        "1.",
        ".5",
        "1e3",
        "1,50",
        "",
        "5\n",
        "\t5",
        "¤5",
        "١٢",
        "NaN",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert parse_texts(spark, parse_price, expected) == expected
