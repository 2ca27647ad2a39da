"""Check column expressions against Python references on generated inputs and against hand-computed cases."""

import re
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from almoner.functions import dates, numbers, predicates, text
from almoner.model import scheme
from tests.comparing import values
from tests.made_up import frame

few_large_examples = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def apply(spark, expression, inputs, dtype="string"):
    return values(
        frame(spark, [(value,) for value in inputs], f"x {dtype}").select(
            expression.alias("y")
        ),
        "y",
    )


def assert_expression_results(spark, expression, cases, dtype="string"):
    assert (
        dict(zip(cases, apply(spark, expression, cases, dtype), strict=True)) == cases
    )


def round_to_decimal(value, places):
    magnitude = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(magnitude if value >= 0 else -magnitude).scaleb(-places)


def test_blank_to_null_treats_only_spaces_as_blank(spark):
    cases = {" a b ": "a b", "": None, "   ": None, None: None, "\t": "\t", " ": " "}
    assert_expression_results(spark, text.blank_to_null("x"), cases)


def test_canonical_label_normalizes_known_labels_and_preserves_others(spark):
    label = text.canonical_label("x", scheme.STATUSES, scheme.LEGACY_STATUS_ALIASES)
    cases = {
        "ACTIVE": "Active",
        "suspended – ineligible": scheme.SUSPENDED_INELIGIBLE,
        "Áctive": "Áctive",
        None: None,
    }
    assert_expression_results(spark, label, cases)


def test_short_label_counts_code_points(spark):
    assert_expression_results(
        spark,
        text.short_label("x", max_length=3),
        {"🙂🙂🙂": "🙂🙂🙂", "🙂🙂🙂🙂": "🙂🙂🙂…"},
    )
    assert_expression_results(
        spark,
        text.short_label("x", cut_at="("),
        {"single (one) (two)": "single", "(x)": "", "wed": "wed"},
    )


def test_format_amount_rounds_half_to_even(spark):
    amount = text.format_amount(F.col("x").cast("decimal(10,2)"), suffix=" Cr")
    assert_expression_results(
        spark,
        amount,
        {"12344.5": "₹12,344 Cr", "12345.5": "₹12,346 Cr", "-0.4": "₹0 Cr", None: None},
    )


def test_to_whole_number_validates_format_and_range(spark):
    valid_cases = {
        "33232.0": 33232,
        "+7": 7,
        "-0": 0,
        "007": 7,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        "12.5",
        "1,500",
        "1e3",
        "5.",
        ".0",
        "\t5",
        "5\n",
        "٣",
        "2147483648",
        "abc",
        "",
    ]
    assert_expression_results(
        spark,
        numbers.to_whole_number("x", "int"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_to_tiny_accepts_only_0_to_255(spark):
    formats = ("{}", "{:+}", "{:05}", "{}.00")
    cases = {
        fmt.format(n): n if 0 <= n <= 255 else None
        for n in range(-300, 1300)
        for fmt in formats
    }
    assert_expression_results(spark, numbers.to_tiny("x"), cases | {"-0": 0, "-0.0": 0})


def test_to_decimal_rounds_half_away_from_zero_before_range_check(spark):
    cases = {
        "1.25": Decimal("1.3"),
        "-1.35": Decimal("-1.4"),
        "99.94": Decimal("99.9"),
        "99.95": None,
        "1e1": None,
    }
    assert_expression_results(
        spark,
        numbers.to_decimal("x", "decimal(3,1)"),
        cases | {"0.04" + "9" * 60: Decimal("0.0")},
    )


@few_large_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-(10**18), 10**18)),
        min_size=50,
        max_size=80,
    )
)
def test_percent_matches_rounded_exact_fraction(spark, pairs):
    edge_cases = [
        (201, 20_000),
        (-201, 20_000),
        (201 * 10**14, 20_000 * 10**14 + 1),
        (1, 0),
    ]
    result = frame(spark, pairs + edge_cases, "a bigint, b bigint").select(
        numbers.percent("a", "b", digits=18).alias("p")
    )
    assert values(result, "p") == [
        round_to_decimal(Fraction(100 * a, b), 2) if b else None
        for a, b in pairs + edge_cases
    ]


@pytest.mark.parametrize(
    ("inputs", "mean"),
    [([1, 2], 1), ([-1, -2], -1), ([None], None), ([2**31 - 1] * 3, 2**31 - 1)],
)
def test_integer_average_truncates_toward_zero(spark, inputs, mean):
    assert apply(spark, numbers.integer_average("x"), inputs, "int") == [mean]


def parse_date_or_none(date_string):
    if match := re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", date_string):
        year, month, day = match.groups()
    elif match := re.fullmatch(r"(\d\d?)([-/])(\d\d?)\2(\d{4})", date_string):
        day, _, month, year = match.groups()
    else:
        return None
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def test_to_date_or_null_accepts_only_valid_dates_in_supported_formats(spark):
    formats = (
        "{y}-{m:02}-{d:02}",
        "{y}-{m}-{d}",
        "{d}-{m}-{y}",
        "{d:02}/{m:02}/{y}",
        "{d}/{m}-{y}",
        "{y}/{m:02}/{d:02}",
    )
    years = ("0000", "0001", "1582", "1900", "2023", "2024", "9999", "24", "12024")
    inputs = [
        fmt.format(y=y, m=m, d=d)
        for fmt in formats
        for y in years
        for m in (0, 2, 10, 13)
        for d in (0, 9, 29, 31, 32)
    ]
    assert_expression_results(
        spark,
        dates.to_date_or_null("x"),
        {text: parse_date_or_none(text) for text in [*inputs, "2024", "2024-07-01\n"]},
    )


def test_fiscal_years_begin_in_april(spark):
    cases = {
        date(2025, 3, 31): "2024-25",
        date(2025, 4, 1): "2025-26",
        date(1999, 4, 1): "1999-00",
        None: None,
    }
    assert_expression_results(spark, dates.fiscal_year("x"), cases, "date")


def test_month_names_are_not_abbreviated(spark):
    month_starts = [date(2024, month, 1) for month in range(1, 13)]
    assert_expression_results(
        spark, dates.month_name("x"), {day: f"{day:%B}" for day in month_starts}, "date"
    )
    assert_expression_results(
        spark,
        dates.month_label("x"),
        {day: f"{day:%B} 2024" for day in month_starts},
        "date",
    )


def test_utc_day_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        datetime(2026, 1, 1, 23, 59, 59, 999_999, timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 1, timezone.utc),
    ]
    assert_expression_results(
        session, dates.utc_day("x"), {ts: ts.date() for ts in timestamps}, "timestamp"
    )


def test_bucketize_uses_inclusive_bounds_and_defaults_to_last_bucket(spark):
    ages = {
        20: "61–65",
        21: "21–30",
        30: "21–30",
        31: "31–40",
        60: "51–60",
        70: "61–65",
    }
    incomes = {
        -1: "Below ₹50K",
        49_999: "Below ₹50K",
        50_000: "₹50K–1L",
        199_999: "₹1.5L–2L",
        300_000: "₹2L–2.5L",
    }
    assert_expression_results(
        spark,
        predicates.bucketize("x", scheme.AGE_GROUPS, scheme.LAST_AGE_GROUP),
        ages,
        "int",
    )
    assert_expression_results(
        spark,
        predicates.bucketize("x", scheme.INCOME_BANDS, scheme.LAST_INCOME_BAND),
        incomes,
        "int",
    )


def test_flag_returns_zero_for_null_condition(spark):
    assert_expression_results(
        spark,
        predicates.flag(predicates.mentions("x", "50%")),
        {"Over 50%": 1, "Over 500": 0, None: 0},
    )
