from __future__ import annotations

import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_from_int, date_to_int, month_diff, year_diff
from tallyhouse.functions.numbers import int_avg, int_div, mean_ratio, format_percent
from tallyhouse.functions.text import full_name, match_key, padded_side
from tests.support import create_df, collect_rows


@pytest.fixture(autouse=True, params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def assert_expression_results(spark, expression, schema, cases):
    """Evaluate an expression against test cases of the form (*inputs, expected)."""
    input_df = create_df(spark, [case[:-1] for case in cases], schema)
    assert collect_rows(input_df.select("*", expression)) == cases


def test_date_from_int_matches_python_date(spark):
    def parse_date(date_int):
        try:
            return date(date_int // 10_000, date_int // 100 % 100, date_int % 100)
        except ValueError:
            return None

    years = (-2021, 0, 999, 1000, 1582, 1900, 2000, 2020, 2021, 2100, 9999, 10_000)
    date_ints = [
        year * 10_000 + month_day
        for year in years
        for month_day in [*range(1400), 9999]
    ]
    date_ints += [2**31 - 1, -(2**31)]
    dates_df = (
        create_df(spark, zip(date_ints), "n INT")
        .repartition(2)
        .select("n", date_from_int("n"))
    )
    assert dict(collect_rows(dates_df)) == {
        n: parse_date(n) if n >= 10**7 else None for n in date_ints
    }


def test_date_to_int(spark):
    assert_expression_results(
        spark, date_to_int("d"), "d DATE", [(date(2021, 3, 9), 20210309), (None, None)]
    )


def test_month_diff_and_year_diff_count_calendar_boundaries(spark):
    new_years_eve = date(2020, 12, 31)
    new_year = date(2021, 1, 1)
    month_cases = [(new_years_eve, new_year, 1), (new_year, date(2021, 1, 31), 0)]
    month_cases += [(date(2020, 1, 31), new_year, 12), (new_year, new_years_eve, -1)]
    assert_expression_results(
        spark, month_diff("a", "b"), "a DATE, b DATE", month_cases
    )
    year_cases = [
        (new_years_eve, new_year, 1),
        (new_year, date(2021, 12, 31), 0),
        (None, new_year, None),
    ]
    assert_expression_results(spark, year_diff("a", "b"), "a DATE, b DATE", year_cases)


def test_int_div_truncates_toward_zero(spark):
    cases = [
        (7, 2, 3),
        (-7, 2, -3),
        (7, 0, None),
        (None, 2, None),
        (-(2**31), -1, 2**31),
    ]
    assert_expression_results(spark, int_div("a", "b"), "a INT, b INT", cases)


def test_int_avg_skips_nulls(spark):
    df = create_df(spark, [(1, -3), (1, -4), (1, None), (2, None)], "g INT, x INT")
    assert dict(collect_rows(df.groupBy("g").agg(int_avg("x")))) == {1: -3, 2: None}


def test_format_percent_rounds_half_away_from_zero(spark):
    cases = [
        (1, 800, "0.13%"),
        (799, 800, "99.88%"),
        (-1, 800, "-0.13%"),
        (1, -800, "-0.13%"),
        (-1, 10**6, "0.00%"),
        (1234, 10, "12,340.00%"),
        (10**15 - 1, 8 * 10**17, "0.12%"),
        (2**63 - 1, 2**63 - 1, "100.00%"),
        (5, 0, None),
        (None, 5, None),
    ]
    assert_expression_results(
        spark, format_percent(F.col("a"), F.col("b")), "a BIGINT, b BIGINT", cases
    )


def test_mean_ratio_matches_exact_fraction_arithmetic(spark):
    rng = random.Random(1)
    rows = [
        (group, rng.randint(-30, 300), rng.choice([-3, 0, 1, 2, 3, 4, 5, 6, 12, 20]))
        for group in range(3000)
        for _ in range(rng.randint(1, 4))
    ]
    # Edge cases: just below a rounding tie, its negation, an exact tie from thirds, and numeric type limits.
    near_tie = [(54, 997), (767, 991), (513, 983)]
    rows += [(-1, *pair) for pair in near_tie] + [
        (-2, -amount, quantity) for amount, quantity in near_tie
    ]
    rows += [
        (-3, 1, 3),
        (-3, 2, 3),
        (-3, 0, 7),
        (-3, 0, 7),
        (-4, 2**50 + 1, -(2**31)),
        (-5, 2**50, 1),
    ]
    rows += [
        (3000 + n // 3, rng.randint(0, 10**5), rng.choice([983, 9973, 65_537]))
        for n in range(3000)
    ]
    ratios = {group: [] for group, _, _ in rows}
    for group, amount, quantity in rows:
        if quantity:
            ratios[group].append(Fraction(amount, quantity))

    def rounded_mean(values):
        mean = sum(values) / len(values)
        return int(abs(mean) * 10 + Fraction(1, 2)) / (10 if mean >= 0 else -10)

    means_df = (
        create_df(spark, rows, "g INT, a BIGINT, q INT")
        .groupBy("g")
        .agg(mean_ratio("a", "q", 1))
    )
    assert dict(collect_rows(means_df)) == {
        g: rounded_mean(r) if r else None for g, r in ratios.items()
    }


def test_text_functions_treat_only_ascii_spaces_as_padding(spark):
    key_cases = [
        ("ab ", "AB"),
        (" ab", " AB"),
        ("ab\t", "AB\t"),
        ("\xdf", "SS"),
        (None, None),
    ]
    assert_expression_results(spark, match_key("t"), "t STRING", key_cases)
    padding_cases = [
        (" a", "leading"),
        ("a ", "trailing"),
        (" ", "both"),
        ("", None),
        ("a\xa0", None),
    ]
    assert_expression_results(spark, padded_side("t"), "t STRING", padding_cases)


def test_full_name_keeps_separator_for_null_parts(spark):
    cases = [("A", "B", "A B"), (None, "B", " B"), (None, None, " ")]
    assert_expression_results(spark, full_name("a", "b"), "a STRING, b STRING", cases)
