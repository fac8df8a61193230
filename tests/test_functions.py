"""Tests for column expressions."""

from __future__ import annotations

import math
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, struct

from tallywell.functions import aggregates, distributions, numbers, text, times
from tests.support import assert_rows_match, at, day, create_df


def assert_expression_results(spark, schema, expression, cases):
    """Assert the expression's result for each ``(*inputs, expected)`` case."""
    input_df = create_df(spark, [case[:-1] for case in cases], schema)
    assert_rows_match(input_df.withColumn("result", expression), cases)


def test_parse_time_requires_valid_timestamp_and_exact_format(spark):
    # These invalid timestamps are synthetic test data.
    invalid = [
        "30.02.2024 10:00",
        "1.02.2024 10:00",
        "01.02.2024 24:00",
        "01.02.0000 10:00",
    ]
    invalid += ["01.02.2024 10:00\n", " 01.02.2024 10:00", "01-02-2024 10:00", "", None]
    cases = [
        ("29.02.2024 23:59", at("2024-02-29 23:59")),
        *((value, None) for value in invalid),
    ]
    assert_expression_results(
        spark, "t string", times.parse_time("t", "dd.MM.yyyy HH:mm"), cases
    )


def test_parse_time_accepts_optional_fractional_seconds_up_to_six_digits(spark):
    cases = [
        ("2025-03-09 02:30:00", at("2025-03-09 02:30:00")),
        ("2025-03-09 02:30:00.5", at("2025-03-09 02:30:00.500000")),
        ("2025-03-09 02:30:00.1234567", None),
        ("2025-03-09 02:30:00.", None),
        ("2025-03-09T02:30:00", None),
    ]
    assert_expression_results(
        spark, "t string", times.parse_time("t", "yyyy-MM-dd HH:mm:ss[.SSSSSS]"), cases
    )


def test_parse_time_returns_midnight_for_date_only_format(spark):
    cases = [("12/31/2024", at("2024-12-31")), ("31/12/2024", None)]
    assert_expression_results(
        spark, "t string", times.parse_time("t", "MM/dd/yyyy"), cases
    )


def test_round_to_second_rounds_half_to_even(spark):
    cases = [
        (at("2025-01-01 00:00:00.500000"), at("2025-01-01 00:00:00")),
        (at("2025-01-01 00:00:00.500001"), at("2025-01-01 00:00:01")),
        (at("2025-01-01 23:59:59.500000"), at("2025-01-02 00:00:00")),
    ]
    assert_expression_results(spark, "t timestamp", times.round_to_second("t"), cases)


def test_calendar_expressions_use_utc_before_and_after_epoch(spark):
    calendar_struct = struct(
        times.floor_time("t", times.QUARTER_HOUR),
        times.week_start("t"),
        times.format_iso_time("t"),
        *times.calendar_parts("t").values(),
    )
    post_epoch = (
        at("2024-12-30 00:00"),
        day("2024-12-30"),
        "2024-12-30T00:14:59Z",
        0,
        1,
        12,
        2024,
    )
    pre_epoch = (
        at("1969-12-31 23:45"),
        day("1969-12-29"),
        "1969-12-31T23:59:59Z",
        2,
        1,
        12,
        1969,
    )
    cases = [
        (at("2024-12-30 00:14:59"), post_epoch),
        (at("1969-12-31 23:59:59.5"), pre_epoch),
    ]
    assert_expression_results(spark, "t timestamp", calendar_struct, cases)


def test_elapsed_days_are_24_hour_periods_rounded_down(spark):
    start = at("2025-03-08 23:00")
    minutes_to_days = {-1: -1, 0: 0, 120: 0, 1439: 0, 1440: 1}
    cases = [
        (start, start + timedelta(minutes=m), days)
        for m, days in minutes_to_days.items()
    ]
    assert_expression_results(
        spark,
        "a timestamp, b timestamp",
        times.elapsed_units("a", "b", times.DAY),
        cases,
    )


def test_rounded_ratio_equals_exact_fraction_arithmetic(spark):
    cases = [
        (a, b, float(round(Fraction(a, b), 2)))
        for a in range(210)
        for b in (3, 8, 40, 200)
    ]
    cases += [(1, 0, None), (10**12 + 5 * 10**9, 10**12, 1.0)]
    assert_expression_results(
        spark, "a bigint, b bigint", numbers.rounded_ratio("a", "b", 2), cases
    )


def test_parse_decimal_accepts_only_plain_decimal_notation(spark):
    cases = [
        ("7.5", 7.5),
        ("-3", -3.0),
        *((t, None) for t in ("tbd", "7,5", "1e3", ".5", "NaN")),
    ]
    assert_expression_results(
        spark, "t string", numbers.parse_decimal("t", signed=True), cases
    )


def test_position_category(spark):
    cases = [
        (1, 1, "first"),
        (5, 5, "last"),
        (3, 5, "other"),
        (6, 5, None),
        (None, 5, None),
    ]
    assert_expression_results(
        spark, "p int, n int", numbers.position_category("p", "n"), cases
    )


def test_replacements_apply_in_order(spark):
    replaced = text.replace_text("t", [("ё", "е"), ("ее", "!")])
    assert_expression_results(
        spark, "t string", replaced, [("её.", "!."), (None, None)]
    )


def test_extracts_and_strips_text_between_delimiters(spark):
    extracted = text.strip(text.text_before(text.text_after("t", "?c="), "&z"))
    cases = [("u?c= 1 2\n&z=3&z", "1 2"), ("u?c=1", "1"), ("u", None)]
    assert_expression_results(spark, "t string", extracted, cases)


def test_normal_p_value(spark):
    cases = [(z, math.erfc(abs(z) / math.sqrt(2))) for z in (0.0, -1.96, 3.3)]
    cases += [(9.0, 0.0), (None, None)]
    assert_expression_results(
        spark, "z double", distributions.normal_p_value("z"), cases
    )


def test_student_p_value_matches_closed_forms(spark):
    cases = [(t, 1, 1 - 2 * math.atan(abs(t)) / math.pi) for t in (0.0, -1.0, 12.706)]
    cases += [(t, 2, 1 - abs(t) / math.sqrt(2 + t * t)) for t in (0.5, 4.303)]
    cases += [(40.0, 500, 0.0), (None, 0, None)]
    assert_expression_results(
        spark, "t double, n int", distributions.student_p_value("t", "n"), cases
    )


def test_student_p_value_converges_to_normal_for_large_samples(spark):
    p_value = distributions.student_p_value(lit(1.96), lit(10**9))
    assert spark.range(1).select(p_value).first()[0] == pytest.approx(
        0.0499958, abs=1e-6
    )


def test_pearson_corr_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 997, 1, 7).selectExpr(
        "id", "0.1D AS flat", "IF(id > 0, -3 * id, NULL) y"
    )
    result_df = df.agg(
        aggregates.pearson_corr("id", "flat"), aggregates.pearson_corr("id", "y")
    )
    assert_rows_match(result_df, [(None, -1.0)])


def test_earliest_non_null_skips_nulls_and_breaks_ties_by_value(spark):
    df = create_df(spark, [(1, None), (2, "b"), (2, "B"), (3, "A")], "t int, v string")
    assert df.agg(aggregates.earliest_non_null("v", "t")).first()[0] == (2, "B")
