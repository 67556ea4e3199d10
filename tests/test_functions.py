"""Unit tests for column expressions. The malformed inputs are synthetic."""

import math
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, concat_ws

from linegauge.functions import labels, numbers, parsing, times
from linegauge.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, struct_of
from tests.support import make_df, collect_sorted_rows


def evaluate(spark, expression, inputs, data_type=STRING) -> list:
    """Evaluate the expression with the inputs as column `x` and return the results in input order."""
    df = make_df(spark, list(enumerate(inputs)), struct_of(place=INT, x=data_type))
    return [value for _, value in collect_sorted_rows(df.select("place", expression))]


def assert_maps(spark, expression, cases: dict, data_type=STRING) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_parse_number_accepts_ascii_decimals_with_optional_spaces(spark):
    valid_cases = {".5": 0.5, "3.": 3.0, "1E3": 1000.0, " -2.5e-1 ": -0.25, "+7": 7.0}
    valid_cases |= {"INF": math.inf, " -Infinity ": -math.inf}
    invalid_inputs = ["37f", "1d", "0x1p3", "0X1P3", "412,75", "４９８", "\t5", "5\n"]
    invalid_inputs += ["1.2.3", "NaN", "+nan", "", "e5", "5inf", None]
    assert_maps(
        spark, parsing.parse_number("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("019.eE+- xXpfd\t", max_size=6), min_size=300, max_size=300))
def test_parse_number_matches_reference_grammar(spark, texts):
    grammar = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    expected = [float(text) if re.fullmatch(grammar, text) else None for text in texts]
    assert evaluate(spark, parsing.parse_number("x"), texts) == expected


def test_parse_id_truncates_toward_zero_and_rejects_int32_overflow(spark):
    cases = {
        "3.0": 3,
        "3.7": 3,
        "-3.7": -3,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "inf": None,
        "x": None,
    }
    assert_maps(spark, parsing.parse_id("x"), cases)


def test_parse_flag_accepts_boolean_literals_and_numbers(spark):
    cases = {
        "True": True,
        " fALSE ": False,
        "1.0": True,
        "0": False,
        "-1": True,
        "yes": None,
        "T": None,
        "nan": None,
    }
    assert_maps(spark, parsing.parse_flag("x"), cases)


def test_parse_timestamp_normalizes_to_utc(spark):
    cases = {
        "2026-01-01T23:30:00-05:00": datetime(2026, 1, 2, 4, 30),
        "2026-03-08 23:59:00+23:59": datetime(2026, 3, 8),
        "2026-01-01 06:05:12.123456789": datetime(2026, 1, 1, 6, 5, 12, 123456),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        " 2026-01-01 ": datetime(2026, 1, 1),
        **dict.fromkeys(
            [
                "2026-02-30 06:00:00",
                "06:00:00",
                "2026",
                "0000-01-01",
                "2026-01-01 06:00:00 UTC",
                "now",
            ]
        ),
    }
    assert_maps(spark, parsing.parse_timestamp("x"), cases)


def test_parse_timestamp_tries_fallback_formats_in_order(spark):
    cases = {
        "08/03/2026 02:30 ": datetime(2026, 3, 8, 2, 30),
        "20260102": datetime(2026, 1, 2),
    }
    cases |= {
        "2026-01-01": datetime(2026, 1, 1),
        "31/02/2026 08:30": None,
        "soon": None,
    }
    assert_maps(
        spark, parsing.parse_timestamp("x", ["dd/MM/yyyy HH:mm", "yyyyMMdd"]), cases
    )


def test_missing_tokens_must_match_exactly(spark):
    cases = {" NA": " NA", "na": "na", **dict.fromkeys(parsing.MISSING_TOKENS)}
    assert_maps(spark, parsing.parse_text("x"), cases)


def test_only_ascii_letters_are_lowercased(spark):
    assert_maps(spark, parsing.lower_ascii("x"), {"AB-c ": "ab-c ", "ÉA": "Éa", "": ""})


def test_measures_round_half_away_from_zero(spark):
    cases = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        999.996: Decimal(1000),
        1e8: None,
        math.inf: None,
    }
    assert_maps(spark, numbers.round_measure("x"), cases, DOUBLE)


def test_exceeds_threshold_is_false_at_boundary(spark):
    cases = {3.0: False, math.nextafter(3, 4): False, -3.000001: True, None: False}
    assert_maps(spark, numbers.exceeds_threshold("x", 3), cases, DOUBLE)


def test_exact_sum_handles_totals_beyond_int64(spark):
    total = (
        spark.range(1000)
        .selectExpr(numbers.exact_sum_sql(f"{-(2**62)} + id", bits=63))
        .first()[0]
    )
    assert total == sum(i - 2**62 for i in range(1000))


def test_date_parts_use_calendar_year_and_iso_week(spark):
    parts = array(times.date_key("x"), *times.calendar_parts("x"))
    cases = {
        date(2027, 1, 1): [20270101, 1, 1, 2027, 53],
        date(2024, 12, 30): [20241230, 30, 12, 2024, 1],
    }
    assert_maps(spark, parts, cases, DATE)


def test_off_hours_timestamps_align_to_next_shift(spark):
    shift_start = datetime(2026, 12, 31, 6)
    last_in_shift = datetime(2026, 12, 31, 21, 59, 59, 999999)
    cases = {
        datetime(2026, 12, 31, 5, 59, 59): shift_start,
        shift_start: shift_start,
        last_in_shift: last_in_shift,
        datetime(2026, 12, 31, 22): datetime(2027, 1, 1, 6),
        None: None,
    }
    assert_maps(spark, times.align_to_shift("x"), cases, TIMESTAMP)


def test_completion_time_can_fall_after_shift_end(spark):
    completed_at = times.completion_time("x", "300D", "10D")
    assert_maps(
        spark,
        completed_at,
        {datetime(2026, 1, 1, 21, 58): datetime(2026, 1, 1, 22, 13)},
        TIMESTAMP,
    )


def test_shift_and_experience_are_derived_from_operator_id(spark):
    combined_label = concat_ws(
        "/", labels.operator_shift(col("x")), labels.operator_experience(col("x"))
    )
    cases = {
        100: "Evening/Junior",
        119: "Day/Junior",
        120: "Night/Mid",
        139: "Day/Mid",
        140: "Evening/Senior",
    }
    assert_maps(
        spark, combined_label, {**cases, -3: "Night/Junior", -1: "Day/Junior"}, BIGINT
    )


@pytest.mark.parametrize(
    "text, cases",
    [
        (
            lambda: labels.format_ratio("x", "1000", 2),
            {125: "0.12", 135: "0.14", 0: "0.00", 41230400: "41230.40"},
        ),
        (
            lambda: labels.format_count("x"),
            {999: "999", 12000: "12,000", 10**12: "1,000,000,000,000"},
        ),
    ],
    ids=["ratio", "count"],
)
def test_formats_numbers_for_display(spark, text, cases):
    assert_maps(spark, text(), cases, BIGINT)
