"""Tests for strict number and date parsing, and for timestamp arithmetic."""

from datetime import date, datetime

from pyspark.sql.functions import struct, unix_micros

from tests.support import evaluate
from tunemill.functions.numbers import parse_decimal, parse_integer
from tunemill.functions.times import (
    from_instant,
    real_date,
    slot_start,
    to_instant,
    twelve_hour_text,
)


def test_parse_integer_accepts_only_sign_and_digits_within_range(spark):
    cases = {"7": 7, "+07": 7, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(
        ["2147483648", " 1", "1\n", "1.0", "1e1", "", "-", "١", None]
    )
    assert evaluate(spark, parse_integer, cases) == cases


def test_parse_decimal_accepts_only_finite_decimal_literals(spark):
    cases = {"0.5": 0.5, "-.5": -0.5, "5.": 5.0, "+1E-1": 0.1}
    cases |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1f", "0x1p3", " 1", ".", "e1", "", None]
    )
    assert evaluate(spark, parse_decimal, cases) == cases
    assert evaluate(spark, lambda text: parse_decimal(text, "float"), ["1e39"]) == {
        "1e39": None
    }


def test_date_parsing_accepts_only_valid_full_iso_dates(spark):
    cases = {"2024-02-29": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        ["2023-02-29", "2024-1-5", "2024-01-05 ", "2024-01", "0000-01-01", None]
    )
    assert evaluate(spark, real_date, cases) == cases


def test_twelve_hour_format_uses_hours_1_to_12(spark):
    cases = {
        datetime(2024, 3, 10, 0, 5, 59): "2024-03-10 12:05",
        datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30",
        datetime(2024, 3, 10, 12, 5): "2024-03-10 12:05",
        datetime(2024, 3, 10, 23, 59): "2024-03-10 11:59",
    }
    assert evaluate(spark, twelve_hour_text, cases, "timestamp_ntz") == cases


def test_slot_start_is_inclusive(spark):
    cases = {
        datetime(2024, 3, 10, 2, 30, 29, 999999): datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 30): datetime(2024, 3, 10, 2, 30, 30),
        datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23, 59, 30),
    }
    assert (
        evaluate(spark, lambda ts: slot_start(ts, 30), cases, "timestamp_ntz") == cases
    )


def test_instants_use_utc_even_in_session_timezone_dst_gap(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 123456)

    def round_trip(ts):
        return struct(unix_micros(to_instant(ts)), from_instant(to_instant(ts)))

    actual = evaluate(spark, round_trip, [dst_gap_ts], "timestamp_ntz")
    assert actual == {dst_gap_ts: (1_710_037_800_123_456, dst_gap_ts)}
