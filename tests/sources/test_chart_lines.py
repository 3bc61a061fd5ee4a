"""Tests for parsing chart lines as report rows and as entries. Malformed lines are synthetic."""

from datetime import date

from tests.rows import CHART_HEADER, make_chart_line, make_file_rows
from tests.support import assert_rows_equal, make_input_df
from tunemill.sources.chart_lines import (
    all_entries,
    validate_entries,
    validate_report_lines,
    report_rows,
)


def make_chart_lines_df(spark, lines):
    return make_input_df(spark, "chart_lines", make_file_rows(1, lines))


def test_report_validation_assigns_rejection_reasons(spark):
    cases = {
        "": "short",
        ",".join(['"1"'] * 13): "short",
        "," * 13: "no_date",
        make_chart_line(date=" ", danceability=""): "no_date",
        make_chart_line(danceability=" "): "no_danceability",
        CHART_HEADER: "bad_number",
        make_chart_line(danceability="NaN"): "bad_number",
        make_chart_line(date="2024-1"): "bad_number",
        make_chart_line(date="2024- 1-05"): "bad_number",
        make_chart_line(date="2024/13"): "ok",
        make_chart_line() + ',"extra"': "ok",
    }
    validated_df = validate_report_lines(make_chart_lines_df(spark, cases))
    assert dict(validated_df.select("line_text", "verdict").collect()) == cases


def test_report_rows_parses_and_normalizes_fields(spark):
    lines = [
        make_chart_line('No. #1, "live"', " 0.1234565 ", " "),
        make_chart_line("", "1e-1", "NA"),
    ]
    expected = [
        ('No. 1, ""live""', "GLOBAL", 2024, 1, 0.123457),
        ("", "NA", 2024, 1, 0.1),
    ]
    assert_rows_equal(report_rows(make_chart_lines_df(spark, lines)), expected)


def test_entry_validation_assigns_rejection_reasons(spark):
    cases = {
        CHART_HEADER: "bad_fields",
        make_chart_line() + ',"extra"': "bad_fields",
        make_chart_line()[:-1]: "bad_fields",
        make_chart_line(date="2024-02-30"): "bad_date",
        make_chart_line(daily_rank="+1"): "bad_rank",
        make_chart_line(daily_rank=10**9): "bad_rank",
        make_chart_line(danceability="n/a"): "ok",
    }
    validated_df = validate_entries(make_chart_lines_df(spark, cases))
    assert dict(validated_df.select("line_text", "verdict").collect()) == cases


def test_entry_fields_are_unescaped_but_not_trimmed(spark):
    line = make_chart_line(' #1, "live"', " 0.5", "", daily_rank="007", tempo="1.2e2")
    entries_df = all_entries(
        make_chart_lines_df(spark, [line]), ["tempo", "danceability"]
    )
    entry = entries_df.first()
    assert (entry.song, entry.country, entry.daily_rank) == (' #1, "live"', "GLOBAL", 7)
    assert (entry.snapshot_date, entry.danceability, entry.tempo) == (
        date(2024, 1, 5),
        None,
        120,
    )
