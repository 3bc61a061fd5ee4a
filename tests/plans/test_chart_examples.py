"""Tests for chart queries against hand-computed results."""

from datetime import date, datetime

from tests.rows import CHART_HEADER, make_chart_line, make_file_rows, song
from tests.support import assert_rows_equal
from tunemill.jobs.catalog_sources import catalog_from_charts
from tunemill.plans.chart_days import (
    chart_delivery_audit,
    chart_song_runs,
    chart_song_spread,
)
from tunemill.plans.chart_months import (
    chart_country_overlap,
    chart_month_trend,
    chart_top_danceable,
)
from tunemill.plans.chart_stats import chart_stats_rollup


def day(day_of_month: int, month: int = 1) -> date:
    return date(2024, month, day_of_month)


def make_entry_line(
    track_id: str, chart_date: date, country: str = "US", rank: int = 1, **fields
) -> str:
    return make_chart_line(
        date=chart_date, country=country, track_id=track_id, daily_rank=rank, **fields
    )


def test_song_runs_split_at_gaps_and_report_earliest_peak_date(answer):
    ranks = [(1, 5), (2, 1), (2, 3), (3, 3), (5, 9)]
    lines = [
        make_entry_line("a", day(day_of_month), rank=rank)
        for day_of_month, rank in ranks
    ]
    lines += [
        make_entry_line("a", day(31), " "),
        make_entry_line("a", day(1, 2), ""),
        CHART_HEADER,
    ]
    assert_rows_equal(
        answer(chart_song_runs, chart_lines=make_file_rows(1, lines)),
        [
            ("US", "a", day(1), day(3), 3, 3, day(2)),
            ("US", "a", day(5), day(5), 1, 9, day(5)),
            ("GLOBAL", "a", day(31), day(1, 2), 2, 1, day(31)),
        ],
    )


def test_song_spread_breaks_first_country_ties_alphabetically(answer):
    appearances = [(3, "US"), (3, "DE"), (20, "DE"), (10, "FR"), (11, "NA"), (1, "")]
    lines = [
        make_entry_line("a", day(day_of_month), country)
        for day_of_month, country in appearances
    ]
    lines += [make_entry_line("b", day(4))] * 2 + [
        make_entry_line("only worldwide", day(4), "")
    ]
    assert_rows_equal(
        answer(chart_song_spread, chart_lines=make_file_rows(1, lines)),
        [("a", day(3), "DE", 4, 3, 8, -2), ("b", day(4), "US", 1, 1, 0, None)],
    )


def test_delivery_audit_lists_only_missing_incomplete_late_and_redelivered_charts(
    answer,
):
    deliveries = [
        (2, [make_entry_line("a", day(1))] * 2),
        (
            4,
            [
                make_entry_line("a", day(3), rank=2),
                make_entry_line("b", day(3), rank=4),
            ],
        ),
        (8, [make_entry_line("a", day(4))]),
        (5, [make_entry_line("a", day(5))]),
        (9, [make_entry_line("a", day(5))]),
        (7, [make_entry_line("a", day(6))]),
        (7, [make_entry_line("b", day(6), rank=2)]),
    ]
    lines = [
        line
        for file_id, (delivery_day, file_lines) in enumerate(deliveries)
        for line in make_file_rows(
            file_id, file_lines, datetime(2024, 1, delivery_day, 6)
        )
    ]
    assert_rows_equal(
        answer(chart_delivery_audit, chart_lines=lines),
        [
            ("US", day(2), 0, None, None),
            ("US", day(3), 1, 2, 0),
            ("US", day(4), 1, 0, 3),
            ("US", day(5), 2, 0, 0),
        ],
    )


def test_top_danceable_returns_top_five_after_corrections(answer):
    lines = [make_entry_line(track, day(1), danceability=0.5) for track in "fedcb"]
    lines += [
        make_entry_line("z", day(1), rank=7, name="Zed", danceability="9e-1"),
        make_entry_line("z", day(2), rank=4, name="Abe", danceability=0.1),
        make_entry_line("z", day(3), rank=2, name="Aaa", danceability="NaN"),
        make_entry_line("a", day(1), danceability=1.0),
        make_entry_line("a", day(1), danceability="n/a"),
    ]
    tied_rows = [
        ("US", day(1), rank, t, "Tune", 0.5, 1, 1)
        for rank, t in enumerate("bcde", start=2)
    ]
    assert_rows_equal(
        answer(chart_top_danceable, chart_lines=make_file_rows(1, lines)),
        [("US", day(1), 1, "z", "Abe", 0.9, 4, 2), *tied_rows],
    )


def test_month_trend_uses_calendar_months_and_weights_entries_equally(answer):
    values = [(1, "a", 0.2), (1, "b", 0.4), (2, "a", 0.9), (3, "a", ""), (4, "a", 0.5)]
    lines = [
        make_entry_line(track, day(9, month), danceability=value)
        for month, track, value in values
    ]
    lines += [make_entry_line("a", day(9, 2), "", danceability=0.7)] * 2
    assert_rows_equal(
        answer(chart_month_trend, chart_lines=make_file_rows(1, lines)),
        [
            ("US", day(1, 1), 2, 0.3, None, None, 0.3),
            ("US", day(1, 2), 1, 0.9, 0.3, 0.7, 0.5),
            ("US", day(1, 4), 1, 0.5, None, None, 0.7),
            ("GLOBAL", day(1, 2), 1, 0.7, None, 0.7, 0.7),
        ],
    )


def test_country_overlap_is_computed_per_month(answer):
    charts = {"US": "abca", "DE": "bcde", "FR": "x", "": "abx"}
    lines = [
        make_entry_line(track, day(5), country)
        for country in charts
        for track in charts[country]
    ]
    lines.append(make_entry_line("a", day(5, 2), "FR"))
    assert_rows_equal(
        answer(chart_country_overlap, chart_lines=make_file_rows(1, lines)),
        [(day(1), "DE", "US", 4, 3, 2, 0.4)],
    )


def test_rollup_counts_distinct_songs_at_each_grain(answer):
    lines = [make_chart_line("B", 0.8)] * 2 + [
        make_chart_line("#A", 0.8, date="2024-02-01"),
        CHART_HEADER,
    ]
    lines += [
        make_chart_line("B", 0.2, date="2024-02-02"),
        make_chart_line("B", 0.4, "", "2023-13-01"),
    ]
    assert_rows_equal(
        answer(chart_stats_rollup, chart_lines=make_file_rows(1, lines)),
        [
            ("month", "US", 2024, 1, 1, 2, "B", 0.8, 0.8),
            ("month", "US", 2024, 2, 2, 2, "A", 0.8, 0.5),
            ("month", "GLOBAL", 2023, 13, 1, 1, "B", 0.4, 0.4),
            ("year", "US", 2024, None, 2, 4, "A", 0.8, 0.65),
            ("year", "GLOBAL", 2023, None, 1, 1, "B", 0.4, 0.4),
            ("country", "US", None, None, 2, 4, "A", 0.8, 0.65),
            ("country", "GLOBAL", None, None, 1, 1, "B", 0.4, 0.4),
            ("all", None, None, None, 2, 5, "A", 0.8, 0.6),
        ],
    )


def test_later_invalid_value_does_not_overwrite_valid_value(answer):
    lines = [
        make_entry_line(
            "a", day(2), name='New "mix"', danceability="NaN", key=2**31, tempo="1.2e2"
        ),
        make_entry_line("a", day(1), name="Old", danceability=0.25, key=7, tempo=90),
        make_entry_line("a", day(3), rank="first", name="No entry"),
        make_entry_line("b", day(1), name="", key=3),
        make_entry_line("b", day(1), "DE", name="", key=4, tempo=""),
    ]
    songs = [song(1, 'New "mix"'), song(2, 'New "mix"'), song(3, None)]
    tracks_df = answer(
        catalog_from_charts, chart_lines=make_file_rows(1, lines), songs=songs
    )
    columns = [
        "track_id",
        "song_name",
        "danceability",
        "musical_key",
        "tempo",
        "in_catalog",
    ]
    expected = [
        ("a", 'New "mix"', 0.25, 7, 120.0, True),
        ("b", None, 0.5, 4, 1.0, False),
    ]
    assert_rows_equal(tracks_df.select(*columns), expected)
