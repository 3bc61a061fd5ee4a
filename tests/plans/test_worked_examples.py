"""Tests for query business rules using small, hand-computed examples."""

import math
import unicodedata
from datetime import date, datetime

from tests.rows import (
    at,
    make_book_rows,
    make_chart_line,
    make_file_rows,
    make_message_row,
    make_payload,
    song,
    make_history_row,
)
from tests.support import assert_rows_equal, make_input_df
from tunemill.plans.affinity import lookalike_listeners
from tunemill.plans.catalog import fuzzy_match_songs
from tunemill.plans.chart_days import daily_rank_changes, plays_with_chart_rank
from tunemill.plans.chart_stats import month_summaries, select_statistics
from tunemill.plans.feed_quality import audit_offsets, repair_clock
from tunemill.plans.history import hourly_means
from tunemill.plans.listening import summarize_sessions, skip_rates
from tunemill.plans.terms import extract_bigrams
from tunemill.plans.usage import listeners_per_minute
from tunemill.sources.chart_lines import current_entries
from tunemill.sources.messages import parse_plays, parse_original_plays


def make_chart_lines_df(spark, lines):
    return make_input_df(spark, "chart_lines", make_file_rows(1, lines))


def test_bigrams_span_blank_lines_but_not_books(spark):
    rows = make_book_rows(1, ["One, two", "", "...", "THREE"]) + make_book_rows(
        2, ["four"]
    )
    lines_df = make_input_df(spark, "book_lines", rows)
    assert_rows_equal(
        extract_bigrams(lines_df), [(1, "one", "two"), (1, "two", "three")]
    )


def test_chart_statistics_handle_extreme_danceability(spark):
    lines_df = make_chart_lines_df(
        spark, [make_chart_line("Huge", "1e300"), make_chart_line("Tune", "0.5")]
    )
    assert_rows_equal(
        select_statistics(month_summaries(lines_df)), [(2, "Huge", 1e300, 5e299)]
    )


def test_rank_changes_use_previous_snapshot_across_date_gaps(spark):
    charts = {1: "ab", 2: "ba", 9: "bc", 10: "a"}
    lines = [
        make_chart_line(date=date(2024, 1, day), track_id=track, daily_rank=rank)
        for day, tracks in charts.items()
        for rank, track in enumerate(tracks, start=1)
    ]
    rank_changes = daily_rank_changes(
        current_entries(make_chart_lines_df(spark, lines))
    ).collect()
    assert {
        (row.snapshot_date.day, row.track_id, row.movement) for row in rank_changes
    } == {
        *[(1, "a", "new"), (1, "b", "new"), (2, "a", "down"), (2, "b", "up")],
        *[(9, "a", "out"), (9, "b", "same"), (9, "c", "new")],
        *[(10, "a", "back"), (10, "b", "out"), (10, "c", "out")],
    }


def test_global_chart_rank_expires_after_thirty_days(spark):
    lines = [
        make_chart_line(country=country, date="2024-01-01", daily_rank=4)
        for country in ("", "US")
    ]
    days = ["2023-12-31", "2024-01-01", "2024-01-31", "2024-02-01"]
    plays_df = make_input_df(
        spark,
        "listening_history",
        [make_history_row("A", "Tune", f"{d} 01") for d in days],
    )
    ranked_df = plays_with_chart_rank(
        plays_df, current_entries(make_chart_lines_df(spark, lines))
    )
    assert [row.chart_rank for row in ranked_df.orderBy("play_day").collect()] == [
        None,
        4,
        4,
        None,
    ]


def test_clock_repair_infers_am_pm_from_arrival_time(spark):
    received_at = datetime(2024, 3, 9, 15, 0, 0, 500_000)
    cases = {
        "2024-03-09 02:59": (datetime(2024, 3, 9, 14, 59), 60),
        "2024-03-09 03:10": (datetime(2024, 3, 9, 15, 10), -600),
        "2024-03-09 03:11": (datetime(2024, 3, 9, 3, 11), 42540),
        "2024-03-10 12:00": (datetime(2024, 3, 10, 0, 0), -32400),
        "2024-03-09 00:30": (datetime(2024, 3, 9, 0, 30), 52200),
        "2024-03-09 24:00": (None, None),
    }
    messages_df = make_input_df(
        spark,
        "play_messages",
        [make_message_row(0, make_payload(time=t), received_at) for t in cases],
    )
    repaired_df = repair_clock(parse_plays(messages_df)).select(
        "play_time", "played_at", "delay_seconds"
    )
    assert_rows_equal(
        repaired_df, [(time, *expected) for time, expected in cases.items()]
    )


def test_offset_audit_detects_gaps_within_and_between_bitmaps(spark):
    offsets = [-2, 0, 1, 1, 63, 64, 127, 130, 2**40]
    messages_df = make_input_df(
        spark,
        "play_messages",
        [make_message_row(offset, b"same") for offset in offsets],
    )
    assert_rows_equal(
        audit_offsets(messages_df), [(0, 8, 1, -2, 2**40, 5, 2**40 - 5, 2**40 - 131, 7)]
    )


def test_hourly_means_exclude_non_finite_values_and_include_zero(spark):
    rows = [
        make_history_row(
            "Ann", "Tune", f"2024-01-01 07:0{n}", danceability=value, tempo=math.nan
        )
        for n, value in enumerate([0.0, 0.5, None, math.inf])
    ]
    means_df = hourly_means(make_input_df(spark, "listening_history", rows))
    assert_rows_equal(means_df, [("Ann", "2024-01-01", 7, 4, 0.25, None, None)])


def test_sessions_and_skip_rates_ignore_duplicate_messages(spark):
    events = [(at(), "A"), (at(seconds=29), "B"), (at(seconds=59), "A"), (at(60), "B")]
    rows = [
        make_message_row(n, make_payload(song=name, id=n), time)
        for n, (time, name) in enumerate(events)
    ]
    duplicate = make_message_row(9, rows[0]["payload"], at(30))
    plays_df = parse_original_plays(
        make_input_df(spark, "play_messages", [*rows, duplicate])
    )
    assert_rows_equal(skip_rates(plays_df), [("A", 2, 1, 1, 1.0), ("B", 2, 1, 0, 0.0)])
    songs_df = make_input_df(
        spark, "songs", [song(1, "A", danceability=1.0), song(2, "A", danceability=0.5)]
    )
    first_session = ("Ann", at(), at(seconds=59), 3, 2, "A", "A", 0.5)
    second_session = ("Ann", at(60), at(60), 1, 1, "B", "B", None)
    assert_rows_equal(
        summarize_sessions(plays_df, songs_df), [first_session, second_session]
    )


def test_lookalike_listeners_require_ten_songs_and_ignore_repeat_plays(spark):
    songs_by_listener = {
        "b": [*range(10), 0, None],
        "B": range(11),
        "few": range(9),
        "apart": range(7, 30),
    }
    rows = [
        make_history_row(
            listener,
            None if song_id is None else f"s{song_id}",
            f"2024-01-01 01:{index}",
        )
        for listener, song_ids in songs_by_listener.items()
        for index, song_id in enumerate(song_ids)
    ]
    pairs_df = lookalike_listeners(make_input_df(spark, "listening_history", rows))
    assert_rows_equal(pairs_df, [("B", "b", 10, 10 / 11)])


def test_fuzzy_title_matching_agrees_with_brute_force(spark):
    def normalize(name: str) -> str:
        return "".join(unicodedata.normalize("NFKC", name).lower().split())

    names = ["Café Noir", "café noir", "Cafe Noir", "Ёлка", "🎵", " "]
    titles = [
        *names,
        "Cafe\u0301 Noir",
        "CAFE\xa0 NOIR ",
        "Ｃａｆｅ Ｎｏｉｒ",
        "ёЛКА",
        "🎶",
        "",
        "Other",
    ]
    expected = []
    for title in titles[len(names) :]:
        matches = [
            (n, name)
            for n, name in enumerate(names)
            if normalize(name) == normalize(title)
        ]
        expected.append((title, 2, len(matches), *max(matches, default=(None, None))))
    messages_df = make_input_df(
        spark,
        "play_messages",
        [make_message_row(0, make_payload(song=title)) for title in titles * 2],
    )
    songs_df = make_input_df(
        spark, "songs", [song(n, name) for n, name in enumerate([*names, None])]
    )
    assert_rows_equal(fuzzy_match_songs(parse_plays(messages_df), songs_df), expected)


def test_play_is_active_until_song_ends_or_next_play_starts(spark):
    events = [("Ann", "Tune", at(0)), ("Bo", "Tune", at(0.5)), ("Bo", "Unknown", at(2))]
    rows = [
        make_message_row(n, make_payload(*play), time)
        for n, (*play, time) in enumerate(events)
    ]
    plays_df = parse_original_plays(make_input_df(spark, "play_messages", rows))
    songs_df = make_input_df(spark, "songs", [song(1, "Tune", duration_ms=180_000)])
    assert_rows_equal(
        listeners_per_minute(plays_df, songs_df), [(at(0), 1), (at(1), 2), (at(2), 1)]
    )
