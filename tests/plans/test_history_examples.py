"""Tests for listening history queries against hand-computed results."""

import math
from datetime import date

from tests.rows import make_history_row
from tests.support import assert_rows_equal
from tunemill.plans.affinity import songs_played_together
from tunemill.plans.artists import artist_month_totals
from tunemill.plans.audience import (
    active_listeners_rolling,
    listener_month_recap,
    listener_retention,
    top_songs_per_day,
)
from tunemill.plans.history import history_bulk_lookup

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def plays(*rows: tuple) -> list[dict]:
    """Build history rows from `(listener, song, "MM-dd")` tuples with an optional details dict."""
    return [
        make_history_row(
            listener, song, f"2024-{day} 07:{minute:02d}", **dict(*details)
        )
        for minute, (listener, song, day, *details) in enumerate(rows)
    ]


def test_daily_top_songs_rank_by_listeners_then_plays_then_name(answer):
    history = plays(
        *[("Ann", "wide", "01-01"), ("ann", "wide", "01-01")],
        *[("Ann", "zealous", "01-01")] * 3,
        *[("Bo", f"s{i:02d}", "01-01") for i in range(50)],
        *[("Bo", None, "01-01"), ("Bo", "undated", "02-30")],
    )
    top_two = [
        (JANUARY, 1, "wide", 2, 2, 2 / 55),
        (JANUARY, 2, "zealous", 1, 3, 3 / 55),
    ]
    rest = [(JANUARY, i + 3, f"s{i:02d}", 1, 1, 1 / 55) for i in range(48)]
    assert_rows_equal(
        answer(top_songs_per_day, listening_history=history), top_two + rest
    )


def test_recap_resets_streaks_monthly_and_tracks_songs_across_months(answer):
    history = plays(
        ("Ann", "b", "01-30", {"danceability": 0.25}),
        ("Ann", "a", "01-31", {"danceability": 0.75}),
        ("Ann", None, "01-20", {"danceability": math.nan}),
        *[("Ann", "c", "02-01"), ("Ann", "c", "02-01"), ("Ann", "a", "02-03")],
        *[("Bo", None, "01-05"), ("Cy", "a", "01-05")],
    )
    assert_rows_equal(
        answer(listener_month_recap, listening_history=history),
        [
            ("Ann", JANUARY, 3, "a", 2, 2, 0.5, 2 / 3),
            ("Ann", FEBRUARY, 3, "c", 1, 1, None, 0.0),
            ("Bo", JANUARY, 1, None, 0, 1, None, 0.0),
            ("Cy", JANUARY, 1, "a", 1, 1, None, 0.0),
        ],
    )


def test_rolling_windows_end_on_current_day_and_span_calendar_days(answer):
    days = [
        ("Ann", "01-01"),
        ("Bo", "01-07"),
        ("Bo", "01-08"),
        ("Cy", "01-28"),
        ("Cy", "01-29"),
    ]
    history = plays(
        *[(listener, None, day) for listener, day in [*days, ("Di", "13-01")] * 2]
    )
    expected = [(1, 1, 1, 1, 1), (7, 1, 2, 2, 1), (8, 1, 1, 2, 0)]
    expected += [(28, 1, 1, 3, 1), (29, 1, 1, 2, 0)]
    assert_rows_equal(
        answer(active_listeners_rolling, listening_history=history),
        [(date(2024, 1, day), *counts) for day, *counts in expected],
    )


def test_retention_cohorts_start_on_monday_and_omit_inactive_weeks(answer):
    days = [("Ann", "01-01"), ("Ann ", "01-07"), ("Ann", "01-15"), ("Ann", "01-21")]
    history = plays(
        *[(listener, "a", day) for listener, day in days], ("Bo", None, "01-08")
    )
    assert_rows_equal(
        answer(listener_retention, listening_history=history),
        [
            (JANUARY, 0, 2, 2, 1.0),
            (JANUARY, 2, 2, 1, 0.5),
            (date(2024, 1, 8), 0, 1, 1, 1.0),
        ],
    )


def test_artist_totals_split_credit_for_collaborations(answer):
    history = plays(
        ("Ann", "duet", "01-01", {"artists": "Al, Bea,,Al ", "duration_ms": 240_000}),
        ("Bo", None, "01-02", {"artists": "Al", "duration_ms": -5}),
        ("Bo", "solo", "02-02", {"artists": "Al"}),
        ("Bo", "nobody's", "01-02", {"artists": " , ", "duration_ms": 60_000}),
    )
    assert_rows_equal(
        answer(artist_month_totals, listening_history=history),
        [
            ("Al", JANUARY, 2, 2, 1, 1.5, 2.0),
            ("Bea", JANUARY, 1, 1, 1, 0.5, 2.0),
            ("Al", FEBRUARY, 1, 1, 1, 1.0, 0.0),
        ],
    )


def test_bulk_lookup_returns_one_row_per_request(answer):
    history = plays(
        ("Ann", "a", "01-01", {"tempo": 100, "danceability": math.inf}),
        ("Ann", None, "01-01", {"tempo": 110, "acousticness": 0.5}),
        *[("Ann", "a", "01-01"), ("Ann", "b", "01-01")],
    )
    lookup_keys = [("Ann", 7), ("Ann", 7), ("ann", 7), ("Ann", None)]
    requests = [
        {
            "request_id": i,
            "listener": name,
            "play_date": "2024-01-01",
            "play_hour": hour,
        }
        for i, (name, hour) in enumerate(lookup_keys)
    ]
    matched = (4, ["b", "a", "a"], None, 105.0, 0.5)
    unmatched = (0, [], None, None, None)
    assert_rows_equal(
        answer(
            history_bulk_lookup, listening_history=history, history_requests=requests
        ),
        [(0, *matched), (1, *matched), (2, *unmatched), (3, *unmatched)],
    )


def test_song_pairs_require_three_hourly_cooccurrences(answer):
    baskets = ["abcc", "abc", "abc", "ad", "ad", "a"]
    history = plays(
        *[(str(n), song, "01-01") for n, songs in enumerate(baskets) for song in songs]
    )
    similarity_to_a = 3 / math.sqrt(6 * 3)
    assert_rows_equal(
        answer(songs_played_together, listening_history=history),
        [
            *[("a", 1, "b", 3, similarity_to_a), ("a", 2, "c", 3, similarity_to_a)],
            *[("b", 1, "c", 3, 1.0), ("b", 2, "a", 3, similarity_to_a)],
            *[("c", 1, "b", 3, 1.0), ("c", 2, "a", 3, similarity_to_a)],
        ],
    )
