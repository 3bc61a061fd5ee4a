"""Tests for feed, catalog and book queries against hand-computed results."""

import math

import pytest

from tests.rows import (
    SONG_HEADER,
    at,
    make_book_rows,
    make_file_rows,
    make_message_row,
    make_payload,
    song,
    make_song_line,
)
from tests.support import assert_rows_equal
from tunemill.plans.artists import artist_collab_groups
from tunemill.plans.catalog import song_file_infer_types, song_match_audit
from tunemill.plans.features import FEATURES, song_feature_correlations
from tunemill.plans.feed_quality import history_key_collisions
from tunemill.plans.listening import song_followers
from tunemill.plans.terms import book_keywords, word_pair_counts
from tunemill.plans.usage import shared_accounts


def feed(*plays: tuple) -> list[dict]:
    """Build a message row with a unique ID for each `(minutes, listener, song[, time])` tuple."""
    return [
        make_message_row(offset, make_payload(*fields, id=offset), at(minutes))
        for offset, (minutes, *fields) in enumerate(plays)
    ]


def test_history_keys_collide_within_a_minute_and_across_am_pm(answer):
    messages = feed(
        *[(0, "Ann", "a"), (0.5, "Ann", "b"), (660, "Ann", "c")],
        *[(0, "Bo", "a"), (659, "Bo", "a"), (0, "bo", "a")],
        (0, "Bo", "a", "someday 01"),
    )
    redelivered_message = messages[3] | {"msg_offset": 99, "received_at": at(900)}
    assert_rows_equal(
        answer(
            history_key_collisions,
            play_messages=[*messages, redelivered_message, make_message_row(98, None)],
        ),
        [("2024-03-09", 6, 3, 2, 3, 1, 3), ("someday", 1, 1, 0, 0, 0, 1)],
    )


def test_song_followers_exclude_repeats_and_gaps_over_30_minutes(answer):
    first_plays = [(0, str(listener), "a") for listener in range(5)]
    next_plays = [(30, str(listener), name) for listener, name in enumerate("eedcb")]
    messages = feed(
        *first_plays, *next_plays, (0, "Ann", "a"), (1, "Ann", "a"), (31.1, "Ann", "z")
    )
    assert_rows_equal(
        answer(song_followers, play_messages=messages * 2),
        [("a", 1, "e", 2, 0.4), ("a", 2, "b", 1, 0.2), ("a", 3, "c", 1, 0.2)],
    )


def test_shared_accounts_require_20_active_hours_in_one_day(answer):
    active_hours = {
        "Shop": [*range(20), 19, 30],
        "Fan": range(19),
        "Night": range(10, 36),
    }
    messages = feed(
        *[
            (60 * (hour + 1), name, "a")
            for name in active_hours
            for hour in active_hours[name]
        ]
    )
    assert_rows_equal(
        answer(shared_accounts, play_messages=messages * 2), [("Shop", 2, 1, 20)]
    )


def test_match_audit_counts_exact_and_normalized_catalog_matches(answer):
    plays = [
        ("Ann", "Twin"),
        ("Ann", "Twin"),
        ("Bo", " solo"),
        ("Bo", "Solo"),
        ("Bo", "Été"),
    ]
    names = ["Twin", "Twin", "TWIN ", "Solo", "été", None]
    messages = feed(*[(0, *play) for play in plays])
    songs = [song(song_id, name) for song_id, name in enumerate(names)]
    assert_rows_equal(
        answer(song_match_audit, play_messages=messages * 2, songs=songs),
        [
            ("Twin", "ambiguous", 2, 1, 2, 3),
            (" solo", "unmatched", 1, 1, 0, 1),
            ("Été", "unmatched", 1, 1, 0, 0),
        ],
    )


def test_schema_inference_picks_narrowest_type_fitting_all_values(answer):
    lines = [
        SONG_HEADER,
        make_song_line(
            "7", artists='""', duration_ms=2**31, key='"-3"', mode="1", tempo=" 1"
        ),
        make_song_line("8", duration_ms=5, mode="1.0", tempo=2),
        make_song_line("unusable", key='"'),
    ]
    file_rows = make_file_rows(1, lines) + make_file_rows(
        2, ["no,header", make_song_line()]
    )
    types_df = answer(song_file_infer_types, song_lines=file_rows)
    assert types_df.count() == 16
    assert_rows_equal(
        types_df.where("filled_values > 0 OR column_no = 2"),
        [
            (1, 1, "name", "int", 2, 0),
            (1, 2, "artists", "string", 0, 2),
            (1, 3, "duration_ms", "bigint", 2, 0),
            (1, 8, "key", "int", 1, 1),
            (1, 10, "mode", "double", 2, 0),
            (1, 16, "tempo", "string", 2, 0),
        ],
    )


def test_collab_groups_count_distinct_collaborators(answer):
    artist_credits = ["b, c,d", "d,c,b", "c,d,e", "e, a", "x,x", None]
    songs = [
        song(song_id, "Tune", artists=names)
        for song_id, names in enumerate(artist_credits)
    ]
    collaborator_counts = {"a": 1, "b": 2, "c": 3, "d": 3, "e": 3}
    assert_rows_equal(
        answer(artist_collab_groups, songs=songs),
        [
            *((name, "a", 5, count) for name, count in collaborator_counts.items()),
            ("x", "x", 1, 0),
        ],
    )


def test_rank_correlation_is_scale_invariant_and_handles_ties(answer):
    values = [(1, 1, 0.0), (2, 4, -0.0), (3, 100, 1), (math.nan, 5, 1), (4, None, 1)]
    songs = [
        song(
            n,
            "Tune",
            **dict.fromkeys(FEATURES, 1) | {"energy": e, "tempo": t, "valence": v},
        )
        for n, (e, t, v) in enumerate(values)
    ]
    actual = {
        row[:2]: row[2:]
        for row in answer(song_feature_correlations, songs=songs).collect()
    }
    assert len(actual) == 55 and actual["danceability", "energy"] == (3, None, None)
    assert actual["energy", "tempo"] == pytest.approx((3, 99 / math.sqrt(2 * 6342), 1))
    assert actual["energy", "valence"] == pytest.approx(
        (3, math.sqrt(3) / 2, math.sqrt(3) / 2)
    )
    assert {row[2:] for row in answer(song_feature_correlations).collect()} == {
        (0, None, None)
    }


def test_keywords_exclude_terms_present_in_every_book(answer):
    texts = ["The whale, the WHALE; a sea", "the sea", "the (barn)", "..."]
    lines = [
        line
        for book_id, text in enumerate(texts)
        for line in make_book_rows(book_id, [text])
    ]
    assert_rows_equal(
        answer(book_keywords, book_lines=lines),
        [
            (0, 1, "whale", 2, 1, 2 * math.log(3)),
            (0, 2, "a", 1, 1, math.log(3)),
            (0, 3, "sea", 1, 2, math.log(1.5)),
            (1, 1, "sea", 1, 2, math.log(1.5)),
            (2, 1, "barn", 1, 1, math.log(3)),
        ],
    )


def test_bigram_lift_includes_rare_pairs_in_totals(answer):
    # Of 11 bigrams, 6 start with "new" and 6 end with "york".
    lines = make_book_rows(1, ["New York new", "", "york, new york"])
    lines += make_book_rows(2, ["new york new york new x york"])
    assert_rows_equal(
        answer(word_pair_counts, book_lines=lines), [("new", "york", 5, 2, 5 * 11 / 36)]
    )
