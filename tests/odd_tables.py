"""Small input tables with hot keys, ties, nulls and boundary cases.

All data is synthetic, including the deliberately malformed lines and payloads.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

from tests.rows import (
    CHART_HEADER,
    SONG_HEADER,
    at,
    make_book_rows,
    make_chart_line,
    make_file_rows,
    make_message_row,
    make_payload,
    song,
    make_song_line,
    make_history_row,
)
from tunemill.jobs.history_exports import EXAMPLE_HOUR
from tunemill.schemas import AUDIO_FEATURES, LISTENER_HOUR_KEY

# The last two names sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
SONGS = [
    "Hit",
    "hit",
    "Hit ",
    "",
    'A "B", #c\\',
    "é",
    "é",
    "Twice",
    "Gone",
    "Ｚ",
    "🎵",
]
LISTENERS = ["Lobby", "Ann", "ann", "Ann ", "", "Дора"]
WORDS = [
    "the",
    "The",
    "the,",
    "(of)",
    "a-b",
    "...",
    "É",
    "é",
    "x y",
    "\x01z",
    "Ｚ",
    "🎵",
]
PAUSE_SECONDS = [0, 0, 1, 29.999999, 30, 200, 599, 600, 601, 1800, 1800.000001, 4000]


def _skewed_choice(rng: Random, choices: list):
    """Return a random element, choosing the first with probability at least 1/3."""
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _generate_books(rng: Random) -> list[dict]:
    def generate_lines(num_lines: int, words: list[str]) -> list[str]:
        return [
            rng.choice([" ", "\t", " \x0b "]).join(
                _skewed_choice(rng, words) for _ in range(length)
            )
            for length in rng.choices(range(6), k=num_lines)
        ]

    duplicate_lines = generate_lines(20, WORDS[:6])
    return [
        *make_book_rows(
            1, generate_lines(150, WORDS), datetime(2024, 1, 1), line_bytes=300_000
        ),
        *make_book_rows(2, duplicate_lines, datetime(2024, 2, 20)),
        *make_book_rows(3, duplicate_lines),
        *make_book_rows(
            4, ["", " \t ", "\x00", "?!"], datetime(2024, 2, 19, 23, 59, 59)
        ),
        *make_book_rows(-5, ["the " * 3000, "w" * 2000, "  a\x1fb　c  "]),
    ]


def _generate_charts(rng: Random) -> list[dict]:
    rows = []
    days = [
        date(2023, 10, 30),
        *(date(2024, 1, 26) + timedelta(n) for n in (0, 1, 2, 4, 5, 6, 7)),
    ]
    for file_id, day in enumerate([*days, days[2], days[5]]):
        lines = [CHART_HEADER]
        for country in ["US", "NA", "us", rng.choice(["", " "])]:
            for track in rng.sample(range(len(SONGS)), 7):
                value = rng.choice(
                    ["0.5", "0.9", "0.25", "1e-1", "0.1234565", "", "NaN", " 0.3"]
                )
                entry_fields = {"track_id": track, "daily_rank": rng.randrange(9)}
                lines.append(
                    make_chart_line(SONGS[track], value, country, day, **entry_fields)
                )
        delivered_at = datetime(day.year, day.month, day.day, 6) + timedelta(
            rng.choice([1, 1, 9])
        )
        rows += make_file_rows(file_id, [*lines, lines[3]], delivered_at)
    valid_line = make_chart_line()
    malformed_lines = [
        "",
        valid_line[:40],
        valid_line[:-1],
        valid_line + ',"x"',
        valid_line.replace('"', ""),
        f" {valid_line}",
    ]
    malformed_lines += [
        make_chart_line(date=d)
        for d in ["", "2024-02-30", "2024-13-01", "2024-1-5", "2024"]
    ]
    malformed_lines += [
        make_chart_line(daily_rank=text)
        for text in ["", "-1", "1.0", "007", "1234567890"]
    ]
    return rows + make_file_rows(99, malformed_lines)


def _generate_songs(rng: Random) -> list[dict]:
    def generate_features() -> dict:
        values = {name: rng.random() for name in AUDIO_FEATURES}
        duration = rng.choice([200_000, 200_000, 60_000, 2**31 - 1, 0, None])
        return values | {"musical_key": rng.randrange(12), "duration_ms": duration}

    artist_credits = [
        "Hub, A",
        "Hub,B, B",
        " A , C",
        "C, D,",
        "Solo",
        "E, F, G, hub",
        "F, E",
        ",",
        None,
    ]
    names = [name for name in SONGS if name != "Gone"] + ["Twice", "Twice", None]
    rows = [
        song(
            10 * index,
            name,
            artists=artist_credits[index % len(artist_credits)],
            **generate_features(),
        )
        for index, name in enumerate(names)
    ]
    rows[1] |= {"danceability": math.nan, "tempo": math.inf, "album_name": ""}
    rows[2] |= {"danceability": None, "album_name": "Two\nlines"}
    return [*rows, rows[0] | {"song_id": 5}]


def _generate_song_files() -> list[dict]:
    valid_lines = [
        make_song_line("New", duration_ms=1000, mode="1.0", key="+3", tempo="1.2e2"),
        make_song_line("New", duration_ms=2000, energy='".5"'),
        make_song_line("Hit", artists='"Hub, A"', danceability="0.1"),
        make_song_line('"A ""B"", #c\\"', artists="Solo", album_name='""'),
        make_song_line("", artists="Nameless"),
    ]
    malformed_lines = [
        "",
        "too,few",
        valid_lines[0] + ",",
        make_song_line('"open'),
        make_song_line('in"side'),
    ]
    invalid_numbers = [
        {"key": "1.0"},
        {"duration_ms": 2**31},
        {"tempo": "NaN"},
        {"energy": " 1"},
    ]
    return [
        *make_file_rows(1, [SONG_HEADER, *valid_lines, *malformed_lines]),
        *make_file_rows(
            2,
            [
                SONG_HEADER,
                valid_lines[0],
                *(make_song_line(**fields) for fields in invalid_numbers),
            ],
        ),
        *make_file_rows(3, [SONG_HEADER]),
        *make_file_rows(4, ["no header", valid_lines[1]], at(-1)),
    ]


def _generate_messages(rng: Random) -> list[dict]:
    edge_case_times = [
        "2024-03-10 00:10",
        "2024-03-10 24:00",
        "2024-02-30 01:00",
        "2024-03-10 01:60",
    ]
    edge_case_times += [
        "2024-03-10 1:00",
        "2024-03-10T01:00",
        "2024-03-10 01:00 PM",
        " 07",
        None,
    ]
    edge_case_payloads = [
        None,
        b"",
        b"{}",
        b"[]",
        b"17",
        b"\xff\xfe",
        make_payload()[:-1],
        make_payload() + b"x",
    ]
    edge_case_payloads += [
        make_payload(id=value) for value in ("7", 2**31, -(2**31), 7.5, None)
    ]
    edge_case_payloads += [
        make_payload(name=12, song=True),
        make_payload(song=None),
        *(make_payload(time=t) for t in edge_case_times),
    ]
    rows, received_at, offset, payload = [], at(days=-4), 0, None
    for index in range(330):
        received_at += timedelta(
            seconds=rng.choice(PAUSE_SECONDS), days=index in (150, 151)
        )
        offset += rng.choice([1, 1, 1, 2, 64, 5_000_000])
        if index % 15 == 7:
            payload = edge_case_payloads[index // 15 % len(edge_case_payloads)]
        elif rng.random() > 0.15:
            played_at = received_at - timedelta(
                hours=rng.choice([0, 0, 0, 12, 26, -0.2])
            )
            listener = _skewed_choice(rng, LISTENERS[:4])
            name = _skewed_choice(rng, SONGS)
            payload = make_payload(
                listener, name, f"{played_at:%Y-%m-%d %I:%M}", id=index
            )
        rows += [
            make_message_row(offset, payload, received_at, rng.randrange(3))
        ] * rng.choice([1, 1, 1, 1, 2])
    rows += [
        make_message_row(n, make_payload("Shop", "Hit", id=n), at(hours=n), partition=8)
        for n in range(44)
    ]
    return rows + [
        make_message_row(n, payload, at(n), partition=9)
        for n, payload in enumerate(edge_case_payloads)
    ]


def _generate_history(rng: Random) -> list[dict]:
    days = [
        str(date(2023, 12, 30) + timedelta(n))
        for n in (0, 1, 2, 3, 9, 30, 31, 32, 33, 34, 63)
    ]
    songs_by_name = {row["song_name"]: row for row in _generate_songs(Random(0))}
    rows = {}
    for _ in range(900):
        day = rng.choice([*days, "14/01/2024", "2024-02-30"])
        time = (
            f"{day} {_skewed_choice(rng, [7, 12, 0, 23]):02d}:{rng.randrange(60):02d}"
        )
        listener, name = _skewed_choice(rng, LISTENERS), _skewed_choice(
            rng, [*SONGS, None]
        )
        row = make_history_row(listener, name, time, **songs_by_name.get(name, {}))
        stale_features = rng.choice(
            [{}, {}, {"energy": None}, {"danceability": math.nan, "tempo": 0.0}]
        )
        row["play_id"] = rng.choice([None, 1, 2**40])
        row["duration_ms"] = rng.choice([None, -5, 90])
        rows[listener, time] = row | stale_features
    listener, day, hour = EXAMPLE_HOUR
    example_rows = [
        make_history_row(
            listener, name, f"{day} {hour}:0{minute}", tempo=100.0 * minute
        )
        for minute, name in enumerate(["Hit", None, "Hit", "é"])
    ]
    overlapping_rows = [
        make_history_row("Ann", "Old", "2024-03-09 11:00", at(days=1)),
        make_history_row("Ann", "Old", "2024-03-10 00:10", at(days=-1)),
    ]
    return [*rows.values(), *example_rows, *overlapping_rows]


def _generate_requests() -> list[dict]:
    keys = [("Lobby", "2024-01-01", 7)] * 4 + [EXAMPLE_HOUR, ("ann", "14/01/2024", 7)]
    keys += [
        (None, "2024-01-01", 7),
        ("Lobby", "2024-1-1", 7),
        ("Lobby", "2024-01-01", None),
    ]
    return [
        {"request_id": n, **dict(zip(LISTENER_HOUR_KEY, key))}
        for n, key in enumerate(keys)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    texts = [
        "a b\r\nc\rd\n",
        "\n",
        "\n\n a\r",
        "",
        None,
        "a b\x85\n",
        " ",
        "a b\r\nc\rd\n",
    ]
    return {
        "book_lines": _generate_books(Random(seed)),
        "documents": [
            {"doc_id": n, "text": text, "lang": ["en", None][n % 2]}
            for n, text in enumerate(texts)
        ],
        "chart_lines": _generate_charts(Random(seed)),
        "songs": [*_generate_songs(Random(0)), song(999, "Tune")],
        "song_lines": _generate_song_files(),
        "play_messages": _generate_messages(Random(seed)),
        "listening_history": _generate_history(Random(seed)),
        "history_requests": _generate_requests(),
    }
