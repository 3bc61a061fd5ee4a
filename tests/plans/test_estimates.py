"""Tests that sketch-based queries match exact results within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from tests.rows import make_book_rows, make_chart_line, make_file_rows, make_history_row
from tests.support import assert_close_counts, write_tables
from tunemill.jobs.song_reach import approx_song_reach
from tunemill.plans.chart_months import QUANTILES, approx_chart_quantiles
from tunemill.plans.words import approx_frequent_words, approx_vocabulary_size


@pytest.fixture(scope="module")
def words_by_book() -> dict[int, list[str]]:
    """Return words per book, with a few heavy hitters and cardinality above sketch capacity."""
    rng = Random(5)
    long_tail = [f"w{int(rng.paretovariate(0.15))}" for _ in range(250_000)]
    return {1: long_tail, 2: long_tail[:4000], 3: ["é", "é", "É", "é"]}


@pytest.fixture(scope="module")
def books_dir(tmp_path_factory, words_by_book) -> str:
    rows = make_book_rows(9, ["", " \t"])
    for book_id, words in words_by_book.items():
        lines = [
            " ".join(words[start : start + 50]) for start in range(0, len(words), 50)
        ]
        rows += make_book_rows(book_id, ["", *lines])
    return write_tables(tmp_path_factory.mktemp("books"), book_lines=rows)


def test_vocabulary_sizes_are_within_error_bounds(spark, books_dir, words_by_book):
    groups = {("book", book_id): words for book_id, words in words_by_book.items()}
    groups["all", None] = [word for words in words_by_book.values() for word in words]
    rows = approx_vocabulary_size(spark, books_dir).collect()
    assert {row[:2]: row.total_words for row in rows} == {
        k: len(w) for k, w in groups.items()
    }
    exact_counts = {key: len(set(words)) for key, words in groups.items()}
    assert_close_counts({row[:2]: row.distinct_words for row in rows}, exact_counts)


def test_frequent_words_are_within_error_bounds(spark, books_dir, words_by_book):
    counts = Counter(word for words in words_by_book.values() for word in words)
    total = counts.total()
    rows = approx_frequent_words(spark, books_dir).collect()
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= 0.001 * total
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert counts[word] >= 0.0008 * total
        assert abs(estimate - counts[word]) <= 0.0002 * total


def test_song_reach_deduplicates_listeners_across_days(spark, tmp_path):
    rng = Random(6)
    rows = [
        make_history_row("Ann", None, "2024-01-01 01"),
        make_history_row("Ann", "x", "2024-02-30 01"),
    ]
    listeners = defaultdict(list)
    for _ in range(30_000):
        day = date(2023, 12, 30) + timedelta(rng.randrange(11))
        song, audience_size = rng.choice(
            [("Hit", 9000), ("Hit", 9000), ("hit", 40), ("", 1)]
        )
        listener = str(rng.randrange(audience_size) or "")
        rows.append(make_history_row(listener, song, f"{day} 01:{len(rows)}"))
        listeners[song, "week", day - timedelta(day.weekday())].append(listener)
        listeners[song, "all", None].append(listener)
    actual = approx_song_reach(
        spark, write_tables(tmp_path, listening_history=rows)
    ).collect()
    assert {row[:3]: row.plays for row in actual} == {
        k: len(v) for k, v in listeners.items()
    }
    exact_counts = {key: len(set(names)) for key, names in listeners.items()}
    assert_close_counts({row[:3]: row.listeners for row in actual}, exact_counts)


def test_chart_quantiles_are_within_rank_error_bounds(spark, tmp_path):
    rng = Random(7)
    values = {
        "US": [rng.random() for _ in range(9000)],
        "NA": [0.5] * 30 + [0.9],
        "SE": [0.2],
    }
    lines = [
        make_chart_line("Tune", value, country)
        for country in values
        for value in values[country]
    ]
    lines += [
        make_chart_line("Tune", invalid_value, "SE") for invalid_value in ("", "NaN")
    ] + [""]
    data_dir = write_tables(tmp_path, chart_lines=make_file_rows(1, lines))
    rows = approx_chart_quantiles(spark, data_dir).collect()
    assert {row.country: row.entries for row in rows} == {
        k: len(v) for k, v in values.items()
    }
    for row in rows:
        ranked = list(enumerate(sorted(values[row.country]), start=1))
        for name, quantile in QUANTILES.items():
            target_rank, tolerance = quantile * row.entries, 0.01 * row.entries + 1
            assert row[name] in [
                value for rank, value in ranked if abs(rank - target_rank) <= tolerance
            ]


def test_approximate_queries_handle_empty_tables(spark, empty_dir):
    assert approx_vocabulary_size(spark, empty_dir).collect() == [("all", None, 0, 0)]
    for query in (approx_frequent_words, approx_song_reach, approx_chart_quantiles):
        assert query(spark, empty_dir).collect() == []
