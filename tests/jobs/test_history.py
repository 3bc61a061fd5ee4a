"""Tests for creating, querying and maintaining the listening history table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import at, make_message_row, make_payload, song, make_history_row
from tests.support import (
    assert_rows_equal,
    make_input_df,
    read_output_lines,
    get_physical_plan,
    collect_sorted_rows,
)
from tunemill.jobs.history_exports import export_means, export_sample, export_songs
from tunemill.jobs.history_table import backfill, compact_history, refresh_features
from tunemill.plans.history import songs_at_hour
from tunemill.schemas import HISTORY_SCHEMA
from tunemill.sources.history import create_history, upsert_history, read_date_partition

PLAYS = [
    make_history_row("Ann", "Early", "2024-03-09 11:01", at(-1), danceability=0.25),
    make_history_row("Ann", "Tied", "2024-03-09 11:02", at(0), danceability=0.75),
    make_history_row("Ann", "Late", "2024-03-09 11:03", at(1)),
    make_history_row("Abe", "Other day", "2024-03-08 11:00"),
    make_history_row("Ann", "No date", "../x=y 11:00"),
]


@pytest.fixture
def table(spark, tmp_path):
    history = create_history(spark, str(tmp_path / "history"))
    upsert_history(history, make_input_df(spark, "listening_history", PLAYS))
    return history


def test_repeated_upsert_keeps_one_row_per_key(spark, table):
    upsert_history(table, make_input_df(spark, "listening_history", PLAYS))
    assert table.read().dtypes[: len(HISTORY_SCHEMA)] == list(HISTORY_SCHEMA.items())
    assert_rows_equal(table.read().select("song"), [(play["song"],) for play in PLAYS])
    row_counts = compact_history(table).select("play_date", "rows_before", "rows_after")
    assert_rows_equal(
        row_counts, [("2024-03-09", 6, 3), ("2024-03-08", 2, 1), ("../x=y", 2, 1)]
    )


def test_plays_within_hour_are_stored_latest_first(table):
    paths = sorted(Path(table.path).glob("data/*/part=2024-03-09/*.parquet"))
    songs = [
        name
        for path in paths
        for name in pq.ParquetFile(path).read()["song"].to_pylist()
    ]
    assert songs == ["Late", "Tied", "Early"]


def test_lookup_prunes_partitions_and_pushes_down_filters(spark, table):
    upsert_history(table, make_input_df(spark, "listening_history", PLAYS))
    day_df = read_date_partition(table, "2024-03-09")
    assert all("part=2024-03-09" in path for path in day_df.inputFiles())
    assert "EqualTo(listener,Ann)" in get_physical_plan(
        songs_at_hour(day_df, "Ann", "2024-03-09", 11)
    )
    assert_rows_equal(
        songs_at_hour(read_date_partition(table, "../x=y"), "Ann", "../x=y", 11),
        [(1, "No date")],
    )


def test_query_results_are_exported_as_tsv(table, tmp_path):
    export_songs(table.read(), "Ann", "2024-03-09", 11, str(tmp_path / "songs"))
    assert read_output_lines(tmp_path / "songs") == [
        "place\tsong",
        "1\tLate",
        "2\tTied",
        "3\tEarly",
    ]
    export_means(table.read(), "Ann", "2024-03-09", 11, str(tmp_path / "means"))
    assert read_output_lines(tmp_path / "means")[1:] == ["Ann\t2024-03-09\t11\t0.5\t\t"]
    export_sample(table.read(), str(tmp_path / "sample"), 3)
    songs = [line.split("\t")[2] for line in read_output_lines(tmp_path / "sample")]
    assert songs == ["song", "Other day", "No date", "Late"]


def test_backfill_overwrites_all_but_newer_rows_and_is_idempotent(spark, table):
    payloads = [
        make_payload(time=f"2024-03-09 11:0{minute}") for minute in (1, 2, 3, 4)
    ]
    payloads.append(make_payload(song="Unknown", time="2024-03-09 11:04"))
    messages = make_input_df(
        spark,
        "play_messages",
        [make_message_row(*args) for args in enumerate(payloads)],
    )
    songs = make_input_df(spark, "songs", [song(1, "Tune")])
    outcomes = backfill(table, messages, songs).orderBy("play_time")
    assert outcomes.select("outcome", "old_song", "song").collect() == [
        ("replaced", "Early", "Tune"),
        ("replaced", "Tied", "Tune"),
        ("kept", "Late", "Late"),
        ("inserted", None, "Tune"),
    ]
    merged = collect_sorted_rows(table.read())
    assert sorted(row[2] for row in merged) == [
        "Late",
        "No date",
        "Other day",
        *["Tune"] * 3,
    ]
    backfill(table, messages, songs)
    assert_rows_equal(table.read(), merged)


def test_feature_refresh_updates_only_changed_rows(spark, table):
    catalog = [
        song(1, "Early"),
        song(2, "Early", tempo=90.0),
        song(3, "Tied", danceability=0.75),
    ]
    songs = make_input_df(
        spark, "songs", [*catalog, song(4, "Late", artists="Someone else", tempo=1.0)]
    )
    changes = refresh_features(table, songs).select(
        "song", "changed_features", "new_danceability"
    )
    assert_rows_equal(changes, [("Early", 2, None)])
    stored = read_date_partition(table, "2024-03-09").select(
        "song", "danceability", "tempo", "written_at"
    )
    unchanged = [("Tied", 0.75, None, at()), ("Late", None, None, at(1))]
    assert_rows_equal(stored, [("Early", None, 90.0, at(-1)), *unchanged])
    assert refresh_features(table, songs).isEmpty()
