"""Streaming ingestion from the feed into the history table. Malformed payloads are synthetic."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from tests.rows import SONG_HEADER, at, make_message_row, make_payload, make_song_line
from tests.support import assert_rows_equal, write_lines
from tunemill.plans.catalog import possible_plays
from tunemill.sources.catalog_file import read_catalog_file
from tunemill.sources.keyed_table import TIER_FOLDERS, KeyedTable
from tunemill.streaming.feed_metrics import read_flush_counts, record_flush_counts
from tunemill.streaming.history import (
    FLUSH_SCHEDULE,
    maintain_hourly_means,
    run_history_job,
)
from tunemill.streaming.runner import DRAIN

LONG_NAME = "A song whose name is much longer than a console would usually show"


@pytest.fixture
def song_file(tmp_path) -> str:
    song_lines = [
        make_song_line("Tune", tempo=1),
        make_song_line("Tune", tempo=2),
        make_song_line(LONG_NAME, tempo=8),
    ]
    return write_lines(tmp_path / "songs.csv", [SONG_HEADER, *song_lines])


@pytest.fixture
def history_job(spark, stage, song_file):
    return partial(
        run_history_job, spark, stage.feed, song_file, stage.table, stage.progress
    )


def read_stored_plays(spark, stage):
    return KeyedTable(spark, stage.table).read().select("listener", "song", "tempo")


def test_upsert_keeps_latest_received_play_across_batches(
    spark, stage, history_job, capsys
):
    unmatched_message = make_message_row(2, make_payload(song="Unknown"), at(9))
    stage.deliver(
        [
            make_message_row(1, make_payload(), at(5)),
            unmatched_message,
            make_message_row(3, b"{"),
        ]
    )
    stage.deliver(
        [
            make_message_row(4, make_payload(song=LONG_NAME), at(4)),
            make_message_row(5, make_payload("Bo"), at(4)),
        ]
    )
    history_job(DRAIN)
    stage.deliver([make_message_row(6, make_payload("Bo", LONG_NAME), at(4))])
    stage.deliver([make_message_row(7, None)])
    history_job(DRAIN)
    assert_rows_equal(
        read_stored_plays(spark, stage), [("Ann", "Tune", 2.0), ("Bo", LONG_NAME, 8.0)]
    )
    assert capsys.readouterr().out.splitlines() == [
        "Batch 0: flushed 2 records from 3 messages; dropped 1 malformed and 1 unmatched",
        "Batch 1: flushed 3 records from 2 messages; dropped 0 malformed and 0 unmatched",
        "Batch 2: flushed 1 records from 1 messages; dropped 0 malformed and 0 unmatched",
        "Batch 3: flushed 0 records from 1 messages; dropped 1 malformed and 0 unmatched",
    ]


def test_batch_replay_after_crash_is_idempotent(
    spark, stage, history_job, crash_after, no_broadcasts
):
    stage.deliver([make_message_row(1, make_payload())])
    crash_after(KeyedTable, "upsert", partial(history_job, DRAIN))
    history_job(DRAIN)
    assert KeyedTable(spark, stage.table).read_unmerged().count() == 1


def test_job_retries_until_commit_succeeds(spark, stage, history_job, monkeypatch):
    original_commit = KeyedTable._commit
    pending_errors = [OSError("outage")] * 2

    def flaky_commit(*args):
        if pending_errors:
            raise pending_errors.pop()
        original_commit(*args)

    monkeypatch.setattr(KeyedTable, "_commit", flaky_commit)
    stage.deliver([make_message_row(1, make_payload())])
    history_job(replace(DRAIN, first_wait_seconds=0.01))
    assert not pending_errors
    assert KeyedTable(spark, stage.table).read_unmerged().count() == 1


def test_each_message_is_parsed_once_despite_large_catalog_and_failed_write(
    spark, stage, history_job, monkeypatch, no_broadcasts
):
    original_commit = KeyedTable._commit
    pending_errors = [OSError("outage made up for the test")]
    parse_count = spark.sparkContext.accumulator(0)

    def flaky_commit(*args):
        if pending_errors:
            raise pending_errors.pop()
        original_commit(*args)

    @udf("binary")
    def count_payload(payload):
        parse_count.add(1)
        return payload

    def parse_with_counter(messages_df):
        return possible_plays(
            messages_df.withColumn("payload", count_payload("payload"))
        )

    monkeypatch.setattr(KeyedTable, "_commit", flaky_commit)
    monkeypatch.setattr("tunemill.streaming.history.possible_plays", parse_with_counter)
    stage.deliver(
        [
            make_message_row(1, make_payload()),
            make_message_row(2, make_payload("Bo")),
            make_message_row(3, b"{"),
        ]
    )
    history_job(replace(DRAIN, first_wait_seconds=0.01))
    assert_rows_equal(
        read_stored_plays(spark, stage), [("Ann", "Tune", 2.0), ("Bo", "Tune", 2.0)]
    )
    assert not pending_errors and parse_count.value == 3


def test_folders_manifests_and_checkpoints_stay_bounded_over_fifty_batches(
    spark, stage, history_job, no_broadcasts
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoint_count = len(list(checkpoint_dir.glob("*/*")))
    for offset in range(50):
        stage.deliver([make_message_row(offset, make_payload(str(offset % 20)))])
    history_job(DRAIN)
    assert read_stored_plays(spark, stage).count() == 20
    assert (
        len(KeyedTable(spark, stage.table).manifest().folders["2024-03-09"])
        < TIER_FOLDERS
    )
    assert (
        max(path.stat().st_size for path in Path(stage.table).glob("manifests/*"))
        < 2000
    )
    assert len(list(checkpoint_dir.glob("*/*"))) - initial_checkpoint_count < 12


def test_catalog_tolerates_reordered_and_extra_columns_and_malformed_rows(
    spark, stage, song_file, history_job
):
    lines = [SONG_HEADER, make_song_line('"Cut'), make_song_line("Tune", tempo=2)]
    write_lines(
        Path(song_file), [",".join(["note", *line.split(",")[::-1]]) for line in lines]
    )
    stage.deliver([make_message_row(1, make_payload())])
    history_job(DRAIN)
    assert_rows_equal(read_stored_plays(spark, stage), [("Ann", "Tune", 2.0)])
    assert spark.read.parquet(f"{stage.progress}/bad_songs").count() == 1


def test_flush_schedule_triggers_every_thirty_seconds():
    assert FLUSH_SCHEDULE.trigger() == {"processingTime": "30 seconds"}


def test_debug_mode_prints_without_writing_table_or_advancing_checkpoint(
    spark, stage, history_job, capsys
):
    stage.deliver([make_message_row(1, make_payload(song=LONG_NAME))])
    history_job(DRAIN, debug=True)
    stdout = capsys.readouterr().out
    for text in ("Song schema", "Play schema", "Joined schema", LONG_NAME):
        assert text in stdout
    assert not Path(stage.table).exists()
    history_job(DRAIN)
    assert_rows_equal(read_stored_plays(spark, stage), [("Ann", LONG_NAME, 8.0)])


def test_hourly_means_exclude_overwritten_plays(
    spark, stage, song_file, tmp_path, crash_after
):
    songs_df = read_catalog_file(spark, song_file)
    table_paths = (str(tmp_path / "history"), stage.table)
    run_job = partial(
        maintain_hourly_means, stage.feed, songs_df, *table_paths, stage.progress, DRAIN
    )
    other_minute_payload = make_payload(time="2024-03-09 11:01")
    stage.deliver(
        [
            make_message_row(1, make_payload()),
            make_message_row(2, other_minute_payload),
            make_message_row(3, make_payload("Bo")),
        ]
    )
    run_job()
    stage.deliver([make_message_row(4, make_payload(song=LONG_NAME), at(days=3))])
    crash_after(KeyedTable, "upsert", run_job)
    run_job()
    means_df = (
        KeyedTable(spark, stage.table).read().select("listener", "plays", "avg_tempo")
    )
    assert_rows_equal(means_df, [("Ann", 2, 5.0), ("Bo", 1, 2.0)])
    assert KeyedTable(spark, stage.table).read_unmerged().count() == 3


def test_flush_counts_accumulate_across_batches(spark, stage, song_file):
    stage.deliver(
        [make_message_row(1, make_payload()), make_message_row(2, None, at(seconds=30))]
    )
    stage.deliver(
        [
            make_message_row(1, make_payload()),
            make_message_row(3, make_payload(song="?"), at(seconds=29.9)),
        ]
    )
    songs_df = read_catalog_file(spark, song_file)
    record_flush_counts(stage.feed, songs_df, stage.table, stage.progress, DRAIN)
    expected = [(at(), 3, 0, 1, 4), (at(seconds=30), 1, 1, 0, 0)]
    assert_rows_equal(read_flush_counts(spark, stage.table), expected)
