"""Streaming aggregates that are incrementally maintained in a table."""

import os
from datetime import datetime

from tests.rows import CHART_HEADER, at, make_chart_line, make_message_row, make_payload
from tests.support import assert_close_counts, assert_rows_equal, write_lines
from tunemill.sources import keyed_table
from tunemill.sources.feed import stream_text_files
from tunemill.sources.keyed_table import KeyedTable
from tunemill.streaming.runner import DRAIN
from tunemill.streaming.running_totals import (
    count_words_live,
    estimate_audience,
    maintain_chart_stats,
)


def test_words_are_counted_exactly_once_despite_crash_and_late_files(
    spark, stage, crash_after
):
    def run_job():
        lines_df = stream_text_files(spark, stage.feed.location)
        count_words_live(lines_df, stage.table, stage.progress, DRAIN)

    seconds_per_day = 86400
    old_mtime = datetime(1970, 1, 2)
    new_mtime = datetime(1970, 2, 1)
    os.utime(
        write_lines(stage.folder / "new.txt", ["a b"]),
        (31 * seconds_per_day, 31 * seconds_per_day),
    )
    crash_after(KeyedTable, "upsert", run_job)
    os.utime(
        write_lines(stage.folder / "old.txt", ["b", ""]),
        (seconds_per_day, seconds_per_day),
    )
    run_job()
    expected = [
        ("a", 1, new_mtime, new_mtime),
        ("b", 2, old_mtime, new_mtime),
        ("", 1, old_mtime, old_mtime),
    ]
    assert_rows_equal(KeyedTable(spark, stage.table).read(), expected)


def test_chart_stats_are_updated_per_file_and_compacted(spark, stage, monkeypatch):
    monkeypatch.setattr(keyed_table, "TIER_FOLDERS", 3)
    for name, value in {"b": 0.5, "a": 0.5, "c": 0.2}.items():
        write_lines(
            stage.folder / f"{name}.csv",
            [CHART_HEADER, '"', make_chart_line(name, value)],
        )
    lines_df = stream_text_files(spark, stage.feed.location, files_per_batch=1)
    maintain_chart_stats(lines_df, stage.table, stage.progress, DRAIN)
    stored_df = KeyedTable(spark, stage.table).read_unmerged()
    assert_rows_equal(stored_df, [("US", 2024, 1, 3, "a", 0.5, 0.4)])


def test_audience_sketches_merge_across_batches_and_restarts(spark, stage):
    for listener_ids, hour in [
        (range(4000), -1),
        (range(2000, 7000), 0),
        (range(3000, 5000), -1),
    ]:
        payloads = [
            make_payload(f"listener {listener_id}", "x" * (listener_id % 3))
            for listener_id in listener_ids
        ]
        stage.deliver(
            [
                make_message_row(0, payload, at(hours=hour))
                for payload in [*payloads, b"{}"]
            ]
        )
        estimate_audience(spark, stage.feed, stage.table, stage.progress, DRAIN)
    rows = KeyedTable(spark, stage.table).read().collect()
    exact_counts = {
        ("hour", at(-60)): 5000,
        ("hour", at()): 5000,
        ("day", datetime(2024, 3, 9)): 7000,
    }
    assert_close_counts({row[:2]: row.listeners for row in rows}, exact_counts)
    assert {row.distinct_songs for row in rows} == {3}
