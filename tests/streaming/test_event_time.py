"""Event-time streaming jobs, tested across micro-batch boundaries and crash recovery."""

from datetime import date
from functools import partial

import pytest

from tests.rows import at, make_message_row, make_payload
from tests.support import assert_rows_equal, collect_sorted_rows
from tunemill.sources.batch_table import BatchTable
from tunemill.sources.feed import Feed
from tunemill.sources.keyed_table import KeyedTable
from tunemill.streaming.daily_close import close_days, read_daily_counts
from tunemill.streaming.event_time import read_pending_state, read_late_messages
from tunemill.streaming.now_playing import follow_listeners, read_now_playing
from tunemill.streaming.records import read_records, run_records_job
from tunemill.streaming.resends import drop_resends, read_clean_feed
from tunemill.streaming.runner import DRAIN
from tunemill.streaming.sessions import emit_sessions, read_sessions
from tunemill.streaming.trending import publish_trending, read_trending


def make_drain_runner(job, spark, stage):
    return partial(job, spark, stage.feed, stage.table, stage.progress, DRAIN)


def test_session_survives_restart_and_is_written_once(spark, stage, crash_after):
    run_job = make_drain_runner(emit_sessions, spark, stage)
    stage.deliver(
        [
            make_message_row(1, make_payload(), at(0)),
            make_message_row(2, make_payload("Bo"), at(30)),
        ]
    )
    run_job()
    duplicate = make_message_row(2, make_payload("Bo"), at(30))
    at_gap_boundary = make_message_row(3, make_payload(), at(30))
    stage.deliver(
        [duplicate, at_gap_boundary, make_message_row(4, make_payload(), at(62))]
    )
    crash_after(BatchTable, "append", run_job)
    run_job()
    closed_sessions = [("Ann", at(0), at(30), 2), ("Bo", at(30), at(30), 1)]
    assert_rows_equal(spark.read.parquet(stage.table).drop("batch"), closed_sessions)
    all_sessions_df = read_sessions(spark, stage.table, stage.progress)
    assert_rows_equal(all_sessions_df, [*closed_sessions, ("Ann", at(62), at(62), 1)])


@pytest.mark.parametrize(
    "job, read, plays",
    [
        (emit_sessions, read_sessions, "sum(plays)"),
        (publish_trending, read_trending, "sum(plays) / 4"),
        (follow_listeners, read_now_playing, "sum(plays)"),
        (drop_resends, read_clean_feed, "count(*)"),
        (close_days, None, "sum(on_time_plays + late_plays)"),
    ],
)
def test_no_plays_are_lost_when_partitions_arrive_sequentially(
    spark, stage, crash_after, job, read, plays
):
    hours_by_partition = [
        range(0, 40, 3),
        range(1, 30, 3),
        range(2, 70, 3),
        range(0, 100, 3),
    ]
    for partition, hours in enumerate(hours_by_partition):
        messages = [
            (n, make_payload(time=f"{at(60 * n):%F} 01", id=partition * 100 + n))
            for n in hours
        ]
        stage.deliver(
            [
                make_message_row(n, payload, at(60 * n), partition)
                for n, payload in messages
            ]
        )
    crash_after(BatchTable, "append", make_drain_runner(job, spark, stage))
    make_drain_runner(job, spark, stage)()
    if job is close_days:
        result_df = read_daily_counts(spark, stage.table)
        closed_rows = (
            spark.read.parquet(f"{stage.table}/closed").select("play_day").collect()
        )
        assert sorted(row.play_day.day for row in closed_rows) == [9, 10, 11, 12]
    else:
        result_df = read(spark, stage.table, stage.progress)
    late_count = read_late_messages(spark, stage.progress).count()
    assert (
        0
        < late_count
        == sum(map(len, hours_by_partition)) - result_df.selectExpr(plays).first()[0]
    )


def test_message_is_late_only_once_watermark_reaches_it(spark, stage, caplog):
    run_job = make_drain_runner(emit_sessions, spark, stage)
    stage.deliver([make_message_row(1, make_payload(), at(1))])
    run_job()
    stage.deliver(
        [
            make_message_row(2, make_payload(), at(0)),
            make_message_row(3, make_payload(), at(microseconds=1)),
        ]
    )
    run_job()
    assert_rows_equal(
        read_late_messages(spark, stage.progress), [(0, 2, at(0), make_payload())]
    )
    assert read_sessions(spark, stage.table, stage.progress).first().plays == 2
    assert "set 1 rows aside" in caplog.text


def test_trending_windows_are_written_when_they_close(spark, stage):
    run_job = make_drain_runner(publish_trending, spark, stage)
    stage.deliver(
        [make_message_row(n, make_payload(song=f"s{n:02d}"), at(0)) for n in range(12)]
    )
    run_job()
    same_song_messages = [
        make_message_row(11, make_payload(song="s11"), at(0)),
        make_message_row(12, make_payload(song="s11"), at(59)),
    ]
    stage.deliver(
        [*same_song_messages, make_message_row(13, make_payload(song="next"), at(61))]
    )
    run_job()
    closed_rows = (
        spark.read.parquet(stage.table).orderBy("window_start", "place").collect()
    )
    assert [row.window_start for row in closed_rows[::10]] == [
        at(-45),
        at(-30),
        at(-15),
        at(0),
    ]
    latest_ranking = [(row.song, row.plays) for row in closed_rows[-10:]]
    assert latest_ranking == [("s11", 2), *((f"s{n:02d}", 1) for n in range(9))]
    assert read_pending_state(spark, stage.progress).count() == 7
    assert read_trending(spark, stage.table, stage.progress).count() == 40 + 7


def test_chained_retries_are_deduplicated_across_batches(
    spark, stage, crash_after, tmp_path
):
    run_job = make_drain_runner(drop_resends, spark, stage)
    retry_payload = make_payload()
    stage.deliver(
        [
            make_message_row(5, retry_payload, at(0), partition=1),
            make_message_row(6, None, at(0)),
        ]
    )
    stage.deliver(
        [
            make_message_row(1, retry_payload, at(0)),
            make_message_row(2, retry_payload, at(10)),
        ]
    )
    crash_after(BatchTable, "append", run_job)
    stage.deliver(
        [
            make_message_row(3, retry_payload, at(20)),
            make_message_row(4, retry_payload, at(30, microseconds=1)),
        ]
    )
    stage.deliver(
        [
            make_message_row(7, b"", at(50)),
            make_message_row(8, b"", at(55)),
            make_message_row(9, b"new", at(55)),
        ]
    )
    run_job()
    deduplicated_df = read_clean_feed(spark, stage.table, stage.progress)
    assert sorted(row.msg_offset for row in deduplicated_df.collect()) == [1, 4, 7, 9]
    assert (
        read_pending_state(spark, stage.progress)
        .select("key.digest")
        .distinct()
        .count()
        == 2
    )

    records_path = str(tmp_path / "records")
    run_records_job(
        spark, Feed(stage.table), records_path, str(tmp_path / "downstream"), DRAIN
    )
    assert_rows_equal(read_records(spark, records_path), [(1, "Ann", "Tune")] * 2)


def test_play_streaks_survive_restart_and_ties_are_ordered_by_offset(
    spark, stage, crash_after
):
    run_job = make_drain_runner(follow_listeners, spark, stage)
    plays = [
        (0, 0, "A"),
        (1, 1, "A"),
        (3, 5, "B"),
        (2, 5, "A"),
        (3, 5, "B"),
        (4, 9, "B"),
    ]
    rows = [
        make_message_row(offset, make_payload(song=song), at(minutes))
        for offset, minutes, song in plays
    ]
    stage.deliver([make_message_row(9, make_payload("Bo"), at(0)), *rows[:3]])
    crash_after(KeyedTable, "upsert", run_job)
    stage.deliver(rows[3:])
    run_job()
    stored_df = KeyedTable(spark, stage.table).read().select("listener", "plays")
    assert_rows_equal(stored_df, [("Ann", 4), ("Bo", 1)])
    expected = [("Ann", "B", at(9), 5, 2, 3), ("Bo", "Tune", at(0), 1, 1, 1)]
    assert_rows_equal(read_now_playing(spark, stage.table, stage.progress), expected)


def test_single_play_batch_upserts_one_listener_row(spark, stage):
    run_job = make_drain_runner(follow_listeners, spark, stage)
    stage.deliver(
        [
            make_message_row(n, make_payload(str(n)), at(5 * (n == 0)))
            for n in range(2000)
        ]
    )
    run_job()
    stage.deliver([make_message_row(2000, make_payload(), at(10))])
    run_job()
    assert KeyedTable(spark, stage.table).read_unmerged().count() == 2000


def test_closed_day_is_immutable(spark, stage, crash_after):
    run_job = make_drain_runner(close_days, spark, stage)
    cutoff_minutes = 7 * 60
    before_cutoff = make_message_row(
        2, make_payload(), at(cutoff_minutes, microseconds=-1)
    )
    stage.deliver([make_message_row(1, make_payload(), at(0)), before_cutoff])
    run_job()
    next_day = make_message_row(
        4, make_payload(time="2024-03-10 06:05"), at(cutoff_minutes + 5)
    )
    stage.deliver(
        [
            before_cutoff,
            make_message_row(3, make_payload(), at(cutoff_minutes)),
            next_day,
        ]
    )
    crash_after(KeyedTable, "retain", run_job)
    closed_rows = collect_sorted_rows(spark.read.parquet(f"{stage.table}/closed"))
    assert [row[:3] for row in closed_rows] == [(date(2024, 3, 9), "Tune", 2)]

    invalid_date = make_message_row(
        6, make_payload(time="2024-02-30 06:05"), at(cutoff_minutes + 9)
    )
    stage.deliver(
        [make_message_row(5, make_payload(), at(cutoff_minutes + 9)), invalid_date]
    )
    run_job()
    assert_rows_equal(spark.read.parquet(f"{stage.table}/closed"), closed_rows)
    expected = [(date(2024, 3, 9), "Tune", 2, 2), (date(2024, 3, 10), "Tune", 1, 0)]
    assert_rows_equal(read_daily_counts(spark, stage.table), expected)
