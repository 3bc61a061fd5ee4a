"""Starting offsets, retries, long-running queries and pass-through jobs."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import at, make_message_row, make_payload
from tests.support import assert_rows_equal, write_lines
from tunemill.session import temporary_settings
from tunemill.sources.batch_table import BatchTable
from tunemill.sources.keyed_table import KeyedTable
from tunemill.streaming.console import read_captured_messages, show_raw_messages
from tunemill.streaming.feed_metrics import track_partitions
from tunemill.streaming.records import read_records, run_records_job
from tunemill.streaming.runner import DRAIN, Schedule, has_committed_batch


def test_retries_only_storage_errors_up_to_max_attempts():
    calls = []

    def fail(error: Exception):
        calls.append(type(error))
        raise error

    for error in (OSError(), KeyError()):
        with pytest.raises(type(error)):
            Schedule(attempts=3, first_wait_seconds=0).retrying(partial(fail, error))
    assert calls == [OSError, OSError, OSError, KeyError]


def test_corrupt_feed_file_fails_job_without_retrying(spark, stage, caplog):
    # The file is deliberately corrupted for the test.
    write_lines(stage.folder / "1.parquet", ["no Parquet at all"])
    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
        run_records_job(
            spark, stage.feed, stage.table, stage.progress, Schedule(drain=True)
        )
    assert "write attempt" not in caplog.text
    assert list(Path(stage.table).glob("*")) == []


def test_write_is_retried_until_table_is_writable(spark, stage, caplog):
    blocking_file = Path(
        write_lines(Path(stage.table), ["a file where the table's folder should be"])
    )
    stage.deliver([make_message_row(1, make_payload())])
    retry_schedule = Schedule(drain=True, attempts=9, first_wait_seconds=0.1)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_records_job,
            spark,
            stage.feed,
            stage.table,
            stage.progress,
            retry_schedule,
        )
        wait_until(lambda: future.done() or "write attempt 2 failed" in caplog.text)
        blocking_file.unlink()
        future.result()
    assert_rows_equal(read_records(spark, stage.table), [(1, "Ann", "Tune")])


@pytest.mark.parametrize("split_bytes", ["128m", "100"])
def test_json_lines_preserve_order_and_duplicates_get_distinct_offsets(
    spark, stage, split_bytes
):
    lines = [*map(str, range(200, 0, -1)), "", "same", "same", "same"]
    write_lines(stage.folder / "1.json", lines)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        show_raw_messages(
            spark,
            replace(stage.feed, json_lines=True),
            stage.progress,
            stage.table,
            DRAIN,
        )
    captured_rows = (
        read_captured_messages(spark, stage.table).orderBy("msg_offset").collect()
    )
    assert [bytes.fromhex(row.payload_hex).decode() for row in captured_rows] == lines
    assert len({row.msg_offset for row in captured_rows}) == len(lines)


@pytest.mark.parametrize("backlog", [0, 2])
def test_start_latest_skips_backlog_only_on_first_run(spark, stage, backlog):
    feed = replace(stage.feed, start="latest")
    run_job = partial(track_partitions, spark, feed, stage.table, stage.progress, DRAIN)
    for offset in range(backlog):
        stage.deliver([make_message_row(offset, make_payload())])
    run_job()
    stage.deliver([make_message_row(5, make_payload()), make_message_row(6, None)])
    run_job()
    assert_rows_equal(KeyedTable(spark, stage.table).read(), [(0, 5, 6, 2, 1)])


def test_records_are_appended_exactly_once_despite_crash(
    spark, stage, crash_after, capsys
):
    run_job = partial(
        run_records_job, spark, stage.feed, stage.table, stage.progress, DRAIN
    )
    stage.deliver([make_message_row(1, make_payload(time=None))] * 2)
    crash_after(BatchTable, "append", run_job)
    stage.deliver(
        [
            make_message_row(2, make_payload("Bo")),
            make_message_row(3, make_payload(id="text")),
        ]
    )
    stage.deliver([])
    run_job()
    assert_rows_equal(
        read_records(spark, stage.table), [*[(1, "Ann", "Tune")] * 2, (1, "Bo", "Tune")]
    )
    assert "Batch 1: appended 1 records; dropped 1 messages" in capsys.readouterr().out


def wait_until(condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_live_job_keeps_running_and_can_be_stopped_during_outage(
    spark, stage, monkeypatch, caplog
):
    def failing_append(*_):
        raise OSError("outage made up for the test")

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_records_job, spark, stage.feed, stage.table, stage.progress
        )
        try:
            stage.deliver([make_message_row(1, make_payload())])
            wait_until(lambda: has_committed_batch(spark, stage.progress))
            monkeypatch.setattr(BatchTable, "append", failing_append)
            stage.deliver([make_message_row(2, make_payload("Bo"))])
            wait_until(lambda: "write attempt 2 failed" in caplog.text)
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(read_records(spark, stage.table), [(1, "Ann", "Tune")])


def test_show_raw_messages_prints_and_captures_arbitrary_bytes(spark, stage, capsys):
    stage.deliver(
        [
            make_message_row(1, b"\xff\x00"),
            make_message_row(2, None),
            make_message_row(3, b""),
            make_message_row(4, b"ping"),
        ]
    )
    show_raw_messages(spark, stage.feed, stage.progress, stage.table, DRAIN)
    expected = [
        (0, n + 1, at(), payload_hex)
        for n, payload_hex in enumerate(["FF00", None, "", "70696E67"])
    ]
    assert_rows_equal(read_captured_messages(spark, stage.table), expected)
    assert "ping" in capsys.readouterr().out
