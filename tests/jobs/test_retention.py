"""Tests for expiring old plays and erasing listeners, including recovery from a failed run."""

import math
from datetime import date, datetime
from itertools import count

import pytest

from tests.rows import at, make_message_row, make_payload, make_history_row
from tests.support import assert_rows_equal, make_input_df, collect_sorted_rows, make_df
from tunemill.jobs.retention import (
    erase_and_report,
    expire_plays,
    summarise_retention,
    store_log,
)
from tunemill.sources.history import create_history, upsert_history
from tunemill.sources.keyed_table import KeyedTable

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def history(spark, tmp_path) -> KeyedTable:
    table = create_history(spark, str(tmp_path / "history"))
    superseded_row = make_history_row(
        "Ann", "old", "2024-01-05 01:00", datetime(2024, 1, 5)
    )
    rows = [
        make_history_row("Ann", "a", "2024-01-05 01:00", danceability=0.25),
        make_history_row("Bo", "a", "2024-01-20 01:00", danceability=0.75),
        make_history_row(
            "Bo", None, "14/01/2024 01:00", datetime(2024, 1, 14), danceability=math.nan
        ),
        make_history_row("ann", "a", "2024-02-30 01:00", datetime(2024, 2, 10)),
    ]
    for batch in ([superseded_row], rows):
        upsert_history(table, make_input_df(spark, "listening_history", batch))
    return table


@pytest.mark.parametrize("failing_commit", [0, 1, 2])
def test_interrupted_expiry_does_not_lose_or_double_count_plays(
    history, tmp_path, monkeypatch, failing_commit
):
    original_commit = KeyedTable._commit
    commit_counter = count()
    totals_path = str(tmp_path / "totals")

    def flaky_commit(*args):
        if next(commit_counter) == failing_commit:
            raise OSError("outage made up for the test")
        original_commit(*args)

    monkeypatch.setattr(KeyedTable, "_commit", flaky_commit)
    with pytest.raises(OSError, match="outage"):
        expire_plays(history, totals_path, "2024-01-20")
    for _ in range(2):
        totals = expire_plays(history, totals_path, "2024-02-10")
    assert_rows_equal(
        summarise_retention(history, totals),
        [
            ("a", JANUARY, 2, 0.5, 0),
            (None, JANUARY, 1, None, 0),
            ("a", FEBRUARY, 0, None, 1),
        ],
    )


def test_erasure_rewrites_only_affected_partitions(
    spark, history, tmp_path, no_broadcasts
):
    # The malformed payloads are synthetic.
    ann_messages = [
        make_message_row(1, make_payload()),
        make_message_row(2, rb'{"name": "\u0041nn"}', at(days=1)),
    ]
    other_messages = [
        make_message_row(3, make_payload()[:-1]),
        make_message_row(4, None),
        *[make_message_row(5, make_payload("Bo"))] * 2,
    ]
    archive = make_input_df(spark, "play_messages", ann_messages + other_messages)
    tables = {
        "plays": history,
        "feed": store_log(archive, "play_messages", str(tmp_path / "log")),
    }
    listeners = make_df(
        spark, "listener string", [("Ann",), ("Ann",), (None,), ("Nobody",)]
    )
    unaffected_files = history.read(["2024-01-20"]).inputFiles()
    assert_rows_equal(
        erase_and_report(tables, listeners),
        [
            ("plays", "2024-01-05", 2, 0, 0),
            *(
                ("plays", day, 0, 1, 1)
                for day in ("2024-01-20", "14/01/2024", "2024-02-30")
            ),
            ("feed", "2024-03-09", 1, 4, 1),
            ("feed", "2024-03-10", 1, 0, 0),
        ],
    )
    assert history.read(["2024-01-20"]).inputFiles() == unaffected_files
    assert_rows_equal(
        tables["feed"].read_unmerged(),
        collect_sorted_rows(make_input_df(spark, "play_messages", other_messages)),
    )
    manifests = [table.manifest() for table in tables.values()]
    erase_and_report(tables, listeners)
    assert [table.manifest() for table in tables.values()] == manifests
