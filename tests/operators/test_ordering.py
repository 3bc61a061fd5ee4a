"""Tests comparing ranking and sequence operators with pure Python implementations."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import col, desc, floor, lit

from tests.rows import at
from tests.support import assert_rows_equal, get_physical_plan, make_df
from tunemill.operators.ranking import keep_latest, running_totals, top_per_group
from tunemill.operators.sequences import (
    collapse_runs,
    with_next,
    with_previous,
    with_session_start,
)
from tunemill.session import temporary_settings

rng = Random(1)
SERIES = {
    key: [(step, rng.choice("aaab")) for step in sorted(rng.sample(range(400), length))]
    for key, length in {"busy": 300, "sparse": 20, "single": 1}.items()
}
parametrize_block_size = pytest.mark.parametrize("block_size", [1, 7, 1000])


@pytest.fixture
def series(spark):
    rows = [
        (key, step, value) for key, steps in SERIES.items() for step, value in steps
    ]
    return make_df(spark, "key string, step int, value string", rows)


@parametrize_block_size
def test_lag_and_lead_cross_block_boundaries(series, block_size):
    window_args = ["key"], ["step"], floor(col("step") / block_size), ["step"]
    lag_lead_df = with_next(with_previous(series, *window_args), *window_args)
    expected = []
    for key, rows in SERIES.items():
        steps = [step for step, _ in rows]
        expected += [
            (key, *triple) for triple in zip([None, *steps], steps, [*steps[1:], None])
        ]
    assert_rows_equal(
        lag_lead_df.select("key", "previous.step", "step", "next.step"), expected
    )


@parametrize_block_size
def test_collapse_runs_merges_across_block_boundaries(series, block_size):
    block = floor(col("step") / block_size)
    weighted_df = series.withColumn("run_length", lit(2))
    runs_df = collapse_runs(weighted_df, ["key"], ["step"], block, "value")
    expected = []
    for key, rows in SERIES.items():
        for run in (list(run) for _, run in groupby(rows, key=lambda row: row[1])):
            expected.append((key, *run[-1], 2 * len(run)))
    assert_rows_equal(runs_df, expected)


def test_new_session_starts_only_when_gap_exceeds_timeout(spark):
    first_session = [at(0), at(0), at(29), at(59), at(89)]
    sessions = [first_session, [at(119, microseconds=1)], [at(300), at(301)]]
    expected = [("a", time, times[0]) for times in sessions for time in times]
    expected.append(("b", at(9), at(9)))
    events_df = make_df(
        spark, "key string, time timestamp_ntz", [row[:2] for row in expected]
    )
    assert_rows_equal(with_session_start(events_df, ["key"], "time", 30), expected)


def test_running_totals_accumulate_across_partitions(spark):
    sum_exprs = {"place": lit(1), "total": col("id")}
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = running_totals(spark.range(500), [desc("id")], sum_exprs)
    descending_ids = range(499, -1, -1)
    assert_rows_equal(
        totals_df, zip(descending_ids, range(1, 501), accumulate(descending_ids))
    )


def test_group_limits_are_applied_before_shuffle(series):
    latest_df = keep_latest(series, ["key"], ["step"])
    assert_rows_equal(latest_df, [(key, *rows[-1]) for key, rows in SERIES.items()])
    for result_df in (latest_df, top_per_group(series, ["key"], ["step"], 2)):
        assert "Partial" in get_physical_plan(result_df)
