"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re
from datetime import date

import pytest

from tests.support import get_physical_plan
from tunemill.models.forecast import daily_plays
from tunemill.plans import (
    catalog,
    chart_days,
    chart_stats,
    feed_quality,
    history,
    listening,
    words,
)
from tunemill.sources.tables import read_table


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (words.word_count, {"line_text"}),
        (chart_stats.chart_stats, {"line_text"}),
        (
            history.history_hourly_means,
            {
                "listener",
                "play_date",
                "play_hour",
                "danceability",
                "tempo",
                "acousticness",
            },
        ),
    ],
)
def test_core_aggregates_prune_columns_and_partially_aggregate_before_shuffle(
    spark, odd_dir, query, columns
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert get_scanned_columns(plan) == columns
    assert count_operators(plan, "Exchange") == 1
    assert "partial_" in plan


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (chart_stats.chart_stats, "regexp_replace"),
        (chart_days.chart_song_runs, "regexp_replace"),
        (catalog.enrich_plays_batch, "from_json"),
        (feed_quality.play_clock_repair, "from_json"),
        (listening.song_skip_rates, "from_json"),
    ],
)
def test_each_line_is_parsed_once_in_the_jvm(spark, odd_dir, query, parser):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count(f"{parser}(") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_lookup_filters_are_pushed_down_to_parquet_scan(spark, odd_dir):
    history_df = read_table(spark, odd_dir, "listening_history")
    plan = get_physical_plan(history.songs_at_hour(history_df, "Ann", "2024-01-01", 7))
    for condition in ("listener,Ann", "play_date,2024-01-01", "play_hour,7"):
        assert f"EqualTo({condition})" in plan


def test_forecast_pushes_down_nine_week_date_filter(spark, odd_dir):
    plan = get_physical_plan(
        daily_plays(read_table(spark, odd_dir, "listening_history"), date(2024, 2, 26))
    )
    assert (
        "GreaterThanOrEqual(play_date,2024-01-01), LessThanOrEqual(play_date,2024-03-03)"
        in plan
    )


def test_previews_use_top_k_instead_of_global_sort(spark, odd_dir):
    history_preview_df = history.preview_history(
        read_table(spark, odd_dir, "listening_history")
    )
    for preview_df in (history_preview_df, words.word_count_head(spark, odd_dir)):
        assert "TakeOrderedAndProject" in get_physical_plan(preview_df)
        assert "rangepartitioning" not in get_physical_plan(preview_df)
