"""Tests for skew-aware joins."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    make_df,
)
from tunemill.operators import joins
from tunemill.operators.joins import (
    find_hot_keys,
    joined_repeatedly,
    skew_join,
    prefilter_by_keys,
    standing_lookup,
)
from tunemill.session import broadcast_threshold, temporary_settings


@pytest.fixture
def plays(spark):
    """Return skewed rows: 50% are exact duplicates with key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id"))
    return spark.range(0, 4000, numPartitions=40).select(key.alias("key"))


@pytest.fixture
def details(spark):
    return make_df(
        spark, "key bigint, detail string", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(plays, details, no_broadcasts, how):
    assert_rows_equal(
        skew_join(plays, details, ["key"], how),
        collect_sorted_rows(plays.join(details, "key", how)),
    )


def test_skew_join_spreads_hot_key_across_partitions(
    spark, plays, details, no_broadcasts
):
    assert sorted(
        num_salts for _, num_salts in find_hot_keys(plays, ["key"]).collect()
    ) == [4, 16]
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_join(plays, details, ["key"], "left_semi")
        partition_sizes_df = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert max(size for _, size in partition_sizes_df.collect()) < 2000 / 2


def test_skew_join_broadcasts_only_tables_within_threshold(spark, plays):
    small_df, large_df = (spark.range(size).toDF("key") for size in (10, 10_000))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert broadcast_threshold(spark) == 1024
        assert "BroadcastHashJoin Inner" in get_physical_plan(
            skew_join(plays, small_df, ["key"])
        )
        plan = get_physical_plan(skew_join(plays, large_df, ["key"]))
    assert "SortMergeJoin Inner" in plan
    broadcast_columns = re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan)
    assert set(broadcast_columns) == {"_hot_hash"}


def test_prefilter_has_no_false_negatives_with_undersized_bitmap(spark, monkeypatch):
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 50)
    assert_rows_equal(prefilter_by_keys(df, keys_df, ["id"]), keys_df.collect())
    monkeypatch.setattr(joins, "FILTER_WORDS", 4)
    filtered_df = prefilter_by_keys(df, keys_df, ["id"])
    assert (
        keys_df.subtract(filtered_df).count() == 0 and 100 < filtered_df.count() < 2500
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_cached_lookup_table_is_not_reshuffled(plays, details, no_broadcasts, how):
    with standing_lookup(details, ["key"], how) as join_details:
        joined_df = join_details(plays)
        plan_lines = (
            get_physical_plan(joined_df).partition("InMemoryTableScan")[0].splitlines()
        )
        lines_above_scan = plan_lines[
            max(n for n, line in enumerate(plan_lines) if "Range" in line) :
        ]
        assert not any("Exchange" in line for line in lines_above_scan)
        assert_rows_equal(
            joined_df, collect_sorted_rows(plays.join(details, "key", how))
        )


def test_repeated_joins_cache_shuffled_input_and_unpersist_on_exit(
    plays, details, no_broadcasts
):
    with joined_repeatedly(plays, ["key"]) as joiner:
        assert "InMemoryTableScan" in get_physical_plan(joiner.join(details))
        assert joiner.join(details).count() == 4001
    assert "InMemoryTableScan" not in get_physical_plan(joiner.join(details))


def test_repeated_joins_keep_total_broadcast_size_within_threshold(spark, plays):
    lookup_df = spark.range(50).toDF("key")
    used_broadcast = []
    expected = collect_sorted_rows(plays.join(lookup_df, "key"))
    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}),
        joined_repeatedly(plays, ["key"]) as joiner,
    ):
        for _ in range(4):
            joined_df = joiner.join(lookup_df)
            assert_rows_equal(joined_df, expected)
            used_broadcast.append(
                "BroadcastHashJoin Inner" in get_physical_plan(joined_df)
            )
    assert used_broadcast == [True, True, False, False]
