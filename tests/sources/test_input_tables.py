"""Tests for partitioning input table reads across all available cores."""

import pytest

from tests.support import assert_rows_equal, collect_sorted_rows
from tunemill.schemas import TABLE_SCHEMAS
from tunemill.sources import tables


@pytest.mark.parametrize("name", TABLE_SCHEMAS)
def test_read_in_parallel_uses_one_partition_per_core_with_fewer_files_than_cores(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(tables, "SMALLEST_WORTH_SPREADING", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    partitioned_df = tables.read_in_parallel(spark, odd_dir, name)
    assert partitioned_df.rdd.getNumPartitions() == 12
    assert_rows_equal(
        partitioned_df, collect_sorted_rows(tables.read_table(spark, odd_dir, name))
    )
