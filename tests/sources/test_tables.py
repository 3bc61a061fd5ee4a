"""Tests for keyed and append-only tables under retried, failed and concurrent writes."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql.functions import raise_error

from tests.support import assert_rows_equal, get_physical_plan, make_df
from tunemill import files
from tunemill.sources.batch_table import Batch, BatchTable
from tunemill.sources.keyed_table import TIER_FOLDERS, KeyedTable, TableLayout
from tunemill.sources.manifest import Manifest

COLUMNS = {"name": "string", "version": "int", "value": "string"}
LAYOUT = TableLayout(
    COLUMNS, key=["name"], precedence=["version"], partition="left(name, 1)"
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable.create(spark, str(tmp_path / "table"), LAYOUT)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, "name string, version int, value string", values
    )


def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_write(table, rows):
    assert table.read().collect() == []
    table.upsert(
        rows(
            ("a1", 2, "stays"), ("a1", 1, "loses"), ("a2", 1, "old"), ("b", 1, "alone")
        )
    )
    snapshot_df = table.read()
    table.upsert(rows(("a1", 1, "stale"), ("a2", 1, "new")))
    assert_rows_equal(
        table.read(), [("a1", 2, "stays"), ("a2", 1, "new"), ("b", 1, "alone")]
    )
    assert_rows_equal(
        snapshot_df, [("a1", 2, "stays"), ("a2", 1, "old"), ("b", 1, "alone")]
    )
    assert_rows_equal(table.read(["b", "c"]), [("b", 1, "alone")])


def test_create_is_idempotent_and_rejects_schema_mismatch(spark, table, rows):
    table.upsert(rows(("a", 1, "x")))
    assert_rows_equal(
        KeyedTable.create(spark, table.path, LAYOUT).read(), [("a", 1, "x")]
    )
    with pytest.raises(ValueError, match="different table"):
        KeyedTable.create(
            spark, table.path, TableLayout({"name": "string"}, key=["name"])
        )
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, f"{table.path}-absent")


def test_null_key_fails_write_and_leaves_table_unchanged(table, rows):
    table.upsert(rows(("a", 1, "x")))
    with pytest.raises(Exception, match="key column name is null"):
        table.replace(rows(("b", 1, "y"), (None, 1, "z")).repartition(2))
    assert_rows_equal(table.read(), [("a", 1, "x")])
    assert len(files.list_names(table.spark, f"{table.path}/data")) == 1


def test_append_is_idempotent_per_stream_and_batch_id(table, rows):
    table.append(rows(("a", 1, "first")), Batch("one", 0))
    table.append(rows(("b", 1, "repeated")), Batch("one", 0))
    table.append(rows(("c", 1, "other stream")), Batch("two", 0))
    assert_rows_equal(table.read(), [("a", 1, "first"), ("c", 1, "other stream")])


def test_compaction_rewrites_only_appended_partitions(table, rows):
    table.upsert(rows(("a", 1, "old"), ("b", 1, "alone")))
    original_files = table.read(["b"]).inputFiles()
    table.append(rows(("a", 2, "new"), ("c", 1, "twice"), ("c", 1, "twice")))
    assert table.compact(min_folders=3) == []
    assert table.compact() == ["a", "c"]
    assert_rows_equal(
        table.read_unmerged(), [("a", 2, "new"), ("b", 1, "alone"), ("c", 1, "twice")]
    )
    assert table.read(["b"]).inputFiles() == original_files
    assert table.compact() == []
    assert sorted(folder[-1] for folder in table.unused_folders()) == ["a", "a", "c"]


def test_interrupted_compaction_can_be_retried(table, rows, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    table.append(rows(("a", 1, "old"), ("a", 2, "new")))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "_commit", interrupt)
        table.compact()
    assert_rows_equal(table.read(), [("a", 2, "new")])
    assert table.compact() == ["a"]


def test_upsert_during_compaction_takes_precedence(spark, table, rows, monkeypatch):
    original_commit = table._commit

    def commit_after_concurrent_upsert(*args):
        KeyedTable(spark, table.path).upsert(rows(("a1", 1, "meanwhile")))
        original_commit(*args)

    table.append(rows(("a1", 1, "old"), ("a2", 1, "other")))
    monkeypatch.setattr(table, "_commit", commit_after_concurrent_upsert)
    table.compact()
    assert_rows_equal(table.read(), [("a1", 1, "meanwhile"), ("a2", 1, "other")])


def test_concurrent_appends_and_compactions_do_not_lose_writes(
    spark, table, rows, monkeypatch
):
    original_commit = KeyedTable._commit
    barrier = Barrier(3, timeout=60)

    def commit_after_barrier(*args):
        barrier.wait()
        original_commit(*args)

    def append(name: str) -> None:
        KeyedTable(spark, table.path).append(rows((name, 1, "x")))

    append("a")
    monkeypatch.setattr(KeyedTable, "_commit", commit_after_barrier)
    with ThreadPoolExecutor(3) as pool:
        for i in range(12):
            append_futures = [pool.submit(append, f"a{i}{writer}") for writer in "lr"]
            for future in [
                *append_futures,
                pool.submit(KeyedTable(spark, table.path).compact),
            ]:
                future.result()
    assert table.read().count() == 1 + 2 * 12


def test_tiered_compaction_merges_small_writes_without_rewriting_large_folder(
    spark, table, rows
):
    large_df = spark.range(50_000).selectExpr(
        "'a' || id AS name", "1 AS version", "uuid() AS value"
    )
    table.upsert(large_df, unique=True)
    (large_folder,) = table.manifest().folders["a"]
    for batch_id in range(2 * TIER_FOLDERS):
        table.upsert(rows(("a7", 1, str(batch_id))), Batch("stream", batch_id))
        table.merge_tiers()
    folders = table.manifest().folders["a"]
    assert large_folder in folders and len(folders) <= TIER_FOLDERS
    assert_rows_equal(table.read().where("name = 'a7'"), [("a7", 1, str(batch_id))])
    assert table.read().count() == 50_000


def test_read_matching_applies_broadcast_semi_join_before_shuffle(
    table, rows, no_broadcasts
):
    table.append(rows(("a1", 1, "old"), ("a1", 2, "new"), ("a2", 1, "other")))
    matched_df = table.read_matching(
        rows(("a1", 0, ""), ("a1", 0, ""), ("b", 0, "")).select("name")
    )
    plan_tree = get_physical_plan(matched_df).partition("\n\n")[0]
    dedup_input_plan = plan_tree.rpartition("WindowGroupLimit")[2].partition(
        "Scan parquet"
    )[0]
    assert "BroadcastHashJoin LeftSemi" in dedup_input_plan
    assert "Exchange" not in dedup_input_plan
    assert_rows_equal(matched_df, [("a1", 2, "new")])


def test_conflicting_partition_rewrite_fails():
    compacted_manifest = Manifest({}, folders={"a": ["compacted"]})
    with pytest.raises(OSError, match="another job"):
        compacted_manifest.without({"a": ["original"]})


def test_batch_table_appends_are_atomic_and_idempotent(spark, tmp_path, rows):
    table = BatchTable(spark, str(tmp_path / "log"), COLUMNS)
    assert table.read().collect() == []
    valid_df = rows(("a", 1, "x"), ("a", 1, "x"))
    failing_df = valid_df.repartition(2).withColumn("value", raise_error("outage"))
    with pytest.raises(Exception, match="outage"):
        table.append(failing_df, Batch("s", 0))
    for _ in range(2):
        table.append(valid_df, Batch("s", 0))
    assert_rows_equal(table.read(), [("a", 1, "x")] * 2)
    assert_rows_equal(spark.read.parquet(table.path).drop("batch"), [("a", 1, "x")] * 2)
