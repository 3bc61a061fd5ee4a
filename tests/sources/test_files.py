"""Tests for text file reading, small-file helpers and the shared scratch directory."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from tests.support import write_lines
from tunemill import files
from tunemill.scratch import materialize, shared_folder
from tunemill.session import temporary_settings
from tunemill.sources.text_files import read_delivered_lines


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    for name, line_count in {"a": 700, "b": 3}.items():
        write_lines(tmp_path / name, [f"{name} {i + 1}" for i in range(line_count)])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_delivered_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 703
    assert all(line.line_text[2:] == str(line.line_no) for line in lines)
    assert len({(line.file_id, line.line_text[0]) for line in lines}) == 2


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "folder" / "note")
    files.create_text(spark, path, "é")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "other")
    assert files.read_text(spark, path) == "é"
    assert files.list_names(spark, str(tmp_path / "folder")) == ["note"]


def test_concurrent_creation_of_same_file_succeeds_exactly_once(spark, tmp_path):
    with ThreadPoolExecutor(6) as pool:
        for i in range(30):
            path = str(tmp_path / str(i))
            futures = {
                text: pool.submit(files.create_text, spark, path, text)
                for text in "abcdef"
            }
            written_texts = [
                text for text, future in futures.items() if future.exception() is None
            ]
            assert written_texts == [files.read_text(spark, path)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
