"""Streaming test fixtures: a file-based feed and crash injection for the jobs that read it."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import make_arrow_table
from tunemill.session import temporary_settings
from tunemill.sources.feed import Feed


class StreamHarness:
    """Source, sink and checkpoint paths for a streaming job. Each delivery is one micro-batch."""

    def __init__(self, base_dir: Path):
        self.folder = base_dir / "feed"
        self.folder.mkdir()
        self.feed = Feed(str(self.folder), batch_limit=1)
        self.table = str(base_dir / "table")
        self.progress = str(base_dir / "progress")

    def deliver(self, messages: Iterable[dict]) -> None:
        file_number = len(list(self.folder.iterdir())) + 1
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table("play_messages", messages), staging_path)
        os.utime(staging_path, (file_number, file_number))
        staging_path.rename(self.folder / f"{file_number}.parquet")


@pytest.fixture
def stage(tmp_path) -> StreamHarness:
    return StreamHarness(tmp_path)


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def crash_after(monkeypatch):
    """Return a runner that crashes a job after its first call to a method, before checkpointing."""

    def run(target_class: type, method_name: str, job: Callable[[], None]) -> None:
        original_method = getattr(target_class, method_name)

        def call_then_crash(*args, **kwargs):
            original_method(*args, **kwargs)
            raise RuntimeError("crash made up for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(target_class, method_name, call_then_crash)
            job()

    return run
