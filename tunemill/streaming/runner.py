"""Streaming query execution: triggers, checkpoints, starting offsets and retries."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from itertools import count
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunemill import files
from tunemill.sources.batch_table import Batch
from tunemill.sources.feed import Feed
from tunemill.sources.keyed_table import KeyedTable, TableLayout

log = logging.getLogger(__name__)

Result = TypeVar("Result")
BatchWriter = Callable[[DataFrame, Batch], None]
BatchContextFactory = Callable[[DataFrame], AbstractContextManager[DataFrame]]

MAX_BACKOFF_SECONDS = 60
POLL_SECONDS = 0.05


def _is_io_error(error: Exception) -> bool:
    """Return whether the error is an `OSError` or has a Java `IOException` in its cause chain."""
    if not isinstance(error, Py4JJavaError):
        return isinstance(error, OSError)
    cause = error.java_exception
    while cause is not None:
        java_class = cause.getClass()
        while java_class is not None:
            if java_class.getName() == "java.io.IOException":
                return True
            java_class = java_class.getSuperclass()
        cause = cause.getCause()
    return False


@dataclass(frozen=True)
class Schedule:
    """Trigger and retry settings for a stream.

    With `drain`, the stream stops once it has caught up with its source. Otherwise it runs
    indefinitely, starting a batch every `flush_seconds` or as soon as possible. Writes that fail
    with I/O errors are tried up to `attempts` times (unlimited if None), with exponential backoff.
    """

    drain: bool = False
    flush_seconds: int = 0
    attempts: int | None = None
    first_wait_seconds: float = 1.0

    def retrying(
        self, write: Callable[[], Result], is_wanted: Callable[[], bool] = lambda: True
    ) -> Result:
        """Call `write`, retrying I/O errors while `is_wanted()` is true. Other errors propagate."""
        backoff_seconds = self.first_wait_seconds
        for attempt in count(1):
            try:
                return write()
            except (OSError, Py4JJavaError) as error:
                if attempt == self.attempts or not (
                    _is_io_error(error) and is_wanted()
                ):
                    raise
                reason = " ".join(str(error).splitlines()[:2])
                log.warning(
                    "write attempt %d failed, next in %.1f s: %s",
                    attempt,
                    backoff_seconds,
                    reason,
                )
                time.sleep(backoff_seconds)
                backoff_seconds = min(2 * backoff_seconds, MAX_BACKOFF_SECONDS)

    def open_table(
        self, spark: SparkSession, path: str, layout: TableLayout
    ) -> KeyedTable:
        """Create or open a stream's table, using the same retry policy as other writes."""
        return self.retrying(lambda: KeyedTable.create(spark, path, layout))

    def trigger(self) -> dict:
        """Return the keyword arguments for `DataStreamWriter.trigger`."""
        if self.drain:
            return {"availableNow": True}
        return {"processingTime": f"{self.flush_seconds} seconds"}


LIVE = Schedule()
DRAIN = Schedule(drain=True, attempts=4)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def make_stateful_writer(write: BatchWriter) -> BatchWriter:
    """Adapt a writer to a stateful stream: compute each batch exactly once, and skip empty ones.

    Spark commits a batch's state only when the batch is computed, so it must be computed even if
    it was already written to the table before a crash.
    """

    def compute_and_write(rows: DataFrame, batch: Batch) -> None:
        with cached(rows):
            if rows.count():
                write(rows, batch)

    return compute_and_write


def make_upsert_writer(
    aggregates: DataFrame, key_columns: list[str], path: str, schedule: Schedule
) -> BatchWriter:
    """Return a writer that upserts a streaming aggregation's updated groups into a keyed table."""
    table = schedule.open_table(
        aggregates.sparkSession, path, TableLayout(dict(aggregates.dtypes), key_columns)
    )

    def upsert_batch(updates: DataFrame, batch: Batch) -> None:
        table.upsert(updates, batch, unique=True)
        table.merge_tiers()

    return make_stateful_writer(upsert_batch)


def _await_termination(query: StreamingQuery) -> None:
    """Wait for the query to stop or fail, polling in Python (not the JVM) so Ctrl-C works."""
    while query.isActive:
        time.sleep(POLL_SECONDS)
    query.awaitTermination()


def _is_readable(rows: DataFrame) -> bool:
    """Return whether a batch can be computed. If not, retrying the write will not help."""
    try:
        rows.write.format("noop").mode("append").save()
    except (Py4JJavaError, PySparkException):
        return False
    return True


def run_stream(
    rows: DataFrame,
    write: BatchWriter,
    progress_path: str,
    schedule: Schedule,
    output_mode: str = "append",
    hold: BatchContextFactory = nullcontext,
) -> None:
    """Call `write` for each micro-batch, resuming from the checkpoint at `progress_path`.

    `write` receives the DataFrame yielded by the `hold` context, which stays open across retries.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        active_query = rows.sparkSession.streams.get(query_id)
        with hold(batch_df) as prepared_df:
            schedule.retrying(
                lambda: write(prepared_df, Batch(query_id, batch_number)),
                is_wanted=lambda: active_query.isActive and _is_readable(batch_df),
            )

    query = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**schedule.trigger())
        .start(checkpointLocation=progress_path)
    )
    try:
        _await_termination(query)
    finally:
        query.stop()


def has_committed_batch(spark: SparkSession, progress_path: str) -> bool:
    """Return whether the checkpoint contains a committed batch."""
    return any(
        name.isdigit() for name in files.list_names(spark, f"{progress_path}/commits")
    )


def consume(
    spark: SparkSession,
    feed: Feed,
    transform: Callable[[DataFrame], DataFrame],
    write: BatchWriter,
    progress_path: str,
    schedule: Schedule,
    output_mode: str = "append",
    hold: BatchContextFactory = nullcontext,
) -> None:
    """Run `transform(messages)` as a stream. The feed's `start` applies only to the first run."""
    backlog = feed.backlog_to_skip(spark)
    # An empty backlog commits no batch, so a marker file records that the job has been initialized.
    marker = f"{progress_path}/attached"
    if not (
        backlog is None
        or files.exists(spark, marker)
        or has_committed_batch(spark, progress_path)
    ):
        drain_schedule = replace(schedule, drain=True)
        run_stream(
            transform(backlog), write, progress_path, drain_schedule, output_mode, hold
        )
        files.create_text(spark, marker, feed.location)
    run_stream(
        transform(feed.read(spark)), write, progress_path, schedule, output_mode, hold
    )
