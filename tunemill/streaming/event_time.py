"""Watermarking, buffering and late data handling, using arrival time as the event time.

A message that is more than the feed's `disorder_seconds` out of order may belong to a result that
is already final. Spark would drop it. Instead, the full message is saved to a table in the job's
checkpoint directory, which can serve as the feed or archive of a later run.
"""

import json
import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct

from tunemill import files
from tunemill.functions.times import to_instant
from tunemill.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, MESSAGE_ORDER
from tunemill.sources.batch_table import Batch, BatchTable
from tunemill.sources.feed import Feed
from tunemill.sources.messages import parse_plays
from tunemill.streaming.runner import (
    BatchWriter,
    Schedule,
    cached,
    consume,
    has_committed_batch,
)

log = logging.getLogger(__name__)

EVENT_TIME = "event_time"
LATE_MESSAGES = "set_aside"


def _with_watermark(df: DataFrame, feed: Feed) -> DataFrame:
    timestamped = df.withColumn(EVENT_TIME, to_instant(col("received_at")))
    return timestamped.withWatermark(EVENT_TIME, f"{feed.disorder_seconds} seconds")


def deduplicate_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Drop redelivered messages, using a watermark on `EVENT_TIME`."""
    return _with_watermark(messages, feed).dropDuplicates([*MESSAGE_KEY, EVENT_TIME])


def deduplicate_plays(messages: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Parse plays, select `MESSAGE_ORDER` and `columns`, and drop redeliveries with a watermark."""
    return deduplicate_messages(
        parse_plays(messages).select(*MESSAGE_ORDER, *columns), feed
    )


def buffer_until_watermark(df: DataFrame, feed: Feed) -> DataFrame:
    """Buffer rows until the watermark passes them, then emit each distinct row once.

    Every batch is then strictly later than the previous one, so order-sensitive processing does
    not depend on the source's batch boundaries.
    """
    return (
        _with_watermark(df, feed)
        .groupBy(EVENT_TIME, *df.columns)
        .count()
        .select(*df.columns)
    )


def read_watermark(
    spark: SparkSession, progress_path: str, batch_number: int
) -> datetime:
    """Read a batch's watermark from the checkpoint. The next batch accepts only later messages."""
    watermark_ms = 0
    if batch_number >= 0:
        # Spark writes the watermark to the second line of the offset log before the batch runs.
        metadata = files.read_text(
            spark, f"{progress_path}/offsets/{batch_number}"
        ).split("\n")[1]
        watermark_ms = json.loads(metadata)["batchWatermarkMs"]
    return datetime(1970, 1, 1) + timedelta(milliseconds=watermark_ms)


def consume_in_order(
    spark: SparkSession,
    feed: Feed,
    transform: Callable[[DataFrame], DataFrame],
    write: BatchWriter,
    progress_path: str,
    schedule: Schedule,
    after_batch: Callable[[Batch], None] = lambda batch: None,
    merged_with: DataFrame | None = None,
) -> None:
    """Run `transform(messages)` as a stream, routing late messages to a separate table.

    `transform` must use `deduplicate_messages` or `buffer_until_watermark`. Each batch is computed
    exactly once, since that commits Spark's state. `write` is called for non-empty batches and
    `after_batch` for every batch. `merged_with` is a second stream with a `received_at` column.
    """
    arrival = col("arrival")

    def transform_with_raw_messages(messages: DataFrame) -> DataFrame:
        if merged_with is not None:
            messages = messages.unionByName(merged_with, allowMissingColumns=True)
        raw_messages = messages.select(struct(*messages.columns).alias("arrival"))
        return transform(messages).unionByName(raw_messages, allowMissingColumns=True)

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        previous_watermark = lit(
            str(read_watermark(spark, progress_path, batch.number - 1))
        )
        is_late = arrival["received_at"] <= previous_watermark.cast("timestamp_ntz")
        with cached(batch_df.where(arrival.isNull() | is_late)) as output_df:
            result_count, late_count = output_df.agg(
                count_if(arrival.isNull()), count(arrival)
            ).first()
            if late_count:
                late_df = output_df.where(is_late).select("arrival.*")
                table = BatchTable(
                    spark, f"{progress_path}/{LATE_MESSAGES}", dict(late_df.dtypes)
                )
                table.append(late_df, batch)
                log.warning(
                    "batch %d set %d rows aside in %s",
                    batch.number,
                    late_count,
                    table.path,
                )
            if result_count:
                write(output_df.where(arrival.isNull()).drop("arrival"), batch)
        after_batch(batch)

    consume(
        spark, feed, transform_with_raw_messages, route_batch, progress_path, schedule
    )


def read_late_messages(spark: SparkSession, progress_path: str) -> DataFrame:
    """Read the messages that a job excluded because they arrived behind the watermark."""
    late_df = BatchTable(
        spark, f"{progress_path}/{LATE_MESSAGES}", MESSAGE_SCHEMA
    ).read()
    return late_df.dropna(subset=MESSAGE_KEY)


def read_pending_state(spark: SparkSession, progress_path: str) -> DataFrame | None:
    """Read the `key` and `value` of each pending group in a stopped job's last stateful operator."""
    if not has_committed_batch(spark, progress_path):
        return None
    return spark.read.format("statestore").option("operatorId", 0).load(progress_path)
