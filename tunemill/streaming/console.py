"""Console output for inspecting streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from tunemill.schemas import MESSAGE_SCHEMA
from tunemill.sources.batch_table import Batch, BatchTable
from tunemill.sources.feed import Feed
from tunemill.streaming.runner import LIVE, Schedule, consume

MAX_DISPLAY_ROWS = 20


def show_batch(
    batch_df: DataFrame, batch: Batch, capture_table: BatchTable | None
) -> None:
    """Print a batch's first rows untruncated, and append all rows to `capture_table` if given.

    This avoids Spark's console sink, which would first collect the whole batch on the driver.
    """
    print(f"Batch {batch.number}")
    batch_df.show(MAX_DISPLAY_ROWS, truncate=False)
    if capture_table is not None:
        capture_table.append(batch_df, batch)


def show_raw_messages(
    spark: SparkSession,
    feed: Feed,
    progress_path: str,
    capture_path: str | None = None,
    schedule: Schedule = LIVE,
) -> None:
    """Print the feed's unparsed messages as bytes and text, to inspect what producers send."""
    capture_table = (
        BatchTable(spark, capture_path, MESSAGE_SCHEMA) if capture_path else None
    )

    def with_text(messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "text", make_valid_utf8(col("payload").cast("string"))
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        show_batch(batch_df, batch, capture_table)

    consume(spark, feed, with_text, write_batch, progress_path, schedule)


def read_captured_messages(spark: SparkSession, capture_path: str) -> DataFrame:
    """Read all captured messages, with hex-encoded payloads."""
    captured = BatchTable(spark, capture_path, MESSAGE_SCHEMA).read()
    return captured.withColumn("payload_hex", F.hex("payload")).drop("payload")
