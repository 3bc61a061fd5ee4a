"""Append basic play records from the feed to a table, without catalog enrichment."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from tunemill.sources.batch_table import Batch, BatchTable
from tunemill.sources.feed import Feed
from tunemill.sources.messages import check_records
from tunemill.streaming.runner import LIVE, Schedule, consume

RECORD_SCHEMA = {"play_id": "bigint", "listener": "string", "song": "string"}


def run_records_job(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    progress_path: str,
    schedule: Schedule = LIVE,
) -> None:
    """Append each message's play ID, listener and song; drop and count incomplete messages."""
    table = BatchTable(spark, table_path, RECORD_SCHEMA)

    def append_records(validated_messages: DataFrame, batch: Batch) -> None:
        if table.holds(batch):
            return
        metrics = Observation()
        counts = count("*").alias("messages"), count_if("is_record").alias("records")
        table.append(
            validated_messages.observe(metrics, *counts).where("is_record"), batch
        )
        record_count = metrics.get["records"]
        dropped_count = metrics.get["messages"] - metrics.get["records"]
        print(
            f"Batch {batch.number}: appended {record_count} records; dropped {dropped_count} messages"
        )

    consume(spark, feed, check_records, append_records, progress_path, schedule)


def read_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all records. Redelivered messages are not deduplicated."""
    return BatchTable(spark, table_path, RECORD_SCHEMA).read()
