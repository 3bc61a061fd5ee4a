"""Live feed metrics: consumed offsets per partition and message outcome counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tunemill.functions.times import slot_start
from tunemill.operators.joins import standing_lookup
from tunemill.plans.catalog import (
    OUTCOME_METRICS,
    outcome_counts,
    count_rows_per_song,
    possible_plays,
)
from tunemill.schemas import MESSAGE_KEY
from tunemill.sources.batch_table import Batch, BatchTable
from tunemill.sources.feed import Feed
from tunemill.sources.messages import check_messages
from tunemill.sources.quarantine import OK
from tunemill.streaming.history import FLUSH_SECONDS, FLUSH_SCHEDULE
from tunemill.streaming.runner import (
    LIVE,
    Schedule,
    cached,
    consume,
    make_upsert_writer,
)

FLUSH_COUNTS_SCHEMA = {"interval_start": "timestamp_ntz"} | dict.fromkeys(
    OUTCOME_METRICS, "bigint"
)


def _summarize_offsets(messages: DataFrame) -> DataFrame:
    return (
        check_messages(messages)
        .groupBy("partition_id")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("consumed"),
            count_if(col("verdict") == OK).alias("plays"),
        )
    )


def track_partitions(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    progress_path: str,
    schedule: Schedule = LIVE,
) -> None:
    """Track each feed partition's offset range, message count and play count since first start."""
    write = make_upsert_writer(
        _summarize_offsets(feed.read(spark)), ["partition_id"], table_path, schedule
    )
    consume(spark, feed, _summarize_offsets, write, progress_path, schedule, "update")


def record_flush_counts(
    feed: Feed,
    songs: DataFrame,
    table_path: str,
    progress_path: str,
    schedule: Schedule = FLUSH_SCHEDULE,
) -> None:
    """Append each batch's message outcome counts to a table, per 30-second arrival interval.

    The counts are additive, so the job is stateless and never drops late messages.
    """
    spark = songs.sparkSession
    table = BatchTable(spark, table_path, FLUSH_COUNTS_SCHEMA)

    def parse_messages(messages: DataFrame) -> DataFrame:
        interval_start = slot_start(col("received_at"), FLUSH_SECONDS).alias(
            "interval_start"
        )
        return possible_plays(messages).select(*MESSAGE_KEY, interval_start, "song")

    def append_counts(messages: DataFrame, batch: Batch) -> None:
        table.append(
            join_catalog(messages).groupBy("interval_start").agg(*outcome_counts()),
            batch,
        )

    with standing_lookup(count_rows_per_song(songs), ["song"], "left") as join_catalog:
        consume(
            spark,
            feed,
            parse_messages,
            append_counts,
            progress_path,
            schedule,
            hold=cached,
        )


def read_flush_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the outcome counts per interval, summed across batches."""
    counts = BatchTable(spark, table_path, FLUSH_COUNTS_SCHEMA).read()
    return counts.groupBy("interval_start").agg(
        *[F.sum(name).alias(name) for name in OUTCOME_METRICS]
    )
