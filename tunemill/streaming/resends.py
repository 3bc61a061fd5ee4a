"""Deduplicate the feed by removing redeliveries and producer retries.

A message is a retry if the same payload arrived in the preceding `RESEND_MINUTES`, even if that
copy was itself a retry. Spark's built-in deduplication measures from the first copy rather than
the latest, so this job uses sliding windows: messages in a window's last step are checked against
the lookback period before it. Spark evicts a window's state when the window ends.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, unhex, when

from tunemill.functions.times import minutes
from tunemill.schemas import MESSAGE_SCHEMA, MESSAGE_ORDER
from tunemill.sources.batch_table import BatchTable
from tunemill.sources.feed import Feed
from tunemill.streaming.event_time import (
    EVENT_TIME,
    consume_in_order,
    read_pending_state,
    deduplicate_messages,
)
from tunemill.streaming.runner import LIVE, Schedule

RESEND_MINUTES = 10
# Messages are emitted at the end of their step. Shorter steps mean lower latency but more state.
STEP_MINUTES = 5


def _aggregate_payload_windows(messages: DataFrame) -> DataFrame:
    """Aggregate messages by payload hash and sliding window.

    `first` is the earliest message in the window's last step, and `seen_before` is the latest
    arrival time before that step.
    """
    window_minutes = RESEND_MINUTES + STEP_MINUTES
    window = F.window(
        EVENT_TIME, f"{window_minutes} minutes", f"{STEP_MINUTES} minutes"
    )
    is_in_last_step = col(EVENT_TIME) >= col("window.end") - minutes(STEP_MINUTES)
    return (
        messages.withColumn("window", window)
        .withColumn("digest", unhex(sha2("payload", 256)))
        .groupBy("window", "digest")
        .agg(
            F.min(when(is_in_last_step, struct(*MESSAGE_ORDER, "payload"))).alias(
                "first"
            ),
            F.max(when(~is_in_last_step, col("received_at"))).alias("seen_before"),
        )
    )


def _drop_resends(payload_windows: DataFrame) -> DataFrame:
    is_resend = col("first.received_at") - col("seen_before") <= minutes(RESEND_MINUTES)
    deduplicated = payload_windows.where(
        col("first").isNotNull() & ~is_resend.eqNullSafe(True)
    )
    return deduplicated.select("first.*").select(*MESSAGE_SCHEMA)


def drop_resends(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    progress_path: str,
    schedule: Schedule = LIVE,
) -> None:
    """Copy the feed to a table for downstream jobs, dropping null payloads and retries."""
    table = BatchTable(spark, table_path, MESSAGE_SCHEMA)

    def deduplicate(messages: DataFrame) -> DataFrame:
        return _drop_resends(
            _aggregate_payload_windows(
                deduplicate_messages(messages.dropna(subset="payload"), feed)
            )
        )

    consume_in_order(spark, feed, deduplicate, table.append, progress_path, schedule)


def read_clean_feed(
    spark: SparkSession, table_path: str, progress_path: str
) -> DataFrame:
    """Read the deduplicated feed, including messages buffered in a stopped job's state store."""
    deduplicated = BatchTable(spark, table_path, MESSAGE_SCHEMA).read()
    pending_state = read_pending_state(spark, progress_path)
    if pending_state is None:
        return deduplicated
    payload_windows = pending_state.select("value.min", "value.max").toDF(
        "first", "seen_before"
    )
    return deduplicated.union(_drop_resends(payload_windows))
