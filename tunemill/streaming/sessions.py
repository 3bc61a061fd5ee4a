"""Sessionize plays from the live feed. The state store holds only open sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, session_window

from tunemill.plans.listening import SESSION_GAP_MINUTES
from tunemill.session import temporary_settings
from tunemill.sources.batch_table import BatchTable
from tunemill.sources.feed import Feed
from tunemill.streaming.event_time import (
    EVENT_TIME,
    consume_in_order,
    read_pending_state,
    deduplicate_plays,
)
from tunemill.streaming.runner import LIVE, Schedule

SESSION_SCHEMA = {
    "listener": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "plays": "bigint",
}
# Merge plays into sessions before the shuffle to reduce skew from high-volume listeners.
MERGE_BEFORE_SHUFFLE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def emit_sessions(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    progress_path: str,
    schedule: Schedule = LIVE,
) -> None:
    """Append each session to a table after 30 minutes of listener inactivity."""
    table = BatchTable(spark, table_path, SESSION_SCHEMA)

    def sessionize_plays(messages: DataFrame) -> DataFrame:
        return (
            deduplicate_plays(messages, feed, "listener")
            .groupBy(
                "listener", session_window(EVENT_TIME, f"{SESSION_GAP_MINUTES} minutes")
            )
            .agg(
                F.min("received_at").alias("session_start"),
                F.max("received_at").alias("session_end"),
                count("*").alias("plays"),
            )
        )

    with temporary_settings(spark, MERGE_BEFORE_SHUFFLE_CONF):
        consume_in_order(
            spark, feed, sessionize_plays, table.append, progress_path, schedule
        )


def read_sessions(
    spark: SparkSession, table_path: str, progress_path: str
) -> DataFrame:
    """Return the closed sessions and any that were still open when the job stopped."""
    closed_sessions = BatchTable(spark, table_path, SESSION_SCHEMA).read()
    pending_state = read_pending_state(spark, progress_path)
    if pending_state is None:
        return closed_sessions
    return closed_sessions.union(
        pending_state.select("key.listener", "value.min", "value.max", "value.count")
    )
