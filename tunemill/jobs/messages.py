"""Batch jobs for feed messages: validating an archive and publishing plays to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunemill.functions.times import twelve_hour_text
from tunemill.schemas import MESSAGE_KEY, PLAY_SCHEMA
from tunemill.scratch import materialize, scratch_path
from tunemill.sources.feed import publish
from tunemill.sources.messages import (
    MESSAGE_FIELDS,
    check_messages,
    decode_plays,
    encode_plays,
    has_valid_play_time,
)
from tunemill.sources.quarantine import ValidationResult, write_validated_rows
from tunemill.sources.tables import read_in_parallel


def validate_messages(messages: DataFrame, output_path: str) -> ValidationResult:
    """Deduplicate messages, write valid plays to a typed table and quarantine the rest."""
    validated = check_messages(messages.distinct())
    return write_validated_rows(
        validated, MESSAGE_KEY, list(PLAY_SCHEMA), "payload", output_path
    )


def publish_plays(plays: DataFrame, destination: str) -> None:
    """Publish stored plays to a topic in the feed's format so they can be replayed."""
    publish(encode_plays(plays), destination)


def republish_untimed(messages: DataFrame, destination: str) -> DataFrame:
    """Republish and return plays that lack only a valid play time, using `received_at` instead."""
    invalid_time_plays = (
        check_messages(messages)
        .where(
            col("listener").isNotNull()
            & col("song").isNotNull()
            & ~has_valid_play_time()
        )
        .withColumn("play_time", twelve_hour_text(col("received_at")))
    )
    repaired = materialize(
        invalid_time_plays.select(*MESSAGE_KEY, *MESSAGE_FIELDS.values()).distinct()
    )
    publish_plays(repaired, destination)
    return repaired


def play_message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed play or the rejection reason for each feed message."""
    messages = read_in_parallel(spark, data_dir, "play_messages")
    result = validate_messages(messages, scratch_path(spark, "plays"))
    return result.with_verdicts().select(*MESSAGE_KEY, "verdict", *PLAY_SCHEMA)


def publish_play_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full history, then read back and decode the messages."""
    topic = scratch_path(spark, "topic")
    publish_plays(read_in_parallel(spark, data_dir, "listening_history"), topic)
    return decode_plays(spark.read.text(topic))


def republish_untimed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, republish and return the feed's plays with a missing or invalid play time."""
    messages = read_in_parallel(spark, data_dir, "play_messages")
    return republish_untimed(messages, scratch_path(spark, "topic"))
