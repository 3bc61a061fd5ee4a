"""Data quality checks for the play feed: offset gaps, retries and 12-hour clock ambiguity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_remove,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    transform,
    when,
)

from tunemill.functions.times import hours, interval_to_seconds, minutes, real_date
from tunemill.operators.sequences import with_previous
from tunemill.schemas import MESSAGE_KEY
from tunemill.sources.messages import (
    parse_distinct_plays,
    deduplicate_payloads,
    parse_original_plays,
)
from tunemill.sources.tables import read_in_parallel, read_table

CLOCK_TIME_PATTERN = r"\A[^ ]{10} (?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
# How far a producer's clock may run ahead of the broker's.
MAX_CLOCK_SKEW_MINUTES = 10
# Plays with the same key received at least this far apart count as an AM/PM collision.
HALF_DAY_HOURS = 11


def repair_clock(plays: DataFrame) -> DataFrame:
    """Add `played_at` and `delay_seconds`, both null if `play_time` cannot be parsed.

    Hours 1 to 12 are treated as PM unless that is after `received_at` plus the allowed clock skew.
    """
    text = col("play_time")
    hour = text.substr(12, 2).try_cast("int")
    minute = text.substr(15, 2).try_cast("int")
    day = when(text.rlike(CLOCK_TIME_PATTERN), real_date(text.substr(1, 10))).cast(
        "timestamp_ntz"
    )
    is_ambiguous = hour.between(1, 12)
    earliest = day + minutes(1) * (
        when(is_ambiguous, hour % 12).otherwise(hour) * 60 + minute
    )
    pm_time = when(is_ambiguous, col("earliest") + hours(12))
    is_pm_plausible = pm_time <= col("received_at") + minutes(MAX_CLOCK_SKEW_MINUTES)
    delay = floor(interval_to_seconds(col("received_at") - col("played_at"))).cast(
        "bigint"
    )
    return (
        plays.withColumn("earliest", earliest)
        .withColumn(
            "played_at", when(is_pm_plausible, pm_time).otherwise(col("earliest"))
        )
        .withColumn("delay_seconds", delay)
        .drop("earliest")
    )


def key_collisions(plays: DataFrame) -> DataFrame:
    """Count plays per date that overwrite each other because they share a listener and minute."""
    key_stats = plays.groupBy("play_date", "listener", "play_time").agg(
        count("*").alias("pile"),
        (F.max("received_at") - F.min("received_at")).alias("span"),
    )
    return key_stats.groupBy("play_date").agg(
        F.sum("pile").alias("plays"),
        count("*").alias("stored_keys"),
        count_if(col("pile") > 1).alias("shared_keys"),
        (F.sum("pile") - count("*")).alias("lost_plays"),
        count_if(col("span") >= hours(HALF_DAY_HOURS)).alias("half_day_keys"),
        F.max("pile").alias("largest_pile"),
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count messages, duplicate rows, offset gaps and retried payloads per partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. Gaps are runs of zeros within a
    bitmap or missing ranges between adjacent bitmaps.
    """
    offset_bit = expr("1L << CAST(msg_offset & 63 AS int)")
    bitmaps = messages.groupBy(
        "partition_id", shiftright("msg_offset", 6).alias("word")
    ).agg(
        count("*").alias("rows"),
        bit_or(offset_bit).alias("present"),
        bit_or(when(col("payload").isNotNull(), offset_bit).otherwise(0)).alias(
            "filled"
        ),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    inner_gaps = transform(
        regexp_extract_all(F.bin("present"), lit("0+(?=1)"), 0), length
    )
    leading_gap = coalesce(col("first") - col("previous.last") - 1, lit(0))
    gaps = array_remove(array_append(inner_gaps.cast("array<bigint>"), leading_gap), 0)
    offset_count = F.sum(bit_count("present"))
    partition_stats = (
        with_previous(
            bitmaps, ["partition_id"], ["word"], shiftright("word", 16), ["last"]
        )
        .withColumn("gaps", gaps)
        .groupBy("partition_id")
        .agg(
            offset_count.alias("messages"),
            (F.sum("rows") - offset_count).alias("repeated_rows"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum(size("gaps")).alias("gaps"),
            (F.max("last") - F.min("first") + 1 - offset_count).alias(
                "missing_offsets"
            ),
            coalesce(F.max(array_max("gaps")), lit(0)).alias("longest_gap"),
            F.sum(bit_count("filled")).alias("payloads"),
        )
    )
    unique_payload_counts = (
        deduplicate_payloads(messages).groupBy("partition_id").count()
    )
    return (
        partition_stats.join(unique_payload_counts, "partition_id", "left")
        .withColumn("resent", col("payloads") - coalesce("count", lit(0)))
        .drop("payloads", "count")
    )


def play_clock_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each play's 24-hour event time and its delay in reaching the broker."""
    messages = read_in_parallel(spark, data_dir, "play_messages")
    repaired = repair_clock(
        parse_distinct_plays(messages, "listener", "play_time", "received_at")
    )
    return repaired.select(*MESSAGE_KEY, "listener", "played_at", "delay_seconds")


def history_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays lost per date to collisions on the minute-level history key."""
    return key_collisions(
        parse_original_plays(read_table(spark, data_dir, "play_messages"))
    )


def feed_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and retried messages for each feed partition."""
    return audit_offsets(read_table(spark, data_dir, "play_messages"))
