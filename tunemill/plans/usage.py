"""Service usage metrics: concurrent listeners and shared account detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    sequence,
)

from tunemill.functions.times import minutes, seconds, slot_start
from tunemill.operators.joins import skew_join
from tunemill.plans.catalog import current_songs
from tunemill.plans.listening import SESSION_GAP_MINUTES, with_next_play
from tunemill.sources.messages import parse_plays, parse_original_plays
from tunemill.sources.tables import read_in_parallel, read_table

# A single person is unlikely to start plays in this many distinct hours of one day.
SHARED_ACCOUNT_MIN_HOURS = 20


def listeners_per_minute(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count concurrent listeners at the start of each minute, omitting minutes with none.

    A play lasts from its arrival until the song ends or the listener's next play starts, capped
    at `SESSION_GAP_MINUTES`. Songs with an unknown duration are excluded.
    """
    song_durations = current_songs(songs, ["duration_ms"]).where(col("duration_ms") > 0)
    duration = seconds(1) * col("duration_ms") / 1000
    ended_at = col("received_at") + least(
        duration, "pause", minutes(SESSION_GAP_MINUTES)
    )
    minute_starts = sequence(slot_start(col("received_at"), 60), "ended_at", minutes(1))
    play_gaps = with_next_play(plays).select("song", "received_at", "pause")
    return (
        skew_join(
            play_gaps,
            song_durations.select("song", "duration_ms"),
            ["song"],
            costly=True,
        )
        .withColumn("ended_at", ended_at)
        .withColumn("minute_start", explode(minute_starts))
        .where("received_at <= minute_start AND minute_start < ended_at")
        .groupBy("minute_start")
        .agg(count("*").alias("listeners"))
    )


def find_shared_accounts(
    plays: DataFrame, min_hours: int = SHARED_ACCOUNT_MIN_HOURS
) -> DataFrame:
    """Find listeners active in at least `min_hours` distinct hours of a day, and count such days.

    Each day's hours are aggregated into a bitmask, so duplicate messages have no effect and even
    the busiest account is reduced to one row per task and day before the shuffle.
    """
    active_hours = bit_count(bit_or(expr("1 << hour(received_at)")))
    return (
        plays.groupBy("listener", col("received_at").cast("date"))
        .agg(active_hours.alias("hours"))
        .groupBy("listener")
        .agg(
            count("*").alias("active_days"),
            count_if(col("hours") >= min_hours).alias("restless_days"),
            F.max("hours").alias("most_hours"),
        )
        .where(col("restless_days") > 0)
    )


def concurrent_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent listeners per minute for capacity planning."""
    plays = parse_original_plays(read_table(spark, data_dir, "play_messages"))
    return listeners_per_minute(plays, read_table(spark, data_dir, "songs"))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts active nearly all day, such as shops and bots, which distort the charts."""
    return find_shared_accounts(
        parse_plays(read_in_parallel(spark, data_dir, "play_messages"))
    )
