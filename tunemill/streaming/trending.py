"""Rank the most played songs over a one-hour window that slides every 15 minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, window

from tunemill.functions.times import from_instant
from tunemill.operators.ranking import top_per_group
from tunemill.sources.batch_table import Batch, BatchTable
from tunemill.sources.feed import Feed
from tunemill.streaming.event_time import (
    EVENT_TIME,
    consume_in_order,
    read_pending_state,
    deduplicate_plays,
)
from tunemill.streaming.runner import LIVE, Schedule

WINDOW, SLIDE = "60 minutes", "15 minutes"
TOP_N = 10
TREND_SCHEMA = {
    "window_start": "timestamp_ntz",
    "place": "int",
    "song": "string",
    "plays": "bigint",
}


def _rank_top_songs(window_counts: DataFrame) -> DataFrame:
    window_start = from_instant(col("window.start")).alias("window_start")
    song_counts = window_counts.select(
        window_start, "song", col("count").alias("plays")
    )
    top_songs = top_per_group(
        song_counts, ["window_start"], [desc("plays"), "song"], TOP_N
    )
    return top_songs.select(*TREND_SCHEMA)


def publish_trending(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    progress_path: str,
    schedule: Schedule = LIVE,
) -> None:
    """Append the last hour's ten most played songs to a table every 15 minutes.

    A window is written and evicted from state once the watermark passes its end.
    """
    table = BatchTable(spark, table_path, TREND_SCHEMA)

    def count_plays(messages: DataFrame) -> DataFrame:
        plays = deduplicate_plays(messages, feed, "song")
        return plays.groupBy(window(EVENT_TIME, WINDOW, SLIDE), "song").count()

    # A window's rows are all emitted in one micro-batch, so each batch can be ranked independently.
    def append_top_songs(window_counts: DataFrame, batch: Batch) -> None:
        table.append(_rank_top_songs(window_counts), batch)

    consume_in_order(
        spark, feed, count_plays, append_top_songs, progress_path, schedule
    )


def read_trending(
    spark: SparkSession, table_path: str, progress_path: str
) -> DataFrame:
    """Return the top songs for closed windows and for any still open when the job stopped."""
    finalized_rankings = BatchTable(spark, table_path, TREND_SCHEMA).read()
    pending_state = read_pending_state(spark, progress_path)
    if pending_state is None:
        return finalized_rankings
    return finalized_rankings.union(
        _rank_top_songs(pending_state.select("key.*", "value.count"))
    )
