"""Streaming commands that run until stopped and resume from the checkpoint in `progress`."""

from pyspark.sql import SparkSession

from tunemill.sources.catalog_file import read_catalog_file
from tunemill.sources.feed import Feed, stream_delivered_lines, stream_text_files
from tunemill.streaming.console import show_raw_messages
from tunemill.streaming.daily_close import close_days
from tunemill.streaming.feed_metrics import record_flush_counts, track_partitions
from tunemill.streaming.history import (
    FLUSH_SCHEDULE,
    maintain_hourly_means,
    run_history_job,
)
from tunemill.streaming.live_catalog import enrich_from_live_catalog
from tunemill.streaming.now_playing import follow_listeners
from tunemill.streaming.records import run_records_job
from tunemill.streaming.resends import drop_resends
from tunemill.streaming.runner import LIVE, Schedule
from tunemill.streaming.running_totals import (
    count_words_live,
    estimate_audience,
    maintain_chart_stats,
)
from tunemill.streaming.sessions import emit_sessions
from tunemill.streaming.trending import publish_trending


def stream_history(
    spark: SparkSession,
    feed: Feed,
    catalog: str,
    table: str,
    progress: str,
    schedule: Schedule = FLUSH_SCHEDULE,
    debug: bool = False,
    capture: str | None = None,
) -> None:
    """Join the feed's plays to the catalog CSV and upsert them into the listening history.

    With --debug the joined plays are printed instead, and saved to the --capture directory if set.
    """
    run_history_job(spark, feed, catalog, table, progress, schedule, debug, capture)


def stream_hourly_means(
    spark: SparkSession,
    feed: Feed,
    catalog: str,
    history: str,
    means: str,
    progress: str,
    schedule: Schedule = FLUSH_SCHEDULE,
) -> None:
    """Maintain the listening history and a table of hourly means per listener."""
    songs = read_catalog_file(spark, catalog)
    maintain_hourly_means(feed, songs, history, means, progress, schedule)


def stream_live_catalog(
    spark: SparkSession,
    feed: Feed,
    catalog: str,
    song_files: str,
    output: str,
    progress: str,
    schedule: Schedule = LIVE,
) -> None:
    """Enrich plays with song details as song files arrive, buffering unmatched plays."""
    lines = stream_delivered_lines(spark, song_files)
    songs = read_catalog_file(spark, catalog)
    enrich_from_live_catalog(feed, lines, songs, output, progress, schedule)


def stream_records(
    spark: SparkSession,
    feed: Feed,
    table: str,
    progress: str,
    schedule: Schedule = LIVE,
) -> None:
    """Append each message's id, listener and song to a table."""
    run_records_job(spark, feed, table, progress, schedule)


def tap(
    spark: SparkSession,
    feed: Feed,
    progress: str,
    capture: str | None = None,
    schedule: Schedule = LIVE,
) -> None:
    """Print raw feed messages, and save them to the --capture directory if set."""
    show_raw_messages(spark, feed, progress, capture, schedule)


def stream_clean_feed(
    spark: SparkSession,
    feed: Feed,
    clean_feed: str,
    progress: str,
    schedule: Schedule = LIVE,
) -> None:
    """Deduplicate redeliveries and retries, and write the feed to a directory for other streams."""
    drop_resends(spark, feed, clean_feed, progress, schedule)


def stream_offsets(
    spark: SparkSession,
    feed: Feed,
    table: str,
    progress: str,
    schedule: Schedule = LIVE,
) -> None:
    """Maintain a table of the offsets, messages and plays consumed from each feed partition."""
    track_partitions(spark, feed, table, progress, schedule)


def stream_flush_counts(
    spark: SparkSession,
    feed: Feed,
    catalog: str,
    table: str,
    progress: str,
    schedule: Schedule = FLUSH_SCHEDULE,
) -> None:
    """Record received message, dropped message and output record counts per 30-second window."""
    record_flush_counts(
        feed, read_catalog_file(spark, catalog), table, progress, schedule
    )


def stream_sessions(
    spark: SparkSession,
    feed: Feed,
    table: str,
    progress: str,
    schedule: Schedule = LIVE,
) -> None:
    """Append each listening session to a table after 30 minutes of inactivity."""
    emit_sessions(spark, feed, table, progress, schedule)


def stream_trending(
    spark: SparkSession,
    feed: Feed,
    table: str,
    progress: str,
    schedule: Schedule = LIVE,
) -> None:
    """Append the last hour's ten most played songs to a table every 15 minutes."""
    publish_trending(spark, feed, table, progress, schedule)


def stream_now_playing(
    spark: SparkSession,
    feed: Feed,
    table: str,
    progress: str,
    schedule: Schedule = LIVE,
) -> None:
    """Maintain a table of each listener's current song and its consecutive play count."""
    follow_listeners(spark, feed, table, progress, schedule)


def stream_daily_close(
    spark: SparkSession,
    feed: Feed,
    output: str,
    progress: str,
    schedule: Schedule = LIVE,
) -> None:
    """Finalize daily play counts per song at 06:00 UTC and store late-arriving plays separately."""
    close_days(spark, feed, output, progress, schedule)


def stream_audience(
    spark: SparkSession,
    feed: Feed,
    table: str,
    progress: str,
    schedule: Schedule = LIVE,
) -> None:
    """Maintain a table of approximate distinct listener and song counts per hour and day."""
    estimate_audience(spark, feed, table, progress, schedule)


def stream_word_count(
    spark: SparkSession,
    texts: str,
    table: str,
    progress: str,
    schedule: Schedule = LIVE,
) -> None:
    """Update word counts as text files arrive in a directory."""
    count_words_live(stream_text_files(spark, texts), table, progress, schedule)


def stream_chart_stats(
    spark: SparkSession,
    charts: str,
    table: str,
    progress: str,
    schedule: Schedule = LIVE,
) -> None:
    """Update the monthly danceability statistics as chart files arrive in a directory."""
    maintain_chart_stats(stream_text_files(spark, charts), table, progress, schedule)


COMMANDS = [
    stream_history,
    stream_hourly_means,
    stream_live_catalog,
    stream_records,
    tap,
    stream_clean_feed,
    stream_offsets,
    stream_flush_counts,
    stream_sessions,
    stream_trending,
    stream_now_playing,
    stream_daily_close,
    stream_audience,
    stream_word_count,
    stream_chart_stats,
]
