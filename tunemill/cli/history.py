"""Commands that create, query and maintain the listening history."""

from pyspark.sql import SparkSession

from tunemill.cli.output import MAX_DISPLAY_ROWS, show, show_counts
from tunemill.jobs import retention
from tunemill.jobs.history_exports import export_means, export_sample, export_songs
from tunemill.jobs.history_table import backfill, refresh_features
from tunemill.jobs.messages import publish_plays
from tunemill.plans.history import SAMPLE_ROWS
from tunemill.sources import history
from tunemill.sources.catalog_file import read_catalog_file
from tunemill.sources.keyed_table import KeyedTable
from tunemill.sources.tables import read_parquet
from tunemill.sources.text_files import read_lines


def create_history(spark: SparkSession, table: str, load: str | None = None) -> None:
    """Create the history table if it does not exist; --load upserts a Parquet history into it."""
    history_table = history.create_history(spark, table)
    if load is not None:
        history.upsert_history(
            history_table, read_parquet(spark, load, "listening_history")
        )


def songs_at_hour(
    spark: SparkSession,
    table: str,
    listener: str,
    date: str,
    hour: int,
    export: str | None = None,
) -> None:
    """List the songs a listener played on a given date and hour, latest first.

    The hour uses the 12-hour clock. --export saves the list as a text file in a new directory.
    """
    partition_df = history.read_date_partition(KeyedTable(spark, table), date)
    show(export_songs(partition_df, listener, date, hour, export))


def means_at_hour(
    spark: SparkSession,
    table: str,
    listener: str,
    date: str,
    hour: int,
    export: str | None = None,
) -> None:
    """Show a listener's mean danceability, tempo and acousticness for a given date and hour.

    The hour uses the 12-hour clock. --export saves the means as a text file in a new directory.
    """
    partition_df = history.read_date_partition(KeyedTable(spark, table), date)
    show(export_means(partition_df, listener, date, hour, export))


def sample_history(
    spark: SparkSession, table: str, rows: int = SAMPLE_ROWS, export: str | None = None
) -> None:
    """Show the history's first rows in key order; --export saves them as a text file."""
    show(export_sample(KeyedTable(spark, table).read(), export, rows), rows)


def query_history(
    spark: SparkSession, table: str, sql: str, rows: int = MAX_DISPLAY_ROWS
) -> None:
    """Show the result of a Spark SQL query, with the table registered as listening_history."""
    KeyedTable(spark, table).read().createOrReplaceTempView("listening_history")
    show(spark.sql(sql), rows)


def backfill_history(
    spark: SparkSession, table: str, archive: str, catalog: str
) -> None:
    """Upsert archived feed messages into the history; the last write wins for each key."""
    messages = read_parquet(spark, archive, "play_messages")
    outcomes = backfill(
        KeyedTable(spark, table), messages, read_catalog_file(spark, catalog)
    )
    show_counts(outcomes, "outcome")


def refresh_history(spark: SparkSession, table: str, catalog: str) -> None:
    """Update the history's audio features from a corrected catalog CSV."""
    changes = refresh_features(
        KeyedTable(spark, table), read_catalog_file(spark, catalog)
    )
    show_counts(changes, "changed_features")


def publish_history(spark: SparkSession, table: str, topic: str) -> None:
    """Publish the history as gzip-compressed feed messages for replay.

    The topic is kafka://servers/topic or a directory.
    """
    publish_plays(KeyedTable(spark, table).read(), topic)


def expire_plays(spark: SparkSession, table: str, totals: str, cut_off: str) -> None:
    """Remove the plays before a date from the history, keeping their totals per song and month."""
    retention.expire_plays(KeyedTable(spark, table), totals, cut_off)


def store_log(spark: SparkSession, name: str, rows: str, table: str) -> None:
    """Append Parquet play_messages or history_requests to a table that supports erasure."""
    retention.store_log(spark.read.parquet(rows), name, table)


def erase_listeners(
    spark: SparkSession,
    listeners: str,
    table: str,
    messages: str | None = None,
    requests: str | None = None,
) -> None:
    """Erase the listeners named in a text file (one per line) from the history and stored logs.

    Afterwards, delete the directories that unused-folders lists for each table.
    """
    paths = {
        "listening_history": table,
        "play_messages": messages,
        "history_requests": requests,
    }
    tables = {name: KeyedTable(spark, path) for name, path in paths.items() if path}
    report = retention.erase_and_report(
        tables, read_lines(spark, listeners).toDF("listener")
    )
    show(report.groupBy("source_table").sum("rows_erased", "rows_after"))


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact the appended partitions of the history, or any keyed table, to one row per key.

    Safe to interrupt, rerun, or run while a stream writes to the table.
    """
    print("Compacted:", ", ".join(KeyedTable(spark, table).compact()) or "nothing")


def export_table(spark: SparkSession, table: str, output: str) -> None:
    """Export the current snapshot of a keyed table to a new directory as plain Parquet."""
    KeyedTable(spark, table).read().write.parquet(output)


def unused_folders(spark: SparkSession, table: str) -> None:
    """List the directories of a keyed table that readers no longer need. Nothing is deleted."""
    for folder in KeyedTable(spark, table).unused_folders():
        print(folder)


COMMANDS = [
    create_history,
    songs_at_hour,
    means_at_hour,
    sample_history,
    query_history,
    backfill_history,
    refresh_history,
    publish_history,
    expire_plays,
    store_log,
    erase_listeners,
    compact_table,
    export_table,
    unused_folders,
]
