"""Listening history ingestion: parse the feed, enrich plays with song details and upsert them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tunemill import files
from tunemill.operators.joins import standing_lookup
from tunemill.plans.catalog import (
    current_songs,
    outcome_counts,
    deduplicate_plays,
    named_songs,
    possible_plays,
)
from tunemill.plans.history import MEAN_COLUMNS, hourly_means
from tunemill.schemas import (
    CATALOG_SCHEMA,
    HISTORY_SCHEMA,
    LISTENER_HOUR_KEY,
    MESSAGE_KEY,
    PLAY_SCHEMA,
    to_ddl,
)
from tunemill.session import shuffle_partitions
from tunemill.sources.batch_table import Batch, BatchTable
from tunemill.sources.catalog_file import read_catalog_file
from tunemill.sources.feed import Feed
from tunemill.sources.history import DAY_PARTITION, HISTORY_LAYOUT
from tunemill.sources.keyed_table import KeyedTable, TableLayout
from tunemill.sources.messages import parse_plays
from tunemill.streaming.console import show_batch
from tunemill.streaming.runner import LIVE, Schedule, cached, consume

FLUSH_SECONDS = 30
FLUSH_SCHEDULE = replace(LIVE, flush_seconds=FLUSH_SECONDS)
MEANS_LAYOUT = TableLayout(
    {name: PLAY_SCHEMA[name] for name in LISTENER_HOUR_KEY}
    | {"plays": "bigint"}
    | dict.fromkeys(MEAN_COLUMNS, "double"),
    key=LISTENER_HOUR_KEY,
    partition=DAY_PARTITION,
)


def run_history_job(
    spark: SparkSession,
    feed: Feed,
    song_file: str,
    table_path: str,
    progress_path: str,
    schedule: Schedule = FLUSH_SCHEDULE,
    debug: bool = False,
    capture_path: str | None = None,
) -> None:
    """Stream the feed into the history table, using the catalog in `song_file` as of startup.

    With `debug`, the joined plays go to the console, and to `capture_path` if given, without
    modifying the table or the job's main checkpoint. Invalid lines in the song file are quarantined
    under `bad_songs` in the checkpoint directory.
    """
    quarantine_path = f"{progress_path}/bad_songs/start={files.unique_suffix()}"
    songs = read_catalog_file(spark, song_file, quarantine_path)
    if debug:
        show_joined_plays(feed, songs, f"{progress_path}/debug", capture_path, schedule)
    else:
        table = schedule.open_table(spark, table_path, HISTORY_LAYOUT)
        upsert_plays(feed, songs, table, progress_path, schedule)


def upsert_plays(
    feed: Feed,
    songs: DataFrame,
    table: KeyedTable,
    progress_path: str,
    schedule: Schedule = FLUSH_SCHEDULE,
    after_flush: Callable[[DataFrame, Batch], None] | None = None,
) -> None:
    """Upsert each batch's plays into the history, pass them to `after_flush` and print metrics.

    `songs` is read once at startup. The table resolves conflicts by message arrival time, so
    neither batch boundaries nor replayed batches affect the result.
    """
    spark = songs.sparkSession

    def parse_messages(messages: DataFrame) -> DataFrame:
        # Repartition first: parsing is expensive, and feed files or partitions may be few or skewed.
        num_partitions = min(
            spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
        )
        return possible_plays(messages.repartition(num_partitions, *MESSAGE_KEY))

    @contextmanager
    def join_and_cache(parsed: DataFrame) -> Iterator[DataFrame]:
        with cached(parsed), cached(join_catalog(parsed)) as joined:
            yield joined

    def write_batch(joined: DataFrame, batch: Batch) -> None:
        metrics = joined.agg(*outcome_counts()).first()
        plays = joined.where(col("catalog_rows").isNotNull())
        table.upsert(deduplicate_plays(plays), batch, unique=True)
        table.merge_tiers()
        if after_flush is not None:
            after_flush(plays, batch)
        print(
            f"Batch {batch.number}: flushed {metrics.records} records from {metrics.messages}"
            f" messages; dropped {metrics.malformed} malformed and {metrics.unmatched} unmatched"
        )

    with standing_lookup(current_songs(songs), ["song"], "left") as join_catalog:
        consume(
            spark,
            feed,
            parse_messages,
            write_batch,
            progress_path,
            schedule,
            hold=join_and_cache,
        )


def show_joined_plays(
    feed: Feed,
    songs: DataFrame,
    progress_path: str,
    capture_path: str | None = None,
    schedule: Schedule = LIVE,
) -> None:
    """Print the join's schemas, then each batch's plays joined to all matching catalog rows."""
    spark = songs.sparkSession
    capture_table = (
        BatchTable(spark, capture_path, HISTORY_SCHEMA) if capture_path else None
    )

    def parse_messages(messages: DataFrame) -> DataFrame:
        return parse_plays(messages).select(*PLAY_SCHEMA)

    def write_batch(plays: DataFrame, batch: Batch) -> None:
        show_batch(join_catalog(plays).select(*HISTORY_SCHEMA), batch, capture_table)

    for title, schema in {
        "Song": CATALOG_SCHEMA,
        "Play": PLAY_SCHEMA,
        "Joined": HISTORY_SCHEMA,
    }.items():
        print(f"{title} schema:\n{StructType.fromDDL(to_ddl(schema)).treeString()}")
    with standing_lookup(named_songs(songs), ["song"]) as join_catalog:
        consume(
            spark,
            feed,
            parse_messages,
            write_batch,
            progress_path,
            schedule,
            hold=cached,
        )


def maintain_hourly_means(
    feed: Feed,
    songs: DataFrame,
    history_path: str,
    means_path: str,
    progress_path: str,
    schedule: Schedule = FLUSH_SCHEDULE,
) -> None:
    """Maintain the history table and a derived table of hourly means per listener.

    An upsert may remove a play from an hour, and plays can arrive days late, so the hours affected
    by a batch are recomputed from the history. Only their rows are shuffled and written.
    """
    spark = songs.sparkSession
    history = schedule.open_table(spark, history_path, HISTORY_LAYOUT)
    means = schedule.open_table(spark, means_path, MEANS_LAYOUT)

    def recompute_means(plays: DataFrame, batch: Batch) -> None:
        affected_plays = history.read_matching(
            plays.select(*LISTENER_HOUR_KEY), history.partitions_of(plays)
        )
        means.upsert(hourly_means(affected_plays), batch, unique=True)
        means.merge_tiers()

    upsert_plays(
        feed, songs, history, progress_path, schedule, after_flush=recompute_means
    )
