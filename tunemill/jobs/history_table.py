"""Listening history maintenance: backfill, compaction and audio feature refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from tunemill.operators.joins import skew_join
from tunemill.operators.ranking import keep_latest
from tunemill.operators.sizes import materialize_if_large
from tunemill.plans.catalog import current_songs, build_history_rows, named_songs
from tunemill.schemas import AUDIO_FEATURES, HISTORY_SCHEMA, HISTORY_KEY
from tunemill.scratch import materialize, scratch_path
from tunemill.sources.history import WRITE_ORDER_SCHEMA, create_history, upsert_history
from tunemill.sources.keyed_table import KeyedTable
from tunemill.sources.messages import parse_plays
from tunemill.sources.tables import read_in_parallel, read_table

SOURCE_KEY = ["song", "artists", "album_name"]


def backfill(table: KeyedTable, messages: DataFrame, songs: DataFrame) -> DataFrame:
    """Upsert archived messages into the history and return the outcome for each affected key.

    The outcome is `inserted` for a new key, `kept` if the existing row was written after the
    message was received, and `replaced` otherwise. Only the messages' date partitions are read.
    """
    catalog = materialize_if_large(current_songs(songs))
    updates = materialize(
        build_history_rows(parse_plays(messages), catalog, costly=True)
    )
    report_struct = struct("song", "danceability", "written_at")
    existing = table.read(table.partitions_of(updates)).select(
        *HISTORY_KEY,
        report_struct.alias("old"),
        struct(*WRITE_ORDER_SCHEMA).alias("old_write")
    )
    table.upsert(updates, unique=True)

    is_kept = col("old_write") > struct(*WRITE_ORDER_SCHEMA)
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(is_kept, "kept")
        .otherwise("replaced")
    )
    return (
        updates.join(existing, HISTORY_KEY, "left")
        .withColumns(
            {
                "outcome": outcome,
                "now": when(is_kept, col("old")).otherwise(report_struct),
            }
        )
        .select(*HISTORY_KEY, "outcome", col("old.song").alias("old_song"), "now.*")
    )


def compact_history(table: KeyedTable) -> DataFrame:
    """Compact partitions with appended data and return per-date row counts before and after."""
    before = (
        table.read_unmerged().groupBy("play_date").agg(count("*").alias("rows_before"))
    )
    table.compact()
    after = (
        table.read_unmerged()
        .groupBy("play_date")
        .agg(
            count("*").alias("rows_after"),
            count_distinct("song").alias("distinct_songs"),
            F.max("written_at").alias("last_written_at"),
        )
    )
    return before.join(after, "play_date")


def refresh_features(table: KeyedTable, songs: DataFrame) -> DataFrame:
    """Update the history with corrected audio features from the catalog and return the changes.

    Each row is matched to the latest catalog row with the same song, artists and album. Only rows
    whose features differ are rewritten, and their `written_at` is preserved.
    """
    # A struct join key makes the comparison null-safe for artists and albums.
    join_key = struct(*SOURCE_KEY).alias("source_key")
    catalog_features = keep_latest(named_songs(songs), SOURCE_KEY, ["song_id"]).select(
        join_key, struct(*AUDIO_FEATURES).alias("source")
    )
    new_features = {feature: col("source")[feature] for feature in AUDIO_FEATURES}
    num_changed = sum(
        (~col(name).eqNullSafe(value)).cast("int")
        for name, value in new_features.items()
    )
    updates = materialize(
        skew_join(table.read().select("*", join_key), catalog_features, ["source_key"])
        .withColumns(
            {"changed_features": num_changed, "old_danceability": col("danceability")}
        )
        .where(col("changed_features") > 0)
        .withColumns(new_features)
        .drop("source_key", "source")
    )
    table.upsert(updates, unique=True)
    report_columns = [*HISTORY_KEY, "song", "changed_features", "old_danceability"]
    return updates.select(
        *report_columns, col("danceability").alias("new_danceability")
    )


def create_history_copy(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Copy `listening_history` into a new history table, leaving the source unchanged."""
    table = create_history(spark, scratch_path(spark, "history"))
    upsert_history(
        table, read_in_parallel(spark, data_dir, "listening_history"), unique=True
    )
    return table


def history_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the history table, then reopen and read it with a second create call."""
    return (
        create_history(spark, create_history_copy(spark, data_dir).path)
        .read()
        .select(*HISTORY_SCHEMA)
    )


def history_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the history from the archived feed and return the outcome per key."""
    messages = read_in_parallel(spark, data_dir, "play_messages")
    songs = read_table(spark, data_dir, "songs")
    return backfill(create_history_copy(spark, data_dir), messages, songs)


def history_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh audio features in a copy of the history and return the changed rows."""
    return refresh_features(
        create_history_copy(spark, data_dir), read_table(spark, data_dir, "songs")
    )
