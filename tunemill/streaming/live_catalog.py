"""Enrich plays with song details from a catalog that is updated as song files arrive.

Plays and song lines are merged into one time-ordered stream. The output directory contains four
tables: `enriched` (plays, each appended once), `catalog` (current song versions), `waiting` (plays
pending a catalog match) and `quarantine` (invalid song lines).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, lit, row_number, when

from tunemill.operators.joins import salted_join
from tunemill.plans.catalog import current_songs
from tunemill.schemas import (
    DELIVERED_LINE_SCHEMA,
    DELIVERY_ORDER,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    MESSAGE_ORDER,
    SONG_DETAILS,
)
from tunemill.scratch import materialize
from tunemill.sources.batch_table import Batch, BatchTable
from tunemill.sources.feed import Feed
from tunemill.sources.keyed_table import KeyedTable, TableLayout
from tunemill.sources.messages import check_messages
from tunemill.sources.quarantine import OK
from tunemill.sources.song_files import validate_song_lines
from tunemill.streaming.event_time import (
    consume_in_order,
    read_pending_state,
    buffer_until_watermark,
)
from tunemill.streaming.runner import LIVE, Schedule, cached

PLAY_EVENT_SCHEMA = {name: MESSAGE_SCHEMA[name] for name in MESSAGE_ORDER} | {
    "listener": "string",
    "song": "string",
}
ENRICHED_PLAY_SCHEMA = (
    {name: PLAY_EVENT_SCHEMA[name] for name in [*MESSAGE_KEY, "listener", "song"]}
    | {"outcome": "string", "delivered_at": "timestamp_ntz"}
    | SONG_DETAILS
)
# Songs from the initial catalog have null delivery columns, so they sort before later versions.
DELIVERY_SCHEMA = {name: DELIVERED_LINE_SCHEMA[name] for name in DELIVERY_ORDER}
SONG_VERSION_SCHEMA = {"song": "string"} | DELIVERY_SCHEMA | SONG_DETAILS
INVALID_LINE_SCHEMA = DELIVERED_LINE_SCHEMA | {"verdict": "string"}
CATALOG_LAYOUT = TableLayout(
    SONG_VERSION_SCHEMA, key=["song"], precedence=DELIVERY_ORDER
)
PENDING_PLAYS_LAYOUT = TableLayout(
    PLAY_EVENT_SCHEMA | {"is_waiting": "boolean"}, key=["song", *MESSAGE_KEY]
)


def _split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split merged events into plays and song lines with their validation results."""
    lines = events.where(col("file_id").isNotNull())
    lines = lines.withColumnRenamed("received_at", "delivered_at").select(
        *DELIVERED_LINE_SCHEMA
    )
    validated_lines = validate_song_lines(lines).withColumnRenamed("song_name", "song")
    return (
        events.where(col("file_id").isNull()).select(*PLAY_EVENT_SCHEMA),
        validated_lines,
    )


def _extract_song_versions(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where(
        (col("verdict") == OK) & col("song").isNotNull()
    ).select(*SONG_VERSION_SCHEMA)


def match_versions(plays: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each play to its song's version as of `received_at`, falling back to the earliest."""
    window = Window.partitionBy("song").orderBy(*DELIVERY_ORDER)
    is_first = row_number().over(window) == 1
    valid_until = lead("delivered_at").over(window)
    version_intervals = versions.withColumns(
        {"is_first": is_first, "until": valid_until}
    ).where("is_first OR NOT until <=> delivered_at")
    is_early = (col("received_at") < col("delivered_at")).eqNullSafe(True)
    is_outdated = (col("received_at") >= col("until")).eqNullSafe(True)
    is_unmatched = col("is_first").isNull()
    outcome = when(is_unmatched, "waiting").when(is_early, "waited").otherwise("known")
    return (
        salted_join(plays, version_intervals, ["song"], "left")
        .where(is_unmatched | (~is_outdated & (~is_early | col("is_first"))))
        .withColumn("outcome", outcome)
        .select("received_at", *ENRICHED_PLAY_SCHEMA)
    )


def _resolve_plays(
    plays: DataFrame, versions: DataFrame, catalog: KeyedTable, pending_plays: DataFrame
) -> DataFrame:
    """Match new and still-pending plays against stored and new song versions."""
    stored_versions = catalog.read_matching(plays.select("song"))
    plays_to_match = plays.unionByName(
        pending_plays.where("is_waiting").select(*PLAY_EVENT_SCHEMA)
    )
    return match_versions(plays_to_match, stored_versions.unionByName(versions))


def enrich_from_live_catalog(
    feed: Feed,
    song_lines: DataFrame,
    songs: DataFrame,
    output_path: str,
    progress_path: str,
    schedule: Schedule = LIVE,
) -> None:
    """Enrich the feed's plays, keeping unmatched plays pending until their song is delivered.

    `song_lines` is a stream of delivered lines. `songs` seeds the catalog on the first run.
    """
    spark = songs.sparkSession
    enriched_table = BatchTable(spark, f"{output_path}/enriched", ENRICHED_PLAY_SCHEMA)
    quarantine_table = BatchTable(
        spark, f"{output_path}/quarantine", INVALID_LINE_SCHEMA
    )
    catalog = schedule.open_table(spark, f"{output_path}/catalog", CATALOG_LAYOUT)
    pending_table = schedule.open_table(
        spark, f"{output_path}/waiting", PENDING_PLAYS_LAYOUT
    )
    if catalog.manifest().number == 0:
        null_delivery_columns = dict.fromkeys(DELIVERY_ORDER, lit(None))
        catalog.upsert(
            current_songs(songs).withColumns(null_delivery_columns), unique=True
        )

    def filter_and_buffer(events: DataFrame) -> DataFrame:
        filtered = check_messages(events).where(f"verdict = '{OK}' OR line_no != 1")
        return buffer_until_watermark(
            filtered.select(*PLAY_EVENT_SCHEMA, "file_id", "line_no", "line_text"), feed
        )

    # Write each table after the outputs that depend on it, so a replayed batch sees the same inputs.
    def write_batch(events: DataFrame, batch: Batch) -> None:
        plays, validated_lines = _split_events(events)
        with cached(validated_lines):
            versions = _extract_song_versions(validated_lines)
            pending_plays = pending_table.read_matching(versions.select("song"))
            with cached(
                _resolve_plays(plays, versions, catalog, pending_plays)
            ) as matched:
                enriched_table.append(matched.where("outcome != 'waiting'"), batch)
                updates = matched.where("outcome != 'known'")
                updates = updates.withColumn("is_waiting", col("outcome") == "waiting")
                pending_table.upsert(updates, batch, unique=True)
            quarantine_table.append(validated_lines.where(col("verdict") != OK), batch)
            catalog.upsert(versions, batch)
        for table in (pending_table, catalog):
            table.merge_tiers()

    song_events = song_lines.withColumnRenamed("delivered_at", "received_at")
    consume_in_order(
        spark,
        feed,
        filter_and_buffer,
        write_batch,
        progress_path,
        schedule,
        merged_with=song_events,
    )


def read_live_enriched(
    spark: SparkSession, output_path: str, progress_path: str
) -> DataFrame:
    """Read all plays: enriched, pending, or still buffered in a stopped job's state store."""
    enriched_plays = BatchTable(
        spark, f"{output_path}/enriched", ENRICHED_PLAY_SCHEMA
    ).read()
    pending_state = read_pending_state(spark, progress_path)
    if pending_state is None:
        return enriched_plays
    plays, validated_lines = _split_events(materialize(pending_state.select("key.*")))
    catalog = KeyedTable(spark, f"{output_path}/catalog")
    pending_plays = KeyedTable(spark, f"{output_path}/waiting").read()
    remaining_plays = _resolve_plays(
        plays, _extract_song_versions(validated_lines), catalog, pending_plays
    )
    return enriched_plays.union(remaining_plays.select(*ENRICHED_PLAY_SCHEMA))
