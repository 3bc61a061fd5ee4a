"""Track each listener's current song and runs of consecutive plays of the same song."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from tunemill.operators.sequences import collapse_runs
from tunemill.plans.listening import minute_received
from tunemill.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, MESSAGE_ORDER
from tunemill.scratch import materialize
from tunemill.sources.batch_table import Batch
from tunemill.sources.feed import Feed
from tunemill.sources.keyed_table import KeyedTable, TableLayout
from tunemill.sources.messages import parse_plays
from tunemill.streaming.event_time import (
    consume_in_order,
    read_pending_state,
    buffer_until_watermark,
)
from tunemill.streaming.runner import LIVE, Schedule, cached

LAST_PLAY_COLUMNS = [*MESSAGE_ORDER, "song"]
NOW_PLAYING_LAYOUT = TableLayout(
    {"listener": "string", "song": "string"}
    | {name: MESSAGE_SCHEMA[name] for name in MESSAGE_ORDER}
    | dict.fromkeys(["plays", "current_run", "longest_run"], "bigint"),
    key=["listener"],
)


def update_listener_state(previous_state: DataFrame, plays: DataFrame) -> DataFrame:
    """Return updated state for the listeners in `plays`. All plays must follow `previous_state`."""
    # Prepend each listener's current run to the new plays as a single row carrying its length.
    segments = previous_state.select(
        "listener", *LAST_PLAY_COLUMNS, col("current_run").alias("run_length")
    )
    segments = segments.union(plays.select("listener", *LAST_PLAY_COLUMNS, lit(1)))
    runs = collapse_runs(
        segments, ["listener"], MESSAGE_ORDER, minute_received(), "song"
    )
    run_stats = runs.groupBy("listener").agg(
        F.max(struct(*LAST_PLAY_COLUMNS, col("run_length").alias("current_run"))).alias(
            "last"
        ),
        F.sum("run_length").alias("recent_plays"),
        F.max("run_length").alias("recent_longest"),
    )
    earlier_play_count = coalesce(col("plays") - col("current_run"), lit(0))
    return run_stats.join(previous_state, "listener", "left").select(
        "listener",
        "last.*",
        (earlier_play_count + col("recent_plays")).alias("plays"),
        greatest("longest_run", "recent_longest").alias("longest_run"),
    )


def follow_listeners(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    progress_path: str,
    schedule: Schedule = LIVE,
) -> None:
    """Track each listener's current song, play count, and current and longest same-song runs.

    Each batch upserts only the listeners with plays in that batch.
    """
    table = schedule.open_table(spark, table_path, NOW_PLAYING_LAYOUT)

    def parse_and_buffer(messages: DataFrame) -> DataFrame:
        return buffer_until_watermark(
            parse_plays(messages).select("listener", *LAST_PLAY_COLUMNS), feed
        )

    def upsert_state(plays: DataFrame, batch: Batch) -> None:
        with cached(table.read_matching(plays.select("listener"))) as previous_state:
            table.upsert(
                update_listener_state(previous_state, plays), batch, unique=True
            )
        table.merge_tiers()

    consume_in_order(
        spark, feed, parse_and_buffer, upsert_state, progress_path, schedule
    )


def read_now_playing(
    spark: SparkSession, table_path: str, progress_path: str
) -> DataFrame:
    """Read each listener's state, including plays still buffered in a stopped job's state store."""
    table = KeyedTable(spark, table_path)
    listener_state = table.read()
    pending_state = read_pending_state(spark, progress_path)
    if pending_state is not None:
        plays = materialize(pending_state.select("key.*"))
        unchanged = listener_state.join(
            plays.select("listener").distinct(), "listener", "left_anti"
        )
        previous_state = table.read_matching(plays.select("listener"))
        listener_state = unchanged.unionByName(
            update_listener_state(previous_state, plays)
        )
    return listener_state.drop(*MESSAGE_KEY)
