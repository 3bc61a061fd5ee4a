"""Play counts per day and song, finalized each morning, with late plays stored separately.

The output directory contains three tables: `closed` (immutable final counts), `open` (running
counts for days not yet finalized) and `late` (plays received after the cutoff).
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tunemill.functions.times import hours, real_date
from tunemill.schemas import MESSAGE_SCHEMA, MESSAGE_ORDER
from tunemill.sources.batch_table import Batch, BatchTable
from tunemill.sources.feed import Feed
from tunemill.sources.keyed_table import KeyedTable, TableLayout
from tunemill.streaming.event_time import (
    consume_in_order,
    deduplicate_plays,
    read_watermark,
)
from tunemill.streaming.runner import LIVE, Schedule

GRACE_HOURS = 6
SONG_DAY_SCHEMA = {"play_day": "date", "song": "string"}
DAILY_COUNTS_SCHEMA = SONG_DAY_SCHEMA | {"on_time_plays": "bigint"}
LATE_PLAY_SCHEMA = (
    SONG_DAY_SCHEMA
    | {"listener": "string"}
    | {name: MESSAGE_SCHEMA[name] for name in MESSAGE_ORDER}
)
OPEN_DAYS_LAYOUT = TableLayout(
    DAILY_COUNTS_SCHEMA, key=list(SONG_DAY_SCHEMA), partition="play_day"
)


def _get_final_tables(
    spark: SparkSession, output_path: str
) -> tuple[BatchTable, BatchTable]:
    closed_table = BatchTable(spark, f"{output_path}/closed", DAILY_COUNTS_SCHEMA)
    return closed_table, BatchTable(spark, f"{output_path}/late", LATE_PLAY_SCHEMA)


def close_days(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    progress_path: str,
    schedule: Schedule = LIVE,
) -> None:
    """Count plays per day and song, finalizing each day once at a cutoff of 06:00 the next day.

    Lateness depends only on a play's date and arrival time, never on batch boundaries. A day closes
    when the watermark passes its cutoff, after which no more plays can be counted for it.
    """
    closed_table, late_table = _get_final_tables(spark, output_path)
    open_table = schedule.open_table(spark, f"{output_path}/open", OPEN_DAYS_LAYOUT)

    def parse_dated_plays(messages: DataFrame) -> DataFrame:
        plays = deduplicate_plays(messages, feed, "listener", "song", "play_date")
        plays = plays.withColumn("play_day", real_date(col("play_date")))
        return plays.where(col("play_day").isNotNull()).select(*LATE_PLAY_SCHEMA)

    def update_counts(plays: DataFrame, batch: Batch) -> None:
        is_late = col("play_day") < (col("received_at") - hours(GRACE_HOURS)).cast(
            "date"
        )
        if not plays.where(is_late).isEmpty():
            late_table.append(plays.where(is_late), batch)
        on_time = plays.where(~is_late).select(*SONG_DAY_SCHEMA)
        counts = open_table.read_matching(on_time).union(on_time.select("*", lit(1)))
        totals = counts.groupBy(*SONG_DAY_SCHEMA).agg(
            F.sum("on_time_plays").alias("on_time_plays")
        )
        open_table.upsert(totals, batch, unique=True)
        open_table.merge_tiers()

    # Remove days from the open table last, so that a replayed batch closes the same days.
    def close_expired_days(batch: Batch) -> None:
        cutoff = read_watermark(spark, progress_path, batch.number) - timedelta(
            hours=GRACE_HOURS
        )
        if expired := [
            day for day in open_table.manifest().folders if day < str(cutoff.date())
        ]:
            closed_table.append(open_table.read(expired), batch)
            open_table.retain(lambda counts: counts.limit(0), expired)

    consume_in_order(
        spark,
        feed,
        parse_dated_plays,
        update_counts,
        progress_path,
        schedule,
        after_batch=close_expired_days,
    )


def read_daily_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read on-time and late play counts per day and song, including days that are still open."""
    closed_counts, late_plays = (
        table.read() for table in _get_final_tables(spark, output_path)
    )
    # A day briefly exists in both the open and closed tables while it is being closed.
    open_counts = KeyedTable(spark, f"{output_path}/open").read()
    open_counts = open_counts.join(
        closed_counts.select("play_day").distinct(), "play_day", "left_anti"
    )
    return (
        closed_counts.unionByName(open_counts)
        .withColumn("late_plays", lit(0))
        .union(late_plays.select(*SONG_DAY_SCHEMA, lit(0), lit(1)))
        .groupBy(*SONG_DAY_SCHEMA)
        .agg(*[F.sum(name).alias(name) for name in ("on_time_plays", "late_plays")])
    )
