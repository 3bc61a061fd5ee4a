"""Streaming aggregations that upsert their results into keyed tables.

None of them uses a watermark, so late and out-of-order records are always included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
)

from tunemill.functions.sketches import distinct_sketch
from tunemill.functions.times import slot_start
from tunemill.plans.chart_stats import (
    COUNTRY_MONTH_KEY,
    month_summaries,
    select_statistics,
)
from tunemill.plans.words import split_words
from tunemill.sources.feed import Feed
from tunemill.sources.messages import parse_plays
from tunemill.streaming.runner import (
    LIVE,
    Schedule,
    consume,
    make_upsert_writer,
    run_stream,
)

PERIOD_KEY = ["grain", "period_start"]
PERIOD_SECONDS = {"hour": 3600, "day": 86400}


def count_words_live(
    lines: DataFrame, table_path: str, progress_path: str, schedule: Schedule = LIVE
) -> None:
    """Upsert each word's count and first and last upload times as text files arrive."""
    word_counts = (
        split_words(lines, "uploaded_at")
        .groupBy("word")
        .agg(
            count("*").alias("occurrences"),
            F.min("uploaded_at").alias("first_seen"),
            F.max("uploaded_at").alias("last_seen"),
        )
    )
    upsert_batch = make_upsert_writer(word_counts, ["word"], table_path, schedule)
    run_stream(word_counts, upsert_batch, progress_path, schedule, "update")


def maintain_chart_stats(
    lines: DataFrame, table_path: str, progress_path: str, schedule: Schedule = LIVE
) -> None:
    """Upsert the monthly report statistics by country and month as chart files arrive."""
    monthly_stats = select_statistics(month_summaries(lines), *COUNTRY_MONTH_KEY)
    upsert_batch = make_upsert_writer(
        monthly_stats, COUNTRY_MONTH_KEY, table_path, schedule
    )
    run_stream(monthly_stats, upsert_batch, progress_path, schedule, "update")


def _aggregate_audience(messages: DataFrame) -> DataFrame:
    periods = [
        struct(lit(grain), slot_start(col("received_at"), seconds))
        for grain, seconds in PERIOD_SECONDS.items()
    ]
    return (
        parse_plays(messages)
        .select("listener", "song", inline(array(*periods)).alias(*PERIOD_KEY))
        .groupBy(*PERIOD_KEY)
        .agg(
            hll_sketch_estimate(distinct_sketch("listener")).alias("listeners"),
            hll_sketch_estimate(distinct_sketch("song")).alias("distinct_songs"),
        )
    )


def estimate_audience(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    progress_path: str,
    schedule: Schedule = LIVE,
) -> None:
    """Upsert approximate distinct listener and song counts per hour and per day.

    The state for each period is two HLL sketches whose size is bounded regardless of cardinality.
    """
    upsert_batch = make_upsert_writer(
        _aggregate_audience(feed.read(spark)), PERIOD_KEY, table_path, schedule
    )
    consume(
        spark,
        feed,
        _aggregate_audience,
        upsert_batch,
        progress_path,
        schedule,
        "update",
    )
