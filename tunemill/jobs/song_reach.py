"""Approximate distinct listeners per song, from daily HLL sketches mergeable over any date range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    when,
)

from tunemill.functions.sketches import distinct_sketch
from tunemill.plans.history import dated_song_plays
from tunemill.scratch import scratch_path, write_table
from tunemill.sources.tables import read_table


def store_daily_summaries(history: DataFrame, path: str) -> DataFrame:
    """Write the play count and listener sketch per song and day, and return the stored table."""
    summaries = (
        dated_song_plays(history)
        .groupBy("song", "play_day")
        .agg(
            count("*").alias("plays"),
            distinct_sketch("listener").alias("listener_sketch"),
        )
    )
    return write_table(summaries, path)


def weekly_and_total_reach(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into weekly and overall plays and estimated listeners per song."""
    weekly_key = ["song", "week_start"]
    return (
        summaries.withColumn("week_start", trunc("play_day", "week"))
        .groupingSets([weekly_key, ["song"]], *weekly_key)
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("listener_sketch")).alias("listeners"),
        )
        .withColumn("grain", when(col("week_start").isNull(), "all").otherwise("week"))
        .select("song", "grain", "week_start", "plays", "listeners")
    )


def approx_song_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each song's distinct listeners per week and over the full history."""
    history = read_table(spark, data_dir, "listening_history")
    return weekly_and_total_reach(
        store_daily_summaries(history, scratch_path(spark, "song-days"))
    )
