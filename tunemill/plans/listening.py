"""Listening behaviour analysis: sessions, skip rates and song transitions.

Plays are ordered by broker arrival time because client timestamps have no AM/PM marker.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from tunemill.functions.numbers import finite_mean
from tunemill.functions.times import minutes, seconds, time_slot
from tunemill.operators.graphs import page_rank
from tunemill.operators.joins import skew_join
from tunemill.operators.ranking import top_per_group
from tunemill.operators.sequences import with_next, with_session_start
from tunemill.plans.catalog import current_songs
from tunemill.schemas import MESSAGE_ORDER
from tunemill.scratch import materialize
from tunemill.sources.messages import parse_original_plays
from tunemill.sources.tables import read_table

SESSION_GAP_MINUTES = 30
SKIP_SECONDS = 30
NEXT_SONGS_PER_SONG = 3
PAGE_RANK_ITERATIONS = 20
PAGE_RANK_DAMPING = 0.85


def minute_received() -> Column:
    """Return the one-minute bucket by which `sequences` operators partition a listener's plays."""
    return time_slot(col("received_at"), 60)


def summarize_sessions(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return one row per listener session. A gap over `SESSION_GAP_MINUTES` starts a new one."""
    plays = plays.select("listener", "song", *MESSAGE_ORDER)
    features = current_songs(songs, ["danceability"]).select("song", "danceability")
    enriched = materialize(skew_join(plays, features, ["song"], "left", costly=True))
    sort_key = struct(*MESSAGE_ORDER)
    return (
        with_session_start(enriched, ["listener"], "received_at", SESSION_GAP_MINUTES)
        .groupBy("listener", "session_start")
        .agg(
            F.max("received_at").alias("session_end"),
            count("*").alias("plays"),
            count_distinct("song").alias("distinct_songs"),
            min_by("song", sort_key).alias("first_song"),
            max_by("song", sort_key).alias("last_song"),
            finite_mean(col("danceability")).alias("avg_danceability"),
        )
    )


def with_next_play(plays: DataFrame) -> DataFrame:
    """Add `next_song` and the time until it (`pause`). Both are null for a session's last play."""
    gap = col("next.received_at") - col("received_at")
    in_session = gap <= minutes(SESSION_GAP_MINUTES)
    return (
        with_next(
            plays,
            ["listener"],
            MESSAGE_ORDER,
            minute_received(),
            ["song", "received_at"],
        )
        .withColumn("next_song", when(in_session, col("next.song")))
        .withColumn("pause", when(in_session, gap))
        .drop("next")
    )


def skip_rates(plays: DataFrame) -> DataFrame:
    """Compute each song's rate of skips within `SKIP_SECONDS`.

    The last play of a session has no known duration, so it is excluded from the rate.
    """
    return (
        with_next_play(plays)
        .groupBy("song")
        .agg(
            count("*").alias("plays"),
            count("pause").alias("judged"),
            count_if(col("pause") < seconds(SKIP_SECONDS)).alias("skipped"),
        )
        .withColumn("skip_rate", try_divide("skipped", "judged"))
    )


def count_transitions(plays: DataFrame) -> DataFrame:
    """Count direct transitions from each `song` to a different `next_song`."""
    transitions = with_next_play(plays).where(col("song") != col("next_song"))
    return transitions.groupBy("song", "next_song").agg(count("*").alias("transitions"))


def top_next_songs(plays: DataFrame, top_n: int = NEXT_SONGS_PER_SONG) -> DataFrame:
    """Return each song's most frequent next songs and their share of its outgoing transitions."""
    pairs = materialize(count_transitions(plays))
    outgoing_totals = pairs.groupBy("song").agg(F.sum("transitions").alias("leaving"))
    share = col("transitions") / col("leaving")
    return (
        top_per_group(pairs, ["song"], [desc("transitions"), "next_song"], top_n)
        .join(outgoing_totals, "song")
        .select("song", "place", "next_song", "transitions", share.alias("next_share"))
    )


def compute_song_page_rank(plays: DataFrame) -> DataFrame:
    """Compute the PageRank of each song in the transition graph."""
    edges = count_transitions(plays).toDF("source", "target", "weight")
    ranked = page_rank(edges, PAGE_RANK_ITERATIONS, PAGE_RANK_DAMPING)
    return ranked.toDF("song", "score", "steps_in", "steps_out")


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays and summarize each session."""
    plays = parse_original_plays(read_table(spark, data_dir, "play_messages"))
    return summarize_sessions(plays, read_table(spark, data_dir, "songs"))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped within 30 seconds."""
    return skip_rates(
        parse_original_plays(read_table(spark, data_dir, "play_messages"))
    )


def song_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs most often played directly after each song."""
    return top_next_songs(
        parse_original_plays(read_table(spark, data_dir, "play_messages"))
    )


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank over song-to-song transitions."""
    return compute_song_page_rank(
        parse_original_plays(read_table(spark, data_dir, "play_messages"))
    )
