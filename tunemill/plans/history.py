"""Single and bulk lookups on the listening history by listener, date and hour."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tunemill.functions.columns import evaluated_once
from tunemill.functions.numbers import finite_mean
from tunemill.functions.times import real_date
from tunemill.operators.joins import skew_join
from tunemill.operators.sizes import materialize_if_large
from tunemill.schemas import HISTORY_SCHEMA, LISTENER_HOUR_KEY
from tunemill.sources.tables import read_table

AVERAGED_FEATURES = ["danceability", "tempo", "acousticness"]
MEAN_COLUMNS = [f"avg_{feature}" for feature in AVERAGED_FEATURES]
SAMPLE_ROWS = 50


def filter_date_range(
    history: DataFrame, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Filter to an inclusive date range, comparing strings to allow predicate pushdown."""
    return history.where(col("play_date").between(start.isoformat(), end.isoformat()))


def dated_plays(history: DataFrame) -> DataFrame:
    """Parse `play_date` into `play_day` and drop rows without a valid date."""
    parsed = history.withColumn("play_day", evaluated_once(real_date(col("play_date"))))
    return parsed.where(col("play_day").isNotNull())


def dated_song_plays(history: DataFrame) -> DataFrame:
    """Return plays with a valid date and a non-null song."""
    return dated_plays(history.where(col("song").isNotNull()))


def _feature_means() -> list[Column]:
    return [
        finite_mean(col(feature)).alias(f"avg_{feature}")
        for feature in AVERAGED_FEATURES
    ]


def _filter_listener_hour(
    history: DataFrame, listener: str, date: str, hour: int
) -> DataFrame:
    for column, value in zip(LISTENER_HOUR_KEY, (listener, date, hour)):
        history = history.where(col(column) == value)
    return history


def hourly_means(history: DataFrame) -> DataFrame:
    """Aggregate play counts and mean audio features by listener, date and hour."""
    return history.groupBy(*LISTENER_HOUR_KEY).agg(
        count("*").alias("plays"), *_feature_means()
    )


def songs_at_hour(history: DataFrame, listener: str, date: str, hour: int) -> DataFrame:
    """Rank a listener's songs in the given hour, latest first. There is at most one per minute."""
    rank = row_number().over(Window.orderBy(desc("play_time")))
    return _filter_listener_hour(history, listener, date, hour).select(
        rank.alias("place"), "song"
    )


def means_at_hour(history: DataFrame, listener: str, date: str, hour: int) -> DataFrame:
    """Return a listener's mean audio features for the given hour, or no rows if it has no plays."""
    return hourly_means(_filter_listener_hour(history, listener, date, hour)).drop(
        "plays"
    )


def key_order() -> list[Column | str]:
    """Return the history sort order: listener, date and hour, then play time descending."""
    return [*LISTENER_HOUR_KEY, desc("play_time")]


def preview_history(history: DataFrame, num_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return the first `num_rows` rows in key order as a deterministic preview."""
    return history.select(*HISTORY_SCHEMA).orderBy(*key_order()).limit(num_rows)


def bulk_lookup(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the song list and feature means per request, aggregating each distinct key once."""
    request_keys = requests.select(*LISTENER_HOUR_KEY).distinct()
    song_entry = when(col("song").isNotNull(), struct("play_time", "song"))
    song_list = sort_array(collect_list(song_entry), asc=False)["song"]
    plays = history.select(*LISTENER_HOUR_KEY, "play_time", "song", *AVERAGED_FEATURES)
    hourly_stats = (
        skew_join(
            plays, materialize_if_large(request_keys), LISTENER_HOUR_KEY, "left_semi"
        )
        .groupBy(*LISTENER_HOUR_KEY)
        .agg(count("*").alias("plays"), song_list.alias("song_list"), *_feature_means())
    )
    return skew_join(requests, hourly_stats, LISTENER_HOUR_KEY, "left").select(
        "request_id",
        coalesce("plays", lit(0)).alias("plays"),
        coalesce("song_list", array()).alias("song_list"),
        *MEAN_COLUMNS,
    )


def history_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean danceability, tempo and acousticness by listener, date and hour."""
    return hourly_means(read_table(spark, data_dir, "listening_history"))


def history_bulk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the listening history for every requested listener, date and hour."""
    requests = read_table(spark, data_dir, "history_requests")
    return bulk_lookup(requests, read_table(spark, data_dir, "listening_history"))
