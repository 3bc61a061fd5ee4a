"""Forecast next week's daily plays per song using exponential smoothing and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from tunemill.models.common import report_metrics
from tunemill.plans.history import dated_song_plays, filter_date_range
from tunemill.scratch import materialize, scratch_path, write_table
from tunemill.sources.tables import read_table

WEEK = 7
TRAINING_DAYS = 8 * WEEK
HALF_LIFE_DAYS = 7


def _weekday_factors(train_df: DataFrame) -> list[float]:
    """Return seasonal factors for the next seven days, pooled over all songs and averaging 1."""
    totals = dict(train_df.groupBy(pmod("offset", WEEK)).agg(F.sum("plays")).collect())
    smoothed = [totals.get(weekday, 0) + 1 for weekday in range(WEEK)]
    return [WEEK * plays / sum(smoothed) for plays in smoothed]


def _sum_plays_at_offset(offset: int) -> Column:
    return F.sum(when(col("offset") == offset, col("plays")).otherwise(0))


def daily_plays(history: DataFrame, start: date) -> DataFrame:
    """Count plays by song and day `offset` from `start` over the training and forecast periods."""
    filtered_history = filter_date_range(
        history, start - timedelta(TRAINING_DAYS), start + timedelta(WEEK - 1)
    )
    offset = datediff("play_day", lit(start)).alias("offset")
    return (
        dated_song_plays(filtered_history)
        .groupBy("song", offset)
        .agg(count("*").alias("plays"))
    )


def forecast_plays(
    history: DataFrame,
    output_path: str,
    start_date: str = "2024-02-26",
    min_plays: int = TRAINING_DAYS,
) -> DataFrame:
    """Forecast each song's daily plays for the week beginning on `start_date`.

    Only songs with at least `min_plays` in the previous eight weeks are included. A song's level
    is the exponentially weighted mean of its daily plays. The output also contains the actual
    plays recorded in the history and the previous week's plays as a seasonal naive baseline.
    """
    start = date.fromisoformat(start_date)
    daily_counts = materialize(daily_plays(history, start))
    is_training = col("offset") < 0
    factors = _weekday_factors(daily_counts.where(is_training))
    training_offsets = range(-TRAINING_DAYS, 0)
    weight_sum = sum(
        2 ** (day / HALF_LIFE_DAYS) * factors[day % WEEK] for day in training_offsets
    )
    training_plays = when(is_training, col("plays"))
    level = F.sum(training_plays * 2 ** (col("offset") / HALF_LIFE_DAYS)) / weight_sum
    daily_forecasts = [
        struct(
            lit(start + timedelta(offset)).alias("play_day"),
            (level * factors[offset]).alias("forecast"),
            _sum_plays_at_offset(offset).alias("actual_plays"),
            _sum_plays_at_offset(offset - WEEK).alias("week_before_plays"),
        )
        for offset in range(WEEK)
    ]
    songs = daily_counts.groupBy("song").agg(
        F.sum(training_plays).alias("plays"), array(*daily_forecasts).alias("week")
    )
    eligible = songs.where(col("plays") >= min_plays)
    forecasts = write_table(
        eligible.select("song", inline("week")), f"{output_path}/forecasts"
    )

    metrics = forecasts.agg(
        F.sum(F.abs(col("forecast") - col("actual_plays"))).alias("absolute_error"),
        F.sum(F.abs(col("week_before_plays") - col("actual_plays"))).alias(
            "baseline_error"
        ),
    )
    report_metrics(
        history.sparkSession, output_path, "Play forecast", metrics.first().asDict()
    )
    return forecasts


def song_play_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the final week of the listening history for every regularly played song."""
    history = read_table(spark, data_dir, "listening_history")
    return forecast_plays(history, scratch_path(spark, "forecast"))
