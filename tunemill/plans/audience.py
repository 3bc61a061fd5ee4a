"""Listener activity, engagement and retention metrics from the listening history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lead,
    least,
    length,
    lit,
    sequence,
    split,
    struct,
    trunc,
    try_divide,
    when,
)

from tunemill.functions.numbers import finite_or_null
from tunemill.operators.joins import skew_join
from tunemill.operators.ranking import top_per_group
from tunemill.operators.sizes import materialize_if_large
from tunemill.plans.history import dated_plays, dated_song_plays
from tunemill.scratch import materialize
from tunemill.sources.tables import read_table

SONGS_PER_DAY = 50
ACTIVITY_SPANS = (1, 7, 28)


def daily_top_songs(history: DataFrame, top_n: int = SONGS_PER_DAY) -> DataFrame:
    """Return each day's top songs by distinct listeners, with their share of the day's plays."""
    plays = dated_song_plays(history)
    songs = plays.groupBy("play_day", "song").agg(
        count_distinct("listener").alias("listeners"), count("*").alias("plays")
    )
    daily_totals = plays.groupBy("play_day").agg(count("*").alias("day_plays"))
    share = col("plays") / col("day_plays")
    return (
        top_per_group(
            songs, ["play_day"], [desc("listeners"), desc("plays"), "song"], top_n
        )
        .join(daily_totals, "play_day")
        .select(
            "play_day", "place", "song", "listeners", "plays", share.alias("play_share")
        )
    )


def _listener_months(history: DataFrame) -> DataFrame:
    danceability = finite_or_null(col("danceability"))
    song_stats = (
        dated_plays(history)
        .groupBy("listener", "song", trunc("play_day", "month").alias("month_start"))
        .agg(
            count("*").alias("plays"),
            bit_or(expr("1L << dayofmonth(play_day)")).alias("day_bits"),
            F.sum(danceability).alias("danceability"),
            count(danceability).alias("rated"),
        )
    )
    has_song = col("song").isNotNull()
    first_month = F.min("month_start").over(Window.partitionBy("listener", "song"))
    top_song = F.min(when(has_song, struct(-col("plays"), "song")))
    longest_streak = length(array_max(split(F.bin(bit_or("day_bits")), "0")))
    return (
        song_stats.withColumn("is_new", has_song & (col("month_start") == first_month))
        .groupBy("listener", "month_start")
        .agg(
            F.sum("plays").alias("plays"),
            top_song["song"].alias("top_song"),
            count_if("is_new").alias("new_songs"),
            longest_streak.alias("longest_streak"),
            try_divide(F.sum("danceability"), F.sum("rated")).alias("avg_danceability"),
        )
    )


def month_recaps(history: DataFrame) -> DataFrame:
    """Compute each listener's monthly plays, top song, new songs, longest streak and percentile.

    The percentile rank comes from a histogram of play counts, which avoids sorting all listeners.
    """
    recaps = materialize(_listener_months(history))
    month_window = Window.partitionBy("month_start")
    less_active_count = F.sum("count").over(month_window.orderBy("plays")) - col(
        "count"
    )
    percentile = (less_active_count / F.sum("count").over(month_window)).alias(
        "busier_than"
    )
    keys = ["month_start", "plays"]
    percentiles = recaps.groupBy(*keys).count().select(*keys, percentile)
    return skew_join(recaps, materialize_if_large(percentiles), keys).select(
        *recaps.columns, "busier_than"
    )


def rolling_active_listeners(history: DataFrame) -> DataFrame:
    """Count each day's new listeners and exact distinct listeners over trailing `ACTIVITY_SPANS`.

    Each listener is counted once, by their most recent visit. Visits can therefore be
    pre-aggregated by date and days until the next visit before being exploded into calendar days.
    """
    max_span = lit(max(ACTIVITY_SPANS))
    listener_window = Window.partitionBy("listener").orderBy("play_day")
    days_to_next_visit = datediff(lead("play_day").over(listener_window), "play_day")
    visit_counts = (
        dated_plays(history)
        .select("listener", "play_day")
        .distinct()
        .withColumn("days", least(days_to_next_visit, max_span))
        .withColumn("is_first", lag("play_day").over(listener_window).isNull())
        .groupBy("play_day", "days")
        .agg(count("*").alias("listeners"), count_if("is_first").alias("newcomers"))
    )

    def sum_within_span(span: int, column: str = "listeners") -> Column:
        return F.sum(when(col("age") < span, col(column)))

    return (
        visit_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("play_day", "age").alias("play_day"))
        .agg(
            *[
                sum_within_span(span).alias(f"listeners_{span}d")
                for span in ACTIVITY_SPANS
            ],
            sum_within_span(1, "newcomers").alias("new_listeners"),
        )
        .where(col("new_listeners").isNotNull())
    )


def weekly_retention(history: DataFrame) -> DataFrame:
    """Compute weekly retention, assigning listeners to cohorts by the week of their first play."""
    cohort_week = F.min("week").over(Window.partitionBy("listener"))
    weeks_after = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("active_listeners").over(Window.partitionBy("cohort_week"))
    return (
        dated_plays(history)
        .select("listener", trunc("play_day", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_after.alias("weeks_after"))
        .agg(count("*").alias("active_listeners"))
        .select(
            "cohort_week",
            "weeks_after",
            cohort_size.alias("cohort_size"),
            "active_listeners",
        )
        .withColumn("retention", col("active_listeners") / col("cohort_size"))
    )


def top_songs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 songs per day, ranked by distinct listeners."""
    return daily_top_songs(read_table(spark, data_dir, "listening_history"))


def listener_month_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly recap for each listener."""
    return month_recaps(read_table(spark, data_dir, "listening_history"))


def active_listeners_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 1-, 7- and 28-day active listener counts and new listeners per day."""
    return rolling_active_listeners(read_table(spark, data_dir, "listening_history"))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listener retention by weekly cohort."""
    return weekly_retention(read_table(spark, data_dir, "listening_history"))
