"""Monthly analytics over chart entries: top tracks, trends, quantiles and country overlap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    trunc,
    when,
)

from tunemill.functions.times import month_number
from tunemill.operators.ranking import top_per_group
from tunemill.sources.chart_lines import WORLDWIDE, all_entries, current_entries
from tunemill.sources.tables import read_in_parallel

TRACKS_PER_MONTH = 5
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _with_month(entries: DataFrame) -> DataFrame:
    return entries.withColumn("month_start", trunc("snapshot_date", "month"))


def _entries_with_danceability(entries: DataFrame) -> DataFrame:
    return _with_month(entries.where(col("danceability").isNotNull()))


def most_danceable_tracks(
    entries: DataFrame, top_n: int = TRACKS_PER_MONTH
) -> DataFrame:
    """Return the most danceable tracks per country and month, with best rank and days charted."""
    track_stats = (
        _entries_with_danceability(entries)
        .groupBy("track_id", "country", "month_start")
        .agg(
            F.min("song").alias("song"),
            F.max("danceability").alias("danceability"),
            F.min("daily_rank").alias("best_rank"),
            count("*").alias("chart_days"),
        )
    )
    keys = ["country", "month_start"]
    return top_per_group(
        track_stats, keys, [desc("danceability"), "track_id"], top_n
    ).select(
        *keys, "place", "track_id", "song", "danceability", "best_rank", "chart_days"
    )


def danceability_trend(entries: DataFrame) -> DataFrame:
    """Compare each monthly mean with the previous-month, worldwide and rolling 3-month means."""
    monthly_totals = (
        _entries_with_danceability(entries)
        .groupBy("country", "month_start")
        .agg(count("*").alias("entries"), F.sum("danceability").alias("total"))
    )
    mean = col("total") / col("entries")
    country_window = Window.partitionBy("country").orderBy(
        month_number(col("month_start"))
    )
    rolling_window = country_window.rangeBetween(-2, 0)
    worldwide_mean = when(col("country") == WORLDWIDE, mean)
    return monthly_totals.select(
        "country",
        "month_start",
        "entries",
        mean.alias("avg_danceability"),
        F.max(mean).over(country_window.rangeBetween(-1, -1)).alias("previous_avg"),
        F.max(worldwide_mean)
        .over(Window.partitionBy("month_start"))
        .alias("global_avg"),
        (
            F.sum("total").over(rolling_window) / F.sum("entries").over(rolling_window)
        ).alias("three_month_avg"),
    )


def danceability_quantiles(entries: DataFrame) -> DataFrame:
    """Estimate danceability `QUANTILES` per country and month using mergeable sketches."""
    estimates = percentile_approx(
        "danceability", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
    grouped = _entries_with_danceability(entries).groupBy("country", "month_start")
    return grouped.agg(count("*").alias("entries"), *quantiles)


def country_overlap(entries: DataFrame) -> DataFrame:
    """Compute monthly Jaccard similarity of track sets for country pairs that share a track.

    Tracks are pre-aggregated by the set of countries they charted in, so country pairs are
    generated once per distinct set rather than once per track.
    """
    country_sets = (
        _with_month(entries.where(col("country") != WORLDWIDE))
        .groupBy("track_id", "month_start")
        .agg(sort_array(collect_set("country")).alias("countries"))
        .groupBy("month_start", "countries")
        .agg(count("*").alias("tracks"))
    )
    # Include self-pairs, which give each country's total track count.
    remaining_countries = F.slice("countries", col("position") + 1, size("countries"))
    pairs = (
        country_sets.select("*", posexplode("countries").alias("position", "country_a"))
        .withColumn("country_b", explode(remaining_countries))
        .groupBy("month_start", "country_a", "country_b")
        .agg(F.sum("tracks").alias("shared_tracks"))
    )
    shared = col("shared_tracks")
    track_counts = {
        f"tracks_{side}": F.max(shared).over(
            Window.partitionBy("month_start", f"country_{side}")
        )
        for side in "ab"
    }
    similarity = shared / (col("tracks_a") + col("tracks_b") - shared)
    return (
        pairs.withColumns(track_counts)
        .where(col("country_a") != col("country_b"))
        .select("month_start", "country_a", "country_b", *track_counts, shared)
        .withColumn("similarity", similarity)
    )


def chart_top_danceable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most danceable tracks per country and month."""
    return most_danceable_tracks(
        current_entries(read_in_parallel(spark, data_dir, "chart_lines"))
    )


def chart_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month trend in mean danceability for each country."""
    return danceability_trend(
        current_entries(read_in_parallel(spark, data_dir, "chart_lines"))
    )


def approx_chart_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate danceability quantiles over all delivered entries per country and month."""
    return danceability_quantiles(
        all_entries(read_in_parallel(spark, data_dir, "chart_lines"))
    )


def chart_country_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly chart similarity between pairs of countries."""
    return country_overlap(
        all_entries(read_in_parallel(spark, data_dir, "chart_lines"))
    )
