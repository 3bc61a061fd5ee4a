"""Daily analytics over chart entries.

Windows are partitioned by track or country after reducing to one row per day, so partition size
is bounded by the number of days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from tunemill.operators.joins import skew_join
from tunemill.operators.sizes import materialize_if_large
from tunemill.plans.history import dated_song_plays
from tunemill.scratch import materialize
from tunemill.sources.chart_lines import (
    ENTRY_KEY,
    WORLDWIDE,
    all_entries,
    current_entries,
)
from tunemill.sources.tables import read_in_parallel, read_table

CHART_KEY = ["country", "snapshot_date"]
QUICK_SPREAD_DAYS = 7
RANK_VALID_DAYS = 30


def find_chart_streaks(entries: DataFrame) -> DataFrame:
    """Find each track's consecutive-day chart streaks per country, with each streak's peak."""
    track_window = Window.partitionBy("track_id", "country").orderBy("snapshot_date")
    peak = F.min(struct("daily_rank", "snapshot_date"))
    return (
        entries.withColumn(
            "run", unix_date("snapshot_date") - row_number().over(track_window)
        )
        .groupBy("country", "track_id", "run")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").cast("int").alias("run_days"),
            peak["daily_rank"].alias("best_rank"),
            peak["snapshot_date"].alias("peak_date"),
        )
        .drop("run")
    )


def daily_rank_changes(entries: DataFrame) -> DataFrame:
    """Compare each track's rank with the country's previous chart, regardless of date gaps."""
    entries = materialize(entries.select(*ENTRY_KEY, "daily_rank"))
    country_window = Window.partitionBy("country").orderBy("snapshot_date")
    chart_dates = (
        entries.select(*CHART_KEY)
        .distinct()
        .withColumn("previous_chart", lag("snapshot_date").over(country_window))
        .withColumn("next_chart", lead("snapshot_date").over(country_window))
    )
    track_window = Window.partitionBy("track_id", "country").orderBy("snapshot_date")
    rank_history = skew_join(
        entries, materialize_if_large(chart_dates), CHART_KEY
    ).withColumns(
        {
            "last_seen": lag("snapshot_date").over(track_window),
            "last_rank": lag("daily_rank").over(track_window),
            "next_seen": lead("snapshot_date").over(track_window),
        }
    )
    rank = col("daily_rank")
    previous_rank = when(col("last_seen") == col("previous_chart"), col("last_rank"))
    movement = (
        when(col("last_seen").isNull(), "new")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .when(rank == previous_rank, "same")
        .otherwise("back")
    )
    # Emit an extra "out" row for the next chart if the track is missing from it.
    move_schema = "struct<snapshot_date: date, daily_rank: int, previous_rank: int, movement: string>"
    exit_date = when(~col("next_seen").eqNullSafe(col("next_chart")), col("next_chart"))
    moves = array(
        struct("snapshot_date", rank, previous_rank, movement).cast(move_schema),
        struct(exit_date, lit(None), rank, lit("out")).cast(move_schema),
    )
    return (
        rank_history.select("country", "track_id", inline(moves))
        .where(col("snapshot_date").isNotNull())
        .select(*ENTRY_KEY, "daily_rank", "previous_rank", "movement")
    )


def spread_across_countries(entries: DataFrame) -> DataFrame:
    """Find each track's debut country and days to reach other countries and the worldwide chart."""
    is_worldwide = col("country") == WORLDWIDE
    debuts = entries.groupBy("track_id", "country").agg(
        F.min("snapshot_date").alias("debut")
    )
    first_date = F.min(when(~is_worldwide, col("debut"))).over(
        Window.partitionBy("track_id")
    )
    lag_days = datediff("debut", "first_date")
    national_lag_days = when(~is_worldwide, lag_days)
    return (
        debuts.withColumn("first_date", first_date)
        .where(col("first_date").isNotNull())
        .groupBy("track_id", "first_date")
        .agg(
            F.min(when(national_lag_days == 0, col("country"))).alias("first_country"),
            count(national_lag_days).alias("countries"),
            count_if(national_lag_days <= QUICK_SPREAD_DAYS).alias("countries_in_week"),
            F.max(national_lag_days).alias("days_to_last"),
            F.max(when(is_worldwide, lag_days)).alias("days_to_global"),
        )
    )


def _chart_delivery_stats(entries: DataFrame) -> DataFrame:
    """Compute `deliveries`, `missing_ranks` and `days_late` for each chart that has entries."""
    # Grouping sets find distinct files per track and distinct ranks (null `track_id`) in one pass.
    files_and_ranks = entries.groupingSets(
        [[*ENTRY_KEY, "file_id"], [*CHART_KEY, "daily_rank"]],
        *ENTRY_KEY,
        "file_id",
        "daily_rank"
    ).agg(F.min("delivered_at").alias("delivered_at"))
    track_stats = files_and_ranks.groupBy(*ENTRY_KEY).agg(
        count("file_id").alias("files"),
        (F.max("daily_rank") - count_if(col("daily_rank") > 0)).alias("missing_ranks"),
        F.min("delivered_at").alias("delivered_at"),
    )
    days_late = datediff(F.min("delivered_at").cast("date"), "snapshot_date") - 1
    return track_stats.groupBy(*CHART_KEY).agg(
        F.max("files").alias("deliveries"),
        F.max("missing_ranks").alias("missing_ranks"),
        greatest(days_late, lit(0)).alias("days_late"),
    )


def audit_deliveries(entries: DataFrame) -> DataFrame:
    """Report missing, incomplete, late or redelivered charts within each country's date range."""
    country_window = Window.partitionBy("country").orderBy("snapshot_date")
    next_chart_date = lead("snapshot_date").over(country_window)
    missing_days = coalesce(datediff(next_chart_date, "snapshot_date") - 1, lit(0))
    is_delivered = col("days_after") == 0
    return (
        _chart_delivery_stats(entries)
        .withColumn("missing_days", missing_days)
        .withColumn("days_after", explode(sequence(lit(0), "missing_days")))
        .select(
            "country",
            date_add("snapshot_date", "days_after").alias("snapshot_date"),
            when(is_delivered, col("deliveries")).otherwise(0).alias("deliveries"),
            when(is_delivered, col("missing_ranks")).alias("missing_ranks"),
            when(is_delivered, col("days_late")).alias("days_late"),
        )
        .where("deliveries != 1 OR missing_ranks > 0 OR days_late > 0")
    )


def plays_with_chart_rank(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each song's daily plays to its latest worldwide rank within `RANK_VALID_DAYS` days.

    The as-of join is implemented by unioning both sides and forward-filling the rank per song.
    """
    plays = (
        dated_song_plays(history)
        .groupBy("song", "play_day")
        .agg(count("*").alias("plays"))
    )
    dated_rank = struct(
        col("snapshot_date").alias("chart_date"),
        F.min("daily_rank").alias("chart_rank"),
    )
    worldwide_ranks = (
        entries.where(col("country") == WORLDWIDE)
        .groupBy("song", "snapshot_date")
        .agg(dated_rank.alias("placing"))
        .withColumnRenamed("snapshot_date", "play_day")
    )
    song_window = Window.partitionBy("song").orderBy("play_day")
    is_recent = datediff("play_day", "placing.chart_date") <= RANK_VALID_DAYS
    return (
        plays.unionByName(worldwide_ranks, allowMissingColumns=True)
        .withColumn("placing", F.max("placing").over(song_window))
        .withColumn("placing", when(is_recent, col("placing")))
        .where(col("plays").isNotNull())
        .select("song", "play_day", "plays", "placing.*")
    )


def chart_song_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every consecutive-day chart streak per track and country."""
    return find_chart_streaks(
        current_entries(read_in_parallel(spark, data_dir, "chart_lines"))
    )


def chart_daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new entries, re-entries, rank changes and exits for every chart."""
    return daily_rank_changes(
        current_entries(read_in_parallel(spark, data_dir, "chart_lines"))
    )


def chart_song_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each track spread from the country where it first charted."""
    return spread_across_countries(
        all_entries(read_in_parallel(spark, data_dir, "chart_lines"))
    )


def chart_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily charts that were not delivered exactly once, in full and by the next day."""
    return audit_deliveries(
        all_entries(read_in_parallel(spark, data_dir, "chart_lines"))
    )


def song_plays_with_chart_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's daily play count with its most recent worldwide chart rank."""
    entries = current_entries(read_in_parallel(spark, data_dir, "chart_lines"))
    return plays_with_chart_rank(
        read_table(spark, data_dir, "listening_history"), entries
    )
