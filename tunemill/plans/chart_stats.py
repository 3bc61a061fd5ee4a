"""The most danceable song and the mean danceability per country and month.

Statistics are kept as mergeable partial aggregates (*summaries*), starting with one per line.
Sums use exact decimals and ties are broken by ascending song name, so batch, incremental and
streaming runs all produce the same results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat_ws,
    count_distinct,
    format_string,
    grouping_id,
    lit,
    struct,
    when,
)

from tunemill.sources.chart_lines import REPORT_DECIMALS, report_rows
from tunemill.sources.tables import read_in_parallel

COUNTRY_MONTH_KEY = ["country", "chart_year", "chart_month"]
SUMMARY_SCHEMA = {
    "country": "string",
    "chart_year": "int",
    "chart_month": "int",
    "line_count": "bigint",
    "top_song": "string",
    "max_danceability": "double",
    "exact_sum": "decimal(38,6)",
    "outlier_sum": "double",
}
# Outliers are summed separately as doubles so they cannot overflow the decimal sum.
MAX_EXACT_VALUE = 1e12

# Formats for the key and value of a report line, and a regex that matches the key.
REPORT_KEY_FORMAT = "%s: %d-%d"
REPORT_VALUE_FORMAT = "%s: %f, avg: %f"
REPORT_KEY_PATTERN = r".*?: -?[0-9]+--?[0-9]+"


def line_summaries(lines: DataFrame) -> DataFrame:
    """Convert each line included in the report to a `SUMMARY_SCHEMA` row."""
    value = col("danceability")
    is_in_range = F.abs(value) < MAX_EXACT_VALUE
    return report_rows(lines).select(
        *COUNTRY_MONTH_KEY,
        lit(1).alias("line_count"),
        col("song").alias("top_song"),
        value.alias("max_danceability"),
        when(is_in_range, value).otherwise(0).cast("decimal(28,6)").alias("exact_sum"),
        when(is_in_range, 0).otherwise(value).alias("outlier_sum"),
    )


def summary_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge a group of summaries into one."""
    return [
        F.sum("line_count").alias("line_count"),
        F.min(struct(-col("max_danceability"), "top_song"))["top_song"].alias(
            "top_song"
        ),
        F.max("max_danceability").alias("max_danceability"),
        F.sum("exact_sum").alias("exact_sum"),
        F.sum("outlier_sum").alias("outlier_sum"),
    ]


def month_summaries(lines: DataFrame) -> DataFrame:
    """Aggregate batch or streaming lines into one `SUMMARY_SCHEMA` row per country and month."""
    return (
        line_summaries(lines)
        .groupBy(*COUNTRY_MONTH_KEY)
        .agg(*summary_merge_aggregates())
    )


def _mean_danceability() -> Column:
    return (col("exact_sum").cast("double") + col("outlier_sum")) / col("line_count")


def select_statistics(summaries: DataFrame, *leading_cols: Column | str) -> DataFrame:
    """Select `leading_cols` followed by the final statistics of each summary."""
    mean = _mean_danceability().alias("avg_danceability")
    return summaries.select(
        *leading_cols, "line_count", "top_song", "max_danceability", mean
    )


def report_lines(summaries: DataFrame) -> DataFrame:
    """Format each monthly summary as `report_key` and `report_value`, with a `sort_key`.

    The sort order is lexicographic, so October (10) comes before February (2).
    """
    exact_mean = F.round(col("exact_sum") / col("line_count"), REPORT_DECIMALS).cast(
        "double"
    )
    mean = when(col("outlier_sum") == 0, exact_mean).otherwise(_mean_danceability())
    value = format_string(REPORT_VALUE_FORMAT, "top_song", "max_danceability", mean)
    return summaries.select(
        format_string(REPORT_KEY_FORMAT, *COUNTRY_MONTH_KEY).alias("report_key"),
        value.alias("report_value"),
        concat_ws("#", *COUNTRY_MONTH_KEY).alias("sort_key"),
    )


def roll_up(lines: DataFrame) -> DataFrame:
    """Roll up statistics and distinct song counts at month, year, country and overall grain."""
    per_song = (
        line_summaries(lines)
        .groupBy(*COUNTRY_MONTH_KEY, col("top_song").alias("song"))
        .agg(*summary_merge_aggregates())
        .withColumn("top_song", col("song"))
    )
    grains = array(*map(lit, ["month", "year", "country", "all"]))
    totals = per_song.rollup(*COUNTRY_MONTH_KEY).agg(
        grains[bit_count(grouping_id())].alias("grain"),
        count_distinct("song").alias("distinct_songs"),
        *summary_merge_aggregates(),
    )
    return select_statistics(totals, "grain", *COUNTRY_MONTH_KEY, "distinct_songs")


def chart_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report statistics as typed columns."""
    lines = read_in_parallel(spark, data_dir, "chart_lines")
    return select_statistics(month_summaries(lines), *COUNTRY_MONTH_KEY)


def chart_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly statistics with yearly, country and overall totals."""
    return roll_up(read_in_parallel(spark, data_dir, "chart_lines"))
