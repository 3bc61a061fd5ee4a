"""Commands that run analyses and train models on a directory of Parquet tables."""

import inspect

from pyspark.sql import SparkSession

from tunemill.cli.output import MAX_DISPLAY_ROWS, show
from tunemill.jobs import song_reach
from tunemill.models import (
    book_topics,
    danceability,
    forecast,
    lapses,
    recommendations,
    song_vectors,
    sound,
    staying_power,
)
from tunemill.plans import (
    affinity,
    artists,
    audience,
    catalog,
    chart_days,
    chart_months,
    chart_stats,
    features,
    feed_quality,
    history,
    listening,
    terms,
    usage,
    words,
)
from tunemill.sources.tables import read_table

ANALYSES = [
    words.word_count,
    words.word_count_head,
    words.document_word_count,
    words.word_rank_coverage,
    words.approx_vocabulary_size,
    words.approx_frequent_words,
    terms.book_keywords,
    terms.word_pair_counts,
    book_topics.book_topics,
    chart_stats.chart_stats,
    chart_stats.chart_stats_rollup,
    chart_months.chart_top_danceable,
    chart_months.chart_month_trend,
    chart_months.approx_chart_quantiles,
    chart_months.chart_country_overlap,
    chart_days.chart_song_runs,
    chart_days.chart_daily_moves,
    chart_days.chart_song_spread,
    chart_days.chart_delivery_audit,
    chart_days.song_plays_with_chart_rank,
    catalog.enrich_plays_batch,
    catalog.song_match_audit,
    catalog.song_match_repair,
    catalog.song_file_infer_types,
    features.song_feature_correlations,
    artists.artist_month_totals,
    artists.artist_collab_groups,
    artists.artist_collab_distance,
    sound.song_mood_clusters,
    sound.approx_similar_songs,
    feed_quality.play_clock_repair,
    feed_quality.history_key_collisions,
    feed_quality.feed_offset_audit,
    listening.listening_sessions,
    listening.song_skip_rates,
    listening.song_followers,
    listening.song_flow_rank,
    usage.concurrent_listeners,
    usage.shared_accounts,
    song_vectors.song_vectors,
    history.history_hourly_means,
    history.history_bulk_lookup,
    audience.top_songs_per_day,
    audience.listener_month_recap,
    audience.active_listeners_rolling,
    audience.listener_retention,
    song_reach.approx_song_reach,
    affinity.songs_played_together,
    affinity.frequent_song_sets,
    affinity.approx_similar_listeners,
]


def list_analyses(spark: SparkSession) -> None:
    """List the analyses available to the analyse command."""
    for analysis in ANALYSES:
        print(f"{analysis.__name__:28}{inspect.getdoc(analysis).splitlines()[0]}")


def analyse(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    rows: int = MAX_DISPLAY_ROWS,
) -> None:
    """Run an analysis on a directory of tables; show its first rows, or write all to --output."""
    analyses_by_name = {analysis.__name__: analysis for analysis in ANALYSES}
    if name not in analyses_by_name:
        raise ValueError(f"there is no analysis {name}; see list-analyses")
    result_df = analyses_by_name[name](spark, data_dir)
    if output is None:
        show(result_df, rows)
    else:
        result_df.write.parquet(output)


def train_danceability(
    spark: SparkSession, data_dir: str, output: str, test_from: str
) -> None:
    """Predict each song's danceability, testing on releases from a given year or date onward."""
    danceability.estimate_danceability(
        read_table(spark, data_dir, "songs"), output, test_from
    )


def train_staying_power(
    spark: SparkSession,
    data_dir: str,
    output: str,
    train_before: str,
    score_from: str,
    score_through: str,
) -> None:
    """Train a chart longevity model on debuts before a date and score debuts in a later range."""
    chart_lines_df = read_table(spark, data_dir, "chart_lines")
    staying_power.predict_staying_power(
        chart_lines_df, output, train_before, score_from, score_through
    )


def recommend(
    spark: SparkSession,
    data_dir: str,
    output: str,
    hold_out_from: str,
    blocks: int = recommendations.NUM_BLOCKS,
) -> None:
    """Recommend ten unplayed songs to each listener, training on plays before a date.

    --blocks sets the number of training tasks; allow one for every few million plays.
    """
    plays_df = read_table(spark, data_dir, "listening_history")
    recommendations.recommend_songs(plays_df, output, hold_out_from, blocks=blocks)


def predict_lapses(spark: SparkSession, data_dir: str, output: str, as_of: str) -> None:
    """Predict each recent listener's churn probability (no plays in the two weeks after a date)."""
    lapses.predict_churn(
        read_table(spark, data_dir, "listening_history"), output, as_of
    )


def forecast_week(
    spark: SparkSession, data_dir: str, output: str, first_day: str
) -> None:
    """Forecast the daily plays of regularly played songs for the week that starts on a date."""
    forecast.forecast_plays(
        read_table(spark, data_dir, "listening_history"), output, first_day
    )


COMMANDS = [
    list_analyses,
    analyse,
    train_danceability,
    train_staying_power,
    recommend,
    predict_lapses,
    forecast_week,
]
