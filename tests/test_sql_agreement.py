"""Check that every exact query matches its reference SQL in DuckDB."""

import pytest

from tests.support import assert_matches_sql
from tunemill.jobs import (
    catalog_sources,
    catalog_sources_sql,
    chart_report,
    chart_report_sql,
    chart_table,
    chart_table_sql,
    history_exports,
    history_exports_sql,
    history_table,
    history_table_sql,
    messages,
    messages_sql,
    retention,
    retention_sql,
    song_files,
    song_files_sql,
    word_index,
    word_index_sql,
)
from tunemill.plans import (
    affinity,
    affinity_sql,
    artists,
    artists_sql,
    audience,
    audience_sql,
    catalog,
    catalog_sql,
    chart_days,
    chart_days_sql,
    chart_months,
    chart_months_sql,
    chart_stats,
    chart_stats_sql,
    features,
    features_sql,
    feed_quality,
    feed_quality_sql,
    history,
    history_sql,
    listening,
    listening_sql,
    terms,
    terms_sql,
    usage,
    usage_sql,
    words,
    words_sql,
)

SQL_BY_QUERY = {
    affinity.songs_played_together: affinity_sql.SONGS_PLAYED_TOGETHER,
    affinity.frequent_song_sets: affinity_sql.FREQUENT_SONG_SETS,
    artists.artist_month_totals: artists_sql.ARTIST_MONTH_TOTALS,
    artists.artist_collab_groups: artists_sql.ARTIST_COLLAB_GROUPS,
    artists.artist_collab_distance: artists_sql.ARTIST_COLLAB_DISTANCE,
    audience.top_songs_per_day: audience_sql.TOP_SONGS_PER_DAY,
    audience.listener_month_recap: audience_sql.LISTENER_MONTH_RECAP,
    audience.active_listeners_rolling: audience_sql.ACTIVE_LISTENERS_ROLLING,
    audience.listener_retention: audience_sql.LISTENER_RETENTION,
    catalog.enrich_plays_batch: catalog_sql.ENRICH_PLAYS_BATCH,
    catalog.song_match_audit: catalog_sql.SONG_MATCH_AUDIT,
    catalog.song_file_infer_types: catalog_sql.SONG_FILE_INFER_TYPES,
    chart_days.chart_song_runs: chart_days_sql.CHART_SONG_RUNS,
    chart_days.chart_daily_moves: chart_days_sql.CHART_DAILY_MOVES,
    chart_days.chart_song_spread: chart_days_sql.CHART_SONG_SPREAD,
    chart_days.chart_delivery_audit: chart_days_sql.CHART_DELIVERY_AUDIT,
    chart_days.song_plays_with_chart_rank: chart_days_sql.SONG_PLAYS_WITH_CHART_RANK,
    chart_months.chart_top_danceable: chart_months_sql.CHART_TOP_DANCEABLE,
    chart_months.chart_month_trend: chart_months_sql.CHART_MONTH_TREND,
    chart_months.chart_country_overlap: chart_months_sql.CHART_COUNTRY_OVERLAP,
    chart_stats.chart_stats: chart_stats_sql.CHART_STATS,
    chart_stats.chart_stats_rollup: chart_stats_sql.CHART_STATS_ROLLUP,
    feed_quality.play_clock_repair: feed_quality_sql.PLAY_CLOCK_REPAIR,
    feed_quality.history_key_collisions: feed_quality_sql.HISTORY_KEY_COLLISIONS,
    feed_quality.feed_offset_audit: feed_quality_sql.FEED_OFFSET_AUDIT,
    history.history_hourly_means: history_sql.HISTORY_HOURLY_MEANS,
    history.history_bulk_lookup: history_sql.HISTORY_BULK_LOOKUP,
    listening.listening_sessions: listening_sql.LISTENING_SESSIONS,
    listening.song_skip_rates: listening_sql.SONG_SKIP_RATES,
    listening.song_followers: listening_sql.SONG_FOLLOWERS,
    listening.song_flow_rank: listening_sql.SONG_FLOW_RANK,
    terms.book_keywords: terms_sql.BOOK_KEYWORDS,
    terms.word_pair_counts: terms_sql.WORD_PAIR_COUNTS,
    usage.concurrent_listeners: usage_sql.CONCURRENT_LISTENERS,
    usage.shared_accounts: usage_sql.SHARED_ACCOUNTS,
    words.word_count: words_sql.WORD_COUNT,
    words.word_count_head: words_sql.WORD_COUNT_HEAD,
    words.document_word_count: words_sql.DOCUMENT_WORD_COUNT,
    words.word_rank_coverage: words_sql.WORD_RANK_COVERAGE,
    chart_report.chart_line_validation: chart_report_sql.CHART_LINE_VALIDATION,
    chart_table.chart_entries_upsert: chart_table_sql.CHART_ENTRIES_UPSERT,
    history_exports.history_songs_at_hour: history_exports_sql.HISTORY_SONGS_AT_HOUR,
    history_exports.history_means_at_hour: history_exports_sql.HISTORY_MEANS_AT_HOUR,
    history_exports.history_sample: history_exports_sql.HISTORY_SAMPLE,
    history_table.history_table_create: history_table_sql.HISTORY_TABLE_CREATE,
    history_table.history_backfill_merge: history_table_sql.HISTORY_BACKFILL_MERGE,
    history_table.history_feature_refresh: history_table_sql.HISTORY_FEATURE_REFRESH,
    messages.play_message_validation: messages_sql.PLAY_MESSAGE_VALIDATION,
    messages.publish_play_messages: messages_sql.PUBLISH_PLAY_MESSAGES,
    messages.republish_untimed_messages: messages_sql.REPUBLISH_UNTIMED_MESSAGES,
    song_files.song_file_load: song_files_sql.SONG_FILE_LOAD,
    song_files.song_catalog_merge: song_files_sql.SONG_CATALOG_MERGE,
    word_index.word_index: word_index_sql.WORD_INDEX,
    features.song_feature_correlations: features_sql.SONG_FEATURE_CORRELATIONS,
    catalog_sources.catalog_from_charts: catalog_sources_sql.CATALOG_FROM_CHARTS,
    retention.history_expire_old_plays: retention_sql.HISTORY_EXPIRE_OLD_PLAYS,
    retention.history_erase_listeners: retention_sql.HISTORY_ERASE_LISTENERS,
}
parametrize_query = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_query
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)


@parametrize_query
def test_matches_sql_on_edge_case_tables_without_broadcasts(
    spark, odd_dir, no_broadcasts, query
):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@pytest.mark.parametrize(
    "query",
    [
        affinity.frequent_song_sets,
        artists.artist_collab_groups,
        artists.artist_collab_distance,
        listening.song_flow_rank,
        terms.book_keywords,
        words.word_rank_coverage,
        chart_table.chart_entries_upsert,
        history_table.history_backfill_merge,
        song_files.song_catalog_merge,
        word_index.word_index,
        catalog_sources.catalog_from_charts,
        retention.history_expire_old_plays,
        retention.history_erase_listeners,
    ],
    ids=lambda query: query.__name__,
)
def test_multi_step_queries_handle_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
