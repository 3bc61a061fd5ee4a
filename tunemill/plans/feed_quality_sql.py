"""DuckDB SQL equivalents of the `feed_quality` queries."""

from tunemill.sources.parsing_sql import PLAYS_CTE, parse_date_sql

PLAY_CLOCK_REPAIR = f"""
WITH {PLAYS_CTE},
readings AS (
    SELECT *, list_transform(
        if(play_hour BETWEEN 1 AND 12, [play_hour % 12, play_hour % 12 + 12], [play_hour]),
        lambda h: {parse_date_sql("play_date")} + to_hours(h) + to_minutes(try_cast(
            regexp_extract(play_time, ' (?:[01][0-9]|2[0-3]):([0-5][0-9])$', 1) AS INTEGER))
    ) AS choices
    FROM distinct_plays)
SELECT partition_id, msg_offset, listener,
    coalesce(list_max(list_filter(choices, lambda t: t <= received_at + INTERVAL 10 MINUTE)),
        choices[1]) AS played_at,
    floor((epoch_us(received_at) - epoch_us(played_at)) / 1e6)::BIGINT AS delay_seconds
FROM readings"""

HISTORY_KEY_COLLISIONS = f"""
WITH {PLAYS_CTE},
piles AS (
    SELECT play_date, count(*) AS pile,
        max(received_at) >= min(received_at) + INTERVAL 11 HOUR AS spans_half_a_day
    FROM original_plays GROUP BY listener, play_time, play_date)
SELECT play_date, sum(pile)::BIGINT AS plays, count(*) AS stored_keys,
    count(*) FILTER (pile > 1) AS shared_keys, sum(pile - 1)::BIGINT AS lost_plays,
    count(*) FILTER (spans_half_a_day) AS half_day_keys, max(pile) AS largest_pile
FROM piles GROUP BY play_date"""

FEED_OFFSET_AUDIT = """
WITH once AS (SELECT *, count(*) AS copies FROM play_messages GROUP BY ALL),
marked AS (
    SELECT *,
        coalesce(msg_offset - 1 - lag(msg_offset) OVER (
            PARTITION BY partition_id ORDER BY msg_offset), 0) AS gap,
        payload IS NOT NULL AND row_number() OVER (
            PARTITION BY payload ORDER BY received_at, partition_id, msg_offset) > 1 AS is_resent
    FROM once)
SELECT partition_id, count(*) AS messages, sum(copies - 1)::BIGINT AS repeated_rows,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets,
    max(gap) AS longest_gap, count(*) FILTER (is_resent) AS resent
FROM marked GROUP BY partition_id"""
