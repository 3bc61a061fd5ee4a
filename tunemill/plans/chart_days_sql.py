"""DuckDB SQL equivalents of the `chart_days` queries."""

from tunemill.sources.parsing_sql import DATED_PLAYS_CTE, ENTRIES_CTE

CHART_SONG_RUNS = f"""
WITH {ENTRIES_CTE},
starts AS (
    SELECT *, snapshot_date - 1 IS DISTINCT FROM lag(snapshot_date) OVER (
        PARTITION BY country, track_id ORDER BY snapshot_date) AS starts_run
    FROM last_entries),
runs AS (
    SELECT *, count_if(starts_run) OVER (
        PARTITION BY country, track_id ORDER BY snapshot_date) AS run
    FROM starts)
SELECT country, track_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    count(*)::INTEGER AS run_days, min(daily_rank) AS best_rank,
    first(snapshot_date ORDER BY daily_rank, snapshot_date) AS peak_date
FROM runs GROUP BY country, track_id, run"""

CHART_DAILY_MOVES = f"""
WITH {ENTRIES_CTE},
charts AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY country ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT country, snapshot_date FROM last_entries)),
earlier_entries AS (
    SELECT c.country, c.snapshot_date, track_id, daily_rank AS previous_rank
    FROM charts c JOIN last_entries e ON e.country = c.country AND e.snapshot_date = c.earlier),
debuts AS (SELECT country, track_id, min(snapshot_date) AS debut FROM last_entries GROUP BY ALL)
SELECT country, snapshot_date, track_id, daily_rank, previous_rank,
    CASE WHEN daily_rank IS NULL THEN 'out'
        WHEN previous_rank IS NULL THEN if(debut < snapshot_date, 'back', 'new')
        WHEN daily_rank < previous_rank THEN 'up'
        WHEN daily_rank > previous_rank THEN 'down' ELSE 'same' END AS movement
FROM last_entries FULL JOIN earlier_entries USING (country, snapshot_date, track_id)
JOIN debuts USING (country, track_id)"""

CHART_SONG_SPREAD = f"""
WITH {ENTRIES_CTE},
debuts AS (SELECT track_id, country, min(snapshot_date) AS debut FROM entries GROUP BY ALL),
national_debuts AS (
    SELECT *, min(debut) OVER (PARTITION BY track_id) AS first_date
    FROM debuts WHERE country <> 'GLOBAL')
SELECT n.track_id, first_date, first(n.country ORDER BY n.debut, n.country) AS first_country,
    count(*) AS countries, count(*) FILTER (n.debut <= first_date + 7) AS countries_in_week,
    (max(n.debut) - first_date)::INTEGER AS days_to_last,
    (min(g.debut) - first_date)::INTEGER AS days_to_global
FROM national_debuts n LEFT JOIN debuts g ON g.track_id = n.track_id AND g.country = 'GLOBAL'
GROUP BY n.track_id, first_date"""

CHART_DELIVERY_AUDIT = f"""
WITH {ENTRIES_CTE},
expected AS (
    SELECT country, unnest(generate_series(
        min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM entries GROUP BY country),
charts AS (
    SELECT country, snapshot_date, max(files) AS deliveries,
        max(daily_rank) - count(DISTINCT daily_rank) FILTER (daily_rank > 0) AS missing_ranks,
        greatest(min(delivered_at)::DATE - snapshot_date - 1, 0)::INTEGER AS days_late
    FROM (
        SELECT *, count(DISTINCT file_id) OVER (
            PARTITION BY country, snapshot_date, track_id) AS files
        FROM entries)
    GROUP BY country, snapshot_date)
SELECT country, snapshot_date, coalesce(deliveries, 0) AS deliveries, missing_ranks, days_late
FROM expected LEFT JOIN charts USING (country, snapshot_date)
WHERE deliveries IS DISTINCT FROM 1 OR missing_ranks > 0 OR days_late > 0"""

SONG_PLAYS_WITH_CHART_RANK = f"""
WITH {ENTRIES_CTE}, {DATED_PLAYS_CTE},
days AS (
    SELECT song, play_day, count(*) AS plays FROM dated_plays WHERE song IS NOT NULL GROUP BY ALL)
SELECT d.*, snapshot_date AS chart_date, daily_rank AS chart_rank
FROM days d LEFT JOIN last_entries e ON e.song = d.song AND country = 'GLOBAL'
    AND snapshot_date BETWEEN play_day - 30 AND play_day
QUALIFY row_number() OVER (
    PARTITION BY d.song, play_day ORDER BY snapshot_date DESC, daily_rank) = 1"""
