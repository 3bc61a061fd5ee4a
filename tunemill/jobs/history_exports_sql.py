"""DuckDB SQL equivalents of the `history_exports` queries."""

from tunemill.jobs.history_exports import EXAMPLE_HOUR
from tunemill.jobs.history_table_sql import HISTORY_COLUMNS
from tunemill.plans.history_sql import MEAN_AGGREGATES

LISTENER_HOUR_FILTER = "listener = '{}' AND play_date = '{}' AND play_hour = {}".format(
    *EXAMPLE_HOUR
)

HISTORY_SONGS_AT_HOUR = f"""
SELECT row_number() OVER (ORDER BY play_time DESC)::INTEGER AS place, song
FROM listening_history WHERE {LISTENER_HOUR_FILTER}"""

HISTORY_MEANS_AT_HOUR = f"""
SELECT listener, play_date, play_hour, {MEAN_AGGREGATES}
FROM listening_history WHERE {LISTENER_HOUR_FILTER} GROUP BY ALL"""

HISTORY_SAMPLE = f"""
SELECT {HISTORY_COLUMNS} FROM listening_history
ORDER BY listener, play_date, play_hour, play_time DESC LIMIT 50"""
