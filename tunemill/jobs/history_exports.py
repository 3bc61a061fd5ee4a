"""Point lookups and samples of the listening history, exported as text files."""

from pyspark.sql import DataFrame, SparkSession

from tunemill.plans.history import (
    SAMPLE_ROWS,
    preview_history,
    key_order,
    means_at_hour,
    songs_at_hour,
)
from tunemill.schemas import LISTENER_HOUR_KEY
from tunemill.scratch import scratch_path
from tunemill.sources.tables import read_table
from tunemill.sources.text_files import export_text

# The (listener, date, hour) key used by the predefined lookups.
EXAMPLE_HOUR = ("Orvaneth Quilbrask", "2024-03-03", 10)


def export_songs(
    history: DataFrame, listener: str, date: str, hour: int, path: str | None
) -> DataFrame:
    """Return a listener's songs for one hour, exporting them to `path` if given."""
    return export_text(songs_at_hour(history, listener, date, hour), ["place"], path)


def export_means(
    history: DataFrame, listener: str, date: str, hour: int, path: str | None
) -> DataFrame:
    """Return a listener's mean audio features for one hour, exporting them to `path` if given."""
    return export_text(
        means_at_hour(history, listener, date, hour), LISTENER_HOUR_KEY, path
    )


def export_sample(
    history: DataFrame, path: str | None, num_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first `num_rows` rows in key order, exporting them to `path` if given."""
    return export_text(preview_history(history, num_rows), key_order(), path)


def history_songs_at_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the songs a listener played during one hour of one day, latest first."""
    history = read_table(spark, data_dir, "listening_history")
    return export_songs(history, *EXAMPLE_HOUR, scratch_path(spark, "songs"))


def history_means_at_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mean danceability, tempo and acousticness for one listener and hour."""
    history = read_table(spark, data_dir, "listening_history")
    return export_means(history, *EXAMPLE_HOUR, scratch_path(spark, "means"))


def history_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first 50 history rows in key order, with all columns."""
    history = read_table(spark, data_dir, "listening_history")
    return export_sample(history, scratch_path(spark, "sample"))
