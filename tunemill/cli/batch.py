"""Batch commands for text files, chart files, song files and archived messages."""

from pyspark.sql import SparkSession

from tunemill.cli.output import show, show_counts
from tunemill.jobs.catalog_sources import build_catalog_from_charts, load_catalog_lines
from tunemill.jobs.chart_report import (
    run_chart_report,
    update_chart_stats,
    validate_chart_lines,
)
from tunemill.jobs.chart_table import load_chart_entries
from tunemill.jobs.messages import republish_untimed, validate_messages
from tunemill.jobs.song_files import load_song_lines, merge_catalog
from tunemill.jobs.word_count import run_word_count, update_word_counts
from tunemill.jobs.word_index import build_index, read_index
from tunemill.plans.words import preview_word_counts
from tunemill.sources.catalog_file import read_catalog_file, write_catalog_file
from tunemill.sources.tables import read_parquet
from tunemill.sources.text_files import read_delivered_lines, read_numbered_lines


def word_count(
    spark: SparkSession, texts: str, output: str, replace: bool = False
) -> None:
    """Count the words in text files and write them as sorted word<TAB>count lines.

    Shows the first 100. Fails if the output directory exists, unless --replace is given.
    """
    show(preview_word_counts(run_word_count(spark, texts, output, replace)))


def add_word_counts(spark: SparkSession, texts: str, table: str, progress: str) -> None:
    """Incrementally update a word count table from unprocessed text files."""
    update_word_counts(spark, texts, table, progress)


def index_books(spark: SparkSession, book_lines: str, index: str) -> None:
    """Build an inverted index of terms to books and lines from a Parquet table of lines."""
    build_index(read_parquet(spark, book_lines, "book_lines"), index)


def find_word(spark: SparkSession, index: str, word: str) -> None:
    """Show the books and lines that contain a word."""
    show(read_index(spark, index, word).orderBy("book_id"))


def chart_report(
    spark: SparkSession, charts: str, output: str, replace: bool = False
) -> None:
    """Report the most danceable song and the mean danceability per country and month.

    Reads chart CSV files, writes sorted text and shows its first 100 lines. Fails if the output
    directory exists, unless --replace is given.
    """
    run_chart_report(spark, charts, output, replace)


def add_chart_stats(
    spark: SparkSession, charts: str, table: str, progress: str
) -> None:
    """Incrementally update the monthly statistics table from unprocessed chart files."""
    update_chart_stats(spark, charts, table, progress)


def check_charts(spark: SparkSession, charts: str, output: str) -> None:
    """Validate chart lines for the report and quarantine skipped lines with the reason."""
    result = validate_chart_lines(read_delivered_lines(spark, charts), output)
    show_counts(result.with_verdicts(), "verdict")


def load_charts(spark: SparkSession, charts: str, table: str, quarantine: str) -> None:
    """Upsert chart files into the typed chart table; later deliveries replace earlier ones."""
    load_chart_entries(read_delivered_lines(spark, charts), table, quarantine)


def load_songs(spark: SparkSession, song_files: str, output: str) -> None:
    """Load song CSV files into a typed table and quarantine invalid lines."""
    result = load_song_lines(read_delivered_lines(spark, song_files), output)
    show_counts(result.with_verdicts(), "verdict")


def load_catalog(spark: SparkSession, catalog_files: str, output: str) -> None:
    """Load catalog CSV files by header name, regardless of column order.

    Invalid lines are quarantined. Files with missing columns are rejected and listed.
    """
    result, rejected_files = load_catalog_lines(
        read_numbered_lines(spark, catalog_files), output
    )
    show_counts(result.with_verdicts(), "verdict")
    show(rejected_files)


def catalog_from_charts(
    spark: SparkSession, charts: str, catalog: str, output: str
) -> None:
    """Write chart tracks as a catalog CSV and count those missing from an existing catalog."""
    lines = read_delivered_lines(spark, charts)
    songs = read_catalog_file(spark, catalog)
    show_counts(build_catalog_from_charts(lines, songs, output), "in_catalog")


def merge_songs(
    spark: SparkSession, catalog: str, song_files: str, output: str
) -> None:
    """Merge song CSVs with the catalog CSV and write songs.csv and songs.parquet to a directory."""
    songs = read_catalog_file(spark, catalog)
    lines = read_delivered_lines(spark, song_files)
    merged = merge_catalog(songs, lines, output)
    write_catalog_file(merged, f"{output}/songs.csv")
    show_counts(merged, "outcome")


def check_archive(spark: SparkSession, archive: str, output: str) -> None:
    """Decode archived feed messages into a table of plays and quarantine invalid messages."""
    result = validate_messages(read_parquet(spark, archive, "play_messages"), output)
    show_counts(result.with_verdicts(), "verdict")


def republish(spark: SparkSession, archive: str, topic: str) -> None:
    """Republish archived plays that lack a valid event time, using their arrival time instead.

    The topic is kafka://servers/topic or a directory.
    """
    published = republish_untimed(read_parquet(spark, archive, "play_messages"), topic)
    print(f"Published {published.count()} messages")


COMMANDS = [
    word_count,
    add_word_counts,
    index_books,
    find_word,
    chart_report,
    add_chart_stats,
    check_charts,
    load_charts,
    load_songs,
    load_catalog,
    catalog_from_charts,
    merge_songs,
    check_archive,
    republish,
]
