"""Jobs that ingest delivered song files and merge them into the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tunemill.schemas import CATALOG_SCHEMA, DELIVERY_ORDER, LINE_KEY, SONG_SCHEMA
from tunemill.scratch import scratch_path, write_table
from tunemill.sources.quarantine import OK, ValidationResult, write_validated_rows
from tunemill.sources.song_files import validate_song_lines
from tunemill.sources.tables import read_in_parallel, read_table

SONG_NATURAL_KEY = ["song_name", "artists", "album_name"]


def load_song_lines(lines: DataFrame, output_path: str) -> ValidationResult:
    """Write valid lines to a typed table with the catalog's column names; quarantine the rest."""
    validated = validate_song_lines(lines)
    return write_validated_rows(
        validated, LINE_KEY, list(SONG_SCHEMA), "line_text", output_path
    )


def _load_named_songs(lines: DataFrame, path: str) -> DataFrame:
    is_missing_name = (col("verdict") == OK) & col("song_name").isNull()
    verdict = when(is_missing_name, "no_name").otherwise(col("verdict"))
    validated = validate_song_lines(lines).withColumn("verdict", verdict)
    return write_validated_rows(
        validated, DELIVERY_ORDER, list(SONG_SCHEMA), "line_text", path
    ).accepted


def merge_catalog(songs: DataFrame, lines: DataFrame, output_path: str) -> DataFrame:
    """Write a merged catalog, one row per name, artists and album, to `output_path/songs.parquet`.

    The latest delivered version of a song replaces the entire existing row but keeps its `song_id`.
    New songs get IDs after the existing ones, in delivery order. `outcome` records the merge action.
    Validated lines are written to `output_path/delivery`, with invalid lines and those missing a
    song name quarantined.
    """
    delivered = _load_named_songs(lines, f"{output_path}/delivery")
    outcome = (
        when(col("song_id").isNull(), "inserted")
        .when(col("latest.line_no").isNull(), "kept")
        .otherwise("replaced")
    )
    # Existing rows have null delivery columns, which sort first, so delivered rows take precedence.
    latest = max_by(
        struct(*SONG_SCHEMA, *DELIVERY_ORDER), struct(*DELIVERY_ORDER, "song_id")
    )
    merged = (
        songs.where(col("song_name").isNotNull())
        .unionByName(delivered, allowMissingColumns=True)
        .groupBy(*SONG_NATURAL_KEY)
        .agg(latest.alias("latest"), F.max("song_id").alias("song_id"))
        .select("song_id", "latest.*", outcome.alias("outcome"))
    )
    max_id = songs.agg(coalesce(F.max("song_id"), lit(0))).scalar()
    is_new = col("song_id").isNull()
    new_songs = merged.where(is_new).orderBy(*DELIVERY_ORDER)
    inserts = new_songs.withColumn(
        "song_id", max_id + 1 + monotonically_increasing_id()
    )
    catalog = merged.where(~is_new).union(inserts).select(*CATALOG_SCHEMA, "outcome")
    return write_table(catalog, f"{output_path}/songs.parquet")


def song_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered song files and return the valid rows as a typed table."""
    lines = read_in_parallel(spark, data_dir, "song_lines")
    return load_song_lines(lines, scratch_path(spark, "song-files")).accepted


def song_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered song files into the catalog and return each song with its outcome."""
    songs = read_table(spark, data_dir, "songs")
    lines = read_in_parallel(spark, data_dir, "song_lines")
    return merge_catalog(songs, lines, scratch_path(spark, "catalog")).drop("song_id")
