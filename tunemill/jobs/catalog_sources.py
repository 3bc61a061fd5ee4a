"""Build a song catalog from CSV files with any column order, or from the daily charts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, size, struct, when

from tunemill.operators.joins import skew_join
from tunemill.operators.sizes import materialize_if_large
from tunemill.schemas import DELIVERY_ORDER, SONG_SCHEMA
from tunemill.scratch import materialize, scratch_path, write_table
from tunemill.sources.catalog_file import (
    validate_catalog_lines,
    parse_headers,
    write_catalog_file,
)
from tunemill.sources.chart_lines import validate_entries
from tunemill.sources.quarantine import OK, ValidationResult, write_validated_rows
from tunemill.sources.song_files import HEADER_TO_COLUMN, FIELD_PARSERS, FILE_COLUMNS
from tunemill.sources.tables import read_in_parallel, read_table


def load_catalog_lines(
    lines: DataFrame, output_path: str
) -> tuple[ValidationResult, DataFrame]:
    """Load `(file, line_no, line_text)` rows using each file's header, regardless of column order.

    Writes typed songs and quarantined lines to the `lines` subdirectory, and each `file` with an
    invalid header to `refused`, with its missing columns in `lacking`. Returns both results.
    """
    headers = materialize(parse_headers(lines.where("line_no = 1")))
    validated = validate_catalog_lines(lines.where("line_no > 1"), headers)
    key_columns = ["file", "line_no"]
    result = write_validated_rows(
        validated, key_columns, list(SONG_SCHEMA), "line_text", f"{output_path}/lines"
    )
    missing_columns = coalesce("lacking", lit(list(FILE_COLUMNS))).alias("lacking")
    all_files = lines.select("file").distinct().join(headers, "file", "left")
    rejected_files = all_files.select("file", missing_columns).where(
        size("lacking") > 0
    )
    return result, write_table(rejected_files, f"{output_path}/refused")


def extract_chart_tracks(lines: DataFrame) -> DataFrame:
    """Return one catalog row per `track_id` with the latest non-null value of each column.

    Entries are ordered by snapshot date, then delivery. A later null never overwrites a value.
    """
    entries = validate_entries(lines, numbers=(), raw=list(FILE_COLUMNS))
    parsed_columns = [
        FIELD_PARSERS[data_type](col("raw")[index]).alias(
            HEADER_TO_COLUMN.get(name, name)
        )
        for index, (name, data_type) in enumerate(FILE_COLUMNS.items())
    ]
    sort_key = struct("snapshot_date", *DELIVERY_ORDER).alias("order")

    def get_latest_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), col("order"))).alias(name)

    parsed = entries.where(col("verdict") == OK).select(
        "track_id", sort_key, *parsed_columns
    )
    return parsed.groupBy("track_id").agg(*map(get_latest_non_null, SONG_SCHEMA))


def build_catalog_from_charts(
    lines: DataFrame, songs: DataFrame, output_path: str
) -> DataFrame:
    """Write chart tracks as a catalog file and return them, flagged `in_catalog` by song name."""
    tracks = materialize(extract_chart_tracks(lines))
    write_catalog_file(tracks.orderBy("track_id"), output_path)
    catalog_names = songs.select("song_name", lit(True).alias("in_catalog")).distinct()
    flagged = skew_join(
        tracks, materialize_if_large(catalog_names), ["song_name"], "left"
    ).fillna(False, ["in_catalog"])
    return flagged.select("track_id", *SONG_SCHEMA, "in_catalog")


def catalog_from_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every chart track with its latest attributes and an `in_catalog` flag."""
    lines = read_in_parallel(spark, data_dir, "chart_lines")
    songs = read_table(spark, data_dir, "songs")
    return build_catalog_from_charts(lines, songs, scratch_path(spark, "charted-songs"))
