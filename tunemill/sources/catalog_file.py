"""Catalog CSV reader and writer. Columns are resolved by each file's header; extras are ignored."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    transform,
    when,
    zip_with,
)

from tunemill import files
from tunemill.functions.columns import evaluated_once
from tunemill.functions.csv_fields import split_fields, records, unquote
from tunemill.functions.numbers import parse_decimal, parse_integer
from tunemill.operators.joins import skew_join
from tunemill.operators.sizes import materialize_if_large
from tunemill.schemas import CATALOG_SCHEMA, SONG_SCHEMA
from tunemill.scratch import materialize
from tunemill.sources.quarantine import OK
from tunemill.sources.song_files import HEADER_TO_COLUMN, FILE_COLUMNS, COLUMN_TO_HEADER
from tunemill.sources.text_files import scan_lines, with_line_numbers

log = logging.getLogger(__name__)

SCANNED_LINE_COLUMNS = ["file", "split", "serial", "line_text"]
SONG_ID_SCHEMA = {"song_id": "bigint"}
COLUMNS_BY_TYPE = {
    dtype: [
        name
        for name, data_type in (FILE_COLUMNS | SONG_ID_SCHEMA).items()
        if data_type == dtype
    ]
    for dtype in ("string", "int", "float", "bigint")
}
# Marker file written to the catalog directory if any string value contains a line break.
MULTILINE_MARKER = "_MULTILINE"
SONGS_PER_FILE = 200_000
LINE_NUMBER_BITS = 40
# Spark's string representations of non-finite floats.
SPECIAL_FLOATS = ["NaN", "Infinity", "-Infinity"]


def parse_headers(first_lines: DataFrame) -> DataFrame:
    """Parse each file's header into column names.

    Returns `file`, the raw `header_text`, the parsed `header` and, in `lacking`, the required
    columns that are missing or duplicated.
    """
    header = col("header")
    names = transform(split_fields(col("line_text")), unquote)

    def is_missing_or_duplicated(column: Column) -> Column:
        return size(header) - size(array_remove(header, column)) != 1

    parsed = first_lines.select(
        "file", "line_text", evaluated_once(names).alias("header")
    )
    invalid_cols = F.filter(lit(list(FILE_COLUMNS)), is_missing_or_duplicated)
    return parsed.withColumn("lacking", invalid_cols).withColumnRenamed(
        "line_text", "header_text"
    )


def _parse_field(field: Column, data_type: str, exact: bool) -> Column:
    text = unquote(field)
    if data_type == "string":
        return when((field if exact else text) != "", text)
    if data_type == "float":
        non_finite = when(
            lit(exact) & text.isin(SPECIAL_FLOATS), text.try_cast("float")
        )
        return coalesce(parse_decimal(text, "float"), non_finite)
    return parse_integer(text, data_type)


def _column_layouts(headers: DataFrame) -> DataFrame:
    """Return the field count (`width`) and column indices by data type for each valid header."""

    def index_of(name: Column) -> Column:
        return array_position("header", name).cast("int") - 1

    indices = [
        transform(lit(names), index_of).alias(dtype)
        for dtype, names in COLUMNS_BY_TYPE.items()
    ]
    valid_headers = headers.where(size("lacking") == 0)
    return valid_headers.select(
        "file", "header_text", size("header").alias("width"), *indices
    )


def _parse_and_validate(
    lines_with_layout: DataFrame, keep_cols: Sequence[str], exact: bool
) -> DataFrame:
    """Parse and validate lines, returning `keep_cols`, a `verdict` and the typed catalog columns.

    With `exact`, everything `write_catalog_file` writes round-trips, including quoted empty
    strings, non-finite floats and `song_id`.
    """
    schema = FILE_COLUMNS | (SONG_ID_SCHEMA if exact else {})
    dtypes = list(dict.fromkeys(schema.values()))

    # Use one loop per type rather than one expression per column to keep the generated code small.
    def extract_fields(dtype: str) -> Column:
        return transform(dtype, lambda index: get("fields", index))

    def parse_values(dtype: str) -> Column:
        return transform(dtype, lambda field: _parse_field(field, dtype, exact))

    def is_parse_error(field: Column, value: Column) -> Column:
        return value.isNull() & ~field.isin("", '""')

    parse_errors = [
        zip_with(dtype, f"{dtype}_values", is_parse_error) for dtype in dtypes
    ]
    status = (
        when(col("width").isNull(), "bad_header")
        .when(size("fields") != col("width"), "bad_line")
        .when(array_contains(concat(*parse_errors), True), "bad_value")
        .otherwise(OK)
    )
    typed_cols = [
        get(f"{dtype}_values", COLUMNS_BY_TYPE[dtype].index(name)).alias(
            HEADER_TO_COLUMN.get(name, name)
        )
        for name, dtype in schema.items()
    ]
    return (
        lines_with_layout.withColumn(
            "fields", evaluated_once(split_fields(col("line_text")))
        )
        .withColumns({dtype: extract_fields(dtype) for dtype in dtypes})
        .withColumns({f"{dtype}_values": parse_values(dtype) for dtype in dtypes})
        .select(*keep_cols, status.alias("verdict"), *typed_cols)
    )


def validate_catalog_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each `line_text` using its file's header, adding a `verdict` and typed song columns.

    The verdict is 'bad_line' if the line is malformed or its field count differs from the header's,
    and 'bad_value' if a non-empty field cannot be parsed as its type. Empty fields become null.
    """
    lines_with_layout = skew_join(
        lines, materialize_if_large(_column_layouts(headers)), ["file"], "left"
    )
    return _parse_and_validate(lines_with_layout, lines.columns, exact=False)


def _scan_records(spark: SparkSession, path: str) -> DataFrame:
    whole_files = spark.read.text(path, wholetext=True)
    exploded = whole_files.select(
        "_metadata.file_path", lit(0), posexplode(records(col("value")))
    )
    return exploded.toDF(*SCANNED_LINE_COLUMNS)


def read_catalog_file(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read the catalog line by line so that large files can be split across tasks.

    A missing column raises an error. So does an invalid line, unless there is a `quarantine_path`
    to write it to. Empty lines are skipped. Missing `song_id` values are generated in file order.

    `multiline` allows line breaks in quoted fields and is enabled automatically for catalogs
    written with them. Each file is then read whole, and an invalid line always raises an error
    because an unbalanced quote could hide any number of records.
    """
    multiline = multiline or files.exists(spark, f"{path}/{MULTILINE_MARKER}")
    lines = (_scan_records if multiline else scan_lines)(spark, path)
    first_line = min_by("line_text", when(col("split") == 0, col("serial")))
    headers = parse_headers(lines.groupBy("file").agg(first_line.alias("line_text")))
    # Safe to broadcast: the layouts have one row per file, no more than Spark's own file listing.
    lines_with_layout = lines.join(broadcast(_column_layouts(headers)), "file", "left")
    is_skipped = col("line_text").isin("", col("header_text"))
    parsed = _parse_and_validate(
        lines_with_layout, [*SCANNED_LINE_COLUMNS, "header_text"], exact=True
    )
    parsed = parsed.withColumn(
        "verdict", when(is_skipped, None).otherwise(col("verdict"))
    )

    metrics = Observation()
    is_valid = col("verdict") == OK
    missing_ids = count_if(is_valid & isnull("song_id")).alias("unnumbered")
    parsed = materialize(
        parsed.observe(metrics, count_if(~is_valid).alias("bad"), missing_ids)
    )
    if any(metrics.get.values()):
        parsed = _with_song_ids(with_line_numbers(parsed))
    if metrics.get["bad"]:
        bad_lines = parsed.where(~is_valid).select(
            "file", "line_no", "line_text", "verdict"
        )
        _raise_or_quarantine(headers, bad_lines, None if multiline else quarantine_path)
    return parsed.where(is_valid).select(*CATALOG_SCHEMA)


def _raise_or_quarantine(
    headers: DataFrame, bad_lines: DataFrame, quarantine_path: str | None
) -> None:
    if bad_header := headers.where(size("lacking") > 0).orderBy("file").first():
        raise ValueError(
            f"the header of {bad_header.file} lacks {', '.join(bad_header.lacking)}"
        )
    first = bad_lines.orderBy("file", "line_no").first()
    message = f"{bad_lines.count()} bad catalog lines, first line {first.line_no} of {first.file}"
    if quarantine_path is None:
        raise ValueError(message)
    bad_lines.write.parquet(quarantine_path)
    log.warning("%s; they are in %s", message, quarantine_path)


def _with_song_ids(songs: DataFrame) -> DataFrame:
    """Fill null `song_id`s from file and line order. The global window has one row per file."""
    rank = row_number().over(Window.orderBy("file")).cast("bigint") - 1
    offsets = (
        songs.select("file")
        .distinct()
        .withColumn("start", rank * (1 << LINE_NUMBER_BITS))
    )
    joined = skew_join(songs, materialize_if_large(offsets), ["file"])
    return joined.withColumn(
        "song_id", coalesce("song_id", col("start") + col("line_no"))
    )


def write_catalog_file(songs: DataFrame, path: str) -> None:
    """Write songs as CSV readable by `read_catalog_file`, including `song_id` if present."""
    metrics = Observation()
    all_text = concat_ws(
        "", *[name for name, data_type in SONG_SCHEMA.items() if data_type == "string"]
    )
    observed = songs.observe(
        metrics, count_if(all_text.rlike(r"[\r\n]")).alias("line_breaks")
    )
    id_cols = ["song_id"] if "song_id" in songs.columns else []
    observed.select(*SONG_SCHEMA, *id_cols).withColumnsRenamed(
        COLUMN_TO_HEADER
    ).write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=SONGS_PER_FILE,
    ).csv(
        path
    )
    if metrics.get["line_breaks"]:
        files.create_text(songs.sparkSession, f"{path}/{MULTILINE_MARKER}", "")
