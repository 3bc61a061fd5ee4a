"""Line-by-line parsing and validation of song CSV files, which have a fixed column order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    get,
    size,
    transform,
    when,
)

from tunemill.functions.columns import evaluated_once
from tunemill.functions.csv_fields import unescape, extract_well_formed_fields
from tunemill.functions.numbers import parse_decimal, parse_integer
from tunemill.schemas import SONG_SCHEMA
from tunemill.sources.quarantine import OK

# CSV headers whose catalog columns have a different name.
HEADER_TO_COLUMN = {"name": "song_name", "key": "musical_key", "mode": "musical_mode"}
COLUMN_TO_HEADER = {column: header for header, column in HEADER_TO_COLUMN.items()}
FILE_COLUMNS = {
    COLUMN_TO_HEADER.get(column, column): data_type
    for column, data_type in SONG_SCHEMA.items()
}

FIELD_PARSERS = {
    "string": lambda text: when(text != "", unescape(text)),
    "int": lambda text: parse_integer(text, "int"),
    "float": lambda text: parse_decimal(text, "float"),
}


def with_song_fields(lines: DataFrame) -> DataFrame:
    """Add a `fields` array with the 16 values in `line_text`, empty if the line is malformed."""
    fields = extract_well_formed_fields(col("line_text"), len(SONG_SCHEMA))
    return lines.withColumn("fields", evaluated_once(fields))


def validate_song_lines(lines: DataFrame) -> DataFrame:
    """Skip each file's header and add `verdict` and the typed song columns to the remaining lines.

    Empty fields become null, whether quoted or not. All others must parse as their column's type.
    """
    # Using one transform per type instead of one expression per column keeps the generated code
    # small enough for the JVM to compile.
    parsed_arrays, typed_columns = {}, {}
    for data_type, parser in FIELD_PARSERS.items():
        names = [name for name in FILE_COLUMNS if FILE_COLUMNS[name] == data_type]
        raw_values = array(
            *[get("fields", list(FILE_COLUMNS).index(name)) for name in names]
        )
        parsed_arrays[f"{data_type}s"] = transform(raw_values, parser)
        typed_columns |= {
            name: get(f"{data_type}s", index) for index, name in enumerate(names)
        }
    parsed_count = sum(size(array_compact(name)) for name in parsed_arrays)
    verdict = (
        when(size("fields") == 0, "bad_fields")
        .when(parsed_count < size(array_remove("fields", "")), "bad_number")
        .otherwise(OK)
    )
    return (
        with_song_fields(lines.where(col("line_no") != 1))
        .withColumns(parsed_arrays)
        .withColumns({"verdict": verdict, **typed_columns})
        .withColumnsRenamed(HEADER_TO_COLUMN)
        .select(*lines.columns, "verdict", *SONG_SCHEMA)
    )
