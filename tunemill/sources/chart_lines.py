"""Two parsers for the daily chart files.

The *report parser* is lenient: it extracts four fields by position from any line that has them.
It defines the input of the monthly danceability report. The *entry parser* is strict: it accepts
only complete, correctly quoted lines, and feeds the typed chart table and the daily analyses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    length,
    lit,
    replace,
    size,
    struct,
    trim,
    when,
)

from tunemill.functions.columns import evaluated_once
from tunemill.functions.csv_fields import (
    extract_quoted_fields,
    extract_raw_fields,
    unescape,
)
from tunemill.functions.numbers import parse_decimal, parse_integer
from tunemill.functions.text import drop_ends, is_blank, trim_controls
from tunemill.functions.times import real_date
from tunemill.operators.ranking import keep_latest
from tunemill.schemas import DELIVERY_ORDER
from tunemill.sources.quarantine import OK

# The fields of a chart line, in file order.
CHART_FIELDS = """
    track_id name artists daily_rank streams saves country snapshot_date popularity is_explicit
    duration_ms album_name album_release_date danceability energy key loudness mode speechiness
    acousticness instrumentalness liveness valence tempo time_signature
""".split()
# Default for lines with a blank country, which belong to the worldwide chart.
WORLDWIDE = "GLOBAL"

REPORT_FIELDS = ["name", "country", "snapshot_date", "danceability"]
REPORT_COLUMNS = ["song", "country", "chart_year", "chart_month", "danceability"]
REPORT_DECIMALS = 6

ENTRY_FIELDS = ["track_id", "name", "artists", "daily_rank", "country", "snapshot_date"]
ENTRY_KEY = ["country", "snapshot_date", "track_id"]
DEFAULT_NUMERIC_FIELDS = ("danceability",)
RANK_PATTERN = r"\A[0-9]{1,9}\z"


def _locate_fields(field_names: Sequence[str]) -> tuple[list[int], dict[str, Column]]:
    """Return the fields' positions in a line and a map from name to element of the `fields` array."""
    positions = sorted({CHART_FIELDS.index(name) for name in field_names})
    field_columns = {
        CHART_FIELDS[p]: get("fields", index) for index, p in enumerate(positions)
    }
    return positions, field_columns


def validate_report_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` and add `verdict` and `REPORT_COLUMNS`, valid only when the verdict is ok.

    To match the song names in published reports, each field's first and last characters are
    stripped even if they are not quotes, doubled quotes stay escaped, and `#` is removed from song
    names. Headers need no special handling, since their year and danceability are not numeric.
    """
    positions, field_columns = _locate_fields(REPORT_FIELDS)
    song = drop_ends(replace(trim_controls(field_columns["name"]), lit("#")))
    country = drop_ends(trim_controls(field_columns["country"]))
    date_text = drop_ends(field_columns["snapshot_date"])
    danceability_text = trim_controls(drop_ends(field_columns["danceability"]))
    numbers = struct(
        parse_integer(date_text.substr(1, 4)).alias("chart_year"),
        when(length(date_text) >= 7, parse_integer(date_text.substr(6, 2))).alias(
            "chart_month"
        ),
        F.round(parse_decimal(danceability_text), REPORT_DECIMALS).alias(
            "danceability"
        ),
    )
    year, month, danceability = (col("numbers")[name] for name in REPORT_COLUMNS[2:])
    verdict = (
        when(size("fields") == 0, "short")
        .when(is_blank(date_text), "no_date")
        .when(danceability_text == "", "no_danceability")
        .when(year.isNull() | month.isNull() | danceability.isNull(), "bad_number")
        .otherwise(OK)
    )
    return (
        lines.withColumn(
            "fields", evaluated_once(extract_raw_fields(col("line_text"), positions))
        )
        .withColumn("numbers", evaluated_once(numbers))
        .select(
            *lines.columns,
            verdict.alias("verdict"),
            song.alias("song"),
            when(is_blank(country), WORLDWIDE).otherwise(country).alias("country"),
            "numbers.*",
        )
    )


def report_rows(lines: DataFrame) -> DataFrame:
    """Return the valid rows for the monthly report, including duplicates."""
    return (
        validate_report_lines(lines).where(col("verdict") == OK).select(*REPORT_COLUMNS)
    )


def validate_entries(
    lines: DataFrame,
    numbers: Sequence[str] = DEFAULT_NUMERIC_FIELDS,
    raw: Sequence[str] = (),
) -> DataFrame:
    """Parse `line_text` and add `verdict` and the typed entry columns.

    A valid entry has exactly 25 quoted fields, a valid date and a rank of up to nine digits. Text
    is not trimmed. Fields listed in `numbers` are also parsed, and are null unless finite.
    Fields listed in `raw` are returned in a `raw` array column, without applying `unescape`.
    """
    positions, field_columns = _locate_fields([*ENTRY_FIELDS, *numbers, *raw])
    rank_text = field_columns["daily_rank"]
    date_and_rank = struct(
        real_date(field_columns["snapshot_date"]).alias("snapshot_date"),
        when(rank_text.rlike(RANK_PATTERN), rank_text.try_cast("int")).alias(
            "daily_rank"
        ),
    )
    verdict = (
        when(size("fields") == 0, "bad_fields")
        .when(col("placing.snapshot_date").isNull(), "bad_date")
        .when(col("placing.daily_rank").isNull(), "bad_rank")
        .otherwise(OK)
    )
    country = unescape(field_columns["country"])
    fields = extract_quoted_fields(col("line_text"), positions, len(CHART_FIELDS))
    return (
        lines.withColumn("fields", evaluated_once(fields))
        .withColumn("placing", evaluated_once(date_and_rank))
        .select(
            *lines.columns,
            verdict.alias("verdict"),
            when(trim(country) == "", WORLDWIDE).otherwise(country).alias("country"),
            unescape(field_columns["track_id"]).alias("track_id"),
            unescape(field_columns["name"]).alias("song"),
            unescape(field_columns["artists"]).alias("artists"),
            "placing.*",
            *[parse_decimal(field_columns[name]).alias(name) for name in numbers],
            *(
                [array(*[field_columns[name] for name in raw]).alias("raw")]
                if raw
                else []
            ),
        )
    )


def all_entries(
    lines: DataFrame, numbers: Sequence[str] = DEFAULT_NUMERIC_FIELDS
) -> DataFrame:
    """Return all valid entries, including duplicate and superseded ones."""
    return (
        validate_entries(lines, numbers)
        .where(col("verdict") == OK)
        .drop("verdict", "line_text")
    )


def current_entries(
    lines: DataFrame, numbers: Sequence[str] = DEFAULT_NUMERIC_FIELDS
) -> DataFrame:
    """Return the most recently delivered entry for each country, date and track."""
    return keep_latest(all_entries(lines, numbers), ENTRY_KEY, DELIVERY_ORDER)
