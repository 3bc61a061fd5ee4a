"""Date and time helpers. Timestamps are UTC `timestamp_ntz`, regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    format_string,
    minute,
    month,
    second,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
    year,
)

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds for timestamp arithmetic and duration comparisons."""
    return expr(f"INTERVAL '{count}' SECOND")


def minutes(count: int) -> Column:
    """Return an interval of `count` minutes."""
    return seconds(60 * count)


def hours(count: int) -> Column:
    """Return an interval of `count` hours."""
    return minutes(60 * count)


def interval_to_seconds(interval: Column) -> Column:
    """Convert a timestamp difference to an exact decimal number of seconds."""
    return interval.cast("decimal(18,6)")


def real_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` calendar date, returning null for invalid input."""
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def month_number(date: Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(date) * 12 + month(date)


def time_slot(timestamp: Column, slot_seconds: int) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the Unix epoch."""
    days = unix_date(timestamp.cast("date")).cast("bigint")
    epoch_seconds = (
        (days * 24 + F.hour(timestamp)) * 60 + minute(timestamp)
    ) * 60 + second(timestamp)
    return floor(epoch_seconds / slot_seconds)


def slot_start(timestamp: Column, slot_seconds: int) -> Column:
    """Round the timestamp down to a multiple of `slot_seconds`."""
    return _epoch() + seconds(slot_seconds) * time_slot(timestamp, slot_seconds)


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to the time-zone-aware type that watermarks require."""
    return timestamp_seconds(interval_to_seconds(timestamp - _epoch()))


def from_instant(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to `timestamp_ntz` in UTC."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * unix_micros(instant)


def twelve_hour_text(timestamp: Column) -> Column:
    """Format a timestamp for the feed: `yyyy-MM-dd hh:mm` with hours 01 to 12 and no AM or PM."""
    date_str = timestamp.cast("date").cast("string")
    hour = (F.hour(timestamp) + 11) % 12 + 1
    return format_string("%s %02d:%02d", date_str, hour, minute(timestamp))
