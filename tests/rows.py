"""Builders for test input rows. All names, songs and messages in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta

from tunemill.sources.chart_lines import CHART_FIELDS
from tunemill.sources.song_files import FILE_COLUMNS

START_TIME = datetime(2024, 3, 9, 23, 0)
CHART_HEADER = ",".join(CHART_FIELDS)
SONG_HEADER = ",".join(FILE_COLUMNS)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return `START_TIME` plus the given offset."""
    return START_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def make_book_rows(
    book_id: int, lines: Iterable[str], uploaded_at=START_TIME, line_bytes=100
) -> list[dict]:
    """Build one row per line of a book."""
    common_fields = {"book_id": book_id, "uploaded_at": uploaded_at}
    return [
        {**common_fields, "byte_offset": index * line_bytes, "line_text": line}
        for index, line in enumerate(lines)
    ]


def make_file_rows(
    file_id: int, lines: Iterable[str], delivered_at=START_TIME
) -> list[dict]:
    """Build one row per line of a chart or song file."""
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "delivered_at": delivered_at,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def make_chart_line(
    name="Tune", danceability="0.5", country="US", date="2024-01-05", **fields
) -> str:
    """Build a correctly quoted chart CSV line. Unspecified fields default to 1."""
    fields.update(
        name=name, danceability=danceability, country=country, snapshot_date=date
    )
    escaped_values = [
        str(fields.get(field, 1)).replace('"', '""') for field in CHART_FIELDS
    ]
    return ",".join(f'"{value}"' for value in escaped_values)


def make_song_line(name="Tune", **fields) -> str:
    """Build a song CSV line without quoting or escaping. Unspecified fields are empty."""
    return ",".join(
        str({"name": name, **fields}.get(column, "")) for column in FILE_COLUMNS
    )


def song(song_id: int, name: str | None, **fields) -> dict:
    """Build a song catalog row."""
    return {"song_id": song_id, "song_name": name, **fields}


def make_payload(name="Ann", song="Tune", time="2024-03-09 11:00", **fields) -> bytes:
    """Build the JSON payload of a play message."""
    return json.dumps(
        {"id": 1, "name": name, "song": song, "time": time, **fields}
    ).encode()


def make_message_row(
    offset: int, payload: bytes | None, received_at=START_TIME, partition=0
) -> dict:
    """Build a `play_messages` row."""
    position = {"partition_id": partition, "msg_offset": offset}
    return {**position, "received_at": received_at, "payload": payload}


def make_history_row(
    listener: str, song: str | None, time: str, written_at=START_TIME, **fields
) -> dict:
    """Build a `listening_history` row, deriving its date and hour from `time`."""
    play_date, time_of_day = time.split(" ")
    key = {
        "listener": listener,
        "play_date": play_date,
        "play_hour": int(time_of_day[:2]),
        "play_time": time,
    }
    return {**key, "song": song, "written_at": written_at, **fields}
