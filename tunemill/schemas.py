"""Schemas of the tables that the library reads and writes."""

from collections.abc import Mapping

AUDIO_FEATURES = {
    "danceability": "float",
    "energy": "float",
    "musical_key": "int",
    "loudness": "float",
    "musical_mode": "float",
    "speechiness": "float",
    "acousticness": "float",
    "instrumentalness": "float",
    "liveness": "float",
    "valence": "float",
    "tempo": "float",
}
SONG_DETAILS = {
    "artists": "string",
    "duration_ms": "int",
    "album_name": "string",
    "album_release_date": "string",
    **AUDIO_FEATURES,
}
SONG_SCHEMA = {"song_name": "string", **SONG_DETAILS}
CATALOG_SCHEMA = {"song_id": "bigint", **SONG_SCHEMA}

MESSAGE_SCHEMA = {
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "binary",
}
MESSAGE_KEY = ["partition_id", "msg_offset"]
MESSAGE_ORDER = ["received_at", *MESSAGE_KEY]

PLAY_SCHEMA = {
    "play_id": "bigint",
    "listener": "string",
    "song": "string",
    "play_time": "string",
    "play_hour": "int",
    "play_date": "string",
}
HISTORY_SCHEMA = {**PLAY_SCHEMA, **SONG_DETAILS}
LISTENER_HOUR_KEY = ["listener", "play_date", "play_hour"]
HISTORY_KEY = [*LISTENER_HOUR_KEY, "play_time"]

DELIVERED_LINE_SCHEMA = {
    "file_id": "bigint",
    "line_no": "bigint",
    "delivered_at": "timestamp_ntz",
    "line_text": "string",
}
LINE_KEY = ["file_id", "line_no"]
DELIVERY_ORDER = ["delivered_at", *LINE_KEY]

TABLE_SCHEMAS = {
    "book_lines": {
        "book_id": "bigint",
        "byte_offset": "bigint",
        "uploaded_at": "timestamp_ntz",
        "line_text": "string",
    },
    "documents": {"doc_id": "bigint", "text": "string", "lang": "string"},
    "chart_lines": DELIVERED_LINE_SCHEMA,
    "songs": CATALOG_SCHEMA,
    "song_lines": DELIVERED_LINE_SCHEMA,
    "play_messages": MESSAGE_SCHEMA,
    "listening_history": {**HISTORY_SCHEMA, "written_at": "timestamp_ntz"},
    "history_requests": {
        "request_id": "bigint",
        "listener": "string",
        "play_date": "string",
        "play_hour": "int",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
