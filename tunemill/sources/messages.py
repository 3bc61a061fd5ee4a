"""The feed's message format: a UTF-8 JSON object with `id`, `name`, `song` and `time`."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    to_json,
    try_validate_utf8,
    when,
)

from tunemill.functions.columns import evaluated_once
from tunemill.operators.ranking import keep_first
from tunemill.schemas import MESSAGE_KEY, MESSAGE_ORDER
from tunemill.sources.quarantine import OK

# Maps message fields, in serialization order, to column names.
MESSAGE_FIELDS = {
    "id": "play_id",
    "name": "listener",
    "song": "song",
    "time": "play_time",
}
VALID_TIME_PATTERN = r"\A[^ ]*+ [0-9]{2}[^ ]*+\z"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
NEXT_NUMERIC_FIELD_PATTERN = (
    rf'\G((?:[^":]++|{JSON_STRING}|:(?!\s*+{JSON_NUMBER}))*+:\s*+)({JSON_NUMBER})'
)
# Randomly generated per process to avoid collisions with payloads. It never appears in output.
SENTINEL = f"#{secrets.token_hex(10)}"


def _with_parsed_fields(messages: DataFrame, text_fields: Sequence[str]) -> DataFrame:
    """Add `is_object`, plus `play_id` and the `text_fields` columns (null for non-object payloads).

    `from_json` ignores trailing content and reformats numbers. The payload is therefore wrapped in
    an array and accepted only if the next element contains `SENTINEL`. Numbers are wrapped in
    quotes and sentinels, which preserves their original text and distinguishes 7 from "7".
    """
    fields_ddl = ", ".join(
        f"{field}: string" for field in ["id", *text_fields, "end_mark"]
    )
    schema = f"bodies array<struct<{fields_ddl}>>, damage string"
    payload_text = try_validate_utf8(col("payload").cast("string"))
    tagged_json = regexp_replace(
        payload_text, NEXT_NUMERIC_FIELD_PATTERN, f'$1"{SENTINEL}$2{SENTINEL}"'
    )
    envelope_json = concat(
        lit('{"bodies":['), tagged_json, lit(f',{{"end_mark":"{SENTINEL}"}}]}}')
    )
    bodies = col("envelope.bodies")
    has_end_sentinel = (size(bodies) == 2) & (get(bodies, 1)["end_mark"] == SENTINEL)
    body = when(col("envelope.damage").isNull() & has_end_sentinel, get(bodies, 0))

    def extract_text_field(field: str) -> Column:
        value = col("body")[field]
        untagged = regexp_replace(value, f'"?{SENTINEL}"?', "")
        return (
            when(value.contains(SENTINEL), untagged)
            .otherwise(value)
            .alias(MESSAGE_FIELDS[field])
        )

    id_text = when(
        col("body.id").startswith(SENTINEL), replace("body.id", lit(SENTINEL))
    )
    return (
        messages.withColumn(
            "envelope",
            evaluated_once(from_json(envelope_json, schema, STRICT_JSON_OPTIONS)),
        )
        .withColumn("body", body)
        .select(
            *messages.columns,
            col("body").isNotNull().alias("is_object"),
            id_text.try_cast("int").cast("bigint").alias("play_id"),
            *map(extract_text_field, text_fields),
        )
    )


def has_valid_play_time() -> Column:
    """Check that `play_time` splits into date and hour: exactly one space, followed by two digits."""
    return coalesce(col("play_time").rlike(VALID_TIME_PATTERN), lit(False))


def check_messages(messages: DataFrame) -> DataFrame:
    """Validate messages, adding `verdict` and the play columns, populated where they can be parsed.

    Date and hour are extracted from the time string without calendar validation. Producers use a
    12-hour clock, so the hour is only a label and cannot be used for ordering.
    """
    play_time = col("play_time")
    verdict = (
        when(coalesce(length("payload"), lit(0)) == 0, "no_payload")
        .when(~col("is_object"), "not_object")
        .when(
            col("listener").isNull() | col("song").isNull() | play_time.isNull(),
            "missing_field",
        )
        .when(~has_valid_play_time(), "bad_time")
        .otherwise(OK)
    )
    derived_columns = {
        "play_hour": substring_index(play_time, " ", -1).substr(1, 2).try_cast("int"),
        "play_date": substring_index(play_time, " ", 1),
        "verdict": verdict,
    }
    return (
        _with_parsed_fields(messages, ["name", "song", "time"])
        .withColumns(derived_columns)
        .drop("is_object")
    )


def parse_plays(messages: DataFrame) -> DataFrame:
    """Return one play per valid message, without deduplicating redeliveries."""
    return (
        check_messages(messages).where(col("verdict") == OK).drop("verdict", "payload")
    )


def parse_distinct_plays(messages: DataFrame, *columns: str) -> DataFrame:
    """Return `MESSAGE_KEY` and the given columns of each play, deduplicating broker redeliveries."""
    return parse_plays(messages).select(*MESSAGE_KEY, *columns).distinct()


def deduplicate_payloads(messages: DataFrame) -> DataFrame:
    """Keep the earliest message for each non-null payload; later ones are producer retries."""
    return keep_first(
        messages.where(col("payload").isNotNull()), ["payload"], MESSAGE_ORDER
    )


def parse_original_plays(messages: DataFrame) -> DataFrame:
    """Return plays with both broker redeliveries and producer retries removed."""
    return parse_plays(deduplicate_payloads(messages))


def check_records(messages: DataFrame) -> DataFrame:
    """Add `play_id`, `listener`, `song` and an `is_record` flag, true if all three are non-null."""
    is_record = expr(
        "play_id IS NOT NULL AND listener IS NOT NULL AND song IS NOT NULL"
    )
    return _with_parsed_fields(messages, ["name", "song"]).withColumn(
        "is_record", is_record
    )


def encode_plays(plays: DataFrame) -> DataFrame:
    """Serialize each play as one line of JSON in `value`, including null fields."""
    body = struct(
        *[col(column).alias(field) for field, column in MESSAGE_FIELDS.items()]
    )
    return plays.select(to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def decode_plays(lines: DataFrame) -> DataFrame:
    """Losslessly deserialize the output of `encode_plays`, including IDs wider than 32 bits."""
    body = from_json("value", "id bigint, name string, song string, time string")
    return lines.select(inline(array(body))).withColumnsRenamed(MESSAGE_FIELDS)
