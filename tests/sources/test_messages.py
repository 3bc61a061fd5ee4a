"""Tests for decoding and encoding feed messages. The malformed payloads are synthetic."""

import json

from tests.rows import make_message_row, make_payload, make_history_row
from tests.support import assert_rows_equal, make_input_df
from tunemill.sources.messages import (
    check_messages,
    check_records,
    decode_plays,
    encode_plays,
)


def decode_payloads(spark, payloads, *columns, decode=check_messages) -> dict:
    messages_df = make_input_df(
        spark, "play_messages", [make_message_row(0, payload) for payload in payloads]
    )
    rows = decode(messages_df).select("payload", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def test_validation_assigns_first_matching_verdict(spark):
    valid = make_payload()
    payloads_by_verdict = {
        "no_payload": [None, b""],
        "not_object": [
            *[b" ", b"null", b"17", b'"text"', b"ping", b"[]", b"[" + valid + b"]"],
            *[
                valid[:-1],
                valid + b"x",
                valid + valid,
                valid + b",",
                valid + b"]}",
                valid + b",{}",
            ],
            valid + b'],"more":[1',
            valid + b',{"end_mark":""}]} junk',
            valid.replace(b'"', b"'"),
            valid.replace(b"Ann", b"A\xffn"),
            valid.replace(b"Ann", b"A\nn"),
            valid.replace(b"Ann", b"A\\qn"),
            make_payload(id=float("nan")),
        ],
        "missing_field": [
            b"{}",
            make_payload(song=None),
            valid.replace(b"name", b"Name"),
        ],
        "bad_time": [
            make_payload(time=time)
            for time in [
                "",
                7,
                "2024-03-09T11:00",
                "2024-03-09 1:00",
                "2024-03-09 11:00 PM",
            ]
        ],
        "ok": [
            valid,
            b" \n" + valid + b"\n",
            make_payload("", "", " 99"),
            make_payload(device={"name": 1}),
        ],
    }
    expected = {
        payload: verdict
        for verdict, payloads in payloads_by_verdict.items()
        for payload in payloads
    }
    assert decode_payloads(spark, expected, "verdict") == expected


def test_json_object_detection_matches_python_on_mutated_payloads(spark):
    def is_json_object(payload: bytes) -> bool:
        try:
            return isinstance(json.loads(payload.decode()), dict)
        except ValueError:
            return False

    valid = make_payload("Zoë\n", device={"ids": [1, "x"]})
    insertions = [
        b"",
        b"\xed\xa0\x80",
        *(bytes([byte]) for byte in b'"\\,:{}[] \t0-/\0\xff'),
    ]
    mutated_payloads = {
        valid[:start] + insertion + valid[start + bytes_removed :]
        for start in range(len(valid) + 1)
        for insertion in insertions
        for bytes_removed in (0, 1, 9)
    }
    verdicts = decode_payloads(spark, mutated_payloads, "verdict")
    object_payloads = {
        payload for payload, verdict in verdicts.items() if verdict != "not_object"
    }
    assert object_payloads == set(filter(is_json_object, mutated_payloads))


def test_play_id_is_null_unless_32_bit_integer(spark):
    cases = {
        make_payload(id=valid_id): valid_id for valid_id in (0, 2**31 - 1, -(2**31))
    }
    cases |= {
        make_payload(id=invalid_id): None
        for invalid_id in ("7", 7.5, 7.0, 2**31, 10**40, True, [1], None)
    }
    cases[make_payload().replace(b"1", b'{"a":1,"a":2}', 1)] = None
    assert decode_payloads(spark, cases, "play_id", "verdict") == {
        payload: (play_id, "ok") for payload, play_id in cases.items()
    }


def test_text_fields_are_decoded_but_not_trimmed(spark):
    cases = {
        make_payload(" Zoë ", '🎵 "x"\\'): (" Zoë ", '🎵 "x"\\', "2024-03-09", 11),
        make_payload(12, True, "someday 07pm"): ("12", "true", "someday", 7),
        b'{"name":"a","time":"d 01","song":"s","name":"last"}': ("last", "s", "d", 1),
    }
    assert (
        decode_payloads(spark, cases, "listener", "song", "play_date", "play_hour")
        == cases
    )


def test_numeric_literals_in_text_fields_are_preserved_verbatim(spark):
    literals = ["1.50", "1e3", "-0", "2E-07", "9" * 2000]
    cases = {
        make_payload().replace(b'"Ann"', literal.encode()): literal
        for literal in literals
    }
    cases[make_payload('\\": 1.50, "')] = '\\": 1.50, "'
    assert decode_payloads(spark, cases, "listener") == cases


def test_record_validation_requires_id_but_not_time(spark):
    cases = dict.fromkeys([make_payload(id="1"), make_payload(name=None), None], False)
    cases[make_payload(time=None)] = True
    assert decode_payloads(spark, cases, "is_record", decode=check_records) == cases


def test_encoding_keeps_null_fields_and_round_trips(spark):
    plays = [
        make_history_row('A "b"\\\n', "🎵", "2024-03-09 11:00", play_id=2**40),
        make_history_row("", None, "2024-03-09 11:01"),
    ]
    encoded_df = encode_plays(make_input_df(spark, "listening_history", plays))
    for (line,) in encoded_df.collect():
        assert "\n" not in line and list(json.loads(line)) == [
            "id",
            "name",
            "song",
            "time",
        ]
    expected = [
        (p.get("play_id"), p["listener"], p["song"], p["play_time"]) for p in plays
    ]
    assert_rows_equal(decode_plays(encoded_df), expected)
