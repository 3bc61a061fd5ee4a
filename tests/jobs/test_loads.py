"""Tests for loading charts, song files and messages. The malformed lines are synthetic."""

import gzip
import json

from tests.rows import (
    SONG_HEADER,
    at,
    make_chart_line,
    make_file_rows,
    make_message_row,
    make_payload,
    song,
    make_song_line,
)
from tests.support import assert_rows_equal, make_input_df, collect_sorted_rows
from tunemill.jobs.chart_table import load_chart_entries
from tunemill.jobs.messages import republish_untimed, validate_messages
from tunemill.jobs.song_files import load_song_lines, merge_catalog
from tunemill.sources.keyed_table import KeyedTable
from tunemill.sources.tables import read_table


def test_reloading_old_chart_file_does_not_overwrite_correction(spark, tmp_path):
    paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
    original = make_file_rows(2, [make_chart_line("Typo"), "cut off"], at(0))
    corrected = make_file_rows(1, [make_chart_line("Right")], at(1))
    for batch in (original, corrected, original):
        entries = load_chart_entries(make_input_df(spark, "chart_lines", batch), *paths)
    assert_rows_equal(entries.select("song", "delivered_at"), [("Right", at(1))])
    quarantined = KeyedTable(spark, paths[1]).read().select("line_text", "verdict")
    assert_rows_equal(quarantined, [("cut off", "bad_fields")])


def test_every_non_header_song_line_is_accepted_or_quarantined(
    spark, odd_dir, tmp_path
):
    lines = read_table(spark, odd_dir, "song_lines")
    result = load_song_lines(lines, str(tmp_path / "out"))
    data_lines = lines.where("line_no > 1").select("file_id", "line_no", "line_text")
    actual = result.with_verdicts().select("file_id", "line_no")
    assert_rows_equal(actual, [row[:2] for row in collect_sorted_rows(data_lines)])
    assert set(collect_sorted_rows(result.quarantined.drop("verdict"))) < set(
        collect_sorted_rows(data_lines)
    )


def test_catalog_merge_preserves_ids_and_assigns_new_ids_sequentially(spark, tmp_path):
    existing = [
        song(1, "Fixed", tempo=1.0),
        song(5, "Fixed", energy=1.0),
        song(7, "Kept"),
    ]
    incoming = [
        make_song_line("Z new"),
        make_song_line("A new"),
        make_song_line("Fixed", tempo=2),
        make_song_line(""),
    ]
    lines = make_input_df(
        spark, "song_lines", make_file_rows(1, [SONG_HEADER, *incoming])
    )
    merged = merge_catalog(
        make_input_df(spark, "songs", existing), lines, str(tmp_path / "first")
    )
    assert collect_sorted_rows(
        merged.select("song_id", "song_name", "energy", "tempo")
    ) == [
        (5, "Fixed", None, 2.0),
        (7, "Kept", None, None),
        (8, "Z new", None, None),
        (9, "A new", None, None),
    ]
    quarantined = spark.read.parquet(f"{tmp_path}/first/delivery/status=quarantined")
    assert_rows_equal(quarantined.select("line_no", "verdict"), [(5, "no_name")])

    remerged = merge_catalog(merged.drop("outcome"), lines, str(tmp_path / "second"))
    assert_rows_equal(
        remerged.drop("outcome"), collect_sorted_rows(merged.drop("outcome"))
    )


def test_invalid_messages_are_quarantined_with_raw_payload(spark, tmp_path):
    rows = [make_message_row(1, make_payload()), make_message_row(2, b"\xff")] * 2
    result = validate_messages(
        make_input_df(spark, "play_messages", rows), str(tmp_path / "out")
    )
    assert_rows_equal(
        result.accepted,
        [(0, 1, 1, "Ann", "Tune", "2024-03-09 11:00", 11, "2024-03-09")],
    )
    assert_rows_equal(result.quarantined, [(0, 2, "not_object", b"\xff")])


def test_untimed_plays_are_published_as_gzipped_json(spark, tmp_path):
    untimed = make_message_row(
        1, make_payload(time="noon", id="x", device="radio"), at(65, seconds=59)
    )
    rows = [
        untimed,
        untimed,
        make_message_row(2, make_payload()),
        make_message_row(3, make_payload(song=None, time=None)),
    ]
    republish_untimed(make_input_df(spark, "play_messages", rows), str(tmp_path))
    text = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("part-*")
    )
    expected = {"id": None, "name": "Ann", "song": "Tune", "time": "2024-03-10 12:05"}
    assert [json.loads(line) for line in text.splitlines()] == [expected]
