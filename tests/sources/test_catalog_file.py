"""Tests for reading catalog CSV files by header name. The malformed lines are synthetic."""

import math

import pytest

from tests.rows import SONG_HEADER, song, make_song_line
from tests.support import (
    assert_rows_equal,
    make_input_df,
    collect_sorted_rows,
    write_lines,
)
from tunemill.jobs.catalog_sources import load_catalog_lines
from tunemill.session import temporary_settings
from tunemill.sources.catalog_file import read_catalog_file, write_catalog_file
from tunemill.sources.tables import read_table
from tunemill.sources.text_files import read_numbered_lines

LINES_WITH_UNCLOSED_QUOTE = [
    SONG_HEADER,
    make_song_line('"Unclosed'),
    *(make_song_line(f"s{n}") for n in range(100)),
]


def reverse(line: str) -> str:
    return ",".join(reversed(line.split(",")))


def test_catalog_round_trips_through_csv(spark, odd_dir, tmp_path):
    songs_df = read_table(spark, odd_dir, "songs")
    write_catalog_file(songs_df, str(tmp_path / "songs"))
    assert_rows_equal(
        read_catalog_file(spark, str(tmp_path / "songs")), collect_sorted_rows(songs_df)
    )


@pytest.mark.parametrize("more", [[], ["two\nlines", '"\r\n",', "\n"]])
def test_round_trip_preserves_special_characters_and_non_finite_values(
    spark, tmp_path, more
):
    names = [None, "", " ", '"', '""', "a,b", "\\", '\\"', "#1", *more]
    rows = [
        song(n, name, tempo=-math.inf, energy=math.nan) for n, name in enumerate(names)
    ]
    write_catalog_file(make_input_df(spark, "songs", rows), str(tmp_path / "songs"))
    actual_df = read_catalog_file(spark, str(tmp_path / "songs"))
    assert_rows_equal(
        actual_df, collect_sorted_rows(make_input_df(spark, "songs", rows))
    )


def test_resolves_columns_by_name_and_numbers_rows_in_file_order(spark, tmp_path):
    write_lines(
        tmp_path / "1.csv",
        [SONG_HEADER, make_song_line("D", key=3), "", make_song_line("C")],
    )
    write_lines(
        tmp_path / "2.csv", map(reverse, [SONG_HEADER, make_song_line("B", mode="1")])
    )
    write_lines(
        tmp_path / "3.csv",
        [f'\ufeff"note",{SONG_HEADER}', f"x,{make_song_line('A', key=5)}"],
    )
    songs_df = read_catalog_file(spark, str(tmp_path))
    actual_df = songs_df.orderBy("song_id").select(
        "song_name", "musical_key", "musical_mode"
    )
    assert actual_df.collect() == [
        ("D", 3, None),
        ("C", None, None),
        ("B", None, 1.0),
        ("A", 5, None),
    ]


def test_rejects_file_with_missing_columns_and_reports_its_name(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "good.csv",
        [SONG_HEADER, make_song_line(), make_song_line(key="C#")],
    )
    write_lines(
        tmp_path / "in" / "odd.csv",
        [SONG_HEADER.replace("tempo", "name"), make_song_line()],
    )
    with pytest.raises(ValueError, match="odd.csv lacks name, tempo"):
        read_catalog_file(spark, str(tmp_path / "in"), str(tmp_path / "quarantine"))
    lines_df = read_numbered_lines(spark, str(tmp_path / "in"))
    validated_lines, rejected_files_df = load_catalog_lines(
        lines_df, str(tmp_path / "out")
    )
    verdicts_df = validated_lines.with_verdicts().select("line_no", "verdict")
    assert_rows_equal(verdicts_df, [(2, "ok"), (3, "bad_value"), (2, "bad_header")])
    assert_rows_equal(rejected_files_df.select("lacking"), [(["name", "tempo"],)])


def test_unclosed_quote_raises_or_quarantines_only_that_line(spark, tmp_path):
    path = write_lines(tmp_path / "songs.csv", LINES_WITH_UNCLOSED_QUOTE)
    quarantine_path = str(tmp_path / "quarantine")
    for options in ({}, {"multiline": True, "quarantine_path": quarantine_path}):
        with pytest.raises(ValueError, match="1 bad catalog lines, first line 2 of"):
            read_catalog_file(spark, path, **options)
    assert read_catalog_file(spark, path, quarantine_path).count() == 100
    assert_rows_equal(
        spark.read.parquet(quarantine_path).drop("file"),
        [(2, LINES_WITH_UNCLOSED_QUOTE[1], "bad_line")],
    )


@pytest.mark.parametrize("lines", [[], [SONG_HEADER]])
def test_file_without_data_rows_returns_empty_catalog(spark, tmp_path, lines):
    assert (
        read_catalog_file(spark, write_lines(tmp_path / "songs.csv", lines)).collect()
        == []
    )


def test_large_file_is_split_across_tasks(spark, tmp_path):
    path = write_lines(
        tmp_path / "songs.csv", [SONG_HEADER, *LINES_WITH_UNCLOSED_QUOTE[2:]]
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        songs_df = read_catalog_file(spark, path)
    assert len(songs_df.inputFiles()) > 4
    names = [row.song_name for row in songs_df.orderBy("song_id").collect()]
    assert names == [f"s{n}" for n in range(100)]
