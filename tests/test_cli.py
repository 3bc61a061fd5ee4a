"""End-to-end CLI tests covering arguments, output files and exit codes."""

import shlex
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import tunemill
from tests.rows import (
    CHART_HEADER,
    SONG_HEADER,
    make_chart_line,
    make_message_row,
    make_payload,
    make_song_line,
)
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    read_output_lines,
    write_lines,
)
from tunemill.cli import main as command_line
from tunemill.session import temporary_settings

FEED_JOBS = (
    "clean-feed offsets sessions trending now-playing daily-close audience".split()
)


@pytest.fixture
def run(spark, tmp_path, odd_dir, monkeypatch, capsys):
    """Return a CLI runner that expands `~` to `tmp_path` and `@` to the edge-case data directory."""
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    write_lines(tmp_path / "texts" / "a.txt", ["to be or not to be"])
    write_lines(tmp_path / "charts" / "a.csv", [CHART_HEADER, make_chart_line()])
    write_lines(
        tmp_path / "songs.csv", [SONG_HEADER, make_song_line("Tune", tempo=120)]
    )
    write_lines(
        tmp_path / "fixes.csv",
        [SONG_HEADER, make_song_line("Tune", tempo=90), "cut off"],
    )
    (tmp_path / "feed").mkdir()
    messages = [
        make_message_row(1, make_payload()),
        make_message_row(2, make_payload(time=None)),
    ]
    pq.write_table(
        make_arrow_table("play_messages", messages), tmp_path / "feed" / "1.parquet"
    )

    def run_command(command: str, status: int = 0) -> str:
        path_substitutions = str.maketrans({"@": odd_dir, "~": str(tmp_path)})
        argv = [arg.translate(path_substitutions) for arg in shlex.split(command)]
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            assert command_line.main(argv) == status
        return capsys.readouterr().out

    return run_command


def test_usage_error_exits_with_code_2():
    result = subprocess.run(
        [sys.executable, "-m", "tunemill", "word-count"],
        cwd=Path(tunemill.__file__).parent.parent,
        capture_output=True,
        text=True,
    )
    assert result.returncode == 2 and "texts, output" in result.stderr


def test_failed_job_exits_with_code_1(run, tmp_path):
    run("word-count ~/absent ~/out", status=1)
    run("word-count ~/texts ~/out")
    assert read_output_lines(tmp_path / "out") == ["be\t2", "not\t1", "or\t1", "to\t2"]
    run("chart-report ~/charts ~/out", status=1)
    assert "US: 2024-1\tTune: 0.500000" in run("chart-report ~/charts ~/out --replace")
    run("analyse no_such_analysis @", status=1)


def test_history_pipeline_end_to_end(spark, run, tmp_path):
    run("create-history ~/history")
    assert "flushed 1" in run(
        "stream-history ~/feed ~/songs.csv ~/history ~/progress --drain"
    )
    run("songs-at-hour ~/history Ann 2024-03-09 11 --export ~/answer")
    assert read_output_lines(tmp_path / "answer") == ["place\tsong", "1\tTune"]
    assert "120.0" in run("means-at-hour ~/history Ann 2024-03-09 11")

    assert "replaced" in run("backfill-history ~/history ~/feed ~/songs.csv")
    assert "replaced" in run("merge-songs ~/songs.csv ~/fixes.csv ~/catalog")
    run("refresh-history ~/history ~/catalog/songs.csv")
    assert "2024-03-09" in run("compact-table ~/history")
    assert len(run("unused-folders ~/history").splitlines()) == 3
    assert "90.0" in run("sample-history ~/history --rows 1")
    run("export-table ~/history ~/plain")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/plain").select("song", "tempo"),
        [("Tune", 90.0)],
    )


def test_published_history_can_be_replayed(run):
    run("create-history ~/history")
    run("backfill-history ~/history ~/feed ~/songs.csv")
    run("publish-history ~/history ~/topic")
    run("stream-history ~/topic ~/songs.csv ~/copy ~/progress --drain --json-lines")
    query = "SELECT listener, song, play_time, tempo FROM listening_history"
    assert "Tune|2024-03-09 11:00|120.0" in run(f"query-history ~/copy '{query}'")
    assert "Ann" not in run("tap ~/topic ~/tapped --drain --json-lines --start latest")


def test_expiring_plays_and_erasing_listeners(run, tmp_path):
    write_lines(tmp_path / "names.txt", ["Ann"])
    run("create-history ~/history --load @/listening_history.parquet")
    run("store-log play_messages ~/feed ~/archive")
    report = run("erase-listeners ~/names.txt ~/history --messages ~/archive")
    assert "play_messages    |2" in report
    run("expire-plays ~/history ~/totals 9999-12-31")
    assert "|0 " in run(
        "query-history ~/history 'SELECT count(*) FROM listening_history'"
    )


def test_indexing_and_finding_a_word(run):
    run("index-books @/book_lines.parquet ~/index")
    assert "|a-b" in run("find-word ~/index A-B")


@pytest.mark.parametrize(
    ("line", "printed"),
    [
        ("check-charts ~/charts ~/out", "bad_number"),
        ("load-songs ~/fixes.csv ~/out", "bad_fields"),
        ("check-archive ~/feed ~/out", "missing_field"),
        ("republish ~/feed ~/topic", "Published 1"),
        ("tap ~/feed ~/progress --drain", '"name": "Ann"'),
        ("stream-records ~/feed ~/out ~/progress --drain --start latest", "appended 0"),
        (
            "stream-history ~/feed ~/songs.csv ~/out ~/progress --drain --debug",
            "Joined schema",
        ),
        ("list-analyses", "song_skip_rates"),
        ("analyse word_count @ --rows 1", "occurrences"),
        ("train-danceability @ ~/out 2023", "baseline_rmse"),
        (
            "train-staying-power @ ~/out 2023-12-01 2024-01-01 2024-03-01",
            "area_under_roc",
        ),
        ("recommend @ ~/out 2024-03-01", "baseline_hits"),
        ("predict-lapses @ ~/out 2024-02-18", "baseline_area"),
        ("load-catalog ~/fixes.csv ~/out", "bad_line"),
        ("catalog-from-charts ~/charts ~/songs.csv ~/out", "true"),
        ("forecast-week @ ~/out 2024-02-05", "baseline_error"),
    ],
)
def test_commands_print_expected_output(run, line, printed):
    assert printed in run(line)


@pytest.mark.parametrize(
    "line",
    [
        "add-word-counts ~/texts ~/out ~/progress",
        "add-chart-stats ~/charts ~/out ~/progress",
        "load-charts ~/charts ~/out ~/quarantine",
        "create-history ~/out --load @/listening_history.parquet",
        "analyse chart_stats @ --output ~/out",
        "stream-word-count ~/texts ~/out ~/progress --drain",
        "stream-chart-stats ~/charts ~/out ~/progress --drain",
        "stream-hourly-means ~/feed ~/songs.csv ~/history ~/out ~/progress --drain",
        "stream-live-catalog ~/feed ~/songs.csv ~/fixes*.csv ~/out ~/progress --drain",
        "stream-flush-counts ~/feed ~/songs.csv ~/out ~/progress --drain",
        *[
            f"stream-{job} @/play_messages*.parquet ~/out ~/progress --drain"
            for job in FEED_JOBS
        ],
    ],
)
def test_commands_write_non_empty_tables(run, tmp_path, line):
    run(line)
    assert sum(
        pq.read_metadata(path).num_rows for path in tmp_path.glob("out/**/*.parquet")
    )
