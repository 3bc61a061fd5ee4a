"""Tests for the jobs that process text and chart files."""

import pytest

from tests.rows import CHART_HEADER, make_book_rows, make_chart_line, make_file_rows
from tests.support import (
    assert_rows_equal,
    make_input_df,
    read_output_lines,
    get_physical_plan,
    write_lines,
)
from tunemill.jobs.chart_report import (
    run_chart_report,
    update_chart_stats,
    validate_chart_lines,
)
from tunemill.jobs.word_count import run_word_count, update_word_counts
from tunemill.jobs.word_index import build_index, read_index
from tunemill.session import temporary_settings


def test_word_counts_are_in_byte_order_across_files(spark, tmp_path):
    input_path = write_lines(
        tmp_path / "in" / "a.txt", ["b a 🎵 Ｚ B", "", "a\r", " é z a, "]
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_word_count(spark, input_path, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    expected = [
        "\t1",
        "B\t1",
        "a\t2",
        "a,\t1",
        "b\t1",
        "z\t1",
        "é\t1",
        "Ｚ\t1",
        "🎵\t1",
    ]
    assert read_output_lines(tmp_path / "out") == expected


def test_existing_output_raises_or_is_fully_replaced(spark, tmp_path):
    input_path = write_lines(tmp_path / "a.txt", ["new"])
    output_dir = tmp_path / "out"
    write_lines(output_dir / "part-99999", ["old\t1"])
    with pytest.raises(FileExistsError):
        run_word_count(spark, input_path, str(output_dir))
    assert read_output_lines(output_dir) == ["old\t1"]

    assert_rows_equal(
        run_word_count(spark, input_path, str(output_dir), replace=True), [("new", 1)]
    )
    assert read_output_lines(output_dir) == ["new\t1"]
    assert [
        read_output_lines(backup_dir) for backup_dir in tmp_path.glob("out.replaced-*")
    ] == [["old\t1"]]


def test_input_directory_is_never_overwritten(spark, tmp_path):
    with pytest.raises(ValueError, match="holds the input"):
        run_word_count(
            spark, write_lines(tmp_path / "a.txt", ["x"]), str(tmp_path), replace=True
        )


def test_incremental_word_count_processes_only_new_files(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("in", "table", "progress")]
    write_lines(tmp_path / "in" / "first.txt", ["a b"])
    update_word_counts(spark, *paths)
    write_lines(tmp_path / "in" / "first.txt", ["not read again"])
    write_lines(tmp_path / "in" / "second.txt", ["b c"])
    for _ in range(2):
        assert_rows_equal(
            update_word_counts(spark, *paths), [("a", 1, 0), ("b", 2, 1), ("c", 1, 1)]
        )


def test_index_lookup_prunes_partitions(spark, tmp_path):
    lines = make_book_rows(
        1, ["Cat cat", "dog", "(cat)"], line_bytes=2**20
    ) + make_book_rows(2, ["dog cats"])
    build_index(make_input_df(spark, "book_lines", lines), str(tmp_path / "index"))
    postings = read_index(spark, str(tmp_path / "index"), "CAT!")
    assert_rows_equal(postings, [("cat", 1, 3, [0, 2**21])])
    assert "PartitionFilters" in get_physical_plan(
        postings
    ) and "EqualTo(term,cat)" in get_physical_plan(postings)


def test_chart_report_sorts_lexicographically_and_prints_preview(
    spark, tmp_path, capsys
):
    lines = [
        CHART_HEADER,
        "",
        make_chart_line("b", "0.000001", date="2024-02-01"),
        make_chart_line("a", "0.000002", date="2024-02-02"),
        make_chart_line("tie b", "0.7", date="2024-10-01"),
        make_chart_line('tie "a", #1', "0.7", date="2024-10-01"),
        make_chart_line("tab\tname", "1", country=""),
    ]
    report = run_chart_report(
        spark, write_lines(tmp_path / "a.csv", lines), str(tmp_path / "out")
    )
    expected = [
        ("GLOBAL: 2024-1", "tab\tname: 1.000000, avg: 1.000000"),
        ("US: 2024-10", 'tie ""a"", 1: 0.700000, avg: 0.700000'),
        ("US: 2024-2", "a: 0.000002, avg: 0.000002"),
    ]
    assert_rows_equal(report, expected)
    assert read_output_lines(tmp_path / "out") == ["\t".join(line) for line in expected]
    assert capsys.readouterr().out.splitlines() == read_output_lines(tmp_path / "out")


def test_late_arriving_chart_file_updates_its_month_exactly_once(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("in", "table", "progress")]
    write_lines(
        tmp_path / "in" / "1.csv",
        [make_chart_line("b", "0.5"), make_chart_line("c", "0.1", "SE")],
    )
    update_chart_stats(spark, *paths)
    write_lines(
        tmp_path / "in" / "2.csv",
        [make_chart_line("a", "0.5"), make_chart_line("d", "0.2")],
    )
    expected = [
        ("US", 2024, 1, 2, 3, "a", 0.5, 0.4),
        ("SE", 2024, 1, 0, 1, "c", 0.1, 0.1),
    ]
    for _ in range(2):
        assert_rows_equal(update_chart_stats(spark, *paths), expected)


def test_invalid_chart_lines_are_quarantined_with_raw_text(spark, tmp_path):
    lines = make_input_df(
        spark, "chart_lines", make_file_rows(7, [make_chart_line(), "cut off"])
    )
    accepted, quarantined = validate_chart_lines(lines, str(tmp_path / "out"))
    assert_rows_equal(accepted, [(7, 1, "Tune", "US", 2024, 1, 0.5)])
    assert_rows_equal(quarantined, [(7, 2, "short", "cut off")])
