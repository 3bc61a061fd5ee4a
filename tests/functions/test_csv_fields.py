"""Test the CSV regexes against a Python reference on all short lines of quotes, commas and text."""

import csv
import re
from itertools import product

from pyspark.sql.functions import size, struct, transform

from tests.support import evaluate
from tunemill.functions.csv_fields import (
    extract_quoted_fields,
    extract_raw_fields,
    unescape,
    extract_well_formed_fields,
)

LINES = [
    "".join(chars) for length in range(10) for chars in product('",a', repeat=length)
]
QUOTED = '"([^"]|"")*"'


def test_raw_fields_split_on_commas_followed_by_even_quote_count(spark):
    def expected_fields(line: str) -> list[str]:
        commas = [index for index, char in enumerate(line) if char == ","]
        delimiters = [index for index in commas if line[index:].count('"') % 2 == 0]
        fields = [
            line[start + 1 : end]
            for start, end in zip([-1, *delimiters], [*delimiters, len(line)])
        ]
        return [fields[1], fields[3]] if len(fields) > 3 else []

    actual = evaluate(spark, lambda line: extract_raw_fields(line, [1, 3]), LINES)
    assert actual == {line: expected_fields(line) for line in LINES}


def test_quoted_fields_accept_only_fully_quoted_lines(spark):
    def expected_fields(line: str) -> list[str]:
        return (
            next(csv.reader([line]))[1:]
            if re.fullmatch(f"{QUOTED},{QUOTED}", line)
            else []
        )

    actual = evaluate(
        spark,
        lambda line: transform(extract_quoted_fields(line, [1], 2), unescape),
        LINES,
    )
    assert actual == {line: expected_fields(line) for line in LINES}


def test_well_formed_fields_are_unquoted_or_fully_quoted(spark):
    def expected_fields(line: str) -> list[str]:
        is_well_formed = re.fullmatch(f'({QUOTED}|[^",]*),({QUOTED}|[^",]*)', line)
        return next(csv.reader([line])) if is_well_formed else []

    actual = evaluate(
        spark,
        lambda line: transform(extract_well_formed_fields(line, 2), unescape),
        LINES,
    )
    assert actual == {line: expected_fields(line) for line in LINES}


def test_long_lines_do_not_hang_or_overflow_stack(spark):
    def count_fields(line):
        return struct(
            size(extract_raw_fields(line, [1])),
            size(extract_well_formed_fields(line, 2)),
        )

    many_fields = '"x",' * 200_000
    many_quotes = '"a","' + '""' * 200_000 + '"'
    assert list(evaluate(spark, count_fields, [many_fields, many_quotes]).values()) == [
        (1, 0),
        (1, 2),
    ]
