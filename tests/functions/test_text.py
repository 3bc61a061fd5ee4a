"""Tests for splitting text into lines, words, terms and artists."""

import re
import string
from itertools import product

from tests.support import evaluate
from tunemill.functions.text import artists_of, drop_ends, lines_of, terms_of, words_of


def test_words_preserve_case_and_punctuation_and_blank_line_yields_empty_word(spark):
    cases = {
        "": [""],
        " \t\x00 ": [""],
        "  The cat, \t the  ": ["The", "cat,", "the"],
        "\x01a\x0bb\x0cc\rd\x1f": ["a", "b", "c", "d"],
        "a\x01b \x1fc": ["a\x01b", "\x1fc"],
        " no break　": [" no break　"],
    }
    assert evaluate(spark, words_of, cases) == cases


def test_lines_split_only_on_lf_cr_and_crlf(spark):
    cases = {
        None: None,
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\nb\rc\n": ["a", "b", "c"],
        "a\n\r\n": ["a", ""],
        "a b\x85": ["a b\x85"],
    }
    assert evaluate(spark, lines_of, cases) == cases


def test_terms_match_python_reference_on_short_texts(spark):
    def expected_terms(text: str) -> list[str]:
        tokens = [token.strip(string.punctuation) for token in re.split("[\0- ]", text)]
        return [token.encode().lower().decode() for token in tokens if token]

    texts = ["".join(chars) for chars in product("AÉ.\x01 🎵", repeat=4)]
    assert evaluate(spark, terms_of, texts) == {
        text: expected_terms(text) for text in texts
    }


def test_long_term_does_not_overflow_stack(spark):
    term = "a-" * 100_000 + "a"
    assert evaluate(spark, terms_of, [f"({term})"]) == {f"({term})": [term]}


def test_drop_ends_counts_characters(spark):
    cases = {"": "", "a": "", "ab": "", '"é"': "é", "🎵x🎵": "x"}
    assert evaluate(spark, drop_ends, cases) == cases


def test_artists_are_distinct_trimmed_and_not_empty(spark):
    cases = {None: None, "": [], " , ": [], " A B ,C,A B,, c\t": ["A B", "C", "c\t"]}
    assert evaluate(spark, artists_of, cases) == cases
