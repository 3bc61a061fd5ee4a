"""Tokenize text into lines, words, index terms and artist names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    length,
    lit,
    regexp_extract_all,
    split,
    substring,
    translate,
    trim,
)

CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))
WORD_SEPARATOR_PATTERN = r"[\t-\r ]+"
LINE_PATTERN = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"
UNPUNCTUATED_PATTERN = r"[^\x00-\x20\p{Punct}]++"
TERM_PATTERN = rf"{UNPUNCTUATED_PATTERN}(?:\p{{Punct}}++{UNPUNCTUATED_PATTERN})*+"


def trim_controls(text: Column) -> Column:
    """Strip all characters up to U+0020 from both ends; Spark's `trim` strips only spaces."""
    return btrim(text, lit(CONTROLS_AND_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether the text contains only spaces and control characters."""
    return trim_controls(text) == ""


def drop_ends(text: Column) -> Column:
    """Remove the first and last characters; text shorter than three characters becomes empty."""
    return substring(text, 2, length(text) - 2)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lines_of(text: Column) -> Column:
    """Split text into lines as a file reader would: a trailing newline adds no empty line."""
    return regexp_extract_all(text, lit(LINE_PATTERN), 1)


def words_of(line: Column) -> Column:
    """Split a line into words, keeping case and punctuation. A blank line yields one empty word."""
    return split(trim_controls(line), WORD_SEPARATOR_PATTERN)


def terms_of(line: Column) -> Column:
    """Extract non-empty terms in order, lowercased and without surrounding ASCII punctuation."""
    return regexp_extract_all(ascii_lower(line), lit(TERM_PATTERN), 0)


def artists_of(credit: Column) -> Column:
    """Return the distinct names in a comma-separated artist credit."""
    return array_distinct(array_remove(split(trim(credit), " *+, *+"), ""))
