"""Strict number parsing, and means that ignore non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, when

# Spark's casts also accept whitespace, "NaN", "1f" and hexadecimal, so validate the format first.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(number: Column) -> Column:
    """Return whether the number is neither NaN nor infinite; null for null input."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, otherwise null."""
    return when(is_finite(number), number)


def finite_mean(number: Column) -> Column:
    """Return the mean of the finite values, or null if there are none."""
    return avg(finite_or_null(number))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer as `data_type`; null on invalid input or overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal with optional exponent as `data_type`; null if invalid or non-finite."""
    number = text.try_cast(data_type)
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)
