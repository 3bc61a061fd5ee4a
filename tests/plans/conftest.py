"""Fixture for running queries against tables defined inline in a test."""

import pytest

from tests.support import write_tables


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the given input tables and runs a query on them."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))
