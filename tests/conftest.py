"""Shared pytest fixtures."""

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    NO_BROADCAST_CONF,
    get_sample_data_dir,
    start_session,
    write_tables,
)
from tunemill.session import temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def sample_dir():
    """Directory containing the sample tables."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory containing small tables of edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory containing empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that joins are planned as they would be on large tables."""
    with temporary_settings(spark, NO_BROADCAST_CONF):
        yield
