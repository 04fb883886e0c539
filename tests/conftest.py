"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from pagetide.session import local_session
from tests.awkward import make_edge_case_tables
from tests.support import get_data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC with a March DST transition, to expose time zone dependencies."""
    session = local_session(settings={"spark.sql.session.timeZone": "America/St_Johns"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a sample dataset large enough for the top-500 limit to drop rows."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
