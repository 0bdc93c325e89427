import os
from pathlib import Path

import pytest

from fleetwake.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.extreme import generate_extreme_tables
from tests.support.session import (
    DST_TIMEZONE_CONF,
    LARGE_SCALE_CONF,
    SMALL_JOBS_CONF,
    session_settings,
)
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", **SMALL_JOBS_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def extreme_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("extreme"), **generate_extreme_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_scale_paths(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def daylight_saving_zone(spark):
    with session_settings(spark, DST_TIMEZONE_CONF):
        yield
