from __future__ import annotations

import logging

import pytest

from gondola.session import local_session
from tests.odd_chain import make_edge_case_tables
from tests.support import write_sources

SHORT_TASK_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
)


@pytest.fixture(scope="session")
def spark():
    """Create a session with AQE coalescing disabled, so even tiny inputs span partitions."""
    session = local_session(
        4,
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(SHORT_TASK_JVM_OPTIONS),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows):
    return write_sources(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def job_log(caplog):
    """Capture job logs at INFO level and above during a test."""
    caplog.set_level(logging.INFO, "gondola")
    return caplog
