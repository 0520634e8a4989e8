"""Shared pytest fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from tallygrove.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import lowered_limits

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # On tiny tables, compiling and explaining plans takes longer than running them.
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.ui.explainMode": "simple",
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_huge(spark):
    with lowered_limits(spark):
        yield
