"""Shared fixtures for the Spark session and the input table directories."""

import os

import pytest

from lakemart.session import build_local_session
from tests import messy
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # The tests run many short jobs, for which the JVM's optimising JIT compiler costs more time than it saves.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
    settings = {
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.extraJavaOptions": java_options,
    }
    session = build_local_session("lakemart tests", cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    """Sample dataset of 10,000 postings with realistic data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory):
    """A few hundred rows of mostly edge-case values, skewed so that one key makes up a third of each column."""
    return write_tables(tmp_path_factory.mktemp("messy"), **messy.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """An empty version of every input table."""
    return write_tables(tmp_path_factory.mktemp("empty"))
