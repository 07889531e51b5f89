"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from tests.samples import make_edge_case_tables, write_raw_tables, make_valid_tables
from tutormart.session import build_session
from tutormart.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Test tables are too small to benefit from the optimising JIT or parallel file listing.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn600m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
        ),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This zone has a DST gap within the test data, exposing any session time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward():
    return make_edge_case_tables(seed=2)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Return the landing directory for raw tables written by the test."""
    return tmp_path / "inbox"


@pytest.fixture
def sound_dir(inbox) -> str:
    """Populate the landing directory with rows that pass every data quality check."""
    return write_raw_tables(inbox, make_valid_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
