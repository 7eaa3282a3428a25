import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import settings
from tillroll.session import build_session
from tillroll.sources.lake import Lake
from tillroll.sources.landing import LandingFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession, set to a time zone with DST to expose time zone bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The suite runs thousands of jobs too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(sample_data, tmp_path_factory) -> str:
    """Directory containing the smallest sample tables plus all edge-case rows."""
    return write_edge_case_tables(
        sample_data / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return LandingFolder(spark, str(landing_dir))


@pytest.fixture
def tiny_splits(spark):
    """Split files of a few kilobytes into multiple input partitions to simulate large files."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        yield


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they are for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
