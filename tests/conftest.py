import os
from pathlib import Path

import pytest

from silthouse.session import build_session
from silthouse.sources.folders import Folder
from tests.awkward_data import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def data_dirs(small_data, tmp_path_factory):
    """Return the paths of the realistic, edge-case and empty datasets."""
    return [
        small_data,
        write_tables(tmp_path_factory.mktemp("awkward"), seed=1),
        write_tables(tmp_path_factory.mktemp("empty"), seed=1, empty=True),
    ]
