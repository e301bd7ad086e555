import os
from pathlib import Path

import pytest

from casegraph import Store, build_session
from tests.support.awkward import write_fuzzed_tables
from tests.support.tables import SourceFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Dummy secret for tests only.
            "spark.casegraph.redaction.secret": "not-a-real-secret",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_fuzzed_tables(data_dir / "sf0.01", output_dir, seed=1)
    return str(output_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def source(tmp_path):
    return SourceFolder(tmp_path / "source")
