import os
from pathlib import Path

import pytest

from hoopworth.scratch import CHECKPOINT_DIR_KEY
from hoopworth.session import GROUP_ROW_LIMIT_KEY, build_session
from tests.support.odd_data import generate_edge_case_tables
from tests.support.tables import write_tables

# The tests run many small queries, which need little memory for data but a large cache for generated code.
TEST_JVM_OPTIONS = "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="folder of sample tables within TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        CHECKPOINT_DIR_KEY: str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone, since no job may depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def medium_sample_dir():
    """Return the path of a sample dataset large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_group_limit(spark):
    """Lower the group row limit so that all but the smallest groups take the skew-handling path."""
    spark.conf.set(GROUP_ROW_LIMIT_KEY, "60")
    yield
    spark.conf.unset(GROUP_ROW_LIMIT_KEY)
