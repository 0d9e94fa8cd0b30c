import os
from pathlib import Path

import pytest

from tests.support import league
from tests.support.tables import write_tables
from winledger.session import ROWS_PER_TASK_KEY, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(setting):
    """Force small inputs through the code paths used for large inputs."""
    setting(ROWS_PER_TASK_KEY, 2)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


def get_generated_tables_path(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample():
    """Return the path to a generated 30-team league dataset with typical data quality issues."""
    return get_generated_tables_path("sf0.01")


@pytest.fixture(scope="session")
def small_sample():
    return get_generated_tables_path("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the path to a small handwritten dataset in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **league.EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
