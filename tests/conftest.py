import os
from pathlib import Path

import pytest

from snapflow.session import create_session
from snapflow.sources.store import Store
from tests.awkward_feeds import write_edge_case_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with cross joins disabled and a non-UTC zone to expose time zone bugs."""
    session = create_session(
        "local[4]",
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recordings() -> Path:
    """The folder that holds the recorded tables in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def recorded_feeds(recordings) -> str:
    return str(recordings / "sf0.01")


@pytest.fixture(scope="session")
def awkward_feeds(spark, tmp_path_factory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
