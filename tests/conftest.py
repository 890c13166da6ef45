import os

import pytest

from burnshed.operators.partitioning import BROADCAST_LIMIT_SETTING
from burnshed.session import create_local_builder
from tests.brute.world import World


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="folder under TEST_DATA_DIR whose tables the jobs are run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Use all cores and allow one retry per task, so that failed tasks are retried as on a cluster.
        create_local_builder("*, 2")
        # Use a time zone far from UTC to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def world(data_dir):
    return World(data_dir)


@pytest.fixture
def cluster_sized(spark):
    """Disable broadcast joins and partition coalescing so that queries are planned as for large datasets."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
