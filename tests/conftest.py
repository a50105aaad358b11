import os
from pathlib import Path

import pytest

from tests import awkward
from tests.builders import write_table
from wardcast.operators.skew import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF
from wardcast.schema import INPUT_SCHEMAS
from wardcast.session import local_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.crossJoin.enabled": "false",
        # Retry failed tasks once to mimic task retries on a cluster.
        "spark.master": "local[8, 2]",
    }
    session = local_session(8, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic tables covering about 200 regions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables in which most rows are edge cases."""
    directory = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        write_table(directory, name, rows)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        write_table(directory, name, [])
    return str(directory)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    overridden_keys = []

    def set_conf(key: str, value) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def everything_hot(setting):
    """Force small tables through the code paths for hot keys and for join sides too large to broadcast."""
    setting(HOT_KEY_ROWS_CONF, 4)
    setting(BROADCAST_ROWS_CONF, 0)


@pytest.fixture
def no_broadcasts(setting):
    """Disable broadcast joins so that small tables shuffle like large ones."""
    setting(BROADCAST_ROWS_CONF, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
