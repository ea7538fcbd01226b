"""Shared fixtures for the Spark session and test data."""

import os
import uuid

import pytest

from skyledger.session import build_session
from skyledger.storage.warehouse import Warehouse
from tests.hostile import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a half-hour offset and DST, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Thousands of tiny jobs benefit more from fast startup than from full JIT optimisation.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override the session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE shuffle partition coalescing so that small inputs still span several tasks."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def feed():
    """Return the path of a snapshot with realistic volume and data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    """Write a small snapshot consisting mostly of edge cases."""
    return write_snapshot(tmp_path_factory.mktemp("hostile"), seed=1)
