"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from newsloom.session import build_session
from newsloom.sources.warehouse import Warehouse
from tests import odd_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Tests are short, so the JVM's optimizing JIT compiler would cost more time than it saves.
    jvm_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Dderby.system.home={tmp_dir}"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            # Daylight saving time exposes expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"{jvm_options} -XX:+UseSerialGC",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the path to a sample export of realistic size and shape."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Write a small export with nulls, ties, duplicates, boundary values and malformed feeds."""
    return odd_tables.write_export(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_input_tables()
    )


@pytest.fixture(scope="session", params=["odd", "sample"])
def export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "news warehouse"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
