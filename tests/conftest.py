"""Shared fixtures for Spark sessions and test datasets."""

import os
from pathlib import Path

import pytest

from fareloom import get_session
from tests.samples import generate_adversarial_tables, write_tables

pytest.register_assert_rewrite("tests.support")

# Use a time zone far from UTC with a 30-minute DST shift. Disable partition coalescing and
# automatic broadcast joins so that small inputs exercise the same code paths as large ones.
_ADVERSARIAL_SETTINGS = {
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            # Each sort and aggregate allocates a full memory page; the default is oversized here.
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_spark(spark):
    session = spark.newSession()
    for key, value in _ADVERSARIAL_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def realistic():
    """Return the path to a small but realistic set of raw tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the tables in sf0.01.", False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    """Return the path to generated raw tables with ties, nulls, boundary values and skewed keys."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the path to a set of empty raw tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
