"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from chatlens.session import build_session
from tests import awkward_rows

# Set this to run the result comparisons against a different directory of tables.
EXTERNAL_TABLES_DIR = os.environ.get("CHATLENS_TEST_TABLES")


@pytest.fixture(scope="session")
def spark():
    # A half-hour offset with daylight saving exposes any dependence on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_root, tmp_path_factory):
    """Directory of the smallest sample tables, with edge-case rows appended to each."""
    if EXTERNAL_TABLES_DIR:
        return EXTERNAL_TABLES_DIR
    tables_dir = tmp_path_factory.mktemp("tables")
    awkward_rows.write_tables(sample_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def training_dir(sample_root):
    """Directory of sample tables large enough to train models on."""
    return EXTERNAL_TABLES_DIR or str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_root):
    """Directory of sample tables large enough to compare model quality."""
    return str(sample_root / "sf0.1")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
