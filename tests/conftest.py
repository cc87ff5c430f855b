"""Shared fixtures for the Spark session, sample data and synthetic source tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockwire.session import override_conf, get_or_create_session
from tests.messy import generate_messy_tables
from tests.support import CLUSTER_LIKE_CONF, write_tables


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").config(
        map={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session = get_or_create_session(builder)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture
def as_on_a_cluster(spark):
    with override_conf(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def source(tmp_path_factory):
    """Return a function that writes tables, given as lists of rows, to a new source folder."""
    return lambda tables: write_tables(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
