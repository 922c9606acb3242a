"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from placeloom.session import build_session
from placeloom.sources.tables import SCHEMAS, table_path
from placeloom.storage.scratch import cleanup_scratch
from tests.helpers import session_settings
from tests.odd_rows import inject_edge_case_rows


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # Any join that degenerates into a cartesian product fails its test.
            "spark.sql.crossJoin.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    cleanup_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the unmodified sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Path to a copy of the sample tables with edge-case rows injected."""
    folder = tmp_path_factory.mktemp("tables")
    inject_edge_case_rows(Path(sample_dir), folder)
    return str(folder)


@pytest.fixture(scope="session")
def duck(data_dir):
    """A DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    yield connection
    connection.close()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-input code paths by disabling auto-broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
