import logging
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebell.operators import sizing
from closebell.session import session_builder, settings
from tests.odd_tables import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, NON_UTC_SETTINGS, SCHEMAS, write_tables

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "1")
        .config("spark.driver.memory", "4g")
        # The tests run many short jobs, so the optimizing JIT compiler is not worth its overhead.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of all sample input tables, with roughly ten thousand bars."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small input tables with many ties, duplicates and edge-case values."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every input table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def log(caplog) -> Callable[[], str]:
    """Provide a callable that returns the library's log output captured during the test."""
    caplog.set_level(logging.INFO, "closebell")
    return lambda: "\n".join(caplog.messages)


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force large-data code paths on small tables: hot-key handling, many files, no broadcasts."""
    monkeypatch.setattr(sizing, "MIN_PARTITION_BYTES", 1)
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def far_from_utc(spark) -> Iterator[None]:
    with settings(spark, NON_UTC_SETTINGS):
        yield
