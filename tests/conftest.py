"""Shared pytest fixtures for the Spark session and input datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import generate_edge_case_rows, write_tables
from tests.support import TINY_BROADCAST_LIMIT, Tables, setting
from themeloom.runtime import BROADCAST_LIMIT_KEY, build_session

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--exhaustive", action="store_true", help="also run the slower variants"
    )


def pytest_runtest_setup(item: pytest.Item) -> None:
    if item.get_closest_marker("exhaustive") and not item.config.getoption(
        "exhaustive", False
    ):
        pytest.skip("needs --exhaustive")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        # Use four cores and retry failed tasks once.
        "spark.master": "local[4, 2]",
        "spark.driver.memory": "4g",
        # Small jobs do not benefit from the optimising JIT compiler or concurrent GC.
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Timestamps are timezone-naive, so results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("themeloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Tables:
    """Return a realistic dataset with about a thousand reviews."""
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty() -> Tables:
    """Return a small version of the sample with nulls and duplicates, or skip if unavailable."""
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "odd"
    if not data_dir.is_dir():
        pytest.skip(f"needs the tables in {data_dir}")
    return Tables(data_dir)


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    """Create small synthetic tables of edge cases: nulls, duplicates, ties and empty texts."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(params=[None, TINY_BROADCAST_LIMIT], ids=["broadcast", "joined"])
def any_model_size(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test with the default broadcast limit and with one too low for any model."""
    with setting(spark, BROADCAST_LIMIT_KEY, request.param):
        yield


@pytest.fixture(
    params=[pytest.param("sample", marks=pytest.mark.exhaustive), "dirty", "odd"]
)
def tables(request: pytest.FixtureRequest) -> Tables:
    """Run a test on the sample, dirty and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(
    params=[
        pytest.param(("sample", None), marks=pytest.mark.exhaustive),
        ("odd", None),
        ("odd", TINY_BROADCAST_LIMIT),
    ],
    ids=["sample", "odd", "odd-joined"],
)
def all_tables(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[Tables]:
    """Run a test on the sample, then on the edge cases with default and tiny broadcast limits."""
    fixture_name, limit = request.param
    with setting(spark, BROADCAST_LIMIT_KEY, limit):
        yield request.getfixturevalue(fixture_name)
