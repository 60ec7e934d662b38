"""Helpers for reading test tables without Spark and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tests import brute_force

# Low enough to force models and lookup tables of a few dozen terms onto the non-broadcast paths.
TINY_BROADCAST_LIMIT = 400


@dataclass(frozen=True)
class Tables:
    """A directory of Parquet input tables."""

    folder: Path

    @property
    def dir(self) -> str:
        return str(self.folder)

    def table(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def sql(self, query: str) -> tuple[list[str], list[tuple]]:
        """Run a DuckDB query against the tables and return its column names and rows."""
        with duckdb.connect() as connection:
            for path in self.folder.glob("*.parquet"):
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
            result = connection.sql(query)
            return result.columns, result.fetchall()

    def line_docs(self) -> brute_force.Docs:
        lines = self.rows("review_lines")
        return {row["line_id"]: brute_force.line_terms(row["line"]) for row in lines}

    def long_reviews(self) -> list[dict]:
        """Return the distinct reviews with more than 50 words, each with its `terms`."""
        return brute_force.long_text_rows(self.rows("reviews"), "review_id")

    def saved(self) -> brute_force.Vectors:
        centroids: brute_force.Vectors = {}
        for row in self.rows("saved_centroids"):
            centroids.setdefault(row["cluster_id"], {})[row["term"]] = row["weight"]
        return centroids


def _normalize_value(value: object) -> object:
    """Convert rows, structs, lists and arrays to tuples, and NumPy scalars to Python scalars."""
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_normalize_value(item) for item in value)
    return value.item() if isinstance(value, np.generic) else value


def _sort_key(value: object) -> str:
    if isinstance(value, tuple):
        return f"({','.join(map(_sort_key, value))})"
    return "" if isinstance(value, float) else repr(value)


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(_normalize_value, rows), key=_sort_key)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right, tolerance), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, tables: Tables, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, rows = tables.sql(query)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)


def read_text_lines(directory: Path) -> list[str]:
    """Read the lines of all text part files that Spark wrote to a directory."""
    parts = sorted(directory.glob("part-*"))
    return [
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Set a Spark config value for a `with` block and unset it on exit. None keeps the default."""
    if value is not None:
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def result_bytes(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the total bytes of task results that the given jobs sent to the driver."""
    return sum(stage.resultSize() for stage in _iter_stages(spark, job_ids))


def shuffled_rows(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the total number of shuffle records written by the given jobs."""
    return sum(stage.shuffleWriteRecords() for stage in _iter_stages(spark, job_ids))


def shuffled_bytes(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the total number of shuffle bytes written by the given jobs."""
    return sum(stage.shuffleWriteBytes() for stage in _iter_stages(spark, job_ids))


def _iter_stages(spark: SparkSession, job_ids: Iterable[int]) -> Iterator:
    tracker = spark.sparkContext.statusTracker()
    store = spark._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        try:
            yield store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # In long sessions the status store evicts skipped stages first; they ran no tasks.
            if "No stage with id" not in str(error):
                raise
