"""Spark session setup, configuration and shared storage that survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_KEY = "spark.checkpoint.dir"
OUTPUT_FOLDER_KEY = "spark.themeloom.outputDir"
BROADCAST_LIMIT_KEY = "spark.themeloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# A fit makes many passes, so each may collect only this fraction of the broadcast limit.
PASS_LIMIT_FRACTION = 1 / 16
# Spark's default size estimate, in bytes, for a table without statistics.
UNKNOWN_SIZE = 2**63 - 1

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations rerun the same plans; the default of 100 entries is too small to cache them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

CONCURRENT_RUNS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")

log = logging.getLogger(__name__)
_cache_lock = threading.Lock()
_cache_users: list[int] = []


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with `settings` overriding the library defaults."""
    merged = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table or model that may be collected or broadcast.

    The limit is capped at a quarter of `spark.driver.maxResultSize`, unless that is unlimited.
    """
    limit = int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))
    max_result_size = (
        spark._jsc.sc().conf().getSizeAsBytes("spark.driver.maxResultSize", "1g")
    )
    return min(limit, max_result_size // 4) if max_result_size else limit


def get_pass_limit(spark: SparkSession) -> float:
    """Return the maximum size in bytes of the sums that one pass over a corpus may collect."""
    return get_broadcast_limit(spark) * PASS_LIMIT_FRACTION


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="themeloom-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/themeloom/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return `out_dir`, falling back to `<configured root>/<job>` and then to a scratch folder."""
    root = spark.conf.get(OUTPUT_FOLDER_KEY, None)
    folder = out_dir or (
        f"{root.rstrip('/')}/{job}" if root else new_scratch_folder(spark, job)
    )
    log.info("%s writes to %s", job, folder)
    return str(folder).rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return _with_bounded_size_estimate(frame.checkpoint())


def _with_bounded_size_estimate(checkpointed: DataFrame) -> DataFrame:
    """Reset a checkpointed DataFrame's size estimate if it exceeds `UNKNOWN_SIZE`.

    Spark estimates a join's size as the product of its input sizes, and a checkpoint inherits that.
    In a loop the estimate compounds until big-integer arithmetic dominates query planning.
    """
    spark = checkpointed.sparkSession
    plan = checkpointed._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() <= UNKNOWN_SIZE:
        return checkpointed
    jdf = spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False)
    return DataFrame(jdf, spark)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the last `with` block using it exits."""
    with _cache_lock:
        if id(frame) not in _cache_users:
            frame.persist()
        _cache_users.append(id(frame))
    try:
        yield frame
    finally:
        with _cache_lock:
            _cache_users.remove(id(frame))
            if id(frame) not in _cache_users:
                frame.unpersist()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to independent items in a thread pool to keep executors busy between passes."""
    with ThreadPoolExecutor(CONCURRENT_RUNS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
