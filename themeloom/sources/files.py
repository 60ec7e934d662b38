"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`, without glob expansion."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a single UTF-8 file at exactly `path`, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def reserve_output_path(spark: SparkSession, path: str) -> None:
    """Reserve an output path that later runs may overwrite; raise if it exists but is unreserved.

    The reservation is an empty hidden marker file next to the path.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, marker = _resolve_hadoop_path(
        spark,
        f"{hadoop_path.getParent().toString()}/.{hadoop_path.getName()}.themeloom",
    )
    if not file_system.exists(marker):
        if file_system.exists(hadoop_path):
            raise FileExistsError(
                f"{path} is not this library's output and will not be replaced"
            )
        file_system.createNewFile(marker)


def write_numbered(
    frame: DataFrame,
    folder: str,
    prefix: str,
    number: int,
    options: Mapping | None = None,
) -> None:
    """Write Parquet to `<folder>/<prefix>=<number>`, with a success marker on completion."""
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**(options or {})).mode("overwrite").parquet(
        numbered_path(folder, prefix, number)
    )


def numbered_path(folder: str, prefix: str, number: int) -> str:
    """Return the path of a numbered table under `folder`."""
    return f"{folder}/{prefix}={number}"


def is_complete(spark: SparkSession, folder: str, prefix: str, number: int) -> bool:
    """Return whether a numbered table has a success marker, without listing any folder."""
    return exists(spark, f"{numbered_path(folder, prefix, number)}/{SUCCESS_MARKER}")


def list_completed_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """List the numbers of the fully written tables with this prefix, in ascending order."""
    escaped_folder = re.sub(r"([\\{}\[\]*?])", r"\\\1", folder)
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escaped_folder}/{prefix}=*/{SUCCESS_MARKER}"
    )
    markers = file_system.globStatus(pattern) or []
    return sorted(
        int(marker.getPath().getParent().getName().partition("=")[2])
        for marker in markers
    )
