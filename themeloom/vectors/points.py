"""Distributed low-dimensional dense vectors and aggregate statistics over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exists, explode, posexplode
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from themeloom.operators.ranking import sample_ids
from themeloom.runtime import get_broadcast_limit, cached, materialize
from themeloom.vectors.packing import list_column, map_batches

PointReader = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]
DOUBLE_ARRAY_TYPE = ArrayType(DoubleType())


class Points:
    """Dense vectors of dimension `width`, read by tasks as (ids, matrix) with one row per id."""

    def __init__(self, df: DataFrame, ids: Column, reader: PointReader, width: int):
        """`ids` is an array column of the point ids in each row of `df`."""
        self._frame = df
        self._ids = ids
        self._read = reader
        self.width = width

    @staticmethod
    def of(df: DataFrame, width: int) -> Points:
        """Build points from (doc_id, features) rows, each with exactly `width` features."""

        def read(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                values = batch["features"].flatten().to_numpy()
                yield batch["doc_id"].to_numpy(), values.reshape(len(batch), width)

        stored = materialize(df.select("doc_id", "features"))
        return Points(stored, array("doc_id"), read, width)

    @contextmanager
    def cached(self) -> Iterator[Points]:
        """Cache the points on the executors for the duration of a `with` block."""
        with cached(self._frame):
            yield self

    @cached_property
    def _n_tasks(self) -> int:
        return self._frame.rdd.getNumPartitions()

    def total(self, statistic: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Compute a fixed-size `statistic` for each matrix of points and sum the results.

        Each task emits one array. If their total size exceeds the broadcast limit, they are
        aggregated on the executors instead of the driver.
        """
        read = self._read
        zero = statistic(np.empty((0, self.width)))

        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            partial_sum = sum((statistic(matrix) for _, matrix in read(batches)), zero)
            yield {"part": list_column(partial_sum.ravel(), 1)}

        parts = map_batches(
            self._frame, sum_batches, StructType().add("part", DOUBLE_ARRAY_TYPE)
        )
        if self._n_tasks * zero.nbytes <= get_broadcast_limit(self._frame.sparkSession):
            arrays = parts.toArrow()["part"].to_numpy()
            return sum(arrays, zero.ravel()).reshape(zero.shape)
        exploded = parts.select(posexplode("part").alias("place", "number"))
        sums = exploded.groupBy("place").agg(F.sum("number").alias("total")).toArrow()
        indices = sums["place"].to_numpy()
        totals = sums["total"].to_numpy()
        return np.bincount(indices, totals, minlength=zero.size).reshape(zero.shape)

    def with_columns(
        self, func: Callable[[np.ndarray], Mapping], fields: Sequence[StructField]
    ) -> DataFrame:
        """Return one row per point with `doc_id` and the `fields` `func` computes per matrix."""
        read = self._read
        return map_batches(
            self._frame,
            lambda batches: (
                {"doc_id": ids, **func(matrix)} for ids, matrix in read(batches)
            ),
            StructType([StructField("doc_id", LongType()), *fields]),
        )

    def draw(self, n_samples: int, seed: int) -> np.ndarray:
        """Return the points selected by `sample_ids`, in order. Only the sample is collected."""
        all_ids = self._frame.select(explode(self._ids).alias("doc_id"))
        read = self._read
        sampled_ids = sample_ids(all_ids, "doc_id", n_samples, seed)

        def fetch_points(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for ids, matrix in read(batches):
                rows = np.flatnonzero(np.isin(ids, sampled_ids))
                yield {
                    "doc_id": ids[rows],
                    "point": list_column(matrix[rows].ravel(), len(rows)),
                }

        matched_df = self._frame.where(
            exists(self._ids, lambda id_: id_.isin(sampled_ids))
        )
        schema = StructType().add("doc_id", LongType()).add("point", DOUBLE_ARRAY_TYPE)
        points = dict(map_batches(matched_df, fetch_points, schema).collect())
        return np.array([points[id_] for id_ in sampled_ids]).reshape(
            len(sampled_ids), self.width
        )
