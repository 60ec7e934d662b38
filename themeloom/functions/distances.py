"""Row-level vector distances and nearest-centroid selection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    get,
    lit,
    map_values,
    map_zip_with,
    zeroifnull,
    zip_with,
)

from themeloom.functions.arrays import let

# Squared distances within this tolerance are tied, and values below it count as zero. This absorbs
# floating-point error, so results do not depend on the order in which partitions are summed.
TIE_TOLERANCE = 1e-9


def sparse_sq_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between term-count maps; missing terms count as 0."""
    diffs = map_zip_with(left, right, lambda _, a, b: zeroifnull(a) - zeroifnull(b))
    return aggregate(map_values(diffs), lit(0).cast("long"), lambda acc, x: acc + x * x)


def dense_sq_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two numeric arrays of equal length."""
    diffs = zip_with(left, right, lambda a, b: a.cast("double") - b)
    return aggregate(diffs, lit(0.0), lambda acc, x: acc + x * x)


def nearest_candidate(candidates: Column) -> Column:
    """Return the struct with the lowest `sq_dist` in an array, taking the first on ties."""
    return let(
        array_min(candidates["sq_dist"]),
        lambda min_sq_dist: get(
            F.filter(candidates, lambda c: c["sq_dist"] <= min_sq_dist + TIE_TOLERANCE),
            0,
        ),
    )
