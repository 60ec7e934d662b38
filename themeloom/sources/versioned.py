"""A versioned Parquet table with idempotent writes: each version is written at most once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from themeloom.operators.joins import with_join_hint
from themeloom.sources.files import (
    list_completed_numbers,
    is_complete,
    numbered_path,
    write_numbered,
)

MERGE_FACTOR = 16
N_BUCKETS = 1 << 16
# Above this many buckets, a full scan is cheaper than filtering with an IN list.
MAX_LISTED_BUCKETS = N_BUCKETS // 4
SMALL_ROW_GROUPS = {"parquet.block.size": 4 << 20}

MergeFunction = Callable[[DataFrame], DataFrame]


def concatenated(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged; with this merge function, compaction only combines small files."""
    return rows


def make_sum_merger(*keys: str) -> MergeFunction:
    """Return a merge function that groups by `keys` and sums all other columns."""

    def sum_by_key(rows: DataFrame) -> DataFrame:
        metric_cols = [name for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in metric_cols]
        )

    return sum_by_key


class VersionedTable:
    """A table stored as `delta=<n>` (rows added by version n) and `snapshot=<n>` (all rows).

    `fold` merges rows from several versions into the current state, for example by summing counts
    or keeping the latest row per key. If it is set, every 16th version also compacts the last 16
    deltas into `merged=<n>`, every 256th the last 256, and so on. Readers therefore open few
    directories, and a row is rewritten once each time the history grows by a factor of 16.

    Partially written versions are invisible and rewriting a committed version is a no-op, so batch
    replays are idempotent. Rows are projected and cast to `schema`. Committed versions are never
    deleted. If `key` is set, rows are clustered by its hash bucket so `matching` can skip data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        fold: MergeFunction | None = None,
        key: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._fold = fold
        self._key = key

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order. Requires a full directory listing."""
        return sorted({*self._numbers("delta"), *self._numbers("snapshot")})

    def has(self, version: int, kind: str = "delta") -> bool:
        """Return whether `version` is committed for the given `kind`."""
        return is_complete(self._spark, self._folder, kind, version)

    def delta(self, version: int) -> DataFrame:
        """Return the rows appended by `version`."""
        return self._scan([("delta", version)])

    def unfolded(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot and subsequent versions without merging their rows."""
        return self._scan(self._live(before))

    def matching(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the unmerged rows whose key appears in `lookup_df`, which should be materialized.

        The bucket filter is pushed down to the scan to skip row groups with no matching bucket.
        """
        keys = lookup_df.select(self._key)
        buckets = [
            bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
        ]
        bucket_filter = buckets if len(buckets) <= MAX_LISTED_BUCKETS else None
        return self._scan(self._live(before), bucket_filter).join(
            with_join_hint(keys), self._key, "left_semi"
        )

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        live_dirs = self._live(None)
        is_compacted = all(kind == "snapshot" for kind, _ in live_dirs)
        return (
            self._scan(live_dirs)
            if is_compacted or not self._fold
            else self._fold(self._scan(live_dirs))
        )

    def append(self, version: int, rows: DataFrame) -> DataFrame:
        """Append a delta and return its stored rows. The cost does not grow with table size."""
        if not self.has(version):
            self._write(rows, "delta", version)
        if (
            self._fold
            and _compaction_span(version) > 1
            and not self.has(version, "merged")
        ):
            dirs_to_compact = [
                (kind, dir_version)
                for kind, dir_version in self._live(version + 1)
                if kind != "snapshot"
                and dir_version > version - _compaction_span(version)
            ]
            self._write(self._fold(self._scan(dirs_to_compact)), "merged", version)
        return self.delta(version)

    def publish(self, version: int, rows: DataFrame) -> None:
        """Merge `rows` into a new full snapshot; for small tables that consumers read directly."""
        if not self.has(version, "snapshot"):
            merged = self._fold(
                self.unfolded(before=version).unionByName(self._conformed(rows))
            )
            self._write(merged, "snapshot", version)

    def initialize(self, rows: DataFrame) -> None:
        """Write `rows` as snapshot 0 if the table has no versions yet."""
        if not self.versions():
            self._write(rows, "snapshot", 0)

    def compact(self) -> None:
        """Compact the table into a snapshot at the latest version."""
        for latest_version in self.versions()[-1:]:
            if not self.has(latest_version, "snapshot"):
                self._write(self.read(), "snapshot", latest_version)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[col(field.name).cast(field.dataType) for field in self._schema]
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(self._key), lit(N_BUCKETS))

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        rows, options = self._conformed(rows), {}
        if self._key:
            rows = rows.withColumn("bucket", self._bucket()).repartition("bucket")
            rows = rows.sortWithinPartitions("bucket")
            options = SMALL_ROW_GROUPS
        write_numbered(rows, self._folder, kind, version, options)

    def _numbers(self, kind: str) -> list[int]:
        return list_completed_numbers(self._spark, self._folder, kind)

    def _live(self, before: int | None) -> list[tuple[str, int]]:
        """List the (kind, version) directories covering versions below `before` (all if None)."""
        version = max(self.versions(), default=-1) if before is None else before - 1
        if self.has(version, "snapshot"):
            return [("snapshot", version)]
        base_version = max(
            (v for v in self._numbers("snapshot") if v < version), default=-1
        )
        live_dirs = [("snapshot", base_version)] if base_version >= 0 else []
        while version > base_version:
            if _compaction_span(version) > 1 and self.has(version, "merged"):
                live_dirs.append(("merged", version))
                version -= _compaction_span(version)
            else:
                live_dirs += [("delta", version)] if self.has(version) else []
                version -= 1
        return live_dirs

    def _scan(
        self, folders: list[tuple[str, int]], buckets: list[int] | None = None
    ) -> DataFrame:
        if not folders or buckets == []:
            return self._spark.createDataFrame([], self._schema).limit(0)
        paths = [numbered_path(self._folder, *folder) for folder in folders]
        if buckets is None:
            return self._spark.read.schema(self._schema).parquet(*paths)
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add("bucket", "integer")
        )
        bucket_predicate = f"bucket IN ({', '.join(map(str, buckets))})"
        return reader.parquet(*paths).where(bucket_predicate).drop("bucket")


def _compaction_span(version: int) -> int:
    """Return how many versions to compact: the largest `MERGE_FACTOR` power dividing `version`."""
    span = 1
    while version and version % (span * MERGE_FACTOR) == 0:
        span *= MERGE_FACTOR
    return span
