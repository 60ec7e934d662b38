"""Sums of document vectors, used to represent centroids and document frequencies.

A centroid is stored as the sum and count of its members; a corpus's document frequencies are the
sum of its binary term vectors. Sums can be merged across tasks, iterations and micro-batches.

Each sum is keyed by (corpus, run, cluster_id). Corpora are disjoint sets of documents modeled
separately (e.g. one per city); runs are independent models of the same documents (e.g. one per seed).

Sums have one dimension per vocabulary term, so they grow with the data. Their measured size
determines whether they are collected as `LocalSums` or stay on the executors as `ShardedSums`.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    col,
    inline,
    inline_outer,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from themeloom.operators.joins import lookup_join, measure_size_bytes, with_join_hint
from themeloom.runtime import get_broadcast_limit, materialize, get_pass_limit
from themeloom.vectors import packing, shards
from themeloom.vectors.block import Block
from themeloom.vectors.hashing import mix64
from themeloom.vectors.shards import METRIC_COLUMNS, KEY_COLUMNS

WHOLE_CORPUS = ""
KEY_SCHEMA = "corpus string, run bigint, cluster_id bigint"
# Hash bits per document, chosen so that the checksum of a trillion documents fits in 64 bits.
CHECKSUM_BITS = 22
HEADER_BYTES = 100
# Size of one cell as a table row, including its keys and metrics but excluding its term.
CELL_BYTES = 64

PARTIAL_SCHEMA = StructType(
    [
        StructField("corpus", StringType()),
        StructField("run", LongType()),
        StructField("cluster_id", LongType()),
        StructField("size", LongType()),
        StructField("error", DoubleType()),
        StructField("checksum", LongType()),
        StructField("terms", ArrayType(StringType())),
        StructField("totals", ArrayType(DoubleType())),
    ]
)
HEADER_SCHEMA = StructType(
    [*PARTIAL_SCHEMA[:-2], StructField("sq_total", DoubleType())]
)
SHARD_FRAGMENT_SCHEMA = (
    StructType().add("shard", IntegerType()).add("sums", BinaryType())
)
SHARD_SCHEMA = StructType([*SHARD_FRAGMENT_SCHEMA]).add(
    "heads", ArrayType(StructType([*HEADER_SCHEMA]).add("n_bytes", LongType()))
)


def compute_partial_sums(
    block: Block,
    cluster_ids: np.ndarray,
    run: int = 0,
    errors: np.ndarray | None = None,
) -> dict:
    """Return a block's per-cluster sums as columns, given each document's cluster and error."""
    unique_ids, cluster_indices = np.unique(cluster_ids, return_inverse=True)
    hashes = mix64(mix64(block.head("doc_id")) + ~cluster_ids.astype(np.uint64))
    heads = {
        "corpus": [block.corpus for _ in unique_ids],
        "run": np.full(len(unique_ids), run),
        "cluster_id": unique_ids,
        "size": np.bincount(cluster_indices),
        "error": (
            np.zeros(len(unique_ids))
            if errors is None
            else np.bincount(cluster_indices, errors)
        ),
        "checksum": np.bincount(
            cluster_indices, hashes >> np.uint64(64 - CHECKSUM_BITS)
        ).astype(np.int64),
    }
    cells = block.per_cell(cluster_indices), block.columns, block.values()
    terms, totals = Block.from_cells(
        pa.record_batch(heads), block.terms, *cells
    ).lists()
    return {**heads, "terms": terms, "totals": totals}


def pieces_of(
    partials: Iterable[pa.RecordBatch], n_shards: int, figures_by: str = "sum"
) -> Iterator[dict]:
    """Combine and shard a task's partial sums, yielding `SHARD_FRAGMENT_SCHEMA` columns."""
    for combined in shards.combine_partial_sums(partials, figures_by):
        fragments = [
            shards.to_bytes(fragment) for fragment in shards.cut(combined, n_shards)
        ]
        yield {"shard": range(n_shards), "sums": fragments}


def to_partial_sums(cells_df: DataFrame) -> DataFrame:
    """Convert rows of keys, metrics, `term` and `total` to partial sums of at most one term each."""
    return cells_df.select(
        *KEY_COLUMNS,
        *[zeroifnull(name).alias(name) for name in METRIC_COLUMNS],
        when(isnull("term"), array()).otherwise(array("term")).alias("terms"),
        when(isnull("term"), array()).otherwise(array("total")).alias("totals"),
    )


class VectorSums(ABC):
    """Keyed sums of sparse vectors, stored on the driver or sharded depending on their size.

    Attributes:
        membership: a fingerprint of the documents included in each sum.
    """

    spark: SparkSession
    membership: object

    @staticmethod
    def from_partials(
        partials: DataFrame, min_shards: int = 1, figures_by: str = "sum"
    ) -> VectorSums:
        """Aggregate partial sums of any size."""
        n_shards = max(
            min_shards, partials.sparkSession.sparkContext.defaultParallelism
        )
        split_by_shard = partial(pieces_of, n_shards=n_shards, figures_by=figures_by)
        fragments_df = packing.map_batches(
            partials, split_by_shard, SHARD_FRAGMENT_SCHEMA
        )
        return VectorSums.from_pieces(fragments_df, n_shards, figures_by)

    @staticmethod
    def from_pieces(
        fragments_df: DataFrame, n_shards: int, figures_by: str = "sum"
    ) -> VectorSums:
        """Merge fragments from `pieces_of` on the executors, collecting the result only if small."""

        def merge_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            return _merge_shard_fragments(batches, figures_by)

        partitioned_df = fragments_df.repartitionById(n_shards, "shard")
        sharded = ShardedSums(
            materialize(
                packing.map_batches(partitioned_df, merge_fragments, SHARD_SCHEMA)
            ),
            n_shards,
        )
        if sharded.n_bytes > get_pass_limit(sharded.spark):
            return sharded
        return LocalSums(sharded.spark, sharded.partials().toArrow())

    @staticmethod
    def from_totals(totals_df: DataFrame) -> VectorSums:
        """Load sums from a stored table of (cluster_id, size, term, total).

        A row with a null term represents an empty vector. Only small tables are collected
        directly; larger ones within the broadcast limit are packed on the executors first.
        """
        constants = {"corpus": WHOLE_CORPUS, "run": 0, "error": 0.0, "checksum": 0}
        cells_df = totals_df.withColumns(
            {
                name: lit(value).cast(PARTIAL_SCHEMA[name].dataType)
                for name, value in constants.items()
            }
        )
        spark = cells_df.sparkSession
        n_bytes = measure_size_bytes(cells_df)
        # Metrics are already totals and may repeat on every row of a sum, so aggregate with max.
        if n_bytes <= get_pass_limit(spark):
            return LocalSums(
                spark, to_partial_sums(cells_df).toArrow(), figures_by="max"
            )
        sums = VectorSums.from_partials(to_partial_sums(cells_df), figures_by="max")
        if isinstance(sums, ShardedSums) and n_bytes <= get_broadcast_limit(spark):
            return sums.collected()
        return sums

    @staticmethod
    def from_weights(weights_df: DataFrame) -> VectorSums:
        """Load centroids from a table of (cluster_id, term, weight), counting each as one document."""
        size = lit(1).cast("long").alias("size")
        total = col("weight").alias("total")
        return VectorSums.from_totals(
            weights_df.select("cluster_id", size, "term", total)
        )

    @staticmethod
    def from_stored(stored_df: DataFrame) -> VectorSums:
        """Restore sums exactly from their stored `partials()`.

        Fitting resumes from these sums, so they are collected only if within the per-pass limit.
        """
        partials = stored_df.select(*PARTIAL_SCHEMA.names)
        if measure_size_bytes(partials) <= get_pass_limit(stored_df.sparkSession):
            return LocalSums(stored_df.sparkSession, partials.toArrow())
        return VectorSums.from_partials(partials)

    @staticmethod
    def added(parts: Sequence[VectorSums]) -> VectorSums:
        """Merge the sums from all parts, adding those that share a key."""
        spark = parts[0].spark
        if all(isinstance(part, LocalSums) for part in parts):
            combined = pa.concat_tables([part.table() for part in parts])
            if combined.nbytes <= get_broadcast_limit(spark):
                return LocalSums(spark, combined)
        partials = reduce(DataFrame.unionByName, [part.partials() for part in parts])
        shard_counts = [
            part.n_shards for part in parts if isinstance(part, ShardedSums)
        ]
        return VectorSums.from_partials(partials, max(shard_counts, default=1))

    @abstractmethod
    def heads(self) -> pd.DataFrame:
        """Return each sum's keys, metrics and `sq_total`, sorted by key.

        Intended for models with a configured number of clusters.
        """

    @abstractmethod
    def partials(self) -> DataFrame:
        """Return the sums as a DataFrame with `PARTIAL_SCHEMA`."""

    @abstractmethod
    def means(self) -> DataFrame:
        """Return (corpus, run, cluster_id, size, term, total, weight), where weight = total / size.

        Only positive weights have a row; an all-zero sum gives one with a null term and weight 0.
        """

    @abstractmethod
    def renamed(self, heads: pd.DataFrame) -> VectorSums:
        """Select the given rows of `heads()` and rekey them by their updated `run` and `cluster_id`.

        Sums that map to the same key are added.
        """


class LocalSums(VectorSums):
    """Sums within the broadcast limit, stored as a single block on the driver."""

    def __init__(
        self, spark: SparkSession, partials: pa.Table, figures_by: str = "sum"
    ):
        block = shards.sum_by_key(partials, figures_by)
        self.spark = spark
        self.block = block.with_heads(sq_total=block.sq_norms())
        self.membership = block.heads.select(
            [*KEY_COLUMNS, "size", "checksum"]
        ).to_pydict()

    def table(self) -> pa.Table:
        """Return the sums as an Arrow table with `PARTIAL_SCHEMA`."""
        return _to_arrow_table(self.block)

    def heads(self) -> pd.DataFrame:
        return self.block.heads.to_pandas()

    def partials(self) -> DataFrame:
        return self.spark.createDataFrame(self.table(), PARTIAL_SCHEMA)

    def means(self) -> DataFrame:
        cells = inline_outer(arrays_zip("terms", "totals")).alias("term", "total")
        return _compute_means(self.partials().select(*KEY_COLUMNS, "size", cells))

    def renamed(self, heads: pd.DataFrame) -> VectorSums:
        new_keys = {
            name: heads[name].to_numpy(np.int64) for name in ("run", "cluster_id")
        }
        rekeyed = self.block.take(heads.index.to_numpy(np.int64)).with_heads(**new_keys)
        return LocalSums(self.spark, _to_arrow_table(rekeyed))


class ShardedSums(VectorSums):
    """Sums too large to collect, stored as shards in the shared directory.

    Attributes:
        shard_rows: one `SHARD_SCHEMA` row per shard.
        few_heads: the cached result of `heads()` if small enough to broadcast, otherwise None.
        n_bytes: the size of the sums as a table of cells; infinite if `few_heads` is None.
    """

    def __init__(self, shard_rows: DataFrame, n_shards: int):
        self.spark = shard_rows.sparkSession
        self.shard_rows = shard_rows
        self.n_shards = n_shards
        agg_exprs = [
            F.sum(name).alias(name) for name in (*METRIC_COLUMNS, "sq_total", "n_bytes")
        ]
        self._profile = (
            shard_rows.select(inline("heads")).groupBy(*KEY_COLUMNS).agg(*agg_exprs)
        )
        max_rows = min(int(get_pass_limit(self.spark) // HEADER_BYTES), 2**30)
        profile = self._profile.limit(max_rows + 1).toArrow().to_pandas()
        self.few_heads, self.n_bytes = None, math.inf
        if len(profile) <= max_rows:
            self.n_bytes = profile.pop("n_bytes").sum()
            self.few_heads = profile.sort_values(KEY_COLUMNS, ignore_index=True)

    @cached_property
    def cells(self) -> DataFrame:
        """The sums exploded into rows of (corpus, run, cluster_id, term, total)."""
        cells = inline(arrays_zip("terms", "totals")).alias("term", "total")
        return self.partials().select(*KEY_COLUMNS, cells)

    @cached_property
    def head_rows(self) -> DataFrame:
        """The keys, metrics and squared norm (`sq_total`) of each sum."""
        return materialize(self._profile.drop("n_bytes"))

    @cached_property
    def membership(self) -> object:
        fingerprint_columns = [*KEY_COLUMNS, "size", "checksum"]
        if self.few_heads is not None:
            return self.few_heads[fingerprint_columns].to_dict("list")
        return self.head_rows.agg(bit_xor(xxhash64(*fingerprint_columns))).collect()[0][
            0
        ]

    def bare_heads(self) -> Block:
        """Return `few_heads` as a header-only block, empty if there were too many to collect."""
        records = [] if self.few_heads is None else self.few_heads.to_dict("records")
        heads = pa.RecordBatch.from_pylist(records, to_arrow_schema(HEADER_SCHEMA))
        return Block.from_lists(
            heads, pa.array([[]] * len(heads), pa.list_(pa.string()))
        )

    def collected(self) -> LocalSums:
        """Collect the sums into one block, transferring shards compressed and dictionary-encoded."""
        schema = to_arrow_schema(PARTIAL_SCHEMA)
        serialized = self.shard_rows.select("sums").toArrow().to_batches()
        batches = [
            pa.RecordBatch.from_pydict(columns, schema)
            for columns in _deserialize_shard_sums(iter(serialized))
        ]
        return LocalSums(self.spark, pa.Table.from_batches(batches, schema))

    def heads(self) -> pd.DataFrame:
        if self.few_heads is not None:
            return self.few_heads.copy()
        return (
            self.head_rows.toArrow()
            .to_pandas()
            .sort_values(KEY_COLUMNS, ignore_index=True)
        )

    def partials(self) -> DataFrame:
        return packing.map_batches(
            self.shard_rows.select("sums"), _deserialize_shard_sums, PARTIAL_SCHEMA
        )

    def means(self) -> DataFrame:
        sizes_df = self.head_rows.select(*KEY_COLUMNS, "size")
        zero_sums_df = self.head_rows.where(col("sq_total") == 0).select(
            *KEY_COLUMNS, "size"
        )
        cells_df = lookup_join(self.cells, sizes_df, KEY_COLUMNS)
        return _compute_means(
            cells_df.unionByName(zero_sums_df, allowMissingColumns=True)
        )

    def renamed(self, heads: pd.DataFrame) -> VectorSums:
        key_mapping = self.heads()[KEY_COLUMNS].join(
            heads[["run", "cluster_id"]], how="inner", rsuffix="_new"
        )
        schema = f"{KEY_SCHEMA}, run_new bigint, cluster_id_new bigint"
        matched_df = self.partials().join(
            with_join_hint(self.spark.createDataFrame(key_mapping, schema)), KEY_COLUMNS
        )
        new_keys = {"run": col("run_new"), "cluster_id": col("cluster_id_new")}
        return VectorSums.from_partials(matched_df.withColumns(new_keys), self.n_shards)


def _merge_shard_fragments(
    fragments: Iterator[pa.RecordBatch], figures_by: str
) -> Iterator[dict]:
    """Merge the fragments of one shard into a single `SHARD_SCHEMA` row."""
    blocks: list[Block] = []
    for batch in fragments:
        shard = batch["shard"][:1]
        for value in batch["sums"]:
            blocks.append(shards.from_bytes(value.as_buffer()))
            if (
                sum(len(block) + len(block.amounts) for block in blocks[1:])
                >= shards.COMBINED_CELLS
            ):
                blocks = [shards.sum_blocks(blocks, figures_by)]
    if blocks:
        merged = shards.sum_blocks(blocks, figures_by)
        merged = merged.with_heads(sq_total=merged.sq_norms())
        term_bytes = (
            pc.binary_length(merged.terms).to_numpy().astype(np.int64) + CELL_BYTES
        )
        n_bytes = (
            merged.per_row(term_bytes[merged.columns]).astype(np.int64) + HEADER_BYTES
        )
        heads = packing.list_column(
            merged.with_heads(n_bytes=n_bytes).heads.to_struct_array(), 1
        )
        yield {"shard": shard, "sums": [shards.to_bytes(merged)], "heads": heads}


def _deserialize_shard_sums(shard_rows: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in shard_rows:
        for value in batch["sums"]:
            shard = shards.from_bytes(value.as_buffer())
            terms, totals = shard.lists()
            yield {**shard.head_columns(), "terms": terms, "totals": totals}


def _to_arrow_table(sums: Block) -> pa.Table:
    heads = sums.heads.select(KEY_COLUMNS + METRIC_COLUMNS)
    return pa.table([*heads.columns, *sums.lists()], names=PARTIAL_SCHEMA.names)


def _compute_means(cells_df: DataFrame) -> DataFrame:
    total = zeroifnull("total")
    weight = total / col("size")
    return cells_df.select(
        *KEY_COLUMNS, "size", "term", total.alias("total"), weight.alias("weight")
    )
