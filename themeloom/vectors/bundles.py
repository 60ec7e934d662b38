"""Join sharded sums to stored blocks without routing them through the driver.

Blocks are ordered by corpus and grouped into bundles of bounded size. Each bundle requests its
term weights from the shards and receives each weight once, however many of its blocks use it.
Terms are deduplicated per bundle, so frequent terms cannot skew the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, octet_length, zeroifnull
from pyspark.sql.types import BinaryType, IntegerType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from themeloom.operators.joins import SLOT_BYTES
from themeloom.operators.ranking import with_global_index
from themeloom.runtime import get_broadcast_limit, cached
from themeloom.vectors import packing, shards
from themeloom.vectors.block import Block
from themeloom.vectors.sums import ShardedSums

BUNDLE_BYTES = 64 * 1024 * 1024
MESSAGE_SCHEMA = (
    StructType()
    .add("shard", IntegerType())
    .add("bundle", IntegerType())
    .add("message", BinaryType())
)


class Bundles:
    """Stored blocks partitioned into evenly sized bundles, one per task.

    With a `cache_stack`, bundles and their requests are cached, so each pass shuffles only weights.
    """

    def __init__(self, blocks: DataFrame, cache_stack: ExitStack | None):
        n_bytes = sum(octet_length(name).cast("long") for name in packing.STORED_ARRAYS)
        sizes = blocks.select("corpus", "block_id", n_bytes.alias("bytes"))
        indexed = with_global_index(
            sizes, ["corpus", "block_id"], "place", running="bytes"
        )
        n_blocks, total_bytes = indexed.agg(
            count("*"), zeroifnull(F.sum("bytes"))
        ).collect()[0]
        n_cores = blocks.sparkSession.sparkContext.defaultParallelism
        self._count = max(
            min(n_blocks, n_cores), math.ceil(total_bytes / BUNDLE_BYTES), 1
        )

        midpoint = col("running_bytes") - col("bytes") / 2
        bundle_id = (
            floor(midpoint / total_bytes * self._count).cast("int").alias("bundle")
        )
        is_small = n_blocks * 2 * SLOT_BYTES <= get_broadcast_limit(blocks.sparkSession)
        lookup_df = indexed.select("block_id", bundle_id).hint(
            "broadcast" if is_small else "merge"
        )
        bundled = blocks.join(lookup_df, "block_id")
        self._caches = cache_stack
        self._blocks = self._kept(
            bundled.repartitionById(self._count, "bundle"), "bundle"
        )
        self._requests: dict[int, DataFrame] = {}

    def beside(self, sums: ShardedSums) -> packing.CoGroupedFrames:
        """Cogroup each bundle's blocks with its shard responses; see `decode`."""
        shard_rows = sums.shard_rows.select("shard", "sums").repartitionById(
            sums.n_shards, "shard"
        )
        responses = (
            shard_rows.groupBy("shard")
            .cogroup(self._requests_to(sums.n_shards).groupBy("shard"))
            .applyInArrow(_build_shard_responses, MESSAGE_SCHEMA)
            .repartitionById(self._count, "bundle")
        )
        return packing.CoGroupedFrames(self._blocks, responses, "bundle")

    def _requests_to(self, n_shards: int) -> DataFrame:
        def build_requests(blocks: pa.Table) -> pa.Table:
            corpora = pc.unique(blocks["corpus"])
            terms = _build_dictionary(blocks)
            term_indices = shards.term_indices_by_shard(terms, n_shards)
            messages = [
                shards.build_request(corpora, terms, indices)
                for indices in term_indices
            ]
            columns = [
                range(n_shards),
                [blocks["bundle"][0].as_py()] * n_shards,
                messages,
            ]
            return pa.table(columns, to_arrow_schema(MESSAGE_SCHEMA))

        if n_shards not in self._requests:
            dictionaries = self._blocks.select("bundle", "corpus", "terms").groupBy(
                "bundle"
            )
            df = dictionaries.applyInArrow(build_requests, MESSAGE_SCHEMA)
            self._requests[n_shards] = self._kept(
                df.repartitionById(n_shards, "shard"), "shard"
            )
        return self._requests[n_shards]

    def _kept(self, df: DataFrame, sort_key: str) -> DataFrame:
        if self._caches is None:
            return df
        cached_df = self._caches.enter_context(
            cached(df.sortWithinPartitions(sort_key))
        )
        # Spark only knows a cached DataFrame's partitioning once it is materialized.
        cached_df.count()
        return cached_df


def decode(
    pair: Iterator[pa.Table], heads_of: Callable[[Block], Block]
) -> Iterator[tuple[Block, Block]]:
    """Yield each block in a bundle with its corpus's sums, aligned to the block's terms.

    `heads_of` returns only the metadata (heads) of a block's sums, if it was broadcast. That
    metadata takes precedence, so tasks use exactly the same values as the caller.
    """
    blocks, responses = pair
    messages = [value.as_buffer() for value in responses["message"]]
    ordered = [messages[i] for i in pc.sort_indices(responses["shard"]).to_pylist()]
    sums = (
        shards.merge_responses(ordered, _build_dictionary(blocks)) if ordered else None
    )
    for i in pc.sort_indices(blocks["block_id"]).to_pylist():
        (block,) = packing.decode(blocks.slice(i, 1).to_batches())
        metadata = heads_of(block)
        aligned = metadata if sums is None else sums.beside(block)
        yield block, (
            aligned.with_heads(**metadata.head_columns()) if len(metadata) else aligned
        )


def _build_dictionary(blocks: pa.Table) -> pa.Array:
    return shards.dictionary([chunk.flatten() for chunk in blocks["terms"].chunks])


def _build_shard_responses(shard_row: pa.Table, requests: pa.Table) -> pa.Table:
    packing.freeze_gc()
    schema = to_arrow_schema(MESSAGE_SCHEMA)
    if not len(shard_row):
        return schema.empty_table()
    shard = shards.from_bytes(shard_row["sums"][0].as_buffer())
    messages = [
        shards.build_response(shard, req.as_buffer()) for req in requests["message"]
    ]
    return pa.table([requests["shard"], requests["bundle"], messages], schema)
