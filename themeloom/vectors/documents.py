"""A corpus of sparse document vectors, distributed across the cluster in blocks.

Documents are packed within their input partitions, and each block has its own term dictionary. No
global term index is needed and tokens are never shuffled: each pass over the corpus sends a model
to the blocks and returns partial sums.

Small models are broadcast, and small partial sums are collected. Larger ones never reach the
driver: they are aggregated in `shards` and then shuffled to `bundles` of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property, partial, reduce
from itertools import starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from themeloom.operators.joins import fits_broadcast
from themeloom.runtime import cached, materialize, get_pass_limit, new_scratch_folder
from themeloom.vectors import bundles, packing
from themeloom.vectors.block import Block
from themeloom.vectors.hashing import mix64
from themeloom.vectors.points import Points
from themeloom.vectors.sums import (
    PARTIAL_SCHEMA,
    SHARD_FRAGMENT_SCHEMA,
    WHOLE_CORPUS,
    LocalSums,
    ShardedSums,
    VectorSums,
    pieces_of,
)

BlockReader = Callable[[Iterator[pa.RecordBatch]], Iterator[Block]]
# A kernel takes a block of documents and, if sums are passed as `beside`, a second block with the
# sums for that corpus, aligned to the same terms. It yields output columns keyed by name.
Kernel = Callable[..., Iterable[Mapping]]

# Above this task count, results are always aggregated with a shuffle.
MAX_TASKS_TO_COLLECT = 64
# Sums use one shard per core, or one per this many corpus tasks, whichever gives more shards.
TASKS_PER_SHARD = 8


class DocumentVectors:
    """Sparse document vectors. Transformations are lazy and fused into a single pass."""

    def __init__(
        self,
        source: DataFrame | packing.CoGroupedFrames,
        reader: BlockReader,
        head_schema: StructType,
        n_tasks: float = math.inf,
    ):
        self.spark = (
            source if isinstance(source, DataFrame) else source.left
        ).sparkSession
        self.head_schema = head_schema
        self._frame = source
        self._read = reader
        self._n_tasks = n_tasks
        self._worth_collecting = n_tasks <= MAX_TASKS_TO_COLLECT

    @staticmethod
    def of(docs: DataFrame) -> DocumentVectors:
        """Build term count vectors from (doc_id, terms) rows.

        An optional `weights` array, parallel to `terms`, replaces the counts. An optional `corpus`
        column groups documents into corpora with separate models. Other columns become metadata.
        """
        if "corpus" in docs.columns:
            docs = docs.sortWithinPartitions("corpus")
        else:
            docs = docs.withColumn("corpus", lit(WHOLE_CORPUS))
        head_fields = [
            field for field in docs.schema if field.name not in ("terms", "weights")
        ]
        return DocumentVectors(docs, packing.pack, StructType(head_fields).toNullable())

    def rows(
        self,
        kernel: Kernel,
        schema: StructType,
        beside: VectorSums | None = None,
        max_bytes: float = math.inf,
        exit_stack: ExitStack | None = None,
    ) -> DataFrame:
        """Apply `kernel` to every block and return its rows; see `map_batches` for the byte limit.

        If `exit_stack` is given, any broadcast sums are destroyed when it closes.
        """
        return packing.map_batches(
            *self._outputs(kernel, beside, exit_stack), schema, max_bytes
        )

    def collect_if_small(
        self, kernel: Kernel, schema: StructType, beside: VectorSums | None = None
    ) -> pa.Table | None:
        """Collect `rows` if there are few tasks and each fits its share of `get_pass_limit`.

        On a small corpus this avoids a shuffle that would otherwise dominate each iteration.
        """
        if not self._worth_collecting or isinstance(beside, ShardedSums):
            return None
        max_bytes = get_pass_limit(self.spark) / self._n_tasks
        with ExitStack() as exit_stack:
            table = self.rows(kernel, schema, beside, max_bytes, exit_stack).toArrow()
        self._worth_collecting = table["corpus"].null_count == 0
        return table if self._worth_collecting else None

    def sums(self, kernel: Kernel, beside: VectorSums | None = None) -> VectorSums:
        """Aggregate the partial sums that `kernel` yields."""
        collected = self.collect_if_small(kernel, PARTIAL_SCHEMA, beside)
        if collected is not None:
            return LocalSums(self.spark, collected)
        n_shards = self.spark.sparkContext.defaultParallelism
        if math.isfinite(self._n_tasks):
            n_shards = max(n_shards, math.ceil(self._n_tasks / TASKS_PER_SHARD))
        schema = to_arrow_schema(PARTIAL_SCHEMA)
        with ExitStack() as exit_stack:
            source, compute = self._outputs(kernel, beside, exit_stack)

            def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
                partials = (
                    pa.RecordBatch.from_pydict(cols, schema)
                    for cols in compute(batches)
                )
                return pieces_of(partials, n_shards)

            return VectorSums.from_pieces(
                packing.map_batches(source, split_by_shard, SHARD_FRAGMENT_SCHEMA),
                n_shards,
            )

    def fingerprint(self) -> str:
        """Return a digest of all ids, terms and values that is independent of partitioning."""

        def kernel(block: Block) -> Iterator[dict]:
            doc_hashes = mix64(~block.head("doc_id"))
            terms = pd.util.hash_array(
                block.terms.to_numpy(zero_copy_only=False), categorize=False
            )
            cell_keys = mix64(block.per_cell(doc_hashes) + terms[block.columns])
            hashes = np.concatenate(
                [doc_hashes, mix64(cell_keys + block.values().view(np.uint64))]
            )
            yield {"mark": [np.bitwise_xor.reduce(hashes.view(np.int64))]}

        checksums = self.rows(kernel, StructType().add("mark", LongType()))
        return checksums.agg(F.hex(zeroifnull(bit_xor("mark")))).collect()[0][0]

    def with_columns(
        self,
        func: Callable[..., Mapping],
        fields: Sequence[StructField],
        beside: VectorSums | None = None,
    ) -> DataFrame:
        """Return one row per document with its metadata and the `fields` computed by `func`."""
        return self.rows(
            lambda block, *sums: [{**block.head_columns(), **func(block, *sums)}],
            StructType([*self.head_schema, *fields]),
            beside,
        )

    def map(
        self,
        func: Callable[..., Block],
        beside: VectorSums | None = None,
        new_head_fields: Sequence[StructField] = (),
    ) -> DocumentVectors:
        """Apply `func` to each block to update its values or metadata, or to filter its rows."""
        source, read_args = self._paired_with(beside)
        return DocumentVectors(
            source,
            lambda batches: filter(len, starmap(func, read_args(batches))),
            StructType([*self.head_schema, *new_head_fields]),
            self._n_tasks,
        )

    def where(self, column: str, values: Sequence) -> DocumentVectors:
        """Filter to documents whose metadata `column` is in `values`."""
        return self.map(lambda block: block.where(column, values))

    def regroup(
        self, corpus_fn: Callable[..., pa.Array], beside: VectorSums | None = None
    ) -> StoredVectors:
        """Reassign each block's rows to the corpora returned by `corpus_fn`, and store them."""

        def assign_corpus(block: Block, *sums: Block) -> Block:
            return block.with_heads(corpus=corpus_fn(block, *sums))

        return self.map(assign_corpus, beside).store()

    def store(self) -> StoredVectors:
        """Materialize the blocks to shared storage for reuse in later passes."""
        blocks = self._stored_blocks()
        return StoredVectors(blocks, self.head_schema, _task_count(blocks))

    def store_parts(
        self, selectors: Sequence[Callable[[Block], Block]]
    ) -> list[StoredVectors]:
        """Write several subsets of the documents in one pass, each to its own Parquet partition."""

        def kernel(block: Block) -> Iterator[dict]:
            for part_id, selector in enumerate(selectors):
                yield from (
                    {**row, "part": [part_id]}
                    for row in packing.encode(selector(block))
                )

        schema = packing.block_schema(self.head_schema).add("part", IntegerType())
        blocks = self.rows(kernel, schema).withColumn(
            "block_id", monotonically_increasing_id()
        )
        path = new_scratch_folder(self.spark, "parts")
        # Each block is one large row, so the writer must check the page size after every row.
        writer = blocks.write.option("parquet.page.size.row.check.min", 1)
        writer.partitionBy("part").parquet(path)
        stored = self.spark.read.schema(blocks.schema).parquet(path)
        part_dfs = [
            stored.where(col("part") == i).drop("part") for i in range(len(selectors))
        ]
        return [StoredVectors(df, self.head_schema, _task_count(df)) for df in part_dfs]

    def dense(self, terms: Sequence[str]) -> Points:
        """Convert to dense vectors over a short list of terms, with one dimension per term."""
        vocabulary = pa.array(terms, pa.string())
        reduced = self.map(lambda block: block.over(vocabulary))._stored_blocks()

        def read(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for block in packing.decode(batches):
                yield block.head("doc_id"), block.over(vocabulary).dense()

        return Points(reduced, col("heads.doc_id"), read, len(vocabulary))

    def _stored_blocks(self) -> DataFrame:
        blocks = self.rows(packing.encode, packing.block_schema(self.head_schema))
        return materialize(blocks.withColumn("block_id", monotonically_increasing_id()))

    def _outputs(
        self, kernel: Kernel, beside: VectorSums | None, exit_stack: ExitStack | None
    ) -> tuple[DataFrame | packing.CoGroupedFrames, Callable]:
        """Return the source data and a function that applies `kernel` to its batches."""
        source, read_args = self._paired_with(beside, exit_stack)

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
            for block_and_sums in read_args(batches):
                yield from kernel(*block_and_sums)

        return source, apply_kernel

    def _paired_with(
        self, sums: VectorSums | None, exit_stack: ExitStack | None = None
    ) -> tuple[DataFrame | packing.CoGroupedFrames, Callable]:
        """Return the source data and a function that reads kernel arguments from its batches."""
        read = self._read
        if sums is None:
            return self._frame, lambda batches: zip(read(batches))
        if isinstance(sums, LocalSums):
            lookup = _broadcast(self.spark, sums.block, exit_stack)
            return self._frame, lambda batches: (
                (block, lookup(block)) for block in read(batches)
            )
        lookup_heads = _broadcast(self.spark, sums.bare_heads(), exit_stack)
        return self.store().bundled.beside(sums), partial(
            bundles.decode, heads_of=lookup_heads
        )


def _task_count(blocks: DataFrame) -> int:
    return max(blocks.rdd.getNumPartitions(), 1)


def _broadcast(
    spark: SparkSession, sums: Block, exit_stack: ExitStack | None
) -> Callable[[Block], Block]:
    """Broadcast `sums` and return a function that looks up the sums for a document block."""
    broadcast_sums = spark.sparkContext.broadcast(vars(sums))
    if exit_stack is not None:
        exit_stack.callback(broadcast_sums.destroy)

    def lookup_sums(block: Block) -> Block:
        return Block(**broadcast_sums.value).beside(block)

    return lookup_sums


class StoredVectors(DocumentVectors):
    """Vectors materialized to shared storage, so blocks can be reread after executor loss."""

    def __init__(
        self,
        blocks: DataFrame,
        head_schema: StructType,
        n_tasks: int,
        cache_stack: ExitStack | None = None,
    ):
        super().__init__(blocks, packing.decode, head_schema, n_tasks)
        self._caches = cache_stack

    def store(self) -> StoredVectors:
        return self

    def documents(self) -> DataFrame:
        """Return one row per document with its metadata columns."""
        return self._frame.select(inline("heads"))

    def of_corpora(self, corpora: Sequence[str]) -> StoredVectors:
        """Filter to the blocks of the given corpora."""
        blocks = self._frame.where(col("corpus").isin(list(corpora)))
        return StoredVectors(blocks, self.head_schema, self._n_tasks)

    @staticmethod
    def together(parts: Sequence[StoredVectors]) -> StoredVectors:
        """Union all parts without rewriting their files."""
        dfs = [
            part._frame.withColumn("block_id", col("block_id") * len(parts) + part_id)
            for part_id, part in enumerate(parts)
        ]
        n_tasks = sum(part._n_tasks for part in parts)
        return StoredVectors(
            reduce(DataFrame.union, dfs), parts[0].head_schema, n_tasks
        )

    def picked(self, selection: DataFrame) -> DocumentVectors:
        """Return one document per `selection` row (corpus, doc_id, ...), with that row as metadata.

        Blocks with no selected documents are not deserialized.
        """
        selection = materialize(selection)
        join_hint = "broadcast" if fits_broadcast(selection) else "merge"
        doc_index = self._frame.select(
            "block_id", "corpus", posexplode("heads.doc_id").alias("row", "doc_id")
        )
        selection_by_block = (
            doc_index.join(selection.hint(join_hint), ["corpus", "doc_id"])
            .groupBy("block_id")
            .agg(collect_list(struct("row", *selection.columns)).alias("choices"))
        )
        matched_df = self._frame.join(selection_by_block.hint(join_hint), "block_id")
        return DocumentVectors(
            matched_df, packing.decode_chosen, selection.schema, self._n_tasks
        )

    @contextmanager
    def cached(self) -> Iterator[StoredVectors]:
        """Cache the vectors on the executors for the duration of a `with` block."""
        if self._caches is not None:
            yield self
            return
        with ExitStack() as cache_stack:
            blocks = cache_stack.enter_context(cached(self._frame))
            yield StoredVectors(blocks, self.head_schema, self._n_tasks, cache_stack)

    @cached_property
    def bundled(self) -> bundles.Bundles:
        """The blocks partitioned into bundles for joining with sharded sums."""
        return bundles.Bundles(self._frame, self._caches)
