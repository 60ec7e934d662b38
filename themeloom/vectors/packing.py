"""Conversions between a Spark task's Arrow record batches and blocks."""

from __future__ import annotations

import gc
import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from themeloom.vectors.block import Block

# Larger blocks duplicate fewer terms across dictionaries; this size is about 10 MB when stored.
BLOCK_TOKENS = 3_000_000
# Counting terms uses many times the memory of its result, so it runs on slices of this size.
SLICE_TOKENS = 200_000
# Block arrays are stored as binary columns, so Spark does not convert them element by element.
STORED_ARRAYS = ["offsets", "columns", "amounts", "row_divisors", "term_factors"]


@dataclass(frozen=True, eq=False)
class CoGroupedFrames:
    """Two DataFrames to cogroup on `key`; a task reads one table from each side per key."""

    left: DataFrame
    right: DataFrame
    key: str


def freeze_gc() -> None:
    """Freeze tracked objects so a worker's GC run after each task skips imported libraries."""
    if not gc.get_freeze_count():
        gc.freeze()


def map_batches(
    source: DataFrame | CoGroupedFrames,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: StructType,
    max_bytes: float = math.inf,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields output columns keyed by name.

    A task whose output would exceed `max_bytes` stops early and emits one all-null sentinel row.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_gc()
        output_bytes = 0
        for columns in func(batches):
            batch = pa.RecordBatch.from_pydict(columns, arrow_schema)
            output_bytes += batch.nbytes
            if output_bytes > max_bytes:
                yield pa.RecordBatch.from_pylist([{}], arrow_schema)
                return
            yield batch

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_batches(process_batches(iter((left, right))), arrow_schema)

    if isinstance(source, DataFrame):
        return source.mapInArrow(process_batches, schema)
    cogrouped = source.left.groupBy(source.key).cogroup(
        source.right.groupBy(source.key)
    )
    return cogrouped.applyInArrow(process_cogroup, schema)


def list_column(values: np.ndarray | pa.Array, n_rows: int) -> pa.ListArray:
    """Split a flat array into `n_rows` lists of equal length."""
    offsets = np.arange(n_rows + 1) * (len(values) // max(n_rows, 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def block_schema(head_schema: StructType) -> StructType:
    """Return the schema of a stored block."""
    return StructType(
        [
            StructField("corpus", StringType()),
            StructField("heads", ArrayType(head_schema)),
            StructField("terms", ArrayType(StringType())),
            *[StructField(name, BinaryType()) for name in STORED_ARRAYS],
        ]
    )


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Pack a partition's documents into blocks of bounded size, each from a single corpus."""
    for coalesced in _coalesce_into_blocks(batches):
        for block in coalesced.split("corpus"):
            yield block.trimmed()


def _coalesce_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    pending, n_tokens = [], 0
    for docs in _slice_batches(batches):
        pending.append(_build_count_block(docs))
        n_tokens += len(docs) + len(docs["terms"].flatten())
        if n_tokens >= BLOCK_TOKENS:
            block = Block.stacked(pending)
            pending = []
            n_tokens = 0
            yield block
    if n_tokens:
        yield Block.stacked(pending)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at document boundaries into slices of about `SLICE_TOKENS` tokens."""
    for batch in filter(len, batches):
        ends = np.cumsum(batch["terms"].value_lengths().fill_null(0).to_numpy() + 1)
        starts = np.flatnonzero(np.diff(ends // SLICE_TOKENS, prepend=-1))
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def _build_count_block(docs: pa.RecordBatch) -> Block:
    weights = docs["weights"] if "weights" in docs.column_names else None
    heads = docs.drop_columns(["terms"] if weights is None else ["terms", "weights"])
    # Copy the metadata columns; a view would keep the whole batch in memory.
    return Block.from_lists(heads.take(np.arange(len(heads))), docs["terms"], weights)


def encode(block: Block) -> Iterator[dict]:
    """Serialize a block to `block_schema` rows, one per corpus in the block."""
    for part in block.split("corpus"):
        part = part.trimmed()
        yield {
            "corpus": [part.corpus],
            "heads": list_column(part.heads.to_struct_array(), 1),
            "terms": list_column(part.terms, 1),
            **{name: [_to_bytes(getattr(part, name))] for name in STORED_ARRAYS},
        }


def _to_bytes(array: np.ndarray) -> bytes:
    """Serialize an array in .npy format, downcasting integers to the smallest dtype that fits."""
    if array.dtype.kind in "iu":
        array = array.astype(np.min_scalar_type(array.max(initial=0)))
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize stored rows into blocks."""
    return (
        _deserialize_block(batch, row) for batch in batches for row in range(len(batch))
    )


def decode_chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize each block and select the rows in `choices`, using those entries as metadata."""
    for batch in batches:
        for row in range(len(batch)):
            selection = pa.RecordBatch.from_struct_array(
                _get_list_items(batch, "choices", row)
            )
            selected_block = _deserialize_block(batch, row).take(
                selection["row"].to_numpy()
            )
            yield replace(selected_block, heads=selection.drop_columns("row"))


def _get_list_items(batch: pa.RecordBatch, name: str, row: int) -> pa.Array:
    return batch[name].slice(row, 1).flatten()


def _deserialize_block(batch: pa.RecordBatch, row: int) -> Block:
    arrays = {
        name: np.load(io.BytesIO(batch[name][row].as_py())) for name in STORED_ARRAYS
    }
    for index_field in ("offsets", "columns"):
        arrays[index_field] = arrays[index_field].astype(np.int64)
    heads = pa.RecordBatch.from_struct_array(_get_list_items(batch, "heads", row))
    return Block(heads, _get_list_items(batch, "terms", row), **arrays)
