"""Vector sums sharded by term, so tasks can aggregate and query them without the driver.

A shard is a block of sums over a subset of the terms. Every shard has a row for each sum, but only
shard 0 stores the metrics. Shards and their fragments are shuffled as compressed matrices rather
than as one row per value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from themeloom.vectors.block import Block

KEY_COLUMNS = ["corpus", "run", "cluster_id"]
# Each sum also tracks its document count, the total squared distance to the assigned centroid, and
# a checksum of the document ids, used to detect membership changes between iterations.
METRIC_COLUMNS = ["size", "error", "checksum"]
# A task aggregates its buffered partial sums at WAITING_BYTES and emits the total at COMBINED_CELLS.
WAITING_BYTES = 8 * 1024 * 1024
COMBINED_CELLS = 2_000_000


def sum_by_key(partials: pa.Table, figures_by: str = "sum") -> Block:
    """Sum the vectors and aggregate the metrics by key, returning rows sorted by key."""
    heads, row_indices = _aggregate_heads(
        partials.select(KEY_COLUMNS + METRIC_COLUMNS), figures_by
    )
    terms, totals = (partials[name].combine_chunks() for name in ("terms", "totals"))
    return Block.from_lists(heads, terms, totals, row_indices)


def sum_blocks(blocks: Sequence[Block], figures_by: str = "sum") -> Block:
    """Aggregate blocks by key, like `sum_by_key`, merging their term dictionaries."""
    if len(blocks) == 1:
        return blocks[0]
    heads, row_indices = _merge_block_heads(
        [block.heads for block in blocks], figures_by
    )
    terms = dictionary([block.terms for block in blocks])
    return Block.from_cells(
        heads,
        terms,
        np.concatenate(
            [block.per_cell(rows) for block, rows in zip(blocks, row_indices)]
        ),
        np.concatenate(
            [
                pc.index_in(block.terms, terms).to_numpy()[block.columns]
                for block in blocks
            ]
        ),
        np.concatenate([block.amounts for block in blocks]),
    )


def combine_partial_sums(
    partials: Iterable[pa.RecordBatch], figures_by: str = "sum"
) -> Iterator[Block]:
    """Combine a task's partial sums into as few blocks as the memory limits allow."""
    combined: list[Block] = []
    for table in _batches_to_tables(partials):
        combined = [sum_blocks([*combined, sum_by_key(table, figures_by)], figures_by)]
        if len(combined[0]) + len(combined[0].amounts) >= COMBINED_CELLS:
            yield combined.pop()
    yield from combined


def dictionary(term_arrays: Sequence[pa.Array]) -> pa.Array:
    """Return the distinct terms in sorted order."""
    return pc.unique(pa.chunked_array(term_arrays)).sort()


def term_indices_by_shard(terms: pa.Array, n_shards: int) -> list[np.ndarray]:
    """Return the dictionary indices of the terms assigned to each shard."""
    return _group_indices(_assign_shards(terms, n_shards), n_shards)


def cut(sums: Block, n_shards: int) -> Iterator[Block]:
    """Hash-partition a block of sums by term, yielding one fragment per shard."""
    shard_ids = _assign_shards(sums.terms, n_shards)
    zeroed_heads = sums.with_heads(
        **{name: np.zeros_like(sums.head(name)) for name in METRIC_COLUMNS}
    ).heads
    indices_by_shard = zip(
        _group_indices(shard_ids, n_shards),
        _group_indices(shard_ids[sums.columns], n_shards),
    )
    for shard, (term_indices, cell_indices) in enumerate(indices_by_shard):
        yield _build_unscaled_block(
            zeroed_heads if shard else sums.heads,
            sums.terms.take(term_indices),
            np.searchsorted(cell_indices, sums.offsets),
            np.searchsorted(term_indices, sums.columns[cell_indices]),
            sums.amounts[cell_indices],
        )


def to_bytes(sums: Block) -> bytes:
    """Serialize a block of sums to compressed bytes."""
    return _serialize_arrays(
        heads=sums.heads.to_struct_array(),
        terms=sums.terms,
        offsets=sums.offsets,
        steps=np.diff(sums.columns, prepend=0).astype(np.int32),
        totals=sums.amounts,
    )


def from_bytes(value: bytes | pa.Buffer) -> Block:
    """Deserialize a block written by `to_bytes`."""
    heads, terms, *numeric_arrays = _deserialize_arrays(value)
    offsets, column_deltas, totals = (array.to_numpy() for array in numeric_arrays)
    columns = np.cumsum(column_deltas, dtype=np.int32)
    return _build_unscaled_block(
        pa.RecordBatch.from_struct_array(heads), terms, offsets, columns, totals
    )


def build_request(
    corpora: pa.Array, terms: pa.Array, term_indices: np.ndarray
) -> bytes:
    """Build a shard lookup request for the sums of `corpora` over the terms at `term_indices`."""
    return _serialize_arrays(
        corpora=corpora,
        terms=terms.take(term_indices),
        steps=np.diff(term_indices, prepend=0),
    )


def build_response(shard: Block, request: pa.Buffer) -> bytes:
    """Serialize the cells matching a request, with terms as indices into the requester's dictionary."""
    corpora, terms, index_deltas = _deserialize_arrays(request)
    matched = shard.where("corpus", corpora).over(terms)
    term_indices = np.cumsum(index_deltas.to_numpy())
    return to_bytes(
        replace(
            matched,
            terms=terms.take(term_indices[:0]),
            columns=term_indices[matched.columns],
        )
    )


def merge_responses(responses: Iterable[pa.Buffer], terms: pa.Array) -> Block:
    """Merge the responses from all shards into one block of sums over the `terms` dictionary."""
    blocks = [from_bytes(value) for value in responses]
    heads, row_indices = _merge_block_heads([block.heads for block in blocks], "sum")
    lengths = np.zeros(len(heads), np.int64)
    for block, rows in zip(blocks, row_indices):
        lengths[rows] += np.diff(block.offsets)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    columns = np.empty(offsets[-1], np.int32)
    totals = np.empty(offsets[-1])
    write_offsets = offsets[:-1].copy()
    for block, rows in zip(blocks, row_indices):
        cell_indices = block.per_cell(
            write_offsets[rows] - block.offsets[:-1]
        ) + np.arange(len(block.amounts))
        columns[cell_indices], totals[cell_indices] = block.columns, block.amounts
        write_offsets[rows] += np.diff(block.offsets)
    return _build_unscaled_block(heads, terms, offsets, columns, totals)


def _build_unscaled_block(
    heads: pa.RecordBatch, terms: pa.Array, *csr_arrays: np.ndarray
) -> Block:
    return Block(heads, terms, *csr_arrays, np.ones(len(heads)), np.ones(len(terms)))


def _assign_shards(terms: pa.Array, n_shards: int) -> np.ndarray:
    hashes = pd.util.hash_array(terms.to_numpy(zero_copy_only=False), categorize=False)
    return (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


def _group_indices(group_ids: np.ndarray, count: int) -> list[np.ndarray]:
    """Return the sorted indices at which each group id in `range(count)` occurs."""
    ends = np.cumsum(np.bincount(group_ids, minlength=count))
    return np.split(np.argsort(group_ids, kind="stable"), ends[:-1])


def _batches_to_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= WAITING_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _aggregate_heads(
    listed: pa.Table, figures_by: str
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the headers aggregated and sorted by key, and the output index of each input row."""
    sort_keys = [(key, "ascending") for key in KEY_COLUMNS]
    metric_columns = listed.column_names[len(KEY_COLUMNS) :]
    groups = (
        listed.group_by(KEY_COLUMNS, use_threads=False)
        .aggregate(
            [*((name, figures_by) for name in metric_columns), ([], "count_all")]
        )
        .rename_columns([*KEY_COLUMNS, *metric_columns, "n_partials"])
        .sort_by(sort_keys)
    )
    heads = pa.record_batch(
        {name: groups[name].combine_chunks() for name in KEY_COLUMNS + metric_columns}
    )
    # Once sorted by key, the partial sums for each output row are contiguous.
    row_indices = np.empty(len(listed), np.int32)
    sort_order = pc.sort_indices(listed, sort_keys).to_numpy()
    row_indices[sort_order] = np.repeat(
        np.arange(len(heads)), groups["n_partials"].to_numpy()
    )
    return heads, row_indices


def _merge_block_heads(
    batches: Sequence[pa.RecordBatch], figures_by: str
) -> tuple[pa.RecordBatch, list[np.ndarray]]:
    heads, row_indices = _aggregate_heads(pa.Table.from_batches(batches), figures_by)
    return heads, np.split(
        row_indices, np.cumsum([len(batch) for batch in batches])[:-1]
    )


def _serialize_arrays(**arrays: np.ndarray | pa.Array) -> bytes:
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    batch = pa.record_batch(list_columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(value: bytes | pa.Buffer) -> list[pa.Array]:
    reader = pa.ipc.open_stream(value, options=pa.ipc.IpcReadOptions(use_threads=False))
    return [column.flatten() for column in reader.read_next_batch().columns]
