"""Ragged arrays: variable-length rows in one flat array, for vectorized NumPy text processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate number of bytes or items processed per chunk, to bound memory usage.
PORTION_SIZE = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def chunk_slices(sizes: np.ndarray, limit: int = PORTION_SIZE) -> Iterator[slice]:
    """Split rows into contiguous slices, each smaller than `limit` excluding its last row."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(sizes)]))


def find_sorted_indices(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in an ascending array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(queries.shape, -1)
    indices = np.searchsorted(sorted_values, queries)
    return np.where(sorted_values.take(indices, mode="clip") == queries, indices, -1)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> Ragged:
        """Build from an Arrow string or binary column, reinterpreting its bytes as `dtype`."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build from an Arrow list column; null lists become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def stacked(cls, arrays: Sequence[Ragged]) -> Ragged:
        """Concatenate the rows of several ragged arrays, in order."""
        sizes = np.concatenate([array.sizes for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]), sizes_to_offsets(sizes)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.sizes > 0]

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row's values."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def per_value(self, per_row: np.ndarray) -> np.ndarray:
        """Broadcast one scalar per row to every value in that row."""
        return np.repeat(per_row, self.sizes)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.per_value(np.arange(len(self)))

    def places(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - self.per_value(self.offsets[:-1])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row; the array must be aligned with `self.values`."""
        row_sums = np.zeros(len(self), np.result_type(values, np.int64))
        row_sums[self.sizes > 0] = np.add.reduceat(
            values, self.firsts, dtype=row_sums.dtype
        )
        return row_sums

    def with_values(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values within each row by a boolean mask."""
        return Ragged(self.values[mask], sizes_to_offsets(self.totals(mask)))

    def head(self, n_rows: int) -> Ragged:
        """Return the first `n_rows` rows."""
        offsets = self.offsets[: n_rows + 1]
        return Ragged(self.values[: offsets[-1]], offsets)

    def take(self, indices: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def distinct(self) -> Ragged:
        """Deduplicate the values within each row and sort them in ascending order."""
        sorted_values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            sorted_values[start:end].sort()
        is_first_occurrence = sorted_values != np.roll(sorted_values, 1)
        is_first_occurrence[self.firsts] = True
        return self.with_values(sorted_values).where(is_first_occurrence)

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.BinaryArray:
        """Convert to an Arrow binary column, which avoids per-element processing in Spark."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])
