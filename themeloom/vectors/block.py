"""Sparse matrix blocks, processed one at a time by each task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Dense accumulation is faster than sorting up to this ratio of matrix size to input cells.
DENSE_GRID_FACTOR = 8


@dataclass(frozen=True, eq=False)
class Block:
    """Sparse vectors in compressed sparse row (CSR) format, with a block-local vocabulary.

    Row `i` of `heads` holds the metadata for vector `i`. Its cells span `offsets[i]` to
    `offsets[i + 1]` in `columns` (indices into `terms`) and `amounts`. Cells are sorted by term, so
    equal vectors give bitwise-identical results in any block.

    A cell's value is `amount / row_divisor * term_factor`. With TF-IDF weighting, the amounts
    therefore remain small integers that can be stored in one or two bytes instead of eight.
    """

    heads: pa.RecordBatch
    terms: pa.Array
    offsets: np.ndarray
    columns: np.ndarray
    amounts: np.ndarray
    row_divisors: np.ndarray
    term_factors: np.ndarray

    @classmethod
    def from_cells(
        cls,
        metadata: pa.RecordBatch,
        terms: pa.Array,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray | None = None,
    ) -> Block:
        """Build a block by summing unordered COO entries (default value 1), dropping zeros."""
        n_cols = max(len(terms), 1)
        flat_indices = rows.astype(np.int64, copy=False) * n_cols + columns
        if len(metadata) * n_cols <= DENSE_GRID_FACTOR * len(flat_indices):
            sums = np.bincount(flat_indices, values)
            flat_indices = np.flatnonzero(sums != 0)
            sums = sums[flat_indices]
        elif values is None:
            flat_indices, sums = np.unique(flat_indices, return_counts=True)
        else:
            flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
            sums = np.bincount(inverse, values)
        nonzero = np.flatnonzero(sums != 0)
        rows, columns = np.divmod(flat_indices[nonzero], n_cols)
        offsets = np.searchsorted(rows, np.arange(len(metadata) + 1))
        unit_scales = np.ones(len(metadata)), np.ones(len(terms))
        return cls(metadata, terms, offsets, columns, sums[nonzero], *unit_scales)

    @classmethod
    def from_lists(
        cls,
        metadata: pa.RecordBatch,
        term_lists: pa.ListArray,
        value_lists: pa.ListArray | None = None,
        rows: np.ndarray | None = None,
    ) -> Block:
        """Build a block by summing term list `i` into row `rows[i]` (row `i` by default)."""
        encoded = pc.dictionary_encode(term_lists.flatten())
        sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
        rows = np.arange(len(metadata)) if rows is None else rows
        return cls.from_cells(
            metadata,
            encoded.dictionary.take(sort_order),
            np.repeat(rows, term_lists.value_lengths().fill_null(0).to_numpy()),
            np.argsort(sort_order)[encoded.indices.to_numpy()],
            None if value_lists is None else value_lists.flatten().to_numpy(),
        )

    @classmethod
    def stacked(cls, blocks: Sequence[Block]) -> Block:
        """Stack unscaled blocks vertically, using the union of their vocabularies."""
        if len(blocks) == 1:
            return blocks[0]
        terms = pc.unique(pa.chunked_array([block.terms for block in blocks])).sort()
        columns = [
            pc.index_in(block.terms, terms).to_numpy()[block.columns]
            for block in blocks
        ]
        return cls(
            pa.concat_batches([block.heads for block in blocks]),
            terms,
            np.cumsum(
                np.concatenate([[0], *(np.diff(block.offsets) for block in blocks)])
            ),
            np.concatenate(columns, dtype=np.int64),
            np.concatenate([block.amounts for block in blocks]),
            np.ones(sum(map(len, blocks))),
            np.ones(len(terms)),
        )

    def __len__(self) -> int:
        return len(self.heads)

    @property
    def corpus(self) -> str:
        """The corpus shared by all documents in this block."""
        return self.heads["corpus"][0].as_py()

    def head(self, name: str) -> np.ndarray:
        """Return a metadata column as a NumPy array."""
        return self.heads[name].to_numpy(zero_copy_only=False)

    def head_columns(self) -> dict[str, pa.Array]:
        """Return all metadata columns, keyed by name."""
        return dict(zip(self.heads.column_names, self.heads.columns))

    def with_heads(self, **columns: np.ndarray | pa.Array) -> Block:
        """Return a copy with the given metadata columns added or replaced."""
        return replace(self, heads=pa.record_batch({**self.head_columns(), **columns}))

    def values(self) -> np.ndarray:
        """Return the scaled value of each cell."""
        values = self.amounts / self.per_cell(self.row_divisors)
        values *= self.term_factors[self.columns]
        return values

    def scaled(
        self, row_divisors: np.ndarray, term_factors: np.ndarray | float = 1.0
    ) -> Block:
        """Return a copy with rows divided by `row_divisors` and terms scaled by `term_factors`."""
        return replace(
            self,
            row_divisors=self.row_divisors * row_divisors,
            term_factors=self.term_factors * term_factors,
        )

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value for every cell in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def per_row(
        self, cell_values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        """Reduce cell values within each row, returning 0 for empty rows."""
        result = np.zeros(len(self))
        is_nonempty = self.offsets[:-1] < self.offsets[1:]
        result[is_nonempty] = reducer.reduceat(
            cell_values, self.offsets[:-1][is_nonempty]
        )
        return result

    def sq_norms(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        return self.per_row(np.square(self.values()))

    def dots(self, other: Block) -> np.ndarray:
        """Return the dot products `other @ self.T` for a small block with the same vocabulary."""
        result = np.empty((len(other), len(self)))
        products = np.empty(len(self.amounts))
        amounts = self.amounts.astype(np.float64, copy=False)
        other_values = other.values() * self.term_factors[other.columns]
        for row, (start, stop) in enumerate(zip(other.offsets, other.offsets[1:])):
            vector = np.zeros(len(self.terms))
            vector[other.columns[start:stop]] = other_values[start:stop]
            vector.take(self.columns, out=products, mode="clip")
            products *= amounts
            result[row] = self.per_row(products)
        return result / self.row_divisors

    def take(self, rows: np.ndarray) -> Block:
        """Select rows by index, in the given order, keeping the same vocabulary."""
        lengths = np.diff(self.offsets)[rows]
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        cell_indices = np.repeat(
            self.offsets[rows] - offsets[:-1], lengths
        ) + np.arange(offsets[-1])
        return replace(
            self,
            heads=self.heads.take(rows),
            offsets=offsets,
            columns=self.columns[cell_indices],
            amounts=self.amounts[cell_indices],
            row_divisors=self.row_divisors[rows],
        )

    def where(self, name: str, values: Iterable) -> Block:
        """Filter to rows whose metadata column `name` matches one of `values`."""
        column = self.heads[name]
        matches = pc.is_in(column, pa.array(values, column.type))
        rows = pc.indices_nonzero(matches).to_numpy()
        return self if len(rows) == len(self) else self.take(rows)

    def split(self, name: str) -> Iterator[Block]:
        """Yield one block per distinct value of a metadata column, in order of first appearance."""
        group_ids = pc.dictionary_encode(self.heads[name]).indices.to_numpy()
        rows = np.argsort(group_ids, kind="stable")
        for group_rows in np.split(rows, np.cumsum(np.bincount(group_ids)))[:-1]:
            yield self if len(group_rows) == len(self) else self.take(group_rows)

    def trimmed(self) -> Block:
        """Return the block with unused terms removed from its vocabulary."""
        is_used = np.bincount(self.columns, minlength=len(self.terms)) > 0
        if is_used.all():
            return self
        return replace(
            self,
            terms=self.terms.filter(is_used),
            columns=(np.cumsum(is_used) - 1)[self.columns],
            term_factors=self.term_factors[is_used],
        )

    def over(self, terms: pa.Array) -> Block:
        """Reindex the vectors to the vocabulary `terms`, dropping out-of-vocabulary cells."""
        term_indices = pc.index_in(self.terms, value_set=terms).fill_null(-1).to_numpy()
        columns = term_indices.astype(np.int64)[self.columns]
        matched_cells = np.flatnonzero(columns >= 0)
        factors = np.ones(len(terms))
        factors[term_indices[term_indices >= 0]] = self.term_factors[term_indices >= 0]
        return replace(
            self,
            terms=terms,
            offsets=np.searchsorted(matched_cells, self.offsets),
            columns=columns[matched_cells],
            amounts=self.amounts[matched_cells],
            term_factors=factors,
        )

    def beside(self, docs: Block) -> Block:
        """Select the rows in the same corpus as `docs` and reindex them to its vocabulary."""
        return self.where("corpus", [docs.corpus]).trimmed().over(docs.terms)

    def lists(self) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each row's terms and values as parallel list arrays."""
        offsets = pa.array(self.offsets, pa.int32())
        return (
            pa.ListArray.from_arrays(offsets, self.terms.take(self.columns)),
            pa.ListArray.from_arrays(offsets, self.values()),
        )

    def dense(self) -> np.ndarray:
        """Convert to a dense (rows, terms) matrix; intended for small vocabularies."""
        matrix = np.zeros((len(self), len(self.terms)))
        matrix[self.per_cell(np.arange(len(self))), self.columns] = self.values()
        return matrix
