"""Signature trees for similarity joins over the bounded group of token sets in one task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from themeloom.llm.ragged import Ragged, find_sorted_indices, chunk_slices

FANOUT = 4
# The most frequent tokens each get a dedicated bit; all others are hashed into the shared bits.
OWN_BITS = 2048
SHARED_BITS = 2048
NODE_PAIR_BATCH_SIZE = 256

Pairs = tuple[np.ndarray, np.ndarray]


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one level of a tree, each summarizing the sets in its subtree.

    `bitmaps` is the OR of the sets' bitmaps, and `smallest` and `largest` bound their sizes.
    `matchable` is an upper bound on a set's tokens that also occur in another set, and `hidden`
    on its tokens that collide with a bit already set by another of its tokens.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    matchable: np.ndarray
    hidden: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def take(self, indices: np.ndarray) -> TreeLevel:
        """Select the nodes at `indices`, in the given order."""
        return TreeLevel(*(array[indices] for array in vars(self).values()))

    def parents(self) -> TreeLevel:
        """Build the parent level, with one node for every FANOUT adjacent nodes."""
        starts = np.arange(0, len(self), FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.matchable, starts),
            np.maximum.reduceat(self.hidden, starts),
        )


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity is at least `threshold`, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def may_link(left: TreeLevel, right: TreeLevel, threshold: Fraction) -> np.ndarray:
    """Check whether each node pair's overlap and size bounds allow it to meet `threshold`."""
    bitmap_bound = _bit_counts(left.bitmaps & right.bitmaps) + np.minimum(
        left.hidden, right.hidden
    )
    max_overlap = np.minimum(bitmap_bound, np.minimum(left.matchable, right.matchable))
    lower = np.minimum(left.largest, right.largest)
    upper = np.maximum(left.smallest, right.smallest)
    passes_size_filter = lower * threshold.denominator >= upper * threshold.numerator
    return passes_size_filter & meets_jaccard_threshold(
        max_overlap, left.smallest + right.smallest, threshold
    )


class BitmapTokenSets:
    """Token sets with bitmap signatures, supporting similarity joins between any two selections.

    `tokens` may omit tokens that are unique to one set; `sizes` still includes them.
    """

    def __init__(self, tokens: Ragged, sizes: np.ndarray) -> None:
        _, codes, counts = np.unique(
            tokens.values, return_inverse=True, return_counts=True
        )
        rank_by_code = np.argsort(np.argsort(-counts, kind="stable"))
        ranks = tokens.with_values(rank_by_code[codes]).where(counts[codes] > 1)
        is_rare = ranks.values >= OWN_BITS

        bit_positions = np.where(
            is_rare, OWN_BITS + ranks.values % SHARED_BITS, ranks.values
        )
        bits = np.zeros(
            (len(ranks), (bit_positions.max(initial=0) // 64 + 1) * 64), bool
        )
        bits[ranks.owners(), bit_positions] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)

        self.leaves = TreeLevel(
            bitmaps, sizes, sizes, ranks.sizes, ranks.sizes - _bit_counts(bitmaps)
        )
        self.rare = ranks.where(is_rare).distinct()
        self.n_tokens = len(counts)
        self.rare_cells = self.rare.owners() * self.n_tokens + self.rare.values

    def links(
        self,
        threshold: Fraction,
        left_rows: np.ndarray,
        right_rows: np.ndarray | None = None,
    ) -> Iterator[Pairs]:
        """Yield each matching pair between `left_rows` and `right_rows` once.

        If `right_rows` is None, `left_rows` is self-joined. Adjacent rows share tree nodes, so the
        inputs should be ordered to keep similar sets together.
        """
        sizes = self.leaves.largest
        for left, right in self.candidates(threshold, left_rows, right_rows):
            is_match = meets_jaccard_threshold(
                self.overlaps(left, right), sizes[left] + sizes[right], threshold
            )
            yield left[is_match], right[is_match]

    def candidates(
        self,
        threshold: Fraction,
        left_rows: np.ndarray,
        right_rows: np.ndarray | None = None,
    ) -> Iterator[Pairs]:
        """Traverse two trees in lockstep and yield the leaf pairs that are not pruned."""
        is_self_join = right_rows is None
        right_rows = left_rows if is_self_join else right_rows
        levels = [(self.leaves.take(left_rows), self.leaves.take(right_rows))]
        while max(map(len, levels[-1])) > FANOUT:
            levels.append(tuple(side.parents() for side in levels[-1]))

        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            height, left_parents, right_parents = stack.pop()
            left_level, right_level = levels[height]
            left = np.add.outer(left_parents * FANOUT, left_child).ravel()
            right = np.add.outer(right_parents * FANOUT, right_child).ravel()
            is_valid = (left < len(left_level)) & (right < len(right_level))
            if is_self_join:
                is_valid &= left <= right if height else left < right
            left, right = left[is_valid], right[is_valid]
            is_candidate = may_link(
                left_level.take(left), right_level.take(right), threshold
            )
            left = left[is_candidate]
            right = right[is_candidate]
            if height == 0:
                yield left_rows[left], right_rows[right]
                continue
            for start in range(0, len(left), NODE_PAIR_BATCH_SIZE):
                batch = slice(start, start + NODE_PAIR_BATCH_SIZE)
                stack.append((height - 1, left[batch], right[batch]))

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size for each pair of sets."""
        dedicated_bits = self.leaves.bitmaps[:, : OWN_BITS // 64]
        overlaps = _bit_counts(dedicated_bits[left] & dedicated_bits[right])
        for chunk in chunk_slices(self.rare.sizes[left]):
            probe_tokens = self.rare.take(left[chunk])
            lookup_keys = (
                probe_tokens.per_value(right[chunk]) * self.n_tokens
                + probe_tokens.values
            )
            overlaps[chunk] += probe_tokens.totals(
                find_sorted_indices(self.rare_cells, lookup_keys) >= 0
            )
        return overlaps
