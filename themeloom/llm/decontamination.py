"""Detect short benchmark items in long documents using size-partitioned MinHash.

An item and a document containing it have near-zero Jaccard similarity, so items are partitioned
by size and, for each partition, documents are split into windows no larger than its items. If a
document contains `c` of an item's `s` shingles, at any positions, then under one hash function the
item's MinHash equals that of some window of `w` shingles with probability at least
`c / (s + w - 1)`. This bound determines the number of hash functions for each partition. Every
candidate is then verified against the shingles of the full document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from themeloom.llm.frames import (
    make_batch_udf,
    beside,
    text_key,
    unpack_row,
    sanitize_text,
)
from themeloom.llm.ragged import (
    Ragged,
    find_sorted_indices,
    chunk_slices,
    concat_ranges,
)
from themeloom.llm.words import tokenize_alphanumeric, build_shingles
from themeloom.runtime import get_broadcast_limit, materialize
from themeloom.vectors.hashing import mix64

# Acceptable false negative rate for an item that just meets the threshold.
MISS_RATE = 1e-6
MAX_WINDOW_SIZE = 64
FILTER_SLOTS_PER_ENTRY = 16
# Index size estimates: the upper bound per byte of item text, and the typical overhead per item.
INDEX_BYTES_PER_BYTE = 4
INDEX_BYTES_PER_ITEM = 1500

MATCHES_SCHEMA = "matches array<struct<item_id long, containment double>>"


def _minhash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each defining a different permutation of the 32-bit hashes."""
    return mix64(np.arange(1, count + 1)).astype(np.uint32) | np.uint32(1)


@dataclass(frozen=True)
class SizePartition:
    """MinHash index for the items that share a window size.

    `keys` is sorted; each packs a hash function index and the MinHash of its item in `items`.
    `endings` is a bitmap of the MinHash low bits that filters out most windows in one lookup.
    """

    n_functions: int
    keys: np.ndarray
    items: np.ndarray
    endings: np.ndarray

    @classmethod
    def of(
        cls, shingle_sets: Ragged, items: np.ndarray, match_prob: float
    ) -> SizePartition:
        """Index `items`, given a lower bound on the match probability per hash function."""
        n_functions = (
            math.ceil(math.log(MISS_RATE) / math.log1p(-match_prob))
            if match_prob < 1
            else 1
        )
        item_shingles = shingle_sets.take(items)
        hashes = item_shingles.values.astype(np.uint32)
        starts = item_shingles.firsts
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(hashes * factor, starts)
                for factor in _minhash_multipliers(n_functions)
            ]
        )
        keys = np.repeat(np.arange(n_functions), len(items)) << 32 | minhashes
        bitmap = np.zeros(1 << (FILTER_SLOTS_PER_ENTRY * len(keys)).bit_length(), bool)
        bitmap[minhashes & (len(bitmap) - 1)] = True
        order = np.argsort(keys)
        return cls(n_functions, keys[order], np.tile(items, n_functions)[order], bitmap)

    def hits(
        self, hash_idx: int, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `minhashes` that match an indexed item, and the matching items."""
        positions = np.flatnonzero(
            self.endings.take(minhashes & (len(self.endings) - 1))
        )
        keys = minhashes[positions].astype(np.int64) | hash_idx << 32
        starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - starts
        return np.repeat(positions, counts), self.items[concat_ranges(starts, counts)]


class ContainmentIndex:
    """Index over a block of benchmark items for containment search in batches of texts."""

    def __init__(self, items: pa.Table, width: int, threshold: float) -> None:
        self.width = width
        self.item_ids = items["item_id"].combine_chunks()
        self.sets = build_shingles(
            tokenize_alphanumeric(items["text"]), width
        ).distinct()
        sizes = self.sets.sizes
        self.needed = np.ceil(sizes * threshold - 1e-9)
        windows = np.minimum(2 ** np.frexp(sizes)[1] // 2, MAX_WINDOW_SIZE)
        self.partitions = {}
        for window in np.unique(windows[sizes > 0]).tolist():
            members = np.flatnonzero(windows == window)
            match_prob = (self.needed[members] / (sizes[members] + window - 1)).min()
            self.partitions[window] = SizePartition.of(self.sets, members, match_prob)

    def candidates(self, docs: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (document, item) pairs with a window MinHash match, sorted by document."""
        # Each grid column is one max-size window, padded with the document's last shingle.
        n_columns = -(-docs.sizes // MAX_WINDOW_SIZE)
        padded_sizes = n_columns * MAX_WINDOW_SIZE
        positions = concat_ranges(docs.offsets[:-1], padded_sizes).clip(
            max=np.repeat(docs.offsets[1:] - 1, padded_sizes)
        )
        grid = (
            docs.values.astype(np.uint32)[positions]
            .reshape(-1, MAX_WINDOW_SIZE)
            .T.copy()
        )
        column_docs = np.repeat(np.arange(len(docs)), n_columns)

        pairs = np.empty(0, np.int64)
        n_functions = max(
            (part.n_functions for part in self.partitions.values()), default=0
        )
        for hash_idx, factor in enumerate(_minhash_multipliers(n_functions)):
            minhashes = grid * factor
            for window, partition in self.partitions.items():
                while len(minhashes) > MAX_WINDOW_SIZE // window:
                    minhashes = np.minimum(minhashes[0::2], minhashes[1::2])
                if hash_idx < partition.n_functions:
                    positions, items = partition.hits(hash_idx, minhashes.ravel())
                    pairs = np.union1d(
                        pairs, column_docs[positions % len(column_docs)] << 32 | items
                    )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def search(self, texts: pa.Array) -> dict:
        """Return the items that meet the containment threshold for each text."""
        docs = build_shingles(tokenize_alphanumeric(texts), self.width)
        rows, items = self.candidates(docs)
        candidates = Ragged(items, np.searchsorted(rows, np.arange(len(docs) + 1)))
        sizes = self.sets.sizes
        overlaps = candidates.with_values(np.zeros(len(items), np.int64))
        for row in np.unique(rows):
            doc_shingles = np.sort(docs.row(row))
            doc_candidates = candidates.row(row)
            for chunk in chunk_slices(sizes[doc_candidates]):
                item_shingles = self.sets.take(doc_candidates[chunk])
                overlaps.row(row)[chunk] = item_shingles.totals(
                    find_sorted_indices(doc_shingles, item_shingles.values) >= 0
                )

        is_contained = overlaps.values >= self.needed[items]
        contained = candidates.where(is_contained)
        fields = [
            self.item_ids.take(contained.values),
            overlaps.values[is_contained] / sizes[contained.values],
        ]
        matches = pa.StructArray.from_arrays(fields, ["item_id", "containment"])
        return {
            "matches": pa.ListArray.from_arrays(
                pa.array(contained.offsets, pa.int32()), matches
            )
        }


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return (doc_id, text_key, item_id, containment) for each item found in each row of `docs`.

    `benchmark` has columns (item_id, text). Words are lowercased alphanumeric runs, so matching
    ignores case and punctuation. Containment is the fraction of an item's distinct `width`-word
    shingles found in the text; `threshold` is inclusive. An item shorter than `width` matches only
    a text of exactly the same words, and an item that is null or has no words never matches.
    Items are deduplicated, while duplicate documents each produce their own rows.

    The benchmark is indexed in blocks that fit the broadcast limit. Each block takes one pass
    over the documents, which are never shuffled.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    block_matches = []
    for block in _blocks(benchmark):
        search_udf = make_batch_udf(
            ContainmentIndex(block, width, threshold).search, MATCHES_SCHEMA
        )
        hits = search_udf(sanitize_text("text"))["matches"].alias("hits")
        matched_docs = docs.select("doc_id", "text", hits).where(size("hits") > 0)
        keyed = matched_docs.withColumn("text_key", text_key("text"))
        block_matches.append(
            materialize(keyed.select("doc_id", "text_key", inline("hits")))
        )
    return reduce(lambda left, right: left.union(right), block_matches)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    output_col: str = "contamination",
) -> DataFrame:
    """Add the struct `output_col` (contaminated, item_id, containment) via `find_contained_items`.

    It reports the item with the highest containment, breaking ties by lowest id. Clean rows have
    a null item and a containment of 0. If the benchmark is empty, all rows are clean.

    Duplicate rows are preserved, and empty input returns an empty DataFrame. An existing
    `output_col` column is replaced; all others pass through.
    """
    best_match = F.min(struct((-col("containment")).alias("lack"), "item_id")).alias(
        "best"
    )
    matches = find_contained_items(docs, benchmark, width, threshold)
    matched_keys = materialize(
        matches.groupBy("text_key").agg(best_match, F.count("*").alias("n"))
    )
    contamination = struct(
        col("n").isNotNull().alias("contaminated"),
        col("best.item_id").alias("item_id"),
        zeroifnull(-col("best.lack")).alias("containment"),
    )
    return unpack_row(
        beside(docs, text_key("text"), matched_keys, "n"), output_col, contamination
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows matched by `find_contained_items`, preserving all columns."""
    matches = find_contained_items(docs, benchmark, width, threshold)
    matched_keys = materialize(matches.groupBy("text_key").count())
    return (
        beside(docs, text_key("text"), matched_keys, "count")
        .where(isnull("count"))
        .select("row.*")
    )


def _blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks sized so that each index fits the broadcast limit."""
    columns = [col("item_id").cast("long"), sanitize_text("text").alias("text")]
    items = materialize(benchmark.select(*columns).distinct())
    index_bytes = (
        octet_length("text").cast("long") * INDEX_BYTES_PER_BYTE + INDEX_BYTES_PER_ITEM
    )
    n_items, n_bytes = items.agg(F.count("*"), F.sum(index_bytes)).first()
    n_blocks = max(
        1,
        min(
            n_items, math.ceil((n_bytes or 0) / get_broadcast_limit(items.sparkSession))
        ),
    )
    for block in range(n_blocks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).toArrow()
