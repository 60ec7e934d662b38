"""Build the shingle set of each distinct text, keeping only shingles shared with other texts.

Texts are hash-partitioned into blocks of a few megabytes. Each block sends its partial shingle
counts to hash buckets for aggregation and receives the totals of those that occur at least twice.
Counts are shuffled as packed arrays of four bytes per shingle, and even a shingle that occurs in
every text takes only one entry per block. A hash collision inflates the frequency of both
shingles, which costs an extra comparison but causes no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, pmod, xxhash64

from themeloom.llm.frames import (
    ROW_OVERHEAD,
    configure_arrow_batch_size,
    settle_worker,
    text_key,
    sanitize_text,
)
from themeloom.llm.ragged import PORTION_SIZE, Ragged, find_sorted_indices
from themeloom.llm.words import build_shingles, tokenize_whitespace

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 4
NODES_PER_BLOCK = 1 << 24
ANCHOR_SHINGLES = 3

TEXTS_SCHEMA = "text_key binary, text string, first_id long, n_copies long"
COUNTS_SCHEMA = "block long, bucket long, entries binary, counts binary"
SETS_SCHEMA = (
    "text_key binary, first_id long, n_copies long, node long, n_shingles long, "
    "shared binary, rarest array<long>, anchor array<long>"
)


def build_shingle_sets(
    docs: DataFrame, n_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text in `docs` (doc_id, text), whose size is about `n_bytes`.

    - `text_key`, `node`: the text's fingerprint and its unique node id.
    - `first_id`, `n_copies`: the minimum id and the number of rows with this text.
    - `n_shingles`: the size of its shingle set.
    - `shared`: its shingles that also occur in other texts. Empty if too few to meet `threshold`.
    - `rarest`: enough of the rarest shared shingles that any two matching texts have one in common.
    - `anchor`: the smallest shared shingle hashes, which similar texts usually have in common.
    """
    configure_arrow_batch_size(docs.sparkSession)
    n_blocks = max(1, math.ceil(n_bytes / BLOCK_BYTES))
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_blocks // BLOCKS_PER_TASK, min(2 * n_blocks - 1, cores))
    counter = _ShingleCounter(n_blocks, width, threshold)

    keyed = docs.select(
        text_key("text").alias("text_key"),
        sanitize_text("text").alias("text"),
        col("doc_id").cast("long").alias("first_id"),
        lit(1).cast("long").alias("n_copies"),
    )
    blocks = (
        keyed.mapInArrow(_deduplicate_texts, TEXTS_SCHEMA)
        .withColumn("block", pmod(xxhash64("text_key"), lit(n_blocks)))
        .repartition(n_tasks, "block")
        .groupBy("block", "text_key")
        .agg(
            first("text").alias("text"),
            F.min("first_id").alias("first_id"),
            F.sum("n_copies").alias("n_copies"),
        )
        .groupBy("block")
    )
    partial_counts = blocks.applyInArrow(
        lambda texts: counter.report(texts), COUNTS_SCHEMA
    )
    global_counts = (
        partial_counts.repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_counts, COUNTS_SCHEMA)
    )
    cogrouped = blocks.cogroup(
        global_counts.repartition(n_tasks, "block").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda texts, totals: counter.sets(texts, totals), SETS_SCHEMA
    )


def _deduplicate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts map-side, so that a heavily duplicated text is shuffled as one row.

    A bounded buffer of the most frequent texts is carried over and merged with the next batch.
    """
    settle_worker()
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        texts = pa.Table.from_batches([*buffered, batch])
        aggregated = (
            texts.append_column("row", pa.array(np.arange(len(texts))))
            .group_by("text_key", use_threads=False)
            .aggregate([("row", "min"), ("first_id", "min"), ("n_copies", "sum")])
            .sort_by([("n_copies_sum", "descending")])
        )
        keys, row_indices, *agg_columns = aggregated.columns
        merged = pa.table(
            [keys, texts["text"].take(row_indices), *agg_columns], schema=batch.schema
        )
        sizes = pc.binary_length(merged["text"]).to_numpy() + ROW_OVERHEAD
        n_buffered = np.searchsorted(np.cumsum(sizes), PORTION_SIZE) + 1
        buffered = merged[:n_buffered].to_batches()
        yield from filter(len, merged[n_buffered:].to_batches())
    yield from buffered


def _aggregate_bucket_counts(reports: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per block, the entries with a total above one."""
    settle_worker()
    entries = Ragged.from_bytes(reports["entries"], np.uint32)
    codes = np.unique(entries.values, return_inverse=True)[1]
    counts = Ragged.from_bytes(reports["counts"], np.uint32).values
    totals = np.bincount(codes, counts).clip(max=2**32 - 1).astype(np.uint32)[codes]
    repeated = entries.where(totals > 1)
    columns = {
        "block": reports["block"],
        "bucket": reports["bucket"],
        "entries": repeated.to_bytes(),
        "counts": repeated.with_values(totals[totals > 1]).to_bytes(),
    }
    return pa.table(columns).filter(repeated.sizes > 0)


@dataclass(frozen=True)
class _ShingleCounter:
    """Per-block steps that run before and after shingle counts are aggregated by bucket."""

    n_buckets: int
    width: int
    threshold: Fraction

    def _shingled(self, texts: pa.Table) -> tuple[Ragged, np.ndarray]:
        """Return the shingle sets and a packed (bucket, 32-bit entry) key for each shingle."""
        settle_worker()
        sets = build_shingles(tokenize_whitespace(texts["text"]), self.width).distinct()
        return sets, (sets.values % np.uint64(self.n_buckets << 32)).view(np.int64)

    def report(self, texts: pa.Table) -> pa.Table:
        """Compute each entry's document frequency within the block, with one row per bucket."""
        keys, counts = np.unique(self._shingled(texts)[1], return_counts=True)
        bucket_starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
        entries = Ragged(keys.astype(np.uint32), np.append(bucket_starts, len(keys)))
        return pa.table(
            {
                "block": np.full(len(bucket_starts), texts["block"][0].as_py()),
                "bucket": keys[bucket_starts] >> 32,
                "entries": entries.to_bytes(),
                "counts": entries.with_values(counts.astype(np.uint32)).to_bytes(),
            }
        )

    def sets(self, texts: pa.Table, global_counts: pa.Table) -> pa.Table:
        """Build the block's output rows from its texts and the global shingle counts."""
        texts = texts.sort_by("text_key")
        global_counts = global_counts.sort_by("bucket")
        sets, keys = self._shingled(texts)
        entries = Ragged.from_bytes(global_counts["entries"], np.uint32)
        shared_keys = (
            entries.per_value(global_counts["bucket"].to_numpy()) << 32 | entries.values
        )
        indices = find_sorted_indices(shared_keys, keys)

        min_overlap = -(
            -sets.sizes * self.threshold.numerator // self.threshold.denominator
        )
        slack = sets.totals(indices >= 0) - min_overlap
        keep_mask = (indices >= 0) & sets.per_value(slack >= 0)
        shared = sets.with_values(sets.values.view(np.int64)).where(keep_mask)
        totals = Ragged.from_bytes(global_counts["counts"], np.uint32).values[
            indices[keep_mask]
        ]
        by_frequency = shared.with_values(
            shared.values[np.lexsort((totals, shared.owners()))]
        )
        return pa.table(
            {
                "text_key": texts["text_key"],
                "first_id": texts["first_id"],
                "n_copies": texts["n_copies"],
                "node": texts["block"].to_numpy() * NODES_PER_BLOCK
                + np.arange(len(texts)),
                "n_shingles": sets.sizes,
                "shared": shared.to_bytes(),
                "rarest": by_frequency.where(
                    shared.places() <= shared.per_value(slack)
                ).to_lists(),
                "anchor": shared.where(shared.places() < ANCHOR_SHINGLES).to_lists(),
            }
        )
