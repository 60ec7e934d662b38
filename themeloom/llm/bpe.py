"""Byte-level BPE encoding and decoding using a rank file in tiktoken format."""

from __future__ import annotations

import base64
import heapq
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from themeloom.llm.frames import make_batch_udf, sanitize_text
from themeloom.llm.pretokenizer import find_piece_starts
from themeloom.llm.ragged import Ragged, sizes_to_offsets, find_sorted_indices

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NO_MERGE = 2**31 - 1
# Pieces up to this length use vectorized merging; longer ones are merged individually with a heap.
SHORT_PIECE_MAX_BYTES = 48
CACHED_PIECES = 150_000
MAX_CACHE_BYTES = 8 << 20

TOKENS_SCHEMA = "ids array<int>, offsets array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes of each token id and the merge table for adjacent tokens.

    A token's id is its rank: lower ranks merge first.
    """

    tokens: Ragged
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default from $TOKENIZER_DIR."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (
            line.split() for line in file.read_bytes().splitlines() if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary from token ranks, which must include all 256 single-byte tokens."""
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        return cls(
            Ragged.from_bytes(tokens),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            np.array([pair for pair, _ in merges], np.int64),
            np.array([*(rank for _, rank in merges), NO_MERGE], np.int32),
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of tokens, or NO_MERGE if there is none."""
        return self.merged_ids[
            find_sorted_indices(self.pairs, left.astype(np.int64) << 32 | right)
        ]

    def decode(self, token_ids: pa.Array) -> dict:
        """Decode each list of token ids to bytes."""
        ids = Ragged.from_lists(token_ids)
        if ((ids.values < 0) | (ids.values >= len(self.tokens))).any():
            raise ValueError("a token id lies outside the vocabulary")
        token_bytes = self.tokens.take(ids.values)
        return {
            "bytes": Ragged(
                token_bytes.values, token_bytes.offsets[ids.offsets]
            ).to_bytes()
        }


class Encoder:
    """Batch text encoder that caches the token ids of each piece until the cache is full.

    The cache is seeded with the vocabulary, since a piece that is already a token is never split.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        ids = np.flatnonzero(vocabulary.tokens.sizes).astype(np.int32)
        self.cached_pieces = vocabulary.tokens.take(ids)
        self.cached_ids = Ragged(ids, np.arange(len(ids) + 1))
        self.merges: dict[int, int] = {}

    def encode(self, texts: pa.Array) -> dict:
        """Return each text's token ids and the starting byte offset of each token."""
        texts = Ragged.from_bytes(texts)
        starts = find_piece_starts(texts)
        pieces = Ragged(texts.values, np.append(starts.values, len(texts.values)))
        ids_by_piece = self._piece_ids(pieces)
        ids = Ragged(ids_by_piece.values, ids_by_piece.offsets[starts.offsets])
        batch_offsets = sizes_to_offsets(self.vocabulary.tokens.sizes[ids.values])[:-1]
        relative_offsets = (batch_offsets - ids.per_value(texts.offsets[:-1])).astype(
            np.int32
        )
        return {
            "ids": ids.to_lists(),
            "offsets": ids.with_values(relative_offsets).to_lists(),
        }

    def _piece_ids(self, pieces: Ragged) -> Ragged:
        """Return each piece's token ids, running BPE only once per distinct uncached piece."""
        n_cached = len(self.cached_ids)
        combined = pa.concat_arrays([self.cached_pieces.to_bytes(), pieces.to_bytes()])
        dict_encoded = combined.dictionary_encode()
        new_ids = self._merge(Ragged.from_bytes(dict_encoded.dictionary[n_cached:]))
        known_pieces = Ragged.from_bytes(dict_encoded.dictionary)
        known_ids = Ragged.stacked([self.cached_ids, new_ids])

        tokens = self.vocabulary.tokens
        n_within_budget = (
            np.searchsorted(known_pieces.offsets, len(tokens.values) + MAX_CACHE_BYTES)
            - 1
        )
        cache_size = min(n_within_budget, len(tokens) + CACHED_PIECES)
        self.cached_pieces, self.cached_ids = known_pieces.head(
            cache_size
        ), known_ids.head(cache_size)
        return known_ids.take(dict_encoded.indices[n_cached:].to_numpy())

    def _merge(self, pieces: Ragged) -> Ragged:
        """Merge each piece's lowest-ranked pair (leftmost on ties) until no merges remain.

        Pieces are batched into matrices by token count and move to the next batch after a merge.
        """
        unmerged = pieces.with_values(self.vocabulary.byte_ids[pieces.values])
        sizes = pieces.sizes
        long_indices = np.flatnonzero(sizes > SHORT_PIECE_MAX_BYTES)
        long_ids = [self._merge_long(unmerged.row(i).tolist()) for i in long_indices]
        order = [long_indices]
        results = [Ragged.from_lists(pa.array(long_ids, pa.list_(pa.int32())))]

        max_width = min(SHORT_PIECE_MAX_BYTES, sizes.max(initial=1))
        piece_indices = np.empty(0, np.int64)
        ids = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(sizes == width)
            new_ids = unmerged.take(new_indices).values.reshape(-1, width)
            new_ranks = np.full_like(new_ids, NO_MERGE)
            new_ranks[:, :-1] = self.vocabulary.merged(new_ids[:, :-1], new_ids[:, 1:])
            piece_indices = np.concatenate([piece_indices, new_indices])
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, new_ranks])

            best = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(best)), best] == NO_MERGE
            order.append(piece_indices[is_done])
            results.append(
                Ragged(ids[is_done].ravel(), np.arange(is_done.sum() + 1) * width)
            )
            piece_indices = piece_indices[~is_done]
            ids, ranks = self._merge_at(ids[~is_done], ranks[~is_done], best[~is_done])
        return Ragged.stacked(results).take(np.argsort(np.concatenate(order)))

    def _merge_at(
        self, ids: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair in each row. `ranks` holds the merge rank of each token with the next."""
        rows = np.arange(len(ids))
        width = ids.shape[1] - 1
        ids[rows, positions] = ranks[rows, positions]
        ranks[rows, positions] = NO_MERGE
        shift_mask = np.arange(width) > positions[:, None]
        ids, ranks = (
            np.where(shift_mask, matrix[:, 1:], matrix[:, :-1])
            for matrix in (ids, ranks)
        )
        for left in (positions - 1, positions):
            valid_rows = rows[(left >= 0) & (left < width - 1)]
            left = left[valid_rows]
            ranks[valid_rows, left] = self.vocabulary.merged(
                ids[valid_rows, left], ids[valid_rows, left + 1]
            )
        return ids, ranks

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to a single piece in O(n log n) time using a heap."""
        if not self.merges:
            vocabulary = self.vocabulary
            self.merges = dict(
                zip(vocabulary.pairs.tolist(), vocabulary.merged_ids.tolist())
            )
        sentinel = -1
        ids = [sentinel, *ids, sentinel]
        prev_idx = list(range(-1, len(ids)))
        next_idx = list(range(1, len(ids) + 1))

        def get_rank(left: int) -> int | None:
            return self.merges.get(ids[left] << 32 | ids[next_idx[left]])

        pairs = ((get_rank(left), left) for left in range(len(ids) - 1))
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) != rank:
                continue
            right = next_idx[left]
            ids[left], ids[right] = rank, sentinel
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for changed in (prev_idx[left], left):
                if (rank := get_rank(changed)) is not None:
                    heapq.heappush(heap, (rank, changed))
        return [token for token in ids if token != sentinel]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, output_col: str = "tokens"
) -> DataFrame:
    """Tokenize `text` without truncation and add the struct column `output_col` (ids, offsets).

    Token `i` starts at byte `offsets[i]` of the text, so any token range can be mapped back to its
    source. Strings that look like special tokens are treated as plain text. Null or empty text
    produces no tokens.

    Duplicate rows are preserved, and empty input returns an empty DataFrame. An existing
    `output_col` column is replaced; all others pass through.
    """
    encode_udf = make_batch_udf(Encoder(vocabulary).encode, TOKENS_SCHEMA)
    return docs.withColumn(output_col, encode_udf(sanitize_text("text")))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "tokens.ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token id array `ids` into the binary column `output_col`.

    The result is binary because a token range may split a multi-byte character. A null or empty
    array decodes to empty bytes, and a null or out-of-vocabulary id raises an error.
    """
    decode_udf = make_batch_udf(vocabulary.decode, "bytes binary")
    return df.withColumn(output_col, decode_udf(col(ids))["bytes"])


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, output_col: str = "tokens"
) -> DataFrame:
    """Tokenize like `encode`, and include the decoded ids in an additional `bytes` field.

    This uses one Python worker per task, whereas chaining `encode` and `decode` would use two.
    """
    encoder = Encoder(vocabulary)

    def round_trip(texts: pa.Array) -> dict:
        tokens = encoder.encode(texts)
        return {**tokens, **vocabulary.decode(tokens["ids"])}

    round_trip_udf = make_batch_udf(round_trip, f"{TOKENS_SCHEMA}, bytes binary")
    return docs.withColumn(output_col, round_trip_udf(sanitize_text("text")))
