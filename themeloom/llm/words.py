"""Character classification, tokenization and shingling for batches of UTF-8 texts.

Words and shingles are represented as 64-bit hashes. Among the 40,000 distinct values of two long
documents, the collision probability is below one in ten billion.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from themeloom.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from themeloom.vectors.hashing import mix64

SPACE, LETTER, NUMBER, SYMBOL = range(4)
# The code points with the Unicode property White_Space.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# 2^64 divided by the golden ratio: an odd multiplier without regular bit patterns.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def code_point_classes(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as SPACE, LETTER, NUMBER or SYMBOL."""
    unique_points = np.flatnonzero(np.bincount(code_points))
    chars = pa.array(map(chr, unique_points.tolist()), pa.string())
    conditions = [
        np.isin(unique_points, WHITE_SPACE),
        pc.utf8_is_alpha(chars),
        pc.utf8_is_numeric(chars),
    ]
    lookup = np.zeros(unique_points.max(initial=0) + 1, np.uint8)
    lookup[unique_points] = np.select(
        list(map(np.asarray, conditions)), [SPACE, LETTER, NUMBER], SYMBOL
    )
    return lookup.take(code_points)


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 text to the class of its code point."""
    classes = code_point_classes(np.arange(128)).take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.int32
    )
    n_bytes = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii] = np.repeat(code_point_classes(code_points), n_bytes)
    return classes


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


@dataclass(frozen=True)
class ByteSpans:
    """Non-empty slices of a batch's bytes, with one row of `starts` per text."""

    data: np.ndarray
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, classes: np.ndarray) -> ByteSpans:
        """Split each text into maximal runs of bytes of the same class, skipping class 0."""
        is_boundary = classes != np.roll(classes, 1)
        is_boundary[texts.firsts] = True
        starts = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(classes[starts])
        lengths = np.diff(starts, append=len(classes))[nonzero_runs]
        starts = starts[nonzero_runs]
        return cls(
            texts.values,
            Ragged(starts, np.searchsorted(starts, texts.offsets)),
            lengths,
        )

    def hashes(self) -> Ragged:
        """Hash each span, processing it in 8-byte chunks."""
        n_chunks = (self.lengths + 7) // 8
        chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        remaining = np.repeat(self.lengths, n_chunks) - 8 * chunk_index
        chunks = read_uint64_windows(self.data)[
            np.repeat(self.starts.values, n_chunks) + 8 * chunk_index
        ]
        chunks &= LOW_BYTE_MASKS.take(remaining, mode="clip")
        mixed = mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)
        return self.starts.with_values(
            np.add.reduceat(mixed, sizes_to_offsets(n_chunks)[:-1])
        )


def tokenize_whitespace(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and return the token hashes."""
    lowered = Ragged.from_bytes(pc.ascii_lower(texts))
    return ByteSpans.of(lowered, is_word_byte(lowered.values)).hashes()


def tokenize_alphanumeric(texts: pa.Array) -> Ragged:
    """Lowercase the texts and return the hashes of their alphanumeric runs."""
    lowered = Ragged.from_bytes(pc.utf8_lower(texts))
    classes = byte_classes(lowered.values)
    return ByteSpans.of(lowered, (classes == LETTER) | (classes == NUMBER)).hashes()


def build_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each window of `width` words, in order. A shorter non-empty text gives one shingle."""
    remaining = words.per_value(words.offsets[1:]) - np.arange(len(words.values))
    combined = words.values
    for offset in range(1, width):
        combined = combined * GOLDEN_RATIO_64 + np.roll(words.values, -offset) * (
            remaining > offset
        )
    is_window_start = remaining >= width
    is_window_start[words.firsts] = True
    return words.with_values(mix64(combined)).where(is_window_start)
