"""Language identification with bit-sliced Bloom filters of n-grams.

All languages share one table with a bit per language in each entry. ANDing the entries that an
n-gram hashes to gives a bitmask of every language whose filter contains it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, struct

from themeloom.llm.frames import (
    make_batch_udf,
    configure_arrow_batch_size,
    settle_worker,
    sanitize_text,
)
from themeloom.llm.ragged import Ragged, chunk_slices
from themeloom.llm.words import (
    LETTER,
    LOW_BYTE_MASKS,
    byte_classes,
    read_uint64_windows,
)
from themeloom.operators.joins import lookup_join
from themeloom.runtime import get_broadcast_limit, materialize
from themeloom.vectors.hashing import mix64

UNDETERMINED = "und"
GRAM_BYTES = 5
HASH_MULTIPLIERS = mix64(np.arange(1, 3)) | np.uint64(1)
BITS_PER_GRAM = 16
MIN_TABLE_BITS = 10
MAX_LANGUAGES = 4096
# A task merges its buffered n-gram counts above this size, and flushes if more than half remain.
GRAMS_HELD = 2_000_000


def ngrams(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the byte n-grams of each text's lowercased words and whether it contains a letter.

    Words are runs of letters, joined by single spaces and padded with a space at each end.
    """
    padded = Ragged.from_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    is_letter = byte_classes(padded.values) == LETTER
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[padded.firsts] = True
    words = padded.with_values(
        np.where(is_letter, padded.values, np.uint8(0x20))
    ).where(keep_mask)

    is_full_gram = np.ones(len(words.values), bool)
    for end_offset in range(1, GRAM_BYTES):
        is_full_gram[(words.offsets[1:] - end_offset).clip(0)] = False
    grams = words.with_values(
        read_uint64_windows(words.values) & LOW_BYTE_MASKS[GRAM_BYTES]
    )
    return grams.where(is_full_gram), words.sizes > 1


def _hash_slots(grams: np.ndarray, table_bits: int) -> list[np.ndarray]:
    shift = np.uint64(64 - table_bits)
    return [
        (grams * multiplier >> shift).view(np.int64) for multiplier in HASH_MULTIPLIERS
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, ordered by descending amount of training text.

    Bit `i % 8` of `planes[i // 8]` stores the filter for `languages[i]`.
    """

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, grams: Ragged) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language.

        Laplace smoothing adds one hit and one miss, so a text without n-grams scores 0.5.
        """
        slots = _hash_slots(grams.values, self.planes.shape[1].bit_length() - 1)
        hits = []
        for plane in self.planes:
            masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            n_bits = min(8, len(self.languages) - len(hits))
            hits += [grams.totals(masks >> bit & 1) for bit in range(n_bits)]
        n_lookups = grams.sizes[:, None]
        fp_rates = self.false_positive_rates
        corrected_hits = (np.column_stack(hits) - n_lookups * fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        return (corrected_hits.clip(0, n_lookups) + 1) / (n_lookups + 2)

    def predict(self, texts: pa.Array) -> dict:
        """Return the highest-scoring language and its score for each text."""
        if not self.languages:
            return {"lang": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        grams, has_letter = ngrams(texts)
        scores = self.shares(grams)
        best_indices = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return {"lang": predictions, "score": scores.max(axis=1) * has_letter}


def fit_language_filters(
    docs: DataFrame, min_rate: float = 5e-7, min_rate_ratio: float = 0.25
) -> LanguageFilters:
    """Fit Bloom filters on all rows of `docs` (text, lang) that have a language and an n-gram.

    An n-gram is added to a language's filter if its rate in that language is at least `min_rate`,
    which bounds the filter size, and at least `min_rate_ratio` times its highest rate in any
    language. This keeps quotations from leaking n-grams between languages, and shared boilerplate
    from favoring any of them. Duplicate rows are counted each time they occur. The table size is
    reduced to fit the broadcast limit.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    labeled = docs.where(col("lang").isNotNull()).select(
        "lang", sanitize_text("text").alias("text")
    )
    partial_counts = labeled.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = materialize(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    if totals.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    rate = col("n") / col("total")
    selected_grams = materialize(
        lookup_join(counts, totals, ["lang"], "total")
        .where(rate >= min_rate)
        .withColumn("top_rate", F.max(rate).over(Window.partitionBy("gram")))
        .where(rate >= col("top_rate") * min_rate_ratio)
        .select("lang", "total", "gram")
    )
    sizes = selected_grams.groupBy("lang", "total").count().collect()
    languages = [
        row["lang"]
        for row in sorted(sizes, key=lambda row: (-row["total"], row["lang"]))
    ]
    n_planes = -(-len(languages) // 8)
    target_slots = BITS_PER_GRAM * max((row["count"] for row in sizes), default=0)
    max_slots = get_broadcast_limit(spark) // max(n_planes, 1)
    table_bits = max(
        MIN_TABLE_BITS, min(target_slots.bit_length(), max_slots.bit_length() - 1)
    )

    planes = np.zeros((n_planes, 1 << table_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    bitmap_words = _build_filter_bitmaps(selected_grams, table_bits).toArrow()
    for index, language in enumerate(languages):
        language_rows = bitmap_words.filter(pc.field("lang") == language)
        bitmap = np.zeros(1 << table_bits - 6, "<i8")
        bitmap[language_rows["word"].to_numpy()] = language_rows["bits"].to_numpy()
        bits = np.unpackbits(bitmap.view(np.uint8), bitorder="little")
        planes[index // 8] |= bits << index % 8
        fill_ratios[index] = bits.mean()
    return LanguageFilters(languages, planes, fill_ratios ** len(HASH_MULTIPLIERS))


def identify_language(
    docs: DataFrame, filters: LanguageFilters, output_col: str = "language"
) -> DataFrame:
    """Add the struct column `output_col` (lang, score), predicted from the full `text` only.

    The score, from 0 to 1, is the fraction of the text's n-grams that belong to the language.
    Ties go to the language with the most training text. The result is `und` with a score of 0 for
    null texts, texts without letters, and all texts if no language was learned.

    Duplicate rows are preserved, and empty input produces empty output. An existing `output_col`
    is replaced; all other columns pass through.
    """
    predict_udf = make_batch_udf(filters.predict, "lang string, score double")
    return docs.withColumn(output_col, predict_udf(sanitize_text("text")))


def filter_known_languages(docs: DataFrame, min_score: float = 0.2) -> DataFrame:
    """Keep rows whose text is in one of the languages learned from the `lang` column.

    Rows that score below `min_score` or contain no letters are dropped. A null `lang` is filled
    with the prediction. If no language can be learned, all rows containing a letter are kept.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select(struct("*").alias("row"), "text"), filters
    )
    filled_row = col("row").withField("lang", coalesce("row.lang", "language.lang"))
    is_known = (col("language.score") >= min_score) & (
        col("language.lang") != UNDETERMINED
    )
    return predictions.where(is_known).select(filled_row.alias("row")).select("row.*")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and n-gram for one partition."""
    settle_worker()
    buffer: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

    def count_buffered() -> int:
        return sum(len(grams) for parts in buffer.values() for grams, _ in parts)

    def merge_counts() -> None:
        for language, parts in buffer.items():
            grams, counts = map(np.concatenate, zip(*parts))
            grams, inverse = np.unique(grams, return_inverse=True)
            buffer[language] = [(grams, np.bincount(inverse, counts).astype(np.int64))]

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            language, [(grams, counts)] = buffer.popitem()
            labels = pa.repeat(language, len(grams))
            yield pa.record_batch(
                {"lang": labels, "gram": grams.view(np.int64), "n": counts}
            )

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_slices(pc.binary_length(texts).to_numpy()):
                buffer[language].append(
                    np.unique(ngrams(texts[chunk])[0].values, return_counts=True)
                )
                if count_buffered() > GRAMS_HELD:
                    merge_counts()
                    if count_buffered() > GRAMS_HELD // 2:
                        yield from flush()
    merge_counts()
    yield from flush()


def _build_filter_bitmaps(selected_grams: DataFrame, table_bits: int) -> DataFrame:
    """Return each language's Bloom filter as (lang, word, bits) rows of 64 slots each."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in _hash_slots(
                batch["gram"].to_numpy().view(np.uint64), table_bits
            ):
                bits = 1 << (slots & 63)
                yield pa.record_batch(
                    {"lang": batch["lang"], "word": slots >> 6, "bits": bits}
                )

    n_partitions = selected_grams.sparkSession.sparkContext.defaultParallelism
    slots = selected_grams.coalesce(n_partitions).mapInArrow(
        hash_batches, "lang string, word long, bits long"
    )
    return slots.groupBy("lang", "word").agg(bit_or("bits").alias("bits"))
