"""Quality filtering on text statistics: fixed thresholds followed by an isolation forest."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, floor, greatest, lit, struct

from themeloom.llm.frames import make_batch_udf, join_labels, lot, sanitize_text
from themeloom.llm.isolation_forest import IsolationForest
from themeloom.llm.ragged import Ragged
from themeloom.llm.words import (
    GOLDEN_RATIO_64,
    LETTER,
    ByteSpans,
    byte_classes,
    is_word_byte,
    build_shingles,
    is_code_point_start,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
SCORE_STEPS = 1000

COUNT_FIELDS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_letters".split()
)
# Default isolation forest features: ratios of counts, so that length alone is not anomalous.
# Repetition is checked only by its fixed limit, since good texts also repeat lines.
COMPOSITION_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
)

Ratios = Sequence[tuple[str, str]]


def text_statistics(texts: pa.Array) -> dict:
    """Compute the `COUNT_FIELDS` statistics for each text in a batch."""
    texts = Ragged.from_bytes(texts)
    data = texts.values
    is_in_word = is_word_byte(data)
    is_char_start = is_code_point_start(data)
    words = ByteSpans.of(texts, is_in_word)
    lines = ByteSpans.of(texts, data != ord("\n"))
    first_words = np.searchsorted(words.starts.values, lines.starts.values)
    nonblank_lines = lines.hashes().where(
        np.diff(first_words, append=len(words.lengths)) > 0
    )
    return {
        "n_words": words.starts.sizes,
        "word_chars": texts.totals(is_in_word & is_char_start),
        "n_symbols": texts.totals(np.isin(np.arange(256), list(SYMBOLS)).take(data)),
        "n_dup_lines": nonblank_lines.sizes - nonblank_lines.distinct().sizes,
        "n_repeat_words": _count_repeated_words(words.hashes()),
        "n_lines": nonblank_lines.sizes,
        "n_letters": texts.totals((byte_classes(data) == LETTER) & is_char_start),
    }


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count each text's words that belong to a shingle occurring more than once in that text."""
    shingles = build_shingles(words, REPEAT_WINDOW)
    shingle_keys = shingles.values + shingles.owners().view(np.uint64) * GOLDEN_RATIO_64
    _, inverse, counts = np.unique(
        shingle_keys, return_inverse=True, return_counts=True
    )
    starts = (shingles.places() + shingles.per_value(words.offsets[:-1]))[
        counts[inverse] > 1
    ]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[np.add.outer(starts, np.arange(REPEAT_WINDOW))] = True
    return words.totals(is_repeated)


def with_statistics(docs: DataFrame, output_col: str = "statistics") -> DataFrame:
    r"""Add the struct `output_col` of counts over each row's full `text`; all are 0 for null text.

    - `n_words`, `word_chars`: words delimited by ASCII whitespace, and their total code points.
    - `n_symbols`, `n_letters`: characters in `#*$%&|<>`, and letters.
    - `n_lines`, `n_dup_lines`: non-blank `\n`-delimited lines, and duplicates of an earlier one.
    - `n_repeat_words`: words in repeated 3-word shingles, including the first occurrence.
    """
    stats_udf = make_batch_udf(
        text_statistics, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )
    return docs.withColumn(output_col, stats_udf(sanitize_text("text")))


def fails_limits(statistics: Column) -> Column:
    """Check whether a text has fewer than 50 words or more than 50% repeated words."""
    n_words = statistics["n_words"]
    n_repeats = statistics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeats > MAX_REPEAT_PERCENT * n_words)


@dataclass(frozen=True)
class AnomalyFilter:
    """An isolation forest over ratio features, with an inclusive score threshold for rejection."""

    ratios: Ratios
    forest: IsolationForest
    threshold: float


def fit_anomaly_filter(
    stats_df: DataFrame,
    labels: DataFrame,
    ratios: Ratios = COMPOSITION_RATIOS,
    n_trees: int = 100,
    rows_per_tree: int = 256,
    seed: int = 1,
) -> AnomalyFilter:
    """Fit an anomaly filter on the `stats_df` (doc_id, statistics) rows within the fixed limits.

    Each tree is fitted on `rows_per_tree` uniformly sampled rows. The threshold minimises
    classification errors over all rows in `labels` (doc_id, label), where 1 is good and 0 is bad;
    ties go to the median threshold. Null and conflicting labels are dropped. If no threshold
    beats keeping every row (e.g. with no labels or no rows), the filter rejects nothing.
    `stats_df` is scanned three times, so pass a materialized DataFrame.
    """
    statistics = col("statistics")
    valid_df = stats_df.where(~fails_limits(statistics))
    features_df = valid_df.select(
        "doc_id", _ratio_features(statistics, ratios).alias("x")
    )
    fraction = n_trees * rows_per_tree / max(features_df.count(), 1)
    sampled_df = features_df.withColumn("lot", lot("doc_id", "x", lit(seed))).where(
        col("lot") < fraction
    )
    points = Ragged.from_lists(
        sampled_df.distinct().toArrow().sort_by("lot")["x"]
    ).values
    forest = IsolationForest.fit(
        points.reshape(-1, len(ratios)), n_trees, rows_per_tree, seed
    )

    score_bin = floor(_anomaly_score(forest, col("x")) * SCORE_STEPS).alias("step")
    histogram_df = (
        join_labels(features_df, labels)
        .select("label", score_bin)
        .groupBy("label", "step")
        .count()
    )
    counts = np.zeros((2, SCORE_STEPS + 2), np.int64)
    for label, bin_index, count in histogram_df.collect():
        counts[label, bin_index] = count
    # Net gain of placing the threshold at each bin: bad rows rejected minus good rows rejected.
    gains = np.cumsum((counts[0] - counts[1])[::-1])[::-1]
    best_bins = np.flatnonzero(gains == gains.max()).tolist()
    threshold = (
        best_bins[len(best_bins) // 2] / SCORE_STEPS if gains.max() else math.inf
    )
    return AnomalyFilter(ratios, forest, threshold)


def apply_quality_rules(
    stats_df: DataFrame, model: AnomalyFilter, output_col: str = "verdict"
) -> DataFrame:
    """Add the struct `output_col` (base_failed, anomaly_score, kept) from the `statistics` column.

    A row is marked as kept if it passes the fixed limits and scores strictly below the threshold.
    Null and empty texts fail the limits.

    Duplicate rows are preserved, and empty input yields empty output. An existing `output_col`
    column is overwritten; all other columns pass through.
    """
    statistics = col("statistics")
    score = _anomaly_score(
        model.forest, _ratio_features(statistics, model.ratios)
    ).alias("anomaly_score")
    base_failed = fails_limits(statistics).alias("base_failed")
    scored_df = stats_df.withColumn(output_col, struct(base_failed, score))
    result = col(output_col)
    is_kept = ~result["base_failed"] & (result["anomaly_score"] < model.threshold)
    return scored_df.withColumn(output_col, result.withField("kept", is_kept))


def _ratio_features(counts: Column, ratios: Ratios) -> Column:
    return array(
        *(counts[num] / greatest(counts[denom], lit(1)) for num, denom in ratios)
    )


def _anomaly_score(forest: IsolationForest, features: Column) -> Column:
    def score_batch(points: pa.Array) -> dict:
        return {
            "score": forest.scores(
                Ragged.from_lists(points).values.reshape(len(points), -1)
            )
        }

    return make_batch_udf(score_batch, "score double")(features)["score"]
