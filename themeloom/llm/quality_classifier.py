"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each binary n-gram feature is scaled by its log-count ratio between good and bad texts.
A linear model with hinge loss is then fitted by dual coordinate descent
(Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from themeloom.llm.frames import (
    make_batch_udf,
    join_labels,
    lot,
    configure_arrow_batch_size,
    settle_worker,
    sanitize_text,
)
from themeloom.llm.label_model import sigmoid
from themeloom.llm.ragged import Ragged, chunk_slices
from themeloom.llm.words import GOLDEN_RATIO_64, SYMBOL, ByteSpans, byte_classes
from themeloom.vectors.hashing import mix64

N_FEATURES = 1 << 19
# A text on the positive margin scores about 0.95.
MARGIN_LOG_ODDS = 3.0
MAX_EPOCHS = 40
TOLERANCE = 0.05


def ngram_indicators(texts: pa.Array) -> Ragged:
    """Return each text's distinct hashed unigrams, bigrams and token-shape trigrams.

    A token is a run of letters, numbers or symbols. Its shape encodes that class, whether its
    first and last characters are in A-Z, and whether it repeats the previous token.
    """
    texts = Ragged.from_bytes(texts)
    classes = byte_classes(texts.values)
    token_spans = ByteSpans.of(texts, classes)
    tokens = token_spans.hashes()

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[tokens.firsts] = 0
        return shifted

    def is_uppercase(positions: np.ndarray) -> np.ndarray:
        return (texts.values[positions] >= ord("A")) & (
            texts.values[positions] <= ord("Z")
        )

    starts = token_spans.starts.values
    hashes = tokens.values
    last_positions = starts + token_spans.lengths - 1
    flags = (
        is_uppercase(starts)
        + 2 * is_uppercase(last_positions)
        + 4 * (hashes == lag(hashes))
    )
    shapes = (classes[starts] + (SYMBOL + 1) * flags).astype(np.uint64)
    trigrams = shapes | lag(shapes) << 8 | lag(lag(shapes)) << 16
    ngrams = mix64(
        np.column_stack([hashes, ~lag(hashes) * GOLDEN_RATIO_64 + hashes, trigrams])
    )
    return Ragged(
        (ngrams.ravel() & N_FEATURES - 1).astype(np.int32), tokens.offsets * 3
    ).distinct()


def _scale_features(indicators: Ragged, ratios: np.ndarray) -> Ragged:
    """Return the L2-normalized log-count ratios of each text's n-grams."""
    values = ratios[indicators.values]
    norms = np.sqrt(indicators.totals(values * values)).astype(np.float32)
    return indicators.with_values(
        values / indicators.per_value(np.maximum(norms, 1e-9))
    )


@dataclass(frozen=True)
class QualityModel:
    """Fitted NBSVM parameters: per-feature log-count ratios and weights, and the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> dict:
        """Return each text's margin mapped to a score in [0, 1], and its predicted class."""
        indicators = ngram_indicators(texts)
        products = (
            _scale_features(indicators, self.ratios).values
            * self.weights[indicators.values]
        )
        scores = sigmoid(MARGIN_LOG_ODDS * (indicators.totals(products) + self.bias))
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}


def dual_coordinate_descent(
    columns: Ragged, values: Ragged, targets: np.ndarray, n_features: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared L2 norm plus `cost` times hinge loss.

    Each step sets one row's dual variable to its optimal value in [0, `cost`].
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = np.zeros(len(targets))
    hessian_diag = values.totals(values.values**2) + 1
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        largest_step = 0.0
        for row in rng.permutation(len(targets)):
            indices = columns.row(row)
            row_values = values.row(row)
            target = targets[row]
            gradient = target * ((weights.take(indices) * row_values).sum() + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices] += step * target * row_values
                bias += step * target
                largest_step = max(largest_step, abs(step) * hessian_diag[row])
        if largest_step < TOLERANCE:
            break
    return weights.astype(np.float32), float(bias)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 4.0,
    max_rows: int = 20_000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Fit a quality model on `docs` (doc_id, text) with 0/1 `labels` (doc_id, label).

    Log-count ratios are computed over all labelled rows. The SVM is fitted on a uniform sample
    capped at `max_rows` distinct rows and approximately `max_bytes` of text.
    Null and conflicting labels are dropped. With no labels, every text scores 0.5.
    """
    configure_arrow_batch_size(docs.sparkSession)
    train_df = join_labels(
        docs.select("doc_id", sanitize_text("text").alias("text")), labels
    )
    counts_df = train_df.drop("doc_id").mapInArrow(
        _count_features_by_class, "feature long, bad long, good long"
    )
    ratios = _log_count_ratios(
        counts_df.groupBy("feature").sum("bad", "good").toArrow()
    )

    n_rows, n_bytes = train_df.agg(count("*"), F.sum(octet_length("text"))).first()
    fraction = min(max_rows / max(n_rows, 1), max_bytes / (n_bytes or 1))
    sampled_df = train_df.withColumn("lot", lot("doc_id", "text")).where(
        col("lot") < fraction
    )
    ngram_udf = make_batch_udf(
        lambda texts: {"ids": ngram_indicators(texts).to_bytes()}, "ids binary"
    )
    sample = sampled_df.select(
        "lot", "label", ngram_udf(col("text"))["ids"].alias("ids")
    ).distinct()
    sample = sample.toArrow().sort_by("lot")[:max_rows]

    columns = Ragged.from_bytes(sample["ids"], np.int32)
    targets = 2.0 * sample["label"].to_numpy() - 1
    svm_params = dual_coordinate_descent(
        columns, _scale_features(columns, ratios), targets, N_FEATURES, cost
    )
    return QualityModel(ratios, *svm_params)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "quality"
) -> DataFrame:
    """Add the struct `output_col` (score, predicted), based only on each row's full `text`.

    The score is in [0, 1], and `predicted` is 1 when the score is at least 0.5.
    Null and empty texts are scored using only the bias.

    Duplicate rows are preserved, and empty input yields empty output. An existing `output_col`
    column is overwritten; all other columns pass through.
    """
    score_udf = make_batch_udf(model.score, "score double, predicted int")
    return docs.withColumn(output_col, score_udf(sanitize_text("text")))


def _count_features_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency per class (bad, good) within a partition."""
    settle_worker()
    counts = np.zeros((2, N_FEATURES), np.int64)
    for batch in batches:
        for chunk in chunk_slices(pc.binary_length(batch["text"]).to_numpy()):
            indicators = ngram_indicators(batch["text"][chunk])
            labels = indicators.per_value(batch["label"][chunk].to_numpy())
            np.add.at(counts.ravel(), labels * N_FEATURES + indicators.values, 1)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "bad": counts[0, seen], "good": counts[1, seen]}
    )


def _log_count_ratios(totals: pa.Table) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good versus bad texts.

    Both frequencies get the same additive smoothing, so an unseen feature favours neither class.
    """
    features, *class_counts = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((2, N_FEATURES))
    counts[:, features] = class_counts
    class_totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    bad_freq, good_freq = counts / class_totals + 1 / class_totals.min()
    return np.log(good_freq / bad_freq).astype(np.float32)
