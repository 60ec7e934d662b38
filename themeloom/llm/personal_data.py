"""Detect and redact personally identifiable information (PII) using weak supervision.

Pattern, gazetteer and context labeling functions vote on each candidate span. A label model
estimates their reliability from their agreement across the corpus. Its probabilistic labels train
a classifier that uses only a span's shape, words and context, so it can generalize beyond the rules.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from themeloom.llm.frames import make_batch_udf, lot, sanitize_text
from themeloom.llm.label_model import LabelModel, fit_logistic, sigmoid
from themeloom.llm.personal_candidates import (
    PII_KINDS,
    LABELING_FUNCTIONS,
    WORD,
    Mention,
    candidates,
)
from themeloom.llm.ragged import Ragged
from themeloom.operators.joins import lookup_join
from themeloom.runtime import materialize

N_FEATURES = 1 << 18
MAX_FEATURE_CHARS = 64
DIGIT = re.compile(r"\d")
KIND_ORDER = {kind.name: index for index, kind in enumerate(PII_KINDS)}

CANDIDATE_VOTES_SCHEMA = (
    "ballots array<struct<kind string, votes array<tinyint>, features array<int>>>"
)
FINDINGS_SCHEMA = (
    "spans array<struct<kind string, start int, end int, is_base boolean, probability double>>, "
    "redacted string"
)


def features(mention: Mention) -> list[int]:
    """Return hashed feature indices for a span's kind, shape, validity, words and context."""
    kind, value = mention.kind, mention.value
    normalized = value[:MAX_FEATURE_CHARS].lower()
    span_features = [
        f"shape {DIGIT.sub('9', WORD.sub('a', normalized))}",
        f"well formed {bool(kind.well_formed(value))}",
        f"listed {kind.listed(value)}",
        *(f"word {word}" for word in WORD.findall(normalized)),
    ]
    context = [f"before {word}" for word in mention.before]
    context += [f"after {word}" for word in mention.after[:1]]
    names = [*context, *(f"{kind.name} {name}" for name in span_features + context)]
    return sorted({zlib.crc32(name.encode()) % N_FEATURES for name in names})


@dataclass(frozen=True)
class SpanClassifier:
    """The label model for `LABELING_FUNCTIONS` and the feature weights trained on its labels."""

    reliability: LabelModel
    weights: np.ndarray

    def spans(
        self, matches: list[tuple[int, int, Mention]], threshold: float
    ) -> list[dict]:
        """Return all base spans, plus those above `threshold` that overlap no higher-ranked span."""
        probabilities = {
            mention: float(sigmoid(self.weights[features(mention)].sum()))
            for mention in {mention for _, _, mention in matches}
        }

        def priority_key(candidate: tuple[int, int, Mention]) -> tuple:
            start, end, mention = candidate
            return not mention.kind.is_base, start - end, -probabilities[mention], start

        is_covered = np.zeros(max((end for _, end, _ in matches), default=0), bool)
        spans = []
        for start, end, mention in sorted(matches, key=priority_key):
            kind = mention.kind
            probability = probabilities[mention]
            if kind.is_base or (
                probability > threshold and not is_covered[start:end].any()
            ):
                is_covered[start:end] = True
                span = {"kind": kind.name, "start": start, "end": end}
                spans.append(
                    {**span, "is_base": kind.is_base, "probability": probability}
                )
        return sorted(spans, key=lambda span: (span["start"], KIND_ORDER[span["kind"]]))


def fit_span_classifier(docs: DataFrame, rows_per_stratum: int = 500) -> SpanClassifier:
    """Fit a span classifier on the unlabelled `text` column of `docs`.

    The label model is fitted on the votes for all candidates. The classifier is fitted on a
    stratified sample of about `rows_per_stratum` distinct candidates per kind and vote pattern.
    There are at most a few hundred strata, and small ones are included in full.
    """

    def compute_votes(texts: pa.Array) -> dict:
        mentions = (
            {mention for _, _, mention in matches} for matches in candidates(texts)
        )
        records = [
            [(m.kind.name, m.votes(), features(m)) for m in group] for group in mentions
        ]
        return {"ballots": records}

    votes_col = make_batch_udf(compute_votes, CANDIDATE_VOTES_SCHEMA)(
        sanitize_text("text")
    )["ballots"].alias("ballots")
    votes_df = docs.select(votes_col).select(inline("ballots"))
    distinct_df = materialize(votes_df.groupBy("kind", "votes", "features").count())

    count_aggs = [F.sum("count").alias("n"), count("*").alias("n_distinct")]
    strata_df = materialize(distinct_df.groupBy("kind", "votes").agg(*count_aggs))
    vote_counts = strata_df.toArrow()
    prior_model = LabelModel(
        0.5, *np.array([(lf.on_personal, lf.on_other) for lf in LABELING_FUNCTIONS]).T
    )
    label_model = prior_model.refitted(
        _vote_matrix(vote_counts), vote_counts["n"].to_numpy()
    )

    sampled_df = (
        lookup_join(distinct_df, strata_df, ["kind", "votes"], "n_distinct")
        .withColumn("lot", lot("votes", "features"))
        .where(col("lot") < rows_per_stratum / col("n_distinct"))
    )
    sample = sampled_df.select("lot", "votes", "features").toArrow().sort_by("lot")
    targets = label_model.posterior(_vote_matrix(sample))
    weights = fit_logistic(Ragged.from_lists(sample["features"]), targets, N_FEATURES)
    return SpanClassifier(label_model, weights)


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    threshold: float = 0.5,
    output_col: str = "personal",
) -> DataFrame:
    """Detect PII in each row's full `text` and add the struct `output_col` (spans, redacted).

    Each span is (kind, start, end, is_base, probability), with end-exclusive code point offsets.
    Spans are sorted by start, then by `PII_KINDS` order. Well-formed e-mail and IP addresses,
    card numbers and international phone numbers are base spans: they are always kept and may
    overlap. Other spans need a probability above `threshold`; overlaps go to the longer span,
    then the more probable one. `redacted` is the text with each span replaced by `[KIND]`. Null
    text is treated as empty and has no spans.

    Duplicate rows are preserved, and empty input yields empty output. An existing `output_col`
    column is overwritten; all other columns pass through.
    """

    def detect_and_redact(texts: pa.Array) -> dict:
        spans = [
            classifier.spans(matches, threshold) if matches else []
            for matches in candidates(texts)
        ]
        return {
            "spans": spans,
            "redacted": list(map(_redact_spans, texts.to_pylist(), spans)),
        }

    return docs.withColumn(
        output_col,
        make_batch_udf(detect_and_redact, FINDINGS_SCHEMA)(sanitize_text("text")),
    )


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return (
        Ragged.from_lists(table["votes"])
        .values.reshape(-1, len(LABELING_FUNCTIONS))
        .astype(float)
    )


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
