"""Brute-force reference implementations of the library's algorithms, for small inputs."""

from __future__ import annotations

import hashlib
import json
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

Docs = dict[int, list[str]]
Vectors = dict[int, dict[str, float]]


def words(text: str | None) -> list[str]:
    def is_word_char(char: str) -> bool:
        return char == "_" or unicodedata.category(char)[0] in "LN"

    tokens = re.split(r"[ \t\n\v\f\r]+", text or "")
    return [
        word
        for token in tokens
        if (word := "".join(filter(is_word_char, token)).lower())
    ]


def line_terms(line: str) -> list[str]:
    tokens = line.split(" ")
    while line and tokens and tokens[-1] == "":
        tokens.pop()
    return tokens


def long_text_rows(rows: list[dict], id_column: str) -> list[dict]:
    rows_by_id = {row[id_column]: {**row, "terms": words(row["text"])} for row in rows}
    return [row for row in rows_by_id.values() if len(row["terms"]) > 50]


def parse_export_line(line: str) -> tuple[str, dict]:
    """Return an export line's status before deduplication, along with its parsed fields."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "malformed", {}
    if not isinstance(record, dict):
        return "malformed", {}
    if integer(record.get("review_id"), 64) is None:
        return "no_id", record
    return ("ok" if isinstance(record.get("text"), str) else "no_text"), record


def integer(value: object, bits: int) -> int | None:
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def counts(docs: Docs) -> Vectors:
    return {doc_id: dict(Counter(terms)) for doc_id, terms in docs.items()}


def holders(docs: Docs) -> Counter:
    return Counter(term for terms in docs.values() for term in set(terms))


def tfidf(
    docs: Docs, log: Callable = math.log, training: Docs | None = None
) -> Vectors:
    training = docs if training is None else training
    idf = {
        term: log(len(training) / doc_freq)
        for term, doc_freq in holders(training).items()
    }
    return {
        doc_id: {
            term: n / max(vector.values()) * idf.get(term, 0.0)
            for term, n in vector.items()
        }
        for doc_id, vector in counts(docs).items()
    }


def l2_normalize(vectors: Vectors) -> Vectors:
    norms = {
        doc_id: math.hypot(*vector.values()) or 1.0
        for doc_id, vector in vectors.items()
    }
    return {
        i: {term: w / norms[i] for term, w in vector.items()}
        for i, vector in vectors.items()
    }


def sample_ids(ids: Iterable[int], count: int, seed: int) -> list[int]:
    return sorted(
        ids, key=lambda id_: hashlib.md5(f"{seed}:{id_}".encode()).hexdigest()
    )[:count]


def build_vocabulary(*vector_sets: Vectors) -> list[str]:
    return sorted(
        {term for vectors in vector_sets for vec in vectors.values() for term in vec}
    )


def dense(vectors: Vectors, terms: list[str]) -> np.ndarray:
    term_index = {term: i for i, term in enumerate(terms)}
    matrix = np.zeros((len(vectors), len(terms)))
    for row, vector in enumerate(vectors.values()):
        for term in vector.keys() & term_index.keys():
            matrix[row, term_index[term]] = vector[term]
    return matrix


def top_terms_tfidf(docs: Docs, count: int) -> tuple[list[str], np.ndarray]:
    """Return the top terms by document frequency and their base-10 TF-IDF matrix."""
    doc_freq = holders(docs)
    terms = sorted(doc_freq, key=lambda term: (-doc_freq[term], term))[:count]
    return terms, dense(tfidf(docs, math.log10), terms)


def nearest(
    matrix: np.ndarray, centres: dict[int, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centre and squared distance, computed by direct subtraction."""
    ids = sorted(centres)
    centre_matrix = np.array([centres[cluster_id] for cluster_id in ids])
    diffs = (row - centre_matrix for row in matrix)
    distances = np.transpose([np.einsum("ct,ct->c", diff, diff) for diff in diffs])
    distances[distances < 1e-9] = 0
    nearest_idx = np.argmax(distances <= distances.min(axis=0) + 1e-9, axis=0)
    return np.array(ids)[nearest_idx], distances[nearest_idx, np.arange(len(matrix))]


def cluster_means(matrix: np.ndarray, labels: np.ndarray) -> dict[int, np.ndarray]:
    return {
        label: matrix[labels == label].mean(axis=0)
        for label in np.unique(labels).tolist()
    }


def sum_squared_errors(matrix: np.ndarray, labels: np.ndarray | None = None) -> float:
    """Return the within-cluster sum of squares. Without labels, all rows form one cluster."""
    labels = np.zeros(len(matrix), int) if labels is None else labels
    means = cluster_means(matrix, labels)
    return sum(
        ((matrix[labels == label] - mean) ** 2).sum() for label, mean in means.items()
    )


@dataclass
class KMeansResult:
    """Result of k-means on dense vectors; `history` holds each iteration's labels and WSSE."""

    ids: list[int]
    terms: list[str]
    centres: dict[int, np.ndarray]
    labels: np.ndarray
    sq_dists: np.ndarray
    history: list[tuple[np.ndarray, float]]

    @property
    def wsse(self) -> float:
        return float(self.sq_dists.sum())

    @property
    def sizes(self) -> list[int]:
        return sorted(Counter(self.labels.tolist()).values(), reverse=True)

    def members(self) -> list[tuple]:
        return list(zip(self.ids, self.labels, self.sq_dists))

    def weights(self) -> list[tuple]:
        return [
            (cluster_id, self.terms[i], centre[i])
            for cluster_id, centre in self.centres.items()
            for i in np.flatnonzero(centre)
        ]

    def summary(self) -> list[tuple]:
        """Return (cluster_id, size, squared error, top terms) for each non-empty cluster."""
        rows = []
        for cluster_id in np.unique(self.labels):
            centre, mask = self.centres[cluster_id].tolist(), self.labels == cluster_id
            ranked = sorted(
                (round(w, 9), term) for term, w in zip(self.terms, centre) if w > 0
            )
            top_terms = [term for _, term in ranked[-10:]]
            rows.append((cluster_id, mask.sum(), self.sq_dists[mask].sum(), top_terms))
        return rows


def kmeans(
    vectors: Vectors,
    k: int = 5,
    seed: int = 20181031,
    iterations: int = 20,
    start: Vectors | None = None,
) -> KMeansResult:
    """Run k-means for all `iterations` without early stopping, then assign the final labels."""
    if start is None:
        start = {i: vectors[id_] for i, id_ in enumerate(sample_ids(vectors, k, seed))}
    terms = build_vocabulary(vectors, start)
    matrix = dense(vectors, terms)
    centres = dict(zip(start, dense(start, terms)))
    history = []
    for _ in range(iterations):
        labels, sq_dists = nearest(matrix, centres)
        history.append((labels, float(sq_dists.sum())))
        centres = cluster_means(matrix, labels)
    return KMeansResult(
        list(vectors), terms, centres, *nearest(matrix, centres), history
    )


def mixture_e_step(
    points: np.ndarray, weights: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the responsibilities, shaped (n_points, n_components), and mean log-likelihood."""
    log_joint = []
    for weight, mean, covariance in zip(weights, means, covariances):
        diffs = points - mean
        sq_distances = (diffs * np.linalg.solve(covariance, diffs.T).T).sum(axis=1)
        log_det = np.linalg.slogdet(2 * np.pi * covariance).logabsdet
        log_joint.append(
            (math.log(weight) if weight else -np.inf) - (sq_distances + log_det) / 2
        )
    log_density = np.logaddexp.reduce(log_joint, axis=0)
    return np.exp(log_joint - log_density).T, float(log_density.mean())


def mixture_m_step(
    points: np.ndarray, responsibilities: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate the mixture weights, means and covariances from the responsibilities."""
    active_resp = [weights for weights in responsibilities.T if weights.sum() > 0]
    means = [np.average(points, axis=0, weights=weights) for weights in active_resp]
    covariances = [
        np.atleast_2d(np.cov(points.T, aweights=w, bias=True)) for w in active_resp
    ]
    regularized = np.array(covariances) + ridge * np.eye(points.shape[1])
    return np.mean(active_resp, axis=1), np.array(means), regularized


def align_labels(vectors: Vectors, label_by_id: dict) -> np.ndarray:
    """Return labels in vector order. Every vector needs a label; equal vectors must share one."""
    assert label_by_id.keys() == vectors.keys()
    label_by_vector: dict[frozenset, object] = {}
    for doc_id, vector in vectors.items():
        label = label_by_id[doc_id]
        assert label_by_vector.setdefault(frozenset(vector.items()), label) == label
    return np.array([label_by_id[doc_id] for doc_id in vectors])


def stable_assignment_fraction(matrix: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of rows already assigned to the cluster with the nearest mean."""
    return float(np.mean(nearest(matrix, cluster_means(matrix, labels))[0] == labels))
