"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_output_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from themeloom.llm import jobs
from themeloom.llm.label_model import LabelModel
from themeloom.llm.personal_candidates import candidates
from themeloom.llm.personal_data import find_personal_data, fit_span_classifier


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return (
        14 <= len(weighted) <= 19 and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a@._-+ (é1",
    "b.c",
    "@b.c",
    "256",
    "1.2.3",
    "0" * 7,
    "4111 1111 1111 1111",
    "+4912345",
]


def expected_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_mentions(rng):
    """Return (phrase template, value, PII kind) tuples, where the kind is None for non-PII."""
    surname = prose(rng, 1).title()
    number = f"{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    date = f"{rng.randint(1950, 2010)}-0{rng.randint(1, 9)}-1{rng.randrange(10)}"
    return [
        ("please call {}", f"202-{number}", "local_phone"),
        ("phone {}", number, "local_phone"),
        ("your order {}", f"202-{number}", None),
        ("see {}", number, None),
        ("born on {}", date, "birth_date"),
        ("released {}", date, None),
        ("dear {}", f"Maria {surname}", "name"),
        ("with {}", f"Peter {surname}", "name"),
        ("at {}", f"{surname} University", None),
        ("and {}", prose(rng, 2).title(), None),
        ("she lives at {}", f"12 {surname} Street", "address"),
        ("ssn {}", f"{rng.randint(100, 600)}-45-6789", "national_id"),
        ("mail {}", f"{surname.lower()} [at] example [dot] org", "masked_email"),
        ("iban {}", "GB82 WEST 1234 5698 7654 32", "iban"),
    ]


def corpus(seed, repeats):
    rng = random.Random(seed)
    for phrase, value, kind in (
        mention for _ in range(repeats) for mention in generate_mentions(rng)
    ):
        template = f"{prose(rng, 5)} {phrase} {prose(rng, 5)}"
        yield template.format(value), template.format(
            f"[{kind.upper()}]" if kind else value
        )


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(documents(spark, [text for text, _ in corpus(1, 30)]))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=20
    )
)
def test_base_candidates_match_reference_regexes(texts):
    for text, spans in zip(texts, candidates(pa.array(texts, pa.string()))):
        base_spans = [
            (candidate.kind.name, start, end)
            for start, end, candidate in spans
            if candidate.kind.is_base
        ]
        assert sorted(base_spans) == sorted(expected_base_spans(text))


def test_label_model_recovers_parameters_without_ground_truth():
    rng = np.random.default_rng(1)
    on_true = [0.9, 0.7, 0.4, 0.5, 0.05]
    on_false = [0.1, 0.05, 0.02, 0.5, 0.6]
    rates = np.where(rng.random((40_000, 1)) < 0.3, on_true, on_false)
    vote_patterns, counts = np.unique(
        rng.binomial(1, rates), axis=0, return_counts=True
    )
    initial_model = LabelModel(
        0.5, np.array([0.6] * 4 + [0.3]), np.array([0.3] * 4 + [0.6])
    )
    model = initial_model.refitted(vote_patterns, counts, prior_share=0)
    actual = [model.share, *model.on_true, *model.on_false]
    assert actual == pytest.approx([0.3, *on_true, *on_false], abs=0.02)


def test_redacts_held_out_pii_and_preserves_hard_negatives(spark, classifier):
    texts, expected = zip(*corpus(2, 10))
    result_df = find_personal_data(
        with_conflicting_columns(documents(spark, texts)), classifier
    )
    correct = [
        row.redacted == target
        for row, target in zip(collect_output_by_id(result_df, "personal"), expected)
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_handles_edge_cases_and_overlapping_base_spans(spark, classifier):
    adversarial_texts = [
        "1" * 100_000 + " 1.2.3.999",
        "a" * 100_000 + "@",
        "@a.b",
        "+1" + "(" * 9999,
    ]
    texts = [*EDGE_CASE_TEXTS, *adversarial_texts, "😀 1.2.3.4@b.c", "😀 1.2.3.4@b.c"]
    docs = with_conflicting_columns(documents(spark, texts), "personal")
    *clean, overlapping, duplicate = collect_output_by_id(
        find_personal_data(docs, classifier), "personal"
    )
    assert clean == [([], text or "") for text in texts[:-2]]
    assert [span[:3] for span in overlapping.spans] == [("email", 2, 13), ("ip", 2, 9)]
    assert overlapping == duplicate and overlapping.redacted == "😀 [EMAIL]"


def test_untrained_classifier_redacts_only_base_spans(spark):
    untrained_classifier = fit_span_classifier(documents(spark, []))
    result_df = find_personal_data(
        documents(spark, ["a@b.c on 1999-01-01"]), untrained_classifier
    )
    assert result_df.first().personal.redacted == "[EMAIL] on 1999-01-01"


def test_job_reports_all_base_spans(spark, sample):
    def check_spans_and_build_expected(row):
        spans = expected_base_spans(row["text"])
        serialized = [":".join(map(str, span)) for span in spans]
        assert set(serialized) <= set(actual_by_id[row["doc_id"]].spans.split(","))
        assert re.search("[0-9@]", row["text"]) or not actual_by_id[row["doc_id"]].spans
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_RULES]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(",".join(serialized).encode()).hexdigest(),
        )

    actual_by_id = {
        row.doc_id: row for row in jobs.personal_data_spans(spark, sample.dir).collect()
    }
    assert_rows_equal(
        [row[:-1] for row in actual_by_id.values()],
        map(check_spans_and_build_expected, sample.rows("documents")),
    )
