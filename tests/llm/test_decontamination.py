"""Test the containment search against a brute-force comparison of all items and documents."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_output_by_id,
    documents,
    replace_random_words,
    create_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, setting
from themeloom.llm import jobs
from themeloom.llm.decontamination import (
    ContainmentIndex,
    find_contained_items,
    decontaminate,
    flag_contamination,
)
from themeloom.llm.words import tokenize_alphanumeric, build_shingles
from themeloom.runtime import BROADCAST_LIMIT_KEY

ITEM_SCHEMA = "item_id long, text string"


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_matches(docs, items):
    item_sets = [(item_id, shingle_set(text)) for item_id, text in set(items)]
    for doc_id, text in docs:
        doc_shingles = shingle_set(text)
        for item_id, item_shingles in item_sets:
            if item_shingles and 5 * len(item_shingles & doc_shingles) >= 4 * len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


@pytest.mark.parametrize("limit", [None, 20_000], ids=["one block", "several blocks"])
def test_finds_complete_edited_and_split_items_of_varying_length(spark, limit):
    rng = random.Random(1)
    passages = [
        prose(rng, length) for length in (5, 6, 9, 14, 25, 40, 59, 130, 700) * 3
    ]
    texts = [*EDGE_CASE_TEXTS, "Two words", "just two words"]
    for passage in passages:
        words = passage.split()
        halves = " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])
        variants = [
            passage.upper().replace(" ", ", "),
            " ".join(words[2:]),
            replace_random_words(rng, passage, 1),
        ]
        variants.append(f" {prose(rng, 300)} ".join(halves))
        texts += [
            f"{prose(rng, rng.randrange(2000))} {variant} {prose(rng, 9)}"
            for variant in variants
        ]
    items = list(enumerate([*passages, None, "", "two words!"])) * 2
    expected = list(brute_force_matches(enumerate(texts), items))
    assert any(containment == 0.8 for *_, containment in expected)
    with setting(spark, BROADCAST_LIMIT_KEY, limit):
        matches_df = find_contained_items(
            documents(spark, texts), create_df(spark, items, ITEM_SCHEMA)
        )
    assert_rows_equal(matches_df.drop("text_key"), expected)


def test_candidates_exclude_unrelated_documents():
    rng = random.Random(2)
    items = pa.table(
        {"item_id": range(300), "text": [prose(rng, 30) for _ in range(300)]}
    )
    texts = pa.array([prose(rng, 500) for _ in range(100)] + [items["text"][7].as_py()])
    doc_indices, item_indices = ContainmentIndex(items, 5, 0.8).candidates(
        build_shingles(tokenize_alphanumeric(texts), 5)
    )
    assert (doc_indices.tolist(), item_indices.tolist()) == ([100], [7])


def test_rows_are_flagged_and_dropped_by_text_not_by_id(spark, any_model_size):
    item = prose(random.Random(3), 20)
    items = with_conflicting_columns(
        create_df(spark, [(9, item), (4, item)], ITEM_SCHEMA), "doc_id"
    )
    docs = with_conflicting_columns(documents(spark, [item, None]), "contamination")
    flagged_df = flag_contamination(docs, items)
    assert collect_output_by_id(flagged_df, "contamination") == [
        (True, 4, 1.0),
        (False, None, 0.0),
    ]
    rows = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, item),
        (None, None),
        (None, None),
    ]
    clean_df = decontaminate(create_df(spark, rows, "doc_id long, text string"), items)
    assert_rows_equal(clean_df, [(1, "clean"), (None, None), (None, None)])


def test_empty_tables_produce_no_matches(spark):
    assert_rows_equal(
        decontaminate(documents(spark, ["a"]), create_df(spark, [], ITEM_SCHEMA)),
        [(0, "a")],
    )
    assert_rows_equal(
        flag_contamination(
            documents(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)
        ),
        [],
    )


def test_job_flags_exactly_the_contaminated_documents(spark, sample):
    docs = [(row["doc_id"], row["text"]) for row in sample.rows("documents")]
    items = [(row["item_id"], row["text"]) for row in sample.rows("benchmark")]
    contaminated_ids = {doc_id for doc_id, *_ in brute_force_matches(docs, items)}
    flags_df = jobs.benchmark_contamination(spark, sample.dir).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_rows_equal(
        flags_df, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in docs]
    )
