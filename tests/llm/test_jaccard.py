"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, count, islice

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    create_df,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    TINY_BROADCAST_LIMIT,
    assert_matches_sql,
    assert_rows_equal,
    setting,
)
from themeloom.llm import jaccard, jobs, jobs_sql, shingle_sets, signature_tree
from themeloom.llm.components import connected_components
from themeloom.llm.jaccard import drop_near_duplicates, jaccard_join
from themeloom.llm.ragged import Ragged
from themeloom.llm.signature_forest import SignatureForest
from themeloom.llm.signature_tree import BitmapTokenSets
from themeloom.runtime import BROADCAST_LIMIT_KEY

SCHEMA = "doc_id long, text string"


def linked_pairs(sets, threshold):
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def brute_force_components(rows, width, threshold):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = linked_pairs(sets, threshold)
    labels = list(range(len(rows)))
    for left, right in pairs:
        labels = [labels[left] if label == labels[right] else label for label in labels]
    for i, (doc_id, _) in enumerate(rows):
        ids = [id_ for (id_, _), label in zip(rows, labels) if label == labels[i]]
        min_id = min((id_ for id_ in ids if id_ is not None), default=None)
        yield doc_id, len(sets[i]), min_id, sum(i in pair for pair in pairs)


def build_signed_sets(sets):
    tokens = Ragged.from_lists(pa.array(map(sorted, sets)))
    return BitmapTokenSets(tokens, tokens.sizes)


def to_pair_list(pair_batches):
    return [
        tuple(sorted(pair)) for left, right in pair_batches for pair in zip(left, right)
    ]


@pytest.mark.parametrize("bits", [64, 2048])
def test_trees_find_each_pair_once_despite_bitmap_collisions(monkeypatch, bits):
    monkeypatch.setattr(signature_tree, "OWN_BITS", bits)
    monkeypatch.setattr(signature_tree, "SHARED_BITS", bits)
    rng, threshold = random.Random(1), Fraction(4, 5)
    bases = [rng.sample(range(3000), rng.randint(1, 200)) for _ in range(30)]
    sets = [
        {*rng.sample(base, -(-len(base) * 9 // 10)), rng.random()} for base in bases * 7
    ]
    index = build_signed_sets(sets)
    rows = np.arange(len(sets))
    pairs = to_pair_list(index.links(threshold, rows[:9], rows[9:]))
    pairs += to_pair_list(index.links(threshold, rows[:9])) + to_pair_list(
        index.links(threshold, rows[9:])
    )
    assert sorted(pairs) == sorted(linked_pairs(sets, threshold)) != []


def test_trees_prune_unrelated_sets_at_internal_nodes(monkeypatch):
    comparison_counts = []
    original_may_link = signature_tree.may_link

    def spy_may_link(left, *args):
        comparison_counts.append(len(left))
        return original_may_link(left, *args)

    monkeypatch.setattr(signature_tree, "may_link", spy_may_link)
    sets = [set(range(i // 2 * 20, i // 2 * 20 + 20)) for i in range(400)]
    assert (
        len(
            to_pair_list(
                build_signed_sets(sets).candidates(Fraction(4, 5), np.arange(400))
            )
        )
        == 200
    )
    assert sum(comparison_counts) < 400 * 399 / 2 / 20


def test_connected_components_labels_chain_and_star_with_min_node(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(100, 130)),
        (7, 7),
        (999, 999),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in [*range(101, 130), 500]
    ]
    assert_rows_equal(
        connected_components(create_df(spark, edges, "node long, root long")), expected
    )


def test_join_matches_brute_force_across_blocks_trees_and_tasks(spark, monkeypatch):
    rng = random.Random(3)
    base, passage = prose(rng, 90), prose(rng, 70)
    texts = [replace_random_words(rng, base, rng.randint(1, 3)) for _ in range(70)] + [
        base
    ] * 90
    texts += [f"{passage} {prose(rng, rng.randint(1, 30))}" for _ in range(40)]
    chain = [prose(rng, 60)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts += [
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tb",
        "a  B ",
        "É",
        "é",
        "a b c",
    ]
    rows = [(2**40 - i, text) for i, text in enumerate(texts)]
    rows += [
        rows[0],
        rows[0],
        (None, base),
        (None, "alone"),
        (None, None),
        (rows[1][0], "other"),
    ]

    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 100_000)
    docs = with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "component_id", "n_shingles"
    )
    with setting(spark, BROADCAST_LIMIT_KEY, TINY_BROADCAST_LIMIT):
        result_df = jaccard_join(docs, width=4, threshold=0.85, tree_shingles=5000)
        assert_rows_equal(result_df, brute_force_components(rows, 4, Fraction(85, 100)))


def test_duplicate_texts_are_aggregated_to_one_row_per_task(monkeypatch):
    def make_batch(batch_id):
        texts = ["flood", f"own {batch_id}", "flood"]
        ids = [3 * batch_id + offset for offset in range(3)]
        names = ["text_key", "text", "first_id", "n_copies"]
        return pa.record_batch([texts, texts, ids, [1] * 3], names=names)

    monkeypatch.setattr(shingle_sets, "PORTION_SIZE", 100)
    monkeypatch.setattr(shingle_sets, "settle_worker", lambda: None)
    merged = pa.Table.from_batches(
        shingle_sets._deduplicate_texts(map(make_batch, range(9)))
    )
    expected = [("flood", 0, 18), *((f"own {i}", 3 * i + 1, 1) for i in range(9))]
    assert_rows_equal(merged.drop_columns("text_key").to_pylist(), expected)


def test_equivalent_sets_share_one_leaf_regardless_of_similarity(spark, monkeypatch):
    rng, leaf_counts = random.Random(5), []

    def spy_signature_forest(sets, *args):
        leaf_counts.append(sets.count())
        return SignatureForest(sets, *args)

    monkeypatch.setattr(jaccard, "SignatureForest", spy_signature_forest)
    similar_base, hub_text, dissimilar_base = (prose(rng, 44) for _ in range(3))
    unique_words = (f"id{i}" for i in count())
    texts = [hub_text, *(f"{similar_base} {next(unique_words)}" for _ in range(300))]
    texts += [
        " ".join([base, *islice(unique_words, 8)])
        for base in (hub_text, dissimilar_base)
        for _ in range(20)
    ]
    rows = list(enumerate([*texts, texts[-1]]))
    assert_rows_equal(
        jaccard_join(create_df(spark, rows, SCHEMA)),
        brute_force_components(rows, 5, Fraction(4, 5)),
    )
    assert leaf_counts == [4]


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = prose(random.Random(4), 40).split()
    at_threshold = " ".join(words[:12])
    longer = " ".join(words[:14])
    below_threshold = " ".join(words[20:31])
    other = " ".join(words[20:33])
    rows = [
        (5, at_threshold),
        (3, longer),
        (3, longer),
        (6, below_threshold),
        (7, other),
        (8, None),
        (9, None),
    ]
    rows += [(None, "no id"), (None, "No id"), (None, at_threshold)]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows, SCHEMA))
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows_equal(
        deduped_df.select("doc_id"), [(3,), (6,), (7,), (8,), (9,), (None,)]
    )


@pytest.fixture
def seats_by_round(monkeypatch):
    """Record the number of set-to-task assignments in each round of tree traversal."""
    counts = []
    original_traversal = SignatureForest._walked

    def spy_traversal(forest, assignments, contents):
        counts.append(assignments.count())
        return original_traversal(forest, assignments, contents)

    monkeypatch.setattr(SignatureForest, "_walked", spy_traversal)
    return counts


def test_deduplicates_multi_tree_cluster_without_all_pairs_comparison(
    spark, seats_by_round
):
    rng = random.Random(6)
    words = prose(rng, 200).split()
    masks = (rng.sample(range(200), 2) for _ in range(1500))
    texts = [
        " ".join("_" if i in mask else word for i, word in enumerate(words))
        for mask in masks
    ]
    deduped_df = drop_near_duplicates(documents(spark, texts), tree_shingles=20_000)
    assert_rows_equal(deduped_df.select("doc_id"), [(0,)])
    assert sum(seats_by_round) < 5 * len(texts)


@pytest.mark.parametrize(
    "limit", [None, TINY_BROADCAST_LIMIT], ids=["broadcast", "joined"]
)
def test_finds_sparsely_connected_components_in_two_rounds(
    spark, seats_by_round, limit
):
    rng = random.Random(7)
    vocabulary = [f"word{i}" for i in range(22)]
    rows = [
        (i, " ".join(rng.sample(vocabulary, rng.randint(15, 17)))) for i in range(300)
    ]
    components = list(brute_force_components(rows, 1, Fraction(4, 5)))
    expected = [(doc_id,) for doc_id, _, min_id, _ in components if doc_id == min_id]
    with setting(spark, BROADCAST_LIMIT_KEY, limit):
        deduped_df = drop_near_duplicates(
            create_df(spark, rows, SCHEMA), width=1, tree_shingles=4000
        )
        assert_rows_equal(deduped_df.select("doc_id"), expected)
    assert len(seats_by_round) == 2 and 20 < len(expected) < 250


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)


def test_job_matches_reference_sql(spark, sample):
    components_df = jobs.near_duplicate_classes(spark, sample.dir)
    assert_matches_sql(components_df, sample, jobs_sql.NEAR_DUPLICATE_CLASSES)
