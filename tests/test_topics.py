"""Tests for topic hierarchies, lineage and stability."""

import random
from datetime import datetime

import numpy as np

from tests import brute_force
from tests.made_up import generate_topic_text, write_tables
from tests.support import assert_rows_equal
from themeloom.clustering.seeding import Draw
from themeloom.plans import topics


def test_bisecting_tree_has_eight_leaves_and_converged_splits(spark, tables):
    vectors = brute_force.l2_normalize(brute_force.tfidf(tables.line_docs()))
    matrix = brute_force.dense(vectors, brute_force.build_vocabulary(vectors))
    paths = brute_force.align_labels(
        vectors, dict(topics.bisecting_tree(spark, tables.dir).collect())
    )
    splits = {path[:depth] for path in paths for depth in range(len(path))}
    assert len(set(paths)) == 8 and len(splits) == 7 and splits.isdisjoint(paths)
    for split in splits:
        in_subtree = np.char.startswith(paths, split)
        child_labels = np.array([int(path[len(split)]) for path in paths[in_subtree]])
        assert set(child_labels) == {0, 1}
        assert (
            brute_force.stable_assignment_fraction(matrix[in_subtree], child_labels)
            >= 0.95
        )


def test_bisecting_tree_stops_when_no_leaf_has_distinct_vectors(spark, tmp_path):
    lines = ["a b"] * 20 + ["b a b a", "c", "c d", "  "]
    dataset = write_tables(tmp_path, {"review_lines": list(enumerate(lines))})
    paths = dict(topics.bisecting_tree(spark, dataset.dir).collect())
    assert len({paths[doc_id] for doc_id in range(21)}) == 1
    assert len(set(paths.values())) == 4


def test_split_largest_cluster_recomputes_idf_within_cluster(spark, tables):
    docs = tables.line_docs()
    saved = brute_force.kmeans(
        brute_force.counts(docs), start=tables.saved(), iterations=0
    )
    parent = min(
        set(saved.labels), key=lambda label: (-(saved.labels == label).sum(), label)
    )
    members = {id_: docs[id_] for id_, label, _ in saved.members() if label == parent}
    reference = brute_force.kmeans(brute_force.tfidf(members))
    expected = [
        (id_, parent, label, sq_dist) for id_, label, sq_dist in reference.members()
    ]
    assert_rows_equal(topics.split_largest_cluster(spark, tables.dir), expected)


def test_cluster_stability_distinguishes_topics_from_noise(spark, tmp_path):
    rng = random.Random(1)
    topic_lines = [generate_topic_text(rng, doc_id, 40) for doc_id in range(300)]
    noise_lines = [
        " ".join(f"w{rng.randrange(40)}" for _ in range(40)) for _ in range(300)
    ]
    verdicts = {}
    for name, lines in {"planted": topic_lines, "noise": noise_lines}.items():
        dataset = write_tables(
            tmp_path / name, {"review_lines": list(enumerate(lines))}
        )
        rows = topics.cluster_stability(spark, dataset.dir, Draw(3, 42)).collect()
        assert sum(row["size"] for row in rows) == 300
        verdicts[name] = {row.verdict for row in rows}
    assert verdicts == {"planted": {"stable"}, "noise": {"accidental"}}


def test_cluster_lineage_detects_each_event_type(spark, tmp_path, any_model_size):
    # Each letter represents ten synthetic words; a topic samples from the words of its letters.
    topics_by_year = {
        2020: ["a", "bc", "d", "e", "f"],
        2021: ["a", "b", "c", "de", "g"],
    }
    rng, reviews = random.Random(2), []
    for year, year_topics in topics_by_year.items():
        for letters in year_topics * 12:
            words = [f"{letter}{n}" for letter in letters for n in range(10)]
            text = " ".join(rng.choices(words, k=200))
            posted_at = datetime(year, 6, 1)
            reviews.append(
                {"review_id": len(reviews), "posted_at": posted_at, "text": text}
            )
    dataset = write_tables(tmp_path, {"reviews": reviews})

    def to_topic(terms):
        return "".join(sorted({term[0] for term in terms or []}))

    rows = topics.cluster_lineage(spark, dataset.dir).collect()
    first_year = [row for row in rows if row.to_year == 2020]
    assert {(row.event, row.to_size) for row in first_year} == {("start", 12)}
    assert sorted(to_topic(row.to_terms) for row in first_year) == topics_by_year[2020]
    rows = [row for row in rows if row.to_year == 2021]
    assert sorted(
        (to_topic(r.from_terms), r.event, to_topic(r.to_terms)) for r in rows
    ) == [
        ("", "appear", "g"),
        ("a", "persist", "a"),
        ("bc", "split", "b"),
        ("bc", "split", "c"),
        ("d", "merge", "de"),
        ("e", "merge", "de"),
        ("f", "end", ""),
    ]


def generate_topic_reviews(sizes_by_year):
    """Generate the given number of reviews per topic and year, with ten unique words per topic."""
    rng, reviews = random.Random(3), []
    for year, sizes in sizes_by_year.items():
        for topic in np.repeat(np.arange(len(sizes)), sizes):
            text = " ".join(f"t{topic}w{rng.randrange(10)}" for _ in range(100))
            posted_at = datetime(year, 6, 1)
            reviews.append(
                {"review_id": len(reviews), "posted_at": posted_at, "text": text}
            )
    return reviews


def test_small_topic_persists_while_others_grow(spark, tmp_path):
    reviews = generate_topic_reviews({2020: [8, 30, 30, 30], 2021: [8, 150, 150, 150]})
    lineage = topics.cluster_lineage(
        spark, write_tables(tmp_path, {"reviews": reviews}).dir
    )
    links = lineage.where("to_year = 2021").select("event", "from_size", "to_size")
    assert_rows_equal(links, [("persist", 8, 8), *[("persist", 30, 150)] * 3])


def test_yearly_topic_count_can_exceed_initial_cluster_count(spark, tmp_path):
    archive = generate_topic_reviews({2015: [6] * 40, 2016: [9] * 3})
    lineage = topics.archive_lineage(
        spark, write_tables(tmp_path, {"review_archive": archive}).dir
    )
    events = lineage.groupBy("event", "from_size", "to_size").count()
    assert_rows_equal(
        events, [("start", None, 6, 40), ("persist", 6, 9, 3), ("end", 6, None, 37)]
    )
