"""Tests for exact distances between line pairs: shuffle size and edge-case rows."""

import random
import string

from tests.made_up import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    counted_jobs,
    setting,
    shuffled_bytes,
)
from themeloom.plans import pairs, pairs_sql


def test_shuffled_vector_size_is_close_to_raw_line_size(spark, tmp_path):
    # Synthetic lines of random words. Each is in one pair, so its vector is shuffled twice.
    rng = random.Random(5)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=3 + n % 6)) for n in range(5000)
    ]
    lines = [" ".join(rng.choices(words, k=200)) for _ in range(400)]
    line_pairs = [(n, 2 * n, 2 * n + 1) for n in range(200)]
    rows_by_table = {"review_lines": list(enumerate(lines)), "line_pairs": line_pairs}
    tables = write_tables(tmp_path, rows_by_table)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "32k"), counted_jobs(
        spark
    ) as jobs:
        distances_df = pairs.pair_sq_distances(spark, tables.dir)
        assert_matches_sql(distances_df, tables, pairs_sql.PAIR_DISTANCES)
    assert shuffled_bytes(spark, jobs) / 2 < 1.25 * sum(map(len, lines))


def test_null_empty_and_duplicate_rows_yield_one_distance_per_pair(
    spark, tmp_path, any_model_size
):
    # Synthetic lines; the last one has terms that look like counts or JSON.
    lines = [(1, "a a b"), (1, "a a b"), (2, None), (3, ""), (4, "  "), (5, " a  b ")]
    lines += [
        (6, None),
        (6, "b"),
        (6, None),
        (None, "a"),
        (7, "a " * 1000),
        (8, '1 [1,1] " a\t'),
    ]
    cases = {
        1: ((1, 1), (0, 2)),
        2: ((1, 2), (None, None)),
        3: ((3, 4), (1, 0)),
        4: ((4, 4), (0, 0)),
        5: ((3, 5), (3, 1)),
        6: ((6, 1), (4, 1)),
        7: ((7, 1), (998**2 + 1, 1)),
        8: ((8, 1), (9, 0)),
        9: ((None, 1), (None, None)),
        10: ((1, 99), (None, None)),
        None: ((4, 1), (5, 0)),
    }
    line_pairs = [(pair_id, *line_ids) for pair_id, (line_ids, _) in cases.items()] * 2
    tables = write_tables(tmp_path, {"review_lines": lines, "line_pairs": line_pairs})
    expected = [(pair_id, *metrics) for pair_id, (_, metrics) in cases.items()]
    assert_rows_equal(pairs.pair_sq_distances(spark, tables.dir), expected)
