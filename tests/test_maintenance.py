"""Tests for incremental table maintenance with out-of-order and replayed updates."""

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_matches_sql, assert_rows_equal
from themeloom.plans import maintenance_sql
from themeloom.plans.maintenance import (
    StoredCorpus,
    StoredFrequencies,
    split_by_arrival_time,
)
from themeloom.sources import files, versioned
from themeloom.sources.tables import read_table
from themeloom.sources.versioned import VersionedTable, make_sum_merger


@pytest.fixture
def reviews(spark, odd):
    return read_table(spark, odd.dir, "reviews")


@pytest.fixture
def batches(spark, odd):
    return list(split_by_arrival_time(read_table(spark, odd.dir, "review_updates"), 3))


def test_batches_cover_change_feed_in_arrival_order(odd, batches):
    arrival_times = [
        sorted(row.received_at for row in batch.collect()) for batch in batches
    ]
    assert all(arrival_times)
    assert sum(arrival_times, []) == sorted(
        row["received_at"] for row in odd.rows("review_updates")
    )


def test_corpus_merge_handles_late_and_replayed_batches(
    odd, reviews, batches, tmp_path
):
    for batch in [*reversed(batches), batches[0]]:
        corpus = StoredCorpus(reviews, str(tmp_path))
        corpus.merge(batch)
        if batch is batches[-1]:
            corpus.compact()
    assert_matches_sql(corpus.read(), odd, maintenance_sql.CURRENT_CORPUS)


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 0, 1, 2)])
def test_incremental_refresh_matches_full_recompute(
    odd, reviews, batches, tmp_path, order
):
    for batch_index in order:
        frequencies = StoredFrequencies(reviews, str(tmp_path))
        frequencies.refresh(batches[batch_index])
    assert_matches_sql(
        frequencies.read(), odd, maintenance_sql.FREQUENCIES_BEFORE_AND_AFTER
    )


def test_refresh_recovers_after_crash(odd, reviews, batches, tmp_path, monkeypatch):
    def write_then_crash(*args):
        files.write_numbered(*args)
        raise InterruptedError("made-up crash")

    frequencies = StoredFrequencies(reviews, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned, "write_numbered", write_then_crash)
        frequencies.refresh(batches[0])
    frequencies.refresh(batches[1].union(batches[2]))
    assert_matches_sql(
        frequencies.read(), odd, maintenance_sql.FREQUENCIES_BEFORE_AND_AFTER
    )


def test_versioned_table_append_is_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_FACTOR", 2)
    table = VersionedTable(
        spark, str(tmp_path), "key string, n bigint", make_sum_merger("key")
    )
    # Simulate a partially written version that was never committed.
    (tmp_path / "delta=9").mkdir()
    (tmp_path / "delta=9" / "part-00000.parquet").write_bytes(b"PAR1")

    assert_rows_equal(table.read(), [])
    for version in (1, 2, 2, 3, 1):
        table.append(
            version, spark.range(1).withColumns({"key": lit("a"), "n": lit(version)})
        )
    assert table.versions() == [1, 2, 3]
    assert_rows_equal(table.read(), [("a", 6)])
    assert_rows_equal(table.unfolded(), [("a", 3), ("a", 3)])
    assert_rows_equal(table.unfolded(before=2), [("a", 1)])
