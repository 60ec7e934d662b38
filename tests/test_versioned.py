"""Tests that versioned tables avoid full history rewrites and full scans for key lookups."""

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, physical_plan
from themeloom.sources import versioned
from themeloom.sources.versioned import VersionedTable, concatenated


def test_only_recent_versions_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_FACTOR", 3)
    table = VersionedTable(spark, str(tmp_path), "id bigint", concatenated)
    table.initialize(spark.range(-100, 1))
    for version in [*range(1, 17), 15]:
        table.append(version, spark.range(version, version + 1, 1, 1))

    row_counts = {
        path.name: len(pq.read_table(path)) for path in tmp_path.glob("merged=*")
    }
    assert row_counts == {
        f"merged={version}": 9 if version == 9 else 3 for version in range(3, 16, 3)
    }
    input_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert input_dirs == {
        "snapshot=0",
        "merged=9",
        "merged=12",
        "merged=15",
        "delta=16",
    }
    for before_version in (1, 9, 10, 17):
        assert_rows_equal(
            table.unfolded(before_version), zip(range(-100, before_version))
        )


def test_merge_does_not_cross_snapshot_boundary(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_FACTOR", 2)
    table = VersionedTable(spark, str(tmp_path), "id bigint", concatenated)
    for version in range(1, 6):
        table.append(version, spark.range(version, version + 1, 1, 1))
        if version == 3:
            table.compact()
    assert_rows_equal(table.read(), zip(range(1, 6)))


def test_key_lookup_prunes_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "SMALL_ROW_GROUPS", {"parquet.block.size": 32 << 10})
    monkeypatch.setattr(versioned, "N_BUCKETS", 512)
    table = VersionedTable(spark, str(tmp_path), "id bigint, twice bigint", key="id")
    table.initialize(spark.range(300_000).withColumn("twice", 2 * col("id")))
    matched_df = table.matching(spark.range(0, 400_000, 149_999))
    assert_rows_equal(matched_df, [(id_, 2 * id_) for id_ in (0, 149_999, 299_998)])
    assert "In(bucket" in physical_plan(matched_df)

    final_plan = matched_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    rows_read = (
        final_plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    )
    assert rows_read < 300_000 / 20
