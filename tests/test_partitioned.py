"""Tests that PartitionedSet reads and writes only the partitions affected by a batch."""

from __future__ import annotations

import pytest

from skylattice.plans.checkpoints import save
from skylattice.sources.partitioned import NUM_PARTITIONS, PartitionedSet
from skylattice.sources.versioned import VersionedTable
from tests.support import frame, collect_rows


@pytest.fixture
def seen(spark, tmp_path):
    return PartitionedSet(spark, str(tmp_path), "id bigint", "floor(id / 1000)")


def ids(spark, values):
    return save(frame(spark, zip(values), "id bigint"))


def collect_sorted_values(df):
    return sorted(value for (value,) in collect_rows(df))


def get_scanned_partitions(df):
    """Return the (version, partition) pair of each directory the DataFrame scans."""
    dir_names = (file.split("/")[-3:-1] for file in df.inputFiles())
    return {
        (int(version), int(partition.removeprefix("part=")))
        for version, partition in dir_names
    }


def test_lookup_scans_only_matching_partitions(spark, seen, either_way):
    wraparound_id = 1000 * NUM_PARTITIONS + 5
    assert collect_sorted_values(seen.lacking(ids(spark, [1]))) == [1]
    seen.commit(ids(spark, [-1, 1, 1001, wraparound_id]), 0)
    seen.commit(ids(spark, []), 1)
    seen.commit(ids(spark, [2, 2001]), 7)
    lookup_ids = ids(spark, [1, 2, 5, wraparound_id])
    assert collect_sorted_values(seen.lacking(lookup_ids)) == [5]
    assert collect_sorted_values(seen.lacking(lookup_ids, before=7)) == [2, 5]
    assert get_scanned_partitions(seen.read(near=lookup_ids.frame)) == {(0, 0), (7, 0)}
    assert collect_sorted_values(seen.read()) == [-1, 1, 2, 1001, 2001, wraparound_id]


def test_compaction_rewrites_only_small_directories_of_fragmented_partition(
    spark, seen, as_if_large
):
    initial_ids = [*range(100, 300), 1001]
    seen.commit(ids(spark, initial_ids), 0)
    for version in range(1, 10):
        seen.commit(ids(spark, [10 - version]), version)
    assert get_scanned_partitions(seen.read()) == {(0, 0), (0, 1), (8, 0), (9, 0)}
    assert collect_sorted_values(seen.read()) == [*range(1, 10), *initial_ids]
    assert collect_sorted_values(seen.read(before=8)) == [*range(3, 10), *initial_ids]
    compacted_files = sorted(
        file for file in seen.read().inputFiles() if "/0000000008/" in file
    )
    assert [
        row.id for file in compacted_files for row in spark.read.parquet(file).collect()
    ] == [*range(2, 10)]


def test_commit_is_atomic_and_idempotent(spark, seen, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "replace", lambda *_: 1 / 0)
        seen.commit(ids(spark, [1, 1001]), 1)
    assert collect_sorted_values(seen.read()) == []
    for _ in range(2):
        seen.commit(ids(spark, [1, 1001]), 1)
    assert collect_sorted_values(seen.read()) == [1, 1001]
