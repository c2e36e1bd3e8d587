"""Tests for the duplicate Bloom filter and the exact deduplication built on it."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from skylattice.llm.bloom import DuplicateBloomFilter, _hits_by_block
from skylattice.llm.copies import ExactDuplicates
from skylattice.llm.storage import store
from tests.llm.samples import check_passthrough_and_collect, create_texts_df
from tests.support import assert_same_rows, frame, collect_rows, count_shuffled_rows


def test_flags_all_duplicates_and_passes_most_unique_rows_without_shuffle(
    spark, capsys
):
    key_counts = {f"key {n}": 1 if n % 25 else 2 + n // 25 % 4 for n in range(20_000)}
    table = store(frame(spark, zip(Counter(key_counts).elements()), "key string"))
    unique_df, candidates_df = DuplicateBloomFilter.of(table, "key").split(table.frame)
    unique_rows = collect_rows(unique_df)
    assert {key_counts[key] for (key,) in unique_rows} == {1}
    assert (
        len(unique_rows) > 0.9 * 19_200
        and len(unique_rows) + candidates_df.count() == table.rows
    )
    unique_df.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_sharded_filter_matches_unsharded_filter(spark):
    table = store(
        spark.range(20_000).selectExpr("string(if(id < 8000, id div 2, id)) AS key")
    )
    unsharded = DuplicateBloomFilter.of(table, "key")
    sharded = replace(unsharded, shard_words=unsharded.size // 3 + 1)
    for expected, actual in zip(
        unsharded.split(table.frame), sharded.split(table.frame)
    ):
        assert sorted(collect_rows(actual)) == sorted(collect_rows(expected))
    assert 8000 <= actual.count() < 8000 + 0.1 * 12_000


def test_filter_on_unique_keys_shuffles_far_fewer_records_than_input_rows(spark):
    table = store(
        spark.range(200_000, numPartitions=32).selectExpr("string(id) AS key")
    )
    shuffled_before = count_shuffled_rows(spark)
    DuplicateBloomFilter.of(table, "key")
    assert count_shuffled_rows(spark) - shuffled_before < table.rows / 20


def test_hot_key_does_not_inflate_block_hit_list(spark):
    keys = spark.range(400_000, numPartitions=8).selectExpr(
        "string(if(id % 4 = 0, id, -1)) AS key"
    )
    lengths = collect_rows(_hits_by_block(store(keys), "key").selectExpr("size(hits)"))
    assert len(lengths) == 8 and sum(length for (length,) in lengths) == 100_000 + 2


@pytest.mark.parametrize("filter_words", [1, 2**21])
def test_keeps_best_duplicate_regardless_of_filter_sharding(
    spark, as_if_large, filter_words
):
    cases = [(n, "hot copy", 20, 30, n == 20) for n in range(20, 50)] + [
        (1, "ab", 3, 4, False),
        (3, "a \tb", 3, 4, True),
        (4, "\na\rb", 3, 4, False),
        (None, " ab ", 3, 4, False),
        (5, "a b", 5, 1, True),
        (6, "AB", 6, 2, True),
        (6, "AB", 6, 2, False),
        (7, None, 9, 3, False),
        (8, "", 9, 3, False),
        (9, " ", 9, 3, True),
        (None, "nameless", None, 1, True),
    ]
    dedup = ExactDuplicates(
        create_texts_df(spark, [case[:2] for case in cases]), filter_words
    )
    assert_same_rows(
        collect_rows(dedup.report().drop("digest")), [(c[0], *c[2:]) for c in cases]
    )
    assert_same_rows(
        check_passthrough_and_collect(dedup.kept(), "doc_id", "text"),
        [c[:2] for c in cases if c[4]],
    )
