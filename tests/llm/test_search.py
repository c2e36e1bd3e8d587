"""Tests for histogram-based top-k selection against a full sort of all scores."""

from __future__ import annotations

import random

import pytest

from skylattice.llm.search import find_top_matches
from tests.llm.samples import with_clashes
from tests.support import assert_same_rows, frame, collect_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(queries: list[tuple], vectors: list[tuple], k: int) -> list[tuple]:
    matches = []
    for query_id, query in queries:
        candidates = [(n, v) for n, v in vectors if n != query_id]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in candidates
        )
        matches += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:k], 1)
        ]
    return matches


@pytest.mark.parametrize("offset", [0, 2**29])
def test_batched_queries_match_brute_force_with_many_ties(spark, as_if_large, offset):
    rng = random.Random(0)
    vectors = [
        (n, [offset + rng.randint(-40, 40) for _ in range(n % 5)]) for n in range(120)
    ]
    vectors += [(n, [offset + 30] * 4) for n in range(200, 140, -1)] + vectors[8:10]
    queries = vectors[::13]
    invalid_rows = [(None, [99] * 4), (500, None), (501, [None, 99])]
    input_dfs = [
        frame(spark, rows + invalid_rows, VECTORS_SCHEMA).repartition(3)
        for rows in (queries, vectors)
    ]
    matches_df = find_top_matches(*map(with_clashes, input_dfs), k=4, block=8)
    assert_same_rows(collect_rows(matches_df), brute_force_knn(queries, vectors, 4))


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = frame(spark, [(1, [700]), (2, [-900]), (3, [0])], VECTORS_SCHEMA)
    matches_df = find_top_matches(vectors_df.filter("vec_id = 1"), vectors_df, k=5)
    assert sorted(collect_rows(matches_df)) == [(1, 1, 3, 0), (1, 2, 2, -630_000)]


def test_rejects_scores_that_overflow_int64(spark):
    vectors_df = frame(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(ValueError):
        find_top_matches(vectors_df, vectors_df, k=1)


def test_accepts_large_magnitudes_when_top_scores_fit_int64(spark):
    vectors = [
        (0, [2_560_000_000, 0]),
        (1, [128, 25]),
        (2, [51, 76]),
        (3, [-(2**62), 2**31]),
    ]
    matches_df = find_top_matches(
        frame(spark, vectors[:3], VECTORS_SCHEMA),
        frame(spark, vectors, VECTORS_SCHEMA),
        k=2,
    )
    assert_same_rows(collect_rows(matches_df), brute_force_knn(vectors[:3], vectors, 2))
