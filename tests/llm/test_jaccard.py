"""Tests for the grouped prefix join against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from skylattice.llm.jaccard import NearDuplicates, _PrefixJoin
from tests.llm.samples import (
    check_passthrough_and_collect,
    replace_words,
    lower,
    generate_text,
    create_texts_df,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_components(
    rows: list[tuple], shingle_size: int, similarity: str
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = words_of(lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components, threshold = {doc_id: {doc_id} for doc_id in shingles}, Fraction(
        similarity
    )
    for a, b in combinations(shingles, 2):
        overlap = b not in components[a] and len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    ]


@pytest.mark.parametrize(("length", "similarity"), [(1, "0.7"), (2, "0.4")])
def test_components_of_small_overlapping_sets_match_brute_force(
    spark, length, similarity, request
):
    if length == 1:
        request.getfixturevalue("as_if_large")
    rows = [(n, generate_text(n, n % 14, vocabulary=15 // length)) for n in range(260)]
    expected = brute_force_components(rows, length, similarity)
    assert 50 < len({component for *_, component in expected}) < 250
    components_df = NearDuplicates(
        create_texts_df(spark, rows), length, float(similarity)
    ).components()
    assert_same_rows(
        check_passthrough_and_collect(
            components_df, "doc_id", "n_shingles", "component_id"
        ),
        expected,
    )


def test_threshold_is_inclusive_and_one_row_is_kept_per_component(spark):
    words_a = generate_text(1, 20, 10**6).split()
    words_b = generate_text(2, 20, 10**6).split()
    rows = [
        *(
            (n, " ".join(words))
            for n, words in enumerate([words_a, words_a[:17], words_b, words_b[:16]])
        ),
        (None, " ".join(words_a).upper()),
        *[(4, "twin"), (4, "twin"), (5, None), (6, None), (None, "")],
    ]
    deduped_df = NearDuplicates(
        create_texts_df(spark, rows), words=1, similarity=0.85
    ).kept()
    assert_same_rows(
        check_passthrough_and_collect(deduped_df, "doc_id"),
        zip([0, 2, 3, 4, 5, 6, None]),
    )


def test_large_cluster_near_threshold_avoids_all_pairs_verification(spark, monkeypatch):
    base_text = generate_text(0, 130)
    rng = random.Random(0)
    pair_counts = []
    rows = [
        (n, replace_words(base_text, *rng.sample(range(130), n % 5), mark=f"{n}-"))
        for n in range(900)
    ]
    rows = [(n, text.rsplit(" ", n % 3)[0]) for n, text in rows]
    original_verify = _PrefixJoin._verified

    def verify_spy(join, pairs):
        pair_counts.append(pairs.rows)
        return original_verify(join, pairs)

    monkeypatch.setattr(_PrefixJoin, "_verified", verify_spy)
    actual = NearDuplicates(create_texts_df(spark, rows)).components()
    actual = check_passthrough_and_collect(
        actual, "doc_id", "n_shingles", "component_id"
    )
    assert_same_rows(actual, brute_force_components(rows, 5, "0.8"))
    assert len(pair_counts) > 1 and sum(pair_counts) < 5 * len(rows)
