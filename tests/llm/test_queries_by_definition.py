"""Tests for queries with production settings against pure Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from math import floor, isfinite

import pyarrow.parquet as pq
import pytest

from skylattice.llm import queries
from skylattice.llm.words import WHITESPACE
from tests import brute_force
from tests.llm.samples import lower, words_of
from tests.llm.test_search import brute_force_knn
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row[0]: row[1]
        for row in collect_rows(pq.read_table(f"{sample_dir}/documents.parquet"))
    }


def digest(text):
    return sha256(text.encode()).hexdigest()


def ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def test_substring_dedup(spark, sample_dir, texts):
    counts = Counter(
        ngram for text in texts.values() for ngram in ngrams(words_of(text), 35)
    )
    expected = []
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        starts = (
            start for start, ngram in enumerate(ngrams(words, 35)) if counts[ngram] > 1
        )
        removed_indices = {i for start in starts for i in range(start, start + 35)}
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected.append(
            (doc_id, len(words), len(removed_indices), digest(cleaned_text))
        )
    assert any(row[2] for row in expected)
    assert_same_rows(collect_rows(queries.substring_dedup(spark, sample_dir)), expected)


def test_line_dedup(spark, sample_dir, texts):
    def should_keep(doc_id, line):
        key = lower(line.strip(WHITESPACE))
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == max(doc_ids_by_line[key])
        )

    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line, expected = defaultdict(set), []
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[lower(line.strip(WHITESPACE))].add(doc_id)
    for doc_id, lines in lines_by_doc.items():
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                digest("\n".join(kept_lines)),
            )
        )
    assert any(row[2] for row in expected)
    assert_same_rows(collect_rows(queries.line_dedup(spark, sample_dir)), expected)


def test_jaccard_components(spark, sample_dir, texts):
    words_by_doc = {doc_id: words_of(lower(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(ngrams(words, min(4, len(words))))
        for doc_id, words in words_by_doc.items()
        if words
    }
    pairs = combinations(shingles.items(), 2)
    edges = [(m, n) for (m, a), (n, b) in pairs if 100 * len(a & b) >= 85 * len(a | b)]
    components = brute_force.weak_components(edges)
    expected = [(n, len(shingles.get(n, ())), components.get(n, n)) for n in texts]
    actual = collect_rows(
        queries.jaccard_components(spark, sample_dir).drop("component_size")
    )
    assert edges and sorted(actual) == sorted(expected)


def test_exact_dedup(spark, sample_dir, texts):
    normalized = {doc_id: "".join(words_of(text)) for doc_id, text in texts.items()}
    expected = []
    for doc_id in texts:
        group = [
            other_id for other_id in texts if normalized[other_id] == normalized[doc_id]
        ]
        keep_id = min(group, key=lambda other_id: (-len(texts[other_id]), other_id))
        expected.append(
            (doc_id, keep_id, len(group), doc_id == keep_id, digest(normalized[doc_id]))
        )
    assert_same_rows(collect_rows(queries.exact_dedup(spark, sample_dir)), expected)


def test_nearest_vectors(spark, sample_dir):
    rows = collect_rows(pq.read_table(f"{sample_dir}/embeddings.parquet"))
    vectors = [
        (vec_id, [floor(256 * x) for x in vec])
        for vec_id, vec, _ in rows
        if all(map(isfinite, vec))
    ]
    expected = brute_force_knn(
        [vector for vector in vectors if vector[0] % 50 == 0], vectors, 5
    )
    assert_same_rows(collect_rows(queries.nearest_vectors(spark, sample_dir)), expected)
