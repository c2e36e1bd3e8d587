"""Tests for embedding deduplication against a full-precision, all-pairs reference."""

from __future__ import annotations

from itertools import combinations
from math import fsum, inf, isfinite, nan, sqrt

import numpy as np
import pyarrow.parquet as pq
import pytest

from skylattice.llm import embeddings, queries
from skylattice.llm.embeddings import EmbeddingDuplicates
from skylattice.llm.tiles import QuantizedVectors
from tests import brute_force
from tests.llm.samples import SCHEMAS, check_passthrough_and_collect, with_clashes
from tests.support import create_arrow_table, assert_same_rows, frame, collect_rows


def reference_report(rows, threshold=0.98):
    def is_valid(vec_id, vector, label):
        all_finite = vector is not None and all(
            x is not None and isfinite(x) for x in vector
        )
        return vec_id is not None and label is not None and all_finite and any(vector)

    def is_similar(i, j):
        (_, a, label), (_, b, other_label) = rows[i], rows[j]
        if label != other_label or len(a) != len(b):
            return False
        norm_product = sqrt(fsum(x * x for x in a) * fsum(y * y for y in b))
        return fsum(x * y for x, y in zip(a, b)) / norm_product >= threshold

    valid_indices = [index for index, row in enumerate(rows) if is_valid(*row)]
    edges = [pair for pair in combinations(valid_indices, 2) if is_similar(*pair)]
    components = brute_force.weak_components(edges)
    report = []
    for index, (vec_id, _, _) in enumerate(rows):
        member_ids = [
            rows[j][0] for j in components if components[j] == components.get(index)
        ]
        min_id = min(member_ids, default=vec_id)
        report.append(
            (vec_id, sum(index in edge for edge in edges), min_id, min_id == vec_id)
        )
    return report


def generate_clustered_vectors(seed, count, dimensions):
    """Generate clustered vectors, with noise that puts many cosine similarities near 0.98."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(5, dimensions))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    noise = rng.normal(size=(count, dimensions)) * rng.uniform(0.05, 0.3, (count, 1))
    return (centroids[rng.integers(0, 5, count)] + noise / sqrt(dimensions)).astype(
        np.float32
    )


def create_embeddings_df(spark, rows):
    return with_clashes(
        frame(spark, rows, "vec_id long, embedding array<double>, kind int")
    )


def test_edges_and_components_match_brute_force(spark, either_way):
    vectors = generate_clustered_vectors(1, 240, 12).tolist()
    rows = [
        (500 - n, vector, n % 4 // 3)
        for n, vector in enumerate(vectors + vectors[:30] * 2)
    ]
    dedup = EmbeddingDuplicates(
        create_embeddings_df(spark, rows), within="kind", block_components=12 * 40
    )
    expected = reference_report(rows)
    assert_same_rows(collect_rows(dedup.report()), expected)
    kept_ids = [(vec_id,) for vec_id, *_, is_kept in expected if is_kept]
    assert 10 < len(kept_ids) < 200 and sorted(
        check_passthrough_and_collect(dedup.kept(), "vec_id")
    ) == sorted(kept_ids)


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    vectors = [
        [1, 0, 0, 0],
        [49, 7, 7, 1],
        [49, -7, -7, -1.001],
        [3, 0, 0, 0],
        [1, -0.0, 0, 0],
    ]
    vectors += [[1, 0, 0], [1, 0, 0]] + [
        None,
        [],
        [0, 0],
        [None, 1],
        [nan, 1],
        [inf, 1],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(vectors)]
    rows += [
        rows[1],
        (None, vectors[0], 1),
        (30, vectors[0], None),
        (31, vectors[0], None),
    ]
    rows += [(3, [0, 1, 0, 0], 1), (32, [0, 2, 0, 0], 1), (33, vectors[0], 2)]
    report = collect_rows(
        EmbeddingDuplicates(create_embeddings_df(spark, rows), within="kind").report()
    )
    assert_same_rows(report, reference_report(rows))
    assert {(0, 4, 0, True), (2, 0, 2, True), (32, 1, 3, False)} <= set(report)


def test_compares_all_rows_without_labels_regardless_of_magnitude(spark):
    rows = [(1, [1e-300, 2e-300], 1), (2, [1e300, 2e300], None), (3, [2.0, 1.0], 1)]
    report_df = EmbeddingDuplicates(
        create_embeddings_df(spark, rows), within=None
    ).report()
    assert sorted(collect_rows(report_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_large_near_duplicate_cluster_does_not_materialize_all_pairs(
    spark, monkeypatch
):
    stored_tables = []
    store_table = embeddings.store_table
    monkeypatch.setattr(
        embeddings,
        "store_table",
        lambda df: stored_tables.append(store_table(df)) or stored_tables[-1],
    )
    cluster_df = spark.range(3000).selectExpr(
        "id AS vec_id", "array(1d, id / 1e5) AS embedding"
    )
    report = collect_rows(EmbeddingDuplicates(cluster_df, within=None).report())
    assert sorted(report) == [(n, 2999, 0, n == 0) for n in range(3000)]
    assert max(table.rows for table in stored_tables) <= 3000 * 8


@pytest.mark.parametrize("dimensions", [2, 64, 1100])
def test_quantization_error_is_bounded_and_misses_no_pairs(dimensions):
    vectors = generate_clustered_vectors(dimensions, 1300, dimensions).astype(float)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantized = QuantizedVectors(vectors)
    indices = range(len(vectors))
    dequantized = quantized.codes * quantized.scales[:, None].astype(float)
    errors = quantized.errors
    error_bound = errors[:, None] + errors + errors[:, None] * errors
    assert quantized.codes.dtype == np.int8
    assert (
        np.abs(normalized @ normalized.T - dequantized @ dequantized.T) <= error_bound
    ).all()
    actual = [
        pair for tile in quantized.links(indices, indices, 0.98) for pair in zip(*tile)
    ]
    assert sorted(actual) == sorted(
        zip(*np.nonzero(np.triu(normalized @ normalized.T >= 0.98, 1)))
    )
    assert 0 < quantized.recomputed < len(vectors) ** 2 / 8


def test_embedding_dedup_query_matches_reference(spark, tmp_path):
    rows = [
        (n, vector, n % 2)
        for n, vector in enumerate(generate_clustered_vectors(2, 200, 64).tolist())
    ]
    pq.write_table(
        create_arrow_table(rows, SCHEMAS["embeddings"]), tmp_path / "embeddings.parquet"
    )
    assert_same_rows(
        collect_rows(queries.embedding_dedup(spark, str(tmp_path))),
        reference_report(rows),
    )
