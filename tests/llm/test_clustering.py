"""Tests for k-means against a pure Python reference, and for its distance pruning bounds."""

from __future__ import annotations

import random
from hashlib import sha256
from math import floor, inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from skylattice.llm import queries
from skylattice.llm.clustering import cluster_vectors
from skylattice.llm.drift import compute_drift_bounds
from tests.llm.samples import SCHEMAS, with_clashes
from tests.support import create_arrow_table, assert_same_rows, frame, collect_rows


def reference_k_means(rows, num_clusters, rounds):
    """Return ``(vec_id, cluster, squared distance)`` for every row, and the final centroids."""

    def sampling_key(row):
        return (
            "z" if row[0] is None else sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest(vector):
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:num_clusters]]
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in rows:
            members[find_nearest(vector)[0]].append(vector)
        means = (
            [sum(axis) // len(vectors) for axis in zip(*vectors)] for vectors in members
        )
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    return [(vec_id, *find_nearest(vector)) for vec_id, vector in rows], centroids


def generate_blobs(seed, count, dimensions, spread):
    rng = random.Random(seed)
    centres = [[rng.randrange(-300, 300) for _ in range(dimensions)] for _ in range(6)]
    sampled = enumerate(rng.choice(centres) for _ in range(count))
    return [
        (i, [x + rng.randint(-spread, spread) for x in centre]) for i, centre in sampled
    ]


def run_clustering(spark, rows, num_clusters, dimensions, rounds):
    df = with_clashes(
        frame(spark, rows, "vec_id long, vector array<long>").repartition(3)
    )
    return cluster_vectors(
        df.selectExpr("*", "'x' AS cluster"), num_clusters, dimensions, rounds
    )


def assert_matches_reference(result, rows, num_clusters, rounds):
    assignments, centroids = reference_k_means(rows, num_clusters, rounds)
    assert_same_rows(collect_rows(result.assignments), assignments)
    distances = [
        [row[2] for row in assignments if row[1] == i] for i in range(len(centroids))
    ]
    expected = [
        (i, centroids[i], len(values), sum(values))
        for i, values in enumerate(distances)
    ]
    assert sorted(collect_rows(result.clusters)) == expected
    assert result.inertia == sum(map(sum, distances))


@pytest.mark.parametrize(
    ("dimensions", "spread", "rounds"), [(2, 150, 6), (8, 40, 3), (1, 2, 0)]
)
def test_clusters_match_reference_k_means(
    spark, as_if_large, dimensions, spread, rounds
):
    rows = generate_blobs(dimensions, 400, dimensions, spread)
    assert_matches_reference(
        run_clustering(spark, rows, 7, dimensions, rounds), rows, 7, rounds
    )


def test_bounds_prune_most_comparisons_as_centroids_converge(spark):
    result = run_clustering(spark, generate_blobs(3, 3000, 3, 60), 6, 3, rounds=8)
    assert result.scanned[0] == 3000 and result.scanned[-1] < 600


@pytest.mark.parametrize("dimensions", [1, 2, 3, 16])
def test_distance_decrease_never_exceeds_drift_bound(dimensions):
    rng = np.random.default_rng(dimensions)
    num_tighter = 0
    for _ in range(500):
        before = rng.integers(-20, 20, (3, dimensions))
        after = before + rng.integers(-9, 10, before.shape) * rng.integers(0, 2, (3, 1))
        radii = rng.choice([0.0, 1.0, 6.0, 40.0], 3)
        offsets = rng.normal(size=(300, dimensions))
        offsets *= rng.choice([1, 1, 0.6], (300, 1)) / np.linalg.norm(
            offsets, axis=1, keepdims=True
        )
        points = (before[0] + radii[0] * offsets)[:, None]
        old, new = (
            np.linalg.norm(points - centroids[1:], axis=2)
            for centroids in (before, after)
        )
        max_drift = np.linalg.norm(after - before, axis=1)[1:].max()
        bound = compute_drift_bounds(before, after, radii)[0]
        assert (old - new).max() <= bound <= max_drift * (1 + 2e-6)
        num_tighter += bound < 0.9 * max_drift
    assert num_tighter > 100


def test_drift_bound_is_tight_when_distant_centroid_moves_tangentially_or_away():
    before = np.array([[0, 0], [1000, 0]])
    radii = np.array([10.0, 0.0])
    assert (
        0
        < compute_drift_bounds(before, np.array([[0, 0], [1000, 10]]), radii)[0]
        < 0.06
    )
    assert compute_drift_bounds(before, np.array([[0, 0], [1050, 0]]), radii)[0] < -49


def test_handles_ties_nulls_duplicates_and_empty_clusters(spark):
    valid_rows = [(n, [0, 0]) for n in range(6)] + [
        (7, [1, 1]),
        (7, [1, 1]),
        (8, [2, 0]),
    ]
    valid_rows += [(None, [-1, -2]), (None, [1, 0])]
    rows = valid_rows + [
        (20, None),
        (21, [None, 1]),
        (22, [1]),
        (23, []),
        (24, [1, 2, 3]),
    ]
    assert_matches_reference(run_clustering(spark, rows, 4, 2, 3), valid_rows, 4, 3)
    assert_matches_reference(run_clustering(spark, rows, 50, 2, 1), valid_rows, 50, 1)
    assert_matches_reference(run_clustering(spark, rows, 1, 2, 2), valid_rows, 1, 2)
    assert_matches_reference(run_clustering(spark, rows, 4, 9, 3), [], 4, 3)


def test_large_vector_components_do_not_lose_precision(spark):
    rows = [(n, [(-1) ** n * 2**62 + n * n, n]) for n in range(12)]
    assert_matches_reference(run_clustering(spark, rows, 5, 2, 3), rows, 5, 3)
    result = run_clustering(spark, rows, 1, 2, 1)
    assert result.inertia is None and {
        row[2] for row in collect_rows(result.assignments)
    } == {None}


def test_centroid_clusters_query_matches_reference(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = list(enumerate(rng.normal(0, 0.2, (300, 64)).astype(np.float32).tolist()))
    vectors.append((300, [1e7] + [0.5] * 63))
    invalid = [
        None,
        [0.1] * 63,
        [0.1] * 65,
        *([value] + [0.1] * 63 for value in (None, nan, inf)),
    ]
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in [*vectors, *enumerate(invalid, 400)]
    ]
    pq.write_table(
        create_arrow_table(rows, SCHEMAS["embeddings"]), tmp_path / "embeddings.parquet"
    )

    quantized = [
        (vec_id, [floor(64 * x) for x in vector]) for vec_id, vector in vectors
    ]
    assignments, centroids = reference_k_means(quantized, 16, 3)
    inertias = [sum(row[2] for row in assignments if row[1] == i) for i in range(16)]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert (
        sorted(collect_rows(queries.centroid_clusters(spark, str(tmp_path))))
        == expected
    )
