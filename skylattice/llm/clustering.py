"""Deterministic k-means on integer vectors, using exact arithmetic.

Each pass broadcasts the centroids and assigns vectors within their partitions; only the partial
aggregates per task and cluster are shuffled. Each vector stores a lower bound on its distance to
all other centroids. After a centroid update, ``drift.compute_drift_bounds`` computes how much each
cluster's bounds must decrease, which is usually less than the distance the centroids moved. A
vector keeps its assignment if the distance to its own centroid is still below its bound. All other
vectors are compared with every centroid.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skylattice.llm.arrays import to_matrix, run_offsets
from skylattice.llm.drift import (
    TILE_DISTANCES,
    compute_drift_bounds,
    cast_to_exact_dtype,
    squared_distances,
)
from skylattice.llm.storage import StoredTable, store_table

_BIGINT_LIMIT = 2**63
# Scale stored bounds down by enough to absorb the rounding error of millions of passes.
_SAFETY_FACTOR = 1 - 1e-9

_SUM_TYPE = pa.decimal128(38)
_CLUSTER_STATS_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "scanned": pa.int64(),
        "radius": pa.float64(),
        "inertia": _SUM_TYPE,
        "sums": pa.list_(_SUM_TYPE),
    }
)
# In each pass, a task emits one row per vector, then one statistics row (``tally``) per cluster.
_STATE_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "vector": pa.list_(pa.int64()),
        "cluster": pa.int32(),
        "distance": pa.int64(),
        "bound": pa.float64(),
        "tally": _CLUSTER_STATS_TYPE,
    }
)
_CLUSTERS_SCHEMA = pa.schema(
    {
        "cluster": pa.int32(),
        "centroid": pa.list_(pa.int64()),
        "size": pa.int64(),
        "inertia": pa.int64(),
    }
)


@dataclass(frozen=True)
class ClusteringResult:
    """The result of ``cluster_vectors``.

    ``assignments`` has columns ``(vec_id, cluster, distance)``, where the distance is squared.
    ``clusters`` has columns ``(cluster, centroid, size, inertia)``, where inertia is the sum of
    squared distances. ``scanned`` is the number of vectors compared with every centroid, per pass.
    """

    assignments: DataFrame
    clusters: DataFrame
    inertia: int | None
    scanned: list[int]


def cluster_vectors(
    vectors: DataFrame, clusters: int, dimensions: int, rounds: int, seed: int = 1
) -> ClusteringResult:
    """Cluster rows with a ``vec_id`` and an integer array ``vector``; other columns are ignored.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, numbered
    in that order. Each round assigns every vector to its nearest centroid, breaking ties by lowest
    cluster id, and updates each centroid to the mean of its vectors, rounded down. Empty clusters
    keep their centroid. A final assignment pass follows the last round. Only the
    ``clusters * dimensions`` centroid components are ever collected or broadcast.

    Vectors that are null, contain a null or do not have ``dimensions`` components are dropped.
    Duplicate rows count separately, and rows with a null id are chosen last as initial centroids.
    With fewer vectors than ``clusters`` there are fewer centroids, and none for empty input.
    Components may have any magnitude; a distance or inertia that overflows a bigint is null.
    """
    if min(clusters, dimensions) < 1 or rounds < 0:
        raise ValueError(
            "Clusters and dimensions must be positive, and rounds not negative"
        )
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    df = df.filter(
        f"size(vector) = {dimensions} AND forall(vector, x -> x IS NOT NULL)"
    )
    df = df.selectExpr("*", "0 AS cluster", "0L AS distance", "0d AS bound")
    centroids = _starts(df, clusters, seed)
    if not len(centroids):
        return _build_result(df.limit(0), centroids, [], [])

    state = _assign_clusters(df, centroids, np.zeros(len(centroids)), last=not rounds)
    cluster_stats = _collect_cluster_stats(state)
    scan_counts = [sum(stats.scanned for stats in cluster_stats)]
    for rounds_left in reversed(range(rounds)):
        new_centroids = centroids.copy()
        radii = np.zeros(len(centroids))
        for stats in cluster_stats:
            new_centroids[stats.cluster] = [
                int(total) // stats.size for total in stats.sums
            ]
            radii[stats.cluster] = stats.radius
        if np.array_equal(new_centroids, centroids):
            break
        drift_bounds = compute_drift_bounds(centroids, new_centroids, radii)
        centroids = new_centroids
        prev_state = state
        state = _assign_clusters(
            _vector_rows(prev_state), centroids, drift_bounds, last=not rounds_left
        )
        prev_state.discard()
        cluster_stats = _collect_cluster_stats(state)
        scan_counts.append(sum(stats.scanned for stats in cluster_stats))
    return _build_result(_vector_rows(state), centroids, cluster_stats, scan_counts)


def _starts(df: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    seeded_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sorted_df = df.select(seeded_hash.alias("draw"), "vector").orderBy(
        asc_nulls_last("draw"), "vector"
    )
    return np.array([row.vector for row in sorted_df.take(num_clusters)], np.int64)


def _assign_clusters(
    df: DataFrame, centroids: np.ndarray, drift_bounds: np.ndarray, last: bool
) -> StoredTable:
    """Run one assignment pass, storing vectors with their bounds so the next pass needs no join."""
    broadcast = df.sparkSession.sparkContext.broadcast((centroids, drift_bounds))
    input_df = df.select("vec_id", "vector", "cluster", "bound")
    assigned_df = input_df.mapInArrow(
        partial(_assign_batches, broadcast), from_arrow_schema(_STATE_SCHEMA)
    )
    state = store_table(assigned_df.drop("vector", "bound") if last else assigned_df)
    broadcast.unpersist()
    return state


def _vector_rows(state: StoredTable) -> DataFrame:
    return state.frame.filter("tally.size IS NULL")


def _collect_cluster_stats(state: StoredTable) -> list[Row]:
    """Merge the per-task statistics and collect one row per non-empty cluster."""
    metric_cols = ["size", "scanned", "inertia"]
    partials_df = state.frame.filter("tally.size IS NOT NULL").select(
        "cluster", "tally.*"
    )
    components_df = (
        partials_df.select(
            "cluster",
            "radius",
            *metric_cols,
            posexplode("sums").alias("place", "total"),
        )
        .groupBy("cluster", "place")
        .agg(
            F.max("radius").alias("radius"),
            *(F.sum(c).alias(c) for c in [*metric_cols, "total"]),
        )
    )
    sums = sort_array(collect_list(struct("place", "total")))["total"].alias("sums")
    metric_aggs = (F.max(c).alias(c) for c in [*metric_cols, "radius"])
    return components_df.groupBy("cluster").agg(sums, *metric_aggs).collect()


def _build_result(
    df: DataFrame,
    centroids: np.ndarray,
    cluster_stats: list[Row],
    scan_counts: list[int],
) -> ClusteringResult:
    clusters = [
        {"cluster": cluster_id, "centroid": centroid, "size": 0, "inertia": 0}
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    for stats in cluster_stats:
        clusters[stats.cluster].update(
            size=stats.size, inertia=_bigint_or_none(int(stats.inertia))
        )
    return ClusteringResult(
        df.select("vec_id", "cluster", "distance"),
        df.sparkSession.createDataFrame(
            pa.Table.from_pylist(clusters, _CLUSTERS_SCHEMA)
        ),
        _bigint_or_none(sum(int(stats.inertia) for stats in cluster_stats)),
        scan_counts,
    )


def _bigint_or_none(value: int) -> int | None:
    return value if value < _BIGINT_LIMIT else None


def _assign_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    assigner = _ClusterAssigner(*shared.value)
    tile_size = max(1, TILE_DISTANCES // max(assigner.centroids.shape))
    for batch in batches:
        for start in range(0, len(batch), tile_size):
            yield assigner.assign(batch.slice(start, tile_size))
    yield assigner.tallies()


class _ClusterAssigner:
    """Assigns one task's vectors to clusters and accumulates per-cluster statistics."""

    def __init__(self, centroids: np.ndarray, drift_bounds: np.ndarray):
        self.centroids = centroids
        self._lowering = drift_bounds
        self._sizes, self._scanned = np.zeros((2, len(centroids)), np.int64)
        self._radii = np.zeros(len(centroids))
        # Accumulate in Python integers to avoid overflow.
        self._inertias = np.zeros(len(centroids), object)
        self._sums = np.zeros(centroids.shape, object)

    def assign(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        points, centroids = cast_to_exact_dtype(
            to_matrix(tile["vector"]), self.centroids
        )
        clusters = tile["cluster"].to_numpy().copy()
        bounds = tile["bound"].to_numpy() - self._lowering[clusters]
        distances = ((points - centroids[clusters]) ** 2).sum(axis=1)

        scan_idx = np.flatnonzero(np.sqrt(distances.astype(float)) >= bounds)
        distance_matrix = squared_distances(points[scan_idx], centroids)
        nearest = np.arange(len(scan_idx)), distance_matrix.argmin(axis=1)
        clusters[scan_idx], distances[scan_idx] = nearest[1], distance_matrix[nearest]
        distance_matrix[nearest] = np.inf
        bounds[scan_idx] = (
            np.sqrt(distance_matrix.min(axis=1).astype(float)) * _SAFETY_FACTOR
        )

        distances = _to_python_ints(distances)
        self._count(points, clusters, distances, scan_idx)
        bigint_distances = np.where(distances < _BIGINT_LIMIT, distances, None)
        result_cols = [
            clusters,
            pa.array(bigint_distances, pa.int64()),
            bounds,
            pa.nulls(len(tile), _CLUSTER_STATS_TYPE),
        ]
        return pa.record_batch(
            [tile["vec_id"], tile["vector"], *result_cols], schema=_STATE_SCHEMA
        )

    def tallies(self) -> pa.RecordBatch:
        inertias = np.minimum(self._inertias, _BIGINT_LIMIT)
        metrics = [self._sizes, self._scanned, self._radii, inertias, self._sums]
        cluster_stats = (
            dict(zip(_CLUSTER_STATS_TYPE.names, values))
            for values in zip(*(m.tolist() for m in metrics))
        )
        rows = [
            {"cluster": i, "tally": stats}
            for i, stats in enumerate(cluster_stats)
            if stats["size"]
        ]
        return pa.RecordBatch.from_pylist(rows, _STATE_SCHEMA)

    def _count(
        self,
        points: np.ndarray,
        clusters: np.ndarray,
        distances: np.ndarray,
        scan_idx: np.ndarray,
    ) -> None:
        order = np.argsort(clusters)
        starts = run_offsets(clusters[order])[:-1]
        cluster_ids = clusters[order[starts]]
        self._sums[cluster_ids] += _to_python_ints(
            np.add.reduceat(points[order], starts)
        )
        self._inertias[cluster_ids] += np.add.reduceat(distances[order], starts)
        np.maximum.at(
            self._radii, clusters, np.sqrt(distances.astype(float)) / _SAFETY_FACTOR
        )
        np.add.at(self._sizes, clusters, 1)
        np.add.at(self._scanned, clusters[scan_idx], 1)


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    return values if values.dtype == object else values.astype(np.int64).astype(object)
