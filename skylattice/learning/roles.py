"""Assign roles to airports by clustering their degrees and centralities."""

from __future__ import annotations

from itertools import chain

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    create_map,
    lit,
    log1p,
    try_divide,
)

from skylattice.operators.centrality import MEASURES, count_other_pairs
from skylattice.plans.checkpoints import save

DEFAULT_NUM_CLUSTERS = 5


def assign_airport_roles(
    centralities: DataFrame,
    airport_degrees: DataFrame,
    num_clusters: int = DEFAULT_NUM_CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Return each airport with its k-means ``cluster``, the cluster's ``role`` and its own metrics.

    A cluster in which most airports cannot reach any other is a ``dead_end``. Of the rest, the one
    with the highest mean degree is the ``hub``, then the one with the highest mean betweenness is
    the ``gateway``, then the one with the highest mean closeness is ``local``. Any remaining
    cluster is a ``feeder``.
    """
    metric_cols = ["in_degree", "out_degree", *MEASURES]
    airports = save(
        centralities.join(airport_degrees, "airport").select("airport", *metric_cols)
    )
    features = _build_features(airports.rows)
    if not airports.frame.agg(F.min(features) < F.max(features)).first()[0]:
        # Spark's k-means fails unless at least two points differ.
        clustered = airports.frame.withColumn("cluster", lit(0))
    else:
        stages = [
            StandardScaler(inputCol="profile", outputCol="features"),
            KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster"),
        ]
        features_df = airports.frame.withColumn("profile", array_to_vector(features))
        clustered = Pipeline(stages=stages).fit(features_df).transform(features_df)

    cluster_stats = clustered.groupBy("cluster").agg(
        avg(col("in_degree") + col("out_degree")).alias("hub"),
        avg("betweenness_centrality").alias("gateway"),
        avg("closeness_centrality").alias("local"),
        avg((col("closeness_centrality") == 0).cast("int")).alias("dead_end"),
    )
    labels = _label_clusters(cluster_stats.orderBy("cluster").collect()) or {
        0: "feeder"
    }
    role = create_map(*map(lit, chain(*labels.items())))[col("cluster")]
    return clustered.select("airport", "cluster", role.alias("role"), *metric_cols)


def _build_features(num_airports: int) -> Column:
    """Rescale metrics to counts and miles, then log-transform them to reduce skew from hubs."""
    raw_features = [
        col("in_degree"),
        col("out_degree"),
        col("betweenness_centrality") * count_other_pairs(num_airports),
        try_divide(lit(1), "closeness_centrality"),
        col("degree_centrality") * num_airports,
        col("pagerank") * num_airports,
    ]
    return array(*[log1p(coalesce(value, lit(0))) for value in raw_features])


def _label_clusters(cluster_stats: list[Row]) -> dict[int, str]:
    labels = {
        row.cluster: "dead_end" if row.dead_end > 0.5 else "feeder"
        for row in cluster_stats
    }
    for role in ("hub", "gateway", "local"):
        unassigned = [row for row in cluster_stats if labels[row.cluster] == "feeder"]
        if unassigned:
            labels[max(unassigned, key=lambda row: row[role]).cluster] = role
    return labels
