"""Approximate metrics for networks too large to analyse exactly, and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.jobs.forecasts import forecast_routes, learn_distances
from skylattice.jobs.network import estimate_windows, summarise_days
from skylattice.learning.roles import assign_airport_roles
from skylattice.operators import estimates
from skylattice.operators.centrality import centrality_table
from skylattice.operators.degrees import degrees
from skylattice.operators.edges import length_edges, route_edges
from skylattice.operators.sketches import reach_by_legs
from skylattice.operators.trips import Trips
from skylattice.plans.checkpoints import keep_result_only
from skylattice.plans.graph import Graph
from skylattice.queries.defaults import TRAINING_CUTOFF
from skylattice.sources.folders import new_scratch_path
from skylattice.sources.tables import load, table_path, table_paths


@keep_result_only
def approx_betweenness(
    spark: SparkSession, data_dir: str, error: float = 0.1
) -> DataFrame:
    """Estimate each airport's betweenness from a sample of sources."""
    return estimates.approximate_betweenness(
        _load_weighted_graph(spark, data_dir), error=error
    )


@keep_result_only
def approx_closeness(
    spark: SparkSession, data_dir: str, error: float = 0.1
) -> DataFrame:
    """Estimate each airport's closeness from a sample of destinations."""
    return estimates.approximate_closeness(
        _load_weighted_graph(spark, data_dir), error=error
    )


@keep_result_only
def approx_trip_percentiles(
    spark: SparkSession, data_dir: str, error: float = 0.03
) -> DataFrame:
    """Estimate percentiles of shortest-path length."""
    return estimates.trip_percentiles(
        _load_weighted_graph(spark, data_dir), error=error
    )


@keep_result_only
def approx_reach_by_legs(
    spark: SparkSession, data_dir: str, max_legs: int = 4
) -> DataFrame:
    """Estimate how many airports are reachable from each airport within 1 to ``max_legs`` legs."""
    return reach_by_legs(Graph(route_edges(load(spark, data_dir, "flights"))), max_legs)


def approx_window_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network size and density for each date window from stored daily summaries."""
    summary_dir = new_scratch_path(spark, "day-summaries")
    summarise_days(spark, table_path(data_dir, "flights"), summary_dir)
    return estimate_windows(spark, summary_dir, table_path(data_dir, "date_windows"))


def estimate_route_distances(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate each route's distance with a model trained on airport coordinates."""
    input_paths = table_paths(data_dir, "flights", "airport_coordinates")
    return learn_distances(
        spark, *input_paths, cutoff, new_scratch_path(spark, "distances")
    )


def predict_new_routes(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the ten most likely new destinations for each airport."""
    flights_path = table_path(data_dir, "flights")
    return forecast_routes(
        spark, flights_path, cutoff, new_scratch_path(spark, "new-routes")
    )


@keep_result_only
def airport_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each airport a role by clustering on degrees and the four centrality measures."""
    graph = _load_weighted_graph(spark, data_dir)
    return assign_airport_roles(centrality_table(Trips(graph)), degrees(graph.edges))


def _load_weighted_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(length_edges(load(spark, data_dir, "flights")))
