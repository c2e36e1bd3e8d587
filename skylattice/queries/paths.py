"""Shortest path and reachability queries between airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.jobs.paths import find_route, store_all_paths
from skylattice.operators import alternatives, reach
from skylattice.operators.edges import length_edges, route_edges
from skylattice.operators.paths import paths_from, routes_for_pairs
from skylattice.plans.checkpoints import keep_result_only
from skylattice.plans.graph import Graph
from skylattice.queries.defaults import BUSIEST_AIRPORT, ISLAND_AIRPORT, REMOTE_AIRPORT
from skylattice.sources.folders import new_scratch_path
from skylattice.sources.tables import load, table_path


def all_pairs_shortest_paths(
    spark: SparkSession, data_dir: str, include_unreachable: bool = False
) -> DataFrame:
    """Compute and store the shortest path and distance for each connected ordered airport pair."""
    flights_path = table_path(data_dir, "flights")
    output_dir = new_scratch_path(spark, "paths")
    return store_all_paths(spark, flights_path, output_dir, include_unreachable)


@keep_result_only
def shortest_paths_from_airport(
    spark: SparkSession, data_dir: str, airport: str = REMOTE_AIRPORT
) -> DataFrame:
    """Return the shortest path and distance from ``airport`` to each reachable airport."""
    return paths_from(_load_weighted_graph(spark, data_dir), airport)


def shortest_route(
    spark: SparkSession,
    data_dir: str,
    origin: str = REMOTE_AIRPORT,
    destination: str = ISLAND_AIRPORT,
) -> DataFrame:
    """Find the shortest route between two airports, stopping the search at the destination."""
    return find_route(spark, table_path(data_dir, "flights"), origin, destination)


@keep_result_only
def pair_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest route for each listed airport pair, flagging unreachable pairs."""
    return routes_for_pairs(
        _load_weighted_graph(spark, data_dir), load(spark, data_dir, "airport_pairs")
    )


@keep_result_only
def fewest_legs_from_airport(
    spark: SparkSession, data_dir: str, airport: str = REMOTE_AIRPORT
) -> DataFrame:
    """Return the minimum leg count from ``airport`` to each airport, or null if unreachable."""
    return reach.fewest_legs_from(
        Graph(route_edges(load(spark, data_dir, "flights"))), airport
    )


@keep_result_only
def leg_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered airport pairs by the minimum number of legs between them."""
    return reach.leg_count_distribution(
        Graph(route_edges(load(spark, data_dir, "flights")))
    )


def one_stop_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport pairs that have a one-stop connection but no direct flight."""
    return reach.one_stop_connections(_load_weighted_graph(spark, data_dir))


@keep_result_only
def routes_with_stop_limit(
    spark: SparkSession,
    data_dir: str,
    airport: str = REMOTE_AIRPORT,
    max_stops: int = 3,
) -> DataFrame:
    """Compute shortest distances from ``airport`` for each stop limit up to ``max_stops``."""
    return reach.distances_by_stop_limit(
        _load_weighted_graph(spark, data_dir), airport, max_stops
    )


@keep_result_only
def nearest_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's nearest hub by shortest path distance."""
    return reach.nearest_hubs(_load_weighted_graph(spark, data_dir))


@keep_result_only
def daily_reach_from_airport(
    spark: SparkSession, data_dir: str, airport: str = REMOTE_AIRPORT
) -> DataFrame:
    """Summarise reachability and distances from ``airport`` in each day's flight graph."""
    daily_edges = length_edges(load(spark, data_dir, "flights"), by=["fly_date"])
    return reach.reach_per_graph(Graph(daily_edges, ["fly_date"]), airport)


@keep_result_only
def airport_closure_detours(
    spark: SparkSession,
    data_dir: str,
    airport: str = REMOTE_AIRPORT,
    closed: str = BUSIEST_AIRPORT,
) -> DataFrame:
    """Find destinations from ``airport`` that need a detour or are unreachable after a closure."""
    return reach.closure_detours(_load_weighted_graph(spark, data_dir), airport, closed)


def _load_weighted_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(length_edges(load(spark, data_dir, "flights")))


@keep_result_only
def alternative_routes(
    spark: SparkSession, data_dir: str, places: int = alternatives.ALTERNATIVES
) -> DataFrame:
    """Return the k shortest distinct paths for each listed airport pair, where k is ``places``."""
    graph = Graph(length_edges(load(spark, data_dir, "flights")))
    routes = alternatives.find_alternative_routes(
        graph, load(spark, data_dir, "airport_pairs"), places
    )
    return routes.select("pair_id", "place", "path", "distance")
