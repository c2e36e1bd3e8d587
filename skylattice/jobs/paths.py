"""Jobs built on shortest paths: routes between cities, all-pairs paths, and centralities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from skylattice.operators import centrality, distributions
from skylattice.operators.edges import length_edges
from skylattice.operators.flights import as_date
from skylattice.operators.journeys import earliest_arrivals
from skylattice.operators.paths import route_between
from skylattice.operators.routes import (
    ROUTES_SHOWN,
    SEARCH,
    CityRoutes,
    single_search,
    timetable,
)
from skylattice.operators.trips import Trips
from skylattice.plans.checkpoints import discarding, keep_result_only
from skylattice.plans.graph import Graph
from skylattice.sources.flight_records import read_flights, read_network, read_window
from skylattice.sources.tables import publish, read_table, require_columns
from skylattice.sources.versioned import publish_version


@keep_result_only
def find_best_routes(
    spark: SparkSession,
    flights: str,
    day: str,
    origin_city: str,
    destination_city: str,
    places: int = ROUTES_SHOWN,
) -> DataFrame:
    """Find the shortest routes between the airports of two cities on one day."""
    flights_df = read_window(spark, flights, as_date(day), as_date(day))
    search = single_search(spark, day, origin_city, destination_city)
    routes = CityRoutes(timetable(flights_df), search).best(places)
    return routes.drop(*SEARCH).orderBy("place").limit(places)


@discarding()
def plan_arrivals(
    spark: SparkSession, flights: str, requests: str, output_dir: str
) -> DataFrame:
    """Write the earliest arrival date for each request, allowing layovers, to ``arrivals``."""
    flights_df = require_columns(read_flights(spark, flights), flights, *SEARCH)
    arrivals = earliest_arrivals(
        flights_df, read_table(spark, requests, "route_requests")
    )
    return publish_version(arrivals, output_dir, "arrivals")


@keep_result_only
def find_route(
    spark: SparkSession, flights: str, origin: str, destination: str
) -> DataFrame:
    """Find the shortest route from one airport to another, or report that none exists."""
    return route_between(_load_graph(spark, flights), origin, destination)


@discarding()
def store_all_paths(
    spark: SparkSession,
    flights: str,
    output_dir: str,
    include_unreachable: bool = False,
) -> DataFrame:
    """Write the shortest path for every connected ordered pair of airports to ``paths``."""
    graph = _load_graph(spark, flights)
    paths = Trips(graph).paths(include_unreachable)
    paths_with_checksum = paths.withMetadata("path", {"network": _checksum(graph)})
    return publish(paths_with_checksum, output_dir, "paths")


@discarding()
def compare_centralities(
    spark: SparkSession, flights: str, output_dir: str, paths: str | None = None
) -> DataFrame:
    """Compute four centrality measures for all airports and return the top airports for each.

    Writes ``centralities``, ``centrality_histogram`` and ``centrality_density_curve``. ``paths``
    may point to the output of ``store_all_paths``; it is rejected if the network has since changed.
    """
    graph = _load_graph(spark, flights)
    centralities = centrality.centrality_table(Trips(graph, _stored(graph, paths)))
    centralities = publish(centralities, output_dir, "centralities")
    frequencies = distributions.frequencies(centralities, centrality.MEASURES)
    publish(distributions.histogram(frequencies), output_dir, "centrality_histogram")
    publish(
        distributions.density_curve(frequencies), output_dir, "centrality_density_curve"
    )
    return centrality.top_airports_by_measure(centralities)


@keep_result_only
def score_airport(
    spark: SparkSession, flights: str, airport: str, paths: str | None = None
) -> DataFrame:
    """Return the four centrality measures for one airport, which must be in the network.

    ``paths`` may point to the output of ``store_all_paths``; it is rejected if the network has
    since changed.
    """
    graph = _load_graph(spark, flights)
    return centrality.airport_centrality(graph, airport, _stored(graph, paths))


def _load_graph(spark: SparkSession, flights: str) -> Graph:
    return Graph(length_edges(read_network(spark, flights)))


def _checksum(graph: Graph) -> str:
    edges_hash = bit_xor(xxhash64("src", "dst", "length"))
    return graph.edges.agg(F.hex(edges_hash)).first()[0] or "empty"


def _stored(graph: Graph, paths: str | None) -> DataFrame | None:
    if not paths:
        return None
    paths_df = require_columns(graph.spark.read.parquet(paths), paths, "path")
    if paths_df.schema["path"].metadata.get("network") != _checksum(graph):
        raise ValueError(
            f"The paths at {paths} belong to another network; store them again"
        )
    return paths_df
