"""Maximum flow, minimum cut and bottleneck queries between airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.jobs.cuts import profile_sides, split_cities, split_pairs
from skylattice.jobs.network import split_network
from skylattice.operators import reach
from skylattice.operators.cuts import MinimumCut, flows_for_pairs
from skylattice.operators.edges import seat_edges, unit_edges
from skylattice.plans.checkpoints import keep_result_only
from skylattice.plans.graph import Graph
from skylattice.queries.defaults import (
    BUSIEST_AIRPORT,
    BUSIEST_CITY,
    ISLAND_AIRPORT,
    REMOTE_AIRPORT,
    REMOTE_CITY,
)
from skylattice.sources.folders import new_scratch_path
from skylattice.sources.tables import load, table_path, table_paths


def network_split(
    spark: SparkSession,
    data_dir: str,
    source: str = BUSIEST_AIRPORT,
    sink: str = ISLAND_AIRPORT,
) -> DataFrame:
    """Return the smallest set of routes whose removal disconnects ``source`` from ``sink``."""
    flights_path = table_path(data_dir, "flights")
    return split_network(
        spark, flights_path, source, sink, new_scratch_path(spark, "split")
    )


@keep_result_only
def cut_partition(
    spark: SparkSession,
    data_dir: str,
    source: str = BUSIEST_AIRPORT,
    sink: str = ISLAND_AIRPORT,
) -> DataFrame:
    """Assign each airport to the source or sink side of the minimum cut."""
    return MinimumCut(
        unit_edges(load(spark, data_dir, "flights")), source, sink
    ).sides()


@keep_result_only
def disjoint_routes(
    spark: SparkSession,
    data_dir: str,
    source: str = BUSIEST_AIRPORT,
    sink: str = ISLAND_AIRPORT,
) -> DataFrame:
    """Return a maximum set of edge-disjoint paths from ``source`` to ``sink``."""
    return MinimumCut(
        unit_edges(load(spark, data_dir, "flights")), source, sink
    ).disjoint_routes()


@keep_result_only
def pair_max_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit-capacity maximum flow (edge connectivity) for each listed airport pair."""
    edges = unit_edges(load(spark, data_dir, "flights"))
    flows = flows_for_pairs(edges, load(spark, data_dir, "airport_pairs"))
    return flows.select("pair_id", "max_flow", "source_side_size")


@keep_result_only
def seat_capacity_cut(
    spark: SparkSession,
    data_dir: str,
    source: str = BUSIEST_AIRPORT,
    sink: str = ISLAND_AIRPORT,
) -> DataFrame:
    """Return the minimum cut edges between two airports, using seats as capacity."""
    return MinimumCut(
        seat_edges(load(spark, data_dir, "flights")), source, sink
    ).cut_edges()


@keep_result_only
def seat_flow_assignment(
    spark: SparkSession,
    data_dir: str,
    source: str = REMOTE_AIRPORT,
    sink: str = ISLAND_AIRPORT,
) -> DataFrame:
    """Return the passenger count per route in a maximum flow from ``source`` to ``sink``."""
    return MinimumCut(
        seat_edges(load(spark, data_dir, "flights")), source, sink
    ).assignment()


@keep_result_only
def widest_routes(
    spark: SparkSession, data_dir: str, airport: str = BUSIEST_AIRPORT
) -> DataFrame:
    """Compute the maximum bottleneck seat capacity from ``airport`` to each destination."""
    return reach.widest_routes(
        Graph(seat_edges(load(spark, data_dir, "flights"))), airport
    )


def split_by_capacity(
    spark: SparkSession, data_dir: str, capacity: str = "seats"
) -> DataFrame:
    """Return the minimum cut edges for each listed airport pair, weighted by ``capacity``."""
    flights_path, pairs_path = table_paths(data_dir, "flights", "airport_pairs")
    return split_pairs(
        spark, flights_path, capacity, pairs_path, new_scratch_path(spark, "pair-cuts")
    )


def split_side_profiles(
    spark: SparkSession,
    data_dir: str,
    source: str = BUSIEST_AIRPORT,
    sink: str = ISLAND_AIRPORT,
) -> DataFrame:
    """Return the size, density and highest-degree airport of each side of a minimum cut."""
    return profile_sides(spark, table_path(data_dir, "flights"), source, sink)


def city_capacity_cut(
    spark: SparkSession,
    data_dir: str,
    origin_city: str = BUSIEST_CITY,
    destination_city: str = REMOTE_CITY,
) -> DataFrame:
    """Return the minimum cut edges between two cities, using seats per day as capacity."""
    flights_path = table_path(data_dir, "flights")
    output_dir = new_scratch_path(spark, "city-cut")
    return split_cities(spark, flights_path, origin_city, destination_city, output_dir)
