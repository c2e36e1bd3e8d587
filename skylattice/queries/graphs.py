"""Queries that represent the route network as vertex and edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.jobs.graphs import build_graph, merge_batch
from skylattice.jobs.network import analyse_graph
from skylattice.operators import edges
from skylattice.queries.defaults import BUSIEST_AIRPORT, ISLAND_AIRPORT, REMOTE_AIRPORT
from skylattice.sources.folders import new_scratch_path
from skylattice.sources.tables import load, table_path


def build_flight_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the flight history's edge table, using each route's latest distance."""
    return build_graph(
        spark, table_path(data_dir, "flights"), new_scratch_path(spark, "graph")
    )


def merge_flight_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the flight feed into the historical graph and return each route's merge outcome."""
    graph_dir = new_scratch_path(spark, "graph")
    build_graph(spark, table_path(data_dir, "flights"), graph_dir)
    return merge_batch(spark, table_path(data_dir, "flight_feed"), graph_dir)


def analyse_merged_graph(
    spark: SparkSession,
    data_dir: str,
    origin: str = REMOTE_AIRPORT,
    source: str = BUSIEST_AIRPORT,
    sink: str = ISLAND_AIRPORT,
) -> DataFrame:
    """Merge the feed, then compute degree, component, distance, PageRank and minimum cut side."""
    graph_dir = new_scratch_path(spark, "graph")
    output_dir = new_scratch_path(spark, "analysis")
    build_graph(spark, table_path(data_dir, "flights"), graph_dir)
    merge_batch(spark, table_path(data_dir, "flight_feed"), graph_dir)
    return analyse_graph(spark, graph_dir, origin, source, sink, output_dir)


def capacity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route with the unit and seat capacities used by the flow queries."""
    routes = edges.seat_edges(load(spark, data_dir, "flights"))
    return routes.selectExpr(
        "src", "dst", "1d AS capacity", "capacity AS seat_capacity"
    )


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's successors and predecessors in the route graph."""
    return edges.adjacency_lists(edges.route_edges(load(spark, data_dir, "flights")))


def residual_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the residual graph, adding a zero-capacity reverse edge for each one-way route."""
    residual_edges = edges.residual_edges(
        edges.unit_edges(load(spark, data_dir, "flights"))
    )
    return residual_edges.selectExpr("src", "dst", "double(capacity) AS capacity")
