"""Jobs that build stored vertex and edge tables, merge updates into them and extract subgraphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.operators.components import weak_components
from skylattice.operators.edges import (
    ROUTE,
    get_latest_edges,
    merge_edges,
    vertices,
    drop_self_loops,
)
from skylattice.operators.fragmentation import largest_component
from skylattice.plans.checkpoints import discarding, save
from skylattice.plans.joins import lookup_join
from skylattice.sources.flight_records import read_flights, read_messages
from skylattice.sources.stored_graph import StoredGraph


@discarding()
def build_graph(spark: SparkSession, flights: str, graph_dir: str) -> DataFrame:
    """Build a graph from a flight table, overwrite any stored graph and return the edges."""
    return _write_graph(_history_edges(spark, flights), graph_dir)


def merge_batch(spark: SparkSession, feed: str, graph_dir: str) -> DataFrame:
    """Merge a batch of flight messages into a stored graph and return each route's merge outcome.

    Only new airports and new or changed routes are written, so the merge is idempotent, even after
    an interrupted run. A batch without message ids, airports or distances is rejected.
    """
    graph = StoredGraph(spark, graph_dir)
    batch = save(get_latest_edges(read_messages(spark, feed), "message_id"))
    existing_edges = graph.edges()
    matched_edges = save(existing_edges.join(batch.hinted, ROUTE, "left_semi")).frame
    upserts = merge_edges(matched_edges, batch.frame).filter("outcome != 'unchanged'")
    upserts = upserts.join(matched_edges.drop("distance"), ROUTE, "left").fillna(
        {"records": 0}
    )
    graph.extend(vertices(batch.frame), upserts)
    return merge_edges(existing_edges, batch.frame)


@discarding()
def extract_largest_component(
    spark: SparkSession, flights: str, graph_dir: str
) -> DataFrame:
    """Store the subgraph of the largest weakly connected component and return its edges."""
    edges = save(drop_self_loops(_history_edges(spark, flights))).frame
    members = largest_component(weak_components(edges).membership())
    component_edges = lookup_join(
        edges, save(members.selectExpr("airport AS src")), ["src"], "left_semi"
    )
    return _write_graph(component_edges, graph_dir)


def _history_edges(spark: SparkSession, flights: str) -> DataFrame:
    graph = StoredGraph(spark, flights)
    if graph.exists():
        return graph.edges()
    return get_latest_edges(read_flights(spark, flights)).withColumnRenamed(
        "last_id", "last_flight_id"
    )


def _write_graph(edges: DataFrame, graph_dir: str) -> DataFrame:
    graph = StoredGraph(edges.sparkSession, graph_dir)
    edges = save(edges).frame
    graph.replace(vertices(edges), edges)
    return graph.edges()
