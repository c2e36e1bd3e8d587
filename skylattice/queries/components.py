"""Connected components of the airport network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.jobs.graphs import extract_largest_component
from skylattice.jobs.network import find_components
from skylattice.operators import components, fragmentation
from skylattice.operators.communities import detect_communities
from skylattice.operators.edges import legs, route_edges
from skylattice.operators.flights import filter_valid_endpoints, filter_date_window
from skylattice.plans.checkpoints import keep_result_only
from skylattice.plans.graph import Graph
from skylattice.queries.defaults import (
    MONTH_END,
    MONTH_START,
    NEW_WEEK_END,
    NEW_WEEK_START,
    QUARTER_END,
    QUARTER_START,
)
from skylattice.sources.folders import new_scratch_path
from skylattice.sources.tables import load, table_path


def window_components(
    spark: SparkSession,
    data_dir: str,
    start: str = NEW_WEEK_START,
    end: str = NEW_WEEK_END,
) -> DataFrame:
    """Summarise connected components in a date window of the flight files, ignoring self-loops."""
    return find_components(spark, table_path(data_dir, "flight_lines"), start, end)


def window_components_with_loops(
    spark: SparkSession, data_dir: str, start: str = MONTH_START, end: str = MONTH_END
) -> DataFrame:
    """Summarise connected components in a date window of the flight history.

    An airport with only self-loops counts as its own component.
    """
    return find_components(
        spark, table_path(data_dir, "flights"), start, end, keep_self_loops=True
    )


@keep_result_only
def component_membership(
    spark: SparkSession,
    data_dir: str,
    start: str = QUARTER_START,
    end: str = QUARTER_END,
) -> DataFrame:
    """Return each airport's weakly connected component within a date window."""
    flights_df = filter_valid_endpoints(
        filter_date_window(load(spark, data_dir, "flights"), start, end)
    )
    return components.weak_components(legs(flights_df)).membership()


@keep_result_only
def component_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's size, route count, density and highest-degree airport."""
    return fragmentation.component_profiles(_load_route_graph(spark, data_dir))


def largest_component_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the largest connected component and return its edges."""
    flights_path = table_path(data_dir, "flights")
    graph_dir = new_scratch_path(spark, "largest-component")
    return extract_largest_component(spark, flights_path, graph_dir).select(
        "src", "dst", "distance"
    )


@keep_result_only
def components_for_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute component statistics for each window in ``date_windows``."""
    return fragmentation.window_fragmentation(
        load(spark, data_dir, "flights"), load(spark, data_dir, "date_windows")
    )


@keep_result_only
def daily_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily network fragmentation metrics."""
    return fragmentation.daily_fragmentation(load(spark, data_dir, "flights"))


@keep_result_only
def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's strongly connected component."""
    return components.strong_components(_load_route_graph(spark, data_dir)).membership()


@keep_result_only
def components_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components that remain after removing all hubs."""
    return fragmentation.components_without_hubs(_load_route_graph(spark, data_dir))


@keep_result_only
def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports whose flights mostly stay within the community."""
    return detect_communities(legs(load(spark, data_dir, "flights")))


def _load_route_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(route_edges(load(spark, data_dir, "flights")))
