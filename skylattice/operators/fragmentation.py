"""Reports on a network's connected components and fragmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
)

from skylattice.functions.numbers import density
from skylattice.operators.components import weak_components, with_endpoint_values
from skylattice.operators.degrees import HUB_PERCENTILE, degrees, hub_status
from skylattice.operators.edges import ROUTE, legs, route_edges
from skylattice.operators.flights import PERIOD, filter_valid_endpoints, join_periods
from skylattice.plans.checkpoints import save
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import top_n_per_group


def largest_component(membership: DataFrame) -> DataFrame:
    """Return the members of the component with the most airports, breaking ties by lowest code."""
    largest_id = F.min(struct(-col("component_size"), "component")).component
    return membership.filter(col("component") == membership.agg(largest_id).scalar())


def component_summary(membership: DataFrame) -> DataFrame:
    """Return one row with the component count, all sizes, and the largest component's airports.

    Sizes and airports are collected into arrays, so this is intended for reporting. If the largest
    component would not fit in a single row, use the membership table directly.
    """
    size_counts = (
        membership.filter("airport = component").groupBy("component_size").count()
    )
    members = largest_component(membership).select("airport")
    runs = size_counts.select(struct("component_size", "count").alias("run"))
    sorted_runs = sort_array(collect_list("run"), asc=False)
    sizes = transform(
        sorted_runs,
        lambda run: array_repeat(run["component_size"], run["count"].cast("int")),
    )
    return runs.unionByName(members, allowMissingColumns=True).agg(
        coalesce(F.sum("run.count"), lit(0)).alias("number_of_components"),
        flatten(sizes).alias("component_sizes"),
        F.max("run.component_size").alias("largest_component_size"),
        sort_array(collect_list("airport")).alias("largest_component_airports"),
    )


def component_profiles(graph: Graph) -> DataFrame:
    """Return each component's airport count, edge count, density and highest-degree airport."""
    members = weak_components(graph.edges).labels.withColumnRenamed("node", "airport")
    airport_count = count("*")
    edge_count = F.sum("out_degree")
    return (
        members.join(degrees(graph.edges), "airport")
        .groupBy("label")
        .agg(
            F.min("airport").alias("component"),
            airport_count.alias("airports"),
            edge_count.alias("edges"),
            density(airport_count, edge_count).alias("density"),
            F.min(struct(-col("total_degree"), "airport")).airport.alias("top_airport"),
        )
        .drop("label")
    )


def components_without_hubs(
    graph: Graph, percentile: float = HUB_PERCENTILE
) -> DataFrame:
    """Return ``(component, airports)`` for the components that remain after removing all hubs."""
    with graph.sized():
        status = hub_status(graph.edges, percentile)
        non_hubs = save(
            status.filter("NOT is_hub").selectExpr("airport AS node", "is_hub")
        )
    routes = with_endpoint_values(graph, non_hubs, "is_hub").select(*ROUTE)
    # Add self-loops so that airports connected only to hubs stay in the graph.
    self_loops = non_hubs.frame.selectExpr("node AS src", "node AS dst")
    sizes = weak_components(routes.unionByName(self_loops)).sizes()
    return sizes.withColumnRenamed("component_size", "airports")


def daily_fragmentation(flights: DataFrame) -> DataFrame:
    """Return daily airport and component counts, and the largest component's size and share."""
    airport_count = F.sum("component_size")
    largest_size = F.max("component_size")
    return (
        weak_components(legs(filter_valid_endpoints(flights)), ["fly_date"])
        .sizes()
        .groupBy("fly_date")
        .agg(
            airport_count.alias("airports"),
            count("*").alias("number_of_components"),
            largest_size.alias("largest_component_size"),
            (largest_size / airport_count).alias("largest_share"),
        )
    )


def window_fragmentation(flights: DataFrame, windows: DataFrame) -> DataFrame:
    """Return component and airport counts, the largest component and the top two sizes per date window."""
    daily_edges = route_edges(filter_valid_endpoints(flights), ["fly_date"])
    sizes = save(
        weak_components(join_periods(daily_edges, windows), PERIOD).sizes()
    ).frame
    totals = sizes.groupBy(*PERIOD).agg(
        count("*").alias("number_of_components"),
        F.sum("component_size").alias("airports"),
    )
    top_components = (
        top_n_per_group(sizes, PERIOD, [desc("component_size"), "component"], 2)
        .groupBy(*PERIOD)
        .agg(
            F.max("component_size").alias("largest_component_size"),
            min_by("component", "place").alias("largest_component"),
            expr(
                "max(component_size) FILTER (WHERE place = 2) AS second_component_size"
            ),
        )
    )
    window_stats = lookup_join(
        windows, save(totals.join(top_components, PERIOD)), PERIOD, "left"
    )
    return window_stats.drop(*PERIOD).fillna(0, ["number_of_components", "airports"])
