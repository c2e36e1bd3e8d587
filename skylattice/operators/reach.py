"""Reachability analysis by leg count, stop limit, seat capacity and airport closure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, struct

from skylattice.operators.chains import relax_far
from skylattice.operators.degrees import HUB_PERCENTILE, hub_status
from skylattice.operators.edges import ROUTE, drop_self_loops
from skylattice.operators.numbering import IndexedGraph
from skylattice.operators.paths import shortest_distances, select_source
from skylattice.operators.searches import plan_blocks, reduce_blocks
from skylattice.plans.checkpoints import save
from skylattice.plans.graph import Graph
from skylattice.plans.joins import union_all
from skylattice.plans.ordering import with_exclusive_prefix_sum
from skylattice.plans.propagation import laid_out

UNLIMITED_STOPS = 2**63 - 1


def fewest_legs_from(graph: Graph, origin: str) -> DataFrame:
    """Return the minimum ``legs`` from ``origin`` to each airport, and the airport's predecessor.

    Ties between predecessors go to the lowest code. Both values are null for unreachable airports.
    """
    reached = shortest_distances(graph, select_source(graph, origin), length="1").frame
    reached = reached.selectExpr("node", "int(distance) AS legs")
    best_predecessor = F.min(struct("legs", "node")).node
    predecessors = (
        graph.follow(reached)
        .filter(col("dst") != origin)
        .groupBy(col("dst").alias("node"))
        .agg(best_predecessor.alias("reached_from"))
    )
    path_tree = reached.join(predecessors, "node", "left")
    return (
        graph.nodes()
        .join(path_tree, "node", "left")
        .selectExpr("node AS airport", "legs", "reached_from")
    )


def leg_count_distribution(graph: Graph) -> DataFrame:
    """Count ordered airport pairs by the minimum number of ``legs`` between them."""
    indexed = IndexedGraph(graph)
    blocks = plan_blocks(
        indexed.graph, indexed.all_sources(), indexed.ids.rows, length="1"
    )
    [block_counts] = reduce_blocks(
        blocks, lambda block: block.distances.frame.groupBy("distance").count()
    )
    by_legs = block_counts.filter("distance > 0").groupBy(expr("int(distance) AS legs"))
    pair_count = col("pairs")
    counts = save(by_legs.agg(F.sum("count").alias("pairs")), total=F.sum(pair_count))
    share = (col("fewer") + pair_count) / lit(counts.stats["total"]).cast("double")
    cumulative_counts = with_exclusive_prefix_sum(
        counts.frame, "fewer", pair_count, [], ["legs"], counts.rows
    )
    return cumulative_counts.select("legs", "pairs", share.alias("cumulative_share"))


def distances_by_stop_limit(graph: Graph, origin: str, max_stops: int = 3) -> DataFrame:
    """Return the shortest ``distance`` from ``origin`` and its ``legs`` for each stop limit."""
    outgoing_edges = graph.edges.filter(col("src") == origin).withColumn(
        "distance", lit(0.0)
    )
    distances_by_legs = []
    with graph.sized():
        for num_legs in range(1, max_stops + 2):
            arrivals = outgoing_edges.filter(col("dst") != origin).groupBy(
                col("dst").alias("node")
            )
            distances = save(
                arrivals.agg(expr("min(distance + length) AS distance"))
            ).frame
            distances_by_legs.append(distances.withColumn("legs", lit(num_legs)))
            outgoing_edges = graph.follow(distances)
    stop_limits = explode(sequence(col("legs") - 1, lit(max_stops)))
    return (
        union_all(distances_by_legs)
        .withColumn("max_stops", stop_limits)
        .groupBy(col("node").alias("airport"), "max_stops")
        .agg(F.min(struct("distance", "legs")).alias("best"))
        .select("airport", "max_stops", "best.*")
    )


def one_stop_connections(graph: Graph) -> DataFrame:
    """Count one-stop connections and find the shortest for each pair with no direct flight.

    The result requires joining every inbound edge of an airport to every outbound edge.
    ``Graph.follow`` handles the skew by spreading a hub's rows across many tasks.
    """
    network = graph.view(drop_self_loops(graph.edges))
    first_legs = network.edges.selectExpr(
        "src AS source", "dst AS node", "length AS flown"
    )
    with laid_out(
        network, graph.table.view(first_legs), ["source"], graph.table.rows
    ) as arrivals:
        trips = network.follow(arrivals, graph.table.rows).filter("source != dst")
    trips = trips.selectExpr(
        "source AS src", "dst", "flown + length AS distance", "node"
    )
    shortest = F.min(struct("distance", "node"))
    connections = trips.groupBy(*ROUTE).agg(
        count("*").alias("connections"),
        shortest.node.alias("best_via"),
        shortest.distance.alias("distance"),
    )
    return connections.join(network.edges, ROUTE, "left_anti")


def nearest_hubs(graph: Graph, percentile: float = HUB_PERCENTILE) -> DataFrame:
    """Return each airport's nearest ``hub`` and its ``distance``, or nulls if none is reachable.

    A single multi-source search from all hubs over the reversed graph keeps the state at one row
    per airport.
    """
    with graph.sized():
        airports = hub_status(graph.edges, percentile)
        hubs = airports.filter("is_hub").selectExpr(
            "airport AS node", "named_struct('distance', 0d, 'hub', airport) AS nearest"
        )
        seeds = save(hubs)
    relax_expr = (
        "named_struct('distance', nearest.distance + {leg}, 'hub', nearest.hub)"
    )
    nearest = relax_far(graph.reversed(), seeds, "nearest", relax_expr, "length").frame
    nearest = nearest.select(
        col("node").alias("airport"), "nearest.hub", "nearest.distance"
    )
    return airports.select("airport").join(nearest, "airport", "left")


def reach_per_graph(graph: Graph, origin: str) -> DataFrame:
    """Summarize the airports reachable from ``origin`` and their distances per graph (e.g. day)."""
    distances = shortest_distances(graph, select_source(graph, origin)).frame
    reach_stats = (
        distances.filter("node != source")
        .groupBy(*graph.by)
        .agg(
            count("*").alias("reachable"),
            F.sum("distance").alias("total_distance"),
            F.min(struct(-col("distance"), "node")).node.alias("farthest_airport"),
            F.max("distance").alias("farthest_distance"),
        )
    )
    graph_keys = graph.edges.select(*graph.by).distinct()
    return graph_keys.join(reach_stats, graph.by, "left").fillna(
        0, ["reachable", "total_distance"]
    )


def closure_detours(graph: Graph, origin: str, closed: str) -> DataFrame:
    """Return airports that become farther or unreachable from ``origin`` without ``closed``."""
    initial_state = select_source(graph, origin).selectExpr(
        "source AS node", "0d AS distance"
    )
    # Run the baseline search and the closure search in the same loop.
    with graph.sized():
        seeds = save(initial_state.withColumn("closed", explode(lit([None, closed]))))
    relax_expr = "if(closed IN ({leg}.src, {leg}.dst), NULL, distance + {leg}.length)"
    return (
        relax_far(
            graph, seeds, "distance", relax_expr, "struct(src, dst, length)", ["closed"]
        )
        .frame.filter(col("node") != closed)
        .groupBy(col("node").alias("airport"))
        .agg(
            expr("min(distance) FILTER (WHERE closed IS NULL) AS distance_before"),
            expr("min(distance) FILTER (WHERE closed IS NOT NULL) AS distance_after"),
        )
        .filter("distance_after IS DISTINCT FROM distance_before")
    )


def widest_routes(graph: Graph, origin: str) -> DataFrame:
    """Return the maximum ``bottleneck`` capacity over paths from ``origin`` to other airports."""
    # Negate capacities because ``relax`` keeps the minimum value.
    initial_state = select_source(graph, origin).selectExpr(
        "source AS node", f"-{UNLIMITED_STOPS}L AS narrowness"
    )
    with graph.sized():
        seeds = save(initial_state)
    relax_expr = "greatest(narrowness, -{leg})"
    reached = relax_far(graph, seeds, "narrowness", relax_expr, "capacity")
    widest_paths = reached.frame.filter(col("node") != origin)
    direct_edges = graph.edges.filter(col("src") == origin).selectExpr(
        "dst AS node", "capacity"
    )
    return widest_paths.join(direct_edges, "node", "left").selectExpr(
        "node AS airport", "-narrowness AS bottleneck", "capacity AS direct_capacity"
    )
