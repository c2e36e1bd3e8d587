"""Find the k shortest loopless paths between pairs of airports.

Uses Yen's algorithm with Lawler's modification. Each path is the optimum of a subproblem: the paths
that share its first ``fixed`` airports and whose next airport is not in ``barred``. The remaining
paths of that subproblem split into one smaller subproblem per spur node, the airport at which they
deviate. Each iteration solves these together, for all active candidate paths of all pairs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from skylattice.operators.chains import relax_far
from skylattice.operators.edges import ROUTE
from skylattice.operators.numbering import IndexedGraph
from skylattice.operators.paths import paths_between, shortest_distances
from skylattice.plans.checkpoints import SavedFrame, save, save_table
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import top_n_per_group, with_row_number
from skylattice.plans.propagation import relax
from skylattice.plans.sizing import small_broadcasts, tasks_for

ALTERNATIVES = 5

_ENDS = ["from_airport", "to_airport"]
_FOUND = [*_ENDS, "distance", "path", "fixed", "barred"]


def find_alternative_routes(
    graph: Graph, pairs: DataFrame, places: int = ALTERNATIVES
) -> DataFrame:
    """Return up to ``places`` shortest paths for each row of ``pairs``.

    ``pairs`` must have ``from_airport`` and ``to_airport`` columns. The result adds ``place`` (the
    rank), ``path`` and ``distance``. Rank 1 is the same path that all other searches return.
    Identical endpoints produce a single-airport path with distance 0. Pairs with a null endpoint or
    no path produce no rows.
    """
    if places < 1:
        raise ValueError(f"At least one itinerary must be asked for, not {places}")
    indexed_graph = IndexedGraph(graph)
    distinct_pairs = pairs.select(*_ENDS).distinct()
    with graph.sized():
        encoded_pairs = indexed_graph.encode(
            distinct_pairs.filter("from_airport != to_airport"), *_ENDS
        )
        encoded_pairs = save(encoded_pairs.dropna())
        subgraph = _reachable_subgraph(indexed_graph.graph, encoded_pairs)
        with small_broadcasts(graph.spark), subgraph.sized():
            top_paths = _best(subgraph, encoded_pairs, places)
        stops = top_paths.select(
            *_ENDS, "place", "distance", posexplode("path").alias("no", "stop")
        )
        path = sort_array(collect_list(struct("no", "stop")))["stop"].alias("path")
        decoded_stops = indexed_graph.decode(stops, *_ENDS, "stop").groupBy(
            *_ENDS, "place", "distance"
        )
        trivial_paths = distinct_pairs.filter("from_airport = to_airport").selectExpr(
            *_ENDS, "1 AS place", "0d AS distance", "array(from_airport) AS path"
        )
        all_paths = save(decoded_stops.agg(path).unionByName(trivial_paths))
    return lookup_join(pairs, all_paths, _ENDS).select(
        *pairs.columns, "place", "path", "distance"
    )


def _reachable_subgraph(graph: Graph, pairs: SavedFrame) -> Graph:
    """Prune edges that no origin can reach, to avoid processing them in every iteration."""
    if tasks_for(graph.spark, graph.table.rows) == 1:
        return graph
    seeds = save(pairs.frame.selectExpr("from_airport AS node", "0 AS mark").distinct())
    return graph.leaving(
        relax_far(graph, seeds, "mark", across="mark").frame.select("node")
    )


def _best(graph: Graph, pairs: SavedFrame, places: int) -> DataFrame:
    targets = pairs.select("from_airport AS source", "to_airport AS node")
    distances = shortest_distances(
        graph, targets.frame.select("source").distinct(), targets=targets
    )
    shortest = paths_between(graph, distances, targets.frame)
    candidates = shortest.selectExpr(
        "source", "node", "distance", "path", "1", "slice(path, 1, 0)"
    )
    candidates = candidates.toDF(*_FOUND).withColumn("round", lit(0))
    iteration = 0
    while True:
        # Deviations from a path ranked k or worse cannot enter the top k.
        is_active = (col("round") == iteration) & (col("place") < places)
        ranked = top_n_per_group(
            candidates, _ENDS, ["distance", "round", "path"], places
        )
        top_paths = save_table(ranked, running=count_if(is_active))
        iteration = iteration + 1
        if not top_paths.stats["running"]:
            return top_paths.frame
        deviations = _find_deviation_paths(
            graph, top_paths.frame.filter(is_active)
        ).withColumn("round", lit(iteration))
        candidates = top_paths.frame.drop("place").unionByName(deviations)


def _find_deviation_paths(graph: Graph, paths: DataFrame) -> DataFrame:
    """Return the shortest deviation at each spur node of ``paths``.

    Each subproblem starts from a virtual source node with a negative id, whose edges are the
    allowed deviations. Airports on the root path are blocked by seeding them with a negative
    distance, which relaxation cannot improve.
    """
    spur_nodes = _find_spur_nodes(graph, paths)
    outgoing_edges = graph.follow(spur_nodes.frame, spur_nodes.rows)
    allowed_edges = outgoing_edges.filter("NOT array_contains(stem || barred, dst)")
    virtual_edges = allowed_edges.selectExpr(
        "source AS src", "dst", "flown + length AS length"
    )
    augmented_graph = Graph(graph.edges.unionByName(virtual_edges))

    seed_nodes = spur_nodes.frame.select(
        "source", explode(array_append("stem", col("source")))
    )
    seeds = save(
        seed_nodes.selectExpr(
            "source", "col AS node", "if(col < 0, 0d, -1d) AS distance"
        )
    )
    targets = spur_nodes.select("source", "to_airport AS node")
    distance_expr = "if(distance < 0, NULL, distance + length)"
    seeds = replace(seeds, stats={"searches": spur_nodes.rows})
    distances = relax(
        augmented_graph, seeds, "distance", distance_expr, ["source"], targets=targets
    )
    distances = replace(distances, frame=distances.frame.filter("distance >= 0"))

    spur_paths = (
        paths_between(augmented_graph, distances, targets.frame)
        .drop("node")
        .join(spur_nodes.hinted, "source")
    )
    return spur_paths.withColumn(
        "path", expr("stem || slice(path, 2, size(path))")
    ).select(*_FOUND)


def _find_spur_nodes(graph: Graph, paths: DataFrame) -> SavedFrame:
    """Return each subproblem's spur ``node``, root path (``stem``) and root cost (``flown``)."""
    legs = paths.selectExpr("*", "posexplode(slice(path, 2, size(path))) AS (no, dst)")
    legs = lookup_join(legs.withColumn("src", expr("path[no]")), graph.table, ROUTE)
    path_window = Window.partitionBy(*_ENDS, "place").orderBy("no")
    root_distance = F.sum("length").over(
        path_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spur_legs = legs.withColumn("flown", coalesce(root_distance, lit(0.0))).filter(
        "no + 1 >= fixed"
    )
    spur_nodes = save(
        spur_legs.selectExpr(
            *_ENDS,
            "flown",
            "src AS node",
            "slice(path, 1, no + 1) AS stem",
            "if(no + 1 = fixed, array_append(barred, dst), array(dst)) AS barred",
            "no + 1 AS fixed",
        )
    )
    numbered = with_row_number(
        spur_nodes.frame, "source", [], [*_ENDS, "stem", "barred"], spur_nodes.rows
    )
    virtual_source_id = (-col("source")).cast(spur_nodes.frame.schema["node"].dataType)
    return spur_nodes.view(numbered.withColumn("source", virtual_source_id))
