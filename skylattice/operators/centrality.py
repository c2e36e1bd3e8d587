"""Four airport centrality measures, with helpers to rank and correlate them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from skylattice.errors import UnknownAirportError
from skylattice.functions.numbers import is_constant, round_for_ranking
from skylattice.operators.degrees import degrees, with_degree_centrality
from skylattice.operators.edges import ROUTE, drop_self_loops
from skylattice.operators.pagerank import pagerank
from skylattice.operators.paths import select_source
from skylattice.operators.searches import SearchBlock, RegionBlock
from skylattice.operators.trips import Trips
from skylattice.plans.background import alongside
from skylattice.plans.graph import Graph
from skylattice.plans.ordering import top_n_per_group

# Measure columns of the centrality table, and the default number of airports per ranking.
MEASURES = [
    "betweenness_centrality",
    "closeness_centrality",
    "degree_centrality",
    "pagerank",
]
LEADERS = 5

_CLOSENESS = "try_divide(reachable, total_distance) AS closeness_centrality"


def betweenness(trips: Trips) -> DataFrame:
    """Count the shortest paths through each airport and normalize by the number of possible pairs.

    Each ordered pair contributes a single selected path. Unlike standard betweenness, a pair's
    contribution is not split between tied shortest paths.
    """
    return _betweenness(trips, *trips.reduce(_count_stopovers))


def count_other_pairs(airport_count: int) -> float:
    """Return the number of ordered pairs that exclude a given airport, with a minimum of 1."""
    return float(max(1, (airport_count - 1) * (airport_count - 2)))


def route_betweenness(trips: Trips) -> DataFrame:
    """Count the selected paths using each route, and flag it ``beaten`` if a shorter path exists."""
    [counts] = trips.reduce(_route_usage)
    usage = counts.groupBy(*ROUTE).agg(
        expr("sum(paths) paths"), expr("min(distance) distance")
    )
    routes = drop_self_loops(trips.numbering.graph.edges).join(usage, ROUTE)
    return trips.numbering.decode(routes, *ROUTE).selectExpr(
        *ROUTE, "coalesce(paths, 0) AS paths_using", "distance < length AS beaten"
    )


def closeness(trips: Trips) -> DataFrame:
    """Compute closeness as the number of reachable airports divided by the total distance to them.

    Only outgoing paths count, and the result is not normalized by network size. An airport that
    cannot reach any other gets zeros.
    """
    return trips.numbering.per_airport(*trips.reduce(reach_of_sources))


def reach_of_sources(block: SearchBlock) -> DataFrame:
    """Compute closeness for each source ``node`` in ``block`` that reaches another node."""
    if isinstance(block, RegionBlock):
        return block.regions.node_sums().selectExpr("*", _CLOSENESS)
    distances = block.distances.frame.filter("node != source")
    return distances.groupBy(col("source").alias("node")).agg(
        count("*").alias("reachable"),
        F.sum("distance").alias("total_distance"),
        F.max("distance").alias("farthest_distance"),
        (count("*") / F.sum("distance")).alias("closeness_centrality"),
    )


def centrality_table(trips: Trips) -> DataFrame:
    """Return one row per airport with all ``MEASURES``."""
    with alongside(trips.graph, pagerank) as pagerank_future:
        [node_stats] = trips.reduce(_stopovers_and_closeness)
        return (
            _betweenness(
                trips,
                node_stats,
                F.max("closeness_centrality").alias("closeness_centrality"),
            )
            .join(with_degree_centrality(degrees(trips.graph.edges)), "airport")
            .join(pagerank_future.result(), "airport")
            .select("airport", *MEASURES)
        )


def airport_centrality(
    graph: Graph, airport: str, known_paths: DataFrame | None = None
) -> DataFrame:
    """Return one airport's ``centrality_table`` row, failing fast if the airport is unknown."""
    if select_source(graph, airport).isEmpty():
        raise UnknownAirportError(f"The network has no airport {airport!r}")
    trips = Trips(graph, known_paths, via=airport)
    return centrality_table(trips).filter(col("airport") == airport)


def top_airports(
    scores: DataFrame, by: Sequence[str], score: str, places: int = LEADERS
) -> DataFrame:
    """Return the top ``places`` airports by ``score`` per group, breaking ties by airport code."""
    order = [round_for_ranking(col(score)).desc_nulls_last(), "airport"]
    return top_n_per_group(scores, by, order, places).select(
        *by, "place", "airport", score
    )


def top_airports_by_measure(
    centrality_df: DataFrame, places: int = LEADERS
) -> DataFrame:
    """Return the top airports for each measure in a ``centrality_table``."""
    scores = centrality_df.unpivot("airport", MEASURES, "measure", "score")
    return top_airports(scores, ["measure"], "score", places)


def measure_correlations(centrality_df: DataFrame) -> DataFrame:
    """Return the Pearson correlation for each pair of measures, or null if either is constant."""
    varies = {name: ~is_constant(F.min(name), F.max(name)) for name in MEASURES}
    rows = []
    for measure_a, measure_b in combinations(sorted(MEASURES), 2):
        stddev_product = stddev_pop(measure_a) * stddev_pop(measure_b)
        coefficient = try_divide(covar_pop(measure_a, measure_b), stddev_product)
        rows.append(
            struct(
                lit(measure_a).alias("measure_a"),
                lit(measure_b).alias("measure_b"),
                when(varies[measure_a] & varies[measure_b], coefficient).alias(
                    "correlation"
                ),
            )
        )
    return centrality_df.agg(array(*rows).alias("rows")).select(inline("rows"))


def _count_stopovers(block: SearchBlock) -> DataFrame:
    if isinstance(block, RegionBlock):
        return block.regions.node_sums(stopovers=True).select("node", "paths")
    stopovers = block.descendants.filter("node != source")
    return stopovers.groupBy("node").agg(F.sum("descendants").alias("paths"))


def _stopovers_and_closeness(block: SearchBlock) -> DataFrame:
    """Return counts of ``paths`` through each node, with closeness set on one row per source."""
    if isinstance(block, RegionBlock):
        return block.regions.node_sums(stopovers=True).selectExpr(
            "node", "paths", _CLOSENESS
        )
    source_closeness = reach_of_sources(block).select("node", "closeness_centrality")
    return _count_stopovers(block).unionByName(
        source_closeness, allowMissingColumns=True
    )


def _betweenness(trips: Trips, stopovers: DataFrame, *extra_aggs: Column) -> DataFrame:
    counts = stopovers.groupBy("node").agg(
        F.sum("paths").alias("paths_through"), *extra_aggs
    )
    centrality = col("paths_through") / count_other_pairs(trips.airport_count)
    return trips.numbering.per_airport(counts).withColumn(
        "betweenness_centrality", centrality
    )


def _route_usage(block: SearchBlock) -> DataFrame:
    """Return rows with each route's ``paths`` count and rows with its shortest ``distance``."""
    if isinstance(block, RegionBlock):
        return block.regions.edge_sums()
    last_legs = block.trees.frame.selectExpr(
        "previous AS src", "node AS dst", "1L AS paths"
    )
    earlier_legs = block.descendants.selectExpr(
        "previous src", "node dst", "descendants paths"
    )
    usage = (
        last_legs.unionByName(earlier_legs)
        .groupBy(*ROUTE)
        .agg(F.sum("paths").alias("paths"))
    )
    distances = block.distances.frame.selectExpr(
        "source AS src", "node AS dst", "distance"
    )
    route_distances = distances.join(block.graph.table.hinted, ROUTE, "left_semi")
    return usage.unionByName(route_distances, allowMissingColumns=True)
