"""Triangle counting and k-core decomposition on the undirected airport graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from skylattice.operators.chains import PLAIN_STEPS, ContractedGraph
from skylattice.operators.components import with_endpoint_values
from skylattice.operators.edges import (
    ROUTE,
    symmetrize_edges,
    to_undirected,
    drop_self_loops,
)
from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import with_exclusive_prefix_sum
from skylattice.plans.propagation import laid_out, propagate

_OWN_VOTES = "array_append(votes, named_struct('value', core, 'count', 0L))"
_CHANGED_VOTE = "array(named_struct('value', core, 'count', 1L), named_struct('value', before, 'count', -1L))"
# The h-index: the largest k such that k neighbour estimates are at least k. Needs descending order.
_SUPPORTED = """aggregate(
    votes,
    named_struct('seen', 0L, 'best', 0L),
    (so_far, vote) -> named_struct(
        'seen', so_far.seen + vote.count,
        'best', greatest(so_far.best, least(vote.value, so_far.seen + vote.count))
    ),
    so_far -> so_far.best
)"""


class Triangles:
    """Counts triangles: sets of three airports connected pairwise by ``edges``.

    Each edge is oriented towards its higher-degree endpoint, and only ``wedges`` (paths of two
    oriented edges) are checked for a closing edge. With ``m`` edges, this bounds out-degree at
    ``sqrt(2m)``. Nearly all of a hub's edges are incoming, so few wedges start there.
    """

    def __init__(self, edges: DataFrame):
        graph = Graph(to_undirected(edges.select(*ROUTE)).distinct())
        with graph.sized():
            endpoints = graph.edges.select(explode(array(*ROUTE)).alias("airport"))
            degrees = endpoints.groupBy("airport").agg(count("*").alias("neighbours"))
            self._airports = save(
                degrees.withColumn("id", monotonically_increasing_id())
            )
            ranks = self._airports.select(
                "airport AS node", "struct(neighbours, id) AS rank"
            )
            self._upward = Graph(
                with_endpoint_values(graph, ranks, "rank").selectExpr(
                    "least(src_rank, dst_rank).id AS src",
                    "greatest(src_rank, dst_rank).id AS dst",
                )
            )

    def wedges(self) -> DataFrame:
        """Return the airport IDs ``(low, middle, high)`` for each path of two oriented edges."""
        oriented = self._upward
        first_edges = oriented.table.select("src AS low", "dst AS node")
        with laid_out(oriented, first_edges, ["low"], oriented.table.rows) as frontier:
            two_hop_paths = oriented.follow(frontier, crowd=oriented.table.rows)
        return two_hop_paths.selectExpr("low", "node AS middle", "dst AS high")

    def per_airport(self) -> DataFrame:
        """Return ``(airport, neighbours, triangles, clustering_coefficient)`` for each endpoint.

        The coefficient is the fraction of neighbour pairs that are connected, or 0 if none are.
        """
        closing_edges = self._upward.table.select("src AS low", "dst AS high")
        triangles = self.wedges().join(
            closing_edges.hinted, ["low", "high"], "left_semi"
        )
        vertices = triangles.select(explode(array(*triangles.columns)).alias("id"))
        counts = vertices.groupBy("id").agg(count("*").alias("triangles"))
        return self._airports.frame.join(counts, "id", "left").selectExpr(
            "airport",
            "neighbours",
            "coalesce(triangles, 0) AS triangles",
            "if(triangles > 0, 2d * triangles / (double(neighbours) * (neighbours - 1)), 0d)"
            " AS clustering_coefficient",
        )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(airport, neighbours, core_number, core_size)`` for each airport with a neighbour.

    The k-core is the largest subgraph in which every airport has at least k neighbours.
    ``core_number`` is the largest k whose core contains the airport, and ``core_size`` is the
    number of airports in that core.

    Each airport's estimate starts at its degree and decreases to the largest k for which k
    neighbours have an estimate of at least k (Montresor, De Pellegrini and Miorandi, 2013). Each
    airport stores only a histogram of its neighbours' estimates, which has fewer than
    ``2 sqrt(m)`` distinct values for ``m`` edges. Only changes are propagated. If convergence is
    slow, the cores are recomputed with each chain contracted to a single edge.
    """
    graph = Graph(symmetrize_edges(drop_self_loops(edges)), crowds=False)
    with graph.sized():
        edges_by_node = graph.edges.groupBy(col("src").alias("node"))
        degrees = save(edges_by_node.agg(count("*").alias("neighbours")))
    empty_histogram = (
        "cast(array() AS array<struct<value: bigint, count: bigint>>) AS votes"
    )
    seeds = degrees.select(
        "node", "neighbours AS core", "0L AS before", empty_histogram
    )
    initial_result = propagate(graph, seeds, _update_core_estimates, steps=PLAIN_STEPS)
    converged = (
        _core_numbers_via_chains(graph, seeds)
        if initial_result.stats["fresh"]
        else initial_result.frame
    )
    cores = converged.select("node", "core")
    with graph.sized():
        shells = save(cores.groupBy("core").count())
        order = [desc("core")]
        sizes = with_exclusive_prefix_sum(
            shells.frame, "above", col("count"), [], order, shells.rows
        )
        cores_with_sizes = lookup_join(
            cores.join(degrees.hinted, "node"), shells.view(sizes), ["core"]
        )
    return cores_with_sizes.selectExpr(
        "node AS airport",
        "neighbours",
        "core AS core_number",
        "above + count AS core_size",
    )


def _core_numbers_via_chains(graph: Graph, seeds: SavedFrame) -> DataFrame:
    """Compute cores by contraction: a chain shares one core number; isolated cycles are 2-cores."""
    contraction = ContractedGraph(graph)
    contracted = Graph(contraction.edges, crowds=False)
    with graph.sized():
        remaining_seeds = save(
            seeds.frame.join(contracted.nodes(), "node", "left_semi")
        )
    cores = propagate(contracted, remaining_seeds, _update_core_estimates).select(
        "node", "core"
    )
    with graph.sized():
        chain_starts = contraction.chains.select("chain", "src AS node")
        legs = lookup_join(
            lookup_join(contraction.legs.frame, chain_starts, ["chain"]),
            cores,
            ["node"],
            "left",
        )
        chain_cores = legs.selectExpr("dst AS node", "coalesce(core, 2) AS core")
        return save(cores.frame.unionByName(chain_cores).distinct()).frame


def _update_core_estimates(offers: DataFrame) -> DataFrame:
    entries = offers.selectExpr(
        "coalesce(dst, node) AS node",
        "if(dst IS NULL, core, NULL) AS own",
        f"inline(if(dst IS NULL, {_OWN_VOTES}, {_CHANGED_VOTE}))",
    )
    counts = entries.groupBy("node", "value").agg(
        F.sum("count").alias("count"), F.max("own").alias("own")
    )
    histogram = collect_list(when(col("count") > 0, struct("value", "count")))
    nodes = counts.groupBy("node").agg(
        F.max("own").alias("before"), sort_array(histogram, asc=False).alias("votes")
    )
    updated = nodes.withColumn("core", expr(_SUPPORTED))
    return updated.withColumn("fresh", col("core") < col("before"))
