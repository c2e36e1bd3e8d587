"""Louvain community detection on the airport graph.

Implements the multi-level modularity method of Blondel, Guillaume, Lambiotte and Lefebvre, with
all nodes selecting their best community in parallel. Only a pseudo-random subset of nodes moves in
each sweep, which prevents neighbours from oscillating between communities.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, when, xxhash64

from skylattice.errors import NotSettledError
from skylattice.functions.numbers import deterministic_uniform
from skylattice.operators.components import weak_components, with_endpoint_values
from skylattice.operators.edges import symmetrize_edges, drop_self_loops
from skylattice.plans.checkpoints import SavedFrame, save, save_table
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.sizing import small_broadcasts

_MOVING_SHARE = 0.6
_SWEEPS_PER_TABLE = 4


def detect_communities(
    edges: DataFrame, tolerance: float = 0.005, max_sweeps: int = 200, seed: int = 0
) -> DataFrame:
    """Return ``(airport, community, community_size)`` for each airport with a neighbour.

    Edge direction and duplicate edges are ignored. Nodes move until the total modularity gain of
    the remaining moves is at most ``tolerance``; ``NotSettledError`` is raised if this takes more
    than ``max_sweeps``. Communities are then contracted into the nodes of the next level, until a
    level makes no moves. Each community is connected and identified by its lowest airport code.
    """
    base_graph = Graph(
        symmetrize_edges(drop_self_loops(edges)).withColumn(
            "weight", lit(1).cast("bigint")
        )
    )
    graph = base_graph
    assignments = []
    seeds = count(seed)
    while True:
        members, moved = _move_nodes(
            graph, base_graph.table.rows, tolerance, islice(seeds, max_sweeps)
        )
        assignments.append(members)
        if not moved:
            break
        graph = _contract_communities(graph, members)

    with base_graph.sized():
        membership = assignments.pop()
        for finer in reversed(assignments):
            coarser = membership.select("node AS community", "community AS merged")
            merged = lookup_join(finer.frame, coarser, ["community"])
            membership = save(merged.selectExpr("node", "merged AS community"))
    # Splitting a community into its connected components never lowers the modularity.
    internal_edges = with_endpoint_values(
        base_graph, membership, "community"
    ).selectExpr("src", "if(src_community = dst_community, dst, src) AS dst")
    return (
        weak_components(internal_edges)
        .membership()
        .toDF("airport", "community", "community_size")
    )


def _move_nodes(
    graph: Graph, total_weight: int, tolerance: float, seeds: Iterable[int]
) -> tuple[SavedFrame, bool]:
    """Run local moves from singletons; return converged ``(node, community)`` and whether any moved."""
    with small_broadcasts(graph.spark), graph.sized():
        strengths = graph.edges.groupBy(col("src").alias("node")).agg(
            expr("sum(weight) strength")
        )
        checkpoint = members = save(strengths.withColumn("community", col("node")))
        for sweep, seed in enumerate(seeds, start=1):
            save_fn = save if sweep % _SWEEPS_PER_TABLE else save_table
            totals = _compute_community_totals(members)
            choices = save_fn(
                _find_best_communities(graph, members, totals, total_weight),
                gain=F.sum("gain"),
            )
            totals.discard()
            checkpoint.discard()
            if (choices.stats["gain"] or 0) <= tolerance:
                return choices, sweep > 1
            may_move = deterministic_uniform("node", seed=seed) < _MOVING_SHARE
            community = when(may_move, col("choice")).otherwise(col("community"))
            updated = choices.frame.select(
                "node", "strength", community.alias("community")
            )
            checkpoint, members = choices, choices.view(updated)
    raise NotSettledError("The communities have not settled within the sweeps allowed")


def _compute_community_totals(members: SavedFrame) -> SavedFrame:
    """Sum each community's ``total`` strength, recording the maximum as ``most`` for shuffle joins."""
    totals = members.frame.groupBy(expr("community AS option")).agg(
        expr("sum(strength) total")
    )
    return members.view(totals) if members.small else save(totals, most=F.max("total"))


def _find_best_communities(
    graph: Graph, members: SavedFrame, totals: SavedFrame, total_weight: int
) -> DataFrame:
    """Return each node with its ``choice``, the community with the highest modularity ``gain``."""
    # A community is a candidate only for its members and their neighbours, which bounds join skew.
    max_rows_per_key = 2 * totals.stats.get("most", 0)
    neighbours = members.select("node AS dst", "community AS option")
    neighbour_edges = lookup_join(
        drop_self_loops(graph.edges), neighbours, ["dst"], most=max_rows_per_key
    )
    candidates = (
        neighbour_edges.selectExpr("src AS node", "option", "weight")
        .unionByName(
            members.frame.selectExpr("node", "community AS option", "0L AS weight")
        )
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = lookup_join(candidates, totals, ["option"], most=max_rows_per_key)
    candidates = lookup_join(candidates, members, ["node"], most=max_rows_per_key)
    is_current = col("option") == col("community")
    strength = col("strength")
    other_strength = col("total") - when(is_current, strength).otherwise(0)
    gain = col("weight") - strength * (other_strength / total_weight)
    best_community = max_by("option", struct(gain, is_current, xxhash64("option")))
    modularity_gain = (F.max(gain) - F.max(when(is_current, gain))) * 2 / total_weight
    candidates_by_node = candidates.groupBy("node", "community", "strength")
    return candidates_by_node.agg(
        best_community.alias("choice"), modularity_gain.alias("gain")
    )


def _contract_communities(graph: Graph, members: SavedFrame) -> Graph:
    """Contract each community to one node, merging its internal edges into a weighted self-loop."""
    with graph.sized():
        labelled_edges = with_endpoint_values(graph, members, "community")
        grouped = labelled_edges.groupBy(
            expr("src_community AS src"), expr("dst_community AS dst")
        )
        return Graph(save_table(grouped.agg(F.sum("weight").alias("weight"))))
