"""Contract or shortcut chains of degree-2 airports, which otherwise take one iteration per leg."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from skylattice.operators.edges import ROUTE, symmetrize_edges, drop_self_loops
from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.pointers import follow_pointers
from skylattice.plans.propagation import relax

# Chain detection is worth its cost once a search has run this many iterations without converging.
PLAIN_STEPS = 32

# Approximate row size limit, which caps the number of legs in a shortcut.
_SHORTCUT_BYTES = 2**20


def relax_far(
    graph: Graph,
    seeds: SavedFrame,
    value: str,
    across: str,
    leg: str = "true",
    searches: Sequence[str] = (),
    targets: SavedFrame | None = None,
    expected: int = 0,
) -> SavedFrame:
    """Run ``relax``, adding chain shortcuts if it has not converged after ``PLAIN_STEPS``.

    ``across`` must not reference edge columns directly. It uses the ``{leg}`` placeholder for the
    SQL expression ``leg``, for example ``across="distance + {leg}"`` with ``leg="length"``.
    """
    search = partial(
        relax, value=value, searches=searches, targets=targets, expected=expected
    )
    initial_result = search(
        graph, seeds, across=across.format(leg=leg), steps=PLAIN_STEPS
    )
    if not initial_result.stats["fresh"]:
        return initial_result
    final_result = search(
        with_shortcuts(graph, leg), initial_result, across=leg_by_leg(value, across)
    )
    initial_result.discard()
    return final_result


def leg_by_leg(value: str, across: str) -> str:
    """Build SQL that updates ``value`` by folding ``across`` over a ``with_shortcuts`` edge's legs."""
    return f"aggregate(legs, {value}, ({value}, leg) -> {across.format(leg='leg')})"


class ContractedGraph:
    """A graph with each chain contracted to a single edge and isolated cycles removed.

    ``legs`` holds the replaced edges, ``chains`` their replacements (one per ``chain``) and
    ``edges`` the full contracted graph. ``extra_aggs`` computes additional chain columns from the
    legs. Nodes in ``stops`` are never contracted.
    """

    def __init__(
        self,
        graph: Graph,
        extra_aggs: Sequence[Column] = (),
        stops: DataFrame | None = None,
    ):
        self.legs = find_chain_legs(graph, stops)
        with graph.sized():
            self.chains = save(
                self.legs.frame.groupBy("chain").agg(*_chain_ends(), *extra_aggs)
            )
            non_chain_edges = graph.edges.join(self.legs.hinted, ROUTE, "left_anti")
            self.edges = save(
                non_chain_edges.unionByName(
                    drop_self_loops(self.chains.frame.drop("chain"))
                )
            )


def find_chain_legs(graph: Graph, stops: DataFrame | None = None) -> SavedFrame:
    """Return the edges whose endpoints both have exactly two neighbours and are not in ``stops``.

    Consecutive edges share a ``chain`` ID, and ``left`` is the number of edges remaining after each.
    """
    with graph.sized():
        neighbours = symmetrize_edges(drop_self_loops(graph.edges), graph.by).groupBy(
            *graph.by, "src"
        )
        chain_nodes = (
            neighbours.count().filter("count = 2").selectExpr(*graph.by, "src AS node")
        )
        chain_nodes = save(
            chain_nodes
            if stops is None
            else chain_nodes.join(stops, "node", "left_anti")
        )
        legs = drop_self_loops(graph.edges)
        for endpoint in ROUTE:
            legs = lookup_join(
                legs,
                chain_nodes.select(*graph.by, f"node AS {endpoint}"),
                [*graph.by, endpoint],
            )
        legs = save(legs.withColumn("item", monotonically_increasing_id())).frame
        next_legs = legs.selectExpr(
            *graph.by, "src AS dst", "dst AS beyond", "item AS next"
        )
        leg_pairs = legs.join(next_legs, [*graph.by, "dst"]).filter("beyond != src")
        pointers = legs.select("item").join(
            leg_pairs.select("item", "next"), "item", "left"
        )
        ranks = follow_pointers(save(pointers))
        ranked_legs = legs.join(
            ranks.select("item", "anchor AS chain", "steps AS left").hinted, "item"
        )
        return save(
            ranked_legs.drop("item"), longest=expr("coalesce(max(left) + 1, 0)")
        )


def with_shortcuts(graph: Graph, leg: str) -> Graph:
    """Return ``graph`` with shortcut edges spanning 2, 4, 8, ... legs of each chain.

    Any chain segment can then be traversed in O(log n) edges. Each edge stores the per-leg values
    of the SQL expression ``leg`` in a ``legs`` array rather than as a total, so floating-point
    rounding matches a leg-by-leg sum.
    """
    leg_graph = graph.view(graph.edges.selectExpr(*graph.by, *ROUTE, f"{leg} AS leg"))
    edges = leg_graph.edges.select(*graph.by, *ROUTE, array("leg").alias("legs"))
    legs = find_chain_legs(leg_graph)
    with graph.sized():
        [max_leg_bytes] = legs.frame.selectExpr(
            "8 + coalesce(max(octet_length(string(leg))), 0)"
        ).first()
        levels = (
            min(legs.stats["longest"], _SHORTCUT_BYTES // max_leg_bytes).bit_length()
            - 1
        )
        if levels < 1:
            return Graph(edges, graph.by)
        ordered_legs = sort_array(collect_list(struct("left", "leg")), asc=False)["leg"]
        shortcuts = (
            legs.frame.withColumn("level", explode(sequence(lit(1), lit(levels))))
            .groupBy(*graph.by, "chain", "level", expr("shiftright(left, level)"))
            .agg(*_chain_ends(), ordered_legs.alias("legs"))
            .filter("size(legs) = shiftleft(1, level)")
        )
        return Graph(edges.unionByName(shortcuts.select(*edges.columns)), graph.by)


def _chain_ends() -> list[Column]:
    """Return aggregates for the overall ``src`` and ``dst`` of consecutive ``find_chain_legs`` rows."""
    return [max_by("src", "left").alias("src"), min_by("dst", "left").alias("dst")]
