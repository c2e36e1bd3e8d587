"""PageRank over unweighted routes."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from skylattice.errors import NotSettledError
from skylattice.operators.degrees import degrees
from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.propagation import laid_out
from skylattice.plans.sizing import small_broadcasts

# Default damping factor (the fraction of rank sent along outgoing routes) and iteration count.
DAMPING = 0.85
ITERATIONS = 100

_ITERATIONS_PER_CHECKPOINT = 20


def pagerank(
    graph: Graph, damping: float = DAMPING, iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``(airport, pagerank)`` after exactly ``iterations`` updates from uniform ranks.

    Airports without outgoing edges do not redistribute rank, so the values may sum to less than 1.
    """
    airports = _airports(graph)
    *_, ranks = _iterate_ranks(graph, airports, damping, iterations)
    return _named(ranks, airports, graph)


def converged_pagerank(
    graph: Graph,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
) -> DataFrame:
    """Compute normalized PageRank, redistributing the rank of dangling nodes to all airports.

    That redistribution is uniform, like teleportation, so the solution is that of ``pagerank``
    scaled to sum to 1. Iteration stops when the maximum relative change is at most ``tolerance``.
    Raises ``NotSettledError`` if that does not happen within ``max_iterations``.
    """
    if graph.by:
        raise ValueError("Converged PageRank takes a single graph")
    airports = _airports(graph)
    for ranks in _iterate_ranks(graph, airports, damping, max_iterations):
        if not ranks.rows or ranks.stats["change"] <= tolerance:
            normalized_rank = col("pagerank") / lit(ranks.stats["total"]).cast("double")
            return _named(ranks, airports, graph).withColumn(
                "pagerank", normalized_rank
            )
    raise NotSettledError(f"PageRank has not settled after {max_iterations} iterations")


def _iterate_ranks(
    graph: Graph, airports: SavedFrame, damping: float, iterations: int
) -> Iterator[SavedFrame]:
    """Yield the ranks at each checkpoint, releasing the previous one once the next is saved."""
    if not 0 <= damping < 1 or iterations < 1:
        raise ValueError(
            "PageRank needs a damping from 0 to below 1 and at least one iteration"
        )
    transitions = _links(graph, airports, damping)
    ranks = airports.select("node", "even AS rank")
    dst_node = expr("dst AS node")
    new_rank = expr("sum(rank * share + jump) AS rank")
    previous_rank = expr("max(if(jump > 0, rank, NULL)) AS earlier")
    max_relative_change = expr("max(abs(rank - earlier) / rank)")
    for completed in range(0, iterations, _ITERATIONS_PER_CHECKPOINT):
        with small_broadcasts(graph.spark), laid_out(transitions, ranks) as ranks_df:
            for _ in range(min(_ITERATIONS_PER_CHECKPOINT, iterations - completed)):
                ranks_df = (
                    transitions.follow(ranks_df)
                    .groupBy(dst_node)
                    .agg(new_rank, previous_rank)
                )
            updated_ranks = save(
                ranks_df, change=max_relative_change, total=F.sum("rank")
            )
        ranks.discard()
        ranks = updated_ranks
        yield ranks


def _airports(graph: Graph) -> SavedFrame:
    """Return each airport's ``node`` ID, ``out_degree`` and uniform rank 1 / n (``even``)."""
    with graph.sized():
        node_id = monotonically_increasing_id()
        airports = save(degrees(graph.edges, graph.by).withColumn("node", node_id))
        if not graph.by:
            return airports.select("*", f"try_divide(1, {airports.rows}) AS even")
        uniform_ranks = save(
            airports.frame.groupBy(*graph.by).agg(expr("1 / count(*) AS even"))
        )
        return airports.view(lookup_join(airports.frame, uniform_ranks, graph.by))


def _links(graph: Graph, airports: SavedFrame, damping: float) -> Graph:
    """Build ID-encoded edges weighted by rank ``share``, plus a teleportation self-loop per node.

    The self-loops keep every airport in the result, so an iteration is one join and one sum.
    """
    src_nodes = airports.select(*graph.by, "airport AS src", "node", "out_degree")
    dst_nodes = airports.select(*graph.by, "airport AS dst", "node AS receiver")
    with small_broadcasts(graph.spark), graph.sized():
        routes = lookup_join(graph.edges, src_nodes, [*graph.by, "src"])
        routes = lookup_join(routes, dst_nodes, [*graph.by, "dst"]).selectExpr(
            "node AS src",
            "receiver AS dst",
            f"{damping}d / out_degree AS share",
            "0d AS jump",
        )
        self_loops = airports.frame.selectExpr(
            "node AS src",
            "node AS dst",
            "0d AS share",
            f"{1 - damping}d * even AS jump",
        )
        return Graph(routes.unionByName(self_loops), crowds=False)


def _named(ranks: SavedFrame, airports: SavedFrame, graph: Graph) -> DataFrame:
    # Both sides have one row per airport, so a large broadcast offers little benefit.
    with small_broadcasts(graph.spark):
        airport_ranks = airports.frame.join(ranks.hinted, "node")
    return airport_ranks.selectExpr(*graph.by, "airport", "rank AS pagerank")
