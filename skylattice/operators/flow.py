"""Maximum flows and minimum cuts, computed for a batch of source-sink pairs.

Uses a preflow algorithm in the style of Karzanov and Goldberg-Tarjan, run backwards from the
sink. Every edge into the sink starts saturated, which leaves the airports at the start of those
edges with a deficit: their outflow exceeds their inflow. Each phase then

1. runs a breadth-first search (BFS) from the source over the residual graph to assign levels;
2. lets every reachable airport with a deficit pull flow from the previous level, which moves the
   deficit towards the source.

Once no deficit is reachable from the source, its outflow is the maximum flow and the reachable
set is the smallest source side of a minimum cut. A phase augments all shortest paths at once, so
the number of phases does not grow with the flow value. If the first BFS hits its depth limit,
each chain of airports is contracted to a single equivalent edge before solving.

Flows are stored separately from the shared edges, as ``(source, sink, src, dst, flow)`` rows for
the edges that carry flow, each with a reverse row of the opposite sign.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from skylattice.errors import NotSettledError
from skylattice.operators.chains import PLAIN_STEPS, ContractedGraph
from skylattice.operators.edges import ROUTE, residual_edges, drop_self_loops
from skylattice.operators.reach import UNLIMITED_STOPS
from skylattice.plans.checkpoints import SavedFrame, save, save_table
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join, union_all
from skylattice.plans.ordering import with_exclusive_prefix_sum
from skylattice.plans.propagation import STRIDE, laid_out, merge_by, propagate
from skylattice.plans.sizing import sized_for

PAIR = ["source", "sink"]
MAX_PHASES = 10_000

# Detours around saturated edges make a residual BFS somewhat deeper than a regular one.
_LEVELS_PER_CHECKPOINT = STRIDE + STRIDE // 2

# An edge's residual capacity, capped by the supply at its start node.
_AVAILABLE_FLOW = "least(supply, capacity - coalesce(flow, 0))"


@dataclass(frozen=True)
class MaxFlows:
    """Result of ``max_flows``.

    ``source_side`` holds ``(source, sink, node)`` for the airports on the source side of the
    minimum cut. ``solved`` is the raw preflow, defined on the ``contraction`` if there is one.
    """

    solved: SavedFrame
    source_side: DataFrame
    max_phases: int
    contraction: ContractedGraph | None = None

    @cached_property
    def preflow(self) -> SavedFrame:
        """The preflow on the original edges; airports on the sink side may still have a deficit."""
        return self._on_given_edges(self.solved)

    def values(self) -> DataFrame:
        """Return ``(source, sink, max_flow, source_side_size)`` for each pair."""
        source_outflows = self.solved.frame.filter("src = source").selectExpr(
            *PAIR, "flow"
        )
        combined = self.source_side.unionByName(
            source_outflows, allowMissingColumns=True
        )
        return combined.groupBy(*PAIR).agg(
            coalesce(F.sum("flow"), lit(0)).alias("max_flow"),
            count("node").alias("source_side_size"),
        )

    def balanced(self) -> SavedFrame:
        """Return the positive edge flows of a maximum flow that satisfies flow conservation.

        Remaining deficits are resolved from the sink. With all capacities set to 0, the only
        residual edges run against existing flow, so this cancels the flow that had no supply.
        """
        preflow = self.solved.frame
        with sized_for(self.solved.spark, self.solved.rows):
            reverse_graph = Graph(
                preflow.filter("flow < 0")
                .selectExpr(*ROUTE, "0L AS capacity")
                .distinct()
            )
            roots = _init_roots(preflow, "sink")
        flows, _ = _resolve_deficits(
            reverse_graph, roots, self.solved.view(preflow), self.max_phases
        )
        flows = self._on_given_edges(flows)
        return flows.view(flows.frame.filter("flow > 0"))

    def _on_given_edges(self, flows: SavedFrame) -> SavedFrame:
        """Map flows back to the original edges, copying each chain's flow to all of its legs."""
        if not self.contraction:
            return flows
        legs = self.contraction.legs
        chains = self.contraction.chains
        with sized_for(flows.spark, legs.rows + flows.rows):
            non_chain_flows = lookup_join(flows.frame, chains, ROUTE, "left_anti")
            leg_flows = lookup_join(
                legs.frame, _carried(self.contraction, flows), ["chain"]
            )
            return save_table(
                non_chain_flows.unionByName(leg_flows.select(*non_chain_flows.columns))
            )


def max_flows(
    edges: DataFrame, pairs: DataFrame, max_phases: int = MAX_PHASES
) -> MaxFlows:
    """Compute the maximum flow independently for each ``(source, sink)`` in ``pairs``.

    ``edges`` must have a bigint ``capacity``. Pairs with null or equal endpoints are dropped, and
    an unknown code is treated as an isolated airport. Raises ``NotSettledError`` if the flow is
    not proven to be maximum within ``max_phases``.
    """
    graph = Graph(residual_edges(drop_self_loops(edges).filter("capacity > 0")))
    pairs = pairs.select(*PAIR).filter("source != sink")
    with graph.sized():
        roots = _init_roots(pairs, "source")
    flows = _saturate_sink_edges(graph, roots)
    levels = _compute_levels(graph, roots, flows, PLAIN_STEPS)
    if not levels.stats["fresh"]:
        return MaxFlows(
            *_resolve_deficits(graph, roots, flows, max_phases, levels), max_phases
        )

    bottleneck_aggs = [F.min(name).alias(name) for name in ("capacity", "opposite")]
    terminals = roots.frame.select(explode(array(*PAIR)).alias("node"))
    contraction = ContractedGraph(graph, bottleneck_aggs, stops=terminals)
    contracted = Graph(contraction.edges)
    flows, source_side = _resolve_deficits(
        contracted, roots, _saturate_sink_edges(contracted, roots), max_phases
    )
    return MaxFlows(
        flows,
        _expand_side_along_chains(contraction, flows, source_side),
        max_phases,
        contraction,
    )


def _saturate_sink_edges(graph: Graph, roots: SavedFrame) -> SavedFrame:
    with graph.sized():
        sink_edges = graph.follow(
            roots.frame.selectExpr(*PAIR, "sink AS node"), roots.rows
        )
        saturated = sink_edges.selectExpr(*PAIR, *ROUTE, "opposite AS drawn").filter(
            "drawn > 0"
        )
        return save_table(_to_antisymmetric_flows(saturated))


def _carried(contraction: ContractedGraph, flows: SavedFrame) -> SavedFrame:
    """Return ``(source, sink, chain, flow)`` for the chains that carry flow."""
    return save(
        lookup_join(flows.frame, contraction.chains, ROUTE).select(
            *PAIR, "chain", "flow"
        )
    )


def _expand_side_along_chains(
    contraction: ContractedGraph, flows: SavedFrame, source_side: DataFrame
) -> DataFrame:
    """Extend ``source_side`` along each chain that starts in it, up to the first saturated leg."""
    legs = contraction.legs
    chains = contraction.chains
    with sized_for(flows.spark, contraction.edges.rows + legs.rows + flows.rows):
        reached_chains = lookup_join(
            source_side, chains.select("src AS node", "chain"), ["node"]
        )
        reached_chains = save(
            reached_chains.join(
                _carried(contraction, flows).hinted, [*PAIR, "chain"], "left"
            )
        )
        paths = lookup_join(legs.frame, reached_chains, ["chain"])
        first_saturated = expr(
            "max(if(capacity <= coalesce(flow, 0), left, -1)) AS full"
        )
        paths = lookup_join(
            paths,
            save(paths.groupBy(*PAIR, "chain").agg(first_saturated)),
            [*PAIR, "chain"],
        )
        chain_nodes = paths.filter("left > full").selectExpr(*PAIR, "dst AS node")
        return save(source_side.unionByName(chain_nodes).distinct()).frame


def _resolve_deficits(
    graph: Graph,
    roots: SavedFrame,
    flows: SavedFrame,
    max_phases: int,
    levels: SavedFrame | None = None,
) -> tuple[SavedFrame, DataFrame]:
    """Resolve deficits from each pair's root and return the flows and the nodes still reachable.

    Pass ``levels`` to reuse precomputed BFS levels for the first phase.
    """
    converged_levels = []
    for phase in range(max_phases):
        if phase or levels is None:
            levels = _compute_levels(graph, roots, flows)
        with sized_for(graph.spark, levels.rows + flows.rows):
            deficits = _compute_deficits(flows, levels)
            if not deficits.rows:
                return flows, union_all([*converged_levels, levels.frame]).select(
                    *PAIR, "node"
                )
            if roots.rows > 1:
                roots = save(
                    roots.frame.join(deficits.frame.select(*PAIR).distinct(), PAIR)
                )
                converged_levels.append(
                    lookup_join(levels.frame, roots, PAIR, "left_anti")
                )
                levels = levels.view(
                    lookup_join(levels.frame, roots, PAIR, "left_semi")
                )
        if phase == 0 and levels.small and not graph.table.small:
            # The reachable set only shrinks, and its subgraph may be small enough to broadcast.
            graph = graph.leaving(levels.frame.select("node").distinct())
        suppliers = _build_supplier_graph(
            graph, levels, flows, roots.rows, deficits.stats["deepest"], phase
        )
        previous_flows = flows
        flows = _propagate_deficits(suppliers, deficits, flows)
        for checkpoint in (previous_flows, suppliers.table, deficits, levels):
            checkpoint.discard()
    raise NotSettledError(
        f"The flow is not known to be the greatest after {max_phases} phases"
    )


def _init_roots(pairs: DataFrame, root_col: str) -> SavedFrame:
    initial_exprs = [
        f"{root_col} AS node",
        "0 AS level",
        f"{UNLIMITED_STOPS}L AS supply",
    ]
    return save(pairs.selectExpr(*PAIR, *initial_exprs).distinct())


def _compute_levels(
    graph: Graph, roots: SavedFrame, flows: SavedFrame, max_steps: float = inf
) -> SavedFrame:
    """Compute each reachable node's BFS ``level`` and ``supply`` (max inflow from the previous level)."""
    supply_expr = f"sum(if(dst IS NULL, 0, {_AVAILABLE_FLOW}))"
    combine = merge_by(
        graph,
        PAIR,
        "min(if(dst IS NULL, level, level + 1)) AS level",
        f"coalesce(max(if(dst IS NULL, supply, NULL)), {supply_expr}) AS supply",
        "every(dst IS NOT NULL) AS fresh",
    )
    is_traversable = expr(f"dst IS NULL OR {_AVAILABLE_FLOW} > 0")

    def merge(messages: DataFrame) -> DataFrame:
        return combine(
            lookup_join(messages, flows, [*PAIR, *ROUTE], "left").filter(is_traversable)
        )

    stride = _LEVELS_PER_CHECKPOINT if flows.small else 1
    return propagate(graph, roots, merge, PAIR, max_steps, stride=stride)


def _compute_deficits(flows: SavedFrame, levels: SavedFrame) -> SavedFrame:
    """Return the reachable nodes with a deficit, with outflow minus inflow as ``wanted``."""
    balances = flows.frame.groupBy(*PAIR, expr("src AS node")).agg(
        expr("sum(flow) AS wanted")
    )
    deficits = balances.filter("wanted > 0 AND node != source")
    return save(deficits.join(levels.frame, [*PAIR, "node"]), deepest=F.max("level"))


def _build_supplier_graph(
    graph: Graph,
    levels: SavedFrame,
    flows: SavedFrame,
    num_pairs: int,
    max_level: int,
    phase: int,
) -> Graph:
    """Build edges from each node to its suppliers in the previous level, ranked by available flow.

    ``ahead`` is the total flow available from higher-ranked suppliers. Ties are broken by a hash
    salted with the phase, so that airports with a deficit do not all pick the same supplier.
    """
    targets = levels.select(*PAIR, "node AS dst", "level - 1 AS level")
    order_by = [desc("offered"), xxhash64(*ROUTE, lit(phase)), "dst"]
    with laid_out(graph, levels, PAIR, num_pairs) as nodes:
        edges = graph.follow(nodes.filter(col("level") < max_level), num_pairs)
        edges = lookup_join(edges, targets, [*PAIR, "dst", "level"], "left_semi")
        edges = (
            lookup_join(edges, flows, [*PAIR, *ROUTE], "left")
            .selectExpr(
                *PAIR, "dst AS src", "src AS dst", f"{_AVAILABLE_FLOW} AS offered"
            )
            .filter("offered > 0")
        )
        keys = [*PAIR, "src"]
        max_group_rows = graph.table.rows
        ranked = with_exclusive_prefix_sum(
            edges, "ahead", col("offered"), keys, order_by, max_group_rows
        )
        return Graph(
            save_table(ranked) if max_level > _LEVELS_PER_CHECKPOINT else ranked, PAIR
        )


def _propagate_deficits(
    suppliers: Graph, deficits: SavedFrame, flows: SavedFrame
) -> SavedFrame:
    """Propagate deficits towards the root and add the flow pulled over each edge to ``flows``.

    Whenever a node's total demand (``wanted``) exceeds what it has already requested (``asked``),
    each supplier's demand grows by its share of the difference.
    """
    requested = "sum(if(dst IS NULL, wanted, 0))"
    delta = f"sum(if(dst IS NULL, 0, {_share('wanted')} - {_share('asked')}))"
    merge = merge_by(
        suppliers,
        [],
        f"{requested} + {delta} AS wanted",
        f"{requested} AS asked",
        f"{delta} > 0 AS fresh",
    )
    demand = deficits.select("*", "0L AS asked")
    steps = deficits.stats["deepest"] - 1
    if steps:
        demand = propagate(suppliers, demand, merge, steps=steps)
    with sized_for(flows.spark, flows.rows + suppliers.table.rows):
        allocations = suppliers.follow(demand.frame).withColumn(
            "drawn", expr(_share("wanted"))
        )
        combined = flows.frame.unionByName(
            _to_antisymmetric_flows(allocations.filter("drawn > 0"))
        )
        net_flows = combined.groupBy(*PAIR, *ROUTE).agg(expr("sum(flow) AS flow"))
        return save_table(net_flows.filter("flow != 0"))


def _share(amount_col: str) -> str:
    """Return SQL for one supplier's share of ``amount_col``, allocated greedily in rank order."""
    return f"greatest(0L, least(offered, {amount_col} - ahead))"


def _to_antisymmetric_flows(allocations: DataFrame) -> DataFrame:
    """Convert each amount ``drawn`` by ``src`` from ``dst`` to a flow row and its negated reverse."""
    stack_expr = "stack(2, dst, src, drawn, src, dst, -drawn) AS (src, dst, flow)"
    return allocations.selectExpr(*PAIR, stack_expr)
