"""Weakly and strongly connected components of the airport graph.

Each airport is assigned a unique pseudo-random label, and minimum labels propagate along edges.
Randomizing the labels makes convergence speed independent of the order of airport codes along a
chain. Each resulting component is identified by its lowest airport code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from skylattice.operators.chains import relax_far
from skylattice.operators.edges import symmetrize_edges, drop_self_loops
from skylattice.plans.checkpoints import SavedFrame, save, save_table
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join, union_all
from skylattice.plans.propagation import STRIDE, relax
from skylattice.plans.sizing import tasks_for

# A graph too large to broadcast is contracted after this many iterations, so that it shrinks early.
_SHUFFLED_STEPS = 2


@dataclass(frozen=True)
class Components:
    """``labels`` holds one row per ``node``; nodes in the same component share a ``label``."""

    labels: DataFrame
    by: Sequence[str] = ()

    def sizes(self) -> DataFrame:
        """Return ``(component, component_size)``, one row per component."""
        return self._named().drop("label")

    def membership(self) -> DataFrame:
        """Return ``(airport, component, component_size)``, one row per airport."""
        members = lookup_join(self.labels, save(self._named()), [*self.by, "label"])
        return members.selectExpr(
            *self.by, "node AS airport", "component", "component_size"
        )

    def _named(self) -> DataFrame:
        return self.labels.groupBy(*self.by, "label").agg(
            F.min("node").alias("component"), count("*").alias("component_size")
        )


def weak_components(edges: DataFrame, by: Sequence[str] = ()) -> Components:
    """Find the weakly connected components of ``edges``, which may contain duplicates.

    An airport with only a self-loop forms its own component. After a few propagation steps,
    airports with the same label are contracted to a single node and the smaller graph is solved
    recursively, so the work grows logarithmically with chain length.
    """
    symmetric_edges = save(symmetrize_edges(edges, by))
    num_partitions = max(
        symmetric_edges.spark.sparkContext.defaultParallelism,
        tasks_for(symmetric_edges.spark, symmetric_edges.rows),
    )
    graph = Graph(
        symmetric_edges.view(symmetric_edges.frame.coalesce(num_partitions)), by
    )
    return Components(_propagate_min_labels(graph, _assign_random_labels(graph)), by)


def strong_components(graph: Graph) -> Components:
    """Find the strongly connected components, in which every airport can reach every other.

    Each airport receives its minimum upstream and downstream labels. If they match, it belongs to
    the same component as the airport the label came from. Airports that differ in either label
    cannot share a component, so edges between them are dropped and the process repeats on the
    remaining subgraph.
    """
    labels = _assign_random_labels(graph)
    assignments = [labels.frame.withColumn("settled", lit(False))]
    remaining = graph.view(drop_self_loops(graph.edges.select(*graph.by, "src", "dst")))
    while remaining.table.rows:
        min_labels = _propagate_min_labels_bidirectional(remaining, labels)
        is_resolved = col("marks.upstream") == col("marks.downstream")
        assignments.append(
            min_labels.frame.filter(is_resolved).selectExpr(
                *graph.by, "node", "marks.upstream AS label", "true AS settled"
            )
        )
        with remaining.sized():
            edges = with_endpoint_values(
                remaining,
                min_labels.view(min_labels.frame.filter(~is_resolved)),
                "marks",
            )
            edges = edges.filter("src_marks = dst_marks").drop("src_marks", "dst_marks")
            remaining = Graph(save_table(edges), graph.by)
    final_label = max_by("label", "settled").alias("label")
    return Components(
        save(union_all(assignments).groupBy(*graph.by, "node").agg(final_label)).frame,
        graph.by,
    )


def with_endpoint_values(
    graph: Graph, node_values: SavedFrame, column: str
) -> DataFrame:
    """Join ``column`` onto both endpoints of each edge, as ``src_<column>`` and ``dst_<column>``.

    Edges with an endpoint missing from ``node_values`` are dropped.
    """
    edges = graph.edges
    for endpoint in ("src", "dst"):
        lookup = node_values.select(
            *graph.by, f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"
        )
        edges = lookup_join(edges, lookup, [*graph.by, endpoint])
    return edges


def _assign_random_labels(graph: Graph) -> SavedFrame:
    # xxhash64 is one-to-one on a single bigint, so the hashed IDs stay unique.
    label = xxhash64(monotonically_increasing_id())
    with graph.sized():
        return save(graph.nodes().withColumn("label", label))


def _propagate_min_labels(graph: Graph, seeds: SavedFrame) -> DataFrame:
    steps = STRIDE if graph.table.small else _SHUFFLED_STEPS
    labels = relax(graph, seeds, "label", across="label", steps=steps)
    if not labels.stats["fresh"]:
        return labels.frame
    with graph.sized():
        labelled_edges = with_endpoint_values(
            graph.view(graph.edges.filter("src < dst")), labels, "label"
        )
        cross_edges = drop_self_loops(
            labelled_edges.selectExpr(*graph.by, "src_label AS src", "dst_label AS dst")
        )
        contracted = Graph(
            save_table(symmetrize_edges(cross_edges, graph.by)), graph.by
        )
    if not contracted.table.rows:
        return labels.frame
    with contracted.sized():
        contracted_seeds = save(contracted.nodes().withColumn("label", col("node")))
        merged = _propagate_min_labels(contracted, contracted_seeds)
        merged = save(merged.selectExpr(*graph.by, "node AS label", "label AS merged"))
    relabelled = lookup_join(labels.frame, merged, [*graph.by, "label"], "left")
    return relabelled.selectExpr(*graph.by, "node", "coalesce(merged, label) AS label")


def _propagate_min_labels_bidirectional(graph: Graph, labels: SavedFrame) -> SavedFrame:
    """Return ``marks``: each node's minimum ``upstream`` and ``downstream`` label, including its own."""
    keys = [*graph.by, "node"]
    with graph.sized():
        directions = "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)"
        bidirectional = Graph(
            graph.edges.selectExpr(*graph.by, directions), [*graph.by, "forward"]
        )
        active_labels = labels.frame.join(graph.nodes(), keys, "left_semi")
        seeds = save(
            active_labels.selectExpr("*", "explode(array(true, false)) AS forward")
        )
        propagated = relax_far(bidirectional, seeds, "label", across="label")
        min_labels = struct(
            expr("min(label) FILTER (WHERE forward) AS upstream"),
            expr("min(label) FILTER (WHERE NOT forward) AS downstream"),
        )
        return save(propagated.frame.groupBy(*keys).agg(min_labels.alias("marks")))
