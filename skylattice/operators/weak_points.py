"""Articulation points (critical airports) and bridges (critical links) of the undirected network.

Both are found together with the Tarjan-Vishkin algorithm (1985). It takes any spanning forest,
numbers its nodes in preorder, and finds the lowest and highest number reachable from each subtree
through a non-tree edge. These values determine which tree edges lie on a common cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from skylattice.operators.components import weak_components
from skylattice.operators.edges import ROUTE, to_undirected
from skylattice.operators.forests import EulerTour, minimum_spanning_forest
from skylattice.plans.checkpoints import save
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join, union_all

# Sentinel positions that make a root's interval enclose the entire Euler tour.
_ROOT_STEPS = {"enter": -1, "leave": 2**62}


class WeakPoints:
    """Articulation points and bridges of ``edges``, ignoring duplicate edges and self-loops."""

    def __init__(self, edges: DataFrame):
        self._graph = Graph(to_undirected(edges.select(*ROUTE)).distinct())
        forest = minimum_spanning_forest(self._graph.edges).links
        self._tour = EulerTour(forest)
        with self._graph.sized():
            non_tree_edges = self._graph.edges.join(forest.hinted, ROUTE, "left_anti")
            self._others = save(
                self._with_steps(self._with_steps(non_tree_edges, "src"), "dst")
            ).frame
            neighbor_positions = self._others.selectExpr(
                "coalesce(src_tree, dst_tree) AS tree",
                "stack(2, src_enter, dst_enter, dst_enter, src_enter) AS (enter, value)",
            )
            low_high_df = self._tour.subtree_extremes(
                neighbor_positions.filter("enter >= 0")
            )
            nodes = self._tour.nodes.frame.selectExpr(
                "*", "(leave - enter + 1) div 2 AS size"
            )
            self._nodes = save(nodes.join(low_high_df, "node", "left")).frame
            component_size = (count("*") + 1).alias("component_size")
            self._trees = save(self._nodes.groupBy("tree").agg(component_size))

    def airports(self) -> DataFrame:
        """Return ``(airport, component, component_size, pieces, cut_off)`` per articulation point.

        ``pieces`` is the number of parts its component splits into when the airport is removed.
        ``cut_off`` counts the airports in those parts, excluding a single largest part.
        """
        block_labels = weak_components(self._on_common_cycles()).labels
        with self._graph.sized():
            block_labels = save(block_labels)
            children = self._nodes.join(block_labels.hinted, "node").groupBy(
                "tree", "parent", "label"
            )
            sizes = children.agg(F.sum("size").alias("size"))
            parent_labels = block_labels.select("node AS parent", "label AS upward")
            # Children in the biconnected component of the airport's parent edge stay connected.
            detached_df = lookup_join(sizes, parent_labels, ["parent"], "left").filter(
                "NOT label <=> upward"
            )
            totals_df = detached_df.groupBy("tree", "parent").agg(
                *map(
                    expr,
                    ["count(*) AS loose", "sum(size) AS total", "max(size) AS largest"],
                )
            )
            totals_df = lookup_join(totals_df, self._trees, ["tree"])
        candidates_df = totals_df.withColumn(
            "rest", expr("component_size - 1 - total")
        ).selectExpr(
            "parent AS airport",
            "tree AS component",
            "component_size",
            "loose + int(rest > 0) AS pieces",
            "total + rest - greatest(largest, rest) AS cut_off",
        )
        return candidates_df.filter("pieces > 1")

    def links(self) -> DataFrame:
        """Return ``(airport_a, airport_b, component, component_size, cut_off)`` per bridge.

        Removing a bridge splits its component in two. ``cut_off`` is the size of the smaller part.
        """
        bridges = self._nodes.filter("low IS NULL OR (low >= enter AND high < leave)")
        return lookup_join(bridges, self._trees, ["tree"]).selectExpr(
            "least(node, parent) AS airport_a",
            "greatest(node, parent) AS airport_b",
            "tree AS component",
            "component_size",
            "least(size, component_size - size) AS cut_off",
        )

    def _on_common_cycles(self) -> DataFrame:
        """Build the auxiliary graph connecting the tree edges of each biconnected component.

        Each tree edge is identified by its child node.
        """
        cross_edges = self._others.filter(
            "src_leave < dst_enter OR dst_leave < src_enter"
        )
        exits_parent_subtree = "low < parent_enter OR high > parent_leave"
        parent_edges = self._with_steps(self._nodes, "parent").selectExpr(
            "node AS src", f"if({exits_parent_subtree}, parent, node) AS dst"
        )
        return union_all([cross_edges.select(*ROUTE), parent_edges])

    def _with_steps(self, df: DataFrame, column: str) -> DataFrame:
        aliases = (f"{name} AS {column}_{name}" for name in ("tree", *_ROOT_STEPS))
        joined_df = lookup_join(
            df, self._tour.nodes.select(f"node {column}", *aliases), [column], "left"
        )
        return joined_df.fillna(
            {f"{column}_{name}": step for name, step in _ROOT_STEPS.items()}
        )
