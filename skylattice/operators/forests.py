"""Spanning forests and subtree queries, in a number of passes that does not grow with depth."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    min_by,
    struct,
    when,
)

from skylattice.operators.components import Components, with_endpoint_values
from skylattice.operators.edges import ROUTE, to_undirected
from skylattice.plans.checkpoints import SavedFrame, save, save_table
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import with_row_number
from skylattice.plans.pointers import follow_pointers
from skylattice.plans.sizing import sized_for


@dataclass(frozen=True)
class SpanningForest:
    """The forest's ``links`` and, per round, a mapping from each component to its merged ``label``."""

    links: SavedFrame
    mergers: Sequence[SavedFrame]

    def components(self) -> Components:
        """Return the graph's connected components, one per tree."""
        labels = self.mergers[0].frame
        for label_map in self.mergers[1:]:
            new_labels = label_map.select("node AS label", "label AS later")
            joined = lookup_join(labels, new_labels, ["label"], "left")
            labels = joined.selectExpr("node", "coalesce(later, label) AS label")
        return Components(labels)


def minimum_spanning_forest(
    links: DataFrame, weight_cols: Sequence[str] = ()
) -> SpanningForest:
    """Compute the minimum spanning forest of ``links``, which must be distinct with ``src < dst``.

    Links are ordered by ``weight_cols`` and then by their endpoints. Uses Boruvka's algorithm: in
    each round, every component selects its minimum link to another component and the linked
    components are merged, which at least halves their number.
    """
    cross_links = save_table(
        links.select(*ROUTE, struct(*weight_cols, *ROUTE).alias("link"))
    )
    forest_links, label_maps = [], []
    while cross_links.rows or not label_maps:
        with sized_for(cross_links.spark, cross_links.rows):
            arcs = cross_links.frame.selectExpr(
                "link", "stack(2, src, dst, dst, src) AS (item, next)"
            )
            min_links = arcs.groupBy("item").agg(
                F.min(struct("link", "next")).alias("first")
            )
            # When two components select the same link, the lower label becomes the merged label.
            is_mutual = count("*").over(Window.partitionBy("first.link")) == 2
            parent = when(
                ~is_mutual | (col("item") > col("first.next")), col("first.next")
            )
            pointers = save(
                min_links.select("item", "first.link", parent.alias("next"))
            )
            forest_links.append(
                pointers.view(pointers.frame.dropna(subset="next").select("link.*"))
            )
            label_maps.append(
                follow_pointers(pointers).select("item AS node", "anchor AS label")
            )
            labeled = with_endpoint_values(Graph(cross_links), label_maps[-1], "label")
            contracted = to_undirected(
                labeled.selectExpr("src_label AS src", "dst_label AS dst", "link")
            )
            remaining = save_table(
                contracted.groupBy(*ROUTE).agg(F.min("link").alias("link"))
            )
        cross_links.discard()
        cross_links = remaining
    return SpanningForest(forest_links[0].plus(forest_links[1:]), label_maps)


def backbone(edges: DataFrame) -> DataFrame:
    """Return the minimum spanning forest as ``(airport_a, airport_b, distance, component)``.

    ``edges`` must have a ``length``; a link's distance is the minimum over its two directions. Ties
    are broken in favor of lower airport codes.
    """
    links = to_undirected(edges).groupBy(*ROUTE).agg(F.min("length").alias("distance"))
    forest = minimum_spanning_forest(links, ["distance"])
    with sized_for(forest.links.spark, forest.links.rows):
        membership = save(
            forest.components().membership().selectExpr("airport AS src", "component")
        )
    return lookup_join(forest.links.frame, membership, ["src"]).selectExpr(
        "src AS airport_a", "dst AS airport_b", "distance", "component"
    )


class EulerTour:
    """An Euler tour of each tree in a forest, traversing every link once in each direction.

    The tour starts at the root, which is the lowest node and serves as the ``tree`` ID. ``nodes``
    has one row per non-root node, with its ``parent`` and its ``enter`` and ``leave`` steps. Nodes
    are entered in preorder, and a node's descendants are exactly those entered between its steps.
    """

    def __init__(self, links: SavedFrame):
        arcs = links.frame.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        with sized_for(links.spark, 2 * links.rows):
            arcs = save(with_row_number(arcs, "arc", [], ROUTE, 2 * links.rows))
            ranks = follow_pointers(_predecessors(arcs)).select(
                "item AS arc", "anchor", "steps"
            )
            roots = save(arcs.frame.join(ranks.frame.filter("steps = 0"), "arc"))
            tour = lookup_join(
                arcs.frame.join(ranks.hinted, "arc"),
                roots.select("anchor", "src tree"),
                ["anchor"],
            )
            nodes = tour.groupBy("tree", least(*ROUTE), greatest(*ROUTE)).agg(
                min_by("dst", "steps").alias("node"),
                min_by("src", "steps").alias("parent"),
                F.min("steps").alias("enter"),
                F.max("steps").alias("leave"),
            )
            columns = ["tree", "node", "parent", "enter", "leave"]
            self.nodes = save(
                nodes.select(*columns), last=expr("coalesce(max(leave), 0)")
            )

    def subtree_extremes(self, values: DataFrame) -> DataFrame:
        """Return the minimum and maximum value in each subtree as ``(node, low, high)``.

        ``values`` holds ``(tree, enter, value)`` rows; subtrees without any are omitted. As in a
        segment tree, values are pre-aggregated over aligned segments of 1, 2, 4, ... steps. A
        subtree is a range of steps, which decomposes into at most two segments per level.
        """
        segment_keys = ["tree", "level", "run"]
        min_max_aggs = [F.min("low").alias("low"), F.max("high").alias("high")]
        point_values = values.selectExpr(
            "tree", "enter", "value AS low", "value AS high"
        )
        all_levels = (
            f"explode(sequence(0, {self.nodes.stats['last'].bit_length()})) AS level"
        )
        exploded = (
            point_values.groupBy("tree", "enter")
            .agg(*min_max_aggs)
            .selectExpr("*", all_levels)
        )
        segments = exploded.withColumn("run", expr("shiftright(enter, level)")).groupBy(
            *segment_keys
        )

        query_levels = "explode(sequence(0, length(bin(leave - enter)) - 1)) AS level"
        ranges = self.nodes.frame.selectExpr("*", query_levels).selectExpr(
            "*",
            "shiftright(enter - 1, level) + 1 AS start",
            "shiftright(leave, level) AS stop",
        )
        # Only unpaired boundary segments are needed; the next level covers the rest of the range.
        boundary_expr = (
            "stack(2, if(start % 2 = 1, start, NULL), if(stop % 2 = 1, stop - 1, NULL))"
        )
        queries = ranges.filter("start < stop").selectExpr(
            "node", *segment_keys[:2], f"{boundary_expr} AS run"
        )
        return (
            lookup_join(
                queries.dropna(), save(segments.agg(*min_max_aggs)), segment_keys
            )
            .groupBy("node")
            .agg(*min_max_aggs)
        )


def _predecessors(arcs: SavedFrame) -> SavedFrame:
    """Find each arc's predecessor: after arriving from a neighbor, the tour visits the next higher one."""
    bound_aggs = [F.min("arc").alias("lowest"), F.max("arc").alias("highest")]
    with_bounds = lookup_join(
        arcs.frame, arcs.view(arcs.frame.groupBy("src").agg(*bound_aggs)), ["src"]
    )
    successors = with_bounds.selectExpr(
        *ROUTE, "if(arc = highest, lowest, arc + 1) AS item"
    )
    incoming_arcs = arcs.select("dst AS src", "src AS dst", "arc AS next")
    return save(successors.join(incoming_arcs.hinted, ROUTE).drop(*ROUTE))
