"""All-pairs shortest paths between airports, shared by the path-based metrics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, size

from skylattice.operators.numbering import IndexedGraph
from skylattice.operators.paths import (
    shortest_distances,
    build_path_prefixes,
    with_paths,
)
from skylattice.operators.searches import (
    SearchBlock,
    PrecomputedBlock,
    RegionBlock,
    block_count,
    split_by_source,
    plan_blocks,
    reduce_blocks,
)
from skylattice.plans.checkpoints import SavedFrame
from skylattice.plans.graph import Graph
from skylattice.plans.sizing import tasks_for


class Trips:
    """One shortest path per connected ordered pair of airports.

    Searches run on integer airport IDs, one block of sources at a time. To skip them, pass a saved
    ``paths`` result for the same graph as ``known_paths``. If ``via`` is set, sources are limited
    to airports that can reach it, which is sufficient to compute that airport's metrics.
    """

    def __init__(
        self, graph: Graph, known_paths: DataFrame | None = None, via: str | None = None
    ):
        self.graph = graph
        self.numbering = IndexedGraph(graph)
        self._known_paths = known_paths
        self._via = via

    @property
    def airport_count(self) -> int:
        """The number of airports in the graph."""
        return self.numbering.ids.rows

    def reduce(self, *reducers: Callable[[SearchBlock], DataFrame]) -> list[DataFrame]:
        """Run the searches once and return each reducer's combined output over all blocks."""
        graph = self.numbering.graph
        if self._known_paths is None:
            return reduce_blocks(
                plan_blocks(graph, self._sources(), self.airport_count), *reducers
            )
        trees = self._known_paths.filter(size("path") > 0).selectExpr(
            "src AS source",
            "dst AS node",
            "distance",
            "try_element_at(path, -2) AS previous",
        )
        batches = split_by_source(
            trees, block_count(graph.spark, self._known_paths.count())
        )
        encoded_dfs = (
            self.numbering.encode(df, "source", "node", "previous") for df in batches
        )
        return reduce_blocks(
            [PrecomputedBlock(graph, df) for df in encoded_dfs], *reducers
        )

    def paths(self, include_unreachable: bool = False) -> DataFrame:
        """Return shortest paths as ``(src, dst, distance, path)``, using airport codes.

        With ``include_unreachable``, unreachable pairs are included with infinite distance and an
        empty path, giving n * n rows for n airports.
        """
        [paths] = self.reduce(self._spelled_paths)
        if not include_unreachable:
            return paths
        return (
            self._all_pairs()
            .join(paths, ["src", "dst"], "left")
            .withColumns(
                {
                    "distance": coalesce("distance", lit(float("inf"))),
                    "path": coalesce("path", array()),
                }
            )
        )

    def _spelled_paths(self, block: SearchBlock) -> DataFrame:
        if isinstance(block, RegionBlock):
            sources = self.numbering.decode(block.regions.sources, "source")
            edges = self.numbering.decode(block.regions.edges, "src", "dst")
            paths = replace(block.regions, sources=sources, edges=edges).trips("path")
            return paths.toDF("src", "dst", "distance", "path")
        decoded_df = self.numbering.decode(
            block.trees.frame.withColumn("dst", col("node")), "dst"
        )
        prefixes = build_path_prefixes(
            block.graph, replace(block.trees, frame=decoded_df), code="dst"
        )
        paths = self.numbering.decode(
            with_paths(block.graph, decoded_df, prefixes, code="dst"), "source"
        )
        return paths.select(col("source").alias("src"), "dst", "distance", "path")

    def _sources(self) -> SavedFrame:
        if self._via is None:
            return self.numbering.all_sources()
        via_df = self.numbering.ids.frame.filter(col("code") == self._via).selectExpr(
            "id AS source"
        )
        with self.numbering.graph.reversed().looping() as reversed_graph:
            upstream = shortest_distances(reversed_graph, via_df, length="1")
        return upstream.select("node AS source")

    def _all_pairs(self) -> DataFrame:
        """Generate all n * n airport pairs from a range so they are evenly partitioned."""
        spark = self.graph.spark
        num_airports = self.airport_count
        pair_ids = spark.range(
            num_airports**2, numPartitions=tasks_for(spark, num_airports**2)
        )
        pairs = pair_ids.selectExpr(
            f"id div {num_airports} + 1 AS src", f"id % {num_airports} + 1 AS dst"
        )
        return self.numbering.decode(pairs, "src", "dst")
