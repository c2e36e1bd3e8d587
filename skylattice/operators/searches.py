"""Multi-source searches, batched into blocks to limit the (source, node) pairs stored at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from copy import copy
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from skylattice.operators.paths import (
    count_descendants,
    save_trees,
    shortest_distances,
    build_shortest_path_trees,
)
from skylattice.operators.regions import Regions, find_regions
from skylattice.operators.sketches import estimate_reach
from skylattice.plans.checkpoints import (
    SavedFrame,
    discarding,
    save,
    save_results,
    save_table,
)
from skylattice.plans.graph import Graph
from skylattice.plans.ordering import with_exclusive_prefix_sum
from skylattice.plans.sizing import task_rows

# Approximate number of tasks per core in each block.
_WAVES = 8
_PAIR_BYTES = 56


class SearchBlock:
    """Shortest-path searches for a batch of ``sources``, with each stage computed lazily."""

    def __init__(
        self, graph: Graph, sources: DataFrame | SavedFrame, pairs: int, length: str
    ):
        self.graph = graph
        self._sources = sources
        self._pairs = pairs
        self._length = length

    @cached_property
    def distances(self) -> SavedFrame:
        """Shortest distances as ``(source, node, distance)``."""
        return shortest_distances(
            self.graph, self._sources, self._length, expected=self._pairs
        )

    @cached_property
    def trees(self) -> SavedFrame:
        """Shortest-path trees as ``(source, node, distance, previous)``."""
        return build_shortest_path_trees(self.graph, self.distances)

    @cached_property
    def descendants(self) -> DataFrame:
        """Nonzero descendant counts as ``(source, node, previous, descendants)``."""
        return count_descendants(self.graph, self.trees)


class PrecomputedBlock(SearchBlock):
    """A block backed by precomputed shortest-path trees."""

    def __init__(self, graph: Graph, trees: DataFrame):
        self.graph = graph
        self._known = trees

    @cached_property
    def distances(self) -> SavedFrame:
        return self.trees.select("source", "node", "distance")

    @cached_property
    def trees(self) -> SavedFrame:
        return save_trees(self._known)


class RegionBlock(SearchBlock):
    """A single block for all sources. Rows are streamed, so ``pairs`` is only an upper bound."""

    def __init__(self, graph: Graph, regions: Regions, pairs: int, length: str):
        super().__init__(graph, regions.sources, pairs, length)
        self.regions = regions

    @cached_property
    def distances(self) -> SavedFrame:
        return self._trips()

    @cached_property
    def trees(self) -> SavedFrame:
        return self._trips("previous")

    @cached_property
    def descendants(self) -> DataFrame:
        counts_df = self._trips("previous", "descendants").frame
        return counts_df.filter("descendants > 0").drop("distance")

    def _trips(self, *columns: str) -> SavedFrame:
        trips = self.regions.trips(*columns, length=self._length)
        return SavedFrame(trips, self._pairs, self._pairs * _PAIR_BYTES)


def plan_blocks(
    graph: Graph, sources: SavedFrame, nodes: int, length: str = "length"
) -> list[SearchBlock]:
    """Split ``sources`` into search blocks. ``nodes`` is the graph's node count.

    Sources that can be grouped into regions need only one block. Otherwise, blocks and their tasks
    are sized by the number of (source, node) pairs. That number is estimated with sketches unless
    the worst case already fits in one block.
    """
    num_pairs = sources.rows * nodes
    if regions := find_regions(graph, sources):
        return [RegionBlock(graph, regions, num_pairs, length)]
    if block_count(graph.spark, num_pairs) > 1:
        with discarding():
            reach_df = estimate_reach(graph).withColumnRenamed("node", "source")
            num_pairs = (
                reach_df.join(sources.hinted, "source").agg(F.sum("reach")).first()[0]
                or 0
            )
    num_blocks = block_count(graph.spark, num_pairs)
    batches = (
        [sources] if num_blocks == 1 else split_by_source(sources.frame, num_blocks)
    )
    return [
        SearchBlock(graph, batch, num_pairs // num_blocks, length) for batch in batches
    ]


def block_count(spark: SparkSession, pairs: int) -> int:
    """Return the number of blocks needed for the given number of pairs."""
    return max(
        1,
        ceil(
            pairs / (task_rows(spark) * spark.sparkContext.defaultParallelism * _WAVES)
        ),
    )


def split_by_source(rows: DataFrame, count: int) -> Iterator[DataFrame]:
    """Split ``rows`` into ``count`` DataFrames by the hash of ``source``."""
    return (
        rows.filter(f"pmod(xxhash64(source), {count}) = {bucket}")
        for bucket in range(count)
    )


def reduce_blocks(
    blocks: list[SearchBlock], *reducers: Callable[[SearchBlock], DataFrame]
) -> list[DataFrame]:
    """Return each reducer's combined output over all blocks, freeing each block before the next."""
    if len(blocks) == 1:
        return [reducer(blocks[0]) for reducer in reducers]
    blocks[0].graph.prepare()
    # Use copies so the original blocks don't cache deleted checkpoints and can be reduced again.
    results = [
        save_results(reducer(block) for reducer in reducers)
        for block in map(copy, blocks)
    ]
    return [_read_saved_tables(tables) for tables in zip(*results)]


def search_in_blocks(
    sources: DataFrame,
    search: Callable[[SavedFrame], DataFrame],
    graph: Graph | None = None,
) -> DataFrame:
    """Run ``search`` on ``sources`` one block at a time and return the combined results.

    The ``reach`` column is an upper bound on the rows in a source's search, and each block exposes
    its total in ``stats``. Blocks are ordered by the remaining columns, and each is freed before
    the next starts. Pass ``graph`` if all blocks traverse the same graph.
    """
    total_reach = expr("coalesce(sum(reach), 0)")
    saved = save(sources, reach=total_reach)
    num_blocks = block_count(saved.spark, saved.stats["reach"])
    if num_blocks == 1:
        return search(saved)
    if graph:
        graph.prepare()
    order_by = [name for name in sources.columns if name != "reach"]
    df = with_exclusive_prefix_sum(
        saved.frame, "_before", col("reach"), [], order_by, saved.rows
    )
    block_expr = f"_before div {ceil(saved.stats['reach'] / num_blocks)} AS _block"
    df = save_table(df.selectExpr(*sources.columns, block_expr)).frame
    results = []
    for block_id in range(num_blocks):
        batch = save(
            df.filter(col("_block") == block_id).drop("_block"), reach=total_reach
        )
        results += save_results(map(search, [batch] if batch.rows else []))
    return _read_saved_tables(results)


def _read_saved_tables(tables: Sequence[SavedFrame]) -> DataFrame:
    reader = tables[0].spark.read.schema(tables[0].frame.schema)
    return reader.parquet(*(path for table in tables for path in table.folders))
