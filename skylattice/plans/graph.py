"""An edge table that is materialized once for repeated traversal."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, expr, xxhash64

from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.joins import (
    explode_salt_buckets,
    find_hot_keys,
    salt_bucket,
    salted_join,
    with_salt_bucket_count,
)
from skylattice.plans.sizing import (
    group_limit,
    settings,
    sized_for,
    small_broadcasts,
    task_rows,
    tasks_for,
)


class Graph:
    """Directed edges ``(src, dst, ...)``, one row per ordered pair.

    With ``by`` columns, the table holds many separate graphs, such as one per day, and every
    algorithm processes all of them at once. Set ``crowds`` when many rows can share a node, as in
    multi-source searches, to split hub edges into small salt buckets. Otherwise, only the largest
    hubs are salted.
    """

    def __init__(
        self, edges: DataFrame | SavedFrame, by: Sequence[str] = (), crowds: bool = True
    ):
        self.table = edges if isinstance(edges, SavedFrame) else save(edges)
        self.edges = self.table.frame
        self.spark = self.table.spark
        self.by = list(by)
        self._crowds = crowds

    def nodes(self) -> DataFrame:
        """Return the distinct edge endpoints in column ``node``."""
        endpoints = explode(array("src", "dst")).alias("node")
        return self.edges.select(*self.by, endpoints).distinct()

    def view(self, edges: DataFrame) -> Graph:
        """Build a graph from this one's filtered or renamed ``edges`` without a new checkpoint."""
        return Graph(self.table.view(edges), self.by)

    def reversed(self) -> Graph:
        """Return the graph with every edge reversed."""
        other_cols = [name for name in self.edges.columns if name not in ("src", "dst")]
        endpoints = [col("dst").alias("src"), col("src").alias("dst")]
        return self.view(self.edges.select(*endpoints, *other_cols))

    def leaving(self, nodes: DataFrame) -> Graph:
        """Return the subgraph of outgoing edges from ``nodes``, which must be distinct."""
        with self.sized():
            return Graph(self.follow(nodes).select(*self.edges.columns), self.by)

    def sized(self) -> AbstractContextManager[int]:
        """Return a context manager that sizes shuffles for about one row per edge."""
        return sized_for(self.spark, self.table.rows)

    @contextmanager
    def looping(self) -> Iterator[Graph]:
        """Yield this graph under ``small_broadcasts``, for loops with only a few rows per node."""
        with small_broadcasts(self.spark):
            yield Graph(self.table.view(self.edges), self.by, crowds=False)

    def prepare(self) -> None:
        """Materialize the edge layout now so that it outlives a later ``discarding`` block."""
        _ = self._broadcast_ways if self.table.small else self._slices

    def follow(self, df: DataFrame, crowd: int = 1) -> DataFrame:
        """Join each row to the outgoing edges of its ``node``.

        A small graph is broadcast. A large one is partitioned by ``src`` once, with hub edges
        salted, so only ``df`` is shuffled. Without hubs, rows just grouped by node need no shuffle.
        ``crowd`` is an upper bound on the rows per node; hot keys in ``df`` are salted as well.
        """
        if self.table.small:
            return self._join_small(df, self._broadcast_edges, "node", "inner")
        hubs, edges = self._slices
        df = df.withColumn("src", col("node"))
        join_keys = [*self.by, "src"]
        if hubs.rows:
            df = (
                with_salt_bucket_count(df, hubs, join_keys)
                .withColumn("_slice", explode_salt_buckets())
                .drop("_parts")
            )
            join_keys.append("_slice")
        hot_keys = (
            find_hot_keys(df, join_keys, self._slice_rows)
            if crowd > self._slice_rows
            else None
        )
        if hot_keys is None or not hot_keys.rows:
            return df.join(edges, join_keys).drop("_slice")

        def filter_by_skew(input_df: DataFrame, condition: str) -> DataFrame:
            return (
                with_salt_bucket_count(input_df, hot_keys, join_keys)
                .filter(condition)
                .drop("_parts")
            )

        # Reshuffle only the edge buckets that match a hot key.
        unskewed_df = filter_by_skew(df, "_parts = 1").join(edges, join_keys)
        skewed_df = salted_join(
            filter_by_skew(df, "_parts > 1"),
            filter_by_skew(edges, "_parts > 1"),
            hot_keys,
            join_keys,
        )
        return unskewed_df.unionByName(skewed_df).drop("_slice")

    def offers(self, state: DataFrame, crowd: int = 1) -> DataFrame:
        """Return each ``state`` row with a null ``dst``, plus ``follow`` of the ``fresh`` rows."""
        if self.table.small:
            # Reference the state only once so chained iterations don't double the query plan.
            return self._join_small(
                state, self._broadcast_ways, "if(fresh, node, NULL)", "left"
            )
        messages = self.follow(state.filter("fresh"), crowd)
        return state.unionByName(messages, allowMissingColumns=True)

    def _join_small(
        self, df: DataFrame, edges: DataFrame, node_expr: str, how: str
    ) -> DataFrame:
        same_graph = [f"{name} = _edge_{name}" for name in self.by]
        return df.join(
            edges, expr(" AND ".join([f"{node_expr} = src", *same_graph])), how
        )

    def _for_broadcast(self, edges: DataFrame) -> DataFrame:
        return broadcast(
            edges.withColumnsRenamed({name: f"_edge_{name}" for name in self.by})
        )

    @cached_property
    def _broadcast_edges(self) -> DataFrame:
        return self._for_broadcast(self.edges)

    @cached_property
    def _broadcast_ways(self) -> DataFrame:
        """The edges plus one row with a null ``dst`` per ``src``, which retains a node's state.

        This is at most twice the size that was checked against the broadcast threshold.
        """
        keys = [*self.by, "src"]
        # A node's edges are read together, so co-locate them for speed. Partition and sort by a
        # temporary column, because Spark would rebroadcast a checkpoint that preserves its
        # partitioning for every iteration in a plan.
        partitioned_df = self.edges.withColumn("_place", xxhash64(*keys)).repartition(
            "_place"
        )
        placeholders_df = partitioned_df.select(*keys, "_place").distinct()
        combined_df = partitioned_df.unionByName(
            placeholders_df, allowMissingColumns=True
        )
        with self.sized():
            saved = save(combined_df.sortWithinPartitions("_place").drop("_place"))
        return self._for_broadcast(saved.frame)

    @property
    def _slice_rows(self) -> int:
        """Rows per salt bucket, sized so an edge bucket joined to a row bucket fills one task."""
        return isqrt(task_rows(self.spark)) if self._crowds else group_limit(self.spark)

    @cached_property
    def _slices(self) -> tuple[SavedFrame, DataFrame]:
        """The hubs, and the edges partitioned and sorted by ``src`` (plus ``_slice`` if salted)."""
        keys = [*self.by, "src"]
        hubs = find_hot_keys(self.edges, keys, self._slice_rows)
        edges = self.edges
        if hubs.rows:
            edges = with_salt_bucket_count(edges, hubs, keys).withColumn(
                "_slice", salt_bucket("dst")
            )
            edges = edges.drop("_parts")
            keys = [*keys, "_slice"]
        num_partitions = tasks_for(self.spark, self.table.rows)
        num_partitions = max(
            num_partitions, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        partitioned_df = edges.repartition(num_partitions, *keys).sortWithinPartitions(
            *keys
        )
        # Disable AQE so the checkpoint preserves its partitioning and sort order.
        with settings(self.spark, {"spark.sql.adaptive.enabled": "false"}):
            return hubs, save(partitioned_df).frame
