"""Partition a graph's sources into regions, each containing every edge its sources can reach.

A join-based search carries all pairs found so far through every iteration. Here, joins only
determine which edges each region needs, using about one row per node. Those edges are shuffled to
the region's task once, and its pairs are aggregated there or streamed out without being stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from skylattice.operators import region_search
from skylattice.operators.chains import relax_far
from skylattice.plans.checkpoints import SavedFrame, save, save_results
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.propagation import STRIDE, relax
from skylattice.plans.sizing import broadcast_limit, task_rows, tasks_for

# Pickle the task code by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(region_search)

# Approximate number of sources with the same reachable nodes to co-locate in one region.
_SOURCES_TOGETHER = 64
# Regions overlap, so the target edge count per region is the task limit divided by this factor.
_HEADROOM = 10
# Average rows allowed per edge in a full region, when an edge can have multiple rows.
_ROWS_PER_EDGE = 4


@dataclass(frozen=True)
class Regions:
    """``sources`` and ``edges`` assigned to ``count`` regions by their ``region`` column."""

    sources: DataFrame
    edges: DataFrame
    by: list[str]
    count: int

    @property
    def _node(self) -> str:
        return self.sources.schema["source"].dataType.simpleString()

    def trips(self, *columns: str, length: str = "length") -> DataFrame:
        """Return the same rows as ``shortest_distances``, with optional extra ``columns``.

        The available columns are ``previous``, ``descendants`` and ``path``.
        """
        node_type = self._node
        optional_fields = {
            "previous": node_type,
            "descendants": "bigint",
            "path": f"array<{node_type}>",
        }
        fields = {"source": node_type, "node": node_type, "distance": "double"}
        fields |= {name: optional_fields[name] for name in columns}
        edges = self.edges.selectExpr(
            *self.by, "region", "src", "dst", f"double({length}) length"
        )
        search_fn = partial(region_search.shortest_trips, columns=columns)
        return self.apply(search_fn, self.sources, edges, fields)

    def paths(self, pairs: DataFrame) -> DataFrame:
        """Return the ``path`` for distinct ``(source, node)`` pairs, dropping unreachable ones."""
        # Each source has at most one pair per node.
        queries = pairs.join(self.sources, [*self.by, "source"])
        fields = {
            "source": self._node,
            "node": self._node,
            "path": f"array<{self._node}>",
        }
        return self.apply(region_search.asked_paths, queries, self.edges, fields)

    def node_sums(
        self, stopovers: bool = False, weights: DataFrame | None = None
    ) -> DataFrame:
        """Return ``(node, reachable, total_distance, farthest_distance)`` for each source.

        Sources that reach no other node are omitted. With ``stopovers``, each region also reports
        its count of ``paths`` through any node; the other metrics may be 0 on those rows. A path
        counts as 1, or as its source's weight if ``weights`` provides ``(source, weight)`` rows.
        """
        if weights is None:
            queries = self.sources.selectExpr("*", "1L AS weight")
        else:
            queries = self.sources.join(weights, [*self.by, "source"])
        fields = {"node": self._node, "reachable": "bigint"}
        fields |= {"total_distance": "double", "farthest_distance": "double"}
        if stopovers:
            fields["paths"] = dict(queries.dtypes)["weight"]
        search_fn = partial(region_search.node_sums, stopovers=stopovers)
        return self.apply(search_fn, queries, self.edges, fields)

    def edge_sums(self) -> DataFrame:
        """Return the number of shortest ``paths`` that use each edge, per region.

        The region that has the edge's ``src`` as a source also reports the shortest ``distance``.
        """
        fields = {
            "src": self._node,
            "dst": self._node,
            "paths": "bigint",
            "distance": "double",
        }
        return self.apply(region_search.edge_sums, self.sources, self.edges, fields)

    def apply(
        self,
        search_fn: Callable[[pa.Table], Iterator[dict[str, pa.Array]]],
        queries: DataFrame,
        edges: DataFrame,
        fields: dict[str, str],
    ) -> DataFrame:
        """Apply ``search_fn`` to each region's ``queries`` and ``edges``, returning ``fields``."""
        key_columns = self.by

        def search_region(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            region = pa.Table.from_batches(batches)
            for result in search_fn(region):
                num_rows = len(next(iter(result.values())))
                graph_keys = {
                    name: pa.repeat(region[name][0], num_rows) for name in key_columns
                }
                yield pa.RecordBatch.from_pydict(
                    graph_keys | {name: result[name] for name in fields}
                )

        rows = edges.unionByName(queries, allowMissingColumns=True)
        schema = ", ".join(
            map(" ".join, [*rows.select(*key_columns).dtypes, *fields.items()])
        )
        partitioned = rows.repartitionById(self.count, "region")
        return partitioned.groupBy("region", *key_columns).applyInArrow(
            search_region, schema
        )


def find_regions(
    graph: Graph, sources: SavedFrame, links: Graph | None = None
) -> Regions | None:
    """Partition distinct ``sources`` into regions, or return None if a join-based search is better.

    Joins are preferred when the searches are few or small, or a region would exceed the task
    limit. If ``graph`` has multiple rows per edge, ``links`` is the same graph with one per edge.
    """
    spark, edge_table = graph.spark, graph.table
    estimated_work = sources.rows * edge_table.rows
    if sources.rows <= _SOURCES_TOGETHER or estimated_work <= task_rows(spark):
        return None
    row_limit = min(
        task_rows(spark), broadcast_limit(spark) * edge_table.rows // edge_table.bytes
    )
    row_limit *= _ROWS_PER_EDGE if links else 1
    num_regions = tasks_for(spark, _HEADROOM * edge_table.rows, estimated_work)
    sources = sources.select(*graph.by, "source")
    if edge_table.rows <= row_limit and tasks_for(spark, edge_table.rows) == 1:
        # The edge table is known to be too small to be worth partitioning, so replicate it.
        region_id = pmod(F.hash(*sources.frame.columns), lit(num_regions))
        replicated_edges = graph.edges.selectExpr(
            "*", f"explode(sequence(0, {num_regions - 1})) AS region"
        )
        region_sources = sources.frame.withColumn("region", region_id)
        return Regions(region_sources, replicated_edges, graph.by, num_regions)
    with closing(
        _partition_into_regions(graph, links or graph, sources, num_regions, row_limit)
    ) as tables:
        saved_tables = save_results(tables) if row_limit else []
    if not saved_tables:
        return None
    region_sources, edges = saved_tables
    # A task processes its region's graphs one at a time, so the limit applies per graph.
    max_group_size = (
        edges.frame.groupBy("region", *graph.by).count().agg(F.max("count")).first()[0]
        or 0
    )
    if max_group_size <= row_limit:
        return Regions(region_sources.frame, edges.frame, graph.by, num_regions)
    region_sources.discard()
    edges.discard()
    return None


def _partition_into_regions(
    graph: Graph, links: Graph, sources: SavedFrame, count: int, row_limit: int
) -> Iterator[DataFrame]:
    """Yield the sources, then the edges, with their region assignments.

    Each node is labelled with the minimum hash of the nodes it reaches, so nodes with similar
    reachable sets share a label. Labels only decide which sources are co-located, so they need not
    converge. Nothing is yielded if the graph is so connected that more than ``row_limit`` sources
    share a label.
    """
    key_columns = graph.by
    links = links.view(links.edges.select(*key_columns, "src", "dst"))
    with links.reversed().looping() as reversed_graph, links.sized():
        hashes = save(links.nodes().withColumn("label", xxhash64(*key_columns, "node")))
        labels = relax(reversed_graph, hashes, "label", across="label", steps=STRIDE)
        source_labels = labels.frame.withColumnRenamed("node", "source")
        source_labels = save(
            sources.frame.join(source_labels, [*key_columns, "source"], "left").fillna(
                {"label": 0}
            )
        )
        label_counts = save(
            source_labels.frame.groupBy("label").count(), most=F.max("count")
        )
        if (max_group_size := label_counts.stats["most"] or 0) > row_limit:
            return
        salt_expr = f"pmod(hash(source), ceil(count / {_SOURCES_TOGETHER}))"
        region_sources = lookup_join(
            source_labels.frame, label_counts, ["label"], most=max_group_size
        ).selectExpr(
            *key_columns,
            "source",
            f"int(pmod(hash(label) + {salt_expr}, {count})) AS region",
        )
        region_sources = save(region_sources)
    yield region_sources.frame
    with links.looping() as forward_graph:
        initial_state = region_sources.frame.selectExpr(
            *key_columns, "region", "source AS node", "0 AS mark"
        )
        seeds = SavedFrame(
            initial_state,
            region_sources.rows,
            region_sources.bytes,
            {"searches": count},
        )
        reached = relax_far(
            forward_graph, seeds, "mark", across="mark", searches=["region"]
        )
    # Each edge matches at most one row per region.
    region_nodes = reached.select(*key_columns, "region", "node AS src")
    with graph.looping(), graph.sized():
        yield lookup_join(graph.edges, region_nodes, [*key_columns, "src"])
