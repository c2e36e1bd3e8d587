"""Shortest distances and paths from any number of sources at once.

Every edge must have a positive ``length``. Paths are computed in three stages, and callers can
stop after any of them:

1. distances, computed by relaxing edges until convergence;
2. shortest-path trees, which assign each airport one predecessor. Among the predecessors on a
   shortest path, ties are broken by distance from the source, then by lowest code. Where edges are
   too short to change a floating-point sum, the fewest such legs takes priority over the code;
3. path prefixes, the paths to the internal nodes of a tree. A hub-and-spoke network has few of
   these, and every other path is a prefix plus one airport. If only some paths are needed, they
   are reconstructed by backtracking through the trees instead.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, first, lit

from skylattice.functions.text import format_route
from skylattice.operators.chains import PLAIN_STEPS, relax_far
from skylattice.plans.checkpoints import SavedFrame, save, save_table
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join, union_all
from skylattice.plans.propagation import laid_out, repeat
from skylattice.sources.tables import one_row

# Ancestor joins per checkpoint; four joins make paths five times as long.
_JUMPS = 4
_TRACED_LEGS = 6
_LONGER_PATH = "if(previous IS NULL, path, concat(array(previous), path)) AS path"
# Most subtrees are shallow, so a short first pass leaves few nodes for later passes.
_SHALLOW_STEPS = 3
_DEEP_STEPS = 12


def select_source(graph: Graph, airport: str) -> DataFrame:
    """Return ``airport`` as the ``source`` of every graph that contains it."""
    incident_edges = graph.edges.filter(
        (col("src") == airport) | (col("dst") == airport)
    )
    return incident_edges.select(*graph.by, lit(airport).alias("source")).distinct()


def shortest_distances(
    graph: Graph,
    sources: DataFrame | SavedFrame,
    length: str = "length",
    targets: SavedFrame | None = None,
    expected: int = 0,
) -> SavedFrame:
    """Return ``(source, node, distance)`` for every reachable node, including each source itself.

    ``sources`` must be distinct. ``length`` is a SQL expression for the edge weight; ``"1"`` counts
    legs. Given ``targets`` (distinct ``(source, node)`` rows), each search stops at its farthest
    target, and greater distances are not final. ``expected`` is the estimated row count, if known.
    Deep searches switch to shortcut edges along the chains of the graph.
    """
    if not isinstance(sources, SavedFrame):
        with graph.sized():
            sources = save(sources)
    seeds = sources.select(*graph.by, "source", "source AS node", "0d AS distance")
    update_template = "distance + {leg}"
    edge_weight = f"double({length})"
    return relax_far(
        graph,
        seeds,
        "distance",
        update_template,
        edge_weight,
        ["source"],
        targets,
        expected,
    )


def build_shortest_path_trees(graph: Graph, distances: SavedFrame) -> SavedFrame:
    """Add each node's predecessor (``previous``) to ``distances``; null at the source.

    ``distances`` may be truncated at any radius around each source.
    """
    search_keys = [*graph.by, "source"]
    num_searches = distances.stats["searches"]
    with laid_out(graph, distances, ["source"], num_searches) as reached:
        candidates = graph.offers(
            reached.selectExpr("*", "true AS fresh"), num_searches
        ).selectExpr(
            *search_keys,
            "coalesce(dst, node) AS node",
            "distance + coalesce(length, 0) AS distance",
            "distance AS previous_distance",
            "if(dst IS NULL, NULL, node) AS previous",
        )
        if graph.table.small:
            # Both sides are co-partitioned, so longer paths can be pruned before the sort below.
            keys_match = " AND ".join(
                f"arrival.{name} = known.{name}" for name in (*search_keys, "node")
            )
            is_shortest = expr(f"{keys_match} AND arrival.distance <= known.distance")
            known_distances = reached.hint("shuffle_hash").alias("known")
            valid_candidates = candidates.filter(
                "distance > previous_distance OR distance = 0"
            )
            candidates, keep_expr = (
                valid_candidates.alias("arrival").join(
                    known_distances, is_shortest, "left_semi"
                ),
                "true",
            )
        else:
            # A node's own row holds its known distance and sorts before candidates that add no distance.
            keep_expr = "bool_or(previous IS NULL)"
        best_expr = "min(struct(distance, previous_distance, previous))"
        best_cols = [
            expr(f"{best_expr}.{name} AS {name}") for name in ("distance", "previous")
        ]
        nodes = candidates.groupBy(*search_keys, "node").agg(
            *best_cols, expr(f"{keep_expr} AS wanted")
        )
        tree_nodes = nodes.filter("wanted AND (previous IS NOT NULL OR distance = 0)")
        trees = save_trees(tree_nodes.drop("wanted"))
    while trees.rows < distances.rows:
        trees = _extend_equal_distance_nodes(graph, distances, trees)
    return trees


def save_trees(trees: DataFrame) -> SavedFrame:
    """Checkpoint ``(source, node, distance, previous)`` rows for the functions that take trees."""
    return save(trees, searches=expr("count_if(previous IS NULL)"))


def count_descendants(graph: Graph, trees: SavedFrame) -> DataFrame:
    """Return ``(source, node, previous, descendants)`` for the internal nodes of each tree.

    At each step, every node sends its parent the count it received in the previous step. Deep
    trees switch to pointer doubling, which finishes in a logarithmic number of passes.
    """
    search_keys = [*graph.by, "source"]
    num_searches = trees.stats["searches"]
    with laid_out(graph, trees, ["source"], num_searches) as nodes:
        child_counts = (
            nodes.groupBy(*search_keys, expr("previous AS node"))
            .count()
            .hint("shuffle_hash")
        )
        internal_nodes = nodes.join(child_counts, [*search_keys, "node"])
        initial_counts = internal_nodes.selectExpr(
            "*", "count AS descendants", "count AS handed"
        )
        passes = [
            _propagate_counts_to_parents(initial_counts, search_keys, _SHALLOW_STEPS)
        ]
    # A node that receives a zero count has no deeper descendants, so its total is final.
    while num_active := passes[-1].stats["busy"]:
        active_nodes = SavedFrame(
            passes[-1].frame.filter("handed > 0"), num_active, passes[-1].bytes
        )
        if len(passes) * _DEEP_STEPS > PLAIN_STEPS:
            passes.append(
                _propagate_counts_by_doubling(
                    graph, active_nodes, min(num_active, num_searches)
                )
            )
            break
        with laid_out(
            graph, active_nodes, ["source"], min(num_active, num_searches)
        ) as nodes:
            passes.append(_propagate_counts_to_parents(nodes, search_keys, _DEEP_STEPS))
    return (
        union_all(checkpoint.frame for checkpoint in passes)
        .filter("handed = 0")
        .drop("handed")
    )


def build_path_prefixes(
    graph: Graph, trees: SavedFrame, code: str = "node"
) -> SavedFrame:
    """Return ``(source, node, path)`` for the internal nodes of each tree.

    The path lists the values of column ``code``. Partial paths are joined to those of their
    ancestors (pointer jumping), so the number of passes is logarithmic in the longest path length.
    """
    search_keys = [*graph.by, "source"]
    num_searches = trees.stats["searches"]
    unfinished_count = count("ancestor")
    with laid_out(graph, trees, ["source"], num_searches) as nodes:
        parents = nodes.selectExpr(*search_keys, "previous AS node").distinct()
        internal_nodes = nodes.join(
            parents.hint("shuffle_hash"), [*search_keys, "node"], "left_semi"
        )
        initial_paths = internal_nodes.selectExpr(
            *search_keys, "node", "previous AS ancestor", f"array({code}) AS path"
        )
        prefixes = save(initial_paths, unfinished=unfinished_count)
    # Each pass self-joins the prefixes, so every third pass is saved as a table.
    save_fns = cycle([save, save, save_table])
    while prefixes.stats["unfinished"]:
        with laid_out(graph, prefixes, ["source"], num_searches) as partial_paths:
            ancestor_paths = partial_paths.selectExpr(
                *search_keys, "node ancestor", "ancestor further", "path start"
            )
            # Prefer a sort-merge join: path size is unbounded, and a hash table cannot spill.
            ancestors = prefixes.view(
                ancestor_paths.hint("merge") if graph.table.small else ancestor_paths
            )
            for _ in range(_JUMPS if graph.table.small else 1):
                partial_paths = _join_in_tree(
                    graph, partial_paths, ancestors, "ancestor"
                ).selectExpr(
                    *search_keys,
                    "node",
                    "further AS ancestor",
                    "coalesce(concat(start, path), path) path",
                )
            extended_prefixes = next(save_fns)(
                partial_paths, unfinished=unfinished_count
            )
        prefixes.discard()
        prefixes = extended_prefixes
    return prefixes.view(prefixes.frame.drop("ancestor"))


def with_paths(
    graph: Graph, tree_rows: DataFrame, prefixes: SavedFrame, code: str = "node"
) -> DataFrame:
    """Add the ``path`` from the source to some or all rows of the trees."""
    parent_paths = prefixes.select(*graph.by, "source", "node AS previous", "path")
    rows = _join_in_tree(graph, tree_rows, parent_paths, "previous").drop("previous")
    return rows.withColumn(
        "path", expr(f"coalesce(concat(path, array({code})), array({code}))")
    )


def paths_between(graph: Graph, distances: SavedFrame, pairs: DataFrame) -> DataFrame:
    """Return ``distance`` and ``path`` for distinct ``(source, node)`` pairs.

    Unreachable pairs are dropped. Each tree extends only to its farthest target, and only the
    requested pairs are backtracked. Very long paths are assembled from path prefixes instead.
    """
    search_keys = [*graph.by, "source"]
    num_searches = distances.stats["searches"]
    with laid_out(graph, distances, ["source"], num_searches) as reached:
        targets = reached.join(pairs, [*search_keys, "node"], "left_semi")
        radii = targets.groupBy(*search_keys).agg(F.max("distance").alias("radius"))
        within_radius = (
            reached.join(radii, search_keys).filter("distance <= radius").drop("radius")
        )
        bounded_distances = save(within_radius, searches=expr("count_if(distance = 0)"))
    trees = build_shortest_path_trees(graph, bounded_distances)
    traced_paths = None
    legs_per_pass = _TRACED_LEGS if graph.table.small else 1
    for _ in range(PLAIN_STEPS // legs_per_pass):
        with laid_out(graph, trees, ["source"], trees.stats["searches"]) as nodes:
            targets = nodes.join(pairs, [*search_keys, "node"], "left_semi")
            rows = (
                traced_paths.frame
                if traced_paths
                else targets.withColumn("path", array("node"))
            )
            parents = trees.view(
                nodes.selectExpr(
                    *search_keys, "node AS previous", "previous AS further"
                )
            )
            for _ in range(legs_per_pass):
                rows = _join_in_tree(graph, rows, parents, "previous").selectExpr(
                    *search_keys,
                    "node",
                    "distance",
                    "further AS previous",
                    _LONGER_PATH,
                )
            traced_paths = save_table(rows, unfinished=count("previous"))
        if not traced_paths.stats["unfinished"]:
            return traced_paths.frame.drop("previous")
    return with_paths(graph, targets, build_path_prefixes(graph, trees))


def paths_from(graph: Graph, airport: str) -> DataFrame:
    """Return ``(airport, distance, legs, path)`` for every airport reachable from ``airport``."""
    trees = build_shortest_path_trees(
        graph, shortest_distances(graph, select_source(graph, airport))
    )
    return with_paths(graph, trees.frame, build_path_prefixes(graph, trees)).selectExpr(
        *graph.by, "node AS airport", "distance", "size(path) - 1 AS legs", "path"
    )


def route_between(graph: Graph, origin: str, destination: str) -> DataFrame:
    """Return one row with the ``best_route`` and ``distance`` between two airports, null if none.

    The search stops once every node that is still improving is farther away than the destination.
    """
    pair = save(one_row(graph.spark, source=origin, node=destination))
    paths = paths_between(
        graph, shortest_distances(graph, pair, targets=pair), pair.frame
    )
    return paths.agg(
        lit(origin).alias("from_airport"),
        lit(destination).alias("to_airport"),
        format_route(first("path")).alias("best_route"),
        first("distance").alias("distance"),
    )


def routes_for_pairs(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add ``best_route`` and ``distance`` to rows with a ``from_airport`` and a ``to_airport``."""
    endpoint_cols = ["from_airport", "to_airport"]
    targets = save(
        pairs.select(*endpoint_cols).dropna().distinct().toDF("source", "node")
    )
    sources = targets.frame.select("source").distinct()
    paths = paths_between(
        graph, shortest_distances(graph, sources, targets=targets), targets.frame
    )
    paths = save(
        paths.withColumnsRenamed({"source": "from_airport", "node": "to_airport"})
    )
    return lookup_join(pairs, paths, endpoint_cols, "left").select(
        *pairs.columns, format_route(col("path")).alias("best_route"), "distance"
    )


def _extend_equal_distance_nodes(
    graph: Graph, distances: SavedFrame, trees: SavedFrame
) -> SavedFrame:
    """Add the nodes that are reachable by one more edge without changing the distance."""
    node_keys = [*graph.by, "source", "node"]
    with laid_out(graph, trees, ["source"], trees.stats["searches"]) as tree_nodes:
        negligible_edges = graph.follow(tree_nodes, trees.stats["searches"]).filter(
            "distance + length = distance"
        )
        candidates = negligible_edges.selectExpr(
            *node_keys[:-1], "dst AS node", "distance", "node AS previous"
        )
        missing_nodes = distances.frame.join(tree_nodes, node_keys, "left_anti")
        candidates = candidates.join(
            missing_nodes, [*node_keys, "distance"], "left_semi"
        )
        min_predecessor = F.min("previous").alias("previous")
        new_nodes = save_table(
            candidates.groupBy(*node_keys, "distance").agg(min_predecessor)
        )
    if not new_nodes.rows:
        raise ValueError("These are not shortest distances of this graph")
    return replace(trees.plus([new_nodes]), stats=trees.stats)


def _propagate_counts_to_parents(
    nodes: DataFrame, search_keys: list[str], steps: int
) -> SavedFrame:
    self_and_parent_rows = (
        "stack(2, node, previous, descendants, 0L, coalesce(previous, node), NULL, 0L,"
        " if(previous IS NULL, 0L, handed)) AS (node, previous, descendants, handed)"
    )
    agg_exprs = [
        "max(previous) previous",
        "sum(descendants + handed) descendants",
        "sum(handed) handed",
    ]
    group_cols = [*map(col, [*search_keys, "node"])]
    agg_cols = [*map(expr, agg_exprs)]

    def propagate_once(rows: DataFrame) -> DataFrame:
        return (
            rows.selectExpr(*search_keys, self_and_parent_rows)
            .groupBy(*group_cols)
            .agg(*agg_cols)
        )

    return save(repeat(propagate_once, nodes, steps), busy=expr("count_if(handed > 0)"))


def _propagate_counts_by_doubling(
    graph: Graph, nodes: SavedFrame, searches: int
) -> SavedFrame:
    """Complete the remaining steps of ``_propagate_counts_to_parents`` using pointer doubling.

    ``nodes`` must include all of their ancestors. Before pass ``k``, a node's ``ancestor`` is
    ``2**k`` levels above it, and ``handed`` sums that many levels from the node down. Adding this
    sum to the ancestor doubles the number of levels that the ancestor covers.
    """
    search_keys = [*graph.by, "source"]
    total_exprs = [
        f"{name} + coalesce(gained, 0) AS {name}" for name in ("descendants", "handed")
    ]
    nodes = nodes.select("*", "previous AS ancestor")
    while nodes.stats.get("unfinished", True):
        with laid_out(graph, nodes, ["source"], searches) as rows:
            ancestors = rows.selectExpr(
                *search_keys, "node AS ancestor", "ancestor AS further"
            )
            by_ancestor = rows.groupBy(*search_keys, expr("ancestor AS node"))
            doubled = (
                _join_in_tree(graph, rows, nodes.view(ancestors), "ancestor")
                .join(
                    by_ancestor.agg(expr("sum(handed) AS gained")),
                    [*search_keys, "node"],
                    "left",
                )
                .selectExpr(
                    *search_keys,
                    "node",
                    "previous",
                    *total_exprs,
                    "further AS ancestor",
                )
            )
            updated_nodes = save_table(doubled, unfinished=count("ancestor"))
        nodes.discard()
        nodes = updated_nodes
    return nodes.select(*search_keys, "node", "previous", "descendants", "0L AS handed")


def _join_in_tree(
    graph: Graph, rows: DataFrame, lookup: SavedFrame, node: str
) -> DataFrame:
    """Left join on a node within the same tree. Only large graphs can have skewed join keys."""
    join_keys = [*graph.by, "source", node]
    if graph.table.small:
        return rows.join(lookup.frame, join_keys, "left")
    return lookup_join(rows, lookup, join_keys, "left")
