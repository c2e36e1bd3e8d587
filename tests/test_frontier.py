"""Tests for frontier-only processing, early termination and chain shortcuts in graph searches."""

from __future__ import annotations

import random
from itertools import pairwise

from pyspark.sql import functions as F

from skylattice.operators.flow import max_flows
from skylattice.operators.paths import paths_between, shortest_distances
from skylattice.plans import propagation
from skylattice.plans.checkpoints import discarding, save
from skylattice.plans.graph import Graph
from skylattice.plans.sizing import BROADCAST_BYTES, TASK_ROWS, settings
from tests import brute_force
from tests.support import (
    create_capacity_df,
    frame,
    create_weighted_graph,
    parse_edges,
    generate_edges,
    collect_rows,
    count_shuffled_rows,
)


def test_large_graph_step_shuffles_and_checkpoints_only_frontier(spark, monkeypatch):
    # A hub with 20,000 leaves, plus an 8-edge chain that leads to a shorter path to one leaf.
    leaves_df = spark.range(100, 20_100).selectExpr(
        "0L AS src", "id AS dst", "50d AS length"
    )
    chain_df = spark.range(9).selectExpr(
        "id AS src", "if(id = 8, 100, id + 1) AS dst", "1d AS length"
    )
    shuffle_totals = []
    original_repeat = propagation.repeat
    monkeypatch.setattr(
        propagation,
        "repeat",
        lambda *args: shuffle_totals.append(count_shuffled_rows(spark))
        or original_repeat(*args),
    )
    with settings(spark, {BROADCAST_BYTES: "0", TASK_ROWS: "10000"}):
        graph = Graph(leaves_df.union(chain_df))
        graph.prepare()
        with discarding() as checkpoints:
            result_df = shortest_distances(graph, spark.range(1).toDF("source")).frame
            distances = dict(collect_rows(result_df.select("node", "distance")))
    assert distances == dict.fromkeys(range(101, 20_100), 50) | {
        n: n for n in range(9)
    } | {100: 9}
    rows_per_step = [after - before for before, after in pairwise(shuffle_totals)]
    assert (
        rows_per_step[0] > 20_000
        and len(rows_per_step) == 9
        and max(rows_per_step[2:]) < 50
    )
    assert sum(checkpoint.rows > 100 for checkpoint in checkpoints) == 4


def test_inactive_rows_are_reactivated_and_relaxed_with_null_search_key(
    spark, as_if_large
):
    # Nodes further along the chain provide shorter paths to leaves that were already reached.
    edges = {(f"S{n}", f"S{n + 1}"): 1 for n in range(7)}
    for n, leaf_count in ((0, 90), (2, 25), (4, 25), (7, 40)):
        edges |= {
            (f"S{n}", f"F{leaf}"): 50 - 3 * n for leaf in range(n, n + leaf_count)
        }
    seeds = save(
        frame(spark, [(None, "S0", 0.0)], "name string, node string, distance double")
    )
    graph = create_weighted_graph(spark, edges)
    relax_expr = "distance + length"
    result = propagation.relax(graph, seeds, "distance", relax_expr, ["name"])
    paths = brute_force.all_shortest_paths(edges)
    expected = {
        (None, node, paths[source, node][0]) for source, node in paths if source == "S0"
    }
    assert set(collect_rows(result.frame)) == expected and result.rows == len(expected)


def test_each_search_stops_at_its_own_farthest_target(spark):
    graph = create_weighted_graph(
        spark, {(f"C{n}", f"C{n + 1}"): 1 for n in range(300)}
    )
    pairs = [("C0", "C2"), ("C100", "C101"), ("C100", "C120")]
    targets = save(frame(spark, pairs, "source string, node string"))
    result = shortest_distances(
        graph, targets.frame.select("source").distinct(), targets=targets
    )
    radii = dict(collect_rows(result.frame.groupBy("source").agg(F.max("distance"))))
    assert 2 <= radii["C0"] <= 8 and 20 <= radii["C100"] <= 24


def test_long_chains_preserve_tie_breaking_and_rounding(spark, steps):
    rng = random.Random(5)
    edges = generate_edges(seed=2, nodes=12, count=40)
    edges |= {("S", "N7"): 1}
    for name, edge_count, bidirectional in (
        ("a", 250, True),
        ("b", 250, False),
        ("ring", 70, True),
    ):
        inner_nodes = [
            f"{name}{n}" for n in rng.sample(range(edge_count), edge_count - 1)
        ]
        nodes = ["T", *inner_nodes, "T"] if name == "ring" else ["S", *inner_nodes, "T"]
        for i, edge in enumerate(pairwise(nodes)):
            edges |= dict.fromkeys(
                [edge, edge[::-1]] if bidirectional else [edge], 0.1 * (1 + i % 7)
            )
    graph = create_weighted_graph(spark, edges)
    paths = brute_force.all_shortest_paths(edges)
    expected = {
        pair: shortest_path
        for pair, shortest_path in paths.items()
        if pair[0] in ("S", "a9")
    }
    pairs_df = frame(spark, expected, "source string, node string")
    distances = shortest_distances(graph, pairs_df.select("source").distinct())
    assert sum(steps) <= 72
    result_df = paths_between(graph, distances, pairs_df).select(
        "source", "node", "distance", "path"
    )
    assert {row[:2]: row[2:] for row in collect_rows(result_df)} == expected


def test_step_count_grows_sublinearly_with_chain_length(spark, steps):
    graph = Graph(spark.range(10_000).selectExpr("id AS src", "id + 1 AS dst"))
    result = shortest_distances(graph, spark.range(1).toDF("source"), length="1")
    assert result.frame.filter("node = distance").count() == 10_001 and sum(steps) <= 56


def test_max_flows_converge_in_few_steps_on_long_chains(spark, steps):
    edges = parse_edges("s>t:1")
    for name, bottlenecks in (("a", {100: 3, 180: 3}), ("b", {249: 4})):
        nodes = ["s", *(f"{name}{n}" for n in range(249)), "t"]
        for i, edge in enumerate(pairwise(nodes)):
            edges |= {
                edge: bottlenecks.get(i, 9),
                edge[::-1]: 2 * (i != 60 or name == "a"),
            }
    pairs = [("s", "t"), ("t", "s"), ("a120", "b200")]
    pairs_df = frame(spark, pairs, "source string, sink string")
    flows = max_flows(create_capacity_df(spark, edges), pairs_df)
    cuts = {pair: brute_force.minimum_cut(edges, *pair) for pair in pairs}
    assert {row[:2]: row[2] for row in collect_rows(flows.values())} == {
        p: cuts[p][0] for p in pairs
    }
    expected_sides = [(*pair, node) for pair in pairs for node in cuts[pair][1]]
    assert (
        sorted(collect_rows(flows.source_side)) == sorted(expected_sides)
        and sum(steps) < 125
    )
