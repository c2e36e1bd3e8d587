"""Tests for cut vertices, bridges, minimum spanning forests, triangles and k-cores.

Inputs include star, path, cycle and random graphs.
"""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from skylattice.jobs.cuts import find_weak_points
from skylattice.operators.cohesion import Triangles, core_numbers
from skylattice.operators.forests import EulerTour, backbone
from skylattice.operators.weak_points import WeakPoints
from skylattice.plans.checkpoints import discarding, save
from skylattice.plans.pointers import follow_pointers
from skylattice.sources.versioned import VersionedTable
from tests import brute_force
from tests.support import (
    Edges,
    assert_same_rows,
    parse_flight_rows,
    frame,
    create_weighted_graph,
    generate_edges,
    collect_rows,
    write_table,
)


def build_disjoint_graphs(size: int) -> Edges:
    """Return the edges of several disjoint graphs with randomly ordered node labels."""
    rng = random.Random(size)
    star, chain, cycle = (
        [f"{prefix}{n}" for n in rng.sample(range(size), size)] for prefix in "scy"
    )
    pairs = [(star[0], leaf) for leaf in star] + [
        *pairwise(chain),
        *pairwise(cycle + cycle[:1]),
    ]
    edges = {
        pair: rng.randint(1, 3)
        for pair in [*pairs, *combinations("ABCDE", 2), ("L", "L")]
    }
    for seed, num_edges in enumerate((size, 3 * size // 2, 4 * size)):
        random_edges = generate_edges(seed, size, num_edges)
        edges |= {
            (f"{seed}{src}", f"{seed}{dst}"): length
            for (src, dst), length in random_edges.items()
        }
    return edges


def assert_cut_vertices_and_bridges(spark, edges):
    result = WeakPoints(create_weighted_graph(spark, edges).edges)
    assert_same_rows(
        collect_rows(result.airports()), brute_force.critical_airports(edges)
    )
    assert_same_rows(collect_rows(result.links()), brute_force.critical_links(edges))


def test_cut_vertices_and_bridges_match_brute_force_with_bounded_checkpoints(spark):
    with discarding() as checkpoints:
        assert_cut_vertices_and_bridges(spark, build_disjoint_graphs(400))
    assert len(checkpoints) < 80


def test_cut_vertices_and_bridges_with_large_graph_plans(spark, as_if_large):
    assert_cut_vertices_and_bridges(spark, build_disjoint_graphs(8))


def test_cut_vertices_and_bridges_in_bowtie_graph_with_tail(spark, tmp_path):
    rows = parse_flight_rows("A>B B>H H>A H>C C>D D>H D>H H>T T>H U>T U>U")
    flights_path = write_table(tmp_path / "flights.parquet", "flights", rows)
    cut_vertices_df = find_weak_points(spark, flights_path, str(tmp_path))
    assert sorted(collect_rows(cut_vertices_df)) == [
        ("H", "A", 7, 3, 4),
        ("T", "A", 7, 2, 1),
    ]
    bridges_df = VersionedTable.at(spark, str(tmp_path / "critical_links")).read()
    assert sorted(collect_rows(bridges_df)) == [
        ("H", "T", "A", 7, 2),
        ("T", "U", "A", 7, 1),
    ]


def test_euler_tour_numbers_nodes_in_preorder_and_computes_subtree_min_max(spark):
    tour = EulerTour(create_weighted_graph(spark, "A>B B>C B>D A>E").table)
    assert sorted(row[1:] for row in collect_rows(tour.nodes.frame)) == [
        ("B", "A", 0, 5),
        ("C", "B", 1, 2),
        ("D", "B", 3, 4),
        ("E", "A", 6, 7),
    ]
    rows = [("A", 0, 5), ("A", 3, 9), ("A", 3, 7), ("A", 6, 1)]
    min_max_df = tour.subtree_extremes(
        frame(spark, rows, "tree string, enter long, value int")
    )
    assert sorted(collect_rows(min_max_df)) == [("B", 5, 9), ("D", 7, 9), ("E", 1, 1)]


def test_pointers_resolve_to_terminal_node_or_cycle_minimum(spark):
    next_expr = "CASE WHEN id < 999 THEN id + 1 WHEN id > 999 THEN 1000 + (id + 1) % 500 END AS next"
    pointers = save(spark.range(1500).selectExpr("id AS item", next_expr))
    with discarding() as checkpoints:
        actual = sorted(collect_rows(follow_pointers(pointers).frame))
    assert actual == [
        (n, 999, 999 - n) if n < 1000 else (n, 1000, -n % 500) for n in range(1500)
    ]
    assert len(checkpoints) <= 4


def test_minimum_spanning_forest_matches_brute_force(spark, either_way):
    edges = build_disjoint_graphs(12)
    result_df = backbone(create_weighted_graph(spark, edges).edges)
    assert_same_rows(
        collect_rows(result_df),
        brute_force.minimum_spanning_forest({e: float(n) for e, n in edges.items()}),
    )


def test_triangle_counts_match_brute_force(spark, either_way):
    edges = build_disjoint_graphs(40)
    result_df = Triangles(create_weighted_graph(spark, edges).edges).per_airport()
    assert_same_rows(collect_rows(result_df), brute_force.triangles(edges))


def test_hub_triangle_count_is_exact_without_enumerating_neighbour_pairs(spark):
    spokes_df = spark.range(40_000).selectExpr(
        "'20000 hub' AS src", "string(id) AS dst"
    )
    rim_df = spark.range(0, 1000, 2).selectExpr(
        "string(id) AS src", "string(id + 1) AS dst"
    )
    triangles = Triangles(spokes_df.union(rim_df))
    assert triangles.wedges().count() == 500
    hub_df = triangles.per_airport().filter("neighbours > 2")
    assert collect_rows(hub_df) == [
        ("20000 hub", 40_000, 500, 1000 / (40_000 * 39_999))
    ]


def test_core_numbers_match_brute_force(spark, either_way):
    edges = build_disjoint_graphs(12)
    result_df = core_numbers(create_weighted_graph(spark, edges).edges)
    assert_same_rows(collect_rows(result_df), brute_force.k_core_decomposition(edges))


@pytest.mark.parametrize(
    "study",
    [
        backbone,
        core_numbers,
        lambda edges: Triangles(edges).per_airport(),
        lambda edges: WeakPoints(edges).airports(),
    ],
)
def test_graph_with_only_self_loop_returns_no_rows(spark, study):
    assert collect_rows(study(create_weighted_graph(spark, "A>A").edges)) == []
