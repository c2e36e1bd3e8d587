"""Tests for weakly and strongly connected components and community detection."""

from __future__ import annotations

from itertools import combinations

import pytest

from skylattice.errors import NotSettledError
from skylattice.operators.communities import detect_communities
from skylattice.operators.components import strong_components, weak_components
from skylattice.operators.fragmentation import component_summary
from skylattice.plans.checkpoints import discarding
from tests import brute_force, laws
from tests.support import (
    as_dict,
    create_capacity_df,
    create_weighted_graph,
    parse_edges,
    generate_edges,
    collect_rows,
)


def test_weak_components_match_brute_force(spark, either_way):
    edges = generate_edges(seed=4, nodes=400, count=300)
    membership_df = weak_components(create_capacity_df(spark, edges)).membership()
    assert as_dict(
        membership_df, "airport", "component"
    ) == brute_force.weak_components(edges)


def test_long_chain_with_sorted_codes_converges_in_few_iterations(spark):
    chain_df = spark.range(10_000, 15_000).selectExpr(
        "string(id) AS src", "string(id + 1) AS dst"
    )
    with discarding() as checkpoints:
        assert collect_rows(weak_components(chain_df).sizes()) == [("10000", 5001)]
        assert len(checkpoints) < 25


def test_strong_components_match_brute_force(spark, either_way):
    edges = generate_edges(seed=5, nodes=24, count=50) | parse_edges("X>Y Y>X Y>N7")
    membership_df = strong_components(create_weighted_graph(spark, edges)).membership()
    assert as_dict(
        membership_df, "airport", "component"
    ) == brute_force.strong_components(edges)


def test_largest_component_tie_is_broken_by_lowest_airport_code(spark):
    membership_df = weak_components(
        create_capacity_df(spark, "C>D Z>B A>A")
    ).membership()
    assert collect_rows(component_summary(membership_df)) == [
        (3, [2, 2, 1], 2, ["B", "Z"])
    ]


def test_detects_communities_in_ring_of_cliques(spark, as_if_large):
    edges = {
        (clique + a, clique + b): 1
        for clique in "ABCD"
        for a, b in combinations("01234", 2)
    }
    edges |= {
        (f"{clique}0", f"{next_clique}1"): 1
        for clique, next_clique in zip("ABCD", "BCDA")
    }
    actual = as_dict(
        detect_communities(create_capacity_df(spark, edges)), "airport", "community"
    )
    assert actual == {
        airport: f"{airport[0]}0" for airport in brute_force.nodes_of(edges)
    }


def test_community_detection_converges_on_long_chain_and_grid(spark):
    edges = {(f"C{n}", f"C{n + 1}"): 1 for n in range(600)}
    edges |= {
        (f"G{n}", f"G{n + step}"): 1 for n in range(380) for step in (20, n % 20 < 19)
    }
    laws.assert_community_quality(
        detect_communities(create_capacity_df(spark, edges)), edges
    )


def test_community_detection_raises_when_not_converged(spark):
    with pytest.raises(NotSettledError):
        detect_communities(create_capacity_df(spark, "A>B B>C C>D D>E"), max_sweeps=1)
