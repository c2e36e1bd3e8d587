"""Tests for maximum flows, minimum cuts and disjoint routes."""

from __future__ import annotations

from itertools import permutations

import pytest

from skylattice.errors import NotSettledError
from skylattice.operators.cuts import MinimumCut
from skylattice.operators.flow import max_flows
from tests import brute_force, laws
from tests.support import (
    create_capacity_df,
    frame,
    parse_edges,
    generate_edges,
    collect_rows,
)

# The shortest path, s-a-b-t, blocks the other two until the flow on its middle edge is cancelled.
FLOW_CANCELLATION_EDGES = "s>a a>b b>t a>c c>d d>t s>e e>f f>b"


def assert_all_pairs_solved(spark, edges, airports):
    pairs = list(permutations(airports, 2))
    pairs_df = frame(spark, pairs, "source string, sink string")
    flows = max_flows(create_capacity_df(spark, edges), pairs_df)
    cuts = [brute_force.minimum_cut(edges, *pair) for pair in pairs]
    expected = [(*pair, value, len(side)) for pair, (value, side) in zip(pairs, cuts)]
    assert sorted(collect_rows(flows.values())) == sorted(expected)


@pytest.mark.parametrize("largest", [1, 50])
def test_all_pairs_max_flows_match_brute_force(spark, largest):
    edges = generate_edges(seed=6, nodes=18, count=75, largest=largest)
    assert_all_pairs_solved(spark, edges, brute_force.nodes_of(edges))


def test_max_flows_with_large_graph_plans(spark, as_if_large):
    assert_all_pairs_solved(
        spark, generate_edges(seed=7, nodes=9, count=36), ["N1", "N2", "N7"]
    )


def test_selects_minimum_cut_closest_to_source(spark):
    cut = MinimumCut(create_capacity_df(spark, "s>a s>b a>c b>c c>d d>t x>s"), "s", "t")
    assert collect_rows(cut.cut_edges()) == [("c", "d", 1, 1)]


def test_flow_is_rerouted_and_decomposed_into_disjoint_routes(spark):
    edges = parse_edges(f"{FLOW_CANCELLATION_EDGES} a>s t>d b>b x>t")
    cut = MinimumCut(create_capacity_df(spark, edges), "s", "t")
    assert cut.max_flow == 2
    laws.assert_maximum_flow(cut.assignment(), edges, "s", "t")
    laws.assert_disjoint_routes(cut.disjoint_routes(), edges, "s", "t")


@pytest.mark.parametrize(("source", "sink"), [("gone", "t"), ("s", "gone"), ("t", "s")])
def test_missing_or_disconnected_terminals_have_zero_flow(spark, source, sink):
    edges = parse_edges("s>a:3 a>t:2 a>z:0")
    cut = MinimumCut(create_capacity_df(spark, edges), source, sink)
    assert cut.max_flow == 0
    laws.assert_cut_sides(cut.sides(), edges, source, sink)
    laws.assert_minimum_cut(cut.cut_edges(), edges, source, sink)


def test_rejects_identical_source_and_sink(spark):
    with pytest.raises(ValueError, match="must differ"):
        MinimumCut(create_capacity_df(spark, "s>t"), "s", "s")


def test_minimum_cut_raises_when_flow_does_not_converge(spark):
    with pytest.raises(NotSettledError):
        MinimumCut(
            create_capacity_df(spark, FLOW_CANCELLATION_EDGES), "s", "t", max_phases=1
        )
