"""Tests that algorithms on long chains match brute force in far fewer iterations than hops."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest

from skylattice.operators import chains, cohesion, journeys, paths
from skylattice.operators.components import strong_components
from skylattice.operators.cuts import MinimumCut
from skylattice.operators.reach import closure_detours, nearest_hubs, widest_routes
from skylattice.plans.checkpoints import discarding
from skylattice.plans.graph import Graph
from skylattice.sources.schemas import TABLE_SCHEMAS
from tests import brute_force, laws
from tests.support import (
    as_dict,
    assert_same_rows,
    create_capacity_df,
    parse_flight_rows,
    frame,
    create_weighted_graph,
    parse_edges,
    collect_rows,
)


def chain(
    start: str, prefix: str, end: str, num_edges: int
) -> dict[tuple[str, str], int]:
    return dict.fromkeys(
        pairwise([start, *(f"{prefix}{n}" for n in range(1, num_edges)), end]), 1
    )


@pytest.fixture
def impatient(monkeypatch):
    """Lower the threshold for treating a search as deep to two iterations."""
    for module in (chains, cohesion, journeys, paths):
        monkeypatch.setattr(module, "PLAIN_STEPS", 2)


def test_counts_descendants_of_deep_trees_in_few_iterations(spark):
    rng = random.Random(1)
    trees = {
        source: {0: None}
        | {n: max(0, n - rng.choice(parent_offsets)) for n in range(1, 900)}
        for source, parent_offsets in enumerate([[1], [1, 1, 2], [900]])
    }
    expected = Counter()
    for source, parents in trees.items():
        for node in range(899, 0, -1):
            expected[source, parents[node]] += 1 + expected[source, node]
    rows = [
        (source, *edge) for source, parents in trees.items() for edge in parents.items()
    ]
    saved_trees = paths.save_trees(
        frame(spark, rows, "source int, node int, previous int")
    )
    with discarding() as checkpoints:
        result_df = paths.count_descendants(
            create_weighted_graph(spark, "A>B"), saved_trees
        )
        actual = collect_rows(
            result_df.select("source", "node", "previous", "descendants")
        )
    assert sorted(actual) == sorted(
        (s, n, trees[s][n], count) for (s, n), count in expected.items()
    )
    assert len(checkpoints) <= 15


def test_long_cycle_is_one_strongly_connected_component(spark, impatient, steps):
    edges = chain("A", "r", "A", 400) | parse_edges("A>B")
    result_df = strong_components(create_weighted_graph(spark, edges)).membership()
    assert as_dict(result_df, "airport", "component") == brute_force.strong_components(
        edges
    )
    assert sum(steps) < 60


def test_core_numbers_match_brute_force_on_tails_bridges_and_cycles(
    spark, either_way, impatient, steps
):
    edges = dict.fromkeys([*combinations("ABCD", 2), *combinations("XYZ", 2)], 1)
    edges |= chain("A", "bridge", "X", 40) | chain("B", "tail", "T", 300)
    edges |= (
        chain("C", "loop", "C", 9)
        | chain("R", "ring", "R", 7)
        | chain("P", "line", "Q", 30)
    )
    result_df = cohesion.core_numbers(create_weighted_graph(spark, edges).edges)
    assert_same_rows(collect_rows(result_df), brute_force.k_core_decomposition(edges))
    assert sum(steps) < 20


def test_max_flow_and_path_decomposition_on_long_chains(spark, impatient, steps):
    # The sink pulls flow through both chains downstream of m, so one chain's flow must be cancelled.
    edges = parse_edges("s>m") | chain("s", "c", "t", 300)
    edges |= chain("m", "a", "t", 300) | chain("m", "b", "t", 300)
    cut = MinimumCut(create_capacity_df(spark, edges), "s", "t")
    laws.assert_maximum_flow(cut.assignment(), edges, "s", "t")
    laws.assert_disjoint_routes(cut.disjoint_routes(), edges, "s", "t")
    assert sum(steps) < 150


def test_bottleneck_edge_limits_all_downstream_airports(spark, impatient, steps):
    edges = dict.fromkeys(chain("S", "c", "c300", 300), 9) | parse_edges(
        "c99>c100:5 c250>c251:2"
    )
    result_df = widest_routes(Graph(create_capacity_df(spark, edges)), "S")
    expected = {f"c{n}": 9 if n < 100 else 5 if n <= 250 else 2 for n in range(1, 301)}
    assert as_dict(result_df, "airport", "bottleneck") == expected and sum(steps) < 40


def test_shortcut_edges_do_not_cross_closed_airport(spark, impatient, steps):
    edges = chain("S", "a", "T", 200) | chain("S", "b", "T", 300)
    result_df = closure_detours(create_weighted_graph(spark, edges), "S", closed="a77")
    expected = [("T", 200, 300), *((f"a{n}", n, None) for n in range(78, 200))]
    assert sorted(collect_rows(result_df)) == sorted(expected) and sum(steps) < 40


def test_finds_nearest_hub_across_long_chain(spark, impatient, steps):
    edges = chain("c0", "c", "H", 300) | parse_edges("H>X H>Y")
    result_df = nearest_hubs(create_weighted_graph(spark, edges)).dropna()
    expected = [("H", "H", 0), *((f"c{n}", "H", 300 - n) for n in range(300))]
    assert sorted(collect_rows(result_df)) == sorted(expected) and sum(steps) < 40


def test_earliest_arrivals_considers_later_connection_with_fewer_legs(
    spark, impatient, steps
):
    def offset_to_date(offset):
        return date(2024, 1, 1) + timedelta(days=offset)

    # The long chain reaches H on day 99 and the short one on day 149, in time for the flight to Z.
    timetable = [(leg, n // 3) for n, leg in enumerate(chain("A", "a", "H", 300))]
    timetable += [(leg, n) for n, leg in enumerate(chain("A", "b", "H", 150))]
    timetable += [
        (leg, offset) for leg in chain("H", "c", "M", 20) for offset in (120, 160)
    ]
    timetable.append((("M", "Z"), 200))
    flights = [
        row
        for leg, offset in timetable
        for row in parse_flight_rows(">".join(leg), offset_to_date(offset))
    ]
    request_specs = [
        (0, "A", "H"),
        (0, "A", "M"),
        (0, "A", "Z"),
        (1, "A", "Z"),
        (130, "H", "Z"),
    ]
    requests = [
        (i, offset_to_date(start), *cities)
        for i, (start, *cities) in enumerate(request_specs)
    ]
    result_df = journeys.earliest_arrivals(
        frame(spark, flights, TABLE_SCHEMAS["flights"]),
        frame(spark, requests, TABLE_SCHEMAS["route_requests"]),
    )
    expected = brute_force.earliest_arrivals(flights, requests)
    assert [row[3] for row in expected] == [300, 320, 171, None, 21]
    assert sorted(collect_rows(result_df)) == expected and sum(steps) < 60
