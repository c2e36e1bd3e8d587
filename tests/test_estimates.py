"""Tests for sampled estimates on graphs larger than the sample, and for the ML models."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date
from itertools import permutations

import pytest

from skylattice.learning.distances import estimate_distances, held_out_error
from skylattice.learning.new_routes import (
    Weights,
    select_top_candidates,
    count_hits,
    predict_new_routes,
)
from skylattice.learning.roles import assign_airport_roles
from skylattice.operators import estimates, searches
from skylattice.operators.centrality import MEASURES
from skylattice.plans.checkpoints import discarding, save
from skylattice.plans.graph import Graph
from skylattice.plans.sizing import TASK_ROWS, settings
from skylattice.sources.schemas import REGISTER_SCHEMA, TABLE_SCHEMAS
from skylattice.sources.tables import load
from tests import brute_force, laws
from tests.support import (
    as_dict,
    assert_same_rows,
    create_capacity_df,
    parse_flight_rows,
    frame,
    create_weighted_graph,
    generate_edges,
    collect_rows,
)

CUTOFF = "2024-05-01"


@pytest.fixture(scope="module")
def spokes():
    """Return the edges and exact shortest paths of a hub-and-spoke graph.

    The graph has four connected hubs, 500 spokes, a dead end and a disconnected component.
    """
    rng = random.Random(8)
    edges = {
        (f"H{a}", f"H{b}"): 300 + 50 * a for a in range(4) for b in range(4) if a != b
    }
    for i in range(500):
        spoke = f"S{i}"
        hub = f"H{rng.choice([0, 0, 0, 1, 2, 3])}"
        edges[spoke, hub] = edges[hub, spoke] = rng.randint(50, 600)
    edges |= {("H1", "END"): 90, ("L1", "L2"): 5, ("L2", "L3"): 7}
    return edges, brute_force.all_shortest_paths(edges)


@pytest.mark.parametrize(
    ("estimate", "error", "assert_close"),
    [
        (estimates.approximate_betweenness, 0.205, laws.assert_close_betweenness),
        (estimates.approximate_closeness, 0.205, laws.assert_close_closeness),
        (estimates.trip_percentiles, 0.1025, laws.assert_close_percentiles),
    ],
)
def test_150_samples_meet_tolerance_without_computing_all_pairs(
    spark, spokes, estimate, error, assert_close
):
    edges, paths = spokes
    with discarding() as checkpoints:
        assert_close(estimate(create_weighted_graph(spark, edges), error=error), paths)
        assert max(checkpoint.rows for checkpoint in checkpoints) < len(paths) / 2


@pytest.mark.parametrize("in_blocks", [False, True])
def test_percentiles_of_fractional_distances_avoid_one_row_per_length(
    spark, monkeypatch, in_blocks
):
    if in_blocks:
        monkeypatch.setattr(searches, "find_regions", lambda *_: None)
        monkeypatch.setattr(searches, "block_count", lambda *_: 2)
    rng = random.Random(5)
    codes = [f"S{i}" for i in range(101)]
    edges = {
        edge: rng.uniform(1000, 1010)
        for code in codes
        for edge in (("H", code), (code, "H"))
    }
    two_hop_lengths = [
        edges[src, "H"] + edges["H", dst] for src, dst in permutations(codes, 2)
    ]
    lengths = sorted([*edges.values(), *two_hop_lengths])
    percentiles = [0, *estimates.PERCENTILES, 100]
    with settings(spark, {TASK_ROWS: "10000"}), discarding() as checkpoints:
        result_df = estimates.trip_percentiles(
            create_weighted_graph(spark, edges), percentiles
        )
        expected = {
            p: lengths[min(p * len(lengths) // 100, len(lengths) - 1)]
            for p in percentiles
        }
        assert as_dict(result_df, "percentile_no", "distance_estimate") == expected
        row_counts = [
            checkpoint.rows
            for checkpoint in checkpoints
            if "weight" in checkpoint.frame.columns
        ]
        assert max(row_counts) < len(lengths) / 5


def test_percentiles_handle_subnormal_and_overflowing_distances(spark):
    edges = {("A", "B"): 1e308, ("B", "C"): 1.00000001e308, ("X", "Y"): 5e-324}
    result_df = estimates.trip_percentiles(
        create_weighted_graph(spark, edges), [10, 30, 60, 90]
    )
    expected = {10: 5e-324, 30: 1e308, 60: 1.00000001e308, 90: math.inf}
    assert as_dict(result_df, "percentile_no", "distance_estimate") == expected


@pytest.fixture(scope="module")
def far_dead_end(spark):
    """Return the edge table and spoke distances for a hub with 2,000 spokes and an outlier dead end."""
    rng = random.Random(3)
    miles = {f"S{i}": rng.randint(50, 150) for i in range(2000)}
    edges = {
        edge: miles[spoke] for spoke in miles for edge in (("H", spoke), (spoke, "H"))
    }
    return create_weighted_graph(spark, edges | {("H", "END"): 200_000}).table, miles


@pytest.mark.parametrize("seed", range(3))
def test_default_closeness_accounts_for_distant_dead_end(spark, far_dead_end, seed):
    edges, miles = far_dead_end
    hub_distance_sum = sum(miles.values()) + 200_000
    expected = {
        spoke: 2001 / (2000 * distance + hub_distance_sum)
        for spoke, distance in miles.items()
    }
    with discarding() as checkpoints:
        result_df = estimates.approximate_closeness(Graph(edges), seed=seed)
        laws.assert_closeness_within_tolerance(
            result_df, expected | {"H": 2001 / hub_distance_sum, "END": 0}
        )
        assert max(checkpoint.rows for checkpoint in checkpoints) < 2002**2 / 2


def test_default_betweenness_is_sampled_and_within_tolerance(spark, far_dead_end):
    with discarding() as checkpoints:
        result_df = estimates.approximate_betweenness(Graph(far_dead_end[0]))
        nonzero_rows = collect_rows(result_df.filter("betweenness_estimate != 0"))
        assert nonzero_rows == [("H", pytest.approx(2000 / 2001, rel=0.1))]
        assert max(checkpoint.rows for checkpoint in checkpoints) < 2002**2 / 2


def test_top_candidates_match_brute_force(spark, either_way):
    edges = {
        route: 1 for route in generate_edges(seed=9, count=160) if route[0] != route[1]
    }
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    airports = brute_force.nodes_of(edges)
    expected = []
    for src in airports:
        scores = {
            dst: math.log1p(in_degree[dst])
            + 0.37 * math.log1p(out_degree[dst])
            + ((dst, src) in edges)
            for dst in airports
            if dst != src and (src, dst) not in edges
        }
        top_destinations = sorted(
            scores, key=lambda dst: (-scores[dst], -in_degree[dst], dst)
        )[:4]
        expected += [
            (src, rank, dst, scores[dst])
            for rank, dst in enumerate(top_destinations, start=1)
        ]
    candidates_df = select_top_candidates(
        save(create_capacity_df(spark, edges)), Weights(0.0, 1.0, 0.37, 1.0), 4
    )
    assert_same_rows(collect_rows(candidates_df), expected)


def test_held_out_flights_do_not_leak_into_route_predictions(spark, awkward_dir):
    flights_df = load(spark, awkward_dir, "flights")
    train_df = flights_df.filter(f"fly_date < '{CUTOFF}'")
    predictions = [
        collect_rows(predict_new_routes(df, CUTOFF)[0]) for df in (flights_df, train_df)
    ]
    assert_same_rows(*predictions)


def test_insufficient_training_data_is_reported_as_not_fitted(spark):
    predictions_df, weights = predict_new_routes(
        frame(spark, parse_flight_rows("A>B"), TABLE_SCHEMAS["flights"]), CUTOFF
    )
    assert not weights.fitted and [row[:3] for row in collect_rows(predictions_df)] == [
        ("B", 1, "A")
    ]


@pytest.mark.parametrize(("routes", "predicted"), [(0, 345.5), (3, 420)])
def test_distance_model_handles_small_training_sets(spark, routes, predicted):
    register_df = frame(
        spark, [(f"P{n}", "", "", 10.0 + n, 5.0) for n in range(7)], REGISTER_SCHEMA
    )
    train_rows = parse_flight_rows(
        " ".join(f"P0>P{n}:{80 * n + 20}" for n in range(1, routes + 1))
    )
    held_out_rows = parse_flight_rows("P1>P6:420", date(2024, 6, 1), first_id=100)
    result_df = estimate_distances(
        frame(spark, train_rows + held_out_rows, TABLE_SCHEMAS["flights"]),
        register_df,
        CUTOFF,
    )
    assert result_df.filter("held_out").first().predicted_distance == pytest.approx(
        predicted, rel=1e-3
    )
    assert held_out_error(result_df).first().training_routes == routes


def test_count_hits_ignores_flights_before_cutoff(spark):
    rows = parse_flight_rows("A>B") + parse_flight_rows(
        "A>C A>C C>A", date(2024, 5, 1), first_id=1
    )
    flights_df = frame(spark, rows, TABLE_SCHEMAS["flights"])
    hits_df = count_hits(create_capacity_df(spark, "A>B A>C A>D"), flights_df, CUTOFF)
    assert collect_rows(hits_df) == [(3, 1)]


def test_held_out_routes_do_not_leak_into_distance_model(spark):
    # Along a meridian, flight distance is 80 miles per degree plus a fixed 20 miles.
    register_df = frame(
        spark, [(f"P{n}", "", "", 10.0 + n, 5.0) for n in range(14)], REGISTER_SCHEMA
    )
    train_rows = parse_flight_rows(
        " ".join(f"P0>P{n}:{80 * n + 20}" for n in range(1, 14))
    )
    held_out_rows = parse_flight_rows(
        "P1>P6:500 P2>P7:500", date(2024, 6, 1), first_id=100
    )
    result_df = estimate_distances(
        frame(spark, train_rows + held_out_rows, TABLE_SCHEMAS["flights"]),
        register_df,
        CUTOFF,
    )
    predicted = as_dict(result_df.filter("held_out"), "src", "predicted_distance")
    assert predicted == pytest.approx({"P1": 420, "P2": 420}, rel=1e-3)
    assert collect_rows(held_out_error(result_df))[0] == pytest.approx(
        (2, 80, 80, 13), rel=1e-2
    )


@pytest.mark.parametrize("airports", [0, 1, 3])
def test_roles_with_fewer_distinct_feature_vectors_than_clusters(spark, airports):
    codes = [f"A{i}" for i in range(airports)]
    schema = ", ".join(["airport string", *(f"{name} double" for name in MEASURES)])
    scores_df = frame(spark, [(code, 0.0, 0.0, None, 0.3) for code in codes], schema)
    degrees_df = scores_df.selectExpr("airport", "1 AS in_degree", "1 AS out_degree")
    roles = as_dict(assign_airport_roles(scores_df, degrees_df), "airport", "role")
    assert roles == dict.fromkeys(codes, "dead_end")
