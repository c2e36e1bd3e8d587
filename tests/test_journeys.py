"""Tests for multi-day journeys, block-wise bulk route searches and alternative routes."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations

import pytest

from skylattice.operators import routes, searches
from skylattice.operators.alternatives import find_alternative_routes
from skylattice.operators.journeys import earliest_arrivals
from skylattice.queries import routes_sql
from skylattice.queries.catalog import STUDIES
from skylattice.sources.folders import has_match
from skylattice.sources.schemas import TABLE_SCHEMAS
from tests import brute_force, laws
from tests.support import (
    assert_matches_sql,
    parse_flight_rows,
    frame,
    create_weighted_graph,
    parse_edges,
    generate_edges,
    collect_rows,
)


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def arrivals(spark, flights, requests):
    requests_df = frame(spark, requests, TABLE_SCHEMAS["route_requests"])
    return sorted(
        collect_rows(
            earliest_arrivals(
                frame(spark, flights, TABLE_SCHEMAS["flights"]), requests_df
            )
        )
    )


def test_earliest_arrivals_match_hand_computed_results(spark):
    timetable = {
        1: "A>B B>C C>H A>A",
        2: "A>H H>A",
        3: "H>Z",
        4: "A>Z Z>M1 M2>N",
        -90_000: "A>Z",
        900_000: "Z>F",
    }
    flights = [
        row
        for offset, spec in timetable.items()
        for row in parse_flight_rows(spec, day(offset))
    ]
    flights += [
        *parse_flight_rows("A>N", None),
        (0, "A", "Q", "Elsewhere", "Q", 1.0, day(5), 1),
    ]
    cases = [
        ((day(1), "A", "H"), (day(1), 0, 3)),
        # The later, direct flight to the stopover saves two legs.
        ((day(1), "A", "Z"), (day(3), 2, 2)),
        ((day(1), "A", "Z"), (day(3), 2, 2)),
        ((day(3), "A", "Z"), (day(4), 1, 1)),
        ((day(0), "A", "A"), (day(2), 2, 2)),
        # The flight to Q leaves airport A but has a different origin city, so it cannot be the first leg.
        ((day(1), "A", "Q"), (day(5), 4, 3)),
        ((day(-90_001), "A", "F"), (day(900_000), 990_001, 2)),
        ((day(1), "A", "N"), (None,) * 3),
        ((day(5), "A", "Z"), (None,) * 3),
        ((day(1), "Nowhere", "Z"), (None,) * 3),
        ((None, "A", "Z"), (None,) * 3),
        ((day(1), "A", None), (None,) * 3),
    ]
    requests, expected = (
        [(i, *row) for i, row in enumerate(rows)] for rows in zip(*cases)
    )
    assert arrivals(spark, flights, requests) == expected


def generate_timetable(num_flights, num_airports, num_days):
    rng = random.Random(num_flights)
    cities = [*"PQRSTUVW", None]
    flights = []
    for flight_id in range(num_flights):
        endpoints = rng.choices(range(num_airports), k=2)
        city_names = [
            cities[airport % 8] if rng.random() < 0.9 else rng.choice(cities)
            for airport in endpoints
        ]
        flights.append(
            (
                flight_id,
                *map(str, endpoints),
                *city_names,
                1.0,
                day(rng.randrange(num_days)),
                1,
            )
        )
    requests = [
        (i, day(rng.randrange(num_days)), *rng.choices(cities, k=2)) for i in range(60)
    ]
    return flights, requests


@pytest.mark.parametrize(("days", "blocks"), [(400, 1), (25, 2)])
def test_earliest_arrivals_match_brute_force(spark, monkeypatch, days, blocks):
    monkeypatch.setattr(searches, "block_count", lambda *_: blocks)
    tables = generate_timetable(300, 12, days)
    assert arrivals(spark, *tables) == brute_force.earliest_arrivals(*tables)


def test_earliest_arrivals_with_large_table_plans(spark, as_if_large):
    tables = generate_timetable(70, 8, 300)
    assert arrivals(spark, *tables) == brute_force.earliest_arrivals(*tables)


def test_earliest_arrivals_with_empty_inputs(spark):
    assert arrivals(spark, [], [(1, day(1), "A", "B")]) == [(1, None, None, None)]
    assert arrivals(spark, parse_flight_rows("A>B"), []) == []


@pytest.mark.parametrize("name", ["best_routes_for_requests", "city_route_matrix"])
def test_bulk_routes_delete_distance_checkpoints_between_blocks(
    spark, awkward_dir, monkeypatch, request, name
):
    checkpoints = []
    original_shortest_distances = routes.shortest_distances

    def shortest_distances_spy(*args, **kwargs):
        assert not any(
            has_match(spark, path)
            for checkpoint in checkpoints
            for path in checkpoint.folders
        )
        checkpoints.append(original_shortest_distances(*args, **kwargs))
        return checkpoints[-1]

    if name == "city_route_matrix":
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(searches, "block_count", lambda *_: 2)
    monkeypatch.setattr(routes, "shortest_distances", shortest_distances_spy)
    sql = getattr(routes_sql, name.upper())
    assert_matches_sql(STUDIES[name](spark, awkward_dir), awkward_dir, sql)
    assert len(checkpoints) == 2


def test_alternative_routes_are_k_shortest_and_first_matches_shortest_path(spark):
    # Every walk through the clique returns to X, so there is only one simple path from S to T.
    edges = generate_edges(seed=4, nodes=12, count=60) | parse_edges("S>X X>T:90")
    edges |= {
        edge: 1 for pair in combinations("Xabcdefg", 2) for edge in (pair, pair[::-1])
    }
    endpoints = [("S", "T"), ("T", "S"), ("?", "?"), (None, "S"), ("N1", "N2")]
    endpoints += [
        (f"N{n}", f"N{(n + step) % 12}") for n in range(12) for step in (1, 5)
    ]
    pairs = [(pair_id, *pair) for pair_id, pair in enumerate(endpoints)]
    pairs_df = frame(spark, pairs, TABLE_SCHEMAS["airport_pairs"])
    routes_df = find_alternative_routes(
        create_weighted_graph(spark, edges), pairs_df, places=4
    )
    laws.assert_k_shortest_paths(routes_df, edges, pairs, 4)
    expected_paths = brute_force.all_shortest_paths(edges)
    assert all(
        row[4] == expected_paths[row[1:3]][1]
        for row in collect_rows(routes_df)
        if row[3] == 1 and row[5]
    )
