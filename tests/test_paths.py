"""Tests for shortest paths and city-to-city routes on graphs small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from math import inf

import pytest

from skylattice.operators.centrality import betweenness
from skylattice.operators.edges import length_edges
from skylattice.operators.paths import paths_from, route_between, shortest_distances
from skylattice.operators.reach import closure_detours
from skylattice.operators.routes import (
    CityRoutes,
    distinct_searches,
    single_search,
    timetable,
)
from skylattice.operators.trips import Trips
from skylattice.plans.checkpoints import discarding
from skylattice.plans.graph import Graph
from skylattice.sources.schemas import TABLE_SCHEMAS
from tests import brute_force
from tests.support import (
    as_dict,
    assert_same_rows,
    parse_flight_rows,
    frame,
    create_weighted_graph,
    parse_edges,
    generate_edges,
    collect_rows,
)


def chain(length: int, prefix: str = "C") -> dict:
    return {(f"{prefix}{n}", f"{prefix}{n + 1}"): 1 for n in range(length)}


def test_breaks_ties_by_predecessor_distance_then_airport_code(spark):
    graph = create_weighted_graph(
        spark, "A>C:1 A>B:2 B>D:1 C>D:2 A>Z:1 Z>E:5 C>E:5 A>A:7 X>A"
    )
    paths = as_dict(paths_from(graph, "A"), "airport", "path")
    assert {airport: "".join(path) for airport, path in paths.items()} == {
        "A": "A",
        "B": "AB",
        "C": "AC",
        "Z": "AZ",
        "D": "ACD",
        "E": "ACE",
    }


def test_all_pairs_shortest_paths_match_brute_force(spark, either_way):
    edges = {route: length / 10 for route, length in generate_edges(seed=1).items()}
    expected = [
        (*pair, *result)
        for pair, result in brute_force.all_shortest_paths(edges).items()
    ]
    assert_same_rows(
        collect_rows(Trips(create_weighted_graph(spark, edges)).paths()), expected
    )


def test_paths_are_computed_per_date_and_exclude_null_dates(spark):
    day1, day2 = date(2024, 3, 1), date(2024, 3, 2)
    rows = parse_flight_rows("A>B:5", day1) + parse_flight_rows(
        "A>B:2 B>C:1", day2, first_id=1
    )
    flights_df = frame(
        spark,
        rows + parse_flight_rows("A>C:1", None, first_id=3),
        TABLE_SCHEMAS["flights"],
    )
    daily_graph = Graph(length_edges(flights_df, by=["fly_date"]), by=["fly_date"])
    paths_df = (
        paths_from(daily_graph, "A")
        .filter("legs > 0")
        .select("fly_date", "airport", "distance")
    )
    assert sorted(collect_rows(paths_df)) == [
        (day1, "B", 5.0),
        (day2, "B", 2.0),
        (day2, "C", 3.0),
    ]


def test_includes_unreachable_pairs_when_requested(spark):
    paths_df = Trips(create_weighted_graph(spark, "A>B:5")).paths(
        include_unreachable=True
    )
    assert sorted(collect_rows(paths_df)) == [
        ("A", "A", 0.0, ["A"]),
        ("A", "B", 5.0, ["A", "B"]),
        ("B", "A", inf, []),
        ("B", "B", 0.0, ["B"]),
    ]


def test_paths_have_no_hop_limit(spark):
    paths_df = paths_from(
        create_weighted_graph(spark, {**chain(40), ("C0", "C40"): 41}), "C0"
    )
    assert as_dict(paths_df, "airport", "path")["C40"] == [f"C{n}" for n in range(41)]


def test_converged_searches_are_checkpointed_separately_without_losing_rows(
    spark, as_if_large
):
    edges = {**chain(5), **{(f"S{n}", f"T{n}"): 1 for n in range(120)}}
    graph = create_weighted_graph(spark, edges)
    distances = shortest_distances(graph, graph.nodes().toDF("source"))
    expected = [
        (*pair, result[0])
        for pair, result in brute_force.all_shortest_paths(edges).items()
    ]
    assert_same_rows(collect_rows(distances.frame), expected)
    assert distances.rows == len(expected) and len(distances.folders) > 1


def test_route_between_terminates_early_at_destination(spark):
    graph = create_weighted_graph(spark, chain(400))
    with discarding() as checkpoints:
        assert collect_rows(route_between(graph, "C0", "C2")) == [
            ("C0", "C2", "C0 → C1 → C2", 2.0)
        ]
        assert len(checkpoints) < 10


def test_route_between_is_unaffected_by_airports_beyond_destination(spark, either_way):
    route_df = route_between(
        create_weighted_graph(spark, "A>B:1 B>C:1 C>D:1 A>E:9 E>F:1"), "A", "C"
    )
    assert collect_rows(route_df) == [("A", "C", "A → B → C", 2.0)]


def test_route_between_finds_shorter_path_with_more_hops(spark):
    graph = create_weighted_graph(spark, {**chain(12), ("C0", "C12"): 13})
    assert route_between(graph, "C0", "C12").first().distance == 12.0


def test_traverses_edge_with_weight_lost_to_float_rounding(spark, either_way):
    graph = create_weighted_graph(
        spark, {("A", "B"): 100, ("B", "C"): 1e-15, ("A", "C"): 500}
    )
    assert ("C", 100.0, 2, ["A", "B", "C"]) in collect_rows(paths_from(graph, "A"))
    assert collect_rows(route_between(graph, "A", "C")) == [
        ("A", "C", "A → B → C", 100.0)
    ]
    trips = Trips(graph)
    assert ("A", "C", 100.0, ["A", "B", "C"]) in collect_rows(trips.paths())
    assert as_dict(betweenness(trips), "airport", "paths_through") == {
        "A": 0,
        "B": 1,
        "C": 0,
    }


def test_paths_over_negligible_weights_use_fewest_hops_without_cycles(spark):
    edges = {("S", "Z"): 1e30} | parse_edges("Z>C Z>B B>C C>B C>Z B>A C>A")
    paths = as_dict(
        paths_from(create_weighted_graph(spark, edges), "S"), "airport", "path"
    )
    assert sorted(map("".join, paths.values())) == ["S", "SZ", "SZB", "SZBA", "SZC"]


def test_unrelated_searches_do_not_cross_join_cities(spark, capsys):
    fly_date, num_requests = date(2024, 3, 15), 30
    rows = [
        (n, f"O{n}", "HUB", f"From {n}", None, 1.0, fly_date, 1)
        for n in range(num_requests)
    ]
    rows += [
        (num_requests + n, "HUB", f"D{n}", None, f"To {n}", 1.0, fly_date, 1)
        for n in range(num_requests)
    ]
    requests = [(n, fly_date, f"From {n}", f"To {n}") for n in range(num_requests)]
    searches = distinct_searches(
        frame(spark, requests, TABLE_SCHEMAS["route_requests"])
    )
    routes = CityRoutes(
        timetable(frame(spark, rows, TABLE_SCHEMAS["flights"])), searches
    )
    with discarding() as checkpoints:
        assert sorted(row[-2] for row in collect_rows(routes.best())) == sorted(
            f"O{n} → HUB → D{n}" for n in range(num_requests)
        )
        assert {
            checkpoint.rows
            for checkpoint in checkpoints
            if "path" in checkpoint.frame.columns
        } == {num_requests}
        pairs_df = routes._connected_pairs()
        pairs_df.explain()
        assert (
            pairs_df.count() == num_requests
            and "LeftSemi" not in capsys.readouterr().out
        )


def test_equal_length_detour_is_not_reported(spark):
    graph = create_weighted_graph(spark, "A>H:1 H>B:1 A>B:2 H>C:1 A>C:5 H>D:1")
    assert sorted(collect_rows(closure_detours(graph, "A", "H"))) == [
        ("C", 2.0, 5.0),
        ("D", 2.0, None),
    ]


@pytest.mark.parametrize(("pick", "length"), [("last", 6.0), ("shortest", 4.0)])
def test_deduplication_strategy_determines_edge_length(spark, pick, length):
    rows = reversed(parse_flight_rows("A>B:9 A>B:4 A>B:-1 A>B:6 B>C:0"))
    edges_df = length_edges(frame(spark, rows, TABLE_SCHEMAS["flights"]), pick=pick)
    assert sorted(collect_rows(edges_df)) == [("A", "B", length), ("B", "C", 1.0)]


def test_unreachable_pairs_rank_last_in_airport_code_order(spark):
    dead_ends = " ".join(f"A{n}>X Y>B{n}" for n in range(8))
    flights_df = frame(
        spark,
        parse_flight_rows(f"{dead_ends} A7>B7:3 A0>H:2 H>B1:2"),
        TABLE_SCHEMAS["flights"],
    )
    routes_df = CityRoutes(
        timetable(flights_df), single_search(spark, "2024-03-15", "A", "B")
    ).best()
    assert sorted(row[3:] for row in collect_rows(routes_df)) == [
        (1, "A7", "B7", "A7 → B7", 3.0),
        (2, "A0", "B1", "A0 → H → B1", 4.0),
        (3, "A0", "B0", "No route found", None),
        (4, "A0", "B2", "No route found", None),
        (5, "A0", "B3", "No route found", None),
    ]
