"""Tests for studies with no SQL equivalent, validated against brute force or held-out data."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import islice
from statistics import mean, median

import pytest

from skylattice.queries import components, estimates, flows, graphs, paths, structure
from skylattice.queries.defaults import (
    BUSIEST_AIRPORT,
    BUSIEST_CITY,
    ISLAND_AIRPORT,
    REMOTE_AIRPORT,
    REMOTE_CITY,
    TRAINING_CUTOFF,
)
from skylattice.queries.graphs_sql import MERGE_FLIGHT_GRAPH
from skylattice.queries.records_sql import ROUTE_DISTANCE_AUDIT
from skylattice.queries.routes import earliest_arrivals
from skylattice.queries.shared_sql import EDGES, LEGS
from tests import brute_force, laws
from tests.support import Edges, as_dict, assert_same_rows, collect_rows, run_sql


@cache
def edges_by(data_dir: str, value: str) -> Edges:
    rows = collect_rows(
        run_sql(data_dir, f"WITH {EDGES} SELECT src, dst, {value} FROM edges")
    )
    return {(src, dst): weight for src, dst, weight in rows}


@cache
def true_paths(data_dir: str) -> dict:
    return brute_force.all_shortest_paths(edges_by(data_dir, "length"))


def get_flown_routes(data_dir: str, comparison_op: str) -> set[tuple[str, str]]:
    condition = f"src <> dst AND fly_date {comparison_op} '{TRAINING_CUTOFF}'"
    routes = run_sql(
        data_dir, f"WITH {LEGS} SELECT src, dst FROM legs WHERE {condition}"
    )
    return set(collect_rows(routes))


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, f"FROM {name}"))


def test_network_split(spark, data_dir):
    cut_df = flows.network_split(spark, data_dir)
    laws.assert_minimum_cut(
        cut_df, edges_by(data_dir, "1"), BUSIEST_AIRPORT, ISLAND_AIRPORT
    )


def test_cut_partition(spark, data_dir):
    sides_df = flows.cut_partition(spark, data_dir)
    laws.assert_cut_sides(
        sides_df, edges_by(data_dir, "1"), BUSIEST_AIRPORT, ISLAND_AIRPORT
    )


def test_disjoint_routes(spark, data_dir):
    routes_df = flows.disjoint_routes(spark, data_dir)
    laws.assert_disjoint_routes(
        routes_df, edges_by(data_dir, "1"), BUSIEST_AIRPORT, ISLAND_AIRPORT
    )


def test_seat_capacity_cut(spark, data_dir):
    cut_df = flows.seat_capacity_cut(spark, data_dir)
    seats = edges_by(data_dir, "seats")
    laws.assert_minimum_cut(cut_df, seats, BUSIEST_AIRPORT, ISLAND_AIRPORT)
    assert all(
        seats[src, dst] == capacity for src, dst, capacity, _ in collect_rows(cut_df)
    )


def test_seat_flow_assignment(spark, data_dir):
    flow_df = flows.seat_flow_assignment(spark, data_dir)
    laws.assert_maximum_flow(
        flow_df, edges_by(data_dir, "seats"), REMOTE_AIRPORT, ISLAND_AIRPORT
    )


def test_pair_max_flows(spark, data_dir):
    expected = []
    for pair_id, source, sink in collect_rows(run_sql(data_dir, "FROM airport_pairs")):
        if source is None or sink is None or source == sink:
            expected.append((pair_id, None, None))
        else:
            max_flow, source_side = brute_force.minimum_cut(
                edges_by(data_dir, "1"), source, sink
            )
            expected.append((pair_id, max_flow, len(source_side)))
    assert_same_rows(collect_rows(flows.pair_max_flows(spark, data_dir)), expected)


def test_airport_communities(spark, data_dir):
    communities_df = components.airport_communities(spark, data_dir)
    laws.assert_community_quality(communities_df, edges_by(data_dir, "1"))


def test_airport_communities_on_hub_network(spark, sample_dir):
    communities_df = components.airport_communities(spark, sample_dir)
    laws.assert_community_quality(communities_df, edges_by(sample_dir, "1"))


def test_approx_betweenness(spark, data_dir):
    betweenness_df = estimates.approx_betweenness(spark, data_dir)
    laws.assert_close_betweenness(betweenness_df, true_paths(data_dir))


def test_approx_closeness(spark, data_dir):
    laws.assert_close_closeness(
        estimates.approx_closeness(spark, data_dir), true_paths(data_dir)
    )


def test_approx_trip_percentiles(spark, data_dir):
    percentiles_df = estimates.approx_trip_percentiles(spark, data_dir)
    laws.assert_close_percentiles(percentiles_df, true_paths(data_dir))


def test_approx_reach_by_legs(spark, data_dir):
    reach_df = estimates.approx_reach_by_legs(spark, data_dir)
    laws.assert_reach_within_tolerance(reach_df, edges_by(data_dir, "1"))


def test_approx_window_density(spark, data_dir):
    exact_counts_sql = f"""
        WITH {LEGS}, ends AS (SELECT *, unnest([src, dst]) AS airport FROM legs)
        SELECT window_id, count(airport) // 2, count(DISTINCT airport),
            count(DISTINCT (src, dst)) FILTER (src IS NOT NULL)
        FROM date_windows LEFT JOIN ends ON fly_date BETWEEN start_date AND end_date
        GROUP BY window_id ORDER BY window_id
    """
    actual = sorted(collect_rows(estimates.approx_window_density(spark, data_dir)))
    for row, expected in zip(
        actual, collect_rows(run_sql(data_dir, exact_counts_sql)), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:4] == pytest.approx(expected[2:], rel=0.05, abs=2)
        num_airports, num_edges, density = row[2:]
        assert density == pytest.approx(
            2 * num_edges / (num_airports * (num_airports - 1) or math.inf)
        )


def test_estimate_route_distances(spark, data_dir):
    actual = collect_rows(estimates.estimate_route_distances(spark, data_dir))
    train_routes = get_flown_routes(data_dir, "<")
    expected = [
        (src, dst, (src, dst) not in train_routes, observed)
        for src, dst, _, observed, great_circle, _ in collect_rows(
            run_sql(data_dir, ROUTE_DISTANCE_AUDIT)
        )
        if great_circle is not None
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(0 < predicted < math.inf for *_, predicted in actual)


def test_distance_model_outperforms_great_circle_baseline(spark, sample_dir):
    great_circle = {
        row[:2]: row[4]
        for row in collect_rows(run_sql(sample_dir, ROUTE_DISTANCE_AUDIT))
    }
    predictions_df = estimates.estimate_route_distances(spark, sample_dir)
    held_out = collect_rows(
        predictions_df.filter("held_out AND observed_distance IS NOT NULL")
    )
    model_error = median(
        abs(predicted - observed) for *_, observed, predicted in held_out
    )
    baseline_error = median(
        abs(great_circle[src, dst] - observed) for src, dst, _, observed, _ in held_out
    )
    assert len(held_out) >= 20 and model_error <= baseline_error / 2


def test_predict_new_routes(spark, data_dir):
    predictions_df = estimates.predict_new_routes(spark, data_dir)
    laws.assert_valid_link_predictions(predictions_df, get_flown_routes(data_dir, "<"))


def test_route_predictions_outperform_popularity_baseline(spark, sample_dir):
    train_routes = get_flown_routes(sample_dir, "<")
    test_routes = get_flown_routes(sample_dir, ">=")
    in_degree = Counter(dst for _, dst in train_routes)
    ranked_airports = sorted(
        brute_force.nodes_of(train_routes), key=lambda code: (-in_degree[code], code)
    )
    baseline_routes = {
        route
        for src in ranked_airports
        for route in islice(
            (
                (src, dst)
                for dst in ranked_airports
                if dst != src and (src, dst) not in train_routes
            ),
            10,
        )
    }
    predicted_routes = set(
        collect_rows(
            estimates.predict_new_routes(spark, sample_dir).select("src", "dst")
        )
    )
    assert len(predicted_routes & test_routes) > len(baseline_routes & test_routes)


def test_airport_role_clusters(spark, data_dir):
    clusters_df = estimates.airport_role_clusters(spark, data_dir)
    edges = edges_by(data_dir, "1")
    roles = as_dict(clusters_df, "airport", "role")
    assert roles.keys() == brute_force.nodes_of(edges)
    assert roles[BUSIEST_AIRPORT] == "hub"
    origins = {src for src, dst in edges if src != dst}
    label_matches = [
        (role == "dead_end") == (code not in origins) for code, role in roles.items()
    ]
    assert mean(label_matches) > 0.9


def test_critical_airports(spark, data_dir):
    actual = collect_rows(structure.critical_airports(spark, data_dir))
    assert_same_rows(actual, brute_force.critical_airports(edges_by(data_dir, "1")))


def test_critical_links(spark, data_dir):
    actual = collect_rows(structure.critical_links(spark, data_dir))
    assert_same_rows(actual, brute_force.critical_links(edges_by(data_dir, "1")))


def test_network_backbone(spark, data_dir):
    actual = collect_rows(structure.network_backbone(spark, data_dir))
    assert_same_rows(
        actual, brute_force.minimum_spanning_forest(edges_by(data_dir, "length"))
    )


def test_airport_cores(spark, data_dir):
    actual = collect_rows(structure.airport_cores(spark, data_dir))
    assert_same_rows(actual, brute_force.k_core_decomposition(edges_by(data_dir, "1")))


def test_earliest_arrivals(spark, data_dir):
    tables = (read_table_rows(data_dir, name) for name in ("flights", "route_requests"))
    actual = collect_rows(earliest_arrivals(spark, data_dir))
    assert_same_rows(actual, brute_force.earliest_arrivals(*tables))


def test_alternative_routes(spark, data_dir):
    routes_df = paths.alternative_routes(spark, data_dir)
    pairs = read_table_rows(data_dir, "airport_pairs")
    laws.assert_k_shortest_paths(routes_df, edges_by(data_dir, "length"), pairs, 5)


def test_split_by_capacity(spark, data_dir):
    seats, expected = edges_by(data_dir, "seats"), []
    for pair_id, source, sink in read_table_rows(data_dir, "airport_pairs"):
        if None not in (source, sink) and source != sink:
            max_flow, source_side = brute_force.minimum_cut(seats, source, sink)
            cut_edges = [
                (src, dst)
                for src, dst in seats
                if src in source_side and dst not in source_side
            ]
            expected += [
                (pair_id, *edge, seats[edge], max_flow, len(source_side))
                for edge in cut_edges
            ]
    assert_same_rows(collect_rows(flows.split_by_capacity(spark, data_dir)), expected)


def test_split_side_profiles(spark, data_dir):
    edges, expected = edges_by(data_dir, "1"), []
    _, source_side = brute_force.minimum_cut(edges, BUSIEST_AIRPORT, ISLAND_AIRPORT)
    for name, side in (
        ("reachable", source_side),
        ("non_reachable", brute_force.nodes_of(edges) - source_side),
    ):
        internal_edges = [edge for edge in edges if side.issuperset(edge)]
        num_outgoing = sum(src in side for src, _ in edges) - len(internal_edges)
        degree = Counter(node for edge in internal_edges for node in edge)
        top_airport = max(sorted(side), key=degree.__getitem__)
        density = (
            2 * len(internal_edges) / (len(side) * (len(side) - 1))
            if len(side) > 1
            else 0.0
        )
        expected.append(
            (
                name,
                len(side),
                len(internal_edges),
                num_outgoing,
                density,
                top_airport,
                degree[top_airport],
            )
        )
    assert_same_rows(collect_rows(flows.split_side_profiles(spark, data_dir)), expected)


def test_city_capacity_cut(spark, data_dir):
    flights = [
        row
        for row in read_table_rows(data_dir, "flights")
        if None not in (*row[1:3], row[6])
    ]
    seats = Counter()
    day_counts = Counter(
        route_day[:2] for route_day in {(*row[1:3], row[6]) for row in flights}
    )
    for row in flights:
        seats[row[1:3]] += max(row[7] or 0, 0)
    daily_seats = {
        route: Fraction(seats[route], day_counts[route]) for route in day_counts
    }
    sources = {row[1] for row in flights if row[3] == BUSIEST_CITY}
    sinks = {row[2] for row in flights if row[4] == REMOTE_CITY} - sources
    terminal_edges = [("from", source) for source in sources] + [
        (sink, "to") for sink in sinks
    ]
    max_flow, source_side = brute_force.minimum_cut(
        daily_seats | dict.fromkeys(terminal_edges, 10**15), "from", "to"
    )
    cut_edges = [
        (src, dst)
        for src, dst in daily_seats
        if src in source_side and dst not in source_side
    ]
    expected = [
        (*edge, float(daily_seats[edge]), float(max_flow), len(source_side) - 1)
        for edge in cut_edges
    ]
    assert_same_rows(collect_rows(flows.city_capacity_cut(spark, data_dir)), expected)


def test_analyse_merged_graph(spark, data_dir):
    merged_edges = collect_rows(run_sql(data_dir, MERGE_FLIGHT_GRAPH))
    lengths = {
        row[:2]: row[2] if 0 < (row[2] or 0) < math.inf else 1.0 for row in merged_edges
    }
    component_ids = brute_force.weak_components(lengths)
    successors = brute_force.build_successors(lengths)
    _, source_side = brute_force.minimum_cut(
        dict.fromkeys(lengths, 1), BUSIEST_AIRPORT, ISLAND_AIRPORT
    )
    ranks, distances = dict.fromkeys(component_ids, 1 / len(component_ids)), {
        REMOTE_AIRPORT: 0.0
    }
    for _ in range(100):
        prev_ranks, ranks = ranks, dict.fromkeys(
            component_ids, 0.15 / len(component_ids)
        )
        for (src, dst), length in lengths.items():
            ranks[dst] += 0.85 * prev_ranks[src] / len(successors[src])
            if src in distances:
                distances[dst] = min(
                    distances.get(dst, math.inf), distances[src] + length
                )
    degree = Counter(node for edge in lengths for node in edge)
    sides = {
        airport: "reachable" if airport in source_side else "non_reachable"
        for airport in component_ids
    }
    expected = [
        (a, degree[a], component_ids[a], distances.get(a), ranks[a], sides[a])
        for a in component_ids
    ]
    assert_same_rows(
        collect_rows(graphs.analyse_merged_graph(spark, data_dir)), expected
    )
