"""Invariant and tolerance assertions for results that are non-unique or approximate."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

from pyspark.sql import DataFrame

from tests import brute_force
from tests.support import Edges, as_dict, collect_rows


def assert_minimum_cut(
    cut: DataFrame, capacities: Edges, source: str, sink: str
) -> None:
    cut_value, source_side = brute_force.minimum_cut(capacities, source, sink)
    cut_edges = [
        (src, dst, cut_value)
        for src, dst in capacities
        if src in source_side and dst not in source_side
    ]
    assert sorted(collect_rows(cut.select("src", "dst", "max_flow"))) == sorted(
        cut_edges
    )


def assert_cut_sides(
    sides: DataFrame, capacities: Edges, source: str, sink: str
) -> None:
    _, source_side = brute_force.minimum_cut(capacities, source, sink)
    expected = dict.fromkeys(brute_force.nodes_of(capacities), "non_reachable")
    assert as_dict(sides, "airport", "side") == expected | dict.fromkeys(
        source_side, "reachable"
    )


def assert_maximum_flow(
    assignment: DataFrame, capacities: Edges, source: str, sink: str
) -> None:
    cut_value, _ = brute_force.minimum_cut(capacities, source, sink)
    rows = collect_rows(assignment)
    assert sorted(row[:3] for row in rows) == sorted(
        (*e, c) for e, c in capacities.items()
    )
    flows = {(src, dst): flow for src, dst, _, flow, _ in rows}
    net_inflow = Counter()
    for src, dst, capacity, flow, max_flow in rows:
        assert 0 <= flow <= capacity and max_flow == cut_value
        assert not flow or (dst != source and src != sink and not flows.get((dst, src)))
        net_inflow[src] -= flow
        net_inflow[dst] += flow
    assert net_inflow == Counter({source: -cut_value, sink: cut_value})


def assert_disjoint_routes(
    routes: DataFrame, edges: Edges, source: str, sink: str
) -> None:
    cut_value, _ = brute_force.minimum_cut(edges, source, sink)
    rows = sorted(collect_rows(routes))
    assert [(route_id, count) for route_id, _, count in rows] == [
        (n + 1, cut_value) for n in range(cut_value)
    ]
    for _, path, _ in rows:
        assert (path[0], path[-1], len(path)) == (source, sink, len(set(path)))
    used_edges = [edge for _, path, _ in rows for edge in pairwise(path)]
    assert len(used_edges) == len(set(used_edges)) and set(used_edges) <= edges.keys()


def assert_k_shortest_paths(
    result: DataFrame, lengths: Edges, pairs: list[tuple], k: int
) -> None:
    rows = sorted(collect_rows(result.select("pair_id", "place", "path", "distance")))
    for pair_id, *endpoints in pairs:
        pair_rows = [row[1:] for row in rows if row[0] == pair_id]
        expected = (
            []
            if None in endpoints
            else brute_force.k_shortest_path_lengths(lengths, *endpoints, k)
        )
        assert [(rank, distance) for rank, _, distance in pair_rows] == list(
            enumerate(expected, 1)
        )
        assert len({tuple(path) for _, path, _ in pair_rows}) == len(pair_rows)
        for _, path, distance in pair_rows:
            assert [path[0], path[-1], len(path)] == [*endpoints, len(set(path))]
            assert math.isclose(distance, sum(lengths[edge] for edge in pairwise(path)))


def assert_close_betweenness(estimates: DataFrame, paths: dict) -> None:
    airports = brute_force.nodes_of(paths)
    num_pairs = max(1, (len(airports) - 1) * (len(airports) - 2))
    exact = brute_force.paths_through(paths)
    actual = {
        a: v * num_pairs
        for a, v in as_dict(estimates, "airport", "betweenness_estimate").items()
    }
    assert actual.keys() == airports
    tolerance = max(exact.values(), default=0) / 10
    for airport, estimate in actual.items():
        assert abs(estimate - exact[airport]) <= (tolerance if exact[airport] else 0)
    assert abs(sum(actual.values()) - exact.total()) <= 0.15 * exact.total()


def assert_close_closeness(estimates: DataFrame, paths: dict) -> None:
    assert_closeness_within_tolerance(estimates, brute_force.closeness(paths))


def assert_closeness_within_tolerance(estimates: DataFrame, exact: dict) -> None:
    actual = as_dict(estimates, "airport", "closeness_estimate")
    assert actual.keys() == exact.keys()
    assert all(
        abs(actual[airport] - value) <= 0.25 * value for airport, value in exact.items()
    )
    num_close = sum(
        abs(actual[airport] - value) <= 0.1 * value for airport, value in exact.items()
    )
    assert num_close >= 0.95 * len(exact)


def assert_close_percentiles(estimates: DataFrame, paths: dict) -> None:
    lengths = sorted(
        distance for (src, dst), (distance, _) in paths.items() if src != dst
    )
    actual = sorted(collect_rows(estimates))
    assert [percentile for percentile, _ in actual] == (
        [10, 25, 50, 75, 90] if lengths else []
    )
    assert all(low[1] <= high[1] for low, high in pairwise(actual))
    for percentile, estimate in actual:
        assert 100 * bisect_left(lengths, estimate) <= (percentile + 3) * len(lengths)
        assert 100 * bisect_right(lengths, estimate) >= (percentile - 3) * len(lengths)


def assert_reach_within_tolerance(estimates: DataFrame, edges: Edges) -> None:
    successors = brute_force.build_successors(edges)
    airports = brute_force.nodes_of(edges)
    hop_histograms = {
        a: Counter(brute_force.min_hop_counts(successors, a).values()) for a in airports
    }
    rows = collect_rows(estimates)
    actual = {(airport, max_hops): estimate for airport, max_hops, estimate in rows}
    assert len(rows) == 4 * len(airports)
    for max_hops in range(1, 5):
        num_close = 0
        for airport in airports:
            exact = sum(hop_histograms[airport][hops] for hops in range(max_hops + 1))
            error = abs(actual[airport, max_hops] - exact)
            assert actual[airport, max_hops] >= actual.get((airport, max_hops - 1), 1)
            assert error <= max(2, 0.3 * exact)
            num_close += error <= max(1, 0.1 * exact)
        assert num_close >= 0.95 * len(airports)


def assert_community_quality(result: DataFrame, edges: Edges) -> None:
    undirected_edges = {tuple(sorted(edge)) for edge in edges if edge[0] != edge[1]}
    community = as_dict(result, "airport", "community")
    assert community.keys() == brute_force.nodes_of(undirected_edges)
    internal_edges = [
        (a, b) for a, b in undirected_edges if community[a] == community[b]
    ]
    assert community == brute_force.weak_components(
        [*internal_edges, *zip(community, community)]
    )
    sizes = Counter(community.values())
    assert all(size == sizes[label] for _, label, size in collect_rows(result))
    if undirected_edges:
        baseline = brute_force.modularity(
            undirected_edges, brute_force.louvain(undirected_edges)
        )
        assert brute_force.modularity(undirected_edges, community) >= 0.85 * baseline


def assert_valid_link_predictions(
    predictions: DataFrame, known_edges: set[tuple[str, str]], k: int = 10
) -> None:
    airports = brute_force.nodes_of(known_edges)
    successors = brute_force.build_successors(known_edges)
    by_origin = {airport: [] for airport in airports}
    for src, rank, dst, score in sorted(collect_rows(predictions)):
        assert (
            dst in airports
            and dst != src
            and (src, dst) not in known_edges
            and math.isfinite(score)
        )
        by_origin[src].append((rank, dst, score))
    for src, ranked in by_origin.items():
        expected_count = min(k, len(airports) - 1 - len(successors[src]))
        assert [rank for rank, _, _ in ranked] == list(range(1, expected_count + 1))
        assert len({dst for _, dst, _ in ranked}) == expected_count
        assert all(first[2] >= second[2] for first, second in pairwise(ranked))
