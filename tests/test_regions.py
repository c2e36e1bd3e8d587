"""Test that per-region searches match brute force without materializing pairs or rebroadcasting."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from functools import partial
from itertools import pairwise, product
from math import inf

import pyarrow as pa
import pytest

from skylattice.operators import (
    alternatives,
    centrality,
    estimates,
    journeys,
    region_search,
    regions,
    routes,
    searches,
)
from skylattice.operators.trips import Trips
from skylattice.plans.checkpoints import save
from skylattice.plans.sizing import TASK_ROWS, settings
from skylattice.sources.schemas import TABLE_SCHEMAS
from tests import brute_force, laws
from tests.support import (
    as_dict,
    assert_same_rows,
    frame,
    create_weighted_graph,
    parse_edges,
    generate_edges,
    collect_rows,
)

DAY = date(2024, 3, 15)

# Ten small subgraphs; every other one has a directed edge to a shared sink node.
EDGES = {
    (f"{src}é{network}", f"{dst}é{network}"): length / 10
    for network in range(10)
    for (src, dst), length in generate_edges(seed=network, nodes=9, count=24).items()
} | {(f"N7é{network}", "END"): 0.3 for network in range(0, 10, 2)}
PATHS = brute_force.all_shortest_paths(EDGES)
CODES = sorted(brute_force.nodes_of(EDGES))
FLIGHTS = [
    (i, *edge, *edge, length, DAY, 1) for i, (edge, length) in enumerate(EDGES.items())
]
REQUESTS = [
    (i, DAY, code, "END") for i, code in enumerate(sorted({src for src, _ in EDGES}))
]


@pytest.fixture
def by_regions(spark, monkeypatch):
    """Cap task size below the graph size and disable fallbacks that materialize node pairs."""
    for module in (routes, journeys):
        monkeypatch.delattr(module, "search_in_blocks")
    monkeypatch.delattr(searches, "shortest_distances")
    monkeypatch.setattr(regions, "_SOURCES_TOGETHER", 6)
    with settings(spark, {TASK_ROWS: str(len(EDGES) - 1)}):
        yield


@pytest.fixture
def sums_only(by_regions, monkeypatch):
    """Disable per-pair output so that region searches must return aggregates."""
    monkeypatch.delattr(regions.Regions, "trips")


@pytest.fixture
def in_turns(monkeypatch):
    """Return a helper that searches the full graph in small batches of sources and edges."""
    monkeypatch.setattr(region_search, "_CELLS", 500)
    monkeypatch.setattr(region_search, "_PIECE", 3)
    node_fields = dict.fromkeys(["src", "dst", "source", "node"], pa.string())
    schema = pa.schema(node_fields | {"length": pa.float64(), "weight": pa.int64()})
    edge_rows = [{"src": u, "dst": v, "length": n} for (u, v), n in EDGES.items()]

    def run_search(search_fn, query_rows, **options):
        batches = search_fn(
            pa.Table.from_pylist(edge_rows + query_rows, schema), **options
        )
        return [row for batch in batches for row in collect_rows(pa.table(batch))]

    return run_search


def create_requests_df(spark, rows):
    return frame(spark, rows, TABLE_SCHEMAS["route_requests"])


def count_region_passes(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("FlatMapGroupsInArrow")


def compute_single_region_paths(edges, sources):
    rows = [
        {"src": u, "dst": v, "length": float(n), "source": None}
        for (u, v), n in edges.items()
    ]
    table = pa.Table.from_pylist(rows + [{"source": source} for source in sources])
    batches = region_search.shortest_trips(table, ["path"])
    path_rows = [row for batch in batches for row in pa.table(batch).to_pylist()]
    return {
        (row["source"], row["node"]): (row["distance"], row["path"])
        for row in path_rows
    }


def test_all_pairs_paths_by_region_match_brute_force(spark, by_regions):
    actual = collect_rows(Trips(create_weighted_graph(spark, EDGES)).paths())
    assert sorted(actual) == sorted((*pair, *route) for pair, route in PATHS.items())


def test_batched_region_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(region_search, "_CELLS", 500)
    monkeypatch.setattr(region_search, "_PIECE", 3)
    assert compute_single_region_paths(EDGES, CODES) == PATHS


def test_region_search_handles_float_precision_loss_and_overflow():
    precision_loss_edges = {("S", "Z"): 1e30} | parse_edges(
        "Z>C Z>B B>C C>B C>Z B>A C>A"
    )
    paths = sorted(
        "".join(path)
        for _, path in compute_single_region_paths(precision_loss_edges, "S").values()
    )
    assert paths == ["S", "SZ", "SZB", "SZBA", "SZC"]
    overflow_edges = dict.fromkeys(pairwise("ABCD"), 1e308)
    assert compute_single_region_paths(overflow_edges, "A")["A", "D"] == (
        inf,
        list("ABCD"),
    )


def test_find_regions_returns_none_when_region_exceeds_task_limit(spark, by_regions):
    star = create_weighted_graph(spark, {("H", f"S{n}"): 1 for n in range(len(EDGES))})
    assert regions.find_regions(star, save(star.nodes().toDF("source"))) is None


def test_city_distance_matrix_by_region_matches_brute_force(spark, by_regions):
    timetable = routes.timetable(frame(spark, FLIGHTS, TABLE_SCHEMAS["flights"]))
    result_df = routes.CityRoutes(timetable).shortest()
    reachable_pairs = [(u, v) for u, v in PATHS if u != v]
    assert sorted(collect_rows(result_df)) == sorted(
        (DAY, *pair, *pair, PATHS[pair][0]) for pair in reachable_pairs
    )


def test_earliest_arrivals_by_region_match_brute_force(spark, by_regions):
    rng = random.Random(3)
    days = [DAY + timedelta(days=offset) for offset in range(150)]
    flights = [(i, *row[1:6], rng.choice(days), 1) for i, row in enumerate(FLIGHTS * 3)]
    pairs = [*PATHS, *zip(CODES, reversed(CODES))]
    requests = [(i, rng.choice(days), *pair) for i, pair in enumerate(sorted(pairs))]
    with settings(spark, {TASK_ROWS: "1000"}):
        input_dfs = frame(spark, flights, TABLE_SCHEMAS["flights"]), create_requests_df(
            spark, requests
        )
        actual = sorted(collect_rows(journeys.earliest_arrivals(*input_dfs)))
    assert actual == brute_force.earliest_arrivals(flights, requests)


def test_best_routes_by_region_match_brute_force(spark, by_regions):
    flights_df = frame(spark, FLIGHTS, TABLE_SCHEMAS["flights"])
    result_df = routes.best_routes_for_requests(
        flights_df, create_requests_df(spark, REQUESTS)
    )
    assert as_dict(result_df, "request_id", "best_route") == {
        request_id: " → ".join(PATHS[u, v][1]) if (u, v) in PATHS else "No route found"
        for request_id, _, u, v in REQUESTS
    }


def test_request_batch_uses_per_day_regions(spark, by_regions):
    next_day = DAY + timedelta(days=1)
    flights = [*FLIGHTS, (-1, "N7é0", "END", "N7é0", "END", 9.0, next_day, 1)]
    timetable = routes.timetable(frame(spark, flights, TABLE_SCHEMAS["flights"]))
    requests_df = create_requests_df(spark, [*REQUESTS, (-1, next_day, "N7é0", "END")])
    expected = {
        request_id: PATHS.get((u, v), [None])[0] for request_id, _, u, v in REQUESTS
    } | {-1: 9.0}
    assert (
        as_dict(
            routes.answer_requests(timetable, requests_df), "request_id", "distance"
        )
        == expected
    )


def test_alternative_routes_prune_edges_unreachable_from_origins(
    spark, by_regions, monkeypatch
):
    edge_counts = []
    original_best = alternatives._best
    monkeypatch.setattr(
        alternatives,
        "_best",
        lambda *args: edge_counts.append(args[0].table.rows) or original_best(*args),
    )
    pairs = [(1, "N7é0", "END"), (2, "N7é0", "N1é0"), (3, "N7é0", "N7é1")]
    pairs_df = frame(spark, pairs, TABLE_SCHEMAS["airport_pairs"])
    result_df = alternatives.find_alternative_routes(
        create_weighted_graph(spark, EDGES), pairs_df, places=2
    )
    laws.assert_k_shortest_paths(result_df, EDGES, pairs, 2)
    assert edge_counts == [sum(("N7é0", src) in PATHS for src, _ in EDGES)]


def test_closeness_by_region_matches_brute_force(spark, by_regions):
    result_df = centrality.closeness(Trips(create_weighted_graph(spark, EDGES)))
    expected = pytest.approx(brute_force.closeness(PATHS))
    assert as_dict(result_df, "airport", "closeness_centrality") == expected


def test_route_betweenness_by_region_matches_brute_force(spark, by_regions):
    path_counts = Counter(edge for _, path in PATHS.values() for edge in pairwise(path))
    expected = [
        (u, v, path_counts[u, v], PATHS[u, v][0] < n)
        for (u, v), n in EDGES.items()
        if u != v
    ]
    result_df = centrality.route_betweenness(Trips(create_weighted_graph(spark, EDGES)))
    assert sorted(collect_rows(result_df)) == sorted(expected)


def test_trip_percentiles_by_region_match_brute_force(spark, by_regions):
    distances = sorted(distance for distance, _ in PATHS.values() if distance)
    result_df = estimates.trip_percentiles(create_weighted_graph(spark, EDGES), [50])
    assert collect_rows(result_df) == [(50, distances[len(distances) // 2])]


def test_betweenness_by_region_matches_brute_force(spark, by_regions):
    result_df = centrality.betweenness(Trips(create_weighted_graph(spark, EDGES)))
    expected = dict.fromkeys(CODES, 0) | brute_force.paths_through(PATHS)
    assert as_dict(result_df, "airport", "paths_through") == expected


def test_approximate_betweenness_by_region_matches_brute_force(spark, by_regions):
    path_counts = brute_force.paths_through(PATHS)
    num_pairs = centrality.count_other_pairs(len(CODES))
    result_df = estimates.approximate_betweenness(create_weighted_graph(spark, EDGES))
    expected = pytest.approx({code: path_counts[code] / num_pairs for code in CODES})
    assert as_dict(result_df, "airport", "betweenness_estimate") == expected


def test_best_routes_reconstruct_only_selected_paths(spark, by_regions, monkeypatch):
    call_args = []
    original_trips = regions.Regions.trips
    monkeypatch.setattr(
        regions.Regions,
        "trips",
        lambda *args: call_args.append(args[1:]) or original_trips(*args),
    )
    requests = [(i, DAY, *pair) for i, pair in enumerate(sorted(EDGES)[::2])]
    flights_df = frame(spark, FLIGHTS, TABLE_SCHEMAS["flights"])
    result_df = routes.best_routes_for_requests(
        flights_df, create_requests_df(spark, requests)
    )
    expected = {
        request_id: " → ".join(PATHS[u, v][1]) for request_id, _, u, v in requests
    }
    assert as_dict(result_df, "request_id", "best_route") == expected
    assert call_args == [()]


def test_batched_search_returns_requested_paths(in_turns):
    pairs = {*sorted(PATHS)[::3], *zip(CODES, reversed(CODES)), ("N7é0", "UNKNOWN")}
    actual = in_turns(
        region_search.asked_paths, [{"source": u, "node": v} for u, v in pairs]
    )
    assert sorted(actual) == [
        (*pair, PATHS[pair][1]) for pair in sorted(pairs & set(PATHS))
    ]
    assert (
        in_turns(region_search.asked_paths, [{"source": "END", "node": "N7é0"}]) == []
    )
    assert in_turns(region_search.asked_paths, []) == []


def test_requests_use_region_search_when_each_day_fits_in_one_task(spark, by_regions):
    spokes = [f"S{n}" for n in range(len(EDGES) * 2 // 5)]
    days = [DAY + timedelta(days=offset) for offset in range(3)]
    star_edges = [edge for spoke in spokes for edge in (("H", spoke), (spoke, "H"))]
    schedule = enumerate(product(star_edges, days))
    flights = [(i, *edge, *edge, float(day.day), day, 1) for i, (edge, day) in schedule]
    requests = [
        (i, day, spoke, "H") for i, (day, spoke) in enumerate(product(days, spokes))
    ]
    timetable = routes.timetable(frame(spark, flights, TABLE_SCHEMAS["flights"]))
    result_df = routes.answer_requests(timetable, create_requests_df(spark, requests))
    assert as_dict(result_df, "request_id", "distance") == {
        i: day.day for i, day, *_ in requests
    }


def test_closeness_uses_only_region_aggregates(spark, sums_only):
    expected = []
    for code in CODES:
        distances = [
            distance for (u, v), (distance, _) in PATHS.items() if u == code != v
        ]
        total = float(sum(distances))
        max_distance = max(distances, default=0.0)
        expected.append(
            (code, len(distances), total, max_distance, len(distances) / (total or 1))
        )
    assert_same_rows(
        collect_rows(centrality.closeness(Trips(create_weighted_graph(spark, EDGES)))),
        expected,
    )


def test_route_betweenness_aggregates_regions_in_single_pass(spark, sums_only, capsys):
    result_df = centrality.route_betweenness(Trips(create_weighted_graph(spark, EDGES)))
    assert count_region_passes(result_df, capsys) == 1


def test_edge_sums_accumulate_across_batches(in_turns):
    path_counts = Counter(edge for _, path in PATHS.values() for edge in pairwise(path))
    actual = in_turns(region_search.edge_sums, [{"source": code} for code in CODES])
    assert sorted(actual) == [
        (*edge, path_counts[edge], PATHS[edge][0]) for edge in sorted(EDGES)
    ]
    assert in_turns(region_search.edge_sums, []) == []


def test_betweenness_uses_only_region_aggregates(spark, sums_only):
    result_df = centrality.betweenness(
        Trips(create_weighted_graph(spark, EDGES))
    ).filter("paths_through > 0")
    assert as_dict(result_df, "airport", "paths_through") == dict(
        +brute_force.paths_through(PATHS)
    )


def test_stopover_counts_accumulate_source_weights_across_batches(in_turns):
    weights = {code: i + 1 for i, code in enumerate(CODES)}
    expected = Counter()
    for (source, _), (_, path) in PATHS.items():
        expected.update(dict.fromkeys(path[1:-1], weights[source]))
    source_rows = [
        {"source": code, "weight": weights[code]} for code in reversed(CODES)
    ]
    actual = in_turns(region_search.node_sums, source_rows, stopovers=True)
    assert {node: path_count for node, *_, path_count in actual if path_count} == dict(
        expected
    )
    assert in_turns(region_search.node_sums, [], stopovers=True) == []


def test_centrality_table_aggregates_regions_in_single_pass(
    spark, sums_only, capsys, monkeypatch
):
    monkeypatch.setattr(
        centrality, "pagerank", partial(centrality.pagerank, iterations=1)
    )
    result_df = centrality.centrality_table(Trips(create_weighted_graph(spark, EDGES)))
    assert count_region_passes(result_df, capsys) == 1
    path_counts = brute_force.paths_through(PATHS)
    closeness = brute_force.closeness(PATHS)
    num_pairs = centrality.count_other_pairs(len(CODES))
    expected = [
        (code, path_counts[code] / num_pairs, float(closeness[code])) for code in CODES
    ]
    assert_same_rows([row[:3] for row in collect_rows(result_df)], expected)


def test_sample_weighting_matches_between_region_and_join_searches(
    spark, request, monkeypatch
):
    samples, original_sample = [], estimates._sample

    def get_cached_sample(*args):
        samples.append(samples[0] if samples else original_sample(*args))
        return samples[0]

    def estimate_betweenness():
        result_df = estimates.approximate_betweenness(
            create_weighted_graph(spark, EDGES), error=1.25
        )
        return as_dict(result_df, "airport", "betweenness_estimate")

    monkeypatch.setattr(estimates, "_sample", get_cached_sample)
    join_estimates = estimate_betweenness()
    request.getfixturevalue("sums_only")
    assert estimate_betweenness() == pytest.approx(join_estimates)
    assert max(as_dict(samples[0].frame, "source", "weight").values()) > 1
