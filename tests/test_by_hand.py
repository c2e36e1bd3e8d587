"""Tests that check studies on small networks against hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise
from math import inf, pi
from statistics import NormalDist, mean, stdev

import pytest

from skylattice.queries.catalog import STUDIES
from skylattice.sources.schemas import TABLE_SCHEMAS
from tests.awkward_data import FLIGHT_HEADER, write_tables
from tests.support import (
    assert_same_rows,
    parse_feed_rows,
    parse_flight_rows,
    parse_edges,
    collect_rows,
)

Q, X, NO_ROUTE = "QVAL", "XDOR", "No route found"
DAY = date(2024, 3, 15)
LATER = date(2024, 4, 2)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)

# XDOR to QVAL has distance 3 via A or B, and 5 direct. QVAL is the only hub; C has no outgoing edges.
ROUTES = (
    "XDOR>A:1 XDOR>B:1 A>QVAL:2 B>QVAL:2 XDOR>QVAL:5 QVAL>C:-1 QVAL>QVAL:0 QVAL>A:2"
)
NETWORK = {
    "flights": parse_flight_rows(f"XDOR>A:9 {ROUTES}", DAY)
    + parse_flight_rows("Y>Z:4", LATER, first_id=9)
    + parse_flight_rows("L>L:0", None, first_id=10)
    + [(11, None, "N", "X", "N", 1.0, DAY, 100)],
    "airport_pairs": [
        (1, X, "C"),
        (2, X, "C"),
        (3, "NEW", "NEW"),
        (4, "C", X),
        (5, None, None),
    ],
    "date_windows": [
        (1, DAY, LATER),
        (2, LATER, LATER),
        (3, LATER, DAY),
        (4, DAY, None),
    ],
}
EDGES = [*parse_edges(f"{ROUTES} Y>Z L>L")]

# City A has two airports equidistant from B1; B2 is unreachable from both.
CITIES = {
    "flights": parse_flight_rows("A1>H:1 A2>H:1 H>B1:2 K>B2:1 A2>A1:9", DAY),
    "route_requests": [
        (1, DAY, "A", "B"),
        (2, DAY, "A", "A"),
        (3, DAY, "K", "H"),
        (4, DAY, "K", "H"),
        (5, DAY, None, "B"),
        (6, LATER, "A", "B"),
    ],
}


def flown(spec: str) -> dict:
    return {"flights": parse_flight_rows(spec, DAY)}


# Synthetic CSV lines, one per audit category.
AUDIT_LINES = [
    FLIGHT_HEADER,
    "",
    'A,"B',
    ",B,,,1,x",
    "A,B,,,1,2024-02-30",
    "A,B,,,NA,2024-03-15 8:00",
]
GEOCODE_RESULT = {"city": None, "state": None, "country": None}, {
    "lat": 1.0,
    "lng": 2.0,
}
AIRPORT_LIST_LINES = [
    "Code;Head",
    "A;Town",
    "A;Town",
    "B;Town;more",
    "C;town",
    "D;",
    "E",
    "F;Bad",
]

SINGLE_PASS_CASES = {
    "flight_file_audit": (
        {
            "flight_lines": [
                (i, "a", i + 1, text) for i, text in enumerate(AUDIT_LINES)
            ]
            + [(6, "a", 7, "A,A,,,,2024-04-02"), (7, "b", 1, FLIGHT_HEADER)]
        },
        [
            ("a", 7, 1, 1, 1, 1, 1, 2, DAY, LATER),
            ("b", 1, 0, 1, 0, 0, 0, 0, None, None),
        ],
    ),
    "flight_quality_profile": (
        {
            "flights": parse_flight_rows("A>B:5", LATER)
            + parse_flight_rows("A>A:0", date(2024, 3, 26), first_id=1)
            + parse_flight_rows("A>B:5 A>B:5 A>B:-1", date(2024, 3, 25), first_id=2)
            + [
                (flight_id, None, None, None, None, inf, None, None)
                for flight_id in (5, 6)
            ]
        },
        [
            ("2024-03", 4, 0, 1, 2, 1, 3),
            ("2024-04", 1, 0, 0, 0, 0, 0),
            ("unknown", 2, 2, 0, 2, 1, 0),
        ],
    ),
    "city_airports": (
        {
            "flights": parse_flight_rows("A1>A1", DAY)
            + [
                (1, None, "A1", "B", "A", 1.0, LATER, 1),
                (2, "A1", "B", "a", None, 1.0, None, 1),
            ]
        },
        [("A", "A1", 1, 2, DAY, LATER), ("a", "A1", 1, 0, None, None)],
    ),
    "route_distance_audit": (
        {
            **flown(
                "A>B:10 A>B:-1 A>B:30 B>A:10 B>A:10 B>A:21 A>C:5 A>C:5 A>C:10 A>D:0 A>A:1"
            ),
            "airport_coordinates": [
                (code, None, None, 0.0, longitude)
                for code, longitude in zip("ABC", (1.0, 91.0, 0.0))
            ],
        },
        [
            ("A", "B", 30.0, 20.0, 3958.8 * pi / 2, False),
            ("B", "A", 21.0, 10.0, 3958.8 * pi / 2, True),
            ("A", "C", 10.0, 5.0, None, False),
            ("A", "D", 0.0, None, None, True),
        ],
    ),
    "geocode_lookup_outcomes": (
        {
            "airport_list_lines": [
                (i, "a", i + 1, text) for i, text in enumerate(AIRPORT_LIST_LINES)
            ],
            "gazetteer": [("Town, USA", rank, *GEOCODE_RESULT) for rank in (1, 1, 2)]
            + [
                ("Bad, USA", 3, GEOCODE_RESULT[0], None),
                ("Bad, USA", 4, *GEOCODE_RESULT),
                ("Head, USA", 1, *GEOCODE_RESULT),
            ],
        },
        [
            ("Town, USA", 2, 2, "found"),
            ("town, USA", 1, 0, "not_found"),
            (", USA", 1, 0, "not_found"),
            ("Bad, USA", 1, 2, "failed"),
        ],
    ),
    "capacity_edges": (
        NETWORK,
        [(*edge, 1.0, 200 if edge == (X, "A") else 100) for edge in EDGES],
    ),
    "adjacency_lists": (
        flown("B>A B>A B>B C>B B>C"),
        [("A", [], ["B"]), ("B", ["A", "B", "C"], ["B", "C"]), ("C", ["B"], ["B"])],
    ),
    "residual_graph": (
        NETWORK,
        [(*edge, 1.0) for edge in EDGES]
        + [
            (*edge, 0.0)
            for edge in parse_edges("A>XDOR B>XDOR QVAL>B QVAL>XDOR C>QVAL Z>Y")
        ],
    ),
    "monthly_network_trend": (
        NETWORK,
        [(MARCH, 5, 8, 0.8, 8, 0), (APRIL, 2, 1, 1.0, 1, 8)],
    ),
    "monthly_hub_changes": (
        NETWORK,
        [(MARCH, Q, "new", 7, 0), (APRIL, Q, "lost", 0, 7)],
    ),
    "degree_histogram": (
        NETWORK,
        [("in", n, n + 0.0, n + 1.0, count) for n, count in enumerate([2, 4, 1, 1])]
        + [("out", n, n + 0.0, n + 1.0, count) for n, count in enumerate([2, 4, 2])]
        + [
            ("total", n, 1 + 1.5 * n, 2.5 + 1.5 * n, count)
            for n, count in enumerate([5, 2, 0, 1])
        ],
    ),
    "stream_edge_upserts": (
        {
            "flight_feed": parse_feed_rows("A>B:-1 C>C:0", first_id=7)
            + parse_feed_rows("A>B:5", first_id=3) * 2
            + [(9, None, None, "B", None, None, 1.0, None)]
        },
        [("A", "B", -1.0, 7, 2), ("C", "C", 0.0, 8, 1)],
    ),
    "stream_airport_degrees": (
        {**flown("A>B A>C"), "flight_feed": parse_feed_rows("A>B B>B B>D B>D")},
        [
            ("A", 0, 2, 0, False),
            ("B", 2, 2, 3, True),
            ("C", 1, 0, 0, False),
            ("D", 1, 0, 1, False),
        ],
    ),
    "stream_weekly_density": (
        {
            "flight_feed": parse_feed_rows("A>B A>B", DAY + timedelta(5))
            + parse_feed_rows("C>C", DAY, first_id=2)
            + parse_feed_rows("D>E", None, first_id=3)
        },
        [(DAY + timedelta(days), 1, 1, 0.0) for days in range(-6, -1)]
        + [(DAY + timedelta(days), 3, 2, 2 / 3) for days in (-1, 0)]
        + [(DAY + timedelta(days), 2, 1, 1.0) for days in range(1, 6)],
    ),
    "stream_components": (
        {**flown("C>B D>E Y>Z L>L"), "flight_feed": parse_feed_rows("E>C A>D L>L")},
        [
            (code, "A", old_component)
            for code, old_component in zip("ABCDE", [None, "B", "B", "D", "D"])
        ]
        + [("Y", "Y", "Y"), ("Z", "Y", "Y")],
    ),
    "stream_route_requests": (
        CITIES,
        [(1, "found", "A1", "B1", 3.0), (2, "found", "A1", "A1", 0.0)]
        + [(request_id, "no_route", None, None, None) for request_id in (3, 4)]
        + [(request_id, "no_service", None, None, None) for request_id in (5, 6)],
    ),
}

SEATS = [
    (Q, "A", 5),
    (Q, "B", 50),
    (Q, "B", 50),
    ("B", "A", 30),
    ("A", "C", None),
    ("D", Q, 9),
]
SPOKES = [(hub, f"{hub}{i}") for hub in ("H", "I") for i in range(7)]

ITERATIVE_CASES = {
    "best_routes_for_requests": (
        CITIES,
        [
            (1, 1, "A1", "B1", "A1 → H → B1", 3.0),
            (1, 2, "A2", "B1", "A2 → H → B1", 3.0),
            (1, 3, "A1", "B2", NO_ROUTE, None),
            (1, 4, "A2", "B2", NO_ROUTE, None),
            (2, 1, "A1", "A1", "A1", 0.0),
            (2, 2, "A2", "A1", "A2 → A1", 9.0),
            (3, 1, "K", "H", NO_ROUTE, None),
            (4, 1, "K", "H", NO_ROUTE, None),
        ],
    ),
    "city_route_matrix": (
        CITIES,
        [
            ("A", "H", "A1", "H", 1.0),
            ("A", "B", "A1", "B1", 3.0),
            ("H", "B", "H", "B1", 2.0),
            ("K", "B", "K", "B2", 1.0),
        ],
    ),
    "pair_shortest_paths": (
        NETWORK,
        [(pair_id, X, "C", "XDOR → A → QVAL → C", 4.0) for pair_id in (1, 2)]
        + [(3, "NEW", "NEW", "NEW", 0.0), (4, "C", X, NO_ROUTE, None)]
        + [(5, None, None, NO_ROUTE, None)],
    ),
    "fewest_legs_from_airport": (
        flown("XDOR>B:1 XDOR>A:9 B>C A>C C>XDOR Y>A"),
        [(X, 0, None), ("A", 1, X), ("B", 1, X), ("C", 2, "A"), ("Y", None, None)],
    ),
    "leg_count_distribution": (NETWORK, [(1, 8, 2 / 3), (2, 4, 1.0)]),
    "one_stop_connections": (
        flown("S>B:1 B>T:2 S>A:2 A>T:1 S>S A>B:7"),
        [("S", "T", 2, "A", 3.0)],
    ),
    "routes_with_stop_limit": (
        NETWORK,
        [(code, stops, 1.0, 1) for code in "AB" for stops in range(4)]
        + [(Q, 0, 5.0, 1), (Q, 1, 3.0, 2), (Q, 2, 3.0, 2), (Q, 3, 3.0, 2)]
        + [("C", 1, 6.0, 2), ("C", 2, 4.0, 3), ("C", 3, 4.0, 3)],
    ),
    "nearest_hub": (
        flown("M>I:3 M>H:3 " + " ".join(map(">".join, SPOKES))),
        [("M", "H", 3.0), ("H", "H", 0.0), ("I", "I", 0.0)]
        + [(spoke, None, None) for _, spoke in SPOKES],
    ),
    "daily_reach_from_airport": (
        {
            "flights": parse_flight_rows("XDOR>C:3 XDOR>A:1 A>B:2", DAY)
            + parse_flight_rows("B>D:9", LATER, 3)
        },
        [(DAY, 3, 7.0, "B", 3.0), (LATER, 0, 0.0, None, None)],
    ),
    "widest_routes": (
        {
            "flights": [
                (i, *leg[:2], None, None, 1.0, DAY, leg[2])
                for i, leg in enumerate(SEATS)
            ]
        },
        [("A", 30, 5), ("B", 100, 100), ("C", 0, None)],
    ),
    "route_betweenness": (
        NETWORK,
        [(X, Q, 0, True)]
        + [
            (*route, path_count, False)
            for route, path_count in parse_edges(
                "XDOR>A:3 XDOR>B:1 A>QVAL:4 B>QVAL:3 QVAL>C:4 QVAL>A:2 Y>Z:1"
            ).items()
        ],
    ),
    "pagerank_converged": (flown("A>B A>B"), [("A", 1 / 2.85), ("B", 1.85 / 2.85)]),
    "monthly_pagerank_leaders": (
        {
            "flights": parse_flight_rows("A>B", DAY)
            + parse_flight_rows("F>E E>D D>C C>B B>A A>F", LATER, 1)
        },
        [(MARCH, 1, "B", 0.13875), (MARCH, 2, "A", 0.075)]
        + [(APRIL, rank, code, 1 / 6) for rank, code in enumerate("ABCDE", start=1)],
    ),
    "component_profiles": (
        NETWORK,
        [("A", 5, 8, 0.8, Q), ("L", 1, 1, 0.0, "L"), ("Y", 2, 1, 1.0, "Y")],
    ),
    "largest_component_graph": (
        flown("C>D:1 Z>B:2 Z>B:-1 A>A B>B"),
        [("Z", "B", -1.0)],
    ),
    "components_for_windows": (
        NETWORK,
        [(1, 2, 7, 5, "A", 2), (2, 1, 2, 2, "Y", None)]
        + [(window_id, 0, 0, None, None, None) for window_id in (3, 4)],
    ),
    "daily_components": (
        {
            "flights": parse_flight_rows("A>B C>B D>E L>L", DAY)
            + parse_flight_rows("C>D", LATER, 4)
        },
        [(DAY, 5, 2, 3, 0.6), (LATER, 2, 1, 2, 1.0)],
    ),
    "components_without_hubs": (NETWORK, [("A", 3), ("C", 1), ("L", 1), ("Y", 2)]),
}

DEGREES = {"in": [0, 1, 1], "out": [1, 1, 0], "total": [1, 2, 1]}
CENTRALITIES = {
    "betweenness_centrality": [0.0, 0.5, 0.0],
    "closeness_centrality": [2 / 6, 1 / 2, 0.0],
    "degree_centrality": [0.5, 0.5, 0.0],
    "pagerank": [0.05, 0.0925, 0.128625],
}
LINE = flown("A>B:2 B>C:2")


@pytest.fixture
def study(spark, tmp_path):
    def run_study(name: str, tables: dict) -> list[tuple]:
        data_dir = write_tables(tmp_path, dict.fromkeys(TABLE_SCHEMAS, ()) | tables)
        return collect_rows(STUDIES[name](spark, data_dir))

    return run_study


@pytest.mark.parametrize("name", SINGLE_PASS_CASES)
def test_single_pass_study(study, name):
    tables, expected = SINGLE_PASS_CASES[name]
    assert_same_rows(study(name, tables), expected)


@pytest.mark.parametrize("name", ITERATIVE_CASES)
def test_iterative_study(study, either_way, name):
    tables, expected = ITERATIVE_CASES[name]
    assert_same_rows(study(name, tables), expected)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("fewest_legs_from_airport", [(code, None, None) for code in "ABC"]),
        ("routes_with_stop_limit", []),
        ("widest_routes", []),
    ],
)
def test_unknown_source_airport_has_no_routes(study, name, expected):
    assert_same_rows(study(name, LINE), expected)


def test_centrality_histogram_on_path_graph(study):
    bin_indices = dict(
        zip(CENTRALITIES, ([0, 0, 19], [0, 13, 19], [0, 19, 19], [0, 10, 19]))
    )
    expected = []
    for measure, values in CENTRALITIES.items():
        bin_edges = [
            min(values) + i * (max(values) - min(values)) / 20 for i in range(21)
        ]
        for i, bounds in enumerate(pairwise(bin_edges)):
            expected.append((measure, i, *bounds, bin_indices[measure].count(i)))
    assert_same_rows(study("centrality_histogram", LINE), expected)


@pytest.mark.parametrize(
    ("name", "measures"),
    [("degree_density_curve", DEGREES), ("centrality_density_curve", CENTRALITIES)],
)
def test_density_curves_match_gaussian_kde_on_path_graph(study, name, measures):
    expected = []
    for measure, values in measures.items():
        kernels = [NormalDist(value, stdev(values) * 3**-0.2) for value in values]
        for i in range(200):
            x = min(values) + i * (max(values) - min(values)) / 199
            expected.append((measure, i, x, mean(kernel.pdf(x) for kernel in kernels)))
    assert_same_rows(study(name, LINE), expected)
