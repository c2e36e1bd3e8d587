"""Tests for minimum cuts with fractional capacities, between cities and for airport pairs."""

from __future__ import annotations

import random
from datetime import date
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from skylattice.errors import NotSettledError
from skylattice.jobs import cuts
from skylattice.operators.cuts import MinimumCut
from skylattice.operators.fractional import quotient, source_side
from skylattice.sources.versioned import VersionedTable
from tests import brute_force
from tests.support import create_capacity_df, frame, collect_rows, write_table

# Primes large enough that the common denominator of any two overflows 64 bits.
P, Q, R = 2**40 - 87, 2**40 - 167, 2**40 - 195


def brute_force_min_cut(edges, sources, sinks):
    """Return the smallest source side of a minimum cut by enumerating all node subsets."""
    inner_nodes = sorted(brute_force.nodes_of(edges) - sources - sinks)
    sides = (
        sources.union(subset)
        for n in range(len(inner_nodes) + 1)
        for subset in combinations(inner_nodes, n)
    )

    def cut_capacity(side):
        return sum(
            edges[src, dst] for src, dst in edges if src in side and dst not in side
        )

    return min(sides, key=cut_capacity)


def solved(spark, edges, sources, sinks, **limits):
    rows = [
        (*edge, capacity.numerator, capacity.denominator)
        for edge, capacity in edges.items()
    ]
    edges_df = frame(spark, rows, "src string, dst string, seats long, days long")
    terminals = [(airport, airport in sources) for airport in sources | sinks]
    terminals = frame(spark, terminals, "airport string, is_source boolean")
    side = source_side(
        edges_df.withColumns(quotient("seats", "days")), terminals, **limits
    )
    return {airport for (airport,) in collect_rows(side.frame)}


def stored(spark, table_dir):
    return sorted(collect_rows(VersionedTable.at(spark, str(table_dir)).read()))


def test_fractional_cuts_match_brute_force(spark):
    rng = random.Random(8)
    edges = {}
    sources = set()
    sinks = set()
    expected = set()
    for graph_id in range(40):
        nodes = [f"{graph_id}{letter}" for letter in "sSabcdetT"]
        days = range(1, 4) if graph_id % 2 else range(1, 183)
        sampled_edges = rng.sample(list(permutations(nodes, 2)), 22)
        capacities = {
            edge: Fraction(rng.randint(0, 4), rng.choice(days))
            for edge in sampled_edges
        }
        expected |= brute_force_min_cut(capacities, set(nodes[:2]), set(nodes[-2:]))
        edges = edges | capacities
        sources = sources.union(nodes[:2])
        sinks = sinks.union(nodes[-2:])
    assert solved(spark, edges, sources, sinks) == expected


def test_resolves_ties_and_differences_below_double_precision(spark):
    # "tie" has equal inbound and outbound capacity; "more" has an inbound excess of 1 / (P * Q).
    larger = Fraction(pow(Q, -1, P), P)
    smaller = Fraction(-pow(P, -1, Q) % Q, Q)
    assert larger - smaller == Fraction(1, P * Q) and float(larger) == float(smaller)
    edges = {("source", "more"): larger, ("more", "sink"): smaller}
    edges |= {("source", "less"): smaller, ("less", "sink"): larger}
    edges |= {("source", "tie"): Fraction(1), ("tie", "sink"): Fraction(5, R)}
    edges[("tie", "other")] = Fraction(R - 5, R)
    assert solved(spark, edges, {"source"}, {"sink", "other"}) == {"source", "more"}
    with pytest.raises(NotSettledError):
        solved(spark, edges, {"source"}, {"sink", "other"}, max_rounds=1)


def test_split_cities_uses_seats_per_day_as_capacity(spark, tmp_path):
    seats = {
        "A1>H": [1],
        "H>Z1": [1, 0, None],
        "H>Z2": [1, 1, -4],
        "A2>M": [7, 8],
        "M>Z1": [0, 5],
    }
    rows = [
        (
            0,
            *route.split(">"),
            route[0],
            route.split(">")[1][0],
            1.0,
            date(2024, 1, day),
            count,
        )
        for route, counts in seats.items()
        for day, count in enumerate(counts, start=1)
    ]
    flights_path = write_table(tmp_path / "flights.parquet", "flights", rows)
    cut_df = cuts.split_cities(spark, flights_path, "A", "Z", str(tmp_path))
    assert sorted(collect_rows(cut_df)) == [
        ("A1", "H", 1.0, 3.5, 3),
        ("M", "Z1", 2.5, 3.5, 3),
    ]
    sides = dict(stored(spark, tmp_path / "sides"))
    assert [airport for airport in sides if sides[airport] != "reachable"] == [
        "H",
        "Z1",
        "Z2",
    ]
    assert (
        collect_rows(
            cuts.split_cities(spark, flights_path, "A", "Nowhere", str(tmp_path))
        )
        == []
    )


def test_split_pairs_accepts_any_capacity_column(spark, tmp_path):
    lines = ["Origin_airport,Destination_airport,Tonnes,Fly_date"]
    legs = ("S,A,0.1", "S,A,0.2", "A,T,0.3", "A,T,NaN", "S,T,-1", "T,S,2.5")
    (tmp_path / "freight.csv").write_text(
        "\n".join(lines + [f"{leg},2024-01-01" for leg in legs])
    )
    rows = [(1, "S", "T"), (2, "S", "T"), (3, "A", "S"), (4, "S", "S"), (5, None, "T")]
    pairs_path = write_table(
        tmp_path / "pairs.parquet", "airport_pairs", rows + [(6, "a b", "S")]
    )
    flights_path = str(tmp_path / "freight.csv")
    output_dir = str(tmp_path)
    assert sorted(
        collect_rows(
            cuts.split_pairs(spark, flights_path, "Tonnes", pairs_path, output_dir)
        )
    ) == [
        *(
            (pair_id, "S", dst, capacity, 0.3, 1)
            for pair_id in (1, 2)
            for dst, capacity in (("A", 0.3), ("T", 0))
        ),
        (3, "A", "T", 0.3, 0.3, 1),
    ]
    sides = stored(spark, tmp_path / "sides")
    reachable = [row[:2] for row in sides if row[2] == "reachable"]
    assert len(sides) == 13 and reachable == [(1, "S"), (2, "S"), (3, "A"), (6, "a b")]
    with pytest.raises(ValueError, match="has no seats"):
        cuts.split_pairs(spark, flights_path, "seats", pairs_path, output_dir)


def test_side_profiles_include_empty_side(spark):
    cut = MinimumCut(create_capacity_df(spark, "s>a a>a a>b"), "s", "gone")
    assert sorted(collect_rows(cut.side_profiles())) == [
        ("non_reachable", 0, 0, 0, 0.0, None, None),
        ("reachable", 3, 3, 0, 1.0, "a", 4),
    ]
